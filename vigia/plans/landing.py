"""Landed responses: triage, counts, typed records and per-run snapshots.

The landing table holds one row per request made (``request_seq``,
``run_id``, ``endpoint``, ``params``, ``status``, ``body``, ``error``,
``fetched_at``).  Retries land again with a new ``request_seq``; the newest
usable response of a request wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import budget_key, commitment_budget_key, mask_process
from vigia.functions.dates import sao_paulo_parts
from vigia.functions.money import parse_br_number
from vigia.operators.frames import order_columns
from vigia.operators.lookup import acronym_lookups as build_lookups
from vigia.operators.lookup import agency_code, attach_acronym, project_code
from vigia.operators.nested import flatten_objects
from vigia.operators.sizing import spread
from vigia.operators.records import (BUDGET_MEASURES, BUDGET_RECORD, COMMITMENT_RECORD,
                                     classify_responses, collapse_attachments, discover_fields,
                                     explode_elements, parse_records, widen_attachments)
from vigia.plans.budget import budget_balance
from vigia.session import materialized, work_folder
from vigia.sources.publication import publish
from vigia.sources.requests import budget_request_table as build_budget_requests
from vigia.sources.requests import commitment_page_requests as build_page_requests
from vigia.sources.requests import budget_request_params, params_key
from vigia.sources.store import SnapshotStore
from vigia.sources.tables import read_table

# Leading columns of a budget execution snapshot.
BUDGET_SNAPSHOT_COLUMNS = ["contrato_gestao", "secretaria", "dotacao", "dotacao_exclusiva",
                           *BUDGET_MEASURES, "saldo_dotacao", "data_hora_extracao"]

# Watch-list codes that make up a budget key, in order.
LINE_CODES = ["orgao", "uo", "funcao", "subfuncao", "programa", "proj_ativ", "despesa", "fonte", "referencia",
              "destinacao", "vinculacao"]

# Leading columns of a commitment item snapshot.
COMMITMENT_SNAPSHOT_COLUMNS = ["codEmpenho", "numCpfCnpj", "codProcesso",
                               "numeroOriginalContrato", "codOrgao", "codProjetoAtividade",
                               "valTotalEmpenhado", "dotacao_completa", "sigla_orgao",
                               "data_hora_extracao"]

def _row_order(request: str) -> Column:
    """Row order inside a snapshot: request (or watch line) first, then list position.

    A list cannot hold 2**31 elements, as its text has fewer bytes than that.
    """
    return (F.col(request).cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("pos")).cast("decimal(38,0)")


def _landing(spark: SparkSession, root: str) -> DataFrame:
    # Response bodies are parsed row by row: spread small landings over all cores.
    return spread(read_table(spark, root, "api_responses"))


# ---------------------------------------------------------------- table logic

def run_periods(responses: DataFrame) -> DataFrame:
    """Start of each run (first request) and its year, month, date and stamp."""
    started = responses.groupBy("run_id").agg(F.min("fetched_at").alias("started"))
    parts = sao_paulo_parts(F.col("started"))
    return started.select("run_id", "started", *[v.alias(k) for k, v in parts.items()])


def run_counts(classified: DataFrame) -> DataFrame:
    """Requests by outcome and records received, per run and endpoint."""
    t = F.col("triage")
    return classified.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(t == "ok").alias("ok"),
        F.count_if(t == "empty").alias("empty"),
        F.count_if(t == "missing_list").alias("missing_list"),
        F.count_if(t == "failed").alias("failed"),
        F.sum("records").cast("long").alias("records"),
    )


def budget_elements(responses: DataFrame) -> DataFrame:
    """Elements of usable ``despesas`` responses, retries each on their own."""
    c = classify_responses(responses.where(F.col("endpoint") == "despesas"))
    return explode_elements(c, ["request_seq", "run_id"])


def budget_records(responses: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """Typed budget records: one row per list element of usable responses."""
    elements = budget_elements(responses)
    if extras is None:
        extras = discover_fields(elements)
    return parse_records(elements, BUDGET_RECORD, extras)


def _answered(requests: DataFrame, responses: DataFrame, endpoint: str) -> DataFrame:
    """``requests`` (``run_id``, ``_pk`` and more) with the record list of their newest usable response.

    The response is chosen by its number alone; only then is its list fetched,
    so record lists are neither sorted nor aggregated.
    """
    c = classify_responses(responses.where(F.col("endpoint") == endpoint))
    ok = c.where(F.col("triage") == "ok")
    newest = (ok.select("run_id", "request_seq", params_key(F.col("params")).alias("_pk"))
              .groupBy("run_id", "_pk").agg(F.max("request_seq").alias("request_seq")))
    return (requests.join(newest, ["run_id", "_pk"]).drop("_pk")
            .join(ok.select("run_id", "request_seq", "_elements", "triage"), ["run_id", "request_seq"]))


def chosen_pages(responses: DataFrame) -> DataFrame:
    """The usable response of each requested commitment page.

    Pages come from the first page-1 response of each run and creditor; the
    newest ``ok`` response with exactly the page's parameters is used.
    """
    pages = build_page_requests(responses).withColumn("_pk", params_key(F.col("params")))
    return _answered(pages.select("run_id", "numCpfCnpj", "page", "_pk"), responses, "empenhos")


def commitment_elements(responses: DataFrame) -> DataFrame:
    """Elements of the chosen commitment pages, with ``run_id`` and ``request_seq``."""
    return explode_elements(chosen_pages(responses), ["run_id", "request_seq"])


def commitment_records(responses: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """Typed commitment records of the chosen pages, one row per element."""
    elements = commitment_elements(responses)
    if extras is None:
        extras = discover_fields(elements)
    return parse_records(elements, COMMITMENT_RECORD, extras, money_prefix="val")


def _run_or_latest(responses: DataFrame, endpoint: str, run_id: str | None) -> str | None:
    if run_id is not None:
        return run_id
    row = responses.where(F.col("endpoint") == endpoint).agg(F.max("run_id")).first()
    return row[0] if row else None


def build_budget_snapshot(watchlist: DataFrame, responses: DataFrame, run_id: str) -> DataFrame:
    """Budget execution snapshot of one run from the watch list and landed responses.

    Each watch line asks the request its classification makes; the newest
    usable response with exactly those parameters answers it, and each of
    its records becomes one row tagged with the line's context.  Lines
    whose request has no usable response give nothing.
    """
    run = responses.where(F.col("run_id") == run_id)
    period = run_periods(run).first()
    year, month, stamp = (period["ano"], period["mes"], period["stamp"]) if period else ("", "", None)
    lines = watchlist.select(
        "line_seq", "contrato_gestao", "secretaria",
        budget_key(*[F.col(c) for c in LINE_CODES]).alias("dotacao"),
        (F.coalesce(F.col("dotacao_exclusiva"), F.lit(0)) != 0).alias("dotacao_exclusiva"),
        params_key(budget_request_params(year, month)).alias("_pk"), F.lit(run_id).alias("run_id"))
    elements = materialized(explode_elements(_answered(lines, run, "despesas"), ["line_seq", "contrato_gestao", "secretaria",
                                                        "dotacao", "dotacao_exclusiva"]))
    extras = discover_fields(elements)
    records = parse_records(elements, BUDGET_RECORD, extras)
    snap = records.withColumns({
        "saldo_dotacao": budget_balance(records),
        "data_hora_extracao": F.lit(stamp).cast("string"),
        "row_seq": _row_order("line_seq"),
    }).drop("line_seq", "pos")
    return order_columns(snap, BUDGET_SNAPSHOT_COLUMNS)


def build_commitment_snapshot(watchlist: DataFrame, responses: DataFrame,
                              run_id: str) -> DataFrame:
    """Commitment item snapshot of one run from its landed pages.

    Adds the eight-part budget key, masks the case number, widens the
    attachments into ``anexo_<key>`` columns (keys discovered in the run)
    and looks up the acronym.
    """
    run = responses.where(F.col("run_id") == run_id)
    period = run_periods(run).first()
    stamp = period["stamp"] if period else None
    elements = materialized(commitment_elements(run))
    records = parse_records(elements, COMMITMENT_RECORD, discover_fields(elements), money_prefix="val")
    codes = [F.col(c) for c in ("codOrgao", "codUnidade", "codFuncao", "codSubFuncao",
                                "codPrograma", "codProjetoAtividade", "codCategoria",
                                "codGrupo", "codModalidade", "codElemento", "codFonteRecurso")]
    snap = records.withColumns({
        "dotacao_completa": commitment_budget_key(*codes),
        "codProcesso": mask_process(F.col("codProcesso")),
        "attachments": collapse_attachments(F.col("anexos")),
        "row_seq": _row_order("request_seq"),
    })
    snap = widen_attachments(materialized(snap.drop("anexos")), "attachments")
    snap = attach_acronym(snap, agency_code(F.col("codOrgao")),
                          F.when(F.col("codProjetoAtividade").isNotNull(),
                                 project_code(F.col("codProjetoAtividade"))),
                          build_lookups(watchlist))
    snap = snap.withColumn("data_hora_extracao", F.lit(stamp).cast("string")) \
        .drop("request_seq", "pos", "run_id")
    return order_columns(snap, COMMITMENT_SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- named jobs

def response_triage(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and record count of every landed response."""
    return classify_responses(_landing(spark, root)).select(
        "request_seq", "run_id", "endpoint", "triage", "records")


def run_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests by outcome and records, per run and endpoint."""
    return run_counts(classify_responses(_landing(spark, root)))


def run_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, date and stamp of each landed run in São Paulo time."""
    return run_periods(_landing(spark, root))


def unpack_budget_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed budget records of every usable landed budget response."""
    recs = budget_records(_landing(spark, root))
    return order_columns(recs, ["request_seq", "pos", "run_id", "codOrgao",
                                "codProjetoAtividade", "codFonteRecurso", "valDisponivel",
                                "valSuplementado", "valReduzido", "valCongelado",
                                "valDescongelado", "valReservadoLiquido"])


def unpack_commitment_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed commitment records of the landed pages of each run."""
    recs = commitment_records(_landing(spark, root))
    return order_columns(recs, ["run_id", "request_seq", "pos", "numCpfCnpj", "codEmpenho",
                                "codProcesso", "codOrgao", "codProjetoAtividade",
                                "valTotalEmpenhado", "anexos"])


def unpack_nested_records(spark: SparkSession, root: str) -> DataFrame:
    """Every field of all landed records as its own typed column, those of nested objects too.

    Fields and types are those that the responses hold, so fields that the
    service adds appear by themselves; arrays stay nested.
    """
    responses = classify_responses(_landing(spark, root))
    return flatten_objects(materialized(explode_elements(responses, ["request_seq", "run_id", "endpoint"])), "_element")


def parse_br_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Money fields that arrived as text, read in Brazilian style."""
    c = classify_responses(_landing(spark, root).where(
        F.col("endpoint").isin("despesas", "empenhos")))
    el = explode_elements(c, ["request_seq"])
    fields = F.from_json(F.col("_element"), "map<string,variant>")
    strings = F.map_filter(fields, lambda k, v: k.startswith("val") & (
        F.call_function("schema_of_variant", v) == "STRING"))
    out = el.select("request_seq", "pos", F.explode(strings).alias("field", "_v"))
    text = F.col("_v").cast("string")
    return out.select("request_seq", "pos", "field", text.alias("text"),
                      parse_br_number(text).alias("amount"))


# A plain decimal number written as text.
PLAIN_NUMBER = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per budget record field: values present and whether any reads as a number."""
    el = budget_elements(_landing(spark, root))
    fields = F.from_json(F.col("_element"), "map<string,variant>")
    kv = el.select(F.explode(fields).alias("field", "v"))
    kind = F.call_function("schema_of_variant", F.col("v"))
    numeric_kind = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT",
                                                           "TINYINT", "DOUBLE", "FLOAT")
    text = F.regexp_replace(F.col("v").cast("string"), r"^\s+|\s+$", "")
    numeric = numeric_kind | ((kind == "STRING") & text.rlike(PLAIN_NUMBER))
    present = kind != "VOID"
    return kv.groupBy("field").agg(
        F.count_if(present).alias("values"),
        F.coalesce(F.bool_or(present & numeric), F.lit(False)).alias("numeric"))


def budget_request_table(spark: SparkSession, root: str, year: str = "2026",
                         month: str = "11") -> DataFrame:
    """The budget request each watched line makes."""
    return build_budget_requests(read_table(spark, root, "watchlist"), year, month)


def unanswered_budget_lines(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Watched lines for which a run got no records, why, and whether the run before had them.

    Such a line is missing from the run's snapshot, so it would look removed
    now and new when it returns.
    """
    responses = _landing(spark, root)
    run_id = _run_or_latest(responses, "despesas", run_id)
    run = responses.where(F.col("run_id") == run_id)
    period = run_periods(run).first()
    year, month = (period["ano"], period["mes"]) if period else ("", "")
    answers = (classify_responses(run.where(F.col("endpoint") == "despesas"))
               .groupBy(params_key(F.col("params")).alias("_pk"))
               .agg(F.bool_or(F.col("triage") == "ok").alias("answered"), F.max_by("triage", "request_seq").alias("last"),
                    F.count("*").alias("attempts")))
    stored = read_table(spark, root, "budget_snapshots").select("run_id", "dotacao")
    baseline = stored.where(F.col("run_id") < F.lit(run_id)).agg(F.max("run_id")).first()[0]
    known = stored.where(F.col("run_id") == F.lit(baseline)).select("dotacao", F.lit(True).alias("known")).distinct()
    lines = read_table(spark, root, "watchlist").select(
        "line_seq", budget_key(*[F.col(c) for c in LINE_CODES]).alias("dotacao"),
        params_key(budget_request_params(year, month)).alias("_pk"))
    return (lines.join(answers, "_pk", "left").where(~F.coalesce("answered", F.lit(False))).join(known, "dotacao", "left")
            .select("line_seq", "dotacao", F.coalesce("last", F.lit("not_requested")).alias("reason"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.coalesce("known", F.lit(False)).alias("in_baseline")))


def commitment_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Page requests per run and creditor from the first page-1 response."""
    return build_page_requests(_landing(spark, root))


def commitment_budget_keys(spark: SparkSession, root: str) -> DataFrame:
    """Eight-part budget key of each landed commitment record."""
    r = commitment_records(_landing(spark, root), extras=[])
    codes = [F.col(c) for c in ("codOrgao", "codUnidade", "codFuncao", "codSubFuncao",
                                "codPrograma", "codProjetoAtividade", "codCategoria",
                                "codGrupo", "codModalidade", "codElemento", "codFonteRecurso")]
    return r.select("request_seq", "pos", commitment_budget_key(*codes).alias("dotacao_completa"))


def masked_process_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Case number of each landed commitment record in masked form."""
    r = commitment_records(_landing(spark, root), extras=[])
    return r.select("request_seq", "pos", mask_process(F.col("codProcesso")).alias("codProcesso"))


def commitment_acronyms(spark: SparkSession, root: str) -> DataFrame:
    """Acronym of each landed commitment record, with fallback to the agency."""
    r = commitment_records(_landing(spark, root), extras=[]).select(
        "request_seq", "pos", "codOrgao", "codProjetoAtividade")
    out = attach_acronym(r, agency_code(F.col("codOrgao")),
                         F.when(F.col("codProjetoAtividade").isNotNull(),
                                project_code(F.col("codProjetoAtividade"))),
                         build_lookups(read_table(spark, root, "watchlist")))
    return out.select("request_seq", "pos", "sigla_orgao")


def commitment_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Attachment array of each landed commitment record collapsed to one map."""
    r = commitment_records(_landing(spark, root), extras=[])
    return r.select("request_seq", "pos", collapse_attachments(F.col("anexos")).alias("attachments"))


def attachment_key_census(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the attachment keys widening will create, with record counts."""
    r = commitment_records(_landing(spark, root), extras=[])
    keys = r.select("run_id", F.explode(F.map_keys(collapse_attachments(F.col("anexos")))).alias("k"))
    return keys.groupBy("run_id", F.concat(F.lit("anexo_"), F.col("k")).alias("anexo_column")) \
        .agg(F.count(F.lit(1)).alias("records"))


def _store(spark: SparkSession, store_root: str | None) -> SnapshotStore:
    return SnapshotStore(spark, store_root or work_folder(spark, "snapshots"))


def _stored_or_empty(store: SnapshotStore, dataset: str, run_id: str,
                     like: DataFrame) -> DataFrame:
    out = store.read(dataset, [run_id])
    if out is None:
        return like.where(F.lit(False))
    return order_columns(out.drop("run_id"), like.columns).select(*like.columns)


def budget_snapshot_run(spark: SparkSession, root: str, run_id: str | None = None,
                        store_root: str | None = None) -> DataFrame:
    """Build run R's budget snapshot, publish it as the next baseline, return it.

    R defaults to the newest run with budget responses.  An empty snapshot
    is not published, so the previous baseline stays.
    """
    responses = _landing(spark, root)
    run_id = _run_or_latest(responses, "despesas", run_id)
    snap = build_budget_snapshot(read_table(spark, root, "watchlist"), responses, run_id)
    store = _store(spark, store_root)
    store.write("execucao", run_id, snap)
    return _stored_or_empty(store, "execucao", run_id, snap).drop("row_seq")


def commitment_snapshot_run(spark: SparkSession, root: str, run_id: str | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Build run R's commitment snapshot, publish it as the next baseline, return it."""
    responses = _landing(spark, root)
    run_id = _run_or_latest(responses, "empenhos", run_id)
    snap = build_commitment_snapshot(read_table(spark, root, "watchlist"), responses, run_id)
    store = _store(spark, store_root)
    store.write("empenhos", run_id, snap)
    return _stored_or_empty(store, "empenhos", run_id, snap).drop("row_seq")


# Columns a publication reports back (the stores hold the whole snapshot).
PUBLISHED_COLUMNS = ["contrato_gestao", "dotacao", "dotacao_exclusiva", "valDisponivel",
                     "saldo_dotacao", "data_hora_extracao"]


def publish_snapshots(spark: SparkSession, root: str, run_id: str | None = None,
                      destinations: list[str] | None = None) -> DataFrame:
    """Publish run R's budget snapshot to every destination store.

    The snapshot is computed once and written to the first destination;
    the others copy those files.  All copies become visible once all are
    complete and equal; a later call finishes what an interrupted one began
    to show.  The first destination is the one later runs read their baseline
    from.  Returns the published rows (key columns), read back from there.
    """
    if not destinations:
        base = work_folder(spark, "publish")
        destinations = [f"{base}/primary", f"{base}/mirror"]
    responses = _landing(spark, root)
    run_id = _run_or_latest(responses, "despesas", run_id)
    snap = build_budget_snapshot(read_table(spark, root, "watchlist"), responses, run_id)
    if publish(spark, destinations, "execucao", run_id, snap) == 0:
        return snap.where(F.lit(False)).select(*PUBLISHED_COLUMNS)
    return _stored_or_empty(SnapshotStore(spark, destinations[0]), "execucao", run_id, snap).select(*PUBLISHED_COLUMNS)
