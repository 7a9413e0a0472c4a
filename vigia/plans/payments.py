"""Payment chain: commitments to settlements to payables.

Codes that passed through number formats are repaired before matching
(``'00123'`` and ``'123.0'`` are ``'123'``).  Payables are gathered by four
paths, all limited to the monitored creditors and the run year: the whole
creditor, the settlement number, the commitment number and the unmasked
case number.  Every path is a semi join, so a
commitment with several items never multiplies its matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import digits_only, normalize_code, unmask_process
from vigia.functions.text import strip_ws
from vigia.operators.frames import distinct_rows
from vigia.operators.runs import stored_runs
from vigia.operators.sizing import broadcast_if_small
from vigia.session import work_folder
from vigia.sources.tables import read_table

PAYABLE_COLUMNS = ["nrNLP", "numeroEmpenho", "nrProcesso", "cnpjCpfCredor", "anoEmpenho",
                   "datVencimento", "valCompromisso", "txtSituacao"]

# The four ways payables are gathered.
PATHS = ("creditor", "settlement", "commitment", "process")

# Company code of the settlements that count.
COMPANY = "01"


def current_commitments(snapshots: DataFrame, run_id: str | None = None) -> DataFrame:
    """Rows of run ``run_id`` (default the newest) of the commitment snapshots."""
    if run_id is None:
        runs = stored_runs(snapshots)
        run_id = max(runs) if runs else None
    return snapshots.where(F.col("run_id") == F.lit(run_id))


def commitment_keys(commitments: DataFrame) -> DataFrame:
    """Repaired commitment codes (non-null) as ``code``, repeats kept.

    Semi joins need no distinct keys, and Spark can split a very common one
    only if no aggregation stands before the join.
    """
    return commitments.where(F.col("codEmpenho").isNotNull()) \
        .select(normalize_code(F.col("codEmpenho")).alias("code"))


def creditor_keys(commitments: DataFrame) -> DataFrame:
    """Distinct monitored creditors as digits."""
    return commitments.where(F.col("numCpfCnpj").isNotNull()) \
        .select(digits_only(F.col("numCpfCnpj")).alias("creditor")).distinct()


def process_keys(commitments: DataFrame) -> DataFrame:
    """Unmasked case numbers (non-null) as ``process``, repeats kept."""
    return commitments.where(F.col("codProcesso").isNotNull()) \
        .select(unmask_process(F.col("codProcesso")).alias("process"))


def settlements_for(commitments: DataFrame, settlements: DataFrame, year: int,
                    distinct_keys: bool = True) -> DataFrame:
    """Settlements of the commitments for ``year`` and company 01, rows unchanged.

    By default each feed row appears once (a semi join on the distinct
    codes).  ``distinct_keys=False`` repeats a settlement once per commitment
    row carrying its code, as one request per commitment row would.
    """
    scoped = settlements.where((F.col("anoEmpenho") == year)
                               & (strip_ws(F.col("codEmpresa")) == COMPANY))
    match = normalize_code(F.col("codEmpenho")) == F.col("code")
    if distinct_keys:
        return scoped.join(commitment_keys(commitments), match, "left_semi")
    per_row = commitments.where(F.col("codEmpenho").isNotNull()) \
        .select(normalize_code(F.col("codEmpenho")).alias("code"))
    return scoped.join(per_row, match, "inner").select(*scoped.columns)


def qualifying_payables(commitments: DataFrame, payables: DataFrame, year: int) -> DataFrame:
    """Payables of the monitored creditors for ``year``, rows unchanged."""
    creditors = broadcast_if_small(creditor_keys(commitments))
    scoped = payables.where(F.col("anoEmpenho") == year)
    return scoped.join(creditors, digits_only(F.col("cnpjCpfCredor")) == F.col("creditor"),
                       "left_semi")


def payables_by_path(commitments: DataFrame, settlements: DataFrame, payables: DataFrame,
                     year: int, path: str) -> DataFrame:
    """Payables gathered by one path, repeated feed rows kept."""
    q = qualifying_payables(commitments, payables, year)
    if path == "creditor":
        return q
    if path == "settlement":
        found = settlements_for(commitments, settlements, year)
        keys = found.where(F.col("codLiquidacao").isNotNull()) \
            .select(normalize_code(F.col("codLiquidacao")).alias("nlp"))
        return q.where(F.col("nrNLP").isNotNull()).join(
            keys, normalize_code(F.col("nrNLP")) == F.col("nlp"), "left_semi")
    if path == "commitment":
        return q.where(F.col("numeroEmpenho").isNotNull()).join(
            commitment_keys(commitments),
            normalize_code(F.col("numeroEmpenho")) == F.col("code"), "left_semi")
    if path == "process":
        return q.where(F.col("nrProcesso").isNotNull()).join(
            process_keys(commitments),
            unmask_process(F.col("nrProcesso")) == F.col("process"), "left_semi")
    raise ValueError(f"unknown payables path {path!r}")


def payables_for(commitments: DataFrame, settlements: DataFrame, payables: DataFrame,
                 year: int, paths: Sequence[str] = PATHS) -> DataFrame:
    """Distinct payables gathered by ``paths`` (nulls compare equal).

    Every path is limited to the creditors' payables of the year, so when
    the creditor path is included the other paths add nothing and are not
    evaluated.
    """
    unknown = [p for p in paths if p not in PATHS]
    if unknown:
        raise ValueError(f"unknown payables paths {unknown}")
    if "creditor" in paths:
        gathered = qualifying_payables(commitments, payables, year)
    elif paths:
        parts = [payables_by_path(commitments, settlements, payables, year, p) for p in paths]
        gathered = parts[0]
        for p in parts[1:]:
            gathered = gathered.unionByName(p)
    else:
        gathered = payables.where(F.lit(False))
    return distinct_rows(gathered.select(*PAYABLE_COLUMNS))


def request_keys(commitments: DataFrame) -> DataFrame:
    """Distinct repaired codes, creditors and case numbers that requests are made of."""
    return commitments.select(normalize_code(F.col("codEmpenho")).alias("code"), digits_only(F.col("numCpfCnpj")).alias("creditor"),
                              unmask_process(F.col("codProcesso")).alias("process")).distinct()


def _present(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) != ""


def _params(**values) -> Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), v if isinstance(v, Column) else F.lit(v))])


def settlements_asked(keys: DataFrame, year: int) -> DataFrame:
    """One ``liquidacoes`` request per commitment code."""
    return (keys.select(F.lit("commitment_settlements").alias("path"), F.lit("").alias("creditor"), F.col("code").alias("value"))
            .where(_present("value")).distinct()
            .select("*", F.lit("liquidacoes").alias("endpoint"),
                    _params(codEmpenho=F.col("value"), anoEmpenho=str(year), codEmpresa=COMPANY).alias("params")))


def payables_asked(keys: DataFrame, settlements: DataFrame, year: int) -> DataFrame:
    """``CompromissosPagar`` requests by creditor, settlement, commitment and case number.

    ``settlements`` holds each settlement's commitment ``code`` and number ``nlp``.
    """
    own = keys.where(_present("creditor"))
    values = {"creditor": own.select("creditor", F.col("creditor").alias("value")),
              "settlement": own.select("creditor", "code").distinct().join(settlements.distinct(), "code")
              .select("creditor", F.col("nlp").alias("value")),
              "commitment": own.select("creditor", F.col("code").alias("value")),
              "process": own.select("creditor", F.col("process").alias("value"))}
    named = {"settlement": "nrNLP", "commitment": "numeroEmpenho", "process": "nrProcesso"}
    parts = []
    for path, of in values.items():
        asked = {p: F.col("value") if p == named.get(path) else F.lit("") for p in named.values()}
        parts.append(of.where(_present("value")).distinct()
                     .select(F.lit(path).alias("path"), "creditor", "value", F.lit("CompromissosPagar").alias("endpoint"),
                             _params(anoEmpenho=str(year), cnpjCpfCredor=F.col("creditor"), **asked).alias("params")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- named jobs

def _inputs(spark: SparkSession, root: str, run_id: str | None):
    commitments = current_commitments(read_table(spark, root, "commitment_snapshots"), run_id)
    return (commitments, read_table(spark, root, "settlement_feed"),
            read_table(spark, root, "payable_feed"))


def normalized_codes(spark: SparkSession, root: str) -> DataFrame:
    """Repaired form of every distinct settlement and commitment code of the feed."""
    s = read_table(spark, root, "settlement_feed")
    raw = s.select(F.col("codEmpenho").alias("raw")).unionByName(
        s.select(F.col("codLiquidacao").alias("raw"))).distinct()
    return raw.select("raw", normalize_code(F.col("raw")).alias("code"))


def commitment_code_keys(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Distinct commitment codes and case numbers of the current commitments."""
    c = current_commitments(read_table(spark, root, "commitment_snapshots"), run_id)
    codes = commitment_keys(c).select(F.lit("commitment").alias("kind"), F.col("code").alias("value"))
    cases = c.where(F.col("codProcesso").isNotNull()).select(
        F.lit("process").alias("kind"), F.col("codProcesso").alias("value"))
    return codes.unionByName(cases).distinct()


def _written(df: DataFrame, name: str, out_root: str | None) -> DataFrame:
    """Write a table, also when it is empty, and return it as written."""
    path = f"{(out_root or work_folder(df.sparkSession, 'payments')).rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settlements_for_commitments(spark: SparkSession, root: str, year: int = 2026,
                                run_id: str | None = None, out_root: str | None = None) -> DataFrame:
    """Write and return the settlements of the current commitments for the run year and company 01."""
    c, s, _ = _inputs(spark, root, run_id)
    return _written(settlements_for(c, s, year), "liquidacoes", out_root)


def _path_job(path: str):
    def job(spark: SparkSession, root: str, year: int = 2026, run_id: str | None = None) -> DataFrame:
        c, s, p = _inputs(spark, root, run_id)
        return payables_by_path(c, s, p, year, path)
    return job


payables_by_creditor = _path_job("creditor")
payables_by_creditor.__doc__ = "Payables path one: every payable of the monitored creditors for the year."
payables_by_settlement = _path_job("settlement")
payables_by_settlement.__doc__ = "Payables path two: payables of a settlement of the current commitments."
payables_by_commitment = _path_job("commitment")
payables_by_commitment.__doc__ = "Payables path three: payables of a current commitment code."
payables_by_process = _path_job("process")
payables_by_process.__doc__ = "Payables path four: payables of a current case number, unmasked."


def payables_for_commitments(spark: SparkSession, root: str, year: int = 2026,
                             run_id: str | None = None,
                             paths: Sequence[str] = PATHS, out_root: str | None = None) -> DataFrame:
    """Write and return the distinct payables of the current commitments by all selected paths."""
    c, s, p = _inputs(spark, root, run_id)
    return _written(payables_for(c, s, p, year, paths), "compromissos", out_root)


def payment_requests(spark: SparkSession, root: str, year: int = 2026, run_id: str | None = None) -> DataFrame:
    """Every distinct settlement and payable request that the current commitments make.

    A commitment asks for its settlements; each creditor for all its payables;
    and each settlement, commitment code and case number for its own, with the
    creditor of the commitment it belongs to.  Blank keys ask nothing.
    """
    c, s, _ = _inputs(spark, root, run_id)
    found = settlements_for(c, s, year).select(normalize_code(F.col("codEmpenho")).alias("code"),
                                               normalize_code(F.col("codLiquidacao")).alias("nlp"))
    rows = request_keys(c)
    return settlements_asked(rows, year).unionByName(payables_asked(rows, found, year))


def distinct_payables(spark: SparkSession, root: str) -> DataFrame:
    """Payable records without whole-row repeats."""
    return distinct_rows(read_table(spark, root, "payable_feed").select(*PAYABLE_COLUMNS))


def payment_chain(spark: SparkSession, root: str, year: int = 2026, run_id: str | None = None,
                  out_root: str | None = None) -> DataFrame:
    """Trace the current commitments to settlements and payables.

    Writes the settlements table first (its codes drive a payables path),
    then the distinct payables, both even when empty, and returns the
    payables as written.
    """
    out = (out_root or work_folder(spark, "payment-chain")).rstrip("/")
    c, s, p = _inputs(spark, root, run_id)
    settlements_for(c, s, year).write.mode("errorifexists").parquet(f"{out}/liquidacoes")
    written = spark.read.parquet(f"{out}/liquidacoes")
    payables_for(c, written, p, year).write.mode("errorifexists").parquet(f"{out}/compromissos")
    return spark.read.parquet(f"{out}/compromissos").select(*PAYABLE_COLUMNS)


# ---------------------------------------------------------------- against the service

# Declared settlement and payable records (fields the chain reads or keeps).
SETTLEMENT_RECORD = [("codLiquidacao", "code"), ("codEmpenho", "code"), ("anoEmpenho", "int"),
                     ("codEmpresa", "code"), ("cnpjCpfCredor", "code"), ("datLiquidacao", "text"),
                     ("valLiquidacao", "money"), ("txtObservacao", "text")]
PAYABLE_RECORD = [("nrNLP", "code"), ("numeroEmpenho", "code"), ("nrProcesso", "code"),
                  ("cnpjCpfCredor", "code"), ("anoEmpenho", "int"), ("datVencimento", "text"),
                  ("valCompromisso", "money"), ("txtSituacao", "text")]


def _records(landed: DataFrame, declared) -> DataFrame:
    from vigia.operators.records import classify_responses, explode_elements, parse_records

    elements = explode_elements(classify_responses(landed), ["request_seq"])
    return parse_records(elements, declared).drop("request_seq", "pos")


def payment_chain_from_service(commitments: DataFrame, transport, creditor: str, year: int,
                               out_root: str, run_id: str = "chain",
                               paths: Sequence[str] = PATHS) -> DataFrame:
    """Trace commitments to settlements and payables by calling the service.

    Each request set is landed once (the landing is what later steps read,
    so task retries cannot call the service twice for a step's input), the
    settlements are written, their numbers drive the settlement path, and
    the distinct payables are written and returned.  A failed creditor-wide
    request makes the chain fail, as it would hide every other path's scope.
    """
    from vigia.sources.fetch import fetch_responses

    spark = commitments.sparkSession
    out = out_root.rstrip("/")
    # The creditor's own request is made even without commitments.
    keys = request_keys(commitments).withColumn("creditor", F.lit(creditor)).unionByName(
        spark.range(1).select(F.lit(None).cast("string").alias("code"), F.lit(creditor).alias("creditor"),
                              F.lit(None).cast("string").alias("process")))
    fetch_responses(settlements_asked(keys, year), transport, run_id) \
        .write.mode("errorifexists").parquet(f"{out}/landing/liquidacoes")
    settlements = _records(spark.read.parquet(f"{out}/landing/liquidacoes"), SETTLEMENT_RECORD)
    settlements.write.mode("errorifexists").parquet(f"{out}/liquidacoes")
    settlements = spark.read.parquet(f"{out}/liquidacoes")
    numbers = settlements.select(normalize_code(F.col("codEmpenho")).alias("code"), normalize_code(F.col("codLiquidacao")).alias("nlp"))
    asked = payables_asked(keys, numbers, year).where(F.col("path").isin(*paths))
    fetch_responses(asked, transport, run_id).write.mode("errorifexists").parquet(f"{out}/landing/compromissos")
    landed = spark.read.parquet(f"{out}/landing/compromissos")
    creditor_call = landed.where((F.col("params")["nrNLP"] == "") & (F.col("params")["numeroEmpenho"] == "")
                                 & (F.col("params")["nrProcesso"] == ""))
    if "creditor" in paths and creditor_call.where(
            (F.col("status") == 200) & F.col("body").isNotNull()).isEmpty():
        raise RuntimeError("the creditor-wide payables request failed")
    payables = distinct_rows(_records(landed, PAYABLE_RECORD).select(*PAYABLE_COLUMNS))
    payables.write.mode("errorifexists").parquet(f"{out}/compromissos")
    return spark.read.parquet(f"{out}/compromissos").select(*PAYABLE_COLUMNS)
