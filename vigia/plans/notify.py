"""Notification: recipients, report freshness, digest and the outbox.

A message goes out only when at least one report is dated today; it
carries a digest of today's change reports and, as attachments, the
snapshots of the fresh reports.  The outbox is a table of ready messages,
one per valid recipient; delivery is left to the mail system.  The digest is the
same for all, so it is stored once, in sections, and each message names its sections
in order (`message_bodies` puts them in).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.dates import parse_report_date
from vigia.functions.text import salutation, strip_ws
from vigia.operators.runs import first_values
from vigia.plans import budget, commitments
from vigia.session import materialized, work_folder
from vigia.sources.tables import read_table

# Report names and the snapshot tables that date them.
REPORT_TABLES = {"execucao": "budget_snapshots", "empenhos": "commitment_snapshots"}

# Defaults for recipients without a name or gender.
DEFAULT_NAME = "Destinatário"
DEFAULT_GENDER = "M"

DEFAULT_TODAY = "17/11/2026"
DEFAULT_SUBJECT = "Relatório Atualizado"

# A digest section has about so many rows at most; longer reports take several.
SECTION_ROWS = 5000

# Digest columns per report, as (label, report column), and section titles.
DIGEST_COLUMNS = {
    "execucao": [("Sigla Órgão", "sigla_orgao"), ("Dotação", "dotacao"),
                 ("Campo Alterado", "campo_alterado"), ("Valor Anterior", "valor_anterior"),
                 ("Valor Atualizado", "valor_atualizado"), ("Detalhes", "detalhes")],
    "empenhos": [("Sigla Órgão", "sigla_orgao"), ("Processo SEI", "processo_sei"),
                 ("Dotação", "dotacao"), ("Campo Alterado", "campo_alterado"),
                 ("Valor Anterior", "valor_anterior"), ("Valor Atualizado", "valor_atualizado")],
}
DIGEST_TITLES = {"execucao": "Mudanças na Execução Orçamentária",
                 "empenhos": "Mudanças nos Empenhos"}


# ---------------------------------------------------------------- table logic

def clean_recipients(recipients: DataFrame) -> DataFrame:
    """Recipients with a plausible address, trimmed, with default name and gender."""
    email = strip_ws(F.col("email"))
    nome = strip_ws(F.col("nome"))
    genero = F.upper(strip_ws(F.col("genero")))
    return recipients.where(email.contains("@")).select(
        "row_no", email.alias("email"),
        F.coalesce(F.nullif(nome, F.lit("")), F.lit(DEFAULT_NAME)).alias("nome"),
        F.coalesce(F.nullif(genero, F.lit("")), F.lit(DEFAULT_GENDER)).alias("genero"))


def report_dates(snapshots: DataFrame, report: str) -> DataFrame:
    """Date of each run of a report from the stamp of its first row."""
    first = first_values(snapshots, "data_hora_extracao").withColumnRenamed("data_hora_extracao", "stamp")
    return first.select(F.lit(report).alias("report"), "run_id", "stamp",
                        parse_report_date(F.col("stamp")).alias("report_date"))


def freshness(tables: dict[str, DataFrame], today: str) -> DataFrame:
    """Freshness of each report: fresh, stale, undated or missing."""
    parts = []
    for report, df in tables.items():
        latest = df.select(F.max("run_id").alias("latest_run"))
        # Only the newest run is dated; the filter reaches the scan.
        newest = latest.first()[0]
        dated = report_dates(df.where(F.col("run_id") == F.lit(newest)), report).select(
            F.col("run_id").alias("latest_run"), "report_date")
        parts.append(latest.join(dated, "latest_run", "left")
                     .select(F.lit(report).alias("report"), "latest_run", "report_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    state = (F.when(F.col("latest_run").isNull(), F.lit("missing"))
             .when(F.col("report_date").isNull(), F.lit("undated"))
             .when(F.col("report_date") == today, F.lit("fresh"))
             .otherwise(F.lit("stale")))
    return out.withColumn("freshness", state)


def gate(valid: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row: recipient count, fresh report names (sorted) and whether to send."""
    counts = valid.agg(F.count(F.lit(1)).alias("recipients"),
                       F.lit(None).cast("array<string>").alias("attachments"))
    names = fresh.agg(F.lit(None).cast("long").alias("recipients"),
                      F.array_sort(F.collect_list(
                          F.when(F.col("freshness") == "fresh", F.col("report")))).alias("attachments"))
    both = counts.unionByName(names).agg(
        F.max("recipients").alias("recipients"), F.max("attachments").alias("attachments"))
    return both.withColumn("proceed", (F.col("recipients") > 0) & (F.size("attachments") > 0))


def html_escape(c: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for HTML text."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def digest_rows(budget_report: DataFrame, commitment_report: DataFrame) -> DataFrame:
    """Both change reports in the display columns of the digest (nulls as '')."""
    def shown(df, report):
        present = {c for _, c in DIGEST_COLUMNS[report]}
        cols = ["sigla_orgao", "processo_sei", "dotacao", "campo_alterado",
                "valor_anterior", "valor_atualizado", "detalhes"]
        return df.select(F.lit(report).alias("report"), *[
            (F.coalesce(F.col(c), F.lit("")) if c in present else F.lit("")).alias(c)
            for c in cols])
    return shown(budget_report, "execucao").unionByName(shown(commitment_report, "empenhos"))


def render_digest(rows: DataFrame, fresh_reports: DataFrame) -> DataFrame:
    """HTML sections of the fresh reports, budget first, with every row of each report.

    A report of more than ``SECTION_ROWS`` rows takes several sections, numbered
    by ``part`` of ``parts``, so that no value holds a whole long report.  The
    rows of an acronym stay together as far as they fit.
    """
    whole = Window.partitionBy("report")
    sizes = rows.groupBy("report", "sigla_orgao").agg(F.count(F.lit(1)).alias("n")).select(
        "report", "sigla_orgao", "n", F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("sigla_orgao")) - F.col("n")).alias("before"))
    parts = F.ceil(F.col("total") / SECTION_ROWS)
    place = F.col("before") + F.pmod(F.xxhash64("row_key"), F.col("n"))
    rows = rows.withColumn("row_key", F.monotonically_increasing_id()).join(
        F.broadcast(sizes), ["report", "sigla_orgao"]).withColumns({
            "parts": parts, "part": F.floor(place * parts / F.col("total")) + 1})
    sections = []
    for order, report in enumerate(["execucao", "empenhos"]):
        cols = DIGEST_COLUMNS[report]
        r = rows.where(F.col("report") == report).join(
            fresh_reports.where(F.col("freshness") == "fresh").select("report"), "report", "left_semi")
        cells = F.concat(*[F.concat(F.lit("<td>"), html_escape(F.col(c)), F.lit("</td>"))
                           for _, c in cols])
        keyed = r.select(F.concat(F.lit("<tr>"), cells, F.lit("</tr>")).alias("tr"),
                         "dotacao", "campo_alterado", "sigla_orgao", "part", "parts", "total")
        section = keyed.groupBy("part", "parts", "total").agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("dotacao", "campo_alterado", "sigla_orgao", "tr"))),
            lambda x: x["tr"]), "").alias("trs"))
        number = F.when(F.col("parts") > 1, F.format_string(" (%d/%d)", "part", "parts")).otherwise("")
        header = "".join(f"<th>{label}</th>" for label, _ in cols)
        sections.append(section.select(
            F.lit(order).alias("section"), F.lit(report).alias("report"), "part", "parts",
            F.col("total").alias("rows_total"),
            F.concat(F.lit(f"<h3>{DIGEST_TITLES[report]}"), number, F.lit(f"</h3><table><thead><tr>{header}"
                           "</tr></thead><tbody>"), F.col("trs"),
                     F.lit("</tbody></table>")).alias("html")))
    out = sections[0].unionByName(sections[1])
    return out


def store_sections(sections: DataFrame, path: str) -> DataFrame:
    """Write the sections of a digest, each under a hash of its content, and return them as written."""
    sections.withColumn("section_id", F.sha2("html", 256)).write.mode("errorifexists").parquet(path)
    return sections.sparkSession.read.parquet(path)


def message_bodies(messages: DataFrame, sections: DataFrame) -> DataFrame:
    """The text of each message, piece by piece: ``row_no``, ``place`` (from 0) and ``html``.

    A mail system reads them in order, so no message has to be held as one value.
    """
    named = messages.select("row_no", F.posexplode("digest_sections").alias("place", "section_id"))
    return named.join(sections.select("section_id", "html").dropDuplicates(["section_id"]), "section_id").select("row_no", "place", "html")


# ---------------------------------------------------------------- named jobs

def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {r: read_table(spark, root, t) for r, t in REPORT_TABLES.items()}


def valid_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Recipients with a plausible address, cleaned."""
    return clean_recipients(read_table(spark, root, "recipients"))


def recipient_salutations(spark: SparkSession, root: str) -> DataFrame:
    """Gendered greeting of each valid recipient."""
    return valid_recipients(spark, root).select("row_no", salutation(F.col("genero")).alias("salutation"))


def run_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date of every stored run of both reports, from its first row's stamp."""
    t = _tables(spark, root)
    return report_dates(t["execucao"], "execucao").unionByName(report_dates(t["empenhos"], "empenhos"))


def report_freshness(spark: SparkSession, root: str, today: str = DEFAULT_TODAY) -> DataFrame:
    """Whether each report's newest run is dated today."""
    return freshness(_tables(spark, root), today)


def delivery_gate(spark: SparkSession, root: str, today: str = DEFAULT_TODAY) -> DataFrame:
    """Whether today's notification goes out, and with which attachments."""
    return gate(valid_recipients(spark, root), report_freshness(spark, root, today))


def _reports(spark: SparkSession, root: str, names) -> DataFrame:
    empty_budget = budget.current_report(spark, root) if "execucao" in names else None
    empty_commit = commitments.current_report(spark, root) if "empenhos" in names else None
    if empty_budget is None:
        empty_budget = spark.createDataFrame([], ", ".join(
            f"{c} {'boolean' if c == 'dotacao_exclusiva' else 'string'}"
            for c in budget.REPORT_COLUMNS))
    if empty_commit is None:
        empty_commit = spark.createDataFrame([], ", ".join(
            f"{c} string" for c in commitments.REPORT_COLUMNS))
    return digest_rows(empty_budget, empty_commit)


def _materialized_reports(spark: SparkSession, root: str, names) -> DataFrame:
    """Digest rows of the named reports, computed once and checkpointed.

    The digest reads them several times (row totals, shown rows), so the
    lineage is cut in the shared checkpoint folder.
    """
    return materialized(_reports(spark, root, names))


def _fresh_names(fresh: DataFrame) -> list[str]:
    """Names of the fresh reports (one small aggregate over two rows)."""
    return sorted(r["report"] for r in fresh.where(F.col("freshness") == "fresh").collect())


def change_digest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both change reports in the six display columns of the digest."""
    return _reports(spark, root, ["execucao", "empenhos"])


def change_digest_html(spark: SparkSession, root: str, today: str = DEFAULT_TODAY) -> DataFrame:
    """HTML sections of today's fresh change reports, budget first.

    Freshness is decided first; only fresh reports are computed.
    """
    fresh = report_freshness(spark, root, today)
    sections = render_digest(_materialized_reports(spark, root, _fresh_names(fresh)), fresh)
    return sections.withColumn("has_changes", F.col("rows_total") > 0)


def addressed_messages(spark: SparkSession, root: str, today: str = DEFAULT_TODAY,
                       subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """One addressed message per valid recipient when the gate allows."""
    valid = valid_recipients(spark, root)
    return _address(valid, gate(valid, report_freshness(spark, root, today)), today, subject)


def _address(valid: DataFrame, gate_row: DataFrame, today: str, subject: str) -> DataFrame:
    g = gate_row.where(F.col("proceed")).select(F.lit(today).alias("run_date"), "attachments")
    return valid.withColumn("run_date", F.lit(today)).join(F.broadcast(g), "run_date").select(
        "row_no", "run_date", "email", salutation(F.col("genero")).alias("salutation"), "nome",
        F.lit(f"{subject} - {today}").alias("subject"), "attachments")


def notification_outbox(spark: SparkSession, root: str, today: str = DEFAULT_TODAY,
                        subject: str = DEFAULT_SUBJECT, out_root: str | None = None) -> DataFrame:
    """One ready-to-send message per valid recipient, naming the sections of today's digest.

    The sections are stored once below ``digest_path``, so the outbox does not grow
    with the digest.  The gate (one row) is read first: when nothing goes out today the change
    reports are not computed at all.  ``run_id`` (the newest fresh run) lets a
    consumer drop a message already sent for the same run.
    """
    valid = valid_recipients(spark, root)
    fresh = materialized(report_freshness(spark, root, today))
    gate_row = gate(valid, fresh)
    decision = gate_row.first()
    names = list(decision["attachments"] or []) if decision and decision["proceed"] else []
    path, found = f"{(out_root or work_folder(spark, 'digest')).rstrip('/')}/digest_sections", []
    if names:
        stored = store_sections(render_digest(_materialized_reports(spark, root, names), fresh), path)
        # Names only, one for every few thousand changes: budget first, then by part.
        found = [r["section_id"] for r in stored.select("section", "part", "section_id").orderBy("section", "part").collect()]
    latest = max((r["latest_run"] for r in fresh.where(F.col("freshness") == "fresh").collect()), default=None)
    messages = _address(valid, gate_row, today, subject)
    return messages.select(
        "row_no", F.lit(latest).cast("string").alias("run_id"), "run_date", "email", "salutation", "nome", "subject",
        F.array(*map(F.lit, found)).cast("array<string>").alias("digest_sections"), F.lit(path).alias("digest_path"), "attachments")
