"""Budget execution snapshots: keep-last, normalisation, diffs and reports.

The change report answers: which exclusive budget lines changed since the
last run, and why?  A line new in the current run C is ``ADICIONADA``; a
line present in C and in the previous run P is ``MODIFICADA`` when its
available amount or one of its four drivers (supplemented, reduced, frozen,
unfrozen) moved.  Only lines whose current row is flagged exclusive are
reported, and removed lines are not reported.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import budget_key
from vigia.functions.dates import run_id_stamp, to_day_first_stamp
from vigia.functions.money import MONEY, amount_or_zero, format_brl
from vigia.functions.text import clean_text
from vigia.operators.frames import keep_last, order_columns
from vigia.operators.lookup import acronym_lookups as build_lookups
from vigia.operators.lookup import AcronymLookups, attach_acronym_from_key
from vigia.operators.records import BUDGET_MEASURES
from vigia.operators.runs import (align_runs, current_pair, first_values, history_pairs, key_churn,
                                  stored_runs)
from vigia.sources.tables import read_table

# Measures whose change is reported: the available amount and its drivers.
WATCHED_MEASURES = ["valDisponivel", "valSuplementado", "valReduzido",
                    "valCongelado", "valDescongelado"]

# Driver labels of the change explanation, in the order they are listed.
DRIVER_LABELS = [("Suplementado", "valSuplementado"), ("Reduzido", "valReduzido"),
                 ("Congelado", "valCongelado"), ("Descongelado", "valDescongelado")]

# Change kinds and fixed texts of the budget change report.
ADDED = "ADICIONADA"
MODIFIED = "MODIFICADA"
ADDED_DETAIL = "Nova dotação adicionada à base"
ONLY_AVAILABLE = "Apenas Disponível alterado"
REPORT_FIELD = "valDisponivel"

REPORT_COLUMNS = ["sigla_orgao", "tipo_mudanca", "dotacao", "dotacao_exclusiva",
                  "campo_alterado", "valor_anterior", "valor_atualizado", "detalhes",
                  "data_hora_extracao"]

# Display labels of the report columns, for spreadsheet-style exports.
REPORT_LABELS = {
    "sigla_orgao": "Sigla Órgão", "tipo_mudanca": "Tipo de Mudança", "dotacao": "Dotação",
    "dotacao_exclusiva": "Dotação Exclusiva", "campo_alterado": "Campo Alterado",
    "valor_anterior": "Valor Anterior", "valor_atualizado": "Valor Atualizado",
    "detalhes": "Detalhes", "data_hora_extracao": "Data/Hora Extração",
}


# ---------------------------------------------------------------- table logic

def normalize_budget(df: DataFrame) -> DataFrame:
    """Normalise budget rows for comparison.

    ``dotacao`` is cleaned text, never null; acronym, department and stamp
    are cleaned with empty as null; measures are never null (0); a null
    exclusivity flag is false.  Other columns pass through.
    """
    cols: dict[str, Column] = {}
    if "dotacao" in df.columns:
        cols["dotacao"] = clean_text(F.col("dotacao"))
    for c in ("contrato_gestao", "secretaria", "data_hora_extracao"):
        if c in df.columns:
            cols[c] = clean_text(F.col(c), empty_as_null=True)
    for m in BUDGET_MEASURES:
        if m in df.columns:
            cols[m] = amount_or_zero(F.col(m))
    if "dotacao_exclusiva" in df.columns:
        cols["dotacao_exclusiva"] = F.coalesce(F.col("dotacao_exclusiva"), F.lit(False))
    return df.withColumns(cols)


def budget_balance(df: DataFrame) -> Column:
    """Free balance: available less net reserved; null when either is null."""
    return (F.col("valDisponivel") - F.col("valReservadoLiquido")).cast("decimal(19,2)")


def align_budget(snapshots: DataFrame, pairs: Mapping[str, str | None]) -> DataFrame:
    """Last row of C and of P per normalised budget line, for each ``{C: P}``."""
    values = ["dotacao_exclusiva", *WATCHED_MEASURES]
    norm = normalize_budget(snapshots.select("run_id", "row_seq", "dotacao", *values))
    return align_runs(norm, {"dotacao": F.col("dotacao")}, values, pairs)


def _changed(m: str) -> Column:
    return F.col(f"cur.{m}") != F.col(f"prev.{m}")


def any_watched_change() -> Column:
    """True when any watched measure differs between ``prev`` and ``cur``."""
    out = F.lit(False)
    for m in WATCHED_MEASURES:
        out = out | _changed(m)
    return out


def change_details() -> Column:
    """Explanation of a change: moved drivers with their absolute difference."""
    parts = [F.when(_changed(m), F.concat(F.lit(f"{label} ("),
                                          format_brl(F.abs(F.col(f"cur.{m}") - F.col(f"prev.{m}"))),
                                          F.lit(")")))
             for label, m in DRIVER_LABELS]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined == "", F.lit(ONLY_AVAILABLE)).otherwise(joined)


def run_stamps(snapshots: DataFrame, runs: list[str]) -> DataFrame:
    """Extraction stamp of each run: its first stamped row, written day-first.

    One row per run of ``runs`` present in ``snapshots`` (so bounded by the
    number of runs); runs without any stamp fall back to the time named by
    the run id.
    """
    firsts = first_values(snapshots.where(F.col("run_id").isin(runs)), "data_hora_extracao", present=True)
    return firsts.select(
        F.col("run_id").alias("_stamp_run"),
        F.coalesce(to_day_first_stamp(F.col("data_hora_extracao")), run_id_stamp(F.col("run_id"))).alias("_stamp"))


def attach_stamp(rows: DataFrame, stamps: DataFrame, out: str = "data_hora_extracao") -> DataFrame:
    """Add each row's run stamp (a join with the one-row-per-run stamp table)."""
    return rows.join(F.broadcast(stamps), rows["run_id"] == stamps["_stamp_run"], "left") \
        .withColumnRenamed("_stamp", out).drop("_stamp_run")


def budget_changes(aligned: DataFrame, lookups: AcronymLookups, stamps: DataFrame) -> DataFrame:
    """Change report rows of aligned budget lines, with ``run_id``."""
    exclusive = F.col("cur.dotacao_exclusiva")
    added = F.col("cur").isNotNull() & F.col("prev").isNull() & exclusive
    modified = F.col("cur").isNotNull() & F.col("prev").isNotNull() & exclusive & any_watched_change()
    rows = aligned.where(added | modified).select(
        F.col("report_run").alias("run_id"),
        F.when(added, F.lit(ADDED)).otherwise(F.lit(MODIFIED)).alias("tipo_mudanca"),
        F.col("dotacao"),
        exclusive.alias("dotacao_exclusiva"),
        F.lit(REPORT_FIELD).alias("campo_alterado"),
        format_brl(F.when(added, F.lit(0).cast(MONEY))
                   .otherwise(F.col(f"prev.{REPORT_FIELD}"))).alias("valor_anterior"),
        format_brl(F.col(f"cur.{REPORT_FIELD}")).alias("valor_atualizado"),
        F.when(added, F.lit(ADDED_DETAIL)).otherwise(change_details()).alias("detalhes"),
    )
    rows = attach_acronym_from_key(rows, F.col("dotacao"), lookups)
    rows = attach_stamp(rows, stamps)
    return order_columns(rows, ["run_id", *REPORT_COLUMNS])


def change_report(snapshots: DataFrame, watchlist: DataFrame,
                  pairs: Mapping[str, str | None]) -> DataFrame:
    """Budget change rows for every ``{C: P}`` of ``pairs``."""
    aligned = align_budget(snapshots, pairs)
    stamps = run_stamps(snapshots, sorted(pairs))
    return budget_changes(aligned, build_lookups(watchlist), stamps)


# ---------------------------------------------------------------- named jobs

def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "budget_snapshots")


def latest_budget_rows(spark: SparkSession, root: str) -> DataFrame:
    """Last stored row per run and budget line (repeated lines are replaced)."""
    df = _snapshots(spark, root).select("run_id", "dotacao", "row_seq", "valDisponivel",
                                        "dotacao_exclusiva")
    return keep_last(df, ["run_id", "dotacao"])


def normalized_budget_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stored budget rows normalised for comparison."""
    df = _snapshots(spark, root)
    return normalize_budget(df).select(
        "row_seq", "run_id", "dotacao", "contrato_gestao", "secretaria", "data_hora_extracao",
        "dotacao_exclusiva", "valDisponivel", "valReservadoLiquido")


def _current_alignment(spark: SparkSession, root: str, current: str | None) -> DataFrame:
    df = _snapshots(spark, root)
    return align_budget(df, current_pair(stored_runs(df), current))


def aligned_budget_lines(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Previous and current watched measures of lines present in both runs."""
    a = _current_alignment(spark, root, current)
    cols = [F.col("dotacao"), F.col("cur.dotacao_exclusiva").alias("exclusive")]
    for m in WATCHED_MEASURES:
        cols += [F.col(f"prev.{m}").alias(f"prev_{m}"), F.col(f"cur.{m}").alias(f"cur_{m}")]
    return a.where(F.col("cur").isNotNull() & F.col("prev").isNotNull()).select(*cols)


def budget_lines_added(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Exclusive lines of the current run that the previous run lacked."""
    a = _current_alignment(spark, root, current)
    return a.where(F.col("cur").isNotNull() & F.col("prev").isNull()
                   & F.col("cur.dotacao_exclusiva")) \
        .select("dotacao", F.col("cur.valDisponivel").alias("val_disponivel"))


def budget_lines_modified(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Exclusive lines whose available amount or a driver changed, explained."""
    a = _current_alignment(spark, root, current)
    return a.where(F.col("cur").isNotNull() & F.col("prev").isNotNull()
                   & F.col("cur.dotacao_exclusiva") & any_watched_change()) \
        .select("dotacao", F.col("prev.valDisponivel").alias("prev_disponivel"),
                F.col("cur.valDisponivel").alias("cur_disponivel"),
                change_details().alias("detalhes"))


def change_details_job(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Explanation of every changed line present in both runs, any flag."""
    a = _current_alignment(spark, root, current)
    return a.where(F.col("cur").isNotNull() & F.col("prev").isNotNull() & any_watched_change()) \
        .select("dotacao", change_details().alias("detalhes"))


def budget_measure_changes(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Which watched measures changed, per line present in both runs."""
    a = _current_alignment(spark, root, current)
    return a.where(F.col("cur").isNotNull() & F.col("prev").isNotNull() & any_watched_change()) \
        .select("dotacao", *[_changed(m).alias(f"changed_{m}") for m in WATCHED_MEASURES])


def budget_key_churn(spark: SparkSession, root: str) -> DataFrame:
    """Lines added, kept and removed between each stored run and the one before."""
    df = _snapshots(spark, root)
    pairs = history_pairs(stored_runs(df))
    aligned = align_runs(df.select("run_id", "row_seq", "dotacao", "dotacao_exclusiva"),
                         {"dotacao": F.col("dotacao")}, ["dotacao_exclusiva"], pairs)
    exclusive_added = (F.col("cur").isNotNull() & F.col("prev").isNull()
                       & F.coalesce(F.col("cur.dotacao_exclusiva"), F.lit(False)))
    return key_churn(aligned, pairs, {"exclusive_added": exclusive_added})


def budget_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Free balance of each stored budget row."""
    df = _snapshots(spark, root)
    return df.select("row_seq", "run_id", "dotacao", budget_balance(df).alias("saldo_dotacao"))


def acronym_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The two acronym lookups of the watch list."""
    return build_lookups(read_table(spark, root, "watchlist")).table


def budget_line_acronyms(spark: SparkSession, root: str) -> DataFrame:
    """Acronym of every distinct stored budget line key."""
    keys = _snapshots(spark, root).select("dotacao").distinct()
    lookups = build_lookups(read_table(spark, root, "watchlist"))
    return attach_acronym_from_key(keys, F.col("dotacao"), lookups)


def current_report(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """The budget change rows of the current run against the previous one, unordered."""
    df = _snapshots(spark, root)
    pairs = current_pair(stored_runs(df), current)
    return change_report(df, read_table(spark, root, "watchlist"), pairs).select(*REPORT_COLUMNS)


def budget_change_report(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Which exclusive budget lines changed since the last run, and why.

    C is ``current`` (default the newest stored run) and P the stored run
    before it; additions come first, then modifications, each by line.
    """
    kind_order = F.when(F.col("tipo_mudanca") == ADDED, 0).otherwise(1)
    return current_report(spark, root, current).orderBy(kind_order, "dotacao")


def budget_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The budget change report of every stored run against the run before it."""
    df = _snapshots(spark, root)
    pairs = history_pairs(stored_runs(df))
    return change_report(df, read_table(spark, root, "watchlist"), pairs) \
        .select("run_id", *REPORT_COLUMNS)


def money_display(spark: SparkSession, root: str) -> DataFrame:
    """Available amount of each stored row in Brazilian display form."""
    return _snapshots(spark, root).select(
        "row_seq", format_brl(F.col("valDisponivel")).alias("disponivel_text"))


def budget_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Eleven-segment budget key of each watched line."""
    w = read_table(spark, root, "watchlist")
    return w.select("line_seq", budget_key(*[F.col(c) for c in (
        "orgao", "uo", "funcao", "subfuncao", "programa", "proj_ativ", "despesa",
        "fonte", "referencia", "destinacao", "vinculacao")]).alias("dotacao"))


def latest_budget_baseline(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """Stored rows of the newest run before ``before`` (default: after all runs)."""
    df = _snapshots(spark, root)
    runs = stored_runs(df)
    if before is None:
        base = max(runs) if runs else None
    else:
        earlier = [r for r in runs if r < before]
        base = max(earlier) if earlier else None
    cols = ["run_id", "row_seq", "dotacao", "valDisponivel"]
    if base is None:
        return df.select(*cols).where(F.lit(False))
    return df.where(F.col("run_id") == base).select(*cols)
