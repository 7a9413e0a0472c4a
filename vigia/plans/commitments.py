"""Commitment item snapshots: item keys, keep-last, diffs and reports.

A commitment has one or more items, one per budget key; the item key is the
cleaned commitment code joined to the trimmed budget key, so ``'123.0'`` and
``'123'`` name the same item.  The change report lists every new item (with
its total committed amount) and, for items in both runs, one row per money
field that changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import commitment_code, item_key, unmask_process
from vigia.functions.money import MONEY, amount_or_zero, format_brl
from vigia.functions.text import clean_text
from vigia.operators.frames import keep_last, order_columns
from vigia.operators.lookup import acronym_lookups as build_lookups
from vigia.operators.lookup import attach_acronym_from_key
from vigia.operators.runs import (align_runs, current_pair, history_pairs, key_churn,
                                  stored_runs)
from vigia.operators.sizing import broadcast_if_small
from vigia.plans.budget import attach_stamp, run_stamps
from vigia.session import materialized
from vigia.sources.tables import read_table

# A new item is reported under this field, carrying the total committed amount.
ADDED_FIELD = "valEmpenhadoLiquido"
ADDED_SOURCE = "valTotalEmpenhado"

# Descriptive fields carried into the report from the current row.
DESCRIPTIVE = ["codEmpenho", "dotacao_completa", "codProcesso", "numeroOriginalContrato"]

REPORT_COLUMNS = ["sigla_orgao", "processo_sei", "dotacao", "cod_empenho", "numero_contrato",
                  "campo_alterado", "valor_anterior", "valor_atualizado", "data_hora_extracao"]

# Display labels of the report columns, for spreadsheet-style exports.
REPORT_LABELS = {
    "sigla_orgao": "Sigla Órgão", "processo_sei": "Processo SEI", "dotacao": "Dotação",
    "cod_empenho": "Código do Empenho", "numero_contrato": "Número do Contrato",
    "campo_alterado": "Campo Alterado", "valor_anterior": "Valor Anterior",
    "valor_atualizado": "Valor Atualizado", "data_hora_extracao": "Data/Hora Extração",
}


def measure_columns(df: DataFrame, prefix: str = "val") -> list[str]:
    """Money fields compared between runs: names starting with ``val``."""
    return [c for c in df.columns if c.startswith(prefix)]


def comparable_measures(prev: DataFrame, cur: DataFrame, prefix: str = "val") -> list[str]:
    """Measures present on both sides; a field on one side only is not a change."""
    other = set(measure_columns(prev, prefix))
    return [c for c in measure_columns(cur, prefix) if c in other]


def with_item_key(df: DataFrame) -> DataFrame:
    """Add ``code`` and ``item_key`` to commitment rows."""
    return df.withColumns({
        "code": commitment_code(F.col("codEmpenho")),
        "item_key": item_key(F.col("codEmpenho"), F.col("dotacao_completa")),
    })


def align_commitments(snapshots: DataFrame, pairs: Mapping[str, str | None],
                      measures: list[str]) -> DataFrame:
    """Last row of C and of P per item key, measures null as 0."""
    norm = snapshots.select(
        "run_id", "row_seq", *DESCRIPTIVE,
        *[amount_or_zero(F.col(m)).alias(m) for m in measures])
    keys = {"item_key": item_key(F.col("codEmpenho"), F.col("dotacao_completa"))}
    return align_runs(norm, keys, [*DESCRIPTIVE, *measures], pairs)


def cell_changes(aligned: DataFrame, measures: list[str]) -> DataFrame:
    """One row per item in both runs and per measure whose value differs."""
    both = aligned.where(F.col("cur").isNotNull() & F.col("prev").isNotNull())
    cells = F.array(*[F.struct(F.lit(m).alias("field"), F.col(f"prev.{m}").alias("prev"),
                               F.col(f"cur.{m}").alias("cur")) for m in measures])
    changed = F.filter(cells, lambda x: x["prev"] != x["cur"])
    return both.select("report_run", "item_key", F.inline(changed))


def align_fingerprints(snapshots: DataFrame, pairs: Mapping[str, str | None],
                       measures: list[str]) -> DataFrame:
    """As `align_commitments`, with numbers only: an item is known by two hashes of its key.

    ``cur.row_seq`` names the row that holds the item's texts.
    """
    key = item_key(F.col("codEmpenho"), F.col("dotacao_completa"))
    norm = snapshots.select("run_id", "row_seq", "codEmpenho", "dotacao_completa",
                            *[amount_or_zero(F.col(m)).alias(m) for m in measures])
    return align_runs(norm, {"item_a": F.xxhash64(key), "item_b": F.xxhash64(F.lit(1), key)},
                      ["row_seq", *measures], pairs)


def changed_cells(aligned: DataFrame, measures: list[str], added_field: str = ADDED_FIELD,
                  added_source: str = ADDED_SOURCE) -> DataFrame:
    """New items and changed money fields of aligned items, each with the number of its current row.

    A new item is reported under ``added_field`` carrying the value of
    ``added_source`` (by default the net committed label with the total
    committed amount).
    """
    def cell(field: str, prev: Column, cur: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), prev.alias("prev"), cur.alias("cur_value"))

    # New items and changed cells come from one pass over the aligned items.
    lines = F.array(cell(added_field, F.lit(0).cast(MONEY), F.col(f"cur.{added_source}")))
    if measures:
        cells = F.array(*[cell(m, F.col(f"prev.{m}"), F.col(f"cur.{m}")) for m in measures])
        changed = F.filter(cells, lambda x: x["prev"] != x["cur_value"])
        lines = F.when(F.col("prev").isNull(), lines).otherwise(changed)
    else:
        lines = F.when(F.col("prev").isNull(), lines)
    return aligned.where(F.col("cur").isNotNull()).select(
        F.col("report_run").alias("run_id"), F.col("cur.row_seq").alias("row_seq"), F.inline(lines))


def change_report(snapshots: DataFrame, watchlist: DataFrame,
                  pairs: Mapping[str, str | None]) -> DataFrame:
    """Commitment change rows for every ``{C: P}`` of ``pairs``, with ``run_id``.

    Items are compared by their numbers; texts are read only for rows that changed.
    """
    measures = measure_columns(snapshots)
    changed = broadcast_if_small(materialized(changed_cells(align_fingerprints(snapshots, pairs, measures), measures)))
    texts = snapshots.where(F.col("run_id").isin(sorted(pairs))).select("run_id", "row_seq", *DESCRIPTIVE)
    # Rows tied on their number are copies.
    found = texts.join(changed, ["run_id", "row_seq"]).dropDuplicates(["run_id", "row_seq", "field"])
    rows = found.select(
        "run_id",
        clean_text(F.col("codProcesso")).alias("processo_sei"),
        clean_text(F.col("dotacao_completa")).alias("dotacao"),
        clean_text(F.col("codEmpenho")).alias("cod_empenho"),
        clean_text(F.col("numeroOriginalContrato")).alias("numero_contrato"),
        F.col("field").alias("campo_alterado"),
        format_brl(F.col("prev")).alias("valor_anterior"),
        format_brl(F.col("cur_value")).alias("valor_atualizado"),
    )
    rows = attach_acronym_from_key(rows, F.col("dotacao"), build_lookups(watchlist))
    rows = attach_stamp(rows, run_stamps(snapshots, sorted(pairs)))
    return order_columns(rows, ["run_id", *REPORT_COLUMNS])


# ---------------------------------------------------------------- named jobs

def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "commitment_snapshots")


def commitment_diff_keys(spark: SparkSession, root: str) -> DataFrame:
    """Item key of every stored commitment row."""
    return with_item_key(_snapshots(spark, root)).select("row_seq", "code", "item_key")


def latest_commitment_items(spark: SparkSession, root: str) -> DataFrame:
    """Last stored row per run and commitment item."""
    df = with_item_key(_snapshots(spark, root)).select(
        "run_id", "item_key", "row_seq", "codEmpenho", "valTotalEmpenhado")
    return keep_last(df, ["run_id", "item_key"])


def _current_alignment(spark: SparkSession, root: str, current: str | None):
    df = _snapshots(spark, root)
    measures = measure_columns(df)
    return align_commitments(df, current_pair(stored_runs(df), current), measures), measures


def commitment_items_added(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Items of the current run that the previous run lacked."""
    a, _ = _current_alignment(spark, root, current)
    return a.where(F.col("cur").isNotNull() & F.col("prev").isNull()).select(
        "item_key", F.col("cur.codEmpenho").alias("cod_empenho"),
        F.col("cur.dotacao_completa").alias("dotacao"),
        F.col(f"cur.{ADDED_SOURCE}").alias("val_total_empenhado"))


def commitment_cell_changes(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """Every changed money field of items in both of the two newest runs."""
    a, measures = _current_alignment(spark, root, current)
    return cell_changes(a, measures).select("item_key", "field", "prev", "cur")


def current_report(spark: SparkSession, root: str, current: str | None = None) -> DataFrame:
    """The commitment change rows of the current run against the previous one, unordered."""
    df = _snapshots(spark, root)
    pairs = current_pair(stored_runs(df), current)
    return change_report(df, read_table(spark, root, "watchlist"), pairs).select(*REPORT_COLUMNS)


def commitment_change_report(spark: SparkSession, root: str,
                             current: str | None = None) -> DataFrame:
    """New commitment items and changed money fields since the last run."""
    return current_report(spark, root, current).orderBy("cod_empenho", "dotacao", "campo_alterado")


def commitment_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The commitment change report of every stored run against the run before it."""
    df = _snapshots(spark, root)
    pairs = history_pairs(stored_runs(df))
    return change_report(df, read_table(spark, root, "watchlist"), pairs) \
        .select("run_id", *REPORT_COLUMNS)


def commitment_key_churn(spark: SparkSession, root: str) -> DataFrame:
    """Items added, kept and removed between each stored run and the one before."""
    df = _snapshots(spark, root)
    pairs = history_pairs(stored_runs(df))
    aligned = align_runs(df.select("run_id", "row_seq", "codEmpenho", "dotacao_completa"),
                         {"item_key": item_key(F.col("codEmpenho"), F.col("dotacao_completa"))},
                         ["row_seq"], pairs)
    return key_churn(aligned, pairs)


def approx_commitments_per_creditor(spark: SparkSession, root: str,
                                    lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct commitment codes per run and creditor.

    A HyperLogLog sketch (DataSketches) per group, merged map-side, so the
    hot creditor costs one bounded sketch per task rather than a shuffle of
    its rows.  Small groups are held as exact coupon lists inside the
    sketch, so their estimates are exact in practice; large groups have a
    relative standard error of about 1.04 / sqrt(2 ** lg_config_k).
    """
    df = _snapshots(spark, root)
    # The sketch skips empty strings; a fixed prefix keeps the empty code (a
    # null or blank codEmpenho) countable without merging any two codes.
    code = F.concat(F.lit("#"), commitment_code(F.col("codEmpenho")))
    sketch = F.hll_sketch_agg(code, lg_config_k)
    return df.groupBy("run_id", "numCpfCnpj").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("commitments"))


def unmasked_process_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Case numbers without their mask, for matching against payables."""
    return _snapshots(spark, root).select(
        "row_seq", unmask_process(F.col("codProcesso")).alias("nr_processo"))
