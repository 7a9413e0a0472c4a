"""How budget lines, contracts and payables developed over the stored runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.codes import digits_only, normalize_code
from vigia.functions.money import MONEY
from vigia.functions.text import strip_ws
from vigia.operators.frames import format_money_columns, keep_last
from vigia.operators.lookup import acronym_lookups, attach_acronym_from_key
from vigia.operators.records import BUDGET_MEASURES
from vigia.operators.runs import stored_runs
from vigia.plans.budget import ADDED, MODIFIED, budget_balance
from vigia.plans.reconciliation import answered_creditors, payables_over_time
from vigia.session import work_folder
from vigia.sources.store import SnapshotStore
from vigia.sources.tables import read_table

TOTAL = "decimal(28,2)"

# Totals of a contract's position, and the measures they sum up.
POSITION = {"valor_orcado": "valOrcadoAtualizado", "valor_disponivel": "valDisponivel", "valor_empenhado": "valEmpenhadoLiquido",
            "valor_liquidado": "valLiquidado", "valor_pago": "valPagoExercicio", "saldo_dotacao": "saldo"}


def budget_periods(snapshots: DataFrame, runs: list[str]) -> DataFrame:
    """Periods of runs in which a line's flag and measures stayed the same, with the ``runs`` that lack it between them.

    A run without the line neither starts nor ends a period.
    """
    flag = F.coalesce("dotacao_exclusiva", F.lit(False)).alias("dotacao_exclusiva")
    last = keep_last(snapshots.select("run_id", "row_seq", "dotacao", "dotacao_exclusiva", *BUDGET_MEASURES), ["run_id", "dotacao"])
    rows = last.select("dotacao", "run_id", flag, *[F.coalesce(m, F.lit(0)).cast(MONEY).alias(m) for m in BUDGET_MEASURES])
    values = F.struct("dotacao_exclusiva", *BUDGET_MEASURES)
    line = Window.partitionBy("dotacao").orderBy("run_id")
    starts = F.coalesce(F.lag(values).over(line) != values, F.lit(True)).cast("int")
    periods = (rows.withColumn("starts", starts).withColumn("period", F.sum("starts").over(line))
               .groupBy("dotacao", "period").agg(F.array_sort(F.collect_list("run_id")).alias("held"),
                                                 *[F.first(c).alias(c) for c in ("dotacao_exclusiva", *BUDGET_MEASURES)]))
    first, final = F.element_at("held", 1), F.element_at("held", -1)
    known = F.array(*[F.lit(r) for r in sorted(runs)]).cast("array<string>")
    missed = F.array_except(F.filter(known, lambda r: (r > first) & (r < final)), F.col("held"))
    return periods.select("dotacao", first.alias("valid_from"), final.alias("valid_to"), F.size("held").cast("long").alias("runs"),
                          missed.alias("missed"), "dotacao_exclusiva", *BUDGET_MEASURES)


def contract_positions(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Totals of each run's budget lines by contract acronym and exclusivity, repeated lines counted once."""
    measures = [m for m in POSITION.values() if m != "saldo"]
    last = keep_last(snapshots.select("run_id", "row_seq", "dotacao", "dotacao_exclusiva", *measures, "valReservadoLiquido"), ["run_id", "dotacao"])
    lines = attach_acronym_from_key(last.withColumn("saldo", budget_balance(last)), F.col("dotacao"), acronym_lookups(watchlist))
    return (lines.groupBy("run_id", F.upper("sigla_orgao").alias("sigla_orgao"), F.coalesce("dotacao_exclusiva", F.lit(False)).alias("dotacao_exclusiva"))
            .agg(F.count("*").alias("linhas"), *[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL).alias(name) for name, m in POSITION.items()]))


def payable_changes(commitments: DataFrame, responses: DataFrame, year: int) -> DataFrame:
    """New payables, and those whose status changed, by run and creditor.

    A run's baseline for a creditor is the newest earlier run in which the creditor's
    payables could be read as a whole, so a failed request makes nothing look new.
    """
    def process(c: Column) -> Column:
        return F.coalesce(F.translate(c, "./-", ""), F.lit(""))

    keys = ["credor", "nrNLP", "numeroEmpenho", "nrProcesso", "datVencimento", "valCompromisso"]
    held = (payables_over_time(commitments, responses, year)
            .select("run_id", digits_only(F.col("cnpjCpfCredor")).alias("credor"), normalize_code(F.col("nrNLP")).alias("nrNLP"),
                    normalize_code(F.col("numeroEmpenho")).alias("numeroEmpenho"), process(F.col("nrProcesso")).alias("nrProcesso"),
                    "datVencimento", "valCompromisso", F.coalesce(strip_ws(F.col("txtSituacao")), F.lit("")).alias("status"))
            .groupBy("run_id", *keys).agg(F.array_sort(F.collect_set("status")).alias("status")))
    # The place of each run among those in which the creditor was answered.
    own = Window.partitionBy("creditor").orderBy("run_id")
    turns = answered_creditors(commitments, responses, year).select(
        F.col("run_id").alias("of"), F.col("creditor"), F.row_number().over(own).alias("turn"))
    placed = held.join(turns, (F.col("run_id") == F.col("of")) & (F.col("credor") == F.col("creditor")))
    payable = Window.partitionBy(*keys).orderBy("turn")
    before = F.when(F.lag("turn").over(payable) == F.col("turn") - 1, F.lag("status").over(payable))
    return (placed.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("status")))
            .select("run_id", F.when(F.col("before").isNull(), F.lit(ADDED)).otherwise(F.lit(MODIFIED)).alias("tipo_mudanca"), *keys,
                    F.coalesce("before", F.array().cast("array<string>")).alias("situacao_anterior"), F.col("status").alias("situacao_atual")))


# ---------------------------------------------------------------- named jobs

def budget_line_periods(spark: SparkSession, root: str) -> DataFrame:
    """The history of every budget line as periods in which nothing changed."""
    snapshots = read_table(spark, root, "budget_snapshots")
    return budget_periods(snapshots, stored_runs(snapshots))


def contract_position_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """How each management contract's budget stands in every stored run.

    The newest run's rows are also written as a sheet for readers, with money as
    Brazilian text in all columns named as money.
    """
    snapshots = read_table(spark, root, "budget_snapshots")
    positions, runs = contract_positions(snapshots, read_table(spark, root, "watchlist")), stored_runs(snapshots)
    if runs:
        sheet = positions.where(F.col("run_id") == runs[-1]).orderBy("sigla_orgao", "dotacao_exclusiva").coalesce(1)
        SnapshotStore(spark, out_root or work_folder(spark, "sheets"), key="run").write("posicao_contratos", runs[-1], format_money_columns(sheet))
    return positions


def payable_change_history(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Which payables of the monitored creditors are new in each run, and which changed status."""
    commitments = read_table(spark, root, "commitment_snapshots").select("run_id", "numCpfCnpj")
    responses = read_table(spark, root, "payment_responses").where(F.col("run_id").isin(stored_runs(commitments)))
    return payable_changes(commitments, responses, year)
