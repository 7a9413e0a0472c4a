"""What was committed against what was settled and is payable, now and over time.

`commitment_payment_balance` sets the amounts of the current commitments beside
the settlements and payables the service holds.  `payment_chain_by_run` rebuilds
the payables as each run saw them from the answers landed for that run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import digits_only, normalize_code
from vigia.functions.text import strip_ws
from vigia.operators.frames import distinct_rows, keep_last
from vigia.operators.records import classify_responses, explode_elements, parse_records
from vigia.operators.runs import stored_runs
from vigia.operators.sizing import broadcast_if_small
from vigia.plans.commitments import with_item_key
from vigia.plans.payments import (PAYABLE_COLUMNS, PAYABLE_RECORD, SETTLEMENT_RECORD, current_commitments, payables_for,
                                  settlements_for)
from vigia.session import work_folder
from vigia.sources.requests import params_key
from vigia.sources.tables import read_table

TOTAL = "decimal(28,2)"


def _filled(c: Column) -> Column:
    return F.coalesce(strip_ws(c), F.lit("")) != ""


def payment_balance(commitments: DataFrame, settlements: DataFrame, payables: DataFrame, year: int) -> DataFrame:
    """One row per commitment code of one run's rows: its amounts and those the service holds.

    Each side is summed by code before they meet, so items, settlements and
    payables never multiply each other.
    """
    def total(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(TOTAL)

    amounts = {"committed": "valEmpenhadoLiquido", "settled": "valLiquidado", "paid": "valPagoExercicio"}
    items = keep_last(with_item_key(commitments).select("item_key", "row_seq", "codEmpenho", *amounts.values()), ["item_key"])
    own = (items.select(normalize_code(F.col("codEmpenho")).alias("code"), *amounts.values()).where(_filled(F.col("code")))
           .groupBy("code").agg(*[total(c).alias(name) for name, c in amounts.items()]))

    found = settlements_for(commitments, settlements, year).select(
        normalize_code(F.col("codEmpenho")).alias("code"), normalize_code(F.col("codLiquidacao")).alias("number"), "valLiquidacao")
    numbered = found.where(_filled(F.col("number"))).groupBy("code", "number").agg(F.max("valLiquidacao").alias("valLiquidacao"))
    settled = (numbered.unionByName(found.where(~_filled(F.col("number"))))
               .groupBy("code").agg(total("valLiquidacao").alias("settlements_total")))
    owed = (payables_for(commitments, settlements, payables, year)
            .groupBy(normalize_code(F.col("numeroEmpenho")).alias("code")).agg(total("valCompromisso").alias("payables_total")))
    nothing = F.lit(0).cast(TOTAL)
    return (own.join(settled, "code", "left").join(owed, "code", "left")
            .withColumns({c: F.coalesce(c, nothing) for c in ("settlements_total", "payables_total")})
            .select(F.col("code").alias("codEmpenho"), *amounts, "settlements_total", "payables_total",
                    (F.col("settled") - F.col("settlements_total")).cast(TOTAL).alias("unexplained")))


def usable_answers(responses: DataFrame) -> DataFrame:
    """Classified responses: for each run and request the newest with a readable list, even an empty one."""
    usable = classify_responses(responses).where(F.col("triage").isin("ok", "empty"))
    newest = usable.groupBy("run_id", "endpoint", params_key(F.col("params"))).agg(F.max("request_seq").alias("request_seq"))
    return usable.join(newest.select("request_seq"), "request_seq", "left_semi")


def _objects(answers: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    elements = explode_elements(answers, ["run_id"]).where(F.expr("json_object_keys(_element)").isNotNull())
    return parse_records(elements, declared).drop("pos")


def _answered(commitments: DataFrame, answers: DataFrame, year: int) -> DataFrame:
    params = F.col("params")
    general = answers.where((params["nrNLP"] == "") & (params["numeroEmpenho"] == "") & (params["nrProcesso"] == "")
                            & (params["anoEmpenho"] == str(year)))
    asked = general.select("run_id", digits_only(params["cnpjCpfCredor"]).alias("creditor")).distinct()
    known = commitments.select("run_id", digits_only(F.col("numCpfCnpj")).alias("creditor")).distinct()
    return known.join(asked, ["run_id", "creditor"], "left_semi")


def answered_creditors(commitments: DataFrame, responses: DataFrame, year: int) -> DataFrame:
    """Each run's creditors whose general payables request has a readable answer, as ``run_id`` and ``creditor``."""
    return _answered(commitments, usable_answers(responses.where(F.col("endpoint") == "CompromissosPagar")), year)


def payables_over_time(commitments: DataFrame, responses: DataFrame, year: int) -> DataFrame:
    """Distinct payables of each run's creditors, as that run's answers tell them.

    A creditor whose general request was not answered has none in that run, as
    the keyed requests alone would show only a part.
    """
    answers = usable_answers(responses.where(F.col("endpoint") == "CompromissosPagar"))
    scope = broadcast_if_small(_answered(commitments, answers, year))
    records = _objects(answers, PAYABLE_RECORD).where(F.col("anoEmpenho") == year)
    return distinct_rows(records.withColumn("creditor", digits_only(F.col("cnpjCpfCredor")))
                         .join(scope, ["run_id", "creditor"], "left_semi").select("run_id", *PAYABLE_COLUMNS))


def _written_by_run(df: DataFrame, runs: list[str], path: str) -> DataFrame:
    """Write one folder per run, also for runs without rows, and return all as written."""
    df.write.mode("errorifexists").partitionBy("run_id").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    for run in sorted(set(runs) - set(stored_runs(written))):
        df.drop("run_id").where(F.lit(False)).write.parquet(f"{path}/run_id={run}")
    return written.select(*df.columns)


# ---------------------------------------------------------------- named jobs

def commitment_payment_balance(spark: SparkSession, root: str, year: int = 2026, run_id: str | None = None) -> DataFrame:
    """Settled and payable amounts of each current commitment beside those the service holds."""
    commitments = current_commitments(read_table(spark, root, "commitment_snapshots"), run_id)
    return payment_balance(commitments, read_table(spark, root, "settlement_feed"), read_table(spark, root, "payable_feed"), year)


def payment_chain_by_run(spark: SparkSession, root: str, year: int = 2026, out_root: str | None = None) -> DataFrame:
    """Write every stored run's settlements and payables as they were then; return the payables."""
    commitments = read_table(spark, root, "commitment_snapshots").select("run_id", "numCpfCnpj")
    runs = stored_runs(commitments)
    responses = read_table(spark, root, "payment_responses").where(F.col("run_id").isin(runs))
    out = (out_root or work_folder(spark, "payments-by-run")).rstrip("/")
    settlements = _objects(usable_answers(responses.where(F.col("endpoint") == "liquidacoes")), SETTLEMENT_RECORD)
    _written_by_run(settlements, runs, f"{out}/liquidacoes")
    return _written_by_run(payables_over_time(commitments, responses, year), runs, f"{out}/compromissos")
