"""Asking the budget service for a run's budget lines and commitment pages.

Both jobs keep a ledger of answers below ``out_root``: called again with the same
folder, after a stop or after failures, they ask only what is still open.  Against
the remote service, pass ``live_service(HttpTransport(...), run_id)`` from
`vigia.sources.fetch`; by default the responses already landed for the run
stand in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.plans.landing import run_periods
from vigia.session import materialized, work_folder
from vigia.sources.fetch import Service, landed_service
from vigia.sources.ledger import AnswerLedger
from vigia.sources.requests import budget_request_table, commitment_page_requests, params_key
from vigia.sources.tables import read_table


def _run(spark: SparkSession, root: str, run_id: str | None) -> tuple[str, DataFrame, DataFrame]:
    """The run (default: the newest with budget responses), its landed responses and its budget requests."""
    responses = read_table(spark, root, "api_responses")
    if run_id is None:
        run_id = responses.where("endpoint = 'despesas'").agg(F.max("run_id")).first()[0]
    landed = responses.where(F.col("run_id") == F.lit(run_id))
    period = run_periods(landed).first()
    year, month = (period["ano"], period["mes"]) if period else ("", "")
    lines = budget_request_table(read_table(spark, root, "watchlist"), year, month).withColumn("key", params_key(F.col("params")))
    first = lines.groupBy("endpoint", "key").agg(F.min("line_seq").alias("line_seq"))
    return run_id, landed, lines.join(first.select("line_seq"), "line_seq", "left_semi").drop("key")


def budget_fetch_resumed(spark: SparkSession, root: str, run_id: str | None = None, landed_to: int | None = None,
                         service: Service | None = None, out_root: str | None = None, rounds: int = 1) -> DataFrame:
    """Finish a budget fetch that stopped halfway, asking only for lines without a usable answer.

    The responses numbered up to ``landed_to`` are what the first attempt landed
    (default: half of the run's).  One row per request: the first watch line that
    makes it, whether it had to be ``asked``, and its answer.
    """
    run_id, landed, requests = _run(spark, root, run_id)
    landed = landed.where("endpoint = 'despesas'")
    if landed_to is None:
        low, high = landed.agg(F.min("request_seq"), F.max("request_seq")).first()
        landed_to = (low + high) // 2 if low is not None else 0
    ledger, first = AnswerLedger(spark, out_root or work_folder(spark, "budget-fetch")), landed.where(F.col("request_seq") <= landed_to)
    ledger.ask(requests, service or landed_service(landed), first, rounds)
    return ledger.answered(requests, first).select("line_seq", "params", "asked", "status", "body", "error")


def fetch_api_responses(spark: SparkSession, root: str, run_id: str | None = None, service: Service | None = None,
                        out_root: str | None = None, rounds: int = 1) -> DataFrame:
    """Ask the service for a run's budget lines and commitment pages, and land every answer once.

    The first page of each creditor says how many pages there are; the others are
    asked for after it.  A failed request is a row with its error.
    """
    run_id, landed, lines = _run(spark, root, run_id)
    service = service or landed_service(landed)
    ledger = AnswerLedger(spark, out_root or work_folder(spark, "landing"))
    creditors = landed.where((F.col("endpoint") == "empenhos") & (F.col("params")["numPagina"] == "1"))
    requests = lines.select("endpoint", "params").unionByName(
        creditors.withColumn("key", params_key(F.col("params"))).dropDuplicates(["key"]).select("endpoint", "params"))
    ledger.ask(requests, service, rounds=rounds)
    first = ledger.answered(requests.where("endpoint = 'empenhos'")).withColumnsRenamed({"number": "request_seq"})
    pages = commitment_page_requests(first.withColumn("run_id", F.lit(run_id))).where("page > 1")
    requests = requests.unionByName(materialized(pages.select(F.lit("empenhos").alias("endpoint"), "params")))
    ledger.ask(requests, service, rounds=rounds)
    return ledger.answered(requests).select(F.col("number").alias("request_seq"), F.lit(run_id).alias("run_id"), "endpoint", "params",
                                            "status", "body", "error", "fetched_at")
