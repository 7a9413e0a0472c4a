"""Asking the service for one run's settlements and payables.

Settlements are asked for first, as their numbers are part of what is then asked
about payables.  Every answer is landed once, before anything reads it, and a
failed request is a row like any other.  A second call with the same ``out_root``
asks only what has no usable answer yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import normalize_code
from vigia.operators.records import classify_responses, explode_elements, parse_records
from vigia.operators.runs import stored_runs
from vigia.plans.payments import current_commitments, payables_asked, request_keys, settlements_asked
from vigia.session import materialized, work_folder
from vigia.sources.fetch import Service, landed_service
from vigia.sources.ledger import AnswerLedger
from vigia.sources.tables import read_table


def _landed(requests: DataFrame, service: Service, folder: str) -> DataFrame:
    """Ask what has no usable answer below ``folder`` yet; all requests with their answers."""
    spark = requests.sparkSession
    ledger = AnswerLedger(spark, folder)
    ledger.ask(requests, service)
    return ledger.answered(requests).select(*requests.columns, "status", "body", "error")


def fetch_payments(commitments: DataFrame, service: Service, year: int, out_root: str) -> DataFrame:
    """Land the settlements of ``commitments`` and then their payables; every request with its answer."""
    out = out_root.rstrip("/")
    keys = request_keys(commitments)
    settlements = _landed(settlements_asked(keys, year), service, f"{out}/liquidacoes")
    elements = explode_elements(classify_responses(settlements), ["value"])
    numbers = materialized(parse_records(elements, [("codLiquidacao", "code")]).select(
        F.col("value").alias("code"), normalize_code(F.col("codLiquidacao")).alias("nlp")))
    return settlements.unionByName(_landed(payables_asked(keys, numbers, year), service, f"{out}/compromissos"))


def payment_fetch_run(spark: SparkSession, root: str, year: int = 2026, run_id: str | None = None,
                      service: Service | None = None, out_root: str | None = None) -> DataFrame:
    """Ask for a run's settlements and payables and land every answer once, failures too.

    Without a ``service`` the run's landed responses answer; see
    `vigia.sources.fetch.live_service` for the remote one.
    """
    commitments = read_table(spark, root, "commitment_snapshots")
    run_id = run_id or max(stored_runs(commitments), default=None)
    if service is None:
        service = landed_service(read_table(spark, root, "payment_responses").where(F.col("run_id") == F.lit(run_id)))
    return fetch_payments(current_commitments(commitments, run_id or ""), service, year, out_root or work_folder(spark, "payment-fetch"))
