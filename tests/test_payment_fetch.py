"""Fetching settlements and then payables through a service."""

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Observation
from pyspark.sql import functions as F

from vigia.plans.payment_fetch import fetch_payments, payment_fetch_run
from vigia.plans.payments import payment_requests
from vigia.sources.fetch import landed_service, live_service
from vigia.sources.requests import params_key, request_slice

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = ["path", "creditor", "value", "endpoint", "params", "status", "body", "error"]


def service(endpoint, params):
    """Answers made up for the test: commitment 10 has two settlements, 20 fails."""
    if endpoint == "liquidacoes":
        if params["codEmpenho"] == "20":
            raise TimeoutError("too late")
        return 200, json.dumps({"lstLiquidacoes": [{"codLiquidacao": "0900"}, {"codLiquidacao": 901.0}, {"codLiquidacao": None}, 5]}), None
    return (500, None, "error") if params["nrNLP"] == "901" else (200, json.dumps({"lstCompromisso": []}), None)


def test_settlement_numbers_come_from_the_answers(spark, scratch):
    commitments = spark.createDataFrame([("10.0", "1-1", "0000.0000/0000001-0"), ("10", "22", None), ("20", "22", None), (None, None, None)],
                                        "codEmpenho string, numCpfCnpj string, codProcesso string")
    got = fetch_payments(commitments, live_service(service, "r"), 2026, scratch)
    assert got.columns == COLUMNS
    rows = got.collect()
    asked = sorted((r["path"], r["creditor"], r["value"], r["status"]) for r in rows if r["path"] != "commitment_settlements")
    assert asked == [("commitment", "11", "10", 200), ("commitment", "22", "10", 200), ("commitment", "22", "20", 200),
                     ("creditor", "11", "11", 200), ("creditor", "22", "22", 200), ("process", "11", "0000000000000010", 200),
                     ("settlement", "11", "900", 200), ("settlement", "11", "901", 500),
                     ("settlement", "22", "900", 200), ("settlement", "22", "901", 500)]
    late = [r for r in rows if (r["path"], r["value"]) == ("commitment_settlements", "20")]
    assert len(late) == 1 and late[0]["body"] is None and "too late" in late[0]["error"]
    assert len(rows) == len({(r["endpoint"], tuple(sorted(r["params"].items()))) for r in rows}) == 12


def test_the_newest_landed_response_answers(spark):
    landed = spark.createDataFrame([(1, "a", {"x": "1", "y": "2"}, 200, "old", None), (2, "a", {"y": "2", "x": "1"}, None, None, "timeout"),
                                    (3, "b", {"x": "1", "y": "2"}, 200, "other", None)],
                                   "request_seq long, endpoint string, params map<string,string>, status int, body string, error string")
    asked = spark.createDataFrame([("a", {"x": "1", "y": "2"}), ("a", {"x": "1"})], "endpoint string, params map<string,string>")
    got = {len(r["params"]): (r["status"], r["body"], r["error"]) for r in landed_service(landed)(asked).collect()}
    assert got[2] == (None, None, "timeout")
    assert got[1][:2] == (None, None) and got[1][2]


def test_only_landed_responses_of_the_slices_asked_are_joined(spark):
    requests = spark.range(50).select(F.lit("a").alias("endpoint"), F.create_map(F.lit("x"), F.col("id").cast("string")).alias("params"))
    share = request_slice(F.col("endpoint"), params_key(F.col("params")))
    asked = requests.where(share == requests.select(F.min(share)).first()[0])
    landed = requests.select(F.monotonically_increasing_id().alias("request_seq"), "*", F.lit(200).alias("status"), F.lit("{}").alias("body"),
                             F.lit(None).cast("string").alias("error"))
    seen = Observation()
    near = landed_service(landed)(asked)
    assert 0 < near.observe(seen, F.count_if(F.col("body") == "{}").alias("answered")).count() == seen.get["answered"] < 50
    filters = [line for line in near._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line and "xxhash64" in line]
    assert len(filters) == 3  # the requests, the numbers and the bodies


def test_every_request_of_the_newest_run_is_landed_once(spark, sf001):
    got = payment_fetch_run(spark, sf001)
    keys = ["path", "creditor", "value"]
    assert got.count() == got.select(*keys).distinct().count()
    known = payment_requests(spark, sf001).where("path != 'settlement'").select(*keys)
    fetched = got.where("path != 'settlement'").select(*keys)
    assert known.exceptAll(fetched).isEmpty() and fetched.exceptAll(known).isEmpty()
    assert got.where(F.col("status") == 200).count() > 0 and got.where("path = 'settlement'").count() > 0
