"""Fetches that stop and go on: what is asked, what is not, and what the answers are."""

import pytest
from pyspark.sql import functions as F

import brute
from vigia.plans.budget_fetch import budget_fetch_resumed, fetch_api_responses
from vigia.plans.landing import budget_request_table
from vigia.sources.fetch import landed_service
from vigia.sources.ledger import AnswerLedger

REQUEST = "endpoint string, params map<string,string>"
LANDED = "request_seq long, endpoint string, params map<string,string>, status int, body string, error string, fetched_at timestamp"


class Counting:
    """A service made up for the test: notes every request, fails some, and can stop after some calls."""

    def __init__(self, failing=(), stop_after=None):
        self.asked, self.calls, self.failing, self.stop_after = [], 0, set(failing), stop_after

    def __call__(self, requests):
        if self.calls == self.stop_after:
            raise ConnectionError("stopped")
        self.calls += 1
        self.asked += [r["params"]["x"] for r in requests.collect()]
        bad = F.col("params")["x"].isin(sorted(self.failing) or [""])
        return requests.select("*", F.when(bad, 500).otherwise(200).alias("status"),
                               F.when(~bad, F.lit('{"lstDespesas": []}')).alias("body"), F.when(bad, "error").alias("error"))


def test_a_second_call_asks_only_what_is_open(spark, scratch):
    requests = spark.createDataFrame([("despesas", {"x": str(i % 40)}) for i in range(60)], REQUEST)
    earlier = spark.createDataFrame([(7, "despesas", {"x": "0"}, 200, "{}", None, None), (8, "despesas", {"x": "0"}, 500, None, "late", None),
                                     (9, "despesas", {"x": "1"}, 200, "cut {", None, None)], LANDED)
    stopped = Counting(failing={"5"}, stop_after=2)
    with pytest.raises(ConnectionError):
        AnswerLedger(spark, scratch).ask(requests, stopped, earlier, slice_requests=10)
    assert 0 < len(stopped.asked) < 39
    ledger, again = AnswerLedger(spark, scratch), Counting(failing={"5"})
    asked = ledger.ask(requests, again, earlier, rounds=3, pause=0, slice_requests=10)
    # The failed request is open in every round, and nothing that was answered is.
    done = set(stopped.asked) - {"5"}
    assert asked == len(again.asked) and set(again.asked) == {str(i) for i in range(1, 40)} - done and again.asked.count("5") == 3
    assert len(again.asked) == len(set(again.asked)) + 2
    rows = {r["params"]["x"]: (r["asked"], r["status"], r["body"]) for r in ledger.answered(requests, earlier).collect()}
    assert rows.pop("0") == (False, 200, "{}") and rows.pop("5") == (True, 500, None)
    assert set(rows.values()) == {(True, 200, '{"lstDespesas": []}')} and len(rows) == 38
    numbers = [r["number"] for r in ledger.answers().collect()]
    assert len(numbers) == len(set(numbers))


def test_a_quick_service_is_asked_in_few_batches(spark, scratch):
    requests, service = spark.createDataFrame([("despesas", {"x": str(i)}) for i in range(20)], REQUEST), Counting()
    assert AnswerLedger(spark, scratch).ask(requests, service, slice_requests=1) == 20
    assert sorted(map(int, service.asked)) == list(range(20)) and service.calls == 5


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_resumed_budget_fetch(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    api = brute.load(root, "api_responses")
    api = api[(api["endpoint"] == "despesas") & (api["run_id"] == api[api["endpoint"] == "despesas"]["run_id"].max())].sort_values("request_seq")
    middle = (int(api["request_seq"].min()) + int(api["request_seq"].max())) // 2
    usable, newest = {}, {}
    for _, row in api.iterrows():
        key, answer = tuple(sorted(dict(row["params"]).items())), tuple(None if v != v else v for v in (row["status"], row["body"], row["error"]))
        newest[key] = answer
        if row["request_seq"] <= middle and brute.triage(row)[0] != "failed":
            usable[key] = answer
    want = {}
    for r in sorted(budget_request_table(spark, root).collect(), key=lambda r: -r["line_seq"]):
        key = tuple(sorted(r["params"].items()))
        want[key] = (r["line_seq"], key not in usable, *usable.get(key, newest.get(key, (None, None, "no landed response"))))
    rows = budget_fetch_resumed(spark, root)
    assert rows.columns == ["line_seq", "params", "asked", "status", "body", "error"]
    got = {tuple(sorted(r["params"].items())): (r["line_seq"], *r[2:]) for r in rows.collect()}
    assert got == want and {v[1] for v in got.values()} == {True, False}


def test_all_requests_of_a_run_are_asked_of_the_service(spark, sf001, scratch):
    asked = []

    def service(requests):
        asked.extend((r["endpoint"], tuple(sorted(r["params"].items()))) for r in requests.collect())
        return landed_service(spark.read.parquet(f"{sf001}/api_responses.parquet"))(requests)

    landed = fetch_api_responses(spark, sf001, service=service, out_root=scratch).collect()
    keys = [(r["endpoint"], tuple(sorted(r["params"].items()))) for r in landed]
    assert len(keys) == len(set(keys)) == len({r["request_seq"] for r in landed}) and set(keys) == set(asked)
    assert {e for e, _ in keys} == {"despesas", "empenhos"}
    before = len(asked)
    assert len(fetch_api_responses(spark, sf001, service=service, out_root=scratch).collect()) == len(landed)
    failed = [k for k, r in zip(keys, landed) if r["status"] != 200]
    assert 0 < len(asked) - before < len(keys) / 2 and set(asked[before:]) >= set(failed)
