"""Watched lines without records, and keyed payment requests, on made-up rows and against plain Python."""

from collections import defaultdict

from vigia.plans import landing, payments
from vigia.sources.tables import read_table


def test_unanswered_lines_match_a_direct_count(spark, sf001):
    responses = read_table(spark, sf001, "api_responses").where("endpoint = 'despesas'")
    run = responses.agg({"run_id": "max"}).first()[0]
    triage = {r["request_seq"]: r["triage"] for r in landing.response_triage(spark, sf001).collect()}
    by_params = defaultdict(list)
    for r in responses.where(responses.run_id == run).collect():
        by_params[tuple(sorted(r["params"].items()))].append(r["request_seq"])
    want = {}
    for r in landing.budget_request_table(spark, sf001).collect():
        seqs = by_params[tuple(sorted(r["params"].items()))]
        if not any(triage[s] == "ok" for s in seqs):
            want[r["line_seq"]] = (triage[max(seqs)] if seqs else "not_requested", len(seqs))
    got = landing.unanswered_budget_lines(spark, sf001).collect()
    assert {r["line_seq"]: (r["reason"], r["attempts"]) for r in got} == want
    stored = read_table(spark, sf001, "budget_snapshots")
    last = stored.where(stored.run_id < run).agg({"run_id": "max"}).first()[0]
    known = {r[0] for r in stored.where(stored.run_id == last).select("dotacao").collect()}
    assert all(r["in_baseline"] == (r["dotacao"] in known) for r in got)


def test_payment_requests_on_made_up_rows(spark, scratch):
    spark.createDataFrame(
        [("r1", "9", "9", "9"), ("r2", "007", "1.2-3", "0000.0000/0000001-0"), ("r2", "7.0", "45", None), ("r2", "8", None, "x"),
         ("r2", None, "1.2-3", None)], "run_id string, codEmpenho string, numCpfCnpj string, codProcesso string") \
        .write.parquet(f"{scratch}/commitment_snapshots.parquet")
    spark.createDataFrame([("55", "7", 2026, "01"), ("055", "7", 2026, "01 "), ("66", "8", 2026, "01"), ("77", "7", 2025, "01"),
                           (None, "7", 2026, "01")], "codLiquidacao string, codEmpenho string, anoEmpenho int, codEmpresa string") \
        .write.parquet(f"{scratch}/settlement_feed.parquet")
    spark.createDataFrame([], "nrNLP string").write.parquet(f"{scratch}/payable_feed.parquet")
    got = payments.payment_requests(spark, scratch).collect()
    assert sorted((r["path"], r["creditor"], r["value"]) for r in got) == [
        ("commitment", "123", "7"), ("commitment", "45", "7"), ("commitment_settlements", "", "7"), ("commitment_settlements", "", "8"),
        ("creditor", "123", "123"), ("creditor", "45", "45"), ("process", "123", "0000000000000010"),
        ("settlement", "123", "55"), ("settlement", "45", "55")]
    one = next(r for r in got if r["path"] == "settlement" and r["creditor"] == "45")
    assert one["params"] == {"anoEmpenho": "2026", "cnpjCpfCredor": "45", "nrNLP": "55", "numeroEmpenho": "", "nrProcesso": ""}
