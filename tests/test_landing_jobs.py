"""Request tables, fetches, snapshot runs and publishing."""


import brute
from vigia.plans import budget_fetch, landing
from vigia.sources.store import SnapshotStore


def test_budget_request_table_rules(spark, odd):
    got = {r["line_seq"]: r["params"] for r in landing.budget_request_table(spark, odd).collect()}
    w = brute.load(odd, "watchlist")
    assert set(got) == set(w["line_seq"])
    for _, line in w.iterrows():
        p = got[line["line_seq"]]
        assert len(p) == 14 and p["anoDotacao"] == "2026" and p["mesDotacao"] == "11"
        assert p["codOrgao"] == ("" if line["orgao"] is None else line["orgao"])
        assert p["codFonteRecurso"] == ("" if line["fonte"] is None else line["fonte"].strip()).zfill(2)
        assert p["codVinculacaoRecurso"] == (
            "" if line["vinculacao"] is None else line["vinculacao"].strip()).zfill(4)
        assert "codDespesa" not in p and "despesa" not in p


def test_fetch_answers_with_the_newest_landing(spark, sf001):
    landed = budget_fetch.fetch_api_responses(spark, sf001).collect()
    api = brute.load(sf001, "api_responses")
    run = api[api["endpoint"] == "despesas"]["run_id"].max()
    newest = {}
    for _, row in api[api["run_id"] == run].sort_values("request_seq").iterrows():
        newest[row["endpoint"], tuple(sorted(dict(row["params"]).items()))] = row
    answered = 0
    for r in landed:
        own = newest.get((r["endpoint"], tuple(sorted(r["params"].items()))))
        if own is None:
            assert r["status"] is None and r["body"] is None and r["error"] == "no landed response"
        else:
            answered += 1
            assert (r["body"], r["error"]) == (own["body"], own["error"])
    assert answered


def test_commitment_snapshot_run_widens_attachments(spark, sf001, scratch):
    snap = landing.commitment_snapshot_run(spark, sf001, store_root=scratch)
    api = brute.load(sf001, "api_responses")
    run = api[api["endpoint"] == "empenhos"]["run_id"].max()
    records = landing.unpack_commitment_records(spark, sf001).where(f"run_id = '{run}'")
    census = {r["anexo_column"] for r in landing.attachment_key_census(spark, sf001).collect()
              if r["run_id"] == run}
    assert snap.count() == records.count()
    assert {c for c in snap.columns if c.startswith("anexo_")} == census
    assert "anexos" not in snap.columns and "modifiedMode" not in snap.columns
    assert snap.columns[:10] == landing.COMMITMENT_SNAPSHOT_COLUMNS
    stamps = {r[0] for r in snap.select("data_hora_extracao").distinct().collect()}
    started = api[api["run_id"] == run]["fetched_at"].min().tz_convert("America/Sao_Paulo")
    assert stamps == {started.strftime("%d/%m/%Y %H:%M:%S")}


def test_publish_writes_the_same_rows_everywhere(spark, sf001, scratch):
    dests = [f"{scratch}/a", f"{scratch}/b", f"{scratch}/c"]
    out = landing.publish_snapshots(spark, sf001, destinations=dests)
    rows = out.count()
    assert rows > 0
    copies = [SnapshotStore(spark, d).read("execucao").drop("run_id", "row_seq") for d in dests]
    for copy in copies:
        assert copy.count() == rows
        assert copy.exceptAll(copies[0]).count() == 0


def test_publishing_an_empty_run_writes_nothing(spark, sf001, scratch):
    out = landing.publish_snapshots(spark, sf001, run_id="20991231T0605",
                                    destinations=[f"{scratch}/a"])
    assert out.count() == 0
    assert SnapshotStore(spark, f"{scratch}/a").runs("execucao") == []
