"""Snapshot store: guarded publication, reruns and baselines."""

from pyspark.sql import functions as F

from vigia.sources.store import SnapshotStore


def test_empty_snapshot_is_not_published(spark, scratch):
    store = SnapshotStore(spark, scratch)
    rows = spark.createDataFrame([(1, "a")], "row_seq long, dotacao string")
    assert store.write("execucao", "20261101T0605", rows) == 1
    assert store.write("execucao", "20261102T0605", rows.where(F.lit(False))) == 0
    assert store.runs("execucao") == ["20261101T0605"]
    assert store.baseline_run("execucao", "20261103T0605") == "20261101T0605"


def test_rerun_replaces_only_its_run(spark, scratch):
    store = SnapshotStore(spark, scratch)
    first = spark.createDataFrame([(1, "a")], "row_seq long, dotacao string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "row_seq long, dotacao string")
    store.write("execucao", "R1", first)
    store.write("execucao", "R2", first)
    store.write("execucao", "R2", second)
    got = {(r["run_id"], r["dotacao"]) for r in store.read("execucao").collect()}
    assert got == {("R1", "a"), ("R2", "b"), ("R2", "c")}


def test_empty_reports_can_be_published(spark, scratch):
    store = SnapshotStore(spark, scratch)
    empty = spark.createDataFrame([], "dotacao string")
    assert store.write("mudancas", "R1", empty, allow_empty=True) == 0
    assert store.runs("mudancas") == ["R1"]
    assert store.read("mudancas").count() == 0


def test_runs_with_different_columns_read_together(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.write("empenhos", "R1", spark.createDataFrame([(1, "a")], "row_seq long, anexo_x string"))
    store.write("empenhos", "R2", spark.createDataFrame([(2, "b")], "row_seq long, anexo_y string"))
    got = {r["run_id"]: (r["anexo_x"], r["anexo_y"]) for r in store.read("empenhos").collect()}
    assert got == {"R1": ("a", None), "R2": (None, "b")}


def test_tables_in_other_formats_and_missing_tables(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from vigia.sources.tables import read_table

    with open(f"{scratch}/watchlist.csv", "w", encoding="utf-8") as f:
        f.write("line_seq,orgao,contrato_gestao\n1,06,CG-A\n2,6 ,\n")
    w = read_table(spark, scratch, "watchlist", fmt="csv",
                   schema="line_seq long, orgao string, contrato_gestao string")
    assert [(r["line_seq"], r["orgao"]) for r in w.orderBy("line_seq").collect()] == [(1, "06"), (2, "6 ")]
    with pytest.raises(AnalysisException):
        read_table(spark, scratch, "commitment_snapshots").count()


def test_upkeep_merges_files_and_removes_replaced_versions_after_a_while(spark, scratch):
    import datetime as dt
    import glob

    from vigia.sources import store as module

    store = SnapshotStore(spark, scratch)
    rows = spark.range(60).select(F.col("id").alias("row_seq"), F.lit("a").alias("dotacao"))
    for run in ("R1", "R2"):
        store.write("execucao", run, rows.withColumn("dotacao", F.lit("old")))
        store.write("execucao", run, rows.repartition(9))
    rows.write.parquet(f"{scratch}/execucao/run_id=R2/version=99999999-unfinished")
    reader = store.read("execucao")
    files = lambda: {run: len(glob.glob(f"{scratch}/execucao/run_id={run}/version=2*/*.parquet")) for run in ("R1", "R2")}
    seen = lambda df: sorted((r["run_id"], r["row_seq"], r["dotacao"]) for r in df.collect())
    want = [(run, i, "a") for run in ("R1", "R2") for i in range(60)]
    before = files()
    assert store.upkeep("execucao", wait=dt.timedelta(hours=1)) == []
    # Merged versions are there, and so is all that a reader may have begun with.
    assert files() == {run: n + 1 for run, n in before.items()} and seen(reader) == seen(store.read("execucao")) == want
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=2)
    assert store.upkeep("execucao", later, dt.timedelta(hours=1)) == []
    assert files() == {"R1": 1, "R2": 1} and seen(store.read("execucao")) == want
    assert glob.glob(f"{scratch}/execucao/run_id=R2/*unfinished/*.parquet")
    # What another process wrote is named, not removed; a rerun after a merge still wins.
    store.write("execucao", "R1", rows.where("row_seq < 2"))
    module._WRITTEN.clear()
    assert len(store.upkeep("execucao")) == 1
    assert seen(store.read("execucao", ["R1"])) == [("R1", 0, "a"), ("R1", 1, "a")]
