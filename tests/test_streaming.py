"""Streaming jobs equal their batch counterparts, also across a restart."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vigia.plans import budget, commitments, landing
from vigia.sources.tables import read_table
from vigia.streaming import incremental, ingest


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def write_file(df, path):
    """Write a small DataFrame as one Parquet file at ``path``."""
    table = pa.Table.from_pandas(df.toPandas(), schema=to_arrow_schema(df.schema),
                                 preserve_index=False)
    pq.write_table(table, path)


def split_by(spark, source, name, column, folder, order=None):
    """Write one file per value of ``column`` (in ``order``) as ``<name>-<n>.parquet``."""
    df = spark.read.parquet(source)
    values = order or sorted(r[0] for r in df.select(column).distinct().collect())
    os.makedirs(folder, exist_ok=True)
    for i, v in enumerate(values):
        write_file(df.where(F.col(column) == v), f"{folder}/{name}-{i:03d}.parquet")
    return folder


def test_incremental_budget_changes_survive_a_restart(spark, sf001, scratch):
    source = f"{scratch}/in"
    os.makedirs(source)
    snapshots = spark.read.parquet(f"{sf001}/budget_snapshots.parquet")
    runs = sorted(r[0] for r in snapshots.select("run_id").distinct().collect())
    watch = read_table(spark, sf001, "watchlist")
    work = f"{scratch}/work"

    def resume():
        stream = spark.readStream.schema(snapshots.schema).option("recursiveFileLookup", "true") \
            .option("pathGlobFilter", "budget_snapshots*.parquet") \
            .option("maxFilesPerTrigger", "1").parquet(source)
        incremental.incremental_changes_stream(stream, watch, "budget", f"{work}/out",
                                               f"{work}/checkpoint").awaitTermination()

    # The first runs land and are processed; the stream stops; the rest land; it resumes.
    for i, run in enumerate(runs[:4]):
        write_file(snapshots.where(F.col("run_id") == run), f"{source}/budget_snapshots-{i:03d}.parquet")
    resume()
    assert sorted(r[0] for r in incremental.collected_reports(spark, f"{work}/out", "budget")
                  .select("run_id").distinct().collect()) == runs[1:4]
    for i, run in enumerate(runs[4:], start=4):
        write_file(snapshots.where(F.col("run_id") == run), f"{source}/budget_snapshots-{i:03d}.parquet")
    resume()
    got = incremental.collected_reports(spark, f"{work}/out", "budget")
    assert same_rows(got, budget.budget_change_history(spark, sf001))


def test_streaming_run_counts_equal_batch(spark, sf001):
    assert same_rows(ingest.streaming_run_counts(spark, sf001),
                     landing.run_counts_job(spark, sf001))


def test_snapshot_ingest_tolerates_late_retries(spark, sf001, scratch):
    # Deliver the newest run first and the older run's rows last, newest requests first.
    source = f"{scratch}/landing"
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    runs = sorted(r[0] for r in responses.select("run_id").distinct().collect())
    os.makedirs(source)
    order = [(runs[-1], None), (runs[0], "late"), (runs[0], "early")]
    median = responses.where(F.col("run_id") == runs[0]).approxQuantile("request_seq", [0.5], 0)[0]
    for i, (run, part) in enumerate(order):
        rows = responses.where(F.col("run_id") == run)
        if part == "late":
            rows = rows.where(F.col("request_seq") > median)
        elif part == "early":
            rows = rows.where(F.col("request_seq") <= median)
        write_file(rows, f"{source}/api_responses-{i:03d}.parquet")
    stream = spark.readStream.schema(responses.schema).option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "api_responses*.parquet").option("maxFilesPerTrigger", "1") \
        .parquet(source)
    watch = read_table(spark, sf001, "watchlist")
    ingest.snapshot_ingest_stream(stream, watch, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    from vigia.sources.store import SnapshotStore
    got = SnapshotStore(spark, f"{scratch}/out/snapshots").read("execucao").drop("row_seq")
    expected = None
    for run in runs:
        snap = landing.build_budget_snapshot(watch, responses, run).withColumn("run_id", F.lit(run))
        expected = snap if expected is None else expected.unionByName(snap)
    cols = ["run_id", "dotacao", "valDisponivel", "saldo_dotacao", "data_hora_extracao"]
    assert same_rows(got.select(*cols), expected.select(*cols))


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    for table in ("budget_snapshots", "commitment_snapshots", "watchlist", "api_responses"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/in/{table}.parquet")
    folder = f"{scratch}/in"
    # One file at a time: every run arrives in parts, and out of order.
    got = incremental.incremental_budget_changes(spark, folder, work=f"{scratch}/b", max_files_per_trigger=1)
    assert got.count() > 0 and same_rows(got, budget.budget_change_history(spark, sf001))
    got = incremental.incremental_commitment_changes(spark, folder, work=f"{scratch}/c", max_files_per_trigger=1)
    assert got.count() > 0 and same_rows(got, commitments.commitment_change_history(spark, sf001))
    assert same_rows(ingest.streaming_run_counts(spark, folder), landing.run_counts_job(spark, sf001))
    got = ingest.streaming_snapshot_ingest(spark, folder)
    responses, watch = read_table(spark, sf001, "api_responses"), read_table(spark, sf001, "watchlist")
    for run in sorted(r[0] for r in responses.select("run_id").distinct().collect()):
        want = landing.build_budget_snapshot(watch, responses, run).withColumn("run_id", F.lit(run))
        assert same_rows(got.where(F.col("run_id") == run), want.select(*got.columns))


def test_report_stream_over_unchanged_runs_is_empty(spark, scratch):
    from builders import budget_row, write_tables

    # The third run changes, which shows that the stream reads the table at all.
    rows = [budget_row(r, i, "30.1.1.1.1.1.1.00.1.005.0001", valDisponivel=v)
            for i, (r, v) in enumerate([("20261101T0605", 1), ("20261102T0605", 1), ("20261103T0605", 2)])]
    folder = write_tables(spark, f"{scratch}/in", budget=rows)
    got = incremental.incremental_budget_changes(spark, folder, work=f"{scratch}/work").collect()
    assert {r["run_id"] for r in got} == {"20261103T0605"}


def test_runs_are_reported_once_and_only_when_complete(spark, scratch):
    from builders import budget_row, write_tables
    from vigia.sources.store import SnapshotStore

    runs = ["20261101T0605", "20261102T0605", "20261103T0605"]
    line = "30.1.1.1.1.1.1.00.1.005.000"
    rows = [budget_row(r, 10 * i + n, f"{line}{n}", valDisponivel=i) for i, r in enumerate(runs) for n in range(3)]
    folder = write_tables(spark, f"{scratch}/in", budget=rows)
    table = spark.read.parquet(f"{folder}/budget_snapshots.parquet")
    # The last run arrives first, the others in two parts each.
    parts = [(2, 0, 9), (1, 0, 2), (0, 0, 1), (1, 2, 9), (0, 1, 9)]
    os.makedirs(f"{scratch}/parts")
    for i, (run, low, high) in enumerate(parts):
        write_file(table.where((F.col("run_id") == runs[run]) & (F.col("row_seq") % 10).between(low, high - 1)), f"{scratch}/parts/budget_snapshots-{i}.parquet")
    sizes = table.groupBy("run_id").agg(F.count("*").alias("rows"))
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/parts")
    incremental.incremental_changes_stream(stream, read_table(spark, folder, "watchlist"), "budget", f"{scratch}/out", f"{scratch}/ck",
                                           markers=lambda: sizes).awaitTermination()
    reported = SnapshotStore(spark, f"{scratch}/out/reports", key="batch_id").read("reported").collect()
    assert sorted((r["reported"], r["baseline"], int(r["batch_id"])) for r in reported) == [(runs[1], runs[0], 4), (runs[2], runs[1], 4)]
    assert same_rows(incremental.collected_reports(spark, f"{scratch}/out", "budget"), budget.budget_change_history(spark, folder))


def test_complete_runs_stop_at_the_first_gap():
    announced = {"a": 2, "b": 1, "c": 3}
    assert incremental.complete_runs({"a": 2, "c": 3}, announced) == ["a"]
    assert incremental.complete_runs({"a": 2, "b": 1, "c": 3, "d": 9}, announced) == ["a", "b", "c"]
    assert incremental.complete_runs({"b": 1}, None) == ["b"]
