"""Streams over landed responses.

`run_counts_stream` keeps per-run counts as responses land; the state is one
row per run and endpoint.  `snapshot_ingest_stream` lands every micro-batch
once (as a new, complete version keyed by batch id, so a replayed batch is
harmless) and rebuilds the budget snapshot of each run the batch touched
from everything landed for that run.  A late retry therefore replaces the
earlier response of its line in its own run, whatever the arrival order,
and the newest complete snapshot of a run always equals the batch build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigia.operators.records import classify_responses
from vigia.plans.landing import build_budget_snapshot, run_counts
from vigia.session import work_folder
from vigia.sources.store import SnapshotStore
from vigia.sources.tables import read_table, stream_table


def _batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def run_counts_stream(responses: DataFrame, out_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the per-run counts stream; each micro-batch publishes the full table."""
    counts = run_counts(classify_responses(responses))
    spark = responses.sparkSession
    store = SnapshotStore(spark, out_root, key="batch_id")

    def publish(df: DataFrame, batch_id: int) -> None:
        store.write("run_counts", _batch_key(batch_id), df, allow_empty=True)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The counts published by the newest micro-batch."""
    store = SnapshotStore(spark, out_root, key="batch_id")
    batches = store.runs("run_counts")
    if not batches:
        return None
    return store.read("run_counts", [batches[-1]]).drop("batch_id")


def snapshot_ingest_stream(responses: DataFrame, watchlist: DataFrame, out_root: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that lands responses and rebuilds touched runs' snapshots."""
    spark = responses.sparkSession
    landing = SnapshotStore(spark, f"{out_root}/landing", key="batch_id")
    snapshots = SnapshotStore(spark, f"{out_root}/snapshots")

    def ingest(df: DataFrame, batch_id: int) -> None:
        # A run begins with its first request of any kind; only budget bodies are needed.
        rows = df.withColumn("body", F.when(F.col("endpoint") == "despesas", F.col("body")))
        landing.write("responses", _batch_key(batch_id), rows, allow_empty=True,
                      partition_by=["run_id"])
        touched = sorted(r[0] for r in df.select("run_id").distinct().collect())
        if not touched:
            return
        landed = landing.read("responses").drop("batch_id")
        for run_id in touched:
            snap = build_budget_snapshot(watchlist, landed.where(F.col("run_id") == run_id), run_id)
            snapshots.write("execucao", run_id, snap)

    writer = responses.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _landing_schema(spark: SparkSession, root: str):
    return read_table(spark, root, "api_responses").schema


def streaming_run_counts(spark: SparkSession, root: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-run request and record counts maintained from the landed-response stream."""
    work = work or work_folder(spark, "run-counts-stream")
    stream = stream_table(spark, root, "api_responses", _landing_schema(spark, root),
                          max_files_per_trigger)
    run_counts_stream(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    out = latest_counts(spark, f"{work}/out")
    if out is None:
        return run_counts(classify_responses(read_table(spark, root, "api_responses"))) \
            .where(F.lit(False))
    return out.select("run_id", "endpoint", "requests", "ok", "empty", "missing_list",
                      "failed", "records")


def streaming_snapshot_ingest(spark: SparkSession, root: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Budget snapshot of every run, built from the landed-response stream."""
    work = work or work_folder(spark, "snapshot-stream")
    stream = stream_table(spark, root, "api_responses", _landing_schema(spark, root),
                          max_files_per_trigger)
    snapshot_ingest_stream(stream, read_table(spark, root, "watchlist"), f"{work}/out",
                           f"{work}/checkpoint").awaitTermination()
    cols = ["run_id", "contrato_gestao", "dotacao", "dotacao_exclusiva", "valDisponivel",
            "saldo_dotacao", "data_hora_extracao"]
    out = SnapshotStore(spark, f"{work}/out/snapshots").read("execucao")
    if out is None:
        return spark.createDataFrame([], "run_id string, contrato_gestao string, dotacao string, "
                                         "dotacao_exclusiva boolean, valDisponivel decimal(18,2), "
                                         "saldo_dotacao decimal(19,2), data_hora_extracao string")
    return out.select(*cols)
