"""Run-by-run change reports over a stream of stored snapshots.

Each micro-batch is staged once (keyed by batch id, partitioned by run).  A run
may arrive in parts and out of order.  Completion markers say which runs there
are and how many rows each has: a run is held back until all its rows have
arrived and every earlier run is complete, and is then reported once, against
the run before it, from the staged rows.  A run that nobody announced and that comes
after later ones were reported gives the next run its right baseline, so that one is
reported again, and its newest report counts.  A restart resumes from the stream
checkpoint; a replayed batch writes a newer version of the same batch.  The first
run only becomes a baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigia.plans import budget, commitments
from vigia.session import materialized, work_folder
from vigia.sources.store import SnapshotStore
from vigia.sources.tables import read_table, stream_table

_KINDS = {
    "budget": (budget.change_report, budget.REPORT_COLUMNS, "budget_snapshots"),
    "commitment": (commitments.change_report, commitments.REPORT_COLUMNS, "commitment_snapshots"),
}


# Says how many rows each run has, as rows of ``run_id`` and ``rows``; read again with every batch.
Markers = Callable[[], DataFrame]


def _counts(df: DataFrame | None) -> dict[str, int]:
    """Rows by run of a table with one row per run, or several to add up."""
    return {} if df is None else {r[0]: r[1] for r in df.groupBy("run_id").agg(F.sum("rows")).collect() if r[0] is not None}


def complete_runs(arrived: Mapping[str, int], announced: Mapping[str, int] | None) -> list[str]:
    """Runs in order up to the first that is not complete; without announcements, all that arrived."""
    if announced is None:
        return sorted(arrived)
    out = []
    for run in sorted({*arrived, *announced}):
        if run not in announced or arrived.get(run, 0) < announced[run]:
            break
        out.append(run)
    return out


def incremental_changes_stream(snapshots: DataFrame, watchlist: DataFrame, kind: str,
                               out_root: str, checkpoint: str, available_now: bool = True,
                               markers: Markers | None = None) -> StreamingQuery:
    """Start the stream that reports each complete run against the run before it.

    Without ``markers`` a run counts as complete when rows of it arrive, and is
    reported again when more do.
    """
    report_of, _, _ = _KINDS[kind]
    spark = snapshots.sparkSession
    staged = SnapshotStore(spark, f"{out_root}/staged", key="batch_id")
    reports = SnapshotStore(spark, f"{out_root}/reports", key="batch_id")
    baselines = SnapshotStore(spark, f"{out_root}/baselines", key="batch_id")

    def handle(df: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        staged.write("rows", key, df, allow_empty=True, partition_by=["run_id"])
        new = staged.read("rows", [key])
        counts = spark.createDataFrame([], "run_id string, rows long") if new is None else \
            new.groupBy("run_id").agg(F.count("*").alias("rows"))
        baselines.write("arrived", key, counts, allow_empty=True)
        complete = complete_runs(_counts(baselines.read("arrived")), _counts(markers()) if markers else None)
        # What earlier batches reported; a replayed batch does its own part again.
        done = reports.read("reported", [r for r in reports.runs("reported") if r < key])
        before = {} if done is None else {r["reported"]: r["baseline"] for r in done.orderBy("batch_id").collect()}
        touched = set() if markers else set(_counts(baselines.read("arrived", [key])))
        pairs = {run: last for last, run in zip(complete, complete[1:])
                 if before.get(run) != last or {run, last} & touched}
        if pairs:
            needed = sorted(set(pairs) | set(pairs.values()))
            rows = staged.read("rows").drop("batch_id").where(F.col("run_id").isin(needed))
            reports.write("changes", key, report_of(rows, watchlist, pairs), allow_empty=True,
                          partition_by=["run_id"])
            reports.write("reported", key, spark.createDataFrame(sorted(pairs.items()), "reported string, baseline string"))

    writer = snapshots.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def collected_reports(spark: SparkSession, out_root: str, kind: str) -> DataFrame | None:
    """The newest report of every run, with ``run_id``."""
    _, columns, _ = _KINDS[kind]
    store = SnapshotStore(spark, f"{out_root}/reports", key="batch_id")
    out = store.read("changes")
    if out is None:
        return None
    newest = store.read("reported").groupBy(F.col("reported").alias("run_id")).agg(F.max("batch_id").alias("batch_id"))
    return out.join(newest, ["run_id", "batch_id"], "left_semi").select("run_id", *columns)


def _run(spark: SparkSession, root: str, kind: str, work: str | None,
         max_files_per_trigger: int | None) -> DataFrame:
    _, columns, table = _KINDS[kind]
    work = work or work_folder(spark, f"{kind}-changes-stream")
    schema = read_table(spark, root, table).schema
    stream = stream_table(spark, root, table, schema, max_files_per_trigger)
    # The table as it stands when the stream starts says which runs there are.
    sizes = materialized(read_table(spark, root, table).groupBy("run_id").agg(F.count("*").alias("rows")))
    incremental_changes_stream(stream, read_table(spark, root, "watchlist"), kind, f"{work}/out", f"{work}/checkpoint",
                               markers=lambda: sizes).awaitTermination()
    out = collected_reports(spark, f"{work}/out", kind)
    if out is None:
        empty = "run_id string, " + ", ".join(
            f"{c} {'boolean' if c == 'dotacao_exclusiva' else 'string'}" for c in columns)
        return spark.createDataFrame([], empty)
    return out


def incremental_budget_changes(spark: SparkSession, root: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Budget change report of each streamed run against the run before it."""
    return _run(spark, root, "budget", work, max_files_per_trigger)


def incremental_commitment_changes(spark: SparkSession, root: str, work: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Commitment change report of each streamed run against the run before it."""
    return _run(spark, root, "commitment", work, max_files_per_trigger)
