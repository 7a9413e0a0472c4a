"""One whole monitoring cycle for run R.

Order of work, chosen so that a stop at any point can be rerun safely:

1. record R's request counts;
2. build R's budget and commitment snapshots from the landed responses and
   stage them (written once, read back: the plans are not recomputed);
3. diff each staged snapshot against its baseline P, the newest completed
   run before R, and write both change reports;
4. only then publish R's non-empty snapshots, which makes R the baseline of
   the next run.

Baselines come from the stored snapshot tables and from runs this store
has completed.  A rerun of R never uses R itself as its baseline, so it
gives the same outputs; an empty snapshot leaves P as the baseline and its
report is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.records import classify_responses
from vigia.operators.runs import stored_runs
from vigia.plans import budget, commitments
from vigia.plans.landing import build_budget_snapshot, build_commitment_snapshot, run_counts
from vigia.operators.sizing import spread
from vigia.session import materialized, work_folder
from vigia.sources.store import SnapshotStore
from vigia.sources.tables import read_table

OUTPUTS = ["execucao", "empenhos", "mudancas_execucao", "mudancas_empenhos"]


def _baseline(store: SnapshotStore, dataset: str, table: DataFrame, run_id: str):
    """Newest completed run before ``run_id`` and its rows (store first, then table)."""
    in_store = store.baseline_run(dataset, run_id)
    in_table = [r for r in stored_runs(table) if r < run_id]
    best_table = max(in_table) if in_table else None
    if in_store is not None and (best_table is None or in_store >= best_table):
        return in_store, store.read(dataset, [in_store])
    if best_table is not None:
        return best_table, table.where(F.col("run_id") == best_table)
    return None, None


def _diff(kind: str, staged: DataFrame, run_id: str, base_run: str | None,
          base_rows: DataFrame | None, watchlist: DataFrame) -> DataFrame:
    module = budget if kind == "budget" else commitments
    cur = staged.withColumn("run_id", F.lit(run_id))
    if kind == "budget":
        cols = ["run_id", "row_seq", "dotacao", "dotacao_exclusiva", *budget.WATCHED_MEASURES,
                "data_hora_extracao"]
    else:
        shared = commitments.comparable_measures(base_rows, cur) if base_rows is not None \
            else commitments.measure_columns(cur)
        cols = ["run_id", "row_seq", *commitments.DESCRIPTIVE, *shared, "data_hora_extracao"]
    rows = cur.select(*cols)
    if base_rows is not None:
        rows = rows.unionByName(base_rows.select(*cols))
    return module.change_report(rows, watchlist, {run_id: base_run}).drop("run_id")


def monitoring_cycle(spark: SparkSession, root: str, run_id: str | None = None,
                     store_root: str | None = None) -> dict[str, int]:
    """Run the cycle for R and return the row count of each output."""
    responses = read_table(spark, root, "api_responses")
    watchlist = read_table(spark, root, "watchlist")
    if run_id is None:
        run_id = responses.agg(F.max("run_id")).first()[0]
    store = SnapshotStore(spark, store_root or work_folder(spark, "monitor"))
    staging = SnapshotStore(spark, f"{store.root}/staging")
    # The run's responses are parsed and classified once, for the counts and
    # for both snapshots.
    run = materialized(classify_responses(spread(responses.where(F.col("run_id") == run_id))))

    store.write("run_counts", run_id, run_counts(run), allow_empty=True)

    counts: dict[str, int] = {}
    builds = {"execucao": build_budget_snapshot(watchlist, run, run_id),
              "empenhos": build_commitment_snapshot(watchlist, run, run_id)}
    tables = {"execucao": read_table(spark, root, "budget_snapshots"),
              "empenhos": read_table(spark, root, "commitment_snapshots")}
    staged: dict[str, DataFrame | None] = {}
    for name, snap in builds.items():
        counts[name] = staging.write(name, run_id, snap)
        staged[name] = staging.read(name, [run_id]).drop("run_id") if counts[name] else None

    for name, report, kind in (("execucao", "mudancas_execucao", "budget"),
                               ("empenhos", "mudancas_empenhos", "commitment")):
        if staged[name] is None:
            counts[report] = 0
            continue
        base_run, base_rows = _baseline(store, name, tables[name], run_id)
        changes = _diff(kind, staged[name], run_id, base_run, base_rows, watchlist)
        counts[report] = store.write(report, run_id, changes, allow_empty=True)

    for name in ("execucao", "empenhos"):
        if staged[name] is not None:
            store.write(name, run_id, staged[name])
    return counts


def daily_monitoring_run(spark: SparkSession, root: str, run_id: str | None = None,
                         store_root: str | None = None) -> DataFrame:
    """Row counts of the four outputs of one monitoring cycle."""
    counts = monitoring_cycle(spark, root, run_id, store_root)
    return spark.createDataFrame([(o, int(counts.get(o, 0))) for o in OUTPUTS],
                                 "output string, rows bigint")
