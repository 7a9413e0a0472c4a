"""Both change reports as sheets: display labels, fixed column order, money as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.operators.frames import label_columns
from vigia.operators.runs import stored_runs
from vigia.plans import budget, commitments
from vigia.session import work_folder
from vigia.sources.store import SnapshotStore
from vigia.sources.tables import read_table

# Sheet name, report module and the snapshots it compares.
SHEETS = [("mudancas_execucao", budget, "budget_snapshots"), ("mudancas_empenhos", commitments, "commitment_snapshots")]


def change_report_sheets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the change reports of the newest runs as sheets; one row per sheet with its labels and lines.

    A report without changes writes nothing, so the sheet written before stays.
    """
    store = SnapshotStore(spark, out_root or work_folder(spark, "sheets"))
    rows = []
    for name, report, table in SHEETS:
        runs = stored_runs(read_table(spark, root, table))
        sheet = label_columns(report.current_report(spark, root), report.REPORT_LABELS)
        rows.append((name, sheet.columns, store.write(name, runs[-1], sheet) if runs else 0))
    return spark.createDataFrame(rows, "report string, labels array<string>, rows long")
