"""DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.session import work_folder

# Stands for a missing id wherever ids are compared: such rows come last.
NO_ID = (1 << 63) - 1


class _Folders(threading.local):
    """Folders that `stored` wrote in this thread, in order; those of jobs beside it are not its own."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_FOLDERS = _Folders()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor does not recompute what went before)
    and gives later joins plain inputs, whose skewed partitions Spark splits.
    """
    path = work_folder(df.sparkSession, name)
    _FOLDERS.paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredSteps:
    """Keeps the newest of a chain of stored results and removes what led to it."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.begun = spark, len(_FOLDERS.paths)

    def next(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df``, then remove all that was stored since the beginning, the result before it too."""
        out = stored(df, name)
        paths = _FOLDERS.paths
        old, paths[self.begun:] = paths[self.begun:-1], paths[-1:]
        for folder in old:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return out


def stored_in_batches(df: DataFrame, name: str, rows: int = 1000) -> DataFrame:
    """`stored` for Python tasks over long texts, which get at most ``rows`` of them at a time.

    Each batch is held outside the heap, by Spark and by Python.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = df.sparkSession.conf
    given = conf.get(setting)
    conf.set(setting, rows)
    try:
        return stored(df, name)
    finally:
        conf.set(setting, given)


class Plain:
    """A DataFrame under column names ``c0, c1, ...``, so that no name of its own can clash.

    ``restore`` gives the original names back; added columns replace input
    columns of the same name.
    """

    def __init__(self, df: DataFrame) -> None:
        self.names = df.columns
        self.df = df.toDF(*[f"c{i}" for i in range(len(self.names))])

    def __getitem__(self, name: str) -> str:
        return f"c{self.names.index(name)}"

    def restore(self, df: DataFrame, added: Sequence[str] = ()) -> DataFrame:
        new = {a.lower() for a in added}
        kept = [F.col(f"c{i}").alias(n) for i, n in enumerate(self.names) if n.lower() not in new]
        return df.select(*kept, *added)


def id_or_last(column: str | Column) -> Column:
    """An integer id with null as the largest."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(NO_ID)).cast("long")
