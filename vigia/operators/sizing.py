"""Size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       bound_by: DataFrame | None = None, factor: int = 1) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The rows are counted on ``df`` itself, or, when ``df`` is derived from a
    plain table with at most ``factor`` output rows per input row, on that
    table (``bound_by``), which is a cheaper scan and still a proven bound.
    Larger inputs are left to the planner, which then shuffles both sides.
    """
    source = df if bound_by is None else bound_by
    limit = max_rows // max(factor, 1)
    n = source.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


# Inputs estimated below this size are cheap to redistribute.
SPREAD_MAX_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Spread a small DataFrame over all cores before CPU-heavy row work.

    Small inputs (a single small file, or a shuffle output that adaptive
    execution would merge into one partition) are redistributed round
    robin; inputs estimated above ``max_bytes`` keep their partitioning, so
    no shuffle is added where the data itself provides parallelism.
    """
    if estimated_bytes(df) > max_bytes:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
