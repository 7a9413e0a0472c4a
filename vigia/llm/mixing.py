"""Mixing document sources to target weights, by words.

Every document has a fixed random number, a hash of its id.  A source that is
to give a part of its words gives the documents whose number lies below a
threshold.  The threshold is found without sorting: words are summed by source
and bucket of the number, the bucket in which the running sum passes the
budget is cut into finer buckets, and so on, so that each step reads only the
documents of the boundary bucket.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.frames import Plain, stored

# Sources in order take these weights in turn.
WEIGHTS = (1, 2, 3)
# A document is taken at most this often.
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"

# The random numbers have 60 bits, of which each step decides 12.
_BITS, _STEP = 60, 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``source_size``.

    The sources share the sum of all sizes by weight.  None gets more than
    ``max_repeats`` times its own size; what is cut off goes to the others by
    weight.  With sources ordered by how soon they reach their limit, the
    share per unit of weight rises until the first source below its limit and
    falls after it, so its maximum is the final share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    return (sizes.withColumn("weight", weight)
            .withColumn("reach", limit / F.col("weight"))
            .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("target", F.least(limit, F.max("share").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: full copies of every document, and the number below which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    keys = ["source", "source_size", "target", "copies"]
    state = (targets.withColumn("copies", whole.cast("int"))
             .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
             .withColumn("floor", F.lit(0).cast("long")))
    for bits in range(_BITS - _STEP, -1, -_STEP):
        width = 1 << bits  # of a bucket in this step
        of = sized.withColumnsRenamed({"source": "of"})
        running = Window.partitionBy("source").orderBy("bucket")
        state = (
            state.join(of, F.col("source").eqNullSafe(F.col("of"))
                       & (F.shiftright("number", bits + _STEP) == F.shiftright("floor", bits + _STEP)))
            .groupBy(*keys, "budget", "floor", F.shiftright("number", bits).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(running))
            # The boundary: the first bucket that passes the budget.
            .where(F.col("upto") > F.col("budget"))
            .withColumn("nth", F.row_number().over(running)).where("nth = 1")
            .select(*keys, (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"),
                    (F.col("bucket") * F.lit(width)).alias("floor"), "words"))
        if bits:
            state = state.drop("words")
    # What is left is one document, or equal numbers: taken if that comes nearer.
    take = (F.col("budget") * 2 > F.col("words")).cast("long")
    return state.select("source", "copies", (F.col("floor") + take).alias("threshold"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words the mix wants of
    the source), ``copies`` and ``taken`` (``copies * size``); they replace
    input columns of those names.  Sources are ordered by code point, null
    last.  A null text has no words.  The choice depends only on ids and
    ``seed``, so reruns agree; rows that share an id are taken together.  Each
    source misses its target by at most half of one document.
    """
    plain = Plain(docs)
    text, source = F.col(plain[text_column]), plain[source_column]
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(plain[id_column])), 64 - _BITS)
    size = F.when(text.isNull(), 0).otherwise(F.regexp_count(text, F.lit(WORD))).cast("long")
    sized = stored(plain.df.select(F.col(source).cast("string").alias("source"), number.alias("number"), size.alias("size")),
                   "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "targets")
    plan = stored(
        targets.join(_thresholds(sized, targets).withColumnRenamed("source", "of"),
                     F.col("source").eqNullSafe(F.col("of")), "left")
        # A source without a boundary is taken whole or not at all.
        .withColumn("copies", F.coalesce("copies", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size")))
                                         .otherwise(0)).cast("int"))
        .select("source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mix")
    mixed = (plain.df.withColumns({"number": number, "size": size})
             .join(plan.withColumnRenamed("copies", "whole"), F.col(source).cast("string").eqNullSafe(F.col("source")))
             .withColumn("copies", F.col("whole") + (F.col("number") < F.col("threshold")).cast("int"))
             .withColumn("taken", F.col("copies") * F.col("size")))
    return _restore(plain, mixed)


def _restore(plain: Plain, mixed: DataFrame) -> DataFrame:
    return plain.restore(mixed.drop("source"), ["size", "source_size", "target", "copies", "taken"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
