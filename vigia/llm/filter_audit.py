"""What quality filters remove in every order in which they can be applied.

A document's outcome in all orders depends only on which filters it fails: its
mask.  Each mask has one wide integer whose 64-bit fields say, for every step of
every order, whether such a document is still kept, is removed there, or fails a
filter that would have removed it had it come earlier.  Adding these integers up adds
all fields at once, and a field is too wide to run over, so the sum of a part's
documents holds every count of every order.  Equal rows are counted by Spark first
and enter the sum as one multiple.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_or_last, stored

FIELD_BITS = 64
# What a field counts, in the order of the fields.
COUNTED = ["kept", "removed", "redundant", "good_lost", "toxic_lost"]
_SPACE = r"[\x20\x09-\x0D]+"


def failure_conditions(text: Column) -> dict[str, Column]:
    """The conditions that the text alone decides: A to D. Words are runs of characters other than ASCII white space.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % capital
    letters; D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals.cast("long") > 5 * F.char_length(text).cast("long"), "D": text.rlike(r"[#$%&*|]")}


def outcomes(filters: str) -> tuple[list[str], np.ndarray]:
    """The orders of some filters, and what becomes of each mask: (mask, order, step, kept / removed / redundant)."""
    orders = ["".join(p) for p in permutations(filters)]
    bits = np.array([[1 << filters.index(f) for f in order] for order in orders])
    fails = (np.arange(1 << len(filters))[:, None, None] & bits) > 0
    gone = np.logical_or.accumulate(fails, axis=2)
    before = np.concatenate([np.zeros_like(gone[:, :, :1]), gone[:, :, :-1]], axis=2)
    return orders, np.stack([~gone, fails & ~before, fails & before], axis=3)


def _wide(fields: np.ndarray) -> int:
    """Counts as one integer of `FIELD_BITS` each."""
    return int.from_bytes(fields.astype("<u8").tobytes(), "little")


def _part_sums(filters: str):
    """Arrow task over rows (part, mask, good, toxic, n) sorted by part: every order and step of each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, table = outcomes(filters)
        shape = (len(orders), len(filters), len(COUNTED))
        nothing = np.zeros_like(table[:, :, :, 1])
        integers = {(good, toxic): [_wide(f) for f in np.concatenate(
            [table, np.stack([table[:, :, :, 1] if good else nothing, table[:, :, :, 1] if toxic else nothing], axis=3)], axis=3)]
            for good in (False, True) for toxic in (False, True)}

        def out(part: str, total: int) -> pa.RecordBatch:
            counts = np.frombuffer(total.to_bytes(int(np.prod(shape)) * FIELD_BITS // 8, "little"), "<i8").reshape(shape)
            letters = np.array([list(order) for order in orders])
            removed = counts[:, :, COUNTED.index("removed")]
            # In the last step a filter removes what fails no other; all orders together give its Shapley sum.
            unique, shapley = np.zeros_like(removed), np.zeros_like(removed)
            for f in filters:
                unique[letters == f] = removed[:, -1][letters[:, -1] == f][0]
                shapley[letters == f] = removed[letters == f].sum()
            steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
            columns = {"part": pa.array([part] * len(steps)), "filter_order": pa.array(np.repeat(orders, len(filters)).tolist()),
                       "step": pa.array(steps), **{name: pa.array(counts[:, :, i].ravel()) for i, name in enumerate(COUNTED)},
                       "unique_fails": pa.array(unique.ravel()), "shapley": pa.array(shapley.ravel())}
            return pa.RecordBatch.from_pydict(columns)

        part, total = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if part is not None and row["part"] != part:
                    yield out(part, total)
                    total = 0
                part = row["part"]
                total += row["n"] * integers[row["good"], row["toxic"]][row["mask"]]
        if part is not None:
            yield out(part, total)

    return run


def audit_filters(rows: DataFrame, filters: str) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``rows`` has a ``part``, a boolean column for each letter of ``filters`` (true:
    fails it; null: passes), and booleans ``good`` and ``toxic`` (null: false).  A null part
    counts as ``''``.  Every part has all orders and steps, zeros included; an empty
    table has no parts.
    """
    no = F.lit(False)
    mask = sum((F.coalesce(F.col(f), no).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    counted = (rows.select(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask"),
                           *[F.coalesce(F.col(c), no).alias(c) for c in ("good", "toxic")])
               .groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n")))
    fields = ", ".join(f"{c} long" for c in [*COUNTED, "unique_fails", "shapley"])
    return (counted.repartition("part").sortWithinPartitions("part")
            .mapInArrow(_part_sums(filters), f"part string, filter_order string, step int, {fields}"))


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of the filters A to E each document fails, beside its source and labels.

    E: a row with a smaller ``doc_id`` has the same text.  A null text is empty, and
    a null id the largest; of repeated rows with the smallest id none fails E.
    A document is good or toxic if any of its label rows says so.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.md5(text)).alias("digest")
    judged = stored(docs.select(id_or_last("doc_id").alias("id"), digest, F.col("source").cast("string").alias("part"),
                                *[c.alias(name) for name, c in failure_conditions(text).items()]), "failures")
    # The first row of every text is found again by its id, as very many rows can share a text.
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return (judged.join(firsts, ["id", "digest"], "left").join(known, "id", "left")
            .select("id", "part", "A", "B", "C", "D", F.col("first").isNull().alias("E"), "good", "toxic"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the five filters over the documents of a folder of tables, by source."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(filter_failures(docs, labels), "ABCDE")
