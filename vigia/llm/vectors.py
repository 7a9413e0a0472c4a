"""Searching query vectors against blocks of rows.

Each row lies in one block.  Each query visits the blocks that its operator
names.  A task reads the rows of a block first, builds one index over them, and
then answers the visiting queries as they stream by, so it never holds more than
a block's rows and one batch of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block, on average.
BLOCK_ROWS = 16384
# Blocks there are at least, so that small tables use all cores.
LEAST_BLOCKS = 12

# answer(query ids, queries, floors) -> query positions, row positions, scores.
# Rows that score less than a query's floor (NaN: none) are of no use to it.
Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# index(ids, vectors) -> answer
Index = Callable[[np.ndarray, np.ndarray], Answer]


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def block_count(rows: int) -> int:
    return max(LEAST_BLOCKS, -(-rows // BLOCK_ROWS))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Neighbouring rows of one length, block and kind (row or query)."""
    length, block, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "block", "asks"))
    new = (np.diff(length) != 0) | (np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)
    borders = [0, *(np.flatnonzero(new) + 1).tolist(), len(length)]
    for a, b in zip(borders, borders[1:]):
        if a < b:
            yield (int(length[a]), int(block[a])), bool(asks[a]), batch.slice(a, b - a)


def search_blocks(rows: DataFrame, visits: DataFrame, blocks: int, index: Index, score_type: str) -> DataFrame:
    """What each query finds in each block that it visits: ``query_id``, ``vec_id`` and ``score``.

    Both inputs hold ``id``, ``vector`` (arrays without nulls) and ``block``
    (from 0 to ``blocks`` - 1), visits also ``floor``.  Vectors are compared with
    those of their own length.  Every row is shuffled once, however many queries there are.
    """
    kinds = [pa.int64(), pa.int64(), pa.float64() if score_type == "double" else pa.int64()]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, answer, ids = None, [], None, None
        for batch in batches:
            for key, asks, part in _runs(batch):
                if key != current:
                    current, held, answer = key, [], None
                if not asks:
                    held.append((part.column("id").to_numpy(), matrix(part.column("vector"))))
                elif held:
                    if answer is None:
                        ids = np.concatenate([i for i, _ in held])
                        answer = index(ids, np.concatenate([v for _, v in held]))
                    query_ids = part.column("id").to_numpy()
                    floors = part.column("floor").to_numpy(zero_copy_only=False).astype(np.float64)
                    asked, found, scores = answer(query_ids, matrix(part.column("vector")), floors)
                    yield pa.record_batch([pa.array(c, t) for c, t in zip((query_ids[asked], ids[found], scores), kinds)],
                                          names=["query_id", "vec_id", "score"])

    def side(df: DataFrame, asks: bool) -> DataFrame:
        return df.select(F.size("vector").alias("length"), F.col("block").cast("int").alias("block"), F.lit(asks).alias("asks"), "id", "vector",
                         F.col("floor").cast("double").alias("floor") if asks else F.lit(None).cast("double").alias("floor"))

    return (side(rows, False).unionByName(side(visits, True)).where("length > 0")
            .repartitionById(blocks, F.col("block")).sortWithinPartitions("length", "block", "asks")
            .mapInArrow(task, f"query_id long, vec_id long, score {score_type}"))


def best_found(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best finds of each query with their ``rank`` (from 1): the highest score first, ties to the smaller id."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and matrix of the vectors of each length."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, matrix(vectors.take(pa.array(at))) if length else np.empty((len(at), 0))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]
