"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are projected onto random lines, and the projections on each line are
kept in a sorted array.  A query opens a window around its own projection on
every line; a vector collides on a line if it lies in the window.  Near vectors
collide on most lines, so only those that collide often enough are compared
with the query.  Windows then widen step by step (virtual rehashing: nothing is
hashed anew) until the ``k`` best found are nearer than the radius for which the
windows were made.  The projections need no bucket borders, and any radius uses
the same arrays.

The measure is the largest inner product.  One more component,
``sqrt(M**2 - |x|**2)`` with M the longest vector of the block, turns it into
the smallest distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_or_last
from vigia.llm.vectors import best_found, best_rows, block_count, search_blocks, usable

LINES = 32
# Half a window's width, in units of the radius: a vector at the radius collides on 87 % of the lines.
HALF_WIDTH = 1.5
# Share of lines to collide on. Of vectors at the radius, about 98 % pass.
COLLISIONS = 0.72
# How much the radius grows from one step to the next.
GROWTH = 1.15
_QUERIES_AT_ONCE = 128


def _index(k: int, lines: int, seed: int):
    def index(ids: np.ndarray, rows: np.ndarray):
        n, size = rows.shape
        squares = (rows * rows).sum(axis=1)
        longest = squares.max()
        directions = np.random.default_rng(seed).standard_normal((size + 1, lines))
        projected = np.column_stack([rows, np.sqrt(np.maximum(longest - squares, 0))]) @ directions
        order = projected.argsort(axis=0)
        arrays = np.take_along_axis(projected, order, axis=0).T.copy()
        order = order.T.copy()
        need = int(np.ceil(COLLISIONS * lines))

        def borders(centres: np.ndarray, side: str) -> np.ndarray:
            """Where each query's value stands in the sorted array of each line."""
            return np.column_stack([np.searchsorted(arrays[line], centres[:, line], side=side) for line in range(lines)])

        def some(query_ids: np.ndarray, batch: np.ndarray):
            centres = batch @ directions[:size]
            base = (batch * batch).sum(axis=1) + longest  # distance**2 = base - 2 * inner product
            # The first radius: a typical nearest distance, from a few rows.
            near = (batch @ rows[:: max(1, n // 64)].T).max(axis=1)
            radius = np.sqrt(np.maximum(base - 2 * near, 1e-12 * base))
            active = np.arange(len(batch))
            low = borders(centres, "left")
            high = low.copy()
            counts = np.zeros((len(batch), n), np.int32)
            seen = np.zeros((len(batch), n), bool)
            value = np.full((len(batch), n), -np.inf)
            while len(active):
                reach = HALF_WIDTH * radius[active, None]
                lower, upper = borders(centres[active] - reach, "left"), borders(centres[active] + reach, "right")
                still = []
                for i, left, right in zip(active.tolist(), lower, upper):
                    # Only rows that newly enter a window are counted.
                    ends = zip(range(lines), left.tolist(), low[i].tolist(), high[i].tolist(), right.tolist())
                    entering = [order[line, a:b] for line, *at in ends for a, b in (at[:2], at[2:]) if a < b]
                    if entering:
                        counts[i] += np.bincount(np.concatenate(entering), minlength=n)
                    low[i], high[i] = left, right
                    new = np.flatnonzero((counts[i] >= need) & ~seen[i])
                    seen[i, new] = True
                    # Summed row by row, so that equal vectors get equal scores.
                    value[i, new] = (rows[new] * batch[i]).sum(axis=1)
                    wanted = min(k + 1, n)  # one more, as a query may find itself
                    done = seen[i].all()
                    if not done and seen[i].sum() >= wanted:
                        kth = np.partition(value[i], n - wanted)[n - wanted]
                        done = base[i] - 2 * kth <= radius[i] ** 2
                    if not done:
                        still.append(i)
                active = np.array(still, np.int64)
                radius[active] *= GROWTH
            for i in range(len(batch)):
                at = np.flatnonzero(seen[i] & (ids != query_ids[i]))
                at = at[best_rows(value[i, at], ids[at], k)]
                yield np.full(len(at), i), at, value[i, at]

        def answer(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray):
            parts = [(asked + start, found, scores) for start in range(0, len(queries), _QUERIES_AT_ONCE)
                     for asked, found, scores in some(query_ids[start:start + _QUERIES_AT_ONCE], queries[start:start + _QUERIES_AT_ONCE])]
            return tuple(np.concatenate(column) for column in zip(*parts))

        return answer

    return index


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", lines: int = LINES, seed: int = 1) -> DataFrame:
    """For each query vector its ``k`` nearest by inner product, itself (its id) left out.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the inner
    product in double precision), ties to the smaller id.  Null and zero
    vectors, and those with a null or non-finite component, take no part.
    Vectors are compared with those of their own length only.  Rows that
    repeat a query's id are one query with several vectors, answered by the
    best finds of all; every row with its id is left out.

    Rows are dealt over blocks by a hash, as copies of one vector would crowd
    any place that depends on it.
    """
    vector = F.col(vector_column).cast("array<double>")

    def part(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_column).alias("id"), vector.alias("vector"))
                .where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)))

    rows = part(vectors)
    blocks = block_count(rows.count())
    dealt = rows.select(id_or_last("id").alias("id"), "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias("block"))
    visits = part(queries).distinct().select(id_or_last("id").alias("id"), "vector", F.lit(None).alias("floor"),
                                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return best_found(search_blocks(dealt, visits, blocks, _index(k, lines, seed), "double"), k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
