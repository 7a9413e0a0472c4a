"""Exact top-k search over a pivot-distance index.

The table is cut into blocks by pivot and distance: each vector belongs to its
nearest pivot, and a block holds a range of distances to one pivot, or the borders
of a few.  A query first searches the block nearest to it.  Its ``k``-th best
score there tells, by the triangle inequality, which other blocks can hold a
better one; it visits only these.

Within a block the same index works once more, with pivots of the block and a
sorted array of pivot numbers and distances.  A query looks at the vectors whose
distance to their pivot differs from its own by at most a radius: an annulus
around every pivot, a range of the array.  By the triangle inequality all others
are further from the query than the radius, so once the ``k``-th best score found
is out of their reach, the search stops; until then the annuli grow.

Scores are inner products of integer vectors.  One more component,
``sqrt(M**2 - |x|**2)`` with M the longest vector (of the table, or of the block),
makes the largest product the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_or_last, stored
from vigia.llm.vectors import best_found, best_rows, block_count, by_length, search_blocks, usable

# Pivots that cut the table into blocks, and the vectors they are chosen from.
TABLE_PIVOTS = 32
PIVOT_SAMPLE = 1024
# Pivots within a block.
PIVOTS = 16
GROWTH = 1.3
SCALE = 256
# Products of longer vectors might not fit a 64-bit integer.
_LONGEST_SQUARE = float(1 << 62)


def _far_apart(lifted: np.ndarray, count: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Positions of vectors far from each other; the nearest of them to each vector, and its distance.

    Each next one is the vector furthest from those before.
    """
    chosen, nearest, pivot_of = [0], np.full(len(lifted), np.inf), np.zeros(len(lifted), np.int64)
    for i in range(min(count, len(lifted))):
        away = np.sqrt(((lifted - lifted[chosen[i]]) ** 2).sum(axis=1))
        closer = away < nearest
        nearest[closer], pivot_of[closer] = away[closer], i
        chosen.append(int(nearest.argmax()))
    return chosen[:-1], pivot_of, nearest


def _index(k: int, pivots: int):
    def index(ids: np.ndarray, rows: np.ndarray):
        n = len(rows)
        plain = rows.astype(np.float64)
        squares = (plain * plain).sum(axis=1)
        longest = squares.max()
        lifted = np.column_stack([plain, np.sqrt(np.maximum(longest - squares, 0))])
        chosen, pivot_of, nearest = _far_apart(lifted, pivots)
        centres = lifted[chosen]
        stride = 4 * np.sqrt(longest) + 1  # longer than any distance between rows
        keys = pivot_of * stride + nearest
        order = keys.argsort(kind="stable")
        keys, ids_by_key = keys[order], ids[order]
        whole, plain = rows[order], plain[order]
        starts = np.searchsorted(pivot_of[order], np.arange(len(centres) + 1))

        def one(query_id: int, query: np.ndarray, floor: float):
            own = query.astype(np.float64)
            base = float(own @ own + longest)  # distance**2 = base - 2 * product
            # Doubles hold such integers exactly, and multiply faster.
            exact, query = (plain, own) if base < 1 << 52 else (whole, query)
            slack = 1e-6 * (1 + np.sqrt(base))
            away = np.sqrt(((centres[:, :-1] - own) ** 2).sum(axis=1) + centres[:, -1] ** 2)
            if np.isnan(floor):
                floor = -np.inf
                radius = max(float(np.abs(away - nearest[chosen]).min()), 0.05 * np.sqrt(base), slack)
            else:
                radius = np.sqrt(max(base - 2 * floor, 0)) * (1 + 1e-6) + 2 * slack
            middle = np.arange(len(centres)) * stride + away
            low = high = np.clip(np.searchsorted(keys, middle), starts[:-1], starts[1:])
            at, value = np.empty(0, np.int64), np.empty(0, exact.dtype)
            while True:
                lower = np.clip(np.searchsorted(keys, middle - radius - slack), starts[:-1], starts[1:])
                upper = np.clip(np.searchsorted(keys, middle + radius + slack, side="right"), starts[:-1], starts[1:])
                new = np.concatenate([np.arange(a, b) for a, b in
                                      [*zip(lower.tolist(), low.tolist()), *zip(high.tolist(), upper.tolist())] if a < b]
                                     or [np.empty(0, np.int64)])
                low, high = lower, upper
                new = new[ids_by_key[new] != query_id]
                if len(new):
                    at, value = np.append(at, new), np.append(value, exact[new] @ query)
                    best = best_rows(value, ids_by_key[at], k)
                    at, value = at[best], value[best]
                # All others are further than the radius, and so score less than this.
                others = (base - radius * radius) / 2 + slack
                if (high - low).sum() == n or floor > others or len(at) == k and value[-1] > others:
                    useful = value >= floor
                    return order[at[useful]], value[useful].astype(np.int64)
                radius *= GROWTH

        def answer(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray):
            found = [one(*query) for query in zip(query_ids, queries, floors)]
            return (np.repeat(np.arange(len(found)), [len(at) for at, _ in found]),
                    *(np.concatenate(column) for column in zip(*found)))

        return answer

    return index


def _table_pivots(rows: DataFrame, longest: float) -> np.ndarray:
    """Far apart vectors of a bounded sample, the additional component first, shorter ones filled up with zeros."""
    sample = [np.array(r["vector"], np.float64) for r in
              rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(PIVOT_SAMPLE).collect()]
    if not sample:
        return np.zeros((1, 1))
    lifted = np.zeros((len(sample), 1 + max(map(len, sample))))
    for row, vector in zip(lifted, sample):
        row[0], row[1:1 + len(vector)] = np.sqrt(max(longest - vector @ vector, 0)), vector
    return lifted[_far_apart(lifted, TABLE_PIVOTS)[0]]


def _with_distances(df: DataFrame, pivots: np.ndarray, longest: float | None) -> DataFrame:
    """Add ``away``, the distance to each pivot; the additional component is 0 without ``longest`` (for queries)."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = np.empty((batch.num_rows, len(pivots)))
            for at, vectors in by_length(batch.column("vector")):
                vectors = vectors.astype(np.float64)
                squares = (vectors * vectors).sum(axis=1)
                more = np.sqrt(np.maximum(longest - squares, 0)) if longest is not None else np.zeros(len(at))
                shared = min(vectors.shape[1], pivots.shape[1] - 1)
                products = np.outer(more, pivots[:, 0]) + vectors[:, :shared] @ pivots[:, 1:shared + 1].T
                away[at] = np.sqrt(np.maximum((squares + more * more)[:, None] + (pivots * pivots).sum(axis=1) - 2 * products, 0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(pivots), pa.int32()), pa.array(away.ravel()))
            yield pa.record_batch([batch.column("id"), batch.column("vector"), lists], names=["id", "vector", "away"])

    return df.select("id", "vector").mapInArrow(task, "id long, vector array<long>, away array<double>")


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
               vector_column: str = "embedding", scale: int = SCALE, pivots: int = PIVOTS) -> DataFrame:
    """For each query the ``k`` rows with the highest integer inner product, its own id left out.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, ties to the smaller id.  Null vectors and those
    with a null or non-finite component take no part, nor do vectors so long
    that a product might not fit a 64-bit integer.  Vectors are compared with
    those of their own length only.  Rows that repeat a query's id are one query
    with several vectors, answered by the best finds of all; every row with its
    id is left out.
    """
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    length = F.aggregate(F.col(vector_column).cast("array<double>"), F.lit(0.0),
                         lambda total, x: total + (F.abs(x) * scale + 1) * (F.abs(x) * scale + 1))

    def part(df: DataFrame) -> DataFrame:
        return (df.where(usable(F.col(vector_column))).where(length < _LONGEST_SQUARE)
                .select(id_or_last(id_column).alias("id"), scaled.alias("vector")))

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = part(vectors)
    count, longest = rows.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0.0))).first()
    blocks, centres = block_count(count), _table_pivots(rows, longest)
    # The hash spreads copies of one vector over several blocks.
    order = ["length", "pivot", "distance", F.xxhash64("id", "vector")]
    placed = stored(_with_distances(rows, centres, longest)
                    .select("id", "vector", F.size("vector").alias("length"), F.array_min("away").alias("distance"),
                            F.array_position("away", F.array_min("away")).cast("int").alias("pivot"))
                    .repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id()), "blocks")
    rings = placed.groupBy("length", "pivot", "block").agg(F.min("distance").alias("nearest"), F.max("distance").alias("furthest"))

    asked = stored(_with_distances(part(queries).distinct(), centres, None)
                   .withColumns({"query": F.monotonically_increasing_id(), "base": square + F.lit(longest)}), "queries")
    # How near a block's rows can be to a query.
    gaps = (asked.select("query", F.size("vector").alias("length"), F.posexplode("away").alias("pivot", "to_pivot"))
            .withColumn("pivot", F.col("pivot") + 1).join(rings, ["length", "pivot"])
            .groupBy("query", "block").agg(
                F.min(F.greatest(F.col("nearest") - F.col("to_pivot"), F.col("to_pivot") - F.col("furthest"), F.lit(0.0))).alias("gap"),
                F.min("to_pivot").alias("to_pivot")))
    homes = stored(gaps.groupBy("query").agg(F.min_by("block", F.struct("gap", "to_pivot", "block")).alias("home")), "homes")
    first = asked.join(homes, "query").select("id", "vector", F.col("home").alias("block"), F.lit(None).alias("floor"))
    found = stored(search_blocks(placed, first, blocks, _index(k, pivots), "long"), "found")

    floors = best_found(found, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    near = F.greatest(F.col("gap") - 1e-6 * (1 + F.sqrt("base")), F.lit(0.0))
    reachable = (F.col("base") * (1 + 1e-9) - near * near) / 2 + 1 >= F.col("floor")
    others = (asked.join(floors, "id", "left").join(gaps, "query").join(homes, "query")
              .where((F.col("block") != F.col("home")) & (F.col("floor").isNull() | reachable)))
    return best_found(found.unionByName(search_blocks(placed, others, blocks, _index(k, pivots), "long")), k)


def embedding_top_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest integer scores of every fiftieth embedding, searched among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"), 5)
