"""Short codes for vectors: each part is replaced by the number of the nearest codebook entry.

Codebooks are improved in rounds: every part goes to its nearest entry, then each
entry becomes the mean of its parts.  Distances to entries are saved by pivots
(LAESA): a few fixed points per part position, to which every part's distance is
computed once and stored.  Each round adds the distances between pivots and entries,
and by the triangle inequality their difference bounds the distance of part and
entry from below.  Entries are then looked at in the order of their bounds, and those
whose bound exceeds the best distance found are never evaluated.  Evaluations are in
integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_or_last, stored
from vigia.llm.vectors import usable

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
PIVOTS = 4
# Squared distances of longer vectors might not fit a 64-bit integer.
_LONGEST_SQUARE = float(1 << 58)
_ROWS_AT_ONCE = 2048


def _cut(vectors: pa.Array, parts: int) -> np.ndarray:
    """Equally long integer vectors as (row, part, component)."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), parts, -1)


def _far_apart(entries: np.ndarray, pivots: int) -> np.ndarray:
    """Some entries of one part position, each next one the furthest from those before."""
    chosen, nearest = [0], np.full(len(entries), np.inf)
    while len(chosen) < min(pivots, len(entries)):
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]).astype(float) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return entries[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of points, the last axis holding components."""
    return np.sqrt(((a.astype(float) - b.astype(float)) ** 2).sum(axis=-1))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each point (ties: the first), its squared distance, and how many were evaluated in all."""
    between = _distances(entries[:, None], pivots[None])
    bounds = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - between[None, :, p]), out=bounds)
    # Stored distances are rounded to single precision.
    bounds -= 1e-6 * (1 + to_pivots.max(initial=0) + between.max(initial=0))
    order = bounds.argsort(axis=1, kind="stable")
    bounds = np.square(np.maximum(np.take_along_axis(bounds, order, axis=1), 0))
    best, at = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    rows, evaluated = np.arange(len(points)), 0
    for k in range(len(entries)):
        rows = rows[bounds[rows, k] <= best[rows]]
        if not len(rows):
            break
        entry = order[rows, k]
        square = ((points[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (square < best[rows]) | ((square == best[rows]) & (entry < at[rows]))
        best[rows[better]], at[rows[better]] = square[better], entry[better]
        evaluated += len(rows)
    return at, best, evaluated


def _to_pivots(pivots: np.ndarray):
    """Arrow task: adds each part's distances to the pivots of its position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_cut(batch.column("vector"), len(pivots))[:, :, None], pivots[None]).astype(np.float32)
            each = away[0].size if len(away) else 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(np.arange(len(away) + 1, dtype=np.int32) * each), pa.array(away.ravel()))],
                names=[*batch.schema.names, "away"])

    return run


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, vectors, entry numbers and squared distances of some rows at a time."""
    for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
        rows = batch.slice(first, _ROWS_AT_ONCE)
        vectors = _cut(rows.column("vector"), len(codebooks))
        away = rows.column("away").flatten().to_numpy().reshape(len(vectors), *pivots.shape[:2])
        found = [nearest_entries(vectors[:, p], away[:, p], codebooks[p], pivots[p]) for p in range(len(codebooks))]
        yield first, vectors, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums(codebooks: np.ndarray, pivots: np.ndarray):
    """Arrow task: for each part position and entry the sum and number of its parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = codebooks.shape
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, vectors, at, _ in _assigned(batch, codebooks, pivots):
                slot = (at + np.arange(parts) * entries).ravel()
                np.add.at(sums, slot, vectors.reshape(-1, size))
                counts += np.bincount(slot, minlength=len(counts))
        used = np.flatnonzero(counts)
        component = np.tile(np.arange(size, dtype=np.int32), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, size).astype(np.int32)), pa.array(component), pa.array(sums[used].ravel()),
                                          pa.array(np.repeat(counts[used], size))], names=["slot", "component", "total", "n"])

    return run


def _codes(codebooks: np.ndarray, pivots: np.ndarray):
    """Arrow task: id, code and error of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, vectors, at, square in _assigned(batch, codebooks, pivots):
                codes = [row.tobytes().hex() for row in at.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, len(vectors)), pa.array(codes, pa.string()), pa.array(square.sum(axis=1))],
                                                 names=["key", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                     pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks as (part, entry, component).

    Components become ``floor(scale * x)``.  Codebooks begin as the parts of the vectors
    with the smallest ids (a null id is the largest, ties by the vector) and improve for some ``rounds``;
    an entry without parts stays.  The result has the id, the columns to ``keep``,
    ``code`` (two hex digits for each part) and ``error``, the squared distance
    of the vector and what its code stands for.

    Null vectors and those with a null or non-finite component have no code, nor
    have vectors so long that a squared distance might not fit a 64-bit integer.
    Shorter vectors, and those whose length the parts do not divide, are filled up with zeros.
    At most 256 entries are possible.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    spark = vectors.sparkSession
    plain = F.col(vector_column).cast("array<double>")
    square = F.aggregate(plain, F.lit(0.0), lambda total, x: total + (F.abs(x) * scale + 1) * (F.abs(x) * scale + 1))
    key = F.struct(F.col(id_column).alias("id"), *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)]).alias("key")
    whole = (vectors.where(usable(F.col(vector_column))).where(square < _LONGEST_SQUARE)
             .select(key, F.transform(plain, lambda x: F.floor(x * scale).cast("long")).alias("vector")))
    longest = whole.agg(F.max(F.size("vector"))).first()[0]
    length = -(-(longest or 1) // parts) * parts
    whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), length - F.size("vector"))))

    first = whole.orderBy(id_or_last("key.id"), "vector").limit(entries).select("vector").toArrow()
    codebooks = np.zeros((parts, 0, length // parts), np.int64)
    if first.num_rows:
        codebooks = _cut(first.column("vector").combine_chunks(), parts).transpose(1, 0, 2).copy()
        fixed = np.stack([_far_apart(book, pivots) for book in codebooks])
        kind = whole.schema["key"].dataType.simpleString()
        measured = stored(whole.mapInArrow(_to_pivots(fixed), f"key {kind}, vector array<long>, away array<float>"), "pivot-distances")
        for _ in range(rounds):
            # At most one row for each entry and component.
            sums = (measured.select("vector", "away").mapInArrow(_sums(codebooks, fixed), "slot int, component int, total long, n long")
                    .groupBy("slot", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
            slot, component, total, n = (sums.column(c).to_numpy() for c in ("slot", "component", "total", "n"))
            codebooks = codebooks.copy()
            codebooks.reshape(-1, codebooks.shape[2])[slot, component] = total // n
        coded = measured.mapInArrow(_codes(codebooks, fixed), f"key {kind}, code string, error long")
    else:
        coded = whole.select("key", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    named = coded.select(F.col("key.id").alias(id_column), *[F.col(f"key.kept{i}").alias(c) for i, c in enumerate(keep)], "code", "error")
    return stored(named, "vector-codes"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), keep=("label",))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
