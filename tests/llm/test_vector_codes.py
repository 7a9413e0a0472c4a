"""Vector codes against plain evaluation of every entry."""

import numpy as np
import pytest

from vigia.llm.vector_codes import codebooks_digest, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, key string, code int"


def made_up_vectors(n=700, size=16, seed=0):
    rng = np.random.default_rng(seed)
    x = (rng.standard_normal((n, size)) * rng.uniform(0.1, 2, (n, 1))).astype(np.float32)
    x[n // 2:n // 2 + 40] = x[5]  # copies
    rows = [(i, v.tolist(), i % 3 or None, "x", 7) for i, v in enumerate(x)]
    odd = [None, [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [float("inf")] * size, [1e30] * size, [0.5, -0.25], []]
    return rows + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)] + [(None, x[7].tolist(), 1, "", 1), (3, x[3].tolist(), 1, "", 1)]


def plainly(rows, parts, entries, rounds, size=16):
    kept = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and abs(x) < 1e9 for x in v)]
    kept = [(float("inf") if i is None else i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] + [0] * (size - len(v))) for i, v in kept]
    kept.sort()
    cut = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        squares = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        at = squares.argmin(axis=2)
        if last:
            return sorted(("".join(f"{a:02x}" for a in row), int(s.min(axis=1).sum())) for row, s in zip(at, squares)), books
        for p in range(parts):
            for e in range(entries):
                own = cut[at[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("parts, entries", [(4, 20), (16, 64)])
def test_codes_match_plain_evaluation(spark, parts, entries):
    rows = made_up_vectors(seed=parts)
    df, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=("label", "key"), parts=parts, entries=entries)
    want, plain = plainly(rows, parts, entries, 2)
    assert df.columns == ["vec_id", "label", "key", "code", "error"]
    assert (books == plain).all()
    assert sorted((r["code"], r["error"]) for r in df.collect()) == want


def test_bounds_save_evaluations():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-500, 500, (2000, 4)), rng.integers(-500, 500, (64, 4))
    pivots = entries[:4]
    away = np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(axis=2)).astype(np.float32)
    at, best, evaluated = nearest_entries(points, away, entries, pivots)
    squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (at == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()
    assert evaluated < 0.25 * squares.size


def test_few_or_no_vectors(spark):
    df, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert df.count() == 0 and books.size == 0
    df, books = compress_vectors(spark.createDataFrame([(2, [1.0, -0.001], None, None, None), (1, None, None, None, None)], SCHEMA), parts=2)
    assert [tuple(r) for r in df.collect()] == [(2, "0000", 0)]
    assert books.tolist() == [[[256]], [[-1]]] and len(codebooks_digest(books)) == 64
