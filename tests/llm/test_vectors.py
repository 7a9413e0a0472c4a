"""Vector searches against all-pairs versions."""

import numpy as np
import pytest

from vigia.llm import neighbours
from vigia.llm import top_scores as scores
from vigia.llm.neighbours import nearest_neighbours
from vigia.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, rank int, block int"


def made_up_vectors(n=900, size=16, seed=0):
    rng = np.random.default_rng(seed)
    x = (rng.standard_normal((n, size)) * rng.uniform(0.2, 3, (n, 1))).astype(np.float32)
    x[n // 2:n // 2 + 60] = x[3]  # copies
    rows = [(i, v.tolist(), None, 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [float("inf")] * size, [1.0, 2.0], [2.0, 1.0], []]
    return rows + [(1000 + 20 * i, v, None, 0) for i, v in enumerate(odd)]


def best(rows, queries, k, score):
    out = {}
    for q, v in queries:
        found = sorted((-score(v, w), i) for i, w in rows if i != q and len(w) == len(v))[:k]
        out[q] = [(i, -s) for s, i in found]
    return out


def by_query(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def good(v, zero):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v))


def test_neighbours_recall(spark):
    data = made_up_vectors()
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    got = by_query(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10))
    rows = [(i, np.array(v, np.float64)) for i, v, *_ in data if good(v, False)]
    want = best(rows, [r for r in rows if r[0] % 20 == 0], 10, lambda a, b: float((a * b).sum()))
    want = {q: v for q, v in want.items() if v}
    assert got.keys() == want.keys()
    assert all(len(got[q]) == len(want[q]) for q in want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.97 * sum(map(len, want.values()))
    vectors = dict(rows)
    assert all(s == pytest.approx(float(vectors[q] @ vectors[i]), abs=1e-9) for q, f in got.items() for i, s in f)


@pytest.mark.parametrize("seed", [1, 2])
def test_top_scores_are_exact(spark, seed):
    data = made_up_vectors(seed=seed)
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = by_query(top_scores(df, df.where("vec_id % 20 = 0"), 5))
    rows = [(i, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, v, *_ in data if good(v, True)]
    want = best(rows, [r for r in rows if r[0] % 20 == 0], 5, lambda a, b: int(a @ b))
    assert got == {q: v for q, v in want.items() if v}


@pytest.mark.parametrize("module, search", [(scores, top_scores), (neighbours, nearest_neighbours)])
def test_rows_travel_once_however_many_queries(spark, monkeypatch, module, search):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((24, 16))
    x = (centres / np.linalg.norm(centres, axis=1)[:, None])[np.arange(960) % 24] + 0.01 * rng.standard_normal((960, 16))
    df = spark.createDataFrame([(i, v.tolist(), None, 0) for i, v in enumerate(x)], SCHEMA)
    sent, plain = [], module.search_blocks

    def counting(rows, visits, blocks, *rest):
        sent.append((rows.count(), visits.count(), blocks))
        return plain(rows, visits, blocks, *rest)

    monkeypatch.setattr(module, "search_blocks", counting)
    for step in (240, 2):
        sent.clear()
        got = by_query(search(df, df.where(f"vec_id % {step} = 0"), 5))
        assert len(got) == 960 // step and all(i % 24 == q % 24 for q, found in got.items() for i, _ in found)
        assert {rows for rows, *_ in sent} == {960}
        if module is scores:  # The exact search leaves out blocks that are too far.
            assert sum(visits for _, visits, _ in sent) < 0.3 * len(got) * sent[0][2]


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(df, df).count() == 0
    assert top_scores(df, df).count() == 0
    one = spark.createDataFrame([(20, [1.0, 0.5], None, 0)], SCHEMA)
    assert nearest_neighbours(one, one).count() == 0
    assert top_scores(one, one).count() == 0
