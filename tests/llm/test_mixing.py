"""Source mixing: targets against repeated resharing, and how near the mix comes."""

import random

from vigia.llm.mixing import mix_sources, source_targets


def reshared(sizes, weights=(1, 2, 3), limit=3):
    """Share by weight, cut at the limit, share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, excess = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while excess > 1e-9:
        free = [s for s in names if target[s] < limit * sizes[s]]
        total = sum(weight[s] for s in free)
        more = {s: target[s] + excess * weight[s] / total for s in free}
        excess = 0.0
        for s, t in more.items():
            target[s] = min(t, limit * sizes[s])
            excess += t - target[s]
    return target


def test_targets_match_resharing(spark):
    rnd = random.Random(5)
    for n in (1, 2, 7, 23):
        sizes = {f"s{i}é": rnd.choice([0, 1, 50, 1000, 9000, 200000]) for i in range(n)} | {None: 400}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(df).collect()}
        want = reshared(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in got)


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["a", "a", "a", "a", "b", "c", "d", None]), " ".join(["x"] * rnd.randrange(1, 200)))
            for i in range(4000)]
    rows += [(5000, "a", None), (5001, "a", ""), (5002, "empty", " "), (None, "b", "one two"), (7, "b", "one two")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    first, again = mix_sources(df).collect(), mix_sources(df.repartition(3)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == len(rows)
    taken, target = {}, {}
    for r in first:
        assert r["size"] == len((r["text"] or "").split())
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 101 for s in taken)


def test_clashing_names_and_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, source string, text string, size int, number int, floor int, of int")
    out = mix_sources(df)
    assert out.columns == ["doc_id", "source", "text", "number", "floor", "of", "size", "source_size", "target", "copies", "taken"]
    assert out.count() == 0
