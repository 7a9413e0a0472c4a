"""Near-duplicate classes against all-pairs links, and the sketch against exact similarity."""

import random
from collections import Counter

import numpy as np

from vigia.llm.near_duplicates import near_duplicate_classes, probability_jaccard
from vigia.llm.sketches import shingles, sketch
from vigia.llm.words import word_slices


def shingle_counts(text, width=5):
    w = (text or "").split()
    return Counter(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) if w else Counter()


def shingle_set(text):
    return set(shingle_counts(text))


def weighted_similarity(a, b):
    return sum(1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in a | b) for i in a & b)


def similarity_of(a, b):
    """The larger of the weighted similarity and that of the distinct shingles."""
    plain = len(a & b) / len(a | b)
    return plain if max(a.values()) == max(b.values()) == 1 or not a & b else max(plain, weighted_similarity(a, b))


def all_pairs_classes(rows, similarity=0.8):
    sets = [(i, shingle_counts(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    near = []
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b:
                alike = similarity_of(a, b)
                if alike >= similarity:
                    x, y = sorted((root(i), root(j)))
                    parent[y] = x
                if abs(alike - similarity) < 0.03:
                    near.append((i, j))
    return {i: root(i) for i, _ in rows}, near


def made_up_texts(seed):
    rnd = random.Random(seed)
    words = lambda n: [f"w{rnd.randrange(5000)}" for _ in range(n)]
    rows, n = [], 0
    for size in (1, 1, 2, 3, 5, 40):
        for _ in range(6 if size < 40 else 1):
            base = words(rnd.choice([30, 200, 600]) if size < 40 else 300)
            for _ in range(size):
                text = list(base)
                for _ in range(rnd.randrange(0, max(1, len(text) // 60))):
                    text[rnd.randrange(len(text))] = "changed"
                rows.append((n, " ".join(text)))
                n += 1
    line = " ".join(words(60))
    rows += [(n + i, line + " " + " ".join(words(120))) for i in range(40)]
    for group in range(4):  # texts that are mostly one repeated line
        often = " ".join([" ".join(words(25))] * 40)
        rows += [(700 + 10 * group + i, often + " " + " ".join(words(rnd.choice([10, 60])))) for i in range(4)]
    rows += [(900, None), (901, ""), (902, " "), (903, "two words"), (904, "two  words\n"), (905, "other words"), (906, "la " * 900)]
    rnd.shuffle(rows)
    return rows


def test_classes_match_all_pairs(spark, monkeypatch):
    for chunk in (512, 8):
        monkeypatch.setattr("vigia.llm.near_duplicates.CHUNK", chunk)
        rows = made_up_texts(chunk)
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()}
        assert got == all_pairs_classes(rows)[0]


def test_template_texts_never_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr("vigia.llm.near_duplicates.CHUNK", 16)
    rnd = random.Random(5)
    words = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    template, rows = words(240), []
    for n in range(500):  # made-up texts of similarity 0.6 to 0.75; every tenth has a near copy
        own = words(rnd.choice([40, 60, 80]))
        rows.append((n, " ".join(template + own)))
        if n % 10 == 0:
            rows.append((1000 + n, " ".join(template + own[:-3])))
    largest = []
    frame = type(spark.range(0))
    run = frame.mapInArrow

    def watched(self, *args, **kwargs):
        if "chunk" in self.columns:
            largest.append(self.groupBy("band", "chunk").count().agg({"count": "max"}).first()[0] or 0)
        return run(self, *args, **kwargs)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == all_pairs_classes(rows)[0]
    assert len(largest) == 2 and max(largest) < 5 * 16


def test_repeated_lines_do_not_hide_a_copy(spark):
    # Made-up texts: each second one repeats a line of the one before it a hundred times.
    rows = []
    for n in range(0, 20, 2):
        words = [f"t{n}w{i}" for i in range(300)]
        rows += [(n, " ".join(words)), (n + 1, " ".join(words + words[-10:] * 100))]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i in range(20)}


def test_weights_alone_can_link(spark, monkeypatch):
    # Made-up texts share a line repeated 60 times and differ in all their other words.
    rnd, rows = random.Random(2), []
    for n in range(0, 120, 3):
        line = [f"t{n}w{i}" for i in range(20)]
        rows += [(n + i, " ".join(line * 60 + [f"o{rnd.random()}" for _ in range(60)])) for i in range(3)]
    assert len(shingle_set(rows[0][1]) & shingle_set(rows[1][1])) < 0.4 * len(shingle_set(rows[0][1]))
    assert similarity_of(*(shingle_counts(t) for _, t in rows[:2])) > 0.85
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()} == {i: i - i % 3 for i, _ in rows}


def test_exact_weighted_similarity():
    rnd = random.Random(4)
    for _ in range(50):
        a, b = (Counter(rnd.choices(range(12), k=rnd.randrange(1, 40))) for _ in range(2))
        got = probability_jaccard(*(np.array(x) for c in (a, b) for x in (sorted(c), [c[k] for k in sorted(c)])))
        assert abs(got - weighted_similarity(a, b)) < 1e-9


def test_odd_rows_and_clashing_names(spark):
    text = " ".join(f"x{i}" for i in range(50))
    df = spark.createDataFrame([(1, text, 0, 0), (1, text, 0, 0), (None, text, 0, 0), (None, "alone", 0, 0)],
                               "doc_id long, text string, band int, class int")
    got = sorted(map(tuple, near_duplicate_classes(df).collect()), key=str)
    assert got == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_sketches_estimate_weighted_similarity():
    rnd = random.Random(0)
    a = [f"w{rnd.randrange(10**6)}" for _ in range(700)]
    texts = [a, a[:600] + [f"v{i}" for i in range(100)], a[:350] + [f"u{i}" for i in range(350)], a[:500]]
    piece = next(word_slices([" ".join(t).encode() for t in texts]))
    drawn = sketch(4, *shingles(piece), 4096)
    for other in (1, 2, 3):
        x, y = shingle_set(" ".join(texts[0])), shingle_set(" ".join(texts[other]))
        assert abs(np.mean(drawn[0] == drawn[other]) - len(x & y) / len(x | y)) < 0.04
