"""Repeated-passage removal against a direct version of its rule."""

import random
import tracemalloc

import pyarrow as pa

from vigia.llm.passages import _remove_words, _windows, remove_repeated_passages


def brute(rows, k):
    """Every window looked up in a dictionary of its smallest document."""
    least = {}
    for i, text in rows:
        w = (text or "").split()
        for j in range(len(w) - k + 1):
            key = tuple(w[j:j + k])
            least[key] = min(least.get(key, i), i)
    out = {}
    for i, text in rows:
        w = (text or "").split()
        gone = set()
        for j in range(len(w) - k + 1):
            if least[tuple(w[j:j + k])] < i:
                gone.update(range(j, j + k))
        out[i] = (len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone))
    return out


def made_up_rows(seed, n=120):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    words = lambda m: [rnd.choice(vocabulary) for _ in range(m)]
    passages = [words(m) for m in (12, 20, 35, 70)]
    rows = []
    for i in range(n):
        parts = words(rnd.randrange(0, 40))
        for _ in range(rnd.randrange(0, 3)):
            parts += rnd.choice(passages) + words(rnd.randrange(0, 15))
        rows.append((i * 3, rnd.choice([" ", "\n", "  \t"]).join(parts)))
    rows += [(1000 + i, rows[5][1]) for i in range(20)]  # exact copies
    rows += [(2000, None), (2001, ""), (2002, " \n "), (2003, "la " * 400), (2004, "la " * 300), (2005, "é ü la ñ " * 30)]
    rnd.shuffle(rows)
    return rows


def result(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], " ".join((r["text"] or "").split())) for r in df.collect()}


def test_matches_direct_version(spark):
    rows = made_up_rows(1)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(remove_repeated_passages(df, window=10, minimiser=3)) == brute(rows, 10)


def test_crowded_buckets_give_the_same(spark, monkeypatch):
    monkeypatch.setattr("vigia.llm.passages.BUCKET_ROWS", 3)
    rows = made_up_rows(2)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(remove_repeated_passages(df, window=10, minimiser=3)) == brute(rows, 10)


def test_odd_rows(spark):
    text = " ".join(f"x{i}" for i in range(60))
    rows = [(1, text, "a"), (1, text, "b"), (1, text + " more", "c"), (None, text, "d"), (None, None, "e"), (0, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string").withColumnRenamed("n_words", "begin")
    got = {r["begin"]: (r["n_words"], r["n_removed"]) for r in remove_repeated_passages(df).collect()}
    # Rows of one id never remove each other; a missing id comes last.
    assert got == {"a": (60, 0), "b": (60, 0), "c": (61, 0), "d": (60, 60), "e": (0, 0), None: (0, 0)}


def test_clashing_names_and_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, n_words int, key string, id string, c0 int")
    out = remove_repeated_passages(df)
    assert out.columns == ["doc_id", "text", "key", "id", "c0", "n_words", "n_removed"]
    assert out.count() == 0


def test_white_space_of_the_rest_stays(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    df = spark.createDataFrame([(1, passage), (2, f"one\ntwo\n{passage}\nthree\n")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(df).collect()}
    assert got == {1: passage, 2: "one\ntwo\nthree\n"}


def test_windows_are_not_held_together():
    text = " ".join(f"w{i}" for i in range(20_000)).encode()
    tracemalloc.start()
    try:
        of, _, high, _ = _windows([text], 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(of) == len(high) == 20_000 - 199
    # All windows together are 200 times as long as the text.
    assert peak < 50 * len(text)


def test_texts_of_a_large_batch_are_not_held_together():
    texts = pa.array(["word " * 400] * 5000)
    spans = pa.array([[{"begin": 0, "end": 399}]] * 5000, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))
    batch = pa.RecordBatch.from_arrays([texts, spans], names=["c0", "gone"])
    tracemalloc.start()
    try:
        removed = sum(sum(out.column("n_removed").to_pylist()) for out in _remove_words(0)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert removed == 5000 * 399
    assert peak < texts.nbytes / 4
