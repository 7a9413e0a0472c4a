"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(*rows):
    return [(i, t, "en", source, None if t is None else len(t)) for i, t, source in rows]


def words(seed, n):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(10**6)}" for _ in range(n)]


@pytest.fixture()
def stage(spark):
    def run(name, rows):
        df = spark.createDataFrame(rows, SCHEMA).repartition(3)
        out = dict(pipeline.STAGES)[name](spark, df, "")
        assert out.columns == df.columns or name == "sequence packing"
        return sorted((tuple(r) for r in out.collect()), key=str)
    return run


def test_documents_without_a_language_go(stage):
    good = [(i, t, lang, "a", 1) for i in range(60) for t, lang in [("the cat and the dog of it", "en"), ("der hund und die katze", "de")]]
    odd = [(None, None, "en", "a", 0), (None, "", None, "a", 0), (None, "1 2 3", "en", None, 5), (7, "...", "en", "a", 3), (7, "...", "en", "a", 3)]
    kept = [(None, "the dog and the cat", "en", "a", 1), (None, "the dog and the cat", "en", "a", 1)]
    assert stage("language identification", good + odd + kept) == sorted(good + kept, key=str)


def test_one_of_equal_and_near_rows_stays(stage):
    base, other = words(1, 200), words(2, 200)
    same, near, alone = " ".join(base), " ".join([*base[:-2], "new"]), " ".join(other)
    rows = texts((1, same, "a"), (1, same, "a"), (None, same, "b"), (None, alone, "b"), (None, alone, "b"), (5, near, "a"), (6, "", "a"), (7, None, "a"))
    kept = stage("near-duplicate removal", rows)
    assert len(kept) == 4 and {r[1] for r in kept} - {same, near} == {alone, "", None}


def test_repeated_passages_go_from_later_documents(stage):
    passage, a, b = words(3, 60), words(4, 80), words(5, 80)
    rows = texts((1, " ".join(a + passage), "a"), (2, " ".join(passage + b), "b"), (3, " ".join(passage), "b"), (4, "", "a"), (5, None, None))
    kept = {r[0]: r for r in stage("repeated-passage removal", rows)}
    assert kept.keys() == {1, 2, 4, 5}
    assert kept[1][1] == " ".join(a + passage) and kept[2][1].split() == b and kept[2][4] == len(kept[2][1])


def test_sources_are_taken_by_weight(stage):
    rows = texts(*[(100 * s + i, " ".join(words(100 * s + i, 20)), source) for s, source in enumerate(["a", "b", "c"]) for i in range(90)])
    taken = Counter(r[3] for r in stage("source mixing", rows))
    # Weights 1, 2 and 3 share the 270 documents.
    assert all(abs(taken[source] - 45 * weight) <= 3 for source, weight in (("a", 1), ("b", 2), ("c", 3)))


def test_every_piece_is_packed(stage, spark):
    rows = texts((1, "one two", "a"), (2, None, "a"), (3, " ".join(words(6, 3000)), "b"), (4, "", None))
    df = spark.createDataFrame(rows, SCHEMA)
    packed = dict(pipeline.STAGES)["sequence packing"](spark, df, "").collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 3, 4}
    placed = {}
    for r in packed:
        placed.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_only_the_result_is_left(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr("vigia.session.checkpoint_root", lambda _: scratch)
    assert pipeline.run(spark, f"{data_dir}/sf0.001").count() > 0
    assert [f.rsplit("-", 1)[0] for f in os.listdir(scratch)] == ["sequence-packing"]


@pytest.mark.parametrize("name, needed", [
    ("language identification", ["rejected"]), ("near-duplicate removal", ["copies", "numbered"]),
    ("repeated-passage removal", ["shared-runs", "strings"])])
def test_a_stage_leaves_only_what_its_result_reads(stage, scratch, monkeypatch, name, needed):
    monkeypatch.setattr("vigia.session.checkpoint_root", lambda _: scratch)
    rows = [(i, t, lang, "a", 1) for i in range(60) for t, lang in [("the cat and the dog of it", "en"), ("der hund und die katze", "de")]]
    stage(name, rows)
    assert sorted(f.rsplit("-", 1)[0] for f in os.listdir(scratch)) == needed
