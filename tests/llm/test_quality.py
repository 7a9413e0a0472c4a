"""Quality judgements: held-out accuracy, and how places pull."""

import pytest
from pyspark.sql import functions as F

from vigia.llm.quality import judge, with_place


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    got = judge(docs, labels.where("doc_id % 4 != 0"), ["quality", "toxic"])
    held_out = got.join(labels.where("doc_id % 4 = 0").select("doc_id", F.col("quality").alias("q"), F.col("toxic").alias("t")), "doc_id")
    right = held_out.agg(F.avg(((F.col("quality") >= 0.5) == (F.col("q") == 1)).cast("double")),
                         F.avg(((F.col("toxic") >= 0.5) == (F.col("t") == 1)).cast("double"))).first()
    assert right[0] > 0.9 and right[1] > 0.95


def test_small_places_are_drawn_to_their_parents(spark):
    rows = [(i, "good", "a", 4.0) for i in range(300)] + [(1000 + i, "bad", "a", -4.0) for i in range(300)]
    rows += [(2000, "good", "new", 0.0), (2001, "bad", "new", 0.0), (2002, None, None, 0.0), (2003, "alone", "x", 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, site string, part string, odds double")
    got = {r["doc_id"]: r["odds"] for r in with_place(df, "odds", 0.0).collect()}
    assert len(got) == len(rows)
    assert got[2000] > 0.6 > 0.4 > got[2001]
    assert got[2002] == pytest.approx(0.5, abs=0.05) == got[2003]


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1), (2, "", "s", "en", 1), (2, "", "s", "en", 1)],
                                 "doc_id long, text string, source string, lang string, quality int")
    labels = spark.createDataFrame([(7, 1), (1, None)], "doc_id long, quality int")
    assert {r["doc_id"]: round(r["quality"], 3) for r in judge(docs, labels.limit(0), ["quality"]).collect()} == {1: 0.5, 2: 0.5}
    assert judge(docs, labels, ["quality"]).count() == 3
    assert judge(docs.limit(0), labels, ["quality"]).count() == 0
