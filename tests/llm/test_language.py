"""Language identification: held-out accuracy, and what declarations and sites add."""

from pyspark.sql import functions as F

from vigia.llm.language import document_evidence, identify_languages, learn_languages, page_evidence


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    words = learn_languages(docs.where("doc_id % 3 != 0"))
    held_out = document_evidence(docs.where("doc_id % 3 = 0")).withColumn("declared", F.lit(None).cast("string"))
    got = identify_languages(held_out, words).join(docs.select("doc_id", "lang", "n_chars"), "doc_id").where("n_chars > 50")
    right = got.agg(F.avg((F.col("language") == F.col("lang")).cast("double")), F.avg(F.col("accepted").cast("double"))).first()
    assert right[0] > 0.98 and right[1] > 0.98


def test_place_decides_where_the_text_is_silent(spark):
    # Texts made up for the test.
    rows = [(i, *((("the cat and the dog of it", "en", "xx", "a.example")) if i % 2 else ("der hund und die katze", "de", "yy", "b.example")))
            for i in range(200)]
    df = spark.createDataFrame([(*r, "example") for r in rows], "doc_id long, text string, declared string, suffix string, site string, domain string")
    words = learn_languages(df.withColumn("lang", F.col("declared")))
    odd = spark.createDataFrame([(900, "zzz", "de", "yy", "b.example", "example"), (901, "zzz", None, None, "a.example", "example"),
                                 (902, None, "en", "xx", "a.example", "example"), (903, "", None, None, None, None),
                                 (904, "the cat and the dog", "de", None, "new.example", None), (905, "1 2 3", "en", None, None, None)], df.schema)
    got = {r["doc_id"]: r for r in identify_languages(df.union(odd), words).where("doc_id >= 900").collect()}
    assert (got[900]["language"], got[900]["accepted"]) == ("de", True)
    assert (got[901]["language"], got[901]["accepted"]) == ("en", True)
    assert got[904]["language"] == "en"
    assert not any(got[i]["accepted"] for i in (902, 903, 905))


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr("vigia.llm.language.SAMPLE_TEXTS", 400)
    # Texts made up for the test: 0.5 % of them are in the second language.
    rows = [(i, *(("hunden og katten er ute", "no") if i % 200 == 0 else ("the cat and the dog of it", "en")), "a.example") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    words = learn_languages(docs)
    assert words.labels == ["en", "no"]
    judged = identify_languages(document_evidence(docs), words).join(docs, "doc_id")
    assert judged.where("accepted and language = lang").count() == 6000


def test_pages_give_markup_and_host(spark):
    html = "<!doctype html><HTML class=x lang='fr-CA'><script>if (a<b) x</script><p>un mot</p><!-- no -->"
    df = spark.createDataFrame([(1, "https://www.shop.example.ca:80/x", html), (2, None, None)], "page_id long, url string, html string")
    one, two = page_evidence(df).orderBy("page_id").collect()
    assert (one["declared"], one["suffix"], one["site"], one["domain"]) == ("fr", "ca", "www.shop.example.ca", "ca.example")
    assert one["text"].split() == ["un", "mot"]
    assert [two[c] for c in ("text", "declared", "suffix", "site", "domain")] == [None] * 5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, probability int")
    assert identify_languages(document_evidence(docs), learn_languages(docs)).count() == 0
