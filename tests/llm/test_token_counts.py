"""Token counts of prefixes against encoding every prefix."""

import os
import random

import pytest
from pyspark.sql import functions as F

from vigia.llm.token_counts import longest_prefix, token_prefixes, tokens_of_prefix
from vigia.llm.tokens import VOCABULARY

# Made up for the test: white space, contractions, special tokens, rare numbers and new letters.
TEXTS = ["it's we're they'll  I've 'real ''s 's \n's", "a   b\n\n  c \t\td  ", "héllo wörld ½ Ⅳ 𐥀𐥁 日本語 \x1c\x1d x", " ", "", None,
         "aaa<|endoftext|>bbb  <|endoftext|><|endo", "    " * 20 + "x", "a" * 40, "!!!???...====----====  ", "\n \n x", " _foo_bar__ 12a34  5"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix(spark, library):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(" \n\t'srevladt aAbe1.<|>é_  thein") for _ in range(50)) for _ in range(60)]
    rows = [(i // 2 if i else None, t, "steps", i) for i, t in enumerate(texts)]
    df = token_prefixes(spark.createDataFrame(rows, "doc_id long, text string, steps string, n_tokens int").repartition(4))
    want = sorted((-1 if i is None else i, len((t or "").encode()), library(t or ""),
                   tuple(library(t[:n]) for n in range(1, len(t or "") + 1))) for i, t, *_ in rows)
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_tokens"],
                  tuple(sum(r["steps"][:n]) for n in range(1, len(r["steps"]) + 1))) for r in df.collect())
    assert got == want


def test_long_texts(spark, library):
    rng = random.Random(5)
    words = ["the", "  a", "\n", "house's", "zq" * 300, "12", "\n\n\n", "é"]
    texts = [" ".join(rng.choices(words, k=90_000)), "xyz" * 50_000, " " * 70_000 + "x"]
    df = token_prefixes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["n_tokens"] for r in df.drop("steps").collect()} == {i: library(t) for i, t in enumerate(texts)}


def test_questions_without_encoding(spark, library):
    text = "It isn't the same  text, is it?   No: 日本語."
    df = token_prefixes(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    for budget in (0, 1, 5, 100):
        got = {r[0]: r[1:] for r in df.select("doc_id", longest_prefix(F.col("steps"), budget), tokens_of_prefix(F.col("steps"), budget)).collect()}
        fitting = [n for n in range(len(text) + 1) if library(text[:n]) <= budget]
        assert got == {1: (max(fitting), library(text[:budget])), 2: (0, 0)}


def test_empty_table(spark):
    assert token_prefixes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
