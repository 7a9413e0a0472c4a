"""What the words of a text say about its label, learned from labelled texts.

The vocabulary is the words, beginnings of words and runs of punctuation that
tell the labels apart most clearly.  A softmax regression weighs them; taking the
labels' own frequencies out of it leaves a log-likelihood per label, to which
other evidence can be added.  Vocabulary and weights have a fixed size and travel
to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.frames import stored_in_batches

# Labelled texts to learn from, about; all are used if there are fewer.
SAMPLE_TEXTS = 20_000
VOCABULARY = 5_000
# Chi-square below which a word may tell labels apart by chance.
LEAST_CHI_SQUARE = 20.0

_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def _few(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that only their words are held at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case words, their first four letters, and runs of punctuation."""
    if not text:
        return set()
    found = set(_TOKEN.findall(" ".join(set(text.lower().split()))))
    return found | {t[:4] + "-" for t in found if len(t) > 4}


def sampled(df: DataFrame, id_column: str, rows: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their id, so that reruns agree."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(5), id_column), F.lit(1 << 20)) < int(rows / total * (1 << 20)))


@dataclass
class WordEvidence:
    """Weight of each vocabulary word, and a last one for every text, under each label."""

    labels: list
    words: dict[str, int]
    weights: np.ndarray

    def known(self, text: str | None) -> list[int]:
        return [i for i in map(self.words.get, tokens(text)) if i is not None]

    def of(self, text: str | None) -> np.ndarray:
        """Log-likelihoods of a text, up to a constant; a text without known words says nothing."""
        known = self.known(text)
        return self.weights[[*known, -1]].sum(axis=0) if known else np.zeros(len(self.labels))

    def score(self, df: DataFrame, text_column: str) -> DataFrame:
        """``df`` with the text replaced by ``evidence``, one log-likelihood per label."""
        kept = [f for f in df.schema.fields if f.name != text_column]
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _few(batches):
                values = pa.array([self.of(t).tolist() for t in batch.column(text_column).to_pylist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), values],
                                                 names=[*(f.name for f in kept), "evidence"])

        return df.mapInArrow(run, f"{fields}{', ' if kept else ''}evidence array<double>")


def together(*parts: WordEvidence) -> WordEvidence:
    """Several tables as one, so that a text is read once; their labels follow each other."""
    words = {w: i for i, w in enumerate(dict.fromkeys(w for p in parts for w in p.words))}
    weights = np.zeros((len(words) + 1, sum(len(p.labels) for p in parts)))
    first = 0
    for p in parts:
        columns = slice(first, first + len(p.labels))
        weights[[*(words[w] for w in p.words), -1], columns] = p.weights
        first += len(p.labels)
    return WordEvidence([x for p in parts for x in p.labels], words, weights)


def _regression(known: list[list[int]], labels: np.ndarray, size: int, kinds: int, steps: int = 120,
                rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Softmax regression over sets of words, by gradient steps of adaptive length."""
    counts = np.array([len(k) + 1 for k in known])
    texts = np.cumsum(counts) - counts  # where each text begins in ``word``
    word = np.fromiter(chain.from_iterable((*k, size) for k in known), np.int64, counts.sum())
    by_word = word.argsort(kind="stable")
    owner = np.repeat(np.arange(len(known)), counts)[by_word]
    used, words = np.unique(word[by_word], return_index=True)
    truth = np.eye(kinds)[:, labels]
    weights, first, second = (np.zeros((kinds, size + 1)) for _ in range(3))
    for step in range(1, steps + 1):
        score = np.stack([np.add.reduceat(w[word], texts) for w in weights])
        score = np.exp(score - score.max(axis=0))
        error = (score / score.sum(axis=0) - truth) / len(known)
        slope = decay * weights
        slope[:, used] += np.stack([np.add.reduceat(e[owner], words) for e in error])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights.T.copy()


def learn(texts: DataFrame, labels: Sequence, vocabulary: int = VOCABULARY) -> WordEvidence:
    """Learn from rows of ``text`` and ``label``, a position in ``labels``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            rows = [(t, label) for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "label")))
                    for t in [*tokens(text), ""]]  # the empty word counts texts
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())],
                                             names=["word", "label"])

    def with_label(i: int) -> Column:
        return F.sum((F.col("label") == i).cast("long"))

    counts = stored_in_batches(texts.select("text", F.col("label").cast("int").alias("label")).mapInArrow(split, "word string, label int")
                    .groupBy("word").agg(F.array(*[with_label(i) for i in range(len(labels))]).cast("array<long>").alias("counts"),
                                         F.count("*").alias("n")), "words")
    total = counts.where("word = ''").first()
    if total is None:
        return WordEvidence(list(labels), {}, np.zeros((1, len(labels))))
    share = F.array(*[F.lit(c / total["n"]) for c in total["counts"]])
    apart = F.aggregate(F.zip_with("counts", share, lambda c, s: F.when(s > 0, (c - s * F.col("n")) * (c - s * F.col("n")) / (s * F.col("n")))
                                   .otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)
    best = (counts.where("word != '' and n >= 3").withColumn("apart", apart).where(F.col("apart") >= LEAST_CHI_SQUARE)
            .orderBy(F.desc("apart"), "word").limit(vocabulary).collect())
    evidence = WordEvidence(list(labels), {r["word"]: i for i, r in enumerate(best)}, np.zeros((len(best) + 1, len(labels))))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([evidence.known(t) for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))],
                names=["label", "known"])

    # The sample has a fixed size, and of each text only vocabulary positions travel.
    rows = texts.select("text", F.col("label").cast("int").alias("label")).mapInArrow(reduce, "label int, known array<int>").toArrow()
    if not len(labels) or not rows.num_rows:
        return evidence
    weights = _regression(rows.column("known").to_pylist(), rows.column("label").to_numpy(), len(best), len(labels))
    weights[-1] -= np.log((np.array(total["counts"], float) + 1) / (total["n"] + len(labels)))
    return WordEvidence(evidence.labels, evidence.words, weights)
