"""Removal of passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words of one document.  Every word covered
by a window whose words also stand, in the same order, in a document with a
smaller id is removed.  Windows are judged on the input, not on what is left.

Windows are not compared one by one.  Each has a minimiser: the smallest hash
among its ``MINIMISER``-word sequences.  Consecutive windows with the same
minimiser travel together as one packed string (a super-k-mer) to the bucket
of that minimiser, where sorting the windows finds the smallest document of
each.  Equal windows have equal minimisers, so nothing is missed.  Three things
keep the work small and even:

* a minimiser seen in a single document cannot hold a repeated window, so only
  the others' strings are cut out of the texts at all;
* equal strings are first reduced to the one of the smallest document; every
  other document loses all windows of that string outright;
* a bucket with more than ``BUCKET_ROWS`` strings (a passage that many
  documents quote) is not gathered: its windows are reduced by a distributed
  minimum per window digest instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import Plain, StoredSteps, id_or_last, stored, stored_in_batches
from vigia.llm.words import utf8, word_slices

WINDOW = 50
MINIMISER = 8
# Strings of one minimiser that a single task may sort together.
BUCKET_ROWS = 500
_SALTS = 16

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_WHITE = r"[\x20\x09-\x0D]+"

_RUNS_SCHEMA = "minimiser long, id long, key long, begin int, windows int, high long, low long"
_SPAN = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _sliding_min(values: np.ndarray, width: int, n: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for the first ``n`` positions."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:n], values[rest:rest + n])


def _digests(pieces: Iterable[bytes]) -> bytes:
    """128-bit digests, one after the other; pieces made on the way are not held."""
    return b"".join(map(xxhash.xxh3_128_digest, pieces))


def _halves(digests: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Digests as two signed 64-bit arrays."""
    both = np.frombuffer(digests, "<i8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _super_kmers(window: int, minimiser: int):
    """Arrow task: (id, key, text) rows to one row per run of windows with one minimiser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for piece in word_slices(utf8(batch.column(2))):
                n = len(piece.begins) - window + 1
                if n <= 0:
                    continue
                text = piece.text_of_word
                at = np.flatnonzero(text[:n] == text[window - 1:])
                if not len(at):
                    continue
                least = _sliding_min(piece.span_hashes(minimiser), window - minimiser + 1, n)[at]
                new = np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(at) != 1)])
                # Windows of two texts are never neighbours: the last words of a text start none.
                first = np.flatnonzero(new)
                count = np.diff(np.append(first, len(at)))
                begin = at[first]
                high, low = _halves(_digests(piece.packed(b, c + window - 1)
                                             for b, c in zip(begin.tolist(), count.tolist())))
                rows = piece.first + text[begin]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[first].view(np.int64)), pa.array(ids[rows]), pa.array(keys[rows]),
                     pa.array((begin - piece.text_start[text[begin]]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(high), pa.array(low)],
                    names=["minimiser", "id", "key", "begin", "windows", "high", "low"])

    return run


def _cut_strings(text_at: int, window: int):
    """Arrow task: texts with the strings wanted from them to one row per packed string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("id").to_pylist(), batch.column("wanted")
            texts = batch.column(text_at).cast(pa.binary())
            for i in range(batch.num_rows):
                words = texts[i].as_py().split()
                rows = wanted[i].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["minimiser"] for r in rows]), pa.array([ids[i]] * len(rows)),
                     pa.array([r["high"] for r in rows]), pa.array([r["low"] for r in rows]),
                     pa.array([b" ".join(words[r["begin"]:r["begin"] + r["windows"] + window - 1]) for r in rows],
                              pa.binary())],
                    names=["minimiser", "id", "high", "low", "packed"])

    return run


def _windows(packed: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of packed strings: string, position, and its digest."""
    digests, counts = [], []
    for text in packed:
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        begins = [0, *(spaces + 1).tolist()]
        ends = [*spaces.tolist(), len(text)]
        counts.append(len(begins) - window + 1)
        # Windows overlap: together they are many times as long as the text.
        digests.append(_digests(text[b:e] for b, e in zip(begins, ends[window - 1:])))
    of = np.repeat(np.arange(len(packed)), counts)
    at = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    return of, at, *_halves(b"".join(digests))


def _sort_buckets(window: int):
    """Arrow task over rows sorted by minimiser: windows of each string found in a smaller document."""

    def solve(batch: pa.Table) -> pa.RecordBatch | None:
        ids = batch.column("id").to_numpy()
        of, at, high, low = _windows(batch.column("packed").to_pylist(), window)
        order = np.lexsort((ids[of], low, high))
        h, w, owner = high[order], low[order], ids[of[order]]
        new = np.concatenate([[True], (h[1:] != h[:-1]) | (w[1:] != w[:-1])])
        least = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
        hits = np.sort(order[owner > least])  # back in order of string and position
        if not len(hits):
            return None
        string, place = of[hits], at[hits]
        first = np.flatnonzero(np.concatenate([[True], np.diff(hits) != 1]) | np.concatenate([[True], np.diff(string) != 0]))
        last = np.append(first[1:], len(hits)) - 1
        return pa.RecordBatch.from_arrays(
            [batch.column(c).combine_chunks().take(pa.array(string[first])) for c in ("high", "low")]
            + [pa.array(place[first].astype(np.int32)), pa.array((place[last] + 1).astype(np.int32))],
            names=["high", "low", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            while batch.num_rows:
                keys = batch.column("minimiser").to_numpy()
                # Cut where a bucket ends, so that no bucket is judged in parts.
                if size >= 1 << 22:
                    last = held[-1].column("minimiser")[-1].as_py()
                    cut = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                    held.append(batch.slice(0, cut))
                    batch = batch.slice(cut)
                    if batch.num_rows:
                        if (out := solve(pa.Table.from_batches([h for h in held if h.num_rows]))) is not None:
                            yield out
                        held, size = [], 0
                    continue
                step = min(batch.num_rows, 2000)
                held.append(batch.slice(0, step))
                size += sum(map(len, held[-1].column("packed").to_pylist()))
                batch = batch.slice(step)
        if held and (out := solve(pa.Table.from_batches(held))) is not None:
            yield out

    return run


def _split_windows(window: int):
    """Arrow task: packed strings of crowded buckets to one row per window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                of, at, high, low = _windows(part.column("packed").to_pylist(), window)
                take = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high), pa.array(low), part.column("id").take(take),
                     part.column("high").take(take), part.column("low").take(take), pa.array(at.astype(np.int32))],
                    names=["window_high", "window_low", "id", "high", "low", "begin"])

    return run


def _remove_words(text_at: int):
    """Arrow task: drop the word spans listed in ``gone`` from the text column; counts words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whoever reads the result sets how many texts come at once; few of them are taken apart together.
        for batch in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
            texts = batch.column(text_at).cast(pa.binary()).to_pylist()
            gone = batch.column("gone").to_pylist()
            total, removed = [], []
            for i, text in enumerate(texts):
                if not gone[i]:
                    total.append(len(text.split()) if text else 0)
                    removed.append(0)
                    continue
                words = [m.span() for m in _WORD.finditer(text)]
                drop = np.zeros(len(words) + 1, np.int64)
                for span in gone[i]:
                    drop[span["begin"]] += 1
                    drop[span["end"]] -= 1
                drop = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(drop) > 0, [0]])))
                kept, at = [], 0
                for a, b in zip(drop[::2].tolist(), drop[1::2].tolist()):
                    kept.append(text[at:words[a][0]])
                    at = words[b][0] if b < len(words) else words[-1][1]
                texts[i] = b"".join([*kept, text[at:]])
                total.append(len(words))
                removed.append(int((drop[1::2] - drop[::2]).sum()))
            columns = [batch.column(i) for i in range(batch.num_columns)
                       if batch.schema.names[i] not in ("id", "key", "gone")]
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            names = [n for n in batch.schema.names if n not in ("id", "key", "gone")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                             names=[*names, "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW, minimiser: int = MINIMISER) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id holds.

    Adds ``n_words`` (words before) and ``n_removed``; both replace input
    columns of those names.  What is left keeps its own white space.  A null
    text stays null and has no words; a null id counts as the largest; rows
    with one id are one document, whose parts never remove each other; a text
    shorter than a window is left alone.
    """
    plain = Plain(docs)
    text = plain[text_column]
    text_at = int(text[1:])
    # The text's hash tells apart rows that share an id.
    texts = plain.df.withColumns({"id": id_or_last(plain[id_column]), "key": F.xxhash64(text)})

    steps = StoredSteps(docs.sparkSession)
    runs = stored_in_batches(texts.select("id", "key", text).mapInArrow(_super_kmers(window, minimiser), _RUNS_SCHEMA), "runs")
    shared = stored(
        runs.groupBy("minimiser").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
        .where("a < b").select("minimiser", (F.col("n") > BUCKET_ROWS).alias("crowded")), "minimisers")
    runs = steps.next(runs.join(shared, "minimiser"), "shared-runs")

    # One string of each kind: that of the smallest document.
    strings = runs.groupBy("high", "low").agg(
        F.min(F.struct("id", "key", "begin", "windows", "minimiser", "crowded")).alias("of"))

    def packed(crowded: bool) -> DataFrame:
        wanted = (strings.where(F.col("of.crowded") == crowded)
                  .groupBy(F.col("of.id").alias("id"), F.col("of.key").alias("key"))
                  .agg(F.collect_list(F.struct("of.begin", "of.windows", "of.minimiser", "high", "low"))
                       .alias("wanted")))
        return texts.join(wanted, ["id", "key"]).select(*texts.columns, "wanted").mapInArrow(
            _cut_strings(text_at, window), "minimiser long, id long, high long, low long, packed binary")

    spans = "high long, low long, begin int, end int"
    sorted_hits = (packed(False).repartition("minimiser").sortWithinPartitions("minimiser")
                   .mapInArrow(_sort_buckets(window), spans))
    single = packed(True).mapInArrow(
        _split_windows(window), "window_high long, window_low long, id long, high long, low long, begin int")
    least = (single.groupBy("window_high", "window_low").agg(F.min("id").alias("least"), F.max("id").alias("most"))
             .where("least < most")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))))
    crowded_hits = (single.withColumn("salt", F.pmod(F.hash("high"), F.lit(_SALTS)))
                    .join(least, ["window_high", "window_low", "salt"]).where("id > least")
                    .select("high", "low", "begin", (F.col("begin") + 1).alias("end")))
    hits = (sorted_hits.unionByName(crowded_hits).groupBy("high", "low")
            .agg(F.collect_list(F.struct("begin", "end")).alias("hits")))

    verdicts = stored_in_batches(strings.select("high", "low", F.col("of.id").alias("owner"))
                      .join(hits, ["high", "low"], "left"), "strings")
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("windows").alias("end")))
    gone = (runs.join(verdicts, ["high", "low"])
            .withColumn("hits", F.when(F.col("id") > F.col("owner"), whole).otherwise(F.col("hits")))
            .where("hits is not null")
            .groupBy("id", "key")
            .agg(F.flatten(F.collect_list(F.transform("hits", lambda h: F.struct(
                (F.col("begin") + h["begin"]).alias("begin"),
                (F.col("begin") + h["end"] + window - 1).alias("end"))))).alias("gone")))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.df.schema.fields)
    cleaned = (texts.join(gone, ["id", "key"], "left").select(*texts.columns, "gone")
               .mapInArrow(_remove_words(text_at), f"{fields}, n_words long, n_removed long"))
    return plain.restore(cleaned, ["n_words", "n_removed"])


def passage_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of the words kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _WHITE, " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
