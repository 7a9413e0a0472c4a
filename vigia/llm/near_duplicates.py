"""Classes of near-duplicate documents.

A text is its shingles, each weighted by how often it occurs.  Two texts are linked
when their probability Jaccard similarity, which compares these weights as shares of
the text, is at least ``SIMILARITY``.  So that a copy is not hidden by a line
that one of the two repeats, sharing that much of the distinct shingles links them too.
A class is everything that chains of links connect.

1. Equal texts (word for word) are reduced to one, the one of the smallest id.
2. Sketches of the weighted shingles are cut into bands; texts that agree in a band are
   in one bucket (see `vigia.llm.sketches`).  A text in which some shingles occur
   more often than others also gets the bands of its distinct shingles.
3. Within a bucket, texts whose whole sketches agree well enough are compared on
   the shingles and their weights themselves, the most alike first.

Large groups of near copies must not become all their pairs.  A task compares
the texts of a bucket in place and keeps only links that join two classes;
pairs within one class can add nothing and are skipped.  A crowded bucket is cut
into chunks, and a second pass compares the texts outside its main class with all
chunks, so no link that matters is lost.

Texts that share a template without being near copies can leave many texts outside
the main class.  The second pass deals such a bucket out by rare shingles instead:
with all shingles in one order, two texts of enough similarity share one among the
first few of each, those that hold the share in which they may differ (prefix filter).  In the order of rarity these are seldom those of
the template.  Groups that are still crowded are compared chunk by chunk, so a task
never holds more than about two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import NO_ID, id_or_last, stored, stored_in_batches
from vigia.llm.sketches import SHINGLE, band_keys, shingles, sketch
from vigia.llm.words import utf8, word_slices

SIMILARITY = 0.8
REGISTERS, BAND_ROWS = 144, 6
# Sketches are off by 0.033 (one standard deviation) at 0.8; pairs that seem this much less alike are left out.
SLACK = 0.12
CHUNK = 512
# Shingles are counted in this many bins to tell rare from common; sharing a bin costs time, not links.
BINS = 1 << 20


def _uneven(texts: int, of: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether some shingles of a text occur more often than others."""
    most, least = np.zeros(texts, np.int64), np.full(texts, np.iinfo(np.int64).max)
    np.maximum.at(most, of, count)
    np.minimum.at(least, of, count)
    return most > least


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: (id, text) to a digest of the words, band keys and a short form of both sketches."""
    import xxhash

    for batch in batches:
        ids = batch.column(0)
        for piece in word_slices(utf8(batch.column(1))):
            texts = len(piece.text_start) - 1
            of, value, count = shingles(piece)
            weighted = sketch(texts, of, value, count, REGISTERS)
            # Equal weights give the same sketch whatever they are.
            uneven = _uneven(texts, of, count)
            plain, some = weighted.copy(), uneven[of]
            plain[uneven] = sketch(texts, of[some], value[some], np.ones(some.sum()), REGISTERS)[uneven]
            full = np.flatnonzero(np.diff(piece.text_start))
            digests = np.frombuffer(b"".join(
                xxhash.xxh3_128_digest(piece.packed(*span)) for span in
                zip(piece.text_start[full].tolist(), np.diff(piece.text_start)[full].tolist())), "<i8").reshape(-1, 2)
            keys, others = (band_keys(drawn, BAND_ROWS)[full].view(np.int64) for drawn in (weighted, plain))
            # A band that both sketches agree on is needed once.
            needed = np.concatenate([np.ones(keys.shape, bool), others != keys], axis=1)
            keys = np.concatenate([keys, others], axis=1)[needed]
            short = (np.concatenate([weighted, plain], axis=1)[full] & np.uint64(0xFFFF)).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(piece.first + full)), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *needed.sum(axis=1)]).astype(np.int32)), pa.array(keys)),
                 pa.array([s.tobytes() for s in short], pa.binary())],
                names=["id", "high", "low", "bands", "sketch"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: (id, text) to 32-bit hashes of the distinct shingles of the text, and their counts unless these are all equal."""
    for batch in batches:
        for piece in word_slices(utf8(batch.column(1))):
            of, value, count = shingles(piece)
            ends = np.searchsorted(of, np.arange(len(piece.text_start)))
            uneven = _uneven(len(ends) - 1, of, count)
            counted = np.cumsum([0, *np.where(uneven, np.diff(ends), 0)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first, len(ends) - 1),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((value >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                 pa.ListArray.from_arrays(pa.array(counted.astype(np.int32)), pa.array(count[uneven[of]].astype(np.int32)))],
                names=["id", "shingles", "counts"])


def _bin_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: shingle sets to how many of their shingles fall into each bin."""
    counts = np.zeros(BINS, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("shingles").flatten().to_numpy() & (BINS - 1), minlength=BINS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["bin", "n"])


def _rare_shingles(counts: np.ndarray, similarity: float):
    """Arrow task: (id, class, shingles, counts) to the rarest shingles of each text.

    Of two texts similar enough, one has one of the other's ``leading``
    shingles among its own rows: of the shorter one, or by weight of one with uneven counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column("shingles").flatten().to_numpy()
            sizes = batch.column("shingles").value_lengths().to_numpy()
            of = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((value, counts[value & (BINS - 1)], of))
            place = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # Shingles shared at least: with a text no longer, and with one no shorter.
            longer, shorter = (sizes - np.ceil(share * sizes - 1e-6) for share in (similarity, 2 * similarity / (1 + similarity)))
            # By weight: what stands before the first shared shingle is less than the share that may differ.
            uneven = (batch.column("counts").value_lengths().to_numpy() > 0)[of]
            weight = np.ones(len(of), np.int64)
            weight[uneven] = batch.column("counts").flatten().to_numpy()
            ends = np.cumsum(sizes)
            total = np.concatenate([[0], np.cumsum(weight[order])])
            before = total[:-1] - np.repeat(total[ends - sizes], sizes)
            heavy = before <= (1 - similarity) * np.repeat(total[ends] - total[ends - sizes], sizes) + 1e-6
            kept = np.flatnonzero((place <= longer[of]) | heavy)
            leading = (place <= shorter[of]) | (heavy & uneven)
            rows = pa.array(of[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[order[kept]].astype(np.int64)), batch.column("id").take(rows), batch.column("class").take(rows),
                 pa.array(leading[kept])], names=["band", "id", "class", "leading"])

    return run


def _rare_groups(sets: DataFrame, similarity: float) -> DataFrame:
    """Texts grouped by rare shingles, so that every two of enough similarity and different classes meet.

    Rows are as `_dealt` reads them, with the shingle as ``band``.
    """
    binned = sets.select("shingles").mapInArrow(_bin_counts, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BINS, np.int64)
    counts[binned.column("bin").to_numpy()] = binned.column("n").to_numpy()
    rare = stored_in_batches(sets.select("id", "class", "shingles", "counts").mapInArrow(
        _rare_shingles(counts, similarity), "band long, id long, class long, leading boolean"), "rare-shingles")
    groups = (rare.groupBy("band", "class").agg(F.count("*").alias("n"), F.count_if("leading").alias("leads"), F.bit_xor(F.xxhash64("id")).alias("texts"))
              .groupBy("band").agg(F.sum("n").alias("members"), F.sum("leads").alias("leads"), F.max_by("class", "n").alias("main"),
                                   (F.sum("n") - F.max("n")).alias("outside"), F.bit_xor("texts").alias("texts"))
              .where("outside > 0 and leads > 0"))
    # Shingles that group the same texts are needed once, unless the group is dealt out by what leads in it.
    groups = stored(groups.withColumn("alone", F.when(F.col("members") > CHUNK, F.col("band")))
                    .dropDuplicates(["members", "texts", "alone"]), "rare-groups")
    by_lead = F.col("leads") < F.col("outside")
    return rare.join(groups, "band").select(
        "band", "id", "class", "members", F.when(by_lead, F.col("leading")).otherwise(F.col("class") != F.col("main")).alias("picked"),
        F.least("leads", "outside").alias("picks"))


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows of ``band``, ``id`` and ``class`` dealt to chunks in which every picked text meets all of its band.

    A band has ``members`` texts, ``picks`` of them ``picked``.  Both are cut into
    parts of about ``CHUNK``, and each part of the one meets each of the other.
    """
    parts, picks = (F.ceil(F.col(c) / CHUNK).cast("long") for c in ("members", "picks"))
    part, pick = F.pmod(F.xxhash64("id"), parts), F.pmod(F.xxhash64("id", F.lit(1)), picks)
    as_member = F.transform(F.sequence(F.lit(0).cast("long"), picks - 1), lambda p: part * picks + p)
    as_picked = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: p * picks + pick)
    return rows.select("band", "id", "class", F.explode(
        F.when(F.col("picked"), F.array_union(as_member, as_picked)).otherwise(as_member)).alias("chunk"))


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Similarity of two texts with shingles ``a`` and ``b`` that occur ``x`` and ``y`` times.

    It is the sum over shared shingles of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.  In the
    order of ``x_j / y_j`` the second term is the larger one up to ``i``, and the first from there on.
    """
    keys, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(i, weights=w, minlength=len(keys)) for i, w in ((at[:len(a)], x), (at[len(a):], y)))
    order = np.argsort(x / np.maximum(y, 1e-300), kind="stable")
    x, y = x[order], y[order]
    above, below = np.cumsum(x[::-1])[::-1], np.cumsum(y) - y
    both = (x > 0) & (y > 0)
    return float((1 / (above[both] / x[both] + below[both] / y[both])).sum())


# Distinct shingles of a text, and their counts if these are uneven.
Shingles = tuple[np.ndarray, np.ndarray]


def _alike(a: Shingles, b: Shingles, similarity: float) -> bool:
    """Whether two texts share at least ``similarity`` of their shingles, distinct or weighted."""
    (a, x), (b, y) = a, b
    if min(len(a), len(b)) >= similarity * max(len(a), len(b)):
        both = len(np.intersect1d(a, b, assume_unique=True))
        if both >= similarity * (len(a) + len(b) - both):
            return True
    if not len(x) and not len(y):
        return False
    # The last digits of sums do not decide.
    return probability_jaccard(a, x if len(x) else np.ones(len(a)), b, y if len(y) else np.ones(len(b))) >= similarity - 1e-9


def _links(ids: np.ndarray, classes: np.ndarray, sketches: np.ndarray, sets: list[Shingles], similarity: float) -> list[tuple[int, int]]:
    """Links between classes among the texts of one bucket, no more than it takes to join them."""
    _, parent = np.unique(classes, return_inverse=True)  # of each text: its class, merged as links are found
    pairs = [np.empty((3, 0))]
    for start in range(0, len(ids), 64):
        part = slice(start, start + 64)
        seem = np.maximum(*((sketches[part, None, kind] == sketches[None, :, kind]).mean(axis=2, dtype=np.float32) for kind in (0, 1)))
        a, b = np.nonzero((seem >= similarity - SLACK) & (parent[part, None] < parent[None, :]))
        pairs.append(np.array([seem[a, b], a + start, b]))
    seem, a, b = np.concatenate(pairs, axis=1)
    found = []
    for i in np.argsort(-seem, kind="stable"):
        x, y = int(a[i]), int(b[i])
        if parent[x] != parent[y] and _alike(sets[x], sets[y], similarity):
            found.append((int(ids[x]), int(ids[y])))
            parent[parent == parent[y]] = parent[x]
    return found


def _bucket_links(similarity: float):
    """Arrow task over rows sorted by bucket and chunk: the verified links of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def solve() -> list[tuple[int, int]]:
            classes = np.array([r["class"] for r in held])
            if len(held) < 2 or (classes == classes[0]).all():
                return []
            return _links(np.array([r["id"] for r in held]), classes, np.frombuffer(b"".join(r["sketch"] for r in held), "<u2").reshape(len(held), 2, -1),
                          [r["shingles"] for r in held], similarity)

        def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            found = []
            sets, counts = ((c.offsets.to_numpy(), c.values.to_numpy()) for c in (batch.column("shingles"), batch.column("counts")))
            for i, row in enumerate(batch.select(["band", "chunk", "id", "class", "sketch"]).to_pylist()):
                if held and (held[0]["band"], held[0]["chunk"]) != (row["band"], row["chunk"]):
                    found += solve()
                    held = []
                held.append(row | {"shingles": tuple(values[ends[i]:ends[i + 1]] for ends, values in (sets, counts))})
            yield out(found)
        yield out(solve())

    return run


def connected(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id over ``links`` (columns ``a`` and ``b``).

    Each pass takes the smallest label among the neighbours and then the label
    of that label, so long chains shorten quickly.
    """
    both = stored(links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = stored(both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("class")), "labels")
    while True:
        near = (both.join(labels.withColumnsRenamed({"id": "other", "class": "theirs"}), "other")
                .groupBy("id").agg(F.min("theirs").alias("theirs")))
        step = stored(labels.join(near, "id").select("id", F.col("class").alias("old"), F.least("class", "theirs").alias("class")),
                      "labels")
        jump = step.select(F.col("id").alias("class"), F.col("class").alias("next"))
        labels = stored(step.join(jump, "class").select("id", "old", F.least("class", "next").alias("class")), "labels")
        if labels.where("class < old").isEmpty():
            return labels.select("id", "class")
        labels = labels.select("id", "class")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its class.

    Words are compared as they stand.  A text shorter than a shingle has one
    shingle, all of it.  Texts without words are in no class but their own.  A
    null id counts as the largest, and its class may be null; repeated rows
    are in one class.
    """
    texts = docs.select(id_or_last(id_column).alias("id"), F.col(text_column).alias("text"))
    drawn = stored_in_batches(texts.mapInArrow(_sketches, "id long, high long, low long, bands array<long>, sketch binary"), "sketches")
    distinct = stored(drawn.groupBy("high", "low").agg(F.min("id").alias("id")), "texts")
    # Equal texts have equal sketches: those of the smallest id stand for all.
    single = drawn.join(distinct, ["id", "high", "low"], "left_semi").dropDuplicates(["id", "high", "low"])
    bands = single.select("id", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    members = stored(bands.join(shared, "band"), "members")
    ids = stored(members.select("id").distinct(), "candidates")
    sets = texts.join(ids, "id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles array<int>, counts array<int>").dropDuplicates(["id"])
    known = stored_in_batches(single.join(ids, "id", "left_semi").select("id", "sketch").dropDuplicates(["id"]).join(sets, "id"), "shingles")
    classes = stored(ids.withColumn("class", F.col("id")), "classes")

    chunks = F.ceil(F.col("members") / CHUNK).cast("int")
    own_chunk = F.pmod(F.xxhash64("id"), chunks).cast("int")

    def merged(rows: DataFrame) -> DataFrame:
        """The classes after linking the texts of each bucket and chunk."""
        links = stored_in_batches(rows.select("band", "chunk", "id", "class").join(known, "id").repartition("band", "chunk")
                       .sortWithinPartitions("band", "chunk").mapInArrow(_bucket_links(similarity), "a long, b long").distinct(), "verified")
        of = classes.select(F.col("id").alias("a"), F.col("class").alias("x"))
        to = classes.select(F.col("id").alias("b"), F.col("class").alias("y"))
        joined = connected(links.join(of, "a").join(to, "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
        return stored(classes.join(joined.toDF("class", "new"), "class", "left")
                      .select("id", F.coalesce("new", "class").alias("class")), "classes")

    classes = merged(members.join(classes, "id").withColumn("chunk", own_chunk))
    crowded = stored(members.where(F.col("members") > CHUNK).join(classes, "id"), "crowded")
    main = stored(crowded.groupBy("band", "class").agg(F.count("*").alias("n")).groupBy("band")
                  .agg(F.max_by("class", "n").alias("main"), (F.sum("n") - F.max("n")).alias("picks")).where("picks > 0"), "main-classes")
    mixed = crowded.join(main, "band").withColumn("picked", F.col("class") != F.col("main"))
    meeting = _dealt(mixed.where(F.col("picks") <= CHUNK))
    if not main.where(F.col("picks") > CHUNK).isEmpty():
        sets = stored(mixed.where(F.col("picks") > CHUNK).select("id", "class").distinct().join(known, "id"), "mixed")
        meeting = meeting.union(_dealt(_rare_groups(sets, similarity)))
    classes = merged(meeting)

    own = stored(distinct.join(classes, "id", "left").select("high", "low", F.coalesce("class", "id").alias("class")), "text-classes")
    found = drawn.select("id", "high", "low").join(own, ["high", "low"]).select("id", "class")
    wordless = texts.where(F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("id", F.col("id").alias("class"))
    given = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return found.union(wordless).select(given("id").alias(id_column), given("class").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents of a folder of tables."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
