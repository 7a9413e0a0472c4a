"""Packing of tokenized documents into as few fixed-length sequences as possible.

The packing is planned on the histogram of piece lengths, which has at most
``capacity`` rows however many documents there are, and follows the linear
grouping scheme:

1. large lengths are sorted and cut into groups of equal cardinality, and each
   is rounded up to the largest of its group;
2. patterns of the few rounded sizes are optimised as a linear program (column
   generation: the dual prices of the sizes go into a knapsack, whose solution
   is the next pattern);
3. actual lengths, largest first, take the places of the rounded sizes, all but
   the smallest place of each pattern;
4. the pieces meant for those open places, what the rounded-down program left
   over, and the small lengths go largest first to the fullest sequence with
   room (best fit), which wins back what the rounding gave away.

The plan says which ranks of which length go to which sequences and offsets.
Documents are ranked within their length in Spark and look their place up.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.frames import stored
from vigia.llm.tokens import token_ids

CAPACITY = 2048
# Ends every document.
END_ID = 0
# Lengths up to this share of a sequence are small.
SMALL = 1 / 3
GROUPS = 48
# Documents of one length are ranked in this many parts, so that no length makes one large task.
PARTS = 256


def token_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer_dir: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut only where a document is longer than ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (unsigned 32-bit little-endian).  The first piece
    of a long document takes the remainder; the others are full.  A null text
    is empty: its only id is the end.  Repeated rows are documents of their own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows, numbers, starts, lengths, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1).slice(first, 200).to_pylist(), first):
                    tokens = np.append(token_ids(text or "", folder), np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    for number, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(i)
                        numbers.append(number)
                        starts.append(begin)
                        lengths.append(end - begin)
                        ids.append(tokens[begin:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        cut, f"doc {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("doc", id_column)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within ``capacity`` with the highest total price."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        gains = value[room - sizes[:fits[room]]] + prices[:fits[room]]
        best = int(gains.argmax())
        if gains[best] > value[room - 1]:
            value[room], choice[room] = gains[best], best
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
            continue
        pattern[choice[room]] += 1
        room -= int(sizes[choice[room]])
    return float(value[capacity]), pattern


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                   rounds: int = 1000, gap: float = 5e-4) -> list[tuple[int, np.ndarray]]:
    """Patterns of ascending ``sizes`` and how often to use each: the linear program, rounded down."""
    fill = capacity // sizes
    basis = np.diag(fill.astype(float))
    amount = demand / fill
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes, prices, capacity)
        # amount.sum() / value is a lower bound of the optimum.
        if value <= 1 + gap:
            break
        step = np.linalg.solve(basis, pattern)
        ratio = np.where(step > 1e-9, np.maximum(amount, 0) / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        amount = amount - ratio[leaves] * step
        amount[leaves] = ratio[leaves]
        basis[:, leaves] = pattern
    return [(int(n + 1e-6), basis[:, i].astype(int)) for i, n in enumerate(amount) if n + 1e-6 >= 1]


class _Sequences:
    """Planned sequences in bundles: ``count`` sequences that hold the same lengths."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def add(self, count: int, lengths: tuple[int, ...], room: int) -> None:
        if count:
            self.by_room.setdefault(room, []).append((count, lengths))

    def best_fit(self, length: int, n: int) -> None:
        """Place ``n`` pieces, each where the least room is left that still holds it."""
        rooms = [r for r in self.by_room if r >= length]
        heapq.heapify(rooms)
        while n and rooms:
            room = heapq.heappop(rooms)
            each = room // length
            for count, lengths in self.by_room.pop(room):
                full = min(count, n // each)
                self.add(full, lengths + (length,) * each, room - each * length)
                n -= full * each
                if full < count and n:  # fewer than a whole sequence takes
                    self.add(1, lengths + (length,) * n, room - n * length)
                    full, n = full + 1, 0
                self.add(count - full, lengths, room)
        each = self.capacity // length
        self.add(n // each, (length,) * each, self.capacity - each * length)
        if n % each:
            self.add(1, (length,) * (n % each), self.capacity - n % each * length)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS,
                   small: float = SMALL) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows of the result: length, first rank, first sequence, offset.  The
    pieces of a length ranked from one row's first rank up to the next row's
    go to consecutive sequences, each at that offset.
    """
    planned = _Sequences(capacity)
    left = {n: c for n, c in counts.items() if c}
    planned.add(left.pop(capacity, 0), (capacity,), 0)
    large = sorted((n for n in left if n > small * capacity), reverse=True)
    if large:
        # Groups of equal cardinality, each rounded up to its largest length.
        before = np.cumsum([0] + [left[n] for n in large])
        edges = np.unique(np.linspace(0, before[-1], groups + 1).astype(np.int64))
        largest = [large[int(np.searchsorted(before, e, side="right")) - 1] for e in edges[:-1]]
        sizes, group = np.unique(largest, return_inverse=True)
        demand = np.bincount(group, weights=np.diff(edges)).astype(np.int64)
        # The next actual piece of each size, largest first.
        supply: dict[int, list[list[int]]] = {}
        at = 0
        for size, want in sorted(zip(sizes.tolist(), demand.tolist()), reverse=True):
            supply[size] = []
            while want:
                took = min(want, left[large[at]])
                supply[size].append([large[at], took])
                left[large[at]] -= took
                want -= took
                at += left[large[at]] == 0
        for times, pattern in configurations(sizes, demand.astype(float), capacity):
            slots = [int(s) for s, n in zip(sizes, pattern) for _ in range(n)]
            # The smallest place stays open: best fit finds the piece that fills it most tightly.
            slots = slots[1:] or slots
            times = min([times, *(sum(c for _, c in supply[s]) // slots.count(s) for s in set(slots))])
            runs = []  # of each slot: the actual lengths over the sequences of this pattern
            for size in slots:
                run, want = [], times
                while want:
                    length, have = supply[size][0]
                    took = min(want, have)
                    run.append([length, took])
                    want -= took
                    supply[size][0][1] -= took
                    if took == have:
                        supply[size].pop(0)
                runs.append(run)
            while times:
                same = min(r[0][1] for r in runs)
                lengths = tuple(r[0][0] for r in runs)
                planned.add(same, lengths, capacity - sum(lengths))
                for r in runs:
                    r[0][1] -= same
                    if not r[0][1]:
                        r.pop(0)
                times -= same
        for rest in supply.values():
            for length, n in rest:
                left[length] += n
    for length in sorted(left, reverse=True):
        if left[length]:
            planned.best_fit(length, left[length])

    rows, rank, sequence = [], dict.fromkeys(counts, 0), 0
    for bundles in planned.by_room.values():
        for count, lengths in bundles:
            offset = 0
            for length in lengths:
                rows.append((length, rank[length], sequence, offset))
                rank[length] += count
                offset += length
            sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell rows apart; rows equal in all of them
    are interchangeable.
    """
    spread = F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")
    pieces = stored(pieces.withColumn("part", spread), "pieces")
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # At most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Length and rank as one sortable number; ranks stay below 2**48.
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])],
                names=[*names, "sequence_id", "offset"])

    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("before") + own)
    columns = [c for c in pieces.columns if c != "part"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields if f.name != "part")
    return ranked.select(*columns, F.col("rank").cast("long")).mapInArrow(
        look_up, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place: sequence, offset, and a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_dir=tokenizer_dir, capacity=capacity)
    sized = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(sized, ["doc_id", "piece", "start", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents of a folder of tables."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
