"""Exact token counts of every prefix of every text.

Byte-pair encoding has a property that dynamic programming can use: a sequence of
tokens is the encoding of its text exactly when every two neighbours are the
encoding of theirs.  So the last token of a prefix is the one that ends it and
gets along with the last token of what stands before it, and its count is one more
than that shorter prefix has.  One pass over a text gives the count at every
character, and later questions (how many tokens has the first half, how much
text fits a budget) need no encoding at all.

A table of prefixes holds, per text, ``steps``: by how many tokens the count changes
with each character.  The sum of the first ``n`` steps is the token count of the
first ``n`` characters on their own, exactly as the tokenizer encodes them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import stored_in_batches
from vigia.llm.tokens import VOCABULARY

LIMIT = 512
# Characters handled at a time, and characters of known pieces held by a task.
_CHUNK, _HELD = 1 << 18, 1 << 22
# Pairs of tokens, and endings of texts, that a task remembers.
_PAIRS = 1 << 19
# The published split pattern, for characters whose class Python and the tokenizer agree on.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_CONTRACTION = re.compile(r"'(?:re|ve|ll|[stmd])$")
_DOUBTFUL = re.compile(r"[\x1c-\x1f]")
_WORD_END = re.compile(r"\S(?=\s)")


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def _spelled(text: str) -> str:
    """A text as byte letters."""
    return text.encode().decode("latin-1").translate(_LETTERS)


class PrefixCounter:
    """Counts tokens at every prefix, by the merges of a byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in vocabulary["model"]["merges"])
        self.merges = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in self.merges}
        tokens = {*self.parts, *_LETTERS.values()}
        # Every beginning of a token, and whether it is a token itself.
        self.beginnings = {t[:i]: t[:i] in tokens for t in tokens for i in range(1, len(t) + 1)}
        self.ended: dict[str, tuple] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        special = [t["content"] for t in vocabulary["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        """Begin anew with an empty table of pieces."""
        self.known: dict[str, int] = {}
        self.changed: dict[tuple[int, int], int] = {}
        self.used = 0
        self.steps = np.empty(1 << 12, np.int16)
        # Of each piece: where its steps begin, how many there are, and which of its characters are white space.
        self.pieces = np.empty((1 << 10, 3), np.int64)
        self.new_steps: list[int] = []
        self.new_pieces: list[int] = []

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at an edge of a token while it is merged, and the merge that ends each."""
        out, until = [(token, float("inf"))], 0.0
        while token in self.parts:
            until = self.merges[self.parts[token]]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def _apart(self, left: str, right: str) -> bool:
        """Whether two tokens are the encoding of their joint text: no merge across the border comes first.

        Of equal merges the leftmost comes first.
        """
        if len(self.apart) > _PAIRS:
            self.apart.clear()
        merged = left and any(
            (rank := self.merges.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
        self.apart[left, right] = not merged
        return not merged

    def _ending(self, letters: str) -> tuple[str, tuple[tuple[int, str], ...]]:
        """The longest beginning of a token that ends some letters, and all tokens that end them, the longest first."""
        if len(self.ended) > _PAIRS:
            self.ended.clear()
        state = letters
        while state not in self.beginnings:
            state = state[1:]
        tokens = tuple((len(state) - i, state[i:]) for i in range(len(state)) if self.beginnings.get(state[i:]))
        self.ended[letters] = state, tokens
        return state, tokens

    def counts(self, letters: str) -> list[int]:
        """Token counts of the prefixes of one piece, given as byte letters."""
        ended, apart = self.ended, self.apart
        state, last, count = "", [""], [0]
        for end, letter in enumerate(letters, 1):
            state, tokens = ended.get(state + letter) or self._ending(state + letter)
            for length, token in tokens:
                before = last[end - length]
                if (fits := apart.get((before, token))) is None:
                    fits = self._apart(before, token)
                if fits:
                    last.append(token)
                    count.append(count[end - length] + 1)
                    break
        return count[1:]

    def _learn(self, piece: str) -> int:
        """Number under which the steps of a piece are held."""
        count = self.counts(_spelled(piece))
        if len(count) != len(piece):
            ends = np.cumsum([len(c.encode()) for c in piece])
            count = [count[e - 1] for e in ends]
        if piece[0] == "'" and _CONTRACTION.match(piece):
            # Cut short, it is an apostrophe and letters, which are split.
            count[:-1] = range(1, len(piece))
        self.known[piece] = number = len(self.known)
        self.new_pieces += self.used + len(self.new_steps), len(piece), 2 * piece.isspace() + piece[0].isspace()
        self.new_steps += map(sub, count, [0, *count])
        return number

    def _settle(self) -> None:
        """Put newly learned pieces into the arrays."""
        end, rows = self.used + len(self.new_steps), np.array(self.new_pieces, np.int64).reshape(-1, 3)
        if len(self.known) > len(self.pieces):
            self.pieces = np.concatenate([self.pieces, np.empty((len(self.known), 3), np.int64)])
        if end > len(self.steps):
            self.steps = np.concatenate([self.steps, np.empty(end, np.int16)])
        self.pieces[len(self.known) - len(rows):len(self.known)] = rows
        self.steps[self.used:end] = self.new_steps
        self.used, self.new_steps, self.new_pieces = end, [], []

    def _numbers(self, pieces: list[str]) -> list[int]:
        known = self.known
        return [known[p] if p in known else self._learn(p) for p in pieces]

    def _split(self, text: str) -> list[str]:
        """The pieces that the tokenizer encodes one by one."""
        if text.isascii() and not _DOUBTFUL.search(text):
            return _PIECES.findall(text)
        # Classes of rare numbers and of characters newer than this Python's tables are the tokenizer's own.
        if _DOUBTFUL.search(text) or any(unicodedata.category(c) in ("No", "Nl", "Cn") for c in set(text)):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return _PIECES.findall(text)

    def _plain(self, text: str) -> np.ndarray:
        """Steps of a text without special tokens that begins where a piece begins."""
        if self.used > _HELD:
            self.forget()
        pieces = self._split(text)
        numbers = np.array(self._numbers(pieces), np.int64)
        self._settle()
        starts, lengths, blank = self.pieces[numbers].T
        ends = lengths.cumsum()
        steps = self.steps[np.repeat(starts - ends + lengths, lengths) + np.arange(len(text))]
        # White space before a word is split before its last character, but not where a prefix ends with it.
        for i in np.flatnonzero((blank[:-1] > 1) & (blank[1:] > 0)).tolist():
            pair = (int(numbers[i]), int(numbers[i + 1]))
            if pair not in self.changed:
                whole = self.counts(_spelled(pieces[i] + pieces[i + 1][0]))[-1]
                self.changed[pair] = whole - int(steps[ends[i] - lengths[i]:ends[i] + 1].sum())
            steps[ends[i]] += self.changed[pair]
            steps[ends[i] + 1] -= self.changed[pair]
        return steps

    def prefix_steps(self, text: str) -> np.ndarray:
        """By how much the token count changes with each character of a text."""
        found, begin = [np.empty(0, np.int16)], 0
        for special in self.special.finditer(text):
            # Until its last character a special token is text like any other.
            own = self._long(text[begin:special.end() - 1])
            before = int(own[:special.start() - begin].sum())
            found += [own, np.array([before + 1 - int(own.sum())], np.int16)]
            begin = special.end()
        return np.concatenate([*found, self._long(text[begin:])])

    def _long(self, text: str) -> np.ndarray:
        """`_plain` for a text of any length, cut between words."""
        found, begin = [np.empty(0, np.int16)], 0
        while begin < len(text):
            cut = _WORD_END.search(text, begin + _CHUNK)
            end = cut.end() if cut else len(text)
            found.append(self._plain(text[begin:end]))
            begin = end
        return np.concatenate(found)


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _prefixes(path: str):
    """Arrow task: (id, text) to the id, the token count and the steps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)

        def out(ids: pa.Array, steps: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, steps)]).astype(np.int32)
            totals = pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64())
            return pa.RecordBatch.from_arrays([ids, totals, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(steps)))],
                                              names=["id", "n_tokens", "steps"])

        for batch in batches:
            first, steps = 0, []
            for i, text in enumerate(batch.column(1)):
                steps.append(counter.prefix_steps(text.as_py() or ""))
                if sum(map(len, steps[-1:])) > _CHUNK or i - first == 255 or i == batch.num_rows - 1:
                    yield out(batch.column(0).slice(first, len(steps)), steps)
                    first, steps = i + 1, []

    return run


def token_prefixes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Store and return per row its id, ``n_bytes``, ``n_tokens`` and the ``steps`` of its text.

    A null text counts as empty and has no steps.  A string that names a special
    token is that token.  Repeated and null ids stay as they are, one row each;
    other columns are not read.  ``tokenizer_dir`` defaults to the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes")).alias("id"), text.alias("text"))
    counted = rows.mapInArrow(_prefixes(path), f"id struct<id: {kind}, n_bytes: long>, n_tokens long, steps array<short>")
    return stored_in_batches(counted.select(F.col("id.id").alias(id_column), "id.n_bytes", "n_tokens", "steps"), "token-prefixes")


def tokens_of_prefix(steps: Column, chars: Column | int) -> Column:
    """Token count of the first ``chars`` characters of a text."""
    return F.aggregate(F.slice(steps, F.lit(1), F.lit(chars) if isinstance(chars, int) else chars),
                       F.lit(0).cast("long"), lambda total, step: total + step)


def longest_prefix(steps: Column, budget: int) -> Column:
    """How many characters from the beginning can be kept so that they take at most ``budget`` tokens.

    A longer prefix can have fewer tokens than a shorter one, so every one is looked at.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("tokens"), F.lit(0).alias("kept"))

    def step(state: Column, change: Column) -> Column:
        at, tokens = state["at"] + 1, state["tokens"] + change
        return F.struct(at.alias("at"), tokens.alias("tokens"), F.when(tokens <= budget, at).otherwise(state["kept"]).alias("kept"))

    return F.aggregate(steps, start, step, lambda state: state["kept"])


def document_tokens(spark: SparkSession, root: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = token_prefixes(spark.read.parquet(f"{root}/documents.parquet"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
