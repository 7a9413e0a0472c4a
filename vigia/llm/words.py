"""Whole texts as packed word buffers, and hashes of word spans, for use inside Arrow tasks.

A word is a run of characters other than the six ASCII white-space
characters.  Texts are handled in slices of about 256 kB: the words of
all texts of a slice are joined by one space into one buffer, so that every
step is a numpy operation over many texts at once and memory does not grow
with the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

# SplitMix64 finalizer constants.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.bases = [np.uint64(base), np.uint64(pow(base, -1, _WORD))]
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 2 * SLICE_BYTES)
            self.tables = []
            for base in self.bases:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self.tables.append(np.cumprod(steps, dtype=np.uint64))
        return self.tables


_POWERS = _Powers(_BASE)


def utf8(texts: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column one by one, without a copy of them all."""
    return (text.as_py() for text in texts.cast(pa.binary()))


@dataclass
class WordSlice:
    """Words of consecutive texts: ``first`` is the batch position of the first text."""

    first: int
    buffer: bytes
    begins: np.ndarray  # byte where each word begins
    ends: np.ndarray  # byte after each word
    text_start: np.ndarray  # first word of each text, with the total at the end

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.text_start) - 1), np.diff(self.text_start))

    def span_hashes(self, k: int) -> np.ndarray:
        """Hash of the ``k`` words beginning at each word, for all but the last ``k - 1`` words.

        Spans may run across texts; callers leave those out.
        """
        n = len(self.begins) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        data = np.frombuffer(self.buffer, np.uint8)
        power, inverse = _POWERS.upto(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
        begins, ends = self.begins[:n], self.ends[k - 1:]
        return mix((sums[ends] - sums[begins]) * inverse[begins])

    def packed(self, word: int, count: int) -> bytes:
        """``count`` words from ``word`` on, joined by one space."""
        return self.buffer[self.begins[word]:self.ends[word + count - 1]]


def _slice(first: int, texts: list[bytes], counts: list[int]) -> WordSlice:
    buffer = b" ".join(t for t in texts if t)
    gaps = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)
    begins = np.concatenate([[0], gaps + 1]) if buffer else np.empty(0, np.int64)
    ends = np.concatenate([gaps, [len(buffer)]]) if buffer else np.empty(0, np.int64)
    return WordSlice(first, buffer, begins, ends, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))


def word_slices(texts: Iterable[bytes | None]) -> Iterator[WordSlice]:
    """Cut a batch of UTF-8 texts (null: no words) into slices of whole texts."""
    first, size, packed, counts = 0, 0, [], []
    for i, text in enumerate(texts):
        words = text.split() if text else []
        packed.append(b" ".join(words))
        counts.append(len(words))
        size += len(packed[-1])
        if size >= SLICE_BYTES:
            yield _slice(first, packed, counts)
            first, size, packed, counts = i + 1, 0, [], []
    if packed:
        yield _slice(first, packed, counts)
