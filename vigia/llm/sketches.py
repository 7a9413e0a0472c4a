"""Weighted minwise sketches of texts, for use inside Arrow tasks.

A text is a set of shingles (``SHINGLE`` consecutive words), each weighted by
how often it occurs.  Every shingle sends a Poisson stream of arrivals whose
rate is its weight; each arrival lands in one of the sketch's registers, and a
register keeps the shingle that came first.  Two texts agree in a register with
a probability equal to the probability Jaccard similarity of their weighted
shingles.  Streams end early: once every register of a text is filled, arrivals
later than the latest of them cannot change anything.
"""

from __future__ import annotations

import numpy as np

from vigia.llm.words import WordSlice, mix

SHINGLE = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(piece: WordSlice, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle of a slice, in order of text and hash.

    A text of fewer words than a shingle has one shingle, all of it.
    """
    counts = np.diff(piece.text_start)
    text = piece.text_of_word
    hashes = piece.span_hashes(width)
    inside = text[:len(hashes)] == text[width - 1:][:len(hashes)]
    of, value = text[:len(hashes)][inside], hashes[inside]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            of = np.append(of, short)
            value = np.append(value, piece.span_hashes(n)[piece.text_start[short]])
    order = np.lexsort((value, of))
    of, value = of[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (value[1:] != value[:-1])])[:len(of)])
    return of[first], value[first], np.diff(np.append(first, len(of)))


def sketch(texts: int, of: np.ndarray, value: np.ndarray, weight: np.ndarray, registers: int) -> np.ndarray:
    """Per text and register the shingle that arrived first; texts without shingles keep zeros."""
    times = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    clock = np.zeros(len(of))
    state = value.copy()
    rate = weight.astype(float)
    while len(of):
        state = state + _STEP
        bits = mix(state)
        clock = clock - np.log(((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / rate
        slot = of * registers + (mix(bits) % np.uint64(registers)).astype(np.int64)
        earlier = np.flatnonzero(clock < times[slot])
        np.minimum.at(times, slot[earlier], clock[earlier])
        won = earlier[times[slot[earlier]] == clock[earlier]]
        winner[slot[won]] = value[won]
        latest = times.reshape(texts, registers).max(axis=1)
        going = clock < latest[of]
        of, value, state, clock, rate = of[going], value[going], state[going], clock[going], rate[going]
    return winner.reshape(texts, registers)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` registers; equal hashes only within one band."""
    texts, registers = sketches.shape
    bands = sketches.reshape(texts, registers // rows, rows)
    key = np.broadcast_to(mix(np.arange(1, registers // rows + 1, dtype=np.uint64)), bands.shape[:2]).copy()
    for i in range(rows):
        key = mix(key * _STEP + bands[:, :, i])
    return key
