"""Hashes of substrings for many texts at once, in NumPy.

A chunk of texts is laid end to end as integers c_0, c_1, ... With an odd
base B, the prefix sums H[i] = c_0 + c_1 B + ... + c_(i-1) B^(i-1) modulo 2^64
give the hash of any substring [s, e) as (H[e] - H[s]) * B^(-s), wherever the
substring stands. Words, shingles and character q-grams of a whole chunk thus
take a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 20  # elements per chunk; a longer text makes a chunk of its own


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """A fixed random 64-bit number for each byte value."""
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """B^i and B^(-i) for i below n, kept for the next chunk."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK + 1)
        inverse = pow(BASE, -1, 1 << 64)
        _powers[:] = [
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
            for b in (BASE, inverse)
        ]
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    up, _ = powers(len(codes) + 1)
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=out[1:])
    return out


def substring_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def byte_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows: (first row, bytes, offsets).

    Row ``first + i`` has the bytes ``offsets[i]:offsets[i + 1]``; null is empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + CHUNK, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes are no space, tab, \\n, \\v, \\f or \\r."""
    return ~((data == 32) | ((data >= 9) & (data <= 13)))


def word_spans(chosen: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of chosen bytes within each text, and for each
    text the number of runs before it."""
    inside = np.zeros(len(chosen) + 2, bool)
    inside[1:-1] = chosen
    change = inside[1:] != inside[:-1]
    starts = inside[1:] & change
    ends = inside[:-1] & change
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(chosen))]
    touching = cut[inside[cut] & inside[cut + 1]]  # two texts meet inside a run
    starts[touching] = True
    ends[touching] = True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return first, last, np.searchsorted(first, offsets)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes.

    Words are compared with A-Z in lower case. A text with fewer words than a
    shingle has its whole word sequence as its one shingle; a text without
    words, or null, has none.
    """
    lower = _codes().copy()
    lower[65:91] = lower[97:123]
    for _, data, offsets in byte_chunks(column):
        starts, ends, first = word_spans(in_words(data), offsets)
        words = substring_hash(prefix_hash(lower[data]), starts, ends)
        steps = powers(size + 1)[0]
        full = len(words) - size + 1
        rolled = np.zeros(max(full, 0), np.uint64)
        for k in range(size if full > 0 else 0):
            rolled += words[k : k + full] * steps[k]
        rolled = mix(rolled)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(rolled[a : b - size + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * steps[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
