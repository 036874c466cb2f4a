"""Collapsing periodic runs: stretches that say one word sequence three times
or more, such as a looping generator's output or a menu pasted over and over.

A run of period p holds two points of a grid whose step is in proportion to p,
so asking at each grid point how far the text agrees with itself p words later
and before finds every run with about n log n questions. Each question is
answered by comparing a few words up to the next pair of sampled places. The
samples follow a difference cover, so such a pair is always near; only sampled
suffixes are sorted, and range minima over their common prefixes give the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24     # words of the shortest run
MIN_REPEATS = 3    # times that a run says its period, at least
CHUNK_WORDS = 1 << 18  # words that are searched together; a longer text is searched alone
QUESTIONS = 1 << 20    # grid points looked at in one go

STEP = 64  # places modulo STEP that are in COVER are sampled
# Every distance modulo STEP is the difference of two of these.
COVER = np.r_[0:8, 8 : STEP // 2 + 1 : 8]


def _meeting() -> np.ndarray:
    """For places i and j modulo STEP, the least d with i + d and j + d sampled."""
    sampled = np.isin(np.arange(STEP), COVER)
    at = np.arange(STEP)
    both = sampled[(at[:, None, None] + at) % STEP] & sampled[(at[None, :, None] + at) % STEP]
    return both.argmax(axis=2)


MEETING = _meeting()
SLOT = np.searchsorted(COVER, np.arange(STEP))


class CommonPrefixes:
    """How far the suffixes of a sequence agree.

    The sequence must end with STEP numbers that occur once each, so that no
    two suffixes agree to the end.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from places a and b on; a != b."""
        length = np.zeros(len(a), np.int64)
        wait = MEETING[a % STEP, b % STEP]
        active = np.arange(len(a))
        for k in range(STEP):
            met = wait[active] == k
            if met.any():
                some = active[met]
                length[some] = k + self._sampled(a[some] + k, b[some] + k)
                active = active[~met]
            active = active[self.words[a[active] + k] == self.words[b[active] + k]]
            if not len(active):
                break
            length[active] = k + 1
        return length

    def _index(self, place: np.ndarray) -> np.ndarray:
        return place // STEP * len(COVER) + SLOT[place % STEP]

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first STEP, 2 STEP, 4 STEP...
        words; equal beginnings share a rank, and the last level has no ties."""
        places = (np.arange(0, len(self.words), STEP)[:, None] + COVER).ravel()
        places = places[places <= len(self.words) - STEP]
        rank = np.zeros(len(places), np.int64)
        order = np.arange(len(places))  # by rank; tied suffixes stand together
        tied = order.copy()
        levels, depth = [], 0
        while len(tied) or depth < STEP:
            if depth < STEP:
                key, step = self.words[places[order[tied]] + depth], 1
            else:
                key, step = levels[-1][self._index(places[order[tied]] + depth)], depth
            group = rank[order[tied]]
            by = np.lexsort((key, group))
            order[tied] = order[tied][by]
            key, group = key[by], group[by]
            new = np.r_[True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])][: len(tied)]
            first = np.flatnonzero(new)
            size = np.diff(np.r_[first, len(tied)])
            rank[order[tied]] = np.repeat(tied[first], size)
            tied = tied[np.repeat(size > 1, size)]
            depth = depth + step if len(tied) else max(depth + step, STEP)
            if depth >= STEP:
                levels.append(rank.copy())
        self._order = places[order]
        return levels

    @cached_property
    def _minima(self) -> list[np.ndarray]:
        """Level k: the least common prefix of 2^k neighbours in sorted order."""
        levels = self._levels
        a, b = self._order[:-1].copy(), self._order[1:].copy()
        start = a.copy()
        for k in range(len(levels) - 2, -1, -1):
            same = levels[k][self._index(a)] == levels[k][self._index(b)]
            a[same] += STEP << k
            b[same] += STEP << k
        active = np.arange(len(a))
        while len(active):
            active = active[self.words[a[active]] == self.words[b[active]]]
            a[active] += 1
            b[active] += 1
        out = [a - start]
        while 2 << len(out) - 1 <= len(out[0]):
            half = 1 << len(out) - 1
            out.append(np.minimum(out[-1][:-half], out[-1][half:]))
        return out

    def _sampled(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The answer for sampled places."""
        minima, rank = self._minima, self._levels[-1]
        x, y = rank[self._index(a)], rank[self._index(b)]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level).tolist():
            on = level == k
            out[on] = np.minimum(minima[k][low[on]], minima[k][high[on] - (1 << k)])
        return out


def _grid(lengths: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) so that every run holds a place and the one a period later."""
    most = lengths // MIN_REPEATS * (lengths >= MIN_WORDS)
    text = np.repeat(np.arange(len(lengths)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = np.maximum(MIN_WORDS, MIN_REPEATS * period) - period
    points = -(-(lengths[text] - period) // step)
    total = np.cumsum(points)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(total, total[first] - points[first] + QUESTIONS, side="right")))
        n = points[first:last]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[text[first:last]], n) + k * np.repeat(step[first:last], n), np.repeat(period[first:last], n)
        first = last


def find_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs of the texts that lie end to end in words.

    A run is a stretch of one text with smallest period p, at least MIN_WORDS
    and MIN_REPEATS * p words long, that no word next to it extends. Sorted by
    start, then period.
    """
    n, texts = len(words), len(lengths)
    ends = np.cumsum(lengths)
    # Numbers that occur once stand between the texts, and at both ends.
    apart = np.arange(texts + 2 * STEP) + (int(words.max()) + 1 if n else 0)
    shift = STEP + np.arange(texts)
    line = np.empty(n + len(apart), np.int64)
    at = np.arange(n) + np.repeat(shift, lengths)
    line[at] = words
    free = np.ones(len(line), bool)
    free[at] = False
    line[free] = apart
    after, before = CommonPrefixes(line), CommonPrefixes(line[::-1].copy())
    found = []
    for place, period in _grid(lengths, ends - lengths + shift):
        same = line[place] == line[place + period]
        place, period = place[same], period[same]
        end = place + period + after(place, place + period)
        start = place - before(len(line) - place, len(line) - place - period)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([start[long], end[long], period[long]]))
    start, end, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # A run is also found with multiples of its period.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[new], end[new], period[new]
    by = np.lexsort((period, start))
    start, end, period = start[by], end[by], period[by]
    gap = shift[np.searchsorted(ends + shift, start, side="right")] if len(start) else 0
    return start - gap, end - gap, period


def _collapse(texts: list[list[bytes]]) -> pa.RecordBatch:
    lengths = np.array([len(t) for t in texts])
    words = np.empty(lengths.sum(), object)
    words[:] = [w for t in texts for w in t]
    codes = pd.factorize(words)[0].astype(np.int64)
    start, end, period = find_runs(codes, lengths)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, end, -1)
    kept = np.cumsum(cover)[:-1] == 0
    last = np.cumsum(lengths)
    first = last - lengths
    text = np.searchsorted(last, start, side="right")
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start - first[text], end - start, period)], ["start", "length", "period"]
    )
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    left = [b" ".join(words[a:b][kept[a:b]]) for a, b in zip(first, last)]
    return pa.record_batch(
        [pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, runs), pa.array(left, pa.binary()).cast(pa.string())],
        ["n_words", "runs", "text"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with each of its periodic runs cut to the first period.

    Words are what white space (space, tab, line ends, \\v, \\f) leaves. Returns
    one row per input row: doc_id, n_words, runs (start, length and period in
    words, by start, then period) and text, the words that are left with one
    space between them. A null or empty text has no words, no runs and an
    empty text; a null doc_id stays. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk, size, first = [], 0, 0
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()
                if chunk and size + len(words) > CHUNK_WORDS:
                    yield with_ids(batch.column(0)[first:row], _collapse(chunk))
                    chunk, size, first = [], 0, row
                chunk.append(words)
                size += len(words)
            if chunk:
                yield with_ids(batch.column(0)[first:], _collapse(chunk))

    def with_ids(ids: pa.Array, found: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([ids, *found.columns], ["doc_id", *found.schema.names])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, text STRING"
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its most repetitive run, and digests of all its runs and of
    the collapsed text.

    The run with the greatest length / period is given as start, length, period
    and exponent_milli (1000 * length / period, rounded down); of equal ones the
    first, then that with the smallest period. Without a run these are null.
    """
    more = "r.length * best.period > best.length * r.period"
    top = f"aggregate(runs, get(runs, 0), (best, r) -> if({more}, r, best))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return collapse_runs(docs).withColumn("top", F.expr(top)).selectExpr(
        "doc_id", "cast(size(runs) as bigint) as n_runs", "top.start", "top.length", "top.period",
        "1000 * top.length div top.period as exponent_milli",
        f"sha2({lines}, 256) as runs_sha256", "sha2(text, 256) as collapsed_sha256",
    )
