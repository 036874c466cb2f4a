"""Finding benchmark passages in training documents by q-gram filtering.

Benchmark texts are cut into overlapping windows. A passage with at most k
edits of a window of n characters still shares n - q + 1 - qk of its character
q-grams with it, all close to one diagonal. So shared q-grams are counted in
overlapping bands of diagonals, and only bands that reach this bound are
verified, by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm.rolling import _codes, byte_chunks, prefix_hash, substring_hash
from revora.llm.tables import read_documents
from revora.sources.tables import table_path

GRAM = 10        # characters of a q-gram
SHORT_GRAM = 8   # the same for texts shorter than a window, which have fewer q-grams to lose
WINDOW = 64      # characters of a benchmark window
EDITS = 5        # edits that a full window may have
SHORT_TEXT = 24  # shorter benchmark texts must stand in a document word for word
LEAST_WORDS = 3  # fewer words are vocabulary, not a passage
HITS = 1_000_000  # shared q-grams that are counted at once, about
STEP = 2 * EDITS  # half a band, in diagonals
LEVEL = 8        # characters after which windows with one beginning part in alignment
BLOCK_CHARS = 2_000_000  # benchmark characters that a task holds at once
TABLE_BITS = 22

MATCHES = "doc_id BIGINT, item_id BIGINT, start BIGINT, end BIGINT, windows INT, edits INT"


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case texts with every run of ASCII signs other than letters and
    digits as one space; the new offsets; the place of each byte before."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[48:58], table[97:123] = np.arange(48, 58), np.arange(97, 123)
    data = table[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    at = np.flatnonzero(keep)
    return data[at], np.searchsorted(at, offsets), at


@dataclass
class Grams:
    """All q-grams of one size, ready for lookups."""

    size: int
    hashes: np.ndarray   # sorted
    window: np.ndarray   # of each q-gram
    place: np.ndarray    # of each q-gram in its window
    present: np.ndarray  # by the leading bits of a hash

    def spots(self, text_length: int, prefix: np.ndarray) -> np.ndarray:
        """Rows (place in the text, first of its equal q-grams, their number)."""
        start = np.arange(max(text_length - self.size + 1, 0))
        grams = substring_hash(prefix, start, start + self.size)
        start = np.flatnonzero(self.present[grams >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.hashes, grams[start], side="left")
        count = np.searchsorted(self.hashes, grams[start], side="right") - low
        return np.stack([start, low, count])[:, count > 0]

    def hits(self, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, place in it and place in the text of each q-gram shared."""
        start, low, count = spots
        hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.window[hit], self.place[hit], np.repeat(start, count)


@dataclass
class Windows:
    """A block of benchmark windows with their q-grams."""

    items: list[int | None]  # item id of each window
    texts: np.ndarray    # window x WINDOW bytes, 0 after the end
    lengths: np.ndarray
    budgets: np.ndarray  # edits that a window may have
    sizes: np.ndarray    # characters of each window's q-grams
    beginnings: list[np.ndarray]  # for each level, windows with one number begin alike
    grams: list[Grams]   # one for each size


def index_windows(items: list[tuple[int, str]]) -> Windows:
    texts, ids = [], []
    column = pa.array([t for _, t in items], pa.large_string())
    for first, data, offsets in byte_chunks(pc.utf8_lower(column)):
        data, offsets, _ = normalized(data, offsets)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            text = data[a:b]
            text = text[np.cumsum(text != 32) > 0]
            if len(text) < SHORT_TEXT:
                text = text[: len(text) - (text[-1:] == 32).sum()]
                if (text == 32).sum() < LEAST_WORDS - 1:
                    continue
            last = max(0, len(text) - WINDOW)
            for start in {*range(0, last, WINDOW // 2), last}:
                texts.append(text[start : start + WINDOW])
                ids.append(items[first + i][0])
    lengths = np.array([len(t) for t in texts], np.int64)
    laid = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(laid, texts):
        row[: len(text)] = text
    sizes = np.where(lengths < WINDOW, np.minimum(lengths, SHORT_GRAM), GRAM)
    budgets = np.where(lengths < SHORT_TEXT, 0, lengths * EDITS // WINDOW)
    beginnings = [
        np.unique(np.ascontiguousarray(laid[:, :n]).view(f"V{n}").ravel(), return_inverse=True)[1] if len(laid) else lengths
        for n in range(LEVEL, WINDOW + 1, LEVEL)
    ]
    prefix, grams = prefix_hash(_codes()[laid.ravel()]), []
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        window = np.repeat(own, lengths[own] - size + 1)
        place = np.concatenate([np.arange(n - size + 1) for n in lengths[own]])
        start = window * WINDOW + place
        hashes = substring_hash(prefix, start, start + size)
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << TABLE_BITS, bool)
        present[hashes >> np.uint64(64 - TABLE_BITS)] = True
        grams.append(Grams(size, hashes[order], window[order], place[order], present))
    return Windows(ids, laid, lengths, budgets, sizes, beginnings, grams)


def align(index: Windows, window: np.ndarray, text: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits that turn each window into a part of the text near its
    place ``begin``, along the diagonals of the band; and where that part ends,
    counted from begin. More edits than a window's budget are given as WINDOW.

    Windows with a common beginning are aligned together up to its end.
    """
    width = 2 * STEP + 1
    steps = np.arange(width, dtype=np.int16)
    best, end = np.full(len(window), WINDOW, np.int16), np.zeros(len(window), np.int64)
    rows, group = np.arange(len(window)), np.zeros(len(window), np.int64)
    cost = np.zeros((1, width), np.int16)
    for level, beginning in enumerate(index.beginnings):
        _, first, new = np.unique(beginning[window[rows]] * len(text) + begin[rows], return_index=True, return_inverse=True)
        cost, group = cost[group[first]], new
        own, at = window[rows[first]], begin[rows[first]]
        found, stop = np.full(len(own), WINDOW, np.int16), np.zeros(len(own), np.int64)
        for i in range(level * LEVEL, (level + 1) * LEVEL):
            after = cost + (text[at[:, None] + i + steps] != index.texts[own, i, None])
            after[:, :-1] = np.minimum(after[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(after - steps, axis=1) + steps
            done = index.lengths[own] == i + 1
            found[done], stop[done] = cost[done].min(axis=1), cost[done].argmin(axis=1) + i + 1
        ended = index.lengths[own] <= (level + 1) * LEVEL
        good = ended & (found <= index.budgets[own])
        hit = rows[good[group]]
        best[hit], end[hit] = found[group[good[group]]], stop[group[good[group]]]
        go_on = (~ended & (cost.min(axis=1) <= index.budgets[own]))[group]
        rows, group = rows[go_on], group[go_on]
        if not len(rows):
            break
    return best, end


def _candidates(index: Windows, spots: list[np.ndarray], text_length: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, first diagonal) of the bands that share enough q-grams."""
    window, place, start = (np.concatenate(c) for c in zip(*(g.hits(s) for g, s in zip(index.grams, spots))))
    span = text_length // STEP + WINDOW
    # A band has two steps of diagonals, so each diagonal is in two bands;
    # a q-gram of the window counts once in a band.
    key = window * span + (start - place + WINDOW) // STEP
    key = np.sort(np.concatenate([key, key - 1]) * WINDOW + np.tile(place, 2))
    key = key[np.r_[True, key[1:] != key[:-1]][: len(key)]] // WINDOW
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    shared = np.diff(np.r_[new, len(key)])
    window, band = key[new] // span, key[new] % span
    size = index.sizes[window]
    enough = shared >= index.lengths[window] - size + 1 - size * index.budgets[window]
    return window[enough], band[enough] * STEP - WINDOW


def find(column: pa.Array, index: Windows) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, window, start, end, edits) of each benchmark window found; start
    and end count characters of the text. A match may be given twice.

    However many windows share a phrase with a text, only about HITS of their
    common q-grams are held at once: the text is read in parts that overlap by
    the reach of a band.
    """
    for first, data, offsets in byte_chunks(pc.utf8_lower(column)):
        text, bounds, at = normalized(data, offsets)
        if not index.grams:
            continue
        prefix = prefix_hash(_codes()[text])
        spots = [g.spots(len(text), prefix) for g in index.grams]
        start, count = np.concatenate([s[0] for s in spots]), np.concatenate([s[2] for s in spots])
        order = np.argsort(start, kind="stable")
        part = np.cumsum(count[order]) // HITS
        cuts = [*start[order][np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])].tolist(), len(text)]
        padded = np.r_[np.zeros(2 * WINDOW, np.uint8), text, np.zeros(3 * WINDOW, np.uint8)]
        chars = np.cumsum((data & 0xC0) != 0x80)
        for a, b in zip(cuts[:-1], cuts[1:]):
            reach = b + WINDOW + 2 * STEP
            window, begin = _candidates(index, [s[:, (s[0] >= a) & (s[0] < reach)] for s in spots], len(text))
            edits, end = align(index, window, padded, begin + 2 * WINDOW)
            ok = edits <= index.budgets[window]
            window, edits, length = window[ok], edits[ok], index.lengths[window[ok]]
            end = np.clip(begin[ok] + end[ok], 1, len(text))
            begin = np.maximum(end - length, 0)
            row = np.searchsorted(bounds, end - 1, side="right") - 1
            # A short text begins and ends with a word of the document.
            whole = ((begin == bounds[row]) | (padded[begin + 2 * WINDOW - 1] == 32)) & (
                (end == bounds[row + 1]) | (padded[end + 2 * WINDOW] == 32))
            ok = whole | (length >= SHORT_TEXT)
            begin, end, row = begin[ok], end[ok], row[ok]
            from_char = chars[at[np.maximum(begin, bounds[row])]] - 1
            before = np.where(offsets[row] > 0, chars[np.maximum(offsets[row] - 1, 0)], 0)
            yield from zip(
                (first + row).tolist(), window[ok].tolist(), (from_char - before).tolist(),
                (chars[at[end - 1]] - before).tolist(), edits[ok].tolist(),
            )


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Windows]:
    """The benchmark, a stated set of passages, in blocks of bounded size."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for b in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        yield index_windows(sorted((tuple(r) for r in own.toLocalIterator()), key=lambda r: (r[0] is None, r)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document and benchmark item that share a passage.

    Columns: doc_id, item_id, start and end (characters of the text, from the
    first window found to the last), windows (benchmark windows found), edits
    (of the best window). Case, punctuation and spacing do not count. A benchmark
    text under 24 characters must stand in the document word for word; one of
    fewer than three words, or null, matches nothing. Each row of a repeated
    doc_id is compared for itself; rows of one item_id, null included, count as
    one item.
    """
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index in benchmark_blocks(benchmark, block_chars):

        def run(batches: Iterator[pa.RecordBatch], index: Windows = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int | None], list[int]] = {}
                for row, window, start, end, edits in set(find(batch.column(1), index)):
                    spot = best.setdefault((row, index.items[window]), [start, end, set(), edits])
                    spot[2].add(window)
                    spot[0], spot[1], spot[3] = min(spot[0], start), max(spot[1], end), min(spot[3], edits)
                ids = batch.column(0).to_pylist()
                rows = [(ids[r], i, s, e, len(w), d) for (r, i), (s, e, w, d) in best.items()]
                kinds = [pa.int64()] * 4 + [pa.int32()] * 2
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                    ["doc_id", "item_id", "start", "end", "windows", "edits"],
                )

        found = found.unionAll(
            docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, MATCHES)
        )
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, all their columns, that hold no benchmark passage."""
    position = docs.columns.index("text")
    for index in benchmark_blocks(benchmark, block_chars):

        def run(batches: Iterator[pa.RecordBatch], index: Windows = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[m[0] for m in find(batch.column(position), index)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark table."""
    return benchmark_matches(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
