"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents longer than a sequence are cut; everything else stays whole. Pieces
are first placed best-fit as they come. A local search then exchanges one
piece for one, two for one, or moves pieces from the emptiest sequence into
fuller ones with room left. Each step raises the sum of squared fills, and a
sequence that runs empty is saved.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm.tables import read_documents
from revora.llm.tokens import encoder
from revora.sources.tables import materialize

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 32_768  # pieces that one task packs together

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = 0,
             with_ids: bool = True) -> DataFrame:
    """Token pieces of at most ``length`` ids for each document.

    A document is the ids of its text (null: no ids) and then ``end_id``. A
    longer one is cut so that only its first piece may be shorter than
    ``length``. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers; ``ids`` holds them unless ``with_ids`` is off.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
    schema, end = pa.schema(fields), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows: list[list] = [[] for _ in fields]
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                size, cut = len(ids) // 4, 0
                for piece in range(-(-size // length)):
                    start, cut = cut, size - length * (-(-size // length) - piece - 1)
                    part = ids[4 * start : 4 * cut]
                    row = [doc_id, piece, start, cut - start, zlib.crc32(part)]
                    for column, value in zip(rows, row + [np.frombuffer(part, "<i4")] * with_ids):
                        column.append(value)
                held += size * with_ids
                if held > 4_000_000:
                    yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(rows, fields)], schema)
                    rows, held = [[] for _ in fields], 0
            yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(rows, fields)], schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, PIECES + ", ids ARRAY<INT>" * with_ids
    )


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Place items, in the order they come, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r exists
    for item, size in enumerate(sizes.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


class Bins:
    """Bins found by their room and by what they could give: nothing, one item or two.

    Sizes are bits of an integer, so that a search costs a few operations for
    each distinct room and size, however many items share them.
    """

    def __init__(self, bins: list[list[int]], sizes: np.ndarray, capacity: int):
        self.held: list[dict[int, list[int]]] = []  # per bin: its items by size
        self.room: list[int] = []
        self.sizes: dict[int, int] = {}  # per room: what bins with that room could give
        self.having: dict[tuple[int, int], dict[int, tuple[int, ...]]] = {}  # (room, size): such bins
        for b, items in enumerate(bins):
            held: dict[int, list[int]] = {}
            for item, size in zip(items, sizes[items].tolist()):
                held.setdefault(size, []).append(item)
            self.held.append(held)
            self.room.append(capacity - int(sizes[items].sum()))
            self.add(b)

    def units(self, b: int) -> dict[int, tuple[int, ...]]:
        """Total size of nothing, each item and each pair of items: their sizes."""
        held = self.held[b]
        own = list(held)
        found = {x + y: (x, y) for k, x in enumerate(own) for y in own[k + (len(held[x]) < 2) :]}
        return found | {x: (x,) for x in own} | {0: ()}

    def add(self, b: int) -> None:
        room = self.room[b]
        if room:  # a full bin can gain nothing
            for size, unit in self.units(b).items():
                self.having.setdefault((room, size), {})[b] = unit
                self.sizes[room] = self.sizes.get(room, 0) | 1 << size

    def remove(self, b: int) -> None:
        room = self.room[b]
        for size in self.units(b) if room else ():
            found = self.having[room, size]
            del found[b]
            if not found:
                del self.having[room, size]
                self.sizes[room] ^= 1 << size
                if not self.sizes[room]:
                    del self.sizes[room]

    def move(self, unit: tuple[int, ...], source: int, target: int) -> None:
        for size in unit:
            items = self.held[source][size]
            self.held[target].setdefault(size, []).append(items.pop())
            if not items:
                del self.held[source][size]
            self.room[source] += size
            self.room[target] -= size

    def best_exchange(self, source: int) -> tuple[int, tuple[int, ...], int, int]:
        """(gain, items given, room of the bin that gains, size it gives back) of
        the exchange that takes most out of ``source`` into a bin at least as full."""
        best, units = (0, (), 0, 0), self.units(source)
        for room in sorted((r for r in self.sizes if r <= self.room[source]), reverse=True):
            if room <= best[0]:
                break
            present = self.sizes[room]
            for total, unit in units.items():
                least = max(total - room, 0)
                fitting = present >> least
                back = least + (fitting & -fitting).bit_length() - 1
                if fitting and total - back > best[0] and len(unit) + len(self.any(room, back)[1]) < 4:
                    best = (total - back, unit, room, back)
                    if best[0] == room:
                        break
        return best

    def any(self, room: int, size: int) -> tuple[int, tuple[int, ...]]:
        return next(iter(self.having[room, size].items()))


def improve(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by exchanges that raise the sum of squared fills.

    The emptiest bin gives items away: one or two of them move into a bin with
    room, or change places with a smaller one, or one with two smaller ones, of a
    fuller bin. Stops at the fewest
    bins that the total size allows, or once no bin at all can be emptied.
    """
    fewest = -(-int(sizes.sum()) // capacity)
    state, live, saved = Bins(bins, sizes, capacity), len(bins), True
    while saved and live > fewest:
        saved = False
        waiting = [(-room, b) for b, room in enumerate(state.room) if 0 < room < capacity]
        heapq.heapify(waiting)
        while waiting and live > fewest:
            room, source = heapq.heappop(waiting)
            if -room != state.room[source]:  # has gained since
                if state.room[source]:
                    heapq.heappush(waiting, (-state.room[source], source))
                continue
            state.remove(source)
            while state.held[source]:
                gain, unit, room, back = state.best_exchange(source)
                if not gain:
                    break
                target, given = state.any(room, back)
                state.remove(target)
                state.move(unit, source, target)
                state.move(given, target, source)
                state.add(target)
            if state.held[source]:
                state.add(source)
            else:
                live, saved = live - 1, True
    return [[i for items in held.values() for i in items] for held in state.held if held]


def assign_sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` must be a stored table. Its rows are dealt evenly over tasks of
    about ``group_pieces`` pieces, whatever their ids, and each task packs its
    own; a group leaves at most a few sequences partly filled.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema(list(schema)[:5]))
        if not len(table):
            return
        sizes = table.column("length").to_numpy()
        sequence, offset = np.empty(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        full = np.flatnonzero(sizes >= length)
        rest = np.flatnonzero(sizes < length)
        first = TaskContext.get().partitionId() << 32
        sequence[full] = first + np.arange(len(full))
        if len(rest):
            for k, items in enumerate(improve(best_fit(sizes[rest], length), sizes[rest], length), len(full)):
                sequence[rest[items]] = first + k
                offset[rest[items]] = np.cumsum(sizes[rest[items]]) - sizes[rest[items]]
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.combine_chunks().to_batches()

    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32").repartition(groups).mapInArrow(
        run, f"{PIECES}, sequence_id BIGINT, offset BIGINT"
    )


def sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence, from placed pieces and pieces with ids."""
    keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    own = pieces.dropDuplicates(keys).select(*[F.col(k).alias(f"own_{k}") for k in keys], "ids")
    joined = placed.join(own, [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in keys])
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return joined.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.flatten("parts.ids").alias("ids"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document: one row per piece with its place in a sequence.

    Columns: doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32, sequence_id, offset (gapless from 0). Null texts are
    empty documents of one end id; rows with the same id or text are packed
    each for itself; an empty table gives no rows.
    """
    return assign_sequences(materialize(tokenize(docs, tokenizer, length, with_ids=False)), length)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, base_dir), default_tokenizer())
