"""Near-duplicate documents: one-permutation MinHash with exact confirmation.

Documents with the same shingle set become one class. Each class gets one
MinHash per bin of a single permutation; empty bins borrow from others by
optimal densification. Banded signatures put likely pairs in the same bucket,
and every class is tied only to its bucket's smallest member, so a bucket of n
classes gives n - 1 candidate edges. Classes that hang together through such
edges form a candidate group, within which links are confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm.graph import connected_components
from revora.llm.rolling import mix, shingle_sets
from revora.llm.tables import read_documents
from revora.sources.tables import materialize

SHINGLE_WORDS = 5
SIMILARITY = 75     # percent of the union that two linked sets share at least
BANDS, ROWS = 32, 4  # a pair at the threshold is missed about 5 times in a million
PART_SHINGLES = 2_000_000  # shingles of one group that a task compares at once
HUBS = 16  # sets that a task compares with all others first


@lru_cache(maxsize=4)
def _probes(bins: int, block: int) -> np.ndarray:
    """Where each empty bin looks for a value, attempt by attempt."""
    attempt = np.arange(block * bins, (block + 1) * bins, dtype=np.uint64)[:, None]
    return (mix(attempt << np.uint64(32) | np.arange(bins, dtype=np.uint64)) % np.uint64(bins)).astype(np.int64)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash of a sorted, non-empty set of 64-bit hashes.

    ``bins`` is a power of two; a hash's leading bits name its bin.
    """
    at = (shingles >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    filled = np.zeros(bins, bool)
    filled[at[first]] = True
    out = np.zeros(bins, np.uint64)
    out[at[first]] = shingles[first]
    empty, block = np.flatnonzero(~filled), 0
    while len(empty):
        probe = _probes(bins, block)[:, empty]
        hit = filled[probe]
        found = hit.any(axis=0)
        out[empty[found]] = out[probe[hit.argmax(axis=0), np.arange(len(empty))][found]]
        empty, block = empty[~found], block + 1
    return out


def describe(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row: its id, shingle count, two checksums of its set, band keys."""
    fields = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
              ("keys", pa.list_(pa.int64()))]
    steps = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    salt = mix(np.arange(bands, dtype=np.uint64) + np.uint64(99))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), SHINGLE_WORDS):
                sizes.append(len(shingles))
                sums.append((mix(shingles).sum(), mix(shingles ^ salt[0]).sum()))
                signatures.append(signature(shingles, bands * rows) if len(shingles) else None)
            has = np.array([s is not None for s in signatures], bool)
            keys = np.zeros((len(sizes), bands), np.uint64)
            if has.any():
                values = np.array([s for s in signatures if s is not None]).reshape(-1, bands, rows)
                keys[has] = mix((values * steps).sum(axis=2) ^ salt)
            sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            offsets = pa.array(np.r_[0, np.cumsum(has * bands)], pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                 pa.ListArray.from_arrays(offsets, pa.array(keys[has].view(np.int64).ravel()))],
                pa.schema(fields),
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id BIGINT, n_shingles BIGINT, set_a BIGINT, set_b BIGINT, keys ARRAY<BIGINT>"
    )


def links(sets: list[np.ndarray], known: np.ndarray, percent: int = SIMILARITY,
          hubs: int = HUBS) -> list[tuple[int, int]]:
    """Pairs (i, j) that join, as a forest, all sets that a link connects.

    Sets i and j link if ``100 * |i & j| >= percent * |i | j|``. Sets with equal
    ``known`` labels are connected from the start. After a few hubs, every set
    outside the largest component so far is still compared with all others, so
    only pairs within that component, which are connected already, are left out.
    """
    n = len(sets)
    _, first, label = np.unique(known, return_index=True, return_inverse=True)
    parent = first[label].tolist()

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    new = np.r_[True, values[1:] != values[:-1]]
    start = np.flatnonzero(new)
    stop = np.r_[start[1:], len(values)]
    token = np.cumsum(new) - 1

    def across() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The component of each set; by set, its shingles that several components share."""
        component = np.array([root(x) for x in range(n)])
        of = component[owners]
        keep = (np.minimum.reduceat(of, start) < np.maximum.reduceat(of, start))[token]
        by_set = np.argsort(owners[keep], kind="stable")
        return component, token[keep][by_set], np.searchsorted(owners[keep][by_set], np.arange(n + 1))

    component, tokens, bounds = across()
    out = []
    largest = -1
    for count, i in enumerate(np.random.default_rng(n).permutation(n).tolist()):
        if count == hubs:
            component, tokens, bounds = across()
            largest = int(np.bincount(component).argmax())
        if count >= hubs and root(i) == root(largest):
            continue
        mine = tokens[bounds[i] : bounds[i + 1]]
        if not len(mine):
            continue
        length = stop[mine] - start[mine]
        at = np.repeat(start[mine] - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
        common = np.bincount(owners[at], minlength=n)
        near = 100 * common >= percent * (sizes[i] + sizes - common)
        for j in np.flatnonzero(near).tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                out.append((i, j))
    return out


def confirm(members: DataFrame) -> DataFrame:
    """Links between the classes of each (group, part), confirmed on full sets.

    ``members`` has group, part, near, doc_id, text; classes with equal ``near``
    are connected already. A part is bounded, and one task reads it as one run
    of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, known, sets = None, [], [], []

        def flush() -> pa.RecordBatch:
            pairs = links(sets, np.array(known)) if len(ids) > 1 else []
            return pa.record_batch(
                [pa.array([ids[i] for i, _ in pairs], pa.int64()), pa.array([ids[j] for _, j in pairs], pa.int64())],
                ["a", "b"],
            )

        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(4)), shingle_sets(batch.column(4), SHINGLE_WORDS))
            for group, part, near, doc_id, shingles in rows:
                if (group, part) != key:
                    if len(ids) > 1:
                        yield flush()
                    key, ids, known, sets = (group, part), [], [], []
                ids.append(doc_id)
                known.append(near)
                sets.append(shingles)
        yield flush()

    return (
        members.select("group", "part", "near", "doc_id", "text")
        .repartition("group", "part")
        .sortWithinPartitions("group", "part")
        .mapInArrow(run, "a BIGINT, b BIGINT")
    )


def near_duplicates(docs: DataFrame, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents link if their sets of distinct 5-word shingles overlap by at
    least 75 % of their union; a shorter text is one shingle, and a text
    without words (or null) links with nothing. Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included), kept (true for that document). Rows that share a
    doc_id share its links; a null doc_id links with nothing and is kept.

    A group with more than ``part_shingles`` shingles is compared in parts: first
    within each part, then every class outside the group's largest component
    against all parts, which leaves out only pairs already connected.
    """
    described = materialize(describe(docs))
    linked = described.where("doc_id is not null and n_shingles > 0")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(linked.groupBy(*same_set).agg(F.min("doc_id").alias("rep")))

    # Candidate groups: stars around the smallest class of each bucket.
    buckets = linked.join(classes, same_set).where("doc_id = rep").select("rep", F.posexplode("keys").alias("band", "key"))
    hubs = buckets.groupBy("band", "key").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    stars = buckets.join(hubs, ["band", "key"]).select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(stars)

    # Members of each group with their texts, in parts of bounded size.
    sizes = groups.join(classes, F.col("node") == F.col("rep")).groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / part_shingles).alias("parts")
    )
    members = materialize(
        groups.join(sizes, "component")
        .select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "parts",
                F.pmod(F.xxhash64("node"), "parts").alias("part"))
        .join(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), "doc_id")
    )
    found = materialize(confirm(members.withColumn("near", F.col("doc_id"))))
    split = members.where("parts > 1")
    if not split.isEmpty():
        found = found.unionAll(confirm(_across(split, connected_components(found), part_shingles)))

    # Same-id rows with different sets belong together as well.
    same_id = linked.join(classes, same_set).where("doc_id != rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    near = connected_components(found.unionAll(same_id))
    return (
        described.join(near, described["doc_id"] == near["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _across(split: DataFrame, near: DataFrame, part_shingles: int) -> DataFrame:
    """Members of groups in several parts, so dealt that each class outside its
    group's largest component meets every class of the group."""
    placed = split.join(near, split["doc_id"] == near["node"], "left").select(
        "doc_id", "group", "parts", "part", "text", F.coalesce("component", "doc_id").alias("near")
    )
    counts = placed.groupBy("group", "near").count()
    largest = counts.groupBy("group").agg(F.max(F.struct("count", "near")).alias("top"))
    placed = materialize(placed.join(largest, "group").withColumn("outside", F.col("near") != F.col("top.near")))
    outside = placed.where("outside")
    blocks = outside.groupBy("group").agg(F.ceil(F.sum(F.length("text")) / part_shingles).alias("blocks"))
    moved = outside.join(blocks, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("p"),
        F.pmod(F.xxhash64("doc_id"), "blocks").alias("q"), "near", "doc_id", "text",
    )
    staying = placed.join(blocks, "group").select(
        "group", F.col("part").alias("p"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("q"),
        "near", "doc_id", "text",
    )
    return moved.unionAll(staying).withColumn("part", F.struct("p", "q"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the table."""
    return near_duplicates(read_documents(spark, base_dir))
