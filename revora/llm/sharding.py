"""Shuffling a corpus into shards: an external shuffle in two passes.

The first pass scatters the rows evenly over buckets that fit in memory, by a
seeded hash. The second reads each bucket into one task, shuffles it there
(Spark's ``shuffle`` is a Fisher-Yates shuffle) and cuts the buckets, laid end
to end, into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revora.llm.tables import read_documents, unused_name

SHARDS = 40
SEED = 20240607
BUCKET_BYTES = 32 << 20  # text per bucket; a task holds one bucket a few times over


def text_bytes(text: str = "text"):
    """A row's size: its text in UTF-8 (null: none) and 16 bytes for the rest."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("bigint") + 16


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put every row into one of ``shards`` shards, in random order.

    Returns all columns and, new or replaced, ``shard`` (from 0) and ``slot``
    (the row's place in its shard, gapless from 0). Shard sizes differ by one
    row at most; with fewer rows than shards some stay empty. The same rows,
    seed and settings give the same order. Null ids and texts are ordinary
    values; rows equal in both fall into the same bucket.
    """
    docs = docs.drop("shard", "slot")
    names = docs.columns
    bucket, rows, at, before, total = (
        unused_name(docs, n) for n in ("bucket", "rows", "at", "rows_before", "rows_total")
    )
    size = docs.agg(F.sum(text_bytes())).first()[0] or 0
    buckets = -(-size // bucket_bytes) or 1
    scattered = docs.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int"))

    counts = scattered.groupBy(bucket).agg(F.count("*").alias(total))
    in_order = Window.orderBy(bucket)  # one row per bucket
    starts = counts.select(
        bucket,
        (F.sum(total).over(in_order) - F.col(total)).alias(before),
        F.sum(total).over(Window.partitionBy(F.lit(0))).alias(total),
    )
    shuffled = (
        scattered.repartitionById(buckets, F.col(bucket))
        .sortWithinPartitions("doc_id", "text")
        .groupBy(bucket)
        .agg(F.collect_list(F.struct(*[F.col(f"`{n}`") for n in names])).alias(rows))
        .join(F.broadcast(starts), bucket)  # a row per task: far fewer than Spark can schedule
        .select(before, total, F.posexplode(F.shuffle(rows, seed)).alias(at, rows))
    )
    shard, slot = unused_name(docs, "shard_"), unused_name(docs, "slot_")
    placed = shuffled.withColumn(shard, F.expr(f"(({before} + {at} + 1) * {shards} - 1) div {total}")).withColumn(
        slot, F.expr(f"{before} + {at} - ({shard} * {total}) div {shards}")
    )
    return placed.select(f"{rows}.*", F.col(shard).cast("int").alias("shard"), F.col(slot).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder per shard. A bucket lies in few shards, so its task writes
    its rows in order without another shuffle."""
    sharded.write.mode("errorifexists").partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in 40 shuffled shards of equal row counts."""
    return shuffle_into_shards(read_documents(spark, base_dir)).select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce(F.encode(F.col("text"), "UTF-8"), F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
