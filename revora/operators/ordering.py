"""Ordering operators: per-group top-k and a global 1..n numbering.

``global_row_number`` numbers rows of a total order without the
single-partition window that ``row_number() OVER (ORDER BY ...)`` would use:
rows are range-partitioned on the order keys, the partitioned data is
checkpointed so partition contents are fixed, per-partition counts become
offsets, and each partition numbers its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revora.sources.tables import checkpoint_root


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each group in the given order and number them.

    Spark plans this as a WindowGroupLimit before the shuffle, so each task
    forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: Sequence[Column], col: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in the given total order, in parallel."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        col, (F.col("_off") + F.row_number().over(local)).cast("bigint")
    )
    return numbered.drop("_pid", "_off")
