"""Connected components of an edge table, in Spark.

Alternates two star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014): each node links its larger neighbours, then its smaller
ones, to the smallest node it sees. The edges end as one star around the
smallest node of each component. Nodes with many neighbours are handled by
partial aggregation and joins, never as one group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revora.sources.tables import materialize


def _star(edges: DataFrame) -> DataFrame:
    """One large-star step and one small-star step over edges (u > v)."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u")
    return (
        small.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionAll(least.select("u", F.col("m").alias("v")))
        .where("u > v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge in ``edges(a, b)``; the
    component is its smallest node."""
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            break
        state = tuple(found)
        edges = materialize(_star(edges))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select("v", "v").distinct()
    )
