"""Joining rows to the latest earlier event of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event: Column,
                      name: str) -> DataFrame:
    """Add the greatest ``event`` of each row's keys whose time isn't later.

    ``event`` is a struct over the columns of ``events`` that begins with the
    time, so the greatest one is the latest. Both tables have the keys and a
    column ``time``. Rows without such an event, or with a null key, get null.

    Rows and events are never paired. Both shrink to one row per key and time
    first, and a running maximum over these finds the event; even for a key with
    a large share of all rows, it reads at most one row for each of its times.
    """
    latest = events.groupBy(*keys, time).agg(F.max(event).alias(name))
    asked = rows.where(F.col(time).isNotNull()).dropna(subset=list(keys)).select(*keys, time).distinct()
    line = latest.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn(name, F.lit(None).cast(latest.schema[name].dataType)).withColumn("asked", F.lit(True))
    )
    so_far = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn(name, F.max(name).over(so_far)).where("asked").drop("asked")
    return rows.join(found, [*keys, time], "left")
