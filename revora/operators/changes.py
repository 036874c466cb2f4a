"""Change-log operators: compaction, upsert merge, snapshot diff, validation.

A change log holds full row images ``(id, <value columns>, change_type,
version, changed_at)``. The highest version per id wins, so results never
depend on file order, replays or how the log is split into batches. Deleted
ids are kept as tombstones in the merge state, which stops a late, older
change from reviving them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_TYPES = ("insert", "update", "delete")


def compact_changes(changes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """The highest-version row per id, all columns unchanged.

    Rows equal in (id, version) are copies, so the struct maximum is the row
    image of the highest version. Keyed by id with map-side partial maxima.
    """
    cols = ["version", "changed_at", "change_type", *value_cols]
    best = changes.groupBy("id").agg(F.max(F.struct(*cols)).alias("c"))
    return best.select("id", *[F.col(f"c.{c}").alias(c) for c in cols])


def initial_state(snapshot: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Merge state of a snapshot: every row live at version 0."""
    return snapshot.select(
        "id", *value_cols, F.lit(0).cast("bigint").alias("version"), F.lit(False).alias("deleted")
    )


def apply_changes(state: DataFrame, changes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """New merge state after a batch of changes (tombstones included).

    Per id the highest version among the state row and the batch wins; a
    winning delete becomes a tombstone with NULL values. Applying a log in any
    split of batches gives the same state as applying it at once.
    """
    valid = changes.where(F.col("change_type").isin(*CHANGE_TYPES))
    incoming = compact_changes(valid, value_cols).select(
        "id",
        *[F.when(F.col("change_type") != "delete", F.col(c)).alias(c) for c in value_cols],
        "version",
        (F.col("change_type") == "delete").alias("deleted"),
    )
    both = state.select("id", *value_cols, "version", "deleted").unionByName(incoming)
    # Ties in version (a replayed batch) keep identical images, so max is exact.
    best = both.groupBy("id").agg(F.max(F.struct("version", "deleted", *value_cols)).alias("s"))
    return best.select("id", *[F.col(f"s.{c}").alias(c) for c in value_cols], "s.version", "s.deleted")


def live_rows(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    return state.where(~F.col("deleted")).select("id", *value_cols, "version")


def snapshot_diff(old: DataFrame, new: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Inserted, deleted and updated ids between two snapshots keyed by id.

    NULL equals NULL; any other difference, case and spacing included, counts.
    """
    o = old.select("id", *[F.col(c).alias(f"old_{c}") for c in value_cols], F.lit(True).alias("_in_old"))
    n = new.select("id", *[F.col(c).alias(f"new_{c}") for c in value_cols], F.lit(True).alias("_in_new"))
    j = o.join(n, "id", "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(~same, "update")
    )
    return j.withColumn("change_type", change).where(F.col("change_type").isNotNull()).select(
        "id", "change_type", *[f"old_{c}" for c in value_cols], *[f"new_{c}" for c in value_cols]
    )


def suspect_changes(changes: DataFrame, snapshot: DataFrame, text_col: str, source: str) -> DataFrame:
    """Rows of a change log that should be looked at before applying it.

    Reasons: 'replay' (an (id, version) present more than once, with the copy
    count), 'bad_change_type', 'missing_text' (insert/update without text) and
    'absent_key' (update/delete of an id that does not exist just before it,
    with the snapshot counted as version 0).
    """
    per_version = changes.groupBy("id", "version").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("change_type").alias("change_type"),
        F.max(F.col(text_col).isNull().cast("int")).alias("_null_text"),
    )
    replay = per_version.where(F.col("copies") > 1).select(
        "id", "version", F.lit("replay").alias("reason"), "copies"
    )
    bad = per_version.where(~F.coalesce(F.col("change_type").isin(*CHANGE_TYPES), F.lit(False))).select(
        "id", "version", F.lit("bad_change_type").alias("reason"), F.lit(1).cast("bigint").alias("copies")
    )
    missing = per_version.where(
        F.col("change_type").isin("insert", "update") & (F.col("_null_text") == 1)
    ).select("id", "version", F.lit("missing_text").alias("reason"), F.lit(1).cast("bigint").alias("copies"))

    events = per_version.where(F.col("change_type").isin(*CHANGE_TYPES)).select("id", "version", "change_type")
    base = snapshot.select("id", F.lit(0).cast("bigint").alias("version"), F.lit("insert").alias("change_type"))
    timeline = events.unionByName(base)
    prev = F.lag("change_type").over(Window.partitionBy("id").orderBy("version"))
    absent = (
        timeline.withColumn("_prev", prev)
        .where(F.col("change_type").isin("update", "delete")
               & ~F.coalesce(F.col("_prev").isin("insert", "update"), F.lit(False)))
        .select("id", "version", F.lit("absent_key").alias("reason"), F.lit(1).cast("bigint").alias("copies"))
    )
    return replay.unionByName(bad).unionByName(missing).unionByName(absent).select(
        F.lit(source).alias("source"), "id", "version", "reason", "copies"
    )
