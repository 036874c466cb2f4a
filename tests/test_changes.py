"""Change-log compaction, merge laws, snapshot diff and validation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from revora.operators import changes as C
from revora.plans import catalog
from revora.sources.tables import SCHEMAS, read_table

VALUES = ("product", "description")
T = dt.datetime(2024, 1, 1)


def _changes(spark, rows):
    return spark.createDataFrame(
        [(i, p, d, ct, v, T + dt.timedelta(hours=v)) for i, p, d, ct, v in rows], SCHEMAS["product_changes"]
    )


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["catalog_products"])


def _live(state):
    return {r["id"]: (r["product"], r["description"], r["version"]) for r in C.live_rows(state, VALUES).collect()}


def test_merge_rules(spark):
    snap = _snapshot(spark, [(1, "a", "da"), (2, "b", "db"), (3, "c", None)])
    log = _changes(spark, [
        (1, "a2", "da2", "update", 1),
        (2, None, None, "delete", 2),
        (2, "b-late", "db-late", "update", 1),   # late older update never revives
        (3, None, None, "delete", 3),
        (3, "c2", "dc2", "insert", 5),            # reinsert after delete
        (4, "d", "dd", "insert", 4),
        (4, "d", "dd", "insert", 4),              # replay
        (5, "x", "dx", "bogus", 6),               # unknown change type is not applied
    ])
    state = C.apply_changes(C.initial_state(snap, VALUES), log, VALUES)
    assert _live(state) == {1: ("a2", "da2", 1), 3: ("c2", "dc2", 5), 4: ("d", "dd", 4)}
    tomb = state.where(F.col("deleted")).select("id").collect()
    assert [r["id"] for r in tomb] == [2]


def test_merge_is_independent_of_batch_split(spark, odd):
    snap = read_table(spark, odd, "catalog_products")
    log = read_table(spark, odd, "product_changes").withColumn("_r", F.rand(7))
    once = C.apply_changes(C.initial_state(snap, VALUES), log.drop("_r"), VALUES)
    state = C.initial_state(snap, VALUES)
    cuts = sorted(random.Random(3).random() for _ in range(3))
    bounds = [0.0, *cuts, 1.01]
    for lo, hi in zip(bounds, bounds[1:]):
        batch = log.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r")
        state = C.apply_changes(state, batch, VALUES)
    assert sorted(_live(state).items()) == sorted(_live(once).items())


def test_snapshot_diff(spark):
    old = _snapshot(spark, [(1, "a", "x"), (2, "b", None), (3, "c", "z")])
    new = _snapshot(spark, [(1, "a", "x"), (2, "b", None), (3, "C", "z"), (4, "d", "w")])
    got = {r["id"]: r["change_type"] for r in C.snapshot_diff(old, new, VALUES).collect()}
    assert got == {3: "update", 4: "insert"}
    got = {r["id"]: r["change_type"] for r in C.snapshot_diff(new, old, VALUES).collect()}
    assert got == {3: "update", 4: "delete"}


def test_validation_reasons(spark):
    snap = _snapshot(spark, [(1, "a", "x")])
    log = _changes(spark, [
        (1, "a", "x2", "update", 1), (1, "a", "x2", "update", 1),
        (2, None, None, "delete", 2),
        (3, "c", None, "insert", 3),
        (1, "a", "x", "upsert", 4),
        (1, None, None, "delete", 5), (1, "a", "y", "update", 6),
    ])
    got = {(r["id"], r["version"], r["reason"], r["copies"]) for r in C.suspect_changes(log, snap, "description", "p").collect()}
    assert got == {(1, 1, "replay", 2), (2, 2, "absent_key", 1), (3, 3, "missing_text", 1),
                   (1, 4, "bad_change_type", 1), (1, 6, "absent_key", 1)}


def test_compact_matches_pandas(spark, sf001):
    got = catalog.compact_change_log(spark, sf001).toPandas().set_index("id")
    raw = read_table(spark, sf001, "product_changes").toPandas()
    best = raw.sort_values("version").groupby("id").tail(1).set_index("id")
    assert set(got.index) == set(best.index)
    assert (got.loc[best.index, "version"] == best["version"]).all()
