"""Triggered index sync: consume a change log as a stream into a vector index.

The index is a base (built once from the snapshot, every row at version 0)
plus a batch-partitioned log of row images. A streaming aggregation keyed by
id keeps the highest-version change seen so far (replays and late older rows
cannot lower it). Each micro-batch compares the touched ids with the index as
of the previous batches and records only real advances: deletes become
tombstones, and vectors are recomputed only when the indexed text changed.
Runs use ``trigger(availableNow=True)``: process everything pending, then
stop; the checkpoint makes the next run resume exactly after the last batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.functions.vectors import MODEL_ID, with_token_vector
from revora.operators.changes import CHANGE_TYPES
from revora.operators.search import build_index
from revora.sources.tables import SCHEMAS
from revora.streaming import logs

VECTOR = "array<struct<token:string,weight:double>>"


def _log_schema(value_cols: Sequence[str]) -> str:
    values = ", ".join(f"{c} STRING" for c in value_cols)
    return f"id BIGINT, {values}, version BIGINT, deleted BOOLEAN, text_hash STRING, vector {VECTOR}, batch_id BIGINT"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_base(spark: SparkSession, out: str, snapshot: DataFrame, text_col: str,
                value_cols: Sequence[str]) -> None:
    """Build the base index from the snapshot once (batch id -1 in the log)."""
    base = f"{out}/log/batch_id=-1"
    if _exists(spark, f"{base}/_SUCCESS"):
        return
    idx = build_index(snapshot, "id", text_col, ["id", *value_cols])
    rows = idx.select(
        "id", *value_cols, F.lit(0).cast("bigint").alias("version"), F.lit(False).alias("deleted"),
        "text_hash", "vector",
    )
    rows.write.mode("overwrite").parquet(base)


def current_index(spark: SparkSession, out: str, value_cols: Sequence[str], before_batch: int | None = None,
                  include_deleted: bool = False) -> DataFrame:
    rows = logs.read_log(spark, f"{out}/log", _log_schema(value_cols))
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    cols = ["version", "deleted", *value_cols, "text_hash", "vector"]
    now = logs.latest(rows, ["id"], ["version"], cols)
    return now if include_deleted else now.where(~F.col("deleted"))


def run_index_sync(spark: SparkSession, folder: str, log_table: str, snapshot: DataFrame, text_col: str,
                   value_cols: Sequence[str], job: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> str:
    """Apply every pending change of ``log_table`` to the index, then stop."""
    out = logs.output_path(spark, job, out_dir)
    ensure_base(spark, out, snapshot, text_col, value_cols)
    changes = logs.stream_source(spark, folder, log_table, SCHEMAS[log_table], max_files_per_trigger)
    latest_change = (
        changes.where(F.col("change_type").isin(*CHANGE_TYPES))
        .groupBy("id")
        .agg(F.max(F.struct("version", "change_type", *value_cols)).alias("c"))
        .select("id", "c.version", "c.change_type", *[f"c.{v}" for v in value_cols])
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = current_index(spark, out, value_cols, before_batch=batch_id, include_deleted=True).select(
            "id", F.col("version").alias("_v"), F.col("deleted").alias("_del"),
            F.col(text_col).alias("_text"), F.col("vector").alias("_vec"),
        )
        j = batch.join(before, "id", "left").where(F.col("_v").isNull() | (F.col("version") > F.col("_v")))
        deleted = F.col("change_type") == "delete"
        same_text = F.col("_v").isNotNull() & ~F.col("_del") & F.col(text_col).eqNullSafe(F.col("_text"))
        empty = F.array().cast(VECTOR)
        tomb = j.where(deleted).select(
            "id", *[F.lit(None).cast("string").alias(v) for v in value_cols], "version",
            F.lit(True).alias("deleted"), F.lit(None).cast("string").alias("text_hash"), empty.alias("vector"),
        )
        live = j.where(~deleted)
        keep = live.where(same_text).withColumn("vector", F.col("_vec"))
        fresh = with_token_vector(live.where(~same_text), text_col, "vector").withColumn(
            "vector", F.coalesce("vector", empty)
        )
        cols = ["id", *value_cols, "version", F.lit(False).alias("deleted"),
                F.sha2(F.col(text_col), 256).alias("text_hash"), "vector"]
        records = tomb.unionByName(keep.select(*cols)).unionByName(fresh.select(*cols))
        logs.write_batch(records, f"{out}/log", batch_id)

    q = (
        latest_change.writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", logs.progress_path(out)).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return out


def index_rows(spark: SparkSession, out: str, value_cols: Sequence[str]) -> DataFrame:
    """Live index rows (vectors included) with the model id."""
    return current_index(spark, out, value_cols).select(
        "id", *value_cols, "text_hash", F.lit(MODEL_ID).alias("model_id"), "vector"
    )
