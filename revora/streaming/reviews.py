"""Streaming review enrichment and per-product sentiment counts.

Reviews are read as a file stream in arrival order. A streaming aggregation
keyed by review_id keeps, in Spark's checkpointed state store, the current
version of every review (latest loaded_at, then greatest text) and emits the
keys a micro-batch touched. Each micro-batch enriches only those rows and
appends them to a batch-partitioned log (see :mod:`revora.streaming.logs`),
so the final tables do not depend on how the input was split into batches,
on stops and restarts, on re-delivered rows or on late arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.operators import reviews as R
from revora.sources.tables import SCHEMAS
from revora.streaming import logs

ENRICHED_LOG_SCHEMA = (
    "review_id BIGINT, review_date DATE, customer_id BIGINT, review_text STRING, loaded_at TIMESTAMP, "
    "product STRING, sentiment STRING, reasons ARRAY<STRING>, first_name STRING, last_name STRING, "
    "needs_followup BOOLEAN, reply STRING, quarantined BOOLEAN, batch_id BIGINT"
)
ENRICHED_COLUMNS = [
    "review_id", "review_date", "customer_id", "review_text", "product", "sentiment", "reasons",
    "first_name", "last_name", "needs_followup", "reply",
]
PAIR_LOG_SCHEMA = (
    "review_id BIGINT, loaded_at TIMESTAMP, review_text STRING, product STRING, sentiment STRING, "
    "counted BOOLEAN, batch_id BIGINT"
)


def current_versions(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the current row of every review id touched."""
    best = raw_stream.groupBy("review_id").agg(
        F.max(F.struct("loaded_at", "review_text", "review_date", "customer_id")).alias("r")
    )
    return best.select("review_id", "r.review_date", "r.customer_id", "r.review_text", "r.loaded_at")


def _run(query_df: DataFrame, handler, progress: str) -> None:
    q = (
        query_df.writeStream.outputMode("update").foreachBatch(handler)
        .option("checkpointLocation", progress).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def run_review_enrichment(spark: SparkSession, folder: str, shoppers: DataFrame, job: str,
                          out_dir: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Consume every pending review file, then stop. Returns the log folder."""
    log = logs.output_path(spark, job, out_dir) + "/enriched_log"
    raw = logs.stream_source(spark, folder, "product_reviews", SCHEMAS["product_reviews"], max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        usable, unusable = R.split_usable(batch)
        enriched = R.enrich(usable.select(*R.REVIEW_COLUMNS), shoppers).join(
            usable.select("review_id", "loaded_at"), "review_id"
        ).withColumn("quarantined", F.lit(False))
        dropped = unusable.select(
            "review_id", "review_date", "customer_id", "review_text", "loaded_at",
            F.lit(True).alias("quarantined"),
        )
        records = enriched.unionByName(dropped, allowMissingColumns=True)
        logs.write_batch(records, log, batch_id)

    _run(current_versions(raw), apply, logs.progress_path(log))
    return log


def current_enriched(spark: SparkSession, log: str) -> tuple[DataFrame, DataFrame]:
    """(enriched table, quarantine) as of the latest batch in the log."""
    rows = logs.read_log(spark, log, ENRICHED_LOG_SCHEMA)
    cols = [*ENRICHED_COLUMNS, "loaded_at", "quarantined"]
    now = logs.latest(rows, ["review_id"], ["loaded_at", "review_text"], cols)
    return (
        now.where(~F.col("quarantined")).select(*ENRICHED_COLUMNS),
        now.where(F.col("quarantined")).select(*R.REVIEW_COLUMNS).withColumn("reason", F.lit("no_text")),
    )


def run_sentiment_counts(spark: SparkSession, folder: str, job: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> str:
    """Consume pending reviews and write the current (product, sentiment)
    counts after each micro-batch. Returns the output folder."""
    out = logs.output_path(spark, job, out_dir)
    pair_log, counts_log = f"{out}/pair_log", f"{out}/counts"
    raw = logs.stream_source(spark, folder, "product_reviews", SCHEMAS["product_reviews"], max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        analysed = R.with_analysis(batch, reasons=False)
        pairs = analysed.select(
            "review_id", "loaded_at", "review_text", "product", "sentiment",
            (R.usable_text() & F.col("product").isNotNull()).alias("counted"),
        )
        logs.write_batch(pairs, pair_log, batch_id)
        logs.write_batch(counts_from_pairs(spark, pair_log, batch_id), counts_log, batch_id)

    _run(current_versions(raw), apply, logs.progress_path(out))
    return out


def counts_from_pairs(spark: SparkSession, pair_log: str, up_to_batch: int | None = None) -> DataFrame:
    rows = logs.read_log(spark, pair_log, PAIR_LOG_SCHEMA)
    if up_to_batch is not None:
        rows = rows.where(F.col("batch_id") <= up_to_batch)
    now = logs.latest(rows, ["review_id"], ["loaded_at", "review_text"],
                      ["loaded_at", "review_text", "product", "sentiment", "counted"])
    return (
        now.where(F.col("counted")).groupBy("product", "sentiment")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts written by the latest micro-batch."""
    snapshots = logs.read_log(spark, f"{out}/counts",
                              "product STRING, sentiment STRING, review_count BIGINT, batch_id BIGINT")
    last = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(last, "batch_id", "left_semi").select("product", "sentiment", "review_count")
