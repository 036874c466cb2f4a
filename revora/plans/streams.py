"""Streaming jobs: each run consumes everything pending, then stops.

Results lie under the output root or the given folder, keyed by job name and
source folder, and a job's progress lies beside them. Running a job again
resumes where the previous run into that folder stopped (and changes nothing
when nothing new has arrived); another folder gets the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revora.plans.catalog import FAQ_VALUES, MERGE_FAQ_CHANGES_SQL, MERGE_PRODUCT_CHANGES_SQL, PRODUCT_VALUES
from revora.plans.reviews import PRODUCT_SENTIMENT_BREAKDOWN_SQL
from revora.sources.tables import read_table
from revora.streaming import index_sync as X
from revora.streaming import logs
from revora.streaming import reviews as SR
from revora.streaming import support as SS


def review_stream_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Enriched reviews kept current from the review stream."""
    job = logs.job_id("review_stream_enrichment", base_dir)
    log = SR.run_review_enrichment(spark, base_dir, read_table(spark, base_dir, "shoppers"), job,
                                   out_dir, max_files_per_trigger)
    enriched, _ = SR.current_enriched(spark, log)
    return enriched


def stream_product_sentiment_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-product sentiment counts kept current from the review stream."""
    job = logs.job_id("stream_product_sentiment_counts", base_dir)
    out = SR.run_sentiment_counts(spark, base_dir, job, out_dir, max_files_per_trigger)
    return SR.current_counts(spark, out)


def index_sync_triggered(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Product index brought up to date with all pending catalog changes."""
    job = logs.job_id("index_sync_triggered", base_dir)
    out = X.run_index_sync(spark, base_dir, "product_changes", read_table(spark, base_dir, "catalog_products"),
                           "description", PRODUCT_VALUES, job, out_dir, max_files_per_trigger)
    return X.current_index(spark, out, PRODUCT_VALUES).select("id", *PRODUCT_VALUES)


def faq_index_sync_triggered(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """FAQ index brought up to date with all pending FAQ changes."""
    job = logs.job_id("faq_index_sync_triggered", base_dir)
    out = X.run_index_sync(spark, base_dir, "faq_changes", read_table(spark, base_dir, "faq_entries"),
                           "question", FAQ_VALUES, job, out_dir, max_files_per_trigger)
    return X.current_index(spark, out, FAQ_VALUES).select("id", *FAQ_VALUES)


def support_stream_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers per user turn, kept current as chat turns stream in."""
    job = logs.job_id("support_stream_answers", base_dir)
    out = SS.run_support_answers(
        spark, base_dir, read_table(spark, base_dir, "shoppers"), read_table(spark, base_dir, "faq_entries"),
        read_table(spark, base_dir, "catalog_products"), job, out_dir, max_files_per_trigger,
    )
    return SS.current_answers(spark, out)


# Reference SQL (DuckDB, tables registered as views under their names): once
# the whole log is consumed, the streams hold the batch results.
STREAM_PRODUCT_SENTIMENT_COUNTS_SQL = PRODUCT_SENTIMENT_BREAKDOWN_SQL
INDEX_SYNC_TRIGGERED_SQL = f"SELECT id, product, description FROM ({MERGE_PRODUCT_CHANGES_SQL})"
FAQ_INDEX_SYNC_TRIGGERED_SQL = f"SELECT id, question, answer FROM ({MERGE_FAQ_CHANGES_SQL})"
