"""Reading the source tables and writing results.

Tables are Parquet folders named ``<base_dir>/<name>.parquet``. Results are
written as Parquet under an output root that comes from the session: the
``spark.revora.outputDir`` setting when present, otherwise Spark's warehouse
folder, which on a cluster is shared storage. Stream progress lives under the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Declared schemas of the project tables (BIGINT ids everywhere).
SCHEMAS = {
    "product_reviews": "review_id BIGINT, review_date DATE, customer_id BIGINT, "
                       "review_text STRING, loaded_at TIMESTAMP",
    "review_labels": "review_id BIGINT, annotator STRING, sentiment STRING, labelled_at TIMESTAMP",
    "shoppers": "customer_id BIGINT, first_name STRING, last_name STRING, tax_id STRING, "
                "order_count INT, signup_date DATE",
    "purchases": "order_id BIGINT, customer_id BIGINT, product_id BIGINT, ordered_at TIMESTAMP, "
                 "quantity INT, amount DOUBLE, status STRING",
    "catalog_products": "id BIGINT, product STRING, description STRING",
    "product_changes": "id BIGINT, product STRING, description STRING, change_type STRING, "
                       "version BIGINT, changed_at TIMESTAMP",
    "faq_entries": "id BIGINT, question STRING, answer STRING",
    "faq_changes": "id BIGINT, question STRING, answer STRING, change_type STRING, "
                   "version BIGINT, changed_at TIMESTAMP",
    "chat_turns": "conv_id BIGINT, turn INT, role STRING, text STRING, sent_at TIMESTAMP",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.revora.outputDir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``).

    Only when the session names none, a ``_checkpoints`` folder under the
    session's output root (by default its warehouse, shared storage on a
    cluster) is set as the checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def result_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{(out_dir or output_root(spark)).rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write as a new version of the table and read that back, cutting lineage.

    Earlier versions stay, so results that still read them keep working.
    """
    return df.sparkSession.read.parquet(new_version(df, path, partition_by))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame once to the shared checkpoint folder and read it back.

    For inputs that a job reads several times. All executors share the folder,
    so a lost one costs a read and not a recomputation, and as every call
    writes a table of its own, no later run sees old rows. The tables stay
    until the folder's owner clears it: a returned DataFrame may still read them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write df as the latest version of the table at path; returns its folder.

    Spark cannot overwrite a folder that somebody reads, so each write goes to a
    new ``v=<id>`` folder, and a new entry under ``_commits`` (named by time, never
    overwritten) publishes it after the data is complete. Readers take the
    latest commit, so an interrupted write leaves the previous version in
    place. The folder's owner may remove versions that nobody reads any more.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    target = f"{path}/v={version}"
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(target)
    commit = f"{time.time_ns():020d}-{version}"
    spark.createDataFrame([(commit, version)], "commit STRING, version STRING").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{path}/_commits/{commit}")
    return target


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version of a table written by write_table."""
    try:
        commits = spark.read.schema("commit STRING, version STRING").json(f"{path}/_commits/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = commits.orderBy(commits["commit"].desc()).take(1)
    if not latest:
        return None
    return spark.read.parquet(f"{path}/v={latest[0]['version']}")
