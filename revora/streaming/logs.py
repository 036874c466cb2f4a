"""Append-only, batch-partitioned logs: the sinks of the streaming jobs.

Each micro-batch writes its rows to ``<log>/batch_id=<id>``, replacing that
one partition, so a batch that Spark replays after a failure rewrites the
same rows instead of adding them again. The current table is the latest row
per key over the whole log. Nothing is ever rewritten in place, so a lost
executor or an interrupted write cannot corrupt earlier batches (Spark's
file committer publishes a partition only when its job succeeds).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revora.sources.tables import output_root


def stream_source(spark: SparkSession, folder: str, table: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of one table in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A table is one file, several files or folders of files.
    return reader.parquet(f"{folder}/{table}*.parquet")


def job_id(name: str, source: str) -> str:
    """Stable name for a job's progress and output, per source folder."""
    return f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def progress_path(out: str) -> str:
    """Where a job keeps its progress: with the output it belongs to, so a new or
    cleared output folder gets all rows from the start."""
    return f"{out}/_progress"


def output_path(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    return f"{(out_dir or output_root(spark)).rstrip('/')}/{job}"


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All batches of a log (empty when nothing has been written yet)."""
    try:
        return spark.read.schema(schema).option("basePath", log).parquet(f"{log}/batch_id=*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Latest row per key by the given order columns."""
    values = [c for c in cols if c not in key]
    best = df.groupBy(*key).agg(F.max(F.struct(*order, *[c for c in values if c not in order])).alias("_m"))
    return best.select(*key, *[F.col(f"_m.{c}").alias(c) for c in values])
