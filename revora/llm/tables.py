"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revora.sources.tables import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def unused_name(df: DataFrame, wanted: str) -> str:
    """A column name that no column of df has, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
