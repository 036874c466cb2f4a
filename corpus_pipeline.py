"""From a table of raw documents to packed training sequences.

Each stage takes what the one before it kept. A stage's result is written as
Parquet before the next one reads it, so no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm.decontamination import without_benchmark_passages
from revora.llm.language_id import UNKNOWN, fit, identify_languages
from revora.llm.line_dedup import drop_repeated_lines
from revora.llm.near_dedup import near_duplicates
from revora.llm.packing import default_tokenizer, pack_documents
from revora.llm.tables import read_documents
from revora.sources.tables import materialize, table_path


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages of the corpus."""
    found = identify_languages(docs, fit(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; a document made of
    nothing else goes."""
    return drop_repeated_lines(docs).where("n_lines_removed = 0 or text != ''").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_benchmark_passages(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_documents(spark, base_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
