"""Index maintenance jobs: apply change logs to the FAQ and product indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.operators import changes as C
from revora.operators.indexing import refresh_index
from revora.operators.search import build_index
from revora.operators.support import CLEAN_CHAT_TURNS_SQL, clean_turns
from revora.plans import search as P
from revora.plans.catalog import (
    FAQ_VALUES,
    MERGE_FAQ_CHANGES_SQL,
    MERGE_PRODUCT_CHANGES_SQL,
    PRODUCT_VALUES,
    merged_state,
)
from revora.sources.tables import materialize, read_table, read_versioned, result_path, write_table


def indexed_snapshot(spark: SparkSession, snapshot: DataFrame, path: str, text_col: str,
                     value_cols: Sequence[str]) -> DataFrame:
    """The index of ``snapshot``, with the vectors stored at ``path`` wherever
    the text is still the same. Where no index is stored yet, it is built."""
    stored = read_versioned(spark, path)
    if stored is None:
        return write_table(build_index(snapshot, "id", text_col, ["id", *value_cols]), path)
    return refresh_index(stored.dropDuplicates(["id"]), snapshot, text_col, value_cols)


def product_index_apply_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product index after the catalog change log, written as a new version
    of ``product_index_live``; only new or changed descriptions are embedded."""
    prior = indexed_snapshot(spark, read_table(spark, base_dir, "catalog_products"),
                             result_path(spark, "product_index", out_dir), "description", PRODUCT_VALUES)
    live = C.live_rows(merged_state(spark, base_dir, "catalog_products", "product_changes", PRODUCT_VALUES),
                       PRODUCT_VALUES)
    updated = refresh_index(prior, live, "description", PRODUCT_VALUES)
    written = write_table(updated, result_path(spark, "product_index_live", out_dir))
    return written.select("id", "product", "description", "reembedded")


def faq_index_apply_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """FAQ index after its change log; answer-only edits keep their vectors."""
    prior = indexed_snapshot(spark, read_table(spark, base_dir, "faq_entries"),
                             result_path(spark, "faq_index", out_dir), "question", FAQ_VALUES)
    live = C.live_rows(merged_state(spark, base_dir, "faq_entries", "faq_changes", FAQ_VALUES), FAQ_VALUES)
    updated = refresh_index(prior, live, "question", FAQ_VALUES)
    written = write_table(updated, result_path(spark, "faq_index_live", out_dir))
    return written.select("id", "question", "answer", "reembedded")


def search_indexes(messages: DataFrame, faq_index: DataFrame, product_index: DataFrame) -> DataFrame:
    """For each distinct ``message``: the nearest FAQ entry with its score, and
    the ids of up to three similar products, best first."""
    messages = materialize(messages.select("message").distinct())
    faq = P.knn_by_text(messages, "message", faq_index, 1).select(
        "message", F.col("id").alias("faq_id"), F.col("search_score").alias("faq_score")
    )
    similar = P.similar_products_for(
        messages.select(F.col("message").alias("query_id"), F.col("message").alias("description")), product_index
    )
    products = similar.groupBy(F.col("query_id").alias("message")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("found")
    )
    return messages.join(faq, "message", "left").join(products, "message", "left").select(
        "message", "faq_id", "faq_score",
        F.coalesce(F.col("found.id"), F.array().cast("array<bigint>")).alias("product_ids"),
    )


def search_synced_indexes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct customer message answered from the stored FAQ and
    product indexes, once their pending changes are applied."""
    faq_index_apply_changes(spark, base_dir, out_dir)
    product_index_apply_changes(spark, base_dir, out_dir)
    turns = clean_turns(read_table(spark, base_dir, "chat_turns"))
    messages = turns.where((F.col("role") == "user") & F.col("text").isNotNull()).select(F.col("text").alias("message"))
    return search_indexes(messages, read_versioned(spark, result_path(spark, "faq_index_live", out_dir)),
                          read_versioned(spark, result_path(spark, "product_index_live", out_dir)))


# Reference SQL (DuckDB, tables registered as views under their names).
_MESSAGES_SQL = f"SELECT DISTINCT text FROM ({CLEAN_CHAT_TURNS_SQL}) WHERE role = 'user' AND text IS NOT NULL"
_QUERIES_SQL = f"SELECT text AS qid, text FROM ({_MESSAGES_SQL})"

SEARCH_SYNCED_INDEXES_SQL = f"""
WITH faq AS ({P.top_k_sql(_QUERIES_SQL, f"SELECT id, question AS text FROM ({MERGE_FAQ_CHANGES_SQL})", 1)}),
near AS ({P.top_k_sql(_QUERIES_SQL, f"SELECT id, description AS text FROM ({MERGE_PRODUCT_CHANGES_SQL})",
                       P.SIMILAR_FIRST_K)}),
banded AS (
  SELECT qid, id, rank, row_number() OVER (PARTITION BY qid ORDER BY rank) AS rn
  FROM near WHERE search_score BETWEEN {P.SIMILAR_BAND[0]} AND {P.SIMILAR_BAND[1]}),
products AS (
  SELECT qid, list(id ORDER BY rank) AS ids FROM banded WHERE rn <= {P.SIMILAR_FINAL_K} GROUP BY qid)
SELECT m.text AS message, f.id AS faq_id, f.search_score AS faq_score, coalesce(p.ids, []) AS product_ids
FROM ({_MESSAGES_SQL}) m LEFT JOIN faq f ON f.qid = m.text LEFT JOIN products p ON p.qid = m.text
"""

PRODUCT_INDEX_APPLY_CHANGES_SQL = f"""
SELECT m.id, m.product, m.description,
       (c.id IS NULL OR m.description IS DISTINCT FROM c.description) AS reembedded
FROM ({MERGE_PRODUCT_CHANGES_SQL}) m LEFT JOIN catalog_products c ON c.id = m.id
"""

FAQ_INDEX_APPLY_CHANGES_SQL = f"""
SELECT m.id, m.question, m.answer,
       (f.id IS NULL OR m.question IS DISTINCT FROM f.question) AS reembedded
FROM ({MERGE_FAQ_CHANGES_SQL}) m LEFT JOIN faq_entries f ON f.id = m.id
"""
