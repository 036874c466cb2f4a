"""Each query with reference SQL returns what DuckDB computes from that SQL
over the same tables (whole tables, sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from revora.plans import catalog, customers, indexing, models, purchases, reviews, search, streams, support

TABLES = ("product_reviews", "review_labels", "shoppers", "purchases", "catalog_products",
          "product_changes", "faq_entries", "faq_changes", "chat_turns")

CASES = [
    ("customer_order_counts", customers.customer_order_counts, customers.CUSTOMER_ORDER_COUNTS_SQL),
    ("customer_lookup", customers.customer_lookup, customers.CUSTOMER_LOOKUP_SQL),
    ("compact_change_log", catalog.compact_change_log, catalog.COMPACT_CHANGE_LOG_SQL),
    ("merge_product_changes", catalog.merge_product_changes, catalog.MERGE_PRODUCT_CHANGES_SQL),
    ("merge_faq_changes", catalog.merge_faq_changes, catalog.MERGE_FAQ_CHANGES_SQL),
    ("catalog_snapshot_diff", catalog.catalog_snapshot_diff, catalog.CATALOG_SNAPSHOT_DIFF_SQL),
    ("catalog_duplicate_names", catalog.catalog_duplicate_names, catalog.CATALOG_DUPLICATE_NAMES_SQL),
    ("faq_conflicting_answers", catalog.faq_conflicting_answers, catalog.FAQ_CONFLICTING_ANSWERS_SQL),
    ("clean_chat_turns", support.clean_chat_turns, support.CLEAN_CHAT_TURNS_SQL),
    ("clean_reviews", reviews.clean_reviews, reviews.CLEAN_REVIEWS_SQL),
    ("review_customer_join", reviews.review_customer_join, reviews.REVIEW_CUSTOMER_JOIN_SQL),
    ("build_review_prompts", reviews.build_review_prompts, reviews.BUILD_REVIEW_PROMPTS_SQL),
    ("review_sentiment", reviews.review_sentiment, reviews.REVIEW_SENTIMENT_SQL),
    ("sentiment_label_agreement", reviews.sentiment_label_agreement, reviews.SENTIMENT_LABEL_AGREEMENT_SQL),
    ("product_sentiment_breakdown", reviews.product_sentiment_breakdown, reviews.PRODUCT_SENTIMENT_BREAKDOWN_SQL),
    ("product_sentiment_rates", reviews.product_sentiment_rates, reviews.PRODUCT_SENTIMENT_RATES_SQL),
    ("daily_product_sentiment", reviews.daily_product_sentiment, reviews.DAILY_PRODUCT_SENTIMENT_SQL),
    ("product_mention_counts", reviews.product_mention_counts, reviews.PRODUCT_MENTION_COUNTS_SQL),
    ("customer_review_history", reviews.customer_review_history, reviews.CUSTOMER_REVIEW_HISTORY_SQL),
    ("followup_queue", reviews.followup_queue, reviews.FOLLOWUP_QUEUE_SQL),
    ("customer_value_at_risk", reviews.customer_value_at_risk, reviews.CUSTOMER_VALUE_AT_RISK_SQL),
    ("sentiment_preview", reviews.sentiment_preview, reviews.SENTIMENT_PREVIEW_SQL),
    ("duplicate_review_texts", reviews.duplicate_review_texts, reviews.DUPLICATE_REVIEW_TEXTS_SQL),
    ("classify_reviews", reviews.classify_reviews, reviews.CLASSIFY_REVIEWS_SQL),
    ("review_dissatisfaction_reasons", reviews.review_dissatisfaction_reasons,
     reviews.REVIEW_DISSATISFACTION_REASONS_SQL),
    ("review_product_mentions", reviews.review_product_mentions, reviews.REVIEW_PRODUCT_MENTIONS_SQL),
    ("link_product_mentions", reviews.link_product_mentions, reviews.LINK_PRODUCT_MENTIONS_SQL),
    ("review_product_knn", search.review_product_knn, search.REVIEW_PRODUCT_KNN_SQL),
    ("similar_products_batch", search.similar_products_batch, search.SIMILAR_PRODUCTS_BATCH_SQL),
    ("faq_lookup_batch", search.faq_lookup_batch, search.FAQ_LOOKUP_BATCH_SQL),
    ("text_similarity", search.text_similarity, search.TEXT_SIMILARITY_SQL),
    ("validate_change_log", catalog.validate_change_log, catalog.VALIDATE_CHANGE_LOG_SQL),
    ("product_index_apply_changes", indexing.product_index_apply_changes, indexing.PRODUCT_INDEX_APPLY_CHANGES_SQL),
    ("faq_index_apply_changes", indexing.faq_index_apply_changes, indexing.FAQ_INDEX_APPLY_CHANGES_SQL),
    ("search_synced_indexes", indexing.search_synced_indexes, indexing.SEARCH_SYNCED_INDEXES_SQL),
    ("index_sync_triggered", streams.index_sync_triggered, streams.INDEX_SYNC_TRIGGERED_SQL),
    ("faq_index_sync_triggered", streams.faq_index_sync_triggered, streams.FAQ_INDEX_SYNC_TRIGGERED_SQL),
    ("stream_product_sentiment_counts", streams.stream_product_sentiment_counts,
     streams.STREAM_PRODUCT_SENTIMENT_COUNTS_SQL),
    ("build_faq_index", search.build_faq_index, search.BUILD_FAQ_INDEX_SQL),
    ("build_product_index", search.build_product_index, search.BUILD_PRODUCT_INDEX_SQL),
    ("faq_lookup", search.faq_lookup, search.FAQ_LOOKUP_SQL),
    ("similar_products", search.similar_products, search.SIMILAR_PRODUCTS_SQL),
    ("recommend_alternatives_for_complaints", search.recommend_alternatives_for_complaints,
     search.RECOMMEND_ALTERNATIVES_FOR_COMPLAINTS_SQL),
    ("resolve_customer_identifier", support.resolve_customer_identifier, support.RESOLVE_CUSTOMER_IDENTIFIER_SQL),
    ("conversation_state", support.conversation_state, support.CONVERSATION_STATE_SQL),
    ("mask_sensitive_text", reviews.mask_sensitive_text, reviews.MASK_SENSITIVE_TEXT_SQL),
    ("product_summaries_by_sentence", models.product_summaries_by_sentence,
     models.PRODUCT_SUMMARIES_BY_SENTENCE_SQL),
    ("export_masked_reviews", reviews.export_masked_reviews, reviews.EXPORT_MASKED_REVIEWS_SQL),
    ("run_tool_calls", support.run_tool_calls, support.RUN_TOOL_CALLS_SQL),
    ("route_requests", support.route_requests, support.ROUTE_REQUESTS_SQL),
    ("review_purchase_match", purchases.review_purchase_match, purchases.REVIEW_PURCHASE_MATCH_SQL),
    ("product_quality_report", purchases.product_quality_report, purchases.PRODUCT_QUALITY_REPORT_SQL),
    ("replacements_for_discontinued_products", purchases.replacements_for_discontinued_products,
     purchases.REPLACEMENTS_FOR_DISCONTINUED_PRODUCTS_SQL),
    ("order_status_answers", purchases.order_status_answers, purchases.ORDER_STATUS_ANSWERS_SQL),
    ("faq_gaps", support.faq_gaps, support.FAQ_GAPS_SQL),
    ("support_tool_usage_counts", support.support_tool_usage_counts, support.SUPPORT_TOOL_USAGE_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, job, sql):
    df = job(spark, f"{data_root}/{folder}")
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == _duck(f"{data_root}/{folder}", sql, df.columns)
