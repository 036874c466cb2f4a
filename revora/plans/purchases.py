"""Jobs that set reviews, chats and the catalog beside what customers bought."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.functions.text import normalise_key, strip_ws, tokens
from revora.operators import changes as C
from revora.operators import reviews as R
from revora.operators.search import build_index
from revora.operators.support import CLEAN_CHAT_TURNS_SQL, clean_turns
from revora.operators.timeline import with_latest_event
from revora.plans.catalog import MERGE_PRODUCT_CHANGES_SQL, PRODUCT_VALUES, key_sql, merged_state
from revora.plans.reviews import ANALYSED_SQL, REVIEW_DISSATISFACTION_REASONS_SQL
from revora.plans.search import SIMILAR_BAND, SIMILAR_FINAL_K, SIMILAR_FIRST_K, similar_products_for, top_k_sql
from revora.plans.support import CONVERSATION_STATE_SQL, answers, assistant, conversation_state
from revora.sources.tables import materialize, read_table

ORDER_WORDS = ("pedido", "pedidos", "entrega", "order", "delivery")


def _catalog_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """(product_id, name) with names as they are compared."""
    catalog = read_table(spark, base_dir, "catalog_products")
    return catalog.select(F.col("id").alias("product_id"), normalise_key("product").alias("name"))


def review_purchase_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean review with the order that backs it: the author's latest
    purchase of the product, under any of its catalog ids, up to the day of the
    review. Cancelled orders don't count."""
    clean = R.clean_reviews_only(read_table(spark, base_dir, "product_reviews"), ("review_date", "customer_id", "review_text"))
    reviews = R.with_product(clean).select(
        "review_id", "customer_id", normalise_key("product").alias("name"), F.col("review_date").alias("day")
    )
    bought = read_table(spark, base_dir, "purchases").where("status is null or status != 'cancelled'").join(
        _catalog_names(spark, base_dir), "product_id"
    ).withColumn("day", F.to_date("ordered_at"))
    matched = with_latest_event(reviews, bought, ["customer_id", "name"], "day", F.struct("ordered_at", "order_id"), "order")
    return matched.select(
        "review_id", F.col("order").isNotNull().alias("is_verified"), "order.order_id",
        F.date_diff("day", F.to_date("order.ordered_at")).alias("days_owned"),
    )


def product_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog name: orders and the share returned, reviews and the share
    negative, and the reason that most reviews cite.

    Purchases are counted per id and reviews per name and reason before they
    meet the catalog, so no join sees the rows of a popular product.
    """
    names = _catalog_names(spark, base_dir)
    orders = read_table(spark, base_dir, "purchases").groupBy("product_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "returned").alias("returned")
    )
    sold = names.join(orders, "product_id", "left").groupBy("name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orders"), F.sum("returned").alias("returned")
    )
    clean = R.clean_reviews_only(read_table(spark, base_dir, "product_reviews"), ("review_text",))
    cited = R.with_analysis(clean, reasons=True).where("product is not null").select(
        normalise_key("product").alias("name"), "sentiment", F.posexplode_outer("reasons").alias("place", "reason")
    )
    first = F.coalesce("place", F.lit(0)) == 0  # each review counts with its first row
    reasons = cited.groupBy("name", "reason").agg(
        F.count("reason").alias("n"), F.count_if(first).alias("reviews"),
        F.count_if(first & (F.col("sentiment") == "negative")).alias("negative"),
    )
    most = F.min(F.when(F.col("reason").isNotNull(), F.struct((-F.col("n")).alias("n"), "reason")))
    reviewed = reasons.groupBy("name").agg(
        F.sum("reviews").alias("reviews"), F.sum("negative").alias("negative"), most["reason"].alias("top_reason")
    )
    return sold.join(reviewed, "name", "left").select(
        F.col("name").alias("product"), "orders", F.try_divide("returned", "orders").alias("returned_share"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"), F.try_divide("negative", "reviews").alias("negative_share"), "top_reason",
    )


def replacements_for_discontinued_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product that left the catalog, with its number of buyers and the
    current products whose descriptions resemble its own, best first."""
    state = merged_state(spark, base_dir, "catalog_products", "product_changes", PRODUCT_VALUES)
    live = materialize(C.live_rows(state, PRODUCT_VALUES))
    gone = materialize(read_table(spark, base_dir, "catalog_products").join(live, "id", "left_anti"))
    buyers = read_table(spark, base_dir, "purchases").join(gone, F.col("product_id") == F.col("id"), "left_semi").groupBy(
        F.col("product_id").alias("id")).agg(F.countDistinct("customer_id").alias("buyers"))
    asked = gone.where("description is not null").select(F.col("id").alias("query_id"), "description")
    similar = similar_products_for(asked, build_index(live, "id", "description", ["id", "description"])).groupBy(
        F.col("query_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("found"))
    return gone.join(buyers, "id", "left").join(similar, "id", "left").select(
        "id", "product", F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce(F.col("found.id"), F.array().cast("array<bigint>")).alias("replacement_ids"),
    )


def order_status_answers(spark: SparkSession, base_dir: str, words: Sequence[str] = ORDER_WORDS) -> DataFrame:
    """Each customer question about an order, with the customer's latest order
    at that moment: when it was placed, its product and its status."""
    asks = strip_ws("text").endswith("?") & F.arrays_overlap(tokens("text"), F.array(*map(F.lit, words)))
    turns = clean_turns(read_table(spark, base_dir, "chat_turns")).where((F.col("role") == "user") & asks)
    state = conversation_state(spark, base_dir).select("conv_id", "turn", "customer_id")
    asked = turns.select("conv_id", "turn", F.col("sent_at").alias("at")).join(state, ["conv_id", "turn"], "left")
    orders = read_table(spark, base_dir, "purchases").withColumn("at", F.col("ordered_at"))
    order = F.struct("ordered_at", "order_id", "product_id", "status")
    found = with_latest_event(asked, orders, ["customer_id"], "at", order, "order")
    names = read_table(spark, base_dir, "catalog_products").select("id", "product")
    return found.join(names, F.col("order.product_id") == F.col("id"), "left").select(
        "conv_id", "turn", "customer_id", "order.order_id", "order.ordered_at", "product", "order.status"
    )


def handover_sheets(state: DataFrame, replies: DataFrame, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per conversation with a user turn, for the human who takes it over.

    The customer and product are those of the last turn. Orders are reduced to
    the latest of each customer before the join, so a busy customer is one row.
    """
    last = state.groupBy("conv_id").agg(F.max(F.struct("turn", "customer_id", "last_product")).alias("last"))

    def cited(kind: str) -> Column:
        lists = F.collect_list(F.when(F.col("answer_type") == kind, F.col("source_ids")))
        return F.array_sort(F.array_distinct(F.flatten(lists)))

    said = replies.groupBy("conv_id").agg(
        cited("similar_products").alias("suggested_ids"), cited("faq").alias("faq_ids"),
        F.array_sort(F.collect_set(F.when(F.col("answer_type") == "unknown", F.col("turn")))).alias("open_turns"),
    )
    orders = purchases.groupBy("customer_id").agg(F.max(F.struct("ordered_at", "order_id", "status")).alias("order"))
    sheets = said.join(last, "conv_id").select("*", "last.customer_id", "last.last_product")
    return sheets.join(shoppers.select("customer_id", F.trim("first_name").alias("first_name")), "customer_id", "left").join(
        orders, "customer_id", "left"
    ).select(
        "conv_id", "customer_id", "first_name", F.col("order.order_id").alias("last_order_id"),
        F.col("order.status").alias("last_order_status"), "last_product", "suggested_ids", "faq_ids", "open_turns",
    )


def conversation_handover(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a human agent needs to take over each support conversation: the
    customer with their latest order, the product concerned, what was suggested
    or answered, and which turns stayed open."""
    turns, shoppers, faq, catalog = (
        read_table(spark, base_dir, t) for t in ("chat_turns", "shoppers", "faq_entries", "catalog_products")
    )
    state, calls = assistant(turns, shoppers, faq, catalog)
    replies = answers(state, materialize(calls), shoppers, faq, catalog)
    return handover_sheets(state, replies, shoppers, read_table(spark, base_dir, "purchases"))


# Reference SQL (DuckDB, tables registered as views under their names).
REVIEW_PURCHASE_MATCH_SQL = f"""
SELECT r.review_id, p.order_id IS NOT NULL AS is_verified, p.order_id,
       CAST(date_diff('day', CAST(p.ordered_at AS DATE), r.review_date) AS INTEGER) AS days_owned
FROM ({ANALYSED_SQL}) r LEFT JOIN (
  SELECT customer_id, {key_sql('c.product')} AS name, order_id, ordered_at
  FROM purchases JOIN catalog_products c ON c.id = product_id WHERE status IS DISTINCT FROM 'cancelled') p
  ON p.customer_id = r.customer_id AND p.name = {key_sql('r.product')} AND CAST(p.ordered_at AS DATE) <= r.review_date
QUALIFY row_number() OVER (PARTITION BY r.review_id ORDER BY p.ordered_at DESC NULLS LAST, p.order_id DESC) = 1
"""

PRODUCT_QUALITY_REPORT_SQL = f"""
WITH names AS (SELECT id, {key_sql('product')} AS name FROM catalog_products),
     sold AS (SELECT name, count(*) AS orders, avg(CASE WHEN status = 'returned' THEN 1.0 ELSE 0.0 END) AS returned_share
              FROM purchases JOIN names ON id = product_id GROUP BY name),
     said AS (SELECT {key_sql('a.product')} AS name, a.sentiment, d.reasons
              FROM ({ANALYSED_SQL}) a JOIN ({REVIEW_DISSATISFACTION_REASONS_SQL}) d ON d.review_id = a.review_id),
     reviewed AS (SELECT name, count(*) AS reviews, avg(CASE WHEN sentiment = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
                  FROM said GROUP BY name),
     top AS (SELECT name, reason FROM (SELECT name, unnest(reasons) AS reason FROM said) GROUP BY name, reason
             QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, reason) = 1)
SELECT n.name AS product, coalesce(orders, 0) AS orders, returned_share, coalesce(reviews, 0) AS reviews, negative_share,
       reason AS top_reason
FROM (SELECT DISTINCT name FROM names) n LEFT JOIN sold ON sold.name = n.name
LEFT JOIN reviewed ON reviewed.name = n.name LEFT JOIN top ON top.name = n.name
"""

_GONE_SQL = f"SELECT * FROM catalog_products WHERE id NOT IN (SELECT id FROM ({MERGE_PRODUCT_CHANGES_SQL}))"
_NEAR_GONE_SQL = top_k_sql(
    f"SELECT id AS qid, description AS text FROM ({_GONE_SQL}) WHERE description IS NOT NULL",
    f"SELECT id, description AS text FROM ({MERGE_PRODUCT_CHANGES_SQL})", SIMILAR_FIRST_K,
)
REPLACEMENTS_FOR_DISCONTINUED_PRODUCTS_SQL = f"""
SELECT g.id, g.product, (SELECT count(DISTINCT customer_id) FROM purchases WHERE product_id = g.id) AS buyers,
       coalesce(s.ids[:{SIMILAR_FINAL_K}], []) AS replacement_ids
FROM ({_GONE_SQL}) g LEFT JOIN (
  SELECT qid, list(id ORDER BY rank) AS ids FROM ({_NEAR_GONE_SQL})
  WHERE search_score BETWEEN {SIMILAR_BAND[0]} AND {SIMILAR_BAND[1]} GROUP BY qid) s ON s.qid = g.id
"""

ORDER_STATUS_ANSWERS_SQL = f"""
SELECT t.conv_id, t.turn, s.customer_id, p.order_id, p.ordered_at, c.product, p.status
FROM ({CLEAN_CHAT_TURNS_SQL}) t JOIN ({CONVERSATION_STATE_SQL}) s ON s.conv_id = t.conv_id AND s.turn = t.turn
LEFT JOIN purchases p ON p.customer_id = s.customer_id AND p.ordered_at <= t.sent_at
LEFT JOIN catalog_products c ON c.id = p.product_id
WHERE t.role = 'user' AND regexp_matches(t.text, '\\?[\\s\\p{{Z}}]*$')
  AND list_has_any(regexp_extract_all(lower(nfc_normalize(t.text)), '[\\p{{L}}\\p{{N}}]+'), {list(ORDER_WORDS)})
QUALIFY row_number() OVER (PARTITION BY t.conv_id, t.turn ORDER BY p.ordered_at DESC NULLS LAST, p.order_id DESC) = 1
"""
