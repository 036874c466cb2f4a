"""Review enrichment jobs.

Every job takes the Spark session and the folder holding the source tables
and returns a DataFrame; jobs that must persist results also write them under
the session's output root (see :mod:`revora.sources.tables`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.entities import LABELS, extract_entities as entities_in
from revora.functions.lexicon import ASPECT_WORDS, DEFAULT_REASON_INSTRUCTION, PRODUCT_CATEGORIES
from revora.functions.lexicon import NEGATIVE_CUES as L_NEGATIVE
from revora.functions.lexicon import NEGATORS as L_NEGATORS
from revora.functions.lexicon import NEUTRAL_CUES as L_NEUTRAL
from revora.functions.lexicon import POSITIVE_CUES as L_POSITIVE
from revora.functions.masking import mask_text
from revora.functions.text import normalise_key, prompt_concat, strip_ws
from revora.operators import reviews as R
from revora.operators.linking import link_products
from revora.operators.ordering import global_row_number
from revora.plans.catalog import WHITE_SPACE_RUN_SQL, key_sql as _key_sql
from revora.sources.tables import materialize, read_table, result_path, write_table


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_reviews")


def _clean(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return R.clean_reviews_only(_raw(spark, base_dir), columns)


TEXT_ONLY = ("review_text",)


def clean_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per review id; unusable texts go to a quarantine table.

    Writes ``clean_reviews`` and ``review_quarantine`` and returns the clean
    table as written.
    """
    latest = materialize(R.latest_reviews(_raw(spark, base_dir)))
    usable, quarantine = R.split_usable(latest)
    clean = R.mark_known_customers(usable, read_table(spark, base_dir, "shoppers")).select(
        *R.REVIEW_COLUMNS, "is_known_customer"
    )
    write_table(quarantine, result_path(spark, "review_quarantine", out_dir))
    return write_table(clean, result_path(spark, "clean_reviews", out_dir))


def review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment of the latest row of every review id, NULL for NULL text."""
    latest = R.latest_reviews(_raw(spark, base_dir), TEXT_ONLY).select("review_id", "review_text")
    return R.with_sentiment(latest).select("review_id", "sentiment")


def review_product_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First product mention of each clean review (lower-case Portuguese category, space, code) and the
    number of mentions."""
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    return R.with_product(clean, count=True).select("review_id", "product", "mention_count")


def review_dissatisfaction_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment and the sorted aspects named in negative sentences; empty for reviews that are not
    negative."""
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    return R.with_analysis(clean, product=False).select("review_id", "sentiment", "reasons")


def analyze_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysis struct per clean review, through the SQL function
    ``analyze_review`` that this job registers for SQL callers."""
    A.ensure_registered(spark)
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    return clean.select("review_id", F.expr("analyze_review(review_text)").alias("analysis"))


def sentiment_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n clean reviews with the smallest ids, plus their sentiment.

    The limit is applied before the analysis so only n texts are analysed.
    """
    clean = _clean(spark, base_dir).select("review_id", "review_date", "customer_id", "review_text")
    first = clean.orderBy("review_id").limit(n)
    return R.with_sentiment(first).select(
        "review_id", "review_date", "customer_id", "review_text", "sentiment"
    )


def _analysed(spark: SparkSession, base_dir: str, reasons: bool = False,
              columns: tuple[str, ...] = TEXT_ONLY) -> DataFrame:
    clean = _clean(spark, base_dir, columns).select("review_id", *columns)
    return R.with_analysis(clean, reasons=reasons)


def product_mention_counts(spark: SparkSession, base_dir: str, n: int | None = 10) -> DataFrame:
    """The n products named by the most clean reviews (ties by name)."""
    counts = (
        _analysed(spark, base_dir).where(F.col("product").isNotNull())
        .groupBy("product").agg(F.count("review_id").alias("review_count"))
    )
    order = [F.desc("review_count"), F.asc("product")]
    if n is not None:
        counts = counts.orderBy(*order).limit(n)
        # n rows at most: numbering them in one partition is cheap.
        return counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_row_number(counts, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def product_sentiment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean reviews per mentioned product and sentiment."""
    return (
        _analysed(spark, base_dir).where(F.col("product").isNotNull())
        .groupBy("product", "sentiment").agg(F.count("review_id").alias("review_count"))
    )


def _sentiment_counts() -> list:
    return [F.count_if(F.col("sentiment") == s).alias(s) for s in ("positive", "negative", "neutral")]


def product_sentiment_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product: counts per sentiment, their total and the negative share."""
    rates = (
        _analysed(spark, base_dir).where(F.col("product").isNotNull())
        .groupBy("product").agg(*_sentiment_counts())
    )
    total = F.col("positive") + F.col("negative") + F.col("neutral")
    return rates.select(
        "product", "positive", "negative", "neutral", total.alias("total"),
        F.try_divide(F.col("negative").cast("double"), total).alias("negative_share"),
    )


def reason_counts_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews citing each reason per product, and their share of the
    product's negative reviews. Reviews without a product form a NULL group.

    One pass: each review's first exploded row (or its single row when it has
    no reasons) carries its negative flag, so the per-product denominators
    come from the same aggregate, finished by a window over the small result.
    """
    analysed = _analysed(spark, base_dir, reasons=True)
    rows = analysed.select(
        "product", F.posexplode_outer("reasons").alias("pos", "reason"),
        (F.col("sentiment") == "negative").alias("_neg"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    pairs = rows.groupBy("product", "reason").agg(
        F.count("reason").alias("review_count"), F.count_if(first & F.col("_neg")).alias("_negs")
    )
    negatives = F.sum("_negs").over(Window.partitionBy("product"))
    return pairs.withColumn("_total_neg", negatives).where(F.col("reason").isNotNull()).select(
        "product", "reason", "review_count",
        F.try_divide(F.col("review_count").cast("double"), F.col("_total_neg")).alias("share"),
    )


def daily_product_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment counts per product and the day each review was written."""
    return (
        _analysed(spark, base_dir, columns=("review_date", "review_text")).where(F.col("product").isNotNull())
        .groupBy("review_date", "product").agg(*_sentiment_counts())
    )


def customer_review_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: reviews, negatives, first and last review dates.

    Reviews are aggregated per customer before the shopper lookup, so the hot
    customer's rows are combined map-side and the join sees one row per id.
    """
    clean = _clean(spark, base_dir).select("review_id", "customer_id", "review_date", "review_text")
    analysed = R.with_sentiment(clean.where(F.col("customer_id").isNotNull()))
    per_customer = analysed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_count"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
    return R.mark_known_customers(per_customer, read_table(spark, base_dir, "shoppers"))


def review_customer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean review with its author's profile, unknown authors kept."""
    clean = _clean(spark, base_dir, ("customer_id", "review_text")).select("review_id", "customer_id", "review_text")
    shoppers = read_table(spark, base_dir, "shoppers").select(
        "customer_id", "first_name", "last_name", "order_count"
    )
    return clean.join(shoppers, "customer_id", "left").select(
        "review_id", "customer_id", "review_text", "first_name", "last_name", "order_count"
    )


def link_product_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean review's product linked to the lowest catalog id with the same normalised name, with
    its description."""
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    analysed = R.with_product(clean)
    linked = link_products(analysed, read_table(spark, base_dir, "catalog_products"))
    return linked.select("review_id", "product", "product_id", "description")


def duplicate_review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised texts shared by at least two reviews."""
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    return (
        clean.groupBy(normalise_key("review_text").alias("normalized_text"))
        .agg(F.countDistinct("review_id").alias("review_count"), F.min("review_id").alias("first_review_id"))
        .where(F.col("review_count") >= 2)
    )


def followup_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative reviews numbered by the author's order count (most first),
    then review date and id. Numbering runs in parallel over range partitions."""
    clean = _clean(spark, base_dir).select("review_id", "customer_id", "review_date", "review_text")
    negatives = R.with_sentiment(clean).where(F.col("sentiment") == "negative")
    shoppers = read_table(spark, base_dir, "shoppers").select("customer_id", F.col("order_count").alias("_oc"))
    queue = negatives.join(shoppers, "customer_id", "left").select(
        "review_id", "customer_id", "review_date", F.coalesce("_oc", F.lit(0)).cast("int").alias("order_count")
    )
    order = [F.desc("order_count"), F.asc("review_date"), F.asc("review_id")]
    return global_row_number(queue, order, "priority").select(
        "review_id", "customer_id", "review_date", "order_count", "priority"
    )


def _negative_with_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean(spark, base_dir).select("review_id", "customer_id", "review_date", "review_text")
    analysed = R.with_analysis(clean).where(F.col("sentiment") == "negative")
    return R.with_shopper_profile(analysed, read_table(spark, base_dir, "shoppers"))


def draft_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reply per negative review naming the customer, product and problem."""
    df = _negative_with_profile(spark, base_dir)
    return df.select("review_id", "customer_id", "first_name", "product",
                     R.draft_reply_text().alias("reply"))


def enrich_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end enrichment, written as ``enriched_reviews`` (replacing the
    previous version) with the quarantine written beside it."""
    shoppers = read_table(spark, base_dir, "shoppers")
    # The latest rows feed both written tables; keep them rather than
    # re-reading and re-shuffling the raw reviews for the second write.
    latest = materialize(R.latest_reviews(_raw(spark, base_dir)))
    usable, quarantine = R.split_usable(latest)
    write_table(quarantine, result_path(spark, "enriched_reviews_quarantine", out_dir))
    enriched = R.enrich(usable, shoppers)
    return write_table(enriched, result_path(spark, "enriched_reviews", out_dir))


def extract_entities(spark: SparkSession, base_dir: str, labels: Sequence[str] = LABELS) -> DataFrame:
    """Products and personal data named in each clean review, as (label, value) pairs."""
    clean = R.clean_reviews_only(read_table(spark, base_dir, "product_reviews"), ("review_text",))
    return clean.select("review_id", entities_in("review_text", labels).alias("entities"))


def mask_sensitive_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean review text with e-mails, phones, taxpayer numbers and IP addresses replaced by tags, and
    the number of replaced spans."""
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    masked, count = mask_text("review_text")
    return clean.select("review_id", masked.alias("masked_text"), count.alias("masked_count"))


def export_masked_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Write masked clean reviews partitioned by review month (replacing the
    folder) and report rows and masked rows per month."""
    clean = _clean(spark, base_dir)
    masked, count = mask_text("review_text")
    export = clean.select(
        "review_id", "review_date", "customer_id", masked.alias("masked_text"),
        count.alias("masked_count"), F.date_format("review_date", "yyyy-MM").alias("review_month"),
    )
    target = folder or result_path(spark, "masked_reviews_export", out_dir)
    # Months go to few tasks each, and a month too large for one task is split.
    export.hint("rebalance", "review_month").write.mode("overwrite").partitionBy("review_month").parquet(target)
    return spark.read.parquet(target).groupBy("review_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("masked_count") > 0).alias("masked_rows"),
    )


def classify_reviews(spark: SparkSession, base_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Topic of each clean review: the label whose words occur most, ties to the earlier label, NULL
    without hits."""
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    return clean.select("review_id", A.classify_topic("review_text", labels).alias("topic"))


def build_review_prompts(spark: SparkSession, base_dir: str,
                         instruction: str = DEFAULT_REASON_INSTRUCTION) -> DataFrame:
    """One model prompt per clean review: the instruction followed directly by the review text."""
    clean = _clean(spark, base_dir, TEXT_ONLY).select("review_id", "review_text")
    return clean.select("review_id", prompt_concat(instruction, "review_text").alias("prompt"))


def sentiment_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of human labels against computed sentiment."""
    labels = read_table(spark, base_dir, "review_labels").select("review_id", F.col("sentiment").alias("label"))
    predicted = review_sentiment(spark, base_dir).withColumnRenamed("sentiment", "predicted")
    return (
        labels.join(predicted, "review_id", "left")
        .groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("label_count"))
    )


def customer_value_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known customers with negative reviews, their orders and delivered spend."""
    clean = _clean(spark, base_dir).select("review_id", "customer_id", "review_date", "review_text")
    negative = (
        R.with_sentiment(clean.where(F.col("customer_id").isNotNull()))
        .where(F.col("sentiment") == "negative")
        .groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("negative_reviews"), F.max("review_date").alias("last_negative_date")
        )
    )
    shoppers = read_table(spark, base_dir, "shoppers").select("customer_id")
    at_risk = negative.join(shoppers, "customer_id", "left_semi")
    orders = read_table(spark, base_dir, "purchases").groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.when(F.col("status") == "delivered", F.col("amount"))).alias("_delivered"),
    )
    return at_risk.join(orders, "customer_id", "left").select(
        "customer_id", "negative_reviews",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_delivered", F.lit(0.0)).alias("delivered_amount"),
        "last_negative_date",
    )


def approx_distinct_reviewers_per_product(spark: SparkSession, base_dir: str,
                                          relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per product: fixed-size
    sketches are merged map-side, so no customer list is ever gathered."""
    analysed = R.with_product(
        _clean(spark, base_dir, ("customer_id", "review_text")).select("review_id", "customer_id", "review_text")
    )
    return (
        analysed.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.approx_count_distinct("customer_id", relative_error).cast("bigint").alias("reviewers"))
    )


# Reference SQL (DuckDB, tables registered as views under their names).
def _words(ws) -> str:
    return ", ".join("'" + w + "'" for w in ws)


_LATEST_REVIEWS_SQL = """
SELECT review_id, review_date, customer_id, review_text, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY review_id ORDER BY loaded_at DESC, review_text DESC NULLS LAST,
        review_date DESC, customer_id DESC) AS rn
      FROM product_reviews)
WHERE rn = 1
"""

_CLEAN_REVIEWS_SQL = f"""
SELECT * FROM ({_LATEST_REVIEWS_SQL})
WHERE review_text IS NOT NULL AND regexp_matches(review_text, '[\\p{{L}}\\p{{N}}]')
"""

CLEAN_REVIEWS_SQL = f"""
SELECT c.*, c.customer_id IN (SELECT customer_id FROM shoppers) IS TRUE AS is_known_customer
FROM ({_CLEAN_REVIEWS_SQL}) c
"""

REVIEW_CUSTOMER_JOIN_SQL = f"""
SELECT c.review_id, c.customer_id, c.review_text, s.first_name, s.last_name, s.order_count
FROM ({_CLEAN_REVIEWS_SQL}) c LEFT JOIN shoppers s ON s.customer_id = c.customer_id
"""

BUILD_REVIEW_PROMPTS_SQL = f"""
SELECT review_id, '{DEFAULT_REASON_INSTRUCTION}' || review_text AS prompt FROM ({_CLEAN_REVIEWS_SQL})
"""

_SENTIMENT_OF_TOKENS_SQL = f"""
CASE WHEN t IS NULL THEN NULL
     WHEN len(list_filter(t, lambda x: x IN ({_words(L_NEUTRAL)}))) > 0 THEN 'neutral'
     WHEN coalesce(list_sum(list_transform(t, lambda x, i:
            (CASE WHEN x IN ({_words(L_POSITIVE)}) THEN 1 WHEN x IN ({_words(L_NEGATIVE)}) THEN -1 ELSE 0 END)
            * (CASE WHEN (i > 1 AND t[i - 1] IN ({_words(L_NEGATORS)}))
                      OR (i > 2 AND t[i - 2] IN ({_words(L_NEGATORS)})) THEN -1 ELSE 1 END))), 0) > 0
          THEN 'positive'
     WHEN coalesce(list_sum(list_transform(t, lambda x, i:
            (CASE WHEN x IN ({_words(L_POSITIVE)}) THEN 1 WHEN x IN ({_words(L_NEGATIVE)}) THEN -1 ELSE 0 END)
            * (CASE WHEN (i > 1 AND t[i - 1] IN ({_words(L_NEGATORS)}))
                      OR (i > 2 AND t[i - 2] IN ({_words(L_NEGATORS)})) THEN -1 ELSE 1 END))), 0) < 0
          THEN 'negative'
     ELSE 'neutral' END
"""

_TOKENS_SQL = "regexp_extract_all(lower(nfc_normalize(review_text)), '[\\p{L}\\p{N}]+')"

REVIEW_SENTIMENT_SQL = f"""
SELECT review_id, {_SENTIMENT_OF_TOKENS_SQL} AS sentiment
FROM (SELECT review_id, {_TOKENS_SQL} AS t FROM ({_LATEST_REVIEWS_SQL}))
"""

SENTIMENT_LABEL_AGREEMENT_SQL = f"""
SELECT l.sentiment AS label, s.sentiment AS predicted, count(*) AS label_count
FROM review_labels l LEFT JOIN ({REVIEW_SENTIMENT_SQL}) s ON s.review_id = l.review_id
GROUP BY 1, 2
"""

_CATEGORY_NAMES = sorted(
    [n for pt, en in PRODUCT_CATEGORIES.items() for n in (pt, *en)], key=len, reverse=True
)
CATEGORY_CASE_SQL = _CATEGORY_CASE = "CASE " + " ".join(
    f"WHEN lower(m[1]) = '{n}' THEN '{pt}'" for pt, en in PRODUCT_CATEGORIES.items() for n in (pt, *en)
) + " END"
MENTION_SQL_RE = _MENTION_RE = (
    "(?:^|[^\\p{L}\\p{N}])(?i:(" + "|".join(_CATEGORY_NAMES) + ")) ([A-Z][A-Z0-9]{2,3})(?:[^\\p{L}\\p{N}]|$)"
)

ANALYSED_SQL = f"""
SELECT review_id, review_date, customer_id,
       CASE WHEN m[2] IS NOT NULL AND m[2] <> '' THEN {_CATEGORY_CASE} || ' ' || m[2] END AS product,
       {_SENTIMENT_OF_TOKENS_SQL} AS sentiment
FROM (SELECT review_id, review_date, customer_id, {_TOKENS_SQL} AS t,
             regexp_extract(nfc_normalize(review_text), '{_MENTION_RE}', ['c', 'code']) AS mm
      FROM ({_CLEAN_REVIEWS_SQL})) x,
     LATERAL (SELECT [mm['c'], mm['code']] AS m)
"""

PRODUCT_SENTIMENT_BREAKDOWN_SQL = f"""
SELECT product, sentiment, count(DISTINCT review_id) AS review_count
FROM ({ANALYSED_SQL}) WHERE product IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_SENTIMENT_RATES_SQL = f"""
SELECT product, positive, negative, neutral, positive + negative + neutral AS total,
       negative / (positive + negative + neutral) AS negative_share
FROM (SELECT product,
             count(*) FILTER (WHERE sentiment = 'positive') AS positive,
             count(*) FILTER (WHERE sentiment = 'negative') AS negative,
             count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
      FROM ({ANALYSED_SQL}) WHERE product IS NOT NULL GROUP BY 1)
"""

DAILY_PRODUCT_SENTIMENT_SQL = f"""
SELECT review_date, product,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM ({ANALYSED_SQL}) WHERE product IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_MENTION_COUNTS_SQL = f"""
SELECT product, review_count, CAST(row_number() OVER (ORDER BY review_count DESC, product) AS INTEGER) AS rank
FROM (SELECT product, count(DISTINCT review_id) AS review_count FROM ({ANALYSED_SQL})
      WHERE product IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

CUSTOMER_REVIEW_HISTORY_SQL = f"""
SELECT customer_id, count(*) AS review_count,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date,
       customer_id IN (SELECT customer_id FROM shoppers) AS is_known_customer
FROM ({ANALYSED_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

FOLLOWUP_QUEUE_SQL = f"""
SELECT a.review_id, a.customer_id, a.review_date, CAST(coalesce(s.order_count, 0) AS INTEGER) AS order_count,
       row_number() OVER (ORDER BY coalesce(s.order_count, 0) DESC, a.review_date, a.review_id) AS priority
FROM ({ANALYSED_SQL}) a LEFT JOIN shoppers s ON s.customer_id = a.customer_id
WHERE a.sentiment = 'negative'
"""

CUSTOMER_VALUE_AT_RISK_SQL = f"""
WITH neg AS (
  SELECT customer_id, count(*) AS negative_reviews, max(review_date) AS last_negative_date
  FROM ({ANALYSED_SQL}) WHERE sentiment = 'negative' AND customer_id IS NOT NULL GROUP BY 1
), orders AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders,
         sum(amount) FILTER (WHERE status = 'delivered') AS delivered
  FROM purchases GROUP BY 1
)
SELECT n.customer_id, n.negative_reviews, coalesce(o.orders, 0) AS orders,
       coalesce(o.delivered, 0.0) AS delivered_amount, n.last_negative_date
FROM neg n LEFT JOIN orders o ON o.customer_id = n.customer_id
WHERE n.customer_id IN (SELECT customer_id FROM shoppers)
"""

SENTIMENT_PREVIEW_SQL = f"""
SELECT review_id, review_date, customer_id, review_text, {_SENTIMENT_OF_TOKENS_SQL} AS sentiment
FROM (SELECT *, {_TOKENS_SQL} AS t FROM ({_CLEAN_REVIEWS_SQL}) ORDER BY review_id LIMIT 10)
"""

DUPLICATE_REVIEW_TEXTS_SQL = f"""
SELECT trim(regexp_replace(lower(nfc_normalize(review_text)), '{WHITE_SPACE_RUN_SQL}', ' ', 'g')) AS normalized_text,
       count(DISTINCT review_id) AS review_count, min(review_id) AS first_review_id
FROM ({_CLEAN_REVIEWS_SQL}) GROUP BY 1 HAVING count(DISTINCT review_id) >= 2
"""

_HITS = ", ".join(
    f"len(list_filter(t, lambda x: x IN ({_words(ws)}))) AS h{i}" for i, ws in enumerate(ASPECT_WORDS.values())
)
_BEST = "greatest(" + ", ".join(f"h{i}" for i in range(len(ASPECT_WORDS))) + ")"
CLASSIFY_REVIEWS_SQL = f"""
SELECT review_id,
       CASE WHEN {_BEST} = 0 THEN NULL
            {" ".join(f"WHEN h{i} = {_BEST} THEN '{a}'" for i, a in enumerate(ASPECT_WORDS))} END AS topic
FROM (SELECT review_id, {_HITS} FROM (SELECT review_id, {_TOKENS_SQL} AS t FROM ({_CLEAN_REVIEWS_SQL})))
"""

_ASPECT_OF_WORD = "CASE " + " ".join(
    f"WHEN w IN ({_words(ws)}) THEN '{a}'" for a, ws in ASPECT_WORDS.items()
) + " END"
_NEGATIVE_SENTENCE = f"""len(list_filter(list_transform(st, lambda x, i:
    (CASE WHEN x IN ({_words(L_POSITIVE)}) THEN 1 WHEN x IN ({_words(L_NEGATIVE)}) THEN -1 ELSE 0 END)
    * (CASE WHEN (i > 1 AND st[i - 1] IN ({_words(L_NEGATORS)}))
              OR (i > 2 AND st[i - 2] IN ({_words(L_NEGATORS)})) THEN -1 ELSE 1 END)), lambda p: p < 0)) > 0"""

REVIEW_DISSATISFACTION_REASONS_SQL = f"""
SELECT review_id, sentiment,
       CASE WHEN sentiment = 'negative' THEN
         coalesce(list_sort(list_distinct(list_filter(flatten(list_transform(
           list_filter(list_transform(regexp_split_to_array(lower(nfc_normalize(review_text)), '[.!?\\r\\n]'),
                                      lambda s: regexp_extract_all(s, '[\\p{{L}}\\p{{N}}]+')),
                       lambda st: {_NEGATIVE_SENTENCE}),
           lambda st: list_transform(st, lambda w: {_ASPECT_OF_WORD}))), lambda a: a IS NOT NULL))),
           CAST([] AS VARCHAR[]))
       ELSE CAST([] AS VARCHAR[]) END AS reasons
FROM (SELECT review_id, review_text, {_SENTIMENT_OF_TOKENS_SQL} AS sentiment
      FROM (SELECT *, {_TOKENS_SQL} AS t FROM ({_CLEAN_REVIEWS_SQL})))
"""

# A trailing letter or digit after the code is captured (not excluded), so a
# valid mention is one whose third group is empty; the separator after a code
# is never consumed and can start the next mention.
_MENTION_COUNT_RE = (
    "(?:^|[^\\p{L}\\p{N}])(?i:(" + "|".join(_CATEGORY_NAMES) + ")) ([A-Z][A-Z0-9]{2,3})([\\p{L}\\p{N}]?)"
)

REVIEW_PRODUCT_MENTIONS_SQL = f"""
SELECT a.review_id, a.product,
       CAST(len(list_filter(regexp_extract_all(nfc_normalize(c.review_text), '{_MENTION_COUNT_RE}', 3),
                            lambda g: g = '')) AS INTEGER) AS mention_count
FROM ({ANALYSED_SQL}) a JOIN ({_CLEAN_REVIEWS_SQL}) c ON c.review_id = a.review_id
"""

LINK_PRODUCT_MENTIONS_SQL = f"""
WITH names AS (
  SELECT {_key_sql('product')} AS name, id, description,
         row_number() OVER (PARTITION BY {_key_sql('product')} ORDER BY id) AS rn
  FROM catalog_products
)
SELECT a.review_id, a.product, n.id AS product_id, n.description
FROM ({ANALYSED_SQL}) a LEFT JOIN names n ON n.rn = 1 AND n.name = {_key_sql('a.product')}
"""

# RE2 has no look-around: a numeric span's "no digit next to it" rule is
# stated with captured boundary characters, and each rule runs twice so that
# a span whose boundary character the previous match consumed is caught too.
_OCTET_SQL = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_MASK_SQL_RULES = (
    ("EMAIL", "[\\p{L}\\p{N}._%+-]+@[\\p{L}\\p{N}-]+(?:\\.[\\p{L}\\p{N}-]+)+", False),
    ("PHONE", "\\([0-9]{2}\\) ?[0-9]{4,5}-[0-9]{4}", True),
    ("TAX_ID", "(?:[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}|[0-9]{11})", True),
    ("IP", _OCTET_SQL + "(?:\\." + _OCTET_SQL + "){3}", True),
)


def _mask_sql(text: str) -> tuple[str, str]:
    count = "0"
    for label, pattern, bounded in _MASK_SQL_RULES:
        passes = 2 if bounded else 1
        for _ in range(passes):
            rx = f"(^|[^0-9])({pattern})([^0-9]|$)" if bounded else pattern
            repl = f"\\1[{label}]\\3" if bounded else f"[{label}]"
            count = f"({count} + len(regexp_extract_all({text}, '{rx}')))"
            text = f"regexp_replace({text}, '{rx}', '{repl}', 'g')"
    return text, count


_MASKED_TEXT_SQL, _MASKED_COUNT_SQL = _mask_sql("review_text")

MASK_SENSITIVE_TEXT_SQL = f"""
SELECT review_id, {_MASKED_TEXT_SQL} AS masked_text, CAST({_MASKED_COUNT_SQL} AS INTEGER) AS masked_count
FROM ({_CLEAN_REVIEWS_SQL})
"""

EXPORT_MASKED_REVIEWS_SQL = f"""
SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS row_count,
       count(*) FILTER (WHERE masked_count > 0) AS masked_rows
FROM (SELECT review_date, {_MASKED_COUNT_SQL} AS masked_count FROM ({_CLEAN_REVIEWS_SQL}))
GROUP BY 1
"""
