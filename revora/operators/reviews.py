"""Review cleaning and enrichment operators (DataFrame -> DataFrame).

Clean reviews are the basis of almost every review query: one current row per
review id, with unusable texts set aside in a quarantine. Analysis columns are
added with the SQL rules of :mod:`revora.functions.analysis`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.text import has_letter_or_digit, strip_ws

REVIEW_COLUMNS = ["review_id", "review_date", "customer_id", "review_text", "loaded_at"]


def latest_reviews(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per review_id: the latest loaded_at wins, then the greatest text
    in code-point order with NULL lowest. Exact repeats collapse naturally.

    ``columns`` limits the carried columns (review_id, review_text and
    loaded_at are always kept), so unused columns are pruned at the scan.
    The aggregate is keyed by review_id, which is near-unique, so the shuffle
    is balanced even when one customer writes a large share of the reviews.
    """
    extra = [c for c in (columns or ("review_date", "customer_id")) if c not in ("review_id", "review_text", "loaded_at")]
    # Explicit hash partitioning on the key: the aggregate reuses it (one
    # shuffle), and the text rules that follow run on every partition
    # instead of the few that adaptive coalescing would keep for small data.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = raw.repartition(parts, "review_id").groupBy("review_id").agg(
        F.max(F.struct("loaded_at", "review_text", *extra)).alias("r")
    )
    keep = [c for c in REVIEW_COLUMNS if c == "review_id" or c in ("review_text", "loaded_at") or c in extra]
    return latest.select(*[c if c == "review_id" else F.col(f"r.{c}").alias(c) for c in keep])


def usable_text(c: str = "review_text"):
    return F.col(c).isNotNull() & has_letter_or_digit(c)


def split_usable(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with usable text, quarantined rows with their reason)."""
    usable = latest.where(usable_text())
    quarantine = latest.where(~F.coalesce(usable_text(), F.lit(False))).withColumn(
        "reason", F.lit("no_text")
    )
    return usable, quarantine


def mark_known_customers(reviews: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Add is_known_customer. Shopper ids are unique, so rows never multiply.

    AQE turns this into a broadcast join when the shopper ids are small and
    splits the hot customer's partition when they are not.
    """
    known = shoppers.select("customer_id", F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    return reviews.join(known, "customer_id", "left").select(
        *[c for c in reviews.columns], F.coalesce("_known", F.lit(False)).alias("is_known_customer")
    )


def clean_reviews(raw: DataFrame, shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean reviews with is_known_customer, quarantine)."""
    usable, quarantine = split_usable(latest_reviews(raw))
    clean = mark_known_customers(usable, shoppers).select(*REVIEW_COLUMNS, "is_known_customer")
    return clean, quarantine


def clean_reviews_only(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Clean reviews without the shopper flag, for queries that do not need it."""
    usable, _ = split_usable(latest_reviews(raw, columns))
    return usable


def with_norm(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Add the NFC text and its lower-cased form once, for reuse by the rules."""
    A.ensure_registered(df.sparkSession)
    t = f"`{text_col}`"
    return df.withColumn("_nfc", F.expr(A.nfc_sql(t))).withColumn("_norm", F.lower("_nfc"))


def with_sentiment(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    return with_norm(df, text_col).withColumn(
        "sentiment", F.expr(A.sentiment_from_norm_sql("_norm"))
    ).drop("_nfc", "_norm")


def with_product(df: DataFrame, text_col: str = "review_text", count: bool = False) -> DataFrame:
    out = with_norm(df, text_col).withColumn("product", F.expr(A.product_from_nfc_sql("_nfc")))
    if count:
        out = out.withColumn("mention_count", F.expr(A.mention_count_from_nfc_sql("_nfc")))
    return out.drop("_nfc", "_norm")


def with_analysis(df: DataFrame, text_col: str = "review_text",
                  product: bool = True, reasons: bool = True) -> DataFrame:
    """Add product, sentiment and reasons columns (as selected)."""
    out = with_norm(df, text_col).withColumn("sentiment", F.expr(A.sentiment_from_norm_sql("_norm")))
    if product:
        out = out.withColumn("product", F.expr(A.product_from_nfc_sql("_nfc")))
    if reasons:
        out = out.withColumn("reasons", F.expr(A.reasons_sql("_norm", "sentiment")))
    return out.drop("_nfc", "_norm")


def with_shopper_profile(reviews: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Add trimmed first and last names of the review's author (NULL if unknown)."""
    names = shoppers.select(
        "customer_id",
        strip_ws("first_name").alias("first_name"),
        strip_ws("last_name").alias("last_name"),
        F.col("order_count").alias("_order_count"),
    )
    return reviews.join(names, "customer_id", "left")


def draft_reply_text(first_name: str = "first_name", product: str = "product",
                     reasons: str = "reasons") -> F.Column:
    """Template reply in Portuguese that names the customer, the product and the
    problem. Unknown fields are left out rather than rendered as blanks."""
    greeting = F.when(F.col(first_name).isNotNull() & (F.col(first_name) != ""),
                      F.concat(F.lit("Olá, "), F.col(first_name), F.lit("!"))).otherwise(F.lit("Olá!"))
    about = F.when(F.col(product).isNotNull(),
                   F.concat(F.lit(" com o seu "), F.col(product))).otherwise(F.lit(" com a sua compra"))
    problem = F.when(F.size(reasons) > 0,
                     F.concat(F.lit(" (motivos: "), F.array_join(reasons, ", "), F.lit(")"))).otherwise(F.lit(""))
    return F.concat(
        greeting,
        F.lit(" Lamentamos muito o problema que você teve"), about, problem,
        F.lit(". Nossa equipe vai entrar em contato para resolver a situação o quanto antes."),
    )


def enrich(clean: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each clean review with analysis, author names, follow-up flag and reply."""
    analysed = with_analysis(clean)
    joined = with_shopper_profile(analysed, shoppers)
    needs = F.col("sentiment") == "negative"
    return joined.select(
        "review_id", "review_date", "customer_id", "review_text", "product", "sentiment", "reasons",
        "first_name", "last_name",
        needs.alias("needs_followup"),
        F.when(needs, draft_reply_text()).alias("reply"),
    )
