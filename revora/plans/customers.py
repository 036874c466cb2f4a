"""Customer jobs: order counts and the customer lookup tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.sources.tables import read_table


def customer_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count derived from purchases next to the exported count.

    Purchases are counted per customer before the join (partial aggregation
    absorbs the hot customer), so the join sees one row per customer.
    """
    shoppers = read_table(spark, base_dir, "shoppers").select("customer_id", "order_count")
    derived = read_table(spark, base_dir, "purchases").groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("_derived")
    )
    j = shoppers.join(derived, "customer_id", "left")
    derived_count = F.coalesce("_derived", F.lit(0)).cast("bigint")
    return j.select(
        "customer_id",
        derived_count.alias("derived_order_count"),
        F.col("order_count").alias("exported_order_count"),
        F.when(F.col("order_count").isNotNull(), derived_count == F.col("order_count")).alias("counts_agree"),
    )


def lookup_customers(requests: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customer lookup for a table of requested ids: one row per distinct
    requested id found in shoppers; unknown and NULL ids give no row."""
    wanted = requests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return shoppers.join(wanted, "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name", "order_count"
    )


def customer_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup tool answered for every customer id seen in the reviews."""
    requests = read_table(spark, base_dir, "product_reviews").select("customer_id")
    return lookup_customers(requests, read_table(spark, base_dir, "shoppers"))


# Reference SQL (DuckDB, tables registered as views under their names).
CUSTOMER_ORDER_COUNTS_SQL = """
SELECT s.customer_id,
       coalesce(p.n, 0) AS derived_order_count,
       s.order_count AS exported_order_count,
       CASE WHEN s.order_count IS NULL THEN NULL ELSE coalesce(p.n, 0) = s.order_count END AS counts_agree
FROM shoppers s
LEFT JOIN (SELECT customer_id, count(DISTINCT order_id) AS n FROM purchases GROUP BY customer_id) p
  ON p.customer_id = s.customer_id
"""

CUSTOMER_LOOKUP_SQL = """
SELECT s.customer_id, s.first_name, s.last_name, s.order_count
FROM shoppers s
WHERE s.customer_id IN (SELECT customer_id FROM product_reviews WHERE customer_id IS NOT NULL)
"""
