"""Review cleaning, joins, aggregates and queue numbering."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from revora.operators import reviews as R
from revora.operators.ordering import global_row_number
from revora.plans import customers, reviews
from revora.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
D0 = dt.date(2024, 1, 1)


def _raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["product_reviews"])


def test_latest_row_rules(spark):
    # Made-up reviews and customers for the test.
    rows = [
        (1, D0, 10, "antigo", T0),
        (1, D0, 10, "novo b", T0 + dt.timedelta(days=1)),
        (1, D0, 10, "novo a", T0 + dt.timedelta(days=1)),
        (1, D0, 10, "novo b", T0 + dt.timedelta(days=1)),  # exact repeat
        (2, D0, 11, None, T0),
        (2, D0, 11, "texto", T0),                           # same time: text beats NULL
        (3, D0, None, "   ", T0),                            # blank: quarantined
        (4, D0, 12, "!!!", T0),                              # punctuation only: quarantined
        (5, D0, 13, "ok 😍", T0),
        (5, D0, 13, None, T0 + dt.timedelta(days=2)),        # latest is NULL: quarantined
    ]
    shoppers = spark.createDataFrame([(10, "Ana", None, None, 1, D0)], SCHEMAS["shoppers"])
    clean, quarantine = R.clean_reviews(_raw(spark, rows), shoppers)
    got = {r["review_id"]: (r["review_text"], r["is_known_customer"]) for r in clean.collect()}
    assert got == {1: ("novo b", True), 2: ("texto", False)}
    assert {r["review_id"]: r["reason"] for r in quarantine.collect()} == {3: "no_text", 4: "no_text", 5: "no_text"}


def test_clean_plus_quarantine_equals_distinct_ids(spark, sf001, scratch):
    clean = reviews.clean_reviews(spark, sf001, out_dir=f"{scratch}/clean_law")
    quarantined = spark.read.parquet(f"{scratch}/clean_law/review_quarantine").count()
    distinct = read_table(spark, sf001, "product_reviews").select("review_id").distinct().count()
    assert clean.count() + quarantined == distinct
    assert clean.select("review_id").distinct().count() == clean.count()


def test_enrich_keeps_one_row_per_clean_review(spark, odd, scratch):
    enriched = reviews.enrich_reviews(spark, odd, out_dir=f"{scratch}/enrich_odd")
    clean = reviews.clean_reviews(spark, odd, out_dir=f"{scratch}/clean_odd")
    assert enriched.count() == clean.count()
    bad = enriched.where(
        (F.col("needs_followup") != (F.col("sentiment") == "negative"))
        | (F.col("needs_followup") & (F.col("reply").isNull() | (F.col("reply") == "")))
        | (~F.col("needs_followup") & F.col("reply").isNotNull())
        | (F.col("needs_followup") & F.col("first_name").isNotNull() & ~F.col("reply").contains(F.col("first_name")))
        | (F.col("needs_followup") & F.col("product").isNotNull() & ~F.col("reply").contains(F.col("product")))
    )
    assert bad.count() == 0


def test_global_row_number_matches_pandas(spark):
    pdf = pd.DataFrame({"k": [3, 1, 2, 3, 3, 0, 2] * 50, "id": range(350)})
    df = spark.createDataFrame(pdf)
    numbered = global_row_number(df, [F.desc("k"), F.asc("id")], "n", partitions=5).toPandas()
    expected = pdf.sort_values(["k", "id"], ascending=[False, True]).reset_index(drop=True)
    expected["n"] = range(1, len(expected) + 1)
    merged = numbered.merge(expected, on=["k", "id"], suffixes=("", "_exp"))
    assert len(merged) == 350 and (merged["n"] == merged["n_exp"]).all()


def test_followup_queue_priorities(spark, odd):
    q = reviews.followup_queue(spark, odd).toPandas()
    assert sorted(q["priority"]) == list(range(1, len(q) + 1))
    ordered = q.sort_values(["order_count", "review_date", "review_id"], ascending=[False, True, True])
    assert list(ordered["priority"]) == list(range(1, len(q) + 1))


def test_product_mention_counts_ties_and_rank(spark, sf001):
    top = reviews.product_mention_counts(spark, sf001, n=None).toPandas()
    expected = top.sort_values(["review_count", "product"], ascending=[False, True])
    assert list(expected["rank"]) == list(range(1, len(top) + 1))
    top3 = reviews.product_mention_counts(spark, sf001, n=3).toPandas()
    assert list(top3["product"]) == list(expected["product"][:3])


def test_breakdown_sums_to_mention_counts(spark, odd):
    breakdown = reviews.product_sentiment_breakdown(spark, odd).groupBy("product").agg(
        F.sum("review_count").alias("s")
    )
    counts = reviews.product_mention_counts(spark, odd, n=None)
    diff = breakdown.join(counts, "product", "full_outer").where(
        F.col("s").isNull() | F.col("review_count").isNull() | (F.col("s") != F.col("review_count"))
    )
    assert diff.count() == 0


def test_customer_order_counts_against_pandas(spark, odd):
    got = customers.customer_order_counts(spark, odd).toPandas().set_index("customer_id")
    shoppers = read_table(spark, odd, "shoppers").toPandas()
    purchases = read_table(spark, odd, "purchases").toPandas()
    derived = purchases.groupby("customer_id")["order_id"].nunique()
    assert len(got) == len(shoppers)
    for _, s in shoppers.iterrows():
        row = got.loc[s["customer_id"]]
        if isinstance(row, pd.DataFrame):
            row = row.iloc[0]
        assert row["derived_order_count"] == derived.get(s["customer_id"], 0)


def test_approx_distinct_reviewers_within_error(spark, sf001):
    approx = reviews.approx_distinct_reviewers_per_product(spark, sf001).toPandas().set_index("product")
    analysed = R.with_product(R.clean_reviews_only(read_table(spark, sf001, "product_reviews")))
    exact = (
        analysed.where(F.col("product").isNotNull()).groupBy("product")
        .agg(F.countDistinct("customer_id").alias("n")).toPandas().set_index("product")
    )
    within = [abs(approx.loc[p, "reviewers"] - n) <= round(0.05 * n) for p, n in exact["n"].items()]
    assert sum(within) >= 0.95 * len(within)


def test_reason_counts_against_pandas(spark, odd):
    got = reviews.reason_counts_by_product(spark, odd).toPandas()
    per_review = reviews.review_dissatisfaction_reasons(spark, odd).join(
        reviews.review_product_mentions(spark, odd).select("review_id", "product"), "review_id"
    ).toPandas()
    neg = per_review[per_review["sentiment"] == "negative"]
    negatives = neg.groupby(neg["product"].fillna("<none>"))["review_id"].nunique()
    exploded = per_review.explode("reasons").dropna(subset=["reasons"])
    expected = exploded.groupby([exploded["product"].fillna("<none>"), "reasons"])["review_id"].nunique()
    assert len(got) == len(expected)
    for _, row in got.iterrows():
        key = row["product"] if row["product"] is not None else "<none>"
        assert row["review_count"] == expected[(key, row["reason"])]
        assert abs(row["share"] - expected[(key, row["reason"])] / negatives[key]) < 1e-12


def test_masked_export_replaces_on_rerun(spark, odd, scratch):
    folder = f"{scratch}/masked_export"
    first = reviews.export_masked_reviews(spark, odd, folder=folder).collect()
    again = reviews.export_masked_reviews(spark, odd, folder=folder).collect()
    written = spark.read.parquet(folder)
    clean = reviews.clean_reviews(spark, odd, out_dir=f"{scratch}/clean_for_export")
    assert written.count() == clean.count() == sum(r["row_count"] for r in again)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert "review_text" not in written.columns
    leaked = written.where(F.col("masked_text").rlike(r"[\w.%+-]+@[\w-]+\.[\w.-]+|\(\d{2}\) ?\d{4,5}-\d{4}"))
    assert leaked.count() == 0
