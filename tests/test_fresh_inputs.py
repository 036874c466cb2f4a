"""Jobs run again in one session read what is in the tables now."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from revora.operators.inference import query_model, register_model
from revora.plans import models, reviews, search, streams, support

TABLES = ["product_reviews", "review_labels", "shoppers", "catalog_products", "faq_entries", "chat_turns"]


@pytest.mark.parametrize("job, table", [
    (reviews.clean_reviews, "product_reviews"),
    (reviews.enrich_reviews, "product_reviews"),
    (search.review_product_knn, "product_reviews"),
    (search.faq_lookup_batch, "chat_turns"),
    (search.recommend_alternatives_for_complaints, "product_reviews"),
    (support.run_tool_calls, "chat_turns"),
])
def test_new_files_are_read(spark, sf0001, job, table):
    folder = tempfile.mkdtemp(prefix="run-fresh-", dir="/tmp")
    for name in TABLES:
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    whole = pq.read_table(f"{folder}/{table}.parquet")
    pq.write_table(whole.slice(0, len(whole) // 3), f"{folder}/{table}.parquet")
    few = job(spark, folder).count()
    pq.write_table(whole, f"{folder}/{table}.parquet")
    assert job(spark, folder).count() == job(spark, sf0001).count() > few


def test_stream_reads_a_folder_table(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-folder-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/product_reviews.parquet").repartition(3).write.parquet(f"{folder}/product_reviews.parquet")
    found = streams.stream_product_sentiment_counts(spark, folder)
    expected = streams.stream_product_sentiment_counts(spark, sf0001)
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_an_error_stays_with_its_prompt(spark):
    def picky(prompts):
        if "bad" in prompts:
            raise ValueError("x" * 900)
        return [p.upper() for p in prompts]

    register_model("picky", picky)
    rows = spark.createDataFrame([(f"p{i}",) for i in range(19)] + [("bad",)], "prompt STRING").coalesce(1)
    found = {r.prompt: (r.answer, r.error) for r in query_model(rows, "prompt", "picky").collect()}
    assert found.pop("bad") == (None, "ValueError: " + "x" * 900)
    assert found == {f"p{i}": (f"P{i}", None) for i in range(19)}


def test_null_description_finds_nothing(spark, sf0001):
    assert search.similar_products(spark, sf0001, None).isEmpty()
    assert not search.similar_products(spark, sf0001).isEmpty()


def test_translation_composes_accents(spark):
    from pyspark.sql import functions as F

    from revora.functions import analysis
    from revora.functions.generation import translate_words

    row = spark.createDataFrame([("N\u00e3o",), ("Na\u0303o",)], "t STRING")
    told = row.select(translate_words(F.expr(analysis.nfc_sql("t")))).collect()
    assert told[0] == told[1]
