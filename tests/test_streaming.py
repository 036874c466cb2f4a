"""Streaming jobs give the batch result for any split into files, across
stops and restarts, and with replayed files."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from revora.operators import reviews as R
from revora.plans import catalog, indexing, reviews, streams
from revora.sources.tables import read_table

STATIC = ("shoppers", "catalog_products", "faq_entries", "chat_turns")


def _split_folder(src: str, table: str, parts: int) -> tuple[str, list]:
    folder = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    for name in STATIC:
        if name != table:
            shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    data = pq.read_table(f"{src}/{table}.parquet")
    step = max(1, -(-data.num_rows // parts))
    chunks = [data.slice(i, step) for i in range(0, data.num_rows, step)]
    return folder, chunks


def _write(folder, table, chunk, n):
    pq.write_table(chunk, f"{folder}/{table}-{n:04d}.parquet")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_review_stream_equals_batch_enrichment(spark, sf0001, scratch):
    folder, chunks = _split_folder(sf0001, "product_reviews", 5)
    for n, chunk in enumerate(chunks[:2]):
        _write(folder, "product_reviews", chunk, n)
    out = f"{scratch}/stream_enrich"
    streams.review_stream_enrichment(spark, folder, out_dir=out, max_files_per_trigger=1)
    for n, chunk in enumerate(chunks[2:], start=2):
        _write(folder, "product_reviews", chunk, n)
    _write(folder, "product_reviews", chunks[0], 99)  # a replayed delivery
    got = streams.review_stream_enrichment(spark, folder, out_dir=out, max_files_per_trigger=2)
    again = streams.review_stream_enrichment(spark, folder, out_dir=out)  # nothing pending
    expected = R.enrich(R.clean_reviews_only(read_table(spark, sf0001, "product_reviews")),
                        read_table(spark, sf0001, "shoppers"))
    cols = ["review_id", "review_date", "customer_id", "review_text", "product", "sentiment", "reasons",
            "first_name", "last_name", "needs_followup"]
    assert _rows(got, cols) == _rows(expected, cols)
    assert _rows(again, cols) == _rows(expected, cols)


def test_stream_counts_equal_breakdown(spark, sf0001, scratch):
    folder, chunks = _split_folder(sf0001, "product_reviews", 3)
    for n, chunk in enumerate(chunks):
        _write(folder, "product_reviews", chunk, n)
    got = streams.stream_product_sentiment_counts(spark, folder, out_dir=f"{scratch}/stream_counts",
                                                  max_files_per_trigger=1)
    expected = reviews.product_sentiment_breakdown(spark, sf0001)
    cols = ["product", "sentiment", "review_count"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_index_sync_equals_apply_changes(spark, sf0001, scratch):
    folder, chunks = _split_folder(sf0001, "product_changes", 4)
    order = [2, 0, 3, 1, 0]  # out of order, with a replay
    for n, i in enumerate(order[:2]):
        _write(folder, "product_changes", chunks[i], n)
    out = f"{scratch}/index_sync"
    streams.index_sync_triggered(spark, folder, out_dir=out, max_files_per_trigger=1)
    for n, i in enumerate(order[2:], start=2):
        _write(folder, "product_changes", chunks[i], n)
    got = streams.index_sync_triggered(spark, folder, out_dir=out, max_files_per_trigger=1)
    expected = indexing.product_index_apply_changes(spark, sf0001, out_dir=f"{scratch}/apply_ref")
    cols = ["id", "product", "description"]
    assert _rows(got, cols) == _rows(expected, cols)
    merged = catalog.merge_product_changes(spark, sf0001, out_dir=f"{scratch}/merge_ref")
    assert _rows(got, cols) == _rows(merged, cols)


def test_support_stream_equals_batch_answers(spark, sf0001, scratch):
    from revora.plans import support

    folder, chunks = _split_folder(sf0001, "chat_turns", 3)
    _write(folder, "chat_turns", chunks[1], 0)  # later turns arrive first
    out = f"{scratch}/stream_support"
    streams.support_stream_answers(spark, folder, out_dir=out, max_files_per_trigger=1)
    _write(folder, "chat_turns", chunks[0], 1)
    _write(folder, "chat_turns", chunks[2], 2)
    _write(folder, "chat_turns", chunks[1], 3)  # a replayed delivery
    got = streams.support_stream_answers(spark, folder, out_dir=out, max_files_per_trigger=1)
    expected = support.grounded_answers(spark, sf0001)
    cols = ["conv_id", "turn", "customer_id", "answer_type", "answer"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_faq_index_sync_equals_apply_changes(spark, sf001, scratch):
    folder, chunks = _split_folder(sf001, "faq_changes", 3)
    order = [1, 2, 0, 1]  # out of order, with a replay
    out = f"{scratch}/faq_sync"
    _write(folder, "faq_changes", chunks[order[0]], 0)
    streams.faq_index_sync_triggered(spark, folder, out_dir=out, max_files_per_trigger=1)
    for n, i in enumerate(order[1:], start=1):
        _write(folder, "faq_changes", chunks[i], n)
    got = streams.faq_index_sync_triggered(spark, folder, out_dir=out, max_files_per_trigger=2)
    expected = indexing.faq_index_apply_changes(spark, sf001, out_dir=f"{scratch}/faq_apply_ref")
    cols = ["id", "question", "answer"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_every_output_folder_gets_the_whole_result(spark, sf0001, scratch):
    """Running a job into a second folder doesn't start where the first one ended."""
    jobs = (streams.stream_product_sentiment_counts, streams.index_sync_triggered, streams.faq_index_sync_triggered,
            streams.review_stream_enrichment)
    for job in jobs:
        first, second, again = (sorted(map(repr, job(spark, sf0001, f"{scratch}/{folder}").collect()))
                                for folder in ("one", "two", "one"))
        assert first and first == second == again, job.__name__
