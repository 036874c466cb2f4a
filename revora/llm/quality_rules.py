"""Judging texts by simple counts and by their likeness to trusted documents.

Word n-grams are hashed into buckets. The log ratio between a bucket's
share in trusted documents and its share in the whole corpus, averaged over a
text, tells how much the text reads like the trusted ones, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm.expressions import let
from revora.llm.tables import read_documents
from revora.sources.tables import materialize, table_path

BUCKETS = 10_000
GRAM_WORDS = 1  # longer n-grams told good texts from bad ones less well
TRUSTED_DOCUMENTS = 20_000  # at most so many labelled documents make the trusted sample
CORPUS_PART = 0.5
THRESHOLD = -0.1
SYMBOLS = "#*$%&|<>"
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more."""

    def hashes(w: Column) -> Column:
        return F.slice(
            F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
            1, F.greatest(F.size(w) - 2, F.lit(0)),
        )

    def count(hashed: Column) -> Column:
        # The place of a window takes the lowest bits, its hash all others.
        bits = F.length(F.bin(F.size(hashed).cast("bigint")))
        placed = F.transform(
            hashed, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("bigint"))
        )
        repeats = F.size(F.array_distinct(hashed)) < F.size(hashed)
        return F.when(repeats, let(F.struct(bits, F.array_sort(placed)), covered)).otherwise(0)

    def covered(sorted_places: Column) -> Column:
        bits, placed = sorted_places["col1"], sorted_places["col2"]
        above = F.transform(placed, lambda e: F.call_function("shiftright", e, bits))

        def twice(a: Column) -> Column:
            near = F.filter(
                F.transform(placed, lambda e, k: F.when(
                    F.get(a, k).eqNullSafe(F.get(a, k + 1)) | F.get(a, k).eqNullSafe(F.get(a, k - 1)),
                    e - F.call_function("shiftleft", F.get(a, k), bits),
                )),
                lambda e: e.isNotNull(),
            )
            return let(F.sort_array(near), reach)

        return let(above, twice)

    def reach(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, b: a + b)

    return F.when(F.size(words) > 3, let(let(words, hashes), count)).otherwise(0)


def base_counts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, words, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words. A null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")
    words = F.col("words")
    return docs.select("doc_id", text.alias("text"), words_of(text).alias("words")).select(
        "doc_id",
        "words",
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(plain)).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words"),
    )


def hashed_grams(words: Column, buckets: int = BUCKETS, n: int = GRAM_WORDS) -> Column:
    """The bucket of the n-gram at each word; at the end of a text it is shorter."""
    return let(
        words,
        lambda w: F.transform(
            w, lambda x, i: F.pmod(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, n)]), F.lit(buckets)).cast("int")
        ),
    )


def gram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """For each bucket, the log of its share in trusted documents over its share
    in all documents. A part of the trusted share is the corpus's own, which
    bounds what a word that no trusted document happens to have can cost.

    ``trusted(doc_id)`` must be small, as every task gets it.
    """
    known = F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted")).distinct())
    counts = materialize(
        docs.join(known, "doc_id", "left")
        .select("trusted", words_of(F.col("text").cast("string")).alias("words"))
        .select("trusted", F.explode(hashed_grams(F.col("words"), buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
    )
    totals = counts.agg(F.sum("target"), F.sum("raw")).first()
    n_target, n_raw = (float(x or 0) for x in totals)
    every = docs.sparkSession.range(buckets).select(F.col("id").alias("bucket"))
    share = (F.coalesce("raw", F.lit(0)) + 1) / (n_raw + buckets)
    target = CORPUS_PART * share + (1 - CORPUS_PART) * F.coalesce("target", F.lit(0)) / max(n_target, 1.0)
    target = target if n_target else share
    shares = every.join(counts, "bucket", "left").select("bucket", F.log(target / share))
    return [w for _, w in sorted(tuple(r) for r in shares.collect())]


def judge_quality(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Counts and a verdict for every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept``: not failed, and a mean log ratio (``score``)
    of at least ``threshold``. A null text has no words and fails. Without
    trusted documents all ratios are even, so only the counts decide.
    """
    weights = gram_weights(docs, trusted, buckets)
    # One constant array; Spark computes it once while planning.
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    counted = base_counts(docs)
    grams = hashed_grams(F.col("words"), buckets)
    total = F.aggregate(grams, F.lit(0.0), lambda a, b: a + F.get(table, b))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.coalesce(F.round(F.try_divide(total, F.col("n_words")), 6), F.lit(0.0)).alias("score"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents judged against a sample of those labelled good and harmless."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    trusted = (
        labels.where("quality = 1 and toxic = 0 and doc_id is not null")
        .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    )
    return judge_quality(read_documents(spark, base_dir), trusted)
