"""Removing passages that repeat across documents, by three-line windows.

Every run of three consecutive lines is hashed. Where the same window stands
more than once in the whole corpus, only its first occurrence stays; the lines
that later occurrences cover are merged and cut out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm.expressions import let
from revora.llm.tables import read_documents, unused_name
from revora.sources.tables import materialize

WINDOW_LINES = 3
BLANK = " \t\x0b\f\r"


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, key, from, to, a, b) for each window; a and b are two
    independent 64-bit hashes of its lines."""
    line = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(i.alias("i"), F.btrim(x, F.lit(BLANK)).alias("x")),
    )
    hashed = F.transform(
        F.filter(line, lambda x: x["x"] != ""),
        lambda x: F.struct(x["i"].alias("i"), F.xxhash64(x["x"]).alias("a"), F.xxhash64(F.lit(1), x["x"]).alias("b")),
    )

    def windows(lines):
        def window(k):
            own = F.slice(lines, k + 1, F.lit(WINDOW_LINES))
            return F.struct(
                F.get(own, F.lit(0))["i"].alias("from"),
                F.element_at(own, -1)["i"].alias("to"),
                F.xxhash64(own["a"]).alias("a"),
                F.xxhash64(own["b"]).alias("b"),
            )

        last = F.greatest(F.size(lines) - WINDOW_LINES, F.lit(0))
        return F.when(F.size(lines) > 0, F.transform(F.sequence(F.lit(0), last), window))

    return docs.select("doc_id", "key", F.inline(let(hashed, windows)))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut repeated three-line passages from every document but the first.

    Lines are compared without the white space around them, and blank lines do
    not count. A document with one or two lines is a window of its own, equal
    only to other documents of just these lines. The first occurrence is the
    one with the smallest doc_id (null last), then the earliest line; where a
    passage overlaps its own first occurrence, only the lines after it go.

    Returns all columns and rows with the shortened ``text`` and, new or
    replaced, ``n_lines_removed``. A document that repeats others throughout
    has an empty text; a null text stays null. Rows equal in doc_id and text
    count as one document and get the same result.
    """
    text = F.col("text").cast("string")
    keyed = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    windows = materialize(_windows(keyed))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "from", "to")
    firsts = (
        windows.groupBy("a", "b")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .select("a", "b", "first")
    )
    later = windows.join(firsts, ["a", "b"]).where(place > F.col("first"))
    same = (F.col("key") == F.col("first.key")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    begin = F.when(same, F.greatest("from", F.col("first.to") + 1)).otherwise(F.col("from"))
    removed = (
        later.select("key", begin.alias("begin"), "to")
        .where("begin <= to")
        .select("key", F.explode(F.sequence("begin", "to")).alias("line"))
        .groupBy("key")
        .agg(F.collect_set("line").alias("removed"))
    )
    key, gone = unused_name(docs, "key"), unused_name(docs, "removed")
    removed = removed.select(F.col("key").alias(key), F.col("removed").alias(gone))
    joined = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("bigint"), text)).join(removed, key, "left")

    def kept(lines):
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return joined.select(
        *[F.when(F.col(gone).isNull(), text).otherwise(let(F.split(text, "\n"), kept)).alias(c) if c == "text" else F.col(f"`{c}`")
          for c in docs.columns if c != "n_lines_removed"],
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_lines_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return drop_repeated_lines(read_documents(spark, base_dir))
