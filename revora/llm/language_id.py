"""Language identification by known words, with backoff to character n-grams.

Each word known from the training texts adds its log frequency in every
language. For an unknown word its n-grams of four characters count, if none of
them is known those of three, and so on down to single characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from revora.llm.rolling import _codes, byte_chunks, prefix_hash, substring_hash, word_spans
from revora.llm.tables import read_documents, unused_name

TRAINING_DOCUMENTS = 20_000  # about so many labelled texts, chosen by a hash of their id
LEAST_COUNT = 3              # rarer words and n-grams are left to the backoff
ORDERS = (0, 4, 3, 2, 1)     # 0 stands for whole words
UNKNOWN = "und"


def features(column: pa.Array, orders: tuple[int, ...] = ORDERS) -> Iterator[tuple]:
    """Per chunk of texts: the first row, the number of rows, the text of each
    word, and a function that hashes an order's n-grams of chosen words."""
    for first, data, offsets in byte_chunks(pc.utf8_lower(column)):
        letters = ((data >= 97) & (data <= 122)) | (data >= 128)
        starts, ends, before = word_spans(letters, offsets)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
        hashes = prefix_hash(_codes()[data])
        chars = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
        low, high = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
        edges = np.r_[chars, len(data)]

        def grams(order: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """(word, hash) of every n-gram, or whole word, of the chosen words."""
            if not order:
                return chosen, substring_hash(hashes, starts[chosen], ends[chosen])
            count = np.maximum(high[chosen] - low[chosen] - order + 1, 0)
            at = np.repeat(low[chosen] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            return np.repeat(chosen, count), substring_hash(hashes, edges[at], edges[at + order])

        yield first, len(offsets) - 1, rows, grams


def count_features(texts: DataFrame) -> DataFrame:
    """How often each word and n-gram stands in each language:
    (part, gram, lang, n) from rows of (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, langs = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
            for first, size, rows, grams in features(batch.column(0)):
                for order in ORDERS:
                    word, hashed = grams(order, np.arange(len(rows)))
                    lang = langs[first : first + size][rows[word]]
                    for k in np.unique(lang):
                        keys, n = np.unique(hashed[lang == k], return_counts=True)
                        yield pa.record_batch(
                            [pa.array(np.full(len(keys), order, np.int32)), pa.array(keys.view(np.int64)),
                             pa.array([str(names[k])] * len(keys), pa.string()), pa.array(n.astype(np.int64))],
                            ["part", "gram", "lang", "n"],
                        )

    counts = texts.select("text", "lang").mapInArrow(run, "part INT, gram BIGINT, lang STRING, n BIGINT")
    return counts.groupBy("part", "gram", "lang").agg(F.sum("n").alias("n"))


class Model:
    """Log frequencies per language of frequent words and n-grams."""

    def __init__(self, counts: pa.Table):
        self.langs = sorted(set(counts.column("lang").to_pylist()))
        lang = np.searchsorted(self.langs, counts.column("lang").to_pylist()) if self.langs else np.zeros(0, int)
        part, n = counts.column("part").to_numpy(), counts.column("n").to_numpy()
        gram = counts.column("gram").to_numpy().view(np.uint64)
        self.tables = {}
        for order in ORDERS:
            own = part == order
            keys, at = np.unique(gram[own], return_inverse=True)
            table = np.full((len(keys), len(self.langs)), 0.5)
            table[at, lang[own]] += n[own]
            self.tables[order] = keys, np.log(table / np.maximum(table.sum(axis=0), 1)).astype(np.float32)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the posterior."""
        named, scores = [], []
        for first, size, rows, grams in features(column):
            total = np.zeros((size, len(self.langs)))
            words = np.bincount(rows, minlength=size)
            rest = np.arange(len(rows))
            for order in ORDERS:
                keys, table = self.tables[order]
                if not len(rest) or not len(keys):
                    continue
                word, hashed = grams(order, rest)
                at = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
                known = keys[at] == hashed
                word, at = word[known], at[known]
                share = 1 / np.maximum(np.bincount(word, minlength=len(rows)), 1)[word]
                for k in range(len(self.langs)):
                    total[:, k] += np.bincount(rows[word], table[at, k] * share, size)
                seen = np.zeros(len(rows), bool)
                seen[word] = True
                rest = rest[~seen[rest]]
            likely = np.exp(total - total.max(axis=1, keepdims=True)) if self.langs else np.ones((size, 1))
            best = likely.argmax(axis=1)
            for i in range(size):
                text = column[first + i].as_py() if self.langs and words[i] else None
                if text and any(map(str.isalpha, text)):
                    named.append(self.langs[best[i]])
                    scores.append(likely[i, best[i]] / likely[i].sum())
                else:
                    named.append(UNKNOWN)
                    scores.append(0.0)
        return named, np.array(scores, np.float64)


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from the text and lang of about ``documents`` rows at most; rows
    without either teach nothing."""
    labelled = labelled.where("text is not null and lang is not null")
    share = documents / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    totals = count_features(labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")))
    frequent = totals.groupBy("part", "gram").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_COUNT)
    return Model(totals.join(frequent, ["part", "gram"]).select("part", "gram", "lang", "n").toArrow())


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), new or replaced, to every row.

    Only ``text`` is looked at. A text that is null or has no letter gets
    ``und`` and 0, as does every text if the model has learned nothing.
    """
    docs = docs.drop("lang_pred", "lang_score")
    own = unused_name(docs, "own_text")
    docs = docs.withColumn(own, F.col("text").cast("string"))
    position = docs.columns.index(own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores = model.predict(batch.column(position))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, pa.string()), pa.array(scores)],
                [*batch.schema.names, "lang_pred", "lang_score"],
            )

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.mapInArrow(run, schema).drop(own)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_documents(spark, base_dir)
    fourth = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4
    docs = docs.select("doc_id", "text", "lang", F.coalesce(fourth == 2, F.lit(False)).alias("held_out"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), fit(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
