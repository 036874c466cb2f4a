"""A document filter learned from weak labels.

Simple heuristics vote on whether a text is junk or abusive, and so do human
reviewers for the texts they have seen. Words that set apart what reviewers
found abusive join a general list of insults. All overlap and err, so
expectation-maximisation estimates from their agreement how far each can be
trusted. The posterior labels then train a linear scorer on hashed words and
byte shares, which also judges texts on which no heuristic speaks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm.rolling import _codes, byte_chunks, prefix_hash, substring_hash, word_spans
from revora.llm.tables import read_documents, unused_name
from revora.sources.tables import table_path

TRAINING_DOCUMENTS = 10_000  # so many texts at most train the scorer, reviewed ones first
BUCKETS = 1 << 18
PREFIX_BYTES = 7
REVIEWER_TRUST = 0.9
BYTE_SCALE = 20.0  # weight of a byte's share in a text against the presence of a word

# Common insults in English, German, French, Spanish and Portuguese.
INSULTS = (
    "asshole", "bastard", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scum", "stupid",
    "arschloch", "depp", "dummkopf", "trottel", "abruti", "connard", "crétin", "imbécile", "salaud",
    "cabrón", "estúpido", "gilipollas", "idiota", "imbécil", "babaca", "burro", "otário",
)
NO_LETTERS = r"[\x00-\x60\x7b-\x7f]+"  # between words, once A-Z are in lower case
WORDS_PER_TEXT = 3     # so many words of an abusive text may explain why it is abusive
LEAST_EXPLAINED = 0.01  # share of the abusive texts that a word must help to explain
SYMBOLS = "#*$%&|<>"

# What each group of heuristics looks for, with its number of votes.
CONCERNS = {"junk": 5, "abuse": 3}


def reviewed_words(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """(doc_id, toxic, word) for each distinct word of every document with a finding.

    Findings grow with the corpus, so both sides are shuffled at any size; the
    documents send their distinct words, not their texts.
    """
    text = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    distinct = F.array_join(F.array_distinct(F.split(text, NO_LETTERS)), " ")
    return docs.where("text is not null").select("doc_id", distinct.alias("words")).join(
        findings.hint("merge"), "doc_id"
    ).select("doc_id", "toxic", F.explode(F.split("words", " ")).alias("word")).where("word != ''")


def telling_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words that tell texts which reviewers found abusive from harmless ones.

    Each abusive text names its few most telling words, and those that enough
    texts name are returned: at most ``WORDS_PER_TEXT / LEAST_EXPLAINED``. So
    neither the many rare words of a long text nor those of a text with many
    copies count, as long as commoner ones explain it.
    """
    found = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    words = reviewed_words(docs, found)
    sizes = {r.toxic: r["count"] for r in found.groupBy("toxic").count().collect()}
    abusive, harmless = sizes.get(1, 0), sizes.get(0, 0)
    if not abusive or not harmless:
        return []
    odds = F.col("abusive") / abusive / ((F.col("harmless") + 1) / harmless)
    counts = words.groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("abusive"), F.count_if(F.col("toxic") == 0).alias("harmless")
    ).where((F.col("abusive") >= 5) & (odds > 5)).select("word", (F.col("abusive") * F.log(odds)).alias("weight"))
    named = words.where("toxic = 1").join(counts, "word").groupBy("doc_id").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("weight", "word")), False), 1, WORDS_PER_TEXT).alias("top")
    ).select(F.explode("top.word").alias("word"))
    enough = F.col("count") >= max(5, LEAST_EXPLAINED * abusive)
    return sorted(r.word for r in named.groupBy("word").count().where(enough).collect())


def _hash_words(words: Sequence[str]) -> np.ndarray:
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return substring_hash(prefix_hash(_codes()[data]), np.r_[0, ends[:-1]], ends)


def describe(column: pa.Array, telling: Sequence[str] = ()) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: votes (texts x heuristics; 1 a fault, 0 none, -1 no opinion),
    the text and bucket of each distinct word or word beginning, byte shares.
    ``telling`` are words that reviewers' findings have shown to be abusive."""
    insults, learned = _hash_words(INSULTS), _hash_words(telling)
    symbols = np.frombuffer(SYMBOLS.encode(), np.uint8)
    for _, data, offsets in byte_chunks(column):
        size = len(offsets) - 1
        row = np.repeat(np.arange(size), np.diff(offsets))
        counts = np.bincount(row * 256 + data, minlength=size * 256).reshape(size, 256)
        total = np.maximum(counts.sum(axis=1), 1)
        lower = data.copy()
        capital = (data >= 65) & (data <= 90)
        lower[capital] += 32
        letters = ((lower >= 97) & (lower <= 122)) | (lower >= 128)
        starts, ends, before = word_spans(letters, offsets)
        words = np.diff(before)
        of = np.repeat(np.arange(size), words)
        hashed = substring_hash(prefix_hash(_codes()[lower]), starts, ends)

        def met(known: np.ndarray) -> np.ndarray:
            return np.bincount(of[np.isin(hashed, known)], minlength=size)

        short = np.bincount(of[ends - starts <= 3], minlength=size)
        in_words = np.maximum(np.bincount(row[letters], minlength=size), 1)
        capitals = counts[:, 65:91].sum(axis=1)
        marks = total - in_words - counts[:, 32] - counts[:, 9:14].sum(axis=1)
        votes = np.stack(
            [
                counts[:, symbols].sum(axis=1) > 0.02 * total,
                capitals > 0.4 * in_words,
                marks > 0.08 * total,
                short < 0.12 * words,
                np.bincount(of[1:][(hashed[1:] == hashed[:-1]) & (of[1:] == of[:-1])], minlength=size) > 0.2 * words,
                met(insults) > 0,
                met(learned) > 0,
                met(np.r_[insults, learned]) > 1,
            ],
            axis=1,
        ).astype(np.int8)
        votes[words < 20, :5] = -1  # too short for shares to mean much
        votes[words == 0] = -1
        if not len(learned):
            votes[:, 6] = -1
        long = ends - starts > PREFIX_BYTES
        begins = substring_hash(prefix_hash(_codes()[lower]), starts[long], starts[long] + PREFIX_BYTES)
        bucket = (np.concatenate([hashed, begins]) >> np.uint64(46)).astype(np.int64)
        key = np.unique(np.concatenate([of, of[long]]) * BUCKETS + bucket)
        yield votes, key // BUCKETS, key % BUCKETS, (counts / total[:, None]).astype(np.float32)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of a fault for each pattern of votes.

    ``counts`` says how many texts have the pattern. Heuristics start out as
    mostly right; each round weighs them by their agreement with the last.
    """
    says, silent = votes == 1, votes == -1
    rate, hit, false = 0.1, np.full(votes.shape[1], 0.7), np.full(votes.shape[1], 0.05)
    for _ in range(rounds):
        fault = np.where(silent, 1, np.where(says, hit, 1 - hit)).prod(axis=1) * rate
        fine = np.where(silent, 1, np.where(says, false, 1 - false)).prod(axis=1) * (1 - rate)
        p = fault / (fault + fine)
        heard = ~silent * counts[:, None]
        hit = ((says * heard * p[:, None]).sum(axis=0) + 1) / ((heard * p[:, None]).sum(axis=0) + 2)
        false = ((says * heard * (1 - p)[:, None]).sum(axis=0) + 0.1) / ((heard * (1 - p)[:, None]).sum(axis=0) + 2)
        hit, false = np.maximum(hit, false), np.minimum(hit, false)
        rate = (p * counts).sum() / counts.sum()
    return p


def reviews_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, junk, abuse) for every document: what its reviewers found at
    worst, or -1."""
    seen = labels.groupBy("doc_id").agg(F.max(1 - F.col("quality")).alias("junk"), F.max("toxic").alias("abuse"))
    return docs.select("doc_id").distinct().join(seen, "doc_id", "left").fillna(-1, ["junk", "abuse"])


def fault_labels(docs: DataFrame, reviews: DataFrame, telling: Sequence[str]) -> dict[tuple[str, int, int], float]:
    """The posterior of a fault of either kind for every pattern of votes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [",".join(map(str, v)) for chunk, *_ in describe(batch.column(1), telling) for v in chunk.tolist()]
            yield pa.record_batch([batch.column(0), pa.array(votes, pa.string())], ["doc_id", "votes"])

    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id BIGINT, votes STRING"
    )
    patterns = ["votes", "junk", "abuse"]
    found = found.join(reviews, "doc_id").groupBy(patterns).count().orderBy(patterns).collect()  # some hundreds
    if not found:
        return {}
    votes = np.array([[int(v) for v in r.votes.split(",")] for r in found])
    counts, fine, first = np.array([r["count"] for r in found], float), np.ones(len(found)), 0
    for concern, width in CONCERNS.items():
        reviewed = np.array([[r[concern]] for r in found])
        p = estimate(np.hstack([votes[:, first : first + width], reviewed]), counts)
        # Heuristics miss the same texts, so their silence does not outvote a reviewer.
        fine *= 1 - np.where(reviewed[:, 0] == 1, np.maximum(p, REVIEWER_TRUST), p)
        first += width
    return dict(zip(((r.votes, r.junk, r.abuse) for r in found), (1 - fine).tolist()))


class Scorer:
    """Logistic regression on the presence of hashed words and on byte shares."""

    def __init__(self) -> None:
        self.words = np.zeros(BUCKETS, np.float32)
        self.bytes = np.zeros(256, np.float32)
        self.bias = 0.0

    def score(self, row: np.ndarray, bucket: np.ndarray, shares: np.ndarray) -> np.ndarray:
        margin = np.bincount(row, self.words[bucket], len(shares)) + BYTE_SCALE * (shares @ self.bytes) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, row: np.ndarray, bucket: np.ndarray, shares: np.ndarray, target: np.ndarray,
            rounds: int = 120, rate: float = 0.1, decay: float = 1e-4) -> Scorer:
        """Full-batch gradient steps, scaled for each weight as in Adam."""
        moments = [np.zeros((2, n)) for n in (BUCKETS, 256, 1)]
        for step in range(1, rounds + 1):
            miss = (self.score(row, bucket, shares) - target) / max(len(target), 1)
            gradients = [
                np.bincount(bucket, miss[row], BUCKETS) + decay * self.words,
                BYTE_SCALE * (miss @ shares),
                miss.sum(keepdims=True),
            ]
            moves = []
            for moment, gradient in zip(moments, gradients):
                moment[0] = 0.9 * moment[0] + 0.1 * gradient
                moment[1] = 0.99 * moment[1] + 0.01 * gradient**2
                moves.append(rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-5))
            self.words -= moves[0].astype(np.float32)
            self.bytes -= moves[1].astype(np.float32)
            self.bias -= float(moves[2][0])
        return self


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Scorer:
    """Learn to tell faulty texts from a bounded sample and its posterior labels.

    ``labels`` (doc_id, quality, toxic) may cover few documents or none. Rows
    without a doc_id are judged but teach nothing.
    """
    reviews = reviews_of(docs, labels)
    telling = telling_words(docs, labels)
    posterior = fault_labels(docs, reviews, telling)
    chosen = reviews.where("doc_id is not null").orderBy(F.col("junk") < 0, F.xxhash64("doc_id"), "doc_id")
    sample = docs.where("text is not null").join(F.broadcast(chosen.limit(documents)), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reviewed = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            for votes, row, bucket, shares in describe(batch.column(0), telling):
                offsets = pa.array(np.searchsorted(row, np.arange(len(votes) + 1)), pa.int32())
                own, reviewed = reviewed[: len(votes)], reviewed[len(votes) :]
                yield pa.record_batch(
                    [pa.array([posterior[(",".join(map(str, v)), *r)] for v, r in zip(votes.tolist(), own)]),
                     pa.ListArray.from_arrays(offsets, pa.array(bucket.astype(np.int32))),
                     pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), 256).cast(pa.list_(pa.float32()))],
                    ["target", "buckets", "shares"],
                )

    table = sample.select(F.col("text").cast("string"), "junk", "abuse").mapInArrow(
        run, "target DOUBLE, buckets ARRAY<INT>, shares ARRAY<FLOAT>"
    ).toArrow()
    if not len(table):
        return Scorer()
    buckets = table.column("buckets").combine_chunks()
    row = np.repeat(np.arange(len(table)), pc.list_value_length(buckets).to_numpy())
    shares = pc.list_flatten(table.column("shares").combine_chunks()).to_numpy().reshape(-1, 256)
    return Scorer().fit(row, pc.list_flatten(buckets).to_numpy(), shares, table.column("target").to_numpy())


def score_documents(docs: DataFrame, scorer: Scorer, threshold: float = 0.5) -> DataFrame:
    """Add ``fault`` (0 to 1) and ``kept`` (fault below the threshold), new or
    replaced, to every row. A null or empty text has nothing to score: its
    fault is that of a text without words."""
    docs = docs.drop("fault", "kept")
    own, fault = unused_name(docs, "own_text"), "fault"
    docs = docs.withColumn(own, F.col("text").cast("string"))
    position, names = docs.columns.index(own), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [scorer.score(*chunk[1:]) for chunk in describe(batch.column(position))]
            columns = [c for i, c in enumerate(batch.columns) if i != position]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.concatenate([*scores, np.zeros(0)]))],
                [*(n for n in names if n != own), fault],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != own]
    scored = docs.mapInArrow(run, ", ".join([*fields, "fault DOUBLE"]))
    return scored.withColumn("kept", F.col(fault) < threshold)


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the learned fault score and verdict."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return score_documents(docs, train(docs, labels)).select("doc_id", "fault", "kept")
