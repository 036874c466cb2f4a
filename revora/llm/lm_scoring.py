"""How probable each document is under a language model of the corpus.

A word's group is the first subword id of the word. A causal self-attention
model reads the groups of a text and predicts that of the next word; the counts
of all training words then say how likely the word is within its group. So a
word costs what its frequency and its context say, and the counts grow with the
corpus while the attention model stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.llm import attention
from revora.llm.packing import default_tokenizer
from revora.llm.tables import read_documents
from revora.llm.tokens import encoder
from revora.sources.tables import materialize

GROUPS = 256    # the end, the commonest first ids, and one group for all others
END, OTHERS = 0, 1
FREQUENT = 1e-5  # share of all tokens from which on every task knows a word; at most 100,000 words have it
BATCH = 16       # windows of a training step
MIXED = 64 * BATCH  # windows that are shuffled before training, as those of one text resemble each other
MERGED = 64      # models that a task averages
CACHED_WORDS = 500_000
HELD_BYTES = 8 << 20  # texts that a task splits into words together; a longer text goes alone


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most HELD_BYTES of text, the last column."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy().astype(np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, before + HELD_BYTES, side="right")))
            yield batch.slice(first, end - first)
            first = end


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, with A-Z in lower case, and how many
    each text has; null has none."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    found = pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), None, plain))
    return found.flatten(), found.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _distinct(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """The different words, and for each word its place among them."""
    found = words.dictionary_encode()
    return _strings(found.dictionary), found.indices.to_numpy()


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist


class Groups(dict):
    """The groups of the words learned last."""

    def __init__(self, tokenizer: str, by_first_id: dict[int, int]):
        super().__init__()
        self.tokenizer, self.by_first_id = encoder(tokenizer), by_first_id

    def of(self, words: list[str]) -> np.ndarray:
        """The group of each of these different words."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = words
        self.update(zip(new, map(self.by_first_id.get, self.tokenizer.first_ids(new).tolist(), repeat(OTHERS))))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class LanguageModel:
    counts: DataFrame             # word, n: a stored table of all training words
    ends: int                     # training documents, each with one end token
    tokens: int
    distinct: int
    frequent: dict[str, int]      # counts of the words above the FREQUENT share
    by_first_id: dict[int, int]
    group_sizes: np.ndarray       # for each group its tokens + half its distinct words + a half
    weights: np.ndarray
    tokenizer: str


def fit(docs: DataFrame, tokenizer: str) -> LanguageModel:
    """Learn from all texts of ``docs``.

    Counts cover every word, and the attention model learns from every window of
    all texts, in every task at once. Without documents, every text gets a
    probability near one for each token.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = pc.value_counts(words(part.column(0))[0])
            yield pa.record_batch([found.field(0), found.field(1)], ["word", "n"])

    def with_first_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(tokenizer).first_ids(_strings(batch.column(0)))
            yield pa.record_batch([*batch.columns, pa.array(ids, pa.int64())], ["word", "n", "first_id"])

    texts = docs.select(F.col("text").cast("string"))
    found = texts.mapInArrow(count, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(found.mapInArrow(with_first_id, "word STRING, n BIGINT, first_id BIGINT"))
    ends = docs.count()
    # At most one row per id of the vocabulary.
    sizes = counts.groupBy("first_id").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    sizes.sort(key=lambda r: (-r["n"], r["first_id"]))
    tokens = ends + sum(r["n"] for r in sizes)
    by_first_id = {r["first_id"]: OTHERS + 1 + i for i, r in enumerate(sizes[: GROUPS - OTHERS - 1])}
    group_sizes = np.full(GROUPS, 0.5)
    group_sizes[END] += ends + 0.5 * (ends > 0)
    for r in sizes:
        group_sizes[by_first_id.get(r["first_id"], OTHERS)] += r["n"] + 0.5 * r["words"]
    frequent = counts.where(F.col("n") >= FREQUENT * tokens).select("word", "n").collect()
    weights = attention.new_weights(group_sizes)
    return LanguageModel(
        counts.select("word", "n"), ends, tokens, (ends > 0) + sum(r["words"] for r in sizes),
        {r["word"]: r["n"] for r in frequent}, by_first_id, group_sizes, _train(texts, tokenizer, by_first_id, weights), tokenizer,
    )


def _train(texts: DataFrame, tokenizer: str, by_first_id: dict[int, int], weights: np.ndarray) -> np.ndarray:
    """Every task trains a copy of the model on windows of its own texts, and the
    copies are averaged by the windows they have seen."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, trainer, rng = Groups(tokenizer, by_first_id), attention.Trainer(weights, GROUPS), np.random.default_rng(1)
        waiting: list[tuple] = []
        seen = held = 0

        def flush() -> None:
            mixed = rng.permutation(held)
            windows = [np.concatenate(x) for x in zip(*waiting)]
            for a in range(0, held, BATCH):
                trainer.step(*(x[mixed[a : a + BATCH]] for x in windows))
            waiting.clear()

        for part in _parts(batches):
            for ids in _ids(groups, part.column(0)):
                waiting.append(attention.windows(ids))
                held += len(waiting[-1][0])
                if held >= MIXED:
                    flush()
                    seen, held = seen + held, 0
        if held:
            flush()
            seen += held
        if seen:
            yield _model(trainer.weights, seen)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        if rows:
            yield _model(*_average(rows))

    schema = "weights BINARY, seen BIGINT"
    models = materialize(texts.mapInArrow(learn, schema))
    while (count := models.count()) > MERGED:
        models = materialize(models.repartition(-(-count // MERGED)).mapInArrow(merge, schema))
    rows = [r.asDict() for r in models.collect()]
    return _average(rows)[0] if rows else weights


def _ids(groups: Groups, texts: pa.Array) -> list[np.ndarray]:
    """The groups of each text's words between two ends."""
    every, lengths = words(texts)
    different, at = _distinct(every)
    return _between_ends(groups.of(different)[at], lengths)


def _between_ends(group: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return [np.concatenate([[END], group[e - n : e], [END]]) for e, n in zip(np.cumsum(lengths), lengths)]


def _model(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.record_batch([pa.array([weights.tobytes()]), pa.array([seen], pa.int64())], ["weights", "seen"])


def _average(models: list[dict]) -> tuple[np.ndarray, int]:
    seen = sum(m["seen"] for m in models)
    total = sum(np.frombuffer(m["weights"], np.float32) * np.float64(m["seen"] / seen) for m in models)
    return total.astype(np.float32), seen


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The log10 probability of every text under the model.

    Tokens are the words and one end. Returns one row per input row: doc_id,
    n_tokens, n_known (tokens that occur in the training texts), base_score
    (every token by its frequency alone) and score. Long texts are read in
    overlapping windows that score each token once. Null is an empty text.
    """
    frequent, logs = {w: i for i, w in enumerate(model.frequent)}, np.log10(np.array([*model.frequent.values(), 0]) + 0.5)
    by_first_id, weights, tokenizer = model.by_first_id, model.weights, model.tokenizer
    within = np.log10(model.group_sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = Groups(tokenizer, by_first_id)
        for part in _parts(batches):
            yield scores(part.column(0), part.column(1), groups)

    def scores(doc_ids: pa.Array, texts: pa.Array, groups: Groups) -> pa.RecordBatch:
        every, lengths = words(texts)
        different, place = _distinct(every)
        at = np.fromiter(map(frequent.get, different, repeat(-1)), np.int64, len(different))[place]
        rare, ends = at < 0, np.cumsum(lengths)

        def until(x: np.ndarray) -> np.ndarray:
            """Sums of x over all texts before each one."""
            return np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])]

        own_log = [float(logs[at[e - n : e][~rare[e - n : e]]].sum()) for e, n in zip(ends, lengths)]
        context = _context(_between_ends(groups.of(different)[place], lengths), weights, within)
        return pa.record_batch(
            [doc_ids, pa.array(lengths + 1), pa.array(np.diff(until(~rare))), pa.array(own_log),
             pa.array(context), pa.ListArray.from_arrays(pa.array(until(rare), pa.int32()), every.filter(pa.array(rare)))],
            ["doc_id", "n_tokens", "n_frequent", "frequent", "context", "rare"],
        )

    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id BIGINT, n_tokens BIGINT, n_frequent BIGINT, frequent DOUBLE, context DOUBLE, rare ARRAY<STRING>"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
    rest = looked_up.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"), F.count("n").alias("n_rest")
    )
    counted = F.col("frequent") + F.coalesce("rest", F.lit(0.0)) + float(np.log10(model.ends + 0.5))
    each = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rest", F.lit(0)) + int(model.ends > 0)).alias("n_known"),
        (counted - F.col("n_tokens") * each).alias("base_score"),
        (counted + F.col("context")).alias("score"),
    )


def _context(texts: list[np.ndarray], weights: np.ndarray, within: np.ndarray) -> list[float]:
    """For each text the sum over its tokens of log10 P(group) - log10(group size)."""
    totals = [-float(within[ids[1:]].sum()) for ids in texts]
    waiting: list[tuple] = []

    def flush() -> None:
        inputs, targets, scored = (np.concatenate(x) for x in list(zip(*waiting))[1:])
        found = [attention.log_likelihood(weights, GROUPS, *(x[a : a + BATCH] for x in (inputs, targets, scored)))
                 for a in range(0, len(inputs), BATCH)]
        # Each token of a text is scored once, in the text's order.
        sizes = [len(texts[w[0]]) - 1 for w in waiting]
        sums[waiting[0][0] : waiting[-1][0] + 1] = np.add.reduceat(np.concatenate(found), np.cumsum([0, *sizes[:-1]]), dtype=float)
        waiting.clear()

    sums = np.zeros(len(texts))
    held = 0
    for i, ids in enumerate(texts):
        waiting.append((i, *attention.windows(ids)))
        held += len(waiting[-1][1])
        if held >= 16 * BATCH:
            flush()
            held = 0
    if waiting:
        flush()
    return [t + s for t, s in zip(totals, (sums / np.log(10)).tolist())]


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, learned from those that aren't held out.

    A document is held out if the checksum of its id, modulo 5, is 1.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = read_documents(spark, base_dir)
    model = fit(docs.where(~held_out), default_tokenizer())
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )
