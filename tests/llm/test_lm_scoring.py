"""Language-model scores: base score against plain Python, probabilities that
sum to one, gradients, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from revora.llm import attention, lm_scoring
from revora.llm.lm_scoring import fit, score
from revora.llm.packing import default_tokenizer


def test_gradient_is_the_slope():
    rng = np.random.default_rng(0)
    weights = attention.new_weights(np.ones(12)) + rng.normal(0, 0.3, len(attention.new_weights(np.ones(12)))).astype("f4")
    batch = attention.windows(rng.integers(0, 12, 150))
    slope = attention.gradient(weights, 12, *batch)
    for name, part in attention.views(np.arange(len(weights)), 12).items():
        move = np.zeros(len(weights), np.float32)
        move[part.ravel()] = 0.02 * slope[part.ravel()] / np.linalg.norm(slope[part.ravel()])
        up, down = (-attention.log_likelihood(weights + s * move, 12, *batch).astype(float).mean() for s in (1, -1))
        assert (up - down) / 2 == pytest.approx(float(slope @ move), rel=0.03), name


def test_windows_score_each_id_once():
    for n in (2, 3, 64, 65, 66, 112, 113, 114, 1000):
        ids = np.arange(n)
        inputs, targets, scored = attention.windows(ids)
        assert sorted(targets[scored].tolist()) == list(range(1, n))
        assert (targets[scored] == inputs[scored] + 1).all()


def test_later_ids_do_not_count():
    rng = np.random.default_rng(4)
    weights = attention.new_weights(np.ones(9)) + rng.normal(0, 0.3, len(attention.new_weights(np.ones(9)))).astype("f4")
    a = rng.integers(0, 9, (1, 64))
    b = a.copy()
    b[0, 40:] = rng.integers(0, 9, 24)
    every = np.ones((1, 64), bool)
    x, y = (attention.log_likelihood(weights, 9, i, np.zeros((1, 64), int), every) for i in (a, b))
    assert np.allclose(x[:40], y[:40], atol=1e-5) and not np.allclose(x[40:], y[40:], atol=1e-3)
    total = sum(np.exp(attention.log_likelihood(weights, 9, a, np.full((1, 64), t), every)) for t in range(9))
    assert np.allclose(total, 1, atol=1e-4)


def plain_base(train: list, texts: list) -> list[tuple[int, int, float]]:
    """(tokens, known tokens, base score) of each text."""
    def tokens(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w] + [None]

    counts = Counter(t for text in train for t in tokens(text))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    return [(len(tokens(x)), sum(counts[t] > 0 for t in tokens(x)), sum(math.log10((counts[t] + 0.5) / total) for t in tokens(x)))
            for x in texts]


# Two made-up languages, so that the beginning of a text tells what may follow.
NORTH = "fjord skog elv snø hest natt dag hus båt vind".split()
SOUTH = "playa monte río sol caballo noche día casa barco viento".split()


def made_up_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(rng.choice([NORTH, SOUTH]), k=rng.randint(5, 300))) for _ in range(n)]


def test_words_are_split_at_ascii_white_space_only():
    texts = ["  Ab\x0bc\x0c\r\nÀ \t", None, "", " \n", "x\xa0Y\x85z \x1c", "one"]  # made up
    found, lengths = lm_scoring.words(pa.array(texts))
    assert found.to_pylist() == ["ab", "c", "À", "x\xa0y\x85z", "\x1c", "one"]
    assert lengths.tolist() == [3, 0, 0, 0, 2, 1]


def test_different_words_are_looked_up_together(monkeypatch):
    """A look-up for each text would take most of the time on short texts."""
    asked = []

    class Tokenizer:
        def first_ids(self, words):
            asked.append(sorted(words))
            return np.array([len(w) for w in words], np.int64)

    monkeypatch.setattr(lm_scoring, "encoder", lambda path: Tokenizer())
    groups = lm_scoring.Groups("", {1: 7, 2: 8})
    ids = lm_scoring._ids(groups, pa.array(["a bb", None, "bb a ccc bb", "a"] * 50))
    assert [x.tolist() for x in ids[:4]] == [[0, 7, 8, 0], [0, 0], [0, 8, 7, 1, 8, 0], [0, 7, 0]]
    assert len(ids) == 200 and asked == [["a", "bb", "ccc"]]


def test_parts_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(lm_scoring, "HELD_BYTES", 10)
    texts = ["a" * n for n in (3, 7, 1, 40, 0, 10, 2)] + [None]
    batch = pa.record_batch([pa.array(range(8)), pa.array(texts)], ["doc_id", "text"])
    parts = [p.column(0).to_pylist() for p in lm_scoring._parts(iter([batch, batch.slice(0, 0), batch.slice(6)]))]
    assert parts == [[0, 1], [2], [3], [4, 5], [6, 7], [6, 7]]


def test_scores(spark):
    train = [*made_up_texts(3000, 1), None, ""]
    texts = [*made_up_texts(30, 2), None, "", "  \n", "New Words here", "sol " * 20_000]
    frame = "doc_id BIGINT, text STRING"
    model = fit(spark.createDataFrame(list(enumerate(train)), frame).repartition(2), default_tokenizer())
    rows = [*enumerate(texts), (0, texts[0]), (None, "sol")]
    docs = spark.createDataFrame(rows, frame).selectExpr("*", "1 as n", "'x' as word", "2 as row")
    found = score(docs, model).collect()
    assert len(found) == len(rows) and sum(r["doc_id"] == 0 for r in found) == 2
    got = {r["doc_id"]: r for r in found}
    for i, (tokens, known, base) in enumerate(plain_base(train, texts)):
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (tokens, known)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
    # Knowing the language halves the words to choose from: log10(2) a word.
    gain = [(got[i]["score"] - got[i]["base_score"]) / got[i]["n_tokens"] for i in range(30) if got[i]["n_tokens"] > 50]
    assert min(gain) > 0.15


def test_every_window_is_learned_from(spark):
    """Texts of one window each, of which every 16th says nothing about the others."""
    texts = [t if i % 16 else "sol" for i, t in enumerate(" ".join(t.split()[:50]) for t in made_up_texts(3000, 3))]
    frame = "doc_id BIGINT, text STRING"
    model = fit(spark.createDataFrame(list(enumerate(texts)), frame).coalesce(1), default_tokenizer())
    found = score(spark.createDataFrame(list(enumerate(made_up_texts(30, 4))), frame), model).where("n_tokens > 50").collect()
    assert min((r["score"] - r["base_score"]) / r["n_tokens"] for r in found) > 0.15


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id BIGINT, text STRING")
    nothing = fit(docs.where("false"), default_tokenizer())
    row = score(docs, nothing).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
    assert row["score"] <= 0
    assert score(docs.where("false"), nothing).count() == 0
