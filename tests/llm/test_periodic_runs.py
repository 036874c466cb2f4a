"""Periodic runs against a direct search of every period and stretch."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from revora.llm.periodic_runs import STEP, CommonPrefixes, collapse_runs, find_runs, run_summary


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period), by trying every period at every place."""
    n, found = len(words), {}
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looping_text(rng: random.Random, n: int) -> list[int]:
    """Few different words, with stretches that loop over what was just said."""
    words: list[int] = []
    while len(words) < n:
        if words and rng.random() < 0.4:
            p = rng.randint(1, min(len(words), rng.choice([2, 9, 90])))
            for _ in range(rng.randint(p, 6 * p + 20)):
                words.append(words[-p])
        else:
            words += [rng.randint(0, 3) for _ in range(rng.randint(1, 12))]
    return words[:n]


def test_equal_to_trying_every_period():
    rng = random.Random(5)
    texts = [looping_text(rng, rng.choice([0, 1, 23, 24, 25, 70, 400, 1500])) for _ in range(60)]
    texts += [[7] * 1000, [1, 2] * 300, list(range(500)), [1] * 24, [1] * 23]
    start, end, period = find_runs(np.array([w for t in texts for w in t]), np.array([len(t) for t in texts]))
    expected, at = [], 0
    for t in texts:
        expected += [(at + s, at + s + length, p) for s, length, p in plain_runs(t)]
        at += len(t)
    assert len(expected) > 100
    assert list(zip(start.tolist(), end.tolist(), period.tolist())) == expected


def test_common_prefixes():
    rng = np.random.default_rng(3)
    body = np.concatenate([rng.integers(0, 2, 700), np.tile(rng.integers(0, 3, 90), 12), np.zeros(900, int)])
    line = np.concatenate([body, 10 + np.arange(STEP)])
    a, b = rng.integers(0, len(body), (2, 4000))
    a, b = a[a != b], b[a != b]
    found = CommonPrefixes(line)(a, b)
    for i, j, length in zip(a.tolist(), b.tolist(), found.tolist()):
        assert (line[i : i + length] == line[j : j + length]).all() and line[i + length] != line[j + length]


def test_odd_rows(spark):
    loop = "buy now " * 20
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, loop), (4, loop), (None, "one two"), (5, "a b\u0085 " * 30),
            (6, "x " * 300_000), (7, f"Start. {loop}end.")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "1 as n_words", "'x' as runs")
    got = {}
    for r in collapse_runs(docs).collect():
        got.setdefault(r["doc_id"], []).append((r["n_words"], [tuple(x) for x in r["runs"]], r["text"]))
    assert got == {
        1: [(0, [], "")], 2: [(0, [], "")], 3: [(0, [], "")],
        4: [(40, [(0, 40, 2)], "buy now")] * 2, None: [(2, [], "one two")],
        5: [(30, [(0, 30, 1)], "a b\u0085")], 6: [(300_000, [(0, 300_000, 1)], "x")],
        7: [(42, [(1, 40, 2)], "Start. buy now end.")],
    }
    assert collapse_runs(docs.where("false")).count() == 0


def test_summary(spark):
    text = "a b " * 13 + "c " * 30 + "d e " * 15
    row = run_summary(spark.createDataFrame([(1, text), (2, "short")], "doc_id BIGINT, text STRING")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 26, 30, 1, 30_000)
    assert row[0]["runs_sha256"] == hashlib.sha256(b"0,26,2\n26,30,1\n56,30,2\n").hexdigest()
    assert row[0]["collapsed_sha256"] == hashlib.sha256(b"a b c d e").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, empty, hashlib.sha256(b"short").hexdigest())
