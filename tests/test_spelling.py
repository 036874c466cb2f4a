"""Spelling correction against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from revora.operators.spelling import correct_spelling, misspelt_words


def close(word: str, letters: str) -> set[str]:
    """Every string that one edit makes of the word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    for c in letters:
        found |= {a + c + b for a, b in cuts} | {a + c + b[1:] for a, b in cuts if b}
    return found - {word}


def test_equal_to_every_pair(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(5, 7))) for _ in range(60)]
    words[20:] = [rng.choice(sorted(w for w in close(rng.choice(words[:10]), "abcé") if len(w) > 4)) for _ in range(40)]
    texts = [" ".join(rng.choice(words[: rng.choice([3, 3, 10, 60])]) for _ in range(4)) for _ in range(900)]
    counts = Counter(w for t in texts for w in set(t.split()))
    expected = set()
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in close(word, "abcé") if o in counts)
        if others and -others[0][0] >= 10 * n:
            expected.add((word, others[0][1], n))
    got = misspelt_words(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "t STRING"), "t")
    assert len(expected) > 3 and {tuple(r) for r in got.collect()} == expected


def test_texts_are_corrected_in_place(spark):
    """Made-up reviews with typing errors."""
    rows = [(i, "A bateria dura bastante, modelo XK47.") for i in range(30)]
    rows += [(100, "Batria  ruim!\nA BATERIA XK48 dura bastnate..."), (101, None), (102, "")]
    texts = spark.createDataFrame(rows, "id BIGINT, t STRING")
    fixed = {r["id"]: r["t"] for r in correct_spelling(texts, "id", "t", misspelt_words(texts, "t")).collect()}
    assert fixed[100] == "Bateria  ruim!\nA BATERIA XK48 dura bastante..."
    assert {k: v for k, v in fixed.items() if k != 100} == {k: v for k, v in rows if k != 100}
