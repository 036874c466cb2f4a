"""Composition in SQL against Python's own normalisation."""

from __future__ import annotations

import random
import unicodedata

from revora.functions.unicode import compose_sql, compositions


def test_equal_to_nfc(spark):
    rng = random.Random(3)
    composed = [c for _, to in compositions().values() for c in to]
    texts = ["", "plain", "Qual o prazo de devolução?", "ậ ế ǖ", "á́", "ậ", "́x", "x́", "it's \\ 'ok'", None]
    texts += ["".join(rng.choice(composed + list("abc ")) for _ in range(20)) for _ in range(200)]
    rows = [(unicodedata.normalize("NFD", t) if t else t,) for t in texts]
    got = spark.createDataFrame(rows, "t STRING").selectExpr("t", f"{compose_sql('t')} AS c").collect()
    assert {r["t"]: r["c"] for r in got} == {t: unicodedata.normalize("NFC", t) if t else t for (t,) in rows}
