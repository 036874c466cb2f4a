"""Property checks on generated texts: masking is idempotent, cosine is
symmetric and bounded, and re-partitioning does not change results."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.masking import mask_text
from revora.functions.vectors import cosine, with_token_vector

ALPHABET = "abcçãé ÁB0123456789().-@_%+ \n\u0301"
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(TEXTS)
def test_mask_is_idempotent(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    m1, c1 = mask_text("t")
    once = df.select("i", "t", m1.alias("m"), c1.alias("c"))
    m2, c2 = mask_text("m")
    for r in once.select("t", "m", "c", m2.alias("m2"), c2.alias("c2")).collect():
        assert r["m2"] == r["m"] and r["c2"] == 0
        if r["c"] == 0:
            assert r["m"] == r["t"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(TEXTS, TEXTS)
def test_cosine_symmetric_bounded_and_partition_free(spark, left, right):
    pairs = [(i, a, b) for i, (a, b) in enumerate(zip(left, right))]
    df = spark.createDataFrame(pairs, "i int, a string, b string")
    vec = with_token_vector(with_token_vector(df, "a", "va"), "b", "vb")
    rows = vec.select("i", cosine("va", "vb").alias("ab"), cosine("vb", "va").alias("ba"),
                      cosine("va", "va").alias("aa"), F.size("va").alias("na")).collect()
    for r in rows:
        assert abs(r["ab"] - r["ba"]) < 1e-12 and -1e-12 <= r["ab"] <= 1 + 1e-12
        assert (r["aa"] == 0.0) if r["na"] == 0 else abs(r["aa"] - 1.0) < 1e-9
    A.ensure_registered(spark)
    plain = df.select("i", A.sentiment("a").alias("s")).collect()
    spread = df.repartition(7).select("i", A.sentiment("a").alias("s")).collect()
    assert sorted(plain) == sorted(spread)
