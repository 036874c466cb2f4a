"""Exact and approximate search against brute-force scoring."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revora.functions.vectors import cosine, with_token_vector
from revora.operators import search as S
from revora.plans import indexing, search
from revora.sources.tables import read_table, read_versioned, write_table
from tests import brute_force as B

WORDS = "bateria tela som câmera boa ruim o a de e é produto entrega rápida lenta ótima".split()


def _texts(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = rnd.randint(0, 6)
        out.append(" ".join(rnd.choice(WORDS) for _ in range(k)) if i % 11 else None)
    return out


def _index(spark, docs):
    df = spark.createDataFrame(list(docs), "id long, text string")
    return S.build_index(df, "id", "text", ["id", "text"])


def test_cosine_matches_brute_force(spark):
    texts = _texts(40, 1)
    pairs = [(i, a, b) for i, (a, b) in enumerate(zip(texts, reversed(texts)))]
    df = spark.createDataFrame(pairs, "i int, a string, b string")
    df = with_token_vector(with_token_vector(df, "a", "va"), "b", "vb")
    for r in df.select("i", "a", "b", cosine("va", "vb").alias("c")).collect():
        if r["a"] is None or r["b"] is None:
            assert r["c"] is None
        else:
            assert abs(r["c"] - B.cosine(r["a"], r["b"])) < 1e-12


def test_token_vectors_of_repeated_empty_and_missing_texts(spark):
    texts = ["boa boa, BOA tela! a tela", "única", "", "?! ...", None, "e\u0301 \u00e9 e", "a b a b a"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r["vector"] for r in with_token_vector(df, "text").orderBy("i").collect()]
    counts = [{"a": 1, "boa": 3, "tela": 2}, {"única": 1}, {}, {}, None, {"e": 1, "\u00e9": 2}, {"a": 3, "b": 2}]
    for vector, expected in zip(got, counts, strict=True):
        if expected is None:
            assert vector is None
            continue
        norm = math.sqrt(sum(c * c for c in expected.values()))
        assert [(t["token"], t["weight"]) for t in vector] == [(t, c / norm) for t, c in expected.items()]


def test_texts_are_compared_without_a_pass_for_every_token(spark):
    """A long text costs as many steps as it has tokens, not their square."""
    df = spark.createDataFrame([("boa tela", "tela ruim")], "a string, b string")
    vectors = with_token_vector(with_token_vector(df, "a", "va"), "b", "vb")
    plan = vectors.select(cosine("va", "vb"))._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(_toks" not in plan and "element_at(map_from_entries" not in plan


@pytest.mark.parametrize("k,blocks", [(1, 4096), (3, 4096), (5, 7), (50, 3)])
def test_knn_join_matches_brute_force(spark, k, blocks):
    docs = list(enumerate(_texts(60, 2), start=100))
    docs += [(400, "bateria boa"), (401, "bateria boa"), (402, "boa bateria")]  # exact ties
    queries = list(enumerate(_texts(25, 3), start=1)) + [(90, ""), (91, "zzz")]
    index = _index(spark, docs)
    q = with_token_vector(spark.createDataFrame(queries, "qid long, text string").where(F.col("text").isNotNull()),
                          "text", "vector")
    got = S.knn_join(q, index, k, query_block_rows=8, index_block_rows=blocks).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append((r["rank"], r["id"], r["search_score"]))
    for qid, text in queries:
        if text is None:
            continue
        expected = B.top_k(text, docs, k)
        assert [(i, s) for _, i, s in sorted(by_q[qid])] == expected, qid


def test_knn_join_with_many_partitions(spark):
    # Without adaptive coalescing every cogroup key must meet its partner
    # across several shuffle partitions.
    docs = list(enumerate(_texts(80, 5), start=1))
    queries = [(i, t) for i, t in enumerate(_texts(60, 6), start=1) if t is not None]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        q = with_token_vector(spark.createDataFrame(queries, "qid long, text string"), "text", "vector")
        got = S.knn_join(q, _index(spark, docs), 2, query_block_rows=7, index_block_rows=9).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == 2 * len(queries)
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append((r["rank"], r["id"], r["search_score"]))
    for qid, text in queries:
        assert [(i, s) for _, i, s in sorted(by_q[qid])] == B.top_k(text, docs, 2)


def test_single_search_null_empty_and_zero(spark):
    index = _index(spark, [(1, "tela boa"), (2, "bateria ruim")])
    assert S.search_one(spark, index, None, ["text"], 1).count() == 0
    zero = S.search_one(spark, index, "xyz", ["text"], 1).collect()
    assert [(r["id"], r["search_score"]) for r in zero] == [(1, 0.0)]
    empty = _index(spark, [(1, "x")]).where(F.lit(False))
    assert S.search_one(spark, empty, "tela", ["text"], 1).count() == 0


def test_band_applies_after_top_ten(spark):
    # Ten exact copies of the query score 1 and fill the top ten, so nothing
    # is returned even though a weaker eleventh row would sit in the band.
    docs = [(i, "tela boa bateria") for i in range(1, 11)] + [(20, "tela ruim")]
    index = _index(spark, docs)
    got = S.search_one(spark, index, "tela boa bateria", ["text"], 10, (0.003, 0.99), 3)
    assert got.count() == 0
    docs = [(i, "tela boa bateria") for i in range(1, 4)] + [(20, "tela ruim"), (21, "tela"), (22, "boa")]
    got = S.search_one(spark, _index(spark, docs), "tela boa bateria", ["text"], 10, (0.003, 0.99), 3).collect()
    assert [r["id"] for r in got] == [21, 22, 20]


def test_faq_lookup_batch_matches_brute_force(spark, sf0001):
    got = {(r["conv_id"], r["turn"]): (r["id"], r["search_score"])
           for r in search.faq_lookup_batch(spark, sf0001).collect()}
    faq = [(r["id"], r["question"]) for r in read_table(spark, sf0001, "faq_entries").collect()]
    turns = spark.read.parquet(f"{sf0001}/chat_turns.parquet").toPandas()
    users = turns[(turns.role == "user") & turns.text.notna()]
    keys = set(zip(users.conv_id, users.turn))
    assert set(got) == keys
    for _, row in users.drop_duplicates(["conv_id", "turn"]).iterrows():
        best = B.top_k(row.text, faq, 1)[0]
        assert got[(row.conv_id, row.turn)][1] == best[1]


def test_similar_products_batch_never_returns_identical(spark, sf001):
    got = search.similar_products_batch(spark, sf001)
    catalog = read_table(spark, sf001, "catalog_products")
    joined = got.join(catalog.select(F.col("id").alias("query_id"), F.col("description").alias("qd")), "query_id") \
        .join(catalog.select("id", "description"), "id")
    assert joined.where(F.col("qd") == F.col("description")).count() == 0
    assert got.where((F.col("search_score") < 0.003) | (F.col("search_score") > 0.99)).count() == 0
    assert got.groupBy("query_id").count().where(F.col("count") > 3).count() == 0


def test_approximate_knn_exhaustive_equals_exact_and_recall(spark, sf0001):
    exact = search.review_product_knn(spark, sf0001).collect()
    full = search.review_product_knn_approx(spark, sf0001, nlist=4, nprobe=4).collect()
    key = lambda r: (r["review_id"], r["rank"], r["id"], r["search_score"])
    assert sorted(map(key, full)) == sorted(map(key, exact))
    approx = search.review_product_knn_approx(spark, sf0001).collect()
    truth = {}
    for r in exact:
        truth.setdefault(r["review_id"], []).append((r["search_score"], r["id"]))
    found = {}
    for r in approx:
        found.setdefault(r["review_id"], set()).add((r["id"], r["search_score"]))
    recalls = []
    for rid, rows in truth.items():
        kth = min(s for s, _ in rows)
        hits = sum(1 for s, i in rows if (i, s) in found.get(rid, set())
                   or (s == kth and any(fs == kth for _, fs in found.get(rid, set()))))
        recalls.append(hits / len(rows))
    assert sum(recalls) / len(recalls) >= 0.9


def test_build_index_rejects_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "id long, text string")
    with pytest.raises(S.DuplicateKeyError):
        S.check_unique_key(df, "id")


def test_knn_join_empty_sides(spark):
    docs = _index(spark, [(1, "tela boa"), (2, "bateria")])
    q = with_token_vector(spark.createDataFrame([(1, "tela")], "qid long, text string"), "text", "vector")
    assert S.knn_join(q, docs.where(F.lit(False)), 3).count() == 0
    assert S.knn_join(q.where(F.lit(False)), docs, 3).count() == 0
    assert [(r["id"], r["rank"]) for r in S.knn_join(q, docs, 5).collect()] == [(1, 1), (2, 2)]


def test_dense_vectors_have_the_exact_cosine(spark, sf0001):
    rows = {r["id"]: r for r in search.embed_texts(spark, sf0001).collect()}
    texts = {r["id"]: r["description"] for r in read_table(spark, sf0001, "catalog_products").collect()
             if r["description"] is not None}
    assert rows.keys() == texts.keys() and len({r["model_id"] for r in rows.values()}) == 1
    words = set().union(*(B.tokens(t) for t in texts.values()))
    assert {len(r["vector"]) for r in rows.values()} == {len(words)}
    first = min(texts)
    for i, text in texts.items():
        dot = sum(a * b for a, b in zip(rows[i]["vector"], rows[first]["vector"]))
        assert abs(dot - B.cosine(text, texts[first])) < 1e-6


def test_ties_round_alike_for_one_and_many_queries(spark):
    # 64 and 256 different words with one in common: a cosine of 1 / 128.
    query = " ".join(["common", *(f"q{i}" for i in range(63))])
    text = " ".join(["common", *(f"d{i}" for i in range(255))])
    docs = spark.createDataFrame([(1, text)], "id long, text string")
    index = S.build_index(docs, "id", "text")
    one = S.search_one(spark, index, query, ["text"], 1).first()["search_score"]
    queries = with_token_vector(spark.createDataFrame([(5, query)], "qid long, text string"), "text")
    assert one == S.knn_join(queries, index, 1).first()["search_score"] == 0.007813


def test_index_updates_embed_only_new_and_changed_rows(spark, sf0001, scratch):
    """Stored vectors are marked, so that every row embedded again shows."""
    out = f"{scratch}/marked_index"
    path = f"{out}/product_index"
    indexing.product_index_apply_changes(spark, sf0001, out)  # builds the first index
    mark = F.array(F.struct(F.lit("stored").alias("token"), F.lit(1.0).alias("weight")))
    write_table(read_versioned(spark, path).withColumn("vector", mark), path)
    indexing.product_index_apply_changes(spark, sf0001, out)
    rows = read_versioned(spark, f"{out}/product_index_live").select("reembedded", (F.col("vector") != mark).alias("fresh")).collect()
    assert {r.reembedded for r in rows} == {True, False} and all(r.fresh == r.reembedded for r in rows)


def test_approximate_search_sends_each_query_once(spark, sf0001, monkeypatch):
    def received(_k):  # one row for every query row that arrives, instead of its neighbours
        return lambda _key, q, _d: pa.table({"qid": q.column("qid"), "id": q.column("qid"), "search_score": [0.0] * len(q)})

    monkeypatch.setattr(S, "_block_top_k", received)
    sent = search.review_product_knn_approx(spark, sf0001, nlist=4, nprobe=4).groupBy("review_id").count().collect()
    assert {r["count"] for r in sent} == {1}


def test_rare_words_count(spark):
    docs = [(i, f"tela rara{i} boa{i % 3}") for i in range(300)]
    queries = [(i, f"rara{i} tela boa{i % 2}") for i in range(150, 310)]
    q = with_token_vector(spark.createDataFrame(queries, "qid long, text string"), "text", "vector")
    found = {}
    for r in S.knn_join(q, _index(spark, docs), 3).orderBy("rank").collect():
        found.setdefault(r["qid"], []).append((r["id"], r["search_score"]))
    assert found == {i: B.top_k(text, docs, 3) for i, text in queries}


def test_scores_closer_than_single_precision_keep_their_order(spark):
    """Weights on both sides of a rounding step, closer than single precision tells apart."""
    weights = {i: 0.9 + (i * 7 % 50 + 0.5) * 1e-6 + (1e-9 if i % 3 else -1e-9) for i in range(600)}
    vector = "vector array<struct<token:string,weight:double>>"
    index = spark.createDataFrame([(i, [("a", w)]) for i, w in weights.items()], f"id bigint, {vector}")
    queries = spark.createDataFrame([(1, [("a", 1.0)]), (2, [("a", 0.5)]), (3, [("b", 1.0)])], f"qid bigint, {vector}")
    found = S.knn_join(queries, index, 20).collect()
    for qid, factor in ((1, 1.0), (2, 0.5), (3, 0.0)):
        score = {i: math.floor(w * factor * 1e6 + 0.5 + 1e-6) for i, w in weights.items()}
        best = sorted(weights, key=lambda i: (-score[i], i))[:20]
        assert [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["qid"] == qid] == best
