"""Search jobs: index builds, FAQ lookup, similar products and batch kNN."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.vectors import MODEL_ID, TIE_MARGIN, cosine, round_score, with_token_vector
from revora.operators import reviews as R
from revora.operators import search as S
from revora.operators.linking import link_products
from revora.operators.ordering import global_row_number
from revora.operators.support import CLEAN_CHAT_TURNS_SQL, clean_turns
from revora.plans.reviews import CLEAN_REVIEWS_SQL, LINK_PRODUCT_MENTIONS_SQL, REVIEW_SENTIMENT_SQL
from revora.sources.tables import materialize, read_table, result_path, write_table

DEFAULT_QUESTION = "Qual o prazo de devolução?"
SIMILAR_FIRST_K = 10
SIMILAR_BAND = (0.003, 0.99)
SIMILAR_FINAL_K = 3


# ------------------------------------------------------------------ indexes

def faq_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """FAQ index rows (id, question, answer, text_hash, model_id, vector), not written."""
    faq = read_table(spark, base_dir, "faq_entries")
    return S.build_index(faq, "id", "question", ["id", "question", "answer"])


def product_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog index rows (id, product, description, text_hash, model_id, vector), not written."""
    catalog = read_table(spark, base_dir, "catalog_products")
    return S.build_index(catalog, "id", "description", ["id", "product", "description"])


def build_faq_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the key, then write the FAQ index (vectors included) as ``faq_index``."""
    S.check_unique_key(read_table(spark, base_dir, "faq_entries"), "id")
    written = write_table(faq_index(spark, base_dir), result_path(spark, "faq_index", out_dir))
    return written.select("id", "question", "answer", "text_hash", "model_id")


def build_product_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the key, then write the catalog index as ``product_index``."""
    S.check_unique_key(read_table(spark, base_dir, "catalog_products"), "id")
    written = write_table(product_index(spark, base_dir), result_path(spark, "product_index", out_dir))
    return written.select("id", "product", "description", "text_hash", "model_id")


# ------------------------------------------------------------- single query

def faq_lookup(spark: SparkSession, base_dir: str, pergunta: str | None = DEFAULT_QUESTION) -> DataFrame:
    """The one FAQ entry whose question best matches ``pergunta``."""
    return S.search_one(spark, faq_index(spark, base_dir), pergunta, ["question", "answer"], 1)


OF_FIRST_PRODUCT = "\0"  # stands for the description of the lowest catalog id


def similar_products(spark: SparkSession, base_dir: str, descricao: str | None = OF_FIRST_PRODUCT) -> DataFrame:
    """Top 10 by score, then the 0.003-0.99 band, then at most 3 rows.

    Without ``descricao`` the query text is the description of the lowest
    catalog id that has one; it is picked by Spark and searched through the
    batch path, never collected to the driver. A NULL gives no rows.
    """
    index = product_index(spark, base_dir)
    if descricao != OF_FIRST_PRODUCT:
        return S.search_one(spark, index, descricao, ["product", "description"], SIMILAR_FIRST_K,
                            SIMILAR_BAND, SIMILAR_FINAL_K)
    catalog = read_table(spark, base_dir, "catalog_products").where(F.col("description").isNotNull())
    first = catalog.agg(F.min("id").alias("query_id"), F.min_by("description", "id").alias("description"))
    found = similar_products_for(first.where(F.col("query_id").isNotNull()), index)
    return found.join(index.select("id", "product", "description"), "id").select(
        "id", "product", "description", "search_score"
    )


# ------------------------------------------------------------- many queries

def distinct_text_queries(df: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(queries with qid and vector, mapping text -> qid).

    Identical texts are scored once. The texts are stored with their qid, a
    plain row number, so no two texts can share one.
    """
    texts = df.select(F.col(text_col).alias("_qtext")).where(F.col("_qtext").isNotNull()).distinct()
    texts = materialize(texts.withColumn("qid", F.monotonically_increasing_id()))
    queries = with_token_vector(texts, "_qtext", "vector").select("qid", "vector")
    return queries, texts


def knn_by_text(df: DataFrame, text_col: str, index: DataFrame, k: int) -> DataFrame:
    """Rows of df joined to their k nearest index rows (qid dropped)."""
    # df feeds the distinct queries and the final join back to its rows.
    df = materialize(df)
    queries, mapping = distinct_text_queries(df, text_col)
    ranked = S.knn_join(queries, index.select("id", "vector"), k, query_count=mapping.count())
    return df.join(mapping, df[text_col] == mapping["_qtext"]).join(ranked, "qid").drop("_qtext", "qid")


def faq_lookup_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best FAQ entry for every user chat turn that has text."""
    turns = clean_turns(read_table(spark, base_dir, "chat_turns"))
    queries = turns.where((F.col("role") == "user") & F.col("text").isNotNull()).select("conv_id", "turn", "text")
    index = faq_index(spark, base_dir)
    best = knn_by_text(queries, "text", index, 1)
    return best.join(index.select("id", "question", "answer"), "id").select(
        "conv_id", "turn", "id", "question", "answer", "search_score"
    )


def similar_products_for(queries: DataFrame, index: DataFrame) -> DataFrame:
    """similar_products for a table of (query_id, description) rows:
    (query_id, id, search_score, rank) with at most 3 rows per query."""
    q = queries.withColumn("_qtext", F.col("description"))
    qv, mapping = distinct_text_queries(q, "_qtext")
    ranked = S.knn_join(qv, index.select("id", "vector"), SIMILAR_FIRST_K)
    banded = S.band_then_limit(ranked, *SIMILAR_BAND, SIMILAR_FINAL_K)
    keyed = q.join(mapping, "_qtext").select("query_id", "qid")
    return keyed.join(banded, "qid").select("query_id", "id", "search_score", F.col("rank").cast("int"))


def similar_products_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """similar_products for every catalog row that has a description."""
    index = product_index(spark, base_dir)
    queries = read_table(spark, base_dir, "catalog_products").where(F.col("description").isNotNull()).select(
        F.col("id").alias("query_id"), "description"
    )
    return similar_products_for(queries, index)


def _negative_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = R.clean_reviews_only(read_table(spark, base_dir, "product_reviews"), ("review_text",)).select(
        "review_id", "review_text"
    )
    return R.with_sentiment(clean).where(F.col("sentiment") == "negative")


def review_product_knn(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k catalog rows nearest to each negative review's text."""
    negatives = _negative_reviews(spark, base_dir).select("review_id", "review_text")
    nearest = knn_by_text(negatives, "review_text", product_index(spark, base_dir), k)
    return nearest.select("review_id", "id", "search_score", F.col("rank").cast("int"))


def recommend_alternatives_for_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three similar products for each negative review of a catalog product."""
    catalog = read_table(spark, base_dir, "catalog_products")
    negatives = R.with_product(_negative_reviews(spark, base_dir))
    linked = materialize(link_products(negatives, catalog).where(
        F.col("product_id").isNotNull() & F.col("description").isNotNull()
    ).select("review_id", "product_id", "description"))
    wanted = linked.select(F.col("product_id").alias("query_id"), "description").distinct()
    index = product_index(spark, base_dir)
    recs = similar_products_for(wanted, index)
    names = catalog.select(F.col("id").alias("recommended_id"), F.col("product").alias("recommended_product"))
    return (
        linked.join(recs, linked["product_id"] == recs["query_id"])
        .select("review_id", "product_id", F.col("id").alias("recommended_id"), "search_score", "rank")
        .join(names, "recommended_id")
        .select("review_id", "product_id", "recommended_id", "recommended_product", "search_score", "rank")
    )


def text_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine between each review and the description of the product it names."""
    clean = R.clean_reviews_only(read_table(spark, base_dir, "product_reviews"), ("review_text",)).select(
        "review_id", "review_text"
    )
    linked = link_products(R.with_product(clean), read_table(spark, base_dir, "catalog_products")).where(
        F.col("product_id").isNotNull()
    )
    rv = with_token_vector(linked, "review_text", "_rv")
    both = with_token_vector(rv, "description", "_dv")
    return both.select("review_id", "product_id", round_score(cosine("_rv", "_dv")).alias("similarity"))


def dense_vectors(vectors: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """(id, vector) with one float per vocabulary entry, from sparse vectors
    (row, id, vector), where ``row`` tells rows with the same id apart.

    ``vocabulary`` numbers the tokens from 1 to ``size`` as ``position``.
    """
    placed = (
        vectors.select("row", F.explode("vector").alias("t")).select("row", "t.token", "t.weight")
        .join(vocabulary, "token")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("position", "weight"))).alias("found"))
    )
    # Each weight follows the zeros since the position before it.
    before = F.concat(F.array(F.lit(0).cast("bigint")), F.col("found.position"))
    steps = F.arrays_zip(F.col("found.position").alias("at"), F.col("found.weight").alias("weight"),
                         F.slice(before, 1, F.size("found")).alias("last"))
    zero = F.lit(0.0).cast("float")
    filled = F.flatten(F.transform(steps, lambda s: F.concat(
        F.array_repeat(zero, (s["at"] - s["last"] - 1).cast("int")), F.array(s["weight"].cast("float")))))
    rest = F.array_repeat(zero, (F.lit(size) - F.element_at("found.position", -1)).cast("int"))
    dense = placed.select("row", F.concat(filled, rest).alias("vector"))
    return vectors.select("row", "id").join(dense, "row", "left").select(
        "id", F.coalesce("vector", F.array_repeat(zero, size)).alias("vector")
    )


def embed_texts(spark: SparkSession, base_dir: str, model: str = MODEL_ID) -> DataFrame:
    """Dense vectors of catalog descriptions under the token-count model.

    Every distinct token of the catalog is one dimension, in token order, so
    cosines equal the exact token-count cosine. ``model_id`` ends in a hash of
    those tokens: vectors with the same one can be compared.
    """
    if model != MODEL_ID:
        raise ValueError(f"unknown text model {model!r}")
    catalog = read_table(spark, base_dir, "catalog_products").where(F.col("description").isNotNull())
    vectors = materialize(with_token_vector(catalog.select("id", "description"), "description").select(
        F.monotonically_increasing_id().alias("row"), "id", "vector"))
    tokens = vectors.select(F.explode("vector.token").alias("token")).distinct()
    vocabulary = materialize(global_row_number(tokens, [F.asc("token")], "position"))
    known = vocabulary.agg(F.count("*").alias("size"), F.hex(F.bit_xor(F.xxhash64("token"))).alias("hash")).first()
    return dense_vectors(vectors, vocabulary, known["size"]).select(
        "id", F.lit(f"{MODEL_ID}+{known['size']}-{known['hash'] or 0}").alias("model_id"), "vector"
    )


# ------------------------------------------------------- approximate search

CLUSTER_DIM = 1024


def _hashed(df: DataFrame, text_col: str, dim: int = CLUSTER_DIM) -> DataFrame:
    """Add ``features`` (hashed token counts, for KMeans) and ``hvector``
    (the same counts as sparse (bucket, weight) arrays, for probing)."""
    A.ensure_registered(df.sparkSession)
    toks = df.withColumn("_toks", F.coalesce(F.expr(A.tokens_sql(A.norm_sql(f"`{text_col}`"))),
                                             F.array().cast("array<string>")))
    hashed = HashingTF(inputCol="_toks", outputCol="features", numFeatures=dim).transform(toks)
    dense = vector_to_array("features")
    sparse = F.filter(
        F.transform(dense, lambda x, i: F.struct(i.cast("string").alias("token"), x.alias("weight"))),
        lambda e: e["weight"] != 0,
    )
    return hashed.withColumn("hvector", sparse).drop("_toks")


def cluster_vectors(catalog: DataFrame, nlist: int, seed: int = 7) -> tuple[DataFrame, np.ndarray]:
    """KMeans cells of catalog descriptions: (id, cell) and the centroids.

    Spark ML's KMeans (cosine distance, k-means|| start) refines the cells
    iteratively over the distributed vectors; texts without tokens, which
    have no direction, go to cell 0. The centroids are a model of ``nlist``
    rows of ``CLUSTER_DIM`` weights.
    """
    hashed = _hashed(catalog.select("id", "description"), "description")
    nonzero = hashed.where(F.size("hvector") > 0)
    model = KMeans(k=nlist, distanceMeasure="cosine", seed=seed, maxIter=30,
                   featuresCol="features", predictionCol="cell").fit(nonzero)
    cells = model.transform(nonzero).select("id", "cell").unionByName(
        hashed.where(F.size("hvector") == 0).select("id", F.lit(0).alias("cell"))
    )
    return cells, np.array(model.clusterCenters())


def product_vector_clusters(spark: SparkSession, base_dir: str, nlist: int | None = None) -> DataFrame:
    """Cell of every catalog row, with the cosine to its cell's centroid."""
    catalog = read_table(spark, base_dir, "catalog_products")
    n = catalog.count()
    nlist = nlist or max(1, round(math.sqrt(n)))
    cells, centers = cluster_vectors(catalog, nlist)
    rows = [(i, [(str(j), float(c[j])) for j in np.flatnonzero(c)]) for i, c in enumerate(centers)]
    centroids = spark.createDataFrame(rows, "cell int, vector array<struct<token:string,weight:double>>")
    hashed = _hashed(catalog.select("id", "description"), "description").select("id", "hvector")
    joined = hashed.join(cells, "id").join(centroids.withColumnRenamed("vector", "_c"), "cell")
    norm = F.sqrt(F.aggregate("hvector", F.lit(0.0), lambda a, e: a + e["weight"] * e["weight"]))
    return joined.select(
        "id", "cell",
        round_score(F.try_divide(cosine("hvector", "_c"), norm)).alias("similarity_to_centroid"),
    )


def approx_knn_by_text(df: DataFrame, text_col: str, catalog: DataFrame, index: DataFrame, k: int,
                       nlist: int, nprobe: int) -> DataFrame:
    """Rows of df joined to their approximate k nearest index rows through the cells of the catalog."""
    # df feeds the distinct queries and the final join back to its rows.
    df = materialize(df)
    _, mapping = distinct_text_queries(df, text_col)
    cells, centers = cluster_vectors(catalog, nlist)
    points = _hashed(mapping, "_qtext").select("qid", "_qtext", vector_to_array("features").alias("point"))
    queries = with_token_vector(S.with_nearest_cells(points, "point", centers, nprobe), "_qtext", "vector")
    placed = materialize(index.select("id", "vector").join(cells, "id"))
    ranked = S.ivf_knn_join(queries, placed, k, mapping.count(), placed.count())
    return df.join(mapping, df[text_col] == mapping["_qtext"]).join(ranked, "qid").drop("_qtext", "qid")


def review_product_knn_approx(spark: SparkSession, base_dir: str, k: int = 5, nlist: int | None = None,
                              nprobe: int | None = None) -> DataFrame:
    """Inverted-file form of review_product_knn: each negative review is
    scored exactly against the catalog rows of its nearest cells only.
    With ``nprobe == nlist`` it returns exactly review_product_knn."""
    catalog = read_table(spark, base_dir, "catalog_products")
    n = catalog.count()
    nlist = nlist or max(1, round(math.sqrt(n)))
    # Default probe depth measured for recall >= 0.9 on this score (raw token
    # counts, where shared function words weigh heavily): a third of the cells.
    nprobe = min(nlist, nprobe or max(min(nlist, 3), math.ceil(nlist / 3)))
    negatives = _negative_reviews(spark, base_dir).select("review_id", "review_text")
    nearest = approx_knn_by_text(negatives, "review_text", catalog, product_index(spark, base_dir), k,
                                 nlist, nprobe)
    return nearest.select("review_id", "id", "search_score", F.col("rank").cast("int"))


# Reference SQL (DuckDB, tables registered as views under their names). The
# all-pairs products below are a statement of the result for checking only;
# the Spark jobs above never build pair lists.
def _token_counts_sql(source: str, key: str, text: str) -> str:
    return (
        f"SELECT k, tok, count(*) AS n FROM (SELECT {key} AS k, "
        f"unnest(regexp_extract_all(lower(nfc_normalize({text})), '[\\p{{L}}\\p{{N}}]+')) AS tok "
        f"FROM ({source})) GROUP BY ALL"
    )


def top_k_sql(queries: str, docs: str, k: int) -> str:
    """(qid, id, search_score, rank) over queries (qid, text) and docs (id, text)."""
    return f"""
WITH qc AS ({_token_counts_sql(queries, 'qid', 'text')}),
     dc AS ({_token_counts_sql(docs, 'id', 'text')}),
     qn AS (SELECT k, sqrt(sum(n * n)) AS norm FROM qc GROUP BY k),
     dn AS (SELECT k, sqrt(sum(n * n)) AS norm FROM dc GROUP BY k),
     dots AS (SELECT qc.k AS qid, dc.k AS id, sum(qc.n * dc.n) AS dot
              FROM qc JOIN dc ON qc.tok = dc.tok GROUP BY ALL),
     pairs AS (SELECT q.qid, d.id FROM (SELECT qid FROM ({queries})) q, (SELECT id FROM ({docs})) d),
     scored AS (
       SELECT p.qid, p.id,
              round(CASE WHEN qn.norm IS NULL OR dn.norm IS NULL THEN 0.0
                         ELSE coalesce(dots.dot, 0) / (qn.norm * dn.norm) END + {TIE_MARGIN}, 6) AS search_score
       FROM pairs p LEFT JOIN dots ON dots.qid = p.qid AND dots.id = p.id
       LEFT JOIN qn ON qn.k = p.qid LEFT JOIN dn ON dn.k = p.id)
SELECT qid, id, search_score,
       CAST(row_number() OVER (PARTITION BY qid ORDER BY search_score DESC, id) AS INTEGER) AS rank
FROM scored QUALIFY rank <= {k}
"""


REVIEW_PRODUCT_KNN_SQL = f"""
SELECT qid AS review_id, id, search_score, rank FROM ({top_k_sql(
    "SELECT c.review_id AS qid, c.review_text AS text FROM (" + CLEAN_REVIEWS_SQL + ") c "
    "JOIN (" + REVIEW_SENTIMENT_SQL + ") s ON s.review_id = c.review_id WHERE s.sentiment = 'negative'",
    "SELECT id, description AS text FROM catalog_products", 5)})
"""

SIMILAR_PRODUCTS_BATCH_SQL = f"""
SELECT query_id, id, search_score, CAST(rn AS INTEGER) AS rank
FROM (SELECT qid AS query_id, id, search_score,
             row_number() OVER (PARTITION BY qid ORDER BY search_score DESC, id) AS rn
      FROM ({top_k_sql("SELECT id AS qid, description AS text FROM catalog_products WHERE description IS NOT NULL",
                        "SELECT id, description AS text FROM catalog_products", 10)})
      WHERE search_score BETWEEN 0.003 AND 0.99)
WHERE rn <= 3
"""

FAQ_LOOKUP_BATCH_SQL = f"""
WITH turns AS ({CLEAN_CHAT_TURNS_SQL}),
     best AS ({top_k_sql(
         "SELECT conv_id * 1000000 + turn AS qid, text FROM (" + CLEAN_CHAT_TURNS_SQL + ") "
         "WHERE role = 'user' AND text IS NOT NULL",
         "SELECT id, question AS text FROM faq_entries", 1)})
SELECT t.conv_id, t.turn, f.id, f.question, f.answer, b.search_score
FROM turns t JOIN best b ON b.qid = t.conv_id * 1000000 + t.turn JOIN faq_entries f ON f.id = b.id
"""

TEXT_SIMILARITY_SQL = f"""
WITH linked AS (
  SELECT l.review_id, l.product_id, l.description, c.review_text
  FROM ({LINK_PRODUCT_MENTIONS_SQL}) l JOIN ({CLEAN_REVIEWS_SQL}) c ON c.review_id = l.review_id
  WHERE l.product_id IS NOT NULL),
     rc AS ({_token_counts_sql("SELECT * FROM linked", 'review_id', 'review_text')}),
     dc AS ({_token_counts_sql("SELECT DISTINCT product_id, description FROM linked", 'product_id', 'description')}),
     rn AS (SELECT k, sqrt(sum(n * n)) AS norm FROM rc GROUP BY k),
     dn AS (SELECT k, sqrt(sum(n * n)) AS norm FROM dc GROUP BY k),
     dots AS (SELECT l.review_id, sum(rc.n * dc.n) AS dot FROM linked l
              JOIN rc ON rc.k = l.review_id JOIN dc ON dc.k = l.product_id AND dc.tok = rc.tok GROUP BY ALL)
SELECT l.review_id, l.product_id,
       CASE WHEN l.description IS NULL THEN NULL
            WHEN rn.norm IS NULL OR dn.norm IS NULL THEN 0.0
            ELSE round(coalesce(d.dot, 0) / (rn.norm * dn.norm) + {TIE_MARGIN}, 6) END AS similarity
FROM linked l LEFT JOIN dots d ON d.review_id = l.review_id
LEFT JOIN rn ON rn.k = l.review_id LEFT JOIN dn ON dn.k = l.product_id
"""

BUILD_FAQ_INDEX_SQL = f"""
SELECT id, question, answer, sha256(question) AS text_hash, '{MODEL_ID}' AS model_id FROM faq_entries
"""

BUILD_PRODUCT_INDEX_SQL = f"""
SELECT id, product, description, sha256(description) AS text_hash, '{MODEL_ID}' AS model_id
FROM catalog_products
"""

FAQ_LOOKUP_SQL = f"""
SELECT f.id, f.question, f.answer, b.search_score
FROM ({top_k_sql("SELECT 1 AS qid, '" + DEFAULT_QUESTION + "' AS text",
                  "SELECT id, question AS text FROM faq_entries", 1)}) b
JOIN faq_entries f ON f.id = b.id
"""

SIMILAR_PRODUCTS_SQL = f"""
SELECT c.id, c.product, c.description, s.search_score
FROM ({SIMILAR_PRODUCTS_BATCH_SQL}) s JOIN catalog_products c ON c.id = s.id
WHERE s.query_id = (SELECT min(id) FROM catalog_products WHERE description IS NOT NULL)
"""

RECOMMEND_ALTERNATIVES_FOR_COMPLAINTS_SQL = f"""
WITH neg AS (
  SELECT l.review_id, l.product_id
  FROM ({LINK_PRODUCT_MENTIONS_SQL}) l JOIN ({REVIEW_SENTIMENT_SQL}) s ON s.review_id = l.review_id
  WHERE s.sentiment = 'negative' AND l.product_id IS NOT NULL AND l.description IS NOT NULL)
SELECT n.review_id, n.product_id, r.id AS recommended_id, c.product AS recommended_product, r.search_score, r.rank
FROM neg n JOIN ({SIMILAR_PRODUCTS_BATCH_SQL}) r ON r.query_id = n.product_id
JOIN catalog_products c ON c.id = r.id
"""
