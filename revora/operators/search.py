"""Vector indexes and exact nearest-neighbour search.

An index is a table of the source rows plus ``text_hash``, ``model_id`` and
the sparse token vector of the indexed text (see
:mod:`revora.functions.vectors`). Scores are cosines rounded to 6 decimals;
ranking is by score descending, then id ascending, so results are total and
deterministic.

Two search shapes:

* ``search_one_sql`` - one query text against an index, as SQL. The query's
  token weights are computed once, in a one-row derived table attached to
  the index scan (a broadcast of that single row); one linear scan then
  scores every index row and ``ORDER BY ... LIMIT`` keeps the best (a
  per-partition top-k merged after a single-partition exchange of k rows).
* ``knn_join`` - a table of queries against an index. Queries are hashed into
  parts and index rows into blocks; each (part, block) pair is one cogroup
  whose size is bounded by the block sizes, scored by small matrix products in
  NumPy, keeping the block's top k per query. The per-block
  winners (at most blocks x k per query) are merged with a window top-k. No
  side is collected or broadcast, and no pair list is ever materialised.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.unicode import compose_sql
from revora.functions.vectors import MODEL_ID, TIE_MARGIN, with_token_vector
from revora.operators.ordering import top_k_per_group
from revora.sources.tables import materialize


class DuplicateKeyError(ValueError):
    pass


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail when the key has a NULL or a repeated value (one aggregate job)."""
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col(key).isNull()).alias("nulls"),
        F.count_if(F.col("_n") > 1).alias("repeated"),
    ).first()
    if stats["nulls"] or stats["repeated"]:
        raise DuplicateKeyError(
            f"key {key!r} has {stats['nulls']} NULL and {stats['repeated']} repeated values"
        )


def build_index(df: DataFrame, key: str, text_col: str, columns: Sequence[str] | None = None,
                model_id: str = MODEL_ID) -> DataFrame:
    """Index rows: the chosen columns (all when empty), text_hash, model_id and
    the text's vector (an empty vector for NULL or token-less text)."""
    keep = list(columns) if columns else list(df.columns)
    if key not in keep:
        keep.insert(0, key)
    vec = with_token_vector(df.select(*keep), text_col, "vector")
    return vec.select(
        *keep,
        F.sha2(F.col(text_col), 256).alias("text_hash"),
        F.lit(model_id).alias("model_id"),
        F.coalesce("vector", F.array().cast("array<struct<token:string,weight:double>>")).alias("vector"),
    )


# ------------------------------------------------------------- one query (SQL)

def query_weights_sql(param: str) -> str:
    """One-row query: the map token -> count / norm of one query text, as qw.

    Deterministic and without a scalar subquery, so that a SQL function can pass
    its parameter in, be it a literal or a column.
    """
    tokens = f"SELECT {A.tokens_sql(f'lower({compose_sql(param)})')} AS toks"
    counts = "transform(array_distinct(toks), qt -> CAST(size(filter(toks, qy -> qy = qt)) AS DOUBLE))"
    norm = "sqrt(aggregate(counts, CAST(0 AS DOUBLE), (qa, qx) -> qa + qx * qx))"
    return (
        f"SELECT map_from_arrays(array_distinct(toks), transform(counts, qc -> qc / {norm})) AS qw "
        f"FROM (SELECT toks, {counts} AS counts FROM ({tokens}))"
    )


def score_expr_sql(vector: str, weights: str) -> str:
    return (
        f"round(coalesce(aggregate({vector}, CAST(0 AS DOUBLE), (acc, t) -> acc + "
        f"coalesce(try_element_at({weights}, t.token), CAST(0 AS DOUBLE)) * t.weight), 0) + {TIE_MARGIN!r}D, 6)"
    )


def search_one_sql(index: str, param: str, columns: Sequence[str], k: int,
                   band: tuple[float, float] | None = None, final_k: int | None = None,
                   out_names: Sequence[str] | None = None) -> str:
    """SQL text: the k index rows most similar to the text ``param``.

    With ``band``, the first k are then filtered to the score band and at
    most ``final_k`` kept, in the same order. A NULL query gives no rows.
    """
    names = list(out_names) if out_names else list(columns)
    select_cols = ", ".join(f"i.{c} AS {n}" for c, n in zip(columns, names))
    inner = (
        f"SELECT i.id AS id, {select_cols}, {score_expr_sql('i.vector', 'w.qw')} AS search_score "
        f"FROM {index} i, ({query_weights_sql(param)}) w "
        f"WHERE ({param}) IS NOT NULL "
        f"ORDER BY search_score DESC, id ASC LIMIT {int(k)}"
    )
    out_cols = ", ".join(["id", *names, "search_score"])
    if band is None:
        return f"SELECT {out_cols} FROM ({inner})"
    lo, hi = band
    return (
        f"SELECT {out_cols} FROM ({inner}) WHERE search_score BETWEEN {lo!r} AND {hi!r} "
        f"ORDER BY search_score DESC, id ASC LIMIT {int(final_k or k)}"
    )


def search_one(spark: SparkSession, index: DataFrame, query: str | None, columns: Sequence[str], k: int,
               band: tuple[float, float] | None = None, final_k: int | None = None) -> DataFrame:
    """DataFrame form of :func:`search_one_sql` for a Python string query."""
    view = f"_revora_index_{uuid.uuid4().hex[:12]}"
    index.createOrReplaceTempView(view)
    if query is None:
        return spark.sql(search_one_sql(view, "CAST(NULL AS STRING)", columns, k, band, final_k))
    sql = search_one_sql(view, ":q", columns, k, band, final_k)
    return spark.sql(sql, args={"q": query})


# --------------------------------------------------------- many queries (kNN)

KNN_SCHEMA = "qid bigint, id bigint, search_score double"
SHARED = 1e-3       # a token that more pairs share gets a column of the matrices; the others are added one by one
QUERY_CHUNK = 2048  # queries of one matrix product
INDEX_CHUNK = 128   # index rows of one matrix product; a product should stay in the processor's cache
LAST = (1 << 32) - 1
NONE = -(1 << 62)


def _entries(vectors: pa.Table, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, token number and weight of every known token, by row."""
    tokens = vectors.column("tokens").combine_chunks()
    row = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
    col = pc.fill_null(pc.index_in(tokens.flatten(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    weight = vectors.column("weights").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    known = col >= 0
    return row[known], col[known].astype(np.int64), weight[known]


def _dense(row: np.ndarray, col: np.ndarray, weight: np.ndarray, rows: int, columns: int) -> np.ndarray:
    return np.bincount(row * columns + col, weight, rows * columns).reshape(rows, columns)


def _block_top_k(k: int):
    """Cogroup kernel: exact scores of one query part against one index block.

    Frequent tokens are multiplied as dense matrices and rare ones looked up.
    A result is one integer, the rounded score before the row's place in id
    order, so that the largest k are the best with ties going to the lowest id.
    With cells, a query only meets the rows of the cells it names.

    Single precision first tells which queries may gain from a piece of the
    block. Only their scores are then computed in double precision.
    """

    def score(_key, q: pa.Table, d: pa.Table) -> pa.Table:
        by_cell = "cell" in d.column_names
        # Places follow the ids, nulls first.
        d = d.take(pc.sort_indices(d, [("id", "ascending")], null_placement="at_start"))
        place = np.arange(len(d))
        if by_cell:
            cells = d.column("cell").to_numpy()
            place = np.argsort(cells, kind="stable")
            cells, d = cells[place], d.take(place)
        vocabulary = pc.unique(d.column("tokens").combine_chunks().flatten())
        d_row, d_col, d_w = _entries(d, vocabulary)
        q_row, q_col, q_w = _entries(q, vocabulary)
        size = len(vocabulary)
        shared = np.bincount(d_col, minlength=size) * np.bincount(q_col, minlength=size) / max(len(d) * len(q), 1)
        frequent = shared > SHARED
        width = int(frequent.sum())
        column = np.cumsum(frequent) - 1
        own = frequent[d_col]
        matrix = _dense(d_row[own], column[d_col[own]], d_w[own], len(d), width)
        single = matrix.astype(np.float32)
        # Each shared token of a pair adds at most one rounding, and no score exceeds 1.
        rounding = (np.bincount(d_row, minlength=1).max() + 4) * float(np.finfo(np.float32).eps)
        d_row, d_col, d_w = d_row[~own], d_col[~own], d_w[~own]
        edges = np.r_[0, np.flatnonzero(np.diff(cells)) + 1, len(d)] if by_cell else np.array([0, len(d)])
        pieces = [(x, min(x + INDEX_CHUNK, b)) for a, b in zip(edges, edges[1:]) for x in range(a, b, INDEX_CHUNK)]
        found = np.full((len(q), k), NONE)

        for start in range(0, len(q), QUERY_CHUNK):
            best = found[start : start + QUERY_CHUNK]
            a, b = np.searchsorted(q_row, [start, start + len(best)])
            row, col, weight = q_row[a:b] - start, q_col[a:b], q_w[a:b]
            own = frequent[col]
            queries = _dense(row[own], column[col[own]], weight[own], len(best), width)
            rough = queries.astype(np.float32, order="F")
            by_token = np.flatnonzero(~own)[np.argsort(col[~own], kind="stable")]
            row, weight = row[by_token], weight[by_token]
            after = np.cumsum(np.bincount(col[by_token], minlength=size))
            met = np.arange(len(best))
            if by_cell:
                wanted = q.column("cells").slice(start, len(best)).combine_chunks()
                asked = wanted.flatten().to_numpy()
                asking = np.repeat(met, pc.list_value_length(wanted).to_numpy())[np.argsort(asked, kind="stable")]
                asked = np.sort(asked)
            for a, b in pieces:
                if by_cell:
                    met = asking[slice(*np.searchsorted(asked, [cells[a], cells[a] + 1]))]
                    if not len(met):
                        continue
                scores = single[a:b] @ (rough[met] if by_cell else rough).T
                of, by, product = _rare_products(a, b, (d_row, d_col, d_w), (row, weight, after), met, len(best))
                np.add.at(scores, (of, by), product.astype(np.float32))
                # The lowest rounded score with which the piece's first row would still enter.
                least = ((best[met, 0] - (LAST - place[a])) >> 32) + 1
                better = np.flatnonzero(scores.max(axis=0) >= (least - 0.5) / 1e6 - 2 * TIE_MARGIN - rounding)
                if len(better):
                    scores = queries[met[better]] @ matrix[a:b].T
                    at = np.full(len(met), -1)
                    at[better] = np.arange(len(better))
                    at = at[by]
                    np.add.at(scores, (at[at >= 0], of[at >= 0]), product[at >= 0])
                    rounded = np.floor((scores + TIE_MARGIN) * 1e6 + 0.5).astype(np.int64)
                    keys = (rounded << 32) + (LAST - place[a:b])
                    if b - a > k:
                        keys = np.partition(keys, b - a - k, axis=1)[:, -k:]
                    better = met[better]
                    best[better] = np.sort(np.concatenate([best[better], keys], axis=1), axis=1)[:, -k:]

        query, rank = np.nonzero(found > NONE)
        keys = found[query, rank]
        at = np.empty(len(d), np.int64)
        at[place] = np.arange(len(d))
        return pa.table({"qid": q.column("qid").take(query), "id": d.column("id").take(at[LAST - (keys & LAST)]),
                         "search_score": (keys >> 32) / 1e6})

    return score


def _rare_products(a: int, b: int, rows: tuple, queries: tuple, met: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """What the rare tokens of the index rows a to b give to their scores:
    the row after a, the place in ``met`` and the product of weights."""
    (d_row, d_col, d_w), (q_row, q_w, after) = rows, queries
    part = slice(*np.searchsorted(d_row, [a, b]))
    token = d_col[part]
    first = np.where(token > 0, after[token - 1], 0)
    times = after[token] - first
    entry = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
    row, column, product = np.repeat(d_row[part] - a, times), q_row[entry], np.repeat(d_w[part], times) * q_w[entry]
    if len(met) < size:
        place = np.full(size, -1)
        place[met] = np.arange(len(met))
        column = place[column]
        row, column, product = row[column >= 0], column[column >= 0], product[column >= 0]
    return row, column, product


def _vector_arrays(df: DataFrame, key: str) -> DataFrame:
    empty_t, empty_w = F.array().cast("array<string>"), F.array().cast("array<double>")
    return df.select(
        key, *[c for c in df.columns if c not in (key, "vector")],
        F.coalesce(F.col("vector.token"), empty_t).alias("tokens"),
        F.coalesce(F.col("vector.weight"), empty_w).alias("weights"),
    )


def blocked_top_k(queries: DataFrame, index: DataFrame, k: int, query_count: int, index_count: int,
                  query_block_rows: int, index_block_rows: int) -> DataFrame:
    """Score every query part against every index block, keep the k best per
    query and block, then merge to the k best per query.

    Each query is copied once per index block and each index row once per
    query part, so large parts keep the shuffle small. A small query table is
    split further, for every core to have work.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(query_count / query_block_rows), min(math.ceil(query_count / QUERY_CHUNK), 2 * cores))
    blocks = max(1, math.ceil(index_count / index_block_rows))
    # Group keys must have one type on both sides: the two sides are hash
    # partitioned independently, and INT and BIGINT values hash differently.
    q = _vector_arrays(queries, "qid").withColumn("qp", F.pmod(F.xxhash64("qid"), F.lit(parts)).cast("int")).withColumn(
        "ib", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    d = _vector_arrays(index, "id").withColumn("ib", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "qp", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    cand = q.groupBy("qp", "ib").cogroup(d.groupBy("qp", "ib")).applyInArrow(_block_top_k(k), KNN_SCHEMA)
    return top_k_per_group(cand, ["qid"], [F.desc("search_score"), F.asc("id")], k)


def knn_join(queries: DataFrame, index: DataFrame, k: int, query_block_rows: int = 65_536,
             index_block_rows: int = 65_536, query_count: int | None = None,
             index_count: int | None = None) -> DataFrame:
    """Exact top-k index rows per query: (qid, id, search_score, rank).

    ``queries`` has ``qid`` and ``vector``; ``index`` has ``id`` and ``vector``.
    Every query gets min(k, index rows) rows, zero scores included, ties going
    to the lowest id.
    """
    # Both sides are stored before counting so the count does not run
    # their upstream plans a second time.
    if query_count is None:
        queries = materialize(queries)
        query_count = queries.count()
    if index_count is None:
        index = materialize(index)
        index_count = index.count()
    return blocked_top_k(queries.select("qid", "vector"), index.select("id", "vector"), k, query_count, index_count,
                         query_block_rows, index_block_rows)


def with_nearest_cells(df: DataFrame, features: str, centers: np.ndarray, nprobe: int) -> DataFrame:
    """Replace the array column ``features`` by ``cells``, the numbers of the
    ``nprobe`` centers with the highest dot product, ties going to the lowest."""
    at = df.columns.index(features)
    names = [c for c in df.columns if c != features]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_CHUNK):
                part = batch.slice(start, QUERY_CHUNK)
                points = part.column(at).flatten().to_numpy().reshape(len(part), -1)
                scores = np.round(points @ centers.T, 6)
                cells = np.argsort(-scores, axis=1, kind="stable")[:, :nprobe].astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1])
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), lists.cast(pa.list_(pa.int32()))],
                                                 [*names, "cells"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != features]
    return df.mapInArrow(probe, ", ".join([*fields, "cells array<int>"]))


def ivf_knn_join(queries: DataFrame, index: DataFrame, k: int, query_count: int, index_count: int,
                 query_block_rows: int = 65_536, index_block_rows: int = 65_536) -> DataFrame:
    """Approximate top-k: each query is scored exactly against the index rows
    of its own cells only.

    ``queries`` has ``qid``, ``vector`` and ``cells`` (see
    :func:`with_nearest_cells`); ``index`` has ``id``, ``vector`` and ``cell``.
    A query travels with the list of its cells, not once per cell. Scores are
    exact cosines of the original vectors.
    """
    return blocked_top_k(queries.select("qid", "vector", "cells"), index.select("id", "vector", "cell"), k, query_count,
                         index_count, query_block_rows, index_block_rows)


def band_then_limit(ranked: DataFrame, lo: float, hi: float, final_k: int) -> DataFrame:
    """Filter already-ranked rows to a score band and re-rank 1..final_k."""
    kept = ranked.where(F.col("search_score").between(lo, hi))
    return top_k_per_group(kept.drop("rank"), ["qid"], [F.desc("search_score"), F.asc("id")], final_k)
