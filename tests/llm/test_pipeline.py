"""The corpus pipeline stage by stage, with nulls, repeats and an empty table,
and the link ranks that decide about hosts."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from revora.llm.url_filter import DAMPING, host_scores
from tests.llm.conftest import SCHEMA, prose


@pytest.fixture(scope="module")
def folder(spark, scratch):
    bench = [(1, prose(500, 40)), (None, None)]
    spark.createDataFrame(bench, "item_id BIGINT, text STRING").write.parquet(f"{scratch}/pipeline/benchmark.parquet")
    return f"{scratch}/pipeline"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, folder, docs):
    shared = "\n".join(f"line {i} of a notice that many pages repeat word for word" for i in range(6))
    made = [(200 + i, f"{prose(600 + i, 90)}\n{shared}", "aa", "s", None) for i in range(3)]
    made += [(300, f"{prose(700, 60)} {prose(500, 40)}", "aa", "s", None)]  # holds a benchmark text
    line = prose(800, 120).replace("\n", " ")
    made += [(301, line, "aa", "s", None), (302, line.replace(".", " changed.", 1), "aa", "s", None)]
    table = docs.unionAll(spark.createDataFrame(made, SCHEMA))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.materialize(stage(spark, table, folder))
        assert table.columns == docs.columns
        kept[name] = {r["doc_id"]: r["text"] for r in table.collect()}
    assert None not in kept["language_id"].values() and "" not in kept["language_id"].values()
    assert [shared in kept["line_dedup"][200 + i] for i in range(3)] == [True, False, False]
    assert 3 in kept["line_dedup"] and 40 not in kept["line_dedup"]  # a copy of document 3
    assert set(kept["line_dedup"]) - set(kept["near_dedup"]) == {302}
    assert set(kept["near_dedup"]) - set(kept["decontamination"]) == {300}
    assert {*range(40), 200, 201, 202} <= set(kept["decontamination"])
    packed = corpus_pipeline.STAGES[-1][1](spark, table, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(kept["decontamination"])


def test_stages_take_an_empty_table(spark, folder, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).count() == 0


def test_trust_reaches_distant_hosts(spark):
    """Against solving the rank equations for a long chain of hosts."""
    n = 14
    links = [(f"h{i}", f"h{i + 1}", 1.0) for i in range(n - 1)] + [("h3", "h0", 2.0)]
    hosts = [(f"h{i}", 1, int(i == 0), int(i == n - 1)) for i in range(n)]
    scores = host_scores(
        spark.createDataFrame(hosts, "host STRING, pages BIGINT, allowed BIGINT, blocked BIGINT"),
        spark.createDataFrame(links, "src STRING, dst STRING, weight DOUBLE"),
    )
    weights = np.zeros((n, n))
    for a, b, w in links:
        weights[int(a[1:]), int(b[1:])] = w

    def ranks(matrix, seeds):
        return np.linalg.solve(np.eye(n) - DAMPING * (matrix / np.maximum(matrix.sum(1, keepdims=True), 1e-9)).T, seeds)

    seed = np.eye(n)
    expected = ranks(weights.T, seed[-1]) / ranks(weights.T, np.ones(n)) - ranks(weights, seed[0]) / ranks(weights, np.ones(n))
    got = {r["host"]: r["score"] for r in scores.collect()}
    assert np.allclose([got[f"h{i}"] for i in range(n)], expected, atol=0.005)
    assert got["h9"] != 0
