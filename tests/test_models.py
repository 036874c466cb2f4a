"""Learned sentiment, model route bookkeeping, and the analysis law."""

from __future__ import annotations

from pyspark.sql import functions as F

from revora.operators import inference as I
from revora.plans import models, reviews
from revora.sources.tables import read_table


def test_classifier_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    predicted = models.sentiment_classifier(spark, base)
    labels = read_table(spark, base, "review_labels")
    held = labels.where(F.pmod("review_id", F.lit(5)) == 0).join(predicted, "review_id")
    acc = held.select(F.avg((F.col("sentiment") == F.col("predicted")).cast("double"))).first()[0]
    assert held.count() > 100 and acc >= 0.85
    assert predicted.where(F.col("predicted").isNull()).count() == 0


def test_model_errors_are_kept_per_row_and_prompts_deduplicated(spark):
    calls = []

    def flaky(prompts):
        calls.append(len(prompts))
        if any("boom" in p for p in prompts):
            raise RuntimeError("backend failure")  # made-up failure for the test
        return [p.upper() for p in prompts]

    I.register_model("flaky-test/v1", flaky)
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "boom"), (4, None)], "id int, p string")
    out = {r["id"]: r for r in I.query_model(df.repartition(1), "p", "flaky-test/v1", retries=1, batch_rows=1).collect()}
    assert out[1]["answer"] == "A" and out[2]["answer"] == "A" and out[1]["error"] is None
    assert out[3]["answer"] is None and "backend failure" in out[3]["error"]
    assert out[4]["answer"] is None and out[4]["error"] is None


def test_several_models_answer_as_each_alone(spark):
    rows = spark.createDataFrame([(1, "Nota: boa"), (2, "Nota: boa"), (None, "Voto: ruim"), (4, None), (5, "")], "id int, p string")
    names = ("lexicon-sentiment/v1", "echo/v1", "lexicon-sentiment/v1")
    together = I.query_model(rows, "p", names)
    for at, name in enumerate(names):
        columns = ("answer", "error", "answer_tokens")
        alone = I.query_model(rows, "p", name).select("id", "p", "prompt_tokens", *columns).collect()
        found = together.select("id", "p", "prompt_tokens", *[f"{c}_{at}" for c in columns]).collect()
        assert sorted(map(tuple, found), key=str) == sorted(map(tuple, alone), key=str)


def test_prompts_move_once_for_all_models(spark, odd):
    plan = models.model_answers_by_review(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1 and "collect_list" not in plan


def test_analyze_review_fields_equal_single_queries(spark, odd):
    a = reviews.analyze_review(spark, odd).select(
        "review_id", "analysis.product", "analysis.sentiment", "analysis.reasons"
    )
    p = reviews.review_product_mentions(spark, odd).select("review_id", F.col("product").alias("p"))
    s = reviews.review_dissatisfaction_reasons(spark, odd).select(
        "review_id", F.col("sentiment").alias("s"), F.col("reasons").alias("r")
    )
    j = a.join(p, "review_id").join(s, "review_id")
    assert j.count() == a.count()
    bad = j.where(~F.col("product").eqNullSafe(F.col("p")) | ~F.col("sentiment").eqNullSafe(F.col("s"))
                  | ~F.col("reasons").eqNullSafe(F.col("r")))
    assert bad.count() == 0


def test_answers_side_by_side(spark, odd):
    def moody(prompts):
        if any("a" in p for p in prompts):
            raise RuntimeError("no answer")  # made-up failure for the test
        return ["x"] * len(prompts)

    I.register_model("moody-test/v1", moody)
    names = ("lexicon-sentiment/v1", "moody-test/v1", "lexicon-sentiment/v1")
    rows = models.model_answers_by_review(spark, odd, names, ("Nota: ", "Voto: ")).collect()
    texts = {r["review_id"]: r["review_text"] for r in reviews.clean_reviews(spark, odd).collect()}
    labels = {}
    for r in read_table(spark, odd, "review_labels").where("sentiment is not null").collect():
        labels.setdefault(r["review_id"], set()).add(r["sentiment"])
    assert sorted((r["review_id"], r["prompt"]) for r in rows) == [(i, p) for i in sorted(texts) for p in ("Nota: ", "Voto: ")]
    for r in rows:
        plain = I.lexicon_sentiment([r["prompt"] + texts[r["review_id"]]])[0]
        other = None if "a" in r["prompt"] + texts[r["review_id"]] else "x"
        assert [tuple(a) for a in r["answers"]] == list(zip(names, (plain, other, plain)))
        assert not r["all_agree"] and r["labels"] == sorted(labels.get(r["review_id"], ()))
    alone = models.model_answers_by_review(spark, odd, names[:1], ("Nota: ",))
    assert alone.where("not all_agree").count() == 0
