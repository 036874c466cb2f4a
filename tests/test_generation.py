"""Text rewriting and generated replies on sentences made up for the tests and
on whole review tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from revora.functions.generation import fix_grammar_text, with_extractive_summary
from revora.operators import inference as I
from revora.plans import models, reviews


def test_grammar(spark):
    cases = {
        "olá ,tudo bem ? o  o produto chegou": "Olá, tudo bem? O produto chegou.",
        "não o recomendo!": "Não o recomendo!",
        "é é bom": "É bom.",
        "": "",
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r["t"]: r["fixed"] for r in df.select("t", fix_grammar_text(F.col("t")).alias("fixed")).collect()} == cases


def test_summary_keeps_the_sentences_with_repeated_words(spark):
    text = "A bateria dura pouco. Gostei da cor. A bateria descarrega e a bateria esquenta. Chegou ontem."
    df = spark.createDataFrame([(text,), (None,)], "t string")
    assert [r["summary"] for r in with_extractive_summary(df, "t").collect()] == [
        "A bateria dura pouco. A bateria descarrega e a bateria esquenta.", None]


def test_models_are_compared_on_all_reviews(spark, odd):
    found = {(r["model"], r["instruction_id"]): r for r in models.compare_models(spark, odd).collect()}
    rules = {r["review_id"]: r["sentiment"] for r in reviews.review_sentiment(spark, odd).collect()}
    texts = {r["review_id"]: r["review_text"] for r in reviews.clean_reviews(spark, odd).collect()}
    assert len(found) == 4 and {r["rows"] for r in found.values()} == {len(texts)}
    said = I.lexicon_sentiment([": " + t for t in texts.values()])
    agreed = sum(a == rules[i] for a, i in zip(said, texts)) / len(texts)
    assert abs(found["lexicon-sentiment/v1", 1]["agreement"] - agreed) < 1e-9
    assert found["echo/v1", 0]["agreement"] == 0


def test_reviews_are_worked_out_once_for_all_models(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def label(_text):
        worked_out.add(1)
        return "positive"

    texts = spark.createDataFrame([(f"ótimo {i}",) for i in range(5)], "text string")
    labelled = texts.withColumn("label", F.udf(label)("text"))
    found = I.compare(labelled, "text", "label", ["lexicon-sentiment/v1", "echo/v1"], ["A: ", "B: "]).collect()
    assert [r["rows"] for r in found] == [5] * 4 and worked_out.value == 5


def test_tokens_are_words_and_marks():
    assert [I.count_tokens(t) for t in ("Olá, tudo bem?", "a_b  -\u00a0²", "", None)] == [5, 4, 0, 0]


def test_every_negative_review_gets_a_reply_about_its_product(spark, sf0001):
    negative = {r["review_id"]: r["analysis"]["product"] for r in reviews.analyze_review(spark, sf0001).collect()
                if r["analysis"]["sentiment"] == "negative"}
    replies = {r["review_id"]: r["generated_text"] for r in models.generate_text(spark, sf0001).collect()}
    assert replies.keys() == negative.keys() and replies
    assert all((negative[i] or "comprado") in text for i, text in replies.items())
