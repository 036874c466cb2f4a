"""Model-route and text-generation jobs, and a classifier learned from labels."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.generation import SENTENCE_SPLIT, fix_grammar_text, translate_words, with_extractive_summary
from revora.functions.lexicon import DEFAULT_REASON_INSTRUCTION
from revora.functions.text import normalise_key, prompt_concat, strip_ws
from revora.operators import inference as I
from revora.operators import reviews as R
from revora.operators.ordering import top_k_per_group
from revora.operators.spelling import correct_spelling, misspelt_words
from revora.plans.catalog import key_sql
from revora.plans.reviews import ANALYSED_SQL, _CLEAN_REVIEWS_SQL
from revora.sources.tables import materialize, read_table

SENTIMENT_INSTRUCTIONS = (
    "Classifique o sentimento da avaliação como positive, negative ou neutral. Avaliação: ",
    "Qual o sentimento (positive, negative, neutral) desta avaliação? Avaliação: ",
)


def _clean(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("review_text",)) -> DataFrame:
    """Clean reviews carrying only the named columns (pruned at the scan)."""
    return R.clean_reviews_only(read_table(spark, base_dir, "product_reviews"), columns)


def prompt_model_query(spark: SparkSession, base_dir: str, model: str = "keyword-reasons/v1",
                       instruction: str = DEFAULT_REASON_INSTRUCTION) -> DataFrame:
    """Every clean review's prompt answered by a named model, with error,
    token use and latency per row."""
    prompts = _clean(spark, base_dir).select(
        "review_id", prompt_concat(instruction, "review_text").alias("prompt")
    )
    answered = I.query_model(prompts, "prompt", model)
    return answered.select("review_id", "model", "prompt", "answer", "error", "prompt_tokens",
                           "answer_tokens", "latency_ms")


def compare_models(spark: SparkSession, base_dir: str,
                   models: tuple[str, ...] = ("lexicon-sentiment/v1", "echo/v1"),
                   instructions: tuple[str, ...] = SENTIMENT_INSTRUCTIONS) -> DataFrame:
    """Each model and instruction on the same clean reviews: agreement with
    the rule-based sentiment, errors, latency, tokens and estimated cost."""
    reviews = R.with_sentiment(_clean(spark, base_dir).select("review_id", "review_text"))
    return I.compare(reviews, "review_text", "sentiment", models, instructions)


def model_answers_by_review(spark: SparkSession, base_dir: str,
                            models: tuple[str, ...] = ("lexicon-sentiment/v1", "echo/v1"),
                            instructions: tuple[str, ...] = SENTIMENT_INSTRUCTIONS) -> DataFrame:
    """The models' answers side by side for each clean review and instruction,
    with the sentiments that human annotators gave the review."""
    prompts = F.explode(F.array(*[F.lit(i) for i in dict.fromkeys(instructions)]))
    asked = materialize(_clean(spark, base_dir).select("review_id", "review_text", prompts.alias("prompt")).select(
        "review_id", "prompt", F.concat("prompt", "review_text").alias("full_prompt")
    ))
    answers = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lower(F.trim(f"answer_{at}")).alias("answer"))
        for at, model in enumerate(models)
    ])
    side_by_side = I.query_model(asked, "full_prompt", models).select("review_id", "prompt", answers.alias("answers"))
    labels = read_table(spark, base_dir, "review_labels").groupBy("review_id").agg(
        F.array_sort(F.collect_set("sentiment")).alias("labels")
    )
    first = F.col("answers")[0]["answer"]
    return side_by_side.join(labels, "review_id", "left").select(
        "review_id", "prompt", "answers",
        F.forall("answers", lambda g: F.coalesce(g["answer"] == first, F.lit(False))).alias("all_agree"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
    )


def sentiment_classifier(spark: SparkSession, base_dir: str, holdout_modulus: int = 5) -> DataFrame:
    """Sentiment learned from human labels, predicted for every clean review.

    Features are the review's tokens, its token bigrams and the rule-based
    verdict as an extra token, hashed into a fixed-size vector. A
    multinomial Naive Bayes model is trained on every label row except the
    held-out reviews (review_id modulo ``holdout_modulus`` equal to 0): one
    aggregation pass over the labels, so training cost stays linear at scale.
    """
    A.ensure_registered(spark)
    clean = R.with_sentiment(_clean(spark, base_dir).select("review_id", "review_text"))
    feats = clean.select(
        "review_id",
        F.concat(
            F.expr(A.tokens_sql(A.norm_sql("review_text"))),
            F.array(F.concat(F.lit("__rule_"), F.coalesce("sentiment", F.lit("none")))),
        ).alias("tokens"),
    )
    # The features feed both training and scoring: storing them keeps the
    # text rules from running twice.
    feats = materialize(feats)
    labels = read_table(spark, base_dir, "review_labels").select("review_id", F.col("sentiment").alias("label"))
    train = feats.join(labels, "review_id").where(F.pmod("review_id", F.lit(holdout_modulus)) != 0)
    train = materialize(train)
    pipeline = Pipeline(stages=[
        NGram(n=2, inputCol="tokens", outputCol="bigrams"),
        HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=1 << 14),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=1 << 14),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features"),
        StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial"),
    ])
    model = pipeline.fit(train)
    indexer = model.stages[-2]
    scored = model.transform(feats.withColumn("label", F.lit("neutral")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).select("review_id", "predicted")


def summarize_reviews(spark: SparkSession, base_dir: str, min_chars: int = 200,
                      max_sentences: int = 2) -> DataFrame:
    """Extractive summary of every clean review longer than ``min_chars``."""
    long = _clean(spark, base_dir).where(F.length("review_text") > min_chars).select("review_id", "review_text")
    summarised = with_extractive_summary(long, "review_text", "summary", max_sentences)
    return summarised.select("review_id", F.length("review_text").alias("chars"), "summary")


def translate_reviews(spark: SparkSession, base_dir: str, target: str = "en") -> DataFrame:
    """Clean reviews translated word for word into English with the glossary."""
    if target != "en":
        raise ValueError("only Portuguese to English ('en') is available offline")
    clean = _clean(spark, base_dir).select("review_id", "review_text")
    return clean.select("review_id", F.lit(target).alias("language"),
                        translate_words(F.expr(A.nfc_sql("review_text"))).alias("translated_text"))


def fix_grammar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean reviews with misspelt words, spacing, repeated words, sentence capitals and the final stop corrected."""
    clean = materialize(_clean(spark, base_dir).select("review_id", "review_text"))
    spelt = correct_spelling(clean, "review_id", "review_text", misspelt_words(clean, "review_text"))
    return spelt.select("review_id", fix_grammar_text(F.col("review_text")).alias("corrected_text"))


def generate_text(spark: SparkSession, base_dir: str, model: str = "template-reply/v1") -> DataFrame:
    """A generated reply per negative clean review, from an instruction that
    names the customer, the product and the problems."""
    clean = _clean(spark, base_dir, ("customer_id", "review_text")).select("review_id", "customer_id", "review_text")
    analysed = R.with_analysis(clean).where(F.col("sentiment") == "negative")
    shoppers = read_table(spark, base_dir, "shoppers").select("customer_id", strip_ws("first_name").alias("first_name"))
    rows = analysed.join(shoppers, "customer_id", "left")
    instruction = F.concat(
        F.lit("Escreva uma resposta cordial para "), F.coalesce("first_name", F.lit("o cliente")),
        F.lit(" sobre o produto "), F.coalesce("product", F.lit("comprado")),
        F.lit(" com problemas em: "), F.array_join("reasons", ", "), F.lit("."),
    )
    prompted = rows.select("review_id", instruction.alias("instruction"))
    answered = I.query_model(prompted, "instruction", model)
    return answered.select("review_id", "instruction", "model", F.col("answer").alias("generated_text"), "error")


def product_summaries_by_sentence(spark: SparkSession, base_dir: str, per_product: int = 3) -> DataFrame:
    """Summary of all reviews of a product: the sentences (normalised) that
    the most reviews of that product contain, most frequent first.

    Sentences are counted per (product, sentence) with map-side partial
    aggregation, so a product with a third of all reviews is still spread
    over its many sentence keys; only the top rows per product are kept.
    """
    analysed = R.with_product(_clean(spark, base_dir).select("review_id", "review_text"))
    sentences = analysed.where(F.col("product").isNotNull()).select(
        "review_id", "product",
        F.explode(F.array_distinct(F.split(F.trim("review_text"), SENTENCE_SPLIT))).alias("sentence"),
    )
    keyed = sentences.withColumn("_key", normalise_key("sentence")).where(F.col("_key").rlike(r"[\p{L}\p{N}]"))
    counts = keyed.groupBy("product", "_key").agg(
        F.countDistinct("review_id").alias("reviews"), F.min("sentence").alias("sentence")
    )
    top = top_k_per_group(counts, ["product"], [F.desc("reviews"), F.asc("_key")], per_product)
    return top.select("product", F.col("rank").cast("int").alias("rank"), "sentence", "reviews")


# Reference SQL (DuckDB, tables registered as views under their names). RE2
# has no look-behind: sentence ends are first marked with a separator
# character, then the text is split on it.
PRODUCT_SUMMARIES_BY_SENTENCE_SQL = f"""
WITH a AS ({ANALYSED_SQL}),
c AS ({_CLEAN_REVIEWS_SQL}),
s AS (
  SELECT a.review_id, a.product,
         unnest(list_distinct(string_split(
           regexp_replace(regexp_replace(trim(c.review_text), '([.!?])[ \\t\\n\\x0B\\f\\r]+', '\\1' || chr(1), 'g'),
                          '[\\r\\n]+', chr(1), 'g'), chr(1)))) AS sentence
  FROM a JOIN c ON c.review_id = a.review_id WHERE a.product IS NOT NULL),
k AS (SELECT review_id, product, sentence, {key_sql('sentence')} AS key FROM s),
counted AS (
  SELECT product, key, count(DISTINCT review_id) AS reviews, min(sentence) AS sentence
  FROM k WHERE regexp_matches(key, '[\\p{{L}}\\p{{N}}]') GROUP BY product, key)
SELECT product, CAST(rn AS INTEGER) AS rank, sentence, reviews
FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY reviews DESC, key) AS rn FROM counted)
WHERE rn <= 3
"""
