"""Rule-based review analysis, written once as Spark SQL expressions.

Each rule (sentiment, product mention, dissatisfaction reasons, topic) is a
builder that returns SQL expression text over an input expression. The same
text backs the DataFrame helpers (through ``F.expr``) and the SQL functions
registered by :func:`register_sql_functions`, so SQL callers and DataFrame
jobs can never disagree. All of it runs in the JVM, including the Unicode NFC
composition of texts that contain combining marks.
"""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakSet

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from revora.functions import lexicon as L

SENTIMENTS = ("positive", "negative", "neutral")
TOKEN_RE = r"[\p{L}\p{N}]+"
SENTENCE_BREAK_RE = r"[.!?\r\n]"
ANALYSIS_TYPE = "struct<product:string,sentiment:string,reasons:array<string>>"


# Unicode NFC composition runs in the JVM through ICU4J, which Spark ships
# for its collations: the static Normalizer.compose(String, boolean) is called
# with reflect(), so no row ever leaves the JVM and the expression can sit in
# persistent SQL functions. Only texts with a combining mark can change.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _quote_list(words: Sequence[str]) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def _raw(pattern: str) -> str:
    return "r'" + pattern + "'"


def nfc_sql(x: str) -> str:
    return (
        f"CASE WHEN ({x}) RLIKE {_raw(r'\p{M}')} "
        f"THEN reflect('{ICU_NORMALIZER}', 'compose', ({x}), false) ELSE ({x}) END"
    )


def norm_sql(x: str) -> str:
    """Lower-cased NFC text, the base of every token rule."""
    return f"lower({nfc_sql(x)})"


def tokens_sql(norm: str) -> str:
    return f"regexp_extract_all({norm}, {_raw(TOKEN_RE)}, 0)"


def polarity_sql(toks: str, v: str = "t") -> str:
    """Per token of an array: +1 / -1 for a positive / negative cue, 0 otherwise,
    flipped when a negator is among the preceding tokens."""
    # Each token is zipped with the tokens 1..window places before it, so the
    # lambda only reads its own struct and never re-evaluates the token array
    # per element. concat() keeps the zip's field names positional even when
    # the tokens are a named lambda variable.
    negs = _quote_list(L.NEGATORS)
    window = range(1, L.NEGATION_WINDOW + 1)
    shifted = ", ".join(
        f"slice(concat(array_repeat(CAST(NULL AS STRING), {k}), {toks}), 1, size({toks}))" for k in window
    )
    negated = " OR ".join(f"coalesce({v}.`{k}` IN ({negs}), false)" for k in window)
    return (
        f"transform(arrays_zip(concat({toks}), {shifted}), {v} -> "
        f"(CASE WHEN {v}.`0` IN ({_quote_list(L.POSITIVE_CUES)}) THEN 1 "
        f"WHEN {v}.`0` IN ({_quote_list(L.NEGATIVE_CUES)}) THEN -1 ELSE 0 END) * "
        f"(CASE WHEN {negated} THEN -1 ELSE 1 END))"
    )


def sentiment_from_norm_sql(norm: str) -> str:
    toks = tokens_sql(norm)
    balance = f"aggregate({polarity_sql(toks)}, 0, (acc, p) -> acc + p)"
    return (
        f"CASE WHEN ({norm}) IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN exists({toks}, nt -> nt IN ({_quote_list(L.NEUTRAL_CUES)})) THEN 'neutral' "
        f"WHEN {balance} > 0 THEN 'positive' "
        f"WHEN {balance} < 0 THEN 'negative' "
        f"ELSE 'neutral' END"
    )


def _category_alternation() -> str:
    names = []
    for pt, en in L.PRODUCT_CATEGORIES.items():
        names.extend((pt, *en))
    return "|".join(sorted(names, key=len, reverse=True))


# Category on whole words in any case, one space, then a code of 3-4 upper-case
# letters or digits that starts with a letter and is not followed by one.
PRODUCT_RE = (
    r"(?iu:(?<![\p{L}\p{N}])(" + _category_alternation() + r")) ([A-Z][A-Z0-9]{2,3})(?![\p{L}\p{N}])"
)


def _category_map_sql() -> str:
    pairs = []
    for pt, en in L.PRODUCT_CATEGORIES.items():
        for name in (pt, *en):
            pairs.append(f"'{name}', '{pt}'")
    return "map(" + ", ".join(pairs) + ")"


def product_from_nfc_sql(text_nfc: str) -> str:
    code = f"regexp_extract({text_nfc}, {_raw(PRODUCT_RE)}, 2)"
    category = f"lower(regexp_extract({text_nfc}, {_raw(PRODUCT_RE)}, 1))"
    return (
        f"CASE WHEN {code} <> '' THEN "
        f"concat(try_element_at({_category_map_sql()}, {category}), ' ', {code}) END"
    )


def mentions_from_nfc_sql(text_nfc: str) -> str:
    """All product mentions in order, spelled as by :func:`product_from_nfc_sql`."""
    category, code = (f"regexp_extract_all({text_nfc}, {_raw(PRODUCT_RE)}, {group})" for group in (1, 2))
    return (
        f"zip_with({category}, {code}, (mc, mk) -> "
        f"concat(try_element_at({_category_map_sql()}, lower(mc)), ' ', mk))"
    )


def mention_count_from_nfc_sql(text_nfc: str) -> str:
    return f"CAST(coalesce(regexp_count({text_nfc}, {_raw(PRODUCT_RE)}), 0) AS INT)"


def _aspect_map_sql() -> str:
    pairs = [f"'{w}', '{a}'" for a, words in L.ASPECT_WORDS.items() for w in words]
    return "map(" + ", ".join(pairs) + ")"


def negative_aspects_from_norm_sql(norm: str) -> str:
    sent_tokens = f"transform(split({norm}, {_raw(SENTENCE_BREAK_RE)}), s -> {tokens_sql('s')})"
    negative = f"filter({sent_tokens}, st -> exists({polarity_sql('st', 'u')}, p -> p < 0))"
    aspects = f"transform(flatten({negative}), w -> try_element_at({_aspect_map_sql()}, w))"
    return f"array_sort(array_distinct(filter({aspects}, a -> a IS NOT NULL)))"


def reasons_sql(norm: str, sentiment_expr: str) -> str:
    return (
        f"CASE WHEN ({norm}) IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
        f"WHEN ({sentiment_expr}) = 'negative' THEN {negative_aspects_from_norm_sql(norm)} "
        f"ELSE CAST(array() AS ARRAY<STRING>) END"
    )


def classify_from_norm_sql(norm: str, labels: Sequence[str] | None = None,
                           label_words: dict[str, Sequence[str]] | None = None) -> str:
    labels = list(labels) if labels is not None else list(L.ASPECTS)
    words = dict(L.ASPECT_WORDS)
    if label_words:
        words.update(label_words)
    missing = [lb for lb in labels if lb not in words]
    if missing:
        raise ValueError(f"no word list for labels: {missing}")
    toks = tokens_sql(norm)
    scored = ", ".join(
        f"named_struct('hits', size(filter({toks}, ct -> ct IN ({_quote_list(words[lb])}))), "
        f"'ord', {-pos}, 'label', '{lb}')"
        for pos, lb in enumerate(labels)
    )
    best = f"array_max(array({scored}))"
    return f"CASE WHEN {best}.hits > 0 THEN {best}.label END"


def analyze_sql(x: str) -> str:
    norm = norm_sql(x)
    sent = sentiment_from_norm_sql(norm)
    return (
        f"named_struct('product', {product_from_nfc_sql(nfc_sql(x))}, "
        f"'sentiment', {sent}, 'reasons', {reasons_sql(norm, sent)})"
    )


# ---------------------------------------------------------------- registration

def register_sql_functions(spark: SparkSession) -> None:
    """Register the analysis functions for SQL callers.

    ``analyze_review(text)`` returns the product/sentiment/reasons struct;
    ``review_sentiment(text)`` and ``review_product(text)`` return one field.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION analyze_review(text STRING) "
        f"RETURNS {ANALYSIS_TYPE} RETURN {analyze_sql('analyze_review.text')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION review_sentiment(text STRING) RETURNS STRING "
        f"RETURN {sentiment_from_norm_sql(norm_sql('review_sentiment.text'))}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION review_product(text STRING) RETURNS STRING "
        f"RETURN {product_from_nfc_sql(nfc_sql('review_product.text'))}"
    )


_registered: WeakSet[SparkSession] = WeakSet()


def ensure_registered(spark: SparkSession | None = None) -> SparkSession:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    if spark not in _registered:
        register_sql_functions(spark)
        _registered.add(spark)
    return spark


# ------------------------------------------------------------ Column helpers

def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def sentiment(column: str) -> Column:
    """'positive', 'negative' or 'neutral' for a text column; NULL for NULL text."""
    ensure_registered()
    return F.expr(sentiment_from_norm_sql(norm_sql(_name(column))))


def product_mention(column: str) -> Column:
    """First product mention as '<portuguese category> <CODE>', or NULL."""
    ensure_registered()
    return F.expr(product_from_nfc_sql(nfc_sql(_name(column))))


def mention_count(column: str) -> Column:
    ensure_registered()
    return F.expr(mention_count_from_nfc_sql(nfc_sql(_name(column))))


def dissatisfaction_reasons(column: str, sentiment_column: str | None = None) -> Column:
    """Sorted distinct aspects of a negative review; empty for other reviews."""
    ensure_registered()
    norm = norm_sql(_name(column))
    sent = _name(sentiment_column) if sentiment_column else sentiment_from_norm_sql(norm)
    return F.expr(reasons_sql(norm, sent))


def classify_topic(column: str, labels: Sequence[str] | None = None,
                   label_words: dict[str, Sequence[str]] | None = None) -> Column:
    ensure_registered()
    return F.expr(classify_from_norm_sql(norm_sql(_name(column)), labels, label_words))


def analyze(column: str) -> Column:
    ensure_registered()
    return F.expr(analyze_sql(_name(column)))
