"""Finding and correcting misspelt words by how often the corpus uses them.

Two words are close if adding, dropping or replacing one letter, or swapping two
neighbours, turns one into the other. Close words meet under keys with a letter
left out, never as pairs: each key keeps its two most used words, and each word
takes the best one that it finds under its own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revora.functions.text import nfc, tokens
from revora.sources.tables import materialize

SHORTEST_WORD = 5
RATIO = 10  # times as many texts must use the correction
WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

# Which keys a word is filed under, and where it looks for close words.
FILED = """concat(array(concat('=', word)),
    transform(sequence(1, n), i -> concat('+', left(word, i - 1), substr(word, i + 1))),
    transform(sequence(1, n), i -> concat(i, left(word, i - 1), substr(word, i + 1))))"""
SOUGHT = """array_distinct(concat(array(concat('+', word)),
    transform(sequence(1, n), i -> concat('=', left(word, i - 1), substr(word, i + 1))),
    transform(sequence(1, n), i -> concat(i, left(word, i - 1), substr(word, i + 1))),
    transform(sequence(1, n - 1), i -> concat('=', left(word, i - 1), substr(word, i + 1, 1), substr(word, i, 1), substr(word, i + 2)))))"""


def spelling_words(text: Column | str) -> Column:
    """The distinct words of a text that can be misspelt: letters only, not short."""
    return F.array_distinct(F.filter(tokens(text), lambda t: t.rlike(rf"^\p{{L}}{{{SHORTEST_WORD},}}$")))


def misspelt_words(texts: DataFrame, text_col: str, ratio: float = RATIO) -> DataFrame:
    """(word, correction, texts): the words that some close word outnumbers.

    ``texts`` counts the rows that hold the word. The correction is the close
    word in the most rows, of equal ones the first in code-point order, if it is
    in at least ``ratio`` times as many rows. Null texts have no words.
    """
    words = texts.select(F.explode(spelling_words(text_col)).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    words = materialize(words).withColumn("n", F.length("word"))
    # Under one key are only words that differ in one letter: at most an alphabet for each place.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("texts")).alias("less"), "word")))
    filed = words.select("word", "texts", F.explode(F.expr(f"array_distinct({FILED})")).alias("key"))
    best = filed.groupBy("key").agg(F.slice(ranked, 1, 2).alias("best"))
    sought = words.select("word", "texts", F.explode(F.expr(SOUGHT)).alias("key")).join(best, "key")
    other = F.get(F.filter("best", lambda b: b["word"] != F.col("word")), F.lit(0))
    found = sought.groupBy("word", "texts").agg(F.min(other).alias("close"))
    return found.where(-F.col("close.less") >= ratio * F.col("texts")).select(
        "word", F.col("close.word").alias("correction"), "texts"
    )


def correct_spelling(texts: DataFrame, key: str, text_col: str, corrections: DataFrame) -> DataFrame:
    """The texts with each misspelt word replaced; a capital initial stays one.

    ``corrections`` has word and correction. Everything between the words, and
    texts without a misspelt word, stay as they are.
    """
    texts = materialize(texts)
    wrong = texts.select(key, F.explode(spelling_words(text_col)).alias("word")).join(corrections, "word").groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "correction"))).alias("_corrections")
    )

    def corrected(part: Column) -> Column:
        new = F.try_element_at("_corrections", F.lower(part))
        capital = F.substring(part, 1, 1) != F.lower(F.substring(part, 1, 1))
        return F.coalesce(F.when(capital, F.concat(F.upper(F.substring(new, 1, 1)), F.substr(new, F.lit(2)))).otherwise(new), part)

    whole = F.array_join(F.transform(F.regexp_extract_all(nfc(text_col), F.lit(WORD_OR_GAP), 0), corrected), "")
    return texts.join(wrong, key, "left").withColumn(
        text_col, F.when(F.col("_corrections").isNotNull(), whole).otherwise(F.col(text_col))
    ).drop("_corrections")
