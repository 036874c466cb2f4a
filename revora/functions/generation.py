"""Offline text rewriting as Spark column expressions: extractive summaries,
glossary translation and grammar clean-up. They are deterministic baselines
that run in the JVM; the model route (:mod:`revora.operators.inference`)
is where a hosted language model would replace them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revora.functions import analysis as A

SENTENCE_SPLIT = r"(?<=[.!?])\s+|[\r\n]+"
WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

# Portuguese to English glossary of common review words (word for word).
PT_EN_GLOSSARY = {
    "comprei": "I bought", "ganhei": "I got", "uso": "I use", "um": "a", "uma": "a", "o": "the", "a": "the",
    "os": "the", "as": "the", "de": "of", "do": "of the", "da": "of the", "e": "and", "é": "is",
    "está": "is", "com": "with", "sem": "without", "muito": "very", "bem": "quite", "há": "ago",
    "semanas": "weeks", "semana": "week", "dias": "days", "todos": "every", "presente": "gift",
    "fiquei": "I was", "estou": "I am", "não": "not", "nunca": "never", "recomendo": "I recommend",
    "ninguém": "anyone", "quero": "I want", "devolver": "to return", "bateria": "battery", "tela": "screen",
    "desempenho": "performance", "câmera": "camera", "som": "sound", "entrega": "delivery",
    "acabamento": "finish", "teclado": "keyboard", "celular": "phone", "fone": "headphones",
    "ouvido": "ear", "caixa": "box", "roteador": "router", "excelente": "excellent", "ótimo": "great",
    "ótima": "great", "bom": "good", "boa": "good", "ruim": "bad", "péssimo": "terrible",
    "péssima": "terrible", "lento": "slow", "lenta": "slow", "trava": "freezes", "satisfeito": "satisfied",
    "satisfeita": "satisfied", "insatisfeito": "dissatisfied", "insatisfeita": "dissatisfied",
    "adorei": "I loved", "razoável": "reasonable", "regular": "average", "básico": "basic",
    "produto": "product", "qualidade": "quality", "aparelho": "device", "tempo": "time", "todo": "all",
    "demais": "a lot", "pelo": "on the", "contrário": "contrary", "deixou": "left", "desejar": "to be desired",
    "chegou": "arrived", "atrasada": "late", "atrasado": "late", "dia": "day",
}


def _glossary_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in PT_EN_GLOSSARY.items() for x in kv])


def translate_words(text: Column) -> Column:
    """Word-for-word translation with the glossary; unknown words, spacing
    and punctuation are kept. Lookup is a map literal, so no shuffle."""
    pieces = F.regexp_extract_all(text, F.lit(WORD_OR_GAP), 0)
    glossary = _glossary_map()
    return F.array_join(
        F.transform(pieces, lambda p: F.coalesce(F.try_element_at(glossary, F.lower(p)), p)), ""
    )


def fix_grammar_text(text: Column) -> Column:
    """Spacing, repeated words, sentence capitals and a final full stop."""
    t = F.regexp_replace(text, r"(?U)\s+", " ")
    t = F.regexp_replace(t, r" +([,.;:!?])", "$1")
    t = F.regexp_replace(t, r"([,;:!?])(?=[\p{L}])", "$1 ")
    t = F.regexp_replace(t, r"(?iu)\b([\p{L}]+)( \1\b)+", "$1")
    t = F.trim(t)
    sentences = F.split(t, r"(?<=[.!?]) ")
    capital = F.transform(sentences, lambda s: F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, F.lit(2), F.length(s))))
    joined = F.array_join(capital, " ")
    return F.when(joined.rlike(r"[.!?…]$") | (joined == ""), joined).otherwise(F.concat(joined, F.lit(".")))


def with_extractive_summary(df: DataFrame, text_col: str, out_col: str = "summary",
                            max_sentences: int = 2) -> DataFrame:
    """Luhn-style extract: words used at least twice in the text (and longer
    than three letters) are significant; the sentences with the most
    significant words are kept, in their original order. Repeated sentences
    count once."""
    A.ensure_registered(df.sparkSession)
    staged = df.withColumn("_toks", F.expr(A.tokens_sql(A.norm_sql(f"`{text_col}`"))))
    staged = staged.withColumn(
        "_sig",
        F.array_distinct(F.filter("_toks", lambda t: (F.length(t) > 3)
                                  & (F.size(F.filter("_toks", lambda u: u == t)) >= 2))),
    )
    staged = staged.withColumn("_sents", F.array_distinct(F.split(F.trim(F.col(text_col)), SENTENCE_SPLIT)))
    scored = F.transform(
        F.arrays_zip(F.col("_sents").alias("s"), F.array_repeat("_sig", F.size("_sents")).alias("g")),
        lambda z, i: F.struct(
            (-F.size(F.filter(F.regexp_extract_all(F.lower(z["s"]), F.lit(A.TOKEN_RE), 0),
                              lambda w: F.array_contains(z["g"], w)))).alias("neg_score"),
            i.alias("pos"), z["s"].alias("sentence"),
        ),
    )
    best = F.slice(F.array_sort(scored), 1, max_sentences)
    ordered = F.array_sort(F.transform(best, lambda b: F.struct(b["pos"].alias("pos"), b["sentence"].alias("s"))))
    summary = F.array_join(F.transform(ordered, lambda o: o["s"]), " ")
    return staged.withColumn(out_col, F.when(F.col(text_col).isNotNull(), summary)).drop("_toks", "_sig", "_sents")
