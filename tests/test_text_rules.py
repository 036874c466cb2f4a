"""Sentiment, product, reasons, topic and masking rules on hand-written
sentences, and against a brute-force Python statement of the rules over
whole review tables."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.entities import extract_entities
from revora.functions.masking import mask_text
from revora.operators import reviews as R
from revora.sources.tables import read_table
from tests import brute_force as B


def _one(spark, text, col):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(col.alias("v")).first()["v"]


SENTIMENT_CASES = [
    ("Comprei o tablet e estou muito satisfeito. Recomendo!", "positive"),
    ("Estou muito insatisfeito com a bateria. Não recomendo!", "negative"),
    ("O som não é ruim, pelo contrário.", "positive"),
    ("The screen is great but performance is terrible and slow.", "negative"),
    ("Do not recommend.", "negative"),
    ("It is okay, nothing special, the camera is good.", "neutral"),
    ("Chegou ontem.", "neutral"),
    ("", "neutral"),
    ("!!! ...", "neutral"),
    ("NÃO RECOMENDO", "negative"),
    # "não" is within two tokens of both cues, so both flip and cancel out.
    ("NÃO RECOMENDO, PÉSSIMO", "neutral"),
    (unicodedata.normalize("NFD", "Péssima entrega, nunca mais"), "negative"),
    ("never bad, never slow", "positive"),
    (None, None),
]


@pytest.mark.parametrize("text,expected", SENTIMENT_CASES)
def test_sentiment_cases(spark, text, expected):
    assert _one(spark, text, A.sentiment("t")) == expected


PRODUCT_CASES = [
    ("Comprei um notebook CFR há 2 semanas", "notebook CFR", 1),
    ("I bought the laptop CFR and the headphones QZ7", "notebook CFR", 2),
    ("O FONE DE OUVIDO QZ7X chegou", "fone de ouvido QZ7X", 1),
    ("meu celular abc quebrou", None, 0),
    ("meu celular ABCDE quebrou", None, 0),
    ("smartphone XYZ é ótimo", None, 0),
    ("a caixa de som CLQ, e o roteador 9AB", "caixa de som CLQ", 1),
    (unicodedata.normalize("NFD", "Minha câmera digital ZMF"), "câmera digital ZMF", 1),
    ("digital camera ZMF", "câmera digital ZMF", 1),
    ("teclado  NG6 (dois espaços)", None, 0),
    ("sem produto nenhum", None, 0),
]


@pytest.mark.parametrize("text,product,count", PRODUCT_CASES)
def test_product_cases(spark, text, product, count):
    assert _one(spark, text, A.product_mention("t")) == product
    assert _one(spark, text, A.mention_count("t")) == count


REASON_CASES = [
    ("Estou insatisfeito com a bateria. A tela é ótima. Não recomendo.", ["battery"]),
    # One negative and one positive cue: the review is neutral, so no reasons.
    ("Estou insatisfeito com a bateria. A tela é ótima.", []),
    ("A bateria é ruim e o desempenho é lento! O som é bom.", ["battery", "performance"]),
    ("O teclado é excelente. Recomendo.", []),
    ("Péssimo produto.", []),
    ("The delivery is terrible.\nThe finish is bad", ["delivery", "finish"]),
]


@pytest.mark.parametrize("text,expected", REASON_CASES)
def test_reason_cases(spark, text, expected):
    assert _one(spark, text, A.dissatisfaction_reasons("t")) == expected


def test_analyze_sql_function_null_literal(spark):
    A.ensure_registered(spark)
    row = spark.sql("SELECT analyze_review(CAST(NULL AS STRING)) AS a").first()["a"]
    assert row is not None and row["product"] is None and row["sentiment"] is None and row["reasons"] is None
    row = spark.sql("SELECT analyze_review('O notebook CFR é péssimo, a bateria é ruim.') AS a").first()["a"]
    assert (row["product"], row["sentiment"], row["reasons"]) == ("notebook CFR", "negative", ["battery"])


def test_topic_ties_and_errors(spark):
    assert _one(spark, "A tela e a bateria.", A.classify_topic("t")) == "battery"
    assert _one(spark, "tela tela bateria", A.classify_topic("t")) == "screen"
    assert _one(spark, "nada a declarar", A.classify_topic("t")) is None
    with pytest.raises(ValueError):
        A.classify_topic("t", ["battery", "price"])


# Made-up e-mails, phones, taxpayer numbers and addresses for the test.
MASK_CASES = [
    ("fale com joao.silva@mail.com.br hoje", "fale com [EMAIL] hoje", 1),
    ("ligue (11) 91234-5678 ou (21)3456-7890", "ligue [PHONE] ou [PHONE]", 2),
    ("cpf 123.456.789-01 e 12345678901", "cpf [TAX_ID] e [TAX_ID]", 2),
    ("número 123456789012 fica", "número 123456789012 fica", 0),
    ("ip 192.168.0.1 e 256.1.1.1", "ip [IP] e 256.1.1.1", 1),
    ("nada aqui", "nada aqui", 0),
]


@pytest.mark.parametrize("text,masked,count", MASK_CASES)
def test_mask_cases(spark, text, masked, count):
    m, c = mask_text("t")
    df = spark.createDataFrame([(text,)], "t string").select(m.alias("m"), c.alias("c"))
    row = df.first()
    assert (row["m"], row["c"]) == (masked, count)
    again, again_count = mask_text("m")
    assert df.select(again.alias("m2"), again_count.alias("c2")).first() == (masked, 0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rules_match_brute_force_on_whole_tables(spark, data_root, folder):
    latest = R.latest_reviews(read_table(spark, f"{data_root}/{folder}", "product_reviews"))
    got = R.with_analysis(latest.select("review_id", "review_text")).withColumn(
        "mentions", A.mention_count("review_text")
    ).collect()
    assert got
    for row in got:
        text = row["review_text"]
        assert row["sentiment"] == B.sentiment(text), (row["review_id"], text)
        assert row["product"] == B.product(text), (row["review_id"], text)
        assert row["mentions"] == B.mention_count(text), (row["review_id"], text)
        assert row["reasons"] == B.reasons(text), (row["review_id"], text)


def test_entities_by_label(spark):
    # Made-up contact details for the test.
    text = ("Ip 10.0.0.1, phone QX7 e notebook AB12; ana@loja.example ou (11) 98888-7777, "
            "cpf 000.111.222-33, de novo ana@loja.example e celular QX7")
    df = spark.createDataFrame([(1, text), (2, "nada"), (3, None)], "id int, t string")

    def found(*labels):
        rows = df.select("id", extract_entities("t", *labels).alias("e")).orderBy("id").collect()
        assert rows[1]["e"] == rows[2]["e"] == []
        return [tuple(e) for e in rows[0]["e"]]

    everything = [("produto", "celular QX7"), ("produto", "notebook AB12"), ("email", "ana@loja.example"),
                  ("telefone", "(11) 98888-7777"), ("cpf", "000.111.222-33"), ("ip", "10.0.0.1")]
    assert found() == everything
    assert found(["ip", "produto", "ip"]) == [everything[5], *everything[:2]]
    assert found([]) == []
    with pytest.raises(ValueError):
        extract_entities("t", ["cidade"])
