"""The published SQL tools answer like their DataFrame forms, for literal and
column arguments, with decomposed accents composed."""

from __future__ import annotations

import unicodedata

from revora.plans import search
from revora.plans.tools import publish_tools
from revora.sources.tables import read_table


def test_tools_match_dataframe_forms(spark, sf001):
    listed = publish_tools(spark, sf001, namespace="tools_test")
    assert sorted(r["function_name"] for r in listed.collect()) == [
        "buscar_produtos_semelhantes", "consultar_cliente", "consultar_faq"]
    assert all(r["description"] for r in listed.collect())
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase("tools_test")
    try:
        question = "Qual o prazo de devolução?"
        sql_faq = spark.sql("SELECT * FROM consultar_faq(:q)", args={"q": question}).collect()
        df_faq = search.faq_lookup(spark, sf001, question).collect()
        assert [tuple(r) for r in sql_faq] == [tuple(r) for r in df_faq]
        nfd = spark.sql("SELECT * FROM consultar_faq(:q)",
                        args={"q": unicodedata.normalize("NFD", question)}).collect()
        assert [tuple(r) for r in nfd] == [tuple(r) for r in sql_faq]

        desc = read_table(spark, sf001, "catalog_products").where("description IS NOT NULL").orderBy("id").first()
        sql_sim = spark.sql("SELECT id, search_score FROM buscar_produtos_semelhantes(:d)",
                            args={"d": desc["description"]}).collect()
        df_sim = search.similar_products(spark, sf001, desc["description"]).select("id", "search_score").collect()
        assert [tuple(r) for r in sql_sim] == [tuple(r) for r in df_sim] and len(sql_sim) <= 3

        shopper = read_table(spark, sf001, "shoppers").orderBy("customer_id").first()
        spark.createDataFrame([(shopper["customer_id"],), (-1,), (None,)], "id long").createOrReplaceTempView("req")
        lateral = spark.sql("SELECT r.id, c.* FROM req r, LATERAL consultar_cliente(r.id) c").collect()
        assert [(r["id"], r["nome"], r["num_pedidos"]) for r in lateral] == [
            (shopper["customer_id"], shopper["first_name"], shopper["order_count"])]

        near = {(r["id"], r["search_score"]) for r in sql_sim}
        rows = [(1, question, desc["description"]), (2, unicodedata.normalize("NFD", question), None), (3, None, "")]
        spark.createDataFrame(rows, "n int, q string, d string").createOrReplaceTempView("messages")
        by_column = spark.sql("SELECT m.n, f.* FROM messages m, LATERAL consultar_faq(m.q) f ORDER BY n").collect()
        assert [tuple(r) for r in by_column] == [(n, *df_faq[0]) for n in (1, 2)]
        similar = spark.sql("SELECT m.n, s.* FROM messages m, LATERAL buscar_produtos_semelhantes(m.d) s").collect()
        assert {(r["id"], r["search_score"]) for r in similar} == near and {r["n"] for r in similar} <= {1}
    finally:
        spark.catalog.setCurrentDatabase(previous)
