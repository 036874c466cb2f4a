"""Publishing the support tools as documented SQL table functions.

The three tools become persistent SQL table functions in a namespace, each
with a comment saying when to use it, so an assistant or an analyst can call
them, after ``USE ns``, with a literal (``SELECT * FROM consultar_faq('...')``)
or a column (``SELECT * FROM messages m, LATERAL consultar_faq(m.text)``). Function
bodies are plain SQL over tables registered in the same namespace; Spark
inlines them into the caller's plan, so filters reach the scans. With a column,
each distinct text is scored against the whole index: for tables of many
messages, use the batch searches.

Spark resolves table functions only by bare name: call them after
``USE <namespace>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revora.operators.search import search_one_sql
from revora.plans import search as P
from revora.sources.tables import new_version, result_path, table_path

# The published tools: name, parameter, usage description.
TOOLS = (
    ("consultar_cliente", "id_cliente",
     "Devolve nome, sobrenome e total de pedidos do cadastro cujo código é id_cliente; "
     "código desconhecido não devolve linhas."),
    ("consultar_faq", "pergunta",
     "Encontra a entrada do FAQ cuja pergunta tem mais palavras em comum com o texto dado e traz a "
     "resposta com a pontuação da busca."),
    ("buscar_produtos_semelhantes", "descricao",
     "Compara descricao com as descrições do catálogo e lista no máximo três itens, do mais ao menos "
     "parecido; textos idênticos ficam de fora."),
)


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _register_table(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_sql_string(path)}")


def publish_tools(spark: SparkSession, base_dir: str, namespace: str = "revora_tools",
                  out_dir: str | None = None) -> DataFrame:
    """Create or replace the three tool functions and their backing tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    _register_table(spark, f"{namespace}.shoppers", table_path(base_dir, "shoppers"))
    for name, index in (("faq_index", P.faq_index(spark, base_dir)), ("product_index", P.product_index(spark, base_dir))):
        _register_table(spark, f"{namespace}.{name}", new_version(index, result_path(spark, f"{namespace}_{name}", out_dir)))

    (cliente, _, cliente_doc), (faq, _, faq_doc), (similar, _, similar_doc) = TOOLS
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {namespace}.{cliente}(id_cliente BIGINT) "
        "RETURNS TABLE (nome STRING, sobrenome STRING, num_pedidos INT) "
        f"COMMENT {_sql_string(cliente_doc)} "
        f"RETURN SELECT first_name AS nome, last_name AS sobrenome, order_count AS num_pedidos "
        f"FROM {namespace}.shoppers s WHERE s.customer_id = {cliente}.id_cliente"
    )
    faq_body = search_one_sql(f"{namespace}.faq_index", f"{faq}.pergunta", ["question", "answer"], 1,
                              out_names=["pergunta", "resposta"])
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {namespace}.{faq}(pergunta STRING) "
        "RETURNS TABLE (id BIGINT, pergunta STRING, resposta STRING, search_score DOUBLE) "
        f"COMMENT {_sql_string(faq_doc)} RETURN {faq_body}"
    )
    similar_body = search_one_sql(
        f"{namespace}.product_index", f"{similar}.descricao", ["product", "description"],
        P.SIMILAR_FIRST_K, P.SIMILAR_BAND, P.SIMILAR_FINAL_K, out_names=["produto", "descricao"],
    )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {namespace}.{similar}(descricao STRING) "
        "RETURNS TABLE (id BIGINT, produto STRING, descricao STRING, search_score DOUBLE) "
        f"COMMENT {_sql_string(similar_doc)} RETURN {similar_body}"
    )
    missing = [name for name, _, _ in TOOLS if not spark.catalog.functionExists(f"{namespace}.{name}")]
    if missing:
        raise RuntimeError(f"functions not created: {missing}")
    return spark.createDataFrame(list(TOOLS), "function_name string, parameter string, description string")


def publish_tool_functions(spark: SparkSession, base_dir: str, namespace: str = "revora_tools") -> DataFrame:
    """Publish the three tools in a namespace and list them."""
    return publish_tools(spark, base_dir, namespace)
