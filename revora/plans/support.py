"""Support-assistant jobs over chat turns: identify, route, call tools, answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.operators import reviews as R
from revora.operators import search as S
from revora.operators import support as U
from revora.operators.support import CLEAN_CHAT_TURNS_SQL
from revora.operators.linking import catalog_link_table
from revora.plans import search as P
from revora.functions.lexicon import SIMILAR_REQUEST_WORDS
from revora.functions.text import strip_ws, tokens
from revora.plans.catalog import WHITE_SPACE_RUN_SQL, key_sql
from revora.plans.reviews import CATEGORY_CASE_SQL, MENTION_SQL_RE
from revora.plans.search import SIMILAR_PRODUCTS_BATCH_SQL, top_k_sql
from revora.sources.tables import materialize, read_table, result_path, write_table

# A FAQ entry answers a question only if its search score is above this.
MIN_FAQ_SCORE = 0.5


def clean_chat_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per conversation turn, resends resolved (text first, then earliest, then smallest text)."""
    return U.clean_turns(read_table(spark, base_dir, "chat_turns"))


def resolve_customer_identifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxpayer-style number found in each user turn and the shopper it identifies (found, unknown or
    ambiguous)."""
    turns = clean_chat_turns(spark, base_dir)
    return U.resolve_identifiers(turns, read_table(spark, base_dir, "shoppers"))


def _state_and_ids(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    turns = clean_chat_turns(spark, base_dir)
    ids = U.resolve_identifiers(turns, read_table(spark, base_dir, "shoppers"))
    return U.conversation_state(turns, ids), ids


def conversation_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and last product carried forward by turn order, and whether the turn must first ask for
    the identifier."""
    state, _ = _state_and_ids(spark, base_dir)
    return state.select("conv_id", "turn", "role", "customer_id", "last_product", "needs_identifier")


def route_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tool answers each user turn, and with which argument.

    Rules, in tool order: a found identifier calls the customer lookup; a
    request for similar products calls the similar-products search with the
    description of the conversation's last product; a question calls the FAQ
    search. A turn may call several tools; turns matching no rule get none.
    """
    state, ids = _state_and_ids(spark, base_dir)
    links = catalog_link_table(read_table(spark, base_dir, "catalog_products"))
    return U.route_calls(state, ids, links).select("conv_id", "turn", "tool", "arg", "error")


def _ids_in_rank_order(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "id"))), lambda s: s["id"]).alias("result_ids")
    )


def execute_calls(calls: DataFrame, faq_index: DataFrame, product_index: DataFrame) -> DataFrame:
    """Run routed calls: add result_ids (customer id, FAQ id or product ids)
    and search_score (how well the FAQ entry matches; NULL for other tools)."""
    empty = F.array().cast("array<bigint>")
    no_score = F.lit(None).cast("double").alias("search_score")
    customer = calls.where(F.col("tool") == U.TOOL_CUSTOMER).withColumn(
        "result_ids", F.array(F.col("arg").cast("bigint"))
    ).select("*", no_score)
    similar = calls.where(F.col("tool") == U.TOOL_SIMILAR)
    wanted = similar.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("query_id"), F.col("arg").alias("description")
    ).distinct()
    recs = _ids_in_rank_order(P.similar_products_for(wanted, product_index), "query_id")
    similar = similar.join(recs, similar["product_id"] == recs["query_id"], "left").select(
        *calls.columns, F.coalesce("result_ids", empty).alias("result_ids"), no_score
    )
    faq = calls.where(F.col("tool") == U.TOOL_FAQ)
    best = P.knn_by_text(faq.select("conv_id", "turn", "arg"), "arg", faq_index, 1)
    faq = faq.join(
        best.select("conv_id", "turn", F.array("id").alias("result_ids"), "search_score"), ["conv_id", "turn"], "left"
    ).select(*calls.columns, F.coalesce("result_ids", empty).alias("result_ids"), "search_score")
    return customer.unionByName(similar).unionByName(faq).select(
        "conv_id", "turn", "tool", "arg", "result_ids", "error", "search_score"
    )


def assistant(turns_raw: DataFrame, shoppers: DataFrame, faq: DataFrame,
              catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole assistant over raw chat turns: (conversation state, calls)."""
    turns = U.clean_turns(turns_raw)
    ids = U.resolve_identifiers(turns, shoppers)
    state = U.conversation_state(turns, ids)
    # Routed calls feed three tool branches; keep them instead of re-deriving
    # the conversation state for each branch.
    calls = materialize(U.route_calls(state, ids, catalog_link_table(catalog)))
    faq_idx = S.build_index(faq, "id", "question", ["id", "question", "answer"])
    product_idx = S.build_index(catalog, "id", "description", ["id", "product", "description"])
    return state, execute_calls(calls, faq_idx, product_idx)


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "chat_turns"), read_table(spark, base_dir, "shoppers"),
        read_table(spark, base_dir, "faq_entries"), read_table(spark, base_dir, "catalog_products"),
    )


def tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed calls executed: (conv_id, turn, tool, arg, result_ids, error, search_score)."""
    _, calls = assistant(*_inputs(spark, base_dir))
    return calls


def run_tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tool calls made from the chats with their results: customer id, product ids or FAQ id, or an error."""
    return tool_calls(spark, base_dir).drop("search_score")


def tool_trace(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered steps per answered turn, written as ``tool_trace``."""
    traced = U.trace(tool_calls(spark, base_dir))
    return write_table(traced, result_path(spark, "tool_trace", out_dir))


def support_tool_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, conversations, calls with results and errors per tool."""
    return U.usage_counts(tool_calls(spark, base_dir))


def answers(state: DataFrame, calls: DataFrame, shoppers: DataFrame, faq: DataFrame,
            catalog: DataFrame, min_faq_score: float = MIN_FAQ_SCORE) -> DataFrame:
    """Reply per user turn, grounded in the tool results of that turn.

    A user turn while no customer is identified gets a request for the
    taxpayer number first. Otherwise the reply comes from that turn's tool
    results (customer, similar products, FAQ answer), or acknowledges a
    complaint analysed with the review rules (product and reasons), or says
    the answer is unknown: also when the best FAQ entry does not score above
    ``min_faq_score`` or has a blank answer, and when the turn has no text.
    Every reply cites only retrieved or derived rows; ``source_ids`` holds the
    ids of the customer, products or FAQ entry behind it.
    """
    per_tool = calls.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("tool") == U.TOOL_CUSTOMER, F.element_at("result_ids", 1))).alias("_cust"),
        F.max(F.when((F.col("tool") == U.TOOL_FAQ) & (F.col("search_score") > min_faq_score),
                     F.try_element_at("result_ids", F.lit(1)))).alias("_faq"),
        F.max(F.when(F.col("tool") == U.TOOL_SIMILAR, F.col("result_ids"))).alias("_sim"),
        F.max(F.when(F.col("tool") == U.TOOL_SIMILAR, F.col("error"))).alias("_sim_err"),
    )
    names = shoppers.select(F.col("customer_id").alias("_cust"), F.trim("first_name").alias("_first"))
    answers_tbl = faq.where(strip_ws("answer") != "").select(
        F.col("id").alias("_faq"), F.col("answer").alias("_answer"))
    sims = (
        per_tool.select("conv_id", "turn", F.posexplode("_sim").alias("_pos", "_pid"))
        .join(catalog.select(F.col("id").alias("_pid"), F.col("product").alias("_pname")), "_pid")
        .groupBy("conv_id", "turn")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_pname"))),
                                      lambda s: s["_pname"]), ", ").alias("_sim_names"))
    )
    user = R.with_analysis(state.where(F.col("role") == "user"), "text")
    j = (
        user.join(per_tool, ["conv_id", "turn"], "left")
        .join(names, "_cust", "left")
        .join(answers_tbl, "_faq", "left")
        .join(sims, ["conv_id", "turn"], "left")
    )
    complaint = (F.col("sentiment") == "negative") & F.coalesce(F.col("product"), F.col("last_product")).isNotNull()
    kind = (
        F.when(F.col("needs_identifier"), "ask_identifier")
        .when(F.col("_cust").isNotNull(), "customer_identified")
        .when(F.col("_sim_names").isNotNull(), "similar_products")
        .when(F.col("_answer").isNotNull(), "faq")
        .when(complaint, "complaint_acknowledged")
        .otherwise("unknown")
    )
    about = F.coalesce(F.col("product"), F.col("last_product"))
    problems = F.when(F.size("reasons") > 0, F.concat(F.lit(" ("), F.array_join("reasons", ", "), F.lit(")")))
    reply = (
        F.when(kind == "customer_identified",
               F.concat(F.lit("Obrigado, "), F.coalesce("_first", F.lit("cliente")), F.lit("! Como posso ajudar?")))
        .when(kind == "similar_products", F.concat(F.lit("Produtos semelhantes: "), F.col("_sim_names"), F.lit(".")))
        .when(kind == "faq", F.col("_answer"))
        .when(kind == "complaint_acknowledged",
              F.concat(F.lit("Sinto muito pelo problema com o seu "), about, F.coalesce(problems, F.lit("")),
                       F.lit(". Vou registrar a sua reclamação.")))
        .when(kind == "ask_identifier", F.lit("Para continuar, por favor informe o seu CPF."))
        .otherwise(F.lit("Desculpe, não sei a resposta para isso."))
    )
    sources = (
        F.when(kind == "customer_identified", F.array("_cust"))
        .when(kind == "similar_products", F.col("_sim"))
        .when(kind == "faq", F.array("_faq"))
        .otherwise(F.array().cast("array<bigint>"))
    )
    return j.select("conv_id", "turn", "customer_id", kind.alias("answer_type"), reply.alias("answer"),
                    sources.alias("source_ids"))


def grounded_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reply per user turn grounded in that turn's tool results (see :func:`answers`)."""
    turns, shoppers, faq, catalog = _inputs(spark, base_dir)
    state, calls = assistant(turns, shoppers, faq, catalog)
    return answers(state, calls, shoppers, faq, catalog)


def support_assistant_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole support job: tool calls are written once (``support_tool_calls``)
    and reused for the answers and the trace, both written as tables."""
    turns, shoppers, faq, catalog = _inputs(spark, base_dir)
    state, calls = assistant(turns, shoppers, faq, catalog)
    calls = write_table(calls, result_path(spark, "support_tool_calls", out_dir))
    write_table(U.trace(calls), result_path(spark, "support_tool_trace", out_dir))
    replies = answers(state, calls, shoppers, faq, catalog)
    return write_table(replies, result_path(spark, "support_answers", out_dir))


def faq_gaps(spark: SparkSession, base_dir: str, min_score: float = MIN_FAQ_SCORE) -> DataFrame:
    """Questions from the chats that the FAQ leaves open, and how often they are asked.

    Questions with the same words in the same order are one. It is open if its
    nearest FAQ entry does not score above ``min_score`` or has a blank answer.
    """
    asked = route_requests(spark, base_dir).where(F.col("tool") == U.TOOL_FAQ).select(
        "conv_id", F.array_join(tokens("arg"), " ").alias("question")
    )
    questions = materialize(asked.where("question != ''").groupBy("question").agg(
        F.count("*").alias("times_asked"), F.countDistinct("conv_id").alias("conversations")
    ))
    faq = read_table(spark, base_dir, "faq_entries")
    nearest = P.knn_by_text(questions.select("question"), "question", P.faq_index(spark, base_dir).select("id", "vector"), 1).select(
        "question", "id", "search_score"
    )
    answered = faq.where(strip_ws("answer") != "").select("id", F.lit(True).alias("has_answer"))
    matched = questions.join(nearest.join(answered, "id", "left"), "question", "left")
    return matched.where(~F.coalesce(F.col("has_answer") & (F.col("search_score") > min_score), F.lit(False))).select(
        "question", "times_asked", "conversations", F.col("id").alias("nearest_faq_id"), "search_score"
    )


# Reference SQL (DuckDB, tables registered as views under their names).
_IDENTIFIER_SQL_RE = "(?:^|[^0-9])([0-9]{3}\\.?[0-9]{3}\\.?[0-9]{3}-?[0-9]{2})(?:[^0-9]|$)"

RESOLVE_CUSTOMER_IDENTIFIER_SQL = f"""
WITH turns AS ({CLEAN_CHAT_TURNS_SQL}),
ids AS (
  SELECT conv_id, turn, regexp_replace(regexp_extract(text, '{_IDENTIFIER_SQL_RE}', 1), '[^0-9]', '', 'g') AS tax_digits
  FROM turns WHERE role = 'user' AND text IS NOT NULL),
owners AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits, count(DISTINCT customer_id) AS n,
         min(customer_id) AS cid
  FROM shoppers WHERE tax_id IS NOT NULL GROUP BY 1)
SELECT i.conv_id, i.turn, i.tax_digits, CASE WHEN o.n = 1 THEN o.cid END AS customer_id,
       CASE WHEN o.n IS NULL THEN 'unknown' WHEN o.n = 1 THEN 'found' ELSE 'ambiguous' END AS status
FROM ids i LEFT JOIN owners o ON o.tax_digits = i.tax_digits
WHERE i.tax_digits <> ''
"""

CONVERSATION_STATE_SQL = f"""
WITH turns AS ({CLEAN_CHAT_TURNS_SQL}),
found AS (SELECT conv_id, turn, customer_id FROM ({RESOLVE_CUSTOMER_IDENTIFIER_SQL}) WHERE status = 'found'),
marked AS (
  SELECT t.conv_id, t.turn, t.role, f.customer_id AS cid,
         CASE WHEN t.role = 'user' AND m[2] IS NOT NULL AND m[2] <> '' THEN {CATEGORY_CASE_SQL} || ' ' || m[2] END AS prod
  FROM turns t LEFT JOIN found f ON f.conv_id = t.conv_id AND f.turn = t.turn,
       LATERAL (SELECT regexp_extract(nfc_normalize(t.text), '{MENTION_SQL_RE}', ['c', 'code']) AS mm),
       LATERAL (SELECT [mm['c'], mm['code']] AS m)),
carried AS (
  SELECT conv_id, turn, role,
         last_value(cid IGNORE NULLS) OVER w AS customer_id,
         last_value(prod IGNORE NULLS) OVER w AS last_product
  FROM marked
  WINDOW w AS (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT conv_id, turn, role, customer_id, last_product, (role = 'user' AND customer_id IS NULL) AS needs_identifier
FROM carried
"""

def _strip_sql(c: str) -> str:
    return "regexp_replace(" + c + ", '^" + WHITE_SPACE_RUN_SQL + "|" + WHITE_SPACE_RUN_SQL + "$', '', 'g')"


_WANTS_SIMILAR_SQL = " OR ".join(f"contains(lower(u.text), '{w}')" for w in SIMILAR_REQUEST_WORDS)

RUN_TOOL_CALLS_SQL = f"""
WITH st AS ({CONVERSATION_STATE_SQL}),
turns AS ({CLEAN_CHAT_TURNS_SQL}),
ids AS ({RESOLVE_CUSTOMER_IDENTIFIER_SQL}),
links AS (
  SELECT {key_sql('product')} AS name, id, description,
         row_number() OVER (PARTITION BY {key_sql('product')} ORDER BY id) AS rn
  FROM catalog_products),
u AS (
  SELECT s.conv_id, s.turn, t.text, l.id AS pid, l.description AS descr
  FROM st s JOIN turns t ON t.conv_id = s.conv_id AND t.turn = s.turn
  LEFT JOIN links l ON l.rn = 1 AND l.name = {key_sql('s.last_product')}
  WHERE s.role = 'user' AND t.text IS NOT NULL),
flags AS (
  SELECT u.*, ({_WANTS_SIMILAR_SQL}) AS wants,
         {_strip_sql('u.text')} LIKE '%?' AS asks
  FROM u),
sim AS (
  SELECT query_id, list(id ORDER BY rank) AS ids FROM ({SIMILAR_PRODUCTS_BATCH_SQL}) GROUP BY query_id),
faq_best AS ({top_k_sql(
    "SELECT conv_id * 1000000 + turn AS qid, text FROM (" + CLEAN_CHAT_TURNS_SQL + ") "
    "WHERE role = 'user' AND text IS NOT NULL",
    "SELECT id, question AS text FROM faq_entries", 1)})
SELECT f.conv_id, f.turn, 'consultar_cliente' AS tool, CAST(i.customer_id AS VARCHAR) AS arg,
       [i.customer_id] AS result_ids, CAST(NULL AS VARCHAR) AS error
FROM flags f JOIN ids i ON i.conv_id = f.conv_id AND i.turn = f.turn WHERE i.status = 'found'
UNION ALL
SELECT f.conv_id, f.turn, 'buscar_produtos_semelhantes',
       CASE WHEN f.descr IS NOT NULL THEN f.descr END,
       CASE WHEN f.descr IS NOT NULL THEN coalesce(s.ids, CAST([] AS BIGINT[])) ELSE CAST([] AS BIGINT[]) END,
       CASE WHEN f.descr IS NULL THEN 'no_product' END
FROM flags f LEFT JOIN sim s ON s.query_id = f.pid WHERE f.wants
UNION ALL
SELECT f.conv_id, f.turn, 'consultar_faq', f.text,
       CASE WHEN b.id IS NOT NULL THEN [b.id] ELSE CAST([] AS BIGINT[]) END, CAST(NULL AS VARCHAR)
FROM flags f LEFT JOIN faq_best b ON b.qid = f.conv_id * 1000000 + f.turn WHERE f.asks AND NOT f.wants
"""

SUPPORT_TOOL_USAGE_COUNTS_SQL = f"""
SELECT tool, count(*) AS calls, count(DISTINCT conv_id) AS conversations,
       count(*) FILTER (WHERE len(result_ids) > 0) AS with_results,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors
FROM ({RUN_TOOL_CALLS_SQL}) GROUP BY tool
"""

ROUTE_REQUESTS_SQL = f"SELECT conv_id, turn, tool, arg, error FROM ({RUN_TOOL_CALLS_SQL})"

FAQ_GAPS_SQL = f"""
WITH asked AS (
  SELECT conv_id,
         array_to_string(regexp_extract_all(lower(nfc_normalize(arg)), '[\\p{{L}}\\p{{N}}]+'), ' ') AS question
  FROM ({ROUTE_REQUESTS_SQL}) WHERE tool = 'consultar_faq'),
questions AS (
  SELECT question, count(*) AS times_asked, count(DISTINCT conv_id) AS conversations
  FROM asked WHERE question <> '' GROUP BY question),
best AS ({top_k_sql("SELECT question AS qid, question AS text FROM questions",
                     "SELECT id, question AS text FROM faq_entries", 1)})
SELECT q.question, q.times_asked, q.conversations, b.id AS nearest_faq_id, b.search_score
FROM questions q LEFT JOIN best b ON b.qid = q.question LEFT JOIN faq_entries f ON f.id = b.id
WHERE NOT coalesce(b.search_score > {MIN_FAQ_SCORE} AND {_strip_sql('f.answer')} <> '', false)
"""
