"""Support-chat operators: clean turns, identifiers, state, tool routing.

Conversations arrive interleaved and partly out of order; every operator here
orders by the turn number, never by arrival. Per-conversation work uses
windows partitioned by ``conv_id`` (a conversation is a handful of turns), so
no group grows with the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.lexicon import SIMILAR_REQUEST_WORDS
from revora.functions.text import normalise_key, strip_ws

# First taxpayer-style number: 3+3+3 digits with optional dots, optional
# hyphen, 2 digits, not touching another digit.
IDENTIFIER_RE = r"(?<![0-9])[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}(?![0-9])"

TOOL_CUSTOMER = "consultar_cliente"
TOOL_SIMILAR = "buscar_produtos_semelhantes"
TOOL_FAQ = "consultar_faq"
TOOL_ORDER = (TOOL_CUSTOMER, TOOL_SIMILAR, TOOL_FAQ)


def clean_turns(raw: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): among resent copies the one with text
    wins, then the earliest sent_at, then the smallest text."""
    # Partitioned by conversation: the aggregate and every later window over
    # conv_id reuse this one shuffle.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = raw.repartition(parts, "conv_id").groupBy("conv_id", "turn").agg(
        F.min(F.struct(F.col("text").isNull().alias("n"), "sent_at", "text", "role")).alias("b")
    )
    return best.select("conv_id", "turn", "b.role", "b.text", "b.sent_at")


def tax_digits(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"[^0-9]", "")


def resolve_identifiers(turns: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(conv_id, turn, tax_digits, customer_id, status) for user turns that
    contain an identifier; status is 'found', 'unknown' or 'ambiguous'."""
    span = F.regexp_extract("text", IDENTIFIER_RE, 0)
    ids = (
        turns.where((F.col("role") == "user") & F.col("text").isNotNull())
        .select("conv_id", "turn", span.alias("_span"))
        .where(F.col("_span") != "")
        .select("conv_id", "turn", tax_digits("_span").alias("tax_digits"))
    )
    owners = (
        shoppers.where(F.col("tax_id").isNotNull())
        .groupBy(tax_digits("tax_id").alias("tax_digits"))
        .agg(F.countDistinct("customer_id").alias("_n"), F.min("customer_id").alias("_cid"))
    )
    j = ids.join(owners, "tax_digits", "left")
    status = F.when(F.col("_n").isNull(), "unknown").when(F.col("_n") == 1, "found").otherwise("ambiguous")
    return j.select(
        "conv_id", "turn", "tax_digits",
        F.when(F.col("_n") == 1, F.col("_cid")).alias("customer_id"),
        status.alias("status"),
    )


def conversation_state(turns: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Carry the found customer and the last product forward by turn order."""
    A.ensure_registered(turns.sparkSession)
    found = identifiers.where(F.col("status") == "found").select("conv_id", "turn", F.col("customer_id").alias("_cid"))
    user_product = F.when(F.col("role") == "user", F.expr(A.product_from_nfc_sql(A.nfc_sql("text"))))
    t = turns.join(found, ["conv_id", "turn"], "left").withColumn("_prod", user_product)
    upto = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    state = t.select(
        "conv_id", "turn", "role", "text",
        F.last("_cid", ignorenulls=True).over(upto).alias("customer_id"),
        F.last("_prod", ignorenulls=True).over(upto).alias("last_product"),
    )
    return state.withColumn(
        "needs_identifier", (F.col("role") == "user") & F.col("customer_id").isNull()
    )


def route_calls(state: DataFrame, identifiers: DataFrame, product_links: DataFrame) -> DataFrame:
    """Tool calls per user turn with text: (conv_id, turn, tool, arg, product_id, error).

    * consultar_cliente when the turn's own identifier was found;
    * buscar_produtos_semelhantes when the text asks for similar products,
      with the description linked to the conversation's last product;
    * consultar_faq for a question (trimmed text ending in '?') when the
      similar-products rule did not fire.
    """
    user = state.where((F.col("role") == "user") & F.col("text").isNotNull())
    lowered = F.lower(F.col("text"))
    wants_similar = F.lit(False)
    for w in SIMILAR_REQUEST_WORDS:
        wants_similar = wants_similar | lowered.contains(w)
    asks = strip_ws("text").endswith("?")
    found = identifiers.where(F.col("status") == "found").select(
        "conv_id", "turn", F.col("customer_id").alias("_found")
    )
    links = product_links.select(
        F.col("_name").alias("_lp"), F.col("product_id").alias("_pid"), F.col("description").alias("_desc")
    )
    base = (
        user.join(found, ["conv_id", "turn"], "left")
        .withColumn("_lp", normalise_key("last_product"))
        .join(links, "_lp", "left")
        .withColumn("_sim", wants_similar)
    )
    customer = base.where(F.col("_found").isNotNull()).select(
        "conv_id", "turn", F.lit(TOOL_CUSTOMER).alias("tool"), F.col("_found").cast("string").alias("arg"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("string").alias("error"),
    )
    has_desc = F.col("_desc").isNotNull()
    similar = base.where(F.col("_sim")).select(
        "conv_id", "turn", F.lit(TOOL_SIMILAR).alias("tool"),
        F.when(has_desc, F.col("_desc")).alias("arg"),
        F.when(has_desc, F.col("_pid")).alias("product_id"),
        F.when(~has_desc, F.lit("no_product")).alias("error"),
    )
    faq = base.where(asks & ~F.col("_sim")).select(
        "conv_id", "turn", F.lit(TOOL_FAQ).alias("tool"), F.col("text").alias("arg"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("string").alias("error"),
    )
    return customer.unionByName(similar).unionByName(faq)


def tool_position(tool: Column) -> Column:
    pos = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(TOOL_ORDER, start=1))):
        pos = F.when(tool == name, F.lit(i)).otherwise(pos)
    return pos


def trace(calls: DataFrame) -> DataFrame:
    """One row per turn with its calls as ordered steps."""
    step = F.struct(
        tool_position(F.col("tool")).alias("_pos"),
        F.col("tool"), F.col("arg"), F.size("result_ids").cast("int").alias("result_count"), F.col("error"),
    )
    grouped = calls.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(step)).alias("_steps"))
    steps = F.transform(
        "_steps",
        lambda s, i: F.struct(
            (i + 1).cast("int").alias("step"), s["tool"].alias("tool"), s["arg"].alias("arg"),
            s["result_count"].alias("result_count"), s["error"].alias("error"),
        ),
    )
    return grouped.select(
        "conv_id", "turn", steps.alias("steps"), F.size("_steps").cast("int").alias("call_count"),
        F.exists("_steps", lambda s: s["error"].isNotNull()).alias("failed"),
    )


def usage_counts(calls: DataFrame) -> DataFrame:
    return calls.groupBy("tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("conv_id").alias("conversations"),
        F.count_if(F.size("result_ids") > 0).alias("with_results"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
CLEAN_CHAT_TURNS_SQL = """
SELECT conv_id, turn, role, text, sent_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY conv_id, turn ORDER BY (text IS NULL), sent_at, text, role) AS rn
  FROM chat_turns)
WHERE rn = 1
"""
