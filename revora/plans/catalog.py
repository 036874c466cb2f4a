"""Catalog and FAQ maintenance jobs: change logs, merges, diffs, data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.functions.text import normalise_key
from revora.operators import changes as C
from revora.sources.tables import read_table, result_path, write_table

PRODUCT_VALUES = ("product", "description")
FAQ_VALUES = ("question", "answer")


def compact_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest change per product id; winning deletes stay as tombstones."""
    changes = read_table(spark, base_dir, "product_changes")
    return C.compact_changes(changes, PRODUCT_VALUES).select(
        "id", "change_type", "version", "changed_at", "product", "description"
    )


def merged_state(spark: SparkSession, base_dir: str, snapshot: str, log: str,
                 value_cols: tuple[str, ...]) -> DataFrame:
    """Merge state (tombstones included) of a snapshot table and its log."""
    state = C.initial_state(read_table(spark, base_dir, snapshot), value_cols)
    return C.apply_changes(state, read_table(spark, base_dir, log), value_cols)


def merge_product_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current catalog after upserting the change log.

    The state with tombstones is written as a new version of
    ``catalog_state``; the live rows are returned.
    """
    state = merged_state(spark, base_dir, "catalog_products", "product_changes", PRODUCT_VALUES)
    written = write_table(state, result_path(spark, "catalog_state", out_dir))
    return C.live_rows(written, PRODUCT_VALUES)


def merge_faq_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current FAQ after upserting its change log; the state with tombstones is written as a new
    version of ``faq_state``."""
    state = merged_state(spark, base_dir, "faq_entries", "faq_changes", FAQ_VALUES)
    written = write_table(state, result_path(spark, "faq_state", out_dir))
    return C.live_rows(written, FAQ_VALUES)


def catalog_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change feed between the catalog snapshot and its merged current state."""
    old = read_table(spark, base_dir, "catalog_products")
    state = merged_state(spark, base_dir, "catalog_products", "product_changes", PRODUCT_VALUES)
    new = C.live_rows(state, PRODUCT_VALUES)
    return C.snapshot_diff(old, new, PRODUCT_VALUES)


def validate_change_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suspect rows of both change logs, written to ``change_log_quarantine``."""
    products = C.suspect_changes(
        read_table(spark, base_dir, "product_changes"), read_table(spark, base_dir, "catalog_products"),
        "description", "product_changes",
    )
    faqs = C.suspect_changes(
        read_table(spark, base_dir, "faq_changes"), read_table(spark, base_dir, "faq_entries"),
        "question", "faq_changes",
    )
    return write_table(products.unionByName(faqs), result_path(spark, "change_log_quarantine", out_dir))


def catalog_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised product names carried by more than one catalog id."""
    catalog = read_table(spark, base_dir, "catalog_products").select(
        "id", "description", normalise_key("product").alias("name")
    )
    return (
        catalog.groupBy("name")
        .agg(
            F.countDistinct("id").alias("id_count"),
            F.array_sort(F.collect_set("id")).alias("ids"),
            F.countDistinct("description").alias("distinct_descriptions"),
        )
        .where(F.col("id_count") >= 2)
    )


def faq_conflicting_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised FAQ questions with several ids, and whether answers differ."""
    faq = read_table(spark, base_dir, "faq_entries").select(
        "id", normalise_key("question").alias("normalized_question"), normalise_key("answer").alias("_answer")
    )
    return (
        faq.groupBy("normalized_question")
        .agg(
            F.countDistinct("id").alias("id_count"),
            F.array_sort(F.collect_set("id")).alias("ids"),
            F.countDistinct("_answer").alias("distinct_answers"),
        )
        .where(F.col("id_count") >= 2)
        .withColumn("conflicting", F.col("distinct_answers") > 1)
    )


# Reference SQL (DuckDB, tables registered as views under their names).
COMPACT_CHANGE_LOG_SQL = """
SELECT DISTINCT id, change_type, version, changed_at, product, description
FROM (SELECT *, max(version) OVER (PARTITION BY id) AS top FROM product_changes)
WHERE version = top
"""

_MERGED_STATE_SQL = """
WITH events AS (
  SELECT id, {a}, {b}, 0 AS version, 'insert' AS change_type FROM {snapshot}
  UNION ALL
  SELECT id, {a}, {b}, version, change_type FROM {log}
  WHERE change_type IN ('insert', 'update', 'delete')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM events
)
SELECT id, {a}, {b}, version FROM ranked WHERE rn = 1 AND change_type <> 'delete'
"""

MERGE_PRODUCT_CHANGES_SQL = _MERGED_STATE_SQL.format(
    a="product", b="description", snapshot="catalog_products", log="product_changes"
)
MERGE_FAQ_CHANGES_SQL = _MERGED_STATE_SQL.format(
    a="question", b="answer", snapshot="faq_entries", log="faq_changes"
)

CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH new AS ({MERGE_PRODUCT_CHANGES_SQL})
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.product AS old_product, o.description AS old_description,
       n.product AS new_product, n.description AS new_description
FROM catalog_products o FULL OUTER JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.product IS DISTINCT FROM n.product OR o.description IS DISTINCT FROM n.description
"""

# Unicode White_Space: ASCII controls, NEL and every separator (\p{Z}).
WHITE_SPACE_RUN_SQL = "[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+"


def key_sql(c: str) -> str:
    """Reference-SQL form of the normalised comparison key."""
    return "trim(regexp_replace(lower(nfc_normalize(" + c + ")), '" + WHITE_SPACE_RUN_SQL + "', ' ', 'g'))"


CATALOG_DUPLICATE_NAMES_SQL = f"""
SELECT {key_sql('product')} AS name,
       count(DISTINCT id) AS id_count,
       list_sort(list(DISTINCT id)) AS ids,
       count(DISTINCT description) AS distinct_descriptions
FROM catalog_products
GROUP BY 1
HAVING count(DISTINCT id) >= 2
"""

FAQ_CONFLICTING_ANSWERS_SQL = f"""
SELECT {key_sql('question')} AS normalized_question,
       count(DISTINCT id) AS id_count,
       list_sort(list(DISTINCT id)) AS ids,
       count(DISTINCT {key_sql('answer')}) AS distinct_answers,
       count(DISTINCT {key_sql('answer')}) > 1 AS conflicting
FROM faq_entries
GROUP BY 1
HAVING count(DISTINCT id) >= 2
"""

_SUSPECT_SQL = """
WITH pv AS (
  SELECT id, version, count(*) AS copies, any_value(change_type) AS change_type,
         max(CASE WHEN {text} IS NULL THEN 1 ELSE 0 END) AS null_text
  FROM {log} GROUP BY id, version
), ev AS (
  SELECT id, version, change_type FROM pv WHERE change_type IN ('insert', 'update', 'delete')
  UNION ALL SELECT id, 0, 'insert' FROM {snapshot}
), tl AS (
  SELECT *, lag(change_type) OVER (PARTITION BY id ORDER BY version) AS prev FROM ev
)
SELECT '{log}' AS source, id, version, 'replay' AS reason, copies FROM pv WHERE copies > 1
UNION ALL
SELECT '{log}', id, version, 'bad_change_type', 1 FROM pv
WHERE change_type IS NULL OR change_type NOT IN ('insert', 'update', 'delete')
UNION ALL
SELECT '{log}', id, version, 'missing_text', 1 FROM pv
WHERE change_type IN ('insert', 'update') AND null_text = 1
UNION ALL
SELECT '{log}', id, version, 'absent_key', 1 FROM tl
WHERE change_type IN ('update', 'delete') AND (prev IS NULL OR prev NOT IN ('insert', 'update'))
"""

VALIDATE_CHANGE_LOG_SQL = (
    "SELECT * FROM ("
    + _SUSPECT_SQL.format(text="description", log="product_changes", snapshot="catalog_products")
    + ") UNION ALL SELECT * FROM ("
    + _SUSPECT_SQL.format(text="question", log="faq_changes", snapshot="faq_entries")
    + ")"
)
