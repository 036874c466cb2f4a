"""Loading headed UTF-8 CSV exports into typed tables, with a quarantine.

Files are read with declared schemas (never inferred): BIGINT ids, INT,
DATE, TIMESTAMP and STRING exactly as in :data:`revora.sources.tables.SCHEMAS`.
Fields may be double-quoted with quotes doubled and may span lines; an
unquoted empty field is NULL and a quoted empty field is an empty string.
Values are kept byte for byte (no trimming). A record whose fields do not
parse, or that has the wrong number of fields, is not loaded: it goes to the
quarantine with its file name and raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.sources.tables import SCHEMAS, materialize, write_table

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "enforceSchema": "false",
}
CORRUPT = "_corrupt_record"
# The CSV parser already yields NULL for an unquoted empty field; a sentinel
# null marker keeps a quoted empty field ("") as an empty string.
READ_OVERRIDES = {"nullValue": "\u0000<null>\u0000", "emptyValue": ""}


def read_csv_table(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined records) of one table's CSV files."""
    schema = SCHEMAS[table] + f", {CORRUPT} STRING"
    raw = (
        spark.read.options(**CSV_OPTIONS).options(**READ_OVERRIDES)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .schema(schema).csv(folder)
        .withColumn("_file", F.input_file_name())
    )
    # Spark forbids queries that only touch the corrupt-record column of a
    # raw CSV scan, so the parsed rows are materialised once first.
    raw = materialize(raw)
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT, "_file")
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(
        F.lit(table).alias("table"), F.col("_file").alias("file_name"), F.col(CORRUPT).alias("raw_text"),
    )
    return good, bad


def ingest_csv_tables(spark: SparkSession, csv_root: str, out_root: str,
                      tables: Sequence[str]) -> dict[str, DataFrame]:
    """Load each ``<csv_root>/<table>`` folder into ``<out_root>/<table>``;
    quarantined records of all tables go to ``<out_root>/quarantine``."""
    loaded: dict[str, DataFrame] = {}
    quarantine = None
    for table in tables:
        good, bad = read_csv_table(spark, f"{csv_root}/{table}", table)
        loaded[table] = write_table(good, f"{out_root}/{table}")
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    write_table(quarantine, f"{out_root}/quarantine")
    return loaded
