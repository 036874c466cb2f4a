"""Linking extracted product names to catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revora.functions.text import normalise_key


def catalog_link_table(catalog: DataFrame) -> DataFrame:
    """One row per normalised catalog name: its lowest id and that row's description."""
    return catalog.groupBy(normalise_key("product").alias("_name")).agg(
        F.min("id").alias("product_id"),
        F.min_by("description", "id").alias("description"),
    )


def link_products(analysed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add product_id and description of the lowest catalog id with the same
    normalised name; duplicate catalog names never multiply rows."""
    links = catalog_link_table(catalog)
    keyed = analysed.withColumn("_name", normalise_key("product"))
    return keyed.join(links, "_name", "left").drop("_name")
