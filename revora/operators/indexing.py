"""Keeping a vector index in step with its source table.

Rows whose indexed text is unchanged keep their stored vector; only new ids
and changed texts are embedded again (NULL equals NULL when comparing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revora.functions.vectors import MODEL_ID, with_token_vector


def refresh_index(prior: DataFrame, current: DataFrame, text_col: str, value_cols: Sequence[str],
                  model_id: str = MODEL_ID) -> DataFrame:
    """Index rows for ``current`` (one per live id), reusing prior vectors.

    Returns the index columns plus ``reembedded``. The prior index must carry
    ``id``, the text column and ``vector``.
    """
    old = prior.select(
        "id", F.col(text_col).alias("_old_text"), F.col("vector").alias("_old_vec"),
        F.lit(True).alias("_was_indexed"),
    )
    j = current.select("id", *value_cols).join(old, "id", "left")
    reembed = F.col("_was_indexed").isNull() | ~F.col(text_col).eqNullSafe(F.col("_old_text"))
    j = j.withColumn("reembedded", reembed)
    empty = F.array().cast("array<struct<token:string,weight:double>>")
    fresh = with_token_vector(j.where(F.col("reembedded")), text_col, "vector").withColumn(
        "vector", F.coalesce("vector", empty)
    )
    kept = j.where(~F.col("reembedded")).withColumn("vector", F.col("_old_vec"))
    cols = ["id", *value_cols, "reembedded", "vector"]
    both = fresh.select(*cols).unionByName(kept.select(*cols))
    return both.select(
        *cols[:-1], F.sha2(F.col(text_col), 256).alias("text_hash"), F.lit(model_id).alias("model_id"), "vector"
    )
