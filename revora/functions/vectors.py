"""Sparse token-count vectors and their cosine, as Spark column expressions.

A text's vector is its token counts (tokens as in the analysis rules),
L2-normalised and stored sparsely as ``array<struct<token, weight>>``. The
cosine of two texts is then the sum of weight products over shared tokens:
exact, free of hashing collisions, and independent of any vocabulary, so an
index can gain new texts without re-embedding the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revora.functions import analysis as A

VECTOR_TYPE = "array<struct<token:string,weight:double>>"
MODEL_ID = "token-counts-cosine/v1"

# Scores are rounded half up to 6 decimals. Sums in another order differ in
# their last bits, so this margin lifts every tie to the same side.
TIE_MARGIN = 1e-12


def with_token_vector(df: DataFrame, text_col: str, out_col: str = "vector") -> DataFrame:
    """Add the L2-normalised sparse token-count vector of a text column.

    NULL text gives NULL; text without tokens gives an empty (zero) vector.
    Counting runs per row in the JVM, so no shuffle is needed.
    """
    A.ensure_registered(df.sparkSession)
    toks = F.sort_array(F.expr(A.tokens_sql(A.norm_sql(f"`{text_col}`"))))
    staged = df.withColumn("_toks", toks).withColumn("_uniq", F.array_distinct("_toks"))
    # Sorted, equal tokens stand side by side: a token's count is the distance
    # from its first place to the next token's. The last place is the array's end.
    places = F.sequence(F.lit(0), F.size("_toks"))
    firsts = F.filter(places, lambda i: ~F.get("_toks", i).eqNullSafe(F.get("_toks", i - 1)))
    staged = staged.withColumn("_firsts", firsts)
    counts = F.transform("_uniq", lambda t, i: F.get("_firsts", i + 1) - F.get("_firsts", i))
    staged = staged.withColumn("_cnt", counts)
    norm = F.sqrt(F.aggregate("_cnt", F.lit(0).cast("double"), lambda a, c: a + c * c))
    staged = staged.withColumn("_norm", norm)
    # The norm enters the zip as an array so that it is computed once per row
    # rather than inlined into the lambda for every token.
    vector = F.transform(
        F.arrays_zip(
            F.col("_uniq").alias("t"), F.col("_cnt").alias("c"),
            F.array_repeat("_norm", F.size("_uniq")).alias("n"),
        ),
        lambda s: F.struct(s["t"].alias("token"), (s["c"] / s["n"]).alias("weight")),
    )
    return staged.withColumn(out_col, F.when(F.col("_toks").isNotNull(), vector)).drop(
        "_toks", "_uniq", "_firsts", "_cnt", "_norm"
    )


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two sparse vectors; 0 if either is empty, NULL if either is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    # The product is NULL for a token that only one of them has.
    products = F.map_zip_with(F.map_from_entries(a), F.map_from_entries(b), lambda token, x, y: x * y)
    dot = F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, p: acc + F.coalesce(p, F.lit(0.0)))
    return F.when(a.isNotNull() & b.isNotNull(), dot)


def round_score(c: Column) -> Column:
    return F.round(c + TIE_MARGIN, 6)
