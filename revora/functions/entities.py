"""Extraction of the entities that a list of labels asks for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from revora.functions import analysis as A
from revora.functions.masking import masked_spans

# Label of each kind of personal data, and the masking rule that finds it.
PERSONAL_DATA = {"email": "EMAIL", "telefone": "PHONE", "cpf": "TAX_ID", "ip": "IP"}
LABELS = ("produto", *PERSONAL_DATA)


def _pairs(label: str, values: Column) -> Column:
    return F.transform(F.array_distinct(values), lambda v: F.struct(F.lit(label).alias("label"), v.alias("value")))


def extract_entities(column: str, labels: Sequence[str] = LABELS) -> Column:
    """(label, value) pairs found in a text column, in the order of ``labels``
    and then of first appearance, each once.

    Products get their catalog spelling; personal data is copied as written.
    A NULL text holds no entity.
    """
    unknown = set(labels) - set(LABELS)
    if unknown:
        raise ValueError(f"unknown labels {sorted(unknown)}; known: {list(LABELS)}")
    spans = masked_spans(column)
    none = F.array().cast("array<struct<label:string,value:string>>")
    found = [none]
    for label in dict.fromkeys(labels):
        values = (F.expr(A.mentions_from_nfc_sql(A.nfc_sql(f"`{column}`"))) if label == "produto"
                  else spans[PERSONAL_DATA[label]])
        found.append(F.coalesce(_pairs(label, values), none))
    return F.concat(*found)
