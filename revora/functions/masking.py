"""Masking of personal data in text, as Spark regex expressions.

Each matched span becomes a tag such as ``[EMAIL]``; every other character is
kept. Tags contain no digit or ``@``, so masking twice equals masking once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revora.functions.text import col_of

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"

# Applied in this order; numeric spans must not touch another digit.
MASK_RULES = (
    ("EMAIL", r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"),
    ("PHONE", r"(?<![0-9])\([0-9]{2}\) ?[0-9]{4,5}-[0-9]{4}(?![0-9])"),
    ("TAX_ID", r"(?<![0-9])(?:[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11})(?![0-9])"),
    ("IP", r"(?<![0-9])" + _OCTET + r"(?:\." + _OCTET + r"){3}(?![0-9])"),
)


def mask_text(c: Column | str, labels: tuple[str, ...] | None = None) -> tuple[Column, Column]:
    """(masked text, number of replaced spans) for a text column."""
    text = col_of(c)
    count = F.lit(0)
    for label, pattern in MASK_RULES:
        if labels is not None and label not in labels:
            continue
        count = count + F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))
        text = F.regexp_replace(text, pattern, f"[{label}]")
    return text, count.cast("int")


def masked_spans(c: Column | str) -> dict[str, Column]:
    """By label, the spans that :func:`mask_text` replaces, in order of appearance."""
    text, spans = col_of(c), {}
    for label, pattern in MASK_RULES:
        spans[label] = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        text = F.regexp_replace(text, pattern, f"[{label}]")
    return spans
