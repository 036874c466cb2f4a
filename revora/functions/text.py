"""Column-level text normalisation and tokenisation.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside the JVM. Unicode NFC composition, which Spark SQL lacks as a
function, calls ICU4J (shipped with Spark) through ``reflect`` and only for
the rare texts that hold a combining mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revora.functions.analysis import ICU_NORMALIZER

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Unicode-aware white space (Java's \s is ASCII-only without the U flag).
WS_RUN = r"(?U)\s+"
COMBINING_MARK = r"\p{M}"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column, composed in the JVM by ICU4J.

    Only strings containing a combining mark can change under NFC, so only
    those are composed; the rest keep their value unchanged.
    """
    c = col_of(c)
    composed = F.reflect(F.lit(ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))
    return F.when(c.rlike(COMBINING_MARK), composed).otherwise(c)


def lower_nfc(c: Column | str) -> Column:
    return F.lower(nfc(c))


def tokens(c: Column | str, already_normalised: bool = False) -> Column:
    """Lower-cased NFC text split into maximal runs of letters and digits.

    NULL text gives NULL; empty or punctuation-only text gives an empty array.
    """
    c = col_of(c)
    base = c if already_normalised else lower_nfc(c)
    return F.regexp_extract_all(base, F.lit(TOKEN_PATTERN), 0)


def collapse_ws(c: Column | str) -> Column:
    """Runs of white space collapsed to one space, surrounding space removed."""
    return F.trim(F.regexp_replace(col_of(c), WS_RUN, " "))


def strip_ws(c: Column | str) -> Column:
    """Surrounding white space removed, inner spacing and case kept."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def normalise_key(c: Column | str) -> Column:
    """Comparison key: NFC, lower case, white space collapsed and trimmed."""
    return collapse_ws(F.lower(nfc(c)))


def has_letter_or_digit(c: Column | str) -> Column:
    return col_of(c).rlike(r"[\p{L}\p{N}]")


def text_hash(c: Column | str) -> Column:
    """Stable identifier of an exact text (NULL for NULL)."""
    return F.sha2(col_of(c), 256)


def prompt_concat(instruction: str, c: Column | str) -> Column:
    """Instruction followed directly by the text; NULL text gives NULL."""
    return F.concat(F.lit(instruction), col_of(c))


def label_array(*labels: str) -> Column:
    return F.array(*[F.lit(x) for x in labels])
