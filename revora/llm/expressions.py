"""Column expressions that several jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row.

    An expression that a higher-order function refers to from inside its lambda
    is otherwise computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
