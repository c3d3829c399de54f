"""Sort orders and null-safe comparisons used by the ranking operators.

Spark orders NaN above every number, so a descending order puts NaN first
and ``desc_nulls_last`` puts NULL after every number.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def asc_first(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def desc_last(*cols: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def null_safe_on(left: DataFrame, right: DataFrame, cols: Iterable[str]) -> Column:
    """Join condition equal on every column, NULL matching NULL."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and NaN equal to NaN."""
    return ~a.eqNullSafe(b)
