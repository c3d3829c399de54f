"""Month strings of backfill requests and the archive's partition paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid request month: four digits, a hyphen, month 1-12 in one or two digits.
MONTH_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"


def is_valid_month(s: str | Column) -> Column:
    """True for a well-formed month string, False for NULL or anything else."""
    col = F.col(s) if isinstance(s, str) else s
    return F.coalesce(col.rlike(MONTH_PATTERN), F.lit(False))


def month_start(s: str | Column) -> Column:
    """First day of a valid month string; NULL when the string is invalid."""
    col = F.col(s) if isinstance(s, str) else s
    parts = F.split(col, "-")
    return F.when(
        is_valid_month(col),
        F.make_date(parts.getItem(0).cast("int"), parts.getItem(1).cast("int"), F.lit(1)),
    )


def month_series(start: Column, end: Column) -> Column:
    """Inclusive array of first-of-month dates from start to end; empty when reversed."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(start, end, F.expr("interval 1 month")),
    ).otherwise(F.array().cast("array<date>"))


def two_digit_month(d: Column) -> Column:
    return F.date_format(d, "MM")


def partition_glob(base: Column, location_id: Column, year: Column, month: Column) -> Column:
    """Glob of one archive partition folder: base/locationid=ID/year=YYYY/month=MM/*."""
    return F.concat(
        base,
        F.lit("/locationid="),
        location_id.cast("string"),
        F.lit("/year="),
        year.cast("string"),
        F.lit("/month="),
        month,
        F.lit("/*"),
    )
