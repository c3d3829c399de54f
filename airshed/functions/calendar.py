"""Calendar attributes of a reading's UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def measurement_date(ts: str | Column = "datetime") -> Column:
    """UTC calendar date of an instant (the session runs in UTC)."""
    return F.to_date(ts)


def weekday_number(ts: str | Column = "datetime") -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("long")


def weekday_name(ts: str | Column = "datetime") -> Column:
    """Full English day name, 'Sunday' to 'Saturday'."""
    return F.date_format(ts, "EEEE")


def is_weekend(ts: str | Column = "datetime") -> Column:
    """1 on Saturday and Sunday, otherwise 0 (also when the time is NULL)."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("int")


def calendar_columns(ts: str = "datetime") -> dict[str, Column]:
    """The four calendar columns of the daily statistics, by name."""
    return {
        "measurement_date": measurement_date(ts),
        "weekday_number": weekday_number(ts),
        "weekday": weekday_name(ts),
        "is_weekend": is_weekend(ts),
    }
