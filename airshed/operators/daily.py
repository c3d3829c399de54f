"""Daily averages per location and pollutant, with calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_columns
from airshed.operators.cleaning import CLEAN_CTE
from airshed.schema import DAILY_COLUMNS, DAILY_GROUP


def with_calendar(clean: DataFrame) -> DataFrame:
    """Adds measurement_date, weekday_number, weekday and is_weekend (UTC)."""
    return clean.withColumns(calendar_columns("datetime"))


def daily_stats(clean: DataFrame) -> DataFrame:
    """Plain mean of value per location, label, day, coordinates, pollutant and unit.

    Sensors are pooled; labels and units are grouping keys as stored, so a
    renamed site or a second unit splits a day. Partial aggregation runs
    before the shuffle, so each map task sends one row per group and day.
    """
    return (
        with_calendar(clean)
        .groupBy(*DAILY_GROUP)
        .agg(F.avg("value").alias("average_value"))
        .select(*DAILY_COLUMNS)
    )


# Daily statistics as SQL over a table or view named air_quality_raw.
DAILY_STATS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, days AS (
  SELECT *, CAST(timezone('UTC', datetime) AS DATE) AS d FROM clean
)
SELECT location_id, location, d AS measurement_date,
       CAST(dayofweek(d) AS BIGINT) AS weekday_number,
       dayname(d) AS weekday,
       CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       lat, lon, parameter, units, avg(value) AS average_value
FROM days
GROUP BY ALL
"""
)
