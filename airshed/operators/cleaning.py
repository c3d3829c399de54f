"""Cleaning the append-only readings table.

Every load of a location-month is appended with its own load stamp, so a
reading can be stored several times. Cleaning keeps the six listed
pollutants with non-negative values and then, per reading key, the newest
load. Filtering comes first: a newer negative or NULL load never hides an
older valid one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.ordering import asc_last, desc_last
from airshed.schema import POLLUTANTS, RAW_COLUMNS, READING_KEY


def load_order() -> list[Column]:
    """Newest load first, then the greatest value (NaN above numbers, NULL last).

    The remaining columns only break ties between otherwise equal loads.
    """
    return [
        *desc_last("ingestion_datetime", "value"),
        *asc_last("location", "lat", "lon", "units", "month", "year"),
    ]


def parameter_filter(df: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Rows whose parameter is exactly one of ``parameters`` (case and spaces matter)."""
    return df.where(F.col("parameter").isin(list(parameters)))


def non_negative_filter(df: DataFrame) -> DataFrame:
    """Rows with ``value >= 0``; NULL is dropped, NaN (above every number) is kept."""
    return df.where(F.col("value") >= 0)


def negative_values(df: DataFrame) -> DataFrame:
    """Rows with ``value < 0``; NULL and NaN are not negative."""
    return df.where(F.col("value") < 0)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank: str = "_rn"
) -> DataFrame:
    """One row per key: the first in ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial group limit
    before the shuffle: each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def latest_load(df: DataFrame) -> DataFrame:
    """Per reading key, the row of the newest load (ties broken by :func:`load_order`)."""
    return keep_first(df, READING_KEY, load_order())


def clean_readings(raw: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Listed pollutants with non-negative values, then the newest load per reading."""
    return latest_load(non_negative_filter(parameter_filter(raw, parameters))).select(*RAW_COLUMNS)


def dedup_readings(raw: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """The newest load per reading of the listed pollutants, values unchecked.

    Unlike :func:`clean_readings` a newest load that is negative or NULL wins.
    """
    return latest_load(parameter_filter(raw, parameters)).select(*RAW_COLUMNS)


# The same cleaning as SQL over a table or view named air_quality_raw.
CLEAN_READINGS_SQL = """
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units,
       value, month, year, ingestion_datetime
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY location_id, sensors_id, datetime, parameter
           ORDER BY ingestion_datetime DESC NULLS LAST, value DESC NULLS LAST,
                    location ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST,
                    units ASC NULLS LAST, month ASC NULLS LAST, year ASC NULLS LAST) AS rn
  FROM air_quality_raw
  WHERE parameter IN ('co', 'no', 'no2', 'nox', 'o3', 'pm25') AND value >= 0
) ranked
WHERE rn = 1
"""

DEDUP_READINGS_SQL = """
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units,
       value, month, year, ingestion_datetime
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY location_id, sensors_id, datetime, parameter
           ORDER BY ingestion_datetime DESC NULLS LAST, value DESC NULLS LAST,
                    location ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST,
                    units ASC NULLS LAST, month ASC NULLS LAST, year ASC NULLS LAST) AS rn
  FROM air_quality_raw
  WHERE parameter IN ('co', 'no', 'no2', 'nox', 'o3', 'pm25')
) ranked
WHERE rn = 1
"""

NEGATIVE_VALUES_SQL = """
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units,
       value, month, year, ingestion_datetime
FROM air_quality_raw
WHERE value < 0 AND NOT isnan(value)
"""

# A common table expression named ``clean`` holding the clean readings, for composing SQL.
CLEAN_CTE = "clean AS (" + CLEAN_READINGS_SQL + ")"
