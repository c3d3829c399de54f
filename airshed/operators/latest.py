"""Latest value of each pollutant per location, and its wide (pivoted) form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.ordering import desc_last
from airshed.operators.cleaning import CLEAN_CTE, keep_first
from airshed.schema import POLLUTANTS

LATEST_COLUMNS = ("location_id", "location", "lat", "lon", "parameter", "value", "datetime")
PIVOT_GROUP = ("location_id", "location", "lat", "lon", "datetime")


def latest_per_parameter(clean: DataFrame) -> DataFrame:
    """Newest clean reading per (location_id, parameter), across the location's sensors.

    Ties on time go to the newest load, then the greatest sensor id. There is
    no staleness cutoff. The partial group limit before the shuffle keeps the
    exchange at one row per key and map task, so a busy site costs no more
    shuffle than a quiet one.
    """
    order = desc_last("datetime", "ingestion_datetime", "sensors_id")
    return keep_first(clean, ["location_id", "parameter"], order).select(*LATEST_COLUMNS)


def latest_pivot(latest: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """One column per pollutant, grouped by location, label, coordinates and time.

    A location whose pollutants were last seen at different times (or under a
    different label) has several rows. Values are listed, so Spark needs no
    extra job to discover them.
    """
    return (
        latest.groupBy(*PIVOT_GROUP)
        .pivot("parameter", list(parameters))
        .agg(F.first("value"))
        .select(*PIVOT_GROUP, *[F.col(p).cast("double").alias(p) for p in parameters])
    )


def map_points(pivot: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """The map's marker table: each pivot row with label, coordinates, time and pollutants."""
    return pivot.select(*PIVOT_GROUP, *parameters)


LATEST_PER_PARAMETER_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT location_id, location, lat, lon, parameter, value, datetime
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY location_id, parameter
           ORDER BY datetime DESC, ingestion_datetime DESC, sensors_id DESC) AS rn2
  FROM clean
) WHERE rn2 = 1
"""
)

LATEST_PIVOT_SQL = (
    "WITH latest AS ("
    + LATEST_PER_PARAMETER_SQL
    + """)
SELECT location_id, location, lat, lon, datetime,
       max(CASE WHEN parameter = 'co' THEN value END) AS co,
       max(CASE WHEN parameter = 'no' THEN value END) AS "no",
       max(CASE WHEN parameter = 'no2' THEN value END) AS no2,
       max(CASE WHEN parameter = 'nox' THEN value END) AS nox,
       max(CASE WHEN parameter = 'o3' THEN value END) AS o3,
       max(CASE WHEN parameter = 'pm25' THEN value END) AS pm25
FROM latest
GROUP BY location_id, location, lat, lon, datetime
"""
)
