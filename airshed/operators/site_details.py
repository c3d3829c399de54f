"""Readings with the site details that the catalog listed at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.cleaning import CLEAN_CTE

DETAILS = ("name", "locality", "provider", "is_monitor", "fetched_at")


def readings_with_site(clean: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each clean reading with its location's newest listing not later than the reading.

    A reading older than every listing takes the earliest one; a location that
    the catalog never lists keeps its readings, with NULL details. Each listing
    is valid from its fetch to the next, so a reading meets exactly one.
    ``local_date`` is the reading's calendar date in the listing's time zone.
    """
    fetches = Window.partitionBy("location_id").orderBy("fetched_at")
    listed = (
        snapshots.where("fetched_at IS NOT NULL")
        .dropDuplicates(["location_id", "fetched_at"])
        .select(
            F.col("location_id").alias("_site"),
            "timezone",
            *DETAILS,
            F.when(F.lag("fetched_at").over(fetches).isNotNull(), F.col("fetched_at")).alias("_from"),
            F.lead("fetched_at").over(fetches).alias("_to"),
        )
    )
    valid = (F.col("_from").isNull() | (F.col("datetime") >= F.col("_from"))) & (
        F.col("_to").isNull() | (F.col("datetime") < F.col("_to"))
    )
    return clean.join(listed, (F.col("location_id") == F.col("_site")) & valid, "left").select(
        "location_id", "sensors_id", "datetime", "parameter", "units", "value", *DETAILS,
        F.to_date(F.from_utc_timestamp("datetime", F.col("timezone"))).alias("local_date"),
    )


# The same result as standalone SQL (used by the tests), over air_quality_raw and location_catalog.
READINGS_WITH_SITE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, listed AS (
  SELECT DISTINCT ON (location_id, fetched_at) * FROM location_catalog
), picked AS (
  SELECT c.*, l.name, l.locality, l.provider, l.is_monitor, l.fetched_at, l.timezone,
         row_number() OVER (
           PARTITION BY c.location_id, c.sensors_id, c.datetime, c.parameter
           ORDER BY l.fetched_at <= c.datetime DESC,
                    CASE WHEN l.fetched_at <= c.datetime THEN -epoch_us(l.fetched_at) ELSE epoch_us(l.fetched_at) END
         ) AS rn
  FROM clean c LEFT JOIN listed l ON c.location_id = l.location_id
)
SELECT location_id, sensors_id, datetime, parameter, units, value, name, locality, provider, is_monitor, fetched_at,
       CAST(timezone(timezone, datetime) AS DATE) AS local_date
FROM picked WHERE rn = 1
"""
)
