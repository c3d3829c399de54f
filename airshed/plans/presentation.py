"""Named presentation views over the readings table.

The views are stored SQL text over the table's name, not snapshots of a
DataFrame, so a query made after more loads are appended sees them without
republishing. Their SQL is tested equal to the DataFrame operators.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from airshed.schema import RAW_SCHEMA
from airshed.sources.tables import table_scan

VIEW_NAMES = ("air_quality", "latest_param_values_per_location", "daily_air_quality_stats")

# Clean readings: listed pollutants, non-negative values, newest load per reading. Few
# readings repeat within a file, so they are dealt out before they are sorted by load.
CLEAN_VIEW_SQL = """
CREATE OR REPLACE VIEW {ns}.air_quality AS
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units,
       value, month, year, ingestion_datetime
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY location_id, sensors_id, datetime, parameter
           ORDER BY ingestion_datetime DESC NULLS LAST, value DESC NULLS LAST,
                    location ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST,
                    units ASC NULLS LAST, month ASC NULLS LAST, year ASC NULLS LAST) AS rn
  FROM (
    SELECT /*+ REPARTITION(location_id, sensors_id, datetime, parameter) */ *
    FROM {table}
    WHERE parameter IN ('co', 'no', 'no2', 'nox', 'o3', 'pm25') AND value >= 0
  ) passing
) ranked
WHERE rn = 1
"""

# Latest value per location and pollutant, one column per pollutant.
LATEST_VIEW_SQL = """
CREATE OR REPLACE VIEW {ns}.latest_param_values_per_location AS
SELECT location_id, location, lat, lon, datetime,
       first(CASE WHEN parameter = 'co' THEN value END, true) AS co,
       first(CASE WHEN parameter = 'no' THEN value END, true) AS no,
       first(CASE WHEN parameter = 'no2' THEN value END, true) AS no2,
       first(CASE WHEN parameter = 'nox' THEN value END, true) AS nox,
       first(CASE WHEN parameter = 'o3' THEN value END, true) AS o3,
       first(CASE WHEN parameter = 'pm25' THEN value END, true) AS pm25
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY location_id, parameter
           ORDER BY datetime DESC NULLS LAST, ingestion_datetime DESC NULLS LAST,
                    sensors_id DESC NULLS LAST) AS rn
  FROM {ns}.air_quality
) ranked
WHERE rn = 1
GROUP BY location_id, location, lat, lon, datetime
"""

# Daily mean per location, label, day, coordinates, pollutant and unit (UTC days).
DAILY_VIEW_SQL = """
CREATE OR REPLACE VIEW {ns}.daily_air_quality_stats AS
SELECT location_id, location, to_date(datetime) AS measurement_date,
       CAST(dayofweek(datetime) - 1 AS BIGINT) AS weekday_number,
       date_format(datetime, 'EEEE') AS weekday,
       CAST(CASE WHEN dayofweek(datetime) IN (1, 7) THEN 1 ELSE 0 END AS INT) AS is_weekend,
       lat, lon, parameter, units, avg(value) AS average_value
FROM {ns}.air_quality
GROUP BY location_id, location, to_date(datetime), CAST(dayofweek(datetime) - 1 AS BIGINT),
         date_format(datetime, 'EEEE'),
         CAST(CASE WHEN dayofweek(datetime) IN (1, 7) THEN 1 ELSE 0 END AS INT),
         lat, lon, parameter, units
"""


def _plain(path: str) -> str:
    """A path without its scheme's empty authority and final slash, to compare two spellings."""
    return re.sub(r"^file:/*", "/", path).rstrip("/")


def register_readings_table(
    spark: SparkSession, name: str, path: str, partitioned: bool = True
) -> None:
    """Names the readings stored at ``path`` as table ``name`` (its namespace created if absent).

    A table already registered for ``path`` picks up partitions written by path
    since; one that holds other data is left alone and raises a ValueError.
    """
    namespace = name.rsplit(".", 1)[0] if "." in name else None
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    if spark.catalog.tableExists(name):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        if _plain(described["data_type"]) != _plain(path):
            raise ValueError(f"table {name} holds the data at {described['data_type']}, not at {path}")
        if partitioned:
            spark.sql(f"MSCK REPAIR TABLE {name}")
        spark.sql(f"REFRESH TABLE {name}")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    partition = " PARTITIONED BY (year, month)" if partitioned else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partition} LOCATION '{path}'")
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def publish_views(spark: SparkSession, table: str = "raw.air_quality", namespace: str = "presentation") -> None:
    """Creates or replaces the three presentation views over ``table``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for sql in (CLEAN_VIEW_SQL, LATEST_VIEW_SQL, DAILY_VIEW_SQL):
        spark.sql(sql.format(ns=namespace, table=table))


def count_views(spark: SparkSession, namespace: str = "presentation") -> DataFrame:
    """One row per presentation view with the number of rows it yields now."""
    counts = [(v, table_scan(spark, f"{namespace}.{v}").count()) for v in VIEW_NAMES]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
