"""Column names, keys and schemas shared by every job.

The readings table is long-format: one row per reading per load. Loads are
append-only, so the same reading can appear several times and the newest
load of a reading is its current version.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six pollutants the presentation layer keeps, as stored (lower case).
POLLUTANTS = ("co", "no", "no2", "nox", "o3", "pm25")

# Identifies one reading across loads.
READING_KEY = ("location_id", "sensors_id", "datetime", "parameter")

# Identifies one reading's content for the duplicate audit; sensors are not part of it.
CONTENT_KEY = ("location_id", "datetime", "parameter", "units", "value")

# Unique key of the keyed station table.
STATION_KEY = ("station_id", "timestamp")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensors_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("ingestion_datetime", T.TimestampType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Field names of a source CSV file, in their usual order; files may reorder them.
ARCHIVE_FIELDS = (
    "location_id",
    "sensors_id",
    "location",
    "datetime",
    "lat",
    "lon",
    "parameter",
    "units",
    "value",
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("measurement_date", T.DateType()),
        T.StructField("weekday_number", T.LongType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("average_value", T.DoubleType()),
    ]
)
DAILY_COLUMNS = tuple(f.name for f in DAILY_SCHEMA.fields)
DAILY_GROUP = tuple(c for c in DAILY_COLUMNS if c != "average_value")

STATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
    ]
)

STATION_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
    ]
)
STATION_UPDATE_COLUMNS = tuple(f.name for f in STATION_UPDATE_SCHEMA.fields)

CATALOG_SENSOR = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("is_mobile", T.BooleanType()),
        T.StructField("is_monitor", T.BooleanType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("sensors", T.ArrayType(CATALOG_SENSOR)),
        T.StructField("datetime_first", T.TimestampType()),
        T.StructField("datetime_last", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("start_month", T.StringType()),
        T.StructField("end_month", T.StringType()),
        T.StructField("location_ids", T.ArrayType(T.LongType())),
        T.StructField("source_base", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "air_quality_raw": RAW_SCHEMA,
    "location_catalog": CATALOG_SCHEMA,
    "archive_listing": LISTING_SCHEMA,
    "archive_lines": LINES_SCHEMA,
    "backfill_requests": REQUEST_SCHEMA,
    "station_readings": STATION_SCHEMA,
    "station_updates": STATION_UPDATE_SCHEMA,
}
