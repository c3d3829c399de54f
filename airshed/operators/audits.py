"""Audits of loads, folders, sites, units and sensor series.

Aggregations that need a distinct count run in two levels (group by the
distinct key first, then count), which keeps each shuffle partially
combined instead of expanding rows per distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import measurement_date
from airshed.functions.ordering import differs
from airshed.operators.cleaning import CLEAN_CTE
from airshed.schema import READING_KEY


def load_history(raw: DataFrame) -> DataFrame:
    """Per load stamp: rows, distinct locations, distinct (location, year, month), event-time range."""
    parts = raw.groupBy("ingestion_datetime", "location_id", "year", "month").agg(
        F.count(F.lit(1)).alias("_n"), F.min("datetime").alias("_first"), F.max("datetime").alias("_last")
    )
    return parts.groupBy("ingestion_datetime").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count_distinct("location_id").cast("long").alias("location_count"),
        F.count(F.lit(1)).cast("long").alias("partition_count"),
        F.min("_first").alias("first_datetime"),
        F.max("_last").alias("last_datetime"),
    )


def reload_corrections(raw: DataFrame) -> DataFrame:
    """Readings whose value differs between their first and their last load.

    Within one load the greatest value counts (NaN above numbers, NULL
    below). NULL differs from a number; NULL equals NULL and NaN equals NaN.
    """
    per_load = raw.groupBy(*READING_KEY, "ingestion_datetime").agg(F.max("value").alias("_v"))
    per_key = per_load.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("ingestion_datetime").alias("first_ingestion"),
        F.max("ingestion_datetime").alias("last_ingestion"),
        F.min_by("_v", "ingestion_datetime").alias("first_value"),
        F.max_by("_v", "ingestion_datetime").alias("last_value"),
    )
    return per_key.where(
        (F.col("loads") >= 2) & differs(F.col("first_value"), F.col("last_value"))
    ).select(*READING_KEY, F.col("loads").cast("long"), "first_ingestion", "last_ingestion",
             "first_value", "last_value")


def month_path_mismatch(raw: DataFrame) -> DataFrame:
    """Rows whose folder year and month differ from the UTC year and month of the reading."""
    folder_month = F.when(F.col("month").rlike(r"^[0-9]+\z"), F.col("month").try_cast("long"))
    tagged = raw.select(
        "year",
        "month",
        "location_id",
        F.year("datetime").cast("long").alias("datetime_year"),
        F.month("datetime").cast("long").alias("datetime_month"),
        folder_month.alias("_m"),
    )
    differing = tagged.where(
        ~F.col("year").eqNullSafe(F.col("datetime_year"))
        | F.col("_m").isNull()
        | (F.col("_m") != F.col("datetime_month"))
    )
    keys = ["year", "month", "datetime_year", "datetime_month"]
    per_location = differing.groupBy(*keys, "location_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_location.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("location_count"),
    )


def unlisted_locations(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Locations with readings but no catalog entry, and catalog sites without readings."""
    counts = raw.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"))
    listed = catalog.select(F.col("location_id").alias("_cid")).distinct()
    both = counts.join(listed, counts["location_id"] == listed["_cid"], "full_outer")
    return both.where(F.col("location_id").isNull() | F.col("_cid").isNull()).select(
        F.coalesce(F.col("location_id"), F.col("_cid")).alias("location_id"),
        F.when(F.col("_cid").isNull(), F.lit("readings_only")).otherwise(F.lit("catalog_only")).alias("side"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("row_count"),
    )


def units_per_parameter(clean: DataFrame) -> DataFrame:
    """Per (parameter, units): rows, sensors, locations, and how many units the parameter has."""
    sensors = clean.groupBy("parameter", "units", "location_id", "sensors_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    pairs = sensors.groupBy("parameter", "units").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("sensor_count"),
        F.count_distinct("location_id").cast("long").alias("location_count"),
    )
    per_parameter = Window.partitionBy("parameter")
    return pairs.withColumn("units_for_parameter", F.count(F.lit(1)).over(per_parameter).cast("long"))


def location_attribute_drift(clean: DataFrame) -> DataFrame:
    """Locations carrying more than one (label, lat, lon) combination, one row per combination."""
    combos = clean.groupBy("location_id", "location", "lat", "lon").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )
    per_location = Window.partitionBy("location_id")
    return (
        combos.withColumn("_k", F.count(F.lit(1)).over(per_location))
        .where(F.col("_k") > 1)
        .drop("_k")
    )


def daily_completeness(clean: DataFrame) -> DataFrame:
    """Readings per sensor, pollutant and UTC day, with the day's first and last reading time."""
    return (
        clean.withColumn("measurement_date", measurement_date("datetime"))
        .groupBy("location_id", "sensors_id", "parameter", "measurement_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("readings"),
            F.min("datetime").alias("first_reading"),
            F.max("datetime").alias("last_reading"),
        )
    )


def sensor_gaps(clean: DataFrame, max_gap_hours: float = 1.0) -> DataFrame:
    """Consecutive readings of a (location, sensor, pollutant) series more than an hour apart.

    Each series is split into UTC days: neighbours inside a day come from a
    window over that day alone, and the step into a day comes from a window
    over the per-day first and last times, so one very long series never
    has to be sorted inside a single task.
    """
    series = ["location_id", "sensors_id", "parameter"]
    # A repeated time only adds a zero-length step, which the threshold drops,
    # so the times need no separate deduplication.
    times = clean.select(*series, "datetime").where(F.col("datetime").isNotNull())
    times = times.withColumn("_day", F.to_date("datetime"))
    in_day = Window.partitionBy(*series, "_day").orderBy("datetime")
    inner = times.select(
        *series, F.lag("datetime").over(in_day).alias("gap_start"), F.col("datetime").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    days = times.groupBy(*series, "_day").agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    across = days.select(
        *series,
        F.lag("_last").over(Window.partitionBy(*series).orderBy("_day")).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)
    return (
        inner.unionByName(across)
        .withColumn("gap_hours", hours)
        .where(F.col("gap_hours") > F.lit(float(max_gap_hours)))
    )


def approx_distinct_sensors(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per pollutant and UTC day: exact reading count and a sketch estimate of distinct sensors."""
    return (
        clean.withColumn("measurement_date", measurement_date("datetime"))
        .groupBy("parameter", "measurement_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("readings"),
            F.approx_count_distinct(F.struct("location_id", "sensors_id"), rsd).cast("long").alias("sensors"),
        )
    )


def sensor_recency_rank(clean: DataFrame) -> DataFrame:
    """Numbers each sensor's readings from newest (rn = 1) to oldest, keeping every row.

    Equal times are ordered by value (NaN first) and then parameter. A sensor
    has one reading per pollutant and hour, which bounds its window.
    """
    newest = Window.partitionBy("location_id", "sensors_id").orderBy(
        F.col("datetime").desc_nulls_last(), F.col("value").desc_nulls_last(), F.col("parameter").asc_nulls_last()
    )
    return clean.select("location_id", "sensors_id", "datetime", "parameter", "value").withColumn(
        "rn", F.row_number().over(newest).cast("long")
    )


def stuck_sensor_runs(clean: DataFrame, min_readings: int = 3) -> DataFrame:
    """Stretches in which a sensor reports one value at least ``min_readings`` times in a row.

    Successive readings lie at most an hour apart. NaN ends a run and is never
    part of one; changes of label, coordinates or units do not matter.

    Only the first and last reading of each run are kept and paired in time order,
    so one sort serves every step and no run is held in a table of groups.
    """
    series = ["location_id", "sensors_id", "parameter"]
    in_time = Window.partitionBy(*series).orderBy("datetime")
    step = F.unix_micros("datetime") - F.unix_micros(F.lag("datetime").over(in_time))
    goes_on = (F.col("value") == F.lag("value").over(in_time)) & (step <= 3_600_000_000)
    ends = (
        clean.select(*series, "datetime", "value")
        .withColumns({"_goes_on": F.coalesce(goes_on, F.lit(False)), "_n": F.row_number().over(in_time)})
        .withColumn("_last", ~F.lead("_goes_on", 1, False).over(in_time))
        .where(~F.col("_goes_on") | F.col("_last"))
    )
    # The row after a run's first reading is its last one, unless they are the same.
    last = lambda c: F.when(F.col("_last"), F.col(c)).otherwise(F.lead(c).over(in_time))
    return (
        ends.withColumns({"run_end": last("datetime"), "readings": (last("_n") - F.col("_n") + 1).cast("long")})
        .where(~F.col("_goes_on") & ~F.isnan("value") & (F.col("readings") >= min_readings))
        .select(*series, F.col("datetime").alias("run_start"), "run_end", "value", "readings")
    )


# The same results as standalone SQL (used by the tests), over tables or views named as the project's tables.

LOAD_HISTORY_SQL = """
SELECT ingestion_datetime, count(*) AS row_count, count(DISTINCT location_id) AS location_count,
       count(DISTINCT (location_id, year, month)) AS partition_count,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM air_quality_raw GROUP BY ingestion_datetime
"""

RELOAD_CORRECTIONS_SQL = """
WITH per_load AS (
  SELECT location_id, sensors_id, datetime, parameter, ingestion_datetime, max(value) AS v
  FROM air_quality_raw GROUP BY ALL
), per_key AS (
  SELECT location_id, sensors_id, datetime, parameter, count(*) AS loads,
         min(ingestion_datetime) AS first_ingestion, max(ingestion_datetime) AS last_ingestion
  FROM per_load GROUP BY ALL
)
SELECT k.*, f.v AS first_value, l.v AS last_value
FROM per_key k
JOIN per_load f ON f.location_id = k.location_id AND f.sensors_id = k.sensors_id
  AND f.datetime = k.datetime AND f.parameter IS NOT DISTINCT FROM k.parameter
  AND f.ingestion_datetime = k.first_ingestion
JOIN per_load l ON l.location_id = k.location_id AND l.sensors_id = k.sensors_id
  AND l.datetime = k.datetime AND l.parameter IS NOT DISTINCT FROM k.parameter
  AND l.ingestion_datetime = k.last_ingestion
WHERE k.loads >= 2 AND f.v IS DISTINCT FROM l.v
"""

MONTH_PATH_MISMATCH_SQL = """
WITH t AS (
  SELECT year, month, location_id,
         CAST(year(timezone('UTC', datetime)) AS BIGINT) AS datetime_year,
         CAST(month(timezone('UTC', datetime)) AS BIGINT) AS datetime_month,
         CASE WHEN regexp_full_match(month, '[0-9]+') THEN CAST(month AS BIGINT) END AS m
  FROM air_quality_raw
)
SELECT year, month, datetime_year, datetime_month, count(*) AS row_count,
       count(DISTINCT location_id) AS location_count
FROM t
WHERE year IS DISTINCT FROM datetime_year OR m IS NULL OR m <> datetime_month
GROUP BY ALL
"""

UNLISTED_LOCATIONS_SQL = """
WITH r AS (SELECT location_id, count(*) AS n FROM air_quality_raw GROUP BY 1),
c AS (SELECT DISTINCT location_id FROM location_catalog)
SELECT coalesce(r.location_id, c.location_id) AS location_id,
       CASE WHEN c.location_id IS NULL THEN 'readings_only' ELSE 'catalog_only' END AS side,
       coalesce(r.n, 0) AS row_count
FROM r FULL OUTER JOIN c ON r.location_id = c.location_id
WHERE r.location_id IS NULL OR c.location_id IS NULL
"""

UNITS_PER_PARAMETER_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, pairs AS (
  SELECT parameter, units, count(*) AS row_count,
         count(DISTINCT (location_id, sensors_id)) AS sensor_count,
         count(DISTINCT location_id) AS location_count
  FROM clean GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY parameter) AS units_for_parameter FROM pairs
"""
)

LOCATION_ATTRIBUTE_DRIFT_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, combos AS (
  SELECT location_id, location, lat, lon, count(*) AS row_count,
         min(datetime) AS first_datetime, max(datetime) AS last_datetime
  FROM clean GROUP BY ALL
)
SELECT * FROM combos
WHERE location_id IN (SELECT location_id FROM combos GROUP BY 1 HAVING count(*) > 1)
"""
)

DAILY_COMPLETENESS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT location_id, sensors_id, parameter, CAST(timezone('UTC', datetime) AS DATE) AS measurement_date,
       count(*) AS readings, min(datetime) AS first_reading, max(datetime) AS last_reading
FROM clean GROUP BY ALL
"""
)

SENSOR_GAPS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, t AS (SELECT DISTINCT location_id, sensors_id, parameter, datetime FROM clean),
steps AS (
  SELECT location_id, sensors_id, parameter,
         lag(datetime) OVER (PARTITION BY location_id, sensors_id, parameter ORDER BY datetime) AS gap_start,
         datetime AS gap_end
  FROM t
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM steps WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 1 HOUR
"""
)

SENSOR_RECENCY_RANK_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT location_id, sensors_id, datetime, parameter, value,
       row_number() OVER (PARTITION BY location_id, sensors_id
                          ORDER BY datetime DESC, value DESC NULLS LAST, parameter ASC) AS rn
FROM clean
"""
)


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Mean clean value per location, pollutant, unit and UTC hour of day: the diurnal cycle.

    Days are pooled; units are kept apart because they are never converted.
    """
    return (
        clean.withColumn("hour_of_day", F.hour("datetime").cast("int"))
        .groupBy("location_id", "parameter", "units", "hour_of_day")
        .agg(F.count(F.lit(1)).cast("long").alias("readings"), F.avg("value").alias("average_value"))
    )


def sensor_catalog_coverage(raw: DataFrame, current_catalog_sensors: DataFrame) -> DataFrame:
    """Sensors seen in the readings against the sensors the current catalog lists per site.

    ``current_catalog_sensors`` holds (location_id, sensor_id, parameter,
    units) from each site's latest listing. One row per (location_id,
    sensors_id) found on either side: status 'listed_and_reporting',
    'reporting_unlisted' or 'listed_silent', the number of loaded rows, and
    the listed parameter and units.
    """
    seen = raw.groupBy("location_id", "sensors_id").agg(F.count(F.lit(1)).alias("_n"))
    listed = current_catalog_sensors.groupBy("location_id", F.col("sensor_id").alias("sensors_id")).agg(
        F.min("parameter").alias("listed_parameter"), F.min("units").alias("listed_units"),
        F.lit(True).alias("_listed"),
    )
    both = seen.join(listed, ["location_id", "sensors_id"], "full_outer")
    status = (
        F.when(F.col("_n").isNull(), F.lit("listed_silent"))
        .when(F.col("_listed").isNull(), F.lit("reporting_unlisted"))
        .otherwise(F.lit("listed_and_reporting"))
    )
    return both.select(
        "location_id",
        "sensors_id",
        status.alias("status"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("row_count"),
        "listed_parameter",
        "listed_units",
    )


HOURLY_PROFILE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT location_id, parameter, units, CAST(hour(timezone('UTC', datetime)) AS INTEGER) AS hour_of_day,
       count(*) AS readings, avg(value) AS average_value
FROM clean GROUP BY ALL
"""
)

SENSOR_CATALOG_COVERAGE_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC) AS rn FROM location_catalog)
  WHERE rn = 1
), listed AS (
  SELECT location_id, s.sensor_id AS sensors_id, min(s.parameter) AS listed_parameter, min(s.units) AS listed_units
  FROM (SELECT location_id, unnest(sensors) AS s FROM cur) GROUP BY ALL
), seen AS (SELECT location_id, sensors_id, count(*) AS n FROM air_quality_raw GROUP BY ALL)
SELECT coalesce(seen.location_id, listed.location_id) AS location_id,
       coalesce(seen.sensors_id, listed.sensors_id) AS sensors_id,
       CASE WHEN seen.n IS NULL THEN 'listed_silent' WHEN listed.sensors_id IS NULL THEN 'reporting_unlisted'
            ELSE 'listed_and_reporting' END AS status,
       coalesce(seen.n, 0) AS row_count, listed_parameter, listed_units
FROM seen FULL OUTER JOIN listed ON seen.location_id = listed.location_id AND seen.sensors_id = listed.sensors_id
"""

STUCK_SENSOR_RUNS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, steps AS (
  SELECT *, lag(value) OVER series AS v, lag(datetime) OVER series AS t FROM clean
  WINDOW series AS (PARTITION BY location_id, sensors_id, parameter ORDER BY datetime)
), runs AS (
  SELECT *, sum(CASE WHEN v = value AND datetime - t <= INTERVAL 1 HOUR THEN 0 ELSE 1 END) OVER (
    PARTITION BY location_id, sensors_id, parameter ORDER BY datetime) AS run
  FROM steps
)
SELECT location_id, sensors_id, parameter, min(datetime) AS run_start, max(datetime) AS run_end,
       min(value) AS value, count(*) AS readings
FROM runs WHERE CAST(value AS VARCHAR) <> 'nan' GROUP BY location_id, sensors_id, parameter, run HAVING count(*) >= 3
"""
)
