"""Data-quality audits: profiles, duplicate checks and loss accounting.

Every audit is an aggregation, so the work is spread over all executors and
partially combined before each shuffle; only the small report leaves Spark.
NaN counts as missing wherever a column's completeness is measured.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.ordering import asc_first
from airshed.operators.cleaning import (
    CLEAN_CTE,
    keep_first,
    non_negative_filter,
    parameter_filter,
)
from airshed.operators.ordinal import exact_quantiles
from airshed.schema import CONTENT_KEY, POLLUTANTS, RAW_COLUMNS, READING_KEY

NUMERIC_PROFILE_COLUMNS = ("location_id", "sensors_id", "lat", "lon", "value", "year")
TEXT_PROFILE_COLUMNS = ("location", "parameter", "units", "month")
# Up to 200 parts, Spark writes rows straight to the file of their part; for more, it first sorts them in memory.
AUDIT_PARTS = 200


def present(c: str, nan_is_missing: bool = False) -> Column:
    """True where column ``c`` holds a value (NaN counts as missing on request)."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if nan_is_missing else col.isNotNull()


def count_present(c: str, nan_is_missing: bool = False) -> Column:
    return F.count(F.when(present(c, nan_is_missing), F.lit(1)))


def _names_table(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """A small table with one row per profiled column name."""
    return df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")


def counts_by_parameter(raw: DataFrame) -> DataFrame:
    """Per stored parameter code (NULL left out): non-missing entries of every other column."""
    others = [c for c in RAW_COLUMNS if c != "parameter"]
    return (
        raw.where(F.col("parameter").isNotNull())
        .groupBy("parameter")
        .agg(*[count_present(c, c == "value").alias(c) for c in others])
    )


def _numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) for every non-missing numeric value, as doubles."""
    stacked = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "v"
    )
    return stacked.where(present("v", nan_is_missing=True))


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def _numeric_profile(df: DataFrame, quartiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = _numeric_long(df, columns)
    names = _names_table(df, columns)
    stats = _moments(values)
    out = names.join(stats, "column_name", "left").join(quartiles, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def profile_numeric(clean: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact linear quartiles and max per numeric column."""
    values = _numeric_long(clean, columns)
    quartiles = exact_quantiles(
        values, "v", [0.25, 0.5, 0.75], ["column_name"], "linear", ["q25", "q50", "q75"]
    ).drop("n")
    return _numeric_profile(clean, quartiles, columns)


def approx_profile_numeric(
    clean: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """The numeric profile with quartiles from a quantile sketch.

    Each quartile is an actual value whose rank is within n / accuracy of
    the exact one; count, mean, std, min and max stay exact.
    """
    values = _numeric_long(clean, columns)
    q = values.groupBy("column_name").agg(
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    quartiles = q.select(
        "column_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))]
    )
    return _numeric_profile(clean, quartiles, columns)


def profile_categorical(clean: DataFrame, columns: Sequence[str] = TEXT_PROFILE_COLUMNS) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest) and its frequency per text column."""
    values = (
        clean.select(*columns)
        .unpivot([], list(columns), "column_name", "v")
        .where(F.col("v").isNotNull())
    )
    freq = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("v", F.struct((-F.col("n")).alias("neg_n"), F.col("v"))).alias("top"),
        F.max("n").alias("freq"),
    )
    return (
        _names_table(clean, columns)
        .join(stats, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
            "top",
            F.col("freq").cast("long").alias("freq"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-missing count of every column, with the row total."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[count_present(f.name, f.name == "value").alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").cast("long").alias("non_null"),
                F.col("_total").cast("long").alias("total_rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows))


def content_order() -> list[Column]:
    """Earliest load first, then sensor, then the remaining columns, NULLs first."""
    return asc_first("ingestion_datetime", "sensors_id", "location", "lat", "lon", "month", "year")


def duplicate_rows(
    df: DataFrame, keys: Sequence[str] = CONTENT_KEY, order: Sequence[Column] | None = None
) -> DataFrame:
    """Every row repeating the key of an earlier row (by default the reading content).

    Rows are ordered within a key by ``order`` (default: earliest load, then
    sensor and the other columns, NULLs first); all but the first are returned,
    repeated rows staying repeated. A key's rows are the loads of one reading;
    its window sorts on disk if they should be very many.
    """
    order = content_order() if order is None else list(order)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") > 1).drop("_place")


def drop_duplicate_rows(
    df: DataFrame, keys: Sequence[str] = CONTENT_KEY, order: Sequence[Column] | None = None
) -> DataFrame:
    """The first row of each key (by default the reading content), in ``order``."""
    order = content_order() if order is None else list(order)
    return keep_first(df, keys, order).select(*df.columns)


def preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in reading-key order (a top-n, not a full sort)."""
    return clean.orderBy(*[F.col(c).asc() for c in READING_KEY]).limit(n)


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Distinct rows without the load stamp: unchanged replays collapse, corrections remain.

    Few readings repeat within a file, so they are dealt out by key first, and equal
    ones then meet by sorting, which needs no table of all distinct rows in memory.
    """
    columns = [c for c in RAW_COLUMNS if c != "ingestion_datetime"]
    plus_zero = {c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in ("lat", "lon", "value")}  # for -0.0
    rows = raw.select(*columns).withColumns(plus_zero).repartition(*READING_KEY)
    return keep_first(rows, columns, [F.asc("datetime")])


def reading_lookup(
    clean: DataFrame,
    location_id: int = 2009,
    datetime: str = "2024-01-26 10:00:00",
    parameter: str = "pm25",
    units: str = "µg/m³",
    value: float = 14.0,
) -> DataFrame:
    """Clean rows equal to all five values; the time string is read as UTC, NaN matches nothing."""
    if value is None or math.isnan(value):
        return clean.where(F.lit(False))
    return clean.where(
        (F.col("location_id") == F.lit(location_id))
        & (F.col("datetime") == F.to_timestamp(F.lit(datetime), "yyyy-MM-dd HH:mm:ss"))
        & (F.col("parameter") == F.lit(parameter))
        & (F.col("units") == F.lit(units))
        & (F.col("value") == F.lit(float(value)))
    )


def _passing(raw: DataFrame, parameters: Sequence[str]) -> DataFrame:
    return non_negative_filter(parameter_filter(raw, parameters))


def quality_audit_report(raw: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """How many rows each standard check flags, one row per check.

    The table is read and shuffled once, by the columns that all keys share. Few
    readings repeat within a file, so they are dealt out before they are compared, and
    equal ones then meet by sorting, which needs no table of all distinct rows in memory.
    """
    value = F.col("value")
    listed = F.coalesce(F.col("parameter").isin(list(parameters)), F.lit(False))
    passing = listed & F.coalesce(value >= 0, F.lit(False))
    # Ordered by all other columns, so that copies of a row have the rank of the first.
    same_content = Window.partitionBy(*CONTENT_KEY).orderBy(*[c for c in RAW_COLUMNS if c not in CONTENT_KEY])
    same_reading = Window.partitionBy(*READING_KEY, "_passing").orderBy("datetime")
    rows = (
        raw.repartition(AUDIT_PARTS, *[c for c in CONTENT_KEY if c in READING_KEY])
        .withColumns({"_place": F.row_number().over(same_content), "_rank": F.rank().over(same_content)})
        .select(*READING_KEY, "value", "_place", "_rank", passing.alias("_passing"))
        .withColumn("_load", F.row_number().over(same_reading))
    )
    checks = {
        "null_value": value.isNull(),
        "nan_value": F.isnan(value),
        "negative_value": value < 0,
        "unlisted_parameter": ~listed,
        "exact_repeat": F.col("_place") > F.col("_rank"),
        "content_duplicate": F.col("_place") > 1,
        "superseded": F.col("_passing") & (F.col("_load") > 1),
    }
    return rows.agg(*[F.count_if(v).alias(k) for k, v in checks.items()]).unpivot([], list(checks), "check", "row_count")


def cleaning_loss_report(raw: DataFrame, parameters: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Per stored parameter: rows loaded, dropped as unlisted, dropped for value, superseded, kept."""
    listed = F.col("parameter").isin(list(parameters))
    listed = F.coalesce(listed, F.lit(False))
    valid = F.coalesce(F.col("value") >= 0, F.lit(False))
    totals = raw.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~listed, 1)).alias("not_listed"),
        F.count(F.when(listed & ~valid, 1)).alias("invalid_value"),
        F.count(F.when(listed & valid, 1)).alias("_passing"),
    )
    kept = (
        _passing(raw, parameters)
        .groupBy(*READING_KEY).count()
        .groupBy(F.col("parameter").alias("_p"))
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    joined = totals.join(kept, totals["parameter"].eqNullSafe(kept["_p"]), "left")
    kept_n = F.coalesce(F.col("kept"), F.lit(0))
    return joined.select(
        "parameter",
        F.col("raw_rows").cast("long"),
        F.col("not_listed").cast("long"),
        F.col("invalid_value").cast("long"),
        (F.col("_passing") - kept_n).cast("long").alias("superseded"),
        kept_n.cast("long").alias("kept"),
    )


__all__ = [
    "approx_profile_numeric",
    "cleaning_loss_report",
    "counts_by_parameter",
    "distinct_readings",
    "drop_duplicate_rows",
    "duplicate_rows",
    "preview",
    "profile_categorical",
    "profile_columns",
    "profile_numeric",
    "quality_audit_report",
    "reading_lookup",
]


# The same results as standalone SQL (used by the tests), over tables or views named as the project's tables.

COUNTS_BY_PARAMETER_SQL = """
SELECT parameter,
       count(location_id) AS location_id, count(sensors_id) AS sensors_id,
       count(location) AS location, count(datetime) AS datetime, count(lat) AS lat,
       count(lon) AS lon, count(units) AS units,
       count(CASE WHEN NOT isnan(value) THEN 1 END) AS value,
       count(month) AS month, count(year) AS year,
       count(ingestion_datetime) AS ingestion_datetime
FROM air_quality_raw
WHERE parameter IS NOT NULL
GROUP BY parameter
"""

_CONTENT_RANK = """
  SELECT *, row_number() OVER (
           PARTITION BY location_id, datetime, parameter, units, value
           ORDER BY ingestion_datetime ASC NULLS FIRST, sensors_id ASC NULLS FIRST,
                    location ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
                    month ASC NULLS FIRST, year ASC NULLS FIRST) AS rn
  FROM air_quality_raw
"""

DUPLICATE_ROWS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (" + _CONTENT_RANK + ") WHERE rn > 1"
)

DROP_DUPLICATE_ROWS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (" + _CONTENT_RANK + ") WHERE rn = 1"
)

DISTINCT_READINGS_SQL = """
SELECT DISTINCT location_id, sensors_id, location, datetime, lat, lon, parameter, units,
       value, month, year
FROM air_quality_raw
"""

PREVIEW_SQL = (
    "WITH " + CLEAN_CTE + " SELECT * FROM clean ORDER BY location_id, sensors_id, datetime, parameter LIMIT 5"
)

READING_LOOKUP_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT * FROM clean
WHERE location_id = 2009 AND datetime = TIMESTAMPTZ '2024-01-26 10:00:00+00'
  AND parameter = 'pm25' AND units = 'µg/m³' AND value = 14.0
"""
)

QUALITY_AUDIT_REPORT_SQL = """
WITH raw AS (SELECT * FROM air_quality_raw),
passing AS (
  SELECT * FROM raw
  WHERE parameter IN ('co', 'no', 'no2', 'nox', 'o3', 'pm25') AND value >= 0
)
SELECT 'null_value' AS "check", count(*) FILTER (WHERE value IS NULL) AS row_count FROM raw
UNION ALL SELECT 'nan_value', count(*) FILTER (WHERE isnan(value)) FROM raw
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE value < 0) FROM raw
UNION ALL SELECT 'unlisted_parameter',
  count(*) FILTER (WHERE parameter IS NULL OR parameter NOT IN ('co', 'no', 'no2', 'nox', 'o3', 'pm25'))
  FROM raw
UNION ALL SELECT 'exact_repeat', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM raw
  GROUP BY location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, month, year,
           ingestion_datetime)
UNION ALL SELECT 'content_duplicate', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM raw GROUP BY location_id, datetime, parameter, units, value)
UNION ALL SELECT 'superseded', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM passing GROUP BY location_id, sensors_id, datetime, parameter)
"""

CLEANING_LOSS_REPORT_SQL = """
WITH raw AS (
  SELECT *, coalesce(parameter IN ('co', 'no', 'no2', 'nox', 'o3', 'pm25'), false) AS listed,
         coalesce(value >= 0, false) AS valid
  FROM air_quality_raw
), kept AS (
  SELECT parameter, count(*) AS kept FROM (
    SELECT DISTINCT location_id, sensors_id, datetime, parameter FROM raw WHERE listed AND valid)
  GROUP BY parameter
), totals AS (
  SELECT parameter, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT listed) AS not_listed,
         count(*) FILTER (WHERE listed AND NOT valid) AS invalid_value,
         count(*) FILTER (WHERE listed AND valid) AS passing
  FROM raw GROUP BY parameter
)
SELECT t.parameter, raw_rows, not_listed, invalid_value,
       passing - coalesce(k.kept, 0) AS superseded, coalesce(k.kept, 0) AS kept
FROM totals t LEFT JOIN kept k ON t.parameter IS NOT DISTINCT FROM k.parameter
"""

PROFILE_NUMERIC_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, vals AS (
  UNPIVOT (SELECT CAST(location_id AS DOUBLE) AS location_id, CAST(sensors_id AS DOUBLE) AS sensors_id,
                  lat, lon, value, CAST(year AS DOUBLE) AS year FROM clean)
  ON location_id, sensors_id, lat, lon, value, year INTO NAME column_name VALUE v
), ok AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
names AS (SELECT unnest(['location_id', 'sensors_id', 'lat', 'lon', 'value', 'year']) AS column_name),
stats AS (
  SELECT column_name, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
         max(v) AS max
  FROM ok GROUP BY column_name
)
SELECT n.column_name, coalesce(s.count, 0) AS count, mean, std, min, q25, q50, q75, max
FROM names n LEFT JOIN stats s USING (column_name)
"""
)

PROFILE_CATEGORICAL_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, vals AS (
  UNPIVOT (SELECT location, parameter, units, month FROM clean)
  ON location, parameter, units, month INTO NAME column_name VALUE v
), freq AS (
  SELECT column_name, v, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v COLLATE "C" ASC) AS rn FROM freq
), names AS (SELECT unnest(['location', 'parameter', 'units', 'month']) AS column_name)
SELECT names.column_name,
       coalesce((SELECT sum(n) FROM freq f WHERE f.column_name = names.column_name), 0) AS count,
       coalesce((SELECT count(*) FROM freq f WHERE f.column_name = names.column_name), 0) AS "unique",
       r.v AS top, r.n AS freq
FROM names LEFT JOIN ranked r ON r.column_name = names.column_name AND r.rn = 1
"""
)
