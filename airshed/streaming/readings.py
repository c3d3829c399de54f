"""Continuous jobs over loads arriving in the readings table.

* Capture: append each distinct row once; exact replays vanish, corrections
  (new value or stamp) survive. The target table itself is the memory of
  what was seen: each micro-batch is anti-joined with the target's rows from
  the same months, loads and hours, so no second copy of the table is kept as
  streaming state, and a replayed batch appends nothing twice.
* Daily statistics: each micro-batch is merged into a stored clean table and
  the daily groups it touches are recomputed; both steps are idempotent,
  so a replayed batch changes nothing.
* Pollution episodes: the hours above a limit are kept in a table of their own,
  refreshed like the daily statistics, and joined into episodes when read.
* Latest values: a streaming aggregation keeps, per location and pollutant,
  the valid row that is greatest in (time, load, sensor, value) order, which
  is exactly the newest clean reading whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.ordering import null_safe_on
from airshed.operators.cleaning import keep_first, non_negative_filter, parameter_filter
from airshed.operators.exposure import DAILY_LIMITS
from airshed.operators.latest import LATEST_COLUMNS
from airshed.operators.series import high_hours, hour_start, pollution_episodes
from airshed.plans.maintenance import (
    CLEAN_TABLE_SCHEMA,
    merge_clean_table,
    read_daily_table,
    refresh_daily_table,
    refresh_day_groups,
)
from airshed.schema import POLLUTANTS, RAW_COLUMNS, RAW_SCHEMA, READING_KEY
from airshed.sources.readings_table import append_readings, create_readings_table, read_readings_table
from airshed.streaming.sources import file_stream, prefer_rocksdb_state, run_until_drained

HIGH_HOURS_SCHEMA = (
    T.StructType()
    .add("location_id", T.LongType())
    .add("parameter", T.StringType())
    .add("units", T.StringType())
    .add("hour", T.LongType())
    .add("value", T.DoubleType())
    .add("measurement_date", T.DateType())
    .add("reading_month", T.StringType())
    .add("key_bucket", T.IntegerType())
)
LATEST_SCHEMA = (
    "location_id bigint, location string, lat double, lon double, parameter string, value double, "
    "datetime timestamp"
)


def _value_key(c: str = "value") -> Column:
    """The value with -0.0 folded into 0.0, so equal numbers deduplicate together."""
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c))


def _within(name: str, row: Row) -> Column:
    """True where ``name`` lies in the batch's range; where it is NULL, if the batch has a NULL."""
    low, high = (F.timestamp_micros(F.lit(row[f"{end}_{name}"])) for end in ("min", "max"))
    return F.col(name).between(low, high) | (F.col(name).isNull() & F.lit(row[f"nulls_{name}"] > 0))


def may_repeat(batch: DataFrame) -> Column:
    """A filter for stored rows that can equal one of ``batch``: same partition, load stamps and times in range.

    It has one term for each (year, month) of the batch and reaches the files: other
    partitions aren't listed, and row groups of other loads aren't read.
    """
    ranged = ("ingestion_datetime", "datetime")
    ends = [
        end
        for c in ranged
        for end in (
            F.min(F.unix_micros(c)).alias(f"min_{c}"),
            F.max(F.unix_micros(c)).alias(f"max_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"),
        )
    ]
    found = F.lit(False)
    for row in batch.groupBy("year", "month").agg(*ends).collect():
        same = F.col("year").eqNullSafe(F.lit(row["year"])) & F.col("month").eqNullSafe(F.lit(row["month"]))
        found = found | (same & _within(ranged[0], row) & _within(ranged[1], row))
    return found


def one_of_each(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One of the rows of ``batch`` that are equal in ``columns``, with the value's key as ``_vkey``.

    Few rows repeat within a file, so they are dealt out by reading and load first, and
    equal ones then meet by sorting, which needs no table of all distinct rows in memory.
    """
    keys = {"lat": _value_key("lat"), "lon": _value_key("lon"), "_vkey": _value_key()}
    return keep_first(
        batch.withColumns(keys).repartition(*READING_KEY, "ingestion_datetime"), columns, [F.asc("datetime")]
    )


def capture_readings(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends every not-yet-seen row of the stream to ``target`` (partitioned by year and month)."""
    create_readings_table(spark, target)
    columns = [c for c in RAW_COLUMNS if c != "value"] + ["_vkey"]

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = one_of_each(batch, columns).persist()
        seen = read_readings_table(spark, target).where(may_repeat(rows))
        seen = seen.withColumn("_vkey", _value_key())
        append_readings(rows.join(seen, null_safe_on(rows, seen, columns), "left_anti").drop("_vkey"), target)
        rows.unpersist()

    stream = file_stream(spark, source, RAW_SCHEMA, glob, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_readings_table(spark, target)


def maintain_daily_stats(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps ``state``/daily equal to the daily statistics of everything streamed so far."""
    clean_path, daily_path = f"{state}/clean", f"{state}/daily"

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        merge_clean_table(spark, clean_path, batch, f"{state}/staging/clean")
        clean = spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(clean_path)
        refresh_daily_table(spark, daily_path, clean, batch, f"{state}/staging/daily", source_is_clean=True)
        batch.unpersist()

    stream = file_stream(spark, source, RAW_SCHEMA, glob, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_daily_table(spark, daily_path)


def maintain_pollution_episodes(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    limits: Sequence[tuple[str, str, float]] = DAILY_LIMITS,
    max_gap_hours: int = 3,
) -> DataFrame:
    """Keeps ``state``/high-hours current with everything streamed so far, and returns its episodes.

    Late loads and corrections recompute the hours of the days they touch, in
    whatever order they arrive, so nothing is dropped for lateness.
    """
    clean_path, high_path = f"{state}/clean", f"{state}/high-hours"
    parameters = sorted({p for p, _, _ in limits})
    with_day = lambda rows: high_hours(rows, limits).withColumn("measurement_date", F.to_date(hour_start("hour")))

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.where(F.col("parameter").isin(parameters)).persist()
        merge_clean_table(spark, clean_path, batch, f"{state}/staging/clean", parameters)
        clean = spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(clean_path)
        refresh_day_groups(spark, high_path, HIGH_HOURS_SCHEMA, clean, batch, f"{state}/staging/high-hours", with_day)
        batch.unpersist()

    stream = file_stream(spark, source, RAW_SCHEMA, glob, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    return pollution_episodes(spark.read.schema(HIGH_HOURS_SCHEMA).parquet(high_path), max_gap_hours)


def _latest_order() -> Column:
    """Ascending key whose minimum is the newest clean reading of a location and pollutant."""
    def first_nulls_last(c: Column) -> list[Column]:
        return [c.isNull(), c]

    return F.struct(
        *first_nulls_last(-F.unix_micros("datetime")),
        *first_nulls_last(-F.unix_micros("ingestion_datetime")),
        *first_nulls_last(-F.col("sensors_id")),
        F.when(F.isnan("value"), F.lit(0)).otherwise(F.lit(1)),
        -F.col("value"),
        *first_nulls_last(F.col("location")),
        *first_nulls_last(F.col("lat")),
        *first_nulls_last(F.col("lon")),
        *first_nulls_last(F.col("units")),
        *first_nulls_last(F.col("month")),
        *first_nulls_last(F.col("year")),
    )


def maintain_latest_values(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    parameters: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Keeps ``target`` equal to the newest clean reading per (location, pollutant)."""
    prefer_rocksdb_state(spark)
    stream = file_stream(spark, source, RAW_SCHEMA, glob, max_files_per_trigger)
    valid = non_negative_filter(parameter_filter(stream, parameters))
    payload = F.struct(*[F.col(c) for c in LATEST_COLUMNS])
    latest = valid.groupBy("location_id", "parameter").agg(F.min_by(payload, _latest_order()).alias("_row"))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.select("_row.*").write.mode("overwrite").parquet(target)

    writer = latest.writeStream.outputMode("complete").foreachBatch(publish)
    run_until_drained(writer, checkpoint)
    return spark.read.schema(LATEST_SCHEMA).parquet(target).select(*LATEST_COLUMNS)
