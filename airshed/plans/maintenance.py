"""Keeping stored tables current without rebuilding them from every load.

The stored clean-readings and daily tables are partitioned by the UTC month
of the reading (``reading_month``) and a hash bucket of key columns
(``key_bucket``: location and sensor for clean readings, location and
pollutant for daily rows). Both are functions of a reading's key, so every
load of a reading, and every daily group, lives in one partition: a merge
rewrites only the (month, bucket) partitions new loads touch, and a busy
site is spread over many buckets. The rewrite is staged first and then
swapped in with a dynamic partition overwrite. A run that stops while it
swaps leaves its rewrite complete in the staging folder; the next merge
finishes that swap before it adds its own loads. All merges into one table
therefore share one staging folder, and run one at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators.cleaning import clean_readings, latest_load, non_negative_filter, parameter_filter
from airshed.operators.daily import daily_stats
from airshed.schema import DAILY_SCHEMA, POLLUTANTS, RAW_COLUMNS, RAW_SCHEMA, READING_KEY
from airshed.sources.readings_table import create_marker, files_kept_open, folders_in, path_exists, remove_own_folder
from airshed.sources.tables import conform

MONTH_PARTITION = "reading_month"
BUCKET_PARTITION = "key_bucket"
PARTITIONS = (MONTH_PARTITION, BUCKET_PARTITION)
KEY_BUCKETS = 32
SWAPPED = ".swapped"  # ends the name of the marker beside a staged rewrite that is in the table
MOST_SPANS = 32
CLEAN_BUCKET_KEY = ("location_id", "sensors_id")
DAILY_BUCKET_KEY = ("location_id", "parameter")
CLEAN_TABLE_SCHEMA = T.StructType(
    [*RAW_SCHEMA.fields, T.StructField(MONTH_PARTITION, T.StringType()), T.StructField(BUCKET_PARTITION, T.IntegerType())]
)
DAILY_TABLE_SCHEMA = T.StructType(
    [*DAILY_SCHEMA.fields, T.StructField(MONTH_PARTITION, T.StringType()), T.StructField(BUCKET_PARTITION, T.IntegerType())]
)


def reading_month(ts: str | Column) -> Column:
    """'yyyy-MM' of a UTC instant or date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def key_bucket(*cols: str, buckets: int = KEY_BUCKETS) -> Column:
    """A stable bucket number in [0, buckets) from key columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def with_partitions(df: DataFrame, when: str, bucket_key: Sequence[str]) -> DataFrame:
    """Adds the month and bucket partition columns, from the time column ``when`` and key columns."""
    return df.withColumn(MONTH_PARTITION, reading_month(when)).withColumn(BUCKET_PARTITION, key_bucket(*bucket_key))


def _write_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    writer = df.hint("rebalance", *PARTITIONS).write.mode(mode).partitionBy(*PARTITIONS)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with files_kept_open(df.sparkSession):
        writer.parquet(path)


def _swap_in(spark: SparkSession, changed: DataFrame, path: str, staging: str) -> None:
    """Stages ``changed`` and then replaces exactly its partitions in the table at ``path``."""
    own = f"{staging}/{uuid.uuid4().hex}"
    with files_kept_open(changed.sparkSession):
        changed.hint("rebalance", *PARTITIONS).write.partitionBy(*PARTITIONS).parquet(own)
    _write_partitioned(spark.read.schema(changed.schema).parquet(own), path)
    create_marker(spark, f"{own}{SWAPPED}")
    for made in (own, f"{own}{SWAPPED}"):
        remove_own_folder(spark, made)


def _finish_swap(spark: SparkSession, schema: T.StructType, path: str, staging: str) -> None:
    """Finishes the swap of an earlier run that stopped in it, and marks it as done."""
    for left in folders_in(spark, staging):
        if path_exists(spark, f"{left}/_SUCCESS") and not path_exists(spark, f"{left}{SWAPPED}"):
            _write_partitioned(spark.read.schema(schema).parquet(left), path)
            create_marker(spark, f"{left}{SWAPPED}")


def _in_months(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The touched partitions of a stored table; other months are not listed or read."""
    months = [r[0] for r in touched.select(MONTH_PARTITION).distinct().collect()]
    return stored.where(F.col(MONTH_PARTITION).isin(months)).join(touched, list(PARTITIONS), "left_semi")


def _dealt_out(rows: DataFrame) -> DataFrame:
    """Rows with all loads of a reading in one task.

    Few readings repeat within a file, so picking the newest load there first would
    sort nearly all its rows in memory for little.
    """
    return rows.repartition(*READING_KEY)


def store_clean_table(raw: DataFrame, path: str, parameters: Sequence[str] = POLLUTANTS) -> None:
    """Writes clean readings of ``raw`` as the stored clean table at ``path``."""
    _write_partitioned(with_partitions(clean_readings(_dealt_out(raw), parameters), "datetime", CLEAN_BUCKET_KEY), path)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(path), RAW_SCHEMA)


def merge_clean_table(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    staging: str,
    parameters: Sequence[str] = POLLUTANTS,
) -> None:
    """Merges new loads into the stored clean table at ``path``.

    A stored row is replaced only when a new row passes the filters and
    wins the load order; untouched readings stay; new readings are added.
    Only the reading months the new loads touch are rewritten, and merging
    the same loads again changes nothing.
    """
    _finish_swap(spark, CLEAN_TABLE_SCHEMA, path, staging)
    candidates = non_negative_filter(parameter_filter(new_rows, parameters)).select(*RAW_COLUMNS)
    newest = lambda rows: with_partitions(latest_load(_dealt_out(rows)), "datetime", CLEAN_BUCKET_KEY)
    if not path_exists(spark, path):
        _write_partitioned(newest(candidates), path)
        return
    touched = with_partitions(candidates, "datetime", CLEAN_BUCKET_KEY).select(*PARTITIONS).distinct()
    stored = spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(path)
    affected = _in_months(stored, touched)
    _swap_in(spark, newest(affected.select(*RAW_COLUMNS).unionByName(candidates)), path, staging)


def _loaded_by(since: _dt.datetime) -> Column:
    """True for rows loaded at or before ``since``; rows without a stamp count as new."""
    return F.coalesce(F.col("ingestion_datetime") <= F.lit(since).cast("timestamp"), F.lit(False))


def clean_merge(
    spark: SparkSession, raw: DataFrame, since: _dt.datetime, path: str, staging: str
) -> DataFrame:
    """Stores clean readings of the loads up to ``since``, then merges the later loads in."""
    old = _loaded_by(since)
    store_clean_table(raw.where(old), path)
    merge_clean_table(spark, path, raw.where(~old), staging)
    return read_clean_table(spark, path)


def touched_groups(new_rows: DataFrame) -> DataFrame:
    """(location_id, UTC date, parameter) triples carried by new loads, any parameter or value."""
    return new_rows.select(
        "location_id", F.to_date("datetime").alias("measurement_date"), "parameter"
    ).distinct()


def spans_of_days(days: Sequence[_dt.date], most: int = MOST_SPANS) -> list[tuple[_dt.date, _dt.date]]:
    """At most ``most`` spans (first day, day after the last) that cover ``days``; the narrowest gaps are bridged."""
    days = sorted(set(days))
    gaps = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[: most - 1]
    cuts = [0, *sorted(i for i in gaps if (days[i] - days[i - 1]).days > 1), len(days)]
    return [(days[a], days[b - 1] + _dt.timedelta(days=1)) for a, b in zip(cuts, cuts[1:]) if a < b]


def _on_days(source: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """The rows of ``source`` on or near the given UTC days, by filters that reach the files."""
    day = lambda d: F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc))
    near = F.lit(False)
    for first, end in spans_of_days(days):
        near = near | ((F.col("datetime") >= day(first)) & (F.col("datetime") < day(end)))
    if MONTH_PARTITION in source.columns:
        source = source.where(F.col(MONTH_PARTITION).isin(sorted({f"{d:%Y-%m}" for d in days})))
    return source.where(near)


def store_daily_table(clean: DataFrame, path: str) -> None:
    _write_partitioned(with_partitions(daily_stats(clean), "measurement_date", DAILY_BUCKET_KEY), path)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.schema(DAILY_TABLE_SCHEMA).parquet(path), DAILY_SCHEMA)


def refresh_day_groups(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    source: DataFrame,
    new_rows: DataFrame,
    staging: str,
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Replaces the stored rows of every (location, day, pollutant) group the new loads touch.

    ``compute`` makes the table's rows, with their ``measurement_date``, from those
    readings of ``source`` that lie in touched groups. Of ``source``, only the touched
    days are read, and only their months if it has that partition. The table has the
    columns of ``schema``, which ends with the two partition columns.
    """
    _finish_swap(spark, schema, path, staging)
    triples = touched_groups(new_rows)
    keys = ["location_id", "measurement_date", "parameter"]
    days = [r[0] for r in triples.select("measurement_date").distinct().collect() if r[0]]
    subset = _on_days(source, days).withColumn("measurement_date", F.to_date("datetime")).join(triples, keys, "left_semi")
    fresh = with_partitions(compute(subset.select(*RAW_COLUMNS)), "measurement_date", DAILY_BUCKET_KEY)
    if not path_exists(spark, path):
        _write_partitioned(fresh, path)
        return
    touched = with_partitions(triples, "measurement_date", DAILY_BUCKET_KEY).select(*PARTITIONS).distinct()
    stored = _in_months(spark.read.schema(schema).parquet(path), touched)
    kept = stored.join(triples, keys, "left_anti").select(*schema.names)
    _swap_in(spark, kept.unionByName(fresh.select(*schema.names)), path, staging)


def refresh_daily_table(
    spark: SparkSession, path: str, source: DataFrame, new_rows: DataFrame, staging: str, source_is_clean: bool
) -> None:
    """Replaces the stored daily rows of every group the new loads touch.

    ``source`` holds all readings (raw, or already cleaned when
    ``source_is_clean``). Each reading's loads share one group, so cleaning only
    the touched groups is exact.
    """
    compute = lambda rows: daily_stats(rows if source_is_clean else clean_readings(rows))
    refresh_day_groups(spark, path, DAILY_TABLE_SCHEMA, source, new_rows, staging, compute)


def daily_refresh(
    spark: SparkSession, raw: DataFrame, since: _dt.datetime, path: str, staging: str
) -> DataFrame:
    """Stores daily statistics of the loads up to ``since``, then refreshes the groups later loads touch."""
    old = _loaded_by(since)
    store_daily_table(clean_readings(raw.where(old)), path)
    new_rows = raw.where(~old)
    refresh_daily_table(spark, path, raw, new_rows, staging, source_is_clean=False)
    return read_daily_table(spark, path)


def compact_readings(raw: DataFrame, path: str, sort_within: Sequence[str] = READING_KEY) -> DataFrame:
    """Rewrites the readings into a new table partitioned by year and month, in larger files.

    Rows are rebalanced by partition (large months split over several
    writers, small ones merged) and sorted by reading key inside each file,
    which tightens Parquet min/max statistics for later filters. Every row is
    kept, repeats included; the source is only read.
    """
    spark = raw.sparkSession
    (
        conform(raw, RAW_SCHEMA)
        .hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", *sort_within)
        .write.mode("errorifexists")
        .partitionBy("year", "month")
        .parquet(path)
    )
    return conform(spark.read.schema(RAW_SCHEMA).parquet(path), RAW_SCHEMA)


def middle_load_stamp(raw: DataFrame) -> _dt.datetime:
    """A load stamp near the middle of the table's loads, to split it into stored and new loads."""
    stamps = raw.select("ingestion_datetime").distinct()
    micros = stamps.agg(F.percentile_approx(F.unix_micros("ingestion_datetime"), 0.5)).first()[0]
    if micros is None:
        return _dt.datetime(1970, 1, 1)
    return _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=int(micros))
