"""Reading the project's tables from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet``. Columns are selected by
name in the canonical order and cast to the canonical types, so a table
written with partition columns at the end, or with narrower integer types,
reads the same. Selecting by name also lets Parquet prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.schema import TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name and in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def arriving_files(folder: str, name: str) -> str:
    """A path pattern for streaming a table's files, whether it is one file, several or a folder of them."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A project table from ``folder``, conformed to its schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """A catalog table or view by qualified name, whole or with only the given columns."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "air_quality_raw")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "location_catalog")


def station_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_readings")


def station_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_updates")


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_lines")


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_listing")


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "backfill_requests")
