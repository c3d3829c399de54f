"""The append-only readings table, stored as Parquet partitioned by year and month.

A table is named by its path (any Hadoop URI, so it holds a slash) or by its
catalog name. Loads through the catalog name register new partitions, so views
over the table see the rows at once. Appends are rebalanced by partition before
writing: Spark's adaptive execution splits a very large month into several
writer tasks and merges small ones, so files stay near the advisory size. A task
then has few months, and keeps their files open instead of sorting its rows by month.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.schema import RAW_SCHEMA
from airshed.sources.tables import conform

PARTITION_COLUMNS = ("year", "month")
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 32


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders in ``path``, oldest first; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    found = [f for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []
    return [f.getPath().toString() for f in sorted(found, key=lambda f: f.getModificationTime())]


def create_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty file."""
    fs, p = _fs_path(spark, path)
    fs.create(p).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder or marker this process created earlier in the same run (staging output)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def create_readings_table(spark: SparkSession, table: str) -> None:
    """Creates an empty readings table at path ``table`` unless one exists; existing rows stay.

    A catalog table must exist already (see ``register_readings_table``).
    """
    if "/" in table and not path_exists(spark, table):
        spark.createDataFrame([], RAW_SCHEMA).write.partitionBy(*PARTITION_COLUMNS).parquet(table)


def read_readings_table(spark: SparkSession, table: str) -> DataFrame:
    """The readings table with its columns in the canonical order."""
    return conform(spark.read.schema(RAW_SCHEMA).parquet(table) if "/" in table else spark.table(table), RAW_SCHEMA)


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes keep a file open per partition, so that tasks needn't hold their rows to sort them.

    A task with more than ``MOST_OPEN_FILES`` partitions sorts its remaining rows. A limit
    that was set before is kept.
    """
    before = spark.conf.get(OPEN_FILES_CONF)
    if before == "0":
        spark.conf.set(OPEN_FILES_CONF, str(MOST_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def append_readings(rows: DataFrame, table: str) -> None:
    """Appends rows to the table, partitioned by year and month."""
    rows = conform(rows, RAW_SCHEMA).hint("rebalance", *PARTITION_COLUMNS)
    with files_kept_open(rows.sparkSession):
        if "/" in table:
            rows.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(table)
        else:
            rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def rows_of_load(spark: SparkSession, table: str, ingested_at) -> DataFrame:
    """The rows of one load, identified by its load stamp."""
    stamp = F.lit(ingested_at).cast("timestamp")
    return read_readings_table(spark, table).where(F.col("ingestion_datetime") == stamp)
