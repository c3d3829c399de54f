"""Change capture for the station table: stream batches in, insert keys not yet present.

Each micro-batch inserts, per new key, its first arrival, and only keys the
table does not hold yet; because that test reads the table itself, a
replayed batch inserts nothing twice. Rows with a NULL key are rejected.
The table is partitioned by the month of the key's timestamp, so a batch
reads back only the months its keys fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import keep_first
from airshed.operators.keyed import TABLE_COLUMNS, arrival_order, with_key
from airshed.schema import STATION_KEY, STATION_UPDATE_SCHEMA
from airshed.sources.readings_table import path_exists
from airshed.streaming.sources import file_stream, run_until_drained

TABLE_SCHEMA = "station_id string, timestamp timestamp, pm2_5 double, pm10 double, key_month string"


def _key_month(df: DataFrame) -> DataFrame:
    return df.withColumn("key_month", F.date_format("timestamp", "yyyy-MM"))


def read_station_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*TABLE_COLUMNS)


def _seed(spark: SparkSession, initial: DataFrame, table: str) -> None:
    """Writes ``initial`` unless a completed write did so; adds what an interrupted one left out."""
    if path_exists(spark, f"{table}/_SUCCESS"):
        return
    if path_exists(spark, table):
        stored = spark.read.schema(TABLE_SCHEMA).parquet(table).select(*STATION_KEY)
        initial = initial.join(stored, list(STATION_KEY), "left_anti")
    _key_month(initial.select(*TABLE_COLUMNS)).write.mode("append").partitionBy("key_month").parquet(table)


def capture_station_batches(
    spark: SparkSession,
    initial: DataFrame,
    source: str,
    table: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams station batches from ``source`` into the table at ``table`` (seeded from ``initial``)."""
    _seed(spark, initial, table)

    def apply(batch: DataFrame, epoch: int) -> None:
        first = _key_month(keep_first(with_key(batch), STATION_KEY, arrival_order())).persist()
        months = [r.key_month for r in first.select("key_month").distinct().collect()]
        current = (
            spark.read.schema(TABLE_SCHEMA).parquet(table)
            .where(F.col("key_month").isin(months))
            .select(*STATION_KEY, "key_month")
        )
        new = first.join(current, [*STATION_KEY, "key_month"], "left_anti")
        new.select(*TABLE_COLUMNS, "key_month").write.mode("append").partitionBy("key_month").parquet(table)
        first.unpersist()

    stream = file_stream(spark, source, STATION_UPDATE_SCHEMA, glob, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_station_table(spark, table)
