"""Continuous ingestion of delivered archive files.

Files arrive as Parquet files of numbered lines, each delivery holding
whole source files. Every micro-batch is judged and loaded like a batch
ingest, with its own load stamp. Its rows are staged first and then appended
to the readings table. A batch replayed after a failure finds its staged rows
and appends only those the table does not hold yet, so no file is lost or
loaded twice, wherever the first attempt stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.loading import now_stamp
from airshed.schema import LINES_SCHEMA, RAW_SCHEMA
from airshed.sources.archive import STATUS_SCHEMA, file_readings, judge_files, parse_lines
from airshed.sources.readings_table import (
    append_readings,
    create_readings_table,
    path_exists,
    read_readings_table,
    remove_own_folder,
    rows_of_load,
)
from airshed.streaming.sources import file_stream, run_until_drained


def _stage(lines: DataFrame, epoch: int, staging: str, quarantine: str) -> None:
    """Writes the batch's readings to ``staging`` and its failing files to their part of ``quarantine``."""
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    judged = judge_files(lines, parsed).persist(StorageLevel.MEMORY_AND_DISK)
    (
        judged.where(F.col("status") != "ok")
        .withColumn("load_batch", F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_batch")
        .parquet(quarantine)
    )
    file_readings(lines, now_stamp(), parsed, judged).write.mode("overwrite").parquet(staging)
    judged.unpersist()
    parsed.unpersist()


def _append_rest(staged: DataFrame, table: str) -> None:
    """Appends the staged rows of one load that an interrupted append left out."""
    if (first := staged.first()) is not None:
        stored = rows_of_load(staged.sparkSession, table, first["ingestion_datetime"])
        append_readings(staged.exceptAll(stored), table)


def ingest_file_stream(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Loads arriving files into the readings table ``table`` (a path or a catalog name).

    Failing files go to ``quarantine`` with their status. Staged batches lie
    beside the checkpoint; each is removed once the next batch has begun.
    """
    create_readings_table(spark, table)
    done: list[str] = []

    def apply(lines: DataFrame, epoch: int) -> None:
        while done:  # a new batch begins only after the earlier ones are recorded
            remove_own_folder(spark, done.pop())
        staging = f"{checkpoint.rstrip('/')}-staged/{epoch}"
        replayed = path_exists(spark, f"{staging}/_SUCCESS")
        if not replayed:
            _stage(lines, epoch, staging, quarantine)
        staged = spark.read.schema(RAW_SCHEMA).parquet(staging)
        if replayed:
            _append_rest(staged, table)
        else:
            append_readings(staged, table)
            done.append(staging)

    stream = file_stream(spark, source, LINES_SCHEMA, glob, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_readings_table(spark, table)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(STATUS_SCHEMA + ", load_batch bigint").parquet(quarantine)
