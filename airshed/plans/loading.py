"""Loading source files into the readings table: direct ingest and request-driven backfill.

Both judge every file first and load only files that pass, each whole;
failing files are written to a quarantine table with their status. A load
carries one stamp, which later identifies its rows. File contents arrive as
numbered lines (see :mod:`airshed.sources.archive`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.archive import STATUS_SCHEMA, file_readings, judge_files, parse_lines
from airshed.sources.catalog_file import read_catalog_json
from airshed.sources.manifest import MANIFEST_SCHEMA, partition_manifest, requested_files, undelivered_partitions
from airshed.sources.readings_table import append_readings, create_readings_table, rows_of_load


@dataclass
class LoadResult:
    """What a load appended, what it quarantined and (for a backfill) which partitions were absent."""

    appended: DataFrame
    quarantined: DataFrame
    missing: DataFrame | None = None


def now_stamp() -> _dt.datetime:
    """The current time as a naive UTC timestamp with microseconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def ingest_files(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine_path: str,
    ingested_at: _dt.datetime | None = None,
) -> LoadResult:
    """Judges the files in ``lines``, quarantines failures and appends the rest to the table.

    ``table`` is a path, created if absent, or the name of a catalog table;
    existing rows stay. Returns the rows of this load (found by its stamp) and
    the quarantined files.
    """
    stamp = ingested_at or now_stamp()
    create_readings_table(spark, table)
    # One parse serves both the verdicts and the rows; both are released at the end.
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    judged = judge_files(lines, parsed).persist(StorageLevel.MEMORY_AND_DISK)
    judged.where(F.col("status") != "ok").write.mode("append").parquet(quarantine_path)
    append_readings(file_readings(lines, stamp, parsed, judged), table)
    judged.unpersist()
    parsed.unpersist()
    return LoadResult(
        appended=rows_of_load(spark, table, stamp),
        quarantined=spark.read.schema(STATUS_SCHEMA).parquet(quarantine_path),
    )


def backfill(
    spark: SparkSession,
    requests: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    table: str,
    report_path: str,
    run_ids: Sequence[int] | None = None,
    ingested_at: _dt.datetime | None = None,
) -> LoadResult:
    """Loads the requested locations and months from the archive with one stamp for the run.

    Every delivered file in a requested partition loads once, even when several
    requests name it, if it passes validation. Partitions without a file,
    neither in ``listing`` nor delivered, are written to ``report_path/missing``
    and skipped instead of failing the run; any other read error fails it.
    """
    stamp = ingested_at or now_stamp()
    manifest = partition_manifest(requests, catalog, run_ids)
    undelivered_partitions(manifest, listing, lines).write.mode("overwrite").parquet(f"{report_path}/missing")
    wanted_lines = lines.join(requested_files(manifest, lines), "path", "left_semi")
    result = ingest_files(spark, wanted_lines, table, f"{report_path}/quarantine", stamp)
    result.missing = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{report_path}/missing")
    return result


def requests_from_catalog_file(
    spark: SparkSession, catalog_path: str, start_month: str, end_month: str, source_base: str
) -> DataFrame:
    """One backfill request per site id in a catalog JSON file; member names that are no id are skipped."""
    site = F.col("location_key").try_cast("long")
    return (
        read_catalog_json(spark, catalog_path)
        .select(site.alias("run_id"))
        .where("run_id IS NOT NULL")
        .distinct()
        .select(
            "run_id",
            F.lit(None).cast("timestamp").alias("submitted_at"),
            F.lit(start_month).alias("start_month"),
            F.lit(end_month).alias("end_month"),
            F.array("run_id").alias("location_ids"),
            F.lit(source_base).alias("source_base"),
        )
    )
