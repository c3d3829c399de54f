"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs from ``<folder>/<table>.parquet``, runs the
library's operators and returns the result as a DataFrame (lazy where
nothing has to be written). Jobs that store tables, checkpoints or reports
write them to a fresh folder under the shared checkpoint folder (see
:mod:`airshed.session`); the input tables are only read.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import (
    audits,
    catalog,
    cleaning,
    daily,
    exposure,
    forecast,
    keyed,
    latest,
    nearby,
    quality,
    regions,
    reports,
    series,
    site_details,
)
from airshed.plans import dashboard, loading, maintenance, presentation
from airshed.schema import RAW_COLUMNS
from airshed.session import run_folder, use_utc
from airshed.sources import catalog_file, manifest, tables
from airshed.sources.archive import judge_files
from airshed.sources.readings_table import append_readings
from airshed.streaming import archive as archive_stream
from airshed.streaming import readings as readings_stream
from airshed.streaming import stations as station_stream

# Root folder of the source archive's CSV files.
ARCHIVE_BASE = "/data/aq-archive/records/csv.gz"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.readings(use_utc(spark), folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_readings(_raw(spark, folder))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_stats(_clean(spark, folder))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tables.catalog(use_utc(spark), folder)


# Cleaning and presentation tables.

def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Listed pollutants, non-negative values, newest load per reading."""
    return _clean(spark, folder)


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load per reading of the listed pollutants, values unchecked."""
    return cleaning.dedup_readings(_raw(spark, folder))


def latest_per_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """Newest clean reading of each pollutant at each location."""
    return latest.latest_per_parameter(_clean(spark, folder))


def latest_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest values pivoted to one column per pollutant."""
    return latest.latest_pivot(latest.latest_per_parameter(_clean(spark, folder)))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """The map's marker table."""
    return latest.map_points(latest_pivot(spark, folder))


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily average per location, pollutant and unit with calendar attributes."""
    return _daily(spark, folder)


def sensor_recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's clean readings numbered newest to oldest."""
    return audits.sensor_recency_rank(_clean(spark, folder))


def presentation_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the three presentation views over the readings table; returns their row counts."""
    use_utc(spark)
    path = tables.table_path(folder, "air_quality_raw")
    table = f"raw.air_quality_{zlib.crc32(path.encode()):08x}"  # each folder's table has its own name
    presentation.register_readings_table(spark, table, path, partitioned=False)
    presentation.publish_views(spark, table, "presentation")
    return presentation.count_views(spark, "presentation")


def load_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the archive months of the sites in a catalog file into a copy of the readings table.

    The views are published before the load; returned are the daily statistics
    that their view then shows.
    """
    run = run_folder(use_utc(spark), "load-and-publish")
    name = f"run_{run.rsplit('-', 1)[1]}"
    catalog_path, readings = f"{run}/locations", f"{run}/readings"
    catalog_file.write_catalog_json(catalog.current_catalog(_catalog(spark, folder)), catalog_path)
    append_readings(_raw(spark, folder), readings)
    presentation.register_readings_table(spark, f"raw.{name}", readings)
    presentation.publish_views(spark, f"raw.{name}", f"presentation_{name}")
    loading.backfill(
        spark,
        loading.requests_from_catalog_file(spark, catalog_path, "2024-01", "2024-04", ARCHIVE_BASE),
        _catalog(spark, folder),
        tables.archive_listing(spark, folder),
        tables.archive_lines(spark, folder),
        f"raw.{name}",
        f"{run}/report",
    )
    return tables.table_scan(spark, f"presentation_{name}.daily_air_quality_stats")


# Stored tables kept current.

def clean_readings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stores clean readings of the earlier loads and merges the later loads into them."""
    raw = _raw(spark, folder)
    run = run_folder(spark, "clean-merge")
    since = maintenance.middle_load_stamp(raw)
    return maintenance.clean_merge(spark, raw, since, f"{run}/clean", f"{run}/staging")


def daily_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stores daily statistics of the earlier loads and refreshes the groups later loads touch."""
    raw = _raw(spark, folder)
    run = run_folder(spark, "daily-refresh")
    since = maintenance.middle_load_stamp(raw)
    return maintenance.daily_refresh(spark, raw, since, f"{run}/daily", f"{run}/staging")


def raw_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the readings into a new year/month-partitioned table; returns its rows."""
    return maintenance.compact_readings(_raw(spark, folder), f"{run_folder(spark, 'compaction')}/readings")


# Load audits.

def quality_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many loaded rows each standard data-quality check flags, one row per check."""
    return quality.quality_audit_report(_raw(spark, folder))


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored parameter code: rows loaded, dropped as unlisted, dropped for value, superseded, kept."""
    return quality.cleaning_loss_report(_raw(spark, folder))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per load stamp: rows, locations, partitions and the event-time range the load carried."""
    return audits.load_history(_raw(spark, folder))


def reload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose value changed between their first and their last load."""
    return audits.reload_corrections(_raw(spark, folder))


def month_path_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose archive folder year and month differ from their UTC year and month."""
    return audits.month_path_mismatch(_raw(spark, folder))


def unlisted_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with readings but no catalog entry, and catalog sites without readings."""
    return audits.unlisted_locations(_raw(spark, folder), _catalog(spark, folder))


def negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded readings with a negative value."""
    return cleaning.negative_values(_raw(spark, folder))


def counts_by_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """Per parameter code, the non-missing entries of every other column."""
    return quality.counts_by_parameter(_raw(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the readings table with position, type and non-missing count."""
    return quality.profile_columns(_raw(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded readings repeating the content of an earlier one."""
    return quality.duplicate_rows(_raw(spark, folder))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first loaded reading of each content key."""
    return quality.drop_duplicate_rows(_raw(spark, folder))


def distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loaded readings ignoring the load stamp."""
    return quality.distinct_readings(_raw(spark, folder))


# Clean-reading audits and profiles.

def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Per pollutant and UTC day: readings and a sketch estimate of distinct sensors."""
    return audits.approx_distinct_sensors(_clean(spark, folder))


def reading_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings equal to one location, time, pollutant, unit and value."""
    return quality.reading_lookup(_clean(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the clean numeric columns."""
    return quality.profile_numeric(_clean(spark, folder))


def approx_profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric profile with quartiles from a quantile sketch."""
    return quality.approx_profile_numeric(_clean(spark, folder))


def profile_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of the clean text columns."""
    return quality.profile_categorical(_clean(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five clean readings in reading-key order."""
    return quality.preview(_clean(spark, folder))


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor, pollutant and UTC day with the day's first and last time."""
    return audits.daily_completeness(_clean(spark, folder))


def sensor_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than an hour in each sensor's clean series."""
    return audits.sensor_gaps(_clean(spark, folder))


def units_per_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """Which units each pollutant is reported in, with rows, sensors and locations."""
    return audits.units_per_parameter(_clean(spark, folder))


def location_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose label or coordinates change within the clean readings."""
    return audits.location_attribute_drift(_clean(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Diurnal cycle: mean clean value per location, pollutant, unit and UTC hour."""
    return audits.hourly_profile(_clean(spark, folder))


def sensor_catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors reporting readings against the sensors each site's latest listing shows."""
    return audits.sensor_catalog_coverage(_raw(spark, folder), catalog.current_sensors(_catalog(spark, folder)))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a sensor repeats one value hour after hour."""
    return audits.stuck_sensor_runs(_clean(spark, folder))


def readings_with_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean reading with the site details that the catalog listed at its time."""
    return site_details.readings_with_site(_clean(spark, folder), _catalog(spark, folder))


# Health limits and neighbors.

def exceedance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a location's average of a pollutant is above the limit for its unit."""
    return exposure.exceedance_days(_clean(spark, folder))


def eight_hour_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's highest eight-hour mean of ozone and carbon monoxide per location."""
    return exposure.eight_hour_peaks(_clean(spark, folder))


def neighbor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's daily average beside the median of locations within 25 km."""
    return exposure.neighbor_comparison(_clean(spark, folder), catalog.current_catalog(_catalog(spark, folder)))


def monthly_region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly averages, peaks and days above the limit per site, locality and provider and for the region."""
    return regions.monthly_region_report(_clean(spark, folder), _catalog(spark, folder))


def pollution_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each pollutant's monthly level on a grid of a twentieth of a degree around the sites."""
    return nearby.pollution_map(_clean(spark, folder), catalog.current_catalog(_catalog(spark, folder)))


def sensor_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """The line that corrects each low-cost sensor to the nearest reference monitor."""
    return nearby.sensor_calibration(_clean(spark, folder), _catalog(spark, folder))


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the next day's average from February 2024 on, beside what was then measured."""
    return forecast.next_day_forecast(_clean(spark, folder))


# Hourly series.

def hourly_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """A complete hourly series per location, pollutant and unit; gaps of up to three hours are bridged."""
    return series.hourly_series_filled(_clean(spark, folder))


def seasonal_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from what the same sensor usually shows at that hour on such a day."""
    return series.seasonal_outliers(_clean(spark, folder))


# Charts.

def parameter_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """One pollutant's daily averages in date order (nitrogen oxides by default)."""
    return reports.parameter_timeseries(_daily(spark, folder))


def parameter_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """One pollutant's daily averages ordered Sunday to Saturday."""
    return reports.parameter_by_weekday(_daily(spark, folder))


def weekday_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekday: count, quartiles and whiskers of one pollutant's daily averages."""
    return reports.weekday_box_stats(_daily(spark, folder))


def weekday_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily averages beyond their weekday's whiskers."""
    return reports.weekday_box_outliers(_daily(spark, folder))


def approx_weekday_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday box statistics of every pollutant with sketched quartiles."""
    return reports.approx_weekday_box_stats(_daily(spark, folder))


def dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """Builds every chart table in one run; returns what was written."""
    return dashboard.build_dashboard(_raw(spark, folder), f"{run_folder(spark, 'dashboard')}/data")


# Site catalog.

def location_catalog_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site from its latest catalog fetch."""
    return catalog.current_catalog(_catalog(spark, folder))


def location_catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the current catalog as one JSON object file and returns its entries read back."""
    path = f"{run_folder(spark, 'catalog-export')}/locations"
    catalog_file.write_catalog_json(catalog.current_catalog(_catalog(spark, folder)), path)
    return catalog_file.read_catalog_json(spark, path)


def locations_in_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Current sites inside the monitored region's bounding box, in id order."""
    return catalog.locations_in_bbox(_catalog(spark, folder))


def catalog_name_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Current names with edge white space, names shared by sites, renamed sites."""
    return catalog.catalog_name_issues(_catalog(spark, folder))


def colocated_location_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of sites linked by identical names or coordinates, transitively."""
    return catalog.colocated_location_groups(_catalog(spark, folder))


# Backfill requests and the archive.

def partition_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions the requests ask for; requests that expand to nothing are written to a report."""
    use_utc(spark)
    requests = tables.backfill_requests(spark, folder)
    manifest.request_validation(requests).write.parquet(f"{run_folder(spark, 'manifest')}/rejected_requests")
    return manifest.partition_manifest(requests, _catalog(spark, folder))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill requests that expand to no month, with the reason."""
    return manifest.request_validation(tables.backfill_requests(use_utc(spark), folder))


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.partition_manifest(tables.backfill_requests(use_utc(spark), folder), _catalog(spark, folder))


def missing_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Requested archive partitions without a data file."""
    return manifest.missing_partitions(_manifest(spark, folder), tables.archive_listing(spark, folder))


def backfill_pending_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Requested partitions with archive data but no rows yet in the readings table."""
    return manifest.pending_partitions(
        _manifest(spark, folder), tables.archive_listing(spark, folder), _raw(spark, folder)
    )


def archive_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: whether it can load, and why not."""
    return judge_files(tables.archive_lines(use_utc(spark), folder))


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every delivered file that passes validation into a new readings table."""
    run = run_folder(use_utc(spark), "archive-ingest")
    lines = tables.archive_lines(spark, folder)
    return loading.ingest_files(spark, lines, f"{run}/readings", f"{run}/quarantine").appended


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Serves every backfill request with one load stamp; returns the rows appended."""
    run = run_folder(use_utc(spark), "backfill")
    result = loading.backfill(
        spark,
        tables.backfill_requests(spark, folder),
        _catalog(spark, folder),
        tables.archive_listing(spark, folder),
        tables.archive_lines(spark, folder),
        f"{run}/readings",
        f"{run}/report",
    )
    return result.appended


# Keyed station table.

def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming station keys breaking the not-null or unique rule, with row counts."""
    return keyed.key_violations(tables.station_updates(use_utc(spark), folder))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ids for incoming station rows, continuing the table's serial."""
    use_utc(spark)
    return keyed.surrogate_ids(tables.station_updates(spark, folder), tables.station_readings(spark, folder))


def _write_station_table(spark: SparkSession, table: DataFrame, job: str) -> DataFrame:
    path = f"{run_folder(spark, job)}/stations"
    table.write.parquet(path)
    return spark.read.parquet(path)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts incoming station keys not yet present; writes and returns the table."""
    use_utc(spark)
    result = keyed.insert_if_absent(tables.station_readings(spark, folder), tables.station_updates(spark, folder))
    return _write_station_table(spark, result, "insert-if-absent")


def station_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Applies incoming station rows as an upsert; writes and returns the table."""
    use_utc(spark)
    result = keyed.upsert(tables.station_readings(spark, folder), tables.station_updates(spark, folder))
    return _write_station_table(spark, result, "upsert")


def station_change_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming station key classified as insert, update or unchanged."""
    use_utc(spark)
    return keyed.change_capture(tables.station_readings(spark, folder), tables.station_updates(spark, folder))


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Station rows with the MD5 checksum of their key."""
    return keyed.row_hash(tables.station_readings(use_utc(spark), folder))


def station_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of each incoming station key."""
    return keyed.first_arrivals(tables.station_updates(use_utc(spark), folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row distinct over the incoming station rows."""
    return keyed.distinct_rows(tables.station_updates(use_utc(spark), folder))


# Streams.

def readings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the readings table's files and appends each distinct row once."""
    run = run_folder(use_utc(spark), "readings-stream")
    return readings_stream.capture_readings(
        spark, tables.arriving_files(folder, "air_quality_raw"), f"{run}/target", f"{run}/checkpoint"
    )


def streaming_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics kept current from a stream of loads."""
    run = run_folder(use_utc(spark), "daily-stream")
    return readings_stream.maintain_daily_stats(
        spark, tables.arriving_files(folder, "air_quality_raw"), f"{run}/state", f"{run}/checkpoint"
    )


def pollution_episodes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of hours above the limit per location, kept current from a stream of loads."""
    run = run_folder(use_utc(spark), "episode-stream")
    return readings_stream.maintain_pollution_episodes(
        spark, tables.arriving_files(folder, "air_quality_raw"), f"{run}/state", f"{run}/checkpoint"
    )


def streaming_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Newest clean value per location and pollutant, kept current from a stream of loads."""
    run = run_folder(use_utc(spark), "latest-stream")
    return readings_stream.maintain_latest_values(
        spark, tables.arriving_files(folder, "air_quality_raw"), f"{run}/latest", f"{run}/checkpoint"
    )


def station_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams station batches into the station table, inserting only new keys."""
    run = run_folder(use_utc(spark), "station-stream")
    return station_stream.capture_station_batches(
        spark,
        tables.station_readings(spark, folder),
        tables.arriving_files(folder, "station_updates"),
        f"{run}/stations",
        f"{run}/checkpoint",
    )


def archive_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams delivered files into a new readings table; returns its rows without the load stamp."""
    run = run_folder(use_utc(spark), "archive-stream")
    files = tables.arriving_files(folder, "archive_lines")
    rows = archive_stream.ingest_file_stream(
        spark, files, f"{run}/readings", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return rows.select(*[c for c in RAW_COLUMNS if c != "ingestion_datetime"])

