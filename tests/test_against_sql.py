"""Every job that has standalone SQL of its own returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from airshed import jobs
from airshed.operators import audits, catalog, cleaning, daily, exposure, keyed, latest, quality, reports, site_details
from airshed.sources import manifest
from tests.helpers import assert_same_rows, duck

CASES = [
    ("clean_readings", cleaning.CLEAN_READINGS_SQL),
    ("dedup_readings", cleaning.DEDUP_READINGS_SQL),
    ("negative_values", cleaning.NEGATIVE_VALUES_SQL),
    ("latest_per_parameter", latest.LATEST_PER_PARAMETER_SQL),
    ("latest_pivot", latest.LATEST_PIVOT_SQL),
    ("map_points", latest.LATEST_PIVOT_SQL),
    ("daily_stats", daily.DAILY_STATS_SQL),
    ("counts_by_parameter", quality.COUNTS_BY_PARAMETER_SQL),
    ("duplicate_rows", quality.DUPLICATE_ROWS_SQL),
    ("drop_duplicate_rows", quality.DROP_DUPLICATE_ROWS_SQL),
    ("distinct_readings", quality.DISTINCT_READINGS_SQL),
    ("reading_lookup", quality.READING_LOOKUP_SQL),
    ("quality_audit_report", quality.QUALITY_AUDIT_REPORT_SQL),
    ("cleaning_loss_report", quality.CLEANING_LOSS_REPORT_SQL),
    ("profile_numeric", quality.PROFILE_NUMERIC_SQL),
    ("profile_categorical", quality.PROFILE_CATEGORICAL_SQL),
    ("load_history", audits.LOAD_HISTORY_SQL),
    ("reload_corrections", audits.RELOAD_CORRECTIONS_SQL),
    ("month_path_mismatch", audits.MONTH_PATH_MISMATCH_SQL),
    ("unlisted_locations", audits.UNLISTED_LOCATIONS_SQL),
    ("units_per_parameter", audits.UNITS_PER_PARAMETER_SQL),
    ("location_attribute_drift", audits.LOCATION_ATTRIBUTE_DRIFT_SQL),
    ("daily_completeness", audits.DAILY_COMPLETENESS_SQL),
    ("sensor_gaps", audits.SENSOR_GAPS_SQL),
    ("sensor_recency_rank", audits.SENSOR_RECENCY_RANK_SQL),
    ("weekday_box_stats", reports.WEEKDAY_BOX_STATS_SQL),
    ("weekday_box_outliers", reports.WEEKDAY_BOX_OUTLIERS_SQL),
    ("location_catalog_current", catalog.LOCATION_CATALOG_CURRENT_SQL),
    ("locations_in_bbox", catalog.LOCATIONS_IN_BBOX_SQL),
    ("catalog_name_issues", catalog.CATALOG_NAME_ISSUES_SQL),
    ("colocated_location_groups", catalog.COLOCATED_LOCATION_GROUPS_SQL),
    ("key_violations", keyed.KEY_VIOLATIONS_SQL),
    ("surrogate_ids", keyed.SURROGATE_IDS_SQL),
    ("station_drop_duplicates", keyed.STATION_DROP_DUPLICATES_SQL),
    ("distinct_rows", keyed.DISTINCT_ROWS_SQL),
    ("insert_if_absent", keyed.INSERT_IF_ABSENT_SQL),
    ("station_upsert", keyed.STATION_UPSERT_SQL),
    ("station_change_capture", keyed.STATION_CHANGE_CAPTURE_SQL),
    ("row_hash", keyed.ROW_HASH_SQL),
    ("request_validation", manifest.REQUEST_VALIDATION_SQL),
    ("partition_manifest", manifest.PARTITION_MANIFEST_SQL),
    ("missing_partitions", manifest.MISSING_PARTITIONS_SQL),
    ("backfill_pending_partitions", manifest.BACKFILL_PENDING_PARTITIONS_SQL),
    ("hourly_profile", audits.HOURLY_PROFILE_SQL),
    ("sensor_catalog_coverage", audits.SENSOR_CATALOG_COVERAGE_SQL),
    ("stuck_sensor_runs", audits.STUCK_SENSOR_RUNS_SQL),
    ("readings_with_site", site_details.READINGS_WITH_SITE_SQL),
    ("exceedance_days", exposure.EXCEEDANCE_DAYS_SQL),
    ("eight_hour_peaks", exposure.EIGHT_HOUR_PEAKS_SQL),
    ("neighbor_comparison", exposure.NEIGHBOR_COMPARISON_SQL),
]

ORDERED = [
    ("parameter_timeseries", reports.PARAMETER_TIMESERIES_SQL),
    ("parameter_by_weekday", reports.PARAMETER_BY_WEEKDAY_SQL),
    ("preview", quality.PREVIEW_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_same_rows(spark, folder, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_same_rows_in_order(spark, folder, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder, sql), ordered=True)
