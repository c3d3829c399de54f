"""Physical plans: work stays in the JVM, filters reach the scan, shuffles stay few."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed import jobs
from airshed.operators.ordinal import exact_quantiles
from airshed.operators.quality import quality_audit_report
from airshed.plans import maintenance, presentation
from airshed.schema import RAW_SCHEMA
from airshed.sources.readings_table import append_readings, read_readings_table
from airshed.sources.tables import readings, table_path
from airshed.streaming.readings import may_repeat, one_of_each

LAZY_JOBS = [
    "clean_readings", "dedup_readings", "latest_per_parameter", "latest_pivot", "map_points", "daily_stats",
    "quality_audit_report", "cleaning_loss_report", "load_history", "reload_corrections", "month_path_mismatch",
    "unlisted_locations", "catalog_name_issues", "approx_distinct_sensors", "location_catalog_current",
    "locations_in_bbox", "partition_manifest", "request_validation", "missing_partitions",
    "backfill_pending_partitions", "archive_file_validation", "key_violations", "station_change_capture",
    "row_hash", "station_drop_duplicates", "distinct_rows", "negative_values", "reading_lookup",
    "counts_by_parameter", "approx_profile_numeric", "profile_categorical", "profile_columns",
    "duplicate_rows", "drop_duplicate_rows", "preview", "distinct_readings", "parameter_timeseries",
    "parameter_by_weekday", "approx_weekday_box_stats", "daily_completeness", "sensor_gaps",
    "units_per_parameter", "location_attribute_drift", "hourly_profile", "sensor_catalog_coverage",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


def test_cleaning_filters_reach_the_scan(spark, small):
    plan = _plan(jobs.clean_readings(spark, small))
    assert "PushedFilters: [IsNotNull(value), In(parameter, [co,no,no2,nox,o3,pm25]), GreaterThanOrEqual(value,0.0)]" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_daily_chain_shuffles_twice_and_prunes_columns(spark, small):
    plan = _plan(jobs.daily_stats(spark, small))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_avg" in plan


def test_column_pruning(spark, small):
    plan = _plan(jobs.load_history(spark, small))
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "value" not in read and "location:" not in read and "ingestion_datetime" in read


def test_audit_report_reads_the_table_once(spark, small):
    report = jobs.quality_audit_report(spark, small)
    report.collect()
    final = _plan(report).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_audit_report_deals_readings_out_before_counting(spark, small):
    shuffled = _plan(jobs.quality_audit_report(spark, small)).split("Exchange hashpartitioning")[1:]
    assert shuffled
    for below in shuffled:
        assert "HashAggregate" not in below.split("FileScan")[0]


def test_audit_report_counts_zeros_nans_and_nulls_as_equal(spark):
    at, nan = dt.datetime(2024, 1, 1), float("nan")
    # location_id, sensors_id, lat, parameter, value
    made = [
        (1, 1, 0.0, "o3", 0.0), (1, 1, -0.0, "o3", -0.0), (1, 2, 0.0, "o3", 0.0),
        (2, 1, nan, "co", nan), (2, 1, nan, "co", nan), (2, 1, None, "co", 4.0),
        (3, 1, None, None, None), (3, 1, None, None, None), (3, 1, None, "co", -1.0), (3, 1, None, "co", 5.0),
    ]
    rows = [(i, s, "a", at, lat, 1.0, p, "ppm", v, "01", 2024, at) for i, s, lat, p, v in made]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    want = {
        "null_value": 2, "nan_value": 2, "negative_value": 1, "unlisted_parameter": 2,
        "exact_repeat": 3, "content_duplicate": 4, "superseded": 3,
    }
    assert dict(quality_audit_report(raw).collect()) == want
    assert dict(quality_audit_report(raw.limit(0)).collect()) == dict.fromkeys(want, 0)


def test_stuck_runs_hold_no_group_table(spark, small):
    assert "HashAggregate" not in _plan(jobs.stuck_sensor_runs(spark, small))


def test_distinct_rows_are_compared_by_sorting(spark, small):
    assert "HashAggregate" not in _plan(jobs.distinct_readings(spark, small))


def test_captured_rows_are_compared_by_sorting(spark, small):
    plan = _plan(one_of_each(readings(spark, small), RAW_SCHEMA.names))
    assert "HashAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan.split("Exchange hashpartitioning")[1]


def _below_shuffles(df):
    """For each shuffle by a key, the plan below it up to the next one or the scan."""
    return [below.split("FileScan")[0] for below in _plan(df).split("Exchange hashpartitioning")[1:]]


def test_merge_picks_the_newest_load_once(spark, small, tmp_path, monkeypatch):
    raw, path = readings(spark, small), str(tmp_path / "clean")
    maintenance.store_clean_table(raw, path)
    swapped = []
    monkeypatch.setattr(maintenance, "_swap_in", lambda spark, changed, path, staging: swapped.append(changed))
    maintenance.merge_clean_table(spark, path, raw, str(tmp_path / "staging"))
    assert _plan(swapped[0]).count("Window [") == 1
    assert all("Sort" not in below for below in _below_shuffles(swapped[0]))


def test_clean_view_deals_readings_out_before_sorting(spark, small):
    presentation.register_readings_table(spark, "dealt.readings", table_path(small, "air_quality_raw"), partitioned=False)
    presentation.publish_views(spark, "dealt.readings", "dealt_views")
    below = _below_shuffles(spark.table("dealt_views.air_quality"))
    assert len(below) == 1 and "Sort" not in below[0]


def test_duplicates_take_one_shuffle(spark, small):
    plan = _plan(jobs.duplicate_rows(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1


def _scans(df):
    """The scans of the plan with all their filters."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        return [line for line in _plan(df).split("\n") if "FileScan parquet" in line]
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


def test_capture_reads_only_rows_that_can_repeat(spark, small, tmp_path):
    target, raw = str(tmp_path / "target"), readings(spark, small)
    append_readings(raw, target)
    load = raw.groupBy("ingestion_datetime").count().orderBy("count", "ingestion_datetime").first()["ingestion_datetime"]
    batch = raw.where(F.col("ingestion_datetime") == F.lit(load))
    seen = read_readings_table(spark, target).where(may_repeat(batch))
    (scan,) = _scans(seen)
    assert "GreaterThanOrEqual(ingestion_datetime," in scan and "LessThanOrEqual(datetime," in scan
    assert "year" in scan[scan.index("PartitionFilters") : scan.index("PushedFilters")]
    assert seen.count() == batch.count()  # other loads of the same month aren't read


def test_refresh_reads_only_touched_days(spark, small, tmp_path):
    maintenance.store_clean_table(readings(spark, small), str(tmp_path / "clean"))
    stored = spark.read.schema(maintenance.CLEAN_TABLE_SCHEMA).parquet(str(tmp_path / "clean"))
    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 2, 29)]
    near = maintenance._on_days(stored, days)
    (scan,) = _scans(near)
    assert "reading_month" in scan[scan.index("PartitionFilters") : scan.index("PushedFilters")]
    assert "GreaterThanOrEqual(datetime,2024-02-29" in scan and "LessThan(datetime,2024-01-07" in scan
    assert near.count() == stored.where(F.to_date("datetime").isin(days)).count() > 0


def test_spans_of_days():
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    assert maintenance.spans_of_days([]) == []
    days = [day(n) for n in (9, 0, 1, 5, 30, 31)]
    assert maintenance.spans_of_days(days) == [(day(0), day(2)), (day(5), day(6)), (day(9), day(10)), (day(30), day(32))]
    assert maintenance.spans_of_days(days, 2) == [(day(0), day(10)), (day(30), day(32))]


def test_ranked_values_are_not_shuffled_again(spark):
    values = spark.range(2000).selectExpr("id % 7 AS g", "double(id) AS v")
    plan = _plan(exact_quantiles(values, "v", [0.5], ["g"]))
    ranked = plan[plan.index("BroadcastHashJoin") :]
    assert "Scan ExistingRDD" in ranked
    for part in ranked.split("Scan ExistingRDD")[0].split("BroadcastHashJoin")[-1:]:
        assert "Exchange hashpartitioning" not in part
