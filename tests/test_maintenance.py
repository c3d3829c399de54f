"""Stored tables kept current, compaction, presentation views and the catalog file."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from airshed.operators import catalog, cleaning, daily
from airshed.plans import maintenance, presentation
from airshed.sources import catalog_file, tables
from airshed.sources.readings_table import append_readings, create_readings_table, files_kept_open, read_readings_table
from tests.helpers import assert_same_frames
from tests.test_core import as_text


@pytest.mark.parametrize("since", ["2023-01-01", "2023-12-20", "2024-02-15", "2030-01-01"])
def test_clean_merge_equals_rebuild(spark, small, tmp_path, since):
    raw = tables.readings(spark, small)
    cut = dt.datetime.fromisoformat(since)
    path = str(tmp_path / "clean")
    got = maintenance.clean_merge(spark, raw, cut, path, str(tmp_path / "staging"))
    assert as_text(got) == as_text(cleaning.clean_readings(raw))
    new = raw.where(F.col("ingestion_datetime") > F.lit(cut))
    maintenance.merge_clean_table(spark, path, new, str(tmp_path / "staging2"))
    assert as_text(maintenance.read_clean_table(spark, path)) == as_text(cleaning.clean_readings(raw))


@pytest.mark.parametrize("since", ["2023-12-20", "2024-02-15"])
def test_daily_refresh_equals_rebuild(spark, small, tmp_path, since):
    raw = tables.readings(spark, small)
    got = maintenance.daily_refresh(spark, raw, dt.datetime.fromisoformat(since), str(tmp_path / "d"),
                                    str(tmp_path / "s"))
    assert_same_frames(got, daily.daily_stats(cleaning.clean_readings(raw)))


def test_compaction_keeps_every_row(spark, small, tmp_path):
    raw = tables.readings(spark, small)
    path = str(tmp_path / "compacted")
    got = maintenance.compact_readings(raw, path)
    assert as_text(got) == as_text(raw)
    assert any(d.startswith("year=") for d in os.listdir(path))
    assert raw.count() == tables.readings(spark, small).count()


def test_views_follow_appends(spark, small, tmp_path):
    raw = tables.readings(spark, small)
    path = str(tmp_path / "readings")
    create_readings_table(spark, path)
    first = raw.where(F.col("ingestion_datetime") < F.lit("2024-01-10").cast("timestamp"))
    append_readings(first, path)
    presentation.register_readings_table(spark, "rawtest.air_quality", path)
    presentation.publish_views(spark, "rawtest.air_quality", "prestest")
    counts = {r.view_name: r.row_count for r in presentation.count_views(spark, "prestest").collect()}
    assert counts["air_quality"] == cleaning.clean_readings(first).count()
    append_readings(raw.where(F.col("ingestion_datetime") >= F.lit("2024-01-10").cast("timestamp")), "rawtest.air_quality")
    assert as_text(spark.table("prestest.air_quality")) == as_text(cleaning.clean_readings(raw))
    assert_same_frames(spark.table("prestest.daily_air_quality_stats"), daily.daily_stats(cleaning.clean_readings(raw)))


def test_catalog_file_round_trip(spark, medium, tmp_path):
    current = catalog.current_catalog(tables.catalog(spark, medium))
    path = str(tmp_path / "catalog")
    catalog_file.write_catalog_json(current, path)
    files = [f for f in glob.glob(f"{path}/part-*")]
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    obj = json.loads(text)
    assert list(obj) == [str(i) for i in sorted(int(k) for k in obj)]
    assert obj == {str(r.location_id): r.name for r in current.collect()}
    assert "\\u" not in text
    back = {r.location_key: r.name for r in catalog_file.read_catalog_json(spark, path).collect()}
    assert back == obj


def test_dashboard_tables_equal_the_operators(spark, small, tmp_path):
    from airshed.operators import latest, reports
    from airshed.plans import dashboard

    raw = tables.readings(spark, small)
    out = str(tmp_path / "dash")
    summary = {r.dataset: r for r in dashboard.build_dashboard(raw, out).collect()}
    assert set(summary) == {"map_points", "timeseries", "weekday_box_stats", "weekday_box_outliers"}
    clean = cleaning.clean_readings(raw)
    day = daily.daily_stats(clean)
    expected = {
        "map_points": latest.map_points(latest.latest_pivot(latest.latest_per_parameter(clean))),
        "timeseries": reports.parameter_timeseries(day),
        "weekday_box_stats": reports.weekday_box_stats(day),
        "weekday_box_outliers": reports.weekday_box_outliers(day),
    }
    for name, want in expected.items():
        got = spark.read.parquet(summary[name].path)
        assert summary[name].row_count == want.count()
        assert_same_frames(got.select(*want.columns), want)


def test_catalog_reader_layouts(spark, tmp_path):
    # Made-up catalog entries in three layouts: pretty printed, one line, and members spanning lines.
    pretty = '{\n    "2009": "Harbour, \\"East\\" Gate",\n    "17": "Caf\\u00e9 \\u2019s",\n    "5": "ends with comma,"\n}\n'
    one_line = '{"2009": "Harbour, \\"East\\" Gate", "17": "Café ’s", "5": "ends with comma,"}'
    spanning = '{"2009":\n "Harbour, \\"East\\" Gate", "17": "Café ’s",\n "5": "ends with comma,"}'
    want = {"2009": 'Harbour, "East" Gate', "17": "Café ’s", "5": "ends with comma,"}
    for i, text in enumerate((pretty, one_line, spanning)):
        folder = tmp_path / f"c{i}"
        folder.mkdir()
        (folder / "catalog.json").write_text(text, encoding="utf-8")
        got = {r.location_key: r.name for r in catalog_file.read_catalog_json(spark, str(folder)).collect()}
        assert got == want


def test_colocated_groups_long_chain(spark):
    from airshed.schema import CATALOG_SCHEMA

    # A made-up chain: sites alternately share a name and a coordinate with the next one.
    rows = []
    for i in range(1, 41):
        name = f"site-{(i + 1) // 2}"
        lat = float(i // 2)
        rows.append((i, name, None, "UTC", "XX", "p", False, True, lat, 0.0, None, None, None,
                     dt.datetime(2024, 1, 1)))
    rows.append((100, "alone", None, "UTC", "XX", "p", False, True, None, None, None, None, None,
                 dt.datetime(2024, 1, 1)))
    snapshots = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = {r.location_id: (r.group_id, r.group_size) for r in catalog.colocated_location_groups(snapshots).collect()}
    assert all(got[i] == (1, 40) for i in range(1, 41))
    assert got[100] == (100, 1)


def test_partitioned_writes_need_no_sort(spark, small, tmp_path):
    tables.readings(spark, small).createOrReplaceTempView("rows_to_append")
    spark.sql(f"CREATE TABLE unsorted_writes (v double, month string) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}/t'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO unsorted_writes SELECT value, month FROM rows_to_append").first()[0]
    before = plan()
    with files_kept_open(spark):
        assert "Sort" in before and "Sort" not in plan()
    assert plan().count("Sort") == before.count("Sort")


def test_append_to_more_months_than_files_kept_open(spark, small, tmp_path):
    months = F.when(F.col("sensors_id") % 50 > 0, F.lpad((F.col("sensors_id") % 50).cast("string"), 2, "0"))
    raw = tables.readings(spark, small).withColumn("month", months).coalesce(1)
    assert raw.select("month").distinct().count() > 32
    append_readings(raw, str(tmp_path / "t"))
    assert as_text(read_readings_table(spark, str(tmp_path / "t"))) == as_text(raw)
