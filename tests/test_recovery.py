"""Interrupted writes, very long CSV fields and the same outliers from any partitioning."""

import datetime as dt
import os
import shutil

import pytest

from airshed.functions.csvtext import split_fields, unquote_all, without_cr
from airshed.operators.cleaning import clean_readings
from airshed.operators.daily import daily_stats
from airshed.operators.reports import weekday_box_outliers
from airshed.plans import maintenance
from airshed.sources.tables import readings
from airshed.streaming import stations
from tests.helpers import assert_same_frames
from tests.test_core import as_text


def test_csv_fields_of_any_length(spark):
    long = 'a,"b' * 25_000
    lines = [",x", f'"{long.replace(chr(34), chr(34) * 2)}",1', ',"a,b",', '"open', "x\r\r"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    found = rows.select("i", unquote_all(split_fields(rows["line"])).alias("f"), without_cr("line").alias("t")).collect()
    assert [r.f for r in sorted(found)] == [["", "x"], [long, "1"], ["", "a,b", ""], None, ["x\r\r"]]
    assert max(found).t == "x\r"


def _stop_in_swap(spark, monkeypatch, merge):
    """Runs ``merge`` until the first old partition is gone, as if the process ended there."""

    def stop(df, path, mode="overwrite"):
        month = next(p for p in sorted(os.listdir(path)) if p.startswith("reading_month="))
        shutil.rmtree(os.path.join(path, month))
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(maintenance, "_write_partitioned", stop)
        merge()


def _loads(raw):
    """The readings in three parts, by load stamp."""
    stamps = sorted(r[0] for r in raw.select("ingestion_datetime").distinct().collect())
    one, two = stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]
    at = raw["ingestion_datetime"]
    return raw.where(at <= one), raw.where((at > one) & (at <= two)), raw.where(at > two)


def test_merges_after_an_interrupted_one_lose_no_load(spark, small, tmp_path, monkeypatch):
    raw = readings(spark, small)
    first, second, third = _loads(raw)
    path, staging = str(tmp_path / "clean"), str(tmp_path / "staging")
    maintenance.store_clean_table(first.where("month(datetime) != 1"), path)
    merge = lambda rows: maintenance.merge_clean_table(spark, path, rows, staging)
    merge(first)
    _stop_in_swap(spark, monkeypatch, lambda: merge(second))
    lost = maintenance.read_clean_table(spark, path).count()
    merge(second)
    merge(third)
    stored = maintenance.read_clean_table(spark, path)
    key = ["location_id", "sensors_id", "datetime", "parameter", "ingestion_datetime"]
    month = maintenance.reading_month("datetime")
    whole = clean_readings(raw)
    # The stand-in removed one month whole, more than a swap touches; the others must match a rebuild.
    gone = {r[0] for r in whole.select(month).distinct().collect()} - {r[0] for r in stored.select(month).distinct().collect()}
    assert stored.count() > lost and len(gone) <= 1
    first_month = min(r[0] for r in whole.select(month).distinct().collect())
    rest = month > first_month
    assert as_text(stored.where(rest).select(*key)) == as_text(whole.where(rest).select(*key))


def test_refreshes_after_an_interrupted_one_lose_no_load(spark, small, tmp_path, monkeypatch):
    raw = readings(spark, small)
    first, second, third = _loads(raw)
    path, staging = str(tmp_path / "daily"), str(tmp_path / "staging")
    maintenance.store_daily_table(clean_readings(first), path)
    refresh = lambda seen, new: maintenance.refresh_daily_table(spark, path, seen, new, staging, source_is_clean=False)
    _stop_in_swap(spark, monkeypatch, lambda: refresh(first.union(second), second))
    refresh(first.union(second), second)
    refresh(raw, third)
    month = maintenance.reading_month("measurement_date")
    whole = daily_stats(clean_readings(raw))
    rest = month > min(r[0] for r in whole.select(month).distinct().collect())
    assert_same_frames(maintenance.read_daily_table(spark, path).where(rest), whole.where(rest))


def test_interrupted_seed_is_completed(spark, tmp_path):
    at = lambda h, m=1: dt.datetime(2024, m, 5, h)
    rows = [("ST1", at(h, m), 1.0, 2.0) for h in range(4) for m in (1, 2)]
    initial = spark.createDataFrame(rows, "station_id string, timestamp timestamp, pm2_5 double, pm10 double")
    table = str(tmp_path / "table")
    stations._seed(spark, initial, table)
    shutil.rmtree(f"{table}/key_month=2024-02")
    os.remove(f"{table}/_SUCCESS")
    for _ in range(2):
        stations._seed(spark, initial, table)
        assert sorted(r.timestamp for r in stations.read_station_table(spark, table).collect()) == sorted(r[1] for r in rows)


def test_outliers_do_not_depend_on_partitions(spark, medium):
    rows = lambda n: weekday_box_outliers(daily_stats(clean_readings(readings(spark, medium).repartition(n)))).collect()
    key = lambda r: (r.measurement_date, round(r.average_value, 9))
    assert sorted(map(key, rows(3))) == sorted(map(key, rows(11)))
