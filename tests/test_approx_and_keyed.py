"""Approximate answers within their stated bounds, and the laws of the keyed writes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airshed.operators import audits, cleaning, daily, keyed, quality, reports
from airshed.schema import STATION_SCHEMA, STATION_UPDATE_SCHEMA
from airshed.sources import tables
from tests.test_core import as_text


def _rank_ok(values, v, p, slack=0.01):
    n = len(values)
    smaller = sum(x < v for x in values)
    at_most = sum(x <= v for x in values)
    return v in values and smaller <= p * n + slack * n and at_most >= p * n - slack * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_profile_within_bounds(spark, data_root, folder_name):
    clean = cleaning.clean_readings(tables.readings(spark, os.path.join(data_root, folder_name)))
    exact = {r.column_name: r for r in quality.profile_numeric(clean).collect()}
    approx = {r.column_name: r for r in quality.approx_profile_numeric(clean).collect()}
    assert set(exact) == set(approx)
    pdf = clean.select("location_id", "sensors_id", "lat", "lon", "value", "year").toPandas()
    for name, a in approx.items():
        e = exact[name]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert abs(a.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))
        values = [float(x) for x in pdf[name] if x == x and x is not None]
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, getattr(a, q), p)


def test_approx_box_within_bounds(spark, medium):
    day = daily.daily_stats(cleaning.clean_readings(tables.readings(spark, medium)))
    rows = day.where(~F.isnan("average_value")).select("parameter", "weekday_number", "average_value").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.parameter, r.weekday_number), []).append(r.average_value)
    got = reports.approx_weekday_box_stats(day).collect()
    assert {(r.parameter, r.weekday_number) for r in got} == set(groups)
    for r in got:
        xs = groups[(r.parameter, r.weekday_number)]
        assert r.n == len(xs)
        for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(xs, getattr(r, q), p)
        iqr = r.q3 - r.q1
        assert r.lower_whisker == min(x for x in xs if x >= r.q1 - 1.5 * iqr)
        assert r.upper_whisker == max(x for x in xs if x <= r.q3 + 1.5 * iqr)


def test_approx_distinct_sensors_within_ten_percent(spark, medium):
    clean = cleaning.clean_readings(tables.readings(spark, medium))
    exact = {
        (r.parameter, r.d): r.n
        for r in clean.groupBy("parameter", F.to_date("datetime").alias("d"))
        .agg(F.count_distinct("location_id", "sensors_id").alias("n"))
        .collect()
    }
    for r in audits.approx_distinct_sensors(clean).collect():
        assert abs(r.sensors - exact[(r.parameter, r.measurement_date)]) <= 0.1 * exact[(r.parameter, r.measurement_date)]


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_keyed_writes(spark):
    table = spark.createDataFrame(
        [(1, "ST1", _ts("2024-01-01 00:00:00"), 1.0, 2.0), (2, "ST2", _ts("2024-01-01 00:00:00"), 3.0, None)],
        STATION_SCHEMA,
    )
    # Made-up station batches with a NULL key, a lower-case code and a repeated key.
    batch = spark.createDataFrame(
        [
            (1, _ts("2024-03-01 00:00:00"), "ST1", _ts("2024-01-01 00:00:00"), 9.0, None),
            (1, _ts("2024-03-01 00:00:01"), "st1", _ts("2024-01-01 00:00:00"), 5.0, 5.0),
            (2, _ts("2024-03-02 00:00:00"), "ST3", _ts("2024-01-02 00:00:00"), None, 7.0),
            (2, _ts("2024-03-02 00:00:05"), "ST3", _ts("2024-01-02 00:00:00"), 8.0, 8.0),
            (2, _ts("2024-03-02 00:00:06"), None, _ts("2024-01-02 00:00:00"), 8.0, 8.0),
            (3, _ts("2024-03-03 00:00:00"), "ST2", _ts("2024-01-01 00:00:00"), 3.0, None),
        ],
        STATION_UPDATE_SCHEMA,
    )
    inserted = keyed.insert_if_absent(table, batch)
    got = {(r.station_id, str(r.timestamp)): (r.pm2_5, r.pm10) for r in inserted.collect()}
    assert got == {
        ("ST1", "2024-01-01 00:00:00"): (1.0, 2.0),
        ("ST2", "2024-01-01 00:00:00"): (3.0, None),
        ("st1", "2024-01-01 00:00:00"): (5.0, 5.0),
        ("ST3", "2024-01-02 00:00:00"): (None, 7.0),
    }
    assert inserted.count() == len(got)
    again = keyed.insert_if_absent(inserted.withColumn("id", F.lit(0)), batch)
    assert as_text(again) == as_text(inserted)
    upserted = keyed.upsert(table, batch)
    up = {(r.station_id, str(r.timestamp)): (r.pm2_5, r.pm10) for r in upserted.collect()}
    assert up[("ST1", "2024-01-01 00:00:00")] == (9.0, None)
    assert up[("ST3", "2024-01-02 00:00:00")] == (8.0, 8.0)
    assert as_text(keyed.upsert(upserted, batch)) == as_text(upserted)
    actions = {(r.station_id, r.action) for r in keyed.change_capture(table, batch).collect()}
    assert actions == {("ST1", "update"), ("st1", "insert"), ("ST3", "insert"), ("ST2", "unchanged")}
    violations = {(r.rule, r.station_id, r.row_count) for r in keyed.key_violations(batch).collect()}
    assert violations == {("unique", "ST3", 2), ("not_null", None, 1)}
    ids = sorted(r.id for r in keyed.surrogate_ids(batch, table).collect())
    assert ids == [3, 4, 5, 6, 7, 8]


def test_row_hash_example(spark):
    df = spark.createDataFrame([(1, "ST123", _ts("2025-01-31 12:00:00"), 12.5, 25.0),
                                (2, "ST123", _ts("2025-01-31 12:00:00.000250"), None, None)], STATION_SCHEMA)
    got = {r.id: r.data_hash for r in keyed.row_hash(df).collect()}
    assert got[1] == "fc42c18e63d65675e7517a08836145f3"
    import hashlib
    assert got[2] == hashlib.md5("ST123_2025-01-31 12:00:00.000250".encode()).hexdigest()
