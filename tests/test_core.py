"""Cleaning, latest values and daily averages against DuckDB and hand-built rows."""

import datetime as dt

import pytest

from airshed import jobs
from airshed.operators import cleaning, daily, latest
from airshed.schema import RAW_SCHEMA
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("name,sql", [
    ("clean_readings", cleaning.CLEAN_READINGS_SQL),
    ("dedup_readings", cleaning.DEDUP_READINGS_SQL),
    ("negative_values", cleaning.NEGATIVE_VALUES_SQL),
    ("latest_per_parameter", latest.LATEST_PER_PARAMETER_SQL),
    ("latest_pivot", latest.LATEST_PIVOT_SQL),
    ("daily_stats", daily.DAILY_STATS_SQL),
])
def test_matches_sql(spark, medium, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, medium), duck(medium, sql))


def _raw(spark, rows):
    full = []
    for r in rows:
        loc, sensor, ts, param, value, ing = r
        full.append((loc, sensor, "site", dt.datetime.fromisoformat(ts), 1.0, 2.0, param, "u",
                     value, "01", 2024, dt.datetime.fromisoformat(ing)))
    return spark.createDataFrame(full, RAW_SCHEMA)


EDGE = [
    (1, 10, "2024-01-06 10:00:00", "pm25", 10.0, "2024-02-01"),   # a: replaced by b
    (1, 10, "2024-01-06 10:00:00", "pm25", 12.0, "2024-02-02"),   # b: valid correction
    (1, 10, "2024-01-06 11:00:00", "pm25", 20.0, "2024-02-01"),   # c: survives, d is filtered first
    (1, 10, "2024-01-06 11:00:00", "pm25", -1.0, "2024-02-02"),   # d: negative correction
    (1, 11, "2024-01-06 11:00:00", "pm25", 20.0, "2024-02-01"),   # e: second sensor
    (1, 12, "2024-01-06 11:00:00", "o3", 0.0, "2024-02-01"),      # f: zero is valid
    (1, 13, "2024-01-07 00:00:00", "nox", 0.5, "2024-02-01"),     # g: Sunday midnight
    (1, 14, "2024-01-07 00:00:00", "pm10", 30.0, "2024-02-01"),   # h: unlisted
    (2, 20, "2024-01-05 23:00:00", "co", None, "2024-02-01"),     # i: NULL value
    (2, 21, "2024-01-05 23:00:00", "PM25", 5.0, "2024-02-01"),    # j: wrong case
    (2, 22, "2024-01-05 23:00:00", "no2", 0.25, "2024-02-01"),    # k: ties with l
    (2, 22, "2024-01-05 23:00:00", "no2", 0.75, "2024-02-01"),    # l: wins the tie
    (3, 30, "2024-01-05 23:00:00", "no2", float("nan"), "2024-02-01"),  # NaN passes the filter
    (3, 30, "2024-01-05 23:00:00", "no2", 3.0, "2024-02-01"),     # and outranks 3.0
]


def _values(df):
    return sorted((r.location_id, r.sensors_id, str(r.datetime), r.parameter, str(r.value))
                  for r in df.collect())


def test_clean_edge_cases(spark):
    raw = _raw(spark, EDGE)
    got = _values(cleaning.clean_readings(raw))
    assert got == sorted([
        (1, 10, "2024-01-06 10:00:00", "pm25", "12.0"),
        (1, 10, "2024-01-06 11:00:00", "pm25", "20.0"),
        (1, 11, "2024-01-06 11:00:00", "pm25", "20.0"),
        (1, 12, "2024-01-06 11:00:00", "o3", "0.0"),
        (1, 13, "2024-01-07 00:00:00", "nox", "0.5"),
        (2, 22, "2024-01-05 23:00:00", "no2", "0.75"),
        (3, 30, "2024-01-05 23:00:00", "no2", "nan"),
    ])
    dedup = _values(cleaning.dedup_readings(raw))
    assert (1, 10, "2024-01-06 11:00:00", "pm25", "-1.0") in dedup
    assert (2, 20, "2024-01-05 23:00:00", "co", "None") in dedup


def as_text(df):
    return sorted(str(r) for r in df.collect())


def test_clean_is_idempotent_and_replay_safe(spark):
    raw = _raw(spark, EDGE)
    once = cleaning.clean_readings(raw)
    assert as_text(once) == as_text(cleaning.clean_readings(once))
    newest = raw.where("ingestion_datetime = timestamp'2024-02-02'")
    assert as_text(once) == as_text(cleaning.clean_readings(raw.unionByName(newest)))


def test_daily_and_pivot_edge_cases(spark):
    clean = cleaning.clean_readings(_raw(spark, EDGE))
    rows = {(r.location_id, str(r.measurement_date), r.parameter): r
            for r in daily.daily_stats(clean).collect()}
    sat = rows[(1, "2024-01-06", "pm25")]
    assert round(sat.average_value, 6) == 17.333333
    assert (sat.weekday_number, sat.weekday, sat.is_weekend) == (6, "Saturday", 1)
    sun = rows[(1, "2024-01-07", "nox")]
    assert (sun.weekday_number, sun.weekday, sun.is_weekend) == (0, "Sunday", 1)
    fri = rows[(2, "2024-01-05", "no2")]
    assert (fri.weekday_number, fri.weekday, fri.is_weekend, fri.average_value) == (5, "Friday", 0, 0.75)
    pivot = latest.latest_pivot(latest.latest_per_parameter(clean))
    got = sorted((r.location_id, str(r.datetime), r.o3, r.pm25, r.nox, r.no2) for r in pivot.collect()
                 if r.location_id != 3)
    assert got == [
        (1, "2024-01-06 11:00:00", 0.0, 20.0, None, None),
        (1, "2024-01-07 00:00:00", None, None, 0.5, None),
        (2, "2024-01-05 23:00:00", None, None, None, 0.75),
    ]
    cells = sum(sum(v is not None for v in (r.co, r.no, r.no2, r.nox, r.o3, r.pm25)) for r in pivot.collect())
    assert cells == latest.latest_per_parameter(clean).count()


def test_sensor_gaps_across_days_and_repeats(spark):
    from airshed.operators import audits

    rows = [
        (1, 10, "2024-01-05 21:00:00", "pm25", 1.0, "2024-02-01"),
        (1, 10, "2024-01-05 22:00:00", "pm25", 1.0, "2024-02-01"),
        (1, 10, "2024-01-06 03:00:00", "pm25", 1.0, "2024-02-01"),
        (1, 10, "2024-01-06 04:00:00", "pm25", 1.0, "2024-02-01"),
        (1, 10, "2024-01-08 04:30:00", "pm25", 1.0, "2024-02-01"),
        (1, 10, "2024-01-06 03:00:00", "o3", 1.0, "2024-02-01"),
        (1, 11, "2024-01-06 09:00:00", "pm25", 1.0, "2024-02-01"),
    ]
    clean = _raw(spark, rows)
    doubled = clean.unionByName(clean)
    got = sorted((r.sensors_id, r.parameter, str(r.gap_start), str(r.gap_end), r.gap_hours)
                 for r in audits.sensor_gaps(doubled).collect())
    assert got == [
        (10, "pm25", "2024-01-05 22:00:00", "2024-01-06 03:00:00", 5.0),
        (10, "pm25", "2024-01-06 04:00:00", "2024-01-08 04:30:00", 48.5),
    ]


def test_ranking_of_ties_and_equal_times(spark):
    """Newest load and newest reading, with equal stamps, a NaN value and equal times across pollutants."""
    from airshed.operators import audits

    loads = [
        (5, 51, "2024-03-02 04:00:00", "o3", 7.5, "2024-03-05 00:00:00"),
        (5, 51, "2024-03-02 04:00:00", "o3", 8.5, "2024-03-09 00:00:00"),
        (5, 51, "2024-03-02 04:00:00", "no", 1.5, "2024-03-05 00:00:00"),
        (5, 52, "2024-03-02 05:00:00", "no", float("nan"), "2024-03-05 00:00:00"),
    ]
    kept = [(r.sensors_id, r.parameter, r.value) for r in cleaning.clean_readings(_raw(spark, loads)).collect()]
    assert {(51, "o3", 8.5), (51, "no", 1.5)} <= set(kept) and len(kept) <= 3
    events = [(8, 80, f"2024-03-02 0{h}:00:00", p, float(h), "2024-03-05 00:00:00") for h in (1, 4, 6) for p in ("co", "o3")]
    ranks = {(r.value, r.rn) for r in audits.sensor_recency_rank(_raw(spark, events)).collect()}
    assert {v: sorted(n for w, n in ranks if w == v) for v in (6.0, 4.0, 1.0)} == {6.0: [1, 2], 4.0: [3, 4], 1.0: [5, 6]}
