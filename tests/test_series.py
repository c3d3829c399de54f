"""Hourly series, episodes and monthly figures against plain Python over the same readings."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airshed.operators import regions, series
from airshed.operators.cleaning import clean_readings
from airshed.operators.exposure import DAILY_LIMITS
from airshed.sources import tables
from airshed.streaming.readings import maintain_pollution_episodes

HOUR = dt.timedelta(hours=1)
LIMITS = {(p, u): v for p, u, v in DAILY_LIMITS}


def _close(got, want):
    assert set(got) == set(want)
    for key, values in want.items():
        assert len(got[key]) == len(values)
        assert all(a == b or a == pytest.approx(b, rel=1e-9, abs=1e-12) for a, b in zip(got[key], values)), key


@pytest.fixture(scope="module")
def clean(spark, small):
    found = clean_readings(tables.readings(spark, small)).persist()
    yield found
    found.unpersist()


@pytest.fixture(scope="module")
def rows(clean):
    return [r for r in clean.collect() if r.value == r.value]


def _hours(rows):
    values = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.units is not None:
            hour = r.datetime.replace(minute=0, second=0, microsecond=0)
            values[r.location_id, r.parameter, r.units.replace("μ", "µ")][hour].append(r.value)
    return {k: {h: statistics.fmean(v) for h, v in sorted(hours.items())} for k, hours in values.items()}


def test_filled_example(spark):
    at = lambda h: dt.datetime(2024, 1, 5, h)
    readings = [(1, "co", "ppm", at(h), v) for h, v in ((0, 1.0), (3, 4.0), (8, 2.0), (8, 4.0), (9, 0.0))]
    found = series.hourly_series_filled(spark.createDataFrame(readings, "location_id long, parameter string, units string, datetime timestamp, value double"))
    got = [(r.hour.hour, r.value, r.status[0]) for r in found.orderBy("hour").collect()]
    assert [v for _, v, _ in got] == pytest.approx([1.0, 2.0, 3.0, 4.0, None, None, None, None, 3.0, 0.0])
    assert "".join(s for *_, s in got) == "miimmmmmmm" and [h for h, *_ in got] == list(range(10))


def test_filled_series(clean, rows):
    want = {}
    for key, hours in _hours(rows).items():
        known = list(hours)
        for start, end in zip(known, [*known[1:], known[-1] + HOUR]):
            gap = (end - start) // HOUR
            for i in range(gap):
                line = hours[start] + (hours.get(end, 0) - hours[start]) * i / gap
                status = "measured" if i == 0 else "interpolated" if gap <= 4 else "missing"
                want[*key, start + i * HOUR] = (None if status == "missing" else line, status)
    found = series.hourly_series_filled(clean).collect()
    assert len(found) == len(want)
    _close({tuple(r)[:4]: tuple(r)[4:] for r in found}, want)


def test_seasonal_outliers(spark, medium):
    clean = clean_readings(tables.readings(spark, medium))
    groups, want = defaultdict(list), {}
    for r in clean.where("value = value AND NOT isnan(value)").collect():
        groups[r.location_id, r.sensors_id, r.parameter, r.units, r.datetime.hour, r.datetime.weekday() > 4].append(r)
    for group in groups.values():
        middle = statistics.median(r.value for r in group)
        spread = statistics.median(abs(r.value - middle) for r in group)
        for r in group if len(group) >= 10 and spread > 0 else []:
            score = 0.6745 * (r.value - middle) / spread
            if abs(score) > 3.5:
                want[r.location_id, r.sensors_id, r.datetime, r.parameter] = (r.units, r.value, middle, spread, score)
    found = series.seasonal_outliers(clean).collect()
    assert want and len(found) == len(want)
    _close({tuple(r)[:4]: tuple(r)[4:] for r in found}, want)


def _episodes(rows, gap=3):
    found = {}
    for key, hours in _hours(rows).items():
        high = [h for h, v in hours.items() if key[1:] in LIMITS and v > LIMITS[key[1:]] * (1 + 1e-9)]
        starts = [h for i, h in enumerate(high) if i == 0 or h - high[i - 1] > gap * HOUR]
        for start, after in zip(starts, [*starts[1:], dt.datetime.max]):
            own = [h for h in high if start <= h < after]
            found[*key, start] = (own[-1], len(own), max(hours[h] for h in own))
    return found


def test_episodes_follow_loads_in_any_order(spark, small, rows, tmp_path):
    raw = tables.readings(spark, small)
    late = F.col("ingestion_datetime") > F.lit("2024-02-10").cast("timestamp")
    raw.where(late).write.parquet(f"{tmp_path}/landing/a")  # corrections first
    args = (spark, f"{tmp_path}/landing/*", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    maintain_pollution_episodes(*args)
    raw.where(~late).write.parquet(f"{tmp_path}/landing/b")
    found = maintain_pollution_episodes(*args).collect()
    want = _episodes(rows)
    assert want and len(found) == len(want)
    _close({tuple(r)[:4]: tuple(r)[4:] for r in found}, want)


def test_monthly_report(spark, small, clean, rows):
    snapshots = tables.catalog(spark, small)
    site = {r.location_id: r for r in sorted(snapshots.collect(), key=lambda r: r.fetched_at)}
    days = defaultdict(list)
    for r in rows:
        if r.units is not None:
            days[r.location_id, r.parameter, r.units.replace("μ", "µ"), r.datetime.date()].append(r.value)
    groups = defaultdict(list)
    for (location, parameter, units, day), values in days.items():
        listed = site.get(location)
        places = [("site", location, None, None), ("region", None, None, None)]
        places.append(("locality", None, listed and listed.locality, None))
        places.append(("provider", None, None, listed and listed.provider))
        for place in places:
            groups[*place, parameter, units, day.replace(day=1)].append((location, statistics.fmean(values)))
    want = {}
    for key, found in groups.items():
        values, limit = [v for _, v in found], LIMITS.get(key[4:6])
        above = None if limit is None else sum(v > limit * (1 + 1e-9) for v in values)
        want[key] = (len({i for i, _ in found}), len(found), statistics.fmean(values), max(values), above)
    found = regions.monthly_region_report(clean, snapshots).collect()
    assert len(found) == len(want)
    _close({tuple(r)[:7]: tuple(r)[7:] for r in found}, want)
