"""Pollution map, sensor calibration and forecasts against plain Python over the same readings."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airshed.operators import exposure, forecast, nearby
from airshed.operators.catalog import current_catalog
from airshed.operators.cleaning import clean_readings
from airshed.sources import tables

READING = "location_id long, sensors_id long, parameter string, units string, datetime timestamp, value double"


def _km(a, b):
    (lat, lon), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def clean(spark, small):
    found = clean_readings(tables.readings(spark, small)).persist()
    yield found
    found.unpersist()


@pytest.fixture(scope="module")
def rows(clean):
    return [r for r in clean.collect() if r.value == r.value and r.units is not None]


def _means(rows, key):
    values = defaultdict(list)
    for r in rows:
        values[key(r, r.units.replace("μ", "µ"))].append(r.value)
    return {k: statistics.fmean(v) for k, v in values.items()}


def _days(rows):
    return _means(rows, lambda r, units: (r.location_id, r.parameter, units, r.datetime.date()))


@pytest.mark.parametrize("place", [(47.01, 8.02), (0.0, 179.99), (-16.5, -180.0), (89.9, 12.0), (-90.0, 0.0)])
def test_grid_points(spark, place):
    site = spark.createDataFrame([(1, *place)], "location_id long, latitude double, longitude double")
    got = [(r.grid_lat, r.grid_lon) for r in nearby.grid_points_around(site, 12.0).collect()]
    near = range(max(-1800, int(place[0] * 20) - 4), min(1800, int(place[0] * 20) + 4) + 1)
    want = {(a, o) for a in near for o in range(-3600, 3600) if _km(place, (a / 20, o / 20)) <= 12.0}
    assert len(got) == len(set(got)) and set(got) == want


def test_pollution_map(spark, small, clean, rows):
    sites = current_catalog(tables.catalog(spark, small))
    places = {r.location_id: (r.latitude, r.longitude) for r in sites.collect()}
    months = defaultdict(list)
    for (site, parameter, units, day), value in _days(rows).items():
        if site in places:
            months[site, parameter, units, day.replace(day=1)].append(value)
    found = nearby.pollution_map(clean, sites).collect()
    assert len({(r.grid_lat, r.grid_lon, r.parameter, r.units, r.month) for r in found}) == len(found) > 0
    around = defaultdict(list)
    for (site, *group), values in months.items():
        around[tuple(group)].append((places[site], statistics.fmean(values)))
    assert {(r.parameter, r.units, r.month) for r in found} == set(around)
    for r in found[::97]:
        assert (r.latitude, r.longitude) == (r.grid_lat / 20, r.grid_lon / 20)
        near = [(_km(p, (r.latitude, r.longitude)), v) for p, v in around[r.parameter, r.units, r.month]]
        near = [(1 / (1 + d * d), v) for d, v in near if d <= 25]
        assert r.sites == len(near)
        assert r.estimate == pytest.approx(sum(w * v for w, v in near) / sum(w for w, _ in near))
        assert min(v for _, v in near) * (1 - 1e-12) <= r.estimate <= max(v for _, v in near) * (1 + 1e-12)


@pytest.mark.parametrize("place", [(47.01, 8.02), (0.0, 179.99), (89.95, 12.0)])
def test_neighbors_in_a_dense_region(spark, place):
    """Every site meets all its neighbors, though it is listed in a few regions only, however many they are."""
    rng = random.Random(1)
    wide = 0.5 / max(math.cos(math.radians(place[0])), 0.003)
    places = {i: (min(place[0] + rng.uniform(-0.5, 0.5), 90.0), place[1] + rng.uniform(-wide, wide)) for i in range(150)}
    sites = spark.createDataFrame([(i, *p) for i, p in places.items()], "location_id long, latitude double, longitude double")
    regions = exposure.site_regions(sites, 25.0).collect()
    assert sorted(r.location_id for r in regions if r.inside) == list(places) and len(regions) <= 8 * len(places)
    levels = {i: rng.random() for i in places}
    readings = [(i, i, "co", "ppm", dt.datetime(2024, 1, 1), v) for i, v in levels.items()]
    got = exposure.neighbor_comparison(spark.createDataFrame(readings, READING), sites).collect()
    near = {i: [levels[j] for j, q in places.items() if j != i and _km(p, q) <= 25] for i, p in places.items()}
    want = {i: (levels[i], len(v), pytest.approx(statistics.median(v))) for i, v in near.items() if v}
    assert {r.location_id: (r.average_value, r.neighbors, r.neighbor_median) for r in got} == want


def test_calibration_example(spark):
    start = dt.datetime(2024, 1, 1)
    series = {  # sensor 10 is linear in monitor 2; monitor 3 is nearer but has too few hours; sensor 11 is stuck
        (1, 10): [1.0, 2.0, 3.0, 4.0], (1, 11): [5.0] * 4, (2, 20): [5.0, 7.0, 9.0, 11.0], (3, 30): [1.0, 2.0], (4, 40): [1.0] * 4,
    }
    readings = [
        (site, sensor, "co", "ppm", start + dt.timedelta(hours=i), v)
        for (site, sensor), values in series.items() for i, v in enumerate(values)
    ]
    when = dt.datetime(2024, 1, 1)
    sites = [(1, 47.0, 8.0, False, when), (2, 47.1, 8.0, True, when), (3, 47.05, 8.0, True, when), (4, 50.0, 8.0, False, when)]
    snapshots = spark.createDataFrame(
        sites, "location_id long, latitude double, longitude double, is_monitor boolean, fetched_at timestamp"
    )
    got = nearby.sensor_calibration(spark.createDataFrame(readings, READING), snapshots, min_hours=4).orderBy("sensors_id").collect()
    assert [(r.sensors_id, r.monitor_id, r.hours) for r in got] == [(10, 2, 4), (11, 2, 4)]
    assert (got[0].slope, got[0].intercept, got[0].correlation) == pytest.approx((2.0, 3.0, 1.0))
    assert (got[1].slope, got[1].intercept, got[1].correlation) == (None, None, None)
    assert got[0].distance_km == pytest.approx(_km((47.0, 8.0), (47.1, 8.0)))


def test_calibration_joins_only_the_chosen_monitor(spark):
    """Forty monitors are in reach, and the 21st nearest is the first with enough hours."""
    start, when = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)
    hours = lambda site, n: [(site, site, "co", "ppm", start + dt.timedelta(hours=i), float(i + site)) for i in range(n)]
    readings = hours(0, 6) + [r for site in range(1, 41) for r in hours(site, 5 if site > 20 else 4)]
    sites = [(i, 47.0 + i / 1000, 8.0, i > 0, when) for i in range(41)]
    snapshots = spark.createDataFrame(
        sites, "location_id long, latitude double, longitude double, is_monitor boolean, fetched_at timestamp"
    )
    found = nearby.sensor_calibration(spark.createDataFrame(readings, READING), snapshots, min_hours=5)
    assert [(r.location_id, r.monitor_id, r.hours) for r in found.collect()] == [(0, 21, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "distance_km" not in plan.split("FlatMapGroupsInPandas")[1].split("\n", 1)[1]


def test_calibration(spark, small, clean, rows):
    snapshots = tables.catalog(spark, small)
    latest = {r.location_id: r for r in snapshots.orderBy("fetched_at").collect()}
    hour = lambda r: r.datetime.replace(minute=0, second=0, microsecond=0)
    own, pooled = defaultdict(dict), defaultdict(dict)
    for (*key, at), v in _means(rows, lambda r, u: (r.location_id, r.sensors_id, r.parameter, u, hour(r))).items():
        own[tuple(key)][at] = v
    for (*key, at), v in _means(rows, lambda r, u: (r.location_id, r.parameter, u, hour(r))).items():
        pooled[tuple(key)][at] = v
    place = lambda site: (latest[site].latitude, latest[site].longitude)
    want = {}
    for (site, sensor, *what), hours in own.items():
        if site not in latest or latest[site].is_monitor:
            continue
        near = []
        for (other, *same), values in pooled.items():
            if same == what and other in latest and latest[other].is_monitor and _km(place(site), place(other)) <= 25:
                both = [(hours[h], values[h]) for h in hours.keys() & values.keys()]
                near += [(_km(place(site), place(other)), other, both)] if len(both) >= 20 else []
        if near:
            want[site, sensor, *what] = min(near)
    got = {tuple(r[:4]): r for r in nearby.sensor_calibration(clean, snapshots, min_hours=20).collect()}
    assert set(got) == set(want)
    for key, (_, monitor, both) in want.items():
        assert (got[key].monitor_id, got[key].hours) == (monitor, len(both))
        if got[key].correlation is not None:
            line = statistics.linear_regression(*zip(*both))
            assert (got[key].slope, got[key].intercept) == pytest.approx(tuple(line), rel=1e-6, abs=1e-9)
            assert got[key].correlation == pytest.approx(statistics.correlation(*zip(*both)), rel=1e-6, abs=1e-9)


def test_forecast(clean, rows):
    found = forecast.next_day_forecast(clean).collect()
    days, next_day = _days(rows), dt.timedelta(days=1)
    got = {tuple(r[:4]): r for r in found}
    assert len(got) == len(found)
    assert set(got) == {(*k[:3], k[3] + next_day) for k in days if k[3] + next_day >= forecast.FIRST_DAY}
    errors = []
    for key, r in got.items():
        assert r.previous_value == pytest.approx(days[(*key[:3], key[3] - next_day)])
        assert r.actual_value == (pytest.approx(days[key]) if key in days else None)
        assert 0 <= r.predicted_value < math.inf
        if r.actual_value is not None:
            off = lambda v: abs(v - r.actual_value) / (v + r.actual_value) if v + r.actual_value else 0.0
            errors.append((off(r.predicted_value), off(r.previous_value)))
    ours, last_day = (statistics.median(e) for e in zip(*errors))
    assert ours <= last_day


def test_forecast_ignores_later_days(clean):
    cut = dt.date(2024, 2, 10)
    changed = clean.withColumn("value", F.when(F.to_date("datetime") >= F.lit(cut), F.col("value") * 3 + 1).otherwise(F.col("value")))
    early = lambda df: {
        tuple(r[:4]): r.predicted_value for r in forecast.next_day_forecast(df).where(F.col("measurement_date") <= F.lit(cut)).collect()
    }
    assert early(changed) == pytest.approx(early(clean))
