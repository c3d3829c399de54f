"""Audits, lookups and health measures on a few made-up readings, with results written by hand."""

import datetime as dt

import pytest

from airshed.operators import catalog, cleaning, exposure, keyed, quality, reports
from airshed.operators.daily import daily_stats
from airshed.schema import RAW_SCHEMA, STATION_UPDATE_SCHEMA
from airshed.sources.tables import table_scan

NAN = float("nan")
LOAD = dt.datetime(2024, 2, 1)


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def _raw(spark, rows):
    """Readings (location, sensor, time, parameter, units, value); the rest is the same for all."""
    full = [(loc, s, "site", t, 1.0, 2.0, p, u, v, "01", 2024, LOAD) for loc, s, t, p, u, v in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.fixture(scope="module")
def raw(spark):
    return _raw(spark, [
        (1, 10, _at(5, 1), "pm25", "µg/m³", 14.0),
        (1, 10, _at(5, 1), "pm25", "µg/m³", 14.0),
        (1, 10, _at(5, 2), "pm25", None, -0.5),
        (1, 11, _at(5, 2), "no2", "ppb", NAN),
        (2, 20, _at(6, 2), "no2", "ppb", None),
        (2, 20, _at(7, 2), "no2", "ppb", -0.0),
        (2, 21, _at(7, 3), "temperature", "c", -4.0),
        (2, 21, _at(7, 3), None, "c", -999.0),
    ])


def test_negative_values(raw):
    got = cleaning.negative_values(raw).collect()
    assert sorted(r.value for r in got) == [-999.0, -4.0, -0.5]


def test_counts_by_parameter(raw):
    got = {r.parameter: (r.location_id, r.units, r.value) for r in quality.counts_by_parameter(raw).collect()}
    assert got == {"pm25": (3, 2, 3), "no2": (3, 3, 1), "temperature": (1, 1, 1)}


def test_profiles(raw):
    got = {r.column_name: tuple(r)[1:] for r in quality.profile_categorical(raw, ["parameter", "units", "month"]).collect()}
    # no2 and pm25 are equally frequent: the smaller one is named.
    assert got == {"parameter": (7, 3, "no2", 3), "units": (7, 3, "ppb", 3), "month": (8, 1, "01", 8)}
    columns = {r.column_name: r for r in quality.profile_columns(raw).collect()}
    assert [columns[c].non_null for c in ("location_id", "parameter", "units", "value")] == [8, 7, 7, 6]
    assert (columns["value"].position, columns["value"].data_type, columns["value"].total_rows) == (8, "double", 8)
    (value,) = quality.profile_numeric(raw.where("parameter = 'pm25'"), ["value"]).collect()
    assert (value["count"], value["min"], value.q25, value.q50, value.q75, value["max"]) == (3, -0.5, 6.75, 14.0, 14.0, 14.0)
    (none,) = quality.profile_numeric(raw.where("isnan(value)"), ["value"]).collect()
    assert tuple(none) == ("value", 0, None, None, None, None, None, None, None)


def test_distinct_rows_and_readings(spark, raw):
    assert quality.distinct_readings(raw).count() == 7
    later = raw.limit(1).selectExpr("* EXCEPT (ingestion_datetime)", "timestamp'2024-03-01' AS ingestion_datetime")
    assert quality.distinct_readings(raw.union(later)).count() == 7
    rows = [("ST1", NAN), ("ST1", NAN), ("ST1", None), ("st1", None), (None, None), (None, None)]
    batch = spark.createDataFrame([(1, LOAD, s, None, 1.0, v) for s, v in rows], STATION_UPDATE_SCHEMA)
    assert keyed.distinct_rows(batch).count() == 4


def test_preview_and_weekdays(raw):
    clean = cleaning.clean_readings(raw)
    first = quality.preview(clean, 2).collect()
    assert [(r.location_id, r.sensors_id, r.parameter) for r in first] == [(1, 10, "pm25"), (1, 11, "no2")]
    days = reports.parameter_by_weekday(daily_stats(clean), "no2").collect()
    assert [(r.weekday, r.measurement_date.day) for r in days] == [("Sunday", 7), ("Friday", 5)]


def test_reading_lookup(raw):
    clean = cleaning.clean_readings(raw)
    find = lambda *values: [r.sensors_id for r in quality.reading_lookup(clean, *values).collect()]
    assert find(1, "2024-01-05 01:00:00", "pm25", "µg/m³", 14.0) == [10]
    assert find(2, "2024-01-07 02:00:00", "no2", "ppb", 0.0) == [20]
    assert find(1, "2024-01-05 01:00:00", "pm25", "ppb", 14.0) == find(1, "2024-01-05 02:00:00", "no2", "ppb", NAN) == []


def test_locations_in_bbox(spark):
    fetched = [dt.datetime(2024, m, 1) for m in (1, 4)]
    places = [(1, 10.0, 50.0), (2, 11.0, 51.0), (3, 10.5, 50.5), (4, 9.999, 50.5), (5, 10.5, 51.001), (6, 10.0, 51.0)]
    rows = [(i, f"s{i}", lat, lon, fetched[1]) for i, lon, lat in places]
    rows += [(6, "moved in", 0.0, 0.0, fetched[0]), (4, "was inside", 50.5, 10.5, fetched[0])]
    sites = spark.createDataFrame(rows, "location_id long, name string, latitude double, longitude double, fetched_at timestamp")
    ids = lambda **given: [r.location_id for r in catalog.locations_in_bbox(sites, (10.0, 50.0, 11.0, 51.0), **given).collect()]
    assert ids() == [1, 2, 3, 6] and ids(limit=4) == [1, 2, 3, 6] and ids(limit=3) == [1, 2, 3]


def test_table_scan(spark, raw):
    raw.createOrReplaceTempView("a_few_readings")
    assert table_scan(spark, "a_few_readings").columns == raw.columns
    some = table_scan(spark, "a_few_readings", ["value", "parameter"])
    assert some.columns == ["value", "parameter"] and some.count() == 8


def test_exceedance_days(spark):
    clean = _raw(spark, [
        (1, 1, _at(5, 1), "pm25", "µg/m³", 10.0), (1, 2, _at(5, 23, 59), "pm25", "μg/m³", 20.0),  # exactly the limit
        (1, 1, _at(6, 0), "pm25", "µg/m³", 15.1),
        (1, 1, _at(7), "pm25", "ppm", 99.0), (1, 1, _at(7), "o3", "ppb", 99.0), (1, 1, _at(7), "no2", None, 99.0),
        (2, 3, _at(7), "no2", "ppb", 14.0), (2, 3, _at(7, 1), "no2", "ppb", NAN), (2, 3, _at(7), "no2", "ppm", 0.013),
    ])
    got = sorted((r.location_id, r.units, r.measurement_date.day, r.average_value, r.readings) for r in exposure.exceedance_days(clean).collect())
    assert got == [(1, "µg/m³", 6, 15.1, 1), (2, "ppb", 7, 14.0, 1)]


def test_eight_hour_peaks(spark):
    hours = [(5, h, 1.0) for h in range(17, 22)] + [(5, 22, 7.0), (6, 0, 4.0)]
    clean = _raw(spark, [(1, 1, _at(d, h), "o3", "ppb", v) for d, h, v in hours] + [(1, 1, _at(9, h), "co", "ppm", 1.0) for h in range(5)])
    got = {r.measurement_date.day: (r.peak_value, r.means) for r in exposure.eight_hour_peaks(clean).collect()}
    # Six of eight hours are needed. On the 5th, means end at 22 and 23 o'clock, of five ones and a seven;
    # on the 6th at 0, of 16 in seven hours, and at 1, of 15 in six.
    assert got == {5: (2.0, 2), 6: (2.5, 2)}


def test_neighbor_comparison(spark):
    # A hundredth of a degree of latitude is 1.1 km; the last site is 30 km away from the first.
    places = spark.createDataFrame([(1, 50.0, 8.0), (2, 50.01, 8.0), (3, 50.02, 8.0), (4, 50.27, 8.0), (5, None, 8.0)], "location_id long, latitude double, longitude double")
    clean = _raw(spark, [(i, i, _at(5), "co", "ppm", float(v)) for i, v in ((1, 1), (2, 2), (3, 6), (4, 50), (5, 70))])
    clean = clean.union(_raw(spark, [(1, 1, _at(6), "co", "ppm", 3.0), (2, 2, _at(6), "co", "ppb", 3.0)]))
    found = exposure.neighbor_comparison(clean, places).collect()
    # The fourth lies 28.9 and 27.8 km from the second and third: too far from all.
    assert {r.location_id: (r.average_value, r.neighbors, r.neighbor_median) for r in found} == {
        1: (1.0, 2, 4.0), 2: (2.0, 2, 3.5), 3: (6.0, 2, 1.5),
    }
