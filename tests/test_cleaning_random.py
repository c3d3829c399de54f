"""Cleaning on random rows with ties, NULLs, NaN and odd codes, against plain Python."""

import datetime as dt
import math
import random

from airshed.operators import cleaning
from airshed.schema import RAW_SCHEMA

POLLUTANTS = {"co", "no", "no2", "nox", "o3", "pm25"}


def _sort_key_value(v):
    # Greatest first: NaN above every number, NULL below every number.
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v)


def _asc_nulls_last(v):
    return (v is None, v if v is not None else 0)


def expected(rows, check_values):
    best = {}
    for r in rows:
        loc, sensor, location, ts, lat, lon, param, units, value, month, year, ing = r
        if param not in POLLUTANTS:
            continue
        if check_values and (value is None or not (math.isnan(value) or value >= 0)):
            continue
        key = (loc, sensor, ts, param)
        rank = (
            -ing.timestamp(),
            tuple(-x for x in _sort_key_value(value)),
            _asc_nulls_last(location), _asc_nulls_last(lat), _asc_nulls_last(lon),
            _asc_nulls_last(units), _asc_nulls_last(month), _asc_nulls_last(year),
        )
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return sorted(repr(_norm(r)) for _, r in best.values())


def _norm(r):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)


def test_random_rows(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        rows.append((
            rng.choice([1, 2]), rng.choice([10, 11]), rng.choice(["a", "b", None, "a "]),
            dt.datetime(2024, 1, 1, rng.randint(0, 3)), rng.choice([1.0, 2.0, None]), 3.0,
            rng.choice(["co", "no2", "pm25", "PM25", "pm25 ", None, "pm10"]), rng.choice(["ppm", "µg/m³", None]),
            rng.choice([None, float("nan"), -1.0, 0.0, 0.5, 2.0, 2.0, -999.0]),
            rng.choice(["01", "12"]), 2024, dt.datetime(2024, 2, rng.randint(1, 3)),
        ))
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(4)
    for check_values, op in ((True, cleaning.clean_readings), (False, cleaning.dedup_readings)):
        got = sorted(repr(_norm(tuple(r))) for r in op(raw).collect())
        assert got == expected(rows, check_values)
