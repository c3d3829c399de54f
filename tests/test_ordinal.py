"""Distributed numbering and exact quantiles against plain Python."""

import random

import numpy as np
from pyspark.sql import functions as F

from airshed.operators.ordinal import exact_quantiles, with_ordinal
from airshed.operators.reports import weekday_box_stats


def test_ordinal_matches_sorted_positions(spark):
    rng = random.Random(7)
    # One hot group holds most rows; NULL groups and tied values included.
    rows = [(0 if rng.random() < 0.6 else rng.choice([1, 2, None]), rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = with_ordinal(df, [F.col("v").asc()], ["g"], name="n", partitions=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.n, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for _, v in items)


def _hazen(xs, p):
    xs = sorted(xs)
    n = len(xs)
    h = min(max(n * p + 0.5, 1), n)
    lo = int(np.floor(h))
    hi = min(lo + 1, n)
    return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])


def test_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 3), rng.random() * 100) for _ in range(2000)] + [(9, 5.0)] + [(1, float("nan")), (2, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    for method in ("linear", "hazen"):
        got = {r.g: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], method, ["a", "b", "c"]).collect()}
        for g in got:
            xs = [v for k, v in rows if k == g and v is not None and v == v]
            assert got[g].n == len(xs)
            for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.75)):
                want = np.quantile(xs, p) if method == "linear" else _hazen(xs, p)
                assert abs(getattr(got[g], name) - want) < 1e-9


def test_box_example(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 100]
    df = spark.createDataFrame(
        [(3, "Wednesday", "nox", float(v)) for v in values] + [(3, "Wednesday", "co", 1000.0)],
        "weekday_number long, weekday string, parameter string, average_value double",
    )
    hazen = weekday_box_stats(df, "nox", "hazen").collect()[0]
    assert (hazen.q1, hazen.median, hazen.q3, hazen.lower_whisker, hazen.upper_whisker) == (2.5, 4.5, 6.5, 1.0, 7.0)
    linear = weekday_box_stats(df, "nox", "linear").collect()[0]
    assert (linear.q1, linear.median, linear.q3) == (2.75, 4.5, 6.25)
    assert (hazen.n, hazen.weekday) == (8, "Wednesday")
