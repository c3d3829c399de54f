"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "air_quality_raw",
    "location_catalog",
    "archive_listing",
    "archive_lines",
    "backfill_requests",
    "station_readings",
    "station_updates",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Runs ``sql`` in DuckDB with each table as a view; NULL stays None, NaN stays NaN."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def rows_of_spark(df, columns=None) -> list[tuple]:
    columns = list(columns or df.columns)
    return [tuple(_norm_value(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _key(row):
    return tuple(
        (x is None, str(type(x)), f"{x:.4e}" if isinstance(x, float) else str(x)) for x in row
    )


def _same(g, w):
    if isinstance(g, float) and isinstance(w, float):
        return math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(g, float) and isinstance(w, int) or isinstance(g, int) and isinstance(w, float):
        return math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)
    return g == w


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None, ordered=False):
    columns = list(columns or spark_df.columns)
    got = rows_of_spark(spark_df, columns)
    want = rows_of_pandas(expected, columns)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def assert_same_frames(left, right):
    """Same rows as a multiset, floats equal up to rounding of the summation order."""
    columns = list(left.columns)
    got = sorted(rows_of_spark(left, columns), key=_key)
    want = sorted(rows_of_spark(right, columns), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"
