"""Key checksums for uniqueness checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in the session zone, plus '.ffffff' only when microseconds are set."""
    col = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return F.when(
        F.unix_micros(col) % 1_000_000 != 0,
        F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    ).otherwise(whole)


def key_md5(station_id: str | Column, ts: str | Column) -> Column:
    """Lower-case hex MD5 of station id, '_' and the timestamp text (UTF-8)."""
    sid = F.col(station_id) if isinstance(station_id, str) else station_id
    return F.md5(F.concat(sid, F.lit("_"), timestamp_text(ts)))
