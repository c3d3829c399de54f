"""Source CSV files of the archive: judging them and turning their lines into readings.

Input is one row per line of a delivered file: (path, line_number, line).
Line 1 is the header; fields bind by header name, so a file that lists
``lon`` before ``lat`` (in header and values alike) still loads correctly.
A file loads only whole: a bad header or any bad data line quarantines it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.csvtext import (
    is_decimal,
    is_integer,
    is_offset_datetime,
    split_fields,
    unquote_all,
    without_cr,
)
from airshed.schema import ARCHIVE_FIELDS, LINES_SCHEMA, RAW_COLUMNS

STATUS_COLUMNS = ("path", "status", "bad_lines")
STATUS_SCHEMA = "path string, status string, bad_lines bigint"


def _header_ok(names: Column) -> Column:
    expected = F.array_sort(F.array(*[F.lit(n) for n in ARCHIVE_FIELDS]))
    return F.coalesce(
        (F.size(names) == len(ARCHIVE_FIELDS)) & (F.array_sort(names) == expected), F.lit(False)
    )


def _headers(lines: DataFrame) -> DataFrame:
    first = lines.where(F.col("line_number") == 1).select(
        "path", unquote_all(split_fields(without_cr("line"))).alias("_names")
    )
    return first.withColumn("_header_ok", _header_ok(F.col("_names")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after line 1, not empty) bound to their file's header, with a validity flag.

    Returns path, line_number, the nine fields as text (by header name),
    ``_header_ok`` and ``_ok``. Parsing is the costly step of a load, so
    callers that both judge and load reuse one parse.
    """
    text = lines.where(F.col("line_number") > 1).select(
        "path", "line_number", without_cr("line").alias("_t")
    )
    text = text.where(F.col("_t") != "")
    with_header = text.join(_headers(lines), "path", "left")
    with_fields = with_header.withColumn("_f", unquote_all(split_fields(F.col("_t"))))

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_f"), F.array_position(F.col("_names"), name).cast("int"))

    typed = with_fields.select(
        "path",
        "line_number",
        F.coalesce(F.col("_header_ok"), F.lit(False)).alias("_header_ok"),
        F.coalesce(F.size("_f") == len(ARCHIVE_FIELDS), F.lit(False)).alias("_nine"),
        *[F.when(F.col("_header_ok"), field(n)).alias(n) for n in ARCHIVE_FIELDS],
    )
    ok = (
        F.col("_nine")
        & is_integer(F.col("location_id"))
        & is_integer(F.col("sensors_id"))
        & is_decimal(F.col("lat"))
        & is_decimal(F.col("lon"))
        & ((F.col("value") == "") | is_decimal(F.col("value")))
        & is_offset_datetime(F.col("datetime"))
    )
    return typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def judge_files(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per file: 'ok', 'bad_header' or 'bad_line', with the number of failing data lines."""
    parsed = parse_lines(lines) if parsed is None else parsed
    files = lines.select("path").distinct()
    headers = _headers(lines).select("path", "_header_ok")
    bad = parsed.groupBy("path").agg(F.count(F.when(~F.col("_ok"), 1)).alias("_bad"))
    judged = files.join(headers, "path", "left").join(bad, "path", "left")
    header_ok = F.coalesce(F.col("_header_ok"), F.lit(False))
    bad_n = F.coalesce(F.col("_bad"), F.lit(0))
    status = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(bad_n > 0, F.lit("bad_line"))
        .otherwise(F.lit("ok"))
    )
    return judged.select(
        "path",
        status.alias("status"),
        F.when(header_ok & (bad_n > 0), bad_n).otherwise(F.lit(0)).cast("long").alias("bad_lines"),
    )


def file_readings(
    lines: DataFrame,
    ingested_at: _dt.datetime | Column,
    parsed: DataFrame | None = None,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Readings of every file judged 'ok', one row per data line, stamped ``ingested_at``.

    Text fields are unquoted and otherwise kept as written; the time's
    offset is applied; year and month come from the path's folders. Pass
    the ``parsed`` lines and ``judged`` files when they are already at hand.
    """
    parsed = parse_lines(lines) if parsed is None else parsed
    judged = judge_files(lines, parsed) if judged is None else judged
    ok_files = judged.where(F.col("status") == "ok").select("path")
    rows = parsed.join(ok_files, "path", "left_semi")
    stamp = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    month = F.regexp_extract("path", r"/month=([^/]+)/", 1)
    year = F.regexp_extract("path", r"/year=([^/]+)/", 1)
    return rows.select(
        F.col("location_id").try_cast("long").alias("location_id"),
        F.col("sensors_id").try_cast("long").alias("sensors_id"),
        F.col("location"),
        F.col("datetime").try_cast("timestamp").alias("datetime"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("parameter"),
        F.col("units"),
        F.when(F.col("value") == "", F.lit(None).cast("double"))
        .otherwise(F.col("value").try_cast("double"))
        .alias("value"),
        F.when(month != "", month).alias("month"),
        F.when(year != "", year).try_cast("long").alias("year"),
        stamp.alias("ingestion_datetime"),
    ).select(*RAW_COLUMNS)


def read_archive_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of source CSV files (gzipped or plain) as (path, line_number, line).

    Each file is read whole by one task (gzip cannot be split) and split into
    numbered lines, so files load in parallel and line 1 is always the header.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value")
    )
    exploded = files.select("path", F.posexplode(F.split("value", "\n")).alias("_i", "line"))
    numbered = exploded.select("path", (F.col("_i") + 1).cast("long").alias("line_number"), "line")
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in LINES_SCHEMA.fields])
