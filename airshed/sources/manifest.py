"""Backfill requests: expanding them into archive partitions and checking the archive for them.

A request names an inclusive month range and a list of locations (NULL
meaning every catalogued site). Each (request, location, month) is one
archive partition folder ``base/locationid=ID/year=YYYY/month=MM/``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.months import is_valid_month, month_series, month_start, partition_glob, two_digit_month

MANIFEST_COLUMNS = ("run_id", "location_id", "year", "month", "path")
MANIFEST_SCHEMA = "run_id bigint, location_id bigint, year bigint, month string, path string"


def distinct_requests(requests: DataFrame, run_ids: Sequence[int] | None = None) -> DataFrame:
    """One row per request; rows sharing a run_id are copies of one delivery."""
    if run_ids is not None:
        requests = requests.where(F.col("run_id").isin(list(run_ids)))
    return requests.dropDuplicates(["run_id"])


def request_validation(requests: DataFrame) -> DataFrame:
    """Requests that expand to no month: invalid start, invalid end, or start after end."""
    req = distinct_requests(requests)
    start, end = month_start("start_month"), month_start("end_month")
    problem = (
        F.when(~is_valid_month("start_month"), F.lit("invalid_start"))
        .when(~is_valid_month("end_month"), F.lit("invalid_end"))
        .when(start > end, F.lit("reversed"))
    )
    return (
        req.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("run_id", "start_month", "end_month", "problem")
    )


def partition_manifest(
    requests: DataFrame, catalog: DataFrame, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """One row per (request, location, month) with the partition's path glob.

    Requests with a NULL location list cover every distinct catalog id; that
    part is a product of the request's months and the catalog by
    definition, and Spark sizes that join itself.
    """
    req = distinct_requests(requests, run_ids)
    months = req.select(
        "run_id",
        "source_base",
        "location_ids",
        F.explode(month_series(month_start("start_month"), month_start("end_month"))).alias("_m"),
    )
    listed = months.where(F.col("location_ids").isNotNull()).select(
        "run_id", "source_base", "_m", F.explode(F.array_compact(F.array_distinct("location_ids"))).alias("location_id")
    )
    every = (
        months.where(F.col("location_ids").isNull())
        .select("run_id", "source_base", "_m")
        .crossJoin(catalog.select("location_id").distinct())
    )
    rows = listed.unionByName(every)
    year = F.year("_m").cast("long")
    month = two_digit_month(F.col("_m"))
    return rows.select(
        "run_id",
        "location_id",
        year.alias("year"),
        month.alias("month"),
        partition_glob(F.col("source_base"), F.col("location_id"), year, month).alias("path"),
    )


def partition_folder(path: Column) -> Column:
    """A manifest path without its final '*': the partition folder with a trailing '/'."""
    return F.regexp_replace(path, r"\*$", "")


def month_folders(paths: DataFrame) -> DataFrame:
    """(path, folder) for each path and each ancestor folder ending in a month folder.

    Matching a partition on any ancestor counts files at any depth below the
    partition folder, and turns the prefix test into a plain equality join.
    """
    parts = paths.select("path", F.split("path", "/").alias("_parts"))
    ancestors = F.transform(
        F.sequence(F.lit(1), F.size("_parts") - 1),
        lambda i: F.concat(F.array_join(F.slice("_parts", 1, i), "/"), F.lit("/")),
    )
    in_month = F.filter(ancestors, lambda p: p.rlike(r"/month=[^/]*/\z"))
    return parts.select("path", F.explode(in_month).alias("folder"))


def file_folders(listing: DataFrame) -> DataFrame:
    """(path, folder) for every listed '.csv.gz' file and its month-folder ancestors."""
    return month_folders(listing.where(F.col("path").endswith(".csv.gz")).select("path"))


def data_folders(listing: DataFrame) -> DataFrame:
    """Every partition folder holding at least one '.csv.gz' file."""
    return file_folders(listing).select("folder").distinct()


def missing_partitions(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows whose partition folder holds no '.csv.gz' file."""
    wanted = manifest.withColumn("folder", partition_folder(F.col("path")))
    return wanted.join(data_folders(listing), "folder", "left_anti").select(*MANIFEST_COLUMNS)


def present_partitions(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows whose partition folder holds at least one '.csv.gz' file."""
    wanted = manifest.withColumn("folder", partition_folder(F.col("path")))
    return wanted.join(data_folders(listing), "folder", "left_semi").select(*MANIFEST_COLUMNS)


def pending_partitions(manifest: DataFrame, listing: DataFrame, readings: DataFrame) -> DataFrame:
    """Requested partitions with archive data but no rows yet in the readings table."""
    loaded = readings.select("location_id", "year", "month").distinct()
    pending = present_partitions(manifest, listing).join(loaded, ["location_id", "year", "month"], "left_anti")
    return pending.select(*MANIFEST_COLUMNS)


def requested_files(manifest: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct delivered paths in (or below) a requested partition folder.

    The archive's listing is not asked: it may be older than the delivery.
    """
    folders = manifest.select(partition_folder(F.col("path")).alias("folder")).distinct()
    paths = delivered.select("path").distinct()
    return month_folders(paths).join(folders, "folder", "left_semi").select("path").distinct()


def undelivered_partitions(manifest: DataFrame, listing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Manifest rows whose partition has no data file, neither listed nor delivered."""
    missing = missing_partitions(manifest, listing).withColumn("folder", partition_folder(F.col("path")))
    found = month_folders(delivered.select("path").distinct()).select("folder").distinct()
    return missing.join(found, "folder", "left_anti").select(*MANIFEST_COLUMNS)


# The same results as standalone SQL (used by the tests), over backfill_requests, location_catalog, archive_listing and air_quality_raw.

_REQUESTS_CTE = """req AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS rn FROM backfill_requests)
  WHERE rn = 1
), flags AS (
  SELECT *,
         coalesce(regexp_full_match(start_month, '[0-9]{4}-(0?[1-9]|1[0-2])'), false) AS sv,
         coalesce(regexp_full_match(end_month, '[0-9]{4}-(0?[1-9]|1[0-2])'), false) AS ev
  FROM req
), v AS (
  SELECT *,
         CASE WHEN sv THEN make_date(CAST(split_part(start_month, '-', 1) AS INT),
                                     CAST(split_part(start_month, '-', 2) AS INT), 1) END AS sd,
         CASE WHEN ev THEN make_date(CAST(split_part(end_month, '-', 1) AS INT),
                                     CAST(split_part(end_month, '-', 2) AS INT), 1) END AS ed
  FROM flags
)"""

REQUEST_VALIDATION_SQL = (
    "WITH "
    + _REQUESTS_CTE
    + """
SELECT run_id, start_month, end_month,
       CASE WHEN NOT sv THEN 'invalid_start' WHEN NOT ev THEN 'invalid_end' ELSE 'reversed' END AS problem
FROM v WHERE NOT sv OR NOT ev OR sd > ed
"""
)

_MANIFEST_CTE = (
    _REQUESTS_CTE
    + """, months AS (
  SELECT run_id, source_base, location_ids,
         CAST(unnest(generate_series(CAST(sd AS TIMESTAMP), CAST(ed AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM v WHERE sv AND ev AND sd <= ed
), locs AS (
  SELECT run_id, source_base, m, location_id FROM (
    SELECT run_id, source_base, m, unnest(list_distinct(location_ids)) AS location_id
    FROM months WHERE location_ids IS NOT NULL)
  UNION ALL
  SELECT run_id, source_base, m, c.location_id
  FROM months, (SELECT DISTINCT location_id FROM location_catalog) c WHERE location_ids IS NULL
), manifest AS (
  SELECT run_id, location_id, CAST(year(m) AS BIGINT) AS year, strftime(m, '%m') AS month,
         source_base || '/locationid=' || location_id || '/year=' || year(m) || '/month=' || strftime(m, '%m')
           || '/*' AS path
  FROM locs
)"""
)

PARTITION_MANIFEST_SQL = "WITH " + _MANIFEST_CTE + " SELECT * FROM manifest"

MISSING_PARTITIONS_SQL = (
    "WITH "
    + _MANIFEST_CTE
    + """
SELECT * FROM manifest m
WHERE NOT EXISTS (
  SELECT 1 FROM archive_listing l
  WHERE starts_with(l.path, rtrim(m.path, '*')) AND ends_with(l.path, '.csv.gz'))
"""
)

BACKFILL_PENDING_PARTITIONS_SQL = (
    "WITH "
    + _MANIFEST_CTE
    + """
SELECT * FROM manifest m
WHERE EXISTS (
  SELECT 1 FROM archive_listing l
  WHERE starts_with(l.path, rtrim(m.path, '*')) AND ends_with(l.path, '.csv.gz'))
AND NOT EXISTS (
  SELECT 1 FROM air_quality_raw r
  WHERE r.location_id = m.location_id AND r.year = m.year AND r.month = m.month)
"""
)
