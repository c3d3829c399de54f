"""The monitoring-site catalog: current entries, name checks, co-located sites, bounding boxes.

The catalog arrives as snapshots (one row per site per fetch). The current
catalog takes each site's row from its latest fetch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.ordering import desc_last
from airshed.operators.cleaning import keep_first
from airshed.operators.components import connected_components

CURRENT_COLUMNS = ("location_id", "name", "latitude", "longitude", "fetched_at")

# (min_lon, min_lat, max_lon, max_lat) of the monitored region.
DEFAULT_BBOX = (-122.958598, 37.455970, -121.783061, 38.202222)

# Unicode white space at either end of a name (Java's Unicode-aware \s).
EDGE_SPACE_PATTERN = r"(?U)^\s|\s$"


def current_catalog(snapshots: DataFrame) -> DataFrame:
    """One row per location id, from its latest fetch; a page fetched twice collapses."""
    return keep_first(snapshots, ["location_id"], desc_last("fetched_at")).select(*CURRENT_COLUMNS)


def locations_in_bbox(
    snapshots: DataFrame, bbox: Sequence[float] = DEFAULT_BBOX, limit: int = 1000
) -> DataFrame:
    """Current locations inside the box (edges included), in id order, at most ``limit``."""
    min_lon, min_lat, max_lon, max_lat = bbox
    cur = current_catalog(snapshots)
    inside = cur.where(
        F.col("longitude").between(min_lon, max_lon) & F.col("latitude").between(min_lat, max_lat)
    )
    return inside.orderBy("location_id").limit(limit).select("location_id", "name", "latitude", "longitude")


def catalog_name_issues(snapshots: DataFrame) -> DataFrame:
    """Current names with edge white space, names shared by sites, and renamed sites."""
    cur = current_catalog(snapshots).select("location_id", "name")
    edge = cur.where(F.col("name").rlike(EDGE_SPACE_PATTERN)).withColumn("issue", F.lit("edge_space"))
    shared_names = cur.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    shared = cur.join(shared_names.select("name"), "name", "left_semi").withColumn("issue", F.lit("shared_name"))
    renamed_ids = (
        snapshots.groupBy("location_id")
        .agg(F.count_distinct("name").alias("_names"))
        .where(F.col("_names") > 1)
        .select("location_id")
    )
    renamed = cur.join(renamed_ids, "location_id", "left_semi").withColumn("issue", F.lit("renamed"))
    return edge.unionByName(shared).unionByName(renamed).select("location_id", "name", "issue")


def colocated_location_groups(snapshots: DataFrame) -> DataFrame:
    """Connected components of sites linked by identical names or identical coordinates.

    Sites that share a name, or a place, are each linked to the smallest id
    among them, so a name shared by thousands of sites costs one link per site.
    """
    cur = current_catalog(snapshots)
    links = None
    for key in (["name"], ["latitude", "longitude"]):
        present = cur.where(" AND ".join(f"{c} IS NOT NULL" for c in key))
        lowest = present.groupBy(*key).agg(F.min("location_id").alias("_low"))
        found = present.join(lowest, key).select("location_id", "_low")
        links = found if links is None else links.union(found)
    groups = connected_components(links)
    state = cur.join(groups, F.col("location_id") == F.col("node"), "left").select(
        "location_id", F.coalesce("component", "location_id").alias("group_id")
    )
    sizes = state.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return state.join(sizes, "group_id").select("location_id", "group_id", "group_size")


# The same results as standalone SQL (used by the tests), over a table or view named location_catalog.

_CURRENT_CTE = """cur AS (
  SELECT location_id, name, latitude, longitude, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC NULLS LAST) AS rn
    FROM location_catalog) WHERE rn = 1
)"""

LOCATION_CATALOG_CURRENT_SQL = "WITH " + _CURRENT_CTE + " SELECT * FROM cur"

LOCATIONS_IN_BBOX_SQL = (
    "WITH "
    + _CURRENT_CTE
    + """
SELECT location_id, name, latitude, longitude FROM cur
WHERE longitude BETWEEN -122.958598 AND -121.783061 AND latitude BETWEEN 37.455970 AND 38.202222
ORDER BY location_id LIMIT 1000
"""
)

# Unicode White_Space code points, spelled out for an engine whose \s is ASCII only.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CATALOG_NAME_ISSUES_SQL = (
    "WITH "
    + _CURRENT_CTE
    + f"""
SELECT location_id, name, 'edge_space' AS issue FROM cur
WHERE regexp_matches(name, '^{_WS}|{_WS}$')
UNION ALL
SELECT location_id, name, 'shared_name' FROM cur
WHERE name IN (SELECT name FROM cur GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT location_id, name, 'renamed' FROM cur
WHERE location_id IN (SELECT location_id FROM location_catalog GROUP BY 1 HAVING count(DISTINCT name) > 1)
"""
)

COLOCATED_LOCATION_GROUPS_SQL = (
    "WITH RECURSIVE "
    + _CURRENT_CTE
    + """, edges AS (
  SELECT a.location_id AS src, b.location_id AS dst FROM cur a JOIN cur b
  ON a.name = b.name OR (a.latitude = b.latitude AND a.longitude = b.longitude)
), reach(src, dst) AS (
  SELECT location_id, location_id FROM cur
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS location_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src
"""
)


def current_sensors(snapshots: DataFrame) -> DataFrame:
    """(location_id, sensor_id, parameter, units) listed by each site's latest fetch."""
    latest = keep_first(snapshots, ["location_id"], desc_last("fetched_at"))
    return latest.select("location_id", F.explode("sensors").alias("_s")).select(
        "location_id", "_s.sensor_id", "_s.parameter", "_s.units"
    )
