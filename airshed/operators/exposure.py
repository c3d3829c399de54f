"""Daily and eight-hour averages against health limits, and averages of nearby sites.

All averages here pool a location's sensors, labels and coordinates, so a
renamed site or a missing coordinate does not split a day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import measurement_date
from airshed.operators.cleaning import CLEAN_CTE

# Highest daily average per pollutant and unit.
DAILY_LIMITS = (("pm25", "µg/m³", 15.0), ("no2", "µg/m³", 25.0), ("no2", "ppb", 13.0), ("no2", "ppm", 0.013))
EIGHT_HOUR_POLLUTANTS = ("o3", "co")
EARTH_RADIUS_KM = 6371.0
GREEK_MU, MICRO_SIGN = "μ", "µ"
DAY = ("location_id", "parameter", "units", "measurement_date")
REGION = ("x", "y", "z")


def measured(clean: DataFrame) -> DataFrame:
    """Readings with a number and a unit."""
    return clean.where(~F.isnan("value") & F.col("units").isNotNull())


def plain_units(clean: DataFrame) -> DataFrame:
    """Units written with the micro sign."""
    return clean.withColumn("units", F.translate("units", GREEK_MU, MICRO_SIGN))


def limits_table(spark: SparkSession, limits: Sequence[tuple[str, str, float]]) -> DataFrame:
    """One row per limit: parameter, units, limit_value."""
    rows = [(p, u.replace(GREEK_MU, MICRO_SIGN), float(v)) for p, u, v in limits]
    return spark.createDataFrame(rows, "parameter string, units string, limit_value double")


def above_limit(value: str) -> Column:
    """True above ``limit_value``; within one part in a billion, the value counts as equal to it."""
    return F.col(value) > F.col("limit_value") * (1 + 1e-9)


def pooled_days(clean: DataFrame) -> DataFrame:
    """Clean readings with their UTC date, and units written with the micro sign."""
    return plain_units(measured(clean)).select(
        "location_id",
        "parameter",
        "units",
        measurement_date("datetime").alias("measurement_date"),
        "value",
    )


def exceedance_days(clean: DataFrame, limits: Sequence[tuple[str, str, float]] = DAILY_LIMITS) -> DataFrame:
    """Days on which a location's average is above the limit for its pollutant and unit.

    Readings without a limit are left out before the averages are computed.
    """
    table = limits_table(clean.sparkSession, limits)
    return (
        pooled_days(clean)
        .join(F.broadcast(table), ["parameter", "units"])  # one row per limit given
        .groupBy(*DAY, "limit_value")
        .agg(F.avg("value").alias("average_value"), F.count(F.lit(1)).alias("readings"))
        .where(above_limit("average_value"))
        .select(*DAY, "average_value", "limit_value", "readings")
    )


def eight_hour_peaks(clean: DataFrame, parameters: Sequence[str] = EIGHT_HOUR_POLLUTANTS) -> DataFrame:
    """Each day's highest mean of eight successive clock hours, and how many such means it has.

    A mean needs six of its eight hours and belongs to the UTC date of the last
    one, which may itself lack a reading. After the hourly averages, a series has
    at most one row per hour, so one shuffle by series serves the later steps.
    """
    series = ["location_id", "parameter", "units"]
    hours = (
        measured(clean)
        .where(F.col("parameter").isin(list(parameters)))
        .groupBy(*series, F.floor(F.unix_seconds("datetime") / 3600).alias("hour"))
        .agg(F.avg("value").alias("value"))
    )
    means = (
        hours.repartition(*series)
        .select(*series, "value", F.explode(F.sequence("hour", F.col("hour") + 7)).alias("last_hour"))
        .groupBy(*series, "last_hour")
        .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("hours"))
        .where("hours >= 6")
    )
    return means.groupBy(
        *series, F.to_date(F.timestamp_seconds(F.col("last_hour") * 3600)).alias("measurement_date")
    ).agg(F.max("mean").alias("peak_value"), F.count(F.lit(1)).alias("means"))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance of two places given in radians."""
    half_chord = F.pow(F.sin((lat - other_lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(
        F.sin((lon - other_lon) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half_chord)))


def distances_km(lat: float, lon: float, other_lat: np.ndarray, other_lon: np.ndarray) -> np.ndarray:
    """The same distance from one place to many."""
    half_chord = np.sin((lat - other_lat) / 2) ** 2 + np.cos(lat) * np.cos(other_lat) * np.sin((lon - other_lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(half_chord)))


def site_regions(sites: DataFrame, radius_km: float) -> DataFrame:
    """Deals sites to regions, cubes of space four times as wide as the radius.

    Each site is ``inside`` one region. It is also listed in those around whose sites
    may be within ``radius_km`` of it, so every site meets all its neighbors in its own
    region, at the poles and the date line too. Columns: those of ``sites``, with
    ``lat`` and ``lon`` in radians in place of latitude and longitude, x, y, z and inside.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    reach = chord * 1.001 + 1e-6
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    dealt = sites.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumns({"lat": lat, "lon": lon, "inside": F.lit(True)})
    for axis, unit in axes.items():
        low, own, high = (F.floor((unit * EARTH_RADIUS_KM + off) / (4 * reach)) for off in (-reach, 0, reach))
        dealt = dealt.withColumn("_own", own).withColumn(axis, F.explode(F.sequence(low, high)))
        dealt = dealt.withColumn("inside", F.col("inside") & (F.col(axis) == F.col("_own")))
    dealt = dealt.drop("_own", "latitude", "longitude")
    return dealt.join(dealt.where("inside").select(*REGION).distinct(), list(REGION), "left_semi")


class Nearby:
    """Finds the places within a radius among many, given in radians and sorted by latitude."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, radius_km: float):
        self.lat, self.lon, self.radius_km = lat, lon, radius_km
        self.band = radius_km / EARTH_RADIUS_KM * 1.001 + 1e-9

    def find(self, lat: float, lon: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the places near a point, and their distances."""
        first, end = np.searchsorted(self.lat, [lat - self.band, lat + self.band])
        distance = distances_km(lat, lon, self.lat[first:end], self.lon[first:end])
        near = np.flatnonzero(distance <= self.radius_km)
        return first + near, distance[near]


def _compare_neighbors(radius_km: float):
    """Compares the daily averages of one pollutant and unit in one region and month."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sites = rows.drop_duplicates("location_id").sort_values("lat")
        days, day = np.unique(rows["day"], return_inverse=True)
        values = np.full((len(days), len(sites)), np.nan)
        values[day, pd.Index(sites["location_id"]).get_indexer(rows["location_id"])] = rows["value"]
        lat, lon, ids = (sites[c].to_numpy() for c in ("lat", "lon", "location_id"))
        places, found = Nearby(lat, lon, radius_km), []
        for i in np.flatnonzero(sites["inside"]):
            near, _ = places.find(lat[i], lon[i])
            there = np.sort(values[:, near[near != i]], axis=1)  # days without an average come last
            n = np.count_nonzero(~np.isnan(there), axis=1)
            at = np.flatnonzero((n > 0) & ~np.isnan(values[:, i]))
            median = there[at, (n[at] - 1) // 2] * 0.5 + there[at, n[at] // 2] * 0.5 if len(at) else np.empty(0)
            found.append((np.full(len(at), ids[i]), days[at], values[at, i], n[at], median))
        columns = ("location_id", "day", "average_value", "neighbors", "neighbor_median")
        joined = [np.concatenate(c) for c in zip(*found)] if found else [[]] * len(columns)
        return pd.DataFrame(dict(zip(columns, joined))).assign(**rows[["parameter", "units"]].iloc[0])

    return compare


def neighbor_comparison(clean: DataFrame, sites: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Each location's daily average beside the exact median of those of its neighbors.

    ``sites`` holds location_id, latitude and longitude, one row per site. Days
    without a neighbor's average of the same pollutant and unit are left out.
    Neighbors meet within a region's month, so averages are shuffled once for each
    region they may matter to, not once for each neighbor.
    """
    daily = pooled_days(clean).groupBy(*DAY).agg(F.avg("value").alias("value"))
    places = site_regions(sites.select("location_id", "latitude", "longitude"), radius_km)
    return (
        daily.withColumns({"day": F.unix_date("measurement_date"), "month": F.month("measurement_date") + 12 * F.year("measurement_date")})
        .drop("measurement_date")
        .join(places, "location_id")
        .groupBy(*REGION, "parameter", "units", "month")
        .applyInPandas(
            _compare_neighbors(radius_km),
            "location_id long, day int, average_value double, neighbors long, neighbor_median double, "
            "parameter string, units string",
        )
        .withColumn("measurement_date", F.date_from_unix_date("day"))
        .select(*DAY, "average_value", "neighbors", "neighbor_median")
    )


# The same results as standalone SQL (used by the tests), over air_quality_raw and location_catalog.
# NaN is compared as text: Parquet statistics leave NaN out, so DuckDB may drop a numeric test for it.

_POOLED_CTE = (
    "WITH "
    + CLEAN_CTE
    + """, pooled AS (
  SELECT location_id, parameter, replace(units, chr(956), chr(181)) AS units,
         CAST(timezone('UTC', datetime) AS DATE) AS measurement_date, avg(value) AS average_value, count(*) AS readings
  FROM clean WHERE CAST(value AS VARCHAR) <> 'nan' AND units IS NOT NULL GROUP BY ALL
)"""
)

EXCEEDANCE_DAYS_SQL = (
    _POOLED_CTE
    + """, limits(parameter, units, limit_value) AS (
  VALUES ('pm25', 'µg/m³', 15.0::DOUBLE), ('no2', 'µg/m³', 25.0), ('no2', 'ppb', 13.0), ('no2', 'ppm', 0.013)
)
SELECT location_id, parameter, units, measurement_date, average_value, limit_value, readings
FROM pooled JOIN limits USING (parameter, units)
WHERE average_value > limit_value * (1 + 1e-9)
"""
)

EIGHT_HOUR_PEAKS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, hourly AS (
  SELECT location_id, parameter, units, date_trunc('hour', timezone('UTC', datetime)) AS h, avg(value) AS v
  FROM clean WHERE parameter IN ('o3', 'co') AND CAST(value AS VARCHAR) <> 'nan' AND units IS NOT NULL GROUP BY ALL
), ends AS (
  SELECT DISTINCT location_id, parameter, units, h + to_hours(s) AS e FROM hourly, range(8) r(s)
), means AS (
  SELECT e.location_id, e.parameter, e.units, e.e, avg(v) AS mean FROM ends e JOIN hourly h
  ON e.location_id = h.location_id AND e.parameter = h.parameter AND e.units = h.units
     AND h.h BETWEEN e.e - INTERVAL 7 HOUR AND e.e
  GROUP BY ALL HAVING count(*) >= 6
)
SELECT location_id, parameter, units, CAST(e AS DATE) AS measurement_date, max(mean) AS peak_value, count(*) AS means
FROM means GROUP BY ALL
"""
)

NEIGHBOR_COMPARISON_SQL = (
    _POOLED_CTE
    + """, cur AS (
  SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC) AS rn FROM location_catalog)
  WHERE rn = 1
), near AS (
  SELECT a.location_id, b.location_id AS near_id FROM cur a JOIN cur b ON a.location_id <> b.location_id
  WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 25
)
SELECT p.location_id, p.parameter, p.units, p.measurement_date, p.average_value,
       count(*) AS neighbors, median(q.average_value) AS neighbor_median
FROM pooled p JOIN near n ON p.location_id = n.location_id
JOIN pooled q ON q.location_id = n.near_id AND q.parameter = p.parameter AND q.units = p.units
     AND q.measurement_date = p.measurement_date
GROUP BY ALL
"""
)
