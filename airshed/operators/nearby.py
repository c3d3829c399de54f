"""Levels between sites, and low-cost sensors set against the nearest reference monitor."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.ordering import desc_last, null_safe_on
from airshed.operators.cleaning import keep_first
from airshed.operators.exposure import DAY, EARTH_RADIUS_KM, REGION, Nearby, distance_km, pooled_days, site_regions
from airshed.operators.series import hourly_means
from airshed.session import run_folder

# Grid lines per degree.
GRID = 20
SENSOR = ("location_id", "sensors_id", "parameter", "units")
# A bitmap covers 32,768 hours.
ERA_WORDS = 512


def grid_points_around(sites: DataFrame, radius_km: float) -> DataFrame:
    """Grid points at most ``radius_km`` from each site: location_id, grid_lat, grid_lon, distance_km.

    Each site lists the points of the smallest box around its circle, so no grid is
    joined. A circle that reaches a pole spans all longitudes.
    """
    angle = radius_km / EARTH_RADIUS_KM
    north, half_turn = 90 * GRID, 180 * GRID
    rows = F.sequence(
        F.greatest(F.floor((F.col("latitude") - math.degrees(angle)) * GRID), F.lit(-north)),
        F.least(F.ceil((F.col("latitude") + math.degrees(angle)) * GRID), F.lit(north)),
    )
    reaches_pole = F.abs("latitude") + math.degrees(angle) >= 89.99
    width = F.degrees(F.asin(F.least(F.lit(1.0), math.sin(min(angle, math.pi / 2)) / F.cos(F.radians("latitude")))))
    west = F.when(reaches_pole, F.lit(-half_turn)).otherwise(F.floor((F.col("longitude") - width) * GRID))
    east = F.when(reaches_pole, F.lit(half_turn - 1)).otherwise(F.ceil((F.col("longitude") + width) * GRID))
    around = F.pmod(F.col("column") + half_turn, F.lit(2 * half_turn)) - half_turn
    site = [F.radians("latitude"), F.radians("longitude")]
    point = [F.radians(F.col(c) / GRID) for c in ("grid_lat", "grid_lon")]
    return (
        sites.where("latitude IS NOT NULL AND longitude IS NOT NULL")
        .select(
            "location_id", "latitude", "longitude", F.explode(rows).alias("grid_lat"), F.sequence(west, east).alias("columns")
        )
        .select("*", F.explode("columns").alias("column"))
        .withColumn("grid_lon", around)
        .select("location_id", "grid_lat", "grid_lon", distance_km(*site, *point).alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )


def pollution_map(clean: DataFrame, sites: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Each pollutant's monthly level at the grid points near the sites.

    ``sites`` holds location_id, latitude and longitude, one row per site; other
    locations are left out. A site's level is the mean of its daily averages. A
    point takes the mean of the levels within ``radius_km``, weighted by
    1 / (1 + d * d) with the distance d in km. Readings are reduced to one row per
    site and month before they meet the grid.
    """
    levels = (
        pooled_days(clean).groupBy(*DAY).agg(F.avg("value").alias("value"))
        .groupBy("location_id", "parameter", "units", F.trunc("measurement_date", "month").alias("month"))
        .agg(F.avg("value").alias("level"))
    )
    weight = 1 / (1 + F.col("distance_km") * F.col("distance_km"))
    mean = F.sum(F.col("level") * weight) / F.sum(weight)
    return (
        levels.join(grid_points_around(sites, radius_km), "location_id")
        .groupBy("grid_lat", "grid_lon", "parameter", "units", "month")
        .agg(
            F.count(F.lit(1)).alias("sites"),
            # Rounding must not take the mean beyond the levels it is made of.
            F.greatest(F.min("level"), F.least(F.max("level"), mean)).alias("estimate"),
        )
        .select(
            "grid_lat", "grid_lon",
            (F.col("grid_lat") / GRID).alias("latitude"), (F.col("grid_lon") / GRID).alias("longitude"),
            "parameter", "units", "month", "sites", "estimate",
        )
    )


def _varies(column: str) -> Column:
    """Whether a column of values from zero up has different ones; rounding of means doesn't count."""
    return F.max(column) > F.min(column) * (1 + 1e-9)


def _hours_seen(hourly: DataFrame) -> DataFrame:
    """One bit for each hour of a series, 4 KB for 32,768 hours (``era``)."""
    return hourly.groupBy(
        *[c for c in hourly.columns if c not in ("hour", "value")], F.bitmap_bucket_number("hour").alias("era")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("hour")).alias("bits"))


def _nearest_monitors(radius_km: float, min_hours: int):
    """Finds the monitor of each sensor of a region, for one pollutant and unit."""

    def hours_of(rows: pd.DataFrame, series: list[str], eras: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
        """The series, by latitude and then id, and the bits of each."""
        rows = rows.sort_values(["lat", *series]).reset_index(drop=True)
        number = rows.groupby(series, sort=False, dropna=False).ngroup().to_numpy()
        bits = np.zeros((number.max(initial=-1) + 1, len(eras), ERA_WORDS), np.uint64)
        if len(rows):
            bits[number, np.searchsorted(eras, rows["era"])] = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(-1, ERA_WORDS)
        return rows[~rows.duplicated(series)], bits

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        eras = np.unique(rows["era"])
        monitors, open_hours = hours_of(rows[rows["is_monitor"]], ["location_id"], eras)
        sensors, own_hours = hours_of(rows[~rows["is_monitor"] & rows["inside"]], ["location_id", "sensor"], eras)
        ids = monitors["location_id"].to_numpy()
        places = Nearby(monitors["lat"].to_numpy(), monitors["lon"].to_numpy(), radius_km)
        chosen = np.full(len(sensors), -1)
        distances = np.zeros(len(sensors))
        for i, (lat, lon) in enumerate(zip(sensors["lat"], sensors["lon"])):
            near, distance = places.find(lat, lon)
            order = np.lexsort((ids[near], distance))
            for some in np.split(order, range(16, len(order), 16)):  # the nearest mostly serve
                shared = np.bitwise_count(open_hours[near[some]] & own_hours[i]).sum(axis=(1, 2), dtype=np.int64)
                enough = np.flatnonzero(shared >= max(min_hours, 1))
                if len(enough):
                    chosen[i], distances[i] = near[some[enough[0]]], distance[some[enough[0]]]
                    break
        found = chosen >= 0
        return sensors.loc[found, ["location_id", "sensor", "parameter", "units"]].assign(
            monitor_id=ids[chosen[found]], distance_km=distances[found]
        )

    return choose


def sensor_calibration(
    clean: DataFrame, snapshots: DataFrame, radius_km: float = 25.0, min_hours: int = 100
) -> DataFrame:
    """The line that gives a reference monitor's hourly values from those of each low-cost sensor.

    ``snapshots`` are the catalog's; a site's latest one tells where it is and
    whether it is a monitor. Each sensor takes the nearest monitor within
    ``radius_km`` with values in at least ``min_hours`` of its hours, of equally near
    ones that with the smallest id; sensors without one are left out. Slope and
    intercept are NULL if the sensor shows a single value, the correlation also if
    the monitor does.

    Which hours have values is enough to choose the monitor, so hourly values are
    joined only with those of the monitor chosen.
    """
    sites = keep_first(snapshots, ["location_id"], desc_last("fetched_at")).select(
        "location_id", "latitude", "longitude", F.coalesce("is_monitor", F.lit(False)).alias("is_monitor")
    )
    # Two columns of one row per site. A monitor's sensors are pooled; the hourly values are stored, as three steps read them.
    listed = clean.join(F.broadcast(sites.select("location_id", "is_monitor")), "location_id")
    listed = listed.withColumn("sensors_id", F.when(~F.col("is_monitor"), F.col("sensors_id")))
    stored = f"{run_folder(clean.sparkSession, 'calibration')}/hourly"
    hourly_means(listed, (*SENSOR, "is_monitor")).write.parquet(stored)
    hourly = clean.sparkSession.read.parquet(stored)
    sensors = hourly.where("NOT is_monitor").drop("is_monitor")
    monitors = hourly.where("is_monitor").drop("is_monitor", "sensors_id")
    choices = (
        _hours_seen(hourly.drop("is_monitor"))
        .withColumn("sensor", F.col("sensors_id").cast("string"))
        .drop("sensors_id")
        .join(site_regions(sites, radius_km), "location_id")
        .groupBy(*REGION, "parameter", "units")
        .applyInPandas(
            _nearest_monitors(radius_km, min_hours),
            "location_id long, sensor string, parameter string, units string, monitor_id long, distance_km double",
        )
        .withColumn("sensors_id", F.col("sensor").cast("long"))
        .drop("sensor")
    )
    reference = monitors.withColumnsRenamed({"location_id": "monitor_id", "value": "true_value"})
    shared = (
        sensors.join(choices, null_safe_on(sensors, choices, SENSOR))
        .select(*[sensors[c] for c in (*SENSOR, "hour", "value")], "monitor_id", "distance_km")
        .join(reference, ["monitor_id", "parameter", "units", "hour"])
    )
    sums = F.struct(F.var_pop("value").alias("var"), F.covar_pop("value", "true_value").alias("covar"))
    fits = shared.groupBy(*SENSOR, "monitor_id", "distance_km").agg(
        F.count(F.lit(1)).alias("hours"),
        F.when(_varies("value"), sums).alias("sums"),
        F.when(_varies("true_value"), F.var_pop("true_value")).alias("true_var"),
        F.avg("value").alias("mean"),
        F.avg("true_value").alias("true_mean"),
    )
    slope = F.col("sums.covar") / F.col("sums.var")
    return fits.select(
        *SENSOR, "monitor_id", "distance_km", "hours",
        slope.alias("slope"),
        (F.col("true_mean") - slope * F.col("mean")).alias("intercept"),
        (F.col("sums.covar") / F.sqrt("sums.var") / F.sqrt("true_var")).alias("correlation"),
    )
