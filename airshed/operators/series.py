"""Hourly series of a location's readings: gaps filled, unusual values, and spells above a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import is_weekend
from airshed.operators.exposure import DAILY_LIMITS, above_limit, limits_table, measured, plain_units

SERIES = ("location_id", "parameter", "units")
# Turns a median absolute deviation into the scale of a standard score.
DEVIATION_SCALE = 0.6745


def hourly_means(clean: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The mean value of each series (``keys``) per UTC clock hour; ``hour`` counts hours since 1970."""
    hour = F.floor(F.unix_seconds("datetime") / 3600).alias("hour")
    return plain_units(measured(clean)).groupBy(*keys, hour).agg(F.avg("value").alias("value"))


def hour_start(hour: str | Column) -> Column:
    """The instant at which an hour since 1970 starts."""
    return F.timestamp_seconds((F.col(hour) if isinstance(hour, str) else hour) * 3600)


def hourly_series_filled(clean: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Every clock hour of each series from its first to its last reading, short gaps bridged.

    ``status`` tells ``measured`` hours from ``interpolated`` ones, which lie on the
    line between the hours around a gap of at most ``max_gap_hours``, and from
    ``missing`` ones, whose value is NULL. Each hour with a reading writes the gap
    after it, so no hour grid is joined. A series has one row per hour, which bounds
    its window.
    """
    after = Window.partitionBy(*SERIES).orderBy("hour")
    ahead = hourly_means(clean).withColumns(
        {"next_hour": F.lead("hour").over(after), "next_value": F.lead("value").over(after)}
    )
    hours = F.sequence("hour", F.coalesce(F.col("next_hour") - 1, "hour"))
    passed, gap = F.col("at") - F.col("hour"), F.col("next_hour") - F.col("hour")
    short = gap - 1 <= max_gap_hours
    line = F.col("value") + (F.col("next_value") - F.col("value")) * passed / gap
    return ahead.select("*", F.explode(hours).alias("at")).select(
        *SERIES,
        hour_start("at").alias("hour"),
        F.when(passed == 0, F.col("value")).when(short, line).alias("value"),
        F.when(passed == 0, "measured").when(short, "interpolated").otherwise("missing").alias("status"),
    )


def seasonal_outliers(clean: DataFrame, threshold: float = 3.5, min_readings: int = 10) -> DataFrame:
    """Readings far from the median of the same sensor, hour of day and kind of day.

    The distance is measured in median absolute deviations, which outliers don't
    widen. Groups of fewer than ``min_readings`` readings, or of which half the
    readings or more are equal to the median, are left out. All measures share one
    shuffle; a group has at most one row per sensor and day.
    """
    sensor = ["location_id", "sensors_id", "parameter", "units"]
    group = Window.partitionBy(*sensor, F.hour("datetime"), is_weekend("datetime"))
    away = F.col("value") - F.col("median_value")
    return (
        clean.where(~F.isnan("value"))
        .select(*sensor, "datetime", "value")
        .withColumns({"median_value": F.median("value").over(group), "_n": F.count(F.lit(1)).over(group)})
        .withColumn("deviation", F.median(F.abs(away)).over(group))
        .where((F.col("_n") >= min_readings) & (F.col("deviation") > 0))
        .withColumn("score", DEVIATION_SCALE * away / F.col("deviation"))
        .where(F.abs("score") > threshold)
        .select("location_id", "sensors_id", "datetime", "parameter", "units", "value", "median_value", "deviation", "score")
    )


def high_hours(clean: DataFrame, limits: Sequence[tuple[str, str, float]] = DAILY_LIMITS) -> DataFrame:
    """Hours in which a location's mean is above the limit for its pollutant and unit."""
    table = limits_table(clean.sparkSession, limits)
    parameters = sorted({p for p, _, _ in limits})
    hours = hourly_means(clean.where(F.col("parameter").isin(parameters)))
    return hours.join(F.broadcast(table), ["parameter", "units"]).where(above_limit("value")).select(*SERIES, "hour", "value")


def pollution_episodes(high: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Joins high hours into episodes; each starts at most ``max_gap_hours`` after the one before."""
    order = Window.partitionBy(*SERIES).orderBy("hour")
    starts = F.coalesce(F.col("hour") - F.lag("hour").over(order) > max_gap_hours, F.lit(True)).cast("int")
    return (
        high.withColumn("_starts", starts)
        .withColumn("_episode", F.sum("_starts").over(order))
        .groupBy(*SERIES, "_episode")
        .agg(
            hour_start(F.min("hour")).alias("episode_start"),
            hour_start(F.max("hour")).alias("episode_end"),
            F.count(F.lit(1)).alias("high_hours"),
            F.max("value").alias("peak_value"),
        )
        .drop("_episode")
    )
