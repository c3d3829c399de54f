"""Forecasts of daily averages, one day ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.exposure import DAY, pooled_days

FIRST_DAY = dt.date(2024, 2, 1)
# Days whose mean is a location's usual level.
USUAL_DAYS = 28
# Shares of the usual level that are tried; the rest of a forecast is the last day's average.
SHARES = tuple(i / 10 for i in range(11))


def _blend(share: Column) -> Column:
    return F.col("previous_value") * (1 - share) + F.col("usual_value") * share


def next_day_forecast(clean: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Each location's next daily average, for days from ``first_day`` on, beside the one then measured.

    A forecast lies between the last day's average and the location's mean over the
    last ``USUAL_DAYS`` days. How near to which is learned for each pollutant and
    unit from the days before ``first_day``: the share with the smallest median error
    relative to the level. Without such days it is the last day's average.
    ``actual_value`` is NULL where nothing was measured.

    A series has one row per day, which bounds its window.
    """
    series = Window.partitionBy("location_id", "parameter", "units").orderBy(F.unix_date("measurement_date"))
    next_date = F.date_add("measurement_date", 1)
    days = (
        pooled_days(clean).groupBy(*DAY).agg(F.avg("value").alias("previous_value"))
        .withColumn("usual_value", F.avg("previous_value").over(series.rangeBetween(1 - USUAL_DAYS, 0)))
        .withColumn(
            "actual_value",
            F.when(F.lead("measurement_date").over(series) == next_date, F.lead("previous_value").over(series)),
        )
        .withColumn("measurement_date", next_date)
    )
    known = days.where((F.col("measurement_date") < F.lit(first_day)) & F.col("actual_value").isNotNull())

    def error(share: float) -> Column:
        level = _blend(F.lit(share)) + F.col("actual_value")
        away = F.abs(_blend(F.lit(share)) - F.col("actual_value"))
        return F.percentile_approx(F.when(level > 0, away / level).otherwise(F.lit(0.0)), 0.5)

    tried = F.array(*[F.struct(error(s).alias("error"), F.lit(s).alias("share")) for s in SHARES])
    learned = known.groupBy("parameter", "units").agg(F.array_min(tried)["share"].alias("share"))
    return (
        days.where(F.col("measurement_date") >= F.lit(first_day))
        .join(F.broadcast(learned), ["parameter", "units"], "left")  # one row per pollutant and unit
        .withColumn("predicted_value", _blend(F.coalesce("share", F.lit(0.0))))
        .select(*DAY, "previous_value", "actual_value", "predicted_value")
    )
