"""The dashboard's data, built in one run: map markers, a time series and weekday box data.

Clean readings and daily averages are computed once and kept (memory, then
disk) for the run, so every chart table reuses them instead of cleaning the
readings again; a lost block is recomputed from its lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from airshed.operators.cleaning import clean_readings
from airshed.operators.daily import daily_stats
from airshed.operators.latest import latest_per_parameter, latest_pivot, map_points
from airshed.operators.reports import parameter_timeseries, weekday_box_outliers, weekday_box_stats
from airshed.session import shared_folder


def build_dashboard(raw: DataFrame, out_folder: str, parameter: str = "nox", method: str = "hazen") -> DataFrame:
    """Writes the chart tables under ``out_folder`` and returns (dataset, path, row_count) per table."""
    spark = raw.sparkSession
    shared_folder(spark)
    clean = clean_readings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    daily = daily_stats(clean).persist(StorageLevel.MEMORY_AND_DISK)
    box = weekday_box_stats(daily, parameter, method).persist(StorageLevel.MEMORY_AND_DISK)
    tables = {
        "map_points": map_points(latest_pivot(latest_per_parameter(clean))),
        "timeseries": parameter_timeseries(daily, parameter),
        "weekday_box_stats": box,
        "weekday_box_outliers": weekday_box_outliers(daily, parameter, method, stats=box),
    }
    summary = []
    for name, table in tables.items():
        path = f"{out_folder}/{name}"
        table.write.mode("overwrite").parquet(path)
        summary.append((name, path, spark.read.parquet(path).count()))
    for kept in (box, daily, clean):
        kept.unpersist()
    return spark.createDataFrame(summary, "dataset string, path string, row_count bigint")
