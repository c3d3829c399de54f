"""Monthly figures per site, locality and provider and for the whole region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.ordering import desc_last
from airshed.operators.cleaning import keep_first
from airshed.operators.exposure import DAILY_LIMITS, DAY, above_limit, limits_table, pooled_days

LEVELS = {"site": "location_id", "locality": "locality", "provider": "provider", "region": None}


def monthly_region_report(
    clean: DataFrame, snapshots: DataFrame, limits: Sequence[tuple[str, str, float]] = DAILY_LIMITS
) -> DataFrame:
    """Averages, peaks and days above the limit per month, pollutant and unit, on four levels.

    ``snapshots`` are the catalog's; a site counts for the locality and provider of
    its latest one. A missing locality or provider is a group of its own, which also
    takes sites that the catalog doesn't list. Columns of other levels are NULL, as
    is ``exceedances`` where there is no limit.

    Days are summed up per site first, so the grouping sets multiply only monthly rows.
    """
    series = ["parameter", "units", "month"]
    limit = F.broadcast(limits_table(clean.sparkSession, limits))
    sites = (
        pooled_days(clean).groupBy(*DAY).agg(F.avg("value").alias("average_value"))
        .join(limit, ["parameter", "units"], "left")
        .groupBy("location_id", "parameter", "units", F.trunc("measurement_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("site_days"),
            F.sum("average_value").alias("total"),
            F.max("average_value").alias("peak_value"),
            F.sum(above_limit("average_value").cast("long")).alias("exceedances"),
        )
    )
    current = keep_first(snapshots, ["location_id"], desc_last("fetched_at")).select("location_id", "locality", "provider")
    listed = sites.join(current, "location_id", "left")
    groups = [[*series, c] if c else series for c in LEVELS.values()]
    columns = ["location_id", "locality", "provider"]
    # Of grouping_id's bits, one per column, those of the columns that a group leaves out are set.
    left_out = {name: sum(1 << (2 - i) for i, c in enumerate(columns) if c != column) for name, column in LEVELS.items()}
    level = F.element_at(F.create_map(*[x for n, bits in left_out.items() for x in (F.lit(bits), F.lit(n))]), F.col("_id").cast("int"))
    return (
        listed.groupingSets([[F.col(c) for c in g] for g in groups], *series, *columns)
        .agg(
            F.grouping_id().alias("_id"),
            F.count(F.lit(1)).alias("sites"),
            F.sum("site_days").alias("site_days"),
            (F.sum("total") / F.sum("site_days")).alias("average_value"),
            F.max("peak_value").alias("peak_value"),
            F.sum("exceedances").alias("exceedances"),
        )
        .select(level.alias("level"), *columns, *series, "sites", "site_days", "average_value", "peak_value", "exceedances")
    )
