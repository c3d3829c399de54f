"""The data behind the dashboard charts: time series and weekday distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.daily import DAILY_STATS_SQL
from airshed.operators.ordinal import exact_quantiles
from airshed.session import shared_folder

# English day names by weekday_number (Sunday = 0).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

SERIES_COLUMNS = ("measurement_date", "location_id", "location", "lat", "lon", "units", "average_value")
WEEKDAY_COLUMNS = (
    "weekday_number", "weekday", "measurement_date", "location_id", "location", "lat", "lon", "units",
    "average_value",
)


def _usable(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("average_value").isNotNull() & ~F.isnan("average_value"))


def day_name(number: str = "weekday_number"):
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col(number).cast("int") + 1)


def parameter_timeseries(daily: DataFrame, parameter: str = "nox") -> DataFrame:
    """One pollutant's daily averages ordered by date, then location (one point per location group)."""
    return (
        daily.where(F.col("parameter") == F.lit(parameter))
        .select(*SERIES_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_last() for c in SERIES_COLUMNS[:-1]])
    )


def parameter_by_weekday(daily: DataFrame, parameter: str = "nox") -> DataFrame:
    """One pollutant's daily averages ordered Sunday to Saturday, then by date and location."""
    order = ["weekday_number", "measurement_date", "location_id", "location", "lat", "lon", "units"]
    return (
        daily.where(F.col("parameter") == F.lit(parameter))
        .select(*WEEKDAY_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
    )


def _whiskers(
    values: DataFrame, quartiles: DataFrame, keys: Sequence[str], seven_groups: bool = False
) -> DataFrame:
    """Adds the furthest values within 1.5 IQR of the box to each group's quartiles.

    ``seven_groups`` marks a fence table keyed by weekday alone, at most seven
    rows, which is then broadcast; otherwise Spark sizes the join itself.
    """
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        *keys, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi")
    )
    joined = values.join(F.broadcast(fences) if seven_groups else fences, list(keys))
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
    )
    return quartiles.join(whiskers, list(keys), "left")


def weekday_box_stats(daily: DataFrame, parameter: str = "nox", method: str = "hazen") -> DataFrame:
    """Per weekday: n, quartiles (``hazen`` or ``linear``) and whiskers of one pollutant's daily averages."""
    # One pollutant's daily values feed both the ranking and the whiskers: compute them once.
    shared_folder(daily.sparkSession)
    values = (
        _usable(daily.where(F.col("parameter") == F.lit(parameter)))
        .select("weekday_number", F.col("average_value").alias("_v"))
        .checkpoint(eager=True)
    )
    quartiles = exact_quantiles(
        values, "_v", [0.25, 0.5, 0.75], ["weekday_number"], method, ["q1", "median", "q3"]
    )
    box = _whiskers(values, quartiles, ["weekday_number"], seven_groups=True)
    return box.select(
        F.col("weekday_number").cast("long"),
        day_name().alias("weekday"),
        F.col("n").cast("long"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
    )


def weekday_box_outliers(
    daily: DataFrame, parameter: str = "nox", method: str = "hazen", stats: DataFrame | None = None
) -> DataFrame:
    """The daily averages beyond their weekday's whiskers, drawn as single points.

    Pass ``stats`` from :func:`weekday_box_stats` when they are already computed
    from the very rows of ``daily``, stored or checkpointed.
    """
    rows = _usable(daily.where(F.col("parameter") == F.lit(parameter)))
    if stats is None:
        # Averages summed in another order may differ in the last digit, so both sides use the same ones.
        shared_folder(daily.sparkSession)
        rows = rows.checkpoint(eager=True)
        stats = weekday_box_stats(rows, parameter, method)
    stats = stats.select("weekday_number", "lower_whisker", "upper_whisker")
    return (
        rows.join(F.broadcast(stats), "weekday_number")
        .where(
            (F.col("average_value") < F.col("lower_whisker"))
            | (F.col("average_value") > F.col("upper_whisker"))
        )
        .select(*WEEKDAY_COLUMNS)
    )


def approx_weekday_box_stats(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Weekday box statistics of every pollutant at once, quartiles from a quantile sketch.

    Each quartile is a value of its group whose rank is within n / accuracy
    of the exact one; n and the whiskers are exact for those quartiles.
    """
    keys = ["parameter", "weekday_number"]
    values = _usable(daily).select(*keys, F.col("average_value").alias("_v"))
    sketch = values.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    quartiles = sketch.select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    box = _whiskers(values, quartiles, keys)
    return box.select(
        "parameter",
        F.col("weekday_number").cast("long"),
        day_name().alias("weekday"),
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
    )


# The same results as standalone SQL (used by the tests; parameter 'nox'), over the project's tables.

_DAILY = "WITH daily AS (" + DAILY_STATS_SQL + ")"

PARAMETER_TIMESERIES_SQL = (
    _DAILY
    + """
SELECT measurement_date, location_id, location, lat, lon, units, average_value
FROM daily WHERE parameter = 'nox'
ORDER BY measurement_date, location_id, location NULLS LAST, lat NULLS LAST, lon NULLS LAST, units NULLS LAST
"""
)

PARAMETER_BY_WEEKDAY_SQL = (
    _DAILY
    + """
SELECT weekday_number, weekday, measurement_date, location_id, location, lat, lon, units, average_value
FROM daily WHERE parameter = 'nox'
ORDER BY weekday_number, measurement_date, location_id, location NULLS LAST, lat NULLS LAST,
         lon NULLS LAST, units NULLS LAST
"""
)

_BOX_CTES = """v AS (
  SELECT weekday_number, average_value AS x FROM daily
  WHERE parameter = 'nox' AND average_value IS NOT NULL AND NOT isnan(average_value)
), r AS (
  SELECT weekday_number, x, row_number() OVER (PARTITION BY weekday_number ORDER BY x) AS i,
         count(*) OVER (PARTITION BY weekday_number) AS n
  FROM v
), h AS (
  SELECT DISTINCT r.weekday_number, r.n, p.prob,
         least(greatest(r.n * p.prob + 0.5, 1), r.n) AS h
  FROM r, (VALUES (0.25), (0.5), (0.75)) p(prob)
), q AS (
  SELECT h.weekday_number, h.n, h.prob, lo.x + (h.h - floor(h.h)) * (hi.x - lo.x) AS qv
  FROM h
  JOIN r lo ON lo.weekday_number = h.weekday_number AND lo.i = floor(h.h)
  JOIN r hi ON hi.weekday_number = h.weekday_number AND hi.i = least(floor(h.h) + 1, h.n)
), box AS (
  SELECT weekday_number, n, max(qv) FILTER (WHERE prob = 0.25) AS q1,
         max(qv) FILTER (WHERE prob = 0.5) AS median, max(qv) FILTER (WHERE prob = 0.75) AS q3
  FROM q GROUP BY 1, 2
), stats AS (
  SELECT weekday_number,
         ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][weekday_number + 1]
           AS weekday,
         n, q1, median, q3,
         (SELECT min(x) FROM v WHERE v.weekday_number = box.weekday_number AND x >= q1 - 1.5 * (q3 - q1))
           AS lower_whisker,
         (SELECT max(x) FROM v WHERE v.weekday_number = box.weekday_number AND x <= q3 + 1.5 * (q3 - q1))
           AS upper_whisker
  FROM box
)"""

WEEKDAY_BOX_STATS_SQL = _DAILY + ", " + _BOX_CTES + " SELECT * FROM stats"

WEEKDAY_BOX_OUTLIERS_SQL = (
    _DAILY
    + ", "
    + _BOX_CTES
    + """
SELECT d.weekday_number, d.weekday, d.measurement_date, d.location_id, d.location, d.lat, d.lon, d.units,
       d.average_value
FROM daily d JOIN stats b ON d.weekday_number = b.weekday_number
WHERE d.parameter = 'nox' AND NOT isnan(d.average_value)
  AND (d.average_value < b.lower_whisker OR d.average_value > b.upper_whisker)
"""
)
