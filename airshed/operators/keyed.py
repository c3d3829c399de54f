"""Keyed writes on the station table, unique on (station_id, timestamp).

Plain Parquet has no unique constraints or MERGE, so the key rules are
checks that return the offending keys, and inserts and upserts produce the
resulting table to be written to a new location. Keys compare exactly: no
trimming or case folding. Arrival order is batch_id, then received_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.hashing import key_md5
from airshed.functions.ordering import asc_first, desc_last, differs
from airshed.operators.cleaning import keep_first
from airshed.operators.ordinal import with_ordinal
from airshed.schema import STATION_KEY, STATION_UPDATE_COLUMNS

TABLE_COLUMNS = ("station_id", "timestamp", "pm2_5", "pm10")


def arrival_order() -> list[Column]:
    """First arrival first: batch, receive time, then values, NULLs first."""
    return asc_first("batch_id", "received_at", "pm2_5", "pm10")


def latest_arrival_order() -> list[Column]:
    """Last arrival first: greatest batch, receive time, then values, NULLs lowest."""
    return desc_last("batch_id", "received_at", "pm2_5", "pm10")


def with_key(batch: DataFrame) -> DataFrame:
    """Rows whose key has no NULL; the others are rejected."""
    return batch.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())


def key_violations(batch: DataFrame) -> DataFrame:
    """Keys breaking NOT NULL (any NULL part) or UNIQUE (held by several rows), with row counts."""
    counts = batch.groupBy(*STATION_KEY).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    has_null = F.col("station_id").isNull() | F.col("timestamp").isNull()
    rule = F.when(has_null, F.lit("not_null")).when(F.col("row_count") > 1, F.lit("unique"))
    return counts.withColumn("rule", rule).where(F.col("rule").isNotNull()).select(
        "rule", "station_id", "timestamp", "row_count"
    )


def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per key (NULL equal to NULL): its first arrival."""
    return keep_first(batch, STATION_KEY, arrival_order()).select(*STATION_UPDATE_COLUMNS)


def distinct_rows(batch: DataFrame) -> DataFrame:
    """Whole-row distinct over the staging rows."""
    return batch.select(*STATION_UPDATE_COLUMNS).distinct()


def surrogate_ids(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Consecutive ids for every batch row in arrival order, continuing the table's serial.

    The numbering is range-partitioned over the arrival order, so no single
    task sorts the whole batch.
    """
    start = table.agg(F.max("id")).first()[0]
    first_id = (start or 0) + 1
    order = asc_first(*STATION_UPDATE_COLUMNS)
    numbered = with_ordinal(batch.select(*STATION_UPDATE_COLUMNS), order, name="_ord")
    return numbered.select((F.col("_ord") + F.lit(first_id - 1)).alias("id"), *STATION_UPDATE_COLUMNS)


def insert_if_absent(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing keys stay untouched; each new key is added once, from its first arrival."""
    first = keep_first(with_key(batch), STATION_KEY, arrival_order())
    new = first.join(table.select(*STATION_KEY), list(STATION_KEY), "left_anti")
    return table.select(*TABLE_COLUMNS).unionByName(new.select(*TABLE_COLUMNS))


def _last_per_key(batch: DataFrame) -> DataFrame:
    return keep_first(with_key(batch), STATION_KEY, latest_arrival_order()).select(*TABLE_COLUMNS)


def upsert(table: DataFrame, batch: DataFrame, update_columns=("pm2_5", "pm10")) -> DataFrame:
    """Listed columns take the last incoming value, even NULL; other keys stay; new keys are added."""
    last = _last_per_key(batch).select(
        *STATION_KEY, *[F.col(c).alias(f"_new_{c}") for c in update_columns], F.lit(True).alias("_in_batch")
    )
    merged = table.select(*TABLE_COLUMNS).join(last, list(STATION_KEY), "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    cols = []
    for c in TABLE_COLUMNS:
        if c in update_columns:
            cols.append(F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def change_capture(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Each incoming key classified as insert, update or unchanged, with old and new values."""
    last = _last_per_key(batch).select(
        *STATION_KEY, F.col("pm2_5").alias("new_pm2_5"), F.col("pm10").alias("new_pm10")
    )
    old = table.select(
        *STATION_KEY, F.col("pm2_5").alias("old_pm2_5"), F.col("pm10").alias("old_pm10"),
        F.lit(True).alias("_stored"),
    )
    joined = last.join(old, list(STATION_KEY), "left")
    action = (
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(
            differs(F.col("old_pm2_5"), F.col("new_pm2_5")) | differs(F.col("old_pm10"), F.col("new_pm10")),
            F.lit("update"),
        )
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        *STATION_KEY, action.alias("action"), "old_pm2_5", "old_pm10", "new_pm2_5", "new_pm10"
    )


def row_hash(table: DataFrame) -> DataFrame:
    """Adds data_hash: hex MD5 of station id, '_' and the UTC timestamp text."""
    return table.select("id", "station_id", "timestamp", key_md5("station_id", "timestamp").alias("data_hash"))


# The same results as standalone SQL (used by the tests), over station_readings and station_updates.

KEY_VIOLATIONS_SQL = """
SELECT CASE WHEN station_id IS NULL OR timestamp IS NULL THEN 'not_null' ELSE 'unique' END AS rule,
       station_id, timestamp, count(*) AS row_count
FROM station_updates
GROUP BY station_id, timestamp
HAVING station_id IS NULL OR timestamp IS NULL OR count(*) > 1
"""

SURROGATE_IDS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM station_readings)
         + row_number() OVER (ORDER BY batch_id NULLS FIRST, received_at NULLS FIRST, station_id NULLS FIRST,
                                       timestamp NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST) AS id,
       batch_id, received_at, station_id, timestamp, pm2_5, pm10
FROM station_updates
"""

_FIRST_ARRIVAL = """
  SELECT *, row_number() OVER (PARTITION BY station_id, timestamp
                               ORDER BY batch_id NULLS FIRST, received_at NULLS FIRST,
                                        pm2_5 NULLS FIRST, pm10 NULLS FIRST) AS rn
  FROM station_updates
"""

_LAST_ARRIVAL = """
  SELECT station_id, timestamp, pm2_5, pm10 FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, timestamp
                                 ORDER BY batch_id DESC NULLS LAST, received_at DESC NULLS LAST,
                                          pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST) AS rn
    FROM station_updates WHERE station_id IS NOT NULL AND timestamp IS NOT NULL)
  WHERE rn = 1
"""

STATION_DROP_DUPLICATES_SQL = (
    "SELECT batch_id, received_at, station_id, timestamp, pm2_5, pm10 FROM (" + _FIRST_ARRIVAL + ") WHERE rn = 1"
)

DISTINCT_ROWS_SQL = "SELECT DISTINCT batch_id, received_at, station_id, timestamp, pm2_5, pm10 FROM station_updates"

INSERT_IF_ABSENT_SQL = (
    """
SELECT station_id, timestamp, pm2_5, pm10 FROM station_readings
UNION ALL
SELECT station_id, timestamp, pm2_5, pm10 FROM ("""
    + _FIRST_ARRIVAL
    + """) f
WHERE rn = 1 AND station_id IS NOT NULL AND timestamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM station_readings t WHERE t.station_id = f.station_id AND t.timestamp = f.timestamp)
"""
)

STATION_UPSERT_SQL = (
    "WITH last AS ("
    + _LAST_ARRIVAL
    + """)
SELECT coalesce(l.station_id, t.station_id) AS station_id, coalesce(l.timestamp, t.timestamp) AS timestamp,
       CASE WHEN l.station_id IS NOT NULL THEN l.pm2_5 ELSE t.pm2_5 END AS pm2_5,
       CASE WHEN l.station_id IS NOT NULL THEN l.pm10 ELSE t.pm10 END AS pm10
FROM station_readings t FULL OUTER JOIN last l ON t.station_id = l.station_id AND t.timestamp = l.timestamp
"""
)

STATION_CHANGE_CAPTURE_SQL = (
    "WITH last AS ("
    + _LAST_ARRIVAL
    + """)
SELECT l.station_id, l.timestamp,
       CASE WHEN t.station_id IS NULL THEN 'insert'
            WHEN t.pm2_5 IS DISTINCT FROM l.pm2_5 OR t.pm10 IS DISTINCT FROM l.pm10 THEN 'update'
            ELSE 'unchanged' END AS action,
       t.pm2_5 AS old_pm2_5, t.pm10 AS old_pm10, l.pm2_5 AS new_pm2_5, l.pm10 AS new_pm10
FROM last l LEFT JOIN station_readings t ON t.station_id = l.station_id AND t.timestamp = l.timestamp
"""
)

ROW_HASH_SQL = """
SELECT id, station_id, timestamp,
       md5(station_id || '_' || CASE WHEN epoch_us(timestamp) % 1000000 <> 0
                                     THEN strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S.%f')
                                     ELSE strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S') END)
         AS data_hash
FROM station_readings
"""
