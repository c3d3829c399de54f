"""Hot keys: a content key or a run of identical rows holding most of the table."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from airshed.operators import keyed, quality
from airshed.operators.ordinal import with_ordinal
from airshed.schema import RAW_SCHEMA, STATION_UPDATE_SCHEMA


def as_counter(df):
    return Counter(str(r) for r in df.collect())


def _row(sensor, value, ing_day, location="hot"):
    return (987, sensor, location, dt.datetime(2024, 1, 1, 5), 44.7, 8.1, "pm25", "µg/m³", value, "01", 2024,
            dt.datetime(2024, 2, ing_day))


def test_duplicate_split_with_hot_key(spark):
    rows = [_row(1, 5.0, 1)] * 3000 + [_row(2, 5.0, 2)] * 500 + [_row(3, 5.0, 1, None)] * 7
    rows += [_row(4, float("nan"), 3)] * 4 + [_row(5, None, 3)] * 3 + [_row(6, 6.0, 4)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(5)
    dups = quality.duplicate_rows(raw)
    firsts = quality.drop_duplicate_rows(raw)
    assert as_counter(dups) + as_counter(firsts) == as_counter(raw)
    assert firsts.count() == 4
    assert dups.count() == len(rows) - 4
    assert quality.duplicate_rows(firsts).count() == 0


def test_ordinal_splits_identical_rows(spark):
    same = (1, dt.datetime(2024, 3, 1), "ST1", dt.datetime(2024, 1, 1), 1.0, 2.0)
    batch = spark.createDataFrame([same] * 4000 + [(2, dt.datetime(2024, 3, 2), "ST2", None, None, None)],
                                  STATION_UPDATE_SCHEMA)
    numbered = with_ordinal(batch, [F.col("batch_id").asc()], name="n", partitions=8)
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 4002))
    table = spark.createDataFrame([(10, "ST9", dt.datetime(2024, 1, 1), 1.0, 1.0)],
                                  "id long, station_id string, timestamp timestamp, pm2_5 double, pm10 double")
    ids = keyed.surrogate_ids(batch, table).collect()
    assert sorted(r.id for r in ids) == list(range(11, 4012))
    assert max(r.id for r in ids if r.batch_id == 1) == 4010
