"""Results that must not depend on how the input is partitioned, and laws on the odd tables."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airshed.operators import audits, cleaning, daily, keyed, latest, quality
from airshed.plans import maintenance
from airshed.schema import STATION_KEY
from airshed.sources import tables
from tests.helpers import assert_same_frames
from tests.test_core import as_text

OPERATORS = {
    "clean": cleaning.clean_readings,
    "latest": lambda raw: latest.latest_per_parameter(cleaning.clean_readings(raw)),
    "daily": lambda raw: daily.daily_stats(cleaning.clean_readings(raw)),
    "duplicates": quality.duplicate_rows,
    "audit": quality.quality_audit_report,
    "loss": quality.cleaning_loss_report,
    "ranks": lambda raw: audits.sensor_recency_rank(cleaning.clean_readings(raw)),
    "gaps": lambda raw: audits.sensor_gaps(cleaning.clean_readings(raw)),
    "profile": lambda raw: quality.profile_numeric(cleaning.clean_readings(raw)),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_partitioning_does_not_matter(spark, data_root, name):
    raw = tables.readings(spark, os.path.join(data_root, "odd"))
    op = OPERATORS[name]
    one = op(raw.coalesce(1))
    many = op(raw.repartition(13, "parameter"))
    shuffled = op(raw.orderBy(F.xxhash64("value", "ingestion_datetime")).repartition(5))
    assert_same_frames(one, many)
    assert_same_frames(one, shuffled)


@pytest.mark.parametrize("since", ["2023-12-15", "2024-02-10"])
def test_merge_and_refresh_on_odd_tables(spark, data_root, tmp_path, since):
    raw = tables.readings(spark, os.path.join(data_root, "odd"))
    cut = dt.datetime.fromisoformat(since)
    clean = maintenance.clean_merge(spark, raw, cut, str(tmp_path / "c"), str(tmp_path / "s1"))
    assert as_text(clean) == as_text(cleaning.clean_readings(raw))
    day = maintenance.daily_refresh(spark, raw, cut, str(tmp_path / "d"), str(tmp_path / "s2"))
    assert_same_frames(day, daily.daily_stats(cleaning.clean_readings(raw)))


def test_station_duplicates_split_the_batch(spark, data_root):
    updates = tables.station_updates(spark, os.path.join(data_root, "odd"))
    order = keyed.arrival_order()
    dups = quality.duplicate_rows(updates, STATION_KEY, order)
    firsts = quality.drop_duplicate_rows(updates, STATION_KEY, order)
    as_counter = Counter(str(r) for r in dups.collect()) + Counter(str(r) for r in firsts.collect())
    assert as_counter == Counter(str(r) for r in updates.collect())
    assert as_text(firsts) == as_text(keyed.first_arrivals(updates))
