"""Streams: results equal the batch queries, and a restart neither loses nor repeats rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airshed import jobs
from airshed.operators import cleaning, daily, keyed, latest, series
from airshed.schema import RAW_COLUMNS, RAW_SCHEMA
from airshed.sources import archive, tables
from airshed.streaming import archive as archive_stream
from airshed.streaming import readings as readings_stream
from airshed.streaming import stations as station_stream
from tests.helpers import assert_same_frames
from tests.test_core import as_text


def _land(df, folder, parts, key):
    """Writes ``df`` as ``parts`` Parquet files into ``folder``, split by a hash of ``key``."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*key), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")


def _stream_folder(tmp_path, name):
    return str(tmp_path / name)


def test_readings_capture_restart(spark, small, tmp_path):
    raw = tables.readings(spark, small)
    landing = str(tmp_path / "landing")
    # Late loads first: arrival order must not matter.
    ordered = raw.withColumn("_late", F.col("ingestion_datetime") > F.lit("2024-02-01").cast("timestamp"))
    ordered.where("_late").drop("_late").write.parquet(f"{landing}/a")
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    readings_stream.capture_readings(spark, f"{landing}/*", target, ckpt)
    ordered.where("not _late").drop("_late").write.parquet(f"{landing}/b")
    # Replays of rows already captured arrive again.
    raw.limit(50).write.parquet(f"{landing}/c")
    got = readings_stream.capture_readings(spark, f"{landing}/*", target, ckpt)
    again = readings_stream.capture_readings(spark, f"{landing}/*", target, ckpt)
    assert as_text(got) == as_text(raw.distinct())
    assert as_text(again) == as_text(got)


def test_capture_keeps_one_of_equal_zeros_nans_and_nulls(spark, tmp_path):
    at, nan = dt.datetime(2024, 1, 1), float("nan")
    # lat, parameter, value, load day
    different = [(0.0, "o3", 0.0, 1), (0.0, "o3", 0.0, 2), (nan, "co", nan, 1), (None, None, None, 1), (None, "", 1.0, 1)]
    made = different + [(-0.0, "o3", -0.0, 1), *different[2:]]
    rows = [(1, 1, None, at, lat, 1.0, p, "ppm", v, "01", 2024, dt.datetime(2024, 2, day)) for lat, p, v, day in made]
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{landing}/a")
    run = lambda: readings_stream.capture_readings(spark, f"{landing}/*", str(tmp_path / "t"), str(tmp_path / "c"))
    got = run().select("lat", "parameter", F.abs("value"), F.day("ingestion_datetime"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, different))
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{landing}/b")
    assert run().count() == len(different)


def test_daily_and_latest_streams_match_batch(spark, small, tmp_path):
    raw = tables.readings(spark, small)
    landing = str(tmp_path / "landing")
    _land(raw, landing, 3, ["location_id", "sensors_id", "datetime"])
    want_daily = daily.daily_stats(cleaning.clean_readings(raw))
    got_daily = readings_stream.maintain_daily_stats(
        spark, f"{landing}/*", str(tmp_path / "state"), str(tmp_path / "ck1"), max_files_per_trigger=1
    )
    assert_same_frames(got_daily.select(*want_daily.columns), want_daily)
    want_latest = latest.latest_per_parameter(cleaning.clean_readings(raw))
    got_latest = readings_stream.maintain_latest_values(
        spark, f"{landing}/*", str(tmp_path / "latest"), str(tmp_path / "ck2"), max_files_per_trigger=1
    )
    assert as_text(got_latest) == as_text(want_latest)


@pytest.fixture(scope="module")
def stored_as_folders(spark, small, tmp_path_factory):
    """The small tables that streams read, each stored as a folder of files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("air_quality_raw", "station_readings", "station_updates", "archive_lines"):
        tables.read_table(spark, small, name).repartition(2).write.parquet(tables.table_path(folder, name))
    return folder


def test_episode_stream_of_a_table_stored_as_folder(spark, stored_as_folders):
    clean = cleaning.clean_readings(tables.readings(spark, stored_as_folders))
    want = series.pollution_episodes(series.high_hours(clean))
    assert want.count() > 0
    assert_same_frames(jobs.pollution_episodes_stream(spark, stored_as_folders), want)


def test_daily_stream_of_a_table_stored_as_folder(spark, small, stored_as_folders):
    assert_same_frames(jobs.streaming_daily_stats(spark, stored_as_folders), jobs.daily_stats(spark, small))


def test_latest_stream_of_a_table_stored_as_folder(spark, small, stored_as_folders):
    got = jobs.streaming_latest_values(spark, stored_as_folders)
    assert as_text(got) == as_text(jobs.latest_per_parameter(spark, small))


def test_ingest_streams_of_tables_stored_as_folders(spark, small, stored_as_folders):
    got = jobs.readings_stream_ingest(spark, stored_as_folders)
    assert as_text(got) == as_text(tables.readings(spark, small).distinct())
    for job in (jobs.station_stream_ingest, jobs.archive_stream_ingest):
        assert as_text(job(spark, stored_as_folders)) == as_text(job(spark, small))


def test_station_stream_matches_insert_if_absent(spark, small, tmp_path):
    readings = tables.station_readings(spark, small)
    updates = tables.station_updates(spark, small)
    landing = str(tmp_path / "landing")
    batches = sorted(r.batch_id for r in updates.select("batch_id").distinct().collect())
    half = batches[len(batches) // 2]
    updates.where(F.col("batch_id") <= half).write.parquet(f"{landing}/first")
    table, ckpt = str(tmp_path / "stations"), str(tmp_path / "ckpt")
    station_stream.capture_station_batches(spark, readings, f"{landing}/*", table, ckpt)
    updates.where(F.col("batch_id") > half).write.parquet(f"{landing}/second")
    got = station_stream.capture_station_batches(spark, readings, f"{landing}/*", table, ckpt)
    assert as_text(got) == as_text(keyed.insert_if_absent(readings, updates))


def test_archive_stream_matches_batch_ingest(spark, small, tmp_path):
    lines = tables.archive_lines(spark, small)
    landing = str(tmp_path / "landing")
    _land(lines, landing, 3, ["path"])
    got = archive_stream.ingest_file_stream(
        spark, f"{landing}/*", str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"), max_files_per_trigger=1
    )
    stamp = F.lit("2024-05-01").cast("timestamp")
    want = archive.file_readings(lines, stamp).drop("ingestion_datetime")
    cols = [c for c in RAW_COLUMNS if c != "ingestion_datetime"]
    assert as_text(got.select(*cols)) == as_text(want.select(*cols))
    bad = {r.path for r in archive_stream.read_quarantine(spark, str(tmp_path / "q")).collect()}
    assert bad == {r.path for r in archive.judge_files(lines).where("status != 'ok'").collect()}
    assert os.path.isdir(str(tmp_path / "t"))


def test_archive_stream_restart(spark, small, tmp_path):
    lines = tables.archive_lines(spark, small)
    landing = str(tmp_path / "landing")
    bucket = F.pmod(F.xxhash64("path"), F.lit(2))
    lines.where(bucket == 0).write.parquet(f"{landing}/first")
    args = (f"{landing}/*", str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"))
    archive_stream.ingest_file_stream(spark, *args)
    lines.where(bucket == 1).write.parquet(f"{landing}/second")
    archive_stream.ingest_file_stream(spark, *args)
    got = archive_stream.ingest_file_stream(spark, *args)
    cols = [c for c in RAW_COLUMNS if c != "ingestion_datetime"]
    want = archive.file_readings(lines, F.lit("2024-05-01").cast("timestamp")).select(*cols)
    assert as_text(got.select(*cols)) == as_text(want)


def test_archive_stream_interrupted_while_appending(spark, small, tmp_path, monkeypatch):
    """A run that stops after part of a batch is stored adds only the rest when it resumes."""
    landing = str(tmp_path / "landing")
    tables.archive_lines(spark, small).write.parquet(f"{landing}/first")
    args = (f"{landing}/*", str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"))
    append = archive_stream.append_readings

    def stop(rows, table):
        append(rows.where("pmod(xxhash64(location_id, datetime), 2) = 0"), table)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped for the test"):
        patched.setattr(archive_stream, "append_readings", stop)
        archive_stream.ingest_file_stream(spark, *args)
    got = archive_stream.ingest_file_stream(spark, *args)
    cols = [c for c in RAW_COLUMNS if c != "ingestion_datetime"]
    want = archive.file_readings(tables.archive_lines(spark, small), F.lit("2024-05-01").cast("timestamp"))
    assert as_text(got.select(*cols)) == as_text(want.select(*cols))
    assert got.select("ingestion_datetime").distinct().count() == 1
