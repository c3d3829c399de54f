"""Archive files, backfill requests and loads, checked against plain-Python versions."""

import csv
import datetime as dt
import io
import os
import re

import pytest

from airshed import jobs
from airshed.operators.cleaning import clean_readings
from airshed.operators.daily import daily_stats
from airshed.plans import loading
from airshed.schema import LINES_SCHEMA, LISTING_SCHEMA, REQUEST_SCHEMA
from airshed.sources import archive, manifest, tables
from airshed.sources.readings_table import read_readings_table
from tests.helpers import assert_same_frames

FIELDS = ["location_id", "sensors_id", "location", "datetime", "lat", "lon", "parameter", "units", "value"]
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})")
FIELD = re.compile(r'"(?:[^"]|"")*"|[^,"]*')
LINE = re.compile(rf"(?:{FIELD.pattern})(?:,(?:{FIELD.pattern}))*")


def _split(text):
    if not LINE.fullmatch(text):
        return None
    return next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True, strict=True))


def _parse_time(s):
    try:
        return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def brute_force_files(rows):
    """(status, bad_lines, parsed rows) per path, following the file rules line by line."""
    by_path = {}
    for path, n, line in rows:
        by_path.setdefault(path, {})[n] = line
    out = {}
    for path, lines in by_path.items():
        header = _split(lines[1].removesuffix("\r")) if 1 in lines else None
        if header is None or sorted(header) != sorted(FIELDS) or len(header) != 9:
            out[path] = ("bad_header", 0, [])
            continue
        bad, parsed = 0, []
        for n in sorted(k for k in lines if k > 1):
            text = lines[n].removesuffix("\r")
            if text == "":
                continue
            fields = _split(text)
            rec = dict(zip(header, fields)) if fields is not None and len(fields) == 9 else None
            ok = (
                rec is not None
                and INT.fullmatch(rec["location_id"]) and INT.fullmatch(rec["sensors_id"])
                and DEC.fullmatch(rec["lat"]) and DEC.fullmatch(rec["lon"])
                and (rec["value"] == "" or DEC.fullmatch(rec["value"]))
                and ISO.fullmatch(rec["datetime"]) and _parse_time(rec["datetime"]) is not None
            )
            if not ok:
                bad += 1
                continue
            parsed.append((
                int(rec["location_id"]), int(rec["sensors_id"]), rec["location"], _parse_time(rec["datetime"]),
                float(rec["lat"]), float(rec["lon"]), rec["parameter"], rec["units"],
                None if rec["value"] == "" else float(rec["value"]),
                re.search(r"/month=([^/]+)/", path).group(1), int(re.search(r"/year=([^/]+)/", path).group(1)),
            ))
        out[path] = ("bad_line", bad, []) if bad else ("ok", 0, parsed)
    return out


BASE = "/archive/locationid={loc}/year=2024/month=04/location-{loc}-{day}.csv.gz"
HEADER = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value"
SWAPPED = "location_id,sensors_id,location,datetime,lon,lat,parameter,units,value"
# Invented site names and readings, made up for the test.
HANDMADE = {
    BASE.format(loc=1, day="20240401"): [
        HEADER + "\r",
        '1,11,"Upper Mill, ""North"" Gate",2024-04-01T00:00:00+01:00,44.5,7.25,pm25,µg/m³,13.0\r',
        '1,11,"Upper Mill, ""North"" Gate",2024-04-01T01:00:00+01:00,44.5,7.25,pm25,µg/m³,\r',
        "",
    ],
    BASE.format(loc=2, day="20240401"): [
        SWAPPED,
        "2,21,Café Étoile ,2024-04-01T00:00:00+01:00,7.5,44.75,no2,ppm,0.012",
        "2,21,Café Étoile ,2024-04-01T00:00:00+01:00,7.5,44.75,no2,ppm,0.012",
    ],
    BASE.format(loc=3, day="20240401"): [HEADER, "3,31,X,2024-04-01T00:00:00+01:00,44.0,7.0,o3,ppm,1O.5",
                                         "3,31,X,2024-04-01T01:00:00+01:00,44.0,7.0,o3,ppm,NaN"],
    BASE.format(loc=9, day="20240401"): [HEADER, "9,91,V,2024-04-01T00:00:00+01:00,44.0,7.0,o3,ppm,9.27e-05",
                                         "9,91,V,2024-04-01T01:00:00+01:00,4.4E+1,7.,o3,ppm,-.5"],
    BASE.format(loc=4, day="20240401"): ["location_id,sensors_id,location,datetime,lat,lat,parameter,units,value",
                                         "4,41,Y,2024-04-01T00:00:00+01:00,44.0,7.0,o3,ppm,1.5"],
    BASE.format(loc=5, day="20240401"): [HEADER, "5,51,Z,2024-04-01T00:00:00,44.0,7.0,o3,ppm,1.5",
                                         "5,51,Z,2024-04-01T01:00:00Z,44.0,7.0,o3,ppm"],
    "/archive/locationid=6/year=2024/month=04/nested/extra.csv.gz": [HEADER, "6,61,W,2024-04-01T00:00:00-02:00,1,2,co,ppm,-3"],
}


def _lines_df(spark, files):
    rows = [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA), rows


def _compare_judgement(spark, lines_df, rows):
    expected = brute_force_files(rows)
    got = {r.path: (r.status, r.bad_lines) for r in archive.judge_files(lines_df).collect()}
    assert got == {p: v[:2] for p, v in expected.items()}
    stamp = dt.datetime(2024, 5, 1, 12, 0, 0)
    parsed = sorted(
        (tuple(r)[:11] for r in archive.file_readings(lines_df, stamp).collect()), key=repr
    )
    want = sorted((row for v in expected.values() for row in v[2]), key=repr)
    assert parsed == want


def test_handmade_files(spark):
    lines_df, rows = _lines_df(spark, HANDMADE)
    _compare_judgement(spark, lines_df, rows)
    status = {r.path: r.status for r in archive.judge_files(lines_df).collect()}
    assert status[BASE.format(loc=1, day="20240401")] == "ok"
    assert status[BASE.format(loc=2, day="20240401")] == "ok"
    assert status[BASE.format(loc=3, day="20240401")] == "bad_line"
    assert status[BASE.format(loc=4, day="20240401")] == "bad_header"
    assert status[BASE.format(loc=5, day="20240401")] == "bad_line"
    assert status[BASE.format(loc=9, day="20240401")] == "ok"
    got = {(r.location_id, r.lat, r.lon, r.value) for r in archive.file_readings(lines_df, dt.datetime(2024, 5, 1)).collect()}
    assert (2, 44.75, 7.5, 0.012) in got
    assert (9, 44.0, 7.0, 9.27e-05) in got and (9, 44.0, 7.0, -0.5) in got


def test_delivered_files_match_brute_force(spark, medium):
    lines_df = tables.archive_lines(spark, medium)
    rows = [tuple(r) for r in lines_df.collect()]
    _compare_judgement(spark, lines_df, rows)


def test_archive_ingest_appends_and_quarantines(spark, tmp_path):
    lines_df, rows = _lines_df(spark, HANDMADE)
    stamp = dt.datetime(2024, 5, 2, 8, 30)
    table, quarantine = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    first = loading.ingest_files(spark, lines_df, table, quarantine, stamp)
    assert first.appended.count() == 7
    assert {r.status for r in first.quarantined.collect()} == {"bad_line", "bad_header"}
    again = loading.ingest_files(spark, lines_df, table, quarantine, dt.datetime(2024, 5, 3))
    assert again.appended.count() == 7
    assert read_readings_table(spark, table).count() == 14
    assert "year=2024" in os.listdir(table)


def _requests(spark, rows):
    full = [(run, dt.datetime(2024, 1, 1), s, e, ids, "/archive") for run, s, e, ids in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def test_manifest_ranges(spark):
    catalog = spark.createDataFrame([(1,), (2,), (2,)], "location_id long")
    req = _requests(spark, [
        (1, "2023-12", "2024-02", [1, 2, 2]),
        (2, "2024-1", "2024-01", [1, 2]),
        (3, "2024-03", "2024-01", [1, 2]),
        (4, "2024/02", "2024-03", [1]),
        (5, "2024-01", "2024-13", [1]),
        (6, "2024-02", None, [1]),
        (7, "2024-02", "2024-02", None),
        (7, "2024-02", "2024-02", None),
    ])
    got = manifest.partition_manifest(req, catalog).collect()
    per_run = {}
    for r in got:
        per_run.setdefault(r.run_id, []).append(r)
    assert len(per_run[1]) == 6 and len(per_run[2]) == 2 and len(per_run[7]) == 2
    assert set(per_run) == {1, 2, 7}
    assert {r.path for r in per_run[2]} == {"/archive/locationid=1/year=2024/month=01/*",
                                           "/archive/locationid=2/year=2024/month=01/*"}
    problems = {r.run_id: r.problem for r in manifest.request_validation(req).collect()}
    assert problems == {3: "reversed", 4: "invalid_start", 5: "invalid_end", 6: "invalid_end"}


def test_backfill_loads_requested_files_once(spark, tmp_path):
    catalog = spark.createDataFrame([(1,), (2,)], "location_id long")
    req = _requests(spark, [(1, "2024-04", "2024-05", [1, 2]), (2, "2024-04", "2024-04", [1])])
    listing = spark.createDataFrame(
        [(p, dt.datetime(2024, 5, 1), 100) for p in HANDMADE]
        + [("/archive/locationid=1/year=2024/month=04/_SUCCESS", dt.datetime(2024, 5, 1), 0)],
        LISTING_SCHEMA,
    )
    lines_df, _ = _lines_df(spark, HANDMADE)
    stamp = dt.datetime(2024, 6, 1)
    result = loading.backfill(spark, req, catalog, listing, lines_df, str(tmp_path / "t"), str(tmp_path / "r"),
                              ingested_at=stamp)
    got = sorted((r.location_id, r.sensors_id, str(r.datetime), r.value) for r in result.appended.collect())
    assert got == [
        (1, 11, "2024-03-31 23:00:00", 13.0),
        (1, 11, "2024-04-01 00:00:00", None),
        (2, 21, "2024-03-31 23:00:00", 0.012),
        (2, 21, "2024-03-31 23:00:00", 0.012),
    ]
    missing = sorted((r.run_id, r.location_id, r.month) for r in result.missing.collect())
    assert missing == [(1, 1, "05"), (1, 2, "05")]


def test_backfill_job_matches_brute_force(spark, medium):
    lines = tables.archive_lines(spark, medium)
    expected = brute_force_files([tuple(r) for r in lines.collect()])
    man = manifest.partition_manifest(tables.backfill_requests(spark, medium), tables.catalog(spark, medium))
    folders = {r.path[:-1] for r in man.collect()}
    wanted = {p for p in expected if any(p.startswith(f) for f in folders)}
    want = sorted((row for p, v in expected.items() if p in wanted for row in v[2]), key=repr)
    got = sorted((tuple(r)[:11] for r in jobs.backfill(spark, medium).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_archive_ingest_job(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = tables.archive_lines(spark, folder)
    expected = brute_force_files([tuple(r) for r in lines.collect()])
    want = sorted((row for v in expected.values() for row in v[2]), key=repr)
    got = jobs.archive_ingest(spark, folder).collect()
    assert sorted((tuple(r)[:11] for r in got), key=repr) == want
    assert len({r.ingestion_datetime for r in got}) <= 1


def test_file_round_trip(spark, tmp_path):
    """Source CSV files on disk, gzipped or not, load to the rows they were written from."""
    import gzip

    base = tmp_path / "archive"
    # Invented readings, made up for the test.
    files = {
        "locationid=7/year=2024/month=01/location-7-20240131.csv.gz": [
            HEADER,
            '7,71,"Quay, ""Old"" Dock",2024-01-31T23:00:00-08:00,44.5,7.5,pm25,µg/m³,14.0',
            "7,71,\"Quay, \"\"Old\"\" Dock\",2024-01-31T22:00:00-08:00,44.5,7.5,pm25,µg/m³,",
        ],
        "locationid=7/year=2024/month=02/location-7-20240201.csv": [SWAPPED, "7,72,Quay,2024-02-01T00:00:00Z,7.5,44.5,no2,ppm,0.5"],
        "locationid=8/year=2024/month=02/location-8-20240201.csv.gz": [HEADER, "8,81,Mill,2024-02-01T00:00:00Z,1,2,co,ppm,1O.5"],
    }
    for rel, lines in files.items():
        path = base / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        data = ("\n".join(lines) + "\n").encode("utf-8")
        path.write_bytes(gzip.compress(data) if rel.endswith(".gz") else data)
    lines_df = archive.read_archive_files(spark, str(base / "locationid=*" / "year=*" / "month=*" / "*"))
    status = {r.path.rsplit("/", 1)[1]: r.status for r in archive.judge_files(lines_df).collect()}
    assert status == {
        "location-7-20240131.csv.gz": "ok",
        "location-7-20240201.csv": "ok",
        "location-8-20240201.csv.gz": "bad_line",
    }
    rows = archive.file_readings(lines_df, dt.datetime(2024, 3, 1)).collect()
    got = sorted((r.location_id, r.sensors_id, r.location, str(r.datetime), r.lat, r.lon, r.value, r.month, r.year)
                 for r in rows)
    assert got == [
        (7, 71, 'Quay, "Old" Dock', "2024-02-01 06:00:00", 44.5, 7.5, None, "01", 2024),
        (7, 71, 'Quay, "Old" Dock', "2024-02-01 07:00:00", 44.5, 7.5, 14.0, "01", 2024),
        (7, 72, "Quay", "2024-02-01 00:00:00", 44.5, 7.5, 0.5, "02", 2024),
    ]


def test_load_shows_in_published_views(spark, medium):
    """The view gives the daily statistics of the stored and the loaded rows together."""
    raw = tables.readings(spark, medium)
    lines = tables.archive_lines(spark, medium)
    sites = {r.location_id for r in tables.catalog(spark, medium).collect()}
    month = re.compile(re.escape(jobs.ARCHIVE_BASE) + r"/locationid=([0-9]+)/year=2024/month=0[1-4]/")
    wanted = [p for (p,) in lines.select("path").distinct().collect() if (m := month.match(p)) and int(m[1]) in sites]
    loaded = archive.file_readings(lines.where(lines["path"].isin(wanted)), dt.datetime(2030, 1, 1))
    want = daily_stats(clean_readings(raw.unionByName(loaded)))
    got = jobs.load_and_publish(spark, medium)
    assert loaded.count() > 0 and got.count() > 0
    assert_same_frames(got, want)


def test_late_delivery_is_loaded_and_not_missing(spark, tmp_path):
    """A listing older than the delivery names none of the files that load."""
    req = _requests(spark, [(1, "2024-04", "2024-05", [1, 8])])
    sites = spark.createDataFrame([(1,)], "location_id long")
    lines_df, _ = _lines_df(spark, HANDMADE)
    result = loading.backfill(spark, req, sites, spark.createDataFrame([], LISTING_SCHEMA), lines_df,
                              str(tmp_path / "t"), str(tmp_path / "r"))
    assert result.appended.count() == 2
    missing = sorted((r.location_id, r.month) for r in result.missing.collect())
    assert missing == [(1, "05"), (8, "04"), (8, "05")]
