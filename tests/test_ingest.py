"""Parsing of uploaded CSV lines, quarantine reasons and the file-by-file store merge.

All lines below are made up for the test, including the deliberately broken ones.
"""


import pytest

from helpers import make_fixes, ts
from stridekit.sources import fix_store, log_lines, tables
from stridekit.sources.tables import FIX_COLUMNS, LOG_LINE_SCHEMA

HEADER = ("time,lat,lon,elevation,accuracy,bearing,speed,satellites,provider,hdop,vdop,pdop,geoidheight,"
          "ageofdgpsdata,dgpsid,activity,battery,annotation")
T0 = "2024-12-03T06:41:07.250Z"


def upload(upload_id, athlete, name, at, lines):
    return [(upload_id, athlete, name, ts(at), i + 1, text) for i, text in enumerate(lines)]


@pytest.fixture(scope="module")
def uploads(spark):
    rows = []
    rows += upload(1, 7, "7/a.csv", "2024-12-03T08:00:00Z", [
        "\ufeff" + HEADER + "\r",
        T0 + ',45.5,-122.5,100,5,10,2.5,9, GPS ,1,1,1,-20,,,,80,"note, with comma"\r',
        "2024-12-03T06:41:08.250Z,45.6,-122.6,,,,,,Network,,,,,,,,80,",   # empty numerics are NULL
        "2024-12-03T06:41:09.250Z,45.7,-122.7",                           # too few fields
        "2024-02-30T06:41:09.250Z,45.7,-122.7,1,1,1,1,1,gps,1,1,1,1,,,,1,",  # impossible date
        ",45.7,-122.7,1,1,1,1,1,gps,1,1,1,1,,,,1,",                           # empty time
        T0 + ',"45,7",-122.7,1,1,1,1,1,gps,1,1,1,1,,,,1,',                # decimal comma in quotes
        T0 + ",NaN,-122.7,1,1,1,1,1,gps,1,1,1,1,,,,1,",                   # NaN position
        T0 + ",45.7,-122.7,abc,1,1,1,1,gps,1,1,1,1,,,,1,",                # bad number
        "",                                                               # trailing empty line
    ])
    rows += upload(2, 7, "7/b.csv", "2024-12-03T09:00:00Z", [
        "time,lon,lat,elevation,speed,provider,heart_rate",               # reordered, unknown column
        T0 + ",-122.5,45.5,100,2.5,gps,150",
    ])
    rows += upload(3, 7, "7/c.csv", "2024-12-03T09:00:00Z", [HEADER])    # header only
    rows += upload(4, 7, "7/notes.txt", "2024-12-03T09:00:00Z", ["Run log export", "felt good"])
    rows += upload(5, 8, "8/d.csv", "2024-12-01T09:00:00Z", [HEADER, T0 + ",1,1,1,1,1,1,1,gps,1,1,1,1,,,,1,"])
    rows += upload(6, 8, "8/d.csv", "2024-12-02T09:00:00Z", [HEADER, T0 + ",2,2,1,1,1,1,1,gps,1,1,1,1,,,,1,"])
    return spark.createDataFrame(rows, LOG_LINE_SCHEMA)


def test_parsed_rows(uploads):
    parsed, rejected, counted = log_lines.parse_log_lines(uploads)
    got = {(r.upload_id, r.line_no): r for r in parsed.collect()}
    assert sorted(got) == [(1, 2), (1, 3), (2, 2), (6, 2)]
    first = got[(1, 2)]
    assert first.time == ts(T0).replace(tzinfo=None) and first.lat == 45.5 and first.provider == "gps"
    assert first.annotation == "note, with comma" and first.dgpsid is None
    second = got[(1, 3)]
    assert second.elevation is None and second.speed is None and second.provider == "network"
    b = got[(2, 2)]
    assert (b.lat, b.lon, b.speed, b.accuracy) == (45.5, -122.5, 2.5, None)
    assert got[(6, 2)].lat == 2.0  # the later upload of 8/d.csv counts
    assert {r.upload_id for r in counted.collect()} == {1, 2, 3, 6}


def test_rejected_lines_and_reasons(uploads):
    _, rejected, _ = log_lines.parse_log_lines(uploads)
    got = {r.line_no: (r.reason, r.line) for r in rejected.collect()}
    assert {k: v[0] for k, v in got.items()} == {
        4: "field_count", 5: "bad_time", 6: "bad_time", 7: "bad_position", 8: "bad_position", 9: "bad_number"}
    assert got[4][1] == "2024-12-03T06:41:09.250Z,45.7,-122.7"


def test_store_merge_replaces_whole_files_and_is_idempotent(spark, uploads):
    old = ts("2024-12-01T00:00:00Z")
    store = make_fixes(spark, [dict(time=T0, lat=1.0, lon=1.0)] * 2, athlete_id=7, source_file="7/a.csv",
                       uploaded_at=old) \
        .unionByName(make_fixes(spark, [dict(time=T0, lat=3.0, lon=3.0)], athlete_id=7, source_file="7/c.csv",
                                uploaded_at=old)) \
        .unionByName(make_fixes(spark, [dict(time=T0, lat=9.0, lon=9.0)], athlete_id=8, source_file="8/d.csv",
                                uploaded_at=ts("2024-12-05T00:00:00Z"))) \
        .unionByName(make_fixes(spark, [dict(time=T0, lat=5.0, lon=5.0)], athlete_id=9, source_file="9/e.csv",
                                uploaded_at=old))
    parsed, _, counted = log_lines.parse_log_lines(uploads)
    merged = fix_store.upsert_fix_store(store, parsed, counted)
    by_file = {}
    for r in merged.collect():
        by_file.setdefault(r.source_file, []).append(r.lat)
    assert sorted(by_file["7/a.csv"]) == [45.5, 45.6]      # replaced by the newer upload
    assert "7/c.csv" not in by_file                         # header-only upload removes the file
    assert by_file["8/d.csv"] == [9.0]                      # stored copy is newer: kept
    assert by_file["9/e.csv"] == [5.0]                      # untouched
    assert by_file["7/b.csv"] == [45.5]                     # new file added
    again = fix_store.upsert_fix_store(merged, parsed, counted)
    assert sorted(map(tuple, again.select(*FIX_COLUMNS).collect()), key=str) == \
        sorted(map(tuple, merged.select(*FIX_COLUMNS).collect()), key=str)


def test_odd_upload_table_accounts_for_every_line(spark, odd_dir):
    from stridekit.sources import tables
    from pyspark.sql import functions as F
    lines = tables.log_lines(spark, odd_dir)
    parsed, rejected, counted = log_lines.parse_log_lines(lines)
    data = (lines.join(counted.select("upload_id"), "upload_id", "left_semi")
            .where(F.col("line_no") > 1)
            .where(F.length(F.regexp_replace("line", r"\r\z", "")) > 0))
    assert parsed.count() + rejected.count() == data.count()


def test_dates_are_utc(spark, uploads):
    parsed, _, _ = log_lines.parse_log_lines(uploads)
    row = parsed.where("upload_id = 1 AND line_no = 2").first()
    assert row.time.hour == 6  # sessions here run in UTC; the parser pins the Z offset itself


def test_a_merge_goes_on_after_a_half_written_version(spark, sf001, tmp_path):
    fixes = tables.fixes(spark, sf001)
    parsed, _, found = log_lines.parse_log_lines(tables.log_lines(spark, sf001))
    path = str(tmp_path / "store")
    fix_store.write_fix_store(fixes, path)
    (tmp_path / "store" / "versions" / "1").mkdir()
    assert fix_store.read_fix_store(spark, path).count() == fixes.count()
    fix_store.merge_into_fix_store(spark, path, parsed, found)
    assert fix_store.read_fix_store(spark, path).count() == fix_store.upsert_fix_store(fixes, parsed, found).count()


def test_a_new_store_is_written_once_with_the_uploads_in_it(spark, uploads, tmp_path):
    old, path = ts("2024-12-01T00:00:00Z"), str(tmp_path / "store")
    store = (make_fixes(spark, [dict(time=T0, lat=1.0, lon=1.0)] * 2, athlete_id=7, source_file="7/a.csv", uploaded_at=old)
             .union(make_fixes(spark, [dict(time=None)] * 2, athlete_id=None, source_file=None))
             .union(make_fixes(spark, [dict(time=T0, lat=5.0)] * 2, athlete_id=9, source_file="9/e.csv", uploaded_at=old)))
    parsed, _, counted = log_lines.parse_log_lines(uploads)
    want = sorted(map(str, fix_store.upsert_fix_store(store, parsed, counted).collect()))
    fix_store.merge_into_fix_store(spark, path, parsed, counted, store)
    assert fix_store.store_versions(spark, path) == [0]
    assert sorted(map(str, fix_store.read_fix_store(spark, path).collect())) == want
    fix_store.merge_into_fix_store(spark, path, parsed, counted)
    assert sorted(map(str, fix_store.read_fix_store(spark, path).collect())) == want
    empty = str(tmp_path / "empty")
    fix_store.merge_into_fix_store(spark, empty, parsed.limit(0), counted.limit(0), store.limit(0))
    assert fix_store.read_fix_store(spark, empty).isEmpty()
