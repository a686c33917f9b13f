"""Recordings, efforts, glitches and reports on rows made up for the test."""

import datetime as dt
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import make_fixes, ts
from stridekit.operators import efforts, recordings, reports
from stridekit.plans import ingest
from stridekit.sources import fix_store


def test_overlaps_match_all_pairs(spark):
    pick, files = random.Random(2), {}
    for i in range(25):
        start = pick.randrange(0, 5 * 86400)
        files[f"{i}.csv"] = sorted(start + pick.randrange(0, 90_000) for _ in range(6))
    day = ts("2024-05-01T00:00:00Z")
    fixes = None
    for name, seconds in files.items():
        part = make_fixes(spark, [dict(time=day + dt.timedelta(seconds=s), lat=1, lon=1) for s in seconds], source_file=name)
        fixes = part if fixes is None else fixes.union(part)
    want = set()
    for a, x in files.items():
        for b, y in files.items():
            low, high = max(x[0], y[0]), min(x[-1], y[-1])
            if (x[0], a) < (y[0], b) and low < high:
                want.add((a, b, float(high - low), sum(low <= s <= high for s in x), sum(low <= s <= high for s in y)))
    got = recordings.overlapping_recordings(fixes).collect()
    assert {(r.file_a, r.file_b, r.overlap_sec, r.n_fixes_a, r.n_fixes_b) for r in got} == want and len(got) == len(want)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 40)), min_size=2, max_size=25), st.integers(1, 60))
def test_fastest_stretch_matches_all_pairs(steps, distance):
    seconds = np.cumsum([s for s, _ in steps])
    miles = np.array([m / 128 for _, m in steps])
    want = [(seconds[b] - seconds[a], a, b) for a in range(len(steps)) for b in range(a + 1, len(steps))
            if miles[a:b].max() <= 0.25 and miles[a:b].sum() >= distance / 128]
    assert efforts.fastest_stretch(seconds, miles, distance / 128, 0.25) == (min(want)[1:] if want else None)


def test_records_are_new_bests(spark):
    rows = [(1, dt.date(2024, 1, day), ts(f"2024-01-0{day}T10:00:00Z") + dt.timedelta(seconds=i * pace), 0.1)
            for day, pace in ((1, 40), (2, 50), (3, 30)) for i in range(9)]
    points = spark.createDataFrame(rows, "athlete_id long, track_date date, ts timestamp, distance_mi double")
    out = efforts.best_efforts(points, [1.0, 5.0]).orderBy("track_date").collect()
    assert [(r.distance_km, r.effort_sec, r.is_record) for r in out] == [(1.0, 280, True), (1.0, 350, False), (1.0, 210, True)]


def test_report_strings_and_display_order(spark):
    columns = "athlete_id long, track_date date, total_distance_mi double, avg_speed_mph double, max_elevation_ft double, " \
              "total_runtime_sec long, pace_sec double, vertical_gain_ft double"
    day = dt.date(2024, 1, 1)
    summary = spark.createDataFrame([(1, day, 3.125, 6.25, 2.5, 3725, 61.0, None)], columns)
    row = reports.session_report(summary).first()
    assert row[2:] == ("3.12", "6.2", "2", "02:05", "01:01", None)  # ties to even, hours dropped
    points = spark.createDataFrame([(2, 5), (1, 3), (1, 9), (2, 7)], "athlete_id long, ts int")
    assert [tuple(r) for r in reports.newest_first(points).collect()] == [(1, 9), (1, 3), (2, 7), (2, 5)]


def test_the_store_is_merged_in_place(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    want = sorted(map(str, ingest.merged_fix_store(spark, sf001).collect()))
    assert sorted(map(str, ingest.upsert_fix_store(spark, sf001, path).collect())) == want
    assert sorted(map(str, ingest.upsert_fix_store(spark, sf001, path).collect())) == want  # the next run reads the merged store
    before = fix_store._current_parts(spark, path)
    one = fix_store.read_fix_store(spark, path).limit(1).withColumn("uploaded_at", F.lit(ts("2030-01-01T00:00:00Z"))).cache()
    fix_store.merge_into_fix_store(spark, path, one, one.select("athlete_id", "source_file", "uploaded_at"))
    after = fix_store._current_parts(spark, path)
    assert sum(before[p] != after[p] for p in before) == 1
    assert fix_store.read_fix_store(spark, path).where("uploaded_at > '2029-01-01'").count() == 1
