"""Labels as of an upload, training load, the private map and counts of date ranges, each against a plain version."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from helpers import ts
from stridekit.operators import labels, private_map, training_load
from stridekit.plans import training
from stridekit.sources import date_sketches


def test_labels_known_at_upload(spark):
    pick = random.Random(4)
    hours = lambda: ts("2024-01-01T00:00:00Z") + dt.timedelta(hours=pick.randrange(0, 200, 4))
    files = [(a, f"{f}.csv") for a in (1, 2) for f in range(4)]
    given = {(*pick.choice(files), pick.choice(["run", "ride", "hike"]), hours(), pick.choice(["self", "coach"])) for _ in range(120)}
    uploads = [(i, *pick.choice(files), hours()) for i in range(150)] + [(999, 3, "unknown.csv", hours()), (1, 1, "0.csv", hours())]
    got = labels.labels_as_of(spark.createDataFrame(uploads, "upload_id long, athlete_id long, source_file string, uploaded_at timestamp"),
                              spark.createDataFrame(sorted(given), "athlete_id long, source_file string, activity string, labeled_at timestamp, labeled_by string"))

    def plain(upload):
        known = [g for g in given if g[:2] == upload[1:3] and g[3] <= upload[3]]
        best = min(known, key=lambda g: (-g[3].timestamp(), g[4] != "coach", g[2]), default=None)
        return (*upload[:3], *(best[2:] if best else (None, None, None)))
    utc = lambda t: t and t.replace(tzinfo=dt.timezone.utc)
    found = [(r.upload_id, r.athlete_id, r.source_file, r.activity, utc(r.labeled_at), r.labeled_by) for r in got.collect()]
    assert sorted(found, key=str) == sorted(map(plain, uploads), key=str)


def test_load_fades_over_every_day(spark):
    pick, rows = random.Random(2), []
    for athlete, first, days, count in ((1, dt.date(1980, 1, 6), 16_000, 30), (2, dt.date(2023, 12, 30), 500, 200), (3, dt.date(2024, 2, 29), 1, 1)):
        rows += [(athlete, first, 3600)] + [(athlete, first + dt.timedelta(days=pick.randrange(days)), pick.randrange(20_000)) for _ in range(count)]
    workouts = spark.createDataFrame(rows, "athlete_id long, start_date date, runtime_sec long")
    got = {(r.athlete_id, r.day): r for r in training_load.faded(training_load.daily_load(workouts), {"fitness": 42.0, "fatigue": 7.0}).collect()}
    loads = defaultdict(float)
    for athlete, day, seconds in rows:
        loads[athlete, day] += seconds / 60
    days = 0
    for athlete in (1, 2, 3):
        mine = [d for a, d in loads if a == athlete]
        fitness = fatigue = 0.0
        day = min(mine)
        while day <= max(mine):
            load = loads.get((athlete, day), 0.0)
            fitness += (load - fitness) * (1 - math.exp(-1 / 42))
            fatigue += (load - fatigue) * (1 - math.exp(-1 / 7))
            row = got[athlete, day]
            assert row.load_min == pytest.approx(load)
            assert row.fitness == pytest.approx(fitness if fitness >= 1e-6 else 0, rel=1e-9, abs=1e-12)
            assert row.fatigue == pytest.approx(fatigue if fatigue >= 1e-6 else 0, rel=1e-9, abs=1e-12)
            day += dt.timedelta(days=1)
            days += 1
    assert days == len(got)


def test_no_cell_shows_fewer_than_k_athletes(spark):
    pick = random.Random(8)
    rows = [(pick.randrange(1, 30) if pick.random() < .8 else 1, pick.gauss(10, 3) if pick.random() < .9 else pick.uniform(-90, 90), pick.gauss(20, 4)) for _ in range(1500)]
    rows += [(1, 90.0, 180.0), (2, -90.0, -180.0), (3, 90.0, 180.0)]
    got = {(r.level, r.cell_x, r.cell_y): (r.n_points, r.n_athletes) for r in private_map.private_heatmap(
        spark.createDataFrame(rows, "athlete_id long, lat double, lon double"), k=4, finest=9).collect()}
    cells, want = defaultdict(list), {}
    for athlete, lat, lon in rows:
        cells[min(math.floor((lon + 180) / 360 * 512), 511), min(math.floor((lat + 90) / 180 * 512), 511)].append(athlete)
    for level in range(9, -1, -1):
        above = defaultdict(list)
        for (x, y), athletes in cells.items():
            if len(set(athletes)) >= 4:
                want[level, x, y] = len(athletes), len(set(athletes))
            else:
                above[x // 2, y // 2] += athletes
        cells = above
    assert got == want and min(n for _, n in got.values()) >= 4


def test_ranges_are_counted_from_stored_sketches(spark, tmp_path):
    pick, path = random.Random(6), str(tmp_path / "sketches")
    start = dt.date(2022, 12, 1)
    rows = [(pick.randrange(40), start + dt.timedelta(days=pick.randrange(900))) for _ in range(700)]
    table = lambda part: spark.createDataFrame(part, "athlete_id long, track_date date")
    date_sketches.add_dates(table(rows[:500]), path)
    date_sketches.add_dates(table(rows[500:]), path)  # new dates, and late athletes of old ones
    ends = [(a := start + dt.timedelta(days=pick.randrange(-50, 950)), a + dt.timedelta(days=pick.choice([0, 1, 6, 29, 364, 2500]))) for _ in range(60)]
    got = {(r.first_date, r.last_date): r.n_athletes_approx for r in date_sketches.count_ranges(
        spark, path, spark.createDataFrame(ends, "first_date date, last_date date")).collect()}
    assert got == {(a, b): len({i for i, d in rows if a <= d <= b}) for a, b in ends}


def test_jobs_run_on_stored_tables(spark, sf001):
    assert training.private_heatmap(spark, sf001, k=2).where("n_athletes < 2").count() == 0
    assert training.any_range_athletes(spark, sf001).where("n_athletes_approx < 1").count() == 0
    assert training.fitness_trend(spark, sf001).where("fitness < 0").count() == 0
    assert training.label_as_of_upload(spark, sf001).where("labeled_at > uploaded_at").count() == 0
    assert training.runs_together(spark, sf001).where("together_sec < 300").count() == 0
