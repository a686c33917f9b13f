"""End-to-end check on a small invented log with hand-derived results.

Rows 2 and 3 merge into one second (losing the device speed), row 5 is out of
order, rows 5 and 6 sit on 30 s ties and row 8 is a one-point track whose local
date is the day before its UTC date.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import approx, by_key, make_fixes, pacific
from stridekit.operators import points as P
from stridekit.operators import sessions as S
from stridekit.operators.zones import lookup_timezone

GOLDEN = [
    ("2024-03-01T17:00:00.000Z", 45.0000, -122.0, 100, 2.0, "gps"),
    ("2024-03-01T17:00:09.500Z", 45.0002, -122.0, 102, 3.0, "gps"),
    ("2024-03-01T17:00:10.400Z", 45.0004, -122.0, 104, None, "network"),
    ("2024-03-01T17:00:20.000Z", 45.0006, -122.0, 110, 2.5, "gps"),
    ("2024-03-01T17:00:15.000Z", 45.0005, -122.0, 107, 2.8, "gps"),
    ("2024-03-01T17:00:45.000Z", 45.0012, -122.0, 108, 2.6, "gps"),
    ("2024-03-01T17:01:00.000Z", 45.0016, -122.0, 109, 2.4, "gps"),
    ("2024-03-05T02:00:00.000Z", 45.0000, -122.0, 50, None, "network"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [dict(time=t, lat=la, lon=lo, elevation=e, speed=s, provider=p) for t, la, lo, e, s, p in GOLDEN]
    return make_fixes(spark, rows)


@pytest.fixture(scope="module")
def points(spark, golden):
    return P.build_point_table(golden, pacific(spark), extra=["next_elevation_ft"]).cache()


def test_merge_gives_seven_points(points):
    assert points.count() == 7


def test_track_points(points):
    pts = points.where("track_id = 1").orderBy("ts").collect()
    expected = [  # runtime, elevation_ft, speed_mph, distance_mi, calc_speed
        (60, 328.084, 4.7388, 0.020716, 7.457839),
        (50, 337.92652, None, 0.013811, 9.943786),
        (45, 351.04988, 6.63432, 0.006905, 4.971893),
        (40, 360.8924, 5.9235, 0.041432, 5.966272),
        (15, 354.33072, 6.16044, 0.027622, 6.629192),
        (0, 357.61156, 5.68656, None, None),
    ]
    assert len(pts) == len(expected)
    for row, (rt, elev, spd, dist, calc) in zip(pts, expected):
        assert row.runtime_sec == rt
        assert approx(row.elevation_ft, elev)
        assert approx(row.speed_mph, spd)
        assert approx(row.distance_mi, dist, 1e-5)
        assert approx(row.calc_speed_mph, calc, 1e-5)


def test_local_dates_and_ids(points):
    tracks = {(r.track_date, r.track_id) for r in points.select("track_date", "track_id").collect()}
    assert tracks == {(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 4), 2)}


def test_summary(points):
    s = by_key(S.session_summary(points), "track_date")
    t1 = s[(dt.date(2024, 3, 1),)]
    assert approx(t1["total_distance_mi"], 0.110487, 1e-5)
    assert t1["total_runtime_sec"] == 60
    assert approx(t1["avg_speed_mph"], 6.629191, 1e-5)
    assert approx(t1["pace_min_per_mi"], 9.050878, 1e-5)
    assert t1["pace_sec"] == 543
    assert approx(t1["max_speed_mph"], 6.63432)
    assert approx(t1["max_elevation_ft"], 360.8924)
    assert t1["vertical_gain_ft"] == 0.0
    t2 = s[(dt.date(2024, 3, 4),)]
    assert t2["total_distance_mi"] == 0.0 and t2["total_runtime_sec"] == 0
    assert t2["avg_speed_mph"] is None and t2["pace_min_per_mi"] is None and t2["pace_sec"] is None
    assert t2["max_speed_mph"] is None
    assert approx(t2["max_elevation_ft"], 164.042)
    assert t2["vertical_gain_ft"] == 0.0


def test_ascent(points):
    g = by_key(S.elevation_gain_loss(points), "track_date")
    assert approx(g[(dt.date(2024, 3, 1),)]["ascent_ft"], 29.52756)
    assert g[(dt.date(2024, 3, 1),)]["descent_ft"] == 0.0
    assert g[(dt.date(2024, 3, 4),)]["ascent_ft"] == 0.0


def test_speed_times_pace_is_sixty(points):
    for r in S.session_summary(points).collect():
        if r.avg_speed_mph is not None and r.pace_min_per_mi is not None:
            assert abs(r.avg_speed_mph * r.pace_min_per_mi - 60) < 1e-9


def test_one_runner_without_an_athlete_column(spark, golden, points):
    """The same log without keys gives the same points and statistics."""
    alone = P.build_point_table(golden.drop("athlete_id"), pacific(spark), keys=[])
    columns = alone.columns
    assert sorted(map(str, alone.collect())) == sorted(map(str, points.select(*columns).collect()))
    stats = S.session_summary(alone.withColumn("next_elevation_ft", F.lit(None).cast("double")), keys=[])
    assert stats.count() == 2 and "athlete_id" not in stats.columns
    assert {r.tz for r in lookup_timezone(golden.drop("athlete_id"), pacific(spark), keys=[]).collect()} == {"America/Los_Angeles"}
