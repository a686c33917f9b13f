"""Public routes against brute force, and dashboard releases."""

import pytest
from pyspark.sql import functions as F

from helpers import ts
from stridekit.functions.geodesy import vincenty_inverse
from stridekit.operators import points as P
from stridekit.operators import privacy
from stridekit.plans import publish, tracks
from stridekit.sources import releases, tables


def expected_routes(rows, radius=200.0, gap=1800):
    """Shown vertices of one athlete's points (track_date, ts, lat, lon), place by place."""
    rows = sorted(rows, key=lambda r: r.ts)
    starts = [i for i, r in enumerate(rows) if i == 0 or (r.ts - rows[i - 1].ts).total_seconds() > gap]
    places = []
    for a, b in zip(starts, [*starts[1:], len(rows)]):
        placed = [r for r in rows[a:b] if r.lat is not None and r.lon is not None]
        places += [placed[0], placed[-1]] if placed else []
    out, last, piece, vertex, broken = [], None, 0, 0, True
    for r in rows:
        if r.lat is None or r.lon is None:
            continue
        if r.track_date != last:
            last, piece, broken = r.track_date, 0, True
        n = len(places)
        metres = vincenty_inverse([r.lat] * n, [r.lon] * n, [p.lat for p in places], [p.lon for p in places])
        if (metres <= radius).any():
            broken = True
            continue
        piece, vertex = (piece + 1, 0) if broken else (piece, vertex + 1)
        broken = False
        out.append((r.track_date, piece, vertex, r.lat, r.lon))
    return out


def test_public_routes_equal_brute_force(spark, sf001):
    points = P.merged_points(tables.fixes(spark, sf001), tables.zones(spark, sf001)).collect()
    got = publish.publish_public_routes(spark, sf001).collect()
    want = [(a, *v) for a in {p.athlete_id for p in points} for v in expected_routes([p for p in points if p.athlete_id == a])]
    assert want and sorted(map(lambda r: (r.athlete_id, r.track_date, r.piece, r.vertex, r.lat, r.lon), got)) == sorted(want)


def test_circles_close_over_the_antimeridian_and_at_their_edge(spark):
    # Made up for the test: a place on the antimeridian, points just inside and outside 200 m, and others far off.
    near, far = 199.999 / 111319.49079327357, 200.001 / 111319.49079327357
    spots = [(0.0, 180.0 - near), (0.0, -180.0 + near), (0.0, -180.0 + far), (0.0, 0.0), (90.0, 10.0), (float("nan"), 1.0)]
    points = spark.createDataFrame([(1, i, *s) for i, s in enumerate(spots)], "athlete_id long, n int, lat double, lon double")
    places = spark.createDataFrame([(1, 0.0, 180.0), (1, 90.0, -70.0), (2, 0.0, 0.0), (1, None, 0.0)], "athlete_id long, lat double, lon double")
    hidden = {r.n: r.hidden for r in privacy.mark_private(points, places).collect()}
    assert hidden == {0: True, 1: True, 2: False, 3: False, 4: True, 5: False}
    assert not any(r.hidden for r in privacy.mark_private(points, places.limit(0)).collect())
    with pytest.raises(ValueError):
        privacy.mark_private(points, places, -1)


def test_pieces_break_at_hidden_points_only(spark):
    day = ts("2024-03-01T10:00:00Z")
    at = [0.0, 1.0, None, 1.1, 0.0, 1.2]  # degrees from a private place; one point has no position
    points = spark.createDataFrame([(1, day.date(), ts(f"2024-03-01T10:00:0{i}Z"), v, 0.0) for i, v in enumerate(at)],
                                   "athlete_id long, track_date date, ts timestamp, lat double, lon double")
    got = privacy.public_routes(points, spark.createDataFrame([(1, 0.0, 0.0)], "athlete_id long, lat double, lon double")).collect()
    assert sorted((r.piece, r.vertex, r.lat) for r in got) == [(1, 0, 1.0), (1, 1, 1.1), (2, 0, 1.2)]


def test_dashboard_release(spark, sf001, tmp_path):
    path = str(tmp_path / "site")
    index = publish.publish_dashboard(spark, sf001, path)
    release = releases.read_release(spark, path)
    keys = ["athlete_id", "track_date"]
    days = {(r.athlete_id, r.day, r.track_id, r.is_latest) for r in release["calendar"].where("recorded").collect()}
    assert days == {(r.athlete_id, r.track_date, r.track_id, r.is_latest) for r in index.collect()}
    for name in ("route", "profile"):
        assert index.join(release[name].groupBy(*keys).count(), keys, "full").where(~F.col("n_points").eqNullSafe(F.col("count"))).count() == 0
    report = tracks.session_report(spark, sf001)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, release["statistics"].collect()))
    assert sorted(map(tuple, index.select(*report.columns).collect())) == sorted(map(tuple, report.collect()))

    # A run that fails half-way leaves the release that readers had.
    broken = spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("x"))
    with pytest.raises(Exception, match="made up for the test"):
        releases.publish_release(spark, {"calendar": spark.range(1), "route": broken}, path)
    assert set(releases.read_release(spark, path)) == set(release)
    assert releases.read_release(spark, path)["index"].count() == index.count() > 0

    # A run that stops while it writes its list of tables leaves an incomplete version, which the next run passes over.
    last = max(releases.store_versions(spark, path))
    (tmp_path / "site" / "versions" / str(last + 1)).mkdir()
    assert set(releases.read_release(spark, path)) == set(release)
    releases.publish_release(spark, {"calendar": spark.range(7)}, path)
    assert releases.read_release(spark, path)["calendar"].count() == 7


def test_dashboard_points_are_written_as_they_lie(spark, sf001):
    built = publish._dashboard_tables(tables.fixes(spark, sf001), tables.zones(spark, sf001), "UTC")
    files = built["route"].inputFiles()
    assert files and not any("track_date=" in f for f in files)
    assert not [f for name in ("calendar", "statistics", "index") for f in built[name].inputFiles() if "/points-" in f]
    assert not set(publish.UNSHOWN) & set(spark.read.parquet(*files).columns)
    zone = tracks.written_zones(tables.fixes(spark, sf001), tables.zones(spark, sf001))
    assert sorted(map(tuple, zone.collect())) == sorted((r.athlete_id, r.tz) for r in tracks.athlete_zone(spark, sf001).collect())


def test_refresh_tells_what_looks_different(spark, sf001, tmp_path):
    keys, site, store = ["athlete_id", "track_date"], str(tmp_path / "site"), str(tmp_path / "store")
    rows = publish.refresh_dashboard(spark, sf001, site, store).collect()
    after = {tuple(r[k] for k in keys): r for r in releases.read_release(spark, site)["index"].collect()}
    before = {tuple(r[k] for k in keys): r for r in publish.publish_dashboard(spark, sf001).collect()}
    assert {tuple(r[k] for k in keys) for r in rows} == set(after) | set(before) and len(rows) == len(set(after) | set(before))
    for r in rows:
        key = tuple(r[k] for k in keys)
        old, new = (side.get(key) and tuple(side[key])[4:] for side in (before, after))
        assert r.action == ("added" if not old else "removed" if not new else "same" if old == new else "changed")
        assert r.action == "removed" or tuple(r)[4:] == new
    assert len({r.action for r in rows}) > 1
    again = publish.refresh_dashboard(spark, sf001, site, store).collect()
    assert {r.action for r in again} == {"same"} and len(again) == len(after)
