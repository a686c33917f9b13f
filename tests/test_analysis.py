"""Jobs without a SQL statement of their result, checked by brute force and by their stated bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from stridekit.functions.geodesy import EARTH_MEAN_RADIUS_M, vincenty_inverse
from stridekit.operators import points as P
from stridekit.operators import reports as R
from stridekit.operators import sessions as S
from stridekit.plans import tracks
from stridekit.sources import tables


def test_split_sessions_by_gap_matches_brute_force(spark, sf001):
    got = {(r.athlete_id, r.session_start): r for r in tracks.split_sessions_by_gap(spark, sf001).collect()}
    pts = P.merged_points(tables.fixes(spark, sf001), tables.zones(spark, sf001), ["athlete_id"]) \
        .select("athlete_id", "ts", "lat", "lon").toPandas().sort_values(["athlete_id", "ts"])
    want = {}
    for athlete, g in pts.groupby("athlete_id"):
        t = g["ts"].to_numpy()
        secs = (t - t[0]).astype("timedelta64[s]").astype(np.int64)
        lat, lon = g["lat"].to_numpy(float), g["lon"].to_numpy(float)
        start = 0
        for i in range(1, len(secs) + 1):
            if i == len(secs) or secs[i] - secs[i - 1] > 1800:
                d = vincenty_inverse(lat[start:i - 1], lon[start:i - 1], lat[start + 1:i], lon[start + 1:i])
                want[(athlete, start)] = (i - start, int(secs[i - 1] - secs[start]), float(np.nansum(d)) * 0.000621371)
                start = i
    assert len(got) == len(want)
    got_by_athlete = defaultdict(list)
    for (a, s), r in got.items():
        got_by_athlete[a].append(r)
    want_by_athlete = defaultdict(list)
    for (a, s), v in want.items():
        want_by_athlete[a].append(v)
    for a in want_by_athlete:
        g = sorted((r.n_points, r.runtime_sec, r.distance_mi) for r in got_by_athlete[a])
        w = sorted(want_by_athlete[a])
        for x, y in zip(g, w):
            assert x[0] == y[0] and x[1] == y[1] and math.isclose(x[2], y[2], rel_tol=1e-9, abs_tol=1e-9)


def test_route_simplify_stays_within_epsilon(spark, sf001):
    simple = tracks.route_simplify(spark, sf001, epsilon_m=5.0).toPandas()
    full = tracks.route_polyline(spark, sf001).where("lat IS NOT NULL AND lon IS NOT NULL").toPandas()
    for (a, d), g in full.groupby(["athlete_id", "track_date"]):
        g = g.sort_values("ts")
        kept = simple[(simple.athlete_id == a) & (simple.track_date == d)].sort_values("vertex")
        assert list(kept.vertex) == list(range(len(kept)))
        ts_all = list(g.ts)
        idx = [ts_all.index(t) for t in kept.ts]
        assert idx[0] == 0 and idx[-1] == len(ts_all) - 1 and idx == sorted(idx)
        lat, lon = g.lat.to_numpy(float), g.lon.to_numpy(float)
        for i, j in zip(idx[:-1], idx[1:]):
            for k in range(i + 1, j):
                c = math.cos(math.radians(lat[i]))
                ex = math.radians(((lon[j] - lon[i] + 180) % 360) - 180) * EARTH_MEAN_RADIUS_M * c
                ny = math.radians(lat[j] - lat[i]) * EARTH_MEAN_RADIUS_M
                px = math.radians(((lon[k] - lon[i] + 180) % 360) - 180) * EARTH_MEAN_RADIUS_M * c
                py = math.radians(lat[k] - lat[i]) * EARTH_MEAN_RADIUS_M
                seg = ex * ex + ny * ny
                t = 0.0 if seg == 0 else min(1.0, max(0.0, (px * ex + py * ny) / seg))
                assert math.hypot(px - t * ex, py - t * ny) <= 5.0


def test_route_groups_match_brute_force_components(spark, sf01):
    got = {(r.athlete_id, r.track_date): (r.group_id, r.group_size) for r in tracks.route_groups(spark, sf01).collect()}
    pts = P.merged_points(tables.fixes(spark, sf01), tables.zones(spark, sf01), ["athlete_id"])
    bounds = {(r.athlete_id, r.track_date): r for r in R.track_bounds(pts).collect()}
    dist = {(r.athlete_id, r.track_date): r.total_distance_mi for r in tracks.session_totals(spark, sf01).collect()}
    parent = {k: k for k in bounds}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    keys = sorted(bounds)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if a[0] != b[0]:
                continue
            ra, rb = bounds[a], bounds[b]
            if None in (ra.start_lat, rb.start_lat):
                continue
            ds = vincenty_inverse([ra.start_lat], [ra.start_lon], [rb.start_lat], [rb.start_lon])[0]
            de = vincenty_inverse([ra.end_lat], [ra.end_lon], [rb.end_lat], [rb.end_lon])[0]
            lo, hi = sorted([dist[a], dist[b]])
            if ds <= 200 and de <= 200 and hi <= 1.1 * lo:
                parent[find(a)] = find(b)
    comps = defaultdict(list)
    for k in keys:
        comps[find(k)].append(k)
    want = {}
    for members in comps.values():
        first = min(m[1] for m in members)
        for m in members:
            want[m] = (first, len(members))
    assert got == want


def test_mile_splits_match_brute_force(spark, sf001):
    pts = tracks.point_table(spark, sf001)
    cum = R.cumulative_distance(pts).toPandas()
    got = {(r.athlete_id, r.track_date, r.mile): (r.end_elapsed_sec, r.split_sec)
           for r in R.mile_splits(pts).collect()}
    want = {}
    for (a, d), g in cum.groupby(["athlete_id", "track_date"]):
        g = g.sort_values("ts")
        prev_end = 0
        total = g.distance_so_far_mi.max()
        for n in range(1, int(math.floor(total)) + 1):
            row = g[g.distance_so_far_mi >= n].iloc[0]
            want[(a, d, n)] = (int(row.elapsed_sec), int(row.elapsed_sec) - prev_end)
            prev_end = int(row.elapsed_sec)
    assert got == want


def test_approx_pace_quantiles_within_rank_bounds(spark, sf01):
    got = tracks.approx_pace_quantiles(spark, sf01).collect()
    rates = S.session_rates(tracks.track_totals(spark, sf01)).where("pace_min_per_mi IS NOT NULL").toPandas()
    rates["month"] = rates.track_date.map(lambda d: d.replace(day=1))
    for r in got:
        paces = np.sort(rates[rates.month == r.month].pace_min_per_mi.to_numpy())
        n = len(paces)
        assert r.n_tracks == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = np.nonzero(paces == v)[0] + 1
            assert len(ranks) and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_active_athletes_within_five_percent(spark, sf01):
    exact = tracks.track_dates(spark, sf01).toPandas()
    exact["month"] = exact.track_date.map(lambda d: d.replace(day=1))
    counts = exact.groupby("month").athlete_id.nunique().to_dict()
    tracks_per_month = exact.groupby("month").size().to_dict()
    for r in tracks.approx_active_athletes(spark, sf01).collect():
        assert abs(r.n_athletes_approx - counts[r.month]) <= 0.05 * counts[r.month]
        assert r.n_tracks == tracks_per_month[r.month]


@pytest.mark.parametrize("k", [1, 3])
def test_lifetime_windows_never_decrease(spark, sf001, k):
    rows = tracks.lifetime_totals(spark, sf001).collect()
    per = defaultdict(dict)
    for r in rows:
        per[r.athlete_id][r.window] = r
    order = ["week", "month", "year", "lifetime"][:k + 1]
    for windows in per.values():
        for a, b in zip(order[:-1], order[1:]):
            assert windows[a].n_tracks <= windows[b].n_tracks
            assert windows[a].distance_mi <= windows[b].distance_mi + 1e-9


def test_one_date_summary_equals_filtered_full_summary(spark, sf001):
    full = {(r.athlete_id, r.track_date): r.asDict() for r in tracks.session_summary_table(spark, sf001).collect()}
    for day in sorted({d for _, d in full})[:3]:
        one = tracks.session_summary_table(spark, sf001, date=day).collect()
        assert {(r.athlete_id, r.track_date) for r in one} == {k for k in full if k[1] == day}
        for r in one:
            want = full[(r.athlete_id, r.track_date)]
            for c, v in r.asDict().items():
                assert (v is None and want[c] is None) or v == want[c] or abs(v - want[c]) <= 1e-9 * max(1, abs(want[c]))


def test_one_date_filter_reaches_the_scan(spark, sf001):
    plan = tracks.session_summary_table(spark, sf001, date="2024-06-01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


def test_personal_bests_match_brute_force(spark, sf001):
    got = {(r.athlete_id, r.month): r for r in tracks.personal_bests(spark, sf001).collect()}
    pts = tracks.point_table(spark, sf001)
    totals = S.session_totals(pts).toPandas()
    splits = R.mile_splits(pts).toPandas()
    assert len(got) > 0
    for key in {(a, d.replace(day=1)) for a, d in zip(totals.athlete_id, totals.track_date)}:
        a, month = key
        t = totals[(totals.athlete_id == a) & totals.track_date.map(lambda d: d.replace(day=1) == month)]
        best = t.sort_values(["total_distance_mi", "track_date"], ascending=[False, True]).iloc[0]
        row = got.pop(key)
        assert row.n_tracks == len(t)
        assert (row.longest_track_date, row.longest_mi) == (best.track_date, best.total_distance_mi)
        sp = splits[(splits.athlete_id == a) & splits.track_date.map(lambda d: d.replace(day=1) == month)
                    & (splits.split_sec > 0)]
        if len(sp) == 0:
            assert row.fastest_mile_sec is None
        else:
            f = sp.sort_values(["split_sec", "track_date", "mile"]).iloc[0]
            assert (row.fastest_mile_sec, row.fastest_mile_track_date, row.fastest_mile_no) == (
                f.split_sec, f.track_date, f.mile)
    assert not got


def test_workout_summary_matches_brute_force(spark, sf001):
    got = {(r.athlete_id, r.session_start): r for r in tracks.session_summary_by_workout(spark, sf001).collect()}
    pts = P.merged_points(tables.fixes(spark, sf001), tables.zones(spark, sf001), ["athlete_id"]) \
        .select("athlete_id", "ts", "speed_mph", "elevation_ft").toPandas().sort_values(["athlete_id", "ts"])
    n = 0
    for athlete, g in pts.groupby("athlete_id"):
        t = g["ts"].to_numpy()
        secs = (t - t[0]).astype("timedelta64[s]").astype(np.int64)
        starts = [0] + [i for i in range(1, len(secs)) if secs[i] - secs[i - 1] > 1800] + [len(secs)]
        for lo, hi in zip(starts[:-1], starts[1:]):
            part = g.iloc[lo:hi]
            r = got.pop((athlete, part["ts"].iloc[0].to_pydatetime()))
            assert r.n_points == hi - lo and r.total_runtime_sec == int(secs[hi - 1] - secs[lo])
            for col, want in (("max_speed_mph", part.speed_mph.max()), ("max_elevation_ft", part.elevation_ft.max())):
                v = getattr(r, col)
                assert (v is None and np.isnan(want)) or math.isclose(v, want, rel_tol=1e-12)
            if r.avg_speed_mph is not None and r.pace_min_per_mi is not None:
                assert math.isclose(r.avg_speed_mph * r.pace_min_per_mi, 60.0, rel_tol=1e-9)
            n += 1
    assert n > 0 and not got
