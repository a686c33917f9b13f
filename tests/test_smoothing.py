"""Smoothed positions against a direct least-squares solution, and phases against an unpruned search."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import ts
from stridekit.functions.geodesy import vincenty_inverse
from stridekit.operators import smoothing
from stridekit.plans import training


def direct(seconds, values, noise, drift):
    """Normal equations of the penalised problem over a natural cubic spline's values."""
    n, h = len(seconds), np.diff(seconds)
    q, r = np.zeros((n, n - 2)), np.zeros((n - 2, n - 2))
    for j in range(n - 2):
        q[j:j + 3, j] = 1 / h[j], -1 / h[j] - 1 / h[j + 1], 1 / h[j + 1]
        r[j, j] = (h[j] + h[j + 1]) / 3
        if j:
            r[j, j - 1] = r[j - 1, j] = h[j] / 6
    weight = np.diag(1 / noise ** 2)
    return np.linalg.solve(weight + q @ np.linalg.solve(r, q.T) / drift, weight @ values)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 1800), st.floats(-3, 3), st.floats(1, 60)), min_size=3, max_size=40), st.floats(0.01, 5))
def test_equals_the_direct_solution(rows, drift):
    step, values, noise = map(np.array, zip(*rows, strict=True))
    seconds = np.cumsum(step).astype(float)
    got = smoothing.smooth_path(seconds, values + 1j * values[::-1], noise, drift)
    assert got.real == pytest.approx(direct(seconds, values, noise, drift), abs=1e-5)
    assert got.imag == pytest.approx(direct(seconds, values[::-1], noise, drift), abs=1e-5)


def test_noise_falls_and_straight_lines_stay(spark):
    start, random = ts("2024-03-01T10:00:00Z"), np.random.default_rng(3)
    rows, true = [], {}
    for i in range(600):
        lat, lon = 45 + 2.5e-5 * i, float(10 + 4e-5 * np.sin(i / 60) * 60)
        at = start + dt.timedelta(seconds=i)
        true[at] = lat, lon
        rows.append((1, at, float(lat + random.normal() * 5e-5), float(lon + random.normal() * 7e-5), 5.0))
        # An even line over the antimeridian.
        rows.append((2, at, 1e-5 * i, (179.998 + 1e-5 * i + 180) % 360 - 180, None if i % 3 else 12.0))
    rows += [(3, start, 1.0, 2.0, 0.1), (3, start + dt.timedelta(hours=1), 1.1, 2.0, None), (3, start + dt.timedelta(seconds=3601), 1.2, 2.1, None)]
    points = spark.createDataFrame(rows, "athlete_id long, ts timestamp, lat double, lon double, accuracy double")
    got = {(r.athlete_id, r.ts.replace(tzinfo=start.tzinfo)): (r.lat, r.lon) for r in smoothing.smooth_workouts(points.repartition(3)).collect()}
    assert len(got) == len(rows)

    def error(found):
        lat, lon = np.array([found[at] for at in true]).T
        true_lat, true_lon = np.array(list(true.values())).T
        return vincenty_inverse(lat, lon, true_lat, true_lon).mean()
    assert error({at: got[1, at] for at in true}) < 0.45 * error({r[1]: r[2:4] for r in rows if r[0] == 1})
    for athlete, at, lat, lon, _ in rows:
        if athlete > 1:
            assert got[athlete, at] == pytest.approx((lat, lon), abs=1e-9)


def unpruned(seconds, distance, penalty):
    best = [(0.0, 0, [])]
    for end in range(1, len(seconds) + 1):
        ways = []
        for at in range(end):
            t, d = seconds[at:end], distance[at:end]
            ways.append((best[at][0] + (t * (d / t - d.sum() / t.sum()) ** 2).sum() + penalty, best[at][1] + 1, [*best[at][2], at]))
        best.append(min(ways))
    return best[-1]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.sampled_from([0.0, 2.0, 6.0, 6.5, 9.0])), min_size=1, max_size=25), st.sampled_from([10.0, 100.0, 1000.0]))
def test_pruned_search_finds_the_cheapest_phases(rows, penalty):
    seconds = np.array([float(s) for s, _ in rows])
    distance = seconds * np.array([v for _, v in rows])
    found = smoothing.steady_phases(seconds, distance, penalty)
    cost = sum((seconds[a:b] * (distance[a:b] / seconds[a:b] - distance[a:b].sum() / seconds[a:b].sum()) ** 2).sum() + penalty
               for a, b in zip(found, [*found[1:], len(rows)], strict=True))
    least, phases, _ = unpruned(seconds, distance, penalty)
    assert cost == pytest.approx(least) and (len(found) == phases or cost < least + 1e-6)


def test_phases_of_a_long_workout():
    """Repeats of 300 steady segments, far longer than what is judged together, are found one by one."""
    speed = np.repeat([3.0, 9.0, 6.0, 9.0, 3.0], 300)
    assert smoothing.steady_phases(np.ones(1500), speed, 100.0) == [0, 300, 600, 900, 1200]


def test_phases_cover_each_workout(spark, sf001):
    smoothed = training.smooth_track_positions(spark, sf001)
    assert smoothed.count() == smoothed.select("athlete_id", "ts").distinct().count() > 0
    rows = sorted(map(tuple, training.pace_intervals(spark, sf001).collect()))
    assert rows
    for before, row in zip([None, *rows], rows, strict=False):
        athlete, session, phase, start, end, miles, mph = row
        assert start < end and miles >= 0 and mph >= 0
        if phase == 1:
            assert start == session
        else:
            assert before[:3] == (athlete, session, phase - 1) and before[4] == start
