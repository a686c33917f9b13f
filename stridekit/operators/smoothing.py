"""Positions freed of GPS noise, and the phases of steady pace that they show.

Noise adds distance and speed to every track. A workout is smoothed as a whole:
among all smooth paths, the one is taken that stays near the points in the
measure of their stated accuracy while it accelerates little. That is what a
Kalman filter with a backward pass gives for a runner whose velocity drifts, here
solved at once as the banded linear system of a smoothing spline.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stridekit.functions.geodesy import vincenty_inverse
from stridekit.functions.units import MILES_PER_METRE
from stridekit.operators.gap_sessions import assign_sessions
from stridekit.operators.points import DEFAULT_KEYS, Keys, merge_simultaneous_fixes
from stridekit.operators.quality import validate_fixes

#: Accuracy in metres taken for a point without one, and the least that is believed.
UNKNOWN_ACCURACY_M, BEST_ACCURACY_M = 50.0, 1.0
#: So many ends of phases are judged together.
BLOCK = 16


def smooth_path(seconds: np.ndarray, values: np.ndarray, noise: np.ndarray, drift: float) -> np.ndarray:
    """The function x at ``seconds`` that minimises sum(((x - values) / noise)^2) + integral(x''^2) / drift.

    ``seconds`` rise strictly. ``values`` may be complex: both parts are then
    smoothed on their own at the price of one. Takes time and memory in
    proportion to the number of points.
    """
    if len(seconds) < 3:
        return values
    step = np.diff(seconds)
    left, right = 1 / step[:-1], 1 / step[1:]
    middle, spread = -left - right, noise ** 2 / drift
    # The system of the second derivatives at the inner points: its diagonal and the two beside it.
    main = (step[:-1] + step[1:]) / 3 + left ** 2 * spread[:-2] + middle ** 2 * spread[1:-1] + right ** 2 * spread[2:]
    near = step[1:-1] / 6 + middle[:-1] * right[:-1] * spread[1:-2] + right[:-1] * middle[1:] * spread[2:-1]
    far = right[:-2] * left[2:] * spread[2:-2]
    slopes = np.diff(values - values[0]) / step
    near, far = (np.pad(beside, (0, len(main) - len(beside))) for beside in (near, far))
    bends = _solve_banded(main.tolist(), near.tolist(), far.tolist(), np.diff(slopes).tolist())
    pull = np.zeros(len(values), dtype=values.dtype)
    pull[:-2] += left * bends
    pull[1:-1] += middle * bends
    pull[2:] += right * bends
    return values - spread * pull


def _solve_banded(main: list[float], near: list[float], far: list[float], right: list[complex]) -> np.ndarray:
    """Solve a symmetric positive definite system with two diagonals on each side (LDL' factors)."""
    ratios, skips, pivots, held = [], [], [], []
    r1 = s1 = s2 = d1 = d2 = 0.0  # factors of the last row and the one before
    y1 = y2 = 0.0
    for a, b, c, y in zip(main, near, far, right, strict=True):
        d = a - r1 * r1 * d1 - s2 * s2 * d2
        y = y - r1 * y1 - s2 * y2
        r = (b - s1 * r1 * d1) / d
        ratios.append(r)
        skips.append(c / d)
        pivots.append(d)
        held.append(y)
        s2, s1, r1, d2, d1, y2, y1 = s1, c / d, r, d1, d, y1, y
    out, x1, x2 = [], 0.0, 0.0
    for r, s, d, y in zip(reversed(ratios), reversed(skips), reversed(pivots), reversed(held), strict=True):
        x1, x2 = y / d - r * x1 - s * x2, x1
        out.append(x1)
    return np.array(out[::-1])


def short_way(lon: np.ndarray) -> np.ndarray:
    """Longitudes without jumps of more than half a turn, so beyond 180 degrees where a path crosses it."""
    turns = np.cumsum(np.round(np.diff(lon) / 360.0))
    return lon - 360.0 * np.concatenate([[0.0], turns])


def smooth_workouts(points: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 1800, drift: float = 0.5) -> DataFrame:
    """Every point at its smoothed position, workout by workout: keys, session_start, ts, lat, lon.

    ``points`` (keys, ts, lat, lon, accuracy) all have a position. Workouts end at
    gaps of more than ``gap_sec``. A larger ``drift`` (m^2/s^3) lets the runner
    change speed and direction faster. Tasks hold one workout at a time, which is
    bounded by how long somebody moves without a pause.
    """
    keys = list(keys)
    parts = assign_sessions(points, keys, gap_sec).select(*keys, "session_start", "ts", "lat", "lon", "accuracy")

    def smooth(workout: pa.Table) -> pa.Table:
        workout = workout.sort_by("ts")
        accuracy = workout["accuracy"].to_numpy()
        noise = np.maximum(np.where(np.isnan(accuracy), UNKNOWN_ACCURACY_M, accuracy), BEST_ACCURACY_M)
        path = smooth_path(_elapsed(workout["ts"]), workout["lat"].to_numpy() + 1j * short_way(workout["lon"].to_numpy()), noise, drift)
        lon = (path.imag + 180.0) % 360.0 - 180.0
        # Where nothing was moved over 180 degrees, the value stays free of the wrap's rounding.
        moved = {"lat": path.real, "lon": np.where(np.abs(path.imag) < 180.0, path.imag, lon)}
        kept = workout.drop_columns("accuracy")
        return pa.table([pa.array(moved[c], from_pandas=True) if c in moved else kept[c] for c in kept.column_names], kept.column_names)

    return parts.groupBy(*keys, "session_start").applyInArrow(smooth, parts.drop("accuracy").schema)


def _elapsed(ts: pa.ChunkedArray) -> np.ndarray:
    """Seconds since the first of the instants."""
    micros = ts.cast(pa.int64()).to_numpy()
    return (micros - micros[0]) / 1e6


def steady_phases(seconds: np.ndarray, distance: np.ndarray, penalty: float) -> list[int]:
    """Where to divide segments into phases of steady speed: the first segment of each phase.

    Minimises the sum of seconds x (speed - speed of the phase)^2 plus ``penalty``
    for each phase. Dynamic programming over the last phase's start; a start is
    given up once it can't lead to the best division any more, which keeps the
    result exact. Ends are taken in blocks: what phases from earlier starts cost is
    worked out for a whole block at once.
    """
    time = np.concatenate([[0.0], np.cumsum(seconds)])
    way = np.concatenate([[0.0], np.cumsum(distance)])
    uneven = np.concatenate([[0.0], np.cumsum(distance ** 2 / seconds)])

    def spread(ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Unevenness of the phase from each start (column) to each end (row)."""
        to = ends[:, None]
        return np.maximum(uneven[to] - uneven[starts] - (way[to] - way[starts]) ** 2 / (time[to] - time[starts]), 0.0)

    def limit(cost):
        """Costs up to this one count as equal."""
        return cost + 1e-9 * (1.0 + abs(cost))

    best, phases, came = np.zeros(len(time)), np.zeros(len(time), dtype=np.int64), np.zeros(len(time), dtype=np.int64)
    best[0] = -penalty
    starts = np.zeros(1, dtype=np.int64)
    for first in range(1, len(time), BLOCK):
        ends = np.arange(first, min(first + BLOCK, len(time)))
        cost = best[starts] + spread(ends, starts)
        lowest = cost.min(axis=1)
        near = cost <= limit(lowest)[:, None]
        alone, nearest = (np.count_nonzero(near, axis=1) == 1).tolist(), starts[near.argmax(axis=1)].tolist()
        with np.errstate(divide="ignore", invalid="ignore"):  # only phases that end after their start are read
            inner = spread(ends, ends).tolist()
        fresh: list[float] = []
        for k, outside in enumerate(lowest.tolist()):
            inside = [b + s for b, s in zip(fresh, inner[k])]
            least = min(outside, *inside) if inside else outside
            most, ties = limit(least), []
            if outside <= most:
                if alone[k]:
                    ties.append(nearest[k])
                else:
                    equal = starts[cost[k] <= most]
                    ties.append(int(equal[phases[equal].argmin()]))
            ties += [first + j for j, c in enumerate(inside) if c <= most]
            came[first + k] = start = min(ties, key=phases.__getitem__) if len(ties) > 1 else ties[0]
            phases[first + k] = phases[start] + 1
            fresh.append(least + penalty)
        best[ends] = fresh
        starts = np.concatenate([starts[(cost <= best[ends][:, None]).all(axis=0)], ends])
    found, at = [], len(time) - 1
    while at:
        at = int(came[at])
        found.append(at)
    return found[::-1]


def pace_intervals(smoothed: DataFrame, keys: Keys = DEFAULT_KEYS, penalty: float = 1000.0) -> DataFrame:
    """Each workout's phases of steady pace, from the points of :func:`smooth_workouts`.

    ``penalty`` (mph^2 s) is what a further phase must gain. Columns: keys,
    session_start, phase (from 1), start_ts, end_ts, distance_mi, speed_mph. Workouts of
    one point have no phase.
    """
    keys = list(keys)
    schema = T.StructType([*[smoothed.schema[k] for k in keys], *T.StructType.fromDDL(
        "session_start timestamp, phase int, start_ts timestamp, end_ts timestamp, distance_mi double, speed_mph double")])

    def divide(workout: pa.Table) -> pa.Table:
        workout = workout.sort_by("ts")
        lat, lon = workout["lat"].to_numpy(), workout["lon"].to_numpy()
        miles = np.nan_to_num(vincenty_inverse(lat[:-1], lon[:-1], lat[1:], lon[1:])) * MILES_PER_METRE
        seconds = np.diff(_elapsed(workout["ts"]))
        first = steady_phases(seconds, miles * 3600.0, penalty) if len(seconds) else []  # mph x s
        last = [*first[1:], len(seconds)] if first else []
        way = np.array([miles[a:b].sum() for a, b in zip(first, last, strict=True)])
        hours = np.array([seconds[a:b].sum() / 3600.0 for a, b in zip(first, last, strict=True)])
        found = {"phase": pa.array(range(1, len(first) + 1), pa.int32()), "start_ts": workout["ts"].take(pa.array(first, pa.int64())),
                 "end_ts": workout["ts"].take(pa.array(last, pa.int64())), "distance_mi": way, "speed_mph": way / hours}
        shared = workout.select([*keys, "session_start"]).take(pa.array([0] * len(first), pa.int64()))
        return pa.table([found[c] if c in found else shared[c] for c in schema.names], schema.names)

    return smoothed.groupBy(*keys, "session_start").applyInArrow(divide, schema)


def valid_points(fixes: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per-second points (keys, ts, lat, lon, accuracy) over the fixes that pass the sanity rules."""
    return merge_simultaneous_fixes(validate_fixes(fixes)[0], keys, measures=["lat", "lon", "accuracy"]).drop("n_fixes")
