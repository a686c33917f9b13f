"""Fastest efforts over race distances, and progress on repeated routes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MILES_PER_KM = 0.621371
RACES_KM = (1.0, 5.0, 10.0, 21.0975, 42.195)


def fastest_stretch(seconds: np.ndarray, miles: np.ndarray, distance_mi: float, max_step_mi: float) -> tuple[int, int] | None:
    """First and last point of the quickest stretch of at least ``distance_mi``; the earliest of equals.

    ``miles[i]`` is the segment from point i to the next. A stretch never crosses
    a segment longer than ``max_step_mi``.
    """
    best = None
    breaks = np.flatnonzero(miles[:-1] > max_step_mi) + 1
    for run in np.split(np.arange(len(seconds)), breaks):
        covered = np.concatenate([[0.0], np.cumsum(miles[run[:-1]])])
        ends = np.searchsorted(covered, covered + distance_mi)
        starts = np.flatnonzero(ends < len(run))
        if len(starts):
            took = seconds[run[ends[starts]]] - seconds[run[starts]]
            i = int(took.argmin())
            if best is None or took[i] < best[0]:
                best = int(took[i]), int(run[starts[i]]), int(run[ends[starts[i]]])
    return best and best[1:]


def best_efforts(points: DataFrame, distances_km: Sequence[float] = RACES_KM, max_step_mi: float = 0.3) -> DataFrame:
    """The fastest time over each distance within each track, with a mark on new records.

    ``points`` is a point table. A track is at most one row per second of a day,
    so each is searched as a whole.
    """
    def search(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("ts")
        seconds, miles = track["sec"].to_numpy(), track["distance_mi"].fillna(0.0).to_numpy()
        out = []
        for km in distances_km:
            if found := fastest_stretch(seconds, miles, km * MILES_PER_KM, max_step_mi):
                a, b = found
                out.append((track["athlete_id"].iloc[0], track["track_date"].iloc[0], km, track["ts"].iloc[a], track["ts"].iloc[b],
                            int(seconds[b] - seconds[a]), float(miles[a:b].sum())))
        return pd.DataFrame(out, columns=["athlete_id", "track_date", "distance_km", "start_ts", "end_ts", "effort_sec", "covered_mi"])

    efforts = points.select("athlete_id", "track_date", "ts", F.unix_seconds("ts").alias("sec"), "distance_mi").groupBy(
        "athlete_id", "track_date").applyInPandas(
        search, "athlete_id long, track_date date, distance_km double, start_ts timestamp, end_ts timestamp, effort_sec long, covered_mi double")
    earlier = Window.partitionBy("athlete_id", "distance_km").orderBy("track_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.min("effort_sec").over(earlier)
    return efforts.withColumn("is_record", before.isNull() | (F.col("effort_sec") < before))


def route_progress(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Each attempt at a repeated route with its change from the last attempt and the best so far.

    ``groups`` has ``group_id`` per track, ``totals`` the track's ``total_runtime_sec``.
    """
    order = Window.partitionBy("athlete_id", "route_id").orderBy("track_date")
    runtime = F.col("total_runtime_sec")
    return (
        groups.select("athlete_id", "track_date", F.col("group_id").alias("route_id"))
        .join(totals.select("athlete_id", "track_date", runtime), ["athlete_id", "track_date"])
        .select("athlete_id", "track_date", "route_id", F.row_number().over(order).alias("attempt"), runtime,
                (runtime - F.lag(runtime).over(order)).alias("change_sec"), F.min(runtime).over(order).alias("best_sec"))
    )
