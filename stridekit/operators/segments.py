"""Segment operators on a per-second point table, one step at a time.

:func:`stridekit.operators.points.build_point_table` fuses these into one
sorted window pass; they are also usable on their own with
``DataFrame.transform``. A segment joins a point to the next one in time
within its track and, by default, belongs to its starting point
(``attach="end"`` gives it to its end point instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.functions.geodesy import vincenty_distance_m
from stridekit.functions.timefn import seconds_between
from stridekit.functions.units import MILES_PER_METRE
from stridekit.operators.points import DEFAULT_KEYS, Keys, track_window, whole_track


def _neighbour(c: str, keys: Keys, attach: str):
    w = track_window(keys)
    if attach == "start":
        return F.lead(c).over(w)
    if attach == "end":
        return F.lag(c).over(w)
    raise ValueError("attach must be 'start' or 'end'")


def adjacent_position(points: DataFrame, keys: Keys = DEFAULT_KEYS, attach: str = "start") -> DataFrame:
    """Add ``next_lat``/``next_lon`` (the next point; ``attach="end"``: the previous one)."""
    return points.withColumns({"next_lat": _neighbour("lat", keys, attach),
                               "next_lon": _neighbour("lon", keys, attach),
                               "next_ts": _neighbour("ts", keys, attach)})


def segment_distance(points: DataFrame, keys: Keys = DEFAULT_KEYS, attach: str = "start") -> DataFrame:
    """Add ``distance_m`` and ``distance_mi`` of each segment (WGS-84 Vincenty)."""
    pts = points if "next_lat" in points.columns else adjacent_position(points, keys, attach)
    d = vincenty_distance_m(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"))
    return pts.withColumn("distance_m", F.when(F.col("next_ts").isNotNull(), d)) \
        .withColumn("distance_mi", F.col("distance_m") * F.lit(MILES_PER_METRE))


def segment_duration(points: DataFrame, keys: Keys = DEFAULT_KEYS, attach: str = "start") -> DataFrame:
    """Add ``segment_sec`` and ``segment_hours``: the time between the two points of a segment."""
    pts = points if "next_ts" in points.columns else adjacent_position(points, keys, attach)
    sec = F.abs(seconds_between(F.col("next_ts"), F.col("ts")))
    return pts.withColumns({"segment_sec": sec, "segment_hours": sec / F.lit(3600.0)})


def segment_speed(points: DataFrame, keys: Keys = DEFAULT_KEYS, attach: str = "start") -> DataFrame:
    """Add ``calc_speed_mph``: segment miles over segment hours (NULL without a distance)."""
    pts = points
    if "distance_mi" not in pts.columns:
        pts = segment_distance(pts, keys, attach)
    if "segment_hours" not in pts.columns:
        pts = segment_duration(pts, keys, attach)
    return pts.withColumn("calc_speed_mph", F.try_divide(F.col("distance_mi"), F.col("segment_hours")))


def track_clock(points: DataFrame, keys: Keys = DEFAULT_KEYS, origin: str = "end") -> DataFrame:
    """Add ``runtime_sec``/``runtime_min``.

    ``origin="end"`` (the classic runtime clock) counts the time remaining to the
    track's last point; ``origin="start"`` counts the time since its first.
    """
    wt = whole_track(keys)
    if origin == "end":
        sec = seconds_between(F.max("ts").over(wt), F.col("ts"))
    elif origin == "start":
        sec = seconds_between(F.col("ts"), F.min("ts").over(wt))
    else:
        raise ValueError("origin must be 'end' or 'start'")
    return points.withColumn("runtime_sec", sec).withColumn("runtime_min", F.col("runtime_sec") / F.lit(60.0))


