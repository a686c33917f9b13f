"""Point-level reports: routes, profiles, clocks, splits, gaps and jumps.

Each one is a select or a window over the point table partitioned by track,
so every window partition is bounded by one track (at most one point per
second of a day).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.formatting import clock_mmss, printf_fixed
from stridekit.functions.timefn import round_to_seconds, seconds_between
from stridekit.operators.points import DEFAULT_KEYS, Keys, track_keys, track_window, whole_track
from stridekit.operators.sessions import filter_by_date


def newest_first(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Points sorted newest first within each athlete, for display."""
    return points.orderBy(*keys, F.col("ts").desc())


def track_clock(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Points with ``runtime_sec`` and ``runtime_min``: time remaining to the track's last point."""
    t = track_keys(keys)
    return points.select(*t, "ts").withColumn(
        "runtime_sec", seconds_between(F.max("ts").over(whole_track(keys)), F.col("ts"))
    ).withColumn("runtime_min", F.col("runtime_sec") / F.lit(60.0))


def smooth_profile(points: DataFrame, keys: Keys = DEFAULT_KEYS, seconds: int = 30,
                   skip_nulls: bool = False) -> DataFrame:
    """Add ``bucket``, ``elevation_30s`` and ``speed_30s``: per-bucket means given to every point.

    Buckets are ``ts`` rounded to the nearest ``seconds``; means are
    unweighted and NULL when any point of the bucket is NULL (the last point
    of a track has no speed, so its bucket's speed is NULL).
    """
    t = track_keys(keys)
    pts = points.withColumn("bucket", round_to_seconds(F.col("ts"), seconds))
    wb = Window.partitionBy(*t, "bucket")

    def bucket_mean(c):
        if skip_nulls:
            return F.avg(c).over(wb)
        return F.when(F.count(c).over(wb) == F.count(F.lit(1)).over(wb), F.avg(c).over(wb))

    return pts.withColumns({
        "elevation_30s": bucket_mean("elevation_ft"),
        "speed_30s": bucket_mean("calc_speed_mph"),
    })


def profile_series(points: DataFrame, keys: Keys = DEFAULT_KEYS, date=None, seconds: int = 30) -> DataFrame:
    """Data of the elevation and speed chart: each point's runtime clock and smoothed values."""
    pts = smooth_profile(filter_by_date(points, date), keys, seconds)
    return pts.select(*track_keys(keys), "ts", "runtime_min", "elevation_30s", "speed_30s")


def route_polyline(points: DataFrame, keys: Keys = DEFAULT_KEYS, date=None) -> DataFrame:
    """Vertices of each track's route, newest first: ``vertex`` 0 is the latest point."""
    w = Window.partitionBy(*track_keys(keys)).orderBy(F.col("ts").desc())
    return (
        filter_by_date(points, date)
        .withColumn("vertex", (F.row_number().over(w) - 1).cast("int"))
        .select(*track_keys(keys), "vertex", "ts", "lon", "lat")
    )


def cumulative_distance(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per point: seconds since the track's first point and miles covered before it.

    A segment belongs to its starting point, so the distance so far sums the
    segments of all earlier points; it is 0 at the first point and equals the
    track total at the last.
    """
    w = track_window(keys)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return points.select(
        *track_keys(keys), "ts",
        seconds_between(F.col("ts"), F.min("ts").over(whole_track(keys))).alias("elapsed_sec"),
        F.coalesce(F.sum("distance_mi").over(before), F.lit(0.0)).alias("distance_so_far_mi"),
    )


def mile_splits(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Time of each whole mile: the earliest point whose distance so far reaches it.

    A point that passes several miles at once ends each of them; the later
    ones get a split of 0 s.
    """
    t = track_keys(keys)
    cum = cumulative_distance(points, keys)
    w = track_window(keys)
    crossed = (
        cum.withColumn("_miles", F.floor("distance_so_far_mi").cast("int"))
        .withColumn("_before", F.coalesce(F.lag("_miles").over(w), F.lit(0)))
        .where(F.col("_miles") > F.col("_before"))
    )
    ends = crossed.select(*t, F.explode(F.sequence(F.col("_before") + 1, F.col("_miles"))).alias("mile"),
                          F.col("ts").alias("end_ts"), F.col("elapsed_sec").alias("end_elapsed_sec"))
    wm = Window.partitionBy(*t).orderBy("mile")
    return ends.withColumn(
        "split_sec", F.col("end_elapsed_sec") - F.lag("end_elapsed_sec", 1, 0).over(wm)
    ).select(*t, "mile", "end_ts", "end_elapsed_sec", "split_sec")


def recording_gaps(points: DataFrame, keys: Keys = DEFAULT_KEYS, min_gap_sec: int = 60) -> DataFrame:
    """Segments longer than ``min_gap_sec``: pauses and gaps between recordings of a day."""
    return points.where(F.col("segment_sec") > F.lit(min_gap_sec)).select(
        *track_keys(keys), F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end"),
        F.col("segment_sec").alias("gap_sec"), "distance_mi")


def gps_jump_segments(points: DataFrame, keys: Keys = DEFAULT_KEYS, max_mph: float = 30.0) -> DataFrame:
    """Segments whose computed speed exceeds ``max_mph``: implausible position jumps."""
    return points.where(F.col("calc_speed_mph") > F.lit(float(max_mph))).select(
        *track_keys(keys), "ts", "next_ts", "distance_mi", "calc_speed_mph")


def speed_agreement(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per track: how far device speed departs from the speed computed from positions."""
    both = F.col("speed_mph").isNotNull() & F.col("calc_speed_mph").isNotNull()
    diff = F.when(both, F.col("speed_mph") - F.col("calc_speed_mph"))
    return points.groupBy(*track_keys(keys)).agg(
        F.count(diff).alias("n_pairs"), F.avg(diff).alias("mean_diff_mph"),
        F.avg(F.abs(diff)).alias("mean_abs_diff_mph"))


def track_bounds(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Map viewport per track: bounding box plus start and end positions.

    Only points with both coordinates count. ``min_by``/``max_by`` on plain
    doubles keep hash aggregation (``ts`` is unique within a track).
    """
    positioned = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    lat = F.when(positioned, F.col("lat"))
    lon = F.when(positioned, F.col("lon"))
    order = F.when(positioned, F.col("ts"))
    return points.groupBy(*track_keys(keys)).agg(
        F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
        F.min_by(lat, order).alias("start_lat"), F.min_by(lon, order).alias("start_lon"),
        F.max_by(lat, order).alias("end_lat"), F.max_by(lon, order).alias("end_lon"))


def session_report(summary: DataFrame, keys: Keys = DEFAULT_KEYS, hours: bool = False) -> DataFrame:
    """The six displayed statistics of each track as strings.

    Miles with 2 decimals, average mph with 1, maximum and gain feet with 0
    (C printf rounding of the exact binary value), runtime and pace as
    ``MM:SS`` with hours dropped unless ``hours=True``. NULL gives NULL.
    """
    return summary.select(
        *track_keys(keys),
        printf_fixed(F.col("total_distance_mi"), 2).alias("distance"),
        printf_fixed(F.col("avg_speed_mph"), 1).alias("avg_speed"),
        printf_fixed(F.col("max_elevation_ft"), 0).alias("max_elevation"),
        clock_mmss(F.col("total_runtime_sec"), hours).alias("runtime"),
        clock_mmss(F.col("pace_sec"), hours).alias("pace"),
        printf_fixed(F.col("vertical_gain_ft"), 0).alias("gain"),
    )


