"""Workouts split by recording gaps instead of calendar days.

An athlete's points are ordered by time; a new session starts at the first
point and after every gap longer than ``gap_sec``. Sessions may cross
midnight and span days, so an athlete-wide ordered window would put all of a
very active athlete's points in one task. Instead, points are windowed per
``(athlete, UTC day)``, and the day boundaries are stitched with a small
per-day table (one row per athlete and day) whose per-athlete window is
bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.geodesy import vincenty_distance_m
from stridekit.functions.timefn import local_date, local_wall_clock, seconds_between
from stridekit.functions.units import MILES_PER_METRE
from stridekit.operators.points import DEFAULT_KEYS, Keys
from stridekit.operators.sessions import _rates
from stridekit.operators.zones import assign_zones

SECONDS_PER_DAY = 86400


def _day(ts) -> F.Column:
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("long")


def assign_sessions(points: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 1800) -> DataFrame:
    """Add ``session_start``, the start of the gap-separated session holding each point, and the next point.

    Points exactly ``gap_sec`` apart stay together. ``next_ts``, ``next_lat``
    and ``next_lon`` run over each athlete's whole history. Windows see one
    (athlete, UTC day) at a time; what a day needs of the others - the session
    it continues and the first point after it - comes from one per-day table.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "_day").orderBy("ts")
    after_gap = seconds_between(F.col("ts"), F.lag("ts").over(w)) > F.lit(gap_sec)
    pts = points.withColumn("_day", _day(F.col("ts"))).withColumn("_start", F.when(after_gap, F.col("ts")))

    days = pts.groupBy(*keys, "_day").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"), F.max("_start").alias("_last_start"),
        F.min_by("lat", "ts").alias("_first_lat"), F.min_by("lon", "ts").alias("_first_lon"))
    wd = Window.partitionBy(*keys).orderBy("_day")
    before_ts = F.lag("_last_ts").over(wd)
    opens = before_ts.isNull() | (seconds_between(F.col("_first_ts"), before_ts) > F.lit(gap_sec))
    days = days.withColumn("_opening", F.when(opens, F.col("_first_ts")))
    earlier = F.max(F.coalesce("_last_start", "_opening")).over(wd.rowsBetween(Window.unboundedPreceding, -1))
    edges = days.select(
        *keys, "_day",
        F.coalesce("_opening", earlier).alias("_day_start"),
        F.lead("_first_ts").over(wd).alias("_after_ts"),
        F.lead("_first_lat").over(wd).alias("_after_lat"),
        F.lead("_first_lon").over(wd).alias("_after_lon"))

    last_of_day = F.col("next_ts").isNull()
    return (
        pts.withColumns({
            "_start": F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "next_ts": F.lead("ts").over(w),
            "next_lat": F.lead("lat").over(w),
            "next_lon": F.lead("lon").over(w),
        })
        .join(edges, [*keys, "_day"], "left")
        .withColumns({
            "session_start": F.coalesce("_start", "_day_start"),
            "next_lat": F.when(last_of_day, F.col("_after_lat")).otherwise(F.col("next_lat")),
            "next_lon": F.when(last_of_day, F.col("_after_lon")).otherwise(F.col("next_lon")),
            "next_ts": F.coalesce("next_ts", "_after_ts"),
        })
        .drop("_day", "_start", "_day_start", "_after_ts", "_after_lat", "_after_lon")
    )


def split_sessions_by_gap(points: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 1800) -> DataFrame:
    """One row per gap-separated session.

    ``points`` are per-second points with ``tz`` (the athlete's zone). Columns:
    keys, session_start, session_end, start_date (local date of the start),
    n_points, runtime_sec, distance_mi (segments inside the session, 0 if none),
    plus first_lat / first_lon (earliest positioned point) and tz.
    """
    keys = list(keys)
    sess = assign_sessions(points, keys, gap_sec)
    inside = F.col("next_ts").isNotNull() & (seconds_between(F.col("next_ts"), F.col("ts")) <= F.lit(gap_sec))
    sess = sess.withColumn(
        "_seg_mi",
        F.when(inside, vincenty_distance_m(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"))
               * F.lit(MILES_PER_METRE)))
    positioned = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    order = F.when(positioned, F.col("ts"))
    agg = sess.groupBy(*keys, "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("_seg_mi"), F.lit(0.0)).alias("distance_mi"),
        F.min_by(F.when(positioned, F.col("lat")), order).alias("first_lat"),
        F.min_by(F.when(positioned, F.col("lon")), order).alias("first_lon"),
        F.max("tz").alias("tz"),
        *[F.max(c).alias(f"max_{c}") for c in ("speed_mph", "elevation_ft") if c in points.columns])
    return agg.select(
        *keys, "session_start", "session_end",
        local_date(F.col("session_start"), F.col("tz")).alias("start_date"),
        "n_points", seconds_between(F.col("session_end"), F.col("session_start")).alias("runtime_sec"),
        "distance_mi", "first_lat", "first_lon", "tz",
        *[f"max_{c}" for c in ("speed_mph", "elevation_ft") if c in points.columns])


def workout_ends(points: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 1800) -> DataFrame:
    """Distinct positions (keys, lat, lon) at which gap-separated workouts start or end.

    Points without both coordinates are passed over.
    """
    keys = list(keys)
    place = F.struct("lat", "lon")
    ends = (
        assign_sessions(points.select(*keys, "ts", "lat", "lon"), keys, gap_sec)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(*keys, "session_start").agg(F.min_by(place, "ts").alias("_first"), F.max_by(place, "ts").alias("_last"))
    )
    return ends.select(*keys, F.explode(F.array("_first", "_last")).alias("_end")).select(*keys, "_end.lat", "_end.lon").distinct()


def workout_summary(points: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 1800) -> DataFrame:
    """The session statistics per gap-separated workout instead of per calendar day.

    Distance and runtime as in :func:`split_sessions_by_gap` (gaps between
    workouts count toward neither), average speed and pace as their ratios,
    and the unsmoothed peaks of device speed and elevation.
    """
    keys = list(keys)
    w = split_sessions_by_gap(points, keys, gap_sec)
    return w.select(
        *keys, "session_start", "session_end", "start_date", "n_points",
        F.col("distance_mi").alias("total_distance_mi"), F.col("runtime_sec").alias("total_runtime_sec"),
        *_rates(F.col("distance_mi"), F.col("runtime_sec")).values(),
        F.col("max_speed_mph"), F.col("max_elevation_ft"))


def per_session_timezone(sessions: DataFrame, zones: DataFrame, keys: Keys = DEFAULT_KEYS,
                         default_tz: str = "UTC") -> DataFrame:
    """Each session's own zone (from its earliest positioned point) and local start.

    ``sessions`` comes from :func:`split_sessions_by_gap` (its ``tz`` is the
    athlete's zone). ``moved`` is true when the session's zone differs.
    """
    keys = list(keys)
    located = assign_zones(
        sessions.select(*keys, "session_start", "first_lat", "first_lon", F.col("tz").alias("home_tz")),
        zones, default_tz, lat="first_lat", lon="first_lon")
    local = local_wall_clock(F.col("session_start"), F.col("tz"))
    return located.select(
        *keys, "session_start", "tz", local.alias("local_start"), local.cast("date").alias("local_date"),
        (F.col("tz") != F.col("home_tz")).alias("moved"))
