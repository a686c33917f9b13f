"""Jobs over the point table: points, segments, sessions, calendars, reports, rollups.

Every job takes the Spark session and the folder holding the stored tables
(``gps_fixes.parquet``, ``zone_shapes.parquet``, ...) and returns a lazy
DataFrame, except where a job's purpose is to write a table, in which case it
writes under the session's checkpoint folder and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators import calendar as C
from stridekit.operators import efforts as E
from stridekit.operators import gap_sessions as G
from stridekit.operators import points as P
from stridekit.operators import reports as R
from stridekit.operators import rollups as U
from stridekit.operators import routes as W
from stridekit.operators import sessions as S
from stridekit.operators import zones as Z
from stridekit.functions.timefn import local_date, round_to_seconds
from stridekit.session import work_path
from stridekit.sources import tables

KEYS = ["athlete_id"]


# ----------------------------------------------------------------- inputs

def point_table(spark: SparkSession, data_dir: str, default_tz: str = "UTC", exact: bool = False,
                skip_nulls: bool = False, extra=(), date=None, only_tracks: DataFrame | None = None) -> DataFrame:
    """The enriched point table built from the stored fixes and zone shapes (lazy).

    With ``date``, only that local date's tracks are measured; with
    ``only_tracks`` (athlete_id, track_date), only those tracks.
    """
    return P.build_point_table(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS,
                               default_tz, exact, skip_nulls, extra=list(extra), date=date,
                               only_tracks=only_tracks)


def track_dates(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """One row per track (athlete, local date) with ``track_id`` and ``n_points``.

    Needs only the distinct rounded seconds of each athlete and its zone -
    no merge of measurements, no window over points, no distances.
    """
    fixes = tables.fixes(spark, data_dir)
    zone = Z.athlete_zone(fixes, tables.zones(spark, data_dir), default_tz, KEYS).select(*KEYS, "tz")
    seconds = fixes.select(*KEYS, round_to_seconds(F.col("time")).alias("ts")).distinct()
    dated = seconds.join(zone, KEYS, "left").withColumn(
        "track_date", local_date(F.col("ts"), F.coalesce(F.col("tz"), F.lit(default_tz))))
    return P.track_table(dated, KEYS).select(*KEYS, "track_date", "track_id", "n_points")


def track_totals(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Per-track totals (distance, runtime, point count) from the point table."""
    return S.session_totals(point_table(spark, data_dir, default_tz), KEYS)


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` partitioned by ``partition_by`` under the checkpoint folder and read it back.

    The rebalance hint shuffles rows by the partition columns and lets
    adaptive execution split large partition values and merge small ones, so
    each folder gets a few right-sized files instead of one per writing task.
    """
    path = work_path(spark, name)
    df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def written_zones(fixes: DataFrame, zones: DataFrame, default_tz: str = "UTC") -> DataFrame:
    """Each athlete's zone (athlete_id, tz) as a written table.

    Its size is known before the fixes are joined to it, so they need no shuffle for that unless it is large.
    """
    zone = Z.athlete_zone(fixes, zones, default_tz, KEYS).select(*KEYS, "tz")
    return write_table(zone, fixes.sparkSession, "athlete_zones", [])


# ----------------------------------------------------------------- fix level

def fix_zones(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Time zone of every fix by a spatial join to the zone shapes."""
    return Z.fix_zones(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), default_tz)


def athlete_zone(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """One zone per athlete from its earliest positioned fix."""
    return Z.athlete_zone(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), default_tz, KEYS)


def localize_time(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Every fix with its athlete's zone, local wall time and local date."""
    fixes = tables.fixes(spark, data_dir)
    zone = Z.athlete_zone(fixes, tables.zones(spark, data_dir), default_tz, KEYS).select(*KEYS, "tz")
    rows = fixes.select(*KEYS, "source_file", "time").join(zone, KEYS, "left")
    rows = rows.withColumn("tz", F.coalesce("tz", F.lit(default_tz)))
    return P.localize_time(rows).select(*KEYS, "source_file", "time", "tz", "local_time", "local_date")


def round_time(spark: SparkSession, data_dir: str, seconds: int = 1) -> DataFrame:
    """Every fix time snapped to the nearest multiple of ``seconds``, halves up."""
    if seconds not in (1, 15, 30):
        raise ValueError("seconds must be 1, 15 or 30")
    return P.round_time(tables.fixes(spark, data_dir).select(*KEYS, "source_file", "time"), seconds)


def convert_units(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Every fix's elevation, speed and accuracy in feet and mph."""
    fixes = tables.fixes(spark, data_dir).select(*KEYS, "source_file", "time", "elevation", "speed", "accuracy")
    return P.convert_fix_units(fixes, exact).select(
        *KEYS, "source_file", "time", "elevation_ft", "speed_mph", "accuracy_ft")


def merge_simultaneous_fixes(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    """One point per athlete and rounded second holding the mean of each measurement."""
    return P.merge_simultaneous_fixes(tables.fixes(spark, data_dir), KEYS, skip_nulls=skip_nulls)


# ----------------------------------------------------------------- points and segments

def build_point_table(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Write the enriched point table partitioned by ``track_date`` and return it."""
    return write_table(point_table(spark, data_dir, default_tz), spark, "points", ["track_date"])


def assign_track_ids(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Each athlete's tracks numbered from the oldest local date, with point counts."""
    return track_dates(spark, data_dir, default_tz)


def track_clock(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Time remaining to the end of the track at every point."""
    return point_table(spark, data_dir, default_tz).select(
        *KEYS, "track_date", "ts", "runtime_sec", "runtime_min")


def segment_distance(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """WGS-84 length of every segment between consecutive points of a track."""
    pts = point_table(spark, data_dir, default_tz, extra=["next_ts", "distance_m"])
    return pts.where(F.col("next_ts").isNotNull()).select(
        *KEYS, "track_date", "ts", "lat", "lon", "next_lat", "next_lon", "distance_m", "distance_mi")


def segment_speed(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Duration and computed speed of every segment."""
    pts = point_table(spark, data_dir, default_tz, extra=["next_ts", "segment_sec"])
    return pts.where(F.col("next_ts").isNotNull()).select(
        *KEYS, "track_date", "ts", "segment_sec", "segment_hours", "distance_mi", "calc_speed_mph")


def elevation_change(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Each point's elevation minus the next point's (downhill positive)."""
    pts = P.sequenced_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return S.elevation_change(pts, KEYS).select(*KEYS, "track_date", "ts", "elevation_ft", "elevation_change")


def smooth_profile(spark: SparkSession, data_dir: str, seconds: int = 30, default_tz: str = "UTC") -> DataFrame:
    """Per point, the mean elevation and computed speed of its ``seconds`` bucket."""
    pts = R.smooth_profile(point_table(spark, data_dir, default_tz), KEYS, seconds)
    return pts.select(*KEYS, "track_date", "ts", "bucket", "elevation_30s", "speed_30s")


def cumulative_distance(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Elapsed time and distance covered so far at every point."""
    return R.cumulative_distance(point_table(spark, data_dir, default_tz), KEYS)


def mile_splits(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Time taken for each whole mile of each track."""
    return R.mile_splits(point_table(spark, data_dir, default_tz), KEYS)


def recording_gaps(spark: SparkSession, data_dir: str, min_gap_sec: int = 60, default_tz: str = "UTC") -> DataFrame:
    """Segments longer than ``min_gap_sec``: pauses and gaps between recordings."""
    pts = point_table(spark, data_dir, default_tz, extra=["next_ts", "segment_sec"])
    return R.recording_gaps(pts, KEYS, min_gap_sec)


def gps_jump_segments(spark: SparkSession, data_dir: str, max_mph: float = 30.0, default_tz: str = "UTC") -> DataFrame:
    """Segments with a physically implausible computed speed."""
    pts = point_table(spark, data_dir, default_tz, extra=["next_ts"])
    return R.gps_jump_segments(pts, KEYS, max_mph)


def speed_agreement(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Per track, device speed against speed computed from positions."""
    return R.speed_agreement(point_table(spark, data_dir, default_tz), KEYS)


def track_bounds(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Bounding box and start/end position of each track."""
    pts = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return R.track_bounds(pts, KEYS)


def route_polyline(spark: SparkSession, data_dir: str, date=None, default_tz: str = "UTC") -> DataFrame:
    """Ordered route vertices of each track, newest first."""
    pts = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return R.route_polyline(pts, KEYS, date)


def profile_series(spark: SparkSession, data_dir: str, date=None, default_tz: str = "UTC") -> DataFrame:
    """Runtime clock with 30 s smoothed elevation and speed for each point."""
    return R.profile_series(point_table(spark, data_dir, default_tz, date=date), KEYS, date)


# ----------------------------------------------------------------- sessions

def session_totals(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Total distance, runtime and point count of each track."""
    return track_totals(spark, data_dir, default_tz)


def session_rates(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Average speed and pace of each track as ratios of its totals."""
    return S.session_rates(track_totals(spark, data_dir, default_tz)).select(
        *KEYS, "track_date", "avg_speed_mph", "pace_min_per_mi", "pace_sec")


def session_peaks(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Highest device speed and elevation of each track."""
    pts = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return S.session_peaks(pts, KEYS)


def bucket_elevation_change(spark: SparkSession, data_dir: str, seconds: int = 15,
                            default_tz: str = "UTC") -> DataFrame:
    """Mean elevation change per track and ``seconds`` bucket."""
    pts = P.sequenced_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return S.bucket_elevation_change(pts, KEYS, seconds)


def vertical_gain(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """The classic vertical gain per track (in effect, descent)."""
    pts = P.sequenced_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return S.vertical_gain(pts, KEYS)


def elevation_gain_loss(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Working ascent and descent per track from 15 s bucket sums of rises."""
    pts = P.sequenced_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return S.elevation_gain_loss(pts, KEYS)


def session_summary_table(spark: SparkSession, data_dir: str, date=None, default_tz: str = "UTC") -> DataFrame:
    """Per-track statistics as a lazy DataFrame (see :func:`session_summary`)."""
    pts = point_table(spark, data_dir, default_tz, extra=["next_elevation_ft"], date=date)
    return S.session_summary(pts, KEYS, date)


def session_summary(spark: SparkSession, data_dir: str, date=None, default_tz: str = "UTC") -> DataFrame:
    """Write one row of statistics per track, partitioned by ``track_date``, and return it."""
    return write_table(session_summary_table(spark, data_dir, date, default_tz), spark, "summary", ["track_date"])


def session_summary_corrected(spark: SparkSession, data_dir: str, date=None, default_tz: str = "UTC") -> DataFrame:
    """Session statistics with true mph, NULL-skipping merge and working ascent/descent."""
    pts = point_table(spark, data_dir, default_tz, exact=True, skip_nulls=True, extra=["next_elevation_ft"],
                      date=date)
    return S.session_summary(pts, KEYS, date, method="ascent")


def session_report(spark: SparkSession, data_dir: str, date=None, default_tz: str = "UTC") -> DataFrame:
    """The six displayed statistics of each track as formatted strings."""
    return R.session_report(session_summary_table(spark, data_dir, date, default_tz), KEYS)


# ----------------------------------------------------------------- calendar

def date_bounds(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Per athlete: first and last track date, span, recorded and missing days."""
    return C.date_bounds(track_dates(spark, data_dir, default_tz), KEYS)


def missing_dates(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Dates inside each athlete's range without a track."""
    return C.missing_dates(track_dates(spark, data_dir, default_tz), KEYS)


def activity_calendar(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Every date of each athlete's range, marking recorded dates and the latest one."""
    return C.activity_calendar(track_dates(spark, data_dir, default_tz), KEYS)


# ----------------------------------------------------------------- rollups

def daily_active_athletes(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Per local date: active athletes, their distance and runtime."""
    return U.daily_active_athletes(track_totals(spark, data_dir, default_tz))


def weekly_totals(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Weekly mileage per athlete."""
    return U.weekly_totals(track_totals(spark, data_dir, default_tz), KEYS)


def monthly_progress(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Monthly distance, time and pace per athlete, with the change from the month before."""
    return U.monthly_progress(track_totals(spark, data_dir, default_tz), KEYS)


def lifetime_totals(spark: SparkSession, data_dir: str, as_of=None, default_tz: str = "UTC") -> DataFrame:
    """Week, month, year and lifetime totals per athlete up to ``as_of``."""
    return U.lifetime_totals(track_totals(spark, data_dir, default_tz), as_of, KEYS, dates=track_dates(spark, data_dir, default_tz))


def weekly_streaks(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Per athlete, the longest run of consecutive weeks with a track."""
    return U.weekly_streaks(track_dates(spark, data_dir, default_tz), KEYS)


def personal_bests(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Per athlete and month, the longest track and the fastest whole-mile split.

    Totals and splits come from one point table, so its shuffle is shared.
    """
    pts = point_table(spark, data_dir, default_tz)
    return U.personal_bests(S.session_totals(pts, KEYS), R.mile_splits(pts, KEYS), KEYS)


def distance_leaderboard(spark: SparkSession, data_dir: str, k: int = 10, default_tz: str = "UTC") -> DataFrame:
    """Monthly ranking of athletes by distance, top ``k``."""
    return U.distance_leaderboard(track_totals(spark, data_dir, default_tz), k)


def top_sessions_by_distance(spark: SparkSession, data_dir: str, k: int = 3, default_tz: str = "UTC") -> DataFrame:
    """Each athlete's ``k`` longest tracks."""
    return U.top_sessions_by_distance(track_totals(spark, data_dir, default_tz), k, KEYS)


def approx_pace_quantiles(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Approximate quartiles of track pace per month."""
    return U.approx_pace_quantiles(S.session_rates(track_totals(spark, data_dir, default_tz)))


def approx_active_athletes(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Approximate distinct active athletes and exact track count per month."""
    return U.approx_active_athletes(track_dates(spark, data_dir, default_tz))


def route_heatmap(spark: SparkSession, data_dir: str, cell_deg: float = 0.001, default_tz: str = "UTC") -> DataFrame:
    """Points, tracks and athletes per small grid cell."""
    pts = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return U.route_heatmap(pts, cell_deg)


def athlete_overview(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Every account with a normalised handle and lifetime activity."""
    return U.athlete_overview(tables.athletes(spark, data_dir), track_totals(spark, data_dir, default_tz))


# ----------------------------------------------------------------- gap sessions

def split_sessions_by_gap(spark: SparkSession, data_dir: str, gap_sec: int = 1800,
                          default_tz: str = "UTC") -> DataFrame:
    """Workouts separated by recording gaps longer than ``gap_sec``."""
    pts = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return G.split_sessions_by_gap(pts, KEYS, gap_sec).select(
        *KEYS, "session_start", "session_end", "start_date", "n_points", "runtime_sec", "distance_mi")


def session_summary_by_workout(spark: SparkSession, data_dir: str, gap_sec: int = 1800,
                               default_tz: str = "UTC") -> DataFrame:
    """The flagship statistics per gap-separated workout instead of per calendar day."""
    pts = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return G.workout_summary(pts, KEYS, gap_sec)


def per_session_timezone(spark: SparkSession, data_dir: str, gap_sec: int = 1800,
                         default_tz: str = "UTC") -> DataFrame:
    """Local start time and date of each workout in the zone where it happened."""
    zones = tables.zones(spark, data_dir)
    pts = P.merged_points(tables.fixes(spark, data_dir), zones, KEYS, default_tz)
    return G.per_session_timezone(G.split_sessions_by_gap(pts, KEYS, gap_sec), zones, KEYS, default_tz)


# ----------------------------------------------------------------- routes

def route_simplify(spark: SparkSession, data_dir: str, epsilon_m: float = 5.0, default_tz: str = "UTC") -> DataFrame:
    """Douglas-Peucker simplified route of each track within ``epsilon_m`` metres."""
    pts = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return W.route_simplify(pts, epsilon_m)


def route_groups(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Groups of each athlete's tracks that follow the same route."""
    fixes, zones = tables.fixes(spark, data_dir), tables.zones(spark, data_dir)
    bounds = R.track_bounds(P.merged_points(fixes, zones, KEYS, default_tz), KEYS)
    return W.route_groups(bounds, track_totals(spark, data_dir, default_tz), keys=KEYS)


def route_progress(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """A runner's progress on routes they repeat: each attempt against the last one and the best so far."""
    fixes, zones = tables.fixes(spark, data_dir), tables.zones(spark, data_dir)
    path = work_path(spark, "track_totals")  # small, and used twice
    track_totals(spark, data_dir, default_tz).write.parquet(path)
    totals = spark.read.parquet(path)
    bounds = R.track_bounds(P.merged_points(fixes, zones, KEYS, default_tz), KEYS)
    return E.route_progress(W.route_groups(bounds, totals, keys=KEYS), totals)


def best_efforts(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Fastest time over the standard race distances within each track, marking new records."""
    return E.best_efforts(point_table(spark, data_dir, default_tz))


def start_point_clusters(spark: SparkSession, data_dir: str, radius_m: float = 200.0,
                         default_tz: str = "UTC") -> DataFrame:
    """Each athlete's usual starting places, clustered from track starts."""
    fixes, zones = tables.fixes(spark, data_dir), tables.zones(spark, data_dir)
    bounds = R.track_bounds(P.merged_points(fixes, zones, KEYS, default_tz), KEYS)
    return W.start_point_clusters(bounds, radius_m, KEYS)


# ----------------------------------------------------------------- single steps
#
# Jobs exposing one step of the point pipeline on the whole tables, so each can
# be run, inspected and tested on its own.

def normalize_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fix with its instant named ``track_timestamp``."""
    return P.normalize_fixes(tables.fixes(spark, data_dir))


def first_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete, the earliest fix that has a position (the zone anchor)."""
    return Z.first_fix(tables.fixes(spark, data_dir), KEYS)


def lookup_timezone(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Every fix with its athlete's zone, taken from the athlete's earliest positioned fix."""
    fixes = tables.fixes(spark, data_dir).select(*KEYS, "source_file", "time", "lat", "lon")
    return Z.lookup_timezone(fixes, tables.zones(spark, data_dir), default_tz, KEYS)


def recorded_dates(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Distinct local dates with data, per athlete."""
    return C.recorded_dates(track_dates(spark, data_dir, default_tz), KEYS)


def latest_date(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Per athlete, the newest local date with data (the default date selection)."""
    return C.latest_date(track_dates(spark, data_dir, default_tz), KEYS)


def date_spine(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Every date from each athlete's first to last local date, inclusive."""
    return C.date_spine(track_dates(spark, data_dir, default_tz), KEYS)


def adjacent_position(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Every point with the position and time of the next point of its track (NULL on the last)."""
    pts = point_table(spark, data_dir, default_tz, extra=["next_ts"])
    return pts.select(*KEYS, "track_date", "ts", "lat", "lon", "next_ts", "next_lat", "next_lon")


def segment_duration(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Seconds and hours from every point to the next point of its track."""
    pts = point_table(spark, data_dir, default_tz, extra=["next_ts", "segment_sec"])
    return pts.where(F.col("next_ts").isNotNull()).select(
        *KEYS, "track_date", "ts", "next_ts", "segment_sec", "segment_hours")


def newest_first(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """The point table sorted newest first within each athlete, for display."""
    return R.newest_first(point_table(spark, data_dir, default_tz), KEYS)


def filter_by_date(spark: SparkSession, data_dir: str, date=None, default_tz: str = "UTC") -> DataFrame:
    """Points of one local date; by default each athlete's latest date (the picker's default).

    With ``date`` the fix scan is narrowed to the UTC range that can hold
    that local date. Without it, the latest dates come from the two-column
    track table and a semi join keeps only those tracks before the per-track
    windows and distances are computed.
    """
    if date is not None:
        return S.filter_by_date(point_table(spark, data_dir, default_tz, date=date), date)
    latest = C.latest_date(track_dates(spark, data_dir, default_tz), KEYS) \
        .withColumnRenamed("latest_date", "track_date")
    return point_table(spark, data_dir, default_tz, only_tracks=latest)


def drop_missing(spark: SparkSession, data_dir: str, default_tz: str = "UTC") -> DataFrame:
    """Elevation changes of every point that has one (rows without a change dropped)."""
    return S.drop_missing(elevation_change(spark, data_dir, default_tz), ["elevation_change"])
