"""From raw fixes to the enriched point table.

A *fix* is one logged row. A *point* merges all fixes of an athlete that fall
in one rounded second. A *track* is an athlete's points of one local date, and
a *segment* joins a point to the next one in time.

Plan shape: the athlete's zone comes from a one-row-per-athlete aggregate and
dates each fix. One shuffle of the fixes on ``(keys, track_date)`` then serves
both the per-second merge and the track windows - a track holds at most 86,400
points, which bounds every window partition however many rows one athlete has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.geodesy import vincenty_distance_m
from stridekit.functions.stats import mean
from stridekit.functions.timefn import local_date, local_wall_clock, round_to_seconds, seconds_between
from stridekit.functions.units import EXACT_MPH_PER_MPS, FEET_PER_METRE, IMPERIAL_FACTORS, MILES_PER_METRE
from stridekit.operators.zones import athlete_zone, join_zone

Keys = Sequence[str]
DEFAULT_KEYS: tuple[str, ...] = ("athlete_id",)

# Numeric fix columns that the per-second merge averages.
FIX_MEASURES = ["lat", "lon", "elevation", "accuracy", "bearing", "speed", "satellites",
                "hdop", "vdop", "pdop", "geoidheight", "battery"]


def track_keys(keys: Keys = DEFAULT_KEYS) -> list[str]:
    """Columns that identify a track: the entity keys and the local date."""
    return [*keys, "track_date"]


def track_window(keys: Keys = DEFAULT_KEYS):
    """Points of one track in time order."""
    return Window.partitionBy(*track_keys(keys)).orderBy("ts")


def whole_track(keys: Keys = DEFAULT_KEYS):
    """All points of one track, unordered."""
    return Window.partitionBy(*track_keys(keys))


def normalize_fixes(fixes: DataFrame) -> DataFrame:
    """Name the fix instant ``track_timestamp`` as the classic point table does."""
    return fixes.withColumnRenamed("time", "track_timestamp")


def round_time(df: DataFrame, seconds: int = 1, column: str = "time", out: str = "rounded") -> DataFrame:
    """Add ``out``: ``column`` snapped to the nearest multiple of ``seconds``, halves up."""
    return df.withColumn(out, round_to_seconds(F.col(column), seconds))


def localize_time(df: DataFrame, tz: str = "tz", column: str = "time") -> DataFrame:
    """Add ``local_time`` (wall clock in ``tz``, no zone attached) and ``local_date``.

    The instant is unchanged and the session time zone plays no part.
    """
    local = local_wall_clock(F.col(column), F.col(tz))
    return df.withColumns({"local_time": local, "local_date": local.cast("date")})


def convert_fix_units(df: DataFrame, exact: bool = False) -> DataFrame:
    """Add ``elevation_ft``, ``speed_mph`` and ``accuracy_ft``; NULL stays NULL.

    Speed uses the classic factor 2.3694 unless ``exact=True`` (2.236936).
    """
    mph = EXACT_MPH_PER_MPS if exact else IMPERIAL_FACTORS["m/s"]
    return df.withColumns({
        "elevation_ft": F.col("elevation") * F.lit(FEET_PER_METRE),
        "speed_mph": F.col("speed") * F.lit(mph),
        "accuracy_ft": F.col("accuracy") * F.lit(FEET_PER_METRE),
    })


def merge_simultaneous_fixes(fixes: DataFrame, keys: Keys = DEFAULT_KEYS,
                             measures: Sequence[str] = FIX_MEASURES,
                             skip_nulls: bool = False) -> DataFrame:
    """One row per ``(keys, ts)``, ``ts`` being ``time`` rounded to the second.

    Each measure is the mean over the second's fixes, duplicates included, and
    NULL if any of them is NULL (``skip_nulls=True`` skips NULLs instead).
    ``n_fixes`` counts the merged rows. Text columns are dropped.
    """
    keys = list(keys)
    return (
        fixes.select(*keys, round_to_seconds(F.col("time")).alias("ts"), *measures)
        .groupBy(*keys, "ts")
        .agg(*[mean(m, skip_nulls).alias(m) for m in measures],
             F.count(F.lit(1)).alias("n_fixes"))
    )


def dated_fixes(fixes: DataFrame, zone_table: DataFrame, keys: Keys = DEFAULT_KEYS, default_tz: str = "UTC",
                measures: Sequence[str] = ()) -> DataFrame:
    """What points need of each fix, with its athlete's zone and its local track date."""
    return (
        join_zone(fixes.select(*keys, "time", "lat", "lon", "accuracy", "elevation", "speed", *measures), zone_table, keys)
        .withColumn("tz", F.coalesce(F.col("tz"), F.lit(default_tz)))
        .withColumn("track_date", local_date(round_to_seconds(F.col("time")), F.col("tz")))
    )


def merge_dated_fixes(dated: DataFrame, keys: Keys = DEFAULT_KEYS, exact: bool = False, skip_nulls: bool = False,
                      measures: Sequence[str] = ()) -> DataFrame:
    """Per-second points of :func:`dated_fixes`. Units are converted before averaging (the classic order).

    Zone and date follow from athlete and second; as grouping columns they let
    fixes that lie together by track be merged without another shuffle.
    """
    measured = ["lat", "lon", "accuracy", "elevation_ft", "speed_mph", *measures]
    merged = merge_simultaneous_fixes(convert_fix_units(dated, exact=exact), [*keys, "track_date", "tz"], measured, skip_nulls)
    return merged.select(*keys, "ts", *measured, "tz", "track_date")


def merged_points(fixes: DataFrame, zones: DataFrame, keys: Keys = DEFAULT_KEYS,
                  default_tz: str = "UTC", exact: bool = False, skip_nulls: bool = False,
                  zone_table: DataFrame | None = None, measures: Sequence[str] = ()) -> DataFrame:
    """Per-second points in imperial units with each athlete's zone and local track date.

    Columns: keys, ts, lat, lon, accuracy, elevation_ft, speed_mph, tz, track_date.
    ``zone_table`` (keys, tz) overrides the zone of each athlete's first fix;
    ``measures`` names further numeric fix columns to average.
    """
    keys = list(keys)
    if zone_table is None:
        zone_table = athlete_zone(fixes, zones, default_tz, keys).select(*keys, "tz")
    return merge_dated_fixes(dated_fixes(fixes, zone_table, keys, default_tz, measures), keys, exact, skip_nulls, measures)


def track_table(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """One row per track with ``track_id`` (1 for the athlete's oldest date) and ``n_points``.

    The ranking window is partitioned by athlete over one row per track, so
    even a very active athlete contributes only its number of days.
    """
    keys = list(keys)
    by_athlete = Window.partitionBy(*keys).orderBy("track_date")
    return (
        points.groupBy(*keys, "track_date").agg(F.count(F.lit(1)).alias("n_points"))
        .withColumn("track_id", F.dense_rank().over(by_athlete).cast("int"))
    )


def assign_track_ids(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Add ``track_id`` to every point by joining the small track table."""
    keys = list(keys)
    tracks = track_table(points, keys).select(*keys, "track_date", "track_id")
    return points.join(tracks, [*keys, "track_date"], "left")


def sequence_points(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Add the track clock and the next point's values, all over one sorted window.

    ``runtime_sec`` is the time remaining to the track's last point (so the last
    point has 0), ``runtime_min`` the same in minutes; ``next_*`` columns belong
    to the next point in time and are NULL on the last point, ``prev_*`` columns
    to the previous one and are NULL on the first.
    """
    w = track_window(keys)
    wt = whole_track(keys)
    last_ts = F.max("ts").over(wt)
    next_ts = F.lead("ts").over(w)
    return points.withColumns({
        "runtime_sec": seconds_between(last_ts, F.col("ts")),
        "next_ts": next_ts,
        "next_lat": F.lead("lat").over(w),
        "next_lon": F.lead("lon").over(w),
        "next_elevation_ft": F.lead("elevation_ft").over(w),
        "prev_ts": F.lag("ts").over(w),
        "prev_lat": F.lag("lat").over(w),
        "prev_lon": F.lag("lon").over(w),
    }).withColumn("runtime_min", F.col("runtime_sec") / F.lit(60.0))


def measure_segments(points: DataFrame) -> DataFrame:
    """Add ``distance_m``, ``distance_mi``, ``segment_sec``, ``segment_hours`` and ``calc_speed_mph``.

    Needs ``lat``, ``lon``, ``next_lat``, ``next_lon``, ``ts`` and ``next_ts``.
    Distances come from the WGS-84 Vincenty solver; all five are NULL on a
    track's last point.
    """
    seg_sec = seconds_between(F.col("next_ts"), F.col("ts"))
    return (
        points.withColumn(
            "distance_m",
            F.when(F.col("next_ts").isNotNull(),
                   vincenty_distance_m(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"))))
        .withColumns({
            "distance_mi": F.col("distance_m") * F.lit(MILES_PER_METRE),
            "segment_sec": seg_sec,
            "segment_hours": seg_sec / F.lit(3600.0),
        })
        .withColumn("calc_speed_mph", F.try_divide(F.col("distance_mi"), F.col("segment_hours")))
    )


def fix_track_ids(fixes: DataFrame, zone_table: DataFrame, keys: Keys = DEFAULT_KEYS,
                  default_tz: str = "UTC") -> DataFrame:
    """Track ids from the fixes alone: distinct (athlete, local date) of rounded fix times, ranked.

    Reads two columns and aggregates map-side to one row per athlete and
    date, so it costs far less than a second pass of the per-second merge.
    """
    keys = list(keys)
    dated = (
        join_zone(fixes.select(*keys, round_to_seconds(F.col("time")).alias("ts")), zone_table, keys)
        .select(*keys, local_date(F.col("ts"), F.coalesce(F.col("tz"), F.lit(default_tz))).alias("track_date"))
        .distinct()
    )
    by_athlete = Window.partitionBy(*keys).orderBy("track_date")
    return dated.withColumn("track_id", F.dense_rank().over(by_athlete).cast("int"))


def fixes_near_date(date) -> F.Column:
    """Fixes that can fall on local ``date`` in any zone (UTC offsets lie within -12 h and +14 h).

    A plain range on ``time``, so it reaches the Parquet scan as a pushed filter.
    """
    day = F.unix_date(F.lit(date).cast("date")).cast("long")
    lo = F.timestamp_seconds((day - 1) * 86400)
    hi = F.timestamp_seconds((day + 2) * 86400)
    return (F.col("time") >= lo) & (F.col("time") < hi)


def sequenced_points(fixes: DataFrame, zones: DataFrame, keys: Keys = DEFAULT_KEYS,
                     default_tz: str = "UTC", exact: bool = False, skip_nulls: bool = False,
                     zone_table: DataFrame | None = None, date=None,
                     only_tracks: DataFrame | None = None, measures: Sequence[str] = ()) -> DataFrame:
    """Merged points with track ids, clock and next-point columns, before distances.

    Fixes are repartitioned on ``(keys, track_date)``, which the merge and every track window reuse.
    With ``date``, only that local date's tracks are built; with
    ``only_tracks`` (keys, track_date), only those tracks, kept by a semi join
    before the shuffle. Zones and track ids still come from all fixes, so ids
    match the full table.
    """
    keys = list(keys)
    if zone_table is None:
        zone_table = athlete_zone(fixes, zones, default_tz, keys).select(*keys, "tz")
    measured = fixes if date is None else fixes.where(fixes_near_date(date))
    dated = dated_fixes(measured, zone_table, keys, default_tz, measures)
    if date is not None:
        dated = dated.where(F.col("track_date") == F.lit(date).cast("date"))
    if only_tracks is not None:
        dated = dated.join(only_tracks.select(*keys, "track_date"), [*keys, "track_date"], "left_semi")
    pts = merge_dated_fixes(dated.repartition(*track_keys(keys)), keys, exact, skip_nulls, measures)
    pts = pts.join(fix_track_ids(fixes, zone_table, keys, default_tz), [*keys, "track_date"], "left")
    return sequence_points(pts, keys)


POINT_COLUMNS = ["track_date", "track_id", "ts", "lat", "lon", "accuracy", "elevation_ft",
                 "speed_mph", "runtime_sec", "runtime_min", "next_lat", "next_lon", "distance_mi",
                 "segment_hours", "calc_speed_mph"]


def build_point_table(fixes: DataFrame, zones: DataFrame, keys: Keys = DEFAULT_KEYS,
                      default_tz: str = "UTC", exact: bool = False, skip_nulls: bool = False,
                      extra: Sequence[str] = (), zone_table: DataFrame | None = None, date=None,
                      only_tracks: DataFrame | None = None, measures: Sequence[str] = ()) -> DataFrame:
    """The enriched point table: one row per athlete and rounded second.

    Columns: keys, track_date, track_id, ts, lat, lon, accuracy, elevation_ft,
    speed_mph, runtime_sec, runtime_min, next_lat, next_lon, distance_mi,
    segment_hours, calc_speed_mph, plus any ``extra`` working columns
    (``next_ts``, ``next_elevation_ft``, ``prev_ts``, ``prev_lat``, ``prev_lon``,
    ``distance_m``, ``segment_sec``, ``tz``).
    ``measures`` adds the per-second means of further fix columns (``bearing``,
    ``satellites``, ``battery``, ...).
    ``date`` restricts the table to one local date and ``only_tracks`` to the
    listed tracks (see :func:`sequenced_points`).
    """
    keys = list(keys)
    pts = measure_segments(sequenced_points(fixes, zones, keys, default_tz, exact, skip_nulls, zone_table, date,
                                            only_tracks, measures))
    return pts.select(*keys, *POINT_COLUMNS, *measures, *extra)
