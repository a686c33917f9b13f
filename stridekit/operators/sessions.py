"""Per-track statistics: totals, rates, peaks, elevation change and vertical gain.

All of them are aggregates over the point table grouped by track. The summary
aggregates once by ``(track, 15 s bucket)`` and once by track; sums, minima and
maxima roll up, so no join of partial results is needed, and partial
aggregation keeps the shuffles small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.timefn import round_to_seconds, seconds_between
from stridekit.operators.points import DEFAULT_KEYS, Keys, track_keys, track_window


def filter_by_date(points: DataFrame, date: dt.date | str | None) -> DataFrame:
    """Keep the points of one local ``track_date``; ``None`` keeps all."""
    if date is None:
        return points
    return points.where(F.col("track_date") == F.lit(date).cast("date"))


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with NULL in any of ``columns``."""
    return df.dropna(subset=columns)


def elevation_change(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Add ``elevation_change``: this point's elevation minus the next point's.

    Downhill is positive; NULL on a track's last point or when either
    elevation is NULL. Uses ``next_elevation_ft`` when the table carries it.
    """
    if "next_elevation_ft" in points.columns:
        nxt = F.col("next_elevation_ft")
    else:
        nxt = F.lead("elevation_ft").over(track_window(keys))
    return points.withColumn("elevation_change", F.col("elevation_ft") - nxt)


def _rates(total_mi: Column, runtime_sec: Column) -> dict[str, Column]:
    pace = F.try_divide(runtime_sec / F.lit(60.0), total_mi)
    return {
        "avg_speed_mph": F.try_divide(total_mi, runtime_sec / F.lit(3600.0)).alias("avg_speed_mph"),
        "pace_min_per_mi": pace.alias("pace_min_per_mi"),
        "pace_sec": F.floor(pace * F.lit(60.0) + F.lit(0.5)).cast("long").alias("pace_sec"),
    }


def session_totals(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per track: ``total_distance_mi`` (NULL-skipping sum, 0 if none),
    ``total_runtime_sec`` (last minus first point, pauses included), ``n_points``."""
    return (
        points.groupBy(*track_keys(keys))
        .agg(F.coalesce(F.sum("distance_mi"), F.lit(0.0)).alias("total_distance_mi"),
             seconds_between(F.max("ts"), F.min("ts")).alias("total_runtime_sec"),
             F.count(F.lit(1)).alias("n_points"))
    )


def session_rates(totals: DataFrame) -> DataFrame:
    """Add ``avg_speed_mph`` (miles over hours), ``pace_min_per_mi`` and ``pace_sec``.

    Ratios of the totals, not means of point speeds; NULL where the divisor is 0.
    """
    return totals.withColumns(_rates(F.col("total_distance_mi"), F.col("total_runtime_sec")))


def session_peaks(points: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per track: highest device speed and highest elevation, NULLs skipped."""
    return points.groupBy(*track_keys(keys)).agg(
        F.max("speed_mph").alias("max_speed_mph"), F.max("elevation_ft").alias("max_elevation_ft"))


def bucket_elevation_change(points: DataFrame, keys: Keys = DEFAULT_KEYS, seconds: int = 15) -> DataFrame:
    """Mean of the non-NULL elevation changes per track and ``seconds`` bucket.

    Buckets are ``ts`` rounded to the nearest multiple of ``seconds``, halves up.
    Only buckets with at least one change are listed.
    """
    pts = points if "elevation_change" in points.columns else elevation_change(points, keys)
    return (
        pts.withColumn("bucket", round_to_seconds(F.col("ts"), seconds))
        .groupBy(*track_keys(keys), "bucket")
        .agg(F.avg("elevation_change").alias("mean_change_ft"),
             F.count("elevation_change").alias("n_changes"))
        .where(F.col("n_changes") > 0)
    )


def vertical_gain(points: DataFrame, keys: Keys = DEFAULT_KEYS, seconds: int = 15) -> DataFrame:
    """The classic vertical gain per track: sum of positive bucket means, 0 if none.

    A change is this point minus the next, so in effect it measures descent.
    Every track gets a row, including tracks without any change.
    """
    pts = points if "elevation_change" in points.columns else elevation_change(points, keys)
    per_bucket = (
        pts.withColumn("bucket", round_to_seconds(F.col("ts"), seconds))
        .groupBy(*track_keys(keys), "bucket")
        .agg(F.avg("elevation_change").alias("mean_change_ft"))
    )
    return per_bucket.groupBy(*track_keys(keys)).agg(
        F.coalesce(F.sum(F.when(F.col("mean_change_ft") > 0, F.col("mean_change_ft"))),
                   F.lit(0.0)).alias("vertical_gain_ft"))


def elevation_gain_loss(points: DataFrame, keys: Keys = DEFAULT_KEYS, seconds: int = 15) -> DataFrame:
    """A working ascent and descent per track.

    Each rise (next elevation minus this one) goes to the bucket of its first
    point; bucket sums are added up: positive ones into ``ascent_ft``, negative
    ones (as magnitudes) into ``descent_ft``; 0 when there are none.
    """
    pts = points if "elevation_change" in points.columns else elevation_change(points, keys)
    per_bucket = (
        pts.withColumn("bucket", round_to_seconds(F.col("ts"), seconds))
        .groupBy(*track_keys(keys), "bucket")
        .agg(F.sum(-F.col("elevation_change")).alias("rise"))
    )
    return per_bucket.groupBy(*track_keys(keys)).agg(
        F.coalesce(F.sum(F.when(F.col("rise") > 0, F.col("rise"))), F.lit(0.0)).alias("ascent_ft"),
        F.coalesce(F.sum(F.when(F.col("rise") < 0, -F.col("rise"))), F.lit(0.0)).alias("descent_ft"))


SUMMARY_COLUMNS = ["track_id", "total_distance_mi", "total_runtime_sec", "avg_speed_mph",
                   "pace_min_per_mi", "pace_sec", "max_speed_mph", "max_elevation_ft"]


def session_summary(points: DataFrame, keys: Keys = DEFAULT_KEYS, date=None,
                    seconds: int = 15, method: str = "classic") -> DataFrame:
    """One row of statistics per track: totals, rates, peaks and vertical gain.

    ``method="classic"`` gives ``vertical_gain_ft`` (positive 15 s bucket
    means of this-minus-next changes, which measures descent);
    ``method="ascent"`` gives ``ascent_ft`` and ``descent_ft`` instead.
    Two aggregation levels - by (track, bucket), then by track - with no join.
    """
    pts = filter_by_date(points, date)
    pts = pts if "elevation_change" in pts.columns else elevation_change(pts, keys)
    t = track_keys(keys)
    change = F.col("elevation_change")
    per_bucket = (
        pts.withColumn("bucket", round_to_seconds(F.col("ts"), seconds))
        .groupBy(*t, "bucket")
        .agg(F.max("track_id").alias("track_id"),
             F.sum("distance_mi").alias("dist"),
             F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
             F.max("speed_mph").alias("max_speed"), F.max("elevation_ft").alias("max_elev"),
             F.avg(change).alias("mean_change"), F.sum(-change).alias("rise"))
    )
    if method == "classic":
        gain = [F.coalesce(F.sum(F.when(F.col("mean_change") > 0, F.col("mean_change"))),
                           F.lit(0.0)).alias("vertical_gain_ft")]
        gain_cols = ["vertical_gain_ft"]
    elif method == "ascent":
        gain = [F.coalesce(F.sum(F.when(F.col("rise") > 0, F.col("rise"))), F.lit(0.0)).alias("ascent_ft"),
                F.coalesce(F.sum(F.when(F.col("rise") < 0, -F.col("rise"))), F.lit(0.0)).alias("descent_ft")]
        gain_cols = ["ascent_ft", "descent_ft"]
    else:
        raise ValueError(f"unknown method {method!r}")
    per_track = per_bucket.groupBy(*t).agg(
        F.max("track_id").alias("track_id"),
        F.coalesce(F.sum("dist"), F.lit(0.0)).alias("total_distance_mi"),
        seconds_between(F.max("last_ts"), F.min("first_ts")).alias("total_runtime_sec"),
        F.max("max_speed").alias("max_speed_mph"),
        F.max("max_elev").alias("max_elevation_ft"),
        *gain)
    return (
        per_track.withColumns(_rates(F.col("total_distance_mi"), F.col("total_runtime_sec")))
        .select(*t, *SUMMARY_COLUMNS, *gain_cols)
    )
