"""Activity calendar behind the date picker: recorded, possible and missing dates.

These need only the track table (one row per athlete and local date), which
comes from the per-second merge without any window or distance work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.operators.points import DEFAULT_KEYS, Keys


def recorded_dates(tracks: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Distinct local dates with data, per athlete."""
    return tracks.select(*keys, "track_date").distinct()


def latest_date(tracks: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per athlete, the newest track date (the picker's default selection)."""
    return tracks.groupBy(*keys).agg(F.max("track_date").alias("latest_date"))


def date_bounds(tracks: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per athlete: first and last track date, days between them, recorded and missing days."""
    return (
        tracks.groupBy(*keys)
        .agg(F.min("track_date").alias("first_date"), F.max("track_date").alias("last_date"),
             F.countDistinct("track_date").alias("n_recorded_days"))
        .withColumn("span_days", F.datediff("last_date", "first_date").cast("int"))
        .withColumn("n_missing_days", F.col("span_days") + F.lit(1) - F.col("n_recorded_days"))
        .select(*keys, "first_date", "last_date", "span_days", "n_recorded_days", "n_missing_days")
    )


def date_spine(tracks: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Every date from each athlete's first to last track date, inclusive (column ``day``)."""
    bounds = tracks.groupBy(*keys).agg(F.min("track_date").alias("_lo"), F.max("track_date").alias("_hi"))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("day"))


def missing_dates(tracks: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Dates inside each athlete's range that have no track: the spine less the recorded dates."""
    recorded = recorded_dates(tracks, keys).withColumnRenamed("track_date", "day")
    return date_spine(tracks, keys).join(recorded, [*keys, "day"], "left_anti")


def activity_calendar(tracks: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """One row per athlete and date of its range: ``recorded``, ``track_id``, ``is_latest``.

    ``tracks`` carries ``track_id``. The latest date is the last day of the
    spine, so no extra aggregate is needed.
    """
    recorded = tracks.select(*keys, F.col("track_date").alias("day"), "track_id")
    bounds = tracks.groupBy(*keys).agg(F.min("track_date").alias("_lo"), F.max("track_date").alias("_hi"))
    spine = bounds.select(*keys, "_hi", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return (
        spine.join(recorded, [*keys, "day"], "left")
        .select(*keys, "day", F.col("track_id").isNotNull().alias("recorded"), "track_id",
                (F.col("day") == F.col("_hi")).alias("is_latest"))
    )
