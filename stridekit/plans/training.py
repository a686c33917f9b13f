"""Jobs about how athletes run: cleaned positions, steady phases, company and training load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators import company, labels, private_map, smoothing, thinning, training_load
from stridekit.operators import path_network as paths
from stridekit.operators import shared_stretches as stretches
from stridekit.operators.points import merged_points
from stridekit.plans.tracks import KEYS, split_sessions_by_gap, track_dates, write_table
from stridekit.session import work_path
from stridekit.sources import date_sketches, tables


def _smoothed(spark: SparkSession, data_dir: str, gap_sec: int, drift: float) -> DataFrame:
    return smoothing.smooth_workouts(smoothing.valid_points(tables.fixes(spark, data_dir), KEYS), KEYS, gap_sec, drift)


def smooth_track_positions(spark: SparkSession, data_dir: str, gap_sec: int = 1800, drift: float = 0.5) -> DataFrame:
    """Write all valid points at positions freed of GPS noise as their own table and return it."""
    return write_table(_smoothed(spark, data_dir, gap_sec, drift).select(*KEYS, "ts", "lat", "lon"), spark, "smoothed_points", [])


def pace_intervals(spark: SparkSession, data_dir: str, penalty: float = 1000.0, gap_sec: int = 1800, drift: float = 0.5) -> DataFrame:
    """Each workout's phases of steady pace, such as warm-up, fast repeats and pauses."""
    return smoothing.pace_intervals(_smoothed(spark, data_dir, gap_sec, drift), KEYS, penalty)


def runs_together(spark: SparkSession, data_dir: str, max_m: float = 30.0, min_sec: int = 300) -> DataFrame:
    """Which athletes ran side by side, when and for how long."""
    return company.runs_together(tables.street_fixes(spark, data_dir), max_m=max_m, min_sec=min_sec)


def label_as_of_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload with the activity label that was known when it arrived."""
    uploads = tables.log_lines(spark, data_dir).select("upload_id", *labels.FILE_KEYS, "uploaded_at").distinct()
    return labels.labels_as_of(uploads, tables.activity_labels(spark, data_dir))


def fitness_trend(spark: SparkSession, data_dir: str, fitness_days: float = 42.0, fatigue_days: float = 7.0,
                  default_tz: str = "UTC") -> DataFrame:
    """How each athlete's fitness and fatigue build up and fade with their training."""
    loads = training_load.daily_load(split_sessions_by_gap(spark, data_dir, default_tz=default_tz), KEYS)
    return training_load.faded(loads, {"fitness": fitness_days, "fatigue": fatigue_days}, KEYS)


def private_heatmap(spark: SparkSession, data_dir: str, k: int = 5, finest: int = 18) -> DataFrame:
    """Where athletes run, in cells that always hold at least ``k`` of them."""
    return private_map.private_heatmap(smoothing.valid_points(tables.fixes(spark, data_dir), KEYS), k, finest)


def any_range_athletes(spark: SparkSession, data_dir: str, ranges: list[tuple[date, date]] | None = None, path: str | None = None,
                       default_tz: str = "UTC") -> DataFrame:
    """Approximate distinct athletes of each range of dates, from stored daily summaries.

    ``ranges`` are first and last dates; by default the 7, 30 and 365 days up to each
    date with a track. ``path`` names summaries that exist already; by default they are made.
    """
    if path is None:
        path = work_path(spark, "date_sketches")
        date_sketches.add_dates(track_dates(spark, data_dir, default_tz), path)
    if ranges is None:
        dates = spark.read.schema("track_date date").parquet(path).distinct()
        wanted = dates.select(F.explode(F.array(*[F.date_sub("track_date", n - 1) for n in (7, 30, 365)])).alias("first_date"), F.col("track_date").alias("last_date"))
    else:
        wanted = spark.createDataFrame(ranges, "first_date date, last_date date")
    return date_sketches.count_ranges(spark, path, wanted)


def logging_interval_effect(spark: SparkSession, data_dir: str, intervals_sec: Sequence[int] = (1, 5, 15, 30, 60), default_tz: str = "UTC") -> DataFrame:
    """How logging positions less often would change each track's distance, top speed and climb."""
    points = merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    return thinning.logging_interval_effect(points, intervals_sec, KEYS)


def path_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the network of streets and paths that athletes use, and each run's route through it; return the network."""
    network, routes = paths.path_network(tables.street_fixes(spark, data_dir))
    write_table(routes, spark, "run_routes", [])
    return write_table(network, spark, "path_network", [])


def shared_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of street that several athletes ran in the same direction, with each one's best time and rank."""
    return stretches.shared_stretches(tables.street_fixes(spark, data_dir))
