"""Stored summaries of who was active on each date, from which any range of dates is counted.

A summary is a theta sketch of the athletes of one date: exact for few, and of
bounded size for any number. Sketches of several dates can be merged without
counting anybody twice. New dates, and late athletes of old ones, are appended as
further sketches; nothing stored is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hashes kept in a sketch, as a power of two: exact up to 16,384 athletes, then within 0.8 % (one standard deviation).
PRECISION = 14
#: Ranges are put together from blocks of 1, 2, 4, ... dates up to this power of two.
LARGEST_BLOCK = 10


def add_dates(tracks: DataFrame, path: str, key: str = "athlete_id") -> None:
    """Append to the summaries at ``path`` a sketch for each ``track_date`` of ``tracks``."""
    tracks.groupBy("track_date").agg(F.expr(f"theta_sketch_agg({key}, {PRECISION})").alias("sketch")).write.mode("append").parquet(path)


def count_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Estimated distinct athletes of each range (first_date, last_date, both included), from the summaries alone.

    A range is covered by at most two blocks of each size, so long ranges read
    few sketches; a range's answer doesn't depend on the others.
    """
    day, stop = F.unix_date("track_date"), F.unix_date("last_date") + 1
    levels = F.explode(F.sequence(F.lit(0), F.lit(LARGEST_BLOCK)))
    blocks = (spark.read.schema("track_date date, sketch binary").parquet(path)
              .select(day.alias("day"), "sketch", levels.alias("level"))
              .groupBy("level", F.expr("shiftright(day, level)").alias("block")).agg(F.expr(f"theta_union_agg(sketch, {PRECISION})").alias("sketch")))
    ranges = ranges.select("first_date", "last_date").distinct()
    inside = ranges.select("first_date", "last_date", F.unix_date("first_date").alias("start"), stop.alias("stop"), levels.alias("level"))
    # Blocks of a size inside the range whose double lies partly outside; of the largest size, all of them.
    first, last = "shiftright(start + shiftleft(1, level) - 1, level)", "shiftright(stop, level) - 1"
    inside = (inside.withColumns({"first": F.expr(first), "last": F.expr(last)}).where("first <= last")
              .withColumn("block", F.explode(F.expr(f"CASE WHEN level = {LARGEST_BLOCK} THEN sequence(first, last) ELSE array_distinct(array(first, last)) END")))
              .where(f"level = {LARGEST_BLOCK} OR shiftleft(shiftright(block, 1), level + 1) < start OR shiftleft(shiftright(block, 1) + 1, level + 1) > stop"))
    counted = (inside.join(blocks, ["level", "block"]).groupBy("first_date", "last_date")
               .agg(F.expr(f"theta_sketch_estimate(theta_union_agg(sketch, {PRECISION}))").alias("n")))
    return ranges.join(counted, ["first_date", "last_date"], "left").select(
        "first_date", "last_date", F.coalesce(F.round("n").cast("long"), F.lit(0).cast("long")).alias("n_athletes_approx"))
