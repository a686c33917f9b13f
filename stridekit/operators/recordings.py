"""Recordings that cover the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_KEYS = ["athlete_id", "source_file"]
DAY = 86_400


def overlapping_recordings(fixes: DataFrame) -> DataFrame:
    """Pairs of one athlete's recordings whose time spans share more than an instant.

    Spans meet only through the days that both cover, so an athlete's recordings
    are never all compared with each other. ``n_fixes_a`` and ``n_fixes_b`` count each recording's
    rows in the shared time, both ends included.
    """
    spans = fixes.groupBy(*FILE_KEYS).agg(F.min("time").alias("start"), F.max("time").alias("end"))
    day = F.floor(F.unix_seconds("start") / DAY), F.floor(F.unix_seconds("end") / DAY)
    daily = spans.withColumn("day", F.explode(F.sequence(*day)))

    def side(name: str) -> DataFrame:
        return daily.select("athlete_id", "day", *[F.col(c).alias(f"{c}_{name}") for c in ("source_file", "start", "end")])

    first = (F.col("start_a") < F.col("start_b")) | ((F.col("start_a") == F.col("start_b")) & (F.col("source_file_a") < F.col("source_file_b")))
    start, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    pairs = (
        side("a").join(side("b"), ["athlete_id", "day"]).where(first & (start < end))
        .select("athlete_id", F.col("source_file_a").alias("file_a"), F.col("source_file_b").alias("file_b"),
                start.alias("overlap_start"), end.alias("overlap_end")).distinct()
    )
    ends = F.array(F.struct(F.lit(True).alias("is_a"), F.col("file_a").alias("source_file")),
                   F.struct(F.lit(False).alias("is_a"), F.col("file_b").alias("source_file")))
    key = ["athlete_id", "file_a", "file_b", "overlap_start", "overlap_end"]
    inside = F.col("time").between(F.col("overlap_start"), F.col("overlap_end"))
    return (
        pairs.select(*key, F.inline(ends)).join(fixes.select(*FILE_KEYS, "time"), FILE_KEYS).where(inside).groupBy(*key)
        .agg(F.count_if("is_a").alias("n_fixes_a"), F.count_if(~F.col("is_a")).alias("n_fixes_b"))
        .withColumn("overlap_sec", (F.unix_micros("overlap_end") - F.unix_micros("overlap_start")) / 1e6)
        .select(*key, "overlap_sec", "n_fixes_a", "n_fixes_b")
    )
