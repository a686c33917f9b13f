"""Data-quality jobs over the stored fixes: validation, duplicates, file lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.sources.tables import FIX_COLUMNS

EARLIEST_VALID_TIME = "2000-01-01 00:00:00"
MAX_ACCURACY_M = 1000.0


def _instant(text: str):
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def fix_failure_reason(max_accuracy_m: float = MAX_ACCURACY_M):
    """The first sanity rule a fix fails, or NULL for a valid fix.

    Order: no_position, out_of_range, null_island, bad_time (before 2000 or
    after its upload), bad_accuracy (above ``max_accuracy_m``; NULL passes).
    """
    lat, lon = F.col("lat"), F.col("lon")
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("no_position"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
        .when((lat == 0) & (lon == 0), F.lit("null_island"))
        .when((F.col("time") < _instant(EARLIEST_VALID_TIME)) | (F.col("time") > F.col("uploaded_at")),
              F.lit("bad_time"))
        .when(F.col("accuracy") > F.lit(max_accuracy_m), F.lit("bad_accuracy"))
    )


def validate_fixes(fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fixes into (cleaned, quarantined); quarantined rows carry ``reason``.

    Each row is judged on its own, duplicates included; a narrow map with no
    shuffle.
    """
    judged = fixes.withColumn("reason", fix_failure_reason())
    cleaned = judged.where(F.col("reason").isNull()).drop("reason")
    quarantined = judged.where(F.col("reason").isNotNull())
    return cleaned, quarantined


def dedupe_fixes(fixes: DataFrame) -> DataFrame:
    """One row per distinct fix (all columns, NULL equal to NULL) with ``copies``.

    A grouping aggregate: copies are counted map-side first, so even a row
    repeated across a third of the table is collapsed before the shuffle.
    """
    return fixes.groupBy(*FIX_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def file_manifest(fixes: DataFrame) -> DataFrame:
    """Per stored file: rows, distinct rows, time range, upload time and upload lag in hours."""
    distinct = dedupe_fixes(fixes)
    per_file = distinct.groupBy("athlete_id", "source_file").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("time").alias("first_fix_at"), F.max("time").alias("last_fix_at"),
        F.max("uploaded_at").alias("uploaded_at"))
    return per_file.withColumn(
        "lag_hours",
        (F.unix_micros("uploaded_at") - F.unix_micros("last_fix_at")) / F.lit(3.6e9))


def late_upload_audit(fixes: DataFrame, max_lag_hours: float = 48.0) -> DataFrame:
    """Files whose upload came more than ``max_lag_hours`` after their last plausible fix.

    Fixes dated after the upload or before 2000 are ignored for the last fix
    time; a file without any plausible fix is left out.
    """
    plausible = (F.col("time") <= F.col("uploaded_at")) & (F.col("time") >= _instant(EARLIEST_VALID_TIME))
    per_file = fixes.groupBy("athlete_id", "source_file").agg(
        F.max(F.when(plausible, F.col("time"))).alias("last_fix_at"),
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("n_rows"))
    lag_us = F.unix_micros("uploaded_at") - F.unix_micros("last_fix_at")
    return (
        per_file.where(F.col("last_fix_at").isNotNull())
        .where(lag_us > F.lit(int(max_lag_hours * 3.6e9)))
        .select("athlete_id", "source_file", "last_fix_at", "uploaded_at",
                (lag_us / F.lit(3.6e9)).alias("lag_hours"), "n_rows")
    )


def fix_quality_by_provider(fixes: DataFrame) -> DataFrame:
    """Per athlete and provider as stored: counts of fixes and of missing values, accuracy, satellites."""
    return fixes.groupBy("athlete_id", "provider").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count(F.when(F.col("speed").isNull(), F.lit(1))).alias("n_no_speed"),
        F.count(F.when(F.col("elevation").isNull(), F.lit(1))).alias("n_no_elevation"),
        F.avg("accuracy").alias("avg_accuracy_m"),
        F.max("accuracy").alias("max_accuracy_m"),
        F.avg("satellites").alias("avg_satellites"))
