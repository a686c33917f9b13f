"""Data-quality jobs over the stored fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import quality as Q
from stridekit.operators import recordings
from stridekit.session import work_path
from stridekit.sources import tables


def validate_fixes(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Quarantine fixes that fail a sanity rule, with the first failing reason.

    With ``write=True`` the cleaned fix table and the quarantine table are
    written (two narrow scan-filter-write passes, no shuffle) and the written
    quarantine is returned.
    """
    cleaned, quarantined = Q.validate_fixes(tables.fixes(spark, data_dir))
    if not write:
        return quarantined
    cleaned.write.parquet(work_path(spark, "clean_fixes"))
    quarantine_path = work_path(spark, "fix_quarantine")
    quarantined.write.parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).select(*quarantined.columns)


def dedupe_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fixes with the number of copies of each."""
    return Q.dedupe_fixes(tables.fixes(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, time range and upload lag of every stored file."""
    return Q.file_manifest(tables.fixes(spark, data_dir))


def late_upload_audit(spark: SparkSession, data_dir: str, max_lag_hours: float = 48.0) -> DataFrame:
    """Files uploaded more than ``max_lag_hours`` after their last fix."""
    return Q.late_upload_audit(tables.fixes(spark, data_dir), max_lag_hours)


def fix_quality_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix quality per athlete and provider."""
    return Q.fix_quality_by_provider(tables.fixes(spark, data_dir))


def overlapping_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of an athlete's recordings that cover the same time, such as two devices on one run; valid fixes only."""
    valid, _ = Q.validate_fixes(tables.fixes(spark, data_dir))
    return recordings.overlapping_recordings(valid)
