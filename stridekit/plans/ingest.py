"""Ingestion jobs: raw uploaded lines to fixes, quarantine and the merged fix store."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import points as P
from stridekit.operators import sessions as S
from stridekit.plans.tracks import write_table
from stridekit.session import work_path
from stridekit.sources import fix_store, log_lines, recordings, tables

#: Means that an imported point table holds besides the usual columns.
MORE_MEASURES = ["bearing", "satellites", "hdop", "vdop", "pdop", "geoidheight", "battery"]


def ingest_log_files(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Parse the counted CSV uploads into fix rows.

    With ``write=True`` the parsed rows are written as a fix table and the
    rejected lines as a quarantine table; the written parsed rows are returned.
    """
    if not write:
        return log_lines.parse_log_lines(tables.log_lines(spark, data_dir))[0]
    # Both tables come from one tokenization of every line: the judged lines
    # are kept (memory, then local disk) for the two writes and dropped after.
    judged = log_lines.judge_log_lines(tables.log_lines(spark, data_dir))[0].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed, rejected = log_lines.split_judged(judged)
        parsed_path = work_path(spark, "parsed_fixes")
        parsed.write.parquet(parsed_path)
        rejected.write.parquet(work_path(spark, "line_quarantine"))
    finally:
        judged.unpersist()
    return spark.read.parquet(parsed_path).select(*parsed.columns)


@contextmanager
def lines_parsed_once(spark: SparkSession, data_dir: str) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """What :func:`stridekit.sources.log_lines.parse_log_lines` gives, for several uses that share one tokenization of every line."""
    judged, uploads = log_lines.judge_log_lines(tables.log_lines(spark, data_dir))
    judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield (*log_lines.split_judged(judged), uploads)
    finally:
        judged.unpersist()


def quarantine_log_lines(spark: SparkSession, data_dir: str, write: bool = True,
                         lines: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Rejected data lines of the counted CSV uploads, written as their own table.

    ``lines`` are the uploads as :func:`lines_parsed_once` gives them.
    """
    _, rejected, _ = lines or log_lines.parse_log_lines(tables.log_lines(spark, data_dir))
    if not write:
        return rejected
    path = work_path(spark, "line_quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path).select(*rejected.columns)


def merged_fix_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fixes with the latest uploads merged in, file by file (lazy)."""
    parsed, _, uploads = log_lines.parse_log_lines(tables.log_lines(spark, data_dir))
    return fix_store.upsert_fix_store(tables.fixes(spark, data_dir), parsed, uploads)


def preview_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the waiting uploads would change in the stored fixes: one row per upload, nothing written."""
    parsed, _, uploads = log_lines.parse_log_lines(tables.log_lines(spark, data_dir))
    return fix_store.preview_upsert(tables.fixes(spark, data_dir), parsed, uploads)


def upsert_fix_store(spark: SparkSession, data_dir: str, store_path: str | None = None,
                     lines: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Merge the uploads into the fix store in place and return it.

    ``store_path`` is a store that earlier calls left; where there is none yet,
    it starts with the stored fixes. By default a new one is made.
    ``lines`` are the uploads as :func:`lines_parsed_once` gives them.
    """
    path = store_path or work_path(spark, "fix_store")
    base = None if fix_store.store_versions(spark, path) else tables.fixes(spark, data_dir)
    parsed, _, uploads = lines or log_lines.parse_log_lines(tables.log_lines(spark, data_dir))
    fix_store.merge_into_fix_store(spark, path, parsed, uploads, base)
    return fix_store.read_fix_store(spark, path)


def import_runner_folder(spark: SparkSession, folder: str, zones: DataFrame, keys: Sequence[str] = (), pattern: str = "*.csv",
                         default_tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Write the point table and the session statistics of a folder of CSV recordings and return both.

    The files need no athlete column: a plain folder is one runner's. With
    ``keys``, sub-folders such as ``athlete_id=7/`` hold one runner each.
    """
    keys = list(keys)
    fixes = write_table(recordings.read_recordings(spark, folder, keys, pattern), spark, "recordings", [])
    points = P.build_point_table(fixes, zones, keys, default_tz, extra=["next_elevation_ft"], measures=MORE_MEASURES)
    stored = write_table(points, spark, "points", ["track_date"])
    summary = write_table(S.session_summary(stored, keys), spark, "summary", ["track_date"])
    return stored.drop("next_elevation_ft"), summary
