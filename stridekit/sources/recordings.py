"""Folders of logger CSV files as the phone wrote them, whatever their header layouts.

Files are read as plain text lines, in splits of any size, and every line is
bound to the columns that its own file's header names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.sources.csv_logs import file_name
from stridekit.sources.log_lines import bound_lines, reject_reason, typed_columns


def read_recordings(spark: SparkSession, path: str, keys: Sequence[str] = (), pattern: str = "*.csv") -> DataFrame:
    """Fix rows of all files in ``path`` whose names match ``pattern``.

    ``keys`` names sub-folder columns that tell the runners apart
    (``athlete_id=7/``); a folder of one runner's files needs none. Columns that
    a file lacks are NULL, unknown ones are ignored, and lines that
    :func:`~stridekit.sources.log_lines.reject_reason` rejects are left out, as for uploads.
    """
    text = spark.read.option("pathGlobFilter", pattern).text(path, lineSep="\n").select(
        *keys, F.col("_metadata.file_path").alias("upload_id"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"))
    # Row numbers rise within a split, so the first row of a file's first split is its header.
    first = (text.where(F.col("start") == 0).withColumn("row", F.monotonically_increasing_id())
             .groupBy("upload_id", *keys).agg(F.min_by("line", "row").alias("line")))
    # The header also runs as a data line, which its time column rejects.
    lines = first.select("upload_id", F.lit(1).alias("line_no"), "line").unionByName(
        text.select("upload_id", F.lit(2).alias("line_no"), "line"))
    files = first.select("upload_id", *keys, file_name(F.col("upload_id")).alias("source_file"))
    kept = bound_lines(lines, files).where(reject_reason().isNull())
    return kept.select(*keys, "source_file", *typed_columns())
