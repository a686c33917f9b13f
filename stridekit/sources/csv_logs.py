"""Reading folders of logger CSV files directly.

Spark binds an explicit CSV schema by position; with ``enforceSchema=False``
it checks the header against the schema and fails on a different layout
instead of silently swapping columns. Files with another layout are read
with their own schema and aligned by column name. Quotes inside a quoted
field are doubled, as RFC 4180 writers do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridekit.sources.tables import FIX_SCHEMA, LOG_COLUMNS

LOG_FILE_SCHEMA = T.StructType([FIX_SCHEMA[c] for c in LOG_COLUMNS])
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def file_name(path: Column) -> Column:
    """The name of a file as it is on disk; Spark gives paths percent-encoded, but with ``+`` for itself."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def scan_track_files(spark: SparkSession, path: str, schema: T.StructType = LOG_FILE_SCHEMA) -> DataFrame:
    """Every ``*.csv`` file directly in ``path``: header row, ISO-8601 UTC times, empty field = missing.

    Adds ``source_file`` (the file name) for lineage. Header-only files add no rows.
    Hive-style sub-folders (``athlete_id=7/``) become columns, as Spark reads them.
    """
    return (
        spark.read.schema(schema)
        .options(header=True, pathGlobFilter="*.csv", enforceSchema=False, timestampFormat=CSV_TIME_FORMAT,
                 escape='"', mode="FAILFAST")
        .csv(path)
        .withColumn("source_file", file_name(F.col("_metadata.file_path")))
    )


def scan_track_folders(spark: SparkSession, layouts: Mapping[str, T.StructType]) -> DataFrame:
    """One header-checked scan per folder of same-layout files, stacked by column name.

    ``layouts`` maps each folder to the schema of its files' header. Columns a
    layout lacks are NULL in its rows.
    """
    return union_track_logs(*(scan_track_files(spark, path, schema) for path, schema in layouts.items()))


def union_track_logs(*logs: DataFrame) -> DataFrame:
    """Stack logs by column name, keeping duplicates and filling absent columns with NULL."""
    if not logs:
        raise ValueError("no logs given")
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log, allowMissingColumns=True)
    return out
