"""Stored Parquet tables of a data folder, with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIX_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("satellites", T.DoubleType()),
    T.StructField("provider", T.StringType()),
    T.StructField("hdop", T.DoubleType()),
    T.StructField("vdop", T.DoubleType()),
    T.StructField("pdop", T.DoubleType()),
    T.StructField("geoidheight", T.DoubleType()),
    T.StructField("ageofdgpsdata", T.DoubleType()),
    T.StructField("dgpsid", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("battery", T.DoubleType()),
    T.StructField("annotation", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])
FIX_COLUMNS = [f.name for f in FIX_SCHEMA.fields]
# The 18 columns a phone log file carries, in the logger's order.
LOG_COLUMNS = FIX_COLUMNS[2:20]

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("tz", T.StringType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("ring", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]))),
])

ATHLETE_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("home_tz", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("birth_year", T.IntegerType()),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
    T.StructField("labeled_by", T.StringType()),
])

STREET_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
])

RECEIPT_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("announced_at", T.TimestampType()),
])

SCHEMAS = {
    "gps_fixes": FIX_SCHEMA,
    "log_lines": LOG_LINE_SCHEMA,
    "zone_shapes": ZONE_SCHEMA,
    "athletes": ATHLETE_SCHEMA,
    "activity_labels": LABEL_SCHEMA,
    "street_fixes": STREET_SCHEMA,
    "upload_receipts": RECEIPT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference, column pruning kept)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_fixes")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_shapes")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athletes")


def activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_labels")


def street_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "street_fixes")


def upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_receipts")
