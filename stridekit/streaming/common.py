"""Stream sources, batch-keyed sinks and a runner shared by the streaming jobs."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stridekit.sources.tables import FIX_SCHEMA, LABEL_SCHEMA, LOG_LINE_SCHEMA, RECEIPT_SCHEMA

BATCH = "batch_id"
#: Received rows are kept in this many parts by athlete, so that a batch rereads only the parts it touches.
PART, PARTS = "part", 64


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def files_per_batch(spark: SparkSession, path: str, batches: int = 8) -> int:
    """How many files a batch takes so that the Parquet files in ``path`` make about ``batches`` batches.

    Every batch has a fixed cost, so a backlog of many files is better read in few large ones.
    """
    return max(1, math.ceil(len(spark.read.schema("x int").parquet(path).inputFiles()) / batches))


def fix_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return parquet_stream(spark, path, FIX_SCHEMA, max_files_per_trigger)


def label_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return parquet_stream(spark, path, LABEL_SCHEMA, max_files_per_trigger)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return parquet_stream(spark, path, LOG_LINE_SCHEMA, max_files_per_trigger)


def receipt_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return parquet_stream(spark, path, RECEIPT_SCHEMA, max_files_per_trigger)


def batch_path(root: str, name: str, batch_id: int) -> str:
    """Folder of one micro-batch's output for table ``name``."""
    return os.path.join(root, name, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) one micro-batch's rows of table ``name``."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def written_batch(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows of table ``name`` and read them back, so that they are computed once."""
    write_batch(df, root, name, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(root, name, batch_id))


def week_of(ts: Column) -> Column:
    """Number of the week (UTC) of an instant; received rows kept by week are read only where needed."""
    return F.floor(F.unix_seconds(ts) / (7 * 86400)).cast("int")


def append_received(rows: DataFrame, root: str, name: str, batch_id: int, schema: StructType) -> DataFrame:
    """Keep a micro-batch's rows and return all rows received so far in the parts that it touches.

    Rows carry ``batch_id``. All rows of an athlete lie in one part; the driver sees
    the numbers of the touched parts only.
    """
    part = F.pmod(F.xxhash64("athlete_id"), F.lit(PARTS)).cast("int")
    (rows.select(*schema.fieldNames(), part.alias(PART)).hint("rebalance", PART)
     .write.mode("overwrite").partitionBy(PART).parquet(batch_path(root, name, batch_id)))
    log = read_log(rows.sparkSession, root, name, StructType([*schema.fields, StructField(PART, IntegerType())]), upto=batch_id)
    touched = [r[PART] for r in log.where(F.col(BATCH) == batch_id).select(PART).distinct().collect()]
    return log.where(F.col(PART).isin(touched)).drop(PART)


def read_log(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
             upto: int | None = None) -> DataFrame | None:
    """All batches of table ``name`` (optionally up to batch ``upto``), with ``batch_id``."""
    path = os.path.join(root, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(schema.fields + [StructField(BATCH, LongType())]))
    df = reader.option("basePath", path).parquet(path)
    if upto is not None:
        df = df.where(F.col(BATCH) <= upto)
    return df


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``log`` from the latest batch that wrote each key."""
    newest = log.groupBy(*keys).agg(F.max(BATCH).alias("_newest"))
    return log.join(newest, keys, "inner").where(F.col(BATCH) == F.col("_newest")).drop("_newest")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, where it may outgrow the executors' memory.

    Each part of the state has a fixed cost in every batch, so a new stream has at most two for each core.
    A restarted stream keeps the number that its checkpoint names.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                "spark.sql.shuffle.partitions": str(parts)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_available(query_builder, checkpoint: str):
    """Start a stream with an available-now trigger, wait until the input is consumed."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
