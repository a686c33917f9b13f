"""Uploads turned into fixes file by file, each once all of its lines have arrived.

A phone announces how many lines a file has before it sends them. Lines wait in
the stream's state, on the executors' disks, until they are numbered exactly 1 to
that count. Then the file is parsed and its lines leave the state. A broken-off
upload thus never takes the place of an earlier good one. Lines and announcements
may come in any order, over any number of batches, and more than once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stridekit.sources import log_lines
from stridekit.sources.tables import FIX_SCHEMA, LOG_LINE_SCHEMA
from stridekit.streaming.common import BATCH, latest_per_key, read_log, run_available, state_on_disk, write_batch

LINE = "athlete_id long, source_file string, uploaded_us long, line_no int, line string"
LINE_COLUMNS = ["athlete_id", "source_file", "uploaded_us", "line_no", "line"]
PROGRESS = T.StructType().add("upload_id", "long").add("announced", "long").add("received", "long").add("whole", "boolean")
UPLOADS = T.StructType(LOG_LINE_SCHEMA.fields[:4])
PARSED = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()), *FIX_SCHEMA.fields])
REJECTED = T.StructType([*UPLOADS.fields[:3], *LOG_LINE_SCHEMA.fields[4:]]).add("reason", "string")
#: What the stream tells: a line of an upload that became whole, or an upload's progress.
Event = Row("upload_id", *LINE_COLUMNS, *PROGRESS.names[1:])
CHUNK = 10_000


class WholeUploads(StatefulProcessor):
    """Holds the lines of one upload until it is whole, then lets them go; tells its progress each time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", "announced long, released boolean, numbers binary")
        self.lines = handle.getListState("lines", LINE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        announced, released, numbers = self.progress.get() or (None, False, b"")
        # The line numbers that came; once the upload is released, only those beyond the announced ones.
        seen = set(array("i", bytes(numbers)))
        chunk = []
        for row in rows:
            if row.announced is not None:
                announced = row.announced
            elif row.line_no not in seen and not (released and 1 <= row.line_no <= announced):
                seen.add(row.line_no)
                if not released:
                    chunk.append(tuple(row[c] for c in LINE_COLUMNS))
                if len(chunk) == CHUNK:
                    self.lines.appendList(chunk)
                    chunk = []
        if chunk:
            self.lines.appendList(chunk)
        received = len(seen) + (announced if released else 0)
        whole = received == announced and (released or not seen or (min(seen) == 1 and max(seen) == announced))
        if whole and not released:
            for line in self.lines.get():
                yield Event(*key, *line, None, None, None)
            self.lines.clear()
            released, seen = True, set()
        self.progress.update((announced, released, array("i", seen).tobytes()))
        yield Event(*key, *[None] * len(LINE_COLUMNS), announced, received, whole)


def run_whole_uploads(lines: DataFrame, receipts: DataFrame, root: str, checkpoint: str):
    """Parse each upload of a stream of lines once it is whole; ends when the available input is consumed.

    ``receipts`` is a stream of announcements (upload_id, n_lines), one for each
    upload. An upload without one is held. A line numbered beyond the announced
    count makes an upload unfit, even after its release.
    """
    arrivals = lines.select("upload_id", "athlete_id", "source_file", F.unix_micros("uploaded_at").alias("uploaded_us"), "line_no", "line")
    announcements = receipts.where(F.col("n_lines") >= 0).select("upload_id", F.col("n_lines").alias("announced"))
    events = arrivals.unionByName(announcements, allowMissingColumns=True).groupBy("upload_id").transformWithState(
        WholeUploads(), f"upload_id long, {LINE}, announced long, received long, whole boolean", "Append", "None")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        released = batch.where(F.col("line_no").isNotNull()).withColumn("uploaded_at", F.timestamp_micros("uploaded_us")).select(*LOG_LINE_SCHEMA.names)
        uploads = (released.where(F.col("source_file").endswith(".csv"))
                   .groupBy("upload_id", "athlete_id", "source_file").agg(F.max("uploaded_at").alias("uploaded_at")))
        judged = log_lines.bound_lines(released, uploads).withColumn("reason", log_lines.reject_reason())
        parsed, rejected = log_lines.split_judged(judged)
        write_batch(parsed, root, "parsed", batch_id)
        write_batch(rejected, root, "rejected", batch_id)
        write_batch(uploads, root, "uploads", batch_id)
        write_batch(batch.where(F.col("line_no").isNull()).select(*PROGRESS.names), root, "progress", batch_id)
        batch.unpersist()

    with state_on_disk(lines.sparkSession):
        return run_available(events.writeStream.foreachBatch(sink), checkpoint)


def _table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    log = read_log(spark, root, name, schema)
    return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])) if log is None else log


def upload_progress(spark: SparkSession, root: str) -> DataFrame:
    """Announced and received lines of every upload known so far, and whether it is whole."""
    return latest_per_key(_table(spark, root, "progress", PROGRESS), ["upload_id"]).drop(BATCH)


def held_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that are not whole: announced (NULL without a receipt) and received line counts."""
    return upload_progress(spark, root).where(~F.coalesce("whole", F.lit(False))).drop("whole")


def _of_counted_uploads(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of the latest whole upload of each file; one small row per upload decides which that is."""
    whole = _table(spark, root, "uploads", UPLOADS).join(upload_progress(spark, root).where("whole"), "upload_id", "left_semi")
    counted = log_lines.counted_uploads(whole)
    return _table(spark, root, name, schema).drop(BATCH).join(counted, "upload_id", "left_semi")


def read_whole_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Fixes of the latest whole upload of each file."""
    return _of_counted_uploads(spark, root, "parsed", PARSED).select(*log_lines.PARSED_COLUMNS)


def read_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the latest whole upload of each file had rejected, with the reason."""
    return _of_counted_uploads(spark, root, "rejected", REJECTED)
