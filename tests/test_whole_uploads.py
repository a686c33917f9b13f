"""Uploads become fixes once they are whole, whatever the order of arrival, the batches and the stops."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import ts
from stridekit.sources import log_lines, tables
from stridekit.sources.tables import LOG_LINE_SCHEMA, RECEIPT_SCHEMA
from stridekit.streaming import common, uploads


class Stopped(Exception):
    """Stands for a failure in the middle of a batch, made up for the test."""


class Phone:
    """Sends lines and receipts to a pair of watched folders."""

    def __init__(self, spark):
        self.spark = spark
        self.lines, self.receipts, self.root = (tempfile.mkdtemp(prefix=p) for p in ("lines-", "receipts-", "whole-"))

    def run(self, lines=None, receipts=None):
        for frame, folder in ((lines, self.lines), (receipts, self.receipts)):
            if frame is not None:
                frame.coalesce(1).write.mode("append").parquet(folder)
        uploads.run_whole_uploads(common.line_stream(self.spark, self.lines), common.receipt_stream(self.spark, self.receipts),
                                  self.root, os.path.join(self.root, "_ckpt"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_equals_the_batch_job_over_whole_uploads(spark, sf01, monkeypatch):
    lines, receipts = tables.log_lines(spark, sf01), tables.upload_receipts(spark, sf01)
    phone = Phone(spark)
    for part in lines.randomSplit([1.0, 1.0, 1.0], seed=5):  # every upload is spread over the batches
        part.coalesce(1).write.mode("append").parquet(phone.lines)
    lines.sample(0.1, seed=1).coalesce(1).write.mode("append").parquet(phone.lines)  # some lines come twice
    for part in receipts.randomSplit([1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(phone.receipts)
    write, stopped = uploads.write_batch, []

    def failing(df, base, table, batch):
        if (table, batch) == ("progress", 2) and not stopped:
            stopped.append(True)
            raise Stopped
        write(df, base, table, batch)
    monkeypatch.setattr(uploads, "write_batch", failing)
    with pytest.raises(Exception, match="Stopped"):
        phone.run()
    phone.run()

    counts = lines.groupBy("upload_id").agg(F.countDistinct("line_no").alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi"))
    whole = counts.join(receipts, "upload_id").where("n = n_lines and lo = 1 and hi = n_lines")
    kept = lines.join(whole, "upload_id", "left_semi")
    got = rows(uploads.read_whole_uploads(spark, phone.root))
    assert got == rows(log_lines.ingest_log_files(kept)) and got
    assert rows(uploads.read_rejected_lines(spark, phone.root).select("upload_id", "line_no", "reason")) == \
        rows(log_lines.quarantine_log_lines(kept).select("upload_id", "line_no", "reason"))
    n_held = lines.select("upload_id").union(receipts.select("upload_id")).distinct().join(whole, "upload_id", "left_anti").count()
    assert uploads.held_uploads(spark, phone.root).count() == n_held > 0


def test_only_whole_uploads_replace_earlier_ones(spark):
    big = 2**60 + 1  # such a number does not fit into a float

    def sent(upload, *numbers, hour=10):
        text = {1: "time,lat,lon", 2: "2024-03-01T10:00:00.000Z,45.0,7.0", 3: "2024-03-01T10:00:01.000Z,45.1,7.1"}
        return spark.createDataFrame([(upload, big, "a.csv", ts(f"2024-03-01T{hour}:00:00Z"), n, text.get(n, "?")) for n in numbers], LOG_LINE_SCHEMA)

    def told(upload, n):
        return spark.createDataFrame([(upload, n, ts("2024-03-01T09:00:00Z"))], RECEIPT_SCHEMA)

    def now():
        found = uploads.read_whole_uploads(spark, phone.root).collect()
        assert {r.athlete_id for r in found} <= {big}
        held = uploads.held_uploads(spark, phone.root).orderBy("upload_id").collect()
        return sorted((r.upload_id, r.line_no) for r in found), [tuple(r) for r in held]

    phone = Phone(spark)
    phone.run(sent(1, 2, 1), told(1, 2))
    assert now() == ([(1, 2)], [])
    phone.run(sent(2, 3, 1, hour=11), told(2, 3))
    assert now() == ([(1, 2)], [(2, 3, 2)])  # broken off so far: the earlier upload stands
    phone.run(sent(3, 1, 2, hour=12))
    assert now() == ([(1, 2)], [(2, 3, 2), (3, None, 2)])  # never announced
    phone.run(sent(2, 2, 2, 3, hour=11))
    assert now() == ([(2, 2), (2, 3)], [(3, None, 2)])
    phone.run(sent(2, 4, hour=11), told(3, 3))
    assert now() == ([(1, 2)], [(2, 3, 4), (3, 3, 2)])  # a line too many makes it unfit after all
