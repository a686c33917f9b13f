"""Final states of the streaming jobs' label and position logic, checked against SQL on small tables."""

import os
import tempfile

import pytest

from sqlcheck import compare, duck, rows_of
from stridekit.plans import ingest, tracks_sql
from stridekit.plans.quality_sql import ALL_FIX_COLUMNS
from stridekit.sources import tables
from stridekit.streaming import common
from stridekit.streaming import jobs as J
from stridekit.streaming import reference_sql as R


def _stage(df, order_col, n=4):
    out = tempfile.mkdtemp(prefix="stage-")
    from pyspark.sql import functions as F
    keyed = df.withColumn("_o", F.unix_micros(order_col).cast("double"))
    cuts = keyed.approxQuantile("_o", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = keyed
        if lo is not None:
            part = part.where(F.col("_o") > lo)
        if hi is not None:
            part = part.where(F.col("_o") <= hi)
        part.drop("_o").coalesce(1).write.mode("append").parquet(out)
    return out


def test_latest_position(spark, sf001):
    src = common.fix_stream(spark, _stage(tables.fixes(spark, sf001), "uploaded_at"))
    root = tempfile.mkdtemp(prefix="latest-")
    J.run_latest_position(src, root, os.path.join(root, "_ckpt"))
    compare(J.read_latest_position(spark, root), duck(sf001), R.LATEST_POSITION_SQL, ["athlete_id"])


def test_label_current(spark, sf01):
    src = common.label_stream(spark, _stage(tables.activity_labels(spark, sf01), "labeled_at"))
    root = tempfile.mkdtemp(prefix="labels-")
    J.run_label_current(src, root, os.path.join(root, "_ckpt"))
    compare(J.read_label_current(spark, root), duck(sf01), R.CURRENT_LABEL_SQL, ["athlete_id", "source_file"])


def test_fix_dedupe_survives_restart(spark, sf001):
    fixes = tables.fixes(spark, sf001)
    staged = _stage(fixes, "uploaded_at")
    out = tempfile.mkdtemp(prefix="dedupe-")
    ckpt = os.path.join(out, "_ckpt")
    sink = os.path.join(out, "rows")
    J.run_fix_dedupe(common.fix_stream(spark, staged, max_files_per_trigger=1), sink, ckpt)
    # A second copy of the whole table arrives after a restart: nothing new is written.
    fixes.coalesce(1).write.mode("append").parquet(staged)
    J.run_fix_dedupe(common.fix_stream(spark, staged, max_files_per_trigger=1), sink, ckpt)
    compare(spark.read.parquet(sink), duck(sf001), R.DISTINCT_FIX_ROWS_SQL, ALL_FIX_COLUMNS)


def test_a_new_stream_has_few_parts_of_state(spark, sf001):
    staged = _stage(tables.fixes(spark, sf001), "uploaded_at", n=2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for run in (J.run_fix_dedupe, J.run_latest_position):
            root = tempfile.mkdtemp(prefix="state-")
            run(common.fix_stream(spark, staged), os.path.join(root, "out"), os.path.join(root, "ckpt"))
            parts = [p for p in os.listdir(os.path.join(root, "ckpt", "state", "0")) if p.isdigit()]
            assert 1 <= len(parts) <= 2 * spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


class Stopped(Exception):
    """Stands for a failure in the middle of a batch, made up for the test."""


def _stop_once_at(monkeypatch, name, batch_id):
    """The first write of table ``name`` in that batch fails, after the batch's earlier writes."""
    write, stopped = J.write_batch, []

    def failing(df, root, table, batch):
        if (table, batch) == (name, batch_id) and not stopped:
            stopped.append(True)
            raise Stopped
        write(df, root, table, batch)
    monkeypatch.setattr(J, "write_batch", failing)


def test_track_totals_survive_a_stop_in_a_batch(spark, sf001, monkeypatch):
    staged, zones = _stage(tables.fixes(spark, sf001), "uploaded_at"), tables.zones(spark, sf001)
    root = tempfile.mkdtemp(prefix="totals-")
    _stop_once_at(monkeypatch, "touched", 1)
    with pytest.raises(Exception, match="Stopped"):
        J.run_track_totals(common.fix_stream(spark, staged), zones, root, os.path.join(root, "_ckpt"))
    J.run_track_totals(common.fix_stream(spark, staged), zones, root, os.path.join(root, "_ckpt"))
    compare(J.read_track_totals(spark, root), duck(sf001), tracks_sql.SESSION_TOTALS_SQL, ["athlete_id", "track_date"])


def test_upload_ingest_survives_a_stop_in_a_batch(spark, sf001, monkeypatch):
    staged, base = _stage(tables.log_lines(spark, sf001), "uploaded_at"), tables.fixes(spark, sf001)
    root = tempfile.mkdtemp(prefix="uploads-")
    _stop_once_at(monkeypatch, "file_versions", 1)
    with pytest.raises(Exception, match="Stopped"):
        J.run_upload_ingest(common.line_stream(spark, staged), base, root, os.path.join(root, "_ckpt"))
    J.run_upload_ingest(common.line_stream(spark, staged), base, root, os.path.join(root, "_ckpt"))
    got = J.write_ingested_store(spark, root, base, os.path.join(root, "store"))
    want = ingest.merged_fix_store(spark, sf001)

    def rows(df):
        return sorted(rows_of([r.asDict() for r in df.collect()], want.columns), key=str)
    assert rows(got) == rows(want) != []


def test_many_waiting_files_make_few_batches(spark, tmp_path):
    spark.range(40).selectExpr("id AS athlete_id", "timestamp_seconds(id) AS time", "1D AS lat", "2D AS lon").repartition(20).write.parquet(f"{tmp_path}/in")
    batches = []
    stream = common.fix_stream(spark, f"{tmp_path}/in", common.files_per_batch(spark, f"{tmp_path}/in", 4))
    common.run_available(stream.writeStream.foreachBatch(lambda batch, _: batches.append(batch.count())), f"{tmp_path}/ckpt")
    assert len(batches) == 4 and sum(batches) == 40


def test_a_batch_recomputes_only_the_tracks_it_changes(spark, tmp_path):
    """Three uploads made up for the test: two days, one more fix on the second, then an earlier fix in another zone."""
    zones = spark.createDataFrame([(1, "Pacific/Auckland", -50.0, -30.0, 160.0, 179.0, None)], tables.ZONE_SCHEMA)
    root, staged = f"{tmp_path}/totals", f"{tmp_path}/in"
    uploads = [[("2024-01-01 15:00:00", 1.0), ("2024-01-03 15:00:00", 1.0)], [("2024-01-03 15:10:00", 1.0)], [("2023-12-01 15:00:00", -40.0)]]
    touched = []
    for upload in uploads:
        rows = spark.createDataFrame([(7, time, lat, 170.0) for time, lat in upload], "athlete_id long, time string, lat double, lon double")
        rows.withColumn("time", rows.time.cast("timestamp")).coalesce(1).write.mode("append").parquet(staged)
        J.run_track_totals(common.fix_stream(spark, staged), zones, root, f"{root}/_ckpt")
        touched.append(spark.read.parquet(common.batch_path(root, "touched", len(touched))).count())
    assert touched == [2, 1, 6]
    got = sorted((str(r.track_date), r.n_points) for r in J.read_track_totals(spark, root).collect())
    assert got == [("2023-12-02", 1), ("2024-01-02", 1), ("2024-01-04", 2)]
