"""The incremental refresh ends where a full rebuild on the merged store ends, whatever the stops."""

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import box_zones, make_fixes, ts
from sqlcheck import rows_of
from stridekit.operators import points as P
from stridekit.plans import refresh
from stridekit.sources import fix_store, log_lines, tables
from stridekit.streaming.common import read_log


def _rows(df):
    cols = sorted(df.columns)
    return sorted(rows_of([r.asDict() for r in df.select(*cols).collect()], cols), key=str)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(v))
            else:
                assert u == v


def _full(spark, fixes, zones, lines):
    parsed, _, uploads = log_lines.parse_log_lines(lines)
    return _rows(P.build_point_table(fix_store.upsert_fix_store(fixes, parsed, uploads), zones))


def test_late_uploads_stops_and_batch_sizes_lose_nothing(spark, sf001):
    fixes, zones, lines = (tables.fixes(spark, sf001), tables.zones(spark, sf001), tables.log_lines(spark, sf001))
    ids = sorted(r.upload_id for r in lines.select("upload_id").distinct().collect())
    root = tempfile.mkdtemp(prefix="refresh-")
    some = lines.where(F.col("upload_id").isin(ids[1::2]))
    assert refresh.refresh(spark, fixes, zones, some, root, batch_uploads=len(ids) // 3, stop_after=1) == 1
    # A batch that stopped after recording its uploads takes the same ones again.
    refresh.write_batch(some.select("upload_id", "uploaded_at").distinct().orderBy("uploaded_at", "upload_id").limit(1),
                        root, "uploads", 2)
    # The other uploads, older ones among them, arrive before the run goes on.
    last = refresh.refresh(spark, fixes, zones, lines, root)
    _same(_rows(refresh.current_points(spark, root)), _full(spark, fixes, zones, lines))
    assert refresh.refresh(spark, fixes, zones, lines, root) == last  # nothing is left to do


def test_no_uploads_and_one_upload(spark, sf001):
    fixes, zones, lines = (tables.fixes(spark, sf001), tables.zones(spark, sf001), tables.log_lines(spark, sf001))
    root = tempfile.mkdtemp(prefix="refresh-")
    assert refresh.refresh(spark, fixes, zones, lines.limit(0), root) == 0
    one = lines.where(F.col("upload_id") == lines.agg(F.min("upload_id")).first()[0])
    assert refresh.refresh(spark, fixes, zones, one, root) == 1
    _same(_rows(refresh.current_points(spark, root)), _full(spark, fixes, zones, one))


def test_the_job_writes_the_store_and_goes_on_where_it_was(spark, sf001, tmp_path):
    fixes, zones, lines = (tables.fixes(spark, sf001), tables.zones(spark, sf001), tables.log_lines(spark, sf001))
    parsed, _, uploads = log_lines.parse_log_lines(lines)
    root = str(tmp_path / "state")
    ids = [r.upload_id for r in lines.select("upload_id").distinct().collect()]
    refresh.refresh(spark, fixes, zones, lines.where(F.col("upload_id").isin(ids[::2])), root)
    refresh.update_fix_store(spark, fixes, root, f"{root}/store")
    points = refresh.incremental_point_refresh(spark, sf001, root)
    assert _rows(fix_store.read_fix_store(spark, f"{root}/store")) == _rows(fix_store.upsert_fix_store(fixes, parsed, uploads))
    _same(_rows(points), _full(spark, fixes, zones, lines))


def test_state_is_named_for_what_the_tables_hold(spark, sf001):
    fixes = tables.fixes(spark, sf001)
    assert refresh.table_digest(fixes) == refresh.table_digest(fixes.repartition(5))
    assert refresh.table_digest(fixes) != refresh.table_digest(fixes.withColumn("lat", F.col("lat") + 1e-9))


def test_a_backlog_takes_few_batches(spark, sf001):
    fixes, zones, lines = (tables.fixes(spark, sf001), tables.zones(spark, sf001), tables.log_lines(spark, sf001))
    root = tempfile.mkdtemp(prefix="refresh-")
    assert refresh.refresh(spark, fixes, zones, lines, root, batch_uploads=1) == refresh.BACKLOG_BATCHES
    _same(_rows(refresh.current_points(spark, root)), _full(spark, fixes, zones, lines))


def _upload(number, name, uploaded_at, *rows, header="time,lat,lon"):
    return [(number, 1, name, ts(uploaded_at), i, line) for i, line in enumerate([header, *rows], 1)]


@pytest.mark.parametrize("older_state", [False, True])
def test_zone_changes_and_odd_files_end_as_a_full_rebuild(spark, tmp_path, monkeypatch, older_state):
    # Invented fixes and uploads. The first upload moves the athlete to another zone, the others remove, replace and bring back a file.
    zones = box_zones(spark, [(1, "America/Los_Angeles", 30.0, 50.0, -130.0, -110.0), (2, "Asia/Tokyo", 30.0, 50.0, 130.0, 150.0)])
    late = [{"time": f"2024-03-0{day}T23:59:5{s}Z", "lat": 40.0, "lon": -120.0} for day in (1, 2) for s in (1, 1, 2)]
    fixes = (make_fixes(spark, late, source_file="a.csv", uploaded_at=ts("2024-03-05T00:00:00Z"))
             .union(make_fixes(spark, [{"time": "2024-03-04T12:00:00Z"}, {"time": None, "lat": 40.0, "lon": -120.0}], athlete_id=2, source_file=None))
             .union(make_fixes(spark, [{"time": "2024-03-04T08:00:00Z", "lat": 40.0}], source_file="b.csv", uploaded_at=ts("2024-03-05T00:00:00Z"))))
    uploads = [_upload(1, "c.csv", "2024-03-06T00:00:00Z", "2024-02-01T20:00:00.000Z,40.0,140.0"),
               _upload(2, "a.csv", "2024-03-07T00:00:00Z", "2024-03-02T23:59:51.000Z,40.0,-120.0"),
               _upload(3, "b.csv", "2024-03-08T00:00:00Z"),
               _upload(4, "a.csv", "2024-03-09T00:00:00Z", header="")]
    if older_state:
        monkeypatch.setattr(refresh, "read_log", lambda spark, root, name, *a, **b: None if name == "files" else read_log(spark, root, name, *a, **b))
    for n in (3, 4):
        lines = spark.createDataFrame(sum(uploads[:n], []), tables.LOG_LINE_SCHEMA)
        assert refresh.refresh(spark, fixes, zones, lines, str(tmp_path)) == n - 2
        # Fixes without a time belong to no track.
        _same(_rows(refresh.current_points(spark, str(tmp_path))), _full(spark, fixes.where("time IS NOT NULL"), zones, lines))
    # The tracks of a batch are found in one pass over the stored fixes, and the point table is read once.
    either = refresh.current_store(spark, str(tmp_path), fixes, 1, 2)
    assert either.count() == fixes.count() - 1 + 2  # b.csv stays removed; c.csv and the first upload of a.csv add a row each
    assert refresh.current_points(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
