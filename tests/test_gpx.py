"""GPX documents read back, and thinned tracks against a plain loop."""

import datetime as dt
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from helpers import ts
from stridekit.functions.geodesy import vincenty_inverse
from stridekit.operators import thinning
from stridekit.plans import publish, tracks
from stridekit.sources import gpx

DAY = dt.date(2024, 3, 1)
POINTS = "athlete_id long, track_date date, ts timestamp, lat double, lon double, elevation_ft double"
NS = "{http://www.topografix.com/GPX/1/1}"


def read(text):
    root = ET.fromstring(text.encode())
    assert root.tag == f"{NS}gpx" and root.get("version") == "1.1" and len(root.findall(f"{NS}trk")) == 1
    return [[(p.find(f"{NS}time").text, float(p.get("lat")), float(p.get("lon")), None if p.find(f"{NS}ele") is None else float(p.find(f"{NS}ele").text))
             for p in segment] for segment in root.iter(f"{NS}trkseg")]


def test_documents_read_back(spark):
    at = lambda s: ts("2024-03-01T10:00:00Z") + dt.timedelta(seconds=s)
    rows = [(1, DAY, at(1801), 45.5, 180.0, None), (1, DAY, at(0), 45.123456789, 7.0, 328.084), (1, DAY, at(3602), -1e-9, 7.5, -3.0),
            (1, DAY, at(5), None, 7.0, 1.0), (1, DAY, at(6), 91.0, 7.0, 1.0), (2, DAY, at(0), None, None, None)]
    [found] = gpx.gpx_documents(spark.createDataFrame(rows, POINTS)).collect()
    assert (found.athlete_id, found.n_points, found.n_segments) == (1, 3, 2 + 1)
    one, two, three = read(found.gpx)
    assert one == [("2024-03-01T10:00:00Z", 45.123456789, 7.0, 100.0)] and two == [("2024-03-01T10:30:01Z", 45.5, -180.0, None)]
    assert three[0][0] == "2024-03-01T11:00:02Z" and three[0][3] == pytest.approx(-0.914, abs=1e-3)


def test_every_track_has_its_file(spark, sf001, tmp_path):
    documents = publish.export_gpx(spark, sf001, str(tmp_path)).collect()
    points = tracks.point_table(spark, sf001).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    assert sorted((r.athlete_id, r.track_date, r.n_points) for r in documents) == sorted(map(tuple, points.groupBy("athlete_id", "track_date").count().collect()))
    assert sum(len(files) for _, _, files in os.walk(tmp_path)) == len(documents)
    for r in documents:
        segments = read((tmp_path / str(r.athlete_id) / f"{r.track_date}.gpx").read_text())
        assert len(segments) == r.n_segments and sum(map(len, segments)) == r.n_points


def test_few_documents_are_in_python_at_once(spark, tmp_path):
    documents = spark.range(2).selectExpr("id AS athlete_id", "DATE'2024-03-01' AS track_date", "concat('made up ', id) AS gpx")
    written = gpx.write_gpx_files(documents, str(tmp_path))
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan and "Pandas" not in plan
    assert {open(r.path).read() for r in written.collect()} == {"made up 0", "made up 1"}


def test_thinned_tracks(spark, sf001):
    points = tracks.point_table(spark, sf001).orderBy("ts")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in thinning.logging_interval_effect(points).collect()}
    by_track = {}
    for r in points.where("lat IS NOT NULL AND lon IS NOT NULL").collect():
        by_track.setdefault((r.athlete_id, r.track_date), []).append(r)
    assert len(got) == 5 * len(by_track)
    for key, rows in by_track.items():
        for interval in (1, 5, 15, 30, 60):
            kept = rows[:1]
            for r in rows[1:]:
                if (r.ts - kept[-1].ts).total_seconds() >= interval:
                    kept.append(r)
            pairs = list(zip(kept, kept[1:], strict=False))
            miles = [float(vincenty_inverse([a.lat], [a.lon], [b.lat], [b.lon])[0]) * 0.000621371 for a, b in pairs] if interval == 60 else None
            count, distance, top, climb = got[*key, interval]
            assert count == len(kept)
            assert climb == pytest.approx(sum(max(0, b.elevation_ft - a.elevation_ft) for a, b in pairs if None not in (a.elevation_ft, b.elevation_ft)))
            if miles is not None:
                assert distance == pytest.approx(sum(miles))
                assert top == (pytest.approx(max(m / (b.ts - a.ts).total_seconds() * 3600 for m, (a, b) in zip(miles, pairs, strict=True))) if pairs else None)
