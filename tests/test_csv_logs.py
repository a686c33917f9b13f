"""Reading logger CSV files from a folder; the rows are the invented golden log."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from stridekit.sources.csv_logs import scan_track_files, union_track_logs
from stridekit.sources.recordings import read_recordings

ROWS = [
    "2024-03-01T17:00:00.000Z,45.0000,-122.0,100,2.0,gps",
    "2024-03-01T17:00:09.500Z,45.0002,-122.0,102,3.0,gps",
    "2024-03-01T17:00:10.400Z,45.0004,-122.0,104,,network",
]
SIX = T.StructType([T.StructField(n, t) for n, t in [
    ("time", T.TimestampType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
    ("elevation", T.DoubleType()), ("speed", T.DoubleType()), ("provider", T.StringType())]])


def _folder(files):
    d = tempfile.mkdtemp(prefix="csvlogs-")
    for name, text in files.items():
        with open(os.path.join(d, name), "w") as f:
            f.write(text)
    return d


def test_scan_reads_csv_files_only(spark):
    d = _folder({
        "a.csv": "time,lat,lon,elevation,speed,provider\n" + "\n".join(ROWS[:2]) + "\n",
        "b.csv": "time,lat,lon,elevation,speed,provider\n" + ROWS[2] + "\n" + ROWS[2] + "\n",
        "empty.csv": "time,lat,lon,elevation,speed,provider\n",
        "notes.txt": "Run log export\nfelt good\n",
    })
    df = scan_track_files(spark, d, SIX)
    rows = df.collect()
    assert len(rows) == 4                                   # the repeated row is kept
    assert {r.source_file for r in rows} == {"a.csv", "b.csv"}
    net = [r for r in rows if r.provider == "network"]
    assert len(net) == 2 and net[0].speed is None
    assert min(r.time for r in rows).hour == 17             # UTC, whatever the session zone


def test_reordered_file_fails_and_aligns_by_name(spark):
    d1 = _folder({"a.csv": "time,lat,lon,elevation,speed,provider\n" + ROWS[0] + "\n"})
    d2 = _folder({"b.csv": "time,lon,lat\n2024-03-01T17:00:00.000Z,-122.0,45.0\n"})
    with pytest.raises(Exception):
        scan_track_files(spark, d2, SIX).collect()
    other = T.StructType([SIX["time"], SIX["lon"], SIX["lat"]])
    both = union_track_logs(scan_track_files(spark, d1, SIX), scan_track_files(spark, d2, other))
    rows = both.collect()
    assert len(rows) == 2 and all(r.lat == 45.0 and r.lon == -122.0 for r in rows)
    assert [r.provider for r in rows if r.source_file == "b.csv"] == [None]


def test_file_names_stay_as_they_are_on_disk(spark):
    names = {"my run.csv", "Größe é.csv", "50%25 +1 & more.csv", "a+b.csv"}
    folder = _folder({name: "time,lat,lon,elevation,speed,provider\n" + ROWS[0] + "\n" for name in names})
    assert {r.source_file for r in scan_track_files(spark, folder, SIX).collect()} == names
    assert {r.source_file for r in read_recordings(spark, folder).collect()} == names
