"""A plain folder of CSV recordings becomes a point table, whatever the files' layouts."""

from helpers import pacific
from stridekit.plans import ingest
from stridekit.sources.recordings import read_recordings

# Recordings made up for the test: three layouts, a byte-order mark, carriage returns, a broken line and a header-only file.
FILES = {
    "a.csv": ["﻿time,lat,lon,elevation,speed,battery\r", "2024-03-01T18:00:00.000Z,47.0,-122.0,10,1,90\r",
              "2024-03-01T18:00:00.200Z,47.0,-122.0,20,3,80\r", "2024-03-01T18:00:10.000Z,\"47,1\",-122.0,10,1,90\r", "\r"],
    "b.csv": ["lon,lat,time,heart_rate,annotation", "-122.0,47.001,2024-03-01T18:00:20.000Z,150,\"time, flies\""],
    "c.csv": ["time,lat,lon"],
    "notes.txt": ["time,lat,lon", "2024-03-01T18:00:30.000Z,1,1"],
}


def write(folder, files=FILES):
    folder.mkdir(parents=True)
    for name, lines in files.items():
        (folder / name).write_bytes("\n".join(lines).encode())
    return str(folder)


def rows(df):
    return sorted(map(str, (r.asDict() for r in df.collect())))


def test_one_runner_without_an_athlete_column(spark, tmp_path):
    points, summary = ingest.import_runner_folder(spark, write(tmp_path / "runner"), pacific(spark))
    first, second = points.orderBy("ts").collect()
    assert "athlete_id" not in points.columns and (first.lat, first.battery, first.bearing) == (47.0, 85.0, None)
    assert (second.lat, second.lon, second.battery, second.runtime_sec) == (47.001, -122.0, None, 0)
    assert [(str(r.track_date), r.total_runtime_sec) for r in summary.collect()] == [("2024-03-01", 20)]


def test_runners_in_sub_folders_stay_apart(spark, tmp_path):
    write(tmp_path / "all" / "athlete_id=7")
    write(tmp_path / "all" / "athlete_id=8", {"z.csv": FILES["b.csv"]})
    both, _ = ingest.import_runner_folder(spark, str(tmp_path / "all"), pacific(spark), ["athlete_id"])
    for athlete, files in ((7, FILES), (8, {"renamed.csv": FILES["b.csv"]})):
        alone, _ = ingest.import_runner_folder(spark, write(tmp_path / f"alone{athlete}", files), pacific(spark))
        assert rows(both.where(both.athlete_id == athlete).drop("athlete_id")) == rows(alone) != []


def test_headers_are_found_when_files_are_read_in_small_splits(spark, tmp_path):
    lines = [f"2024-03-01T18:{i // 60:02d}:{i % 60:02d}.000Z,47.0,{-122 + i / 1e4:.4f}" for i in range(600)]
    folder = write(tmp_path / "split", {"a.csv": ["time,lat,lon", *lines], "b.csv": ["time,lon,lat", *lines]})
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = read_recordings(spark, folder).groupBy("source_file").agg({"lat": "max", "*": "count"}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r.source_file, r["count(1)"]) for r in found} == {("a.csv", 600), ("b.csv", 600)}
    assert {r["max(lat)"] for r in found} == {47.0, -121.9401}
