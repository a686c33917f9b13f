"""Tracks as GPX 1.1 documents, the format that other running programs read."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.timefn import seconds_between, utc_wall_clock
from stridekit.functions.units import FEET_PER_METRE
from stridekit.operators.points import DEFAULT_KEYS, Keys, track_keys, track_window

HEAD = ('<?xml version="1.0" encoding="UTF-8"?>\n'
        '<gpx version="1.1" creator="stridekit" xmlns="http://www.topografix.com/GPX/1/1">\n<trk>\n<trkseg>\n')
TAIL = "</trkseg>\n</trk>\n</gpx>\n"


def gpx_documents(points: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 1800) -> DataFrame:
    """One document per track: keys, track_date, n_points, n_segments, gpx.

    Points without a valid position are left out; a track without any other has
    no document. After a gap of more than ``gap_sec`` a new segment starts, so
    that no line joins separate workouts. A track holds at most a day's seconds.
    """
    placed = points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    opens = seconds_between(F.col("ts"), F.lag("ts").over(track_window(keys))) > gap_sec
    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    height = F.coalesce(F.format_string("<ele>%.3f</ele>", F.col("elevation_ft") / FEET_PER_METRE), F.lit(""))
    height = F.when(F.col("elevation_ft").isNull(), "").otherwise(height)
    time = F.concat(F.replace(utc_wall_clock(F.col("ts")).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))
    text = F.concat(F.when(F.col("opens"), "</trkseg>\n<trkseg>\n").otherwise(""),
                    F.format_string('<trkpt lat="%.9f" lon="%.9f">', F.col("lat"), lon), height, F.lit("<time>"), time, F.lit("</time></trkpt>\n"))
    tracks = placed.withColumn("opens", F.coalesce(opens, F.lit(False))).groupBy(*track_keys(keys)).agg(
        F.count("*").alias("n_points"), (F.count_if("opens") + 1).alias("n_segments"), F.sort_array(F.collect_list(F.struct("ts", text.alias("text")))).alias("rows"))
    return tracks.select(*track_keys(keys), "n_points", "n_segments", F.concat(F.lit(HEAD), F.array_join("rows.text", ""), F.lit(TAIL)).alias("gpx"))


def write_gpx_files(documents: DataFrame, folder: str, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Write each document to ``folder``/<keys>/<track_date>.gpx; returns track_keys and ``path``.

    Executors write the files; ``folder`` must be shared by the cluster and one that
    ``pyarrow.fs`` can open. A file appears under its name only when complete, so a
    repeated task does no harm.
    """
    names = track_keys(keys)

    def write(place: str, text: str) -> str:
        files, base = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
        files.create_dir(f"{base}/{place.rpartition('/')[0]}", recursive=True)
        draft = f"{base}/{place}.{uuid.uuid4().hex}.draft"
        with files.open_output_stream(draft) as out:
            out.write(text.encode())
        files.move(draft, f"{base}/{place}")
        return f"{folder}/{place}"

    # Without Arrow, Python gets a hundred documents at a time, not ten thousand.
    written = F.udf(write, "string", useArrow=False)
    return documents.select(*names, written(F.concat(F.concat_ws("/", *names), F.lit(".gpx")), "gpx").alias("path"))
