"""Incremental refresh of the fix store and point table from new uploads.

Uploads are applied in batches, oldest first. Every batch first records the
uploads it takes, then writes its tables into folders keyed by its number, and
its progress marker last. A restart repeats a recorded batch without a marker,
with the same uploads, and goes on with uploads that no finished batch took,
whenever they arrived. Repeating a batch rewrites the same content.

Per file, the newest upload applied so far is on record with its time and id, so
an older one that arrives late changes nothing. Only tracks with changed fixes
are rebuilt, and all tracks of an athlete whose time zone changed. Points are
stored without their track number, which is counted when they are read.

Upload times and time zones come from a table with one row per stored file,
which batch 0 writes, so later batches read the stored fixes only to find and
rebuild tracks.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.timefn import local_date, round_to_seconds
from stridekit.operators import points as P
from stridekit.operators.zones import athlete_zone, earliest_position
from stridekit.plans.tracks import write_table
from stridekit.session import lasting_path
from stridekit.sources import fix_store, log_lines, tables
from stridekit.sources.tables import FIX_COLUMNS, FIX_SCHEMA
from stridekit.streaming.common import BATCH, latest_per_key, read_log, write_batch, written_batch

KEYS = ["athlete_id"]
TRACK = ["athlete_id", "track_date"]
FILE_KEYS = ["athlete_id", "source_file"]
#: A run applies its backlog of uploads in at most this many batches.
BACKLOG_BATCHES = 2


def _last_batch(spark: SparkSession, root: str, table: str) -> int:
    """Number of the last batch that wrote ``table``, or -1."""
    log = read_log(spark, root, table)
    last = None if log is None else log.agg(F.max(BATCH)).first()[0]
    return -1 if last is None else int(last)


def finished_batches(spark: SparkSession, root: str) -> int:
    """Number of the last batch whose progress marker exists, or -1."""
    return _last_batch(spark, root, "progress")


def waiting_uploads(spark: SparkSession, root: str, lines: DataFrame, finished: int) -> DataFrame:
    """Uploads that no finished batch took (upload_id, uploaded_at)."""
    uploads = lines.groupBy("upload_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    taken = read_log(spark, root, "uploads", upto=finished)
    return uploads if taken is None else uploads.join(taken.select("upload_id"), "upload_id", "left_anti")


def stored_files(base: DataFrame) -> DataFrame:
    """One row per stored file: its latest upload, and its earliest fix that has a position (NULL if none has).

    For :func:`stridekit.operators.zones.athlete_zone` it stands for the fixes themselves.
    """
    files = base.groupBy(*FILE_KEYS).agg(F.max("uploaded_at").alias("uploaded_at"), earliest_position().alias("_first"))
    return files.select(*FILE_KEYS, "uploaded_at", "_first.time", "_first.lat", "_first.lon")


def _file_table(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """:func:`stored_files` as batch 0 wrote it. Where a state from before this table goes on, it is computed."""
    written = read_log(spark, root, "files")
    return stored_files(base) if written is None else written.drop(BATCH)


def current_store(spark: SparkSession, root: str, base: DataFrame, *batches: int, columns: list[str] = FIX_COLUMNS) -> DataFrame:
    """The fix store as of a batch: files as stored, or as the newest upload that replaces them.

    With several ``batches``, all rows that the store held as of any of them, each once.
    """
    if read_log(spark, root, "versions") is None:
        return base.select(*columns)
    replaced = [latest_per_key(read_log(spark, root, "versions", upto=k), FILE_KEYS).where("replaces").select(*FILE_KEYS, BATCH) for k in batches]
    always = reduce(lambda some, more: some.join(more, FILE_KEYS, "left_semi"), replaced)
    rows = read_log(spark, root, "rows", FIX_SCHEMA, upto=max(batches))
    return base.select(*columns).join(always, FILE_KEYS, "left_anti").unionByName(
        rows.join(reduce(DataFrame.union, replaced), [*FILE_KEYS, BATCH], "left_semi").select(*columns))


def current_points(spark: SparkSession, root: str) -> DataFrame:
    """The point table: each track's points as the latest batch that rebuilt it left them.

    The tracks are numbered in a small table, written so that its size is known
    before the points are joined to it; they need no shuffle for that unless it is large.
    """
    touched, points = read_log(spark, root, "touched"), read_log(spark, root, "points")
    newest = touched.groupBy(*TRACK).agg(F.max(BATCH).alias(BATCH))
    # Batch 0 lists the tracks that it built. Later ones also list tracks that have no points left.
    filled = touched.where(F.col(BATCH) == 0).select(*TRACK, BATCH).union(points.where(F.col(BATCH) > 0).select(*TRACK, BATCH).distinct())
    numbers = newest.join(filled, [*TRACK, BATCH], "left_semi").withColumn(
        "track_id", F.dense_rank().over(Window.partitionBy(*KEYS).orderBy("track_date")).cast("int"))
    return points.join(write_table(numbers, spark, "track_numbers", []), [*TRACK, BATCH]).select(*KEYS, *P.POINT_COLUMNS)


def _apply_uploads(spark: SparkSession, stored: DataFrame, lines: DataFrame, root: str, k: int) -> DataFrame:
    """Write the file versions and rows that batch ``k`` brings; returns the files it changes. ``stored``: :func:`stored_files`."""
    uploads = log_lines.counted_uploads(lines)
    known = read_log(spark, root, "versions", upto=k - 1)
    if known is not None:
        seen = known.groupBy(*FILE_KEYS).agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_seen"))
        uploads = uploads.join(seen, FILE_KEYS, "left").where(
            F.col("_seen").isNull() | (F.struct("uploaded_at", "upload_id") > F.col("_seen"))).drop("_seen")
    parsed, _, headed = log_lines.parse_log_lines(lines)
    stored = stored.select(*FILE_KEYS, F.col("uploaded_at").alias("_stored_at"))
    newer = F.col("_stored_at").isNull() | (F.col("uploaded_at") > F.col("_stored_at"))
    versions = (
        uploads.join(headed.select("upload_id", F.lit(True).alias("_headed")), "upload_id", "left")
        .join(stored, FILE_KEYS, "left")
        .select(*FILE_KEYS, "uploaded_at", "upload_id", (F.col("_headed").isNotNull() & newer).alias("replaces"))
    )
    write_batch(versions, root, "versions", k)
    written = read_log(spark, root, "versions", upto=k).where(F.col(BATCH) == k)
    write_batch(parsed.join(written.where("replaces"), [*FILE_KEYS, "upload_id"], "left_semi").select(*FIX_COLUMNS), root, "rows", k)
    return written.select(*FILE_KEYS)


def _zone_changes(spark: SparkSession, root: str, stored: DataFrame, zones: DataFrame, athletes: DataFrame, default_tz: str, k: int) -> DataFrame:
    """Zones of ``athletes`` before and after batch ``k`` (athlete_id, old_tz, tz), as a written table."""
    def zone(batch: int, name: str) -> DataFrame:
        fixes = current_store(spark, root, stored, batch, columns=[*FILE_KEYS, "time", "lat", "lon"]).join(athletes, KEYS, "left_semi")
        return athlete_zone(fixes, zones, default_tz, KEYS).select(*KEYS, F.col("tz").alias(name))

    return written_batch(zone(k - 1, "old_tz").join(zone(k, "tz"), KEYS, "full"), root, "zones", k)


def _affected_tracks(fixes: DataFrame, zone: DataFrame, files: DataFrame) -> DataFrame:
    """Tracks that hold, or held, fixes of changed ``files``; all tracks of athletes whose zone changed.

    ``fixes`` are those from before and after the change, ``zone`` has each athlete's ``old_tz`` and ``tz``.
    """
    changed = files.select(*FILE_KEYS, F.lit(True).alias("_changed"))
    rows = fixes.select(*FILE_KEYS, round_to_seconds(F.col("time")).alias("ts")).join(changed, FILE_KEYS, "left").join(zone, KEYS)
    moved = ~F.col("old_tz").eqNullSafe(F.col("tz"))
    dates = F.array(*[local_date(F.col("ts"), F.col(tz)) for tz in ("old_tz", "tz")])
    return (rows.where(F.col("_changed").isNotNull() | moved).select(*KEYS, F.explode(dates).alias("track_date"))
            .where(F.col("track_date").isNotNull()).distinct())


def refresh(spark: SparkSession, base_fixes: DataFrame, zones: DataFrame, lines: DataFrame, root: str,
            batch_uploads: int = 1000, stop_after: int | None = None, default_tz: str = "UTC") -> int:
    """Apply all waiting uploads in batches, resuming after the last finished one.

    A batch takes ``batch_uploads`` uploads, or a share of the backlog if that is more: each one reads all
    stored fixes of the athletes it touches, so their number must not grow with the backlog (:data:`BACKLOG_BATCHES`).
    Batch 0 builds the points of the stored fixes. ``stop_after`` stops once that
    batch is finished (to pause a long run). Returns the number of the last
    finished batch; without new uploads nothing is written.
    """
    done, size = finished_batches(spark, root), None
    while stop_after is None or done < stop_after:
        k = done + 1
        if k == 0:
            stored = written_batch(stored_files(base_fixes), root, "files", 0)
            zone = written_batch(athlete_zone(stored, zones, default_tz, KEYS).select(*KEYS, "tz"), root, "zones", 0)
            points = P.build_point_table(base_fixes, zones, KEYS, default_tz, zone_table=zone)
            write_batch(points.drop("track_id"), root, "points", 0)
            write_batch(read_log(spark, root, "points", upto=0).select(*TRACK).distinct(), root, "touched", 0)
        else:
            if _last_batch(spark, root, "uploads") < k:
                waiting = waiting_uploads(spark, root, lines, done)
                size = size or max(batch_uploads, math.ceil(waiting.count() / BACKLOG_BATCHES))
                waiting = waiting.orderBy("uploaded_at", "upload_id").limit(size)
                if waiting.isEmpty():
                    return done
                write_batch(waiting, root, "uploads", k)
            taken = read_log(spark, root, "uploads").where(F.col(BATCH) == k).select("upload_id")
            stored = _file_table(spark, root, base_fixes)
            files = _apply_uploads(spark, stored, lines.join(taken, "upload_id", "left_semi"), root, k)
            athletes = files.select(*KEYS).distinct()
            zone = _zone_changes(spark, root, stored, zones, athletes, default_tz, k)
            write_batch(_affected_tracks(current_store(spark, root, base_fixes, k - 1, k), zone, files), root, "touched", k)
            touched = read_log(spark, root, "touched").where(F.col(BATCH) == k).select(*TRACK)
            after = current_store(spark, root, base_fixes, k).join(athletes, KEYS, "left_semi")
            points = P.build_point_table(after, zones, KEYS, default_tz, zone_table=zone.select(*KEYS, "tz"), only_tracks=touched)
            write_batch(points.drop("track_id"), root, "points", k)
        write_batch(spark.range(1).select(F.lit(k).alias("finished")), root, "progress", k)
        done = k
    return done


def table_digest(df: DataFrame) -> tuple:
    """Row count and the sum of all rows' hashes: equal for equal tables, whatever their order."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def update_fix_store(spark: SparkSession, base: DataFrame, root: str, path: str) -> None:
    """Bring the written fix store at ``path`` up to the last finished batch, rewriting only touched parts."""
    stored, done = _last_batch(spark, root, "stored"), finished_batches(spark, root)
    if stored < 0 or not fix_store.store_versions(spark, path):
        fix_store.write_fix_store(current_store(spark, root, base, done), path)
    elif stored < done:
        changed = latest_per_key(read_log(spark, root, "versions", upto=done).where(F.col(BATCH) > stored), FILE_KEYS).where("replaces")
        rows = read_log(spark, root, "rows", FIX_SCHEMA, upto=done).join(changed, [*FILE_KEYS, BATCH], "left_semi")
        fix_store.merge_into_fix_store(spark, path, rows.drop(BATCH), changed)
    if stored < done:
        write_batch(spark.range(1).select(F.lit(done).alias("finished")), root, "stored", done)


def incremental_point_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                              batch_uploads: int = 1000, default_tz: str = "UTC") -> DataFrame:
    """Apply all new uploads, write the merged fix store (``store`` under ``root``) and return the refreshed point table.

    State is kept under ``root``. By default that is a folder beside those of
    Spark's applications, named for the contents of the stored fixes and zones and for
    ``default_tz``. The next call, also of a new application, only applies what
    is new, and changed tables start anew.
    """
    fixes, zones = tables.fixes(spark, data_dir), tables.zones(spark, data_dir)
    if root is None:
        state = (data_dir, default_tz, *table_digest(fixes), *table_digest(zones))
        root = lasting_path(spark, f"point_refresh-{hashlib.sha256(repr(state).encode()).hexdigest()[:16]}")
    refresh(spark, fixes, zones, tables.log_lines(spark, data_dir), root, batch_uploads, default_tz=default_tz)
    update_fix_store(spark, fixes, root, f"{root}/store")
    return current_points(spark, root)
