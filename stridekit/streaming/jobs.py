"""Streaming jobs over arriving fixes, labels and upload lines.

Each ``run_*`` function starts a stream on a given streaming DataFrame, runs
it until the available input is consumed (``availableNow``), and leaves its
state and output under ``root``; the matching ``read_*`` function returns the
current result. Restarting with the same ``checkpoint`` resumes after the last
committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridekit.operators import points as P
from stridekit.operators import rollups as U
from stridekit.operators import sessions as S
from stridekit.operators import zones as Z
from stridekit.functions.timefn import local_date, round_to_seconds
from stridekit.sources import fix_store, log_lines
from stridekit.sources.tables import FIX_COLUMNS, FIX_SCHEMA, LOG_LINE_SCHEMA
from stridekit.streaming.common import (BATCH, append_received, batch_path, latest_per_key, read_log, run_available, state_on_disk, week_of,
                                        write_batch, written_batch)

KEYS = ["athlete_id"]
TRACK = ["athlete_id", "track_date"]
FILE_KEYS = ["athlete_id", "source_file"]
#: What track totals need of a fix, kept by week, and each athlete's earliest positioned fix.
RECEIVED = T.StructType([*[f for f in FIX_SCHEMA.fields if f.name in ("athlete_id", "time", "lat", "lon", "elevation", "accuracy", "speed")],
                         T.StructField("week", T.IntegerType())])
ANCHORS = T.StructType([f for f in FIX_SCHEMA.fields if f.name in ("athlete_id", "time", "lat", "lon")])
TOUCHED = T.StructType().add("athlete_id", "long").add("track_date", "date")


# ----------------------------------------------------------------- dedupe

def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values, equal exactly when all values are equal (NULL equal to NULL).

    Timestamps enter as epoch microseconds and doubles with negative zero
    folded into zero, so the digest follows value equality.
    """
    parts = []
    for field in FIX_SCHEMA.fields:
        if field.name not in columns:
            continue
        c = F.col(field.name)
        if field.dataType.typeName() == "timestamp":
            c = F.unix_micros(c)
        elif field.dataType.typeName() == "double":
            c = c + F.lit(0.0)
        parts.append(c.alias(field.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256))


def run_fix_dedupe(stream: DataFrame, out_path: str, checkpoint: str):
    """Write each distinct fix once, however late a copy arrives.

    The stream keeps the digests of written rows as state (32 bytes a row, on
    the executors' disks) and writes with the exactly-once file sink.
    """
    deduped = stream.withColumn("_digest", row_digest(FIX_COLUMNS)).dropDuplicates(["_digest"]) \
        .select(*FIX_COLUMNS)
    with state_on_disk(stream.sparkSession):
        return run_available(deduped.writeStream.format("parquet").option("path", out_path)
                             .outputMode("append"), checkpoint)


# ----------------------------------------------------------------- latest position

def run_latest_position(stream: DataFrame, root: str, checkpoint: str):
    """Keep each athlete's newest positioned fix (ties: later upload, greater lat, greater lon)."""
    best = F.max(F.struct("time", "uploaded_at", "lat", "lon", "provider", "accuracy")).alias("_best")
    agg = (stream.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .groupBy("athlete_id").agg(best)
           .select("athlete_id", *[F.col(f"_best.{c}").alias(c) for c in
                                   ["time", "lat", "lon", "provider", "accuracy", "uploaded_at"]]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "latest_position", batch_id)

    with state_on_disk(stream.sparkSession):
        return run_available(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_latest_position(spark, root: str) -> DataFrame:
    log = read_log(spark, root, "latest_position")
    return latest_per_key(log, KEYS).drop(BATCH)


# ----------------------------------------------------------------- labels

def run_label_current(stream: DataFrame, root: str, checkpoint: str):
    """Keep the current label of every file: latest, then coach over self, then smaller activity."""
    rank = F.struct(
        (-F.unix_micros("labeled_at")).alias("k1"),
        F.when(F.col("labeled_by") == "coach", 0).otherwise(1).alias("k2"),
        F.col("activity").alias("activity"), F.col("labeled_by").alias("labeled_by"),
        F.col("labeled_at").alias("labeled_at"))
    agg = (stream.groupBy(*FILE_KEYS)
           .agg(F.min(rank).alias("_best"), F.count(F.lit(1)).alias("n_labels"))
           .select(*FILE_KEYS, "_best.activity", "_best.labeled_at", "_best.labeled_by", "n_labels"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "labels", batch_id)

    with state_on_disk(stream.sparkSession):
        return run_available(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_label_current(spark, root: str) -> DataFrame:
    return latest_per_key(read_log(spark, root, "labels"), FILE_KEYS).drop(BATCH)


# ----------------------------------------------------------------- track totals

def late_flag(max_delay_hours: float) -> Column:
    """True when a fix was uploaded more than ``max_delay_hours`` after it was recorded."""
    lag_us = F.unix_micros("uploaded_at") - F.unix_micros("time")
    return lag_us > F.lit(int(max_delay_hours * 3_600_000_000))


def run_track_totals(stream: DataFrame, zones: DataFrame, root: str, checkpoint: str,
                     max_delay_hours: float | None = None, default_tz: str = "UTC"):
    """Keep per-track totals current as fixes arrive, late ones included.

    Fixes are kept by week. Each micro-batch recomputes the tracks that it adds
    fixes to, from the weeks that they lie in. An earlier positioned fix can
    change an athlete's zone and with it the track dates; then all tracks of that
    athlete are recomputed, and those that no longer exist are taken back. With
    ``max_delay_hours``, late fixes go to a side table instead and never count.
    """
    ts = round_to_seconds(F.col("time"))

    def dated(fixes: DataFrame, tz: str) -> DataFrame:
        return fixes.withColumn("track_date", local_date(ts, F.col(tz)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FIX_COLUMNS)
        if max_delay_hours is not None:
            write_batch(rows.where(late_flag(max_delay_hours)), root, "late_fixes", batch_id)
            rows = rows.where(~late_flag(max_delay_hours))
        (rows.select(*RECEIVED.names[:-1], week_of(ts).alias("week")).hint("rebalance", "week")
         .write.mode("overwrite").partitionBy("week").parquet(batch_path(root, "fixes", batch_id)))
        received = read_log(batch.sparkSession, root, "fixes", RECEIVED, upto=batch_id)
        arrived = received.where(F.col(BATCH) == batch_id)

        write_batch(Z.athlete_anchor(arrived, KEYS), root, "anchors", batch_id)
        anchors = read_log(batch.sparkSession, root, "anchors", ANCHORS, upto=batch_id)
        zone = Z.athlete_zone(anchors, zones, default_tz, KEYS).select(*KEYS, "tz")
        before = Z.athlete_zone(anchors.where(F.col(BATCH) < batch_id), zones, default_tz, KEYS).select(*KEYS, F.col("tz").alias("old_tz"))
        zone = written_batch(zone.join(before, KEYS, "left"), root, "zones", batch_id)
        moved = zone.where(F.col("old_tz") != F.col("tz"))
        any_moved = not moved.isEmpty()

        touched = dated(arrived.join(zone, KEYS), "tz").select(*TRACK)
        if any_moved:
            theirs = received.join(moved, KEYS)
            touched = touched.union(dated(theirs, "tz").select(*TRACK)).union(dated(theirs, "old_tz").select(*TRACK))
        write_batch(touched.distinct(), root, "touched", batch_id)
        touched = read_log(batch.sparkSession, root, "touched", TOUCHED).where(F.col(BATCH) == batch_id).drop(BATCH)

        # A local date lies within a day of the same date in UTC. The driver sees week numbers only.
        near = F.explode(F.array(*[F.floor((F.unix_date("track_date") + days) / 7).cast("int") for days in (-1, 0, 1)]))
        weeks = [r.week for r in touched.select(near.alias("week")).distinct().collect() if r.week is not None]
        same_track = [F.col(f"f.{c}").eqNullSafe(F.col(f"t.{c}")) for c in TRACK]
        whole = (dated(received.where(F.col("week").isin(weeks) | F.col("week").isNull()).join(zone, KEYS), "tz").alias("f")
                 .join(touched.alias("t"), same_track, "left_semi"))
        totals = S.session_totals(P.build_point_table(whole.select(*RECEIVED.names[:-1]), zones, KEYS, default_tz, zone_table=zone.select(*KEYS, "tz")), KEYS)
        gone = touched.select(*TRACK, F.lit(False).alias("current"))
        write_batch(totals.withColumn("current", F.lit(True)).unionByName(gone, allowMissingColumns=True), root, "totals", batch_id)

    return run_available(stream.writeStream.foreachBatch(sink), checkpoint)


def read_track_totals(spark, root: str) -> DataFrame:
    """Current totals: each track as the latest batch that touched it left it, unless it was taken back."""
    log = read_log(spark, root, "totals")
    values = F.struct("total_distance_mi", "total_runtime_sec", "n_points", "current")
    latest = log.groupBy(*TRACK).agg(F.max_by(values, F.struct(BATCH, "current")).alias("t"))
    return latest.where("t.current").select(*TRACK, "t.*").drop("current")


def read_on_time_totals(spark, root: str, zones: DataFrame, default_tz: str = "UTC") -> DataFrame:
    """Current totals of on-time fixes, with ``n_late``: late fixes falling on each track's date."""
    totals = read_track_totals(spark, root)
    zone = Z.athlete_zone(read_log(spark, root, "anchors", ANCHORS), zones, default_tz, KEYS).select(*KEYS, "tz")
    late = read_log(spark, root, "late_fixes", FIX_SCHEMA)
    if late is None:
        return totals.withColumn("n_late", F.lit(0).cast("long"))
    late_days = (
        late.join(zone, KEYS, "left")
        .select(*KEYS, local_date(round_to_seconds(F.col("time")),
                                  F.coalesce("tz", F.lit(default_tz))).alias("track_date"))
        .groupBy(*KEYS, "track_date").agg(F.count(F.lit(1)).alias("n_late"))
    )
    return totals.join(late_days, [*KEYS, "track_date"], "left").withColumn(
        "n_late", F.coalesce("n_late", F.lit(0)).cast("long"))


def read_daily_active(spark, root: str) -> DataFrame:
    """Live per-date activity derived from the current track totals."""
    return U.daily_active_athletes(read_track_totals(spark, root))


# ----------------------------------------------------------------- upload ingest

def run_upload_ingest(stream: DataFrame, base_store: DataFrame, root: str, checkpoint: str):
    """Parse arriving upload lines into the fix store, file by file, exactly once.

    Lines of one upload may arrive over several micro-batches: each batch
    re-parses every file it touched from all lines received so far and
    records, per file, whether the latest upload replaces the stored rows
    (kept in ``base_store``), the parsed rows and the rejected lines.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        received = append_received(batch, root, "lines", batch_id, LOG_LINE_SCHEMA)
        files = received.where(F.col(BATCH) == batch_id).select(*FILE_KEYS).distinct()
        lines = received.drop(BATCH).join(files, FILE_KEYS, "left_semi")
        parsed, rejected, uploads = log_lines.parse_log_lines(lines)
        replace = fix_store.replaced_files(base_store.join(files, FILE_KEYS, "left_semi"), uploads)
        decided = files.join(replace.withColumn("replace", F.lit(True)), FILE_KEYS, "left") \
            .withColumn("replace", F.coalesce("replace", F.lit(False)))
        write_batch(parsed.join(replace, FILE_KEYS, "left_semi").select(*FIX_COLUMNS), root, "file_rows", batch_id)
        write_batch(rejected, root, "quarantine", batch_id)
        write_batch(decided, root, "file_versions", batch_id)

    return run_available(stream.writeStream.foreachBatch(sink), checkpoint)


def read_ingested_store(spark, root: str, base_store: DataFrame) -> DataFrame:
    """The fix store: stored files not replaced, plus the latest parsed rows of replaced files."""
    versions = latest_per_key(read_log(spark, root, "file_versions"), FILE_KEYS)
    replaced = versions.where("replace").select(*FILE_KEYS, BATCH)
    kept = base_store.select(*FIX_COLUMNS).join(replaced, FILE_KEYS, "left_anti")
    rows = read_log(spark, root, "file_rows", FIX_SCHEMA)
    incoming = rows.join(replaced, [*FILE_KEYS, BATCH], "left_semi").select(*FIX_COLUMNS) \
        if rows is not None else None
    return kept if incoming is None else kept.unionByName(incoming)


def write_ingested_store(spark, root: str, base_store: DataFrame, path: str) -> DataFrame:
    """Write what the stream has ingested so far as the fix store at ``path`` and return that store."""
    fix_store.write_fix_store(read_ingested_store(spark, root, base_store), path)
    return fix_store.read_fix_store(spark, path)


def read_stream_quarantine(spark, root: str) -> DataFrame:
    """Rejected lines of each file as of the latest batch that re-parsed it."""
    versions = latest_per_key(read_log(spark, root, "file_versions"), FILE_KEYS).select(*FILE_KEYS, BATCH)
    return read_log(spark, root, "quarantine").join(versions, [*FILE_KEYS, BATCH], "left_semi").drop(BATCH)
