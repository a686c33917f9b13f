"""Workouts reported from the live fix stream as soon as they are over.

Arriving positions are kept by week. A batch finds the stretches of time that it
adds to, joins them with the known workouts that they touch, and recomputes only
those from the weeks that they cover. So a batch reads about as much as it
brings, however much was received before. Late fixes lengthen a workout, join two or
add one; the corrected workouts take the place of the earlier ones. Every batch
writes under its own number, so a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridekit.functions.geodesy import vincenty_distance_m
from stridekit.functions.timefn import round_to_seconds, seconds_between
from stridekit.functions.units import MILES_PER_METRE
from stridekit.operators.points import merge_simultaneous_fixes
from stridekit.streaming.common import BATCH, batch_path, read_log, run_available, week_of, write_batch, written_batch

KEYS = ["athlete_id"]
WORKOUT_KEY = [*KEYS, "session_start"]
POSITIONS = T.StructType().add("athlete_id", "long").add("ts", "timestamp").add("lat", "double").add("lon", "double").add("week", "integer")
WORKOUTS = (T.StructType().add("athlete_id", "long").add("session_start", "timestamp").add("session_end", "timestamp").add("n_points", "long")
            .add("runtime_sec", "long").add("distance_mi", "double").add("current", "boolean"))


def joined_spans(spans: DataFrame, gap_sec: int) -> DataFrame:
    """Spans of time (athlete_id, start, end) with all that lie at most ``gap_sec`` apart made one."""
    order = Window.partitionBy(*KEYS).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (seconds_between(F.col("start"), reached) > gap_sec), F.col("start"))
    return (spans.withColumn("first", F.max(opens).over(order)).groupBy(*KEYS, F.col("first").alias("start")).agg(F.max("end").alias("end")))


def _known_workouts(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """The workouts that stand as of batch ``upto``: those whose latest entry was not taken back."""
    log = read_log(spark, root, "workouts", WORKOUTS, upto=upto)
    if log is None:
        return spark.createDataFrame([], WORKOUTS).drop("current")
    values = F.struct(*[c for c in WORKOUTS.names if c not in WORKOUT_KEY])
    latest = log.groupBy(*WORKOUT_KEY).agg(F.max_by(values, F.struct(BATCH, "current")).alias("w"))
    return latest.where("w.current").select(*WORKOUT_KEY, "w.*").drop("current")


def run_live_workouts(stream: DataFrame, root: str, checkpoint: str, gap_sec: int = 1800):
    """Keep the workouts of a stream of fixes up to date; ends when the available input is consumed.

    Workouts are separated by gaps of more than ``gap_sec``. Reading
    :func:`read_live_workouts` while the stream runs gives those that are over.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts = round_to_seconds(F.col("time"))
        arrived = batch.select(*KEYS, ts.alias("ts"), "lat", "lon", week_of(ts).alias("week"))
        arrived.hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(batch_path(root, "positions", batch_id))
        write_batch(batch.agg(F.max(F.when(F.col("time") <= F.col("uploaded_at"), F.col("time"))).alias("time")), root, "clock", batch_id)
        positions = read_log(spark, root, "positions", POSITIONS, upto=batch_id)

        # Within a slice of time no two points are more than a gap apart; that leaves few spans for each athlete.
        width = max(1, min(gap_sec, 900))
        spans = joined_spans(positions.where(F.col(BATCH) == batch_id).groupBy(*KEYS, F.floor(F.unix_seconds("ts") / width))
                             .agg(F.min("ts").alias("start"), F.max("ts").alias("end")).select(*KEYS, "start", "end"), gap_sec)
        spans = written_batch(spans, root, "spans", batch_id)
        touched = _known_workouts(spark, root, batch_id - 1).join(spans, KEYS).where(
            (seconds_between(F.col("start"), F.col("session_end")) <= gap_sec)
            & (seconds_between(F.col("session_start"), F.col("end")) <= gap_sec)).select(*WORKOUT_KEY, "session_end").distinct()
        touched = written_batch(touched, root, "touched", batch_id)
        whole = joined_spans(spans.union(touched), gap_sec).withColumnsRenamed({"start": "session_start", "end": "session_end"})

        weeks = whole.withColumn("week", F.explode(F.sequence(week_of(F.col("session_start")), week_of(F.col("session_end")))))
        weeks = written_batch(weeks, root, "weeks", batch_id)
        needed = [r.week for r in weeks.select("week").distinct().collect()]  # calendar weeks, which prune the folders that are read
        inside = (positions.where(F.col("week").isin(needed)).join(weeks, [*KEYS, "week"])
                  .where(F.col("ts").between(F.col("session_start"), F.col("session_end"))))
        points = merge_simultaneous_fixes(inside.withColumnRenamed("ts", "time"), [*WORKOUT_KEY, "session_end"], measures=["lat", "lon"])
        order = Window.partitionBy(*WORKOUT_KEY).orderBy("ts")
        points = points.withColumns({"next_lat": F.lead("lat").over(order), "next_lon": F.lead("lon").over(order)})
        way = vincenty_distance_m(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon")) * MILES_PER_METRE
        workouts = points.withColumn("mi", way).groupBy(*WORKOUT_KEY, "session_end").agg(
            F.count("*").alias("n_points"), F.coalesce(F.sum("mi"), F.lit(0.0)).alias("distance_mi"))
        workouts = workouts.select(*WORKOUT_KEY, "session_end", "n_points", seconds_between(F.col("session_end"), F.col("session_start")).alias("runtime_sec"),
                                   "distance_mi", F.lit(True).alias("current"))
        # What a workout was before is taken back; one with the same start is simply followed by its new entry.
        taken_back = touched.withColumn("current", F.lit(False))
        write_batch(workouts.unionByName(taken_back, allowMissingColumns=True), root, "workouts", batch_id)

    return run_available(stream.writeStream.foreachBatch(sink), checkpoint)


def read_live_workouts(spark: SparkSession, root: str, gap_sec: int = 1800, ended: bool = False) -> DataFrame:
    """The workouts that are over: more than ``gap_sec`` has passed since their last point by the latest fix of the stream.

    With ``ended``, the stream brings no more fixes, so all workouts are over.
    """
    clock = read_log(spark, root, "clock")
    last = None if clock is None else clock.agg(F.max(F.unix_seconds("time"))).first()[0]
    known = _known_workouts(spark, root, 2**62).select(*WORKOUT_KEY, "session_end", "n_points", "runtime_sec", "distance_mi")
    return known if ended else known.where(F.lit(last or 0) - F.unix_seconds("session_end") > gap_sec)
