"""Athletes who run side by side, found by a join on nearness in space and time at once.

Everybody's position is taken at the same instants, every few seconds. Positions
of one instant meet if they fall in the same cube of a grid in space, each being
dealt to the cubes that its surroundings touch; so only neighbours are compared,
and no two athletes' whole tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.geodesy import vincenty_distance_m
from stridekit.operators.graph import ecef
from stridekit.operators.points import DEFAULT_KEYS, Keys

#: Fixes are put in time order within slices of this many seconds, so that no athlete's history is sorted as a whole.
SLICE_SEC = 3600


def located_fixes(fixes: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """One row per athlete and instant at the mean of its valid positions: keys, time, lat, lon."""
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return fixes.where(valid).groupBy(*keys, "time").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def positions_at(fixes: DataFrame, keys: Keys = DEFAULT_KEYS, every_sec: int = 15, max_gap_sec: int = 60) -> DataFrame:
    """Positions (keys, slot, lat, lon) at every multiple of ``every_sec`` since the epoch, ``slot`` being its number.

    A position is that of a fix at this very time or lies between two fixes at most
    ``max_gap_sec`` apart, latitude and longitude (the short way round) changing evenly.
    """
    keys, micros = list(keys), every_sec * 1_000_000
    at = F.unix_micros("time")
    # The first fixes of a slice are also needed behind the last ones of the slice before.
    part = F.floor(at / (SLICE_SEC * 1_000_000))
    rows = fixes.withColumns({"at": at, "part": part})
    behind = rows.where(F.col("at") <= F.col("part") * (SLICE_SEC * 1_000_000) + max_gap_sec * 1_000_000)
    rows = rows.withColumn("own", F.lit(True)).unionByName(behind.withColumns({"part": F.col("part") - 1, "own": F.lit(False)}))
    order = Window.partitionBy(*keys, "part").orderBy("at")
    rows = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("at", "lat", "lon")}).where("own")
    reached = (F.col("next_at") - F.col("at")) <= max_gap_sec * 1_000_000
    first = F.ceil(F.col("at") / micros)
    # Up to the next fix, which has its own time; without one, only at the fix itself.
    last = F.when(reached, F.ceil(F.col("next_at") / micros) - 1).otherwise(F.floor(F.col("at") / micros))
    share = F.coalesce((F.col("slot") * micros - F.col("at")) / (F.col("next_at") - F.col("at")), F.lit(0.0))
    share = F.when(F.col("slot") * micros == F.col("at"), 0.0).otherwise(share)
    turn = F.pmod(F.col("next_lon") - F.col("lon") + 180.0, F.lit(360.0)) - 180.0
    lon = F.when(share == 0, F.col("lon")).otherwise(F.pmod(F.col("lon") + share * turn + 180.0, F.lit(360.0)) - 180.0)
    lat = F.when(share == 0, F.col("lat")).otherwise(F.col("lat") + share * (F.col("next_lat") - F.col("lat")))
    return (rows.where(first <= last).withColumn("slot", F.explode(F.sequence(first, last)))
            .select(*keys, "slot", lat.alias("lat"), lon.alias("lon")))


def runs_together(fixes: DataFrame, key: str = "athlete_id", max_m: float = 30.0, min_sec: int = 300, every_sec: int = 15,
                  max_gap_sec: int = 60) -> DataFrame:
    """Unbroken times of at least ``min_sec`` in which two athletes were at most ``max_m`` metres apart.

    Columns: athlete_a (the smaller id), athlete_b, start_ts, end_ts, together_sec.
    Repeated rows and rows without a valid position don't matter.
    """
    placed = positions_at(located_fixes(fixes, [key]), [key], every_sec, max_gap_sec)
    axes = ecef(F.col("lat"), F.col("lon"))
    side = 2 * max_m  # a ball of max_m around a position touches two cubes along each axis at most
    cube = placed.withColumns({c: axis for c, axis in zip("xyz", axes, strict=True)})

    def near(cubes: DataFrame, axis: str) -> DataFrame:
        low, high = (F.floor((F.col(axis) + d) / side) for d in (-max_m, max_m))
        return cubes.withColumn(f"c{axis}", F.explode(F.when(low == high, F.array(low)).otherwise(F.array(low, high))))

    own = cube.select("slot", *[F.floor(F.col(c) / side).alias(f"c{c}") for c in "xyz"],
                      *[F.col(c).alias(f"a_{c}") for c in (key, "lat", "lon", "x", "y", "z")])
    around = near(near(near(cube, "x"), "y"), "z").select(
        "slot", "cx", "cy", "cz", *[F.col(c).alias(f"b_{c}") for c in (key, "lat", "lon", "x", "y", "z")])
    # The straight line is never longer than the way over the ground.
    straight = sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    pairs = (
        own.join(around, ["slot", "cx", "cy", "cz"]).where((F.col(f"a_{key}") < F.col(f"b_{key}")) & (straight <= max_m ** 2))
        .withColumn("apart", vincenty_distance_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")))
        .where(F.col("apart") <= max_m).select(F.col(f"a_{key}").alias("athlete_a"), F.col(f"b_{key}").alias("athlete_b"), "slot")
    )
    # Slots that follow each other have the same distance from their place in the order.
    order = F.row_number().over(Window.partitionBy("athlete_a", "athlete_b").orderBy("slot"))
    series = (pairs.withColumn("series", F.col("slot") - order).groupBy("athlete_a", "athlete_b", "series")
              .agg(F.min("slot").alias("first"), F.max("slot").alias("last")))
    seconds = (F.col("last") - F.col("first")) * every_sec
    return series.where(seconds >= min_sec).select(
        "athlete_a", "athlete_b", F.timestamp_seconds(F.col("first") * every_sec).alias("start_ts"),
        F.timestamp_seconds(F.col("last") * every_sec).alias("end_ts"), seconds.cast("long").alias("together_sec"))
