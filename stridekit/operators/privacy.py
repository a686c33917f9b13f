"""Routes that can be shown in public: without the surroundings of private places.

Places and points meet in earth-centred grid cubes as wide as the hidden
radius, so a point sees only places near it, at the poles and the antimeridian
too. Nearly all points are settled by straight-line distance; the geodesic solver
sees only pairs close to the edge of a circle. A point carries its cube's distinct places
as one array and is never joined to them row by row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stridekit.functions.geodesy import vincenty_inverse
from stridekit.operators.graph import ecef
from stridekit.operators.points import DEFAULT_KEYS, Keys, track_keys, track_window

CUBE = ["_cx", "_cy", "_cz"]
#: Largest radius at which a straight line is as long as the geodesic within the margins below.
MOST_RADIUS_M = 100_000.0


@F.pandas_udf(DoubleType())
def _least_distance_m(lat: pd.Series, lon: pd.Series, lats: pd.Series, lons: pd.Series) -> pd.Series:
    """Geodesic metres from a position to the nearest of several others; NULL without any."""
    at = np.repeat(np.arange(len(lat)), lats.map(len))
    least = np.full(len(lat), np.nan)
    if len(at):
        to = vincenty_inverse(lat.to_numpy()[at], lon.to_numpy()[at], np.concatenate(lats.to_list()), np.concatenate(lons.to_list()))
        np.fmin.at(least, at, to)
    return pd.Series(least)


def _with_cubes(df: DataFrame, side: float) -> DataFrame:
    place = F.struct(*[c.alias(n) for c, n in zip(ecef(F.col("lat"), F.col("lon")), "xyz", strict=True)], "lat", "lon")
    return df.withColumn("_place", place).withColumns(
        {cube: F.floor(F.col(f"_place.{axis}") / F.lit(side)) for cube, axis in zip(CUBE, "xyz", strict=True)})


def mark_private(points: DataFrame, places: DataFrame, radius_m: float = 200.0, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Add ``hidden``: true at most ``radius_m`` (geodesic) from any of the entity's ``places`` (keys, lat, lon)."""
    if not 0 <= radius_m <= MOST_RADIUS_M:
        raise ValueError(f"radius_m must lie between 0 and {MOST_RADIUS_M:.0f}")
    keys = list(keys)
    # A straight line is never longer than the geodesic; the slack is for rounding.
    reach = radius_m * (1 + 1e-9) + 1e-3
    around = _with_cubes(places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), reach)
    for cube in CUBE:
        around = around.withColumn(cube, F.explode(F.sequence(F.col(cube) - 1, F.col(cube) + 1)))
    around = around.groupBy(*keys, *CUBE).agg(F.collect_set("_place").alias("_places"))

    def line(place: Column) -> Column:
        return F.sqrt(sum((F.pow(place[a] - F.col(f"_place.{a}"), 2) for a in "xyz"), F.lit(0.0)))

    inside = F.coalesce(F.exists("_places", lambda p: line(p) <= 0.999 * radius_m), F.lit(False))
    edge = F.when(~F.col("_inside"), F.filter("_places", lambda p: line(p) <= reach))
    none = F.array().cast("array<double>")
    marked = (
        _with_cubes(points, reach).join(around, [*keys, *CUBE], "left")
        .withColumn("_inside", inside).withColumn("_edge", edge)
        .withColumn("_metres", _least_distance_m("lat", "lon", F.coalesce("_edge.lat", none), F.coalesce("_edge.lon", none)))
    )
    near = F.col("_metres").isNotNull() & ~F.isnan("_metres") & (F.col("_metres") <= radius_m)
    return marked.select(*points.columns, (F.col("_inside") | near).alias("hidden"))


def public_routes(points: DataFrame, places: DataFrame, radius_m: float = 200.0, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Shown vertices of every track (keys, track_date, piece, vertex, lat, lon).

    A piece is an unbroken run of shown points, numbered from 1 in time order;
    a hidden point between two shown ones starts a new piece, so that no line
    crosses a hidden stretch. Points lacking a coordinate are left out and break nothing.
    """
    track = track_keys(keys)
    placed = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*track, "ts", "lat", "lon")
    hidden_before = F.sum(F.col("hidden").cast("int")).over(track_window(keys))
    shown = mark_private(placed, places, radius_m, keys).withColumn("_run", hidden_before).where(~F.col("hidden"))
    return shown.select(
        *track,
        F.dense_rank().over(Window.partitionBy(*track).orderBy("_run")).cast("int").alias("piece"),
        (F.row_number().over(Window.partitionBy(*track, "_run").orderBy("ts")) - 1).cast("int").alias("vertex"),
        "lat", "lon")
