"""Time-zone lookup by a spatial join of positions to zone shapes.

A zone shape is a latitude/longitude box (minimum included, maximum excluded)
with an optional polygon ring inside it; the lowest ``zone_id`` wins where
shapes overlap. The shapes are cut into one-degree grid cells, each cell
holding the shapes that touch it sorted by ``zone_id``. A position then finds
its cell with an equi-join (which Spark broadcasts when the cell table is small
and shuffles otherwise) and picks the first shape that contains it with an
even-odd ray-casting test - one output row per input row, no per-row grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEG = 1.0
ZONE_COLUMNS = ["zone_id", "tz", "min_lat", "max_lat", "min_lon", "max_lon", "ring"]


def zone_cells(zones: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """One row per grid cell touched by a shape box, with its candidate shapes.

    Columns: ``cell_lat``, ``cell_lon`` (integer cell indices) and ``shapes``,
    an array of shape structs sorted by ``zone_id``.
    """
    cd = F.lit(cell_deg)
    lat_lo = F.floor(F.col("min_lat") / cd)
    lat_hi = F.greatest(F.ceil(F.col("max_lat") / cd) - 1, lat_lo)
    lon_lo = F.floor(F.col("min_lon") / cd)
    lon_hi = F.greatest(F.ceil(F.col("max_lon") / cd) - 1, lon_lo)
    shape = F.struct(*[F.col(c) for c in ZONE_COLUMNS])
    return (
        zones.where(F.col("max_lat") > F.col("min_lat"))
        .where(F.col("max_lon") > F.col("min_lon"))
        .select(
            F.explode(F.sequence(lat_lo, lat_hi)).alias("cell_lat"),
            lon_lo.alias("lon_lo"), lon_hi.alias("lon_hi"), shape.alias("shape"))
        .select("cell_lat", F.explode(F.sequence("lon_lo", "lon_hi")).alias("cell_lon"), "shape")
        .groupBy("cell_lat", "cell_lon")
        .agg(F.array_sort(F.collect_list("shape")).alias("shapes"))
    )


def _inside_ring(ring: str, lat: str, lon: str) -> str:
    """SQL text: even-odd test of (lat, lon) against polygon ``ring`` (closing edge implied)."""
    a = f"{ring}[k]"
    b = f"{ring}[(k + 1) % size({ring})]"
    crosses = (
        f"(({a}.lat > {lat}) != ({b}.lat > {lat})) AND "
        f"({lon} < ({b}.lon - {a}.lon) * ({lat} - {a}.lat) / ({b}.lat - {a}.lat) + {a}.lon)"
    )
    return (f"aggregate(sequence(0, size({ring}) - 1), false, "
            f"(inside, k) -> inside != coalesce(CASE WHEN {crosses} THEN true ELSE false END, false))")


def containing_shape(shapes: Column | str, lat: str, lon: str) -> Column:
    """The first (lowest ``zone_id``) shape of ``shapes`` containing (lat, lon), or NULL."""
    shapes_sql = shapes if isinstance(shapes, str) else None
    if shapes_sql is None:
        raise TypeError("shapes must be a column name")
    test = (
        f"s -> {lat} >= s.min_lat AND {lat} < s.max_lat AND {lon} >= s.min_lon AND {lon} < s.max_lon "
        f"AND (s.ring IS NULL OR size(s.ring) < 3 OR {_inside_ring('s.ring', lat, lon)})"
    )
    return F.expr(f"get(filter({shapes_sql}, {test}), 0)")


def assign_zones(df: DataFrame, zones: DataFrame, default_tz: str = "UTC",
                 lat: str = "lat", lon: str = "lon", prefix: str = "") -> DataFrame:
    """Add ``zone_id`` and ``tz`` of the shape containing each row's position.

    Rows with no containing shape or a NULL coordinate get a NULL ``zone_id``
    and ``default_tz``. Row count and order of columns of ``df`` are kept.
    """
    cells = zone_cells(zones).withColumnRenamed("cell_lat", "_cell_lat") \
        .withColumnRenamed("cell_lon", "_cell_lon")
    cd = F.lit(CELL_DEG)
    keyed = df.withColumns({
        "_cell_lat": F.floor(F.col(lat) / cd),
        "_cell_lon": F.floor(F.col(lon) / cd),
    })
    joined = keyed.join(cells, ["_cell_lat", "_cell_lon"], "left")
    hit = containing_shape("shapes", f"`{lat}`", f"`{lon}`")
    return (
        joined.withColumn("_shape", hit)
        .withColumns({
            prefix + "zone_id": F.col("_shape.zone_id"),
            prefix + "tz": F.coalesce(F.col("_shape.tz"), F.lit(default_tz)),
        })
        .drop("_cell_lat", "_cell_lon", "shapes", "_shape")
    )


def fix_zones(fixes: DataFrame, zones: DataFrame, default_tz: str = "UTC") -> DataFrame:
    """Every fix with the ``zone_id`` and ``tz`` of its position."""
    return assign_zones(
        fixes.select("athlete_id", "source_file", "time", "lat", "lon"), zones, default_tz)


def first_fix(fixes: DataFrame, keys: list[str] | tuple[str, ...] = ("athlete_id",)) -> DataFrame:
    """Per entity, the earliest fix that has a position (ties: smaller lat, then lon).

    A partial aggregate of ``min(struct(time, lat, lon))``, so a hot athlete
    is combined map-side before the shuffle. Columns: keys, first_time,
    first_lat, first_lon.
    """
    keys = list(keys)
    positioned = fixes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    first = (
        positioned.groupBy(*keys)
        .agg(F.min(F.struct("time", "lat", "lon")).alias("_first"))
        .select(*keys, F.col("_first.time").alias("first_time"),
                F.col("_first.lat").alias("first_lat"), F.col("_first.lon").alias("first_lon"))
    )
    return first


def earliest_position() -> Column:
    """Aggregate: time, lat and lon of the earliest fix that has a position (ties: smaller lat, then lon); NULL if none has."""
    positioned = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return F.min(F.when(positioned, F.struct("time", "lat", "lon")))


def athlete_anchor(fixes: DataFrame, keys: list[str] | tuple[str, ...] = ("athlete_id",)) -> DataFrame:
    """Per entity, time, lat and lon of its earliest positioned fix; NULL if it has none.

    :func:`athlete_zone` of the anchors of several parts of a table is that of the whole table.
    """
    return fixes.groupBy(*keys).agg(earliest_position().alias("_first")).select(*keys, "_first.time", "_first.lat", "_first.lon")


def athlete_zone(fixes: DataFrame, zones: DataFrame, default_tz: str = "UTC",
                 keys: list[str] | tuple[str, ...] = ("athlete_id",)) -> DataFrame:
    """One zone per athlete from its earliest positioned fix.

    One aggregation pass: ``min`` over the positioned rows' ``(time, lat,
    lon)`` structs (NULL for athletes without any), combined map-side. Athletes
    with no positioned fix keep NULL anchor columns and ``default_tz``.
    Columns: keys, first_time, first_lat, first_lon, zone_id, tz.
    """
    keys = list(keys)
    anchors = athlete_anchor(fixes, keys).withColumnsRenamed({"time": "first_time", "lat": "first_lat", "lon": "first_lon"})
    return assign_zones(anchors, zones, default_tz, lat="first_lat", lon="first_lon")


def join_zone(rows: DataFrame, zone_table: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Add each entity's zone (``zone_table``: keys, tz); without keys, all rows get its only row's."""
    if keys:
        return rows.join(zone_table, list(keys), "left")
    return rows.join(F.broadcast(zone_table.limit(1)), how="left")


def lookup_timezone(fixes: DataFrame, zones: DataFrame, default_tz: str = "UTC",
                    keys: list[str] | tuple[str, ...] = ("athlete_id",)) -> DataFrame:
    """Give every fix the zone of its athlete's earliest positioned fix (column ``tz``)."""
    keys = list(keys)
    zone = athlete_zone(fixes, zones, default_tz, keys).select(*keys, "tz")
    return join_zone(fixes, zone, keys).withColumn("tz", F.coalesce(F.col("tz"), F.lit(default_tz)))
