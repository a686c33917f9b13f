"""The streets and paths that runs use, drawn from their noisy tracks, and each run's way through them.

All runs' lines are laid on a fine grid, which reduces any number of runs along a
street to the same few cells. Sites are put on the busiest spots, crossings first, a
set distance apart; each cell belongs to its nearest site. Where runs pass from the
area of one site to that of the next, an edge joins the two. Only neighbouring areas
are joined, so edges meet at sites and do not cross. Chains of edges between crossings
become paths.

Sites are chosen tile by tile. A tile sees the sites of its neighbours that were chosen
before it; tiles that touch are never worked on at once. What one task holds depends
on the tile's area, not on the number of runs. Positions are in Mercator metres, which keep
shapes; true metres are these times the cosine of the latitude. Paths do not join
across the 180th meridian.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.geodesy import WGS84_A
from stridekit.operators.company import located_fixes
from stridekit.operators.gap_sessions import assign_sessions
from stridekit.operators.graph import connected_components, cut_lineage
from stridekit.operators.points import DEFAULT_KEYS, Keys

#: Mercator metres: side of a grid cell and of a tile.
CELL, TILE = 5.0, 1000.0
#: True metres: between samples of a line, between sites, around a site that sets its position, around a cell that sets its rank.
SAMPLE_M, SPACING_M, CENTRE_M, CROWD_M = 4.0, 40.0, 10.0, 20.0
#: A tile also sees cells and sites this far outside of it.
MARGIN_M = 60.0
#: A fix is a stray one if going by it is this much longer than passing it by; longer steps than the second are not drawn.
STRAY_M, MAX_STEP_M = 80.0, 500.0
#: An edge gives way to two others that are at most this much longer.
DETOUR = 1.2

SITE = "tx long, ty long, site long, sx double, sy double"


def _scale(y: Column) -> Column:
    """True metres in one Mercator metre."""
    return 1 / F.cosh(y / WGS84_A)


def _distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    return F.hypot(F.col(x2) - F.col(x1), F.col(y2) - F.col(y1)) * _scale(F.col(y1))


def run_samples(fixes: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 300) -> DataFrame:
    """Evenly spaced points of every run's line: keys, run_start, ts, i (order between two fixes), at, opens, x, y.

    ``at`` is the time of the nearer fix; ``opens`` marks points that no line joins to the one before.
    """
    keys = [*keys]
    placed = assign_sessions(located_fixes(fixes.where(F.abs("lat") < 89), keys).withColumnRenamed("time", "ts"), keys, gap_sec).select(
        *keys, F.col("session_start").alias("run_start"), "ts", (F.radians("lon") * WGS84_A).alias("x"),
        (F.asinh(F.tan(F.radians("lat"))) * WGS84_A).alias("y"))
    order = Window.partitionBy(*keys, "run_start").orderBy("ts")
    around = {f"{c}{n}": f(c).over(order) for c in "xy" for n, f in ((0, F.lag), (2, F.lead))}
    detour = _distance("x", "y", "x0", "y0") + _distance("x", "y", "x2", "y2") - _distance("x0", "y0", "x2", "y2")
    kept = placed.withColumns(around).where(F.coalesce(detour <= STRAY_M, F.lit(True)))
    steps = kept.withColumns(around).withColumns({
        "before": _distance("x", "y", "x0", "y0"), "after": _distance("x", "y", "x2", "y2"), "next_ts": F.lead("ts").over(order)})
    n = F.when(F.col("after") <= MAX_STEP_M, F.greatest(F.lit(1), F.ceil(F.col("after") / SAMPLE_M))).otherwise(1).cast("int")
    share = F.when(F.col("i") > 0, F.col("i") / F.col("n")).otherwise(0.0)
    return (steps.withColumn("n", n).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .select(*keys, "run_start", "ts", "i", F.when(share <= 0.5, F.col("ts")).otherwise(F.col("next_ts")).alias("at"),
                    ((F.col("i") == 0) & F.coalesce(F.col("before") > MAX_STEP_M, F.lit(True))).alias("opens"),
                    *[(F.col(c) + F.when(share > 0, share * (F.col(f"{c}2") - F.col(c))).otherwise(0.0)).alias(c) for c in "xy"]))


def _cell(c: str) -> Column:
    return F.floor(F.col(c) / CELL).alias(f"c{c}")


def _dealt_to_tiles(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows dealt to every tile (tx, ty) that they lie in or near to."""
    for c, t in ((x, "tx"), (y, "ty")):
        margin = MARGIN_M / _scale(F.col(y))
        df = df.withColumn(t, F.explode(F.sequence(F.floor((F.col(c) - margin) / TILE), F.floor((F.col(c) + margin) / TILE))))
    return df


def _choose_sites(tile: tuple, cells: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Sites of one tile, the most crowded free cell first."""
    if cells.empty:
        return pd.DataFrame(columns=["tx", "ty", "site", "sx", "sy"])
    cells = cells.sort_values(["cx", "cy"])
    tx, ty = tile
    scale = 1 / np.cosh((ty + 0.5) * TILE / WGS84_A)
    x0, y0 = cells["cx"].min(), cells["cy"].min()
    col, row = (cells["cx"] - x0).to_numpy(), (cells["cy"] - y0).to_numpy()
    reach = int(np.ceil(SPACING_M / scale / CELL)) + 1
    used = np.zeros((col.max() + 1 + 2 * reach, row.max() + 1 + 2 * reach))
    used[col + reach, row + reach] = 1
    crowd = np.zeros_like(used)
    near = int(CROWD_M / scale / CELL)
    for i in range(-near, near + 1):
        for j in range(-near, near + 1):
            if np.hypot(i, j) * CELL * scale <= CROWD_M:
                crowd += np.roll(used, (i, j), (0, 1))
    own = (cells["x"] // TILE == tx) & (cells["y"] // TILE == ty)
    x, y, n = (cells[c].to_numpy() for c in ("x", "y", "n"))
    rank = np.where(own, crowd[col + reach, row + reach], -1.0)
    for sx, sy in known[["sx", "sy"]].to_numpy():
        rank[np.hypot(x - sx, y - sy) * scale < SPACING_M] = -1
    found = []
    while (best := int(rank.argmax())) >= 0 and rank[best] > 0:
        around = np.hypot(x - x[best], y - y[best]) * scale <= CENTRE_M
        sx, sy = np.average(x[around], weights=n[around]), np.average(y[around], weights=n[around])
        found.append((tx, ty, int(cells["cx"].iloc[best]) * 2**24 + int(cells["cy"].iloc[best]), sx, sy))
        rank[np.hypot(x - sx, y - sy) * scale < SPACING_M] = -1
        rank[best] = -1
    return pd.DataFrame(found, columns=["tx", "ty", "site", "sx", "sy"])


def _nearest_sites(tile: tuple, cells: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
    """The nearest site of each cell of one tile."""
    own = cells[(cells["x"] // TILE == tile[0]) & (cells["y"] // TILE == tile[1])]
    if own.empty or sites.empty:
        return pd.DataFrame(columns=["cx", "cy", "site"])
    sites = sites.sort_values("site")
    sx, sy, ids = (sites[c].to_numpy() for c in ("sx", "sy", "site"))
    nearest = [ids[np.hypot(sx - x, sy - y).argmin()] for x, y in zip(own["x"], own["y"], strict=True)]
    return pd.DataFrame({"cx": own["cx"], "cy": own["cy"], "site": nearest})


def place_sites(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sites (site, sx, sy) and the site of every used grid cell (cx, cy, site)."""
    cells = samples.groupBy(_cell("x"), _cell("y")).agg(F.count("*").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    cells = cut_lineage(_dealt_to_tiles(cells.where("n > 0"), "x", "y"))
    sites = cells.sparkSession.createDataFrame([], SITE)
    for odd_x, odd_y in ((0, 0), (0, 1), (1, 0), (1, 1)):
        turn = cells.where((F.pmod("tx", F.lit(2)) == odd_x) & (F.pmod("ty", F.lit(2)) == odd_y))
        known = _dealt_to_tiles(sites.drop("tx", "ty"), "sx", "sy")
        new = turn.groupBy("tx", "ty").cogroup(known.groupBy("tx", "ty")).applyInPandas(_choose_sites, SITE)
        sites = sites.unionByName(cut_lineage(new))
    sites = sites.drop("tx", "ty")
    owners = cells.groupBy("tx", "ty").cogroup(_dealt_to_tiles(sites, "sx", "sy").groupBy("tx", "ty")).applyInPandas(
        _nearest_sites, "cx long, cy long, site long")
    return sites, owners


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b", "m").union(edges.select("b", "a", "m"))


def _draw_path(path: tuple, edges: pd.DataFrame) -> pd.DataFrame:
    """Vertices of one chain of edges in order, from its smaller end; a ring starts and ends at its smallest site or its crossing."""
    joined: dict[int, list[int]] = {}
    for a, b in zip(edges["a"], edges["b"], strict=True):
        joined.setdefault(a, []).append(b)
        joined.setdefault(b, []).append(a)
    crossings = set(edges.loc[edges["a_ends"], "a"]) | set(edges.loc[edges["b_ends"], "b"])
    at = min(crossings or joined)
    way = [at]
    while joined[at]:
        after = min(joined[at])
        joined[at].remove(after)
        joined[after].remove(at)
        way.append(after)
        at = after
    return pd.DataFrame({"path_id": path[0], "vertex": range(len(way)), "site": way})


def street_walks(fixes: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 300) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sites (site, sx, sy), the edges between them (a, b with a < b, length m) and every run as a walk along these edges.

    A walk's rows go from site ``a`` to ``b``, in the order of ts, i and leg; ``at`` is the time of the fix nearest to the change.
    """
    keys = [*keys]
    samples = run_samples(fixes, keys, gap_sec)
    sites, owners = place_sites(samples)
    order = Window.partitionBy(*keys, "run_start").orderBy("ts", "i")
    visits = samples.select(*keys, "run_start", "ts", "i", "at", "opens", _cell("x"), _cell("y")).join(owners, ["cx", "cy"])
    moves = visits.withColumn("a", F.when(~F.col("opens"), F.lag("site").over(order))).where("a != site")
    moves = cut_lineage(moves.select(*keys, "run_start", "ts", "i", "at", "a", F.col("site").alias("b")))

    edges = moves.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for end in "ab":
        edges = edges.join(sites.select(F.col("site").alias(end), F.col("sx").alias(f"x{end}"), F.col("sy").alias(f"y{end}")), end)
    edges = cut_lineage(edges.select("a", "b", _distance("xa", "ya", "xb", "yb").alias("m")))
    # A site has few neighbours, so there are few ways round an edge.
    half = _both_ways(edges)
    ways = (edges.join(half.select("a", F.col("b").alias("via"), F.col("m").alias("m1")), "a")
            .join(half.select("b", F.col("a").alias("via"), F.col("m").alias("m2")), ["b", "via"])
            .where(F.col("m1") + F.col("m2") <= DETOUR * F.col("m")))
    sound = _both_ways(edges.join(ways, ["a", "b"], "left_anti"))
    ways = cut_lineage(ways.join(sound.select("a", F.col("b").alias("via")), ["a", "via"], "left_semi")
                       .join(sound.select("b", F.col("a").alias("via")), ["b", "via"], "left_semi")
                       .groupBy("a", "b").agg(F.min_by("via", F.struct(F.col("m1") + F.col("m2"), "via")).alias("via")))
    edges = cut_lineage(edges.join(ways, ["a", "b"], "left_anti"))

    # A move along an edge that gave way takes the two others.
    way = ways.select("a", "b", "via").union(ways.select("b", "a", "via"))
    legs = F.when(F.col("via").isNull(), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", F.col("via").alias("b")), F.struct(F.col("via").alias("a"), "b")))
    walks = moves.join(way, ["a", "b"], "left").select(*keys, "run_start", "ts", "i", "at", F.posexplode(legs).alias("leg", "edge"))
    return sites, edges, walks.select(*keys, "run_start", "ts", "i", "leg", "at", "edge.a", "edge.b")


def path_network(fixes: DataFrame, keys: Keys = DEFAULT_KEYS, gap_sec: int = 300) -> tuple[DataFrame, DataFrame]:
    """The network (path_id, vertex, lat, lon) and the routes (keys, run_start, step, path_id, entered_at).

    A route lists the paths that a run took, one after the other; each meets the next. Invalid positions are ignored.
    """
    keys = [*keys]
    sites, edges, walks = street_walks(fixes, keys, gap_sec)
    ends = _both_ways(edges).groupBy(F.col("a").alias("site")).agg((F.count("*") != 2).alias("ends"))
    edges = edges.withColumn("edge", F.struct("a", "b"))
    for end in "ab":
        edges = edges.join(ends.select(F.col("site").alias(end), F.col("ends").alias(f"{end}_ends")), end)
    edges = cut_lineage(edges.select("a", "b", "edge", "a_ends", "b_ends"))
    inner = edges.where("not a_ends").select(F.col("a").alias("site"), "edge").union(edges.where("not b_ends").select("b", "edge"))
    links = inner.groupBy("site").agg(F.min("edge").alias("a"), F.max("edge").alias("b")).drop("site")
    chains = connected_components(edges, links, [], "edge")
    edges = cut_lineage(edges.join(chains, "edge").withColumn("path_id", F.xxhash64("component")).select("a", "b", "a_ends", "b_ends", "path_id"))
    drawn = edges.groupBy("path_id").applyInPandas(_draw_path, "path_id long, vertex int, site long").join(sites, "site")
    network = drawn.select("path_id", "vertex", F.degrees(F.atan(F.sinh(F.col("sy") / WGS84_A))).alias("lat"), F.degrees(F.col("sx") / WGS84_A).alias("lon"))

    taken = walks.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")}).join(edges.select("a", "b", "path_id"), ["a", "b"])
    order = Window.partitionBy(*keys, "run_start").orderBy("ts", "i", "leg")
    changes = taken.withColumn("before", F.lag("path_id").over(order)).where("before is null or before != path_id")
    return network, changes.select(*keys, "run_start", F.row_number().over(order).alias("step"), "path_id", F.col("ts").alias("entered_at"))
