"""Proximity graphs and connected components as Spark joins.

Neighbours are found with a blocking join on ECEF grid cubes: each node is
keyed by its own cube, and probes for the cubes around it, so candidate
pairs come only from nearby nodes - never a cross join. Components come from
iterative min-label propagation; each round's labels are checkpointed to the
session's checkpoint folder, which cuts the lineage and survives executor loss.

:func:`similar_components` avoids listing all pairs of a crowded place: nodes
whose every pair is certainly similar share a block and link to the block's
first node only; blocks are then compared by bounding boxes, and only blocks
whose boxes leave the answer open compare their members pair by pair.
"""

from __future__ import annotations

import itertools
import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.geodesy import WGS84_A, WGS84_F
from stridekit.session import checkpoint_root

E2 = WGS84_F * (2 - WGS84_F)


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a position on the WGS-84 ellipsoid.

    Straight-line (chord) distance between two such points never exceeds
    their geodesic distance, and matches it closely at short range.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(E2) * F.pow(F.sin(phi), 2))
    return (n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam),
            n * F.lit(1 - E2) * F.sin(phi))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder, computing it once.

    A checkpoint otherwise runs its plan twice (once to count, once to
    write); the short-lived cache is dropped as soon as the files exist.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint()
    cached.unpersist()
    return out


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str], node: str,
                         max_rounds: int = 10_000) -> DataFrame:
    """Label every node with the smallest node of its component (column ``component``).

    ``edges`` holds ``keys``, ``a`` and ``b`` (undirected). Each round takes
    the minimum label over neighbours, then lets every node adopt its label's
    own label (pointer jumping), so a long chain settles in a logarithmic
    number of rounds rather than one round per link. Labels are always nodes
    of the same component and only decrease; rounds stop when none changes.
    """
    both = edges.select(*keys, "a", "b").unionByName(
        edges.select(*keys, F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(nodes.select(*keys, F.col(node).alias("_n")).distinct().withColumn("component", F.col("_n")))
    for _ in range(max_rounds):
        offered = (
            both.join(labels.withColumnRenamed("_n", "a"), [*keys, "a"], "inner")
            .groupBy(*keys, F.col("b").alias("_n")).agg(F.min("component").alias("_offer"))
        )
        moved = labels.join(offered, [*keys, "_n"], "left").select(
            *keys, "_n", F.col("component").alias("_was"),
            F.least("component", F.coalesce("_offer", "component")).alias("component"))
        parent = moved.select(*keys, F.col("_n").alias("component"), F.col("component").alias("_up"))
        updated = (
            moved.join(parent, [*keys, "component"], "left")
            .select(*keys, "_n", F.least("component", F.coalesce("_up", "component")).alias("component"), "_was")
            .withColumn("_changed", F.col("component") < F.col("_was")).drop("_was")
        )
        updated = cut_lineage(updated)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    return labels.withColumnRenamed("_n", node)


def _box_cols(prefix: str, dims: list[str]) -> list[Column]:
    return [c for d in dims for c in (F.min(d).alias(f"{prefix}lo_{d}"), F.max(d).alias(f"{prefix}hi_{d}"))]


def _gap(d: str) -> Column:
    """Least distance along axis ``d`` between the boxes of blocks a and b."""
    return F.greatest(F.lit(0.0), F.col(f"b_lo_{d}") - F.col(f"a_hi_{d}"), F.col(f"a_lo_{d}") - F.col(f"b_hi_{d}"))


def _span(d: str) -> Column:
    """Greatest distance along axis ``d`` between any points of the boxes of blocks a and b."""
    return F.greatest(F.col(f"b_hi_{d}") - F.col(f"a_lo_{d}"), F.col(f"a_hi_{d}") - F.col(f"b_lo_{d}"))


def _norm(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts), F.lit(0.0)))


def similar_components(nodes: DataFrame, keys: list[str], node: str, positions: list[tuple[str, str]],
                       radius_m: float, similar: Column, size: str | None = None,
                       ratio: float | None = None) -> DataFrame:
    """Connected components of the graph linking similar nodes of the same ``keys``.

    Two nodes are similar when ``similar`` holds for them: a predicate over
    ``a_<c>`` and ``b_<c>`` columns (every column of ``nodes``) that must imply
    each position within ``radius_m`` (geodesic) and, with ``size``, sizes
    within ``ratio`` of each other (larger <= ratio x smaller) - and be
    implied by them. Nodes lacking a position or size are left alone.

    Blocks: one ECEF cube per position, of a side whose diagonal stays under
    ``radius_m`` even as a geodesic, and one size band narrower than the
    ratio. All members of a block are similar, so a block links as a star.
    Block pairs come from the 5x5x5 neighbourhood of the first position's
    cube; box distances settle most of them; the rest compare members.
    The result equals the components of the full pairwise graph.
    Columns: keys, ``node``, ``component`` (smallest node of the component).
    """
    keys = list(keys)
    shrink = 1.0 - (radius_m / 6.3e6) ** 2 - 1e-9
    side = radius_m / math.sqrt(3.0) * shrink
    reach = math.ceil(radius_m / side)
    dims = []
    feats = nodes
    ok = F.lit(True)
    for i, (lat, lon) in enumerate(positions):
        x, y, z = ecef(F.col(lat), F.col(lon))
        feats = feats.withColumns({f"_x{i}": x, f"_y{i}": y, f"_z{i}": z})
        dims += [f"_x{i}", f"_y{i}", f"_z{i}"]
        ok = ok & F.col(lat).isNotNull() & F.col(lon).isNotNull()
    block = [F.floor(F.col(d) / F.lit(side)).alias(f"_c{d}") for d in dims]
    if size is not None:
        ok = ok & F.col(size).isNotNull() & (F.col(size) >= 0)
        width = math.log(ratio) * (1.0 - 1e-9)
        # Zero sizes are similar only to zero sizes: their own band.
        block.append(F.when(F.col(size) > 0, F.floor(F.log(F.col(size)) / F.lit(width)))
                     .otherwise(F.lit(-(2 ** 62))).cast("long").alias("_band"))
        dims.append(size)
    members = feats.where(ok).select("*", *block)
    block_cols = [f"_c{d}" for d in dims if d != size] + (["_band"] if size is not None else [])

    # Star edges inside a block; the block is named by its smallest node. The
    # names come from a map-side combined aggregate, so a crowded block is
    # never gathered into one task.
    reps = members.groupBy(*keys, *block_cols).agg(F.min(node).alias("_rep"))
    members = members.join(reps, [*keys, *block_cols])
    star = members.where(F.col(node) != F.col("_rep")).select(*keys, F.col("_rep").alias("a"),
                                                            F.col(node).alias("b"))

    # Block boxes and the neighbouring blocks of each block.
    cx, cy, cz = f"_c{dims[0]}", f"_c{dims[1]}", f"_c{dims[2]}"
    boxes = members.groupBy(*keys, "_rep", cx, cy, cz).agg(*_box_cols("", dims))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in itertools.product(range(-reach, reach + 1), repeat=3)])
    box_cols = [c for d in dims for c in (f"lo_{d}", f"hi_{d}")]
    home = boxes.select(*keys, F.col("_rep").alias("a"), *[F.col(c).alias(f"a_{c}") for c in box_cols],
                        cx, cy, cz)
    probe = boxes.select(*keys, F.col("_rep").alias("b"), *[F.col(c).alias(f"b_{c}") for c in box_cols],
                         F.explode(offsets).alias("_o"), cx, cy, cz).select(
        *keys, "b", *[f"b_{c}" for c in box_cols], (F.col(cx) + F.col("_o.dx")).alias(cx),
        (F.col(cy) + F.col("_o.dy")).alias(cy), (F.col(cz) + F.col("_o.dz")).alias(cz))
    pairs = home.join(probe, [*keys, cx, cy, cz], "inner").where(F.col("a") < F.col("b"))

    possible = F.lit(True)
    certain = F.lit(True)
    for i in range(len(positions)):
        axes = [f"_x{i}", f"_y{i}", f"_z{i}"]
        possible = possible & (_norm([_gap(d) for d in axes]) <= F.lit(radius_m))
        certain = certain & (_norm([_span(d) for d in axes]) <= F.lit(radius_m * shrink))
    if size is not None:
        lo = F.least(F.col(f"a_lo_{size}"), F.col(f"b_lo_{size}"))
        hi = F.greatest(F.col(f"a_hi_{size}"), F.col(f"b_hi_{size}"))
        possible = possible & (F.col(f"b_lo_{size}") <= F.lit(ratio) * F.col(f"a_hi_{size}")) \
            & (F.col(f"a_lo_{size}") <= F.lit(ratio) * F.col(f"b_hi_{size}"))
        certain = certain & (hi <= F.lit(ratio * (1.0 - 1e-12)) * lo)
    pairs = pairs.where(possible).select(*keys, "a", "b", certain.alias("_certain"))
    sure = pairs.where("_certain").select(*keys, "a", "b")

    # Open block pairs: compare their members with the exact predicate.
    open_pairs = pairs.where(~F.col("_certain")).select(*keys, F.col("a").alias("_ra"), F.col("b").alias("_rb"))
    carry = [c for c in nodes.columns if c not in keys]
    side_a = members.select(*keys, F.col("_rep").alias("_ra"), *[F.col(c).alias(f"a_{c}") for c in carry])
    side_b = members.select(*keys, F.col("_rep").alias("_rb"), *[F.col(c).alias(f"b_{c}") for c in carry])
    checked = (
        open_pairs.join(side_a, [*keys, "_ra"]).join(side_b, [*keys, "_rb"])
        .where(similar).select(*keys, F.col("_ra").alias("a"), F.col("_rb").alias("b")).distinct()
    )
    edges = star.unionByName(sure).unionByName(checked)
    return connected_components(nodes.select(*keys, node), edges, keys, node)
