"""Approximate nearest neighbours by inner product.

Vectors are projected to a few dimensions with Gaussian random numbers. The
projection is stable: over the choice of numbers, the squared projected distance
of two vectors is their squared distance times a chi-square variable. A kd-tree
over the projections cuts all vectors into cells. A query takes its neighbours
in the order of their projected distance and verifies each on the original
vectors, until the test says stop: a vector as near as the k-th found so far
would project nearer than the next candidate with at least the wanted
probability.

The search runs in two passes. Every query first searches its own cell, then all
other cells that its stopping distance still reaches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.storage import stored

#: Dimensions of the projection (even, for :func:`chi_square`).
DIMENSIONS = 8
#: Vectors, and queries, that a task compares at a time.
DATA_BLOCK, QUERY_BLOCK = 8192, 2048


def chi_square(probability: float, freedom: int = DIMENSIONS) -> float:
    """The value that a chi-square variable stays below with ``probability`` (even degrees of freedom)."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < probability else (low, x)
    return high


class Projection:
    """Maps vectors, and queries, to points whose distances order like inner products.

    A vector gets one more component that brings its length to the longest
    one's; a query is scaled to that length. The nearest point to the query is
    then the vector with the largest inner product.
    """

    def __init__(self, size: int, longest: float, seed: int) -> None:
        self.longest = longest
        self.matrix = np.random.default_rng(seed).normal(size=(size + 1, DIMENSIONS))

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (x ** 2).sum(axis=1), 0))
        return np.column_stack([x, rest]) @ self.matrix

    def queries(self, q: np.ndarray) -> np.ndarray:
        return (q * (self.longest / np.linalg.norm(q, axis=1))[:, None]) @ self.matrix[:-1]

    def distance(self, product: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Squared distance of the points of a query of ``length`` and a vector with that inner product."""
        return np.maximum(2 * self.longest ** 2 - 2 * self.longest * product / length, 0)

    def product(self, distance: float, length: float) -> float:
        """The inner product at that squared distance."""
        return (2 * self.longest ** 2 - distance) * length / (2 * self.longest)


class Tree:
    """A kd-tree that halves a sample of points until it has ``leaves`` cells."""

    def __init__(self, points: np.ndarray, leaves: int) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        groups = [points]
        while 2 * len(groups) <= leaves:
            axes = np.array([int(np.ptp(g, axis=0).argmax()) if len(g) else 0 for g in groups])
            cuts = np.array([np.median(g[:, a]) if len(g) else 0.0 for g, a in zip(groups, axes, strict=True)])
            self.levels.append((axes, cuts))
            groups = [part for g, a, c in zip(groups, axes, cuts, strict=True) for part in (g[g[:, a] <= c], g[g[:, a] > c])]

    def cells(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        for axes, cuts in self.levels:
            at = 2 * at + (points[np.arange(len(points)), axes[at]] > cuts[at])
        return at


def _search(query: np.ndarray, own_id: int, length: float, point: np.ndarray, reach: float, ids: np.ndarray, data: np.ndarray,
            points: np.ndarray, k: int, projection: Projection, quantile: float) -> tuple[np.ndarray, np.ndarray]:
    """Verify candidates by projected distance until the stopping test holds.

    Returns ids and products of up to ``k`` neighbours, without those farther than ``reach``.
    """
    away = np.square(points - point) @ np.ones(len(point))
    left = np.flatnonzero((away <= quantile * reach) & (ids != own_id))
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    step = 4 * k
    while len(left):
        rows, left = left, left[:0]
        if step < len(rows):
            order = np.argpartition(away[rows], step)
            rows, left = rows[order[:step]], rows[order[step:]]
        # Reading a block in order is cheaper than picking a large part of it.
        rough = (data @ query)[rows] if 4 * len(rows) > len(data) else data[rows] @ query
        rows = rows[rough >= projection.product(reach, length)]
        best_ids = np.concatenate([best_ids, ids[rows]])
        best = np.concatenate([best, (data[rows] * query).sum(axis=1)])
        first = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[first], best[first]
        if len(best) == k:
            # Rounding must not stop a search among equal vectors.
            reach = min(reach, float(projection.distance(best[-1], length)) + 1e-9 * projection.longest ** 2)
            left = left[away[left] <= quantile * reach]
        step *= 4
    return best_ids, best


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, k: int = 20, id: str = "vec_id", vector: str = "embedding",
                       probability: float = 0.98, most_cells: int = 1024, seed: int = 42) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` picks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores rank by id. A query is never its
    own neighbour. Vectors that are null, zero, of another length than most, or
    hold null or non-finite components take no part. Each true neighbour is
    found with at least about ``probability``. The tree is built on a sample of 16
    vectors per cell; every vector is indexed. Rows that repeat an id count once
    for each different vector.
    """
    value = F.col("vector")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable & F.col("vec_id").isNotNull()).distinct()
    square = F.aggregate(value, F.lit(0.0), lambda total, x: total + x * x)
    shapes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square"))
    shape = shapes.orderBy(F.desc("n"), "size").first()
    columns = "query_id long, rank int, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], columns)
    rows = rows.where(F.size("vector") == shape["size"])
    leaves = min(most_cells, max(1, shape["n"] // DATA_BLOCK * 2))
    projection = Projection(shape["size"], math.sqrt(shape["square"]), seed)
    sample = rows.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(16 * leaves).select("vector").collect()
    tree = Tree(projection.vectors(np.array([r["vector"] for r in sample])), leaves)
    quantile = chi_square(probability)

    def place(frames):
        for frame in frames:
            data = np.stack(frame["vector"])
            points = projection.vectors(data)
            asked = projection.queries(data)
            yield frame.assign(vector=[v.tobytes() for v in data], cell=tree.cells(points), home=tree.cells(asked),
                               point=list(points), asked=list(asked))

    placed = stored(rows.mapInPandas(
        place, "vec_id long, vector binary, asks boolean, cell int, home int, point array<double>, asked array<double>"), "neighbours")
    # A box for each cell: as many rows as the tree has leaves.
    sides = [f(F.col("point")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(DIMENSIONS)]
    boxes = sorted(placed.groupBy("cell").agg(F.count("*").alias("n"), *sides).collect())
    cells = np.array([b["cell"] for b in boxes])
    low, high = (np.array([[b[f"{name}{i}"] for i in range(DIMENSIONS)] for b in boxes]) for name in ("low", "high"))
    blocks = {b["cell"]: -(-b["n"] // DATA_BLOCK) for b in boxes}

    def compare(key, data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(queries):
            ids, values = data["vec_id"].to_numpy(), np.stack([np.frombuffer(v) for v in data["vector"]])
            points = np.stack(data["point"])
            for q in queries.itertuples(index=False):
                query = np.frombuffer(q.vector)
                found = _search(query, q.query_id, float(np.linalg.norm(query)), q.asked, q.reach, ids, values, points, k, projection, quantile)
                out += [(q.query_id, int(i), float(s)) for i, s in zip(*found, strict=True)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    def visit(visits: DataFrame) -> DataFrame:
        """Search the cells that queries visit, in blocks of bounded size on both sides."""
        asked = {r["cell"]: -(-r["count"] // QUERY_BLOCK) for r in visits.groupBy("cell").count().collect()}
        def per_cell(counts: dict[int, int]) -> Column:
            return F.array(*[F.lit(counts.get(c, 0)) for c in range(leaves)])[F.col("cell")]
        def spread(count: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), count - 1))
        data = (placed.where(per_cell(asked) > 0).withColumn("d", F.pmod(F.xxhash64("vec_id"), per_cell(blocks)).cast("int"))
                .withColumn("q", spread(per_cell(asked))))
        queries = (visits.where(per_cell(blocks) > 0).withColumn("q", F.pmod(F.xxhash64("query_id"), per_cell(asked)).cast("int"))
                   .withColumn("d", spread(per_cell(blocks))))
        found = data.groupBy("cell", "d", "q").cogroup(queries.groupBy("cell", "d", "q")).applyInPandas(
            compare, "query_id long, vec_id long, score double")
        return stored(found, "neighbours-found")

    queries = placed.where("asks").select(F.col("vec_id").alias("query_id"), "vector", "asked", "home")
    near = visit(queries.select("query_id", "vector", "asked", F.col("home").alias("cell"), F.lit(float("inf")).alias("reach")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bound = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))

    def others(frames):
        """The cells, besides its own, that each query's stopping distance reaches."""
        for frame in frames:
            out = []
            for q in frame.itertuples(index=False):
                length = float(np.linalg.norm(np.frombuffer(q.vector)))
                reach = math.inf if pd.isna(q.bound) else float(projection.distance(q.bound, length)) + 1e-9 * projection.longest ** 2
                away = (np.maximum(np.maximum(low - q.asked, q.asked - high), 0) ** 2).sum(axis=1)
                out += [(q.query_id, q.vector, q.asked, int(c), reach) for c in cells[(away <= quantile * reach) & (cells != q.home)]]
            yield pd.DataFrame(out, columns=["query_id", "vector", "asked", "cell", "reach"])

    far = visit(stored(queries.join(bound, "query_id", "left").mapInPandas(
        others, "query_id long, vector binary, asked array<double>, cell int, reach double"), "neighbours-visits"))
    return (near.union(far).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
