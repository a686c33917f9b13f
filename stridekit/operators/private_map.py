"""A heatmap that never shows a place used by only a few athletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.operators.graph import cut_lineage


def _cell(degrees: Column, span: float, level: int) -> Column:
    """Number of the cell along one axis; the far edge belongs to the last cell."""
    return F.least(F.floor(degrees / span * (1 << level)), F.lit((1 << level) - 1)).cast("long")


def private_heatmap(points: DataFrame, k: int = 5, finest: int = 18, key: str = "athlete_id") -> DataFrame:
    """Map cells (level, cell_x, cell_y) with ``n_points`` of at least ``k`` athletes (``n_athletes``).

    A cell with points of fewer athletes passes them to the cell around it, one
    level up. Only counts per cell and athlete are kept, and of these only the
    unpublished ones go on, so every level has less to do than the one before.
    Points that even the whole world's cell can't hide are left out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    open_cells = points.groupBy(_cell(F.col("lon") + 180.0, 360.0, finest).alias("cell_x"), _cell(F.col("lat") + 90.0, 180.0, finest).alias("cell_y"), key) \
        .agg(F.count("*").alias("n"))
    published = []
    for level in range(finest, -1, -1):
        open_cells = cut_lineage(open_cells)
        cells = open_cells.groupBy("cell_x", "cell_y").agg(F.sum("n").alias("n_points"), F.count("*").alias("n_athletes")).where(F.col("n_athletes") >= k)
        published.append(cells.select(F.lit(level).alias("level"), "cell_x", "cell_y", "n_points", "n_athletes"))
        rest = open_cells.join(cells, ["cell_x", "cell_y"], "left_anti")
        if level and open_cells.isEmpty():
            break
        open_cells = rest.groupBy(F.shiftright("cell_x", 1).alias("cell_x"), F.shiftright("cell_y", 1).alias("cell_y"), key).agg(F.sum("n").alias("n"))
    return reduce(DataFrame.unionByName, published)
