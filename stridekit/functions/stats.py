"""Aggregate expressions with the classic NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_avg(c: str | Column) -> Column:
    """Mean that is NULL when any input is NULL (a mean without NULL skipping).

    Built from ``count`` and ``avg``, so it keeps Spark's partial aggregation.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def mean(c: str | Column, skip_nulls: bool = False) -> Column:
    """``avg`` when ``skip_nulls`` else :func:`strict_avg`."""
    return F.avg(c) if skip_nulls else strict_avg(c)

