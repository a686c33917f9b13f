"""Unit conversion to imperial units with the classic factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conversion factors by the unit a measurement was recorded in. "m/s" uses the
# classic mph factor (the exact one is 2.236936); "m" converts to feet,
# "km" and "meters" to miles.
IMPERIAL_FACTORS = {
    "m/s": 2.3694,
    "m": 3.28084,
    "km": 0.621371,
    "meters": 0.000621371,
}
EXACT_MPH_PER_MPS = 2.236936

FEET_PER_METRE = IMPERIAL_FACTORS["m"]
MILES_PER_METRE = IMPERIAL_FACTORS["meters"]


def to_imperial(measurement: Column, unit: str | Column, exact: bool = False) -> Column:
    """Convert ``measurement`` recorded in ``unit``; an unknown unit gives NULL.

    ``unit`` may be a literal tag or a column of tags. ``exact=True`` uses the
    true m/s to mph factor instead of the classic one.
    """
    factors = dict(IMPERIAL_FACTORS)
    if exact:
        factors["m/s"] = EXACT_MPH_PER_MPS
    if isinstance(unit, str):
        factor = factors.get(unit)
        return measurement * F.lit(factor) if factor is not None else F.lit(None).cast("double")
    expr = None
    for tag, factor in factors.items():
        branch = (unit == F.lit(tag), measurement * F.lit(factor))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr


def convert_units(df: DataFrame, units: dict[str, str], exact: bool = False,
                  suffix: dict[str, str] | None = None) -> DataFrame:
    """Convert columns in place (or into ``column + suffix``) by their recorded unit."""
    out = {}
    for column, unit in units.items():
        name = column + (suffix or {}).get(column, "")
        out[name] = to_imperial(F.col(column), unit, exact=exact)
    return df.withColumns(out)
