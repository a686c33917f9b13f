"""Number formatting that follows C ``printf`` rounding.

Java's formatter (behind Spark's ``format_string``) rounds the shortest decimal
form of a double half-up, so ``2.675`` prints as ``2.68``. C rounds the exact
binary value with ties to even and prints ``2.67``. Python's ``%`` operator
follows C, so the fixed-point formats run in a small Arrow-batched UDF; the
integer clock formats stay in Spark expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fixed_udf(decimals: int):
    pattern = "%." + str(int(decimals)) + "f"

    @F.pandas_udf(StringType())
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else pattern % v)

    return fmt


_FIXED = {}


def printf_fixed(c: Column, decimals: int) -> Column:
    """``sprintf("%.<decimals>f", c)`` with C rounding; NULL stays NULL."""
    if decimals not in _FIXED:
        _FIXED[decimals] = _fixed_udf(decimals)
    return _FIXED[decimals](c.cast("double"))


def clock_mmss(seconds: Column, hours: bool = False) -> Column:
    """``MM:SS`` of whole seconds; hours are dropped unless ``hours=True``.

    With hours dropped, 3,725 s prints as ``02:05``. NULL stays NULL.
    """
    s = seconds.cast("long")
    minutes = F.floor(s / 60).cast("long")
    secs = F.pmod(s, F.lit(60))
    if hours:
        text = F.format_string("%d:%02d:%02d", F.floor(s / 3600).cast("long"),
                               F.pmod(minutes, F.lit(60)), secs)
    else:
        text = F.format_string("%02d:%02d", F.pmod(minutes, F.lit(60)), secs)
    return F.when(s.isNotNull(), text)
