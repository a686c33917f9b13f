"""Fitness and fatigue: training load that fades from day to day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.operators.points import DEFAULT_KEYS, Keys

#: Days that are summed up together; the weights within a block stay far from what a double can hold.
BLOCK_DAYS = 128
#: Smaller values count as nothing.
LEAST = 1e-6


def daily_load(workouts: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Minutes of training (``load_min``) on every date from an athlete's first workout to the last."""
    keys = list(keys)
    loads = workouts.groupBy(*keys, F.col("start_date").alias("day")).agg((F.sum("runtime_sec") / 60.0).alias("load_min"))
    days = loads.groupBy(*keys).agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return days.join(loads, [*keys, "day"], "left").withColumn("load_min", F.coalesce("load_min", F.lit(0.0)))


def faded(loads: DataFrame, half: dict[str, float], keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Add a column for each name in ``half``: value + (load - value) x (1 - e^(-1 / days)), from the day before's value.

    This recurrence is linear, so it is taken as a prefix sum: each block of days
    is summed on its own with growing weights, and what earlier blocks leave over
    comes from one row per block.
    """
    keys = list(keys)
    number = F.unix_date("day")
    rows = loads.withColumns({"block": F.floor(number / BLOCK_DAYS), "place": F.pmod(number, F.lit(BLOCK_DAYS))})

    def weighted(days: float) -> Column:
        """The load as it would have had to be at the start of the block."""
        return F.col("load_min") * (1 - math.exp(-1 / days)) * F.exp(F.col("place") / days)

    ends = rows.groupBy(*keys, "block").agg(*[(F.sum(weighted(days)) * math.exp(-(BLOCK_DAYS - 1) / days)).alias(f"end_{name}")
                                              for name, days in half.items()])
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def left_over(name: str, days: float) -> Column:
        """What is left of all earlier blocks at the end of the last one."""
        return F.aggregate(F.collect_list(f"end_{name}").over(earlier), F.lit(0.0), lambda held, end: held * math.exp(-BLOCK_DAYS / days) + end)

    left = ends.select(*keys, "block", *[left_over(name, days).alias(f"left_{name}") for name, days in half.items()])
    today = Window.partitionBy(*keys, "block").orderBy("day")
    values = {name: F.exp(-F.col("place") / days) * F.sum(weighted(days)).over(today) + F.col(f"left_{name}") * F.exp(-(F.col("place") + 1) / days)
              for name, days in half.items()}
    found = rows.join(left, [*keys, "block"]).withColumns(values)
    return found.select(*loads.columns, *[F.when(F.col(name) >= LEAST, F.col(name)).otherwise(0.0).alias(name) for name in half])
