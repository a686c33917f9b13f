"""Stretches of street that several athletes ran in the same direction, with their best times.

Every run is a walk from site to site of the street network, so runs along the same
way give the same sequence of sites. A stretch starts at a site and follows a way for
a set length; its sequence identifies it. Finding who ran it is one grouping, without
comparing runs with each other. Every fourth site, picked by its number's hash, is a start, so stretches
begin every few hundred metres and overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.operators.path_network import street_walks

#: One site in so many starts a stretch.
STARTS = 4
#: Going from one site to the next and back within this time is noise at the border between the two.
FLICKER_SEC = 15
#: Longest edge that may end a stretch, in metres.
LAST_EDGE_M = 300


def steady_walks(walks: DataFrame, keys: list[str]) -> DataFrame:
    """Walks without quick changes to and fro: of such a series only the last step stays, and only if it leads elsewhere."""
    run = [*keys, "run_start"]
    order = Window.partitionBy(*run).orderBy("ts", "i", "leg")
    back = (F.lag("a").over(order) == F.col("b")) & (F.lag("b").over(order) == F.col("a")) & (
        F.unix_micros("at") - F.unix_micros(F.lag("at").over(order)) <= FLICKER_SEC * 1_000_000)
    series = Window.partitionBy(*run, "series")
    return (walks.withColumn("opens", F.when(back, 0).otherwise(1)).withColumn("series", F.sum("opens").over(order))
            .withColumns({"size": F.count("*").over(series), "place": F.row_number().over(series.orderBy("ts", "i", "leg"))})
            .where("size % 2 = 1 and place = size").drop("opens", "series", "size", "place"))


def shared_stretches(fixes: DataFrame, key: str = "athlete_id", length_m: int = 600, gap_sec: int = 300) -> DataFrame:
    """Each athlete's fastest pass over every stretch that at least two athletes ran.

    Columns: stretch_id, rank (1 for the least time, ties by athlete), the athlete, start_ts, end_ts (times of fixes), effort_sec.
    A stretch is at least about ``length_m`` long and ends at the next site.
    """
    _, edges, walks = street_walks(fixes, [key], gap_sec)
    sides = edges.select("a", "b", "m").union(edges.select("b", "a", "m"))
    steps = steady_walks(walks, [key]).join(sides, ["a", "b"])
    order = Window.partitionBy(key, "run_start").orderBy("ts", "i", "leg")
    jumps = F.coalesce(F.lag("b").over(order) != F.col("a"), F.lit(True)).cast("int")
    steps = steps.withColumn("jumps", jumps).withColumns({"piece": F.sum("jumps").over(order), "way_m": F.round(F.sum("m").over(order)).cast("long")})
    ahead = Window.partitionBy(key, "run_start", "piece").orderBy("way_m").rangeBetween(0, length_m + LAST_EDGE_M)
    steps = steps.withColumn("ahead", F.collect_list(F.struct("way_m", "b", "at")).over(ahead)).where(F.pmod(F.xxhash64("a"), F.lit(STARTS)) == 0)
    last = F.filter("ahead", lambda s: s["way_m"] - F.col("way_m") >= length_m)
    passes = steps.withColumn("last", F.try_element_at(last, F.lit(1))).where("last is not null")
    way = F.transform(F.filter("ahead", lambda s: s["way_m"] <= F.col("last.way_m")), lambda s: s["b"])
    effort = (F.unix_micros("last.at") - F.unix_micros("at")) / 1e6
    best = (passes.select(F.xxhash64("a", way).alias("stretch_id"), key, F.struct(effort.alias("effort_sec"), F.col("at").alias("start_ts"),
                                                                                 F.col("last.at").alias("end_ts")).alias("run"))
            .groupBy("stretch_id", key).agg(F.min("run").alias("run")))
    ranks = Window.partitionBy("stretch_id")
    return (best.withColumns({"rank": F.row_number().over(ranks.orderBy("run.effort_sec", key)), "athletes": F.count("*").over(ranks)})
            .where("athletes > 1").select("stretch_id", "rank", key, "run.start_ts", "run.end_ts", "run.effort_sec"))
