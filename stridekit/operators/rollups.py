"""Rollups of per-track totals: days, weeks, months, windows, rankings, sketches.

Inputs are track-level tables (one row per athlete and local date), far
smaller than the point table. Rankings across athletes are computed in two
steps - top-k inside hash buckets of athletes, then top-k of the survivors -
so a month with millions of active athletes never lands in one window task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.text import handle_key
from stridekit.functions.timefn import month_start, week_start
from stridekit.operators.points import DEFAULT_KEYS, Keys

RANK_BUCKETS = 64


def daily_active_athletes(totals: DataFrame) -> DataFrame:
    """Per local date: athletes with a track, their summed distance and runtime.

    ``totals`` has one row per athlete and date, so counting rows counts athletes.
    """
    return totals.groupBy("track_date").agg(
        F.count(F.lit(1)).alias("n_athletes"),
        F.sum("total_distance_mi").alias("distance_mi"),
        F.sum("total_runtime_sec").alias("runtime_sec"))


def weekly_totals(totals: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per athlete and Monday-to-Sunday week with activity: tracks, miles, runtime, longest track."""
    return (
        totals.withColumn("week_start", week_start(F.col("track_date")))
        .groupBy(*keys, "week_start")
        .agg(F.count(F.lit(1)).alias("n_tracks"), F.sum("total_distance_mi").alias("distance_mi"),
             F.sum("total_runtime_sec").alias("runtime_sec"),
             F.max("total_distance_mi").alias("longest_mi"))
    )


def monthly_totals(totals: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per athlete and calendar month with activity: tracks, miles and runtime."""
    return (
        totals.withColumn("month", month_start(F.col("track_date")))
        .groupBy(*keys, "month")
        .agg(F.count(F.lit(1)).alias("n_tracks"), F.sum("total_distance_mi").alias("distance_mi"),
             F.sum("total_runtime_sec").alias("runtime_sec"))
    )


def monthly_progress(totals: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Monthly totals with overall pace and the change from the previous calendar month.

    The change is NULL unless the athlete has a track in the month right before.
    """
    months = monthly_totals(totals, keys)
    w = Window.partitionBy(*keys).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_dist = F.lag("distance_mi").over(w)
    return months.select(
        *keys, "month", "n_tracks", "distance_mi", "runtime_sec",
        F.try_divide(F.col("runtime_sec") / F.lit(60.0), F.col("distance_mi")).alias("pace_min_per_mi"),
        F.when(prev_month == F.add_months(F.col("month"), -1),
               F.col("distance_mi") - prev_dist).alias("distance_change_mi"))


# Trailing windows that end at the as-of date, in days (None: every earlier date).
LIFETIME_WINDOWS = [("week", 7), ("month", 30), ("year", 365), ("lifetime", None)]


def lifetime_totals(totals: DataFrame, as_of: dt.date | str | None = None,
                    keys: Keys = DEFAULT_KEYS, dates: DataFrame | None = None) -> DataFrame:
    """Tracks, miles and runtime per athlete over the last week, month, year and lifetime.

    Windows end at ``as_of`` inclusive (default: the newest track date);
    later tracks never count. Four rows per athlete with a track by then.
    ``dates`` is a cheaper table with the same track dates to find the newest in.
    """
    newest = (totals if dates is None else dates).agg(F.max("track_date")).scalar() if as_of is None else F.lit(as_of)
    end = F.col("_end")
    upto = totals.withColumn("_end", newest.cast("date")).where(F.col("track_date") <= end)
    aggs = []
    for name, days in LIFETIME_WINDOWS:
        inside = F.lit(True) if days is None else F.col("track_date") > F.date_sub(end, days)
        aggs += [
            F.count(F.when(inside, F.lit(1))).alias(f"{name}_n"),
            F.coalesce(F.sum(F.when(inside, F.col("total_distance_mi"))), F.lit(0.0)).alias(f"{name}_d"),
            F.coalesce(F.sum(F.when(inside, F.col("total_runtime_sec"))), F.lit(0)).cast("long").alias(f"{name}_r"),
        ]
    wide = upto.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("window"), F.col(f"{name}_n").alias("n_tracks"),
                 F.col(f"{name}_d").alias("distance_mi"), F.col(f"{name}_r").alias("runtime_sec"))
        for name, _ in LIFETIME_WINDOWS])
    return wide.select(*keys, F.inline(rows))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank",
                    spread: list[str] | None = None, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order`` (a total order).

    With ``spread`` columns, a first pass keeps the top k inside each hash
    bucket of ``spread``, so a huge group is cut down in parallel before the
    final ranking window sees it.
    """
    if spread:
        bucket = F.pmod(F.xxhash64(*spread), F.lit(buckets))
        df = (df.withColumn("_b", bucket)
              .withColumn("_r1", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(*order)))
              .where(F.col("_r1") <= k).drop("_b", "_r1"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def distance_leaderboard(totals: DataFrame, k: int = 10) -> DataFrame:
    """Per month, athletes ranked by summed distance (ties: smaller athlete_id), ranks 1..k."""
    monthly = monthly_totals(totals, ["athlete_id"])
    ranked = top_k_per_group(monthly, ["month"], [F.col("distance_mi").desc(), F.col("athlete_id")],
                             k, spread=["athlete_id"])
    return ranked.select("month", "rank", "athlete_id", "distance_mi", "n_tracks")


def top_sessions_by_distance(totals: DataFrame, k: int = 3, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Each athlete's k longest tracks (ties: the earlier date first)."""
    ranked = top_k_per_group(totals, list(keys),
                             [F.col("total_distance_mi").desc(), F.col("track_date")], k)
    return ranked.select(*keys, "rank", "track_date", "total_distance_mi", "total_runtime_sec")


def approx_pace_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of track pace per month (tracks without pace left out).

    ``percentile_approx`` keeps a mergeable sketch per partition, so this is one
    partial aggregate; relative rank error is about ``1 / accuracy``.
    """
    q = F.percentile_approx("pace_min_per_mi", [0.25, 0.5, 0.75], accuracy)
    return (
        summary.where(F.col("pace_min_per_mi").isNotNull())
        .withColumn("month", month_start(F.col("track_date")))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_tracks"), q.alias("_q"))
        .select("month", "n_tracks", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"))
    )


def approx_active_athletes(tracks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct active athletes and the exact track count."""
    return (
        tracks.withColumn("month", month_start(F.col("track_date")))
        .groupBy("month")
        .agg(F.approx_count_distinct("athlete_id", rsd).cast("long").alias("n_athletes_approx"),
             F.count(F.lit(1)).alias("n_tracks"))
    )


def route_heatmap(points: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    """Points, tracks and athletes per grid cell of ``cell_deg`` degrees.

    Three partial aggregates (cell+track, cell+athlete, cell) instead of
    distinct counts, so a popular cell is combined map-side.
    """
    cd = F.lit(float(cell_deg))
    per_track = (
        points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(F.floor(F.col("lat") / cd).cast("long").alias("cell_lat"),
                F.floor(F.col("lon") / cd).cast("long").alias("cell_lon"),
                "athlete_id", "track_date")
        .groupBy("cell_lat", "cell_lon", "athlete_id", "track_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_athlete = per_track.groupBy("cell_lat", "cell_lon", "athlete_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("t"))
    return per_athlete.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").cast("long").alias("n_points"), F.sum("t").cast("long").alias("n_tracks"),
        F.count(F.lit(1)).alias("n_athletes"))


def athlete_overview(athletes: DataFrame, totals: DataFrame) -> DataFrame:
    """Every account with its normalised handle and lifetime activity (zeros without tracks)."""
    per = totals.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_tracks"), F.sum("total_distance_mi").alias("distance_mi"),
        F.min("track_date").alias("first_date"), F.max("track_date").alias("last_date"))
    return (
        athletes.select("athlete_id", handle_key(F.col("handle")).alias("handle_key"), "units")
        .join(per, "athlete_id", "left")
        .select("athlete_id", "handle_key", "units",
                F.coalesce("n_tracks", F.lit(0)).cast("long").alias("n_tracks"),
                F.coalesce("distance_mi", F.lit(0.0)).alias("distance_mi"),
                "first_date", "last_date")
    )


def weekly_streaks(tracks: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per athlete: the longest run of consecutive active Monday-to-Sunday weeks.

    Gaps and islands: along a run, a week's number minus its rank among the
    athlete's active weeks stays constant. The rank window holds one row per
    active week, so the busiest athlete brings at most one row per week.
    Ties go to the most recent run. Columns: keys, longest_streak_weeks,
    streak_first_week, streak_last_week, n_active_weeks, n_streaks.
    """
    weeks = tracks.select(*keys, week_start(F.col("track_date")).alias("week_start")).distinct()
    # Mondays are 4 days after 1970-01-01, so this numbers consecutive weeks consecutively.
    number = ((F.unix_date("week_start") - F.lit(4)) / F.lit(7)).cast("long")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("week_start"))
    runs = (
        weeks.withColumn("_run", number - rank)
        .groupBy(*keys, "_run")
        .agg(F.count(F.lit(1)).alias("n_weeks"), F.min("week_start").alias("first_week"),
             F.max("week_start").alias("last_week"))
    )
    best = F.max(F.struct("n_weeks", "last_week", "first_week"))
    return (
        runs.groupBy(*keys)
        .agg(best.alias("_best"), F.sum("n_weeks").alias("n_active_weeks"), F.count(F.lit(1)).alias("n_streaks"))
        .select(*keys, F.col("_best.n_weeks").alias("longest_streak_weeks"),
                F.col("_best.first_week").alias("streak_first_week"),
                F.col("_best.last_week").alias("streak_last_week"), "n_active_weeks", "n_streaks")
    )


def personal_bests(totals: DataFrame, splits: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per athlete and calendar month: the longest track and the fastest whole-mile split.

    ``totals`` holds one row per track (``total_distance_mi``); ``splits`` one
    row per whole mile of a track (``mile``, ``split_sec``). Only splits with
    positive time count (a point that passes several miles at once gives the
    later ones 0 s). Ties go to the earliest track, then the lowest mile.
    Months without a whole mile have NULL split columns.
    """
    longest = F.min(F.struct(F.negative("total_distance_mi").alias("_neg"), "track_date"))
    tracks = (
        totals.withColumn("month", month_start(F.col("track_date")))
        .groupBy(*keys, "month")
        .agg(F.count(F.lit(1)).alias("n_tracks"), longest.alias("_l"))
        .select(*keys, "month", "n_tracks", F.col("_l.track_date").alias("longest_track_date"),
                F.negative(F.col("_l._neg")).alias("longest_mi"))
    )
    fastest = F.min(F.struct("split_sec", "track_date", "mile"))
    miles = (
        splits.where(F.col("split_sec") > 0)
        .withColumn("month", month_start(F.col("track_date")))
        .groupBy(*keys, "month")
        .agg(fastest.alias("_f"))
        .select(*keys, "month", F.col("_f.split_sec").alias("fastest_mile_sec"),
                F.col("_f.track_date").alias("fastest_mile_track_date"), F.col("_f.mile").alias("fastest_mile_no"))
    )
    return tracks.join(miles, [*keys, "month"], "left")
