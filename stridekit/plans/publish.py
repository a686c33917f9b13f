"""Publishing jobs: the dashboard's tables as one release, and routes for a public map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.operators import calendar as C
from stridekit.operators import gap_sessions as G
from stridekit.operators import points as P
from stridekit.operators import privacy
from stridekit.operators import reports as R
from stridekit.operators import sessions as S
from stridekit.plans.ingest import lines_parsed_once, quarantine_log_lines, upsert_fix_store
from stridekit.plans.tracks import KEYS, write_table, written_zones
from stridekit.session import work_path
from stridekit.sources import gpx, releases, tables

#: Columns of the point table that none of the dashboard's tables needs.
UNSHOWN = ["accuracy", "next_lat", "next_lon", "segment_hours"]


def _dashboard_tables(fixes: DataFrame, zones: DataFrame, default_tz: str) -> dict[str, DataFrame]:
    """The dashboard's tables of all tracks, from one written point table.

    All of it is read each time, so the points are written as they lie, without a shuffle into folders by date.
    Tracks and statistics, which several tables show, are written too, so that the points are read once for each.
    """
    spark = fixes.sparkSession
    built = P.build_point_table(fixes, zones, KEYS, default_tz, extra=["next_elevation_ft"],
                                zone_table=written_zones(fixes, zones, default_tz)).drop(*UNSHOWN)
    path = work_path(spark, "points")
    built.write.parquet(path)
    points = spark.read.schema(built.schema).parquet(path)
    tracks = write_table(points.groupBy(*KEYS, "track_date").agg(F.max("track_id").alias("track_id"), F.count("*").alias("n_points")),
                         spark, "tracks", [])
    statistics = write_table(R.session_report(S.session_summary(points, KEYS), KEYS), spark, "statistics", [])
    latest = F.max("track_date").over(Window.partitionBy(*KEYS))
    index = tracks.withColumn("is_latest", F.col("track_date") == latest).join(statistics, [*KEYS, "track_date"], "left")
    return {
        "calendar": C.activity_calendar(tracks, KEYS),
        "route": R.route_polyline(points, KEYS),
        "profile": R.profile_series(points, KEYS),
        "statistics": statistics,
        "index": index.select(*KEYS, "track_date", "track_id", "is_latest", "n_points", *_shown(statistics)),
    }


def _shown(table: DataFrame) -> list[str]:
    """The displayed statistics among a table's columns."""
    return [c for c in table.columns if c not in (*KEYS, "track_date", "track_id", "is_latest", "n_points")]


def publish_dashboard(spark: SparkSession, data_dir: str, release_path: str | None = None, default_tz: str = "UTC") -> DataFrame:
    """Publish calendar, routes, profiles and displayed statistics of all tracks as one release.

    All tables come from one written point table. Readers open them with
    :func:`stridekit.sources.releases.read_release`. Returns the release's index: a row per
    track with its number of points, its statistics and whether it is the
    athlete's latest. ``release_path`` keeps releases in one place; by default a new one is made.
    """
    path = release_path or work_path(spark, "dashboard")
    releases.publish_release(spark, _dashboard_tables(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), default_tz), path)
    return releases.read_release(spark, path)["index"]


def refresh_dashboard(spark: SparkSession, data_dir: str, release_path: str | None = None, store_path: str | None = None,
                      default_tz: str = "UTC") -> DataFrame:
    """Merge the waiting uploads into the fix store, publish the dashboard anew and tell which tracks look different.

    One row per track of the new or the former release: ``action`` is added, removed,
    changed or same, by its number of points and displayed statistics. The former
    release is the current one at ``release_path``, which stays readable until the new
    one is complete; where there is none, it is what the stored fixes would show.
    After a failure the job can simply run again: uploads that are merged already
    change nothing, and the comparison is with what readers last saw.
    """
    path, zones = release_path or work_path(spark, "dashboard"), tables.zones(spark, data_dir)
    with lines_parsed_once(spark, data_dir) as lines:
        quarantine_log_lines(spark, data_dir, lines=lines)
        store = upsert_fix_store(spark, data_dir, store_path, lines)
    if releases.store_versions(spark, path):
        before = releases.read_release(spark, path)["index"]
    else:
        before = _dashboard_tables(tables.fixes(spark, data_dir), zones, default_tz)["index"]
    releases.publish_release(spark, _dashboard_tables(store, zones, default_tz), path)
    after = releases.read_release(spark, path)["index"]
    compared = ["n_points", *_shown(after)]
    both = after.withColumn("_after", F.struct(*compared)).join(
        before.select(*KEYS, "track_date", F.struct(*compared).alias("_before")), [*KEYS, "track_date"], "full")
    action = (F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed")
              .when(F.col("_before").eqNullSafe(F.col("_after")), "same").otherwise("changed"))
    return both.select(*KEYS, "track_date", action.alias("action"), "track_id", *compared)


def publish_public_routes(spark: SparkSession, data_dir: str, radius_m: float = 200.0, default_tz: str = "UTC") -> DataFrame:
    """Write all routes without the stretches within ``radius_m`` of where the athlete starts or ends workouts."""
    merged = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    points = write_table(merged.select(*KEYS, "track_date", "ts", "lat", "lon"), spark, "positions", ["track_date"])
    return write_table(privacy.public_routes(points, G.workout_ends(points, KEYS), radius_m, KEYS), spark, "public_routes", ["track_date"])


def export_gpx(spark: SparkSession, data_dir: str, folder: str | None = None, gap_sec: int = 1800, default_tz: str = "UTC") -> DataFrame:
    """Write every track as a GPX file of its own under ``folder`` (by default a new one) and return the documents."""
    points = P.merged_points(tables.fixes(spark, data_dir), tables.zones(spark, data_dir), KEYS, default_tz)
    documents = write_table(gpx.gpx_documents(points, KEYS, gap_sec), spark, "gpx_documents", [])
    gpx.write_gpx_files(documents, folder or work_path(spark, "gpx"), KEYS).write.parquet(work_path(spark, "gpx_files"))
    return documents
