"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from sqlcheck import compare, duck
from stridekit.plans import quality, quality_sql, tracks
from stridekit.plans import tracks_sql as Q

T = ["athlete_id", "track_date"]
P = ["athlete_id", "ts"]
FIX_KEY = ["athlete_id", "source_file", "time", "lat", "lon"]

CASES = [
    ("athlete_zone", tracks.athlete_zone, Q.ATHLETE_ZONE_SQL, ["athlete_id"]),
    ("round_time", tracks.round_time, Q.ROUNDED_TIME_SQL, ["athlete_id", "source_file", "time"]),
    ("convert_units", tracks.convert_units, Q.IMPERIAL_UNITS_SQL, ["athlete_id", "source_file", "time"]),
    ("merge_simultaneous_fixes", tracks.merge_simultaneous_fixes, Q.MERGED_FIXES_SQL, P),
    ("localize_time", tracks.localize_time, Q.LOCAL_TIME_SQL, ["athlete_id", "source_file", "time"]),
    ("fix_zones", tracks.fix_zones, Q.FIX_ZONES_SQL, FIX_KEY),
    ("build_point_table", tracks.build_point_table, Q.POINT_TABLE_SQL, P),
    ("assign_track_ids", tracks.assign_track_ids, Q.TRACK_IDS_SQL, T),
    ("track_clock", tracks.track_clock, Q.TRACK_CLOCK_SQL, P),
    ("segment_distance", tracks.segment_distance, Q.SEGMENT_DISTANCE_SQL, P),
    ("segment_speed", tracks.segment_speed, Q.SEGMENT_SPEED_SQL, P),
    ("elevation_change", tracks.elevation_change, Q.ELEVATION_CHANGE_SQL, P),
    ("smooth_profile", tracks.smooth_profile, Q.SMOOTHED_PROFILE_SQL, P),
    ("cumulative_distance", tracks.cumulative_distance, Q.CUMULATIVE_DISTANCE_SQL, P),
    ("recording_gaps", tracks.recording_gaps, Q.RECORDING_GAPS_SQL, ["athlete_id", "gap_start"]),
    ("gps_jump_segments", tracks.gps_jump_segments, Q.GPS_JUMPS_SQL, P),
    ("speed_agreement", tracks.speed_agreement, Q.SPEED_AGREEMENT_SQL, T),
    ("track_bounds", tracks.track_bounds, Q.TRACK_BOUNDS_SQL, T),
    ("route_polyline", tracks.route_polyline, Q.ROUTE_POLYLINE_SQL, ["athlete_id", "track_date", "vertex"]),
    ("profile_series", tracks.profile_series, Q.PROFILE_SERIES_SQL, P),
    ("session_totals", tracks.session_totals, Q.SESSION_TOTALS_SQL, T),
    ("session_rates", tracks.session_rates, Q.SESSION_RATES_SQL, T),
    ("session_peaks", tracks.session_peaks, Q.SESSION_PEAKS_SQL, T),
    ("bucket_elevation_change", tracks.bucket_elevation_change, Q.BUCKET_ELEVATION_CHANGE_SQL, T + ["bucket"]),
    ("vertical_gain", tracks.vertical_gain, Q.VERTICAL_GAIN_SQL, T),
    ("elevation_gain_loss", tracks.elevation_gain_loss, Q.ELEVATION_GAIN_LOSS_SQL, T),
    ("session_summary", tracks.session_summary, Q.SESSION_SUMMARY_SQL, T),
    ("session_summary_corrected", tracks.session_summary_corrected, Q.SESSION_SUMMARY_CORRECTED_SQL, T),
    ("date_bounds", tracks.date_bounds, Q.DATE_BOUNDS_SQL, ["athlete_id"]),
    ("missing_dates", tracks.missing_dates, Q.MISSING_DATES_SQL, ["athlete_id", "day"]),
    ("activity_calendar", tracks.activity_calendar, Q.ACTIVITY_CALENDAR_SQL, ["athlete_id", "day"]),
    ("daily_active_athletes", tracks.daily_active_athletes, Q.DAILY_ACTIVE_SQL, ["track_date"]),
    ("weekly_totals", tracks.weekly_totals, Q.WEEKLY_TOTALS_SQL, ["athlete_id", "week_start"]),
    ("weekly_streaks", tracks.weekly_streaks, Q.WEEKLY_STREAKS_SQL, ["athlete_id"]),
    ("monthly_progress", tracks.monthly_progress, Q.MONTHLY_PROGRESS_SQL, ["athlete_id", "month"]),
    ("lifetime_totals", tracks.lifetime_totals, Q.LIFETIME_TOTALS_SQL, ["athlete_id", "window"]),
    ("distance_leaderboard", tracks.distance_leaderboard, Q.DISTANCE_LEADERBOARD_SQL, ["month", "rank"]),
    ("top_sessions_by_distance", tracks.top_sessions_by_distance, Q.TOP_SESSIONS_SQL, ["athlete_id", "rank"]),
    ("route_heatmap", tracks.route_heatmap, Q.ROUTE_HEATMAP_SQL, ["cell_lat", "cell_lon"]),
    ("athlete_overview", tracks.athlete_overview, Q.ATHLETE_OVERVIEW_SQL, ["athlete_id"]),
    ("normalize_fixes", tracks.normalize_fixes, Q.NORMALIZED_FIXES_SQL,
     [c if c != "time" else "track_timestamp" for c in quality_sql.ALL_FIX_COLUMNS]),
    ("first_fix", tracks.first_fix, Q.FIRST_FIX_SQL, ["athlete_id"]),
    ("lookup_timezone", tracks.lookup_timezone, Q.FIX_TIMEZONE_SQL, FIX_KEY),
    ("recorded_dates", tracks.recorded_dates, Q.RECORDED_DATES_SQL, T),
    ("latest_date", tracks.latest_date, Q.LATEST_DATE_SQL, ["athlete_id"]),
    ("date_spine", tracks.date_spine, Q.DATE_SPINE_SQL, ["athlete_id", "day"]),
    ("adjacent_position", tracks.adjacent_position, Q.ADJACENT_POSITION_SQL, P),
    ("segment_duration", tracks.segment_duration, Q.SEGMENT_DURATION_SQL, P),
    ("newest_first", tracks.newest_first, Q.NEWEST_FIRST_SQL, P),
    ("filter_by_date", tracks.filter_by_date, Q.LATEST_DATE_POINTS_SQL, P),
    ("drop_missing", tracks.drop_missing, Q.ELEVATION_CHANGES_PRESENT_SQL, P),
    ("validate_fixes", quality.validate_fixes, quality_sql.FIX_QUARANTINE_SQL, FIX_KEY + ["accuracy", "uploaded_at"]),
    ("dedupe_fixes", quality.dedupe_fixes, quality_sql.DISTINCT_FIXES_SQL, quality_sql.ALL_FIX_COLUMNS),
    ("file_manifest", quality.file_manifest, quality_sql.FILE_MANIFEST_SQL, ["athlete_id", "source_file"]),
    ("late_upload_audit", quality.late_upload_audit, quality_sql.LATE_UPLOADS_SQL, ["athlete_id", "source_file"]),
    ("fix_quality_by_provider", quality.fix_quality_by_provider, quality_sql.PROVIDER_QUALITY_SQL,
     ["athlete_id", "provider"]),
]


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, con, name, job, sql, key):
    compare(job(spark, sf01), con, sql, key)


@pytest.mark.parametrize("name,job,sql,key", [c for c in CASES if c[0] in (
    "build_point_table", "session_summary", "validate_fixes", "dedupe_fixes", "activity_calendar",
    "filter_by_date", "weekly_streaks", "lookup_timezone")],
    ids=lambda c: c if isinstance(c, str) else None)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    compare(job(spark, odd_dir), duck(odd_dir), sql, key)
