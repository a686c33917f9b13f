"""Reference SQL (DuckDB dialect) stating what the data-quality jobs return."""

ALL_FIX_COLUMNS = ["athlete_id", "source_file", "time", "lat", "lon", "elevation", "accuracy", "bearing", "speed",
                   "satellites", "provider", "hdop", "vdop", "pdop", "geoidheight", "ageofdgpsdata", "dgpsid",
                   "activity", "battery", "annotation", "uploaded_at"]
_COLS = ", ".join(ALL_FIX_COLUMNS)

FIX_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_COLS},
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
         WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
         WHEN lat = 0 AND lon = 0 THEN 'null_island'
         WHEN time < TIMESTAMPTZ '2000-01-01 00:00:00+00' OR time > uploaded_at THEN 'bad_time'
         WHEN accuracy > 1000 THEN 'bad_accuracy' END AS reason
  FROM gps_fixes)
WHERE reason IS NOT NULL"""

DISTINCT_FIXES_SQL = f"SELECT {_COLS}, count(*) AS copies FROM gps_fixes GROUP BY ALL"

FILE_MANIFEST_SQL = f"""
SELECT athlete_id, source_file, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM gps_fixes g
                              WHERE g.athlete_id = f.athlete_id AND g.source_file = f.source_file)) AS n_distinct_rows,
       min(time) AS first_fix_at, max(time) AS last_fix_at, max(uploaded_at) AS uploaded_at,
       (epoch_us(max(uploaded_at)) - epoch_us(max(time))) / 3.6e9 AS lag_hours
FROM gps_fixes f GROUP BY athlete_id, source_file"""

LATE_UPLOADS_SQL = """
SELECT * FROM (
  SELECT athlete_id, source_file,
         max(time) FILTER (WHERE time <= uploaded_at AND time >= TIMESTAMPTZ '2000-01-01 00:00:00+00') AS last_fix_at,
         max(uploaded_at) AS uploaded_at,
         (epoch_us(max(uploaded_at)) - epoch_us(max(time) FILTER (
            WHERE time <= uploaded_at AND time >= TIMESTAMPTZ '2000-01-01 00:00:00+00'))) / 3.6e9 AS lag_hours,
         count(*) AS n_rows
  FROM gps_fixes GROUP BY athlete_id, source_file)
WHERE last_fix_at IS NOT NULL AND lag_hours > 48"""

PROVIDER_QUALITY_SQL = """
SELECT athlete_id, provider, count(*) AS n_fixes, count(*) FILTER (WHERE speed IS NULL) AS n_no_speed,
       count(*) FILTER (WHERE elevation IS NULL) AS n_no_elevation, avg(accuracy) AS avg_accuracy_m,
       max(accuracy) AS max_accuracy_m, avg(satellites) AS avg_satellites
FROM gps_fixes GROUP BY athlete_id, provider"""
