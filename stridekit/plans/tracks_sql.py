"""Reference SQL (DuckDB dialect) stating what the track jobs return.

The stored tables are registered as views under their own names
(``gps_fixes``, ``zone_shapes``, ``athletes``). ``POINTS`` is the shared
point-table CTE chain; each query constant selects from it. Vincenty's
method is iterated per segment by a recursive CTE until the longitude
converges (at most 100 rounds). Times stay whole epoch seconds (``ts_s``)
inside the chain and become timestamps at the end.
"""

# Point-in-ring test (even-odd rule) of position (P_LAT, P_LON) against z.ring.
_INSIDE = """list_reduce(list_transform(range(len(z.ring)), lambda k: coalesce(
    ((z.ring[k + 1].lat > P_LAT) != (z.ring[(k + 1) % len(z.ring) + 1].lat > P_LAT))
    AND (P_LON < (z.ring[(k + 1) % len(z.ring) + 1].lon - z.ring[k + 1].lon) * (P_LAT - z.ring[k + 1].lat)
         / (z.ring[(k + 1) % len(z.ring) + 1].lat - z.ring[k + 1].lat) + z.ring[k + 1].lon), false)),
    lambda a, b: a != b)"""


def _contains(lat: str, lon: str) -> str:
    return (f"{lat} >= z.min_lat AND {lat} < z.max_lat AND {lon} >= z.min_lon AND {lon} < z.max_lon "
            f"AND (z.ring IS NULL OR len(z.ring) < 3 OR "
            + _INSIDE.replace("P_LAT", lat).replace("P_LON", lon) + ")")


ATHLETE_ZONE_CTE = f"""
anchor AS (
  SELECT athlete_id, time AS first_time, lat AS first_lat, lon AS first_lon FROM (
    SELECT athlete_id, time, lat, lon,
           row_number() OVER (PARTITION BY athlete_id ORDER BY time, lat, lon) AS rn
    FROM src WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1
),
anchor_zone AS (
  SELECT a.athlete_id, min(z.zone_id) AS zone_id
  FROM anchor a JOIN zone_shapes z ON {_contains('a.first_lat', 'a.first_lon')}
  GROUP BY a.athlete_id
),
athlete_tz AS (
  SELECT x.athlete_id, a.first_time, a.first_lat, a.first_lon, az.zone_id, coalesce(zz.tz, 'UTC') AS tz
  FROM (SELECT DISTINCT athlete_id FROM src) x
  LEFT JOIN anchor a USING (athlete_id)
  LEFT JOIN anchor_zone az USING (athlete_id)
  LEFT JOIN zone_shapes zz ON zz.zone_id = az.zone_id
)"""


def _strict(expr: str) -> str:
    return f"CASE WHEN count({expr}) = count(*) THEN avg({expr}) END"


def _merged(mean, mph: str) -> str:
    return f"""
merged AS (
  SELECT athlete_id, CAST(floor((epoch_us(time) + 500000) / 1000000) AS BIGINT) AS ts_s,
         {mean('lat')} AS lat, {mean('lon')} AS lon, {mean('accuracy')} AS accuracy,
         {mean('elevation * 3.28084')} AS elevation_ft, {mean('speed * ' + mph)} AS speed_mph
  FROM src GROUP BY 1, 2
),"""


_MERGED_CLASSIC = _merged(_strict, "2.3694")
# The corrected merge: NULL-skipping means and the true m/s to mph factor.
_MERGED_CORRECTED = _merged(lambda e: f"avg({e})", "2.236936")

POINTS_CTE = ATHLETE_ZONE_CTE + "," + _MERGED_CLASSIC + f"""
dated AS (
  SELECT m.*, t.tz, CAST(timezone(t.tz, to_timestamp(m.ts_s)) AS DATE) AS track_date
  FROM merged m JOIN athlete_tz t USING (athlete_id)
),
tracks AS (
  SELECT athlete_id, track_date, count(*) AS n_points,
         CAST(dense_rank() OVER (PARTITION BY athlete_id ORDER BY track_date) AS INTEGER) AS track_id
  FROM dated GROUP BY athlete_id, track_date
),
seq AS (
  SELECT d.*, tr.track_id,
         max(d.ts_s) OVER (PARTITION BY d.athlete_id, d.track_date) - d.ts_s AS runtime_sec,
         lead(d.ts_s) OVER w AS next_ts_s, lead(d.lat) OVER w AS next_lat, lead(d.lon) OVER w AS next_lon,
         lead(d.elevation_ft) OVER w AS next_elevation_ft
  FROM dated d JOIN tracks tr USING (athlete_id, track_date)
  WINDOW w AS (PARTITION BY d.athlete_id, d.track_date ORDER BY d.ts_s)
),
vin0 AS (
  SELECT athlete_id, ts_s, radians(next_lon - lon) AS big_l,
         atan((1 - 1 / 298.257223563) * tan(radians(lat))) AS u1,
         atan((1 - 1 / 298.257223563) * tan(radians(next_lat))) AS u2
  FROM seq
  WHERE next_ts_s IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND next_lat IS NOT NULL AND next_lon IS NOT NULL
),
vin(athlete_id, ts_s, big_l, u1, u2, lam, k, done, same, ss, cs, sg, csa, c2m) AS (
  SELECT athlete_id, ts_s, big_l, u1, u2, big_l, 0, false, false, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE,
         0.0::DOUBLE, 0.0::DOUBLE
  FROM vin0
  UNION ALL
  SELECT athlete_id, ts_s, big_l, u1, u2,
         big_l + (1 - cc) * (1 / 298.257223563) * sin_alpha
           * (sg2 + cc * ss2 * (c2m2 + cc * cs2 * (-1 + 2 * c2m2 * c2m2))) AS lam_new,
         k + 1,
         ss2 = 0 OR abs(big_l + (1 - cc) * (1 / 298.257223563) * sin_alpha
           * (sg2 + cc * ss2 * (c2m2 + cc * cs2 * (-1 + 2 * c2m2 * c2m2))) - lam) <= 1e-12,
         ss2 = 0, ss2, cs2, sg2, csa2, c2m2
  FROM (
    SELECT *, (1 / 298.257223563) / 16 * csa2 * (4 + (1 / 298.257223563) * (4 - 3 * csa2)) AS cc FROM (
      SELECT *, CASE WHEN csa2 = 0 THEN 0.0 ELSE cs2 - 2 * sin(u1) * sin(u2) / csa2 END AS c2m2 FROM (
        SELECT *, 1 - sin_alpha * sin_alpha AS csa2 FROM (
          SELECT *, CASE WHEN ss2 = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss2 END AS sin_alpha,
                 atan2(ss2, cs2) AS sg2 FROM (
            SELECT athlete_id, ts_s, big_l, u1, u2, lam, k,
                   sqrt(pow(cos(u2) * sin(lam), 2)
                        + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss2,
                   sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs2
            FROM vin WHERE NOT done AND k < 100)))))
),
vdist AS (
  SELECT athlete_id, ts_s,
         CASE WHEN same THEN 0.0 ELSE 6356752.314245179 * big_a * (sg - big_b * ss * (c2m + big_b / 4 * (
           cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) END
           AS distance_m
  FROM (
    SELECT *, 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS big_a,
           usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS big_b
    FROM (SELECT *, csa * (6378137.0 * 6378137.0 - 6356752.314245179 * 6356752.314245179)
                    / (6356752.314245179 * 6356752.314245179) AS usq
          FROM vin WHERE done))
),
pts AS (
  SELECT s.*, v.distance_m, v.distance_m * 0.000621371 AS distance_mi,
         s.next_ts_s - s.ts_s AS segment_sec, (s.next_ts_s - s.ts_s) / 3600.0 AS segment_hours,
         v.distance_m * 0.000621371 / ((s.next_ts_s - s.ts_s) / 3600.0) AS calc_speed_mph,
         s.elevation_ft - s.next_elevation_ft AS elevation_change
  FROM seq s LEFT JOIN vdist v USING (athlete_id, ts_s)
),
totals AS (
  SELECT athlete_id, track_date, coalesce(sum(distance_mi), 0.0) AS total_distance_mi,
         max(ts_s) - min(ts_s) AS total_runtime_sec, count(*) AS n_points
  FROM pts GROUP BY athlete_id, track_date
)"""

WITH_POINTS = "WITH RECURSIVE src AS (SELECT * FROM gps_fixes)," + POINTS_CTE

ATHLETE_ZONE_SQL = ("WITH src AS (SELECT * FROM gps_fixes)," + ATHLETE_ZONE_CTE
                    + "\nSELECT athlete_id, first_time, first_lat, first_lon, zone_id, tz FROM athlete_tz")

FIX_ZONES_SQL = f"""
WITH f AS (SELECT athlete_id, source_file, time, lat, lon FROM gps_fixes),
pos AS (SELECT DISTINCT lat, lon FROM f WHERE lat IS NOT NULL AND lon IS NOT NULL),
hit AS (
  SELECT p.lat, p.lon, min(z.zone_id) AS zone_id FROM pos p JOIN zone_shapes z ON {_contains('p.lat', 'p.lon')}
  GROUP BY p.lat, p.lon
)
SELECT f.athlete_id, f.source_file, f.time, f.lat, f.lon, h.zone_id, coalesce(zz.tz, 'UTC') AS tz
FROM f LEFT JOIN hit h ON f.lat = h.lat AND f.lon = h.lon LEFT JOIN zone_shapes zz ON zz.zone_id = h.zone_id
"""

LOCAL_TIME_SQL = ("WITH src AS (SELECT * FROM gps_fixes)," + ATHLETE_ZONE_CTE + """
SELECT f.athlete_id, f.source_file, f.time, t.tz, timezone(t.tz, f.time) AS local_time,
       CAST(timezone(t.tz, f.time) AS DATE) AS local_date
FROM gps_fixes f JOIN athlete_tz t USING (athlete_id)""")

ROUNDED_TIME_SQL = """
SELECT athlete_id, source_file, time,
       to_timestamp(floor((epoch_us(time) + 500000) / 1000000)) AS rounded
FROM gps_fixes"""

IMPERIAL_UNITS_SQL = """
SELECT athlete_id, source_file, time, elevation * 3.28084 AS elevation_ft, speed * 2.3694 AS speed_mph,
       accuracy * 3.28084 AS accuracy_ft
FROM gps_fixes"""

MERGED_FIXES_SQL = "SELECT athlete_id, to_timestamp(floor((epoch_us(time) + 500000) / 1000000)) AS ts, " + ", ".join(
    f"{_strict(c)} AS {c}" for c in ["lat", "lon", "elevation", "accuracy", "bearing", "speed", "satellites",
                                      "hdop", "vdop", "pdop", "geoidheight", "battery"]
) + ", count(*) AS n_fixes FROM gps_fixes GROUP BY 1, 2"

POINT_TABLE_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, track_id, to_timestamp(ts_s) AS ts, lat, lon, accuracy, elevation_ft, speed_mph,
       runtime_sec, runtime_sec / 60.0 AS runtime_min, next_lat, next_lon, distance_mi, segment_hours,
       calc_speed_mph
FROM pts"""

TRACK_IDS_SQL = WITH_POINTS + "\nSELECT athlete_id, track_date, track_id, n_points FROM tracks"

TRACK_CLOCK_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, runtime_sec, runtime_sec / 60.0 AS runtime_min FROM pts"""

SEGMENT_DISTANCE_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, lat, lon, next_lat, next_lon, distance_m, distance_mi
FROM pts WHERE next_ts_s IS NOT NULL"""

SEGMENT_SPEED_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, segment_sec, segment_hours, distance_mi, calc_speed_mph
FROM pts WHERE next_ts_s IS NOT NULL"""

ELEVATION_CHANGE_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, elevation_ft, elevation_change FROM pts"""

SMOOTHED_PROFILE_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, to_timestamp(b * 30) AS bucket,
       CASE WHEN count(elevation_ft) OVER w = count(*) OVER w THEN avg(elevation_ft) OVER w END AS elevation_30s,
       CASE WHEN count(calc_speed_mph) OVER w = count(*) OVER w THEN avg(calc_speed_mph) OVER w END AS speed_30s
FROM (SELECT *, CAST(floor((ts_s + 15) / 30) AS BIGINT) AS b FROM pts)
WINDOW w AS (PARTITION BY athlete_id, track_date, b)"""

SESSION_TOTALS_SQL = WITH_POINTS + "\nSELECT * FROM totals"

SESSION_RATES_SQL = WITH_POINTS + """
SELECT athlete_id, track_date,
       CASE WHEN total_runtime_sec <> 0 THEN total_distance_mi / (total_runtime_sec / 3600.0) END AS avg_speed_mph,
       CASE WHEN total_distance_mi <> 0 THEN (total_runtime_sec / 60.0) / total_distance_mi END AS pace_min_per_mi,
       CAST(floor(CASE WHEN total_distance_mi <> 0 THEN (total_runtime_sec / 60.0) / total_distance_mi END * 60 + 0.5)
            AS BIGINT) AS pace_sec
FROM totals"""

SESSION_PEAKS_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, max(speed_mph) AS max_speed_mph, max(elevation_ft) AS max_elevation_ft
FROM pts GROUP BY athlete_id, track_date"""

_BUCKETS_15 = """
buckets AS (
  SELECT athlete_id, track_date, CAST(floor((ts_s + 7) / 15) AS BIGINT) AS b,
         avg(elevation_change) AS mean_change_ft, count(elevation_change) AS n_changes,
         sum(-elevation_change) AS rise
  FROM pts GROUP BY athlete_id, track_date, b
),
gain AS (
  SELECT athlete_id, track_date,
         coalesce(sum(CASE WHEN mean_change_ft > 0 THEN mean_change_ft END), 0.0) AS vertical_gain_ft,
         coalesce(sum(CASE WHEN rise > 0 THEN rise END), 0.0) AS ascent_ft,
         coalesce(sum(CASE WHEN rise < 0 THEN -rise END), 0.0) AS descent_ft
  FROM buckets GROUP BY athlete_id, track_date
)"""

BUCKET_ELEVATION_CHANGE_SQL = WITH_POINTS + "," + _BUCKETS_15 + """
SELECT athlete_id, track_date, to_timestamp(b * 15) AS bucket, mean_change_ft, n_changes
FROM buckets WHERE n_changes > 0"""

VERTICAL_GAIN_SQL = WITH_POINTS + "," + _BUCKETS_15 + "\nSELECT athlete_id, track_date, vertical_gain_ft FROM gain"

ELEVATION_GAIN_LOSS_SQL = WITH_POINTS + "," + _BUCKETS_15 + """
SELECT athlete_id, track_date, ascent_ft, descent_ft FROM gain"""

SESSION_SUMMARY_SQL = WITH_POINTS + "," + _BUCKETS_15 + """,
peaks AS (
  SELECT athlete_id, track_date, max(track_id) AS track_id, max(speed_mph) AS max_speed_mph,
         max(elevation_ft) AS max_elevation_ft
  FROM pts GROUP BY athlete_id, track_date
)
SELECT t.athlete_id, t.track_date, p.track_id, t.total_distance_mi, t.total_runtime_sec,
       CASE WHEN t.total_runtime_sec <> 0 THEN t.total_distance_mi / (t.total_runtime_sec / 3600.0) END AS avg_speed_mph,
       CASE WHEN t.total_distance_mi <> 0 THEN (t.total_runtime_sec / 60.0) / t.total_distance_mi END AS pace_min_per_mi,
       CAST(floor(CASE WHEN t.total_distance_mi <> 0 THEN (t.total_runtime_sec / 60.0) / t.total_distance_mi END
            * 60 + 0.5) AS BIGINT) AS pace_sec,
       p.max_speed_mph, p.max_elevation_ft, g.vertical_gain_ft
FROM totals t JOIN peaks p USING (athlete_id, track_date) JOIN gain g USING (athlete_id, track_date)"""

CUMULATIVE_DISTANCE_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts,
       ts_s - min(ts_s) OVER (PARTITION BY athlete_id, track_date) AS elapsed_sec,
       coalesce(sum(distance_mi) OVER (PARTITION BY athlete_id, track_date ORDER BY ts_s
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS distance_so_far_mi
FROM pts"""

RECORDING_GAPS_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS gap_start, to_timestamp(next_ts_s) AS gap_end,
       segment_sec AS gap_sec, distance_mi
FROM pts WHERE segment_sec > 60"""

GPS_JUMPS_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, to_timestamp(next_ts_s) AS next_ts, distance_mi,
       calc_speed_mph
FROM pts WHERE calc_speed_mph > 30"""

SPEED_AGREEMENT_SQL = WITH_POINTS + """
SELECT athlete_id, track_date,
       count(CASE WHEN speed_mph IS NOT NULL AND calc_speed_mph IS NOT NULL THEN 1 END) AS n_pairs,
       avg(CASE WHEN speed_mph IS NOT NULL AND calc_speed_mph IS NOT NULL THEN speed_mph - calc_speed_mph END)
         AS mean_diff_mph,
       avg(CASE WHEN speed_mph IS NOT NULL AND calc_speed_mph IS NOT NULL THEN abs(speed_mph - calc_speed_mph) END)
         AS mean_abs_diff_mph
FROM pts GROUP BY athlete_id, track_date"""

TRACK_BOUNDS_SQL = WITH_POINTS + """
SELECT athlete_id, track_date,
       min(lat) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS min_lat,
       max(lat) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS max_lat,
       min(lon) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS min_lon,
       max(lon) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS max_lon,
       arg_min(lat, ts_s) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS start_lat,
       arg_min(lon, ts_s) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS start_lon,
       arg_max(lat, ts_s) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS end_lat,
       arg_max(lon, ts_s) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS end_lon
FROM pts GROUP BY athlete_id, track_date"""

ROUTE_POLYLINE_SQL = WITH_POINTS + """
SELECT athlete_id, track_date,
       CAST(row_number() OVER (PARTITION BY athlete_id, track_date ORDER BY ts_s DESC) - 1 AS INTEGER) AS vertex,
       to_timestamp(ts_s) AS ts, lon, lat
FROM pts"""

PROFILE_SERIES_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, runtime_sec / 60.0 AS runtime_min,
       CASE WHEN count(elevation_ft) OVER w = count(*) OVER w THEN avg(elevation_ft) OVER w END AS elevation_30s,
       CASE WHEN count(calc_speed_mph) OVER w = count(*) OVER w THEN avg(calc_speed_mph) OVER w END AS speed_30s
FROM (SELECT *, CAST(floor((ts_s + 15) / 30) AS BIGINT) AS b FROM pts)
WINDOW w AS (PARTITION BY athlete_id, track_date, b)"""

DATE_BOUNDS_SQL = WITH_POINTS + """
SELECT athlete_id, min(track_date) AS first_date, max(track_date) AS last_date,
       CAST(max(track_date) - min(track_date) AS INTEGER) AS span_days, count(*) AS n_recorded_days,
       CAST(max(track_date) - min(track_date) AS BIGINT) + 1 - count(*) AS n_missing_days
FROM tracks GROUP BY athlete_id"""

MISSING_DATES_SQL = WITH_POINTS + """,
spine AS (
  SELECT athlete_id, CAST(unnest(generate_series(min(track_date), max(track_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM tracks GROUP BY athlete_id
)
SELECT s.athlete_id, s.day FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM tracks t WHERE t.athlete_id = s.athlete_id AND t.track_date = s.day)"""

ACTIVITY_CALENDAR_SQL = WITH_POINTS + """,
spine AS (
  SELECT athlete_id, max(track_date) AS hi,
         CAST(unnest(generate_series(min(track_date), max(track_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM tracks GROUP BY athlete_id
)
SELECT s.athlete_id, s.day, t.track_id IS NOT NULL AS recorded, t.track_id, s.day = s.hi AS is_latest
FROM spine s LEFT JOIN tracks t ON t.athlete_id = s.athlete_id AND t.track_date = s.day"""

DAILY_ACTIVE_SQL = WITH_POINTS + """
SELECT track_date, count(DISTINCT athlete_id) AS n_athletes, sum(total_distance_mi) AS distance_mi,
       CAST(sum(total_runtime_sec) AS BIGINT) AS runtime_sec
FROM totals GROUP BY track_date"""

WEEKLY_TOTALS_SQL = WITH_POINTS + """
SELECT athlete_id, CAST(date_trunc('week', track_date) AS DATE) AS week_start, count(*) AS n_tracks,
       sum(total_distance_mi) AS distance_mi, CAST(sum(total_runtime_sec) AS BIGINT) AS runtime_sec,
       max(total_distance_mi) AS longest_mi
FROM totals GROUP BY 1, 2"""

MONTHLY_PROGRESS_SQL = WITH_POINTS + """,
m AS (
  SELECT athlete_id, CAST(date_trunc('month', track_date) AS DATE) AS month, count(*) AS n_tracks,
         sum(total_distance_mi) AS distance_mi, CAST(sum(total_runtime_sec) AS BIGINT) AS runtime_sec
  FROM totals GROUP BY 1, 2
)
SELECT a.athlete_id, a.month, a.n_tracks, a.distance_mi, a.runtime_sec,
       CASE WHEN a.distance_mi <> 0 THEN (a.runtime_sec / 60.0) / a.distance_mi END AS pace_min_per_mi,
       a.distance_mi - p.distance_mi AS distance_change_mi
FROM m a LEFT JOIN m p ON p.athlete_id = a.athlete_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

LIFETIME_TOTALS_SQL = WITH_POINTS + """,
as_of_day AS (SELECT max(track_date) AS d FROM totals),
spans(span_name, days) AS (VALUES ('week', 7), ('month', 30), ('year', 365), ('lifetime', NULL)),
ath AS (SELECT DISTINCT athlete_id FROM totals, as_of_day WHERE track_date <= as_of_day.d)
SELECT ath.athlete_id, spans.span_name AS "window",
       count(t.track_date) AS n_tracks, coalesce(sum(t.total_distance_mi), 0.0) AS distance_mi,
       CAST(coalesce(sum(t.total_runtime_sec), 0) AS BIGINT) AS runtime_sec
FROM ath CROSS JOIN spans CROSS JOIN as_of_day
LEFT JOIN totals t ON t.athlete_id = ath.athlete_id AND t.track_date <= as_of_day.d
     AND (spans.days IS NULL OR t.track_date > as_of_day.d - CAST(spans.days AS INTEGER))
GROUP BY ath.athlete_id, spans.span_name"""

DISTANCE_LEADERBOARD_SQL = WITH_POINTS + """
SELECT month, rank, athlete_id, distance_mi, n_tracks FROM (
  SELECT month, athlete_id, distance_mi, n_tracks,
         CAST(row_number() OVER (PARTITION BY month ORDER BY distance_mi DESC, athlete_id) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', track_date) AS DATE) AS month, athlete_id,
               sum(total_distance_mi) AS distance_mi, count(*) AS n_tracks
        FROM totals GROUP BY 1, 2))
WHERE rank <= 10"""

TOP_SESSIONS_SQL = WITH_POINTS + """
SELECT athlete_id, rank, track_date, total_distance_mi, total_runtime_sec FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY total_distance_mi DESC, track_date)
                 AS INTEGER) AS rank
  FROM totals)
WHERE rank <= 3"""

ROUTE_HEATMAP_SQL = WITH_POINTS + """
SELECT CAST(floor(lat / 0.001) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.001) AS BIGINT) AS cell_lon,
       count(*) AS n_points, count(DISTINCT (athlete_id, track_date)) AS n_tracks,
       count(DISTINCT athlete_id) AS n_athletes
FROM pts WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2"""

ATHLETE_OVERVIEW_SQL = WITH_POINTS + """
SELECT a.athlete_id, lower(trim(nfc_normalize(a.handle))) AS handle_key, a.units,
       coalesce(t.n_tracks, 0) AS n_tracks, coalesce(t.distance_mi, 0.0) AS distance_mi, t.first_date, t.last_date
FROM athletes a LEFT JOIN (
  SELECT athlete_id, count(*) AS n_tracks, sum(total_distance_mi) AS distance_mi,
         min(track_date) AS first_date, max(track_date) AS last_date
  FROM totals GROUP BY athlete_id) t USING (athlete_id)"""

# The same point chain with the corrected merge, for the corrected summary.
WITH_CORRECTED_POINTS = WITH_POINTS.replace(_MERGED_CLASSIC, _MERGED_CORRECTED)

SESSION_SUMMARY_CORRECTED_SQL = WITH_CORRECTED_POINTS + "," + _BUCKETS_15 + """,
peaks AS (
  SELECT athlete_id, track_date, max(track_id) AS track_id, max(speed_mph) AS max_speed_mph,
         max(elevation_ft) AS max_elevation_ft
  FROM pts GROUP BY athlete_id, track_date
)
SELECT t.athlete_id, t.track_date, p.track_id, t.total_distance_mi, t.total_runtime_sec,
       CASE WHEN t.total_runtime_sec <> 0 THEN t.total_distance_mi / (t.total_runtime_sec / 3600.0) END AS avg_speed_mph,
       CASE WHEN t.total_distance_mi <> 0 THEN (t.total_runtime_sec / 60.0) / t.total_distance_mi END AS pace_min_per_mi,
       CAST(floor(CASE WHEN t.total_distance_mi <> 0 THEN (t.total_runtime_sec / 60.0) / t.total_distance_mi END
            * 60 + 0.5) AS BIGINT) AS pace_sec,
       p.max_speed_mph, p.max_elevation_ft, g.ascent_ft, g.descent_ft
FROM totals t JOIN peaks p USING (athlete_id, track_date) JOIN gain g USING (athlete_id, track_date)"""

# ----------------------------------------------------------------- single steps

NORMALIZED_FIXES_SQL = "SELECT * RENAME (time AS track_timestamp) FROM gps_fixes"

FIRST_FIX_SQL = ("WITH src AS (SELECT * FROM gps_fixes)," + ATHLETE_ZONE_CTE
                 + "\nSELECT athlete_id, first_time, first_lat, first_lon FROM anchor")

FIX_TIMEZONE_SQL = ("WITH src AS (SELECT * FROM gps_fixes)," + ATHLETE_ZONE_CTE + """
SELECT f.athlete_id, f.source_file, f.time, f.lat, f.lon, t.tz
FROM gps_fixes f JOIN athlete_tz t USING (athlete_id)""")

RECORDED_DATES_SQL = WITH_POINTS + "\nSELECT athlete_id, track_date FROM tracks"

LATEST_DATE_SQL = WITH_POINTS + "\nSELECT athlete_id, max(track_date) AS latest_date FROM tracks GROUP BY athlete_id"

DATE_SPINE_SQL = WITH_POINTS + """
SELECT athlete_id, CAST(unnest(generate_series(min(track_date), max(track_date), INTERVAL 1 DAY)) AS DATE) AS day
FROM tracks GROUP BY athlete_id"""

ADJACENT_POSITION_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, lat, lon, to_timestamp(next_ts_s) AS next_ts,
       next_lat, next_lon
FROM pts"""

SEGMENT_DURATION_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, to_timestamp(ts_s) AS ts, to_timestamp(next_ts_s) AS next_ts, segment_sec,
       segment_hours
FROM pts WHERE next_ts_s IS NOT NULL"""

NEWEST_FIRST_SQL = POINT_TABLE_SQL + "\nORDER BY athlete_id, ts DESC"

LATEST_DATE_POINTS_SQL = WITH_POINTS + """
SELECT athlete_id, track_date, track_id, to_timestamp(ts_s) AS ts, lat, lon, accuracy, elevation_ft, speed_mph,
       runtime_sec, runtime_sec / 60.0 AS runtime_min, next_lat, next_lon, distance_mi, segment_hours,
       calc_speed_mph
FROM pts
WHERE (athlete_id, track_date) IN (SELECT athlete_id, max(track_date) FROM tracks GROUP BY athlete_id)"""

ELEVATION_CHANGES_PRESENT_SQL = ELEVATION_CHANGE_SQL + "\nWHERE elevation_change IS NOT NULL"

WEEKLY_STREAKS_SQL = WITH_POINTS + """,
wk AS (SELECT DISTINCT athlete_id, CAST(date_trunc('week', track_date) AS DATE) AS week_start FROM tracks),
runs AS (
  SELECT athlete_id, count(*) AS n_weeks, min(week_start) AS first_week, max(week_start) AS last_week
  FROM (SELECT athlete_id, week_start,
               (week_start - DATE '1970-01-05') // 7
                 - row_number() OVER (PARTITION BY athlete_id ORDER BY week_start) AS run
        FROM wk)
  GROUP BY athlete_id, run
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY n_weeks DESC, last_week DESC) AS r,
         sum(n_weeks) OVER (PARTITION BY athlete_id) AS n_active_weeks,
         count(*) OVER (PARTITION BY athlete_id) AS n_streaks
  FROM runs
)
SELECT athlete_id, n_weeks AS longest_streak_weeks, first_week AS streak_first_week, last_week AS streak_last_week,
       n_active_weeks, n_streaks
FROM ranked WHERE r = 1"""
