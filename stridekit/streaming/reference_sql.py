"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

After the whole input has streamed through, each job's result equals a batch
query over the stored table; these state it.
"""

from stridekit.plans.quality_sql import ALL_FIX_COLUMNS

DISTINCT_FIX_ROWS_SQL = "SELECT DISTINCT " + ", ".join(ALL_FIX_COLUMNS) + " FROM gps_fixes"

LATEST_POSITION_SQL = """
SELECT athlete_id, time, lat, lon, provider, accuracy, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id
                               ORDER BY time DESC, uploaded_at DESC, lat DESC, lon DESC,
                                        provider DESC NULLS LAST, accuracy DESC NULLS LAST) AS rn
  FROM gps_fixes WHERE lat IS NOT NULL AND lon IS NOT NULL)
WHERE rn = 1"""

CURRENT_LABEL_SQL = """
SELECT athlete_id, source_file, activity, labeled_at, labeled_by, n_labels FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, source_file
                               ORDER BY labeled_at DESC, CASE WHEN labeled_by = 'coach' THEN 0 ELSE 1 END,
                                        activity) AS rn,
         count(*) OVER (PARTITION BY athlete_id, source_file) AS n_labels
  FROM activity_labels)
WHERE rn = 1"""
