"""DuckDB SQL equivalents of the final tables produced by ``landing``."""

from wearwatch.plans.common_sql import (
    BOTH_PRESETS,
    LATEST_REPORTS,
    clean_sql,
    expand_template,
)

LANDED_READINGS = f"""
SELECT *, CASE WHEN ts IS NULL OR NOT {BOTH_PRESETS} OR coalesce({expand_template("{c}")}) IS NULL
               THEN 'invalid'
               WHEN received_at > ts + INTERVAL 24 HOUR THEN 'late' ELSE 'accepted' END AS route
FROM ({clean_sql("new_readings")})"""

REPORTED_CYCLES = f"""
WITH verdicts AS (
    SELECT * FROM ({LATEST_REPORTS})
    JOIN (SELECT equipment_id, seq, count(DISTINCT report_id) AS n FROM fail_reports GROUP BY ALL)
    USING (equipment_id, seq))
SELECT equipment_id, seq,
       CASE WHEN r.seq IS NULL THEN 'no_reading' WHEN n IS NULL THEN 'no_report' ELSE 'matched' END
           AS status,
       ts, coalesce(n, 0) AS n_reports, report_id, fail
FROM ({clean_sql("new_readings")}) r FULL JOIN verdicts USING (equipment_id, seq)"""
