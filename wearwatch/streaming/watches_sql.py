"""DuckDB SQL equivalents of the final output tables of ``watches``."""

from wearwatch.plans.classifiers_sql import VALID_SCORES
from wearwatch.plans.common_sql import (
    NEW_READINGS,
    CLASSIFICATION_METRICS,
    with_baseline_features_sql,
    confusion,
    with_saved_baselines_sql,
)

_FLAGGED_READINGS = f"""
SELECT equipment_id, seq, ts, sum_of_variables, n_equip_feats_abv_85_pct AS flags
FROM ({with_baseline_features_sql(with_saved_baselines_sql(NEW_READINGS))}) WHERE ts IS NOT NULL"""

SITE_WINDOWS = f"""
SELECT coalesce(site, 'unknown') AS site, window_start, count(*) AS n_readings,
       count(*) FILTER (flags >= 3) AS n_high, avg(sum_of_variables) AS mean_sum,
       max(sum_of_variables) AS max_sum
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM ({_FLAGGED_READINGS}))
LEFT JOIN machines USING (equipment_id) GROUP BY ALL"""

OVERLOAD_SESSIONS = f"""
WITH starts AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 24 HOUR, true) AS opens
    FROM ({_FLAGGED_READINGS}) WHERE flags >= 3 WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, seq))
SELECT equipment_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
       max(flags) AS max_flags
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY equipment_id ORDER BY ts) AS incident
      FROM starts)
GROUP BY equipment_id, incident"""

DAILY_METRICS = f"""
SELECT *, {CLASSIFICATION_METRICS}
FROM (SELECT scorer, scored_at::DATE AS day, {confusion("true_class", "pred")}
      FROM ({VALID_SCORES}) GROUP BY ALL)"""
