"""DuckDB reference queries for the ``baselines`` jobs."""

from wearwatch.plans.common_sql import (
    BOTH_PRESETS,
    READINGS,
    RIG_LOG,
    RIG_SENSORS,
    with_baseline_features_sql,
    expand_template,
    with_group_baselines_sql,
)

SENSOR_PROFILE = f"""
SELECT sensor, state, count(v) AS n_values, count(*) - count(v) AS n_missing,
       avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max_value
FROM (SELECT unnest([{expand_template("'{c}'", RIG_SENSORS)}]) AS sensor,
             unnest([{expand_template("{c}", RIG_SENSORS)}]) AS v,
             CASE fail WHEN 1 THEN 'failing' WHEN 0 THEN 'healthy' ELSE 'unknown' END AS state
      FROM ({RIG_LOG}))
GROUP BY ALL"""

SENSOR_THRESHOLDS = f"""
WITH cells AS (
    SELECT unnest([{expand_template("'{c}'")}]) AS sensor, unnest([{expand_template("{c}")}]) AS v FROM ({READINGS})),
limits AS (SELECT sensor, quantile_cont(v, 0.85::DOUBLE) AS threshold FROM cells GROUP BY ALL)
SELECT sensor, count(v) AS n_values, threshold, count(*) FILTER (v >= threshold) AS n_flagged
FROM (SELECT unnest([{expand_template("'{c}'")}]) AS sensor)
LEFT JOIN cells USING (sensor) LEFT JOIN limits USING (sensor) GROUP BY ALL"""

_MODE_FLAG = (
    f"CASE WHEN {BOTH_PRESETS} THEN "
    "coalesce({c} >= quantile_cont({c}, 0.85::DOUBLE) OVER same_mode, false) END AS flag_{c}"
)

PRESET_QUANTILE_FLAGS = f"""
SELECT * EXCLUDE (n_equip_feats_abv_85_pct), {expand_template("flag_{c}::INT", joiner=" + ")} AS n_flags,
       n_equip_feats_abv_85_pct
FROM (SELECT equipment_id, seq, {expand_template(_MODE_FLAG)}, n_equip_feats_abv_85_pct
      FROM ({with_baseline_features_sql(with_group_baselines_sql(READINGS))})
      WINDOW same_mode AS (PARTITION BY preset_1, preset_2))"""

PER_MACHINE_BASELINES = f"""
SELECT equipment_id, seq, COLUMNS('median_sum'), n_equip_feats_abv_85_pct
FROM ({with_baseline_features_sql(with_group_baselines_sql(READINGS, group="equipment_id"))})"""

PAST_ONLY_BASELINES = f"""
WITH dated AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start FROM ({READINGS}) WHERE ts IS NOT NULL),
pasts AS (
    SELECT weeks.week_start, dated.* EXCLUDE (week_start)
    FROM (SELECT DISTINCT week_start FROM dated) weeks JOIN dated ON ts < weeks.week_start),
overall AS (
    SELECT week_start, median(sum_of_variables) AS middle,
           [{expand_template("quantile_cont({c}, 0.85::DOUBLE)")}] AS limits
    FROM pasts GROUP BY week_start),
modes AS (
    SELECT week_start, preset_1, preset_2, median(sum_of_variables) AS mode_middle
    FROM pasts GROUP BY ALL)
SELECT equipment_id, seq, week_start, sum_of_variables - middle AS diff_median_sum_of_variables,
       sum_of_variables - mode_middle AS diff_median_sum_of_variables_preset,
       CASE WHEN middle IS NOT NULL
            THEN {expand_template("coalesce({c} >= limits[{i}], false)::INT", joiner=" + ")}
       END AS n_equip_feats_abv_85_pct
FROM dated LEFT JOIN overall USING (week_start)
LEFT JOIN modes USING (week_start, preset_1, preset_2)"""
