"""DuckDB SQL equivalents of the ``signals`` plans."""

from itertools import combinations

from wearwatch.plans.common_sql import MODEL_INPUTS, SENSORS, auc, expand_template
from wearwatch.plans.features_sql import (
    FEATURE_TABLE,
    MODEL_MATRIX,
    READINGS_TO_FAILURE,
)

PRE_FAILURE_TREND = f"""
SELECT least(coalesce(rows_to_failure, 11), 11)::INT AS steps_before, count(*) AS n_readings,
       avg(sum_of_variables) AS mean_sum, avg(diff_acum_sum_of_variables) AS mean_trend,
       avg(sum_of_variables_ma) AS mean_moving_average,
       avg(sum_of_variables_std) AS mean_rolling_std, avg(n_equip_feats_abv_85_pct) AS mean_flags
FROM ({FEATURE_TABLE}) JOIN ({READINGS_TO_FAILURE}) USING (equipment_id, seq) GROUP BY ALL"""

FLAG_COMBINATION_RISK = f"""
WITH judged AS (FROM ({FEATURE_TABLE}) WHERE verge_of_failing IS NOT NULL)
SELECT *, verge_rate / nullif((SELECT avg(verge_of_failing) FROM judged), 0) AS lift
FROM (SELECT concat({expand_template("flag_{c}::INT")}) AS flag_pattern, n_equip_feats_abv_85_pct AS n_flags,
             count(*) AS n_readings, count(*) FILTER (verge_of_failing = 1) AS n_verge,
             avg(verge_of_failing) AS verge_rate
      FROM judged GROUP BY ALL)"""

FEATURE_CORRELATION = f"WITH matrix AS MATERIALIZED ({MODEL_MATRIX})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM matrix""" for a, b in combinations(sorted([*MODEL_INPUTS, "label"]), 2)
)

_RANKED_FEATURES = (
    *SENSORS,
    *MODEL_INPUTS,
    "diff_sum_of_variables",
    "diff_acum_sum_of_variables",
    "std_equip_features",
)

# Floating-point error in the built-in stddev makes mathematically equal values differ slightly.
# Casting to ten decimal places restores those ties.
FEATURE_AUC_RANKING = f"""
WITH cells AS (
    SELECT verge_of_failing, unnest([{expand_template("'{c}'", _RANKED_FEATURES)}]) AS feature,
           unnest([{expand_template("{c}", _RANKED_FEATURES)}])::DECIMAL(38, 10) AS v
    FROM ({FEATURE_TABLE}) WHERE verge_of_failing IS NOT NULL),
areas AS (
    SELECT feature, coalesce(n, 0) AS n_rows, auc
    FROM (SELECT unnest([{expand_template("'{c}'", _RANKED_FEATURES)}]) AS feature)
    LEFT JOIN (SELECT feature, count(v) AS n FROM cells GROUP BY ALL) USING (feature)
    LEFT JOIN ({auc("FROM cells", "feature", "v", "verge_of_failing")}) USING (feature))
SELECT *, CASE WHEN auc IS NOT NULL THEN (
              SELECT 1 + count(*) FROM areas b WHERE abs(b.auc - 0.5) - abs(a.auc - 0.5) > 1e-9)
          END::INT AS rank_no
FROM areas a"""
