"""DuckDB SQL equivalents of the ``features`` plans."""

from wearwatch.plans.common_sql import (
    BOTH_PRESETS,
    BY_MACHINE,
    MODEL_INPUTS,
    READINGS,
    RIG_LOG,
    RIG_SENSORS,
    SERIES,
    clean_sql,
    with_baseline_features_sql,
    expand_template,
    with_label_sql,
    with_group_baselines_sql,
    with_rolling_sql,
)

FEATURE_TABLE = with_baseline_features_sql(with_group_baselines_sql(SERIES))

_RIG_SERIES = with_rolling_sql(with_label_sql(RIG_LOG, "ORDER BY seq"), "ORDER BY seq")
RIG_FEATURES = with_baseline_features_sql(
    with_group_baselines_sql(_RIG_SERIES, RIG_SENSORS), RIG_SENSORS
)

FEATURE_TABLE_SINGLE_SERIES = f"""
SELECT seq, fail, verge_of_failing, COLUMNS('sum_of_variables'), max_value_among_feat,
       std_equip_features, {expand_template("flag_{c}", RIG_SENSORS)}, n_equip_feats_abv_85_pct
FROM ({RIG_FEATURES})"""


def model_matrix_sql(features_sql: str, key: str = "equipment_id, seq") -> str:
    """Build the query that selects the model matrix from a feature table."""
    inputs = ", ".join(f"{expr} AS {name}" for name, expr in MODEL_INPUTS.items())
    return f"""
    SELECT {key}, {inputs}, verge_of_failing AS label FROM ({features_sql})
    WHERE verge_of_failing IS NOT NULL AND {BOTH_PRESETS} AND max_value_among_feat IS NOT NULL"""


MODEL_MATRIX = model_matrix_sql(FEATURE_TABLE)

FAILURE_LABEL = f"""
SELECT equipment_id, seq, fail, lead(fail) OVER ({BY_MACHINE}) AS next_fail, verge_of_failing
FROM ({with_label_sql(clean_sql("readings"))})"""

READINGS_TO_FAILURE = f"""
WITH numbered AS (SELECT *, row_number() OVER ({BY_MACHINE}) AS n FROM ({READINGS})),
distances AS (
    SELECT equipment_id, seq,
           min(CASE WHEN fail THEN n END) OVER ({BY_MACHINE} DESC) - n AS rows_to_failure,
           n - max(CASE WHEN fail THEN n END) OVER ({BY_MACHINE}) AS rows_since_failure,
           count(CASE WHEN NOT fail THEN 1 END)
               OVER ({BY_MACHINE} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS healthy
    FROM numbered)
SELECT * EXCLUDE (healthy),
       CASE WHEN rows_to_failure <= 5 THEN 1 WHEN healthy = 5 THEN 0 END AS fails_within_5
FROM distances"""

_SENSOR_VALUES = f"""
SELECT equipment_id, seq, unnest([{expand_template("'{c}'")}]) AS sensor,
       unnest([{expand_template("{c}")}]) AS sum_of_variables
FROM ({clean_sql("readings")})"""

SENSOR_ROLLING_FEATURES = f"""
SELECT equipment_id, seq, sensor, sum_of_variables AS sensor_value,
       diff_sum_of_variables AS diff_value, diff_acum_sum_of_variables AS diff_sum,
       sum_of_variables_ma AS moving_mean, sum_of_variables_std AS moving_std
FROM ({with_rolling_sql(_SENSOR_VALUES, "PARTITION BY equipment_id, sensor ORDER BY seq")})"""
