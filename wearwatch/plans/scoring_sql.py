"""DuckDB SQL equivalents of the ``scoring`` plans."""

from wearwatch.plans.common_sql import (
    MODEL_INPUTS,
    NEW_READINGS,
    LATEST_MODEL,
    SCORED_BATCH,
    expand_template,
    with_group_baselines_sql,
    predicted,
    with_rolling_sql,
)

SCORE_NEW_READINGS = f"""
SELECT equipment_id, seq, model_version, margin, prob_pos, pred FROM ({SCORED_BATCH})"""

_WITH_BATCH_MEDIANS = f"""
SELECT r.* EXCLUDE (thresholds), m.*
FROM ({with_group_baselines_sql(with_rolling_sql(NEW_READINGS))}) r JOIN ({LATEST_MODEL}) m ON true"""

SCORE_WITH_BATCH_MEDIANS = f"""
SELECT equipment_id, seq, own.median_sum_of_variables, own.median_sum_of_variables_preset,
       own.prob_pos, own.pred, saved.pred AS stored_pred,
       own.pred IS DISTINCT FROM saved.pred AS changed
FROM ({predicted(_WITH_BATCH_MEDIANS)}) own JOIN ({SCORED_BATCH}) saved USING (equipment_id, seq)"""

ALARM_EXPLANATIONS = f"""
WITH terms AS (
    SELECT *, unnest(range(1, 8)) AS i, unnest([{expand_template("'{c}'", MODEL_INPUTS)}]) AS feature,
           unnest([{expand_template("{c}", MODEL_INPUTS.values())}]) AS feature_value
    FROM ({SCORED_BATCH}) WHERE pred = 1),
shares AS (SELECT *, coefs[i] * (feature_value - means[i]) / scales[i] AS contribution FROM terms)
SELECT equipment_id, seq,
       row_number() OVER (PARTITION BY equipment_id, seq ORDER BY contribution DESC, i)::INT
           AS rank_no,
       feature, feature_value, contribution
FROM shares QUALIFY rank_no <= 3"""

MACHINE_RISK_RANKING = f"""
WITH latest AS (
    SELECT *, count(*) FILTER (pred = 1) OVER (PARTITION BY equipment_id) AS n_alarms
    FROM ({SCORED_BATCH}) WHERE margin IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY equipment_id)),
placed AS (
    SELECT coalesce(site, 'unknown') AS site, latest.*
    FROM latest LEFT JOIN machines USING (equipment_id))
SELECT site,
       row_number() OVER (PARTITION BY site ORDER BY margin DESC, equipment_id)::INT AS rank_no,
       equipment_id, seq, prob_pos, n_alarms
FROM placed QUALIFY rank_no <= 10"""
