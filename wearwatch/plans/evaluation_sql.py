"""DuckDB SQL equivalents of the ``evaluation`` plans."""

from wearwatch.plans.common_sql import (
    BY_MACHINE,
    LATEST_MODEL,
    CLASSIFICATION_METRICS,
    SCORED_HISTORY,
    SERIES,
    TWO_CLASS_MODELS,
    auc,
    confusion,
    expand_template,
    predicted,
    with_saved_baselines_sql,
)

_AUC_BY_VERSION = auc("FROM scored", "model_version", "margin", "verge_of_failing")
_HEADLINE_METRICS = ("precision", "recall", "f1score", "auc")

EVALUATION_REPORT = f"""
WITH scored AS ({SCORED_HISTORY}),
report AS (
    SELECT (SELECT model_version FROM ({LATEST_MODEL})) AS model_version, *, {CLASSIFICATION_METRICS},
           fp / nullif(fp + tn, 0) AS fpr, (SELECT auc FROM ({_AUC_BY_VERSION})) AS auc
    FROM (SELECT {confusion("verge_of_failing", "pred")} FROM scored))
SELECT *, {expand_template('round_even("{c}", 2) AS {c}_2dp', _HEADLINE_METRICS)} FROM report"""

MODEL_VERSION_COMPARISON = f"""
WITH scored AS (
    SELECT *, first_value(pred) OVER (
                  PARTITION BY equipment_id, seq ORDER BY model_version DESC) AS newest
    FROM ({predicted(with_saved_baselines_sql(SERIES, TWO_CLASS_MODELS))})),
counts AS (
    SELECT model_version, count(pred) AS n_scored, {confusion("verge_of_failing", "pred")},
           count(*) FILTER (pred = verge_of_failing AND newest != verge_of_failing) AS n_better,
           count(*) FILTER (pred != verge_of_failing AND newest = verge_of_failing) AS n_worse
    FROM (SELECT model_version FROM ({TWO_CLASS_MODELS})) LEFT JOIN scored USING (model_version)
    GROUP BY ALL)
SELECT model_version, n_scored, tn, fp, fn, tp,
       CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1score, auc, n_better, n_worse
FROM counts LEFT JOIN ({_AUC_BY_VERSION}) USING (model_version)"""

WARNING_LEAD = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({BY_MACHINE}) AS n,
           CASE WHEN fail = 1 THEN 'failing' WHEN pred = 1 THEN 'warning' END AS state
    FROM ({SCORED_HISTORY})),
islands AS (
    SELECT equipment_id, state, min(n) AS first_n, max(n) AS last_n, min(seq) AS first_seq,
           count(*) AS size, max(pred) AS any_pred
    FROM (SELECT *, n - row_number() OVER (PARTITION BY equipment_id, state ORDER BY seq) AS island
          FROM numbered)
    GROUP BY equipment_id, state, island)
SELECT f.equipment_id, f.first_seq, coalesce(w.size, 0) AS lead_readings, w.first_seq AS warned_seq,
       CASE WHEN w.size > 0 THEN 'warned' WHEN f.any_pred = 1 THEN 'detected' ELSE 'missed' END
           AS outcome
FROM (FROM islands WHERE state = 'failing') f
LEFT JOIN (FROM islands WHERE state = 'warning') w
  ON w.equipment_id = f.equipment_id AND w.last_n + 1 = f.first_n"""

ALARM_EPISODES = f"""
SELECT equipment_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_readings,
       max(prob_pos) AS peak_prob,
       CASE WHEN first(fail ORDER BY seq) = 1 THEN 'late'
            WHEN max(fail) = 1 OR last(following ORDER BY seq) = 1 THEN 'early'
            WHEN count(fail) = count(*) AND last(following ORDER BY seq) = 0 THEN 'false_alarm'
            ELSE 'unknown' END AS outcome
FROM (SELECT *, lead(fail) OVER ({BY_MACHINE}) AS following,
             row_number() OVER ({BY_MACHINE})
             - row_number() OVER (PARTITION BY equipment_id, pred ORDER BY seq) AS island
      FROM ({SCORED_HISTORY}))
WHERE pred = 1 GROUP BY equipment_id, island"""
