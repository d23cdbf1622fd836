"""DuckDB reference queries for the ``classifiers`` jobs."""

from wearwatch.plans.common_sql import (
    IS_NOT_NAN,
    CLASSIFICATION_METRICS,
    auc,
    confusion,
)

VALID_SCORES = f"""
SELECT DISTINCT *, (prob_pos > 0.5)::INT AS pred FROM score_log
WHERE true_class IN (0, 1) AND prob_pos BETWEEN 0 AND 1 AND {IS_NOT_NAN.format(c="prob_pos")}"""

_TOTALS = f"""
SELECT scorer, count(*) AS n_rows, {confusion("true_class", "pred")}
FROM ({VALID_SCORES}) GROUP BY ALL"""

_THRESHOLDS = f"""
SELECT *, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp,
       sum(pos) OVER whole AS n_pos, sum(neg) OVER whole AS n_neg,
       lag(pos) OVER down IS NULL AS is_highest,
       lead(pos) OVER down AS next_pos, lead(neg) OVER down AS next_neg
FROM (SELECT scorer, prob_pos, sum(true_class) AS pos, sum(1 - true_class) AS neg
      FROM ({VALID_SCORES}) GROUP BY ALL)
WINDOW whole AS (PARTITION BY scorer), down AS (PARTITION BY scorer ORDER BY prob_pos DESC)"""

CLASS_SCORE_SUMMARY = f"""
SELECT scorer, true_class, count(*) AS n_rows, min(prob_pos) AS min_prob,
       avg(prob_pos) AS mean_prob, median(prob_pos) AS median_prob, max(prob_pos) AS max_prob,
       count(*) FILTER (pred = 1) AS n_above
FROM ({VALID_SCORES}) GROUP BY ALL"""

CONFUSION_MATRIX = f"""
SELECT scorer, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest(['True Negatives', 'False Positives', 'False Negatives', 'True Positives'])
           AS cell_name,
       unnest([tn, fp, fn, tp]) AS n_rows
FROM ({_TOTALS})"""

PRECISION_RECALL_F1 = f"""
SELECT scorer, n_rows, {CLASSIFICATION_METRICS}, fp / nullif(fp + tn, 0) AS fpr FROM ({_TOTALS})"""

PROBABILITY_HISTOGRAM = f"""
WITH scores AS ({VALID_SCORES}),
ranges AS (
    SELECT scorer, true_class, count(*) AS total,
           min(prob_pos) - (min(prob_pos) = max(prob_pos))::INT / 2 AS lo,
           max(prob_pos) + (min(prob_pos) = max(prob_pos))::INT / 2 AS hi
    FROM scores GROUP BY ALL),
counts AS (
    SELECT scorer, true_class, least(floor(25 * (prob_pos - lo) / (hi - lo)), 24)::INT AS bin_no,
           count(*) AS n
    FROM scores JOIN ranges USING (scorer, true_class) GROUP BY ALL),
bins AS (SELECT *, (hi - lo) / 25 AS width, unnest(range(25))::INT AS bin_no FROM ranges)
SELECT scorer, true_class, bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high,
       coalesce(n, 0) AS n_rows, n_rows / (total * width) AS density
FROM bins LEFT JOIN counts USING (scorer, true_class, bin_no)"""

CALIBRATION_TABLE = f"""
WITH scores AS (SELECT *, least(floor(10 * prob_pos), 9)::INT AS bin_no FROM ({VALID_SCORES})),
bins AS (SELECT scorer, unnest(range(10))::INT AS bin_no FROM (SELECT DISTINCT scorer FROM scores))
SELECT scorer, bin_no, count(score_id) AS n_rows, avg(prob_pos) AS mean_prob,
       avg(true_class) AS observed_rate, avg(pow(prob_pos - true_class, 2)) AS brier
FROM bins LEFT JOIN scores USING (scorer, bin_no) GROUP BY ALL"""

ROC_CURVE = f"""
WITH kept AS (
    FROM ({_THRESHOLDS})
    WHERE n_pos > 0 AND n_neg > 0
      AND (is_highest OR next_pos IS NULL OR pos != next_pos OR neg != next_neg))
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY prob_pos DESC) AS point_no,
       prob_pos AS threshold, fp / n_neg AS fpr, tp / n_pos AS tpr
FROM kept
UNION ALL SELECT DISTINCT scorer, 0, NULL::DOUBLE, 0, 0 FROM kept"""

ROC_AUC = f"""
SELECT scorer, fn + tp AS n_positive, tn + fp AS n_negative, auc
FROM ({_TOTALS}) JOIN ({auc(VALID_SCORES, "scorer", "prob_pos", "true_class")}) USING (scorer)"""

CUTOFF_SWEEP = f"""
SELECT *, {CLASSIFICATION_METRICS},
       row_number() OVER (
           PARTITION BY scorer ORDER BY 2 * tp / (2 * tp + fp + fn) DESC, cutoff DESC) = 1
           AS is_best
FROM (SELECT scorer, prob_pos AS cutoff, tp::BIGINT AS tp, fp::BIGINT AS fp,
             (n_pos - tp)::BIGINT AS fn
      FROM ({_THRESHOLDS}) WHERE n_pos > 0)"""

METRICS_BY_SEGMENT = f"""
WITH segmented AS (
    SELECT scorer, prob_pos, true_class, pred, unnest(['site', 'kind', 'week']) AS dimension,
           unnest([coalesce(site, 'unknown'), coalesce(kind, 'unknown'),
                   strftime(date_trunc('week', scored_at), '%Y-%m-%d')]) AS segment
    FROM ({VALID_SCORES}) LEFT JOIN machines USING (equipment_id))
SELECT scorer, dimension, segment, tn, fp, fn, tp, {CLASSIFICATION_METRICS}, auc
FROM (SELECT scorer, dimension, segment, {confusion("true_class", "pred")}
      FROM segmented GROUP BY ALL)
JOIN ({auc("FROM segmented", "scorer, dimension, segment", "prob_pos", "true_class")})
USING (scorer, dimension, segment)"""
