"""DuckDB SQL equivalents of the ``monitoring`` plans."""

from wearwatch.plans.baselines_sql import SENSOR_THRESHOLDS
from wearwatch.plans.common_sql import (
    LATEST_REPORTS,
    NEW_READINGS,
    CLASSIFICATION_METRICS,
    READINGS,
    SCORED_BATCH,
    confusion,
    expand_template,
    with_label_sql,
)

_UNPIVOT_SENSORS = f"""unnest([{expand_template("'{c}'")}]) AS sensor, unnest([{expand_template("{c}")}]) AS v"""

SENSOR_DRIFT = f"""
WITH past AS (FROM (SELECT {_UNPIVOT_SENSORS} FROM ({READINGS})) WHERE v IS NOT NULL),
present AS (
    FROM (SELECT ts::DATE AS day, {_UNPIVOT_SENSORS} FROM ({NEW_READINGS}))
    WHERE v IS NOT NULL AND day IS NOT NULL),
deciles AS (
    SELECT sensor, [ordered[ceil(k * len(ordered) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT sensor, list(v ORDER BY v) AS ordered FROM past GROUP BY ALL)),
past_bins AS (
    SELECT sensor, len([cut FOR cut IN cuts IF cut < v]) AS bin_no, count(*) AS n_past
    FROM past JOIN deciles USING (sensor) GROUP BY ALL),
present_bins AS (
    SELECT sensor, day, len([cut FOR cut IN cuts IF cut < v]) AS bin_no, count(*) AS n_present
    FROM present JOIN deciles USING (sensor) GROUP BY ALL),
totals AS (
    SELECT sensor, day, count(*) AS total, any_value(n_values) AS past_total,
           avg((v >= threshold)::INT) AS flag_rate
    FROM present JOIN ({SENSOR_THRESHOLDS}) USING (sensor) WHERE n_values > 0 GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(n_present, 0) + 0.5) / (total + 5) AS a,
           (coalesce(n_past, 0) + 0.5) / (past_total + 5) AS b
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM totals)
    LEFT JOIN present_bins USING (sensor, day, bin_no) LEFT JOIN past_bins USING (sensor, bin_no))
SELECT sensor, day, total AS n_values, sum((a - b) * ln(a / b)) AS psi, flag_rate
FROM shares GROUP BY ALL"""

REPORTED_SCORES = with_label_sql(
    f"SELECT s.*, fail FROM ({SCORED_BATCH}) s LEFT JOIN ({LATEST_REPORTS}) USING (equipment_id, seq)"
)

REPORTED_OUTCOME_METRICS = f"""
SELECT *, {CLASSIFICATION_METRICS}
FROM (SELECT received_at::DATE AS day, count(*) AS n_readings,
             count(*) FILTER (verge_of_failing IS NULL OR pred IS NULL) AS n_unjudged,
             {confusion("verge_of_failing", "pred")}
      FROM ({REPORTED_SCORES}) GROUP BY ALL)"""
