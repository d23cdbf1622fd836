"""DuckDB SQL equivalent of the ``daily`` plan, rescoring the full series for every date."""

from wearwatch.plans.common_sql import (
    NEW_READINGS,
    READINGS,
    predicted,
    with_rolling_sql,
    with_saved_baselines_sql,
)

_AS_OF_SNAPSHOTS = """
SELECT * FROM together JOIN (SELECT DISTINCT run_date AS as_of FROM feed)
ON coalesce(run_date <= as_of, true)"""

_POINT_IN_TIME_SERIES = with_rolling_sql(
    _AS_OF_SNAPSHOTS, "PARTITION BY equipment_id, as_of ORDER BY seq"
)
_FINAL_SERIES = with_rolling_sql("FROM together")

DAILY_SCORING = f"""
WITH feed AS (SELECT *, received_at::DATE AS run_date FROM ({NEW_READINGS})),
together AS (
    FROM feed UNION ALL BY NAME
    SELECT * FROM ({READINGS}) ANTI JOIN feed USING (equipment_id, seq))
SELECT equipment_id, seq, a.run_date, a.prob_pos AS first_prob_pos, b.prob_pos, b.pred
FROM ({predicted(with_saved_baselines_sql(f"FROM ({_POINT_IN_TIME_SERIES}) WHERE run_date = as_of"))}) a
JOIN ({predicted(with_saved_baselines_sql(_FINAL_SERIES))}) b USING (equipment_id, seq)"""
