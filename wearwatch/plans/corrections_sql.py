"""DuckDB SQL equivalents of the ``corrections`` plans."""

from wearwatch.plans.common_sql import (
    SERIES,
    SERIES_COLUMNS,
    clean_sql,
    expand_template,
    with_label_sql,
    with_load_sql,
    with_rolling_sql,
)

_COLUMNS = f"equipment_id, seq, ts, preset_1, preset_2, {expand_template('{c}')}, fail"

READINGS_MERGE = f"""
WITH last_fixes AS (
    SELECT * FROM ({clean_sql("corrections")})
    QUALIFY row_number() OVER (
        PARTITION BY equipment_id, seq ORDER BY issued_at DESC, correction_id DESC) = 1),
stored AS ({clean_sql("readings")})
SELECT {_COLUMNS}, 'original' AS origin FROM stored ANTI JOIN last_fixes USING (equipment_id, seq)
UNION ALL
SELECT {_COLUMNS}, 'updated' FROM last_fixes SEMI JOIN stored USING (equipment_id, seq)
WHERE NOT withdrawn
UNION ALL
SELECT {_COLUMNS}, 'inserted' FROM last_fixes ANTI JOIN stored USING (equipment_id, seq)
WHERE NOT withdrawn"""

_VALUE_CHANGED = "abs(a.{c} - b.{c}) > 1e-6 OR (a.{c} IS NULL) != (b.{c} IS NULL)"

FEATURE_REFRESH = f"""
SELECT equipment_id, seq,
       CASE WHEN a.seq IS NULL THEN 'added' WHEN b.seq IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       {expand_template("b.{c}", SERIES_COLUMNS)}
FROM ({SERIES}) a
FULL JOIN ({with_rolling_sql(with_load_sql(with_label_sql(READINGS_MERGE)))}) b USING (equipment_id, seq)
WHERE {expand_template(_VALUE_CHANGED, SERIES_COLUMNS, " OR ")}"""
