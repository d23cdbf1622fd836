"""DuckDB SQL equivalents of the ``sampling`` plans."""

from wearwatch.plans.common_sql import BY_MACHINE, MODEL_INPUTS, expand_template
from wearwatch.plans.features_sql import MODEL_MATRIX

STRATIFIED_FOLDS = f"""
SELECT equipment_id, seq, label,
       (ntile(6) OVER (PARTITION BY label ORDER BY equipment_id, seq) - 1)::INT AS fold
FROM ({MODEL_MATRIX})"""

_Z_SCORE = (
    "({c} - avg({c}) FILTER (NOT is_test) OVER ())"
    " / coalesce(nullif(stddev_pop({c}) FILTER (NOT is_test) OVER (), 0), 1) AS {c}"
)

STANDARD_SCALE = f"""
SELECT equipment_id, seq, is_test, {expand_template(_Z_SCORE, MODEL_INPUTS)}
FROM (SELECT *, row_number() OVER ({BY_MACHINE} DESC)
                <= ceil(count(*) OVER (PARTITION BY equipment_id) / 5) AS is_test
      FROM ({MODEL_MATRIX}))"""
