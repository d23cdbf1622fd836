"""DuckDB SQL equivalents of the final tables produced by ``series``."""

from wearwatch.plans.common_sql import SCORED_BATCH, SERIES, SERIES_COLUMNS

LABELLED_FEATURES = (
    f"SELECT equipment_id, seq, {', '.join(SERIES_COLUMNS)} FROM ({SERIES})"
)

LIVE_PREDICTIONS = (
    f"SELECT equipment_id, seq, model_version, prob_pos, pred FROM ({SCORED_BATCH})"
)
