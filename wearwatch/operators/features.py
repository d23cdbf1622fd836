"""Feature table and model matrix definitions shared by training and scoring."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearwatch.columns import (
    MACHINE_KEY,
    MODEL_FEATURES,
    PRESETS,
    ROLLING_FEATURES,
    Layout,
)
from wearwatch.functions.literals import quote_identifiers, double
from wearwatch.operators.baselines import Baselines
from wearwatch.operators.frames import select_columns
from wearwatch.operators.series import series_features, with_sensor_std
from wearwatch.sources.scratch import staged

# Fill value for the first row of a series, which has no rolling mean or standard deviation.
WARMUP_VALUE = -1.0
WARMUP_FEATURES = ("sum_of_variables_ma", "sum_of_variables_std")

# A row is trainable if it has a label, a sensor value and a median for its operating mode.
IS_TRAINABLE = (
    "verge_of_failing IS NOT NULL AND max_value_among_feat IS NOT NULL "
    "AND diff_median_sum_of_variables_preset IS NOT NULL"
)


class TrainingMatrix(NamedTuple):
    """Training rows, with the layout and baselines used to compute their features."""

    rows: DataFrame
    layout: Layout
    baselines: Baselines


def fit_features(
    log: DataFrame, layout: Layout, without: Sequence[str] = ()
) -> tuple[DataFrame, Baselines]:
    """Fit baselines on a raw log and return its features along with those baselines.

    The log is shuffled once and staged, excluding the columns in ``without``. The quantile passes
    and the result all read that staged output.
    """
    features = staged(series_features(log, layout).drop(*without))
    baselines = Baselines.fit(features, layout.sensors)
    return baselines.apply(features), baselines


def as_feature_table(
    features: DataFrame,
    layout: Layout,
    leading: Sequence[str],
    trailing: Sequence[str] = (),
) -> DataFrame:
    """Add the sensor standard deviation, then select the leading, derived and trailing columns."""
    return select_columns(
        with_sensor_std(features, layout.sensors),
        [*leading, *layout.derived, *trailing],
    )


def select_required_columns(log: DataFrame, layout: Layout) -> DataFrame:
    """Select the columns of a labelled log that are needed to compute features and labels."""
    return select_columns(log, [*layout.key, *PRESETS, *layout.sensors, "fail"])


def model_input_exprs() -> list[str]:
    """Return SQL expressions for the model features as doubles, with warm-up nulls filled."""
    fill_value = double(WARMUP_VALUE)
    return [
        (
            f"coalesce({name}, {fill_value})"
            if name in WARMUP_FEATURES
            else f"DOUBLE({name})"
        )
        for name in MODEL_FEATURES
    ]


def select_training_rows(
    features: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols``, the model features and ``label`` from the trainable rows."""
    input_exprs = (
        f"{expr} AS {name}"
        for name, expr in zip(MODEL_FEATURES, model_input_exprs(), strict=True)
    )
    trainable_rows = features.filter(IS_TRAINABLE)
    return trainable_rows.selectExpr(
        *quote_identifiers(passthrough_cols), *input_exprs, "verge_of_failing AS label"
    )


def fit_matrix(log: DataFrame, series: Sequence[str] = MACHINE_KEY) -> TrainingMatrix:
    """Build the training matrix from a raw labelled log.

    Untrainable rows are dropped last, so they still contribute to windows and baselines.
    """
    layout = Layout.infer(log, series)
    unused_cols = [
        name for name in ("fail", *ROLLING_FEATURES) if name not in MODEL_FEATURES
    ]
    features, baselines = fit_features(
        select_required_columns(log, layout), layout, without=unused_cols
    )
    return TrainingMatrix(select_training_rows(features, layout.key), layout, baselines)
