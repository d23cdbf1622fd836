"""Build labels, the feature table and the model matrix."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, FLEET_SENSORS, MACHINE_KEY, Layout
from wearwatch.functions.literals import string
from wearwatch.operators.features import (
    as_feature_table,
    select_required_columns,
    fit_features,
    fit_matrix,
)
from wearwatch.operators.series import (
    LOOKBACK,
    Rolling,
    with_failure_distances,
    label_readings,
    with_failure_code,
    with_lags,
    without_nan,
)
from wearwatch.operators.slices import Slices
from wearwatch.sources.tables import read_table

WARNING_HORIZON = 5


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's deduplicated readings with their labels and all derived features.

    Windows are partitioned by machine and ordered by ``seq``. Medians and thresholds are fleet-wide.
    """
    readings = read_table(spark, data_dir, "readings")
    layout = Layout.infer(readings)
    features, _ = fit_features(readings, layout)
    return as_feature_table(features, layout, leading=readings.columns)


def feature_table_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test rig's feature table as a single series, inferring sensor columns by type."""
    log = read_table(spark, data_dir, "rig_log")
    layout = Layout.infer(log, series=())
    features, _ = fit_features(select_required_columns(log, layout), layout)
    return as_feature_table(features, layout, leading=["seq", "fail"])


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven model features and the label for every reading usable for training."""
    return fit_matrix(read_table(spark, data_dir, "readings")).rows


def failure_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading 1 if it is failing, and otherwise with the next reading's failure flag."""
    readings = read_table(spark, data_dir, "readings")
    return label_readings(readings.selectExpr(*CYCLE_KEY, "fail"), MACHINE_KEY)


def readings_to_failure(
    spark: SparkSession, data_dir: str, horizon: int = WARNING_HORIZON
) -> DataFrame:
    """Count the rows until the next failure and since the previous one, as early-warning labels.

    ``fails_within_<horizon>`` is 0 only if ``horizon`` rows follow and all are known to be healthy.
    """
    readings = read_table(spark, data_dir, "readings").selectExpr(*CYCLE_KEY, "fail")
    slices = Slices.plan(readings, MACHINE_KEY)
    lookahead_window = slices.over(f"ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING")
    rows = slices.spread(with_failure_code(readings), after=horizon)
    rows = rows.selectExpr("*", f"sum(1 - fail) {lookahead_window} AS n_healthy")
    label_expr = f"CASE WHEN rows_to_failure <= {horizon} THEN 1 WHEN n_healthy = {horizon} THEN 0 END"
    return with_failure_distances(rows, slices).selectExpr(
        *CYCLE_KEY,
        "rows_to_failure",
        "rows_since_failure",
        f"{label_expr} AS fails_within_{horizon}",
    )


def sensor_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features per sensor, to identify trends or increasing volatility."""
    readings = read_table(spark, data_dir, "readings").selectExpr(
        *CYCLE_KEY, *FLEET_SENSORS
    )
    slices = Slices.plan(readings, MACHINE_KEY)
    rows = slices.spread(without_nan(readings, FLEET_SENSORS), before=LOOKBACK)
    lagged, windows = with_lags(rows, slices, FLEET_SENSORS)

    # Unpivot after computing the lags, so that all sensors share one shuffle and one sort.
    window_columns = [*(f"back_{n}" for n in range(LOOKBACK, 0, -1)), "sensor_value"]
    stack_args = ", ".join(
        ", ".join([string(sensor), *columns]) for sensor, columns in windows.items()
    )
    per_sensor = slices.finish(lagged).selectExpr(
        *CYCLE_KEY,
        f"stack({len(windows)}, {stack_args}) AS (sensor, {', '.join(window_columns)})",
    )
    rolling = Rolling.of(window_columns)
    return per_sensor.selectExpr(
        *CYCLE_KEY,
        "sensor",
        "sensor_value",
        f"{rolling.diff} AS diff_value",
        f"{rolling.diff_sum} AS diff_sum",
        f"{rolling.mean} AS moving_mean",
        f"{rolling.std} AS moving_std",
    )
