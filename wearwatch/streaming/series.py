"""Streaming jobs whose results depend on neighbouring readings in a time series.

Each micro-batch loads its neighbouring rows from a ``StoredSeries``, applies the batch operators
to them, and upserts only the rows it may have affected.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import (
    CYCLE_KEY,
    FLEET_SENSORS,
    LOAD_COLUMN,
    PRESETS,
    SERIES_FEATURES,
)
from wearwatch.learning.store import load_model
from wearwatch.operators.series import with_load
from wearwatch.sources.folders import output_folder
from wearwatch.sources.tables import CYCLE_FIELDS, SERIES_FIELDS, VALUE_FIELDS
from wearwatch.streaming.feeds import AVAILABLE_NOW, Pace
from wearwatch.streaming.stored_series import StoredSeries, revised_windows

_SCORED_SCHEMA = (
    f"{CYCLE_FIELDS}, {VALUE_FIELDS}, {LOAD_COLUMN} double, "
    "model_version bigint, prob_pos double, pred int"
)


def stream_labelled_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update labels and rolling features in ``series_features`` as readings arrive.

    A new reading completes the previous row's label, and a late one updates the next four rows.
    """
    out_dir = output_folder(spark, out_dir, "stream_labelled_features")
    series_store = StoredSeries(spark, f"{out_dir}/series_features", SERIES_FIELDS)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with revised_windows(batch, series_store.near(batch, batch_no)) as recomputed:
            series_store.write(recomputed, batch_no)

    readings = with_load(pace.read(spark, data_dir, "readings"), FLEET_SENSORS)
    inputs = readings.selectExpr(*CYCLE_KEY, LOAD_COLUMN, "fail")
    return pace.maintain(series_store.table, inputs, out_dir, process_batch).selectExpr(
        *CYCLE_KEY, *SERIES_FEATURES
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: str | None = None,
) -> DataFrame:
    """Score live readings with a saved model and write the results to ``live_predictions``.

    Windows span batches and restarts, and rows that follow a late reading are rescored.
    ``model`` is passed to ``load_model`` for each batch, so promoting a model needs no restart.
    """
    out_dir = output_folder(spark, out_dir, "stream_scoring")
    series_store = StoredSeries(spark, f"{out_dir}/live_predictions", _SCORED_SCHEMA)
    sensors = load_model(spark, model or data_dir).sensors

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        current_model = load_model(spark, model or data_dir)
        if current_model.sensors != sensors:
            raise ValueError(
                f"model {current_model.version} has other sensors than the stored readings"
            )
        with revised_windows(batch, series_store.near(batch, batch_no)) as recomputed:
            series_store.write(current_model.predict(recomputed), batch_no)

    readings = with_load(pace.read(spark, data_dir, "new_readings"), sensors)
    inputs = readings.selectExpr(*CYCLE_KEY, *PRESETS, *FLEET_SENSORS, LOAD_COLUMN)
    predictions = pace.maintain(series_store.table, inputs, out_dir, process_batch)
    return predictions.selectExpr(*CYCLE_KEY, "model_version", "prob_pos", "pred")
