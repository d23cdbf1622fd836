"""Online updates to the saved model's coefficients from a stream of labelled readings."""

from collections import deque
from dataclasses import replace
from math import exp, log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearwatch.columns import (
    CYCLE_KEY,
    FLEET_SENSORS,
    LOAD_COLUMN,
    MODEL_FEATURES,
    MODEL_TERMS,
    PRESETS,
)
from wearwatch.functions.literals import double, double_array, string_array
from wearwatch.learning.model import FailureModel
from wearwatch.learning.online import Belief, BatchUpdate
from wearwatch.learning.store import get_highest_version, load_model, save_model
from wearwatch.learning.training_set import Setting, training_set
from wearwatch.operators.features import IS_TRAINABLE, model_input_exprs
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.series import with_load
from wearwatch.sources.folders import exists, output_folder, remove_owned_folder
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import (
    CYCLE_FIELDS,
    VALUE_FIELDS,
    read_table,
    small_table,
    table_path,
)
from wearwatch.sources.upserts import UpsertTable
from wearwatch.streaming.feeds import AVAILABLE_NOW, Pace
from wearwatch.streaming.landing import reported_cycles
from wearwatch.streaming.stored_series import StoredSeries, revised_windows

MAX_RETAINED_VERSIONS = 10

_INPUT_COLUMNS = (*CYCLE_KEY, *PRESETS, *FLEET_SENSORS, LOAD_COLUMN, "fail")
_EXAMPLE_FIELDS = ", ".join(
    ["label int", *(f"{name} double" for name in MODEL_FEATURES)]
)
_EXAMPLES_SCHEMA = f"{CYCLE_FIELDS}, batch_no bigint, {_EXAMPLE_FIELDS}"
_CYCLES_SCHEMA = (
    f"{CYCLE_FIELDS}, {VALUE_FIELDS}, {LOAD_COLUMN} double, fail int, batch_no bigint, "
    f"example struct<{_EXAMPLE_FIELDS}>"
)
_UPDATES_SCHEMA = (
    "batch_no bigint, n_rows bigint, n_positive bigint, n_taken_back bigint, "
    "n_positive_taken_back bigint, loss_before double, loss_after double, log_memory double, "
    "coefs array<double>, precision array<array<double>>"
)


def stream_model_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    memory: float = 1.0,
) -> DataFrame:
    """Update the saved model from live readings and failure reports, without historical data.

    A reading is used for training as soon as reports label it. If a later report or neighbouring
    reading changes its training example, the old example is retracted and the new one applied. The
    final ``examples`` table is therefore independent of batch boundaries, and the coefficients
    agree to within a quarter of a standard error.

    The saved thresholds, medians and scaler stay fixed. The optional ``saved_fits`` table provides
    the model's class weights and training sample size. ``memory`` is the forgetting factor: the
    fraction of prior evidence retained at each update.

    After every batch, the model is saved under ``model`` and the update is logged in ``updates``.
    Returns each term's saved and current coefficient, the example counts net of retractions, and
    the mean log loss over all trained examples, measured just before and after their update.
    """
    if not 0 < memory <= 1:
        raise ValueError(f"memory must be above 0 and at most 1, not {memory}")
    out_dir = output_folder(spark, out_dir, "stream_model_update")
    series_store = StoredSeries(spark, f"{out_dir}/cycles", _CYCLES_SCHEMA)
    examples_table = UpsertTable(
        spark, f"{out_dir}/examples", _EXAMPLES_SCHEMA, CYCLE_KEY
    )
    learner = _OnlineBayesianLearner(spark, data_dir, out_dir, memory)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        cycles = _with_training_examples(
            batch, series_store.near(batch, batch_no), learner.saved, batch_no
        )
        changed = cycles.filter("NOT example <=> old.example")
        new_examples = changed.filter("example IS NOT NULL").select(
            *CYCLE_KEY, "batch_no", "example.*"
        )
        stale_examples = changed.filter("old.example IS NOT NULL").select(
            "old.batch_no", "old.example.*"
        )
        series_store.write(cycles, batch_no)
        examples_table.write(
            new_examples, changed.filter("example IS NULL"), version=batch_no
        )
        learner.learn(new_examples, stale_examples, batch_no)

    cycles_with_readings = reported_cycles(spark, data_dir, pace).filter(
        "status != 'no_reading'"
    )
    stream = with_load(cycles_with_readings, learner.saved.sensors).selectExpr(
        *_INPUT_COLUMNS
    )
    pace.maintain(learner.updates, stream, out_dir, process_batch)
    return learner.summary()


def _with_training_examples(
    batch: DataFrame, neighbours: DataFrame, model: FailureModel, batch_no: int
) -> DataFrame:
    """Return affected cycles with ``example``, ``batch_no`` and their prior values in ``old``."""
    feature_exprs = map(
        " AS ".join, zip(model_input_exprs(), MODEL_FEATURES, strict=True)
    )
    example_expr = f"IF({IS_TRAINABLE}, struct(verge_of_failing AS label, {', '.join(feature_exprs)}), NULL)"
    with revised_windows(batch, neighbours) as recomputed:
        cycles = model.baselines.apply(recomputed).selectExpr(
            *_INPUT_COLUMNS, f"{example_expr} AS example"
        )
        previous = neighbours.selectExpr(*CYCLE_KEY, "struct(batch_no, example) AS old")
        batch_no_expr = f"IF(example <=> old.example, old.batch_no, {batch_no}L)"
        return staged(
            with_columns(
                cycles.join(previous, list(CYCLE_KEY), "left"), batch_no=batch_no_expr
            )
        )


class _OnlineBayesianLearner:
    """Maintains the posterior over the coefficients and logs each update in ``updates``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, memory: float):
        self.spark = spark
        self.out_dir = out_dir
        self.memory = memory
        self.updates = UpsertTable(
            spark, f"{out_dir}/updates", _UPDATES_SCHEMA, ["batch_no"]
        )
        self.saved = load_model(spark, data_dir)
        self.version = get_highest_version(spark, data_dir) + 1
        self.class_weights, self.first_belief = np.ones(2), Belief.around(
            self.saved.terms
        )
        if exists(spark, table_path(data_dir, "saved_fits")):
            fits = read_table(spark, data_dir, "saved_fits")
            if fit := fits.filter(f"model_version = {self.saved.version}").first():
                self.class_weights = np.array(
                    Setting(weight_0=fit.weight_0).class_weights
                )
                class_counts = (fit.n_rows - fit.n_positive, fit.n_positive)
                self.first_belief = Belief.around(
                    self.saved.terms, self.class_weights * class_counts
                )
        self._saves: deque[str] = deque()

    def learn(
        self, new_examples: DataFrame, stale_examples: DataFrame, batch_no: int
    ) -> None:
        """Retract ``stale_examples``, train on ``new_examples``, and save the model."""
        update_log = self.updates.every_row()
        scaler = self.saved.scaler
        posterior, log_memory = self.first_belief, 0.0
        if last_update := update_log.orderBy("batch_no", ascending=False).first():
            posterior = Belief(
                np.array(last_update.coefs), np.array(last_update.precision)
            )
            log_memory = last_update.log_memory

        with training_set(stale_examples, part="batch_no") as data:
            past_updates = {}
            for update in update_log.filter(col("batch_no").isin(data.parts)).collect():
                decayed_weights = (
                    exp(log_memory - update.log_memory) * self.class_weights
                )
                past_updates[update.batch_no] = BatchUpdate(
                    update.coefs, decayed_weights
                )
            posterior, retracted = (
                posterior.without(data, scaler, past_updates),
                data.sample(),
            )
        with training_set(new_examples) as data:
            sample = data.sample(scaler=scaler)
            forgetting_factor = self.memory if sample.n_rows else 1.0
            posterior, *losses = posterior.updated(
                data, sample, self.class_weights, forgetting_factor
            )

        self._save(posterior)
        counts = (
            sample.n_rows,
            sample.n_positive,
            retracted.n_rows,
            retracted.n_positive,
        )
        state = (
            log_memory + log(forgetting_factor),
            posterior.coefs.tolist(),
            posterior.precision.tolist(),
        )
        log_entry = small_table(
            self.spark, [(batch_no, *counts, *losses, *state)], _UPDATES_SCHEMA
        )
        self.updates.write(log_entry, version=batch_no)

    def summary(self) -> DataFrame:
        """Return one row per model term, with metrics aggregated over all updates."""
        negative_weight, positive_weight = map(double, self.class_weights)
        total_weight = f"sum({negative_weight} * (n_rows - n_positive) + {positive_weight} * n_positive)"
        totals = aggregate(
            self.updates.every_row(),
            [],
            coefs=f"coalesce(max_by(coefs, batch_no), {double_array(self.saved.terms)})",
            n_rows="coalesce(sum(n_rows - n_taken_back), 0)",
            n_positive="coalesce(sum(n_positive - n_positive_taken_back), 0)",
            log_loss_before=f"try_divide(sum(loss_before), {total_weight})",
            log_loss_after=f"try_divide(sum(loss_after), {total_weight})",
        )
        terms = totals.selectExpr(
            "*", f"posexplode({string_array(MODEL_TERMS)}) AS (i, term)"
        )
        return terms.selectExpr(
            "term",
            f"{double_array(self.saved.terms)}[i] AS saved_coefficient",
            "coefs[i] AS coefficient",
            f"{self.version}L AS model_version",
            "* EXCEPT (coefs, i, term)",
        )

    def _save(self, posterior: Belief) -> None:
        model = FailureModel.of(
            self.saved.baselines, self.saved.scaler, posterior.coefs
        )
        model = replace(model, version=self.version)
        self._saves.append(save_model(model, f"{self.out_dir}/model"))
        if len(self._saves) > MAX_RETAINED_VERSIONS:
            remove_owned_folder(self.spark, self._saves.popleft())
