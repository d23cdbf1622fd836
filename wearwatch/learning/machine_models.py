"""Fit and apply one failure model per machine.

Short logs are fitted together within a task, in batches of a few megabytes. Logs above a fixed row
count are split into blocks and fitted across the cluster, with thousands of models sharing each
pass over the data.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wearwatch.columns import MACHINE_KEY, MODEL_TERMS, PRESETS, Layout
from wearwatch.functions.literals import quote_identifiers
from wearwatch.functions.metrics import row_margin
from wearwatch.learning import kernels, newton
from wearwatch.learning.passes import to_list_array
from wearwatch.learning.training_set import Setting, training_set
from wearwatch.operators.baselines import (
    HAS_PRESETS,
    GroupBaselines,
    with_baseline_features,
    with_group_baselines,
)
from wearwatch.operators.features import (
    IS_TRAINABLE,
    select_required_columns,
    select_training_rows,
    model_input_exprs,
)
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.operators.series import series_features, split_by_length
from wearwatch.session import small_arrow_batches
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import small_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, intercept double, coefs array<double>, "
    "objective double, converged boolean"
)
_HAS_BOTH_CLASSES = "n_positive > 0 AND n_positive < n_rows"


def fit_machine_models(readings_df: DataFrame, hyperparams: Setting) -> DataFrame:
    """Return one row per machine with its baselines, class counts, ``status`` and fitted model.

    The model columns are null for machines that were skipped.
    """
    layout = Layout.infer(readings_df)
    series_df = staged(
        series_features(select_required_columns(readings_df, layout), layout)
    )
    short_df, long_batches = split_by_length(series_df, MACHINE_KEY)
    models_df = _fit_within_tasks(
        with_group_baselines(short_df, layout.sensors, "equipment_id"), hyperparams
    )
    for batch_df in long_batches:
        features_df = GroupBaselines.fit(
            batch_df, layout.sensors, "equipment_id"
        ).apply(batch_df)
        models_df = models_df.unionByName(_fit_across_tasks(features_df, hyperparams))
    status_expr = (
        f"IF({_HAS_BOTH_CLASSES}, IF(converged, 'fitted', 'unconverged'), 'skipped')"
    )
    return with_columns(models_df, status=status_expr).drop("converged")


def with_machine_model_margins(
    series_df: DataFrame, models_df: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Add ``own_margin`` to rows with rolling features, using a stored table of machine models.

    The margin is null if the machine has no fitted model or has no baseline for the row's
    operating mode.
    """
    fitted_df = models_df.filter("status = 'fitted'")
    param_columns = ("thresholds", "means", "scales", "intercept", "coefs")
    machine_params_df = fitted_df.selectExpr(
        *MACHINE_KEY, "median_sum AS median_sum_of_variables", *param_columns
    )
    preset_medians_df = fitted_df.selectExpr(
        *MACHINE_KEY,
        "inline(preset_medians) AS (preset_1, preset_2, median_sum_of_variables_preset)",
    )
    joined_df = lookup(series_df, preset_medians_df, [*MACHINE_KEY, *PRESETS])
    joined_df = lookup(joined_df, machine_params_df, MACHINE_KEY)
    margin_expr = row_margin(model_input_exprs())
    return with_baseline_features(joined_df, sensors).selectExpr(
        *quote_identifiers(series_df.columns), f"{margin_expr} AS own_margin"
    )


def _aggregate_per_machine(features_df: DataFrame, **extra_aggs: str) -> DataFrame:
    preset_struct = (
        "struct(preset_1, preset_2, median_sum_of_variables_preset AS median_sum)"
    )
    return aggregate(
        features_df,
        MACHINE_KEY,
        thresholds="any_value(thresholds)",
        median_sum="any_value(median_sum_of_variables)",
        preset_medians=f"sort_array(collect_set(IF({HAS_PRESETS}, {preset_struct}, NULL)))",
        n_rows=f"count_if({IS_TRAINABLE})",
        n_positive=f"count_if({IS_TRAINABLE} AND verge_of_failing = 1)",
        **extra_aggs,
    )


def _fit_within_tasks(features_df: DataFrame, hyperparams: Setting) -> DataFrame:
    """Fit models in an Arrow UDF. Each machine's log must be short enough to fit in one row."""
    example_struct = f"struct(verge_of_failing, {', '.join(model_input_exprs())})"
    machines_df = _aggregate_per_machine(
        features_df, log=f"collect_list(IF({IS_TRAINABLE}, {example_struct}, NULL))"
    )
    fit_args = (
        hyperparams.c,
        np.array(hyperparams.class_weights),
        *hyperparams.penalty_weights(),
    )

    @arrow_udf(_MODEL_SCHEMA)
    def fit(logs: pa.Array) -> pa.Array:
        return _fit_logs(logs, *fit_args)

    fitted_df = machines_df.withColumn(
        "model", fit(expr(f"IF({_HAS_BOTH_CLASSES}, log, NULL)"))
    )
    with small_arrow_batches(features_df.sparkSession):
        return staged(fitted_df.selectExpr("* EXCEPT (log, model)", "model.*"))


def _fit_logs(
    logs: pa.ListArray,
    c: float,
    class_weights: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
) -> pa.StructArray:
    """Fit one model per log, returning null for null logs."""
    sizes = logs.value_lengths().drop_null().to_numpy()
    labels, *columns = (column.to_numpy() for column in logs.flatten().flatten())
    features = np.stack(columns)
    means, variances = kernels.group_moments(features, sizes)
    scales = kernels.compute_scales(means, variances)
    x = kernels.build_design_matrix(
        features, means.repeat(sizes, axis=1), scales.repeat(sizes, axis=1)
    )

    def compute_expansion(
        model_indices: np.ndarray, coefs: np.ndarray
    ) -> newton.Expansion:
        mask = np.isin(np.arange(len(sizes)), model_indices).repeat(sizes)
        weights = class_weights[labels[mask]]
        sums = kernels.grouped_loss_sums(
            x[:, mask], labels[mask], weights, sizes[model_indices], coefs
        )
        return newton.Expansion.unpack(sums, len(MODEL_TERMS))

    zeros = np.zeros((len(sizes), len(MODEL_TERMS)))
    max_abs_x = np.maximum.reduceat(np.abs(x), np.cumsum(sizes) - sizes, axis=1).T
    coefs, loss, converged = newton.minimise(
        compute_expansion, zeros + l1, zeros + l2, zeros, max_abs_x
    )
    models = pa.record_batch(
        {
            "means": to_list_array(means.T),
            "scales": to_list_array(scales.T),
            "intercept": coefs[:, 0],
            "coefs": to_list_array(coefs[:, 1:]),
            "objective": c * (loss + newton.penalty(coefs, l1, l2)),
            "converged": converged,
        }
    )
    is_valid = logs.is_valid().to_numpy(zero_copy_only=False)
    return models.to_struct_array().take(
        pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    )


def _fit_across_tasks(features_df: DataFrame, hyperparams: Setting) -> DataFrame:
    """Run distributed training for one batch of machines with long logs."""
    with training_set(
        select_training_rows(features_df, MACHINE_KEY), part="equipment_id"
    ) as data:
        machine_ids = [
            machine_id
            for machine_id in data.parts
            if data.sample([machine_id]).has_both_classes
        ]
        samples = [data.sample([machine_id]) for machine_id in machine_ids]
        fit_results = data.fit(samples, [hyperparams], must_converge=False)
    rows = [
        (
            machine_id,
            sample.scaler.means,
            sample.scaler.scales,
            coefs[0],
            coefs[1:],
            objective,
            converged,
        )
        for machine_id, sample, (coefs,), _, (objective,), (converged,) in zip(
            machine_ids, samples, *fit_results, strict=True
        )
    ]
    models_df = small_table(data.spark, rows, f"equipment_id bigint, {_MODEL_SCHEMA}")
    return _aggregate_per_machine(features_df).join(
        models_df, list(MACHINE_KEY), "left"
    )
