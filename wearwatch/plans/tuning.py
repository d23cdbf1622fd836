"""Cross-validated tuning of class weights, penalty and regularization strength on fleet data."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY
from wearwatch.functions.metrics import METRIC_COLUMNS
from wearwatch.learning.model import FailureModel
from wearwatch.learning.search import (
    CLASS_0_WEIGHTS,
    NestedSearch,
    search_coarse_to_fine,
)
from wearwatch.learning.store import save_model
from wearwatch.learning.training_set import Setting, training_set
from wearwatch.learning.validation import (
    cross_validate,
    fold_splits,
    mean_accuracy,
    make_c_grid,
)
from wearwatch.operators.features import fit_matrix
from wearwatch.operators.splits import with_folds, with_nested_folds
from wearwatch.plans.features import model_matrix
from wearwatch.sources.folders import output_folder
from wearwatch.sources.tables import read_table, small_table

CV_STEPS = 10


def class_weight_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between false negatives and false positives for each class weight.

    Metrics are computed on the pooled out-of-fold predictions of all six folds.
    """
    param_grid = [Setting(weight_0=weight) for weight in CLASS_0_WEIGHTS]
    with training_set(
        with_folds(model_matrix(spark, data_dir), CYCLE_KEY), part="fold"
    ) as dataset:
        full_sample = dataset.sample()
        pooled_counts = cross_validate(dataset, fold_splits(dataset), param_grid).sum(
            axis=0
        )
    class_sizes = (full_sample.n_rows - full_sample.n_positive, full_sample.n_positive)
    rows = [
        (params.weight_0, np.dot(params.class_weights, class_sizes), *counts)
        for params, counts in zip(param_grid, pooled_counts, strict=True)
    ]
    schema = "weight_0 double, total_weight double, tn bigint, fp bigint, fn bigint, tp bigint"
    return small_table(spark, rows, schema).selectExpr(
        "weight_0", "total_weight", *METRIC_COLUMNS
    )


def regularization_cv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the L2 strength by six-fold accuracy and save the refitted model to ``model``.

    Ties are broken by the smallest C, which gives the simplest model.
    """
    out_dir = output_folder(spark, out_dir, "regularization_cv")
    matrix = fit_matrix(read_table(spark, data_dir, "readings"))
    param_grid = [Setting(c, weight_0=None) for c in make_c_grid(CV_STEPS)]
    with training_set(with_folds(matrix.rows, CYCLE_KEY), part="fold") as dataset:
        full_sample = dataset.sample().require_both_classes()
        splits = fold_splits(dataset)
        # Fit every C on the full dataset along with the folds, so the refit needs no extra pass.
        coefs = dataset.fit(
            [full_sample, *(split.train for split in splits)], param_grid
        ).coefs
        accuracy = mean_accuracy(
            dataset.confusion([split.test for split in splits], coefs[1:])
        )
    best_idx = int(np.argmax(accuracy))
    model = FailureModel.of(matrix.baselines, full_sample.scaler, coefs[0, best_idx])
    save_model(model, f"{out_dir}/model")
    rows = [
        (i, params.c, accuracy[i], i == best_idx) for i, params in enumerate(param_grid)
    ]
    return small_table(
        spark, rows, "step_no int, c double, mean_accuracy double, is_best boolean"
    )


def grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all 24 candidates by nested cross-validated F1 and save the best to ``model``.

    Each candidate's selected C and F1 per outer fold are checkpointed to ``search``. Rerunning an
    interrupted job with the same ``out_dir`` computes only the missing folds.
    """
    out_dir = output_folder(spark, out_dir, "grid_search")
    matrix = fit_matrix(read_table(spark, data_dir, "readings"))
    with training_set(
        with_nested_folds(matrix.rows, CYCLE_KEY), part="folds"
    ) as dataset:
        result = NestedSearch(dataset, f"{out_dir}/search").run()
    save_model(
        FailureModel.of(matrix.baselines, result.scaler, result.coefs),
        f"{out_dir}/model",
    )
    return result.ranking


def approx_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a near-optimal class weight, penalty and C from a subset of the 800 combinations."""
    with training_set(
        with_folds(model_matrix(spark, data_dir), CYCLE_KEY), part="fold"
    ) as dataset:
        params, mean_f1 = search_coarse_to_fine(dataset)
    return small_table(
        spark,
        [(dataset.sample().n_rows, params.weight_0, params.penalty, params.c, mean_f1)],
        "n_rows bigint, weight_0 double, penalty string, c double, mean_f1 double",
    )
