"""Logistic regression models trained on the full fleet history."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import MODEL_FEATURES, MODEL_TERMS
from wearwatch.learning.machine_models import fit_machine_models
from wearwatch.learning.model import fit_model
from wearwatch.learning.training_set import PENALTIES, Setting, training_set
from wearwatch.learning.validation import make_c_grid
from wearwatch.operators.features import fit_matrix
from wearwatch.plans.features import model_matrix
from wearwatch.sources.folders import output_folder
from wearwatch.sources.tables import read_table, small_table, write_table

SPARSE_SETTING = Setting(c=0.01, penalty="l1", weight_0=0.2)
PATH_STEPS = 100


def logistic_fit(spark: SparkSession, data_dir: str, setting: Setting) -> DataFrame:
    """Fit on standardized features and return each term's coefficient and the final objective."""
    model, _, objective = fit_model(
        fit_matrix(read_table(spark, data_dir, "readings")), setting
    )
    rows = [(*term, objective) for term in zip(MODEL_TERMS, model.terms, strict=True)]
    return small_table(spark, rows, "term string, coefficient double, objective double")


def logistic_fit_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model: an L2 penalty, C = 1, and class weights of 0.4 and 0.6."""
    return logistic_fit(spark, data_dir, Setting())


def logistic_fit_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with a strong L1 penalty to see which features keep a nonzero coefficient."""
    return logistic_fit(spark, data_dir, SPARSE_SETTING)


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unweighted L1 and L2 models at 100 regularization strengths in one batch."""
    steps = [
        (step_no, Setting(c, penalty, weight_0=None))
        for penalty in PENALTIES
        for step_no, c in enumerate(make_c_grid(PATH_STEPS))
    ]
    with training_set(model_matrix(spark, data_dir)) as data:
        sample = data.sample().require_both_classes()
        (coefs,), (loss,), (objective,), _ = data.fit(
            [sample], [setting for _, setting in steps]
        )
    rows = [
        (
            s.penalty,
            step_no,
            s.c,
            coefs[i, 0],
            coefs[i, 1:],
            objective[i],
            loss[i] / sample.n_rows,
        )
        for i, (step_no, s) in enumerate(steps)
    ]
    schema = (
        "penalty string, step_no int, c double, intercept double, coefs array<double>, "
        "objective double, mean_log_loss double"
    )
    return small_table(spark, rows, schema)


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the least useful feature to show how many the default model needs.

    Each step fits all candidate subsets in one batch, warm-started from the current model.
    """
    with training_set(model_matrix(spark, data_dir)) as data:
        sample = data.sample().require_both_classes()
        fits = data.fit([sample], [Setting()])
        selected, coefs = list(MODEL_FEATURES), fits.coefs[0, 0]
        rows = [(0, len(selected), None, fits.objective[0, 0])]
        while len(selected) > 1:
            excluded = frozenset(MODEL_FEATURES).difference(selected)
            candidates = [Setting(without=excluded | {feature}) for feature in selected]
            fits = data.fit([sample], candidates, start=coefs)
            best_idx = np.argmin(fits.objective[0])
            dropped, coefs = selected.pop(best_idx), fits.coefs[0, best_idx]
            rows.append(
                (len(rows), len(selected), dropped, fits.objective[0, best_idx])
            )
    schema = "round_no int, n_features int, dropped string, objective double"
    return small_table(spark, rows, schema)


def per_machine_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the default model separately on each machine's readings.

    Models are written to ``machine_models`` with their thresholds, medians and scalers. The status
    is ``skipped`` if a machine lacks either class, or ``unconverged`` if its fit does not converge.
    """
    out_dir = output_folder(spark, out_dir, "per_machine_models")
    models = fit_machine_models(read_table(spark, data_dir, "readings"), Setting())
    return write_table(models, f"{out_dir}/machine_models").selectExpr(
        "equipment_id",
        "n_rows",
        "n_positive",
        "status",
        "intercept",
        "coefs",
        "objective",
    )
