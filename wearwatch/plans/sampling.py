"""Train/test splits, cross-validation folds and feature scaling for the fleet's model matrix."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, MACHINE_KEY, MODEL_FEATURES
from wearwatch.learning.scaling import Scaler
from wearwatch.operators.frames import with_columns
from wearwatch.operators.splits import (
    with_folds,
    with_chronological_split,
    with_random_split,
)
from wearwatch.plans.features import model_matrix
from wearwatch.sources.scratch import staged


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the model matrix to the test set."""
    split = with_random_split(model_matrix(spark, data_dir), CYCLE_KEY)
    return split.selectExpr(*CYCLE_KEY, "label", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model matrix into six folds, stratified by label.

    Rows stay in machine and cycle order, so overlapping windows mostly fall in the same fold.
    """
    return with_folds(model_matrix(spark, data_dir), CYCLE_KEY).selectExpr(
        *CYCLE_KEY, "label", "fold"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each machine's latest 20% and standardize all rows using training set statistics."""
    split = staged(with_chronological_split(model_matrix(spark, data_dir), MACHINE_KEY))
    scaler = Scaler.fit(split.filter("NOT is_test"))
    null_features = dict.fromkeys(MODEL_FEATURES, "DOUBLE(NULL)")
    scaled = scaler.apply(split) if scaler else with_columns(split, **null_features)
    return scaled.selectExpr(*CYCLE_KEY, "is_test", *MODEL_FEATURES)
