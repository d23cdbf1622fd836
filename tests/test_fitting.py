"""Tests that distributed fits reach the same optimum as a reference solver on the collected rows."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import FEATURES, Problem, load_fleet_matrix, standardize_features
from tests.fleets import append_rows, make_reading
from tests.support import to_sorted_pandas, run_sql, run_sql_as_pandas
from wearwatch.columns import CYCLE_KEY, MODEL_TERMS
from wearwatch.learning import passes
from wearwatch.learning.training_set import Setting, training_set
from wearwatch.plans import fitting, scoring, training
from wearwatch.plans.common_sql import (
    SCORED_BATCH,
    SERIES,
    with_baseline_features_sql,
    with_group_baselines_sql,
)
from wearwatch.plans.features import model_matrix
from wearwatch.plans.features_sql import model_matrix_sql


def extract_coefs_and_objective(result) -> tuple[np.ndarray, float]:
    rows = to_sorted_pandas(result, "term").set_index("term")
    (objective,) = set(rows.objective)
    return rows.coefficient[list(MODEL_TERMS)].to_numpy(), objective


def test_l2_fit(spark, any_fleet):
    x, y = load_fleet_matrix(any_fleet)
    coefs, objective = extract_coefs_and_objective(
        fitting.logistic_fit_l2(spark, any_fleet)
    )
    assert coefs == pytest.approx(Problem().solve(x, y), abs=1e-4)
    assert objective == pytest.approx(Problem().objective(x, y, coefs), rel=1e-7)


def test_l1_fit(spark, any_fleet):
    x, y = load_fleet_matrix(any_fleet)
    problem = Problem(0.01, "l1", (0.2, 0.8))
    coefs, objective = extract_coefs_and_objective(
        fitting.logistic_fit_l1(spark, any_fleet)
    )
    assert problem.violation(x, y, coefs) < 1e-5
    assert objective == pytest.approx(problem.objective(x, y, coefs), rel=1e-7)
    assert objective == pytest.approx(
        problem.objective(x, y, problem.solve(x, y)), rel=1e-6
    )


def test_fit_with_spark_side_aggregation_matches_reference(spark, fleet, monkeypatch):
    monkeypatch.setattr(passes, "FETCHED_NUMBERS", 0)
    coefs, _ = extract_coefs_and_objective(fitting.logistic_fit_l2(spark, fleet))
    assert coefs == pytest.approx(Problem().solve(*load_fleet_matrix(fleet)), abs=1e-4)


def test_fit_succeeds_after_cache_is_cleared(spark, small_fleet):
    with training_set(model_matrix(spark, small_fleet)) as data:
        spark.catalog.clearCache()
        coefs = data.fit([data.sample()], [Setting()]).coefs[0, 0]
    assert coefs == pytest.approx(
        Problem().solve(*load_fleet_matrix(small_fleet)), abs=1e-4
    )


@pytest.mark.parametrize("job", [fitting.logistic_fit_l2, fitting.logistic_fit_l1])
def test_fit_rejects_single_class_labels(spark, tmp_path, job):
    data_dir = append_rows(
        tmp_path, "readings", [make_reading(1, seq, level=seq) for seq in range(9)]
    )
    with pytest.raises(ValueError, match="exactly two classes"):
        job(spark, data_dir)


def test_fit_rejects_multiclass_labels(spark, small_fleet, tmp_path):
    readings = spark.read.parquet(f"{small_fleet}/readings.parquet")
    multiclass_readings = readings.selectExpr("* EXCEPT (fail)", "INT(seq % 3) AS fail")
    multiclass_readings.write.parquet(f"{tmp_path}/readings.parquet")
    with pytest.raises(ValueError, match="exactly two classes"):
        fitting.logistic_fit_l2(spark, str(tmp_path))


def test_constant_features_have_zero_coefficients(spark, tmp_path):
    rows = [make_reading(1, seq, level=0.1, fail=seq in (4, 9)) for seq in range(12)]
    coefs, _ = extract_coefs_and_objective(
        fitting.logistic_fit_l2(spark, append_rows(tmp_path, "readings", rows))
    )
    assert coefs[[1, 3, 4, 6, 7]] == pytest.approx(0, abs=1e-9)


def test_regularization_path(spark, any_fleet):
    x, y = load_fleet_matrix(any_fleet)
    path = to_sorted_pandas(
        fitting.regularization_path(spark, any_fleet), "penalty", "step_no"
    )
    assert path.c.to_numpy() == pytest.approx(np.tile(np.logspace(-4, 4, 100), 2))
    for row in path.itertuples():
        problem = Problem(row.c, row.penalty, (1, 1))
        coefs = np.r_[row.intercept, row.coefs]
        assert problem.violation(x, y, coefs) < 1e-5
        assert row.objective == pytest.approx(problem.objective(x, y, coefs), rel=1e-7)
        assert row.mean_log_loss == pytest.approx(
            brute_force.log_loss(y, x @ coefs), rel=1e-7
        )


def test_backward_feature_elimination(spark, any_fleet):
    x, y = load_fleet_matrix(any_fleet)

    def compute_objective(features: set[str]) -> float:
        x_subset = x[:, [0, *(1 + FEATURES.index(name) for name in features)]]
        return Problem().objective(x_subset, y, Problem().solve(x_subset, y))

    steps = to_sorted_pandas(
        fitting.backward_feature_elimination(spark, any_fleet), "round_no"
    )
    assert list(steps.n_features) == [7, 6, 5, 4, 3, 2, 1]
    remaining_features = set(FEATURES)
    for step in steps.itertuples():
        if step.round_no:
            best_objective = min(
                compute_objective(remaining_features - {name})
                for name in remaining_features
            )
            remaining_features.remove(step.dropped)
            assert compute_objective(remaining_features) == pytest.approx(
                best_objective, rel=1e-6
            )
        assert step.objective == pytest.approx(
            compute_objective(remaining_features), rel=1e-6
        )


@pytest.mark.usefixtures("thin_slices")
def test_per_machine_models(spark, any_fleet, tmp_path):
    machine_features_sql = with_baseline_features_sql(
        with_group_baselines_sql(SERIES, group="equipment_id")
    )
    matrix = run_sql_as_pandas(any_fleet, model_matrix_sql(machine_features_sql))
    models = to_sorted_pandas(
        fitting.per_machine_models(spark, any_fleet, tmp_path), "equipment_id"
    )
    assert set(models.status) == {"fitted", "skipped"}
    for model in models.itertuples():
        rows = matrix[matrix.equipment_id == model.equipment_id]
        y = rows.label.to_numpy()
        assert (model.n_rows, model.n_positive) == (len(y), y.sum())
        if len(set(y)) < 2:
            assert (model.status, model.coefs) == ("skipped", None)
            continue
        expected_coefs = Problem().solve(standardize_features(rows), y)
        assert np.r_[model.intercept, model.coefs] == pytest.approx(
            expected_coefs, abs=1e-4
        )
        assert model.objective == pytest.approx(
            Problem().objective(standardize_features(rows), y, expected_coefs)
        )

    saved = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/machine_models"), "equipment_id"
    )
    expected = run_sql_as_pandas(
        any_fleet,
        f"""SELECT equipment_id, max(median_sum_of_variables) AS median_sum,
                   count(DISTINCT (preset_1, preset_2))
                       FILTER (median_sum_of_variables_preset IS NOT NULL) AS n_modes
            FROM ({machine_features_sql}) GROUP BY ALL ORDER BY ALL""",
    )
    assert list(saved.equipment_id) == list(expected.equipment_id)
    assert list(saved.median_sum) == pytest.approx(list(expected.median_sum))
    assert list(saved.preset_medians.map(len)) == list(expected.n_modes)


def test_scoring_uses_machine_model_only_with_enough_positives(
    spark, any_fleet, tmp_path
):
    models = to_sorted_pandas(
        fitting.per_machine_models(spark, any_fleet, tmp_path), "n_positive"
    )
    scored = scoring.score_with_machine_models(
        spark, any_fleet, f"{tmp_path}/machine_models"
    )
    result = to_sorted_pandas(scored, *CYCLE_KEY).set_index(list(CYCLE_KEY))
    fleet_scores = (
        run_sql_as_pandas(any_fleet, SCORED_BATCH)
        .set_index(list(CYCLE_KEY))
        .loc[result.index]
    )
    is_fallback = result.model != "machine"
    pd.testing.assert_series_equal(
        result.prob_pos[is_fallback], fleet_scores.prob_pos[is_fallback]
    )
    eligible_ids = models.equipment_id[
        models.n_positive >= scoring.MIN_MACHINE_MODEL_POSITIVES
    ]
    assert set(result[~is_fallback].reset_index().equipment_id) <= set(eligible_ids)

    for name in ("readings", "new_readings"):
        machine_rows = run_sql(
            any_fleet, f"FROM {name} WHERE equipment_id = {eligible_ids.iloc[-1]}"
        )
        machine_dir = append_rows(tmp_path / "alone", name, machine_rows)
    expected = (
        to_sorted_pandas(training.model_save_load(spark, machine_dir), *CYCLE_KEY)
        .set_index(list(CYCLE_KEY))
        .dropna()
    )
    assert set(result.model[expected.index]) == {"machine"}
    assert list(result.prob_pos[expected.index]) == pytest.approx(
        list(expected.prob_pos), abs=1e-5
    )
