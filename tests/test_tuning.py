"""Check cross-validation and hyperparameter searches against independently fitted models."""

from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import Problem, load_fleet_matrix, make_class_weights
from tests.fleets import append_rows, make_reading
from tests.support import assert_same_table, to_sorted_pandas, collect_tuples
from wearwatch.learning.search import NestedSearch
from wearwatch.learning.store import load_model
from wearwatch.plans import tuning

WEIGHTS = (0.2, 0.4, 0.6, 0.8)


def test_class_weight_tradeoff(spark, any_fleet):
    x, y = load_fleet_matrix(any_fleet)
    result = to_sorted_pandas(
        tuning.class_weight_tradeoff(spark, any_fleet), "weight_0"
    )
    assert tuple(result.weight_0) == WEIGHTS
    for row in result.itertuples():
        problem = Problem(weights=make_class_weights(row.weight_0))
        pred = brute_force.cross_val_probabilities(problem, x, y) > 0.5
        assert row.total_weight == pytest.approx(np.take(problem.weights, y).sum())
        assert row.precision == pytest.approx(y[pred].mean())
        assert row.recall == pytest.approx(pred[y == 1].mean())
        assert row.f1score == pytest.approx(brute_force.f1(y, pred))


def test_regularization_cv(spark, any_fleet, tmp_path):
    x, y = load_fleet_matrix(any_fleet)
    result = to_sorted_pandas(
        tuning.regularization_cv(spark, any_fleet, tmp_path), "step_no"
    )
    problems = [Problem(c, weights=(1, 1)) for c in np.logspace(-4, 4, 10)]
    expected = [
        brute_force.mean_cv_score(brute_force.accuracy, p, x, y) for p in problems
    ]
    assert list(result.mean_accuracy) == pytest.approx(expected)
    best_index = result.mean_accuracy.idxmax()
    assert list(result.step_no[result.is_best]) == [best_index]
    saved = load_model(spark, f"{tmp_path}/model")
    assert saved.terms == pytest.approx(problems[best_index].solve(x, y), abs=1e-4)


def test_grid_search(spark, small_fleet, tmp_path):
    x, y = load_fleet_matrix(small_fleet)
    result = to_sorted_pandas(
        tuning.grid_search(spark, small_fleet, tmp_path), "candidate_no"
    )
    candidates = list(product((1, 10, 100), WEIGHTS, ("l1", "l2")))
    assert (
        list(zip(result.cs, result.weight_0, result.penalty, strict=True)) == candidates
    )
    fold_results = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/search/changes"), "outer_fold"
    )
    for index in (0, 1, 8, 9, 12, 15, 19):
        best_cs, scores = zip(
            *brute_force.nested_cv_results(*candidates[index], x, y), strict=True
        )
        assert tuple(
            fold_results.c[fold_results.candidate_no == index]
        ) == pytest.approx(best_cs)
        assert result.mean_f1[index] == pytest.approx(np.mean(scores))

    ranked = result.sort_values(["mean_f1", "candidate_no"], ascending=[False, True])
    assert list(ranked.rank_no) == list(range(1, 25))
    cs, weight_0, penalty = candidates[ranked.candidate_no.iloc[0]]
    problems = [
        Problem(c, penalty, make_class_weights(weight_0))
        for c in np.logspace(-4, 4, cs)
    ]
    accuracy = [
        brute_force.mean_cv_score(brute_force.accuracy, p, x, y) for p in problems
    ]
    best_problem = problems[np.argmax(np.around(accuracy, 12))]
    assert (
        best_problem.violation(
            x, y, np.array(load_model(spark, f"{tmp_path}/model").terms)
        )
        < 1e-5
    )


def test_grid_search_resumes_without_repeating_folds(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    uninterrupted_df = tuning.grid_search(spark, awkward_fleet)
    original_evaluate = NestedSearch.evaluate
    call_log = []

    def evaluate_and_interrupt_once(search, outer_folds, start):
        if call_log and "stop" not in call_log:
            call_log.append("stop")
            raise KeyboardInterrupt
        call_log.extend(outer_folds)
        return original_evaluate(search, outer_folds, start)

    monkeypatch.setattr(NestedSearch, "evaluate", evaluate_and_interrupt_once)
    with pytest.raises(KeyboardInterrupt):
        tuning.grid_search(spark, awkward_fleet, tmp_path)
    for _ in range(2):
        assert_same_table(
            tuning.grid_search(spark, awkward_fleet, tmp_path), uninterrupted_df
        )
    assert [fold for fold in call_log if fold != "stop"] == [0, 1, 2, 3, 4, 5]
    fold_results = spark.read.parquet(f"{tmp_path}/search/changes")
    assert collect_tuples(fold_results, "candidate_no", "outer_fold") == list(
        product(range(24), range(6))
    )


def test_grid_search_with_fewer_failures_than_folds(spark, tmp_path):
    rows = [
        make_reading(1, seq, level=9 if seq == 13 else seq % 4, fail=seq == 13)
        for seq in range(14)
    ]
    data_dir = append_rows(tmp_path, "readings", rows)
    result = to_sorted_pandas(tuning.grid_search(spark, data_dir), "candidate_no")
    expected = brute_force.nested_cv_f1(10, 0.2, "l2", *load_fleet_matrix(data_dir))
    assert result.mean_f1[9] == pytest.approx(expected)


def test_approx_grid_search_is_near_optimal(spark, small_fleet):
    x, y = load_fleet_matrix(small_fleet)

    def compute_cv_f1(c: float, penalty: str, weight_0: float) -> float:
        problem = Problem(c, penalty, make_class_weights(weight_0))
        return brute_force.mean_cv_score(brute_force.f1, problem, x, y)

    selected = tuning.approx_grid_search(spark, small_fleet).first()
    assert selected.n_rows == len(y)
    exact_f1 = compute_cv_f1(selected.c, selected.penalty, selected.weight_0)
    assert selected.mean_f1 == pytest.approx(exact_f1, abs=2e-3)
    param_grid = product(np.logspace(-4, 4, 100), ("l1", "l2"), WEIGHTS)
    assert (
        selected.mean_f1 >= max(compute_cv_f1(*params) for params in param_grid) - 0.005
    )
