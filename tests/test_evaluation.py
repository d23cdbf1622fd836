"""Tests for evaluation chart data, model comparison, feature ranking and isotonic recalibration."""

import math

import numpy as np
import pytest

from tests.fleets import START, append_rows, write_saved_models, make_edge_case_readings
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    run_sql,
    run_sql_as_pandas,
    collect_tuples,
)
from wearwatch.learning import isotonic
from wearwatch.plans import (
    classifiers_sql,
    evaluation,
    evaluation_sql,
    signals,
    signals_sql,
)
from wearwatch.plans.classifiers import probability_recalibration
from wearwatch.plans.common_sql import SCORED_HISTORY

CHART_QUERIES = {
    "confusion_cells": classifiers_sql.CONFUSION_MATRIX,
    "histograms": classifiers_sql.PROBABILITY_HISTOGRAM,
    "roc_points": classifiers_sql.ROC_CURVE,
}


def test_evaluation_report_writes_chart_data(spark, awkward_fleet, tmp_path):
    evaluation.evaluation_report(spark, awkward_fleet, tmp_path)
    score_log = run_sql(
        awkward_fleet,
        f"""SELECT row_number() OVER () AS score_id, model_version AS scorer, prob_pos,
                   verge_of_failing AS true_class FROM ({SCORED_HISTORY})""",
    )
    for name, sql in CHART_QUERIES.items():
        expected = run_sql(awkward_fleet, sql, score_log=score_log)
        actual = spark.read.parquet(f"{tmp_path}/{name}")
        assert_same_table(actual.toDF(*expected.column_names), expected)


def test_model_version_comparison_handles_many_versions(spark, awkward_fleet, tmp_path):
    replicate_sql = "SELECT m.* REPLACE (model_version + 10 * range AS model_version) FROM {} m, range(40)"
    for name in ("saved_models", "saved_medians"):
        append_rows(tmp_path, name, run_sql(awkward_fleet, replicate_sql.format(name)))
    data_dir = append_rows(
        tmp_path, "readings", run_sql(awkward_fleet, "FROM readings LIMIT 200")
    )
    expected = run_sql(data_dir, evaluation_sql.MODEL_VERSION_COMPARISON)
    assert len(expected) == 120
    assert_same_table(evaluation.model_version_comparison(spark, data_dir), expected)


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("kind", make_edge_case_readings())
def test_model_version_comparison_handles_edge_case_readings(spark, tmp_path, kind):
    append_rows(tmp_path, "readings", make_edge_case_readings()[kind])
    data_dir = write_saved_models(tmp_path)
    expected = run_sql(data_dir, evaluation_sql.MODEL_VERSION_COMPARISON)
    assert_same_table(evaluation.model_version_comparison(spark, data_dir), expected)


@pytest.mark.parametrize("kind", make_edge_case_readings())
def test_feature_auc_ranking_handles_edge_case_readings(spark, tmp_path, kind):
    data_dir = append_rows(tmp_path, "readings", make_edge_case_readings()[kind])
    expected = run_sql(data_dir, signals_sql.FEATURE_AUC_RANKING)
    assert_same_table(signals.feature_auc_ranking(spark, data_dir), expected)


def score_log(data_dir, scores: list[tuple]) -> str:
    rows = [
        {
            "score_id": i,
            "scorer": scorer,
            "scored_at": START,
            "prob_pos": p,
            "true_class": y,
        }
        for i, (scorer, p, y, *_) in enumerate(scores)
    ]
    return append_rows(data_dir, "score_log", rows + rows[1:2])


def test_recalibration_matches_known_values_with_fitted_and_saved_maps(spark, tmp_path):
    cases = [
        ("a", 0.125, 0, 0),
        ("a", 0.25, 1, 1 / 3),
        ("a", 0.5, 0, 1 / 3),
        ("a", 0.5, 0, 1 / 3),
        ("a", 0.75, 1, 1),
        ("a", 0.625, None, 2 / 3),
        ("a", 0.375, -1, 1 / 3),
        ("a", 0.0, None, 0),
        ("a", 1.0, None, 1),
        ("a", math.nan, 1, None),
        ("a", -1.0, 1, None),
        ("A", 0.5, None, None),
    ]
    expected = pytest.approx([case[-1] for case in cases])
    result = probability_recalibration(
        spark, score_log(tmp_path, cases), tmp_path / "out"
    )
    assert [value for *_, value in collect_tuples(result)] == expected
    unlabelled_dir = score_log(
        tmp_path / "later", [(scorer, p, None) for scorer, p, *_ in cases]
    )
    result = probability_recalibration(
        spark, unlabelled_dir, maps_path=f"{tmp_path}/out/calibration_maps"
    )
    assert [value for *_, value in collect_tuples(result)] == expected


def test_recalibration_matches_isotonic_max_min_formula(spark, any_fleet, monkeypatch):
    monkeypatch.setattr(isotonic, "SLICES_PER_MERGE", 4)
    scores = run_sql_as_pandas(
        any_fleet, "SELECT DISTINCT * FROM score_log ORDER BY score_id"
    )
    scores["expected"] = np.nan
    for _, valid in scores[scores.prob_pos.between(0, 1)].groupby("scorer"):
        labels_by_score = (
            valid[valid.true_class.isin([0, 1])].groupby("prob_pos").true_class
        )
        sizes, sums = (
            np.cumsum([0, *counts])
            for counts in (labels_by_score.size(), labels_by_score.sum())
        )
        fitted = np.zeros(len(labels_by_score))
        for start in range(len(fitted)):
            means = (sums[start + 1 :] - sums[start]) / (
                sizes[start + 1 :] - sizes[start]
            )
            fitted[start:] = np.maximum(
                fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        scores.loc[valid.index, "expected"] = np.interp(
            valid.prob_pos, labels_by_score.size().index, fitted
        )
    result = to_sorted_pandas(probability_recalibration(spark, any_fleet), "score_id")
    assert list(result.calibrated_prob) == pytest.approx(
        list(scores.expected), nan_ok=True
    )
