"""Tests that approximate and randomized results stay within their error bounds."""

import math
from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pytest

from tests import brute_force
from tests.fleets import append_rows, make_reading
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    run_sql,
    run_sql_as_pandas,
    collect_tuples,
)
from wearwatch.plans import classifiers, classifiers_sql, sampling, sketches
from wearwatch.plans.common_sql import READINGS, RIG_LOG, RIG_SENSORS
from wearwatch.plans.features_sql import MODEL_MATRIX
from wearwatch.sources.upserts import UpsertTable


def assert_rank_within_error(
    values, estimate: float, quantile: float, relative_error: float
) -> None:
    values = values.dropna()
    if values.empty:
        assert math.isnan(estimate)
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_approx_sensor_thresholds(spark, any_fleet):
    rig_log = run_sql_as_pandas(any_fleet, RIG_LOG)
    result = to_sorted_pandas(
        sketches.approx_sensor_thresholds(spark, any_fleet), "sensor"
    )
    assert list(result.sensor) == sorted(RIG_SENSORS)
    for row in result.itertuples():
        values = rig_log[row.sensor]
        assert (row.n_values, row.n_flagged) == (
            values.count(),
            (values >= row.threshold).sum(),
        )
        assert_rank_within_error(values, row.threshold, 0.85, 0.001)


def test_approx_preset_medians(spark, any_fleet):
    readings = run_sql_as_pandas(any_fleet, READINGS)
    groups = [group for _, group in readings.groupby(["preset_1", "preset_2"])] + [
        readings
    ]
    result = to_sorted_pandas(
        sketches.approx_preset_medians(spark, any_fleet), "preset_1", "preset_2"
    )
    for row, group in zip(result.itertuples(), groups, strict=True):
        assert row.n_readings == len(group)
        assert_rank_within_error(group.sum_of_variables, row.median_sum, 0.5, 0.001)


def test_approx_trailing_thresholds(spark, any_fleet):
    readings = run_sql_as_pandas(
        any_fleet, f"SELECT *, ts::DATE AS day FROM ({READINGS}) WHERE ts NOTNULL"
    )
    result = to_sorted_pandas(
        sketches.approx_trailing_thresholds(spark, any_fleet), "day", "sensor"
    )
    assert list(result.day) == sorted(list(set(readings.day)) * 6)
    for day, rows in result.groupby("day"):
        window_readings = readings[readings.day.between(day - timedelta(days=27), day)]
        for row in rows.itertuples():
            assert row.n_values == window_readings[row.sensor].count()
            assert_rank_within_error(
                window_readings[row.sensor], row.threshold, 0.85, 0.005
            )


def test_trailing_thresholds_refresh_without_historical_readings(
    spark, awkward_fleet, tmp_path
):
    for batch_id, date_filter in enumerate(
        ["< DATE '2024-02-20'", "> DATE '2024-02-18'"]
    ):
        readings = run_sql(
            awkward_fleet, f"FROM readings WHERE received_at {date_filter}"
        )
        data_dir = append_rows(tmp_path / str(batch_id), "readings", readings)
        refreshed = sketches.approx_trailing_thresholds(
            spark, data_dir, tmp_path / "out"
        )
    assert_same_table(
        refreshed, sketches.approx_trailing_thresholds(spark, awkward_fleet)
    )


def test_trailing_thresholds_include_late_arriving_rows(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    def append_and_refresh(predicate: str):
        rows = run_sql(awkward_fleet, f"FROM readings WHERE {predicate}")
        data_dir = append_rows(tmp_path, "readings", rows)
        return sketches.approx_trailing_thresholds(spark, data_dir, tmp_path / "out")

    append_and_refresh("seq % 3 = 0")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            UpsertTable, "write", Mock(side_effect=OSError("stopped for the test"))
        )
        append_and_refresh("seq % 2 = 0")
    assert_same_table(
        append_and_refresh("true"),
        sketches.approx_trailing_thresholds(spark, awkward_fleet),
    )


def test_trailing_threshold_is_null_for_all_nan_sensor(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, "readings", [make_reading(1, 0, level=2.5, s1=math.nan)]
    )
    result = sketches.approx_trailing_thresholds(spark, data_dir).where(
        "sensor <= 's2'"
    )
    assert collect_tuples(result, "n_values", "threshold") == [(0, None), (1, 2.5)]


def test_approx_roc_curve(spark, any_fleet):
    scores = run_sql_as_pandas(any_fleet, classifiers_sql.VALID_SCORES)
    exact = run_sql_as_pandas(
        any_fleet, f"FROM ({classifiers_sql.ROC_CURVE}) ORDER BY scorer, point_no"
    )
    result = to_sorted_pandas(
        classifiers.approx_roc_curve(spark, any_fleet), "scorer", "point_no"
    )
    assert set(result.scorer) == set(exact.scorer)
    for scorer, curve in result.groupby("scorer"):
        scorer_rows = scores[scores.scorer == scorer]
        exact_curve = exact[exact.scorer == scorer]
        assert list(curve.point_no) == list(range(len(curve))) and len(curve) <= 1_001
        thresholds = curve.threshold.fillna(np.inf).to_numpy()
        assert thresholds[0] == np.inf and (np.diff(thresholds) < 0).all()
        for label, rates in enumerate([curve.fpr, curve.tpr]):
            values = scorer_rows.prob_pos[scorer_rows.true_class == label].to_numpy()
            assert list(rates) == pytest.approx(
                (values >= thresholds[:, None]).mean(axis=1)
            )
        assert list(curve.auc) == pytest.approx(
            [np.trapezoid(curve.tpr, curve.fpr)] * len(curve)
        )
        assert curve.auc.iloc[0] == pytest.approx(
            np.trapezoid(exact_curve.tpr, exact_curve.fpr), abs=0.003
        )
        pairwise_diffs = (
            exact_curve[["fpr", "tpr"]].to_numpy()[:, None]
            - curve[["fpr", "tpr"]].to_numpy()
        )
        assert np.abs(pairwise_diffs).max(axis=2).min(axis=1).max() < 0.003


def test_bootstrap_interval_matches_row_resampling(spark, any_fleet):
    scores = run_sql_as_pandas(
        any_fleet, f"{classifiers_sql.VALID_SCORES} ORDER BY score_id"
    )
    result = classifiers.bootstrap_f1_interval(spark, any_fleet)
    assert_same_table(result, classifiers.bootstrap_f1_interval(spark, any_fleet))
    rng = np.random.default_rng(0)
    for row in to_sorted_pandas(result, "scorer").itertuples():
        y, pred = (
            scores[scores.scorer == row.scorer][["true_class", "pred"]].to_numpy().T
        )
        bootstrap_scores = [
            brute_force.f1(y[i], pred[i])
            for i in rng.integers(len(y), size=(2_000, len(y)))
        ]
        bounds = np.quantile(bootstrap_scores, [0.01, 0.045, 0.955, 0.99])
        assert (row.n_rows, row.f1score) == (
            len(y),
            pytest.approx(brute_force.f1(y, pred)),
        )
        assert (
            bounds[0] <= row.f1_low <= bounds[1]
            and bounds[2] <= row.f1_high <= bounds[3]
        )


def test_train_test_split_is_exact_uniform_and_deterministic(
    spark, any_fleet, tmp_path
):
    split = sampling.train_test_split(spark, any_fleet)
    rows = to_sorted_pandas(split, "equipment_id", "seq")
    matrix = run_sql_as_pandas(any_fleet, f"{MODEL_MATRIX} ORDER BY equipment_id, seq")
    assert rows.drop(columns="is_test").equals(matrix[["equipment_id", "seq", "label"]])
    assert rows.is_test.sum() == math.ceil(len(rows) / 5)
    for key in (rows.label, rows.equipment_id, rows.seq // 100):
        groups = rows.is_test.groupby(key)
        assert (abs(groups.mean() - 0.2) <= 2 / np.sqrt(groups.size())).all()

    readings = spark.read.parquet(f"{any_fleet}/readings.parquet")
    readings.repartition(7).write.parquet(f"{tmp_path}/readings.parquet")
    assert_same_table(sampling.train_test_split(spark, str(tmp_path)), split)
