"""Check end-to-end training, saving, loading and scoring against reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import (
    Problem,
    load_fleet_matrix,
    make_class_weights,
    standardize_features,
)
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    run_sql,
    run_sql_as_pandas,
    collect_tuples,
)
from wearwatch.columns import MODEL_TERMS
from wearwatch.learning.store import ModelRegistry, get_current_save_path, load_model
from wearwatch.plans import common_sql, daily, scoring, tasks, training
from wearwatch.plans.features_sql import MODEL_MATRIX, RIG_FEATURES, model_matrix_sql
from wearwatch.plans.scoring_sql import SCORE_NEW_READINGS
from wearwatch.streaming.series import stream_scoring

WORKBOOK_WINDOW = "PARTITION BY workbook_id ORDER BY seq"
SHEET_SERIES_SQL = common_sql.with_rolling_sql(
    common_sql.with_load_sql(
        common_sql.with_label_sql("FROM sheet_rows", WORKBOOK_WINDOW)
    ),
    WORKBOOK_WINDOW,
)


def test_train_job(spark, fleet, tmp_path):
    report = tasks.train_job(spark, fleet, tmp_path).first()
    features_query = common_sql.with_baseline_features_sql(
        common_sql.with_group_baselines_sql(SHEET_SERIES_SQL)
    )
    join_key = "workbook_id, seq"
    matrix = run_sql_as_pandas(
        fleet,
        f"FROM ({model_matrix_sql(features_query, join_key)}) FULL JOIN split USING ({join_key})",
        sheet_rows=spark.read.parquet(f"{tmp_path}/workbook_readings").toArrow(),
        split=spark.read.parquet(f"{tmp_path}/split")[
            "workbook_id", "seq", "is_test"
        ].toArrow(),
    )
    train = matrix[~matrix.is_test]
    test = matrix[matrix.is_test]
    assert (report.train_rows, report.test_rows) == (
        len(train),
        math.ceil(len(matrix) / 5),
    )
    assert np.isclose(report.c, np.logspace(-4, 4, report.cs)).any()

    problem = Problem(report.c, report.penalty, make_class_weights(report.weight_0))
    pred = (
        standardize_features(test, by=train)
        @ problem.solve(standardize_features(train), train.label.to_numpy())
        > 0
    )
    confusion_counts = np.bincount(2 * test.label + pred, minlength=4)
    assert [report.tn, report.fp, report.fn, report.tp] == list(confusion_counts)
    assert report.f1score == pytest.approx(brute_force.f1(test.label.to_numpy(), pred))


def test_each_training_run_registers_new_dev_version(spark, small_fleet, tmp_path):
    first_result = tasks.train_job(spark, small_fleet, tmp_path)
    assert_same_table(tasks.train_job(spark, small_fleet, tmp_path), first_result)
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    report = first_result.first()
    assert (
        registry.version_of("dev")
        == load_model(spark, f"{tmp_path}/model").version
        == 2
    )
    assert registry.load(1).terms == pytest.approx(registry.load(2).terms, abs=1e-4)
    run = registry.runs.read().where("model_version = 2").first()
    assert run.metrics == {
        name: report[name] for name in ("precision", "recall", "f1score")
    }
    param_names = ("cs", "weight_0", "penalty", "c")
    assert run.parameters == {name: str(report[name]) for name in param_names}


def test_score_job(spark, fleet, tmp_path):
    tasks.score_job(spark, fleet, tmp_path)
    scored_df = tasks.score_job(spark, fleet, tmp_path)
    expected = run_sql(
        fleet,
        f"""SELECT * EXCLUDE (model_version, means, scales, coefs, intercept, margin, prob_pos)
            FROM ({common_sql.predicted(common_sql.with_saved_baselines_sql(SHEET_SERIES_SQL))})""",
        sheet_rows=spark.read.parquet(f"{tmp_path}/workbook_readings").toArrow(),
    )
    assert_same_table(scored_df, expected)
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/predictions").drop("prob_pos"), expected
    )


def test_train_then_predict(spark, any_fleet, tmp_path):
    result = to_sorted_pandas(
        tasks.train_then_predict(spark, any_fleet, tmp_path), "seq"
    )
    features = run_sql_as_pandas(any_fleet, f"{RIG_FEATURES} ORDER BY seq")
    features = features.fillna({"sum_of_variables_ma": -1, "sum_of_variables_std": -1})
    is_complete = (
        features[[*brute_force.FEATURES, "verge_of_failing"]].notna().all(axis=1)
    )
    assert list(result.split_name != "unused") == list(is_complete)
    assert sum(result.split_name == "test") == math.ceil(is_complete.sum() / 5)

    (best_params,) = result[["c", "penalty", "weight_0"]].drop_duplicates().itertuples()
    train = features[result.split_name == "train"]
    problem = Problem(
        best_params.c, best_params.penalty, make_class_weights(best_params.weight_0)
    )
    coefs = problem.solve(
        standardize_features(train), train.verge_of_failing.to_numpy(int)
    )
    expected = brute_force.predict_proba(
        standardize_features(features, by=train), coefs
    )
    assert result.prob_pos.to_numpy() == pytest.approx(expected, abs=1e-4, nan_ok=True)

    unlabelled_df = (
        spark.newSession().read.parquet(f"{any_fleet}/rig_log.parquet").drop("fail")
    )
    rescored = to_sorted_pandas(
        tasks.task("predict")(unlabelled_df, (), str(tmp_path)), "seq"
    )
    pd.testing.assert_frame_equal(
        rescored[["prob_pos", "pred"]], result[["prob_pos", "pred"]]
    )


def test_unknown_task_raises():
    with pytest.raises(
        ValueError, match="unknown task 'tune'; choose from train, predict"
    ):
        tasks.task("tune")


def test_model_save_load(spark, any_fleet, tmp_path):
    scored_df = training.model_save_load(spark, any_fleet, tmp_path)
    model = load_model(spark, f"{tmp_path}/model")
    assert model.terms == pytest.approx(
        Problem().solve(*load_fleet_matrix(any_fleet)), abs=1e-4
    )
    batch = run_sql(any_fleet, "FROM new_readings")
    save_path = get_current_save_path(spark, f"{tmp_path}/model")
    expected = run_sql(save_path, SCORE_NEW_READINGS, new_readings=batch)
    assert_same_table(scored_df, expected.drop_columns(["model_version", "margin"]))

    history_df = spark.read.parquet(f"{any_fleet}/readings.parquet")
    labelled_df = model.score(history_df).where(
        "margin IS NOT NULL AND verge_of_failing IS NOT NULL"
    )
    margins = to_sorted_pandas(labelled_df, "equipment_id", "seq").margin.to_numpy()
    assert margins == pytest.approx(load_fleet_matrix(any_fleet)[0] @ model.terms)


def test_retrain_with_reports(spark, any_fleet, tmp_path):
    merged_readings = run_sql(
        any_fleet,
        f"""SELECT n.*, fail
            FROM new_readings n LEFT JOIN ({common_sql.LATEST_REPORTS}) USING (equipment_id, seq)
            UNION ALL BY NAME FROM readings ANTI JOIN new_readings USING (equipment_id, seq)""",
    )
    matrix = run_sql_as_pandas(any_fleet, MODEL_MATRIX, readings=merged_readings)
    expected = Problem().solve(standardize_features(matrix), matrix.label.to_numpy())
    version = run_sql_as_pandas(any_fleet, "FROM saved_models").model_version.max() + 1
    for _ in range(2):
        result = to_sorted_pandas(
            training.retrain_with_reports(spark, any_fleet, tmp_path), "term"
        )
        coefs = result.set_index("term").coefficient[list(MODEL_TERMS)]
        assert coefs.to_numpy() == pytest.approx(expected, abs=1e-4)
        metadata = set(
            zip(result.n_rows, result.n_positive, result.model_version, strict=True)
        )
        assert metadata == {(len(matrix), matrix.label.sum(), version)}
    runs_df = ModelRegistry(spark, f"{tmp_path}/registry").runs.read()
    assert collect_tuples(runs_df, "model_version") == [(version,)]


def test_scoring_reflects_model_promotion_and_rollback(spark, awkward_fleet, tmp_path):
    training.promote_then_score(spark, awkward_fleet, tmp_path)
    result = training.promote_then_score(spark, awkward_fleet, tmp_path)
    phases_df = result.select("phase", "model_version", "stage").distinct()
    assert collect_tuples(phases_df) == [("after", 9, "Dev"), ("before", 5, None)]
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    assert collect_tuples(registry.runs.read(), "model_version") == [
        (2,),
        (3,),
        (5,),
        (8,),
        (9,),
    ]

    original_scores = run_sql(awkward_fleet, SCORE_NEW_READINGS)
    before_df = result.where("phase = 'before'").drop("phase", "stage")
    assert_same_table(before_df, original_scores.drop_columns("margin"))
    after_df = result.where("phase = 'after'").drop("phase", "stage", "model_version")
    assert_same_table(after_df, training.model_save_load(spark, awkward_fleet))

    dev_uri = registry.address("dev")
    for job in (daily.daily_scoring, stream_scoring):
        new_machine_df = job(spark, awkward_fleet, model=dev_uri).where(
            "equipment_id = 4"
        )
        assert_same_table(
            new_machine_df.select(after_df.columns), after_df.where("equipment_id = 4")
        )
    registry.set_alias("dev", 5)
    new_session = spark.newSession()
    assert_same_table(
        scoring.score_new_readings(new_session, awkward_fleet, model=dev_uri),
        original_scores,
    )


def test_train_then_evaluate(spark, fleet, tmp_path):
    result = to_sorted_pandas(
        tasks.train_then_evaluate(spark, fleet, tmp_path), "workbook_id", "seq"
    )
    split = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/split"), "workbook_id", "seq"
    )
    test = result[result.is_test]
    train = split[~split.is_test]
    assert len(test) == math.ceil(len(split) / 5) == len(result) - len(train)
    assert result.loc[~result.is_test, "prob_pos":].isna().all(axis=None)

    (best_params,) = result[["c", "penalty", "weight_0"]].drop_duplicates().itertuples()
    problem = Problem(
        best_params.c, best_params.penalty, make_class_weights(best_params.weight_0)
    )
    coefs = problem.solve(standardize_features(train), train.label.to_numpy())
    y = test.label.to_numpy()
    scores = test.prob_pos.to_numpy()
    expected = brute_force.predict_proba(
        standardize_features(split[split.is_test], by=train), coefs
    )
    assert scores == pytest.approx(expected, abs=1e-4)
    for label, rates in enumerate([test.fpr, test.tpr]):
        assert list(rates) == pytest.approx(
            (scores[y == label] >= scores[:, None]).mean(axis=1)
        )
        density, _ = np.histogram(scores[y == label], bins=25, density=True)
        class_rows = test[y == label]
        assert list(class_rows.density) == pytest.approx(
            density[class_rows.bin_no.astype(int)]
        )

    metrics = ModelRegistry(spark, f"{tmp_path}/registry").run_of(1).metrics
    assert {metrics["auc"]} == set(test.auc)
    assert metrics["auc"] == pytest.approx(brute_force.pairwise_auc(y, scores))
    assert metrics["f1score"] == pytest.approx(brute_force.f1(y, scores > 0.5))
    confusion_df = spark.read.parquet(f"{tmp_path}/evaluation/confusion_cells")
    counts = to_sorted_pandas(confusion_df, "actual", "predicted").n_rows
    assert list(counts) == list(np.bincount(2 * y + test.pred.astype(int), minlength=4))
