"""Tests on small inputs with hand-computed expected results."""

import math

import pytest

from tests.fleets import START, append_rows, make_reading
from tests.support import collect_tuples
from wearwatch.columns import Layout, columns_matching
from wearwatch.learning import newton
from wearwatch.operators import series
from wearwatch.operators.features import as_feature_table, fit_features, fit_matrix
from wearwatch.operators.splits import with_folds, with_random_split
from wearwatch.plans import classifiers, failures, features, fitting, quality, signals
from wearwatch.sources.tables import small_table

LOG_SCHEMA = "seq bigint, preset_1 double, preset_2 int, s1 double, `oil.temp` float, fail boolean"
LOG_ROWS = [
    (0, 1.0, 1, 1.0, 3.0, False),
    (1, 1.0, 1, 2.0, 6.0, False),
    (2, 1.0, 2, 5.0, 7.0, True),
    (3, 1.0, 2, 6.0, math.nan, False),
    (4, math.nan, 2, None, None, False),
    (5, 1.0, 1, 9.0, 7.0, True),
]
EXPECTED_FEATURES = {
    "verge_of_failing": [0, 1, 1, 0, 1, 1],
    "sum_of_variables": [4, 8, 12, 6, 0, 16],
    "diff_sum_of_variables": [None, 4, 4, -6, -6, 16],
    "diff_acum_sum_of_variables": [None, None, 8, 2, -4, 8],
    "sum_of_variables_ma": [None, 6, 8, 7.5, 6.5, 8.5],
    "sum_of_variables_std": [None, 2.828427, 4, 3.055050, 6, 8.082904],
    "median_sum_of_variables": [7] * 6,
    "diff_median_sum_of_variables": [-3, 1, 5, -1, -7, 9],
    "median_sum_of_variables_preset": [8, 8, 9, 9, None, 8],
    "diff_median_sum_of_variables_preset": [-4, 0, 3, -3, None, 8],
    "max_value_among_feat": [3, 6, 7, 6, None, 9],
    "std_equip_features": [1, 2, 1, 0, None, 1],
    "flag_s1": [False, False, False, False, False, True],
    "flag_oil.temp": [False, False, True, False, False, True],
    "n_equip_feats_abv_85_pct": [0, 0, 1, 0, 0, 2],
}


def test_computes_features_for_one_short_series(spark):
    log_df = small_table(spark, LOG_ROWS[::-1], LOG_SCHEMA).selectExpr(
        "*", "true AS flag_s1_checked"
    )
    layout = Layout.infer(log_df, series=())
    derived, baselines = fit_features(log_df, layout)
    actual = (
        as_feature_table(derived, layout, ["seq"]).orderBy("seq").toArrow().to_pydict()
    )
    assert layout.sensors == ("s1", "oil.temp")
    assert baselines.thresholds == pytest.approx((7.2, 7.0))
    assert list(actual) == ["seq", *EXPECTED_FEATURES]
    for name, expected in EXPECTED_FEATURES.items():
        assert actual[name] == pytest.approx(expected, abs=1e-6), name


def test_builds_feature_matrix_for_single_sensor(spark):
    log_df = small_table(spark, LOG_ROWS[:4], LOG_SCHEMA).drop("oil.temp")
    matrix = collect_tuples(fit_matrix(log_df, series=()).rows)
    assert [row[0] for row in matrix] == [0, 1, 2]
    assert matrix[0] == (0, 1.0, -1.0, 0.0, 1.0, -1.0, -0.5, -2.5, 0)


def test_features_support_many_sensor_columns(spark):
    sensor_exprs = (f"DOUBLE(id + {i}) AS probe_{i}" for i in range(120))
    log_df = spark.range(21).selectExpr(
        "id seq", "1 preset_1", "1 preset_2", "0 fail", *sensor_exprs
    )
    layout = Layout.infer(log_df, series=())
    features_df = as_feature_table(fit_features(log_df, layout)[0], layout, ["seq"])
    assert collect_tuples(
        features_df,
        "sum_of_variables",
        "std_equip_features",
        "n_equip_feats_abv_85_pct",
    ) == [
        (
            120 * (seq + 59.5),
            pytest.approx(math.sqrt((120**2 - 1) / 12)),
            120 * (seq >= 17),
        )
        for seq in range(21)
    ]


def test_column_matching_is_case_sensitive(spark):
    df = spark.range(1).selectExpr("1 AS FLAG_a", "2 AS b_FLAG", "3 AS flag_c")
    assert columns_matching(df, "FLAG") == ["FLAG_a", "b_FLAG"]


def test_layout_inference_rejects_missing_columns(spark):
    log_df = small_table(spark, LOG_ROWS, LOG_SCHEMA)
    with pytest.raises(ValueError, match="missing: equipment_id, preset_2, fail"):
        Layout.infer(log_df.drop("preset_2", "fail"))
    with pytest.raises(ValueError, match="no float or double column"):
        Layout.infer(log_df.drop("s1", "oil.temp"), series=())


def test_validation_rejects_wrong_column_types(spark, small_fleet, tmp_path):
    readings = spark.read.parquet(f"{small_fleet}/readings.parquet")
    wrong_type_df = readings.selectExpr("* EXCEPT (s2)", "STRING(s2) AS s2")
    wrong_type_df.write.parquet(f"{tmp_path}/readings.parquet")
    with pytest.raises(ValueError, match="s2 is string, not double"):
        quality.readings_validation(spark, str(tmp_path))


def test_validation_writes_deduplicated_readings_with_verdicts(spark, tmp_path):
    rows = [make_reading(1, 0, s1=math.nan)] * 2 + [
        make_reading(1, 1, preset_2=None),
        make_reading(1, 2, level=math.nan, preset_1=None),
    ]
    quality.readings_validation(
        spark, append_rows(tmp_path, "readings", rows), tmp_path / "out"
    )
    output_df = spark.read.parquet(f"{tmp_path}/out/checked_readings")
    assert collect_tuples(output_df, "seq", "s1", "n_copies", "verdict", "reasons") == [
        (0, None, 2, "valid", None),
        (1, 1.0, 1, "quarantined", "no_preset"),
        (2, None, 1, "quarantined", "no_preset,no_sensors"),
    ]


def test_constant_values_have_exactly_zero_stddev(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, "readings", [make_reading(1, seq, 1e8 + 0.1) for seq in range(5)]
    )
    features_df = features.feature_table(spark, data_dir).filter("seq > 0")
    assert set(
        collect_tuples(features_df, "sum_of_variables_std", "std_equip_features")
    ) == {(0.0, 0.0)}


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (15, 3), (16, 4), (35, 7)]
)
def test_random_split_holds_out_20_percent_without_float_error(spark, n_rows, n_test):
    assert (
        with_random_split(spark.range(n_rows), ["id"]).filter("is_test").count()
        == n_test
    )


def test_minority_class_is_assigned_only_to_first_folds(spark):
    df = spark.range(11).selectExpr("id", "INT(id >= 8) AS label")
    folds = [fold for _, fold in collect_tuples(with_folds(df, ["id"]), "id", "fold")]
    assert folds == [0, 0, 1, 1, 2, 3, 4, 5, 0, 1, 2]


def test_classification_metrics_for_eight_scores(spark, tmp_path):
    scores = [
        (1, 0.9),
        (1, 0.7),
        (1, 0.5),
        (1, 0.2),
        (0, 0.7),
        (0, 0.4),
        (0, 0.3),
        (0, 0.1),
    ]
    score_rows = [
        {
            "score_id": i,
            "scorer": "a",
            "scored_at": START,
            "true_class": y,
            "prob_pos": p,
        }
        for i, (y, p) in enumerate(scores)
    ]
    data_dir = append_rows(tmp_path, "score_log", score_rows + score_rows[:1])
    cells = collect_tuples(
        classifiers.confusion_matrix(spark, data_dir), "actual", "predicted", "n_rows"
    )
    assert cells == [(0, 0, 3), (0, 1, 1), (1, 0, 2), (1, 1, 2)]
    assert collect_tuples(classifiers.precision_recall_f1(spark, data_dir)) == [
        ("a", 8, 2 / 3, 1 / 2, 4 / 7, 1 / 4)
    ]
    assert collect_tuples(classifiers.roc_auc(spark, data_dir)) == [
        ("a", 4, 4, 0.71875)
    ]
    assert collect_tuples(classifiers.roc_curve(spark, data_dir).drop("scorer")) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 0.25),
        (2, 0.7, 0.25, 0.5),
        (3, 0.5, 0.25, 0.75),
        (4, 0.3, 0.75, 0.75),
        (5, 0.2, 0.75, 1),
        (6, 0.1, 1, 1),
    ]


def write_failure_log(data_dir, *patterns: str) -> str:
    """Write readings from one pattern per machine: ``.`` is healthy, ``X`` failing, ``?`` unknown."""
    states = {".": False, "X": True, "?": None}
    rows = [
        make_reading(equipment_id, seq, fail=states[symbol])
        for equipment_id, pattern in enumerate(patterns)
        for seq, symbol in enumerate(pattern)
    ]
    return append_rows(data_dir, "readings", rows + rows[:2])


def test_stuck_sensor_requires_consecutive_equal_readings(spark, tmp_path):
    values = [5, 5, 5, 6, 6, math.nan, 6, 7, 7, 7, 7]
    rows = [make_reading(1, 2 * i, level=i, s2=value) for i, value in enumerate(values)]
    data_dir = append_rows(
        tmp_path, "readings", [*rows, rows[3], make_reading(2, 21, s2=7)]
    )
    assert collect_tuples(quality.stuck_sensors(spark, data_dir, min_readings=3)) == [
        (1, "s2", 5.0, 0, 4, 3),
        (1, "s2", 7.0, 14, 20, 4),
    ]


def test_censored_runs_count_as_at_risk_but_not_as_failures(spark, tmp_path):
    data_dir = write_failure_log(tmp_path, ".X..XX...", "..?....X")
    append_rows(
        tmp_path, "machines", [{"equipment_id": i, "kind": "pump"} for i in (0, 1)]
    )
    curve = failures.survival_by_kind(spark, data_dir)
    assert collect_tuples(
        curve, "n_readings", "n_at_risk", "n_failed", "n_censored", "survival"
    ) == [
        (1, 5, 1, 0, pytest.approx(4 / 5)),
        (2, 4, 1, 1, pytest.approx(3 / 5)),
        (3, 2, 0, 1, pytest.approx(3 / 5)),
        (4, 1, 1, 0, 0),
    ]


def test_unknown_state_ends_failure_episode(spark, tmp_path):
    episodes = failures.failure_episodes(
        spark, write_failure_log(tmp_path, "XX?X.", ".XXX")
    )
    assert collect_tuples(
        episodes, "equipment_id", "first_seq", "last_seq", "n_readings"
    ) == [
        (0, 0, 1, 2),
        (0, 3, 3, 1),
        (1, 1, 3, 3),
    ]


@pytest.mark.usefixtures("thin_slices")
def test_long_lookahead_horizon_spans_slices(spark, tmp_path):
    data_dir = write_failure_log(tmp_path, "." * 300 + "X" + "." * 250)
    labels = collect_tuples(
        features.readings_to_failure(spark, data_dir, 200), "seq", "fails_within_200"
    )
    assert [label for _, label in labels] == [0] * 100 + [1] * 201 + [0] * 50 + [
        None
    ] * 200
    trend = collect_tuples(
        signals.pre_failure_trend(spark, data_dir, 200), "steps_before", "n_readings"
    )
    assert trend == [*((steps, 1) for steps in range(201)), (201, 350)]


def test_constant_feature_has_null_correlation(spark, fleet, tmp_path):
    readings = spark.read.parquet(f"{fleet}/readings.parquet")
    saturated_df = readings.selectExpr("* EXCEPT (s1)", "99999900.1D AS s1")
    saturated_df.write.parquet(f"{tmp_path}/readings.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for a, b, _, correlation in signals.feature_correlation(
        session, str(tmp_path)
    ).collect():
        assert (correlation is None) == ("max_value_among_feat" in (a, b))


def test_unconverged_model_is_not_reported_as_fitted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    monkeypatch.setattr(series, "SHORT_ROWS", 10)
    data_dir = write_failure_log(tmp_path, "......X..", "." * 20 + "X", "...")
    statuses = collect_tuples(
        fitting.per_machine_models(spark, data_dir), "equipment_id", "status"
    )
    assert statuses == [(0, "unconverged"), (1, "unconverged"), (2, "skipped")]
    with pytest.raises(ArithmeticError, match="did not converge"):
        fitting.logistic_fit_l2(spark, data_dir)
