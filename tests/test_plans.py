"""Check that physical query plans scale to large, skewed tables."""

import re

import pytest

from tests.fleets import append_rows, make_reading
from tests.support import rows_read_by_stage
from wearwatch.columns import CYCLE_KEY, MACHINE_KEY, Layout
from wearwatch.operators import joins
from wearwatch.operators.joins import lookup, exclude_matching_keys
from wearwatch.operators.series import series_features, surroundings
from wearwatch.plans import (
    baselines,
    classifiers,
    evaluation,
    features,
    sampling,
    scoring,
    signals,
)
from wearwatch.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        return plan

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (.*)", plan)


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize(
    ("table", "series"), [("readings", MACHINE_KEY), ("rig_log", ())]
)
def test_dedup_labels_and_windows_share_one_shuffle_by_slice(
    spark, fleet, plan_of, table, series
):
    source_df = read_table(spark, fleet, table)
    plan = plan_of(series_features(source_df, Layout.infer(source_df, series)))
    (shuffle,) = find_shuffles(plan)
    assert "_slice" in shuffle
    assert plan.count("- Sort ") == 1


def test_labelling_prunes_scan_to_three_columns(spark, fleet, plan_of):
    plan = plan_of(features.failure_label(spark, fleet))
    assert "ReadSchema: struct<equipment_id:bigint,seq:bigint,fail:boolean>" in plan


def test_invalid_score_filter_is_pushed_down(spark, fleet, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(true_class", plan_of(classifiers.roc_auc(spark, fleet))
    )


@pytest.mark.usefixtures("thin_slices")
def test_roc_curve_and_totals_reuse_exchange(spark, fleet, plan_of):
    curve_df = classifiers.roc_curve(spark, fleet)
    curve_df.collect()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(scorer#\d+, _slice", plan_of(curve_df)
    )


@pytest.mark.parametrize("job", [sampling.stratified_folds, sampling.train_test_split])
def test_splits_do_not_shuffle(spark, fleet, plan_of, job):
    assert find_shuffles(plan_of(job(spark, fleet))) == []


def test_risk_ranking_uses_partial_window_group_limit(spark, fleet, plan_of):
    plan = plan_of(scoring.machine_risk_ranking(spark, fleet))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_history_is_filtered_before_shuffle(spark, fleet, plan_of):
    history_df, batch_df = (
        read_table(spark, fleet, name) for name in ("readings", "new_readings")
    )
    context_df = surroundings(history_df, batch_df, MACHINE_KEY, margin=4)
    assert find_shuffles(plan_of(context_df)) == []
    plan = plan_of(exclude_matching_keys(context_df, batch_df, CYCLE_KEY))
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_lookup_uses_salted_join_above_broadcast_row_limit(
    spark, fleet, plan_of, monkeypatch
):
    readings_df, machines_df = (
        read_table(spark, fleet, name) for name in ("readings", "machines")
    )
    assert find_shuffles(plan_of(lookup(readings_df, machines_df, MACHINE_KEY))) == []
    monkeypatch.setattr(joins, "BROADCAST_ROWS", machines_df.count() - 1)
    shuffles = find_shuffles(plan_of(lookup(readings_df, machines_df, MACHINE_KEY)))
    assert ["_salt" in shuffle for shuffle in shuffles] == [True, True]


def test_lookup_does_not_broadcast_above_byte_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = spark.range(9).selectExpr("id", "id AS seq")
    for length, n_shuffles in [(100, 0), (9_000, 2)]:
        lookup_df = spark.range(3).selectExpr(
            "id", f"array(repeat('x', {length})) AS notes"
        )
        assert len(find_shuffles(plan_of(lookup(df, lookup_df, ["id"])))) == n_shuffles


def test_version_scoring_codegen_stays_below_jit_limit(
    spark, fleet, capsys, monkeypatch
):
    original_staged = evaluation.staged

    def explain_and_stage(df):
        df.explain("codegen")
        return original_staged(df)

    monkeypatch.setattr(evaluation, "staged", explain_and_stage)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        evaluation.model_version_comparison(spark, fleet)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, method_sizes)) < 7_000


def test_version_margins_are_scanned_only_for_counting_and_ranking(spark, fleet):
    n_readings = read_table(spark, fleet, "readings").count()
    rows_read = rows_read_by_stage(
        spark, lambda: evaluation.model_version_comparison(spark, fleet)
    )
    assert sum(n_rows > n_readings for n_rows in rows_read) == 2
    assert rows_read.count(read_table(spark, fleet, "saved_models").count()) == 2


def test_features_are_scanned_once_for_boundaries_and_once_for_ranking(
    spark, fleet, monkeypatch
):
    features_df = signals._fleet_features(spark, fleet)
    monkeypatch.setattr(signals, "_fleet_features", lambda *_: features_df)
    rows_read = rows_read_by_stage(
        spark, lambda: signals.feature_auc_ranking(spark, fleet)
    )
    assert rows_read.count(features_df.count()) == 2


def test_partition_size_stays_bounded_with_many_machines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wearwatch.operators.series.SHORT_ROWS_PER_TASK", 100)
    rows = [
        make_reading(machine, seq, level=seq)
        for machine in range(400)
        for seq in range(5)
    ]
    result = baselines.per_machine_baselines(
        spark, append_rows(tmp_path, "readings", rows)
    )
    sizes = (
        result.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(n for _, n in sizes) == 2_000 and max(n for _, n in sizes) <= 200
