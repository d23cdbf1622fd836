"""Tests for retraining triggers and champion/challenger promotion."""

import math

import pytest

from tests import brute_force
from tests.fleets import append_rows
from tests.support import run_sql, run_sql_as_pandas
from wearwatch.learning.store import ModelRegistry, get_current_save_path
from wearwatch.plans.monitoring import RetrainingPolicy, drift_triggered_retraining
from wearwatch.plans.monitoring_sql import REPORTED_SCORES

TABLES = ("readings", "new_readings", "fail_reports", "saved_models", "saved_medians")


def write_modified_copy(source_dir: str, target_dir, **query_overrides: str) -> str:
    for name in TABLES:
        append_rows(
            target_dir,
            name,
            run_sql(source_dir, query_overrides.get(name, f"FROM {name}")),
        )
    return str(target_dir)


def holdout_f1(data_dir: str, start, **model_tables) -> float:
    rows = run_sql_as_pandas(
        data_dir,
        f"""SELECT verge_of_failing, coalesce(pred, 0) FROM ({REPORTED_SCORES})
            WHERE verge_of_failing IS NOT NULL AND received_at >= DATE '{start}'""",
        **model_tables,
    )
    return brute_force.f1(*rows.to_numpy().T)


def test_reports_healthy_when_new_readings_match_history(spark, small_fleet, tmp_path):
    data_dir = write_modified_copy(
        small_fleet,
        tmp_path,
        new_readings="SELECT * EXCLUDE (fail, remark)"
        " REPLACE (TIMESTAMP '2024-03-01' AS received_at) FROM readings",
        fail_reports="SELECT row_number() OVER () AS report_id, equipment_id, seq,"
        " received_at AS reported_at, fail FROM readings",
    )
    outcome = drift_triggered_retraining(spark, data_dir).first()
    assert outcome.decision == "healthy"
    assert (outcome.reasons, outcome.challenger_version) == (None, None)
    assert (outcome.psi, outcome.recent_f1) == (0, outcome.history_f1)


def test_stale_model_is_replaced_only_once(spark, fleet, tmp_path):
    data_dir = write_modified_copy(
        fleet,
        tmp_path,
        new_readings="SELECT * REPLACE (s1 + 15 AS s1) FROM new_readings",
        saved_models="SELECT * REPLACE (intercept + 4 AS intercept) FROM saved_models",
    )
    outcome = drift_triggered_retraining(spark, data_dir, tmp_path / "out").first()
    assert (outcome.decision, outcome.drifted_sensor) == ("promoted", "s1")
    assert outcome.champion_f1 == pytest.approx(
        holdout_f1(data_dir, outcome.holdout_start)
    )
    versions_dir = f"{tmp_path}/out/registry/failure_model/versions"
    challenger_dir = get_current_save_path(
        spark, f"{versions_dir}/{outcome.challenger_version}"
    )
    challenger_tables = {
        name: run_sql(challenger_dir, f"FROM {name}") for name in TABLES[3:]
    }
    expected = holdout_f1(data_dir, outcome.holdout_start, **challenger_tables)
    assert outcome.challenger_f1 == pytest.approx(expected)

    rerun = drift_triggered_retraining(spark, data_dir, tmp_path / "out").first()
    assert rerun.model_version == outcome.challenger_version
    assert rerun.decision != "promoted"
    assert ModelRegistry(spark, f"{tmp_path}/out/registry").runs.read().count() == 1


def test_challenger_below_min_f1_gain_is_not_promoted(spark, small_fleet, tmp_path):
    policy = RetrainingPolicy(max_psi=math.inf, max_f1_drop=-1, min_f1_gain=1)
    outcome = drift_triggered_retraining(spark, small_fleet, tmp_path, policy).first()
    assert (outcome.decision, outcome.reasons) == ("kept", "quality")
    assert ModelRegistry(spark, f"{tmp_path}/registry").version_of("champion") is None


def test_retraining_waits_for_failure_reports(spark, small_fleet, tmp_path):
    data_dir = write_modified_copy(
        small_fleet, tmp_path, fail_reports="FROM fail_reports LIMIT 0"
    )
    policy = RetrainingPolicy(max_psi=0)
    outcome = drift_triggered_retraining(spark, data_dir, policy=policy).first()
    assert (outcome.decision, outcome.reasons) == ("awaiting_reports", "drift")
