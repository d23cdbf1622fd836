"""Tests that every job expressible in SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, force_large_table_paths, run_sql
from wearwatch.plans import (
    baselines,
    baselines_sql,
    classifiers,
    classifiers_sql,
    corrections,
    corrections_sql,
    daily,
    daily_sql,
    evaluation,
    evaluation_sql,
    failures,
    failures_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    signals,
    signals_sql,
)
from wearwatch.streaming import (
    landing,
    landing_sql,
    series,
    series_sql,
    watches,
    watches_sql,
)

REFERENCE_QUERIES = {
    baselines.sensor_profile: baselines_sql.SENSOR_PROFILE,
    baselines.sensor_thresholds: baselines_sql.SENSOR_THRESHOLDS,
    baselines.preset_quantile_flags: baselines_sql.PRESET_QUANTILE_FLAGS,
    baselines.per_machine_baselines: baselines_sql.PER_MACHINE_BASELINES,
    baselines.past_only_baselines: baselines_sql.PAST_ONLY_BASELINES,
    classifiers.class_score_summary: classifiers_sql.CLASS_SCORE_SUMMARY,
    classifiers.confusion_matrix: classifiers_sql.CONFUSION_MATRIX,
    classifiers.precision_recall_f1: classifiers_sql.PRECISION_RECALL_F1,
    classifiers.probability_histogram: classifiers_sql.PROBABILITY_HISTOGRAM,
    classifiers.roc_curve: classifiers_sql.ROC_CURVE,
    classifiers.roc_auc: classifiers_sql.ROC_AUC,
    classifiers.cutoff_sweep: classifiers_sql.CUTOFF_SWEEP,
    classifiers.calibration_table: classifiers_sql.CALIBRATION_TABLE,
    classifiers.metrics_by_segment: classifiers_sql.METRICS_BY_SEGMENT,
    corrections.readings_merge: corrections_sql.READINGS_MERGE,
    corrections.feature_refresh: corrections_sql.FEATURE_REFRESH,
    daily.daily_scoring: daily_sql.DAILY_SCORING,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    evaluation.model_version_comparison: evaluation_sql.MODEL_VERSION_COMPARISON,
    evaluation.warning_lead: evaluation_sql.WARNING_LEAD,
    evaluation.alarm_episodes: evaluation_sql.ALARM_EPISODES,
    failures.preset_failure_profile: failures_sql.PRESET_FAILURE_PROFILE,
    failures.failure_episodes: failures_sql.FAILURE_EPISODES,
    failures.fleet_reliability: failures_sql.FLEET_RELIABILITY,
    failures.preset_change_risk: failures_sql.PRESET_CHANGE_RISK,
    failures.survival_by_kind: failures_sql.SURVIVAL_BY_KIND,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.feature_table_single_series: features_sql.FEATURE_TABLE_SINGLE_SERIES,
    features.failure_label: features_sql.FAILURE_LABEL,
    features.readings_to_failure: features_sql.READINGS_TO_FAILURE,
    features.sensor_rolling_features: features_sql.SENSOR_ROLLING_FEATURES,
    features.model_matrix: features_sql.MODEL_MATRIX,
    monitoring.sensor_drift: monitoring_sql.SENSOR_DRIFT,
    monitoring.reported_outcome_metrics: monitoring_sql.REPORTED_OUTCOME_METRICS,
    quality.readings_validation: quality_sql.READINGS_VALIDATION,
    quality.sequence_gaps: quality_sql.SEQUENCE_GAPS,
    quality.stuck_sensors: quality_sql.STUCK_SENSORS,
    sampling.standard_scale: sampling_sql.STANDARD_SCALE,
    sampling.stratified_folds: sampling_sql.STRATIFIED_FOLDS,
    scoring.score_new_readings: scoring_sql.SCORE_NEW_READINGS,
    scoring.score_with_batch_medians: scoring_sql.SCORE_WITH_BATCH_MEDIANS,
    scoring.alarm_explanations: scoring_sql.ALARM_EXPLANATIONS,
    scoring.machine_risk_ranking: scoring_sql.MACHINE_RISK_RANKING,
    signals.pre_failure_trend: signals_sql.PRE_FAILURE_TREND,
    signals.flag_combination_risk: signals_sql.FLAG_COMBINATION_RISK,
    signals.feature_correlation: signals_sql.FEATURE_CORRELATION,
    signals.feature_auc_ranking: signals_sql.FEATURE_AUC_RANKING,
    landing.stream_reading_ingest: landing_sql.LANDED_READINGS,
    landing.stream_report_join: landing_sql.REPORTED_CYCLES,
    series.stream_labelled_features: series_sql.LABELLED_FEATURES,
    series.stream_scoring: series_sql.LIVE_PREDICTIONS,
    watches.stream_flag_windows: watches_sql.SITE_WINDOWS,
    watches.stream_overload_sessions: watches_sql.OVERLOAD_SESSIONS,
    watches.stream_daily_metrics: watches_sql.DAILY_METRICS,
}


@pytest.fixture(scope="module", params=["fleet", "awkward_fleet", "empty_fleet"])
def started(request, spark):
    """Run the selected jobs concurrently, yielding the data directory and a future for each job."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    jobs = [case["job"] for case in cases if case["started"] == request.param]

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "awkward_fleet":
            force_large_table_paths(patch)
        yield data_dir, {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(started, job):
    data_dir, futures = started
    assert_same_table(futures[job].result(), run_sql(data_dir, REFERENCE_QUERIES[job]))
