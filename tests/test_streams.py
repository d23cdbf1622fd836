"""Check that streams match batch results despite arrival order, batch boundaries and restarts."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.fleets import append_rows, write_saved_models, make_reading
from tests.spreadsheets import make_valid_workbook, make_upload_row
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    rows_read_by_stage,
    run_sql,
    run_sql_as_pandas,
    collect_tuples,
)
from wearwatch.columns import CYCLE_KEY, MODEL_TERMS
from wearwatch.learning.online import MIN_PRECISION
from wearwatch.learning.store import load_model
from wearwatch.plans.features_sql import model_matrix_sql
from wearwatch.plans.monitoring_sql import REPORTED_SCORES
from wearwatch.sources import tails
from wearwatch.sources.upserts import UpsertTable
from wearwatch.streaming import (
    landing,
    landing_sql,
    series,
    series_sql,
    watches,
    watches_sql,
)
from wearwatch.streaming.feeds import Pace
from wearwatch.streaming.model_update import stream_model_update

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)
SOURCE_TABLES = ("readings", "new_readings", "fail_reports", "score_log")
FINAL_TABLE_QUERIES = {
    landing.stream_reading_ingest: landing_sql.LANDED_READINGS,
    landing.stream_report_join: landing_sql.REPORTED_CYCLES,
    series.stream_labelled_features: series_sql.LABELLED_FEATURES,
    series.stream_scoring: series_sql.LIVE_PREDICTIONS,
    watches.stream_flag_windows: watches_sql.SITE_WINDOWS,
    watches.stream_overload_sessions: watches_sql.OVERLOAD_SESSIONS,
    watches.stream_daily_metrics: watches_sql.DAILY_METRICS,
}


def run_with_restarts(job, spark, source_dir: str, work_dir, monkeypatch):
    """Run the job on four random input batches, injecting failures before and after writes."""
    data_dir = write_saved_models(work_dir / "data")
    append_rows(work_dir / "data", "machines", run_sql(source_dir, "FROM machines"))
    monkeypatch.setattr(tails, "TAIL_ROWS", 12)
    original_write = UpsertTable.write

    def fail_before_write(*args, **kwargs):
        raise OSError("stopped for the test")

    def fail_after_write(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped for the test")

    def fail_after_non_tail_write(table, *args, **kwargs):
        (original_write if table.folder.endswith("tails") else fail_after_write)(
            table, *args, **kwargs
        )

    batches = [(0, 0.5, fail_after_non_tail_write), (0.5, 0.8, fail_before_write)]
    batches += [(0.8, 0.99, original_write), (0.99, 1, fail_after_write)]
    for start, end, writer in batches:
        for name in SOURCE_TABLES:
            rows = run_sql(source_dir, f"FROM {name}")
            rows = rows.take(np.random.default_rng(5).permutation(len(rows)))
            append_rows(
                work_dir / "data",
                name,
                rows[int(start * len(rows)) : int(end * len(rows))],
            )
        monkeypatch.setattr(UpsertTable, "write", writer)
        try:
            job(spark, data_dir, work_dir / "out", ONE_FILE_PER_BATCH)
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error)
    monkeypatch.setattr(UpsertTable, "write", original_write)
    return job(spark, data_dir, work_dir / "out", ONE_FILE_PER_BATCH)


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("job", FINAL_TABLE_QUERIES, ids=lambda job: job.__name__)
def test_matches_batch_with_restarts_and_late_data(
    spark, awkward_fleet, tmp_path, monkeypatch, job
):
    result = run_with_restarts(job, spark, awkward_fleet, tmp_path, monkeypatch)
    assert_same_table(result, run_sql(awkward_fleet, FINAL_TABLE_QUERIES[job]))


def test_upsert_keeps_latest_valid_upload_per_path(spark, tmp_path):
    def ingest(*uploads: dict) -> list[tuple]:
        data_dir = append_rows(tmp_path / "data", "workbooks", uploads)
        result = landing.stream_workbook_upsert(spark, data_dir, tmp_path / "out")
        return collect_tuples(result, "file_path", "workbook_id", "seq", "s1")

    initial_uploads = [
        make_upload_row(n, path, make_valid_workbook(1.5, 2.5))
        for n, path in enumerate("abcdd", start=10)
    ]
    assert len(ingest(*initial_uploads)) == 8
    shorter = make_upload_row(20, "a", make_valid_workbook(7.5))
    header_only = make_upload_row(21, "b", make_valid_workbook())
    corrupt = make_upload_row(22, "c", b"made up for the test")
    stale = make_upload_row(1, "d", make_valid_workbook(9.5))
    expected = [("a", 20, 0, 7.5), ("c", 12, 0, 1.5), ("c", 12, 1, 2.5)]
    expected += [("d", 14, 0, 1.5), ("d", 14, 1, 2.5)]
    assert ingest(shorter, header_only, corrupt, stale) == expected
    assert ingest(make_upload_row(15, "b", make_valid_workbook(3.5))) == expected
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_workbooks/changes")
    assert collect_tuples(rejected_df, "workbook_id", "status") == [(22, "unreadable")]
    assert ingest(make_upload_row(23, "d", make_valid_workbook())) == expected[:3]
    rows_table = UpsertTable.open(
        spark, f"{tmp_path}/out/workbook_rows", ["workbook_id", "seq"]
    )
    assert rows_table.every_row().count() == 3


def ingest_workbooks(spark, work_dir, *uploads: dict):
    data_dir = append_rows(work_dir / "data", "workbooks", uploads)
    return landing.stream_workbook_upsert(spark, data_dir, work_dir / "out")


def test_new_upload_does_not_scan_existing_rows(spark, tmp_path):
    ingest_workbooks(
        spark,
        tmp_path,
        make_upload_row(1, "a", make_valid_workbook(*[1.5] * 1_200)),
        make_upload_row(2, "b", make_valid_workbook(2.5)),
    )
    new_upload = make_upload_row(3, "b", make_valid_workbook(3.5))
    assert (
        0
        < sum(
            rows_read_by_stage(
                spark, lambda: ingest_workbooks(spark, tmp_path, new_upload).limit(0)
            )
        )
        < 100
    )


def test_periodic_compaction_removes_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "COMPACT_AFTER", 1)
    ingest_workbooks(
        spark,
        tmp_path,
        make_upload_row(1, "a", make_valid_workbook(1.5, 1.5)),
        make_upload_row(2, "b", make_valid_workbook(2.5)),
    )
    result = ingest_workbooks(
        spark, tmp_path, make_upload_row(3, "b", make_valid_workbook(3.5))
    )
    assert collect_tuples(result, "file_path", "s1") == [
        ("a", 1.5),
        ("a", 1.5),
        ("b", 3.5),
    ]
    rows_table = UpsertTable.open(
        spark, f"{tmp_path}/out/workbook_rows", ["workbook_id", "seq"]
    )
    workbooks_table = UpsertTable.open(
        spark, f"{tmp_path}/out/current_workbooks", ["file_path"]
    )
    assert collect_tuples(rows_table.every_row(), "workbook_id") == [(1,), (1,), (3,)]
    assert collect_tuples(workbooks_table.every_row(), "workbook_id", "n_rows") == [
        (1, 2),
        (3, 1),
    ]


def test_handles_duplicate_ids_null_paths_and_missing_content(spark, tmp_path):
    duplicates = [
        make_upload_row(1, "a", make_valid_workbook(1.5)),
        make_upload_row(2, "b", None),
    ] * 2
    same_id = [
        make_upload_row(3, "c", make_valid_workbook(3.5)),
        make_upload_row(3, "d", b""),
    ]
    null_path = make_upload_row(4, None, make_valid_workbook(4.5))
    header_only = make_upload_row(5, "e", make_valid_workbook())
    result = ingest_workbooks(
        spark, tmp_path, *duplicates, *same_id, null_path, header_only
    )
    expected = [(None, 4.5), ("a", 1.5), ("a", 1.5), ("c", 3.5), ("d", 3.5)]
    assert collect_tuples(result, "file_path", "s1") == expected
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_workbooks/changes")
    assert collect_tuples(rejected_df, "workbook_id", "file_path") == [
        (2, "b"),
        (3, "d"),
    ]


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, awkward_fleet, tmp_path
):
    landing.stream_reading_ingest(spark, awkward_fleet, tmp_path)
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rows_near_series_end_do_not_trigger_history_scan(spark, tmp_path):
    def ingest(cycles) -> None:
        rows = [
            make_reading(machine, seq, level=seq % 7)
            for machine in (1, 2)
            for seq in cycles
        ]
        data_dir = append_rows(tmp_path, "readings", rows)
        series.stream_labelled_features(spark, data_dir, tmp_path / "out")

    ingest(seq for seq in range(3_000) if seq != 2_970)
    files = (tmp_path / "out/series_features/changes").rglob("*.parquet")
    history_backup = {file: file.read_bytes() for file in files}
    for file in history_backup:
        file.write_bytes(b"unreadable for the test")
    ingest([2_970, *range(3_000, 3_010)])
    for file, content in history_backup.items():
        file.write_bytes(content)
    features_df = series.stream_labelled_features(
        spark, str(tmp_path), tmp_path / "out"
    )
    assert_same_table(features_df, run_sql(tmp_path, series_sql.LABELLED_FEATURES))


def posterior_gradient(
    model, examples, coefs: np.ndarray, weights, precision: float
) -> np.ndarray:
    """Return the mean gradient of log loss plus a Gaussian prior centred on the saved model."""
    scaled = (
        examples[brute_force.FEATURES].to_numpy() - model.scaler.means
    ) / model.scaler.scales
    x = np.column_stack([np.ones(len(scaled)), scaled])
    y = examples.label.to_numpy(int)
    residuals = np.take(weights, y) * (brute_force.predict_proba(x, coefs) - y)
    return (x.T @ residuals + precision * (coefs - model.terms)) / len(x)


def test_single_batch_update_reaches_exact_optimum(spark, fleet, tmp_path):
    result = to_sorted_pandas(
        stream_model_update(spark, fleet, tmp_path), "term"
    ).set_index("term")
    saved = load_model(spark, fleet)
    updated = load_model(spark, f"{tmp_path}/model")
    examples = run_sql_as_pandas(fleet, model_matrix_sql(REPORTED_SCORES)).dropna()
    assert tuple(result.saved_coefficient[list(MODEL_TERMS)]) == saved.terms
    assert tuple(result.coefficient[list(MODEL_TERMS)]) == updated.terms
    assert set(result.n_rows) == {len(examples)}
    assert (result.log_loss_after < result.log_loss_before).all()
    fit = run_sql_as_pandas(
        fleet, f"FROM saved_fits WHERE model_version = {saved.version}"
    ).iloc[0]
    weights = brute_force.make_class_weights(fit.weight_0)
    weighted_counts = np.multiply(
        weights, [fit.n_rows - fit.n_positive, fit.n_positive]
    )
    precision = weighted_counts.prod() / weighted_counts.sum()
    gradient = posterior_gradient(
        saved, examples, np.array(updated.terms), weights, precision
    )
    assert gradient == pytest.approx(0, abs=1e-6)


def test_incremental_updates_approximate_full_fit(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    result = run_with_restarts(
        stream_model_update, spark, awkward_fleet, tmp_path, monkeypatch
    )
    expected = run_sql(awkward_fleet, model_matrix_sql(REPORTED_SCORES)).drop_null()
    examples = UpsertTable.open(spark, f"{tmp_path}/out/examples", CYCLE_KEY).read()
    assert_same_table(examples.select(expected.column_names), expected)
    examples, totals = expected.to_pandas(), result.first()
    assert (totals.n_rows, totals.n_positive) == (len(examples), examples.label.sum())

    update_log = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/out/updates/changes"), "batch_no"
    )
    assert len(update_log) == 4 and update_log.n_taken_back.sum() > len(examples) / 2
    stream_model_update(spark, awkward_fleet, tmp_path / "once")
    saved, full_fit, updated = (
        load_model(spark, model_dir)
        for model_dir in (
            awkward_fleet,
            f"{tmp_path}/once/model",
            f"{tmp_path}/out/model",
        )
    )
    standard_errors = np.sqrt(
        np.diag(np.linalg.inv(np.stack(update_log.precision.iloc[-1])))
    )
    assert (
        np.abs(np.subtract(updated.terms, full_fit.terms)) < standard_errors / 4
    ).all()
    grad_norm_before, grad_norm_after = (
        np.abs(
            posterior_gradient(
                saved, examples, np.array(m.terms), (1, 1), MIN_PRECISION
            )
        ).max()
        for m in (saved, updated)
    )
    assert grad_norm_after < grad_norm_before / 20
