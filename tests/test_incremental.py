"""Tests that incremental jobs match a full rebuild regardless of batching, run order or reruns."""

from datetime import date, timedelta
from unittest.mock import Mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.fleets import (
    START,
    append_rows,
    write_saved_models,
    make_reading,
    make_table,
)
from tests.support import assert_same_table, run_sql, collect_tuples
from wearwatch.columns import CYCLE_KEY, FLEET_SENSORS
from wearwatch.operators.series import surroundings
from wearwatch.plans import corrections, corrections_sql, daily, daily_sql
from wearwatch.session import shuffle_partitions
from wearwatch.sources import tails
from wearwatch.sources.arrivals import new_arrivals
from wearwatch.sources.tables import SERIES_FIELDS
from wearwatch.sources.upserts import UpsertTable
from wearwatch.streaming.series_sql import LABELLED_FEATURES

pytestmark = pytest.mark.usefixtures("thin_slices")


def deliver_corrections_in_two_batches(source_dir: str, target_dir):
    """Append corrections in two batches, yielding the data directory after each and again with no new data.

    Each batch also appends readings, including out-of-order rows, rows that have corrections,
    and duplicates of earlier rows.
    """
    readings, correction_rows = (
        run_sql(source_dir, f"FROM {name}") for name in ("readings", "corrections")
    )
    for rows, batch in [
        (readings[:900], correction_rows[:60]),
        (readings[800:], correction_rows[60:]),
    ]:
        append_rows(target_dir, "readings", rows)
        yield append_rows(target_dir, "corrections", batch)
    yield str(target_dir)


def test_incremental_merge_matches_full_rebuild(spark, awkward_fleet, tmp_path):
    for data_dir in deliver_corrections_in_two_batches(awkward_fleet, tmp_path):
        merged = corrections.readings_merge(spark, data_dir, tmp_path / "out")
        assert_same_table(merged, run_sql(data_dir, corrections_sql.READINGS_MERGE))


def test_feature_refresh_matches_full_rebuild(spark, awkward_fleet, tmp_path):
    table = UpsertTable(
        spark, f"{tmp_path}/out/series_features", SERIES_FIELDS, CYCLE_KEY
    )
    n_changes = []
    for data_dir in deliver_corrections_in_two_batches(awkward_fleet, tmp_path):
        n_changes.append(
            corrections.feature_refresh(spark, data_dir, tmp_path / "out").count()
        )
        merged = run_sql(data_dir, corrections_sql.READINGS_MERGE)
        rebuilt = run_sql(data_dir, LABELLED_FEATURES, readings=merged)
        assert_same_table(table.read().drop("fail"), rebuilt)
    assert [n > 0 for n in n_changes] == [True, True, False]


def make_correction(
    correction_id: int, equipment_id: int, seq: int, level: float, hour: int
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "issued_at": START + timedelta(hours=hour),
    }
    return make_reading(equipment_id, seq, level, withdrawn=False, **metadata)


def test_merge_upserts_only_cycles_with_new_records(spark, tmp_path):
    def run_merge() -> list[tuple]:
        history = corrections.readings_merge(spark, str(tmp_path), tmp_path / "out")
        return collect_tuples(history, "seq", "s1", "origin")

    append_rows(tmp_path, "readings", [make_reading(1, 1), make_reading(1, 2)])
    append_rows(
        tmp_path,
        "corrections",
        [make_correction(seq, 1, seq, 5.0, hour=9) for seq in (1, 2, 3)],
    )
    assert run_merge() == [
        (1, 5.0, "updated"),
        (2, 5.0, "updated"),
        (3, 5.0, "inserted"),
    ]

    # Two late arrivals: a superseded correction, and the original reading for a row a correction inserted.
    append_rows(tmp_path, "corrections", [make_correction(4, 1, 2, 7.0, hour=8)])
    append_rows(tmp_path, "readings", [make_reading(1, 3)])
    assert run_merge() == run_merge() == [(seq, 5.0, "updated") for seq in (1, 2, 3)]
    all_versions = UpsertTable.open(
        spark, f"{tmp_path}/out/history", CYCLE_KEY
    ).every_version()
    assert collect_tuples(all_versions.filter("table_version > 1"), "seq") == [
        (2,),
        (3,),
    ]


def test_feature_refresh_scan_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    def count_scanned_rows(n_machines: int) -> int:
        data_dir = tmp_path / str(n_machines)
        sensor_exprs = (f"DOUBLE(id % 7) AS {name}" for name in FLEET_SENSORS)
        readings = spark.range(n_machines * 100).selectExpr(
            "id DIV 100 AS equipment_id",
            "id % 100 AS seq",
            *sensor_exprs,
            "false AS fail",
        )
        readings.write.parquet(f"{data_dir}/readings.parquet")
        append_rows(data_dir, "corrections", [make_correction(1, 500, 50, 9.0, hour=1)])
        surroundings_spy = Mock(wraps=surroundings)
        monkeypatch.setattr(corrections, "surroundings", surroundings_spy)
        assert corrections.feature_refresh(spark, str(data_dir)).count() == 5

        history = surroundings_spy.call_args.args[0]
        assert len(history.collect()) == 100
        scan = history._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # Parquet skips data in 20,000-row pages, and each file may have one page matching the machine.
    max_scanned_rows = 20_000 * shuffle_partitions(spark)
    assert (
        max(count_scanned_rows(1_000), count_scanned_rows(10_000)) <= max_scanned_rows
    )


@pytest.mark.parametrize(
    "ranges",
    [[(4, 4), (5, 5), (5, 5), (6, 8), (1, 31)], [(7, 7), (10, 11), (4, 5), (1, 31)]],
    ids=["in order", "with gaps filled later"],
)
def test_incremental_daily_scoring_matches_full_rebuild(
    spark, awkward_fleet, tmp_path, ranges
):
    for first_day, last_day in ranges:
        dates = date(2024, 3, first_day), date(2024, 3, last_day)
        table = daily.daily_scoring(spark, awkward_fleet, tmp_path, *dates)
    assert_same_table(table, run_sql(awkward_fleet, daily_sql.DAILY_SCORING))
    reopened = UpsertTable.open(
        spark, f"{tmp_path}/daily_predictions", CYCLE_KEY
    ).read()
    assert_same_table(reopened, table.selectExpr("* EXCEPT (run_date)", "run_date"))
    assert all("/run_date=2024-03-" in file for file in table.inputFiles())


def test_single_date_scoring_ignores_future_data(spark, awkward_fleet):
    run_date = date(2024, 3, 6)
    table = daily.daily_scoring(spark, awkward_fleet, None, run_date, run_date)
    reference_rows = run_sql(awkward_fleet, daily_sql.DAILY_SCORING).filter(
        pc.field("run_date") == run_date
    )
    expected = reference_rows.select([*CYCLE_KEY, "first_prob_pos"])
    assert_same_table(
        table.selectExpr(*CYCLE_KEY, "prob_pos AS first_prob_pos"), expected
    )


def test_daily_scoring_handles_days_split_across_batches(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(tails, "TAIL_ROWS", 12)
    data_dir = write_saved_models(tmp_path)
    append_rows(
        tmp_path, "readings", run_sql(awkward_fleet, "FROM readings WHERE seq % 2 = 0")
    )
    cutoff = "TIMESTAMP '2024-03-07 12:00'"
    for name, predicate in [
        ("new_readings", f"received_at < {cutoff} AND seq % 9 != 0"),
        ("new_readings", f"received_at >= {cutoff}"),
        ("new_readings", "seq % 9 = 0"),
        ("readings", "seq % 2 != 0"),
    ]:
        append_rows(
            tmp_path, name, run_sql(awkward_fleet, f"FROM {name} WHERE {predicate}")
        )
        table = daily.daily_scoring(spark, data_dir, tmp_path / "out")
        assert_same_table(table, run_sql(data_dir, daily_sql.DAILY_SCORING))
    rerun = daily.daily_scoring(spark, data_dir, tmp_path / "out")
    assert sorted(rerun.inputFiles()) == sorted(table.inputFiles())


def test_file_is_reprocessed_only_after_failure_or_overwrite(spark, tmp_path):
    data_dir = tmp_path / "fleet é"
    data_dir.mkdir()

    def count_new_rows() -> int | None:
        with new_arrivals(spark, str(data_dir), "readings", f"{tmp_path}/out") as df:
            return None if df is None else df.count()

    for n_rows in (2, 3):
        table = make_table("readings", [make_reading(1, seq) for seq in range(n_rows)])
        pq.write_table(table, data_dir / "readings.parquet")
        with pytest.raises(OSError), new_arrivals(
            spark, data_dir, "readings", f"{tmp_path}/out"
        ):
            raise OSError("stopped for the test")
        assert [count_new_rows(), count_new_rows()] == [n_rows, None]
