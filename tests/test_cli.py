"""Tests for running jobs and tasks by name from the CLI."""

import pytest

from tests.spreadsheets import make_formatted_cell, make_workbook
from tests.support import assert_same_table, run_sql, collect_tuples
from wearwatch import cli
from wearwatch.learning.store import load_model
from wearwatch.plans.common_sql import READINGS, SCORED_BATCH


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert {
        "train",
        "predict",
        "roc_auc",
        "stream_scoring",
        *cli.discover_jobs(),
    } <= set(help_tokens)


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["polish", "somewhere"])
    assert exc_info.value.code == 2
    assert "invalid choice: 'polish'" in capsys.readouterr().err


def test_job_accepts_command_line_options(spark, small_fleet, tmp_path):
    date_args = ["--first-date", "2024-03-01", "--last-date", "2024-03-01"]
    output_args = ["--out-dir", f"{tmp_path}/out", "--result", f"{tmp_path}/result"]
    cli.main(["daily_scoring", small_fleet, *date_args, *output_args])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert collect_tuples(result.selectExpr("STRING(run_date)").distinct()) == [
        ("2024-03-01",)
    ]


def test_train_and_predict_on_workbook_with_custom_sensor_names(
    spark, small_fleet, tmp_path
):
    readings = run_sql(
        small_fleet,
        f"""SELECT seq, preset_1, preset_2, s1, s2, s3, fail FROM ({READINGS})
            ORDER BY equipment_id, seq""",
    )
    headers = [
        "Cycle",
        "Preset_1",
        "Preset_2",
        "Temp. (°C)",
        "Pressure",
        "Shake X",
        "Fail",
    ]
    path = tmp_path / "pump.xlsx"
    rows = [["Clock", *headers]]
    for hour, row in enumerate(readings.to_pylist()):
        rows.append([make_formatted_cell(45_000 + hour / 24, 14), *row.values()])
    path.write_bytes(make_workbook(rows))
    for task in ("train", "predict"):
        cli.main([task, str(path), f"{tmp_path}/out"])

    assert load_model(spark, f"{tmp_path}/out/model").sensors == tuple(headers[3:6])
    predictions = spark.read.parquet(f"{tmp_path}/out/predictions")
    assert collect_tuples(predictions, "seq", "Cycle") == list(
        enumerate(readings["seq"].to_pylist())
    )
    recall = (
        predictions.filter("verge_of_failing = 1").selectExpr("avg(pred)").first()[0]
    )
    fpr = predictions.filter("verge_of_failing = 0").selectExpr("avg(pred)").first()[0]
    assert recall > 5 * fpr

    cli.main(["evaluate", str(path), f"{tmp_path}/out"])
    report = spark.read.parquet(f"{tmp_path}/out/evaluation/report").first()
    assert (report.recall, report.fpr) == pytest.approx((recall, fpr))

    expected = collect_tuples(predictions, "seq", "prob_pos")
    path.write_bytes(make_workbook([row[:-1] for row in rows]))
    alias = f"{tmp_path}/out/registry/failure_model@dev"
    cli.main(["predict", str(path), f"{tmp_path}/new", "--model-dir", alias])
    assert (
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/new/predictions"), "seq", "prob_pos"
        )
        == expected
    )


def test_predict_accepts_parquet_input_and_custom_model_dir(
    spark, small_fleet, tmp_path
):
    input_path = f"{small_fleet}/new_readings.parquet"
    cli.main(["predict", input_path, str(tmp_path), "--model-dir", small_fleet])
    expected = run_sql(
        small_fleet, f"SELECT equipment_id, seq, prob_pos FROM ({SCORED_BATCH})"
    )
    predictions = spark.read.parquet(f"{tmp_path}/predictions")
    assert_same_table(predictions.select(expected.column_names), expected)
