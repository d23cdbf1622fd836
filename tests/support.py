"""Test helpers to lower size thresholds, count input rows, query DuckDB and compare tables."""

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import joins, quantiles, series, slices
from wearwatch.plans import evaluation, signals
from wearwatch.sources import scratch


def force_small_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force even short series to be partitioned into many slices."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 24)
    monkeypatch.setattr(slices, "MARKS_PER_SLICE", 10)
    monkeypatch.setattr(evaluation, "PLANNING_SHARE", 0.5)
    monkeypatch.setattr(signals, "PLANNING_SHARE", 0.5)


def force_large_table_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-table code paths: slicing, salted joins, staging and extra passes."""
    force_small_slices(monkeypatch)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "NAMED_KEYS", 2)
    monkeypatch.setattr(series, "SHORT_ROWS", 48)
    monkeypatch.setattr(scratch, "PINNED_ROWS", 2)
    monkeypatch.setattr(quantiles, "FANOUT", 8)
    monkeypatch.setattr(quantiles, "SMALL_BUCKET", 8)


def rows_read_by_stage(spark: SparkSession, job: Callable[[], DataFrame]) -> list[int]:
    """Run a job and return the number of rows each of its stages read from files."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job().collect()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted(
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]


def run_sql(data_dir: str | Path, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` and any ``tables`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            if path.stem not in tables:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_sql_as_pandas(
    data_dir: str | Path, sql: str, **tables: pa.Table
) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(data_dir, sql, **tables).to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, selecting only ``columns`` if given."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order, with 1e-9 float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        mismatch_index = next((i for i, (a, b) in enumerate(pairs) if a != b), None)
        assert mismatch_index is None, [
            table.slice(mismatch_index, 1).to_pylist() for table in (actual, expected)
        ]
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        values = (table[name].drop_null().to_numpy() for table in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
