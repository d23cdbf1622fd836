"""Check that sliced windows match standard windows and slice sizes stay bounded."""

import random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_table, collect_tuples
from wearwatch.operators import series
from wearwatch.operators import slices as slicing
from wearwatch.operators.frames import with_columns
from wearwatch.operators.series import split_by_length, surroundings
from wearwatch.operators.slices import RunningAggregate, Slices
from wearwatch.sources.tables import small_table

STEPS = {
    "dense": [1],
    "gappy": [1, 1, 2, 7],
    "jumpy": [1] * 30 + [10**12],
    "sparse": [10**9],
}


def make_series_df(spark, lengths: list[int], steps: list[int], copies: int = 0):
    rng, rows = random.Random(1), []
    for key, length in zip([None, 1, 2], lengths, strict=False):
        seq = -100
        for _ in range(length):
            seq += rng.choice(steps)
            rows.append(
                {"key": key, "seq": seq, "x": rng.choice([None, rng.randint(-9, 99)])}
            )
    rows += rng.choices(rows, k=len(rows) // 20) + rows[:1] * copies
    schema = pa.schema(dict.fromkeys(("key", "seq", "x"), pa.int64()))
    return spark.createDataFrame(
        pa.Table.from_pylist(rng.sample(rows, len(rows)), schema)
    )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    lengths=st.lists(st.sampled_from([1, 3, 60, 400]), min_size=1, max_size=3),
    steps=st.sampled_from(list(STEPS)),
    before=st.integers(0, 35),
    after=st.integers(0, 35),
    copies=st.sampled_from([0, 300]),
)
def test_sliced_windows_match_standard_windows(
    spark, thin_slices, lengths, steps, before, after, copies
):
    df = make_series_df(spark, lengths, STEPS[steps], copies)
    slices = Slices.plan(df, ["key"] if len(lengths) > 1 else [])
    lag_lead_df = with_columns(
        slices.spread(df, before, after),
        earlier=f"lag(seq, {before}) {slices.over()}",
        later=f"lead(seq, {after}) {slices.over()}",
    )
    actual = slices.running(
        lag_lead_df,
        so_far=RunningAggregate("sum", "x"),
        peak=RunningAggregate("max", "x", "before"),
        trough=RunningAggregate("min", "x", "onward"),
        total=RunningAggregate("sum", "x", "all"),
    )
    window_spec = "PARTITION BY key ORDER BY seq"
    expected = with_columns(
        df.distinct(),
        earlier=f"lag(seq, {before}) OVER ({window_spec})",
        later=f"lead(seq, {after}) OVER ({window_spec})",
        so_far=f"sum(x) OVER ({window_spec})",
        peak=f"max(x) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        trough=f"min(x) OVER ({window_spec} DESC)",
        total="sum(x) OVER (PARTITION BY key)",
    )
    assert_same_table(slices.finish(actual), expected)


@pytest.mark.parametrize("steps", STEPS)
def test_long_series_is_sliced_evenly_regardless_of_gaps(spark, steps):
    df = make_series_df(spark, [30_000, 50], STEPS[steps])
    sizes = Slices.plan(df, ["key"]).assign(df, 4, 1).groupBy("key", "_slice").count()
    n_slices, max_size, total = sizes.selectExpr(
        "count(*)", "max(count)", "sum(count)"
    ).first()
    assert n_slices > 20
    assert max_size < 2 * slicing.MIN_SLICE_ROWS
    assert total < 1.15 * df.count()


def test_heavy_duplication_triggers_dedup_before_shuffle(spark):
    assert not Slices.plan(make_series_df(spark, [9_000], [1]), ["key"]).crowded
    assert Slices.plan(
        make_series_df(spark, [9_000], [1], copies=4_500), ["key"]
    ).crowded


def test_window_frame_can_span_multiple_slices(spark, thin_slices):
    df = make_series_df(spark, [900], STEPS["gappy"]).distinct()
    slices = Slices.plan(df, ["key"])
    frame = "ROWS BETWEEN 130 PRECEDING AND 200 FOLLOWING"
    sliced_df = with_columns(
        slices.assign(df, 130, 200), total=f"sum(x) {slices.over(frame)}"
    )
    expected = with_columns(
        df, total=f"sum(x) OVER (PARTITION BY key ORDER BY seq {frame})"
    )
    assert_same_table(slices.finish(sliced_df), expected)


def test_slice_size_stays_bounded_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICE_ROWS", 1_000)
    monkeypatch.setattr(slicing, "MOST_MARKS", 8_000)
    df = spark.range(400_000).toDF("seq")
    slices = Slices.plan(df, [])
    assert (
        slices.assign(df).groupBy("_slice").count().selectExpr("max(count)").first()[0]
        < 2_000
    )
    assert len(slices.marks.first()[0]) < 8_800


@pytest.mark.parametrize("n_rows", [None, 2_000_000])
def test_boundaries_from_sample_slice_full_table_evenly(spark, monkeypatch, n_rows):
    monkeypatch.setattr(slicing, "MAX_SLICE_ROWS", 10_000)
    df = spark.range(2_000_000).toDF("seq")
    sample_df = df.sample(0.01, seed=1)
    slices = Slices.plan(sample_df, [], share=0.01, n_rows=n_rows)
    sizes = slices.assign(df).groupBy("_slice").count()
    n_slices, max_size = sizes.selectExpr("count(*)", "max(count)").first()
    assert 150 < n_slices < 250 and max_size < 20_000
    assert slices.mostly_long and not slices.crowded
    skewed_df = with_columns(sample_df, seq="IF(seq % 5 = 0, 0, seq)")
    assert Slices.plan(skewed_df, [], share=0.01, n_rows=n_rows).crowded


def test_split_by_length_uses_row_count_and_batches_long_series(spark, monkeypatch):
    monkeypatch.setattr(series, "SHORT_ROWS", 5)
    monkeypatch.setattr(series, "LONG_SERIES_PER_LOT", 4)
    df = spark.range(1, 16).selectExpr("id AS key", "explode(sequence(1, id)) AS seq")
    short_df, long_batches = split_by_length(df, ["key"])
    assert (
        collect_tuples(short_df) == collect_tuples(df.filter("key <= 5"))
        and len(long_batches) == 3
    )
    assert sorted(
        row for batch in long_batches for row in collect_tuples(batch)
    ) == collect_tuples(df.filter("key > 5"))


def test_sparse_changes_select_only_neighbouring_rows(spark):
    history_df = spark.range(50_000).selectExpr("1 AS key", "2 * id AS seq")
    changed_df = small_table(
        spark, [(1, 0), (1, 500), (1, 503), (1, 70_001)], "key int, seq bigint"
    )
    seqs = [
        seq
        for (seq,) in collect_tuples(
            surroundings(history_df, changed_df, ["key"], margin=2), "seq"
        )
    ]
    assert seqs == [
        0,
        2,
        4,
        496,
        498,
        500,
        502,
        504,
        506,
        69_998,
        70_000,
        70_002,
        70_004,
    ]


def test_surroundings_returns_nearest_rows_across_any_gap(spark):
    min_int64, max_int64 = -(2**63), 2**63 - 1
    seqs_by_key = {
        1: range(100),
        2: [min_int64, -(10**9) - 1, -(10**9), 48, 48, 51, max_int64],
        3: [min_int64, max_int64],
        4: range(100),
    }
    schema = "key int, seq bigint"
    history_df = small_table(
        spark, [(k, seq) for k, seqs in seqs_by_key.items() for seq in seqs], schema
    )
    changed_df = small_table(
        spark, [(key, seq) for key in (1, 2, 3) for seq in (50, 52)], schema
    )
    assert collect_tuples(surroundings(history_df, changed_df, ["key"], margin=2)) == [
        (1, 48, None, 2),
        (1, 49, None, 1),
        *((1, seq, 0, 0) for seq in (50, 51, 52)),
        (1, 53, 1, None),
        (1, 54, 2, None),
        (2, -(10**9) - 1, None, 2),
        (2, -(10**9), None, 2),
        (2, 48, None, 1),
        (2, 48, None, 1),
        (2, 51, 0, 0),
        (2, max_int64, 1, None),
        (3, min_int64, None, 1),
        (3, max_int64, 1, None),
    ]
