"""Row-level and windowed features and labels for time series of readings."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearwatch.columns import (
    CYCLE_KEY,
    FLEET_SENSORS,
    LOAD_COLUMN,
    PRESETS,
    ROLLING_FEATURES,
    Layout,
    float_columns,
)
from wearwatch.functions.literals import quote_identifiers, quote_identifier
from wearwatch.functions.rolling import (
    differences,
    rolling_mean,
    rolling_std,
    rolling_sum,
)
from wearwatch.functions.rowwise import nan_to_null, row_max, row_std, row_sum
from wearwatch.operators.frames import aggregate, with_columns, select_columns, with_bin
from wearwatch.operators.joins import lookup
from wearwatch.operators.slices import RunningAggregate, Slices
from wearwatch.sources.scratch import materialize_small, staged

# Trailing window sizes, in rows, for the sum of differences, the mean and the standard deviation.
TREND_ROWS = 4
MEAN_ROWS = 4
STD_ROWS = 3

# Preceding rows required by all rolling features, and by only those that the model uses.
LOOKBACK = max(TREND_ROWS, MEAN_ROWS - 1, STD_ROWS - 1)
MODEL_LOOKBACK = max(MEAN_ROWS, STD_ROWS) - 1

# A series of up to this many rows (about 10 MB) fits in a single task.
SHORT_ROWS = 100_000
LONG_SERIES_PER_LOT = 20_000

# Target number of rows per task for short series, regardless of table size.
SHORT_ROWS_PER_TASK = 200_000

# Changed rows are merged into a limited number of ranges so that the ranges can be broadcast.
MAX_RANGES = 500_000
RANGES_PER_SERIES = 4_096


class Rolling(NamedTuple):
    """SQL expressions for the four rolling statistics of one column."""

    diff: str
    diff_sum: str
    mean: str
    std: str

    @classmethod
    def of(cls, window: Sequence[str]) -> "Rolling":
        """Build the expressions from ``LOOKBACK`` lagged values followed by the current value."""
        diffs = differences(window)
        return cls(
            diff=diffs[-1],
            diff_sum=rolling_sum(diffs[-TREND_ROWS:]),
            mean=rolling_mean(window[-MEAN_ROWS:]),
            std=rolling_std(window[-STD_ROWS:]),
        )


def without_nan(log: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Cast the sensors to double and replace NaN with null in the sensor and preset columns."""
    float_cols = [*sensors, *(name for name in float_columns(log) if name in PRESETS)]
    return with_columns(
        log, **{name: nan_to_null(quote_identifier(name)) for name in float_cols}
    )


def with_failure_code(log: DataFrame) -> DataFrame:
    """Normalize a boolean or numeric ``fail`` column to 1, 0 or null."""
    return with_columns(log, fail=f"INT({nan_to_null('fail')})")


def with_load(log: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Clean a raw log and add each reading's load, the sum of its sensor values."""
    if "fail" in log.columns:
        log = with_failure_code(log)
    return with_columns(
        without_nan(log, sensors), **{LOAD_COLUMN: row_sum(quote_identifiers(sensors))}
    )


def distinct_readings(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a fleet log's deduplicated readings with their sensors, load and ``extra_cols``.

    Use this when no adjacent rows are needed. Duplicates are combined map-side before the shuffle.
    """
    return with_load(
        log.selectExpr(*CYCLE_KEY, *FLEET_SENSORS, *extra_cols).distinct(),
        FLEET_SENSORS,
    )


def with_sensor_max(rows: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add each reading's maximum sensor value."""
    return with_columns(rows, max_value_among_feat=row_max(quote_identifiers(sensors)))


def with_sensor_std(rows: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add the sensors' population standard deviation. Requires ``max_value_among_feat``."""
    std_expr = row_std(quote_identifiers(sensors), origin="max_value_among_feat")
    return with_columns(rows, std_equip_features=std_expr)


def with_label(rows: DataFrame, slices: Slices) -> DataFrame:
    """Add ``next_fail`` and ``verge_of_failing``, which is 1 if this or the next reading fails."""
    rows = with_columns(rows, next_fail=f"lead(fail) {slices.over()}")
    return with_columns(rows, verge_of_failing="IF(fail = 1, 1, next_fail)")


def with_lags(
    rows: DataFrame, slices: Slices, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add lags of ``columns``. Also return the column names in each window, oldest first."""
    lag_exprs, windows = [], {}
    for i, name in enumerate(columns):
        lag_offsets = {
            f"_lag_{i}_{offset}": offset for offset in range(LOOKBACK, 0, -1)
        }
        lag_exprs += [
            f"lag({quote_identifier(name)}, {offset}) {slices.over()} AS {alias}"
            for alias, offset in lag_offsets.items()
        ]
        windows[name] = [*lag_offsets, quote_identifier(name)]
    return rows.selectExpr("*", *lag_exprs), windows


def with_rolling_load(rows: DataFrame, slices: Slices) -> DataFrame:
    """Add the load's difference and its rolling sum of differences, mean and standard deviation."""
    lagged, windows = with_lags(rows, slices, [LOAD_COLUMN])
    features = zip(ROLLING_FEATURES, Rolling.of(windows[LOAD_COLUMN]), strict=True)
    passthrough_expr = f"* EXCEPT ({', '.join(windows[LOAD_COLUMN][:-1])})"
    return lagged.selectExpr(
        passthrough_expr, *(f"{expr} AS {name}" for name, expr in features)
    )


def compute_series_features(rows: DataFrame, series: Sequence[str]) -> DataFrame:
    """Deduplicate readings and add rolling load features in a single shuffle.

    The label is also added if ``rows`` has a ``fail`` column.
    """
    is_labelled = "fail" in rows.columns
    slices = Slices.plan(rows, series)
    rows = slices.spread(rows, before=LOOKBACK, after=int(is_labelled))
    if is_labelled:
        rows = with_label(rows, slices).drop("next_fail")
    return slices.finish(with_rolling_load(rows, slices))


def series_features(log: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate a raw log and add the load, rolling features and, if available, the label."""
    return compute_series_features(with_load(log, layout.sensors), layout.series)


def label_readings(log: DataFrame, series: Sequence[str]) -> DataFrame:
    """Deduplicate a raw log and add ``next_fail`` and ``verge_of_failing``."""
    slices = Slices.plan(log, series)
    return slices.finish(
        with_label(slices.spread(with_failure_code(log), after=1), slices)
    )


def with_failure_distances(rows: DataFrame, slices: Slices) -> DataFrame:
    """Add ``rows_to_failure`` and ``rows_since_failure``, then apply ``Slices.finish``.

    ``rows`` must come from ``Slices.spread``. Each column counts rows to the nearest row with
    ``fail`` = 1 in that direction, and is null if there is none.
    """
    numbered = slices.running(rows, _row=RunningAggregate("sum", "1L"))
    failure_row_expr = "IF(fail = 1, _row, NULL)"
    nearest_failures = slices.running(
        numbered,
        _last=RunningAggregate("max", failure_row_expr),
        _next=RunningAggregate("min", failure_row_expr, "onward"),
    )
    return slices.finish(nearest_failures).selectExpr(
        "* EXCEPT (_row, _last, _next)",
        "_next - _row AS rows_to_failure",
        "_row - _last AS rows_since_failure",
    )


def runs(rows: DataFrame, slices: Slices, state: str, /, **columns: str) -> DataFrame:
    """Aggregate each maximal run of consecutive rows with the same non-null ``state``.

    ``rows`` must come from ``Slices.spread`` with at least one preceding row. A run is identified
    by its series and ``first_seq``, and may span any number of slices.
    """
    rows = with_columns(rows, state=state)
    rows = with_columns(
        rows, _start=f"IF(state <=> lag(state) {slices.over()}, NULL, seq)"
    )
    run_rows = slices.running(
        rows.filter("state IS NOT NULL"), first_seq=RunningAggregate("max", "_start")
    )
    return aggregate(run_rows, [*slices.keys, "first_seq", "state"], **columns)


def split_by_length(
    rows: DataFrame, series: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Split rows into short series (at most ``SHORT_ROWS`` rows) and batches of long series.

    Short series are repartitioned by series key, with about ``SHORT_ROWS_PER_TASK`` rows per
    partition. Each batch has up to about ``LONG_SERIES_PER_LOT`` series. ``rows`` is read several
    times, so it should be stored.
    """
    series_lengths = aggregate(rows, series, _n="count(*)")
    long_keys = materialize_small(
        series_lengths.filter(f"_n > {SHORT_ROWS}").drop("_n")
    )
    n_batches = ceil(long_keys.count() / LONG_SERIES_PER_LOT)
    batch_expr = f"pmod(xxhash64({', '.join(quote_identifiers(series))}), {n_batches})"
    batches = [
        lookup(rows, long_keys.filter(f"{batch_expr} = {i}"), series, "left_semi")
        for i in range(n_batches)
    ]
    short_series = lookup(rows, long_keys, series, "left_anti") if batches else rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, ceil(rows.count() / SHORT_ROWS_PER_TASK))
    return short_series.repartition(n_partitions, *quote_identifiers(series)), batches


def surroundings(
    history: DataFrame, changed: DataFrame, series: Sequence[str], margin: int
) -> DataFrame:
    """Return the ``history`` rows needed to recompute windows around the ``changed`` rows.

    Nearby changes are merged into ranges. The result has the rows within each range and at least
    ``margin`` rows on either side. ``steps_after`` counts from the previous range and
    ``steps_before`` to the next one. They are 0 within a range and null if there is no such range.
    Far from the changes, several rows can have the same step count.

    Gaps between ranges are divided from both ends into distance buckets of increasing width. One
    scan records the non-empty buckets in bitmasks, and a second keeps the nearest ``margin`` of
    them. The history is never sorted, and is shuffled only if there are too many changed series
    to broadcast.
    """
    ranges, max_ranges = _changed_ranges(changed, series)
    bucketed = lookup(history, ranges, series, "inner")
    bucketed = with_bin(bucketed, "_gap", "seq", "_firsts", max_ranges + 1)
    bucketed = with_columns(
        bucketed, _from="_lasts[_gap]", _to="get(_firsts, _gap + 1)"
    )
    bucketed = with_columns(
        bucketed.drop("_firsts", "_lasts"),
        _ring_after=_distance_bit("seq", "_from"),
        _ring_before=_distance_bit("_to", "seq"),
    )
    bucket_masks = aggregate(
        bucketed,
        [*series, "_gap"],
        _after="bit_or(_ring_after)",
        _before="bit_or(_ring_before)",
    )
    step_exprs = (
        f"IF(_ring_{side} = 0, 0, bit_count(_{side} & (_ring_{side} - 1)) + 1) AS steps_{side}"
        for side in ("after", "before")
    )
    joined = lookup(bucketed, staged(bucket_masks), [*series, "_gap"], "inner")
    return joined.selectExpr(*quote_identifiers(history.columns), *step_exprs).filter(
        f"least(steps_after, steps_before) <= {margin}"
    )


def _changed_ranges(changed: DataFrame, series: Sequence[str]) -> tuple[DataFrame, int]:
    """Return each series' changed ranges and an upper bound on the number of ranges per series.

    Range endpoints are in the sorted arrays ``_firsts`` and ``_lasts``, each with a leading null.
    """
    seq_bounds = staged(
        aggregate(changed, series, _first="DOUBLE(min(seq))", _last="DOUBLE(max(seq))")
    )
    n_bins = min(max(MAX_RANGES // max(seq_bounds.count(), 1), 1), RANGES_PER_SERIES)
    width_expr = f"greatest((_last - _first) / {n_bins}, {2 * LOOKBACK})"
    bin_expr = f"least(floor((seq - _first) / {width_expr}), {n_bins - 1})"
    binned = with_columns(
        lookup(select_columns(changed, [*series, "seq"]), seq_bounds, series),
        _cell=bin_expr,
    )
    ranges = aggregate(binned, [*series, "_cell"], _first="min(seq)", _last="max(seq)")
    endpoint_exprs = {
        f"{endpoint}s": f"array_prepend(sort_array(collect_list({endpoint})), NULL)"
        for endpoint in ("_first", "_last")
    }
    return staged(aggregate(ranges, series, **endpoint_exprs)), n_bins


def _distance_bit(high: str, low: str) -> str:
    """Return a SQL expression that encodes the distance between two cycles as a single-bit mask.

    The result is 0 within a range and null if an endpoint is missing.
    """
    distance = f"coalesce(try_subtract({high}, {low}), {2**63 - 1})"
    bitmask = f"shiftleft(1L, INT(IF({distance} <= 30, {distance}, 30 + log2({distance}) / 2)))"
    return f"CASE WHEN seq <= _from THEN 0 WHEN {high} > {low} THEN {bitmask} END"
