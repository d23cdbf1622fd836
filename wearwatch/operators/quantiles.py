"""Exact quantiles for groups of any size, without sorting or buffering their values.

Spark's ``percentile`` keeps every distinct value of a group in one task. Here, a first pass counts
values in coarse buckets to find the bucket containing each target rank. Each later pass subdivides
only those buckets. Counts are partially aggregated before every shuffle, so a skewed group costs
no more than any other. Two passes resolve groups of about ten million values, and each additional
pass multiplies that by ``FANOUT``.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearwatch.functions.literals import date_array
from wearwatch.operators.frames import aggregate, with_columns, distinct_days
from wearwatch.operators.joins import lookup
from wearwatch.sources.scratch import materialize_small

# A bucket is split into FANOUT sub-buckets, or into its distinct values once it has at most
# SMALL_BUCKET values. This bounds the number of rows that a task has to sort.
FANOUT = 16_384
SMALL_BUCKET = 250_000

# Round the value to its eight most significant bits (Veltkamp splitting). This preserves order and
# gives 128 buckets per power of two, so the range of the data need not be known.
_CLAMPED = "greatest(least(value, 1e290D), -1e290D)"
_SCALED = f"({_CLAMPED} * {2**45 + 1}D)"
_BUCKET = f"{_SCALED} - ({_SCALED} - {_CLAMPED})"

_BUCKET_STATS = {"_n": "count(*)", "_low": "min(value)", "_high": "max(value)"}


class Periods(NamedTuple):
    """Expanding windows over a date key: each period covers all earlier dates, but not its own."""

    key: str
    starts: Sequence[date]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Periods":
        """Build periods from the distinct dates in ``rows``."""
        return cls(key, distinct_days(rows, key))


def interpolated(fraction: float | str) -> str:
    """Return the SQL expression for the position of a linearly interpolated quantile."""
    return f"DOUBLE({fraction}) * (n_values - 1)"


def nearest_rank(numerator: int, denominator: int) -> str:
    """Return the SQL expression for the position of a nearest-rank quantile.

    This selects the lowest value with at least the given fraction of values at or below it.
    """
    return f"DOUBLE(({numerator} * n_values - 1) DIV {denominator})"


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    positions: Sequence[str],
    periods: Periods | None = None,
) -> DataFrame:
    """Return the values at the given positions of each group's sorted, non-null ``value`` column.

    Positions are zero-based, may be fractional and are SQL expressions over ``n_values`` and the
    keys. The result is materialized and has the keys, ``n_values``, ``quantile_no`` (an index into
    ``positions``) and ``quantile``. Groups without values are omitted. ``values`` is read once per
    pass, so it should be stored or cached, and it must not contain NaN.
    """
    values = values.filter("value IS NOT NULL").selectExpr(
        *keys, "value", f"{_BUCKET} AS _bucket"
    )
    quantiles = materialize_small(_first_pass(values, keys, positions, periods))
    while not (unresolved := quantiles.filter("quantile IS NULL")).isEmpty():
        refined = _next_pass(values, keys, unresolved, periods)
        quantiles = materialize_small(
            quantiles.filter("quantile IS NOT NULL").unionByName(refined)
        )
    return quantiles.selectExpr(*keys, "n_values", "quantile_no", "quantile")


def quantile_array(index_col: str, length: int) -> str:
    """Return a SQL aggregate that collects quantiles into an array indexed by ``index_col``.

    Missing entries are null.
    """
    element_exprs = (
        f"max(IF({index_col} = {i}, quantile, NULL))" for i in range(length)
    )
    return f"array({', '.join(element_exprs)})"


def _first_pass(
    values: DataFrame,
    keys: Sequence[str],
    positions: Sequence[str],
    periods: Periods | None,
) -> DataFrame:
    buckets = aggregate(values, [*keys, "_bucket"], **_BUCKET_STATS)
    if periods:
        later_periods_expr = f"explode(filter({date_array(periods.starts)}, start -> start > {periods.key}))"
        buckets = aggregate(
            with_columns(buckets, **{periods.key: later_periods_expr}),
            [*keys, "_bucket"],
            _n="sum(_n)",
            _low="min(_low)",
            _high="max(_high)",
        )
    cumulative_counts = _with_cumulative_counts(buckets, keys).selectExpr(
        "*", "_total AS n_values"
    )
    positions_expr = (
        f"posexplode(array({', '.join(positions)})) AS (quantile_no, _position)"
    )
    return _locate_quantiles(cumulative_counts.selectExpr("*", positions_expr), keys)


def _next_pass(
    values: DataFrame,
    keys: Sequence[str],
    unresolved: DataFrame,
    periods: Periods | None,
) -> DataFrame:
    range_filter = "value BETWEEN _low AND _high"
    join_keys = [*keys, "_bucket"]
    if periods:
        values = values.withColumnRenamed(periods.key, "_origin")
        range_filter += f" AND _origin < {periods.key}"
        join_keys.remove(periods.key)
    # Nearly all values are in other buckets. A semi join on an integer hash drops them cheaply.
    hash_expr = f"hash({', '.join(join_keys)}) AS _cell"
    values = values.selectExpr("*", hash_expr)
    target_hashes = unresolved.selectExpr(hash_expr)
    values = lookup(values, target_hashes, ["_cell"], "left_semi", spread_by="value")
    candidates = lookup(
        values, unresolved, join_keys, "inner", spread_by="value", null_safe=True
    )
    sub_bucket_expr = f"IF(_n <= {SMALL_BUCKET}, value, floor((value - _low) / (_high - _low) * {FANOUT}))"
    target_keys = [*keys, "n_values", "quantile_no", "_position", "_bucket"]
    sub_buckets = aggregate(
        with_columns(candidates.filter(range_filter), _part=sub_bucket_expr),
        [*target_keys, "_part"],
        **_BUCKET_STATS,
    )
    return _locate_quantiles(
        _with_cumulative_counts(sub_buckets, [*keys, "quantile_no"]), keys
    )


def _with_cumulative_counts(buckets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the count of values below each bucket, the group total and the next bucket's minimum."""
    window = f"PARTITION BY {', '.join(group) or 'true'} ORDER BY _low"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return buckets.selectExpr(
        "*",
        f"sum(_n) OVER ({window} ROWS UNBOUNDED PRECEDING) - _n AS _below",
        f"sum(_n) OVER ({window} {unbounded_frame}) AS _total",
        f"lead(_low) OVER ({window}) AS _next",
    )


def _locate_quantiles(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each position's bucket and resolve the quantile if the bucket bounds determine it."""
    offset = "(_position - _below)"
    quantile_expr = f"""CASE
        WHEN {offset} > _n - 1 THEN _high + ({offset} - (_n - 1)) * (_next - _high)
        WHEN {offset} = _n - 1 THEN _high
        WHEN {offset} = 0 OR _low = _high THEN _low
    END"""
    target_buckets = buckets.filter(
        f"{offset} >= 0 AND {offset} < _n AND _position <= _total - 1"
    )
    return target_buckets.selectExpr(
        *keys,
        "n_values",
        "quantile_no",
        f"{quantile_expr} AS quantile",
        f"{offset} AS _position",
        "_bucket",
        *_BUCKET_STATS,
    )
