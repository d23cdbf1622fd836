"""Exact, skew-resistant window functions over ordered series of any length.

A standard window sends a whole series to one task, which fails when one machine accounts for a
third of the rows or when the table is a single series. This module range-partitions long series
into slices of similar size and evaluates windows per slice:

* bounded windows use a few overlap rows replicated from the slices on either side (``spread``,
  ``tally``);
* unbounded windows merge in the partial aggregates of the other slices, from a table with one row
  per slice (``running``).

Slice boundaries come from a small random sample of positions (sort key values), stored in
``marks``. They affect only load balancing, never the result. Samples are positions of actual rows,
so a range spanning ``k`` samples contains at least ``k`` rows, regardless of gaps in the sort key.
Short series are not split and cost the same as a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Literal, NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearwatch.functions.literals import quote_identifiers
from wearwatch.operators.frames import aggregate, with_columns, with_bin
from wearwatch.operators.joins import join_on
from wearwatch.session import shuffle_partitions

SLICES_PER_PARTITION = 16
MIN_SLICE_ROWS = 1024
MAX_SLICE_ROWS = 8_000_000

# Samples per slice are reduced when the total would exceed MOST_MARKS. This caps the sample size
# up to two trillion rows, beyond which there is one sample per million rows.
MARKS_PER_SLICE = 64
MIN_SAMPLES_PER_SLICE = 8
MOST_MARKS = 2_000_000

_INTERNAL_COLUMNS = ("_slice", "_cut", "_own")

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Maps each reach to (sort direction, window frame within a slice, window frame across slices).
_FRAMES = {
    "through": ("ASC", _CUMULATIVE_FRAME, _PRECEDING_FRAME),
    "before": ("ASC", _PRECEDING_FRAME, _PRECEDING_FRAME),
    "onward": ("DESC", _CUMULATIVE_FRAME, _PRECEDING_FRAME),
    "all": ("ASC", _UNBOUNDED_FRAME, _UNBOUNDED_FRAME),
}


class RunningAggregate(NamedTuple):
    """An aggregate over an unbounded window of a row's series.

    ``reach`` selects the frame: ``through`` (start to current row), ``before`` (start to previous
    row), ``onward`` (current row to end) or ``all``.
    """

    function: Literal["sum", "min", "max"]
    value: str
    reach: Literal["through", "before", "onward", "all"] = "through"

    def combined(self, within: str, carry: str) -> str:
        """Return SQL that merges the within-slice aggregate with the cross-slice carry."""
        if self.reach == "all":
            return f"coalesce({carry}, {within})"
        if self.function == "sum":
            return f"coalesce({within} + {carry}, {within}, {carry})"
        return f"{'least' if self.function == 'min' else 'greatest'}({within}, {carry})"


@dataclass(frozen=True)
class Slices:
    """A range-partitioning plan for a table's long series. Created by ``Slices.plan``.

    ``marks`` has one row of sampled positions per long series, and every ``stride``-th sample
    starts a slice. ``crowded`` means so many rows share positions that they must be merged before
    a shuffle. ``mostly_long`` means long series contain most of the rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    marks: DataFrame | None = None
    stride: int = 1
    most_slices: int = 1
    crowded: bool = False
    mostly_long: bool = False
    null_keys: bool = False

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("seq",),
        share: float = 1.0,
        n_rows: int | None = None,
    ) -> "Slices":
        """Choose slice boundaries in two scans of only the key and order columns of ``rows``.

        The plan applies to any table that contains all the positions of ``rows``, or to any table
        if no overlap rows are needed. Order columns must not be null.

        Without overlap, ``rows`` may be a random sample of the target table, with sampling
        fraction ``share``. Passing the full table's row count as ``n_rows`` saves one scan.
        """
        keys, order, spark = tuple(keys), tuple(order), rows.sparkSession
        if n_rows is None:
            n_rows = round(rows.count() / share)
        target_slice_rows = n_rows / (SLICES_PER_PARTITION * shuffle_partitions(spark))
        slice_rows = min(max(target_slice_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
        if n_rows <= 2 * slice_rows:
            return cls(keys, order)

        positions = rows.selectExpr(
            *quote_identifiers(keys), f"{_position(order)} AS _position"
        )
        sample_budget = int(MOST_MARKS * slice_rows / n_rows)
        stride = min(MARKS_PER_SLICE, max(MIN_SAMPLES_PER_SLICE, sample_budget))
        sample_rate = min(share, stride / slice_rows)
        samples = aggregate(
            positions.sample(sample_rate / share, seed=0),
            keys,
            _marks="sort_array(collect_set(_position))",
            _draws="count(*)",
        )
        long_series = samples.filter(f"_draws >= {2 * stride}").toArrow()
        if not long_series.num_rows:
            return cls(keys, order)
        n_distinct = pc.list_value_length(long_series["_marks"])
        n_duplicates = pc.subtract(long_series["_draws"], n_distinct)
        return cls(
            keys,
            order,
            marks=spark.createDataFrame(long_series.drop_columns("_draws")),
            stride=stride,
            most_slices=(pc.max(n_distinct).as_py() - 1) // stride + 1,
            crowded=pc.max(n_duplicates).as_py() > stride,
            mostly_long=pc.sum(long_series["_draws"]).as_py()
            > sample_rate * n_rows / 2,
            null_keys=any(long_series[key].null_count for key in keys),
        )

    @property
    def position(self) -> str:
        """The SQL expression for a row's sort key, as a single comparable value."""
        return _position(self.order)

    def over(self, frame: str = "", direction: str = "ASC") -> str:
        """Return the ``OVER`` clause for a window within one slice."""
        partition_by = ", ".join([*quote_identifiers(self.keys), "_slice", "_cut"])
        order_by = ", ".join(
            f"{column} {direction}" for column in quote_identifiers(self.order)
        )
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    def assign(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Assign each row to a slice, replicating rows near a boundary to neighbouring slices.

        Each row's slice then contains its ``before`` preceding and ``after`` following rows. The
        overlap rows are dropped by ``running`` or ``finish``.
        """
        if self.most_slices == 1:
            return with_columns(rows, _slice="0", _cut="false", _own="true")

        rows = with_columns(self.attach(rows, self.marks), _position=self.position)
        rows = with_bin(
            rows, "_home", "_position", "_marks", self.most_slices, self.stride
        )

        target_slices = ["_home"]
        for step in range(1, ceil(before / self.stride) + 1):
            start = f"(_home + {step}) * {self.stride}"
            in_overlap = f"coalesce(_position >= get(_marks, {start} - {before}), true)"
            target_slices.append(
                f"IF({start} < size(_marks) AND {in_overlap}, _home + {step}, NULL)"
            )
        for step in range(1, ceil(after / self.stride) + 1):
            end = f"(_home - {step - 1}) * {self.stride}"
            in_overlap = (
                f"coalesce(_position <= get(_marks, {end} + {after - 1}), true)"
            )
            target_slices.append(
                f"IF(_home >= {step} AND {in_overlap}, _home - {step}, NULL)"
            )
        assigned = rows.selectExpr(
            "* EXCEPT (_marks, _position)",
            "_marks IS NOT NULL AS _cut",
            f"explode(array({', '.join(target_slices)})) AS _slice",
        )
        assigned = assigned.filter("_slice IS NOT NULL")
        return assigned.selectExpr("* EXCEPT (_home)", "_slice = _home AS _own")

    def spread(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Like ``assign``, but deduplicate rows by series key and position.

        Deduplication normally reuses the window's sort, which saves a shuffle.
        """
        if self.crowded:
            return self.assign(
                rows.dropDuplicates([*self.keys, *self.order]), before, after
            )
        is_duplicate = f"{self.position} <=> lag({self.position}) {self.over()}"
        assigned = with_columns(self.assign(rows, before, after), _repeat=is_duplicate)
        return assigned.filter("NOT _repeat").drop("_repeat")

    def tally(
        self, rows: DataFrame, before: int = 0, after: int = 0, **columns: str
    ) -> DataFrame:
        """Like ``assign``, but aggregate rows by series key and position into ``columns``."""
        group_keys = [*self.keys, *self.order]
        if self.crowded:
            return self.assign(aggregate(rows, group_keys, **columns), before, after)
        assigned = self.assign(rows, before, after).repartition(
            *quote_identifiers(self.keys), "_slice"
        )
        return aggregate(assigned, [*group_keys, *_INTERNAL_COLUMNS], **columns)

    def finish(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows and the internal slicing columns."""
        return rows.filter("_own").drop(*_INTERNAL_COLUMNS)

    def running(self, rows: DataFrame, /, **columns: RunningAggregate) -> DataFrame:
        """Drop the overlap rows and add running aggregates over each full series.

        Long series are scanned a second time to compute one row of partial aggregates per slice.
        """
        rows = rows.filter("_own")
        window_exprs = {}
        agg_exprs = {}
        carry_exprs = {}
        merge_exprs = {}
        partition_by = ", ".join([*quote_identifiers(self.keys), "_cut"])
        for name, spec in columns.items():
            direction, row_frame, slice_frame = _FRAMES[spec.reach]
            carry_col = f"_carried_{name}"
            agg_exprs[carry_col] = f"{spec.function}({spec.value})"
            window_exprs[name] = (
                f"{agg_exprs[carry_col]} {self.over(row_frame, direction)}"
            )
            carry_exprs[carry_col] = (
                f"{spec.function}({carry_col}) "
                f"OVER (PARTITION BY {partition_by} ORDER BY _slice {direction} {slice_frame})"
            )
            merge_exprs[name] = spec.combined(name, carry_col)

        result = with_columns(rows, **window_exprs)
        if self.most_slices > 1:
            # Without a filter, Spark can reuse the window's shuffle instead of adding a second one.
            # The join is null-safe for the same reason: otherwise Spark infers a not-null filter.
            agg_input = rows if self.mostly_long else rows.filter("_cut")
            slice_keys = [*self.keys, "_slice"]
            per_slice = aggregate(
                agg_input, [*slice_keys, "_cut"], _long="max(_cut)", **agg_exprs
            )
            carries = with_columns(per_slice.filter("_long"), **carry_exprs).drop(
                "_cut", "_long"
            )
            result = join_on(result, broadcast(carries), slice_keys, null_safe=True)
            result = with_columns(result, **merge_exprs)
        return result.drop(*carry_exprs)

    def attach(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Add the single non-key column of a small lookup table with at most one row per series."""
        if self.keys:
            return join_on(
                rows, broadcast(lookup_df), self.keys, "left", self.null_keys
            )
        return rows.withColumn(lookup_df.columns[0], lookup_df.scalar())


def _position(order: Sequence[str]) -> str:
    columns = quote_identifiers(order)
    return columns[0] if len(columns) == 1 else f"struct({', '.join(columns)})"
