"""Split a table at exact ranks without a global sort."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wearwatch.operators.frames import aggregate, with_columns, select_columns, with_bin
from wearwatch.operators.joins import lookup
from wearwatch.operators.slices import Slices
from wearwatch.sources.scratch import materialize_small, staged
from wearwatch.sources.tables import small_table


def with_rank_range(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    get_range_starts: Callable[[int], Mapping[int, int]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Split rows into rank ranges and add the value of each row's range as ``output_col``.

    ``order_by`` must define a total order. ``get_range_starts`` takes the row count and returns a
    mapping from each range's starting rank to its value, which must include rank 0. If ``within``
    names a low-cardinality integer column, such as the label, each group is split independently.

    Only the boundary positions at those ranks are computed. Each row is then assigned to a range
    by comparison with the boundaries, so ``rows`` is read twice but never shuffled.
    """
    positions = staged(select_columns(rows, [*within, *order_by]))
    slices = Slices.plan(positions, within, order_by)
    sliced = slices.assign(positions)
    range_starts = _locate_range_starts(sliced, within, get_range_starts)
    schema_fields = [
        *(f"{key} bigint" for key in within),
        "_slice int, _row_no int, _value bigint",
    ]
    targets = small_table(rows.sparkSession, range_starts, ", ".join(schema_fields))

    candidates = lookup(
        sliced, targets, [*within, "_slice"], "left_semi", spread_by=slices.position
    )
    numbered = with_columns(
        candidates, _row_no=f"row_number() {slices.over()}", _start=slices.position
    )
    boundary_rows = lookup(
        numbered, targets, [*within, "_slice", "_row_no"], "inner", spread_by="_start"
    )
    edges = aggregate(
        boundary_rows, within, _edges="sort_array(collect_list(struct(_start, _value)))"
    )
    edges = materialize_small(
        with_columns(
            edges, _edges="struct(_edges._start AS starts, _edges._value AS values)"
        )
    )

    binned = with_columns(slices.attach(rows, edges), _position=slices.position)
    binned = with_bin(
        binned, output_col, "_position", "_edges.starts", max(len(range_starts), 1)
    )
    return select_columns(
        with_columns(binned, **{output_col: f"_edges.values[{output_col}]"}),
        [*rows.columns, output_col],
    )


def _locate_range_starts(
    sliced: DataFrame,
    within: Sequence[str],
    get_range_starts: Callable[[int], Mapping[int, int]],
) -> list[tuple]:
    """Return the group keys, starting slice, starting row number and value of each range."""
    slice_counts = aggregate(sliced, [*within, "_slice"], n_rows="count(*)").collect()
    slice_sizes_by_group = defaultdict(list)
    for *group, slice_no, n_rows in sorted(slice_counts):
        slice_sizes_by_group[tuple(group)].append((slice_no, n_rows))

    range_starts = []
    for group, slice_sizes in slice_sizes_by_group.items():
        values_by_rank, offset = (
            get_range_starts(sum(n_rows for _, n_rows in slice_sizes)),
            0,
        )
        for slice_no, n_rows in slice_sizes:
            range_starts += [
                (*group, slice_no, rank - offset + 1, value)
                for rank, value in values_by_rank.items()
                if offset <= rank < offset + n_rows
            ]
            offset += n_rows
    return range_starts
