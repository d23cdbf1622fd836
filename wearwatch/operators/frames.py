"""Helpers for applying SQL expressions to a DataFrame."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.literals import (
    quote_identifiers,
    quote_identifier,
    string_array,
)


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input columns of ``rows``."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Aggregate to one row per group, or to a single row if ``keys`` is empty."""
    agg_exprs = [
        F.expr(f"{expr} AS {quote_identifier(name)}") for name, expr in columns.items()
    ]
    return rows.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)


def select_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by name, quoting the names to allow special characters."""
    return rows.selectExpr(*quote_identifiers(names))


def distinct_days(rows: DataFrame, date_col: str) -> list[date]:
    """Collect the sorted distinct values of a date column, which must not contain nulls.

    The result has at most one value per calendar day, so it is safe to collect.
    """
    return sorted(row[0] for row in rows.select(date_col).distinct().collect())


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Limit partitions before a sketch aggregation, since one task merges all partial sketches."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def melt(
    rows: DataFrame, id_cols: Sequence[str], columns: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot ``columns`` into rows with the name in ``variable_col`` and a double ``value``."""
    value_exprs = ", ".join(f"DOUBLE({quote_identifier(column)})" for column in columns)
    exploded = rows.selectExpr(
        *id_cols, f"posexplode(array({value_exprs})) AS (_column, value)"
    )
    return exploded.selectExpr(
        *id_cols, f"{string_array(columns)}[_column] AS {variable_col}", "value"
    )


def with_bin(
    rows: DataFrame,
    output_col: str,
    value: str,
    edges: str,
    max_bins: int,
    stride: int = 1,
) -> DataFrame:
    """Add the bin index: the highest ``i`` with ``edges[i * stride] <= value``, or 0 if none.

    ``edges`` is an ascending array. The binary search is unrolled into one projection per step,
    which keeps it in generated code and avoids copying the array.
    """
    rows = with_columns(rows, **{output_col: "0"})
    for bit in reversed(range((max_bins - 1).bit_length())):
        edge = f"get({edges}, ({output_col} + {1 << bit}) * {stride})"
        rows = with_columns(
            rows, **{output_col: f"{output_col} + IF({edge} <= {value}, {1 << bit}, 0)"}
        )
    return rows
