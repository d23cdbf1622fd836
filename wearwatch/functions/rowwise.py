"""SQL expressions for row-wise aggregations across columns. Nulls are ignored."""

from collections.abc import Iterable, Sequence


def nan_to_null(value: str) -> str:
    """Cast a sensor value to double and replace NaN with null."""
    return f"nanvl(DOUBLE({value}), NULL)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true, treating null as false."""
    return (
        "("
        + " + ".join(["0", *(f"IF({condition}, 1, 0)" for condition in conditions)])
        + ")"
    )


def row_count(values: Sequence[str]) -> str:
    """Count the non-null values."""
    return count_true(f"{value} IS NOT NULL" for value in values)


def row_sum(values: Sequence[str]) -> str:
    """Return the left-to-right sum, or 0 if all values are null."""
    return "(" + " + ".join(f"coalesce({value}, 0D)" for value in values) + ")"


def row_mean(values: Sequence[str]) -> str:
    """Return the mean, or null if all values are null."""
    return f"try_divide({row_sum(values)}, {row_count(values)})"


def row_max(values: Sequence[str]) -> str:
    """Return the maximum, or null if all values are null."""
    return f"greatest({', '.join(values)}, NULL)"


def row_std(values: Sequence[str], origin: str) -> str:
    """Return the population standard deviation, or null if all values are null.

    Values are shifted by ``origin``, which must be one of the non-null values. This avoids
    catastrophic cancellation for large values and gives exactly 0 when all values are equal.
    """
    offsets = [f"({value} - {origin})" for value in values]
    sum_sq = row_sum([f"{offset} * {offset}" for offset in offsets])
    total, n = row_sum(offsets), row_count(values)
    return f"sqrt(try_divide({n} * {sum_sq} - {total} * {total}, {n} * {n}))"


def is_high(value: str, threshold: str) -> str:
    """Check whether a value is at or above its threshold; false if either is null."""
    return f"coalesce({value} >= {threshold}, false)"


def count_high(values: Sequence[str], thresholds: str) -> str:
    """Count the values at or above the corresponding element of the ``thresholds`` array."""
    return count_true(
        f"{value} >= get({thresholds}, {i})" for i, value in enumerate(values)
    )
