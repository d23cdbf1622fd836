"""SQL expressions for rolling statistics over a trailing window.

A window is a list of expressions ordered from oldest to newest. Nulls count toward the window size
but are excluded from the statistics, which are null with fewer than ``min_values`` non-null values.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from wearwatch.functions.rowwise import row_count, row_mean, row_sum

MIN_VALUES = 2


def differences(window: Sequence[str]) -> list[str]:
    """Return the differences between consecutive values, one fewer than the window size."""
    return [f"({current} - {previous})" for previous, current in pairwise(window)]


def rolling_sum(window: Sequence[str], min_values: int = MIN_VALUES) -> str:
    """Return the sum over the window."""
    return _with_min_values(row_sum(window), window, min_values)


def rolling_mean(window: Sequence[str], min_values: int = MIN_VALUES) -> str:
    """Return the mean over the window."""
    return _with_min_values(row_mean(window), window, min_values)


def rolling_std(window: Sequence[str], min_values: int = MIN_VALUES) -> str:
    """Return the sample standard deviation over the window; exactly 0 if all values are equal."""
    sum_sq = row_sum([f"({a} - {b}) * ({a} - {b})" for a, b in combinations(window, 2)])
    divisors = (
        f"WHEN {n} THEN {n * (n - 1)}"
        for n in range(max(min_values, 2), len(window) + 1)
    )
    return f"sqrt({sum_sq} / CASE {row_count(window)} {' '.join(divisors)} END)"


def _with_min_values(statistic: str, window: Sequence[str], min_values: int) -> str:
    return f"IF({row_count(window)} >= {min_values}, {statistic}, NULL)"
