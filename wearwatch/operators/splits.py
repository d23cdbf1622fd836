"""Exact-size train/test splits and stratified folds.

All splits use a row's rank in a total order, so they do not depend on how the rows are stored
or partitioned.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import chain, pairwise

from pyspark.sql import DataFrame

from wearwatch.functions.literals import quote_identifiers
from wearwatch.operators.frames import with_columns
from wearwatch.operators.ranks import with_rank_range
from wearwatch.operators.slices import RunningAggregate, Slices

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 6


def with_chronological_split(
    df: DataFrame, series_keys: Sequence[str], test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``is_test``, true for the last ``test_fraction`` of each series (count rounded up)."""
    numerator, denominator = _to_exact_fraction(test_fraction).as_integer_ratio()
    slices = Slices.plan(df, series_keys)
    ranked = slices.running(
        slices.assign(df),
        _so_far=RunningAggregate("sum", "1L"),
        _size=RunningAggregate("sum", "1L", "all"),
    )
    is_test = f"(_size - _so_far) * {denominator} < _size * {numerator}"
    return slices.finish(ranked).selectExpr(
        "* EXCEPT (_so_far, _size)", f"{is_test} AS is_test"
    )


def with_random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for a random ``test_fraction`` of the rows (count rounded up).

    Also adds ``shuffle_key``, the seeded hash of ``keys`` that defines the random order.
    """
    fraction = _to_exact_fraction(test_fraction)

    def get_range_starts(n_rows: int) -> dict[int, int]:
        return {0: 1, math.ceil(fraction * n_rows): 0}

    hashed = with_columns(
        df, shuffle_key=f"xxhash64({seed}L, {', '.join(quote_identifiers(keys))})"
    )
    split = with_rank_range(hashed, "is_test", ["shuffle_key", *keys], get_range_starts)
    return with_columns(split, is_test="is_test = 1")


def with_folds(
    df: DataFrame, order: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``fold``, splitting each label's sorted rows into contiguous folds of near-equal size."""

    def get_range_starts(n_rows: int) -> dict[int, int]:
        return {start: fold for fold, start in enumerate(_fold_bounds(n_rows, n_folds))}

    return with_columns(
        with_rank_range(df, "fold", order, get_range_starts, within=["label"]),
        fold="INT(fold)",
    )


def with_nested_folds(
    df: DataFrame, order: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``folds``, which encodes a row's inner fold for every outer fold.

    Rows outside an outer fold are split into inner folds as in ``with_folds``. The column has one
    digit per outer fold and only a few dozen distinct values. Decode it with ``inner_fold``.
    """

    def get_range_starts(n_rows: int) -> dict[int, int]:
        outer_bounds = _fold_bounds(n_rows, n_folds)
        inner_bounds = []
        for start, end in pairwise(outer_bounds):
            train_bounds = _fold_bounds(n_rows - (end - start), n_folds)
            inner_bounds.append(
                [rank if rank < start else rank + end - start for rank in train_bounds]
            )

        def get_fold_digit(rank: int, fold: int) -> int:
            is_held_out = outer_bounds[fold] <= rank < outer_bounds[fold + 1]
            return (
                n_folds if is_held_out else bisect_right(inner_bounds[fold], rank) - 1
            )

        return {
            rank: sum(
                get_fold_digit(rank, fold) * (n_folds + 1) ** fold
                for fold in range(n_folds)
            )
            for rank in chain(outer_bounds, *inner_bounds)
        }

    return with_rank_range(df, "folds", order, get_range_starts, within=["label"])


def inner_fold(folds: int, outer: int, n_folds: int = N_FOLDS) -> int | None:
    """Return a row's inner fold when ``outer`` is held out, or ``None`` if it is in ``outer``."""
    digit = folds // (n_folds + 1) ** outer % (n_folds + 1)
    return None if digit == n_folds else digit


def _fold_bounds(n_rows: int, n_folds: int) -> list[int]:
    """Return each fold's start offset and the last fold's end offset. Larger folds come first."""
    fold_size, remainder = divmod(n_rows, n_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(n_folds + 1)]


def _to_exact_fraction(test_fraction: float) -> Fraction:
    """Convert to an exact fraction so floating-point error cannot inflate a rounded-up count."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    return Fraction(test_fraction).limit_denominator()
