"""Exact, distributed isotonic regression of binary labels on scores, for groups of any size.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Each
slice of a group's scores is therefore pooled in its own task, and adjacent slices are then merged
in a tree reduction. Pools have distinct positive rates, so n examples yield O(n^(2/3)) pools.
"""

import sys
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wearwatch.functions.literals import quote_identifiers
from wearwatch.operators.curves import plan_by_score
from wearwatch.operators.frames import aggregate, with_columns, with_bin
from wearwatch.operators.joins import lookup
from wearwatch.sources.scratch import staged

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICES_PER_MERGE = 64


def fit_isotonic(examples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing least-squares mapping from ``score`` to ``label`` for each group.

    Returns one row per constant segment: ``low_score``, ``high_score``, ``n_rows`` and ``rate``.
    """
    slice_plan = plan_by_score(examples_df, keys)
    pools_df = slice_plan.tally(
        examples_df, n_rows="count(*)", n_positive="count_if(label = 1)"
    ).selectExpr(
        *keys,
        "_slice",
        "score AS low_score",
        "score AS high_score",
        "n_rows",
        "n_positive",
    )
    n_slices = slice_plan.most_slices
    while True:
        pools_df = pools_df.groupBy(*keys, "_slice").applyInArrow(
            _pool_adjacent_violators, pools_df.schema
        )
        if n_slices == 1:
            return pools_df.selectExpr(
                "* EXCEPT (_slice, n_positive)", "n_positive / n_rows AS rate"
            )
        pools_df = with_columns(pools_df, _slice=f"INT(_slice DIV {SLICES_PER_MERGE})")
        n_slices = ceil(n_slices / SLICES_PER_MERGE)


def with_calibrated_prob(
    scores_df: DataFrame, segments_df: DataFrame, keys: Sequence[str], key: str
) -> DataFrame:
    """Add ``calibrated_prob`` by applying each group's ``fit_isotonic`` mapping to ``score``.

    The result is linearly interpolated between segments and clipped outside the fitted range. It
    is null if the score is null or the group has no mapping. ``key`` is a unique row ID column.
    """
    segments_expr = "sort_array(collect_list(struct(low_score, high_score, rate)))"
    lookup_df = aggregate(segments_df, keys, _map=segments_expr).selectExpr(
        *keys,
        "_map.low_score AS _lows",
        "_map.high_score AS _highs",
        "_map.rate AS _rates",
    )
    lookup_df = staged(lookup_df)
    (max_segments,) = lookup_df.selectExpr("max(size(_lows))").first()
    joined_df = lookup(scores_df, lookup_df, keys, spread_by=key)
    joined_df = with_bin(joined_df, "_i", "score", "_lows", max_segments or 1)
    fraction = "greatest(score - _highs[_i], 0) / (get(_lows, _i + 1) - _highs[_i])"
    interpolated = (
        f"_rates[_i] + coalesce({fraction} * (get(_rates, _i + 1) - _rates[_i]), 0)"
    )
    return joined_df.selectExpr(
        *quote_identifiers(scores_df.columns),
        f"IF(score IS NULL, NULL, {interpolated}) AS calibrated_prob",
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    pools = pools.sort_by("low_score")
    counts = np.stack([pools["n_rows"].to_numpy(), pools["n_positive"].to_numpy()])
    starts = np.arange(len(pools))
    while not (is_increasing := np.diff(counts[1] / counts[0], prepend=-1) > 0).all():
        starts, counts = starts[is_increasing], np.add.reduceat(
            counts, np.flatnonzero(is_increasing), axis=1
        )
    ends = np.append(starts[1:], len(pools)) - 1
    merged = {name: pools[name].take(starts) for name in pools.column_names}
    totals = {"n_rows": counts[0], "n_positive": counts[1]}
    return pa.table(merged | totals | {"high_score": pools["high_score"].take(ends)})
