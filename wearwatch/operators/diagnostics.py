"""Classifier diagnostics: confusion matrices, score histograms and calibration tables.

The input has grouping columns, a 0/1 ``label``, the predicted class ``pred`` and the
positive-class probability ``score``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf

from wearwatch.functions.literals import string
from wearwatch.functions.metrics import (
    CONFUSION_CELL_NAMES,
    CONFUSION_CELLS,
    DECISION_THRESHOLD,
    confusion_counts,
)
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.operators.splits import SEED
from wearwatch.sources.scratch import materialize_small

HISTOGRAM_BINS = 25
CALIBRATION_BINS = 10
RESAMPLES = 10_000


def filter_valid_scores(score_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the score log entries with a class of 0 or 1 and a probability in [0, 1].

    Duplicates are kept. ``pred`` is 1 when the score is strictly above the decision threshold.
    """
    return score_log.filter(
        "true_class IN (0, 1) AND prob_pos BETWEEN 0 AND 1"
    ).selectExpr(
        "score_id",
        "scorer",
        "true_class AS label",
        "abs(prob_pos) AS score",
        f"INT(prob_pos > {DECISION_THRESHOLD}) AS pred",
        *extra_cols,
    )


def confusion_totals(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with the ``tn``, ``fp``, ``fn`` and ``tp`` counts."""
    return aggregate(scores, keys, **confusion_counts())


def confusion_cells(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each group's totals into four rows, one per named confusion matrix cell."""
    stack_args = ", ".join(
        f"{i // 2}, {i % 2}, {string(name)}, {cell}"
        for i, (cell, name) in enumerate(
            zip(CONFUSION_CELLS, CONFUSION_CELL_NAMES, strict=True)
        )
    )
    return totals.selectExpr(
        *keys, f"stack(4, {stack_args}) AS (actual, predicted, cell_name, n_rows)"
    )


def score_bounds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's min and max score, padded by 0.5 on each side if they are equal."""
    padding = "IF(min(score) = max(score), 0.5D, 0D)"
    return aggregate(
        scores, keys, low=f"min(score) - {padding}", high=f"max(score) + {padding}"
    )


def with_score_bin(
    scores: DataFrame,
    keys: Sequence[str],
    bounds: DataFrame | None = None,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Add the group's ``low`` and ``high`` score bounds and the row's histogram ``bin_no``."""
    bounds = materialize_small(score_bounds(scores, keys) if bounds is None else bounds)
    return with_columns(
        lookup(scores, bounds, keys, spread_by="score"),
        bin_no=f"INT(least(floor({n_bins} * (score - low) / (high - low)), {n_bins - 1}))",
    )


def score_histogram(
    scores: DataFrame,
    keys: Sequence[str],
    bounds: DataFrame | None = None,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute each group's score density in equal-width bins between its ``score_bounds``.

    The last bin includes its upper edge.
    """
    binned = with_score_bin(scores, keys, bounds, n_bins)
    bins = _aggregate_all_bins(binned, [*keys, "low", "high"], n_bins)
    return with_columns(bins, width=f"(high - low) / {n_bins}").selectExpr(
        *keys,
        "bin_no",
        "low + bin_no * width AS bin_low",
        "low + bin_no * width + width AS bin_high",
        "n_rows",
        "try_divide(n_rows, group_size * width) AS density",
    )


def calibration(
    scores: DataFrame, keys: Sequence[str], n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute predicted rate, observed rate and Brier score per equal-width probability bin."""
    bins = _aggregate_all_bins(
        with_columns(
            scores, bin_no=f"INT(least(floor({n_bins} * score), {n_bins - 1}))"
        ),
        keys,
        n_bins,
        mean_prob="avg(score)",
        observed_rate="avg(label)",
        brier="avg((score - label) * (score - label))",
    )
    return bins.drop("group_size")


def with_f1_interval(
    totals: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Add the bootstrap confidence interval (``f1_low``, ``f1_high``) to confusion totals.

    A resample's F1 depends only on its four confusion counts, which are multinomial. Sampling the
    counts directly is equivalent to resampling rows, at a cost independent of the row count.
    """
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_f1_interval(counts: list[int]) -> list[float]:
        n_rows = sum(counts)
        samples = np.random.default_rng(seed).multinomial(
            n_rows, np.divide(counts, n_rows), n_resamples
        )
        _, fp, fn, tp = samples.T
        f1 = 2 * tp / np.maximum(2 * tp + fp + fn, 1)
        return np.quantile(f1, quantile_levels, method="inverted_cdf").tolist()

    @arrow_udf("array<double>")
    def f1_interval_udf(group_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(bootstrap_f1_interval, group_counts.to_pylist()), pa.list_(pa.float64())
        )

    intervals = totals.withColumn("ends", f1_interval_udf(array(*CONFUSION_CELLS)))
    return intervals.selectExpr(
        "* EXCEPT (ends)", "ends[0] AS f1_low", "ends[1] AS f1_high"
    )


def _aggregate_all_bins(
    rows: DataFrame, keys: Sequence[str], n_bins: int, **agg_exprs: str
) -> DataFrame:
    """Aggregate by group and ``bin_no``, including empty bins with ``n_rows`` 0 and null values."""
    bin_stats = aggregate(rows, [*keys, "bin_no"], n_rows="count(*)", **agg_exprs)
    map_entry = f"struct(bin_no, struct({', '.join(['n_rows', *agg_exprs])}))"
    groups = aggregate(
        bin_stats,
        keys,
        bins=f"map_from_entries(collect_list({map_entry}))",
        group_size="sum(n_rows)",
    )
    return with_columns(
        groups, bin_no=f"explode(sequence(0, {n_bins - 1}))"
    ).selectExpr(
        *keys,
        "bin_no",
        "coalesce(bins[bin_no].n_rows, 0) AS n_rows",
        *(f"bins[bin_no].{name} AS {name}" for name in agg_exprs),
        "group_size",
    )
