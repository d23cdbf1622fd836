"""Feature standardisation (z-scoring) using the mean and population standard deviation."""

from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wearwatch.columns import MODEL_FEATURES
from wearwatch.functions.literals import double
from wearwatch.learning.kernels import compute_scales
from wearwatch.operators.frames import aggregate, with_columns

MAX_PARTS = 50_000


@dataclass(frozen=True)
class Scaler:
    """The per-feature means and scales used for standardisation."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, matrix_df: DataFrame) -> "Scaler | None":
        """Fit a scaler on the model matrix, or return ``None`` if it is empty."""
        means, variances = matrix_df.selectExpr(
            f"array({', '.join(f'avg({name})' for name in MODEL_FEATURES)})",
            f"array({', '.join(f'var_pop({name})' for name in MODEL_FEATURES)})",
        ).first()
        return None if None in means else cls.of(np.array(means), np.array(variances))

    @classmethod
    def of(cls, means: np.ndarray, variances: np.ndarray) -> "Scaler":
        """Build a scaler from moments. Constant features get scale 1 and standardise to 0."""
        return cls(
            tuple(means.tolist()), tuple(compute_scales(means, variances).tolist())
        )

    def apply(self, matrix_df: DataFrame) -> DataFrame:
        """Replace the feature columns with their z-scores."""
        z_score_exprs = {
            name: f"({name} - {double(mean)}) / {double(scale)}"
            for name, mean, scale in zip(
                MODEL_FEATURES, self.means, self.scales, strict=True
            )
        }
        return with_columns(matrix_df, **z_score_exprs)


class Moments(NamedTuple):
    """Class counts and per-feature mean, variance and range for a set of rows."""

    n_rows: int
    n_positive: int
    means: np.ndarray
    variances: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable["Moments"]) -> "Moments":
        """Combine the moments of several parts into pooled moments."""
        parts = list(parts)
        if not parts:
            return cls(0, 0, *np.zeros((4, len(MODEL_FEATURES))))
        sizes, positives, means, variances, mins, maxs = map(
            np.array, zip(*parts, strict=True)
        )
        mean = means[0] + np.average(means - means[0], axis=0, weights=sizes)
        variance = np.average(variances + (means - mean) ** 2, axis=0, weights=sizes)
        counts = int(sizes.sum()), int(positives.sum())
        return cls(*counts, mean, variance, mins.min(axis=0), maxs.max(axis=0))


def part_moments(
    blocks_df: DataFrame, max_parts: int = MAX_PARTS
) -> dict[Hashable, Moments]:
    """Compute the moments of each ``part`` of a packed matrix. Reject labels other than 0 and 1."""
    exploded_df = blocks_df.selectExpr("*", "posexplode(means) AS (i, m)")
    mean = "(sum(n_rows * m) / sum(n_rows))"
    within_var = "sum(n_rows * variances[i]) / sum(n_rows)"
    between_var = f"sum(n_rows * m * m) / sum(n_rows) - {mean} * {mean}"
    # Clamp the mean and between-block variance using the range of the block means, so constant
    # features stay exact.
    rows = aggregate(
        exploded_df,
        ["part", "i"],
        n_rows="sum(n_rows)",
        n_positive="sum(IF(label = 1, n_rows, 0))",
        is_binary="bool_and(label IN (0, 1))",
        mean=f"greatest(min(m), least(max(m), {mean}))",
        variance=f"{within_var} + greatest(0, least(pow(max(m) - min(m), 2), {between_var}))",
        low="min(lows[i])",
        high="max(highs[i])",
    ).take(max_parts * len(MODEL_FEATURES) + 1)
    if len(rows) > max_parts * len(MODEL_FEATURES):
        raise ValueError(f"cannot train on more than {max_parts} parts at once")
    if not all(row.is_binary for row in rows):
        raise ValueError(
            "training needs exactly two classes, but there are labels besides 0 and 1"
        )
    return {
        feature_stats[0].part: Moments(
            feature_stats[0].n_rows,
            feature_stats[0].n_positive,
            *np.transpose(
                [(row.mean, row.variance, row.low, row.high) for row in feature_stats]
            ),
        )
        for feature_stats in batched(sorted(rows), len(MODEL_FEATURES))
    }
