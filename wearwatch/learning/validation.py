"""Batched cross-validation of hyperparameter settings."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

import numpy as np

from wearwatch.learning.training_set import Sample, Setting, TrainingSet
from wearwatch.operators.splits import N_FOLDS

# Search range for the inverse regularisation strength C, as powers of ten.
C_EXPONENTS = (-4, 4)

# Warm-start fits only initialise other fits, so a loose tolerance is enough.
WARM_START_TOLERANCE = 0.03


class Split(NamedTuple):
    """A training sample and its held-out test sample."""

    train: Sample
    test: Sample


def make_c_grid(n_values: int) -> list[float]:
    """Return ``n_values`` ascending, log-spaced values of C, starting at the lower bound."""
    low, high = C_EXPONENTS
    return [
        10.0 ** (low + (high - low) * i / max(n_values - 1, 1)) for i in range(n_values)
    ]


def fold_splits(
    data: TrainingSet,
    get_fold: Callable[[Hashable], int | None] = lambda part: part,
    n_folds: int = N_FOLDS,
) -> list[Split]:
    """Build k-fold splits, holding out each fold in turn. Parts without a fold are excluded.

    All splits use the scaler of the whole training set.
    """
    scaler = data.sample().scaler
    fold_by_part = {
        part: fold for part in data.parts if (fold := get_fold(part)) is not None
    }
    return [
        Split(
            data.sample(
                [part for part, fold in fold_by_part.items() if fold != held_out],
                scaler,
            ),
            data.sample(
                [part for part, fold in fold_by_part.items() if fold == held_out],
                scaler,
            ),
        )
        for held_out in range(n_folds)
    ]


def warm_start(
    data: TrainingSet,
    settings: Sequence[Setting],
    initial_coefs: np.ndarray | None = None,
) -> np.ndarray:
    """Fit each setting on all rows, giving coefficients that folds refine in a step or two."""
    return data.fit(
        [data.sample()], settings, initial_coefs, WARM_START_TOLERANCE
    ).coefs[0]


def cross_validate(
    data: TrainingSet,
    splits: Sequence[Split],
    settings: Sequence[Setting],
    initial_coefs: np.ndarray | None = None,
) -> np.ndarray:
    """Return held-out confusion counts (tn, fp, fn, tp), indexed by split and then by setting."""
    fits = data.fit([split.train for split in splits], settings, initial_coefs)
    return data.confusion([split.test for split in splits], fits.coefs)


def mean_accuracy(counts: np.ndarray) -> np.ndarray:
    """Return each setting's unweighted mean accuracy over the non-empty folds.

    The result is rounded to remove floating-point noise from summation order, so equal means tie.
    """
    counts = counts[counts.any(axis=(1, 2))]
    accuracies = (counts[..., 0] + counts[..., 3]) / counts.sum(axis=-1)
    return np.rint(accuracies.mean(axis=0) * 1e14) / 1e14


def f1_scores(counts: np.ndarray) -> np.ndarray:
    """Return the F1 score of class 1 for each set of confusion counts, or 0 where undefined."""
    _, fp, fn, tp = np.moveaxis(counts, -1, 0)
    return 2 * tp / np.maximum(2 * tp + fp + fn, 1)
