"""NumPy kernels that evaluate many logistic models at once on a partition of the model matrix.

Data arrays have shape ``(n_features, n_rows)``, so each feature is contiguous in memory.
Coefficient vectors start with the intercept.
"""

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum rows and cells (rows * models) per tile, so temporary arrays fit in the CPU cache.
_TILE_ROWS = 1_024
_TILE_CELLS = 32_768


def group_moments(
    features: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute feature means and variances per contiguous row group; exact for constant values."""
    starts = np.cumsum(sizes) - sizes
    offsets = features - np.repeat(features[:, starts], sizes, axis=1)
    mean_offsets = np.add.reduceat(offsets, starts, axis=1) / sizes
    deviations = offsets - np.repeat(mean_offsets, sizes, axis=1)
    return (
        features[:, starts] + mean_offsets,
        np.add.reduceat(deviations**2, starts, axis=1) / sizes,
    )


def compute_scales(means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return standard deviations for scaling, or 1 for features constant up to rounding error."""
    stds = np.sqrt(variances)
    return np.where(stds > 1e-13 * np.abs(means), stds, 1.0)


def build_design_matrix(
    features: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardise the features and prepend a vector of ones for the intercept."""
    x = np.ones((len(features) + 1, features.shape[1]))
    np.subtract(features, means, out=x[1:])
    x[1:] /= scales
    return x


def loss_sums(x: np.ndarray, label: int, coefs: np.ndarray) -> np.ndarray:
    """Sum each model's log loss, gradient and upper Hessian triangle over rows sharing a label."""
    n_terms = len(x)
    triu_rows, triu_cols = np.triu_indices(n_terms)
    sums = np.zeros((len(coefs), 1 + n_terms + len(triu_rows)))
    for tile, model_batches in _iter_tiles(x * (1 - 2 * label), len(coefs)):
        products = tile[triu_rows] * tile[triu_cols]
        for batch in model_batches:
            loss, grad, hess = row_terms(coefs[batch] @ tile)
            sums[batch, 0] += loss.sum(axis=1)
            sums[batch, 1 : 1 + n_terms] += grad @ tile.T
            sums[batch, 1 + n_terms :] += hess @ products.T
    return sums


def grouped_loss_sums(
    x: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    coefs: np.ndarray,
) -> np.ndarray:
    """Compute the same sums as ``loss_sums``, with one contiguous weighted row group per model."""
    triu_rows, triu_cols = np.triu_indices(len(x))
    signed_x = x * (1 - 2 * labels)
    loss, grad, hess = row_terms(
        np.sum(np.repeat(coefs.T, sizes, axis=1) * signed_x, axis=0)
    )
    weighted_x = weights * hess * x
    starts = np.cumsum(sizes) - sizes
    products = (weighted_x[i] * x[j] for i, j in zip(triu_rows, triu_cols, strict=True))
    terms = chain([weights * loss], weights * grad * signed_x, products)
    return np.column_stack([np.add.reduceat(term, starts) for term in terms])


def confusion_sums(x: np.ndarray, label: int, coefs: np.ndarray) -> np.ndarray:
    """Count each model's tn, fp, fn and tp over rows sharing a label.

    Most rows are far enough from every decision boundary that all models predict the same class.
    These rows are counted once instead of being scored per model.
    """
    min_coefs = coefs.min(axis=0)
    max_coefs = coefs.max(axis=0)
    mid_margin = (min_coefs + max_coefs) / 2 @ x
    radius = (max_coefs - min_coefs) / 2 @ np.abs(x) + 1e-9
    sums = np.zeros((len(coefs), 4))
    sums[:, 2 * label + 1] = np.count_nonzero(mid_margin > radius)
    for tile, model_batches in _iter_tiles(
        x[:, np.abs(mid_margin) <= radius], len(coefs)
    ):
        for batch in model_batches:
            packed_preds = np.packbits(coefs[batch] @ tile > 0, axis=1)
            sums[batch, 2 * label + 1] += np.bitwise_count(packed_preds).sum(axis=1)
    sums[:, 2 * label] = x.shape[1] - sums[:, 2 * label + 1]
    return sums


def _iter_tiles(
    x: np.ndarray, n_models: int
) -> Iterator[tuple[np.ndarray, list[slice]]]:
    """Yield tiles of rows, each with the slices that split the models into batches."""
    for offset in range(0, x.shape[1], _TILE_ROWS):
        tile = np.ascontiguousarray(x[:, offset : offset + _TILE_ROWS])
        batch_size = _TILE_CELLS // max(tile.shape[1], 32)
        yield tile, [
            slice(start, start + batch_size) for start in range(0, n_models, batch_size)
        ]


def row_terms(against: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-row log loss and its first and second derivatives.

    ``against`` holds the margins, signed so that positive values favour the incorrect class.
    """
    # Clip large margins to avoid overflow in exp(). The loss grows linearly past the limit.
    excess = np.maximum(against - 700, 0) if against.max() > 700 else None
    odds = np.exp(against if excess is None else against - excess, out=against)
    denominator = odds + 1
    p_correct = np.reciprocal(denominator)
    p_incorrect = np.multiply(odds, p_correct, out=odds)
    loss = np.log(denominator, out=denominator)
    return (
        loss if excess is None else loss + excess,
        p_incorrect,
        np.multiply(p_incorrect, p_correct, out=p_correct),
    )
