"""Fast approximation of loss sums for many similar models.

Models in a hyperparameter search differ little across folds and adjacent penalties. The loss is
therefore Taylor-expanded to fourth order around a few anchor models, and their neighbours are
evaluated from those polynomials. No rows are subsampled: every row contributes to every model.
"""

import sys
from itertools import combinations_with_replacement
from math import comb, factorial, prod

import numpy as np
from pyspark import cloudpickle

from wearwatch.columns import MODEL_TERMS
from wearwatch.learning.kernels import loss_sums, row_terms

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum RMS difference between the margins of a neighbour and its anchor. The gradient error is
# below the fourth power of this value, comparable to the residual after the final Newton step.
_NEIGHBOURHOOD_RADIUS = 0.03
# Rows whose margin could differ by more than this many radii are evaluated exactly for each model.
_OUTLIER_THRESHOLD = 10

# Below these sizes the Taylor expansion is slower than exact evaluation.
_MIN_ROWS = 1_000
_MIN_MODELS = 256
_MIN_NEIGHBOURS = 5

# Stop searching for anchors after this many consecutive models with too few neighbours.
_MAX_MISSES = 24

_TAYLOR_ORDER = 4
_TILE_ROWS = 256

_TAYLOR_TERMS = [
    term
    for degree in range(_TAYLOR_ORDER + 1)
    for term in combinations_with_replacement(range(len(MODEL_TERMS)), degree)
]
_TERM_INDEX = {term: idx for idx, term in enumerate(_TAYLOR_TERMS)}
_FACTORIALS = np.array(
    [prod(factorial(term.count(i)) for i in set(term)) for term in _TAYLOR_TERMS]
)

# For the loss, gradient and Hessian: the index of the derivative multiplying each offset monomial.
_SERIES_INDICES = [
    np.array(
        [
            [
                _TERM_INDEX[tuple(sorted(term + power))]
                for power in _TAYLOR_TERMS
                if len(term + power) <= _TAYLOR_ORDER
            ]
            for term in _TAYLOR_TERMS
            if len(term) == degree
        ]
    )
    for degree in range(3)
]


def shared_loss_sums(x: np.ndarray, label: int, coefs: np.ndarray) -> np.ndarray:
    """Approximate ``kernels.loss_sums`` with one Taylor expansion per group of nearby models."""
    if x.shape[1] < _MIN_ROWS or len(coefs) < _MIN_MODELS:
        return loss_sums(x, label, coefs)
    eigvals, eigvecs = np.linalg.eigh(x @ x.T / x.shape[1])
    scales = np.sqrt(np.maximum(eigvals, 1e-4))
    groups = _find_neighbourhoods(coefs @ eigvecs * scales)
    if sum(map(len, groups)) < _MIN_MODELS:
        return loss_sums(x, label, coefs)

    is_grouped = np.isin(np.arange(len(coefs)), np.concatenate(groups))
    is_outlier = np.linalg.norm((eigvecs / scales).T @ x, axis=0) > _OUTLIER_THRESHOLD
    sums = np.empty((len(coefs), sum(map(len, _SERIES_INDICES))))
    sums[is_grouped] = loss_sums(x[:, is_outlier], label, coefs[is_grouped])
    if not is_grouped.all():
        sums[~is_grouped] = loss_sums(x, label, coefs[~is_grouped])

    anchors = coefs[[group[0] for group in groups]]
    derivatives = _loss_derivatives(
        x.compress(~is_outlier, axis=1) * (1 - 2 * label), anchors
    )
    for group, anchor, anchor_derivs in zip(groups, anchors, derivatives, strict=True):
        powers = (
            np.concatenate(_monomials((coefs[group] - anchor).T)) / _FACTORIALS[:, None]
        )
        sums[group] += np.concatenate(
            [anchor_derivs[idx] @ powers[: idx.shape[1]] for idx in _SERIES_INDICES]
        ).T
    return sums


def _find_neighbourhoods(places: np.ndarray) -> list[np.ndarray]:
    """Group the indices of models that lie within ``_NEIGHBOURHOOD_RADIUS`` of an anchor.

    Each group starts with its anchor. Groups smaller than ``_MIN_NEIGHBOURS`` are omitted.
    """
    remaining = np.random.default_rng(0).permutation(len(places))
    places = places[remaining].T.copy()
    groups = []
    misses = 0
    while remaining.size and misses < _MAX_MISSES:
        is_close = (
            np.square(places - places[:, :1]).sum(axis=0) <= _NEIGHBOURHOOD_RADIUS**2
        )
        misses += 1
        if np.count_nonzero(is_close) >= _MIN_NEIGHBOURS:
            groups.append(remaining[is_close])
            misses = 0
        remaining = remaining[~is_close]
        places = places.compress(~is_close, axis=1)
    return groups


def _loss_derivatives(signed_x: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the summed loss's partial derivatives at each anchor, in ``_TAYLOR_TERMS`` order."""
    sums = np.zeros((len(anchors), len(_FACTORIALS)))
    for offset in range(0, signed_x.shape[1], _TILE_ROWS):
        powers = _monomials(signed_x[:, offset : offset + _TILE_ROWS])
        loss, grad, hess = row_terms(anchors @ powers[1])
        derivatives = (loss, grad, hess, hess * (1 - 2 * grad), hess * (1 - 6 * hess))
        sums += np.hstack(
            [deriv @ power.T for deriv, power in zip(derivatives, powers, strict=True)]
        )
    return sums


def _monomials(x: np.ndarray) -> list[np.ndarray]:
    """Return the monomials of the rows of ``x`` for each degree, in ``_TAYLOR_TERMS`` order."""
    powers = [np.ones((1, x.shape[1]))]
    for degree in range(_TAYLOR_ORDER):
        products = np.empty((comb(len(x) + degree, degree + 1), x.shape[1]))
        offset = 0
        for i, row in enumerate(x):
            n = comb(len(x) - i + degree - 1, degree)
            np.multiply(row, powers[-1][-n:], out=products[offset : offset + n])
            offset += n
        powers.append(products)
    return powers
