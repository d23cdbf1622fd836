"""Naive NumPy reference implementations of fitting and cross-validation, independent of the jobs."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.support import run_sql_as_pandas
from wearwatch.plans.common_sql import MODEL_INPUTS
from wearwatch.plans.features_sql import MODEL_MATRIX

FEATURES = list(MODEL_INPUTS)


class Problem(NamedTuple):
    """Logistic regression objective: the penalty plus ``c`` times the class-weighted log loss."""

    c: float = 1.0
    penalty: str = "l2"
    weights: tuple[float, float] = (0.4, 0.6)

    def objective(self, x: np.ndarray, y: np.ndarray, coefs: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * y) * (x @ coefs))
        reg_term = (
            np.abs(coefs[1:]).sum()
            if self.penalty == "l1"
            else coefs[1:] @ coefs[1:] / 2
        )
        return reg_term + self.c * np.take(self.weights, y) @ losses

    def violation(self, x: np.ndarray, y: np.ndarray, coefs: np.ndarray) -> float:
        """Return the maximum violation of the optimality conditions, normalized by total weight."""
        weights = self.c * np.take(self.weights, y)
        grad = x.T @ (weights * (predict_proba(x, coefs) - y))
        if self.penalty == "l2":
            grad[1:] += coefs[1:]
        else:
            violation_at_zero = np.maximum(np.abs(grad[1:]) - 1, 0)
            grad[1:] = np.where(
                coefs[1:] == 0, violation_at_zero, grad[1:] + np.sign(coefs[1:])
            )
        return np.abs(grad).max() / weights.sum()

    def solve(
        self, x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None
    ) -> np.ndarray:
        """Minimize the objective using Newton's method with backtracking line search.

        The L1 penalty is replaced by a sequence of increasingly tight smooth approximations.
        """
        coefs = np.zeros(x.shape[1]) if start is None else start
        if len(set(y)) < 2:
            return np.eye(x.shape[1])[0] * (99 if y.any() else -99)
        weights = self.c * np.take(self.weights, y)
        reg_mask = np.arange(x.shape[1]) > 0
        for smoothing in [1e-2, 1e-4, 1e-6, 1e-8] if self.penalty == "l1" else [None]:

            def regularizer(b, smoothing=smoothing):
                if smoothing is None:
                    return b**2 / 2, b, np.ones_like(b)
                smooth_abs = np.hypot(b, smoothing)
                return smooth_abs, b / smooth_abs, smoothing**2 / smooth_abs**3

            def loss(b):
                return regularizer(b)[0] @ reg_mask + weights @ np.logaddexp(
                    0, (1 - 2 * y) * (x @ b)
                )

            for _ in range(200):
                p, (_, reg_grad, reg_curvature) = predict_proba(x, coefs), regularizer(
                    coefs
                )
                gradient = x.T @ (weights * (p - y)) + reg_grad * reg_mask
                hessian = (x.T * (weights * p * (1 - p))) @ x + np.diag(
                    reg_curvature * reg_mask
                )
                hessian += np.diag(1e-12 * np.diag(hessian) + 1e-14)
                step = np.linalg.solve(hessian, gradient)
                current_loss = loss(coefs)
                if gradient @ step < 1e-13 * current_loss:
                    break
                while (
                    loss(coefs - step) > current_loss - 0.1 * gradient @ step
                    and step.any()
                ):
                    step = step / 2
                coefs = coefs - step
        return coefs


def make_class_weights(weight_0: float) -> tuple[float, float]:
    return weight_0, 1 - weight_0


def predict_proba(x: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x @ coefs / 2)) / 2


def standardize_features(
    df: pd.DataFrame, by: pd.DataFrame | None = None
) -> np.ndarray:
    """Standardize features by the mean and std of ``by`` (default ``df``); prepend an intercept."""
    reference = (df if by is None else by)[FEATURES].to_numpy(float)
    scales = np.where(reference.std(axis=0) > 1e-12, reference.std(axis=0), 1)
    scaled = (df[FEATURES].to_numpy(float) - reference.mean(axis=0)) / scales
    return np.column_stack([np.ones(len(df)), scaled])


def load_fleet_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Load the standardized model matrix and labels, ordered by machine and cycle."""
    df = run_sql_as_pandas(data_dir, f"{MODEL_MATRIX} ORDER BY equipment_id, seq")
    return standardize_features(df), df.label.to_numpy()


def assign_folds(y: np.ndarray) -> np.ndarray:
    fold_ids = np.zeros(len(y), dtype=int)
    for label in (0, 1):
        for fold, indices in enumerate(np.array_split(np.flatnonzero(y == label), 6)):
            fold_ids[indices] = fold
    return fold_ids


def cross_val_probabilities(
    problem: Problem, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    fold_ids = assign_folds(y)
    probabilities = np.zeros(len(y))
    coefs = None
    for fold in set(fold_ids):
        test = fold_ids == fold
        coefs = problem.solve(x[~test], y[~test], start=coefs)
        probabilities[test] = predict_proba(x[test], coefs)
    return probabilities


def mean_cv_score(metric, problem: Problem, x: np.ndarray, y: np.ndarray) -> float:
    pred = cross_val_probabilities(problem, x, y) > 0.5
    fold_ids = assign_folds(y)
    return np.mean(
        [metric(y[fold_ids == fold], pred[fold_ids == fold]) for fold in set(fold_ids)]
    )


def nested_cv_f1(
    n_cs: int, weight_0: float, penalty: str, x: np.ndarray, y: np.ndarray
) -> float:
    return np.mean(
        [score for _, score in nested_cv_results(n_cs, weight_0, penalty, x, y)]
    )


def nested_cv_results(
    n_cs: int, weight_0: float, penalty: str, x: np.ndarray, y: np.ndarray
) -> list[tuple[float, float]]:
    """Return the selected C and its F1 score for each outer fold."""
    fold_ids, results = assign_folds(y), []
    problems = [
        Problem(c, penalty, make_class_weights(weight_0))
        for c in np.logspace(-4, 4, n_cs)
    ]
    for fold in range(6):
        train, test = fold_ids != fold, fold_ids == fold
        inner_scores = [
            mean_cv_score(accuracy, problem, x[train], y[train]) for problem in problems
        ]
        best = problems[np.argmax(np.around(inner_scores, 12))]
        results.append(
            (best.c, f1(y[test], x[test] @ best.solve(x[train], y[train]) > 0))
        )
    return results


def accuracy(y: np.ndarray, pred: np.ndarray) -> float:
    return np.mean(y == pred)


def f1(y: np.ndarray, pred: np.ndarray) -> float:
    return 2 * np.sum(y * pred) / max(y.sum() + pred.sum(), 1)


def log_loss(y: np.ndarray, margins: np.ndarray) -> float:
    return np.logaddexp(0, (1 - 2 * y) * margins).mean()


def pairwise_auc(y: np.ndarray, scores: np.ndarray) -> float:
    if len(set(y)) < 2:
        return np.nan
    return (np.sign(scores[y == 1, None] - scores[None, y == 0]).mean() + 1) / 2
