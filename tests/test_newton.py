"""Tests for Newton solver convergence with separable data, outliers, collinearity and class imbalance."""

import numpy as np
import pytest

from tests.brute_force import Problem, make_class_weights
from wearwatch.learning import kernels, newton
from wearwatch.learning.training_set import Setting
from wearwatch.learning.validation import WARM_START_TOLERANCE, make_c_grid

SETTINGS = [
    Setting(c, penalty, weight_0)
    for c in make_c_grid(12)
    for penalty in ("l1", "l2")
    for weight_0 in (0.2, 0.8)
]
OUTLIER_STALL_SEEDS = (45, 50, 143, 171, 209)


def make_hard_problem(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    n_rows = rng.choice([2, 5, 12, 60, 2_000])
    features = rng.normal(size=(n_rows, 1)) + rng.choice([0.01, 1]) * rng.normal(
        size=(n_rows, 7)
    )
    latent_score = features[:, 0] + rng.choice([0, 0.5]) * rng.normal(size=n_rows)
    y = (latent_score >= np.quantile(latent_score, rng.choice([0.5, 0.93, 1]))).astype(
        int
    )
    features[rng.integers(n_rows), rng.integers(6)] *= rng.choice([1, 1e3])
    features[:, 6] = features[:, 0] - 3
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    return np.column_stack([np.ones(n_rows), scaled]), y


@pytest.mark.parametrize(
    ("tolerance", "allowed"), [(newton.TOLERANCE, 1e-6), (WARM_START_TOLERANCE, 1e-4)]
)
@pytest.mark.parametrize("seed", [*range(20), *OUTLIER_STALL_SEEDS])
def test_converges_to_minimum_for_all_hyperparameters(seed, tolerance, allowed):
    x, y = make_hard_problem(seed)
    weights = np.array([params.class_weights for params in SETTINGS])
    l1, l2 = map(
        np.array, zip(*(params.penalty_weights() for params in SETTINGS), strict=True)
    )
    models_per_pass = []

    def compute_expansion(
        model_indices: np.ndarray, coefs: np.ndarray
    ) -> newton.Expansion:
        models_per_pass.append(len(model_indices))
        sums = (
            weights[model_indices, k, None] * kernels.loss_sums(x[y == k].T, k, coefs)
            for k in (0, 1)
        )
        return newton.Expansion.unpack(sum(sums), x.shape[1])

    initial_coefs = np.zeros_like(l1)
    solution = newton.minimise(
        compute_expansion,
        l1,
        l2,
        initial_coefs,
        initial_coefs + np.abs(x).max(axis=0),
        tolerance,
    )
    assert len(models_per_pass) < 40 and solution.converged.all()
    for params, coefs in zip(SETTINGS, solution.coefs, strict=True):
        problem = Problem(params.c, params.penalty, make_class_weights(params.weight_0))
        reference_objective = problem.objective(x, y, problem.solve(x, y, start=coefs))
        assert problem.objective(x, y, coefs) <= reference_objective * (
            1 + allowed
        ), params


def test_large_margins_do_not_overflow():
    x = np.array([[1.0, 1.0], [1e4, -1e4]])
    ((loss, *gradient, _, _, _),) = kernels.loss_sums(x, 0, np.array([[0.0, 1.0]]))
    assert (loss, gradient) == (pytest.approx(1e4), pytest.approx([1, 1e4]))
