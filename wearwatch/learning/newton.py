"""Newton's method with L1 and L2 penalties, vectorised over many small models.

With seven features, a model's loss, gradient and Hessian are 45 values that are additive over
rows. One pass over the data can therefore compute a Newton step for thousands of models, and a
few passes fit them all. Coefficient vectors start with the intercept.
"""

import logging
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

logger = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fit converges when a step changes typical margins by less than this. The remaining error is
# roughly its square.
TOLERANCE = 2e-3
MAX_PASSES = 100

# The final step of a fit must not change any row's margin by more than this.
_OUTLIER_STEP = 0.75
_MAX_SIGN_CHANGES = 100

# Relative precision of shared loss sums. A smaller increase in the objective is not an overshoot.
_LOSS_NOISE = 1e-8


class Expansion(NamedTuple):
    """The loss, gradient and Hessian of each model at given coefficients."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def unpack(cls, sums: np.ndarray, width: int) -> "Expansion":
        """Build an expansion from the packed rows returned by ``kernels.loss_sums``."""
        hessian = np.empty((len(sums), width, width))
        row_idx, col_idx = np.triu_indices(width)
        hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = sums[
            :, 1 + width :
        ]
        return cls(sums[:, 0], sums[:, 1 : 1 + width], hessian)


class Solution(NamedTuple):
    """The coefficients, unpenalised loss and convergence flag of each model."""

    coefs: np.ndarray
    loss: np.ndarray
    converged: np.ndarray

    def require_convergence(self) -> "Solution":
        """Return this solution, or raise ``ArithmeticError`` if any model did not converge."""
        if n_unconverged := np.count_nonzero(~self.converged):
            raise ArithmeticError(
                f"{n_unconverged} models did not converge in {MAX_PASSES} passes"
            )
        return self


def penalty(coefs: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Compute each model's penalty from per-coefficient L1 and L2 weights."""
    return np.sum(l1 * np.abs(coefs) + l2 * coefs**2 / 2, axis=-1)


def minimise(
    loss_fn: Callable[[np.ndarray, np.ndarray], Expansion],
    l1: np.ndarray,
    l2: np.ndarray,
    start: np.ndarray,
    max_abs_values: np.ndarray,
    tolerance: float = TOLERANCE,
) -> Solution:
    """Minimise the penalised loss for each row of ``start`` using damped proximal Newton steps.

    ``loss_fn(model_indices, coefs)`` evaluates the given models, in ascending index order, in one
    pass over the data. Converged models are excluded from later passes. Coefficients are rounded
    to a grid finer than the tolerance, so near-identical models share a single evaluation. The
    larger the dataset, the more models in a search coincide.

    ``max_abs_values`` holds the maximum absolute value of each term in each model's rows. An
    extreme outlier can keep steps small far from the minimum. Its own margin then changes by about
    1 per step, so iteration continues until no row's margin can have changed that much.
    """
    coefs, trial = start.copy(), start.copy()
    loss = np.zeros(len(start))
    best_objective = np.full(len(start), np.inf)
    grid_spacing = np.full(len(start), tolerance / 4)
    active = np.arange(len(start))
    for _ in range(MAX_PASSES):
        if not active.size:
            break
        point = (
            np.rint(trial[active] / grid_spacing[active, None])
            * grid_spacing[active, None]
        )
        expansion = loss_fn(active, point)
        objective = expansion.loss + penalty(point, l1[active], l2[active])
        improved = objective <= best_objective[active] * (1 + _LOSS_NOISE)

        accepted = active[improved]
        rejected = active[~improved]
        coefs[accepted], best_objective[accepted] = point[improved], objective[improved]
        expansion = Expansion(*(field[improved] for field in expansion))
        trial[accepted] = _solve_quadratic_subproblem(
            expansion, coefs[accepted], l1[accepted], l2[accepted]
        )
        trial[rejected] = (trial[rejected] + coefs[rejected]) / 2
        step_size = np.abs(trial - coefs).max(axis=1)

        step = trial[accepted] - coefs[accepted]
        curvature = np.einsum("mi,mij,mj->m", step, expansion.hessian, step)
        converged = curvature <= tolerance**2 * expansion.hessian[:, 0, 0]
        converged &= (
            np.abs(step * max_abs_values[accepted]).sum(axis=1) <= _OUTLIER_STEP
        )
        loss_delta = np.sum(expansion.gradient * step, axis=1) + curvature / 2
        coefs[accepted[converged]] = trial[accepted[converged]]
        loss[accepted] = expansion.loss + np.where(converged, loss_delta, 0)

        active = np.union1d(
            accepted[~converged], rejected[step_size[rejected] > tolerance**2]
        )
        # Keep the grid much finer than the step, otherwise rounding could cancel the step.
        while (too_coarse := active[grid_spacing[active] > step_size[active] / 4]).size:
            grid_spacing[too_coarse] /= 4
        grid_spacing[rejected] /= 4
    return Solution(coefs, loss, ~np.isin(np.arange(len(start)), active))


def _solve_quadratic_subproblem(
    expansion: Expansion, point: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """Minimise the penalised second-order loss exactly, using an active-set method.

    With the signs of the non-zero coefficients fixed, the minimum solves a linear system. A
    coefficient that would change sign is clamped to zero, and a zero coefficient is released when
    its absolute gradient exceeds its L1 weight. Slight damping keeps the system non-singular when
    two features are identical.
    """
    identity = np.eye(point.shape[1])
    damping = 1e-9 * expansion.hessian[:, 0, 0] + 1e-12
    damped_hessian = expansion.hessian + damping[:, None, None] * identity
    lhs = damped_hessian + l2[:, :, None] * identity
    rhs = np.einsum("mij,mj->mi", damped_hessian, point) - expansion.gradient
    if not l1.any():
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

    coefs, signs = point.copy(), np.sign(point)
    pending = np.arange(len(point))
    for _ in range(_MAX_SIGN_CHANGES):
        if not pending.size:
            break
        a, b, l1_weight, sign, current = (
            arr[pending] for arr in (lhs, rhs, l1, signs, coefs)
        )
        is_free = (l1_weight == 0) | (sign != 0)
        system = np.where(is_free[:, :, None] & is_free[:, None, :], a, identity)
        target = np.linalg.solve(
            system, ((b - l1_weight * sign) * is_free)[:, :, None]
        )[:, :, 0]

        crosses_zero = (l1_weight > 0) & (target * sign < 0)
        step_limits = np.divide(
            current, current - target, out=np.ones_like(current), where=crosses_zero
        )
        step_size = step_limits.min(axis=1, keepdims=True)
        clamped = crosses_zero & (step_limits <= step_size)
        current = np.where(clamped, 0, current + step_size * (target - current))
        sign[clamped] = 0

        residual = b - np.einsum("mij,mj->mi", a, current)
        violation = np.where(
            is_free | crosses_zero.any(axis=1, keepdims=True),
            0,
            np.abs(residual) - l1_weight,
        )
        released = (violation > 1e-3 * damping[pending, None]) & (
            identity[violation.argmax(axis=1)] > 0
        )
        coefs[pending], signs[pending] = current, np.where(
            released, np.sign(residual), sign
        )
        pending = pending[(clamped | released).any(axis=1)]
    if pending.size:
        logger.warning(
            "the signs of %d models did not settle within a step", pending.size
        )
    return coefs
