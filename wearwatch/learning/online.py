"""Incremental updates of a logistic regression model using only new examples.

Earlier examples are summarised by a Gaussian posterior: the coefficients and their precision
matrix. Each batch is fitted with that posterior as its prior, and the batch's Hessian is added to
the precision (a Laplace approximation). A sequence of updates therefore approximates a single fit
on all batches, with no learning rate to tune.

Each example contributes a quadratic approximation of its loss around its batch's coefficients.
Subtracting the same quadratic removes its contribution exactly.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from wearwatch.learning import newton
from wearwatch.learning.scaling import Scaler
from wearwatch.learning.training_set import Sample, TrainingSet

# Minimum prior precision for saved coefficients, equivalent to a standard deviation of 0.2 each.
MIN_PRECISION = 25.0


class BatchUpdate(NamedTuple):
    """The coefficients fitted for a batch and the current weights of its two classes."""

    coefs: Sequence[float]
    class_weights: Sequence[float]


class Belief(NamedTuple):
    """A Gaussian posterior: the coefficients (intercept first) and their inverse covariance."""

    coefs: np.ndarray
    precision: np.ndarray

    @classmethod
    def around(
        cls, coefs: Sequence[float], class_totals: Sequence[float] = (0, 0)
    ) -> "Belief":
        """Build a prior from a model fitted on z-scored rows with the given total class weights.

        Each coefficient's precision is the loss curvature of those rows at their mean probability.
        """
        negative_weight, positive_weight = class_totals
        curvature = (
            negative_weight * positive_weight / (negative_weight + positive_weight or 1)
        )
        return cls(np.array(coefs), max(curvature, MIN_PRECISION) * np.eye(len(coefs)))

    def without(
        self,
        dataset: TrainingSet,
        scaler: Scaler,
        batch_updates: Mapping[int, BatchUpdate],
    ) -> "Belief":
        """Return the posterior with the examples in ``dataset`` removed.

        ``batch_updates`` maps each part of ``dataset`` to the update that added it.
        """
        if not dataset.parts:
            return self
        points, weights = map(
            np.array, zip(*(batch_updates[part] for part in dataset.parts), strict=True)
        )
        samples = [dataset.sample([part], scaler) for part in dataset.parts]
        model_indices = np.arange(len(samples))
        _, gradients, hessians = dataset.loss_function(samples, model_indices, weights)(
            model_indices, points
        )
        total_gradient = gradients.sum(axis=0) + np.einsum(
            "mij,mj->i", hessians, self.coefs - points
        )
        precision = self.precision - hessians.sum(axis=0)
        return Belief(
            self.coefs + np.linalg.solve(precision, total_gradient), precision
        )

    def updated(
        self,
        dataset: TrainingSet,
        sample: Sample,
        class_weights: Sequence[float],
        forgetting_factor: float = 1.0,
    ) -> "Update":
        """Fit a sample with this prior. A ``forgetting_factor`` below 1 downweights older data."""
        precision = forgetting_factor * self.precision
        loss_fn = dataset.loss_function(
            [sample], np.zeros(1, dtype=int), np.array([class_weights])
        )
        losses = []

        def evaluate_objective(
            model_indices: np.ndarray, coefs: np.ndarray
        ) -> newton.Expansion:
            loss, gradient, hessian = loss_fn(model_indices, coefs)
            losses.append(float(loss[0]))
            prior_gradient = (coefs - self.coefs) @ precision
            prior_loss = np.sum(prior_gradient * (coefs - self.coefs), axis=1) / 2
            return newton.Expansion(
                loss + prior_loss, gradient + prior_gradient, hessian + precision
            )

        initial_coefs = self.coefs[None]
        no_penalty = np.zeros_like(initial_coefs)
        max_abs_values = np.array([sample.extremes])
        coefs = (
            newton.minimise(
                evaluate_objective,
                no_penalty,
                no_penalty,
                initial_coefs,
                max_abs_values,
            )
            .require_convergence()
            .coefs
        )
        (posterior_precision,) = evaluate_objective(
            np.zeros(1, dtype=int), coefs
        ).hessian
        return Update(Belief(coefs[0], posterior_precision), losses[0], losses[-1])


class Update(NamedTuple):
    """The new posterior and the sample's weighted log loss before and after the update."""

    belief: Belief
    loss_before: float
    loss_after: float
