"""Distributed fitting of class-weighted, penalised logistic regressions."""

import logging
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wearwatch.columns import MODEL_FEATURES, MODEL_TERMS
from wearwatch.learning import kernels, newton
from wearwatch.learning.neighbours import shared_loss_sums
from wearwatch.learning.passes import (
    Audience,
    Kernel,
    Requests,
    pack_blocks,
    sum_over_blocks,
)
from wearwatch.learning.scaling import MAX_PARTS, Moments, Scaler, part_moments
from wearwatch.sources.scratch import cached
from wearwatch.sources.tables import small_table

logger = logging.getLogger(__name__)

PENALTIES = ("l1", "l2")

# A pass runs one task per core, unless the rows per task would fall outside these bounds.
MIN_TASK_ROWS = 1_000
MAX_TASK_ROWS = 4_000_000

# Tasks incur overhead for each part they process. If there are many parts and none exceeds this
# size, the data is repartitioned so that each part goes to a single task.
SMALL_PART_ROWS = 50_000

# Intercept magnitude for a model trained on a single class, so that it always predicts that class.
_SATURATED_MARGIN = 50.0
# An L1 weight larger than any gradient, which forces a coefficient to zero.
_PROHIBITIVE_PENALTY = 1e100


@dataclass(frozen=True)
class Setting:
    """Settings for one fit, which minimises the penalty plus ``c`` times the weighted log loss sum.

    The penalty is the sum of the absolute coefficients (``l1``) or half the sum of their squares
    (``l2``). The intercept is never penalised. Class 0 has weight ``weight_0`` and class 1 has
    ``1 - weight_0``; with ``None`` both weights are 1. Features in ``without`` are excluded.
    """

    c: float = 1.0
    penalty: str = "l2"
    weight_0: float | None = 0.4
    without: frozenset[str] = frozenset()

    def __post_init__(self):
        if self.penalty not in PENALTIES:
            raise ValueError(
                f"the penalty must be one of {PENALTIES}, not {self.penalty!r}"
            )
        if self.c <= 0 or min(self.class_weights) <= 0:
            raise ValueError("c and both class weights must be positive")

    @property
    def class_weights(self) -> tuple[float, float]:
        """The weights of class 0 and class 1."""
        return (
            (1.0, 1.0) if self.weight_0 is None else (self.weight_0, 1 - self.weight_0)
        )

    def parameters(self) -> dict[str, object]:
        """Return the hyperparameters to record with a model."""
        return {"weight_0": self.weight_0, "penalty": self.penalty, "c": self.c}

    def penalty_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the L1 and L2 weights of each term, after dividing the objective by ``c``."""
        strength = np.array([0.0] + [1 / self.c] * len(MODEL_FEATURES))
        exclusion_penalty = np.array(
            [_PROHIBITIVE_PENALTY * (term in self.without) for term in MODEL_TERMS]
        )
        return (
            (strength + exclusion_penalty, 0 * strength)
            if self.penalty == "l1"
            else (exclusion_penalty, strength)
        )


@dataclass(frozen=True)
class Sample:
    """A subset of training set parts, its scaler, and each term's maximum absolute scaled value."""

    parts: frozenset[Hashable]
    scaler: Scaler
    n_rows: int
    n_positive: int
    extremes: tuple[float, ...]

    @property
    def has_both_classes(self) -> bool:
        """Whether the sample contains both positive and negative rows."""
        return 0 < self.n_positive < self.n_rows

    def require_both_classes(self) -> "Sample":
        """Return this sample, or raise ``ValueError`` if a class is missing."""
        if not self.has_both_classes:
            raise ValueError(
                f"training needs exactly two classes, but {self.n_positive} of {self.n_rows} "
                "rows are labelled 1"
            )
        return self


class Fits(NamedTuple):
    """Fitted models, indexed by sample and then by hyperparameter setting.

    ``coefs`` start with the intercept and apply to scaled features. ``loss`` is the weighted sum
    of log losses and ``objective`` is the penalised value that the fit minimises.
    """

    coefs: np.ndarray
    loss: np.ndarray
    objective: np.ndarray
    converged: np.ndarray


class TrainingSet:
    """A cached model matrix whose rows are divided into parts, such as folds, kinds or weeks.

    Any number of models, each on its own subset of parts, share the same few passes over the data.
    """

    def __init__(self, blocks: DataFrame, moments: dict[Hashable, Moments]):
        self.spark = blocks.sparkSession
        self.moments = moments
        self._blocks = blocks.select("part", "label", "n_rows", "features")
        n_rows = sum(stats.n_rows for stats in self.moments.values())
        n_cores = self.spark.sparkContext.defaultParallelism
        self._n_tasks = max(
            1, min(n_cores, n_rows // MIN_TASK_ROWS), n_rows // MAX_TASK_ROWS
        )

    @property
    def parts(self) -> list[Hashable]:
        """The non-empty parts, in order."""
        return list(self.moments)

    def sample(
        self, parts: Iterable[Hashable] | None = None, scaler: Scaler | None = None
    ) -> Sample:
        """Select ``parts`` (all by default), fitting a scaler to them unless one is given."""
        selected_parts = sorted(
            self.moments if parts is None else self.moments.keys() & parts
        )
        moments = Moments.merged(self.moments[part] for part in selected_parts)
        scaler = scaler or Scaler.of(moments.means, moments.variances)
        max_deviation = np.maximum(
            moments.highs - scaler.means, scaler.means - moments.lows
        )
        max_abs_scaled = (1.0, *max_deviation / scaler.scales)
        return Sample(
            frozenset(selected_parts),
            scaler,
            moments.n_rows,
            moments.n_positive,
            max_abs_scaled,
        )

    def fit(
        self,
        samples: Sequence[Sample],
        settings: Sequence[Setting],
        start: np.ndarray | None = None,
        tolerance: float = newton.TOLERANCE,
        must_converge: bool = True,
    ) -> Fits:
        """Fit a model per sample and setting, warm-starting from ``start`` if given.

        A single-class sample gives a model that always predicts that class. A fit that does not
        converge raises ``ArithmeticError``, or is only flagged if ``must_converge`` is false.
        """
        shape = (len(samples), len(settings))
        n_terms = len(MODEL_TERMS)
        coefs = np.zeros((*shape, n_terms))
        loss = np.zeros(shape)
        for sample_coefs, sample in zip(coefs, samples, strict=True):
            sample_coefs[:, 0] = (
                _SATURATED_MARGIN if sample.n_positive else -_SATURATED_MARGIN
            )

        is_trainable = np.array(
            [sample.has_both_classes for sample in samples], dtype=bool
        )
        sample_idx, setting_idx = np.nonzero(
            np.broadcast_to(is_trainable[:, None], shape)
        )
        l1, l2 = map(
            np.array, zip(*(s.penalty_weights() for s in settings), strict=True)
        )
        weights = np.array([setting.class_weights for setting in settings])
        solution = newton.minimise(
            self.loss_function(samples, sample_idx, weights[setting_idx]),
            l1[setting_idx],
            l2[setting_idx],
            np.broadcast_to(0.0 if start is None else start, coefs.shape)[
                sample_idx, setting_idx
            ],
            np.array([sample.extremes for sample in samples])[sample_idx],
            tolerance,
        )
        if must_converge:
            solution.require_convergence()
        converged = np.ones(shape, dtype=bool)
        for output, values in zip((coefs, loss, converged), solution, strict=True):
            output[sample_idx, setting_idx] = values
        c = np.array([setting.c for setting in settings])
        return Fits(coefs, loss, c * (loss + newton.penalty(coefs, l1, l2)), converged)

    def loss_function(
        self,
        samples: Sequence[Sample],
        sample_idx: np.ndarray,
        class_weights: np.ndarray,
    ) -> Callable[[np.ndarray, np.ndarray], newton.Expansion]:
        """Build the loss callback for ``newton.minimise``.

        ``sample_idx`` holds each model's sample index and must be in ascending order.
        """

        def evaluate_loss(model_idx: np.ndarray, coefs: np.ndarray) -> newton.Expansion:
            model_args = sample_idx[model_idx], class_weights[model_idx]
            sums = self._pass(shared_loss_sums, samples, *model_args, coefs)
            return newton.Expansion.unpack(sums, len(MODEL_TERMS))

        return evaluate_loss

    def confusion(self, samples: Sequence[Sample], coefs: np.ndarray) -> np.ndarray:
        """Count tn, fp, fn and tp for the models ``coefs[i]`` on ``samples[i]``, in one pass."""
        n_samples, n_settings, n_terms = coefs.shape
        sample_idx = np.repeat(np.arange(n_samples), n_settings)
        weights = np.ones((len(sample_idx), 2))
        counts = self._pass(
            kernels.confusion_sums,
            samples,
            sample_idx,
            weights,
            coefs.reshape(-1, n_terms),
        )
        return counts.astype(np.int64).reshape(n_samples, n_settings, 4)

    def _pass(
        self,
        kernel: Kernel,
        samples: Sequence[Sample],
        sample_idx: np.ndarray,
        class_weights: np.ndarray,
        coefs: np.ndarray,
    ) -> np.ndarray:
        unique_coefs, coef_idx = np.unique(coefs, axis=0, return_inverse=True)
        logger.debug(
            "%s for %d models at %d points",
            kernel.__name__,
            len(coefs),
            len(unique_coefs),
        )
        requests = Requests(
            _build_model_groups(samples, sample_idx),
            class_weights,
            unique_coefs,
            coef_idx,
        )
        return sum_over_blocks(self._blocks, self._n_tasks, kernel, requests)


@contextmanager
def training_set(
    matrix: DataFrame, part: str = "0", max_parts: int = MAX_PARTS
) -> Iterator[TrainingSet]:
    """Cache a model matrix for fitting. ``part`` is a non-null SQL expression for a row's part.

    Each part's moments are collected to the driver, so exceeding ``max_parts`` is an error.
    """
    with ExitStack() as stack:
        df = matrix.selectExpr(f"{part} AS part", "label", *MODEL_FEATURES)
        blocks = stack.enter_context(cached(pack_blocks(df)))
        moments = part_moments(blocks, max_parts)
        n_cores = matrix.sparkSession.sparkContext.defaultParallelism
        if len(moments) > 2 * n_cores and all(
            stats.n_rows <= SMALL_PART_ROWS for stats in moments.values()
        ):
            blocks = stack.enter_context(
                cached(_repartition_by_part(blocks, moments, n_cores))
            )
        yield TrainingSet(blocks, moments)


def _repartition_by_part(
    blocks: DataFrame, moments: dict[Hashable, Moments], n_tasks: int
) -> DataFrame:
    """Repartition by greedily assigning whole parts, largest first, to the least loaded task."""
    loads, assignments = [0] * n_tasks, []
    for part in sorted(moments, key=lambda part: -moments[part].n_rows):
        task = loads.index(min(loads))
        loads[task] += moments[part].n_rows
        assignments.append((part, task))
    schema = f"part {dict(blocks.dtypes)['part']}, task int"
    assignments_df = small_table(blocks.sparkSession, assignments, schema)
    return (
        blocks.join(assignments_df, "part")
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


def _build_model_groups(
    samples: Sequence[Sample], sample_idx: np.ndarray
) -> dict[Hashable, list[Audience]]:
    bounds = np.searchsorted(sample_idx, np.arange(len(samples) + 1)).tolist()
    model_slices = defaultdict(list)
    for sample, (start, end) in zip(samples, pairwise(bounds), strict=True):
        for part in sample.parts if start < end else ():
            model_slices[part, sample.scaler].append(slice(start, end))
    groups_by_part = defaultdict(list)
    for (part, scaler), slices in model_slices.items():
        means, scales = np.array([scaler.means, scaler.scales])[:, :, None]
        groups_by_part[part].append(Audience(means, scales, slices))
    return dict(groups_by_part)
