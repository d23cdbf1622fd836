"""Hyperparameter search over class weight, penalty type and regularisation strength."""

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wearwatch.learning.scaling import Scaler
from wearwatch.learning.training_set import PENALTIES, Setting, TrainingSet
from wearwatch.learning.validation import (
    cross_validate,
    f1_scores,
    fold_splits,
    mean_accuracy,
    make_c_grid,
    warm_start,
)
from wearwatch.operators.splits import N_FOLDS, inner_fold
from wearwatch.sources.tables import small_table
from wearwatch.sources.upserts import UpsertTable

# Search space: the number of C values per candidate, and the weight of class 0.
GRID_SIZES = (1, 10, 100)
CLASS_0_WEIGHTS = (0.2, 0.4, 0.6, 0.8)

# Number of outer folds evaluated in the same passes and checkpointed together. An interrupted
# search loses at most this many folds.
FOLDS_PER_STEP = 3

_RANKING_SCHEMA = "candidate_no int, cs int, weight_0 double, penalty string, mean_f1 double, rank_no int"
_FOLD_RESULTS_SCHEMA = (
    "search_id string, candidate_no int, outer_fold int, c double, f1 double"
)


class Candidate(NamedTuple):
    """A class weight and penalty type, with C selected by accuracy from a grid of ``cs`` values."""

    cs: int
    weight_0: float
    penalty: str

    def settings(self) -> list[Setting]:
        """Return the candidate's hyperparameter grid in ascending order of C."""
        return [Setting(c, self.penalty, self.weight_0) for c in make_c_grid(self.cs)]


CANDIDATES = tuple(
    Candidate(*values) for values in product(GRID_SIZES, CLASS_0_WEIGHTS, PENALTIES)
)


class SearchResult(NamedTuple):
    """The candidate ranking and the best candidate refitted on all rows."""

    ranking: DataFrame
    winner: Candidate
    scaler: Scaler
    setting: Setting
    coefs: np.ndarray


class NestedSearch:
    """Ranks candidates by nested cross-validation and refits the best.

    Within each outer fold, a candidate's C is selected by accuracy on the inner folds and then
    scored by F1 on the outer fold. The parts of ``dataset`` must come from ``with_nested_folds``.
    Hyperparameter combinations shared by several candidates are fitted only once.

    Results for each outer fold are saved under ``checkpoint_dir``. If it already holds results for
    the same rows and candidates, the search resumes with the remaining folds.
    """

    def __init__(
        self,
        dataset: TrainingSet,
        checkpoint_dir: str,
        candidates: Sequence[Candidate] = CANDIDATES,
    ):
        self.data, self.candidates = dataset, candidates
        self.everything = dataset.sample().require_both_classes()
        self.spark = dataset.spark
        self.results = UpsertTable(
            self.spark,
            checkpoint_dir,
            _FOLD_RESULTS_SCHEMA,
            ["search_id", "candidate_no", "outer_fold"],
        )
        param_index: dict[Setting, int] = {}
        self.choices = [
            np.array(
                [
                    param_index.setdefault(params, len(param_index))
                    for params in candidate.settings()
                ]
            )
            for candidate in candidates
        ]
        self.settings = list(param_index)
        self.outer_splits = fold_splits(dataset, _outer_fold)

    def run(self) -> SearchResult:
        """Evaluate any remaining outer folds, rank the candidates and refit the best."""
        search_id = self._identity()
        checkpoint_df = self.results.every_row().filter(f"search_id = '{search_id}'")
        results = [tuple(row) for row in checkpoint_df.drop("search_id").collect()]
        remaining_folds = sorted(
            set(range(N_FOLDS)) - {outer for _, outer, _, _ in results}
        )
        initial_coefs = (
            warm_start(self.data, self.settings) if remaining_folds else None
        )
        for outer_folds in batched(remaining_folds, FOLDS_PER_STEP):
            fold_results = self.evaluate(outer_folds, initial_coefs)
            rows = [(search_id, *row) for row in fold_results]
            self.results.write(
                small_table(self.spark, rows, _FOLD_RESULTS_SCHEMA).coalesce(1)
            )
            results += fold_results

        f1 = np.zeros((len(self.candidates), N_FOLDS))
        for candidate_idx, outer, _, score in results:
            f1[candidate_idx, outer] = score
        mean_f1 = f1.mean(axis=1)
        order = np.argsort(-mean_f1, kind="stable")
        rows = [
            (i, *self.candidates[i], mean_f1[i], rank)
            for rank, i in enumerate(order, start=1)
        ]
        ranking_df = small_table(self.spark, rows, _RANKING_SCHEMA)
        best_params, coefs = self._refit(order[0], initial_coefs)
        best_candidate = self.candidates[order[0]]
        return SearchResult(
            ranking_df, best_candidate, self.everything.scaler, best_params, coefs
        )

    def evaluate(
        self, outer_folds: Sequence[int], initial_coefs: np.ndarray
    ) -> list[tuple]:
        """Return ``(candidate index, outer fold, selected C, F1)`` for each candidate and fold."""
        splits = []
        for outer in outer_folds:
            splits += fold_splits(self.data, partial(inner_fold, outer=outer))
            splits.append(self.outer_splits[outer])
        counts = cross_validate(self.data, splits, self.settings, initial_coefs)
        fold_results = []
        for outer, fold_counts in zip(
            outer_folds, np.split(counts, len(outer_folds)), strict=True
        ):
            accuracy = mean_accuracy(fold_counts[:-1])
            f1 = f1_scores(fold_counts[-1])
            for candidate_idx, param_indices in enumerate(self.choices):
                best_idx = param_indices[np.argmax(accuracy[param_indices])]
                fold_results.append(
                    (
                        candidate_idx,
                        outer,
                        self.settings[best_idx].c,
                        float(f1[best_idx]),
                    )
                )
        return fold_results

    def _refit(
        self, candidate_idx: int, initial_coefs: np.ndarray | None
    ) -> tuple[Setting, np.ndarray]:
        param_grid = self.candidates[candidate_idx].settings()
        initial_coefs = (
            warm_start(self.data, param_grid)
            if initial_coefs is None
            else initial_coefs[self.choices[candidate_idx]]
        )
        counts = cross_validate(self.data, self.outer_splits, param_grid, initial_coefs)
        best_idx = np.argmax(mean_accuracy(counts))
        fits = self.data.fit(
            [self.everything], [param_grid[best_idx]], initial_coefs[best_idx]
        )
        return param_grid[best_idx], fits.coefs[0, 0]

    def _identity(self) -> str:
        """Return the search ID, a hash of the candidates and each part's size and moments."""
        part_stats = [
            (
                part,
                n_rows,
                n_positive,
                [f"{value:.6g}" for value in (*means, *variances)],
            )
            for part, (
                n_rows,
                n_positive,
                means,
                variances,
                _,
                _,
            ) in self.data.moments.items()
        ]
        return hashlib.sha256(
            repr((tuple(self.candidates), part_stats)).encode()
        ).hexdigest()[:16]


def search_coarse_to_fine(
    dataset: TrainingSet,
    n_strengths: int = 100,
    stride: int = 9,
    f1_tolerance: float = 0.05,
) -> tuple[Setting, float]:
    """Return near-optimal hyperparameters and their cross-validated F1, using the parts as folds.

    Each class weight and penalty is first evaluated at every ``stride``-th regularisation strength.
    An interval is refined only if one of its endpoints scores within ``f1_tolerance`` of the best
    so far and the endpoints' coefficients differ noticeably. On large datasets most of the
    regularisation path is flat and is skipped.
    """
    splits = fold_splits(dataset)
    pairs = product(CLASS_0_WEIGHTS, PENALTIES)
    paths = [
        Candidate(n_strengths, weight_0, penalty).settings()
        for weight_0, penalty in pairs
    ]
    coarse_indices = sorted({*range(0, n_strengths, stride), n_strengths - 1})
    param_grid = [path[idx] for path in paths for idx in coarse_indices]
    initial_coefs = warm_start(dataset, param_grid)
    scores = f1_scores(cross_validate(dataset, splits, param_grid, initial_coefs)).mean(
        axis=0
    )

    fine_grid, fine_initial_coefs = [], []
    for (path_idx, path), i in product(
        enumerate(paths), range(len(coarse_indices) - 1)
    ):
        left = path_idx * len(coarse_indices) + i
        is_near_best = scores[left : left + 2].max() >= scores.max() - f1_tolerance
        if (
            is_near_best
            and np.abs(initial_coefs[left + 1] - initial_coefs[left]).max() > 0.01
        ):
            interval = path[coarse_indices[i] + 1 : coarse_indices[i + 1]]
            fine_grid += interval
            fine_initial_coefs += list(
                np.linspace(
                    initial_coefs[left], initial_coefs[left + 1], len(interval) + 2
                )[1:-1]
            )
    if fine_grid:
        counts = cross_validate(
            dataset, splits, fine_grid, np.array(fine_initial_coefs)
        )
        param_grid = param_grid + fine_grid
        scores = np.append(scores, f1_scores(counts).mean(axis=0))
    best_idx = np.argmax(scores)
    return param_grid[best_idx], float(scores[best_idx])


def _outer_fold(folds: int) -> int:
    return next(outer for outer in range(N_FOLDS) if inner_fold(folds, outer) is None)
