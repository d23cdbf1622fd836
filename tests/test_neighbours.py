"""Tests that loss sums shared between models with similar coefficients match exact per-model sums."""

import numpy as np
import pyarrow as pa
import pytest

from wearwatch.columns import MODEL_FEATURES
from wearwatch.learning import kernels, neighbours, newton, passes, training_set
from wearwatch.learning.neighbours import shared_loss_sums
from wearwatch.learning.validation import fold_splits, make_c_grid


def make_rows_with_outliers(n_rows: int) -> np.ndarray:
    """Build a design matrix with a few extreme outliers and two identical features."""
    x = np.random.default_rng(0).normal(size=(8, n_rows))
    x[2, :3] = 300, -80, 40
    x[0], x[7] = 1, x[1]
    return x


def make_clustered_models(n_models: int) -> np.ndarray:
    """Generate coefficients for three clusters of models and five isolated models."""
    rng = np.random.default_rng(1)
    coefs = rng.choice(rng.normal(0, 0.5, (3, 8)), n_models) + rng.normal(
        0, 0.002, (n_models, 8)
    )
    coefs[:5] = rng.normal(0, 0.5, (5, 8))
    return coefs


@pytest.fixture
def evaluated(monkeypatch) -> list[int]:
    """Record the number of loss evaluations (rows times models) in each `row_terms` call."""
    row_terms, eval_counts = kernels.row_terms, []

    def row_terms_spy(negative_margins: np.ndarray):
        eval_counts.append(negative_margins.size)
        return row_terms(negative_margins)

    for module in (kernels, neighbours):
        monkeypatch.setattr(module, "row_terms", row_terms_spy)
    return eval_counts


@pytest.mark.parametrize("label", [0, 1])
def test_shared_sums_match_exact_sums_with_10x_fewer_evaluations(label, evaluated):
    x = make_rows_with_outliers(20_000)
    coefs = make_clustered_models(600)
    shared = shared_loss_sums(x, label, coefs)
    assert sum(evaluated) < 20_000 * 600 / 10
    exact = kernels.loss_sums(x, label, coefs)
    assert shared[:, 0] == pytest.approx(exact[:, 0], rel=1e-10)
    errors = np.abs(shared - exact) / 20_000
    assert errors[:, 1:9].max() < 1e-8 and errors[:, 9:].max() < 1e-6


def test_unclustered_models_fall_back_to_exact_sums():
    x = make_rows_with_outliers(2_000)
    coefs = np.random.default_rng(2).normal(size=(300, 8))
    assert (shared_loss_sums(x, 1, coefs) == kernels.loss_sums(x, 1, coefs)).all()


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_regularization_path_with_shared_sums_reaches_same_minima(penalty):
    x = make_rows_with_outliers(20_000)
    y = x[1] + x[3] - 2 > np.random.default_rng(3).logistic(size=20_000)
    strengths = np.outer(np.logspace(-4, 4, 500), [0] + [1] * 7)
    l1 = strengths * (penalty == "l1")
    l2 = strengths * (penalty == "l2")

    def solve(kernel) -> newton.Solution:
        def compute_expansion(
            model_indices: np.ndarray, coefs: np.ndarray
        ) -> newton.Expansion:
            return newton.Expansion.unpack(
                sum(kernel(x[:, y == k], k, coefs) for k in (0, 1)), 8
            )

        initial_coefs = np.zeros((500, 8))
        return newton.minimise(
            compute_expansion,
            l1,
            l2,
            initial_coefs,
            initial_coefs + np.abs(x).max(axis=1),
        )

    shared = solve(shared_loss_sums)
    exact = solve(kernels.loss_sums)
    assert shared.converged.all()
    assert shared.loss == pytest.approx(exact.loss, rel=1e-8)
    assert np.abs((shared.coefs - exact.coefs) @ x[:, 3:]).max() < 1e-6


def test_coalesces_interleaved_fold_blocks_with_bounded_buffer(monkeypatch):
    monkeypatch.setattr(passes, "JOINED_ROWS", 50)
    monkeypatch.setattr(passes, "WAITING_ROWS", 120)
    values = np.arange(4_000.0)
    consumed_values = []
    emitted_blocks = []

    def generate_batches():
        for batch in np.split(values, 100):
            consumed_values.extend(batch)
            yield passes.build_blocks(
                pa.array(range(4)), pa.array([0] * 4), batch[None], np.full(4, 10)
            )

    for fold, _, (features,) in passes._coalesce_blocks(generate_batches()):
        assert (features // 10 % 4 == fold).all()
        assert len(consumed_values) - sum(map(len, emitted_blocks)) <= 120 + 40
        emitted_blocks.append(features)
    assert len(emitted_blocks) < 100 and sorted(np.concatenate(emitted_blocks)) == list(
        values
    )


def test_cross_validation_with_shared_sums_fits_same_models(spark, monkeypatch):
    x = make_rows_with_outliers(40_000)
    labels = x[1] + x[3] - 2 > np.random.default_rng(3).logistic(size=40_000)
    columns = {"fold": np.arange(40_000) // 10_000, "label": labels.astype(np.int32)}
    columns |= dict(zip(MODEL_FEATURES, x[1:], strict=True))
    matrix = spark.createDataFrame(pa.table(columns))
    param_grid = [
        training_set.Setting(c, penalty)
        for c in make_c_grid(200)
        for penalty in ("l1", "l2")
    ]
    with training_set.training_set(matrix, part="fold") as data:
        samples = [split.train for split in fold_splits(data, n_folds=4)]
        shared = data.fit(samples, param_grid)
        monkeypatch.setattr(training_set, "shared_loss_sums", kernels.loss_sums)
        exact = data.fit(samples, param_grid)
    assert shared.objective == pytest.approx(exact.objective, rel=1e-7)
    assert np.abs((shared.coefs - exact.coefs) @ x[:, 3:1_000]).max() < 1e-4
