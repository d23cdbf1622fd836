"""SQL expressions for binary classification scores and metrics. Class 1 is the positive class."""

from collections.abc import Sequence

DECISION_THRESHOLD = 0.5

# Confusion matrix cells, indexed by 2 * actual + predicted, and their display names.
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
CONFUSION_CELL_NAMES = (
    "True Negatives",
    "False Positives",
    "False Negatives",
    "True Positives",
)

# Metrics computed from the tn, fp, fn and tp columns. Each is null where undefined.
PRECISION = "try_divide(tp, tp + fp)"
RECALL = "try_divide(tp, tp + fn)"
F1 = "IF(tp > 0, try_divide(2 * tp, 2 * tp + fp + fn), NULL)"
FALSE_POSITIVE_RATE = "try_divide(fp, fp + tn)"
METRIC_COLUMNS = (
    f"{PRECISION} AS precision",
    f"{RECALL} AS recall",
    f"{F1} AS f1score",
)


def confusion_counts(actual: str = "label", predicted: str = "pred") -> dict[str, str]:
    """Return aggregates for tn, fp, fn and tp, ignoring rows with a null label or prediction."""
    return {
        cell: f"count_if({actual} = {i // 2} AND {predicted} = {i % 2})"
        for i, cell in enumerate(CONFUSION_CELLS)
    }


def contributions(
    features: Sequence[str],
    means: Sequence[str],
    scales: Sequence[str],
    coefs: Sequence[str],
) -> list[str]:
    """Return each standardised feature's contribution to the margin."""
    terms = zip(features, means, scales, coefs, strict=True)
    return [
        f"{coef} * ({feature} - {mean}) / {scale}"
        for feature, mean, scale, coef in terms
    ]


def row_margin(features: Sequence[str]) -> str:
    """Return the margin using each row's ``intercept``, ``means``, ``scales`` and ``coefs``."""
    indices = range(len(features))
    params = (
        [f"get({array}, {i})" for i in indices]
        for array in ("means", "scales", "coefs")
    )
    return " + ".join(["intercept", *contributions(features, *params)])


def sigmoid(margin: str) -> str:
    """Convert a margin to the probability of class 1."""
    return f"1 / (1 + exp(-({margin})))"


def log_loss(margin: str, label: str) -> str:
    """Return the per-row log loss (natural log), numerically stable for large margins."""
    return f"greatest(IF({label} = 1, -{margin}, {margin}), 0D) + log1p(exp(-abs({margin})))"
