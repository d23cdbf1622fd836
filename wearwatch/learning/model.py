"""Fitting and scoring of the failure prediction model."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearwatch.columns import MACHINE_KEY, PRESETS, require_columns
from wearwatch.functions.literals import double
from wearwatch.functions.metrics import contributions, sigmoid
from wearwatch.learning.scaling import Scaler
from wearwatch.learning.training_set import Sample, Setting, training_set
from wearwatch.operators.baselines import Baselines
from wearwatch.operators.features import TrainingMatrix, model_input_exprs
from wearwatch.operators.frames import with_columns
from wearwatch.operators.series import (
    LOOKBACK,
    with_label,
    with_load,
    with_rolling_load,
)
from wearwatch.operators.slices import Slices


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression model with the fitted statistics needed to compute its features.

    The model is self-contained, so a reading's score depends only on that reading and the three
    before it.
    """

    baselines: Baselines
    scaler: Scaler
    intercept: float
    coefs: tuple[float, ...]
    version: int = 1

    @classmethod
    def of(
        cls, baselines: Baselines, scaler: Scaler, terms: Sequence[float]
    ) -> "FailureModel":
        """Build a model from a coefficient vector that starts with the intercept."""
        return cls(baselines, scaler, float(terms[0]), tuple(map(float, terms[1:])))

    @property
    def terms(self) -> tuple[float, ...]:
        """The intercept followed by the coefficients."""
        return (self.intercept, *self.coefs)

    @property
    def sensors(self) -> tuple[str, ...]:
        """The sensor columns required in a log, in addition to its keys and presets."""
        return self.baselines.sensors

    def fingerprint(self) -> str:
        """Return a hash that is stable across fits on the same rows, despite floating-point noise."""
        params = (*self.scaler.means, *self.scaler.scales, *self.terms)
        payload = repr(
            (self.baselines.thresholds, [f"{param:z.5f}" for param in params])
        )
        return hashlib.sha256(payload.encode()).hexdigest()[:16]

    def margin(self) -> str:
        """Return the SQL expression for the margin (the log odds of class 1)."""
        return " + ".join([double(self.intercept), *self.contributions()])

    def contributions(self) -> list[str]:
        """Return a SQL expression for each feature's contribution to the margin."""
        params = (self.scaler.means, self.scaler.scales, self.coefs)
        return contributions(
            model_input_exprs(), *([*map(double, values)] for values in params)
        )

    def predict(self, series_df: DataFrame) -> DataFrame:
        """Score rows that already have the load and rolling features.

        Adds the remaining features, ``model_version``, ``margin``, ``prob_pos`` and ``pred``. The
        last three are null for a row without sensor values or without a known operating mode.
        """
        features_df = self.baselines.apply(series_df)
        df = with_columns(
            features_df, model_version=f"{self.version}L", margin=self.margin()
        )
        return with_columns(df, prob_pos=sigmoid("margin"), pred="INT(margin > 0)")

    def score(
        self, log_df: DataFrame, series_key: Sequence[str] = MACHINE_KEY
    ) -> DataFrame:
        """Score each distinct reading in a raw log, adding a label if ``fail`` is present."""
        require_columns(log_df, [*series_key, "seq"])
        slices = Slices.plan(log_df, series_key)
        return slices.finish(self.score_slices(log_df, slices))

    def score_slices(self, log_df: DataFrame, slices: Slices) -> DataFrame:
        """Like ``score``, but keep the slices, including each row's scored previous and next row."""
        require_columns(log_df, [*PRESETS, *self.sensors])
        df = slices.spread(with_load(log_df, self.sensors), before=LOOKBACK, after=1)
        if "fail" in log_df.columns:
            df = with_label(df, slices)
        return self.predict(with_rolling_load(df, slices))


def fit_model(
    matrix: TrainingMatrix, hyperparams: Setting | None = None
) -> tuple[FailureModel, Sample, float]:
    """Scale and fit on the full matrix. Return the model, class counts and final objective."""
    with training_set(matrix.rows) as dataset:
        sample = dataset.sample().require_both_classes()
        fits = dataset.fit([sample], [hyperparams or Setting()])
    model = FailureModel.of(matrix.baselines, sample.scaler, fits.coefs[0, 0])
    return model, sample, float(fits.objective[0, 0])
