"""Spark ML pipeline stages for the failure model."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from wearwatch.columns import MACHINE_KEY
from wearwatch.learning.model import FailureModel, fit_model
from wearwatch.learning.store import load_model, save_model
from wearwatch.learning.training_set import Setting
from wearwatch.operators.features import fit_matrix


class _FailurePredictorParams(Params):
    series = Param(
        Params._dummy(), "series", "the series columns", TypeConverters.toListString
    )
    c = Param(
        Params._dummy(),
        "c",
        "the inverse of the penalty's strength",
        TypeConverters.toFloat,
    )
    penalty = Param(Params._dummy(), "penalty", "l1 or l2", TypeConverters.toString)
    weight_0 = Param(
        Params._dummy(), "weight_0", "the weight of class 0", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(series=list(MACHINE_KEY), **Setting().parameters())
        self._set(**params)


class FailurePredictor(
    _FailurePredictorParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits baselines, a scaler and a logistic regression on a raw labelled log."""

    def _fit(self, dataset: DataFrame) -> "FailurePredictorModel":
        hyperparams = Setting(*map(self.getOrDefault, ("c", "penalty", "weight_0")))
        model, _, _ = fit_model(
            fit_matrix(dataset, self.getOrDefault("series")), hyperparams
        )
        return self._copyValues(FailurePredictorModel(model))


class FailurePredictorModel(
    _FailurePredictorParams, Model, DefaultParamsReadable, DefaultParamsWritable
):
    """Model that adds features, ``prob_pos`` and ``pred`` to each distinct reading of a raw log."""

    def __init__(self, model: FailureModel | None = None, **params):
        super().__init__(**params)
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset, self.getOrDefault("series"))

    def write(self) -> DefaultParamsWriter:
        """Return a writer whose output directory is also readable by ``load_model``."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.model, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> FailurePredictorModel:
        stage = super().load(path)
        stage.model = load_model(self.sparkSession, path)
        return stage
