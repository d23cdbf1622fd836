"""Model persistence and a versioned model registry.

Models are stored as two Parquet tables: ``saved_models`` with one row per version, and
``saved_medians`` with each version's median load per operating mode. Externally produced model
folders contain these tables at the top level. ``save_model`` writes them to a new
``saves/<number>`` subfolder on each save.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from wearwatch.columns import FLEET_SENSORS, PRESETS
from wearwatch.functions.literals import string, string_array
from wearwatch.learning.model import FailureModel
from wearwatch.learning.scaling import Scaler
from wearwatch.operators.baselines import Baselines
from wearwatch.operators.frames import with_columns
from wearwatch.sources.folders import list_committed_writes
from wearwatch.sources.scratch import materialize_small
from wearwatch.sources.tables import read_table, small_table, table_path, write_table
from wearwatch.sources.upserts import UpsertTable

CLASSES = [0, 1]
DEFAULT_NAME = "failure_model"

# Alias and tags assigned to the most recently trained model.
LATEST_ALIAS = "dev"
LATEST_TAGS = {"stage": "Dev"}

_MODELS_SCHEMA = (
    "model_version bigint, saved_at timestamp_ntz, classes array<int>, sensors array<string>, "
    "thresholds array<double>, median_sum double, means array<double>, scales array<double>, "
    "coefs array<double>, intercept double"
)
_RUNS_SCHEMA = (
    "model_name string, model_version bigint, classes array<int>, saved_under bigint, "
    "run_key string, parameters map<string, string>, metrics map<string, double>, "
    "tags map<string, string>"
)
_ALIASES_SCHEMA = "alias string, model_version bigint"
_IS_BINARY = "classes = array(0, 1)"


def save_model(model: FailureModel, folder: str) -> str:
    """Save a model and its statistics, superseding any earlier save, and return the save path.

    The save is atomic: it goes to a new subfolder and is committed only once its last table is
    written, so an interruption leaves either the complete old model or the complete new one.
    """
    baselines, scaler = model.baselines, model.scaler
    medians = baselines.preset_medians
    row = (
        model.version,
        datetime.now(UTC).replace(tzinfo=None),
        CLASSES,
        baselines.sensors,
        baselines.thresholds,
        baselines.median_sum,
        scaler.means,
        scaler.scales,
        model.coefs,
        model.intercept,
    )
    return _save_tables(
        small_table(medians.sparkSession, [row], _MODELS_SCHEMA),
        medians.selectExpr(
            f"{model.version}L AS model_version", *PRESETS, "median_sum"
        ),
        folder,
    )


def load_model(
    spark: SparkSession, location: str, version: int | None = None
) -> FailureModel:
    """Load a model from a folder, or by an alias written as ``<registry>/<name>@<alias>``.

    For a folder, load ``version``, which defaults to the latest binary classifier. Raises
    ``ValueError`` for an unknown name, alias or version, or a model without exactly two classes.
    """
    parent, _, basename = str(location).rpartition("/")
    if "@" in basename:
        name, _, alias = basename.rpartition("@")
        return ModelRegistry(spark, parent or ".", name).load_alias(alias)
    save_path = get_current_save_path(spark, location)
    predicate = _IS_BINARY if version is None else f"model_version = {version}"
    row = (
        _read_models(spark, save_path)
        .filter(predicate)
        .orderBy("model_version", ascending=False)
        .first()
    )
    if row is None:
        raise ValueError(f"{location} holds no model with {predicate}")
    _require_two_classes(row)
    medians = read_table(spark, save_path, "saved_medians")
    medians = medians.filter(f"model_version = {row.model_version}").drop(
        "model_version"
    )
    return FailureModel(
        Baselines(
            tuple(row.sensors),
            tuple(row.thresholds),
            row.median_sum,
            materialize_small(medians),
        ),
        Scaler(tuple(row.means), tuple(row.scales)),
        row.intercept,
        tuple(row.coefs),
        row.model_version,
    )


def read_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return a folder's binary classifiers and its medians table, without collecting either."""
    save_path = get_current_save_path(spark, folder)
    return _read_models(spark, save_path).filter(_IS_BINARY), read_table(
        spark, save_path, "saved_medians"
    )


def get_current_save_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed save, or ``folder`` itself if there is none."""
    save_number = _get_last_save_number(spark, folder)
    return f"{folder}/saves/{save_number}" if save_number else str(folder)


def get_highest_version(spark: SparkSession, folder: str) -> int:
    """Return the highest version in a model folder, binary or not, or 0 if it has no models."""
    models = _read_models(spark, get_current_save_path(spark, folder))
    return models.selectExpr("coalesce(max(model_version), 0)").first()[0]


class ModelRegistry:
    """Registry of the versions, runs and aliases (such as ``dev``) of the model ``name``.

    A version becomes visible once its run is recorded, which happens after its model is saved.
    Versions are immutable, so reassigning an alias switches readers between models atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = DEFAULT_NAME):
        self.spark = spark
        self.name = name
        self.folder = f"{folder}/{name}"
        self.runs = UpsertTable(
            spark, f"{self.folder}/runs", _RUNS_SCHEMA, ["model_version"]
        )
        self.aliases = UpsertTable(
            spark, f"{self.folder}/aliases", _ALIASES_SCHEMA, ["alias"]
        )

    def register(
        self,
        model: FailureModel,
        parameters: Mapping[str, object],
        metrics: Mapping[str, float | None],
        after: int = 0,
        run_key: str | None = None,
        tags: Mapping[str, str] | None = None,
    ) -> FailureModel:
        """Save a model as the next version above ``after`` and return it with that version set.

        Idempotent on ``run_key``: a known key writes nothing and reuses its existing version.
        """
        matches_run_key = "false" if run_key is None else f"run_key = {string(run_key)}"
        version_exprs = (
            "max(model_version)",
            f"max(IF({matches_run_key}, model_version, NULL))",
        )
        max_version, existing_version = (
            self.runs.every_row().selectExpr(*version_exprs).first()
        )
        if existing_version is not None:
            return replace(model, version=existing_version)
        model = replace(model, version=max(after, max_version or 0) + 1)
        save_model(model, self._version_folder(model.version))
        param_strings = {name: str(value) for name, value in parameters.items()}
        run_metadata = (self.name, model.version, CLASSES, model.version, run_key)
        self._record((*run_metadata, param_strings, dict(metrics), dict(tags or {})))
        return model

    def adopt(self, folder: str) -> None:
        """Import a folder's models under their original versions, skipping versions in use."""
        save_path = get_current_save_path(self.spark, folder)
        new_models = _read_models(self.spark, save_path).join(
            self.runs.every_row(), "model_version", "anti"
        )
        (max_version,) = new_models.selectExpr("max(model_version)").first()
        if max_version is None:
            return
        medians = read_table(self.spark, save_path, "saved_medians")
        _save_tables(new_models, medians, self._version_folder(max_version))
        runs = with_columns(
            new_models, model_name=string(self.name), saved_under=f"{max_version}L"
        )
        runs = with_columns(
            runs, run_key="NULL", parameters="map()", metrics="map()", tags="map()"
        )
        self.runs.write(runs.to(self.runs.every_row().schema))

    def run_of(self, version: int) -> Row:
        """Return the run record of a version. Raises ``ValueError`` if the version is unknown."""
        run = self.runs.read().filter(f"model_version = {version}").first()
        if run is None:
            raise ValueError(f"{self.folder} has no version {version}")
        return run

    def add_metrics(self, version: int, metrics: Mapping[str, float | None]) -> None:
        """Merge ``metrics`` into the run record of a version."""
        run = self.run_of(version)
        self._record(
            tuple((run.asDict() | {"metrics": run.metrics | dict(metrics)}).values())
        )

    def set_alias(self, alias: str, version: int) -> None:
        """Point an alias at a version, which must be registered and know exactly two classes."""
        _require_two_classes(self.run_of(version))
        self.aliases.write(small_table(self.spark, [(alias, version)], _ALIASES_SCHEMA))

    def version_of(self, alias: str) -> int | None:
        """Return the version that an alias points at, or ``None`` if the alias is not set."""
        row = self.aliases.read().filter(f"alias = {string(alias)}").first()
        return None if row is None else row.model_version

    def address(self, alias: str) -> str:
        """Return the location of an alias, for ``load_model`` or a job's ``model`` option."""
        return f"{self.folder}@{alias}"

    def load(self, version: int) -> FailureModel:
        """Load a registered version."""
        folder = self._version_folder(self.run_of(version).saved_under)
        return load_model(self.spark, folder, version)

    def load_alias(self, alias: str) -> FailureModel:
        """Load a model by alias. Raises ``ValueError`` if the alias or model name is unknown."""
        if self.runs.last_version() < 0:
            raise ValueError(
                f"no model named {self.name!r} is registered at {self.folder}"
            )
        if (version := self.version_of(alias)) is None:
            raise ValueError(f"the model {self.name!r} has no alias {alias!r}")
        return self.load(version)

    def _record(self, run: tuple) -> None:
        self.runs.write(small_table(self.spark, [run], _RUNS_SCHEMA))

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/versions/{version}"


def _save_tables(models: DataFrame, medians: DataFrame, folder: str) -> str:
    save_path = (
        f"{folder}/saves/{_get_last_save_number(models.sparkSession, folder) + 1}"
    )
    write_table(medians, table_path(save_path, "saved_medians"))
    write_table(models, table_path(save_path, "saved_models"))
    return save_path


def _get_last_save_number(spark: SparkSession, folder: str) -> int:
    saves = list_committed_writes(
        spark, f"{folder}/saves", "saved_models.parquet/_SUCCESS"
    )
    return max(map(int, saves), default=0)


def _read_models(spark: SparkSession, tables: str) -> DataFrame:
    models = spark.read.schema(_MODELS_SCHEMA).parquet(
        table_path(tables, "saved_models")
    )
    return with_columns(
        models, sensors=f"coalesce(sensors, {string_array(FLEET_SENSORS)})"
    )


def _require_two_classes(row: Row) -> None:
    if row.classes != CLASSES:
        raise ValueError(
            f"model {row.model_version} must have exactly two classes, but has {row.classes}"
        )
