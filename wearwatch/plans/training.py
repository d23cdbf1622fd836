"""Jobs that train the default model on fleet data and save, register or promote it."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, MODEL_TERMS, Layout
from wearwatch.functions.literals import string
from wearwatch.learning.model import fit_model
from wearwatch.learning.store import (
    DEFAULT_NAME,
    LATEST_ALIAS,
    LATEST_TAGS,
    ModelRegistry,
    get_highest_version,
    load_model,
    save_model,
)
from wearwatch.learning.training_set import Setting
from wearwatch.operators.features import select_required_columns, fit_matrix
from wearwatch.operators.fleet import upsert_cycles, with_reported_failures
from wearwatch.plans.scoring import score_new_readings
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import read_table, small_table, write_table


def model_save_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the default model on historical readings, save and reload it, and score the new batch.

    Writes the model to ``model`` and the scores to ``predictions``.
    """
    out_dir = output_folder(spark, out_dir, "model_save_load")
    model, _, _ = fit_model(fit_matrix(read_table(spark, data_dir, "readings")))
    save_model(model, f"{out_dir}/model")

    loaded_model = load_model(spark, f"{out_dir}/model")
    scored_df = loaded_model.score(read_table(spark, data_dir, "new_readings"))
    return write_table(
        scored_df.selectExpr(*CYCLE_KEY, "prob_pos", "pred"), f"{out_dir}/predictions"
    )


def promote_then_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = DEFAULT_NAME,
) -> DataFrame:
    """Train the default model, promote it in the registry, and score the batch before and after.

    Saved models are imported into ``registry`` with their existing versions, and the ``dev`` alias
    initially points to the latest two-class model. Scoring resolves the model by alias only and
    writes to ``before`` and ``after``. A rerun that produces the same model adds no new version.
    """
    out_dir = output_folder(spark, out_dir, "promote_then_score")
    registry = ModelRegistry(spark, f"{out_dir}/registry", model_name)

    def promote_and_score(version: int, phase: str) -> DataFrame:
        registry.set_alias(LATEST_ALIAS, version)
        model_uri = registry.address(LATEST_ALIAS)
        stage = registry.run_of(version).tags.get("stage")
        return score_new_readings(
            spark, data_dir, f"{out_dir}/{phase}", model_uri
        ).selectExpr(
            f"{string(phase)} AS phase",
            *CYCLE_KEY,
            "model_version",
            f"STRING({'NULL' if stage is None else string(stage)}) AS stage",
            "prob_pos",
            "pred",
        )

    registry.adopt(data_dir)
    before_df = promote_and_score(load_model(spark, data_dir).version, "before")
    model, _, objective = fit_model(fit_matrix(read_table(spark, data_dir, "readings")))
    model = registry.register(
        model,
        Setting().parameters(),
        {"objective": objective},
        run_key=model.fingerprint(),
        tags=LATEST_TAGS,
    )
    return before_df.unionByName(promote_and_score(model.version, "after"))


def retrain_with_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the default model on the history plus new readings labelled from failure reports.

    Registers the model in ``registry`` with a version higher than any saved model's. A rerun that
    produces the same model adds no new version.
    """
    out_dir = output_folder(spark, out_dir, "retrain_with_reports")
    readings_df = read_table(spark, data_dir, "readings")
    layout = Layout.infer(readings_df)
    labelled_df = with_reported_failures(
        read_table(spark, data_dir, "new_readings"),
        read_table(spark, data_dir, "fail_reports"),
    )
    log_df = upsert_cycles(
        select_required_columns(readings_df, layout),
        staged(select_required_columns(labelled_df, layout)),
    )
    model, sample, objective = fit_model(fit_matrix(log_df))
    model = ModelRegistry(spark, f"{out_dir}/registry").register(
        model,
        Setting().parameters(),
        {
            "objective": objective,
            "n_rows": sample.n_rows,
            "n_positive": sample.n_positive,
        },
        after=get_highest_version(spark, data_dir),
        run_key=model.fingerprint(),
    )
    rows = [
        (*term, sample.n_rows, sample.n_positive, model.version)
        for term in zip(MODEL_TERMS, model.terms, strict=True)
    ]
    return small_table(
        spark,
        rows,
        "term string, coefficient double, n_rows bigint, n_positive bigint, model_version bigint",
    )
