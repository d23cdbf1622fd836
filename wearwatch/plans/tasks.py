"""The main tasks, ``train``, ``predict`` and ``evaluate``, and the jobs that run them.

Each task takes a raw log, its series columns and an output directory, their only shared state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import Layout
from wearwatch.functions.literals import double, string
from wearwatch.functions.metrics import (
    CONFUSION_CELLS,
    DECISION_THRESHOLD,
    METRIC_COLUMNS,
    sigmoid,
)
from wearwatch.learning.model import FailureModel
from wearwatch.learning.search import NestedSearch
from wearwatch.learning.store import (
    LATEST_ALIAS,
    LATEST_TAGS,
    ModelRegistry,
    load_model,
    save_model,
)
from wearwatch.learning.training_set import training_set
from wearwatch.operators.curves import plan_by_score, roc_rates
from wearwatch.operators.diagnostics import confusion_totals, with_score_bin
from wearwatch.operators.features import as_feature_table, fit_matrix
from wearwatch.operators.frames import with_columns
from wearwatch.operators.joins import lookup, salted_join
from wearwatch.operators.splits import with_nested_folds, with_random_split
from wearwatch.plans.evaluation import HEADLINE_METRICS, write_diagnostics, evaluate_log
from wearwatch.plans.workbooks import workbook_ingest
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import materialize_small, staged
from wearwatch.sources.tables import read_table, write_table

WORKBOOK_KEY = ("workbook_id",)


def train(log: DataFrame, series: Sequence[str], out_dir: str) -> DataFrame:
    """Tune, fit and save a model, and return one row with its hyperparameters and test metrics.

    Holds out a random 20% of the feature matrix and runs the nested search on the rest. Writes
    the train/test split to ``split``, search checkpoints to ``search`` and the model to ``model``,
    and registers the run as a new version in ``registry``.
    """
    matrix = fit_matrix(log, series)
    key_cols = matrix.layout.key
    split_df = write_table(with_random_split(matrix.rows, key_cols), f"{out_dir}/split")
    folds_df = with_nested_folds(
        split_df.filter("NOT is_test"), ["shuffle_key", *key_cols]
    )
    with training_set(folds_df, part="folds") as dataset:
        result = NestedSearch(dataset, f"{out_dir}/search").run()
    model = FailureModel.of(matrix.baselines, result.scaler, result.coefs)

    test_df = with_columns(
        split_df.filter("is_test"), pred=f"INT({model.margin()} > 0)"
    )
    report_df = materialize_small(
        confusion_totals(test_df, []).selectExpr(
            f"{dataset.sample().n_rows}L AS train_rows",
            f"{' + '.join(CONFUSION_CELLS)} AS test_rows",
            f"{result.winner.cs} AS cs",
            f"{double(result.setting.weight_0)} AS weight_0",
            f"{string(result.setting.penalty)} AS penalty",
            f"{double(result.setting.c)} AS c",
            *CONFUSION_CELLS,
            *METRIC_COLUMNS,
        )
    )
    registry = ModelRegistry(log.sparkSession, f"{out_dir}/registry")
    model = registry.register(
        model,
        parameters={"cs": result.winner.cs, **result.setting.parameters()},
        metrics=report_df.select("precision", "recall", "f1score").first().asDict(),
        tags=LATEST_TAGS,
    )
    registry.set_alias(LATEST_ALIAS, model.version)
    save_model(model, f"{out_dir}/model")
    return report_df


def predict(
    log: DataFrame, series: Sequence[str], out_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score a log with a saved model, by default the one that ``train`` wrote to ``out_dir``.

    Overwrites ``predictions`` with the log plus all derived columns, ``prob_pos`` and ``pred``.
    The ``fail`` column is optional. ``model_dir`` is a directory or a registry alias, as in
    ``load_model``.
    """
    model = load_model(log.sparkSession, model_dir or f"{out_dir}/model")
    scored_df = model.score(log, series)
    if "fail" not in log.columns:
        scored_df = with_columns(scored_df, verge_of_failing="INT(NULL)")
    layout = Layout(model.sensors, tuple(series))
    output_df = as_feature_table(
        scored_df, layout, leading=log.columns, trailing=["prob_pos", "pred"]
    )
    return write_table(output_df, f"{out_dir}/predictions")


def evaluate(
    log: DataFrame, series: Sequence[str], out_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate a saved model on a labelled log and return the report.

    Defaults to the model that ``train`` wrote to ``out_dir``. Writes the ``evaluation_report``
    tables to ``evaluation``.
    """
    model = load_model(log.sparkSession, model_dir or f"{out_dir}/model")
    return evaluate_log(log, series, model, f"{out_dir}/evaluation")


TASKS = {"train": train, "predict": predict, "evaluate": evaluate}


def task(name: str) -> Callable[..., DataFrame]:
    """Look up a task by name. Raises ``ValueError`` if the name is unknown."""
    if name not in TASKS:
        raise ValueError(f"unknown task {name!r}; choose from {', '.join(TASKS)}")
    return TASKS[name]


def train_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the workbooks and ``train`` on them, treating each workbook as one series."""
    out_dir = output_folder(spark, out_dir, "train_job")
    return task("train")(
        workbook_ingest(spark, data_dir, out_dir), WORKBOOK_KEY, out_dir
    )


def score_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the workbooks and ``predict`` with the latest two-class model in ``data_dir``."""
    out_dir = output_folder(spark, out_dir, "score_job")
    readings_df = workbook_ingest(spark, data_dir, out_dir)
    return task("predict")(readings_df, WORKBOOK_KEY, out_dir, model_dir=data_dir).drop(
        "prob_pos"
    )


def train_then_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``train_job`` and evaluate the saved model on its test split.

    Writes the ``evaluation_report`` tables to ``evaluation`` and logs the metrics to the model
    version in ``registry``. Returns every feature matrix row with the best hyperparameters. Test
    rows also include their score, per-label histogram bin, ROC point and the overall AUC.
    """
    out_dir = output_folder(spark, out_dir, "train_then_evaluate")
    best_params = train_job(spark, data_dir, out_dir).first()
    registry = ModelRegistry(spark, f"{out_dir}/registry")
    model = registry.load_alias(LATEST_ALIAS)
    split_df = spark.read.parquet(f"{out_dir}/split")
    base_cols = (*WORKBOOK_KEY, "seq", "is_test", "label")
    test_df = split_df.filter("is_test").selectExpr(
        *base_cols,
        f"{model.version}L AS model_version",
        f"{sigmoid(model.margin())} AS score",
    )
    scores_df = staged(with_columns(test_df, pred=f"INT(score > {DECISION_THRESHOLD})"))
    metrics = (
        write_diagnostics(scores_df, model.version, f"{out_dir}/evaluation")
        .select(*HEADLINE_METRICS)
        .first()
    )
    registry.add_metrics(model.version, metrics.asDict())

    bins_df = spark.read.parquet(f"{out_dir}/evaluation/histograms")[
        "label", "bin_no", "density"
    ]
    enriched_df = lookup(
        with_score_bin(scores_df, ["label"]), bins_df, ["label", "bin_no"]
    )
    roc_df = roc_rates(scores_df, plan_by_score(scores_df, ["model_version"])).drop(
        "model_version"
    )
    enriched_df = salted_join(
        enriched_df, roc_df, "score", spread_by="workbook_id, seq"
    )
    train_df = split_df.filter("NOT is_test").select(*base_cols)
    return enriched_df.unionByName(train_df, allowMissingColumns=True).selectExpr(
        *base_cols,
        f"{double(best_params.weight_0)} AS weight_0",
        f"{string(best_params.penalty)} AS penalty",
        f"{double(best_params.c)} AS c",
        "score AS prob_pos",
        *("pred", "bin_no", "density", "tpr", "fpr"),
        f"IF(is_test, {double(metrics.auc)}, NULL) AS auc",
    )


def train_then_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``train`` and then ``predict`` on the test rig's single series.

    Returns every row with its score, the best hyperparameters and its split: ``train``,
    ``test`` or ``unused``.
    """
    out_dir = output_folder(spark, out_dir, "train_then_predict")
    log_df = read_table(spark, data_dir, "rig_log")
    best_params = task("train")(log_df, (), out_dir).first()
    scored_df = task("predict")(log_df, (), out_dir)
    split_df = spark.read.schema("seq bigint, is_test boolean").parquet(
        f"{out_dir}/split"
    )
    return scored_df.join(split_df, "seq", "left").selectExpr(
        "seq",
        "IF(is_test IS NULL, 'unused', IF(is_test, 'test', 'train')) AS split_name",
        "verge_of_failing AS label",
        f"{best_params.cs} AS cs",
        f"{double(best_params.weight_0)} AS weight_0",
        f"{string(best_params.penalty)} AS penalty",
        f"{double(best_params.c)} AS c",
        "prob_pos",
        "pred",
    )
