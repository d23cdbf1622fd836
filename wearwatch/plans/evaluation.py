"""Evaluate saved models on labelled readings.

``model`` is a directory or a registry alias, as in ``load_model``. It defaults to the latest
binary classifier in ``data_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import LOAD_COLUMN, MACHINE_KEY, PRESETS, Layout
from wearwatch.functions.literals import quote_identifiers, string_array
from wearwatch.functions.metrics import (
    CONFUSION_CELLS,
    F1,
    FALSE_POSITIVE_RATE,
    METRIC_COLUMNS,
    confusion_counts,
    row_margin,
)
from wearwatch.learning.model import FailureModel
from wearwatch.learning.store import load_model, read_model_tables
from wearwatch.operators.baselines import with_baseline_features
from wearwatch.operators.curves import (
    PLANNING_SHARE,
    area_under_roc,
    plan_by_score,
    roc_points,
)
from wearwatch.operators.diagnostics import (
    confusion_cells,
    confusion_totals,
    score_histogram,
)
from wearwatch.operators.features import (
    WARMUP_FEATURES,
    select_required_columns,
    model_input_exprs,
)
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.operators.series import runs, series_features
from wearwatch.operators.slices import Slices
from wearwatch.session import run_concurrently
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import materialize_small, staged
from wearwatch.sources.tables import read_table, write_table

VERSION_KEY = ("model_version",)
HEADLINE_METRICS = ("precision", "recall", "f1score", "auc")


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: int | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score the history with a saved model and return a single-row metrics report.

    Writes the ``report`` table and three chart tables: ``confusion_cells``, ``histograms`` and
    ``roc_points``. ``fpr`` and ``recall`` give the model's operating point on the ROC curve.
    """
    out_dir = output_folder(spark, out_dir, "evaluation_report")
    scorer = load_model(spark, model or data_dir, version)
    return evaluate_log(
        read_table(spark, data_dir, "readings"), MACHINE_KEY, scorer, out_dir
    )


def evaluate_log(
    log: DataFrame, series: Sequence[str], model: FailureModel, out_dir: str
) -> DataFrame:
    """Score a raw labelled log and run ``write_diagnostics`` on rows with a label and a score."""
    scored = model.score(
        select_required_columns(log, Layout(model.sensors, tuple(series))), series
    )
    scores = scored.dropna(subset=["verge_of_failing", "margin"]).selectExpr(
        *VERSION_KEY, "verge_of_failing AS label", "pred", "prob_pos AS score", "margin"
    )
    # Probabilities saturate at 0 and 1, so compute the AUC from the margins.
    return write_diagnostics(staged(scores), model.version, out_dir, ranked_by="margin")


def write_diagnostics(
    scores: DataFrame, version: int, out_dir: str, ranked_by: str = "score"
) -> DataFrame:
    """Write the ``evaluation_report`` tables for any materialized scores, and return the report.

    ``scores`` has ``model_version``, ``label``, ``pred`` and the probability as ``score``.
    """

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{out_dir}/{name}")

    def write_confusion_matrix() -> DataFrame:
        totals = materialize_small(
            with_columns(confusion_totals(scores, []), model_version=f"{version}L")
        )
        write_output("confusion_cells", confusion_cells(totals, VERSION_KEY))
        return totals

    ranking_scores = with_columns(scores, score=ranked_by)
    totals, auc, _, _ = run_concurrently(
        scores.sparkSession,
        write_confusion_matrix,
        lambda: materialize_small(
            area_under_roc(ranking_scores, plan_by_score(ranking_scores, VERSION_KEY))
        ),
        lambda: write_output(
            "histograms", score_histogram(scores, [*VERSION_KEY, "label"])
        ),
        lambda: write_output(
            "roc_points", roc_points(scores, plan_by_score(scores, VERSION_KEY))
        ),
    )
    report = totals.join(auc, list(VERSION_KEY), "left").selectExpr(
        *VERSION_KEY,
        *CONFUSION_CELLS,
        *METRIC_COLUMNS,
        f"{FALSE_POSITIVE_RATE} AS fpr",
        "auc",
    )
    rounded_metrics = (f"bround({name}, 2) AS {name}_2dp" for name in HEADLINE_METRICS)
    return write_output("report", report.selectExpr("*", *rounded_metrics))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history with every saved binary classifier, to compare them before a promotion.

    ``n_better`` counts the readings that a version classifies correctly and the latest version
    misclassifies, and ``n_worse`` the reverse. Window features are computed once for all versions.
    """
    latest_model = load_model(spark, data_dir)
    models, medians = read_model_tables(spark, data_dir)
    models = materialize_small(models, row_weight=8)
    if not models.filter(f"sensors != {string_array(latest_model.sensors)}").isEmpty():
        raise ValueError("only models of the same sensors can be compared")
    layout = Layout(latest_model.sensors)
    features = series_features(
        select_required_columns(read_table(spark, data_dir, "readings"), layout), layout
    )
    by_version = _margins_by_version(features, latest_model, models, medians)
    margins = staged(by_version.drop("is_drawn"))
    scores = with_columns(margins.filter("score IS NOT NULL"), pred="INT(score > 0)")
    count_exprs = {
        "n_scored": "count(*)",
        **confusion_counts(),
        "n_better": "count_if(pred = label AND newest_pred != label)",
        "n_worse": "count_if(pred != label AND newest_pred = label)",
    }
    totals = materialize_small(aggregate(scores, VERSION_KEY, **count_exprs))
    labelled = scores.filter("label IS NOT NULL")
    n_labelled = sum(sum(cells) for cells in totals.select(*CONFUSION_CELLS).collect())
    # The sample only determines partition boundaries. Every labelled score is still ranked.
    sample = by_version.filter("is_drawn AND label IS NOT NULL AND score IS NOT NULL")
    slices = plan_by_score(sample, VERSION_KEY, PLANNING_SHARE, n_labelled)
    return (
        models.select(*VERSION_KEY)
        .join(totals, list(VERSION_KEY), "left")
        .join(area_under_roc(labelled, slices), list(VERSION_KEY), "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            *VERSION_KEY,
            "n_scored",
            *CONFUSION_CELLS,
            f"{F1} AS f1score",
            "auc",
            "n_better",
            "n_worse",
        )
    )


def warning_lead(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count the saved model's consecutive positive predictions immediately before each failure.

    The ``outcome`` is ``warned``, ``detected`` (an alarm only during the failure) or ``missed``.
    """
    scored, slices = _score_history(spark, data_dir, model)
    episodes = runs(
        with_columns(scored, next_seq=f"lead(seq) {slices.over()}"),
        slices,
        "CASE WHEN fail = 1 THEN 'failure' WHEN pred = 1 THEN 'warning' END",
        n_readings="count(*)",
        alarmed="max(pred)",
        followed_by="max_by(next_seq, seq)",
    )
    # Group each warning episode with the failure that starts on the next row, if there is one.
    failures = aggregate(
        with_columns(episodes, onset="IF(state = 'failure', first_seq, followed_by)"),
        [*MACHINE_KEY, "onset"],
        is_failure="bool_or(state = 'failure')",
        lead_readings="max(IF(state = 'warning', n_readings, 0))",
        warned_seq="max(IF(state = 'warning', first_seq, NULL))",
        alarmed="max(alarmed)",
    )
    outcome_expr = (
        "IF(lead_readings > 0, 'warned', IF(alarmed = 1, 'detected', 'missed'))"
    )
    return failures.filter("is_failure").selectExpr(
        *MACHINE_KEY,
        "onset AS first_seq",
        "lead_readings",
        "warned_seq",
        f"{outcome_expr} AS outcome",
    )


def alarm_episodes(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Group the saved model's consecutive positive predictions into alarms, and classify each.

    An alarm is ``late`` if it starts during a failure, ``early`` if one begins during it or on the
    next reading, a ``false_alarm`` if all those readings are healthy, and otherwise ``unknown``.
    """
    scored, slices = _score_history(spark, data_dir, model)
    alarms = runs(
        scored,
        slices,
        "nullif(pred, 0)",
        last_seq="max(seq)",
        n_readings="count(*)",
        peak_prob="max(prob_pos)",
        outcome="""CASE
            WHEN bool_or(seq = first_seq AND fail = 1) THEN 'late'
            WHEN bool_or(fail = 1 OR next_fail = 1) THEN 'early'
            WHEN bool_and(fail <=> 0 AND next_fail <=> 0) THEN 'false_alarm'
            ELSE 'unknown'
        END""",
    )
    return alarms.drop("state")


def _margins_by_version(
    series: DataFrame, latest_model: FailureModel, models: DataFrame, medians: DataFrame
) -> DataFrame:
    """Return each reading's margin as ``score`` for every version that covers its operating mode.

    ``is_drawn`` flags a random sample of the readings, with fraction ``PLANNING_SHARE``. A filter on
    it is pushed down below the join, so that only the sampled rows are scored.
    """
    input_columns = quote_identifiers(
        [
            *PRESETS,
            *latest_model.sensors,
            LOAD_COLUMN,
            *WARMUP_FEATURES,
            "verge_of_failing",
        ]
    )
    # Fusing the windows and both scoring passes generates a method too large for the JVM to compile.
    rows = staged(
        latest_model.predict(series).selectExpr(
            "seq", *input_columns, "pred AS newest_pred"
        )
    )
    param_columns = ("thresholds", "means", "scales", "intercept", "coefs")
    params_by_mode = medians.withColumnRenamed(
        "median_sum", "median_sum_of_variables_preset"
    ).join(
        models.selectExpr(
            *VERSION_KEY, "median_sum AS median_sum_of_variables", *param_columns
        ),
        *VERSION_KEY,
    )
    rows = with_columns(rows, is_drawn=f"rand(1) < {PLANNING_SHARE}")
    rows = lookup(
        rows, materialize_small(params_by_mode, row_weight=8), PRESETS, "inner"
    )
    margin = row_margin(model_input_exprs())
    return with_baseline_features(rows, latest_model.sensors).selectExpr(
        *VERSION_KEY,
        "verge_of_failing AS label",
        "newest_pred",
        f"{margin} AS score",
        "is_drawn",
    )


def _score_history(
    spark: SparkSession, data_dir: str, model: str | None
) -> tuple[DataFrame, Slices]:
    scorer = load_model(spark, model or data_dir)
    readings = select_required_columns(
        read_table(spark, data_dir, "readings"), Layout(scorer.sensors)
    )
    slices = Slices.plan(readings, MACHINE_KEY)
    return scorer.score_slices(readings, slices), slices
