"""Diagnostics for external classifiers, computed from logged scores and ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.metrics import (
    CONFUSION_CELLS,
    F1,
    FALSE_POSITIVE_RATE,
    METRIC_COLUMNS,
)
from wearwatch.functions.rowwise import nan_to_null
from wearwatch.functions.times import week_start
from wearwatch.learning.isotonic import fit_isotonic, with_calibrated_prob
from wearwatch.operators.curves import (
    area_under_roc,
    compact_roc_points,
    cutoff_metrics,
    plan_by_score,
    roc_points,
)
from wearwatch.operators.diagnostics import (
    calibration,
    confusion_cells,
    confusion_totals,
    score_bounds,
    score_histogram,
    filter_valid_scores,
    with_f1_interval,
)
from wearwatch.operators.fleet import with_machine_details
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.quantiles import exact_quantiles, interpolated
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import read_table, write_table

SCORER_KEY = ("scorer",)
_CLASS_KEY = ("scorer", "label")
_N_ROWS = f"{' + '.join(CONFUSION_CELLS)} AS n_rows"


def class_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each classifier's probabilities by true class to show class separation."""
    scores = staged(_read_valid_scores(spark, data_dir).distinct().drop("score_id"))
    medians = exact_quantiles(
        with_columns(scores, value="score"), _CLASS_KEY, [interpolated(0.5)]
    )
    summary = aggregate(
        scores,
        _CLASS_KEY,
        min_prob="min(score)",
        mean_prob="avg(score)",
        max_prob="max(score)",
        n_above="count_if(pred = 1)",
    )
    return summary.join(medians, list(_CLASS_KEY)).selectExpr(
        "scorer",
        "label AS true_class",
        "n_values AS n_rows",
        "min_prob",
        "mean_prob",
        "quantile AS median_prob",
        "max_prob",
        "n_above",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's four named confusion matrix cells, including zero counts."""
    return confusion_cells(_read_confusion_totals(spark, data_dir), SCORER_KEY)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's metrics for class 1; ``fpr`` and ``recall`` give its ROC point."""
    return _read_confusion_totals(spark, data_dir).selectExpr(
        "scorer", _N_ROWS, *METRIC_COLUMNS, f"{FALSE_POSITIVE_RATE} AS fpr"
    )


def bootstrap_f1_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's F1 with a 95% bootstrap CI, to tell real differences from noise."""
    return with_f1_interval(_read_confusion_totals(spark, data_dir)).selectExpr(
        "scorer", _N_ROWS, f"coalesce({F1}, 0) AS f1score", "f1_low", "f1_high"
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 25-bin density histogram of probabilities per classifier and true class."""
    valid_scores = _read_valid_scores(spark, data_dir)
    histogram = score_histogram(
        valid_scores.distinct(), _CLASS_KEY, score_bounds(valid_scores, _CLASS_KEY)
    )
    return histogram.withColumnRenamed("label", "true_class")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed failure rates, in ten bins per classifier."""
    return calibration(_read_valid_scores(spark, data_dir).distinct(), SCORER_KEY)


def probability_recalibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    maps_path: str | None = None,
) -> DataFrame:
    """Calibrate each classifier's scores to match the observed failure rates.

    Class weighting distorts scores but preserves their order, so an isotonic map is fitted on each
    classifier's labelled scores and saved in ``calibration_maps``. Pass that table as ``maps_path``
    to calibrate later scores without the training data. ``calibrated_prob`` is null for scores
    outside [0, 1] and for classifiers with no labelled scores.
    """
    if maps_path:
        calibration_maps = spark.read.parquet(maps_path)
    else:
        out_dir = output_folder(spark, out_dir, "probability_recalibration")
        train_scores = staged(
            _read_valid_scores(spark, data_dir).distinct().select(*_CLASS_KEY, "score")
        )
        calibration_maps = write_table(
            fit_isotonic(train_scores, SCORER_KEY), f"{out_dir}/calibration_maps"
        )
    score_log = read_table(spark, data_dir, "score_log").select(
        "score_id", "scorer", "prob_pos"
    )
    scores = with_columns(
        score_log.distinct(),
        prob_pos=nan_to_null("prob_pos"),
        score="IF(prob_pos BETWEEN 0 AND 1, prob_pos, NULL)",
    )
    return with_calibrated_prob(
        scores, calibration_maps, SCORER_KEY, key="score_id"
    ).drop("score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC curve, dropping redundant intermediate points."""
    valid_scores = _read_valid_scores(spark, data_dir)
    return roc_points(valid_scores.distinct(), plan_by_score(valid_scores, SCORER_KEY))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each classifier's ROC curve and AUC using at most about 1,000 points."""
    return compact_roc_points(
        staged(_read_valid_scores(spark, data_dir).distinct().drop("score_id")),
        SCORER_KEY,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each classifier's ROC curve."""
    valid_scores = _read_valid_scores(spark, data_dir)
    return area_under_roc(
        valid_scores.distinct(), plan_by_score(valid_scores, SCORER_KEY)
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's metrics at every cutoff and flag the best one for alerting."""
    valid_scores = _read_valid_scores(spark, data_dir)
    return cutoff_metrics(
        valid_scores.distinct(), plan_by_score(valid_scores, SCORER_KEY)
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classifier metrics and AUC by site, machine kind and week to find weak segments."""
    week_expr = f"{week_start('scored_at')} AS week"
    valid_scores = _read_valid_scores(
        spark, data_dir, "equipment_id", week_expr
    ).distinct()
    machines = read_table(spark, data_dir, "machines")
    enriched = with_machine_details(
        valid_scores, machines, "site", "kind", spread_by="score_id"
    )
    scores = staged(enriched.drop("score_id", "equipment_id")).selectExpr(
        "* EXCEPT (site, kind, week)",
        "stack(3, 'site', site, 'kind', kind, 'week', STRING(week)) AS (dimension, segment)",
    )
    keys = ["scorer", "dimension", "segment"]
    segment_auc = area_under_roc(scores, plan_by_score(scores, keys))
    joined = confusion_totals(scores, keys).join(segment_auc, keys)
    return joined.selectExpr(*keys, *CONFUSION_CELLS, *METRIC_COLUMNS, "auc")


def _read_valid_scores(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "score_log"), *others)


def _read_confusion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_totals(_read_valid_scores(spark, data_dir).distinct(), SCORER_KEY)
