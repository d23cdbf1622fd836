"""Drift detection, performance monitoring and retraining for the production model."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, PRESETS, Layout
from wearwatch.functions.literals import day
from wearwatch.functions.metrics import F1, METRIC_COLUMNS, confusion_counts
from wearwatch.learning.model import FailureModel, fit_model
from wearwatch.learning.store import ModelRegistry, get_highest_version, load_model
from wearwatch.learning.training_set import Setting
from wearwatch.operators.diagnostics import confusion_totals
from wearwatch.operators.drift import daily_drift
from wearwatch.operators.features import select_required_columns, fit_matrix
from wearwatch.operators.fleet import upsert_cycles, with_reported_failures
from wearwatch.operators.frames import aggregate, with_columns, select_columns
from wearwatch.operators.series import series_features, with_failure_code
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import read_table, small_table

# Registry alias of the production model.
CHAMPION_ALIAS = "champion"

_DECISION_SCHEMA = """
    model_version bigint, holdout_start date, drifted_sensor string, psi double, history_f1 double,
    recent_f1 double, reasons string, champion_f1 double, challenger_version bigint,
    challenger_f1 double, decision string
"""


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds for triggering retraining and promoting the challenger.

    The holdout covers the days containing the last ``holdout_share`` of the new readings.
    Retraining is triggered if a sensor's population stability index (PSI) on the holdout exceeds
    ``max_psi``, or if F1 on all reported readings is more than ``max_f1_drop`` below historical F1.
    The challenger is promoted if its holdout F1 beats the champion's by more than ``min_f1_gain``.

    A PSI of 0.1 is the conventional threshold for moderate drift. That is enough to justify
    retraining, since a challenger that does not improve on the champion is never promoted.
    """

    max_psi: float = 0.1
    max_f1_drop: float = 0.05
    holdout_share: float = 0.3
    min_f1_gain: float = 0.0


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily drift relative to the training data."""
    recent = read_table(spark, data_dir, "new_readings").filter("ts IS NOT NULL")
    return daily_drift(
        read_table(spark, data_dir, "readings"), with_columns(recent, day="DATE(ts)")
    )


def reported_outcome_metrics(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Evaluate the saved model per arrival date, using failure reports as ground truth.

    ``n_unjudged`` counts readings with a missing label or score. ``model`` is a directory or a
    registry alias, as in ``load_model``.
    """
    scorer = load_model(spark, model or data_dir)
    counts = aggregate(
        scorer.predict(_read_reported_series(spark, data_dir, scorer)),
        ["day"],
        n_readings="count(*)",
        n_unjudged="count_if(verge_of_failing IS NULL OR pred IS NULL)",
        **confusion_counts("verge_of_failing"),
    )
    return counts.selectExpr("*", *METRIC_COLUMNS)


def drift_triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RetrainingPolicy | None = None,
) -> DataFrame:
    """Evaluate the champion, retrain if it is stale, and promote the challenger only if better.

    The champion is the model last promoted in ``registry``, falling back to the latest saved model.
    If sensors have drifted or its reported F1 has dropped, a challenger is trained with the most
    recent days held out, and both models are compared on that holdout. Returns one row with the
    metrics and the ``decision``: ``healthy``, ``awaiting_reports``, ``kept`` or ``promoted``.
    """
    policy = policy or RetrainingPolicy()
    out_dir = output_folder(spark, out_dir, "drift_triggered_retraining")
    registry = ModelRegistry(spark, f"{out_dir}/registry")
    promoted_version = registry.version_of(CHAMPION_ALIAS)
    champion = (
        load_model(spark, data_dir)
        if promoted_version is None
        else registry.load(promoted_version)
    )
    readings = select_required_columns(
        read_table(spark, data_dir, "readings"), Layout(champion.sensors)
    )
    recent = staged(_read_reported_series(spark, data_dir, champion))

    holdout_start = _find_holdout_start(recent, policy.holdout_share)
    holdout = recent.filter(f"day >= {day(holdout_start)}")
    sensor, psi = _find_max_drift(
        readings, with_columns(holdout, day=day(holdout_start))
    )
    history_f1 = _compute_f1(champion.score(readings))
    recent_f1 = _compute_f1(champion.predict(recent))
    f1_drop = 0 if None in (history_f1, recent_f1) else history_f1 - recent_f1
    triggers = {"drift": psi > policy.max_psi, "quality": f1_drop > policy.max_f1_drop}
    reasons = (
        ",".join(name for name, is_triggered in triggers.items() if is_triggered)
        or None
    )
    champion_f1 = _compute_f1(champion.predict(holdout))
    diagnostics = (
        champion.version,
        holdout_start,
        sensor,
        psi,
        history_f1,
        recent_f1,
        reasons,
    )
    if not reasons or champion_f1 is None:
        decision = "awaiting_reports" if reasons else "healthy"
        return small_table(
            spark, [(*diagnostics, champion_f1, None, None, decision)], _DECISION_SCHEMA
        )

    recent_train = select_columns(
        recent.filter(f"day < {day(holdout_start)}"), readings.columns
    )
    challenger, _, _ = fit_model(
        fit_matrix(upsert_cycles(with_failure_code(readings), recent_train))
    )
    challenger_f1 = _compute_f1(challenger.predict(holdout))
    challenger = registry.register(
        challenger,
        {**Setting().parameters(), "reasons": reasons, "holdout_start": holdout_start},
        {"f1score": challenger_f1, "champion_f1score": champion_f1},
        after=get_highest_version(spark, data_dir),
        run_key=challenger.fingerprint(),
    )
    should_promote = challenger_f1 - champion_f1 > policy.min_f1_gain
    if should_promote:
        registry.set_alias(CHAMPION_ALIAS, challenger.version)
    comparison = (champion_f1, challenger.version, challenger_f1)
    decision = "promoted" if should_promote else "kept"
    return small_table(spark, [(*diagnostics, *comparison, decision)], _DECISION_SCHEMA)


def _read_reported_series(
    spark: SparkSession, data_dir: str, model: FailureModel
) -> DataFrame:
    """Load the new readings with their arrival ``day``, rolling features and reported label."""
    readings = with_columns(
        read_table(spark, data_dir, "new_readings"), day="DATE(received_at)"
    )
    readings = select_columns(readings, [*CYCLE_KEY, "day", *PRESETS, *model.sensors])
    reported = staged(
        with_reported_failures(readings, read_table(spark, data_dir, "fail_reports"))
    )
    return series_features(reported, Layout(model.sensors))


def _find_max_drift(history: DataFrame, recent: DataFrame) -> tuple[str | None, float]:
    """Return ``(sensor, psi)`` for the sensor with the highest PSI."""
    per_sensor = daily_drift(history, recent).select("sensor", "psi")
    return tuple(
        per_sensor.orderBy("psi", "sensor", ascending=False).first() or (None, 0.0)
    )


def _compute_f1(scored: DataFrame) -> float | None:
    """Return F1 on the labelled rows, or ``None`` if there are no positive labels.

    Null predictions count as negative, so all models are compared on the same rows.
    """
    predictions = scored.selectExpr(
        "verge_of_failing AS label", "coalesce(pred, 0) AS pred"
    )
    f1_expr = f"IF(tp + fn > 0, coalesce({F1}, 0), NULL)"
    return confusion_totals(predictions, []).selectExpr(f1_expr).first()[0]


def _find_holdout_start(recent: DataFrame, share: float) -> date:
    """Return the latest date with at least ``share`` of the readings on or after it."""
    daily_counts = sorted(
        aggregate(recent, ["day"], n_rows="count(*)").collect(), reverse=True
    )
    rows_needed = share * sum(row.n_rows for row in daily_counts)
    for row in daily_counts:
        rows_needed -= row.n_rows
        if rows_needed <= 0:
            return row.day
    raise ValueError("there are no new readings to check the model against")
