"""Batch scoring of new readings with a saved model, plus alarm explanations and risk rankings.

``model`` is a directory or a registry alias, as in ``load_model``. It defaults to the latest
binary classifier in ``data_dir``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, MACHINE_KEY, MODEL_FEATURES, PRESETS, Layout
from wearwatch.functions.literals import string_array
from wearwatch.functions.metrics import sigmoid
from wearwatch.learning.machine_models import (
    fit_machine_models,
    with_machine_model_margins,
)
from wearwatch.learning.store import load_model
from wearwatch.learning.training_set import Setting
from wearwatch.operators.baselines import Baselines
from wearwatch.operators.features import model_input_exprs
from wearwatch.operators.fleet import with_machine_details
from wearwatch.operators.frames import aggregate, with_columns, select_columns
from wearwatch.operators.series import series_features
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import read_table, write_table

N_EXPLANATION_FEATURES = 3
MACHINES_PER_SITE = 10
MIN_MACHINE_MODEL_POSITIVES = 10


def score_new_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score the new readings using only the saved model and write them to ``predictions``.

    Readings that cannot be scored are kept with null scores. A rerun overwrites the output.
    """
    out_dir = output_folder(spark, out_dir, "score_new_readings")
    scored = load_model(spark, model or data_dir).score(
        read_table(spark, data_dir, "new_readings")
    )
    predictions = scored.selectExpr(
        *CYCLE_KEY, "model_version", "margin", "prob_pos", "pred"
    )
    return write_table(predictions, f"{out_dir}/predictions")


def score_with_batch_medians(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score the new readings using medians from the batch and flag predictions that change.

    The saved thresholds and scaler are reused. Operating modes unseen in training are also scored.
    """
    saved_model = load_model(spark, model or data_dir)
    batch = select_columns(
        read_table(spark, data_dir, "new_readings"),
        [*CYCLE_KEY, *PRESETS, *saved_model.sensors],
    )
    series = staged(series_features(batch, Layout(saved_model.sensors)))
    medians = Baselines.fit(series, sensors=())
    baselines = replace(
        medians,
        sensors=saved_model.sensors,
        thresholds=saved_model.baselines.thresholds,
    )

    scored = with_columns(saved_model.predict(series), stored_pred="pred")
    adapted_model = replace(saved_model, baselines=baselines)
    return adapted_model.predict(
        select_columns(scored, [*series.columns, "stored_pred"])
    ).selectExpr(
        *CYCLE_KEY,
        "median_sum_of_variables",
        "median_sum_of_variables_preset",
        "prob_pos",
        "pred",
        "stored_pred",
        "NOT pred <=> stored_pred AS changed",
    )


def score_with_machine_models(
    spark: SparkSession,
    data_dir: str,
    models_path: str | None = None,
    min_positives: int = MIN_MACHINE_MODEL_POSITIVES,
    model: str | None = None,
) -> DataFrame:
    """Score new readings with per-machine models, falling back to the saved fleet model.

    A per-machine model is used only if it was trained on at least ``min_positives`` positive rows,
    and only for operating modes seen in that machine's history. ``models_path`` points to the table
    written by ``per_machine_models``; if omitted, the models are fitted first.
    """
    fleet_model = load_model(spark, model or data_dir)
    if models_path:
        models = spark.read.parquet(models_path)
    else:
        models = staged(
            fit_machine_models(read_table(spark, data_dir, "readings"), Setting())
        )
    batch = read_table(spark, data_dir, "new_readings")
    series = staged(
        series_features(batch.drop("ts", "received_at"), Layout(fleet_model.sensors))
    )
    eligible_models = models.filter(f"n_positive >= {min_positives}")
    scored = fleet_model.predict(
        with_machine_model_margins(series, eligible_models, fleet_model.sensors)
    )
    return with_columns(scored, margin="coalesce(own_margin, margin)").selectExpr(
        *CYCLE_KEY,
        "IF(margin IS NULL, NULL, IF(own_margin IS NULL, 'fleet', 'machine')) AS model",
        f"{sigmoid('margin')} AS prob_pos",
        "INT(margin > 0) AS pred",
        "pred AS fleet_pred",
    )


def alarm_explanations(
    spark: SparkSession,
    data_dir: str,
    n_features: int = N_EXPLANATION_FEATURES,
    model: str | None = None,
) -> DataFrame:
    """Return the top contributing features for each new reading that raises an alarm."""
    scorer = load_model(spark, model or data_dir)
    alarms = scorer.score(read_table(spark, data_dir, "new_readings")).filter(
        "pred = 1"
    )
    terms = ", ".join(
        f"struct({contribution} AS contribution, {-i} AS precedence, {value} AS feature_value)"
        for i, (contribution, value) in enumerate(
            zip(scorer.contributions(), model_input_exprs(), strict=True)
        )
    )
    top_terms = f"slice(sort_array(array({terms}), false), 1, {n_features})"
    return alarms.selectExpr(
        *CYCLE_KEY, f"posexplode({top_terms}) AS (place, term)"
    ).selectExpr(
        *CYCLE_KEY,
        "place + 1 AS rank_no",
        f"{string_array(MODEL_FEATURES)}[-term.precedence] AS feature",
        "term.feature_value",
        "term.contribution",
    )


def machine_risk_ranking(
    spark: SparkSession,
    data_dir: str,
    n_machines: int = MACHINES_PER_SITE,
    model: str | None = None,
) -> DataFrame:
    """Return each site's highest-risk machines, ranked by their latest scored reading."""
    scored = load_model(spark, model or data_dir).score(
        read_table(spark, data_dir, "new_readings")
    )
    latest = aggregate(
        scored.filter("margin IS NOT NULL"),
        MACHINE_KEY,
        seq="max(seq)",
        margin="max_by(margin, seq)",
        n_alarms="count_if(pred = 1)",
    )
    machines = with_machine_details(
        latest, read_table(spark, data_dir, "machines"), "site"
    )
    # Spark applies the rank filter in each task before the shuffle, so large sites cause no skew.
    rank_expr = (
        "row_number() OVER (PARTITION BY site ORDER BY margin DESC, equipment_id)"
    )
    top_machines = with_columns(machines, rank_no=rank_expr).filter(
        f"rank_no <= {n_machines}"
    )
    return top_machines.selectExpr(
        "site", "rank_no", *CYCLE_KEY, f"{sigmoid('margin')} AS prob_pos", "n_alarms"
    )
