"""Analysis of which sensors and features are predictive of failure."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import (
    FLEET_SENSORS,
    LOAD_COLUMN,
    MACHINE_KEY,
    MODEL_FEATURES,
    Layout,
)
from wearwatch.functions.literals import string, string_array
from wearwatch.operators.curves import PLANNING_SHARE, area_under_roc, plan_by_score
from wearwatch.operators.features import select_required_columns, fit_features
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.series import with_sensor_std
from wearwatch.operators.slices import Slices
from wearwatch.plans.features import model_matrix
from wearwatch.sources.scratch import cached
from wearwatch.sources.tables import read_table

TREND_STEPS = 10

RANKED_FEATURES = (
    *FLEET_SENSORS,
    *MODEL_FEATURES,
    "diff_sum_of_variables",
    "diff_acum_sum_of_variables",
    "std_equip_features",
)
# AUCs within this tolerance are ranked as ties.
AUC_TIE_TOLERANCE = 1e-9


def pre_failure_trend(
    spark: SparkSession, data_dir: str, steps: int = TREND_STEPS
) -> DataFrame:
    """Average the load, trend, rolling statistics and flag count by steps before a failure.

    ``steps_before`` is 0 during a failure. Readings more than ``steps`` before the next failure
    are grouped into a baseline bucket, ``steps + 1``.
    """
    features = _fleet_features(spark, data_dir)
    slices = Slices.plan(features, MACHINE_KEY)
    desc_window = slices.over(direction="DESC")
    numbered = with_columns(
        slices.assign(features, after=steps), row_no=f"row_number() {desc_window}"
    )
    distance = (
        f"least(row_no - max(IF(fail = 1, row_no, NULL)) {desc_window}, {steps + 1})"
    )
    return aggregate(
        slices.finish(with_columns(numbered, steps_before=distance)),
        ["steps_before"],
        n_readings="count(*)",
        mean_sum=f"avg({LOAD_COLUMN})",
        mean_trend="avg(diff_acum_sum_of_variables)",
        mean_moving_average="avg(sum_of_variables_ma)",
        mean_rolling_std="avg(sum_of_variables_std)",
        mean_flags="avg(n_equip_feats_abv_85_pct)",
    )


def flag_combination_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate for each combination of high-sensor flags.

    ``flag_pattern`` has one digit per sensor. ``lift`` is its rate divided by the overall rate.
    """
    labelled = _fleet_features(spark, data_dir).filter("verge_of_failing IS NOT NULL")
    digits = ", ".join(f"IF(flag_{sensor}, '1', '0')" for sensor in FLEET_SENSORS)
    patterns = aggregate(
        with_columns(
            labelled,
            flag_pattern=f"concat({digits})",
            n_flags="n_equip_feats_abv_85_pct",
        ),
        ["flag_pattern", "n_flags"],
        n_readings="count(*)",
        n_verge="sum(verge_of_failing)",
        verge_rate="avg(verge_of_failing)",
    )
    # Six flags give at most 64 patterns, few enough to collect into one row with the overall rate.
    summary = aggregate(
        patterns,
        [],
        patterns="collect_list(struct(*))",
        overall="sum(n_verge) / sum(n_readings)",
    )
    return summary.selectExpr("inline(patterns)", "overall").selectExpr(
        "* EXCEPT (overall)", "try_divide(verge_rate, overall) AS lift"
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the model inputs and the label in one pass.

    The correlation is null if either column is constant.
    """
    # Detect constant columns by min/max: merging partitions adds floating-point noise to stddev.
    stddev_exprs = {
        name: f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)"
        for name in sorted([*MODEL_FEATURES, "label"])
    }
    pairs = ", ".join(
        f"struct({string(a)} AS column_a, {string(b)} AS column_b, count(*) AS n_rows, "
        f"try_divide(covar_pop({a}, {b}), {stddev_exprs[a]} * {stddev_exprs[b]}) AS correlation)"
        for a, b in combinations(stddev_exprs, 2)
    )
    correlations = aggregate(model_matrix(spark, data_dir), [], pairs=f"array({pairs})")
    return correlations.selectExpr("inline(pairs)")


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors and derived features by univariate ROC AUC.

    Ranking uses distance from 0.5, since an AUC far below it is as discriminative as one far above.
    """
    features = with_sensor_std(_fleet_features(spark, data_dir), FLEET_SENSORS)
    # The sample only sets the partition boundaries. AUC is computed from every labelled value.
    with cached(_unpivot_features(features.sample(PLANNING_SHARE, seed=1))) as sample:
        slices = plan_by_score(sample, ["i"], PLANNING_SHARE)
    aucs = area_under_roc(_unpivot_features(features), slices)

    # Use a map keyed by feature index to include features with no values and avoid a self-join.
    entry = "struct(i, struct(n_positive + n_negative AS n_rows, auc))"
    auc_map = aggregate(aucs, [], found=f"map_from_entries(collect_list({entry}))")
    per_feature = auc_map.selectExpr(
        "found", f"posexplode({string_array(RANKED_FEATURES)}) AS (i, feature)"
    )
    per_feature = with_columns(
        per_feature, n_rows="coalesce(found[i].n_rows, 0)", auc="found[i].auc"
    )
    higher_ranked = f"filter(map_values(found), x -> abs(x.auc - 0.5) - abs(auc - 0.5) > {AUC_TIE_TOLERANCE})"
    return per_feature.selectExpr(
        "feature",
        "n_rows",
        "auc",
        f"IF(auc IS NULL, NULL, size({higher_ranked}) + 1) AS rank_no",
    )


def _unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot labelled readings to one row per non-null value, with the feature index as ``i``."""
    values = ", ".join(f"DOUBLE({name})" for name in RANKED_FEATURES)
    return (
        features.filter("verge_of_failing IS NOT NULL")
        .selectExpr(
            "verge_of_failing AS label", f"posexplode(array({values})) AS (i, score)"
        )
        .filter("score IS NOT NULL")
    )


def _fleet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = Layout()
    features, _ = fit_features(
        select_required_columns(read_table(spark, data_dir, "readings"), layout), layout
    )
    return features
