"""Baseline statistics for a sensor log, and features that compare readings against them.

The baselines are an upper threshold per sensor, the overall median load, and the median load per
operating mode. All quantiles are exact.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearwatch.columns import LOAD_COLUMN, PRESETS, columns_matching
from wearwatch.functions.literals import (
    quote_identifiers,
    double,
    double_array,
    quote_identifier,
    string,
)
from wearwatch.functions.rowwise import count_true, is_high
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.operators.quantiles import (
    Periods,
    exact_quantiles,
    interpolated,
    quantile_array,
)
from wearwatch.operators.series import with_sensor_max
from wearwatch.sources.scratch import materialize_small

# A reading is flagged as high at or above this quantile of the sensor's values.
HIGH_QUANTILE = 0.85

HAS_PRESETS = "(preset_1 IS NOT NULL AND preset_2 IS NOT NULL)"


@dataclass(frozen=True)
class Baselines:
    """Global baselines for a log. ``preset_medians`` has the preset columns and ``median_sum``."""

    sensors: tuple[str, ...]
    thresholds: tuple[float | None, ...]
    median_sum: float | None
    preset_medians: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, sensors: Sequence[str], quantile: float = HIGH_QUANTILE
    ) -> "Baselines":
        """Fit baselines on a deduplicated, stored or cached DataFrame that has the load column."""
        stats_df = _compute_baselines(df, sensors, quantile)
        n = len(sensors)
        overall = dict(
            stats_df.filter(f"measure <= {n}").select("measure", "quantile").collect()
        )
        per_mode_df = stats_df.filter(f"measure > {n}").selectExpr(
            *PRESETS, "quantile AS median_sum"
        )
        return cls(
            tuple(sensors),
            tuple(map(overall.get, range(n))),
            overall.get(n),
            per_mode_df,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the median columns and the features from ``with_baseline_features``."""
        per_mode_df = self.preset_medians.selectExpr(
            *PRESETS, "median_sum AS median_sum_of_variables_preset"
        )
        df = with_columns(
            lookup(df, per_mode_df, PRESETS),
            median_sum_of_variables=double(self.median_sum),
        )
        return with_baseline_features(df, self.sensors, double_array(self.thresholds))


@dataclass(frozen=True)
class GroupBaselines:
    """Baselines grouped by the ``by`` column, such as per machine or per week."""

    sensors: tuple[str, ...]
    by: str
    overall: DataFrame
    preset_medians: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        sensors: Sequence[str],
        by: str | Periods,
        quantile: float = HIGH_QUANTILE,
    ) -> "GroupBaselines":
        """Fit baselines on each group's rows, or on preceding periods if ``by`` is ``Periods``."""
        periods, key = (by, by.key) if isinstance(by, Periods) else (None, by)
        stats_df = _compute_baselines(df, sensors, quantile, [key], periods)
        n = len(sensors)
        overall_df = aggregate(
            stats_df,
            [key],
            thresholds=quantile_array("measure", n),
            median_sum_of_variables=f"max(IF(measure = {n}, quantile, NULL))",
        )
        per_mode_df = stats_df.filter(f"measure > {n}").selectExpr(
            key, *PRESETS, "quantile AS median_sum_of_variables_preset"
        )
        return cls(tuple(sensors), key, materialize_small(overall_df), per_mode_df)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``thresholds``, the medians and the features from ``with_baseline_features``."""
        df = lookup(df, self.overall, [self.by])
        df = lookup(df, self.preset_medians, [self.by, *PRESETS])
        return with_baseline_features(df, self.sensors)


def with_group_baselines(
    df: DataFrame, sensors: Sequence[str], by: str, quantile: float = HIGH_QUANTILE
) -> DataFrame:
    """Fit and apply ``GroupBaselines`` in a single shuffle. Each group must fit in one task."""
    group_window = f"OVER (PARTITION BY {by})"
    mode_window = f"OVER (PARTITION BY {by}, {', '.join(PRESETS)})"
    thresholds = (
        f"percentile({sensor}, {quantile}) {group_window}"
        for sensor in quote_identifiers(sensors)
    )
    df = with_columns(
        df,
        thresholds=f"array({', '.join(thresholds)})",
        median_sum_of_variables=f"percentile({LOAD_COLUMN}, 0.5) {group_window}",
    )
    mode_median = (
        f"IF({HAS_PRESETS}, percentile({LOAD_COLUMN}, 0.5) {mode_window}, NULL)"
    )
    return with_baseline_features(
        with_columns(df, median_sum_of_variables_preset=mode_median), sensors
    )


def with_baseline_features(
    df: DataFrame, sensors: Sequence[str], thresholds: str = "thresholds"
) -> DataFrame:
    """Add the load's deviation from both medians, the sensor maximum and the threshold flags."""
    df = with_columns(
        with_sensor_max(df, sensors),
        diff_median_sum_of_variables=f"{LOAD_COLUMN} - median_sum_of_variables",
        diff_median_sum_of_variables_preset=f"{LOAD_COLUMN} - median_sum_of_variables_preset",
    )
    return with_flags(df, sensors, thresholds)


def with_flags(df: DataFrame, sensors: Sequence[str], thresholds: str) -> DataFrame:
    """Add ``flag_<sensor>`` columns marking readings at or above the threshold, and a flag count.

    Flag columns are matched by exact name, so other flag columns in the log are never counted.
    """
    flag_exprs = {
        f"flag_{sensor}": is_high(quote_identifier(sensor), f"get({thresholds}, {i})")
        for i, sensor in enumerate(sensors)
    }
    df = with_columns(df, **flag_exprs)
    flag_columns = columns_matching(df, f"^flag_({'|'.join(map(re.escape, sensors))})$")
    return with_columns(
        df, n_equip_feats_abv_85_pct=count_true(quote_identifiers(flag_columns))
    )


def threshold_report(
    df: DataFrame, thresholds: Mapping[str, float | None]
) -> DataFrame:
    """Return one row per sensor with ``n_values``, ``threshold`` and ``n_flagged``."""
    report_exprs = ", ".join(
        f"struct({string(sensor)} AS sensor, count({quote_identifier(sensor)}) AS n_values, "
        f"{double(threshold)} AS threshold, "
        f"count_if({quote_identifier(sensor)} >= {double(threshold)}) AS n_flagged)"
        for sensor, threshold in thresholds.items()
    )
    return aggregate(df, [], reports=f"array({report_exprs})").selectExpr(
        "inline(reports)"
    )


def _compute_baselines(
    df: DataFrame,
    sensors: Sequence[str],
    quantile: float,
    by: Sequence[str] = (),
    periods: Periods | None = None,
) -> DataFrame:
    """Compute all baselines in shared passes over the data. ``measure`` is 0 to n-1 for the
    sensors, n for the load, and n+1 for the load per operating mode."""
    n = len(sensors)
    measures = ", ".join(
        [
            *quote_identifiers(sensors),
            LOAD_COLUMN,
            f"IF({HAS_PRESETS}, {LOAD_COLUMN}, NULL)",
        ]
    )
    long_df = df.selectExpr(
        *by, *PRESETS, f"posexplode(array({measures})) AS (measure, value)"
    )
    long_df = with_columns(
        long_df, **{name: f"IF(measure > {n}, {name}, NULL)" for name in PRESETS}
    )
    position = interpolated(f"IF(measure < {n}, {quantile}, 0.5)")
    return exact_quantiles(long_df, [*by, "measure", *PRESETS], [position], periods)
