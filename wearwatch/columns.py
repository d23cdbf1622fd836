"""Column name constants and schema helpers for sensor logs."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

MACHINE_KEY = ("equipment_id",)
CYCLE_KEY = ("equipment_id", "seq")
PRESETS = ("preset_1", "preset_2")
FLEET_SENSORS = ("s1", "s2", "s3", "s4", "s5", "s6")

# Sum of a reading's sensor values, referred to as its "load" throughout the project.
LOAD_COLUMN = "sum_of_variables"

# Features computed from the load over a window of the current and four preceding readings.
ROLLING_FEATURES = (
    "diff_sum_of_variables",
    "diff_acum_sum_of_variables",
    "sum_of_variables_ma",
    "sum_of_variables_std",
)

# Columns that depend only on a machine's own time series, not on fitted statistics.
SERIES_FEATURES = ("verge_of_failing", LOAD_COLUMN, *ROLLING_FEATURES)

# Model input features, in coefficient order.
MODEL_FEATURES = (
    "sum_of_variables",
    "sum_of_variables_ma",
    "n_equip_feats_abv_85_pct",
    "max_value_among_feat",
    "sum_of_variables_std",
    "diff_median_sum_of_variables_preset",
    "diff_median_sum_of_variables",
)
MODEL_TERMS = ("intercept", *MODEL_FEATURES)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex ``pattern``, in schema order."""
    return [name for name in df.columns if re.search(pattern, name)]


@dataclass(frozen=True)
class Layout:
    """The sensor columns and series key columns of a log.

    A log is always ordered by ``seq`` and stores its operating mode in ``preset_1`` and
    ``preset_2``. Labelled logs record failures in ``fail``. If ``series`` is empty, the whole log
    is treated as a single time series.
    """

    sensors: tuple[str, ...] = FLEET_SENSORS
    series: tuple[str, ...] = MACHINE_KEY

    @classmethod
    def infer(cls, log_df: DataFrame, series: Sequence[str] = MACHINE_KEY) -> "Layout":
        """Validate a labelled log's schema and use its floating-point columns as the sensors.

        Keys, presets and ``fail`` are excluded, even if missing values caused them to be read as
        floats.
        """
        reserved = (*series, "seq", *PRESETS, "fail")
        require_columns(log_df, reserved)
        sensors = tuple(name for name in float_columns(log_df) if name not in reserved)
        if not sensors:
            raise ValueError("the log has no float or double column to use as a sensor")
        return cls(sensors, tuple(series))

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a reading."""
        return (*self.series, "seq")

    @property
    def derived(self) -> tuple[str, ...]:
        """The columns that the feature table adds to the log, in order."""
        return (
            *SERIES_FEATURES,
            "median_sum_of_variables",
            "diff_median_sum_of_variables",
            "median_sum_of_variables_preset",
            "diff_median_sum_of_variables_preset",
            "max_value_among_feat",
            "std_equip_features",
            *(f"flag_{sensor}" for sensor in self.sensors),
            "n_equip_feats_abv_85_pct",
        )
