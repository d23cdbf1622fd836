"""Sensor drift metrics that compare recent readings with a historical baseline."""

from pyspark.sql import DataFrame

from wearwatch.columns import FLEET_SENSORS
from wearwatch.functions.rowwise import count_true
from wearwatch.operators.baselines import HIGH_QUANTILE
from wearwatch.operators.frames import aggregate, with_columns, melt
from wearwatch.operators.joins import lookup
from wearwatch.operators.quantiles import (
    exact_quantiles,
    interpolated,
    nearest_rank,
    quantile_array,
)
from wearwatch.operators.series import distinct_readings
from wearwatch.sources.scratch import cached, materialize_small

N_BINS = 10
# Added to every bin count so that an empty bin does not make the PSI infinite.
SMOOTHING = 0.5


def daily_drift(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute ``n_values``, ``psi`` and ``flag_rate`` per ``sensor`` and ``day`` in ``recent``.

    ``psi`` is the population stability index over the historical deciles. ``flag_rate`` is the
    proportion of values at or above the historical threshold, which is about 0.15 without drift.
    """
    positions = [nearest_rank(k, N_BINS) for k in range(1, N_BINS)] + [
        interpolated(HIGH_QUANTILE)
    ]
    with cached(distinct_readings(history).select(*FLEET_SENSORS)) as readings:
        history_values = melt(readings, [], FLEET_SENSORS, "sensor")
        quantiles = exact_quantiles(history_values, ["sensor"], positions)
        cut_points = materialize_small(
            aggregate(quantiles, ["sensor"], cuts=quantile_array("quantile_no", N_BINS))
        )
        baseline = materialize_small(
            _bin_proportions(history_values, cut_points, ["sensor"]).selectExpr(
                "sensor", "shares AS usual"
            )
        )

    recent_values = melt(
        distinct_readings(recent, "day"), ["day"], FLEET_SENSORS, "sensor"
    )
    joined = lookup(
        _bin_proportions(recent_values, cut_points, ["sensor", "day"]),
        baseline,
        ["sensor"],
        spread_by="day",
    )
    psi_expr = " + ".join(
        f"(shares[{i}] - usual[{i}]) * ln(shares[{i}] / usual[{i}])"
        for i in range(N_BINS)
    )
    return joined.selectExpr(
        "sensor", "day", "n_values", f"{psi_expr} AS psi", "flag_rate"
    )


def _bin_proportions(
    values: DataFrame, cut_points: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute smoothed bin proportions per group. The last ``cuts`` element is the threshold."""
    values = values.filter("value IS NOT NULL")
    joined = lookup(values, cut_points, ["sensor"], "inner", spread_by="value")
    binned = with_columns(
        joined, bin_no=count_true(f"cuts[{i}] < value" for i in range(N_BINS - 1))
    )
    proportion_exprs = ", ".join(
        f"(count_if(bin_no = {i}) + {SMOOTHING}D) / (count(*) + {N_BINS * SMOOTHING}D)"
        for i in range(N_BINS)
    )
    return aggregate(
        binned,
        keys,
        n_values="count(*)",
        shares=f"array({proportion_exprs})",
        flag_rate=f"count_if(value >= cuts[{N_BINS - 1}]) / count(*)",
    )
