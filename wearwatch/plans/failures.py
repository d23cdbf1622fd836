"""Failure episodes, failure rates and reliability statistics for the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wearwatch.columns import (
    CYCLE_KEY,
    FLEET_SENSORS,
    LOAD_COLUMN,
    MACHINE_KEY,
    PRESETS,
)
from wearwatch.operators.baselines import HAS_PRESETS
from wearwatch.operators.fleet import UNKNOWN, with_machine_details
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.quantiles import exact_quantiles, interpolated
from wearwatch.operators.series import (
    label_readings,
    runs,
    with_failure_code,
    with_label,
    with_load,
)
from wearwatch.operators.slices import Slices
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import read_table


def preset_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``verge_of_failing`` rate and median load for each operating mode."""
    readings = with_load(read_table(spark, data_dir, "readings"), FLEET_SENSORS)
    readings = readings.selectExpr(
        *CYCLE_KEY, *PRESETS, f"{LOAD_COLUMN} AS value", "fail"
    )
    rows = staged(
        label_readings(readings, MACHINE_KEY)
        .filter(HAS_PRESETS)
        .drop(*CYCLE_KEY, "next_fail")
    )
    medians = exact_quantiles(rows, PRESETS, [interpolated(0.5)])
    profile = aggregate(
        rows,
        PRESETS,
        n_readings="count(*)",
        n_failing="count_if(fail = 1)",
        n_labelled="count(verge_of_failing)",
        verge_rate="avg(verge_of_failing)",
    )
    return profile.join(
        medians.selectExpr(*PRESETS, "quantile AS median_sum"), list(PRESETS)
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failing readings into episodes, with length, starting mode and peak load.

    ``is_open`` is true if the episode includes the machine's last reading.
    """
    readings = with_load(read_table(spark, data_dir, "readings"), FLEET_SENSORS)
    slices = Slices.plan(readings, MACHINE_KEY)
    rows = slices.spread(
        readings.selectExpr(*CYCLE_KEY, "ts", *PRESETS, LOAD_COLUMN, "fail"), 1, 1
    )
    episodes = runs(
        with_columns(rows, is_last=f"lead(seq) {slices.over()} IS NULL"),
        slices,
        "nullif(fail, 0)",
        last_seq="max(seq)",
        n_readings="count(*)",
        started_at="min_by(ts, seq)",
        **{name: f"min_by({name}, seq)" for name in PRESETS},
        peak_sum=f"max({LOAD_COLUMN})",
        is_open="bool_or(is_last)",
    )
    return episodes.drop("state")


def fleet_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failure frequency and duration by site and machine kind.

    A null site or kind marks a subtotal. Machines without readings are included.
    """
    readings = read_table(spark, data_dir, "readings").selectExpr(*CYCLE_KEY, "fail")
    slices = Slices.plan(readings, MACHINE_KEY)
    rows = with_columns(
        slices.spread(readings, before=1), was_failing=f"lag(fail) {slices.over()}"
    )
    per_machine = aggregate(
        slices.finish(rows),
        MACHINE_KEY,
        n_readings="count(*)",
        n_episodes="count_if(fail AND was_failing IS NOT TRUE)",
        n_healthy="count_if(NOT fail)",
        n_failing="count_if(fail)",
    )
    fleet = per_machine.join(
        read_table(spark, data_dir, "machines"), list(MACHINE_KEY), "full"
    )
    fleet = with_columns(
        fleet, site=f"coalesce(site, {UNKNOWN})", kind=f"coalesce(kind, {UNKNOWN})"
    )
    per_site_kind = aggregate(
        fleet,
        ["site", "kind"],
        n_machines="count(*)",
        n_failed_machines="count_if(n_episodes > 0)",
        **{
            name: f"sum({name})"
            for name in ("n_readings", "n_episodes", "n_healthy", "n_failing")
        },
    )
    count_columns = ("n_machines", "n_readings", "n_episodes", "n_failed_machines")
    agg_exprs = [
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
        expr(
            "try_divide(sum(n_healthy), sum(n_episodes)) AS readings_between_failures"
        ),
        expr("try_divide(sum(n_failing), sum(n_episodes)) AS readings_per_episode"),
    ]
    groups = per_site_kind.groupingSets(
        [["site", "kind"], ["site"], ["kind"]], "site", "kind"
    )
    return groups.agg(*agg_exprs).unionByName(
        per_site_kind.agg(*agg_exprs), allowMissingColumns=True
    )


def preset_change_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute healthy machines' failure onset rate per mode transition, including unchanged modes."""
    readings = read_table(spark, data_dir, "readings").selectExpr(
        *CYCLE_KEY, *PRESETS, "fail"
    )
    slices = Slices.plan(readings, MACHINE_KEY)
    lag_exprs = {
        f"from_{name}": f"lag({name}) {slices.over()}" for name in (*PRESETS, "fail")
    }
    transitions = slices.finish(
        with_columns(slices.spread(readings, before=1), **lag_exprs)
    ).dropna()
    transitions = transitions.filter("NOT from_fail").selectExpr(
        "from_preset_1",
        "from_preset_2",
        "preset_1 AS to_preset_1",
        "preset_2 AS to_preset_2",
        "from_preset_1 != preset_1 OR from_preset_2 != preset_2 AS is_change",
        "fail",
    )
    counts = aggregate(
        transitions,
        transitions.columns[:-1],
        n_pairs="count(*)",
        n_onsets="count_if(fail)",
    )
    return with_columns(counts, onset_rate="n_onsets / n_pairs")


def survival_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of each machine kind, with durations measured in readings.

    This is the Kaplan-Meier estimate over runs of consecutive healthy readings, for choosing service
    intervals. A run that reaches the end of the log or an unknown state is right-censored: it counts
    as at risk for its duration, but not as a failure.
    """
    readings = read_table(spark, data_dir, "readings").selectExpr(*CYCLE_KEY, "fail")
    slices = Slices.plan(readings, MACHINE_KEY)
    healthy_runs = runs(
        with_label(slices.spread(with_failure_code(readings), 1, 1), slices),
        slices,
        "nullif(fail, 1)",
        n_readings="count(*)",
        has_failed="bool_or(next_fail <=> 1)",
    )
    machines = read_table(spark, data_dir, "machines")
    event_table = aggregate(
        with_machine_details(healthy_runs, machines, "kind", spread_by="first_seq"),
        ["kind", "n_readings"],
        n_failed="count_if(has_failed)",
        n_censored="count_if(NOT has_failed)",
    )
    # Run lengths sum to at most n readings, so there are fewer than sqrt(2n) distinct lengths.
    window_spec = "PARTITION BY kind ORDER BY n_readings"
    event_table = with_columns(
        event_table, n_at_risk=f"sum(n_failed + n_censored) OVER ({window_spec} DESC)"
    )
    survival_expr = f"exp(sum(log1p(-n_failed / n_at_risk)) OVER ({window_spec}))"
    return with_columns(
        event_table, survival=f"IF(n_failed = n_at_risk, 0, {survival_expr})"
    )
