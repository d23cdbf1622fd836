"""Exact sensor distributions and alternative baselines for comparing readings."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, FLEET_SENSORS, MACHINE_KEY, PRESETS, Layout
from wearwatch.functions.literals import double_array
from wearwatch.functions.rowwise import count_high, is_high
from wearwatch.functions.times import week_start
from wearwatch.operators.baselines import (
    HAS_PRESETS,
    HIGH_QUANTILE,
    GroupBaselines,
    threshold_report,
    with_group_baselines,
)
from wearwatch.operators.frames import aggregate, with_columns, melt
from wearwatch.operators.joins import lookup
from wearwatch.operators.quantiles import (
    Periods,
    exact_quantiles,
    interpolated,
    quantile_array,
)
from wearwatch.operators.series import distinct_readings, split_by_length, without_nan
from wearwatch.sources.scratch import cached, materialize_small, staged
from wearwatch.sources.tables import read_table

QUARTILES = (0.25, 0.5, 0.75)


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of each of the rig's sensors in healthy and failing readings."""
    rig_log = read_table(spark, data_dir, "rig_log")
    sensors = Layout.infer(rig_log, series=()).sensors
    state = "CASE fail WHEN 1 THEN 'failing' WHEN 0 THEN 'healthy' ELSE 'unknown' END"
    values = melt(
        with_columns(without_nan(rig_log, sensors), state=state),
        ["state"],
        sensors,
        "sensor",
    )
    group_keys = ["sensor", "state"]
    quantiles = exact_quantiles(
        values, group_keys, [interpolated(q) for q in QUARTILES]
    )
    quartiles = aggregate(
        quantiles, group_keys, quartiles=quantile_array("quantile_no", len(QUARTILES))
    )
    summary_stats = aggregate(
        values,
        group_keys,
        n_values="count(value)",
        n_missing="count_if(value IS NULL)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    return summary_stats.join(quartiles, group_keys, "left").selectExpr(
        "* EXCEPT (max_value, quartiles)",
        *(f"quartiles[{i}] AS q{100 * q:.0f}" for i, q in enumerate(QUARTILES)),
        "max_value",
    )


def sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact fleet-wide 85th percentile and count readings at or above it."""
    readings = distinct_readings(read_table(spark, data_dir, "readings"))
    with cached(readings.select(*FLEET_SENSORS)) as df:
        values = melt(df, [], FLEET_SENSORS, "sensor")
        quantiles = exact_quantiles(values, ["sensor"], [interpolated(HIGH_QUANTILE)])
        thresholds = dict(quantiles.select("sensor", "quantile").collect())
        return materialize_small(
            threshold_report(df, {name: thresholds.get(name) for name in FLEET_SENSORS})
        )


def preset_quantile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high sensor values per operating mode, so high-load modes are not over-flagged.

    Also returns the flag count based on the fleet-wide thresholds.
    """
    readings = staged(
        distinct_readings(read_table(spark, data_dir, "readings"), *PRESETS)
    )
    # Count each value once in its mode and once in the fleet-wide group, keyed by null presets.
    exploded = with_columns(
        readings,
        in_mode=f"explode(IF({HAS_PRESETS}, array(false, true), array(false)))",
    )
    values = exploded.selectExpr(
        *(f"IF(in_mode, {name}, NULL) AS {name}" for name in PRESETS),
        f"posexplode(array({', '.join(FLEET_SENSORS)})) AS (sensor_no, value)",
    )
    quantiles = exact_quantiles(
        values, [*PRESETS, "sensor_no"], [interpolated(HIGH_QUANTILE)]
    )
    n_sensors = len(FLEET_SENSORS)
    fleet_quantiles = dict(
        quantiles.filter(f"NOT {HAS_PRESETS}").select("sensor_no", "quantile").collect()
    )
    fleet_thresholds = double_array(map(fleet_quantiles.get, range(n_sensors)))
    mode_thresholds = aggregate(
        quantiles.filter(HAS_PRESETS),
        PRESETS,
        limits=quantile_array("sensor_no", n_sensors),
    )
    return lookup(readings, materialize_small(mode_thresholds), PRESETS).selectExpr(
        *CYCLE_KEY,
        *(
            f"IF({HAS_PRESETS}, {is_high(sensor, f'limits[{i}]')}, NULL) AS flag_{sensor}"
            for i, sensor in enumerate(FLEET_SENSORS)
        ),
        f"IF({HAS_PRESETS}, {count_high(FLEET_SENSORS, 'limits')}, NULL) AS n_flags",
        f"{count_high(FLEET_SENSORS, fleet_thresholds)} AS n_equip_feats_abv_85_pct",
    )


def per_machine_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with its own machine's medians and thresholds.

    Series up to a fixed length take a single shuffle; longer ones use distributed quantiles.
    """
    readings = read_table(spark, data_dir, "readings")
    columns = (
        *CYCLE_KEY,
        "median_sum_of_variables",
        "diff_median_sum_of_variables",
        "median_sum_of_variables_preset",
        "diff_median_sum_of_variables_preset",
        "n_equip_feats_abv_85_pct",
    )
    short_series, long_batches = split_by_length(readings, MACHINE_KEY)
    short_series = distinct_readings(short_series, *PRESETS)
    result = with_group_baselines(
        short_series, FLEET_SENSORS, "equipment_id"
    ).selectExpr(*columns)
    for batch in long_batches:
        long_series = staged(distinct_readings(batch, *PRESETS))
        baselines = GroupBaselines.fit(long_series, FLEET_SENSORS, "equipment_id")
        result = result.unionByName(baselines.apply(long_series).selectExpr(*columns))
    return result


def past_only_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with earlier weeks only, to avoid look-ahead bias in backtests."""
    readings = read_table(spark, data_dir, "readings").filter("ts IS NOT NULL")
    readings = with_columns(readings, week_start=week_start("ts"))
    deduplicated = staged(distinct_readings(readings, "week_start", *PRESETS))
    baselines = GroupBaselines.fit(
        deduplicated, FLEET_SENSORS, Periods.of(deduplicated, "week_start")
    )
    n_flags = "IF(median_sum_of_variables IS NULL, NULL, n_equip_feats_abv_85_pct)"
    return baselines.apply(deduplicated).selectExpr(
        *CYCLE_KEY,
        "week_start",
        "diff_median_sum_of_variables",
        "diff_median_sum_of_variables_preset",
        f"{n_flags} AS n_equip_feats_abv_85_pct",
    )
