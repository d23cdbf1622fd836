"""Approximate thresholds and medians, computed in a single pass with bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearwatch.columns import CYCLE_KEY, FLEET_SENSORS, LOAD_COLUMN, PRESETS, Layout
from wearwatch.functions.literals import quote_identifier, string
from wearwatch.operators.baselines import HAS_PRESETS, HIGH_QUANTILE, threshold_report
from wearwatch.operators.frames import (
    aggregate,
    with_columns,
    distinct_days,
    coalesce_to_cores,
)
from wearwatch.operators.joins import exclude_matching_keys
from wearwatch.operators.series import distinct_readings, without_nan
from wearwatch.sources.arrivals import new_arrivals
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import CYCLE_FIELDS, read_table, write_table
from wearwatch.sources.upserts import UpsertTable

# percentile_approx has a relative rank error of at most 1 / ACCURACY.
ACCURACY = 10_000

# A serialized KLL sketch of this size takes about 50 kB and has a rank error of about 0.15%.
SKETCH_SIZE = 2_048
TRAILING_DAYS = 28

_SKETCHES_SCHEMA = "day date, sensor string, sketch binary"


def approx_sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rig sensor's 85th percentile and report exact counts of flagged readings."""
    rig_log = read_table(spark, data_dir, "rig_log")
    sensors = Layout.infer(rig_log, series=()).sensors
    cleaned = without_nan(rig_log, sensors)
    percentile_exprs = {
        sensor: f"percentile_approx({quote_identifier(sensor)}, {HIGH_QUANTILE}, {ACCURACY})"
        for sensor in sensors
    }
    thresholds = aggregate(coalesce_to_cores(cleaned), [], **percentile_exprs).first()
    return threshold_report(cleaned, thresholds.asDict())


def approx_preset_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median load per operating mode, plus a fleet-wide row with null presets."""
    readings = distinct_readings(read_table(spark, data_dir, "readings"), *PRESETS)
    loads = coalesce_to_cores(staged(readings.selectExpr(*PRESETS, LOAD_COLUMN)))
    median = f"percentile_approx({LOAD_COLUMN}, 0.5, {ACCURACY})"
    per_mode = aggregate(
        loads.filter(HAS_PRESETS), PRESETS, n_readings="count(*)", median_sum=median
    )
    overall = aggregate(loads, [], n_readings="count(*)", median_sum=median)
    return per_mode.unionByName(overall, allowMissingColumns=True)


def approx_trailing_thresholds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily sensor thresholds over a trailing 28-day window.

    Stores one sketch per day and sensor in ``daily_sketches`` and derives thresholds from those
    alone. Runs are incremental: only new files are read, regardless of their rows' timestamps, and
    each reading is added to its event date. Processed cycles are tracked to skip duplicates.
    """
    out_dir = output_folder(spark, out_dir, "approx_trailing_thresholds")
    table = UpsertTable(
        spark, f"{out_dir}/daily_sketches", _SKETCHES_SCHEMA, ["day", "sensor"]
    )
    with new_arrivals(spark, data_dir, "readings", out_dir) as readings:
        if readings is not None:
            _update_sketches(readings, table, f"{out_dir}/counted_cycles")
    return trailing_thresholds(table.read())


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable KLL ``sketch`` per ``day`` and ``sensor`` from deduplicated readings."""
    per_day = aggregate(
        readings,
        ["day"],
        **{
            name: f"kll_sketch_agg_double({name}, {SKETCH_SIZE})"
            for name in FLEET_SENSORS
        },
    )
    stack_args = ", ".join(f"{string(name)}, {name}" for name in FLEET_SENSORS)
    return per_day.selectExpr(
        "day", f"stack({len(FLEET_SENSORS)}, {stack_args}) AS (sensor, sketch)"
    )


def trailing_thresholds(sketches: DataFrame, n_days: int = TRAILING_DAYS) -> DataFrame:
    """Estimate thresholds over the trailing ``n_days`` calendar days for each day with sketches."""
    exploded = with_columns(sketches, age=f"explode(sequence(0, {n_days - 1}))")
    merged = aggregate(
        with_columns(exploded, day="date_add(day, age)"),
        ["day", "sensor"],
        sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
        age="min(age)",
    )
    quantile = f"kll_sketch_get_quantile_double(sketch, {HIGH_QUANTILE}D)"
    return with_columns(
        merged.filter("age = 0"), n_values="kll_sketch_get_n_double(sketch)"
    ).selectExpr(
        "day", "sensor", "n_values", f"IF(n_values > 0, {quantile}, NULL) AS threshold"
    )


def _update_sketches(readings: DataFrame, table: UpsertTable, cycles_dir: str) -> None:
    """Merge unprocessed readings into the daily sketches and upsert them into ``table``.

    Cycle keys are written first, but count as processed only once that table version is committed.
    """
    version = table.last_version() + 1
    batch = distinct_readings(
        with_columns(readings.filter("ts IS NOT NULL"), day="DATE(ts)"), "day"
    )
    if version:
        reader = table.spark.read.schema(f"{CYCLE_FIELDS}, day date, version bigint")
        is_affected_day = col("day").isin(distinct_days(batch, "day"))
        processed = reader.parquet(cycles_dir).filter(
            is_affected_day & (col("version") < version)
        )
        batch = exclude_matching_keys(batch, processed, CYCLE_KEY)
    batch = staged(batch.select(*CYCLE_KEY, "day", *FLEET_SENSORS))
    cycles = batch.select(*CYCLE_KEY, "day").sortWithinPartitions("day")
    write_table(cycles, f"{cycles_dir}/version={version}")
    updates = with_columns(daily_sketches(batch), is_new="true")
    existing = with_columns(table.read(), is_new="false")
    merged = aggregate(
        updates.unionByName(existing),
        table.keys,
        sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
        is_new="max(is_new)",
    )
    table.write(merged.filter("is_new"), version=version)
