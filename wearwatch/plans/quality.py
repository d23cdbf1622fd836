"""Data quality checks for raw readings."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, FLEET_SENSORS, MACHINE_KEY
from wearwatch.functions.literals import string
from wearwatch.functions.rowwise import row_count
from wearwatch.functions.times import IS_LATE, seconds_between
from wearwatch.operators.baselines import HAS_PRESETS
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.series import without_nan
from wearwatch.operators.slices import RunningAggregate, Slices
from wearwatch.sources.folders import output_folder
from wearwatch.sources.tables import SCHEMAS, read_table, require_schema, write_table

MIN_STUCK_READINGS = 4


def readings_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings, quarantine those unusable for training, and count issues per machine.

    Readings with both presets and at least one sensor value are written to
    ``checked_readings/verdict=valid``, and the rest to ``verdict=quarantined`` with their
    ``reasons``. ``n_copies`` is the number of times a reading was delivered.
    """
    out_dir = output_folder(spark, out_dir, "readings_validation")
    readings = read_table(spark, data_dir, "readings")
    require_schema(readings, SCHEMAS["readings"], optional=["remark"])

    n_sensors = row_count(FLEET_SENSORS)
    deduplicated = aggregate(
        without_nan(readings, FLEET_SENSORS), readings.columns, n_copies="count(*)"
    )
    reason_exprs = (
        f"IF({HAS_PRESETS}, NULL, 'no_preset'), IF({n_sensors} > 0, NULL, 'no_sensors')"
    )
    validated = with_columns(
        deduplicated, reasons=f"nullif(concat_ws(',', {reason_exprs}), '')"
    )
    validated = with_columns(
        validated, verdict="IF(reasons IS NULL, 'valid', 'quarantined')"
    )
    stored = write_table(
        validated, f"{out_dir}/checked_readings", partition_by=["verdict"]
    )

    checks = stored.selectExpr(
        *CYCLE_KEY,
        "ts",
        "fail",
        "n_copies",
        f"{HAS_PRESETS} AS has_presets",
        f"{n_sensors} AS n_sensors",
        f"{IS_LATE} AS is_late",
    )
    slices = Slices.plan(checks, MACHINE_KEY)
    return aggregate(
        slices.running(
            slices.assign(checks), latest_ts=RunningAggregate("max", "ts", "before")
        ),
        MACHINE_KEY,
        n_rows="sum(n_copies)",
        n_readings="count(*)",
        no_preset="count_if(NOT has_presets)",
        no_sensors="count_if(n_sensors = 0)",
        some_sensors=f"count_if(n_sensors > 0 AND n_sensors < {len(FLEET_SENSORS)})",
        no_fail="count_if(fail IS NULL)",
        no_ts="count_if(ts IS NULL)",
        n_late="count_if(is_late)",
        n_clock_back="count_if(ts < latest_ts)",
        n_valid="count_if(has_presets AND n_sensors > 0)",
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the cycle sequence, which labels and rolling windows silently span.

    ``hides_onset`` marks gaps in which a failure began.
    """
    readings = read_table(spark, data_dir, "readings").selectExpr(
        *CYCLE_KEY, "ts", "fail"
    )
    slices = Slices.plan(readings, MACHINE_KEY)
    lag_exprs = {
        f"last_{name}": f"lag({name}) {slices.over()}" for name in ("seq", "ts", "fail")
    }
    lagged = slices.finish(with_columns(slices.spread(readings, before=1), **lag_exprs))
    return lagged.filter("last_seq + 1 < seq").selectExpr(
        "equipment_id",
        "last_seq AS after_seq",
        "seq AS before_seq",
        "seq - last_seq - 1 AS n_missing",
        f"{seconds_between('last_ts', 'ts')} AS gap_seconds",
        "coalesce(fail AND NOT last_fail, false) AS hides_onset",
    )


def stuck_sensors(
    spark: SparkSession, data_dir: str, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs of identical consecutive values, which suggest a frozen or saturated sensor.

    These values pass every other check, but they hold a flag constant and lower the rolling
    standard deviation. A missing value ends a run.
    """
    readings = read_table(spark, data_dir, "readings").selectExpr(
        *CYCLE_KEY, *FLEET_SENSORS
    )
    slices = Slices.plan(readings, MACHINE_KEY)
    sliced = slices.spread(without_nan(readings, FLEET_SENSORS), before=1)
    change_flags = {
        f"{s}_moved": f"NOT {s} <=> lag({s}) {slices.over()}" for s in FLEET_SENSORS
    }
    run_starts = {
        f"{s}_since": RunningAggregate("max", f"IF({s}_moved, seq, NULL)")
        for s in FLEET_SENSORS
    }
    stack_args = ", ".join(f"{string(s)}, {s}_since, {s}" for s in FLEET_SENSORS)
    unpivoted = slices.running(
        with_columns(sliced, **change_flags), **run_starts
    ).selectExpr(
        *CYCLE_KEY,
        f"stack({len(FLEET_SENSORS)}, {stack_args}) AS (sensor, first_seq, sensor_value)",
    )
    # Aggregate only repeated values, which are rare. The + 1 counts each run's first reading.
    runs = aggregate(
        unpivoted.filter("sensor_value IS NOT NULL AND seq > first_seq"),
        [*MACHINE_KEY, "sensor", "sensor_value", "first_seq"],
        last_seq="max(seq)",
        n_readings="count(*) + 1",
    )
    return runs.filter(f"n_readings >= {min_readings}")
