"""Apply corrected, recovered and withdrawn readings to the stored tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import (
    CYCLE_KEY,
    FLEET_SENSORS,
    LOAD_COLUMN,
    MACHINE_KEY,
    PRESETS,
    SERIES_FEATURES,
    Layout,
)
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import (
    lookup,
    push_down_key_filter,
    exclude_matching_keys,
)
from wearwatch.operators.series import (
    LOOKBACK,
    series_features,
    surroundings,
    compute_series_features,
    with_load,
    without_nan,
)
from wearwatch.sources.arrivals import new_arrivals
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import cached, staged
from wearwatch.sources.tables import (
    CYCLE_FIELDS,
    SERIES_FIELDS,
    VALUE_FIELDS,
    read_table,
    write_table,
)
from wearwatch.sources.upserts import UpsertTable

# Feature changes within this tolerance are stored, but not reported as changed.
CHANGE_TOLERANCE = 1e-6

_VALUE_COLUMNS = ("ts", *PRESETS, *FLEET_SENSORS, "fail")
_HISTORY_FIELDS = (
    f"{CYCLE_FIELDS}, ts timestamp_ntz, {VALUE_FIELDS}, fail boolean, origin string"
)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each cycle, breaking ties by highest ``correction_id``."""
    latest_expr = f"max_by(struct(withdrawn, {', '.join(_VALUE_COLUMNS)}), struct(issued_at, correction_id))"
    return aggregate(corrections, CYCLE_KEY, last=latest_expr).selectExpr(
        *CYCLE_KEY, "last.*"
    )


def readings_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored history, and return it.

    Each run ingests new readings into the ``history`` table. It then writes only the corrected
    cycles affected by new data, in a single commit, so the job can be interrupted or rerun at any
    point. ``origin`` is ``original``, ``updated`` or ``inserted``.
    """
    out_dir = output_folder(spark, out_dir, "readings_merge")
    history = UpsertTable(spark, f"{out_dir}/history", _HISTORY_FIELDS, CYCLE_KEY)
    with _read_incremental_changes(spark, data_dir, out_dir) as (readings, corrections):
        if readings is not None:
            originals = without_nan(
                readings.select(*CYCLE_KEY, *_VALUE_COLUMNS), FLEET_SENSORS
            ).distinct()
            if history.last_version() >= 0:
                originals = exclude_matching_keys(originals, corrections, CYCLE_KEY)
            history.write(with_columns(originals, origin="'original'"))
        if corrections is not None:
            corrected = without_nan(corrections.filter("NOT withdrawn"), FLEET_SENSORS)
            existing_keys = _filter_by_cycles(
                read_table(spark, data_dir, "readings").select(*CYCLE_KEY), corrected
            )
            origins = with_columns(existing_keys.distinct(), origin="'updated'")
            upserts = corrected.join(origins, list(CYCLE_KEY), "left").fillna(
                "inserted", "origin"
            )
            history.write(upserts, corrections.filter("withdrawn"))
    return history.read()


def feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored labels and rolling features with the corrections.

    The first run writes the features of all readings to ``series_features``. Windows are then
    recomputed only around corrections and readings that arrived since the last run, and only
    changed rows are written. The table is clustered by machine, so a run skips the data pages of
    unaffected machines. Returns the rows this run ``added``, ``removed`` or ``changed``, with their
    new values, so a rerun returns no rows.
    """
    out_dir = output_folder(spark, out_dir, "feature_refresh")
    table = UpsertTable(spark, f"{out_dir}/series_features", SERIES_FIELDS, CYCLE_KEY)
    input_columns = [*CYCLE_KEY, *FLEET_SENSORS, "fail"]
    with _read_incremental_changes(spark, data_dir, out_dir) as (readings, corrections):
        if corrections is None:
            empty_changes = with_columns(
                table.read().limit(0), change_type="STRING(NULL)"
            )
            return empty_changes.select(*CYCLE_KEY, "change_type", *SERIES_FEATURES)
        updates = corrections.select(*input_columns, "withdrawn")
        if table.last_version() < 0:
            table.write(series_features(readings.select(*input_columns), Layout()))
        elif readings is not None:
            new_readings = exclude_matching_keys(
                readings.select(*input_columns).distinct(), updates, CYCLE_KEY
            )
            updates = staged(
                updates.unionByName(with_columns(new_readings, withdrawn="false"))
            )

        updates = with_load(updates, FLEET_SENSORS)
        history = push_down_key_filter(table.read(), updates, *MACHINE_KEY)
        context_rows = surroundings(history, updates, MACHINE_KEY, margin=LOOKBACK + 1)
        with cached(_apply_corrections(context_rows, updates)) as merged:
            changes = write_table(
                _filter_changed_rows(merged), f"{out_dir}/last_refresh"
            )
        is_removed = "change_type = 'removed'"
        table.write(changes.filter(f"NOT {is_removed}"), changes.filter(is_removed))
    return changes.filter("is_noticeable").selectExpr(
        *CYCLE_KEY, "change_type", *SERIES_FEATURES
    )


@contextmanager
def _read_incremental_changes(
    spark: SparkSession, data_dir: str, out_dir: str
) -> Iterator[tuple[DataFrame | None, DataFrame | None]]:
    """Yield the new readings and the latest correction for each cycle with new data.

    As in ``new_arrivals``, the first item is ``None`` if there are no new readings, and both are if
    there is no new data. Files are marked as processed only if the ``with`` block succeeds.
    """
    with (
        new_arrivals(spark, data_dir, "readings", out_dir) as new_readings,
        new_arrivals(spark, data_dir, "corrections", out_dir) as new_corrections,
    ):
        affected_keys = [
            df.select(*CYCLE_KEY)
            for df in (new_readings, new_corrections)
            if df is not None
        ]
        if not affected_keys:
            yield None, None
            return
        # Corrections can arrive out of order, so compare all corrections for each affected cycle.
        candidates = read_table(spark, data_dir, "corrections")
        if new_corrections is None or set(new_corrections.inputFiles()) != set(
            candidates.inputFiles()
        ):
            candidates = _filter_by_cycles(
                candidates, staged(reduce(DataFrame.union, affected_keys).distinct())
            )
        yield new_readings, staged(get_latest_corrections(candidates))


def _filter_by_cycles(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    candidates = push_down_key_filter(rows, wanted, *MACHINE_KEY)
    return lookup(
        candidates, wanted.select(*CYCLE_KEY), CYCLE_KEY, "left_semi", spread_by=None
    )


def _apply_corrections(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each cycle's corrected inputs, with its stored values in the ``old`` struct."""
    values_struct = f"struct(fail, {', '.join(SERIES_FEATURES)})"
    is_affected = f"coalesce(steps_after <= {LOOKBACK} OR steps_before <= 1, false)"
    old_values = stored.selectExpr(
        *CYCLE_KEY, f"{is_affected} AS in_reach", f"{values_struct} AS old"
    )
    return old_values.join(updates, list(CYCLE_KEY), "full").selectExpr(
        *CYCLE_KEY,
        "old",
        "coalesce(in_reach, true) AS in_reach",
        "coalesce(withdrawn, false) AS withdrawn",
        "IF(withdrawn IS NULL, old.fail, fail) AS fail",
        f"IF(withdrawn IS NULL, old.{LOAD_COLUMN}, {LOAD_COLUMN}) AS {LOAD_COLUMN}",
    )


def _filter_changed_rows(merged: DataFrame) -> DataFrame:
    """Recompute the features and return the rows that were added, changed or removed."""
    recomputed = compute_series_features(merged.filter("NOT withdrawn"), MACHINE_KEY)
    # Drop the boundary rows, which only provide window context for the affected rows.
    recomputed = recomputed.filter("in_reach")
    is_unchanged = " AND ".join(
        f"{name} <=> old.{name}" for name in ("fail", *SERIES_FEATURES)
    )
    exceeds_tolerance = " OR ".join(
        f"coalesce(abs({name} - old.{name}) > {CHANGE_TOLERANCE}, NOT {name} <=> old.{name})"
        for name in SERIES_FEATURES
    )
    upserts = recomputed.filter(f"NOT ({is_unchanged})").selectExpr(
        *CYCLE_KEY,
        "IF(old IS NULL, 'added', 'changed') AS change_type",
        f"{exceeds_tolerance} AS is_noticeable",
        "fail",
        *SERIES_FEATURES,
    )
    deletes = merged.filter("withdrawn AND old IS NOT NULL").selectExpr(
        *CYCLE_KEY, "'removed' AS change_type", "true AS is_noticeable"
    )
    return upserts.unionByName(deletes, allowMissingColumns=True)
