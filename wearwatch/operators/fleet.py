"""Enrich and update machine and cycle records with data from other tables."""

from pyspark.sql import DataFrame

from wearwatch.columns import CYCLE_KEY, MACHINE_KEY
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup, exclude_matching_keys
from wearwatch.sources.scratch import staged

UNKNOWN = "'unknown'"

# Aggregate expression that selects the latest report, breaking ties by the highest report ID.
LATEST_REPORT = "max(IF(report_id IS NULL, NULL, struct(reported_at, report_id, fail)))"


def with_machine_details(
    rows: DataFrame, machines: DataFrame, *detail_cols: str, spread_by: str = "seq"
) -> DataFrame:
    """Add machine registry columns such as ``site``, using ``unknown`` if null or unregistered."""
    joined = lookup(
        rows,
        machines.selectExpr(*MACHINE_KEY, *detail_cols),
        MACHINE_KEY,
        spread_by=spread_by,
    )
    return with_columns(
        joined, **{name: f"coalesce({name}, {UNKNOWN})" for name in detail_cols}
    )


def with_reported_failures(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``fail`` from each cycle's latest report, or null if there is no report.

    Reports are deduplicated to one per cycle first, so the join cannot fan out.
    """
    latest_reports = aggregate(reports, CYCLE_KEY, fail=f"{LATEST_REPORT}.fail")
    return readings.dropDuplicates(list(CYCLE_KEY)).join(
        latest_reports, list(CYCLE_KEY), "left"
    )


def upsert_cycles(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``history``, replacing existing rows with the same cycle key."""
    joined = lookup(
        history, staged(aggregate(updates, MACHINE_KEY, _first="min(seq)")), MACHINE_KEY
    )
    # Only history at or after a machine's first updated cycle can conflict, so check only that.
    unaffected_rows = joined.filter("_first IS NULL OR seq < _first")
    unmatched_rows = exclude_matching_keys(
        joined.filter("seq >= _first"), updates, CYCLE_KEY
    )
    return (
        unaffected_rows.unionByName(unmatched_rows).drop("_first").unionByName(updates)
    )
