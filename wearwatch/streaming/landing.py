"""Streaming ingestion of readings, workbooks and failure reports."""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, FLEET_SENSORS, PRESETS
from wearwatch.functions.rowwise import row_count
from wearwatch.functions.times import IS_LATE
from wearwatch.operators.baselines import HAS_PRESETS
from wearwatch.operators.fleet import LATEST_REPORT
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.series import without_nan
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import cached, staged
from wearwatch.sources.tables import CYCLE_FIELDS, VALUE_FIELDS
from wearwatch.sources.upserts import COMPACT_AFTER, UpsertTable
from wearwatch.sources.workbooks import (
    READING_FIELDS,
    get_latest_ids_per_path,
    get_rejected_uploads,
    extract_readings,
    unpack,
)
from wearwatch.streaming.feeds import AVAILABLE_NOW, Pace, deduplicate_stream

CYCLE_RECORD_SCHEMA = (
    f"{CYCLE_FIELDS}, status string, ts timestamp_ntz, received_at timestamp_ntz, {VALUE_FIELDS}, "
    "n_reports bigint, report_id bigint, fail boolean"
)
_CURRENT_WORKBOOKS_SCHEMA = "file_path string, workbook_id bigint, n_rows bigint"
_REJECTED_WORKBOOKS_SCHEMA = (
    "workbook_id bigint, file_path string, status string, reason string"
)
_UPLOAD_AGGREGATIONS = {
    "n_rows": "sum(size(rows))",
    "is_usable": "bool_or(status = 'ok')",
}


def stream_reading_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each live reading exactly once into ``landed_readings``, partitioned by ``route``.

    A reading is ``invalid`` if it is missing its timestamp, either preset or all sensor values,
    ``late`` if it took more than a day to arrive, and ``accepted`` otherwise.
    """
    out_dir = output_folder(spark, out_dir, "stream_reading_ingest")
    readings = without_nan(pace.read(spark, data_dir, "new_readings"), FLEET_SENSORS)
    route = f"""CASE
        WHEN ts IS NULL OR NOT {HAS_PRESETS} OR {row_count(FLEET_SENSORS)} = 0 THEN 'invalid'
        WHEN {IS_LATE} THEN 'late'
        ELSE 'accepted'
    END"""
    routed = with_columns(deduplicate_stream(readings, CYCLE_KEY), route=route)
    output_path = f"{out_dir}/landed_readings"
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output_path)
    )
    pace.run(spark, writer, out_dir)
    return spark.read.schema(routed.schema).parquet(output_path)


def stream_report_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join live readings with failure reports, regardless of arrival order or delay.

    ``reported_cycles`` stores each reading's values with its latest failure label. Returns every
    cycle with a status of ``matched``, ``no_report`` or ``no_reading``.
    """
    out_dir = output_folder(spark, out_dir, "stream_report_join")
    table = UpsertTable(
        spark, f"{out_dir}/reported_cycles", CYCLE_RECORD_SCHEMA, CYCLE_KEY
    )
    cycles = pace.maintain(table, reported_cycles(spark, data_dir, pace), out_dir)
    return cycles.selectExpr(
        *CYCLE_KEY, "status", "ts", "n_reports", "report_id", "fail"
    )


def reported_cycles(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Return a stream of ``CYCLE_RECORD_SCHEMA`` rows, updated as readings and reports arrive.

    The two sources are unioned and aggregated. Unlike a stream-stream join, this can update a
    failure label and emit unmatched rows without a watermark.
    """
    readings = without_nan(pace.read(spark, data_dir, "new_readings"), FLEET_SENSORS)
    reports = deduplicate_stream(
        pace.read(spark, data_dir, "fail_reports"), ["report_id"]
    )
    value_columns = ("ts", "received_at", *PRESETS, *FLEET_SENSORS)
    cycles = aggregate(
        readings.unionByName(reports, allowMissingColumns=True),
        CYCLE_KEY,
        **{name: f"max({name})" for name in value_columns},
        n_reports="count(report_id)",
        verdict=LATEST_REPORT,
    )
    status = "IF(received_at IS NULL, 'no_reading', IF(n_reports = 0, 'no_report', 'matched'))"
    return cycles.selectExpr(
        "* EXCEPT (verdict)", f"{status} AS status", "verdict.report_id", "verdict.fail"
    )


def stream_workbook_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the rows of the latest valid upload for each path, regardless of arrival order.

    Rows are stored per upload in ``workbook_rows``, and ``current_workbooks`` points to the active
    upload for each path. Updating that pointer atomically replaces all of the path's rows.
    Both tables are compacted to remove superseded rows every ``COMPACT_AFTER`` batches, and
    whenever those rows are the majority. Invalid uploads go to ``rejected_workbooks`` and leave
    existing rows unchanged.
    """
    out_dir = output_folder(spark, out_dir, "stream_workbook_upsert")
    # Compact these tables only together, so current_workbooks reflects the size of workbook_rows.
    make_table = partial(UpsertTable, spark, compact_after=sys.maxsize)
    rows_table = make_table(
        f"{out_dir}/workbook_rows", READING_FIELDS, ["workbook_id", "seq"]
    )
    current_table = make_table(
        f"{out_dir}/current_workbooks", _CURRENT_WORKBOOKS_SCHEMA, ["file_path"]
    )
    rejected_table = UpsertTable(
        spark,
        f"{out_dir}/rejected_workbooks",
        _REJECTED_WORKBOOKS_SCHEMA,
        ["workbook_id"],
    )

    def process_batch(sheets: DataFrame, batch_no: int) -> None:
        upload_stats = staged(
            aggregate(sheets, ["file_path", "workbook_id"], **_UPLOAD_AGGREGATIONS)
        )
        current_ids = current_table.read().selectExpr(
            "file_path", "workbook_id AS held_id"
        )
        candidates = get_latest_ids_per_path(upload_stats.filter("is_usable")).join(
            current_ids, "file_path", "left"
        )
        with cached(
            candidates.filter("held_id IS NULL OR workbook_id > held_id")
        ) as newer_uploads:
            rejected_table.write(get_rejected_uploads(sheets), version=batch_no)
            accepted_ids = newer_uploads.select("workbook_id")
            accepted_sheets = sheets.join(accepted_ids, "workbook_id", "left_semi")
            rows_table.write(extract_readings(accepted_sheets), version=batch_no)
            current_table.write(
                upload_stats.join(accepted_ids, "workbook_id", "left_semi"),
                version=batch_no,
            )
        is_compaction_due = batch_no > 0 and batch_no % COMPACT_AFTER == 0
        if is_compaction_due or _is_mostly_superseded(current_table):
            stored_rows = (
                rows_table.read() if is_compaction_due else rows_table.every_row()
            )
            rows_table.compact(
                stored_rows.join(current_table.read(), "workbook_id", "left_semi")
            )
            current_table.compact(current_table.read())

    uploads = pace.read(spark, data_dir, "workbooks").drop("uploaded_at")
    current_workbooks = pace.maintain(
        current_table, unpack(uploads), out_dir, process_batch
    )
    stored_rows = rows_table.every_row()
    return stored_rows.join(current_workbooks, "workbook_id").select(
        "file_path", *stored_rows.columns
    )


def _is_mostly_superseded(current_table: UpsertTable) -> bool:
    """Return whether superseded entries in ``current_workbooks`` account for most stored rows."""
    stored_counts = current_table.every_row().selectExpr("n_rows AS n_stored")
    row_counts = stored_counts.unionByName(
        current_table.read(), allowMissingColumns=True
    )
    return bool(row_counts.selectExpr("sum(n_stored) > 2 * sum(n_rows)").first()[0])
