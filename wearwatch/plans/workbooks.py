"""Jobs that ingest and audit uploaded spreadsheet logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import cached, staged
from wearwatch.sources.tables import write_table
from wearwatch.sources.workbooks import (
    FLEET_COLUMNS,
    MAX_COLUMNS,
    SheetColumn,
    audit_uploads,
    infer_column_types,
    infer_merged_columns,
    get_latest_ids_per_path,
    get_latest_uploads,
    read_uploads,
    get_rejected_uploads,
    extract_readings,
    unpack,
)


def workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest upload for each path into one typed table, preserving sheet row order.

    ``data_dir`` contains either a ``workbooks`` table or raw ``.xlsx`` files. Writes the rows to
    ``workbook_readings`` and invalid files, with a rejection reason, to ``rejected_workbooks``. A
    rerun overwrites both.
    """
    out_dir = output_folder(spark, out_dir, "workbook_ingest")
    with cached(unpack(get_latest_uploads(read_uploads(spark, data_dir)))) as sheets_df:
        return _store(sheets_df, FLEET_COLUMNS, out_dir)


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Ingest workbooks like ``workbook_ingest``, but infer the schema from the data.

    Reads ``table`` (by default ``vendor_workbooks``, then ``workbooks``), falling back to the files
    in ``data_dir``. All columns are optional and all values are preserved. Headers that differ only
    in case, accents or whitespace are merged into one column with the most common cell type; cells
    of other types go to ``<name>_text``. Dates become timestamps. Fractional numbers become
    doubles, which downstream jobs treat as sensor columns.
    """
    out_dir = output_folder(spark, out_dir, "workbook_scan")
    uploads_df = read_uploads(
        spark, data_dir, [table] if table else ["vendor_workbooks", "workbooks"]
    )
    with cached(unpack(get_latest_uploads(uploads_df), free_form=True)) as sheets_df:
        return _store(sheets_df, infer_merged_columns(sheets_df, max_columns), out_dir)


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every upload, including superseded ones.

    Reports whether each upload is the latest for its path, whether it is readable, its missing
    required columns, its invalid cell count and any earlier upload it duplicates byte for byte.
    """
    uploads_df = with_columns(
        read_uploads(spark, data_dir),
        digest="IF(length(file_bytes) > 0, sha2(file_bytes, 256), NULL)",
    )
    audit_df = staged(audit_uploads(unpack(uploads_df), ["file_path", "digest"]))
    latest_ids_df = get_latest_ids_per_path(audit_df).withColumnRenamed(
        "workbook_id", "newest_id"
    )
    first_ids_df = aggregate(
        audit_df.filter("digest IS NOT NULL"), ["digest"], first_id="min(workbook_id)"
    )
    audit_df = lookup(
        audit_df, staged(latest_ids_df), ["file_path"], spread_by="workbook_id"
    )
    audit_df = lookup(
        audit_df, staged(first_ids_df), ["digest"], spread_by="workbook_id"
    )
    return audit_df.selectExpr(
        "workbook_id",
        "workbook_id = newest_id AS is_current",
        "status",
        "missing_names",
        "n_rows",
        "bad_cells",
        "nullif(first_id, workbook_id) AS copy_of",
    )


def workbook_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each readable upload's column types from its cells and identify its sensor columns."""
    return infer_column_types(
        unpack(read_uploads(spark, data_dir).select("workbook_id", "file_bytes"))
    )


def _store(
    sheets_df: DataFrame, columns: Sequence[SheetColumn], out_dir: str
) -> DataFrame:
    readings_df = write_table(
        extract_readings(sheets_df, columns), f"{out_dir}/workbook_readings"
    )
    write_table(get_rejected_uploads(sheets_df), f"{out_dir}/rejected_workbooks")
    return readings_df
