"""Incremental reads of a table's unprocessed files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wearwatch.sources.scratch import materialize_small
from wearwatch.sources.tables import read_table, table_path
from wearwatch.sources.upserts import UpsertTable

_FILES_SCHEMA = "path string, length bigint, modified bigint"


@contextmanager
def new_arrivals(
    spark: SparkSession, data_dir: str, name: str, out_dir: str
) -> Iterator[DataFrame | None]:
    """Yield the rows of a table's new or modified files, or ``None`` if there are none.

    Files are marked as processed under ``out_dir`` when the ``with`` block exits successfully.
    Delivery is at-least-once: files are reread after an interrupted run, as are the old rows of a
    rewritten file, so the block must be idempotent.
    """
    processed_files = UpsertTable(
        spark, f"{out_dir}/files_of_{name}", _FILES_SCHEMA, ["path"]
    )
    location = table_path(data_dir, name)
    files_df = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True
    ).selectExpr("path", "length", "unix_micros(modificationTime) AS modified")
    new_files_df = materialize_small(
        files_df.join(processed_files.every_row(), files_df.columns, "left_anti")
    )
    paths = [row.path for row in new_files_df.collect()]
    if processed_files.last_version() < 0:
        yield read_table(spark, data_dir, name)
    elif paths:
        yield spark.read.parquet(*paths, basePath=location)
    else:
        yield None
    if paths:
        processed_files.write(new_files_df)
