"""Helpers that materialize a DataFrame for reuse. All tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wearwatch.sources.folders import create_scratch_folder

PINNED_ROWS = 100_000


def staged(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared scratch storage and reading it back.

    Unlike a checkpoint, the copy is columnar, so later reads benefit from column pruning.
    """
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").option("parquet.enable.dictionary", "false").parquet(
        folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_small(rows: DataFrame, row_weight: int = 1) -> DataFrame:
    """Materialize a DataFrame that is expected to be small.

    Results of up to ``PINNED_ROWS // row_weight`` rows are collected and embedded in the query
    plan; increase ``row_weight`` for wide rows. Larger results are staged in full instead.
    """
    max_rows = PINNED_ROWS // row_weight
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return staged(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
