"""Persisted time series with lookup of the neighbouring rows for each micro-batch."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, MACHINE_KEY
from wearwatch.operators.frames import aggregate, with_columns, select_columns
from wearwatch.operators.joins import exclude_matching_keys
from wearwatch.operators.series import LOOKBACK, with_label, with_rolling_load
from wearwatch.operators.slices import Slices
from wearwatch.sources.scratch import cached
from wearwatch.sources.tails import TailStore
from wearwatch.sources.upserts import UpsertTable


class StoredSeries:
    """An upsert table in ``folder`` and its ``TailStore``. ``schema`` starts with the cycle key."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.table = UpsertTable(spark, folder, schema, CYCLE_KEY)
        self._tails = TailStore(spark, f"{folder}/tails", schema)

    def near(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Return previously stored rows this batch can affect, plus the rows they depend on."""
        read_history = partial(self.table.every_version, before=batch_no)
        recent_df, history_df = self._tails.near(batch, read_history, before=batch_no)
        if history_df is None:
            return recent_df
        latest_row_expr = (
            f"max_by(struct({', '.join(recent_df.columns)}), table_version)"
        )
        return recent_df.unionByName(
            aggregate(history_df, CYCLE_KEY, row=latest_row_expr).select("row.*")
        )

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Upsert rows as version ``batch_no``, first to the tail store and then to the table."""
        with cached(rows):
            self._tails.add(rows, batch_no)
            self.table.write(rows.sortWithinPartitions(*CYCLE_KEY), version=batch_no)


@contextmanager
def revised_windows(batch: DataFrame, near: DataFrame) -> Iterator[DataFrame]:
    """Yield ``batch`` and the stored rows it affects in ``near``, with window features recomputed.

    ``batch`` must contain the cycle key and load columns. Labels are also computed if it has a
    ``fail`` column. ``near`` must contain every column of ``batch``. If a cycle key appears in
    both, the row from ``batch`` takes precedence.
    """
    lookahead = int("fail" in batch.columns)
    stored_df = exclude_matching_keys(
        select_columns(near, batch.columns), batch, CYCLE_KEY
    )
    with cached(
        with_columns(batch, is_new="true").unionByName(
            with_columns(stored_df, is_new="false")
        )
    ) as combined_df:
        slices = Slices.plan(combined_df, MACHINE_KEY)
        sliced_df = slices.spread(combined_df, LOOKBACK, lookahead)
        sliced_df = with_rolling_load(
            with_label(sliced_df, slices) if lookahead else sliced_df, slices
        )
        window_clause = slices.over(
            f"ROWS BETWEEN {LOOKBACK} PRECEDING AND {lookahead} FOLLOWING"
        )
        flagged_df = with_columns(sliced_df, is_affected=f"max(is_new) {window_clause}")
        yield slices.finish(flagged_df).filter("is_affected").drop(
            "is_new", "is_affected"
        )
