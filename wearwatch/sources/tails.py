"""State store of each machine's latest rows, used to avoid scanning the history for new batches.

A reading can arrive arbitrarily late and fall between two stored ones, so bounded per-machine state
is not enough on its own. However, nearly all readings arrive at or near the end of their series.
Their neighbouring rows come from the machine's *tail*, and the history is read only for machines
with late data that the tail does not cover.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.columns import MACHINE_KEY
from wearwatch.functions.literals import quote_identifiers
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup, push_down_key_filter
from wearwatch.operators.series import LOOKBACK, surroundings
from wearwatch.sources.scratch import staged
from wearwatch.sources.upserts import UpsertTable

TAIL_ROWS = 64

# A new row changes the label of the preceding row, which needs its own lookback window.
_TAIL_ROWS = LOOKBACK + 1
_COMPACT_AFTER = 8


class TailStore:
    """Per-machine tails stored in ``folder``. The row ``schema`` must start with the cycle key."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        fields = StructType.fromDDL(schema)
        self._row = f"struct({', '.join(quote_identifiers(fields.names))})"
        state_schema = f"equipment_id bigint, tail array<struct<{schema}>>"
        self._table = UpsertTable(
            spark, folder, state_schema, MACHINE_KEY, compact_after=_COMPACT_AFTER
        )

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert rows into the tails by cycle key, as ``version`` or by default the next one."""
        rank_expr = "dense_rank() OVER (PARTITION BY equipment_id ORDER BY seq DESC)"
        latest_df = with_columns(rows, _age=rank_expr).filter(f"_age <= {TAIL_ROWS}")
        updates_df = aggregate(
            latest_df,
            MACHINE_KEY,
            fresh=f"collect_set({self._row})",
            seqs="collect_set(seq)",
        )
        retained_expr = (
            "filter(coalesce(tail, array()), row -> NOT array_contains(seqs, row.seq))"
        )
        merged_df = with_columns(
            updates_df.join(
                self._table.read(before=version), list(MACHINE_KEY), "left"
            ),
            tail=f"reverse(slice(sort_array(concat(fresh, {retained_expr}), false), 1, {TAIL_ROWS}))",
        )
        self._table.write(merged_df, version=version)

    def near(
        self,
        batch_df: DataFrame,
        load_history: Callable[[], DataFrame],
        before: int | None = None,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the stored rows that ``batch_df`` can affect, plus the rows their windows need.

        The result is a pair: rows from the tails, and rows from ``load_history()``. The second
        element is ``None`` if the history was not needed.
        """
        tails_df = self._table.read(before)
        if not tails_df.inputFiles():
            return tails_df.selectExpr("inline(tail)"), None
        tails_df = staged(
            tails_df.join(
                aggregate(batch_df, MACHINE_KEY, first_seq="min(seq)"),
                list(MACHINE_KEY),
            )
        )
        covers_lookback = (
            f"size(tail) < {TAIL_ROWS} OR get(tail, {_TAIL_ROWS - 1}).seq < first_seq"
        )
        recent_df = tails_df.filter(covers_lookback).selectExpr("inline(tail)")
        late_keys_df = tails_df.filter(f"NOT ({covers_lookback})").select(*MACHINE_KEY)
        if late_keys_df.isEmpty():
            return recent_df, None
        history_df = push_down_key_filter(load_history(), late_keys_df, *MACHINE_KEY)
        late_rows_df = lookup(batch_df, late_keys_df, MACHINE_KEY, "left_semi")
        return recent_df, staged(
            surroundings(history_df, late_rows_df, MACHINE_KEY, _TAIL_ROWS)
        )
