"""Join large DataFrames to lookup tables with few rows per key."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wearwatch.functions.literals import quote_identifier
from wearwatch.functions.rowwise import row_sum
from wearwatch.operators.frames import with_columns
from wearwatch.session import shuffle_partitions

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 * 2**20
MIN_SALTS = 16
NAMED_KEYS = 10_000

_VARIABLE_LENGTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns with the same name. ``null_safe`` also matches null keys, but is slower."""
    if not null_safe:
        return rows.join(table, list(keys), how)
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = "seq",
    null_safe: bool = False,
) -> DataFrame:
    """Join the lookup ``table`` to ``rows``, handling skewed join keys.

    The table is broadcast if it is within ``BROADCAST_ROWS`` and ``BROADCAST_BYTES``. A larger one
    is joined on the keys and a salt derived from ``spread_by``, which distributes a hot key across
    partitions that adaptive query execution can split further. Pass None if ``rows`` has no hot
    keys. The size check reads the table, so pass one that is stored or materialized.
    """
    if _fits_broadcast(table):
        return join_on(rows, broadcast(table), keys, how, null_safe)
    if spread_by is None:
        return join_on(rows, table.hint("merge"), keys, how, null_safe)
    # The table is replicated once per salt, so the salt count grows sublinearly with cluster size.
    n_salts = max(MIN_SALTS, isqrt(shuffle_partitions(rows.sparkSession)))
    salted = with_columns(rows, _salt=f"pmod(hash({spread_by}), {n_salts})")
    replicated = with_columns(table, _salt=f"explode(sequence(0, {n_salts - 1}))").hint(
        "merge"
    )
    return join_on(salted, replicated, [*keys, "_salt"], how, null_safe).drop("_salt")


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join ``rows`` to a table with one row per key, where both are expected to be large.

    Rows are salted by ``spread_by``, and each table row is replicated only for the salts that
    occur with its key. This distributes hot keys across all tasks without replicating rare ones.
    ``rows`` is read twice.
    """
    n_salts = shuffle_partitions(rows.sparkSession)
    salted = with_columns(rows, _salt=f"pmod(xxhash64({spread_by}), {n_salts})")
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def push_down_key_filter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the integer key values in ``wanted`` before a join.

    Predicate pushdown lets the scan skip the Parquet pages of other keys. With more than
    ``NAMED_KEYS`` values, ``rows`` is returned unfiltered. Collecting the values reads ``wanted``,
    so it should be stored or materialized.
    """
    key_values = wanted.select(key).dropna().distinct().take(NAMED_KEYS + 1)
    if len(key_values) > NAMED_KEYS:
        return rows
    return rows.filter(
        f"{quote_identifier(key)} IN ({', '.join(f'{v:d}L' for (v,) in key_values) or 'NULL'})"
    )


def exclude_matching_keys(
    rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in ``exclusions``.

    An anti join gives the same result, but Spark pushes it below earlier joins. If those joins
    filter a very large table, the entire table would then be shuffled.
    """
    excluded_keys = exclusions.selectExpr(*keys, "true AS _taken").distinct()
    return (
        rows.join(excluded_keys, list(keys), "left")
        .filter("_taken IS NULL")
        .drop("_taken")
    )


def _fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the broadcast row and size limits.

    Half of ``BROADCAST_BYTES`` is budgeted for a fixed eight bytes per value, and the other half
    for variable-length data.
    """
    max_rows = min(BROADCAST_ROWS, BROADCAST_BYTES // (16 * len(table.columns)))
    if not table.select().offset(max_rows).isEmpty():
        return False
    length_exprs = [
        f"octet_length(STRING({quote_identifier(field.name)}))"
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    total_bytes_expr = f"coalesce(sum({row_sum(length_exprs)}), 0)"
    return (
        not length_exprs
        or table.selectExpr(total_bytes_expr).first()[0] <= BROADCAST_BYTES / 2
    )
