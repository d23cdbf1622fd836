"""Document selection: size-bounded training samples and exclusion by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.sources.scratch import staged

_SPARE_ROWS = 64


def bounded_sample(examples: DataFrame, stratum_bytes: int, seed: int) -> DataFrame:
    """Randomly sample distinct rows per ``stratum`` until their ``text`` reaches the byte budget.

    Rows are ordered by a hash of the text, so the order is independent of ids and partitioning. A
    text is truncated only if it exceeds the budget on its own. Rows are downsampled before
    ranking, so a task never sorts much more than twice the budget, regardless of stratum size.
    ``stratum`` must be a low-cardinality, non-null string column.
    """
    truncated_text = (
        f"IF(octet_length(text) > {stratum_bytes}, left(text, {stratum_bytes}), text)"
    )
    hashed = with_columns(
        with_columns(examples, text=f"coalesce({truncated_text}, '')"),
        _size="octet_length(text) + 1",
        _draw=f"xxhash64({seed}, text) / pow(2, 64) + 0.5",
    )
    sampling_rate = f"2D * {stratum_bytes} / sum(_size) + {_SPARE_ROWS} / count(*)"
    rates = aggregate(
        hashed, ["stratum"], rate=f"greatest({sampling_rate}, min(_draw))"
    ).collect()
    rate_map = create_map(*(lit(value) for row in rates for value in row))
    downsampled = hashed.filter(
        col("_draw") <= rate_map.cast("map<string, double>")[col("stratum")]
    )
    window_spec = "PARTITION BY stratum ORDER BY _draw"
    with_offsets = with_columns(
        downsampled.distinct(), _before=f"sum(_size) OVER ({window_spec}) - _size"
    )
    return with_offsets.filter(f"_before < {stratum_bytes}").select(*examples.columns)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is in ``exclusions``, using a null-safe anti join.

    The text is shuffled only if there are too many excluded ids to broadcast.
    """
    excluded_ids = staged(exclusions.select("doc_id"))
    aliases = [f"carried_{i}" for i in range(len(docs.columns))]
    df = docs.select("*", "doc_id").toDF(*aliases, "doc_id")
    filtered = lookup(
        df, excluded_ids, ["doc_id"], "left_anti", spread_by=None, null_safe=True
    )
    return filtered.select(*aliases).toDF(*docs.columns)
