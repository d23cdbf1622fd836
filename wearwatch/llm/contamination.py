"""Measure benchmark contamination in training documents."""

from pyspark.sql import DataFrame

from wearwatch.llm.phrase_index import PhraseIndex
from wearwatch.operators.frames import aggregate, with_columns


def measure_contamination(
    index: PhraseIndex,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: float = 5,
) -> DataFrame:
    """Measure the overlap between each indexed document and the benchmark ``items``.

    ``items``, ``window`` and ``slop`` are passed to ``PhraseIndex.search``. A word is a *hit* if
    any match covers it. A document is contaminated if it has hits and they make up at least
    ``min_percent`` of its words. An item with a null id contributes hits but is omitted from
    ``item_ids``. With no items, all documents are clean.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` and ``contaminated``.
    """
    doc_keys = ["segment", "ordinal"]
    preceding_window = (
        "PARTITION BY segment, ordinal ORDER BY start, end "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    matches = with_columns(
        index.search(items, window, slop), covered=f"max(end) OVER ({preceding_window})"
    )
    hits = aggregate(
        matches,
        doc_keys,
        n_hit="sum(greatest(end - greatest(start, covered), 0))",
        item_ids="array_sort(collect_set(item_id))",
    )
    return (
        index.documents()
        .join(hits, doc_keys, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
        )
    )
