"""A persistent positional inverted index with phrase and proximity search.

The index is partitioned by document into *segments*. Each segment covers several megabytes of
text, numbers its words consecutively, and stores one Parquet row of positions per term. Building
the index therefore needs no shuffle, and even the most frequent term's posting list is bounded by
the segment's word count. A search shuffles only the posting lists of its query terms.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wearwatch.llm.postings import Postings, Windows, find_passages
from wearwatch.llm.tasks import coalesce_batches, split_batches, broadcast_model
from wearwatch.llm.words import Words, lengths_to_offsets, make_translation_table
from wearwatch.session import small_arrow_batches

_WORD_CHARACTERS = make_translation_table(ascii_lowercase + digits)

# Each segment has one document metadata row, with a null term, plus one row per term.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "positions": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)

# Parquet v2 stores the sorted positions with bit-packed delta encoding.
_WRITE_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index stored in ``folder``. Build it once and reuse it across benchmarks."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = 16 << 20
    ) -> "PhraseIndex":
        """Index all words in ``docs`` (``doc_id``, ``text``) and write the index to a new folder.

        Each row is treated as a separate document, even if its id is null or duplicated. Null text
        is treated as empty. Other columns are ignored.
        """
        texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "text")
        index_df = texts.mapInArrow(
            partial(_segments, segment_bytes), from_arrow_schema(_INDEX_SCHEMA)
        )
        with small_arrow_batches(docs.sparkSession):
            index_df.write.options(**_WRITE_OPTIONS).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return each document's key (``segment``, ``ordinal``), ``doc_id`` and ``n_words``."""
        exploded = self._document_lists().selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, lengths)) AS (ordinal, doc)"
        )
        return exploded.selectExpr(
            "segment", "ordinal", "doc.doc_ids AS doc_id", "doc.lengths AS n_words"
        )

    def search(
        self,
        items: DataFrame,
        window_size: int = 13,
        slop: int = 0,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Find all passages that match part of any item in ``items`` (``item_id``, ``text``).

        Every n-gram of ``window_size`` words in an item is queried. Shorter items are queried
        whole, and items with no words are skipped. A match is either exact or a proximity match:
        the same words in order, with up to ``slop`` intervening words. Items are processed in
        blocks of about ``block_bytes`` to limit the broadcast size, and are deduplicated.

        Overlapping matches with the same item and match type are merged. Returns the document's
        ``segment``, ``ordinal`` and ``doc_id``, then ``item_id``, ``is_exact``, and the passage's
        word offsets ``start`` (inclusive) and ``end`` (exclusive).
        """
        items = items.select("item_id", "text")
        n_bytes = (
            items.selectExpr("sum(coalesce(octet_length(text), 0) + 16)").first()[0]
            or 1
        )
        n_blocks = -(-n_bytes // block_bytes)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        blocks = (
            items.where(block_id == i).distinct().toArrow() for i in range(n_blocks)
        )
        item_id_type = items.schema["item_id"].dataType.simpleString()
        match_dfs = [
            self._search_block(block, item_id_type, window_size, slop)
            for block in blocks
        ]
        return reduce(DataFrame.unionByName, match_dfs)

    def _search_block(
        self, items: pa.Table, item_id_type: str, window_size: int, slop: int
    ) -> DataFrame:
        words = Words.of(items["text"].combine_chunks(), _WORD_CHARACTERS)
        n_terms = len(words.distinct)
        terms = pa.table({"term": words.distinct, "code": np.arange(n_terms)})
        posting_lists = self._rows().join(
            broadcast(self.spark.createDataFrame(terms)), "term"
        )
        broadcast_queries = broadcast_model(
            (Windows.of(words, window_size), items["item_id"].combine_chunks())
        )

        def search_segment(posting_lists: pa.Table, documents: pa.Table) -> pa.Table:
            return _search_segment(
                Postings.of(posting_lists, n_terms),
                documents,
                *broadcast_queries.value,
                slop,
            )

        return (
            posting_lists.select("segment", "code", "positions")
            .groupBy("segment")
            .cogroup(self._document_lists().groupBy("segment"))
            .applyInArrow(
                search_segment,
                f"segment long, ordinal int, doc_id long, item_id {item_id_type}, "
                "is_exact boolean, start long, end long",
            )
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self.folder
        )

    def _document_lists(self) -> DataFrame:
        return (
            self._rows().where("term IS NULL").select("segment", "doc_ids", "lengths")
        )


def _segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    chunks = split_batches(coalesce_batches(batches, segment_bytes), segment_bytes)
    for segment, chunk in enumerate(chunks, first_segment):
        words = Words.of(chunk["text"], _WORD_CHARACTERS)
        list_offsets = [0, len(chunk)]
        yield _build_segment_batch(
            segment,
            doc_ids=pa.ListArray.from_arrays(list_offsets, chunk["doc_id"]),
            lengths=pa.ListArray.from_arrays(list_offsets, words.lengths),
        )
        postings = Postings.invert(words)
        positions = pa.ListArray.from_arrays(postings.bounds, postings.positions())
        yield _build_segment_batch(segment, term=words.distinct, positions=positions)


def _build_segment_batch(segment: int, **columns: pa.Array) -> pa.RecordBatch:
    n_rows = max(map(len, columns.values()))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.record_batch(
        null_columns | columns | {"segment": np.full(n_rows, segment)},
        schema=_INDEX_SCHEMA,
    )


def _search_segment(
    postings: Postings,
    documents: pa.Table,
    windows: Windows,
    item_ids: pa.Array,
    slop: int,
) -> pa.Table:
    doc_bounds = lengths_to_offsets(documents["lengths"][0].values.to_numpy())
    item_index, is_exact, start, end = find_passages(
        postings, doc_bounds, windows, slop
    )
    ordinal = np.searchsorted(doc_bounds, start, "right") - 1
    return pa.table(
        {
            "segment": np.full(len(start), documents["segment"][0].as_py()),
            "ordinal": ordinal.astype(np.int32),
            "doc_id": documents["doc_ids"][0].values.take(ordinal),
            "item_id": item_ids.take(item_index),
            "is_exact": is_exact,
            "start": start - doc_bounds[ordinal],
            "end": end - doc_bounds[ordinal],
        }
    )
