"""Near-duplicate detection using SimHash and pigeonhole blocking (Manku et al., 2007).

When split into ``k + m`` blocks, two fingerprints within Hamming distance ``k`` match on at least
``m`` blocks. Each combination of ``m`` blocks defines a hash table, and similar fingerprints share
a bucket in at least one table. Buckets too large to self-join are not truncated. Instead, they
are split recursively by applying the same blocking to their remaining bits.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from wearwatch.llm.components import connected_components
from wearwatch.llm.tasks import map_texts
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup, salted_join
from wearwatch.session import small_arrow_batches
from wearwatch.sources.scratch import staged

SEED = 42
BUCKET_SIZE = 256

# Three of five blocks give a 38-bit key, so random collisions are rare among 10^10 fingerprints.
_KEY_BLOCKS = 3
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each space-joined shingle is hashed
    with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. Text
    with fewer than ``shingle_words`` words forms a single shingle. Text that is null or contains
    no words has fingerprint 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``), linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` for every row. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Only
    distinct fingerprints are compared, so exact duplicates add no comparisons. Other columns are
    ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    with small_arrow_batches(docs.sparkSession):
        fingerprints = staged(fingerprints)
    distinct_fingerprints = staged(
        aggregate(fingerprints, ["fingerprint"], first_id="min(doc_id)", n="count(*)")
    )
    edges = find_similar_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, bucket_size
    )
    roots = connected_components(edges)

    with_roots = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_columns(with_roots, root="coalesce(root, fingerprint)")
    components = aggregate(
        with_roots, ["root"], component_id="min(first_id)", size="sum(n)"
    )
    members = salted_join(
        with_roots, components.filter("size > 1"), "root", spread_by="fingerprint"
    )
    members = members.filter("size > 1").select("fingerprint", "component_id")
    return salted_join(
        fingerprints, members, "fingerprint", spread_by="doc_id"
    ).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def find_similar_pairs(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return unique ``fingerprint`` pairs (``low < high``) within the given Hamming distance.

    Buckets larger than ``max(bucket_size, 2 ** max_distance)`` are split before joining. The limit
    is at least ``2 ** max_distance`` because that many fingerprints can all match each other.
    """
    tables, n_blocks = [_Table()], max_distance + _KEY_BLOCKS
    pending = distinct_fingerprints.selectExpr("fingerprint", "0 AS table")
    pair_dfs = []
    while True:
        fanout = len(tables[0].split(n_blocks, max_distance))
        tables = [
            subtable
            for table in tables
            for subtable in table.split(n_blocks, max_distance)
        ]
        entries = with_columns(
            pending,
            table=f"explode(sequence(table * {fanout}, (table + 1) * {fanout} - 1))",
        )
        entries = with_columns(
            entries,
            key=f"fingerprint & {_bigint_array_sql(t.mask for t in tables)}[table]",
        )
        bucket_counts = aggregate(entries, ["table", "key"], size="count(*)")
        oversized_buckets = staged(
            bucket_counts.filter(f"size > {max(bucket_size, 2**max_distance)}").drop(
                "size"
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                [*pair_dfs, _join_and_verify_candidates(entries, tables, max_distance)],
            )
        join_oversized = partial(
            lookup,
            entries,
            oversized_buckets,
            ["table", "key"],
            spread_by="fingerprint",
        )
        pair_dfs.append(
            _join_and_verify_candidates(
                join_oversized(how="left_anti"), tables, max_distance
            )
        )
        pending = staged(join_oversized(how="left_semi").select("fingerprint", "table"))
        n_blocks = max_distance + 1


@dataclass(frozen=True)
class _Table:
    """A hash table for pairs that match on all ``mask`` bits and differ in every ``skipped`` block.

    Pairs that match on a skipped block are handled by an earlier table.
    """

    mask: int = 0
    skipped: tuple[int, ...] = ()

    def split(self, n_blocks: int, max_distance: int) -> list["_Table"]:
        """Return subtables with longer keys that partition this table's similar pairs."""
        unmasked_bits = [1 << bit for bit in range(64) if not self.mask >> bit & 1]
        blocks = [sum(unmasked_bits[i::n_blocks]) for i in range(n_blocks)]
        return [
            _Table(
                self.mask + sum(blocks[i] for i in key_blocks),
                self.skipped
                + tuple(
                    blocks[i] for i in range(key_blocks[-1]) if i not in key_blocks
                ),
            )
            for key_blocks in combinations(range(n_blocks), n_blocks - max_distance)
        ]


def _join_and_verify_candidates(
    entries: DataFrame, tables: list[_Table], max_distance: int
) -> DataFrame:
    low_df, high_df = (
        entries.withColumnRenamed("fingerprint", name) for name in ("low", "high")
    )
    skipped_blocks = f"array({', '.join(_bigint_array_sql(table.skipped) for table in tables)})[table]"
    return (
        low_df.join(high_df.hint("merge"), ["table", "key"])
        .filter(f"low < high AND bit_count(low ^ high) <= {max_distance}")
        .filter(f"forall({skipped_blocks}, block -> ((low ^ high) & block) != 0)")
        .select("low", "high")
    )


def _bigint_array_sql(masks: Iterable[int]) -> str:
    signed = (mask - (mask >> 63 << 64) for mask in masks)
    return f"CAST(array({', '.join(f'{value}L' for value in signed)}) AS ARRAY<BIGINT>)"


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        bit_counts, n_hashes = np.zeros(64, np.int64), 0
        for hashes in _shingle_hashes(text, shingle_words):
            hash_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts += hash_bits.sum(axis=0, dtype=np.uint32)
            n_hashes += len(hashes)
        bits[row] = 2 * bit_counts > n_hashes
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Yield a text's shingle hashes one chunk at a time to limit memory use on long texts."""
    words, n_shingles = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk[0].lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        n_shingles += len(hashes)
        yield hashes
    if words and not n_shingles:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")
