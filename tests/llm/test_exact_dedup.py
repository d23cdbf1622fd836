"""Test that exact deduplication groups only identical texts, even when chunk hashes collide."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import lower

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_table, run_sql, collect_tuples
from wearwatch.llm import jobs, jobs_sql
from wearwatch.llm.exact_dedup import find_exact_duplicates, explode_chunks


def collect_chunks(spark, texts: list[str]) -> list[list[str]]:
    rows = collect_tuples(
        explode_chunks(documents(spark, enumerate(texts)).select("doc_id", "text"))
    )
    return [
        [chunk for doc_id, _, chunk in rows if doc_id == i] for i in range(len(texts))
    ]


def test_chunks_reconstruct_text_and_have_bounded_size(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "\n" * 50_000, "😀" * 50_000]
    chunks = collect_chunks(spark, texts)
    assert list(map("".join, chunks)) == texts
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) <= 64 * 256


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_text(2, 20_000)
    before, after = collect_chunks(spark, [text, "A new start " + text])
    assert len(before) > 50 and len(set(before) - set(after)) <= 2


@pytest.mark.parametrize("id_bits", [64, 1])
def test_duplicate_groups_match_full_text_comparison(request, spark, id_bits):
    if id_bits == 1:
        request.getfixturevalue("as_if_huge")
    first, second, *rest = collect_chunks(spark, [generate_text(3, 3_000)])[0]
    variants = [
        first + second,
        second + first,
        first + second + first,
        first,
        "One ",
        "one",
        *rest,
    ]
    texts = (
        [*EDGE_CASE_TEXTS, *variants, EDGE_CASE_TEXTS[-1][:-1] + "?"] * 2
        + ["One"] * 200
        + ["alone"]
    )
    expected = []
    for doc_id, text in enumerate(texts):
        duplicate_ids = [
            i for i, other in enumerate(texts) if (other or "") == (text or "")
        ]
        digest = sha256((text or "").encode()).hexdigest()
        expected.append(
            (
                doc_id,
                duplicate_ids[-1],
                len(duplicate_ids),
                doc_id == duplicate_ids[-1],
                digest,
            )
        )
    actual = find_exact_duplicates(documents(spark, enumerate(texts)), id_bits=id_bits)
    assert collect_tuples(actual) == expected


def test_null_and_duplicate_ids_with_normalized_text(spark):
    rows = [(None, "a"), (None, "z"), (1, "A"), (1, "A"), (1, "b"), (2, "B")]
    actual = find_exact_duplicates(documents(spark, rows), lower("text")).drop(
        "text_sha256"
    )
    assert collect_tuples(actual) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_same_table(
        jobs.exact_copies(spark, corpus), run_sql(corpus, jobs_sql.EXACT_COPIES)
    )
