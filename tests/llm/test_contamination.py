"""Test that the phrase index finds the same spans as a brute-force sliding-window search."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.support import assert_same_table, run_sql, collect_tuples
from wearwatch.llm import jobs, jobs_sql, postings
from wearwatch.llm.contamination import measure_contamination
from wearwatch.llm.phrase_index import PhraseIndex
from wearwatch.sources.tables import small_table


def find_match_end(
    words: list[str], start: int, phrase: list[str], slop: int
) -> int | None:
    """Return the earliest exclusive end of a match at ``start``, skipping at most ``slop`` words."""
    remaining = list(phrase) if words[start] == phrase[0] else [None]
    for position in range(start, min(start + len(phrase) + slop, len(words))):
        if words[position] == remaining[0]:
            remaining.pop(0)
        if not remaining:
            return position + 1
    return None


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, tmp_path, monkeypatch, slop):
    monkeypatch.setattr(postings, "_WINDOWS_AT_ONCE", 7)
    monkeypatch.setattr(postings, "_CANDIDATES_AT_ONCE", 40)
    rng = random.Random(slop)
    docs = [rng.choices("aaabbcde", k=rng.randint(0, 50)) for _ in range(60)]
    items = [
        rng.choices("aabbcdez", k=size) for size in (0, 1, 2, 3, 4, 4, 6, 9, 15, 15)
    ]
    expected = defaultdict(set)
    for item_idx, item in enumerate(items):
        for phrase in [item[i : i + 4] for i in range(max(len(item) - 3, bool(item)))]:
            for doc_id, words in enumerate(docs):
                for start in range(len(words)):
                    if end := find_match_end(words, start, phrase, slop):
                        match_key = (doc_id, f"q{item_idx}", end - start == len(phrase))
                        expected[match_key] |= set(range(start, end))

    docs_df = documents(spark, enumerate(map(" ".join, docs)))
    PhraseIndex.build(docs_df, f"{tmp_path}/index", segment_bytes=400)
    rows = [(f"q{i}", "-".join(item).upper()) for i, item in enumerate(items)]
    queries = small_table(spark, rows * 2, "item_id string, text string")
    actual = defaultdict(list)
    for row in (
        PhraseIndex(spark, f"{tmp_path}/index").search(queries, 4, slop, 300).collect()
    ):
        actual[row.doc_id, row.item_id, row.is_exact] += range(row.start, row.end)
    assert {is_exact for _, _, is_exact in actual} == {True, slop == 0}
    assert {k: sorted(v) for k, v in actual.items()} == {
        k: sorted(v) for k, v in expected.items()
    }


def test_scores_every_row_and_flags_five_percent_overlap(spark, tmp_path):
    rows = [
        (1, "secret" + " x" * 19),
        (2, "secret" + " x" * 20),
        (3, "Top, SECRET"),
        (3, "x"),
    ]
    rows += [(4, "top"), (4, "top"), (None, None)]
    index = PhraseIndex.build(documents(spark, rows), f"{tmp_path}/index")
    items = [(10, "secret"), (9, "top secret"), (None, "top"), (8, None)]
    overlap = measure_contamination(
        index, small_table(spark, items, "item_id int, text string")
    )
    assert collect_tuples(overlap) == [
        (None, 0, 0, [], False),
        (1, 20, 1, [10], True),
        (2, 21, 1, [10], False),
        (3, 1, 0, [], False),
        (3, 2, 2, [9, 10], True),
        (4, 1, 1, [], True),
        (4, 1, 1, [], True),
    ]


@pytest.mark.parametrize(
    "items",
    [[*EDGE_CASE_TEXTS[:-1], EDGE_CASE_TEXTS[-1][-300:], generate_text(5, 30)], []],
)
def test_edge_case_texts_match_reference_sql(spark, tmp_path, items):
    data_dir = write_corpus(
        tmp_path, documents=enumerate(EDGE_CASE_TEXTS), benchmark=enumerate(items, 5)
    )
    expected = run_sql(data_dir, jobs_sql.BENCHMARK_OVERLAP)
    assert_same_table(jobs.benchmark_overlap(spark, data_dir), expected)


def test_sample_corpus_matches_reference_sql(spark, corpus):
    expected = run_sql(corpus, jobs_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(jobs.benchmark_overlap(spark, corpus), expected)
