"""Test phrase counts against naive substring search, and language identification on unseen text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_tuples
from wearwatch.llm import jobs
from wearwatch.llm.language_id import fit_language_identifier
from wearwatch.llm.suffix_automaton import Stretches, SuffixAutomaton

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=60).map(
    bytes
)


def count_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in reference)
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


def compute_phrase_counts(
    texts: list[bytes], reference: bytes, chunk_bytes: int
) -> list[int]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    chunks = Stretches.of(data, offsets, chunk_bytes)
    return SuffixAutomaton.of(reference).count_phrases(chunks).tolist()


def predict_languages(spark, model, texts: list[str | None]) -> list[tuple[str, float]]:
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify().alias("found")
    )
    return [row[1:] for row in collect_tuples(predictions.select("doc_id", "found.*"))]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    SMALL_ALPHABET_BYTES | st.binary(max_size=300),
    st.lists(SMALL_ALPHABET_BYTES, max_size=5),
    st.integers(1, 70),
)
def test_phrase_counts_match_brute_force_for_any_chunk_size(
    reference, texts, chunk_bytes
):
    texts = [*texts, reference, b"", reference[::-1], reference * 3]
    assert compute_phrase_counts(texts, reference, chunk_bytes) == [
        count_phrases(text, reference) for text in texts
    ]


def test_phrase_counts_handle_non_converging_parses_and_empty_texts():
    assert compute_phrase_counts([b"a" * 100_000], b"aaa", 1024) == [33_334]
    assert compute_phrase_counts([b"", b""], b"aaa", 1024) == [0, 0]


def test_held_out_accuracy(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(corpus)}
    predictions = jobs.language_predictions(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == list(labels)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_fit_and_predict_handle_edge_case_rows(spark):
    rows = [
        (i, generate_text(i, 40, name), name) for name in SYLLABLES for i in range(5)
    ]
    rows += (
        [(None, text, "north") for text in EDGE_CASE_TEXTS]
        + [(7, "unlabelled", None)]
        + rows
    )
    model = fit_language_identifier(
        documents(spark, rows, "lang string"), language_bytes=20_000
    )
    mostly_south = generate_text(50, 900) + " " + generate_text(51, 9_000, "south")
    texts = [generate_text(60, 12, name).upper() for name in SYLLABLES] + [
        mostly_south,
        *EDGE_CASE_TEXTS,
    ]
    predictions = predict_languages(spark, model, texts)
    assert [lang for lang, _ in predictions[:4]] == [*SYLLABLES, "south"]
    for text, (lang, score) in zip(texts, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert predict_languages(spark, model, texts[::-1]) == predictions[::-1]


@pytest.mark.parametrize(
    ("languages", "expected"), [("", ("und", 0)), ("b", ("b", 1)), ("ba", ("a", 0))]
)
def test_prediction_with_zero_one_or_tied_languages(spark, languages, expected):
    train_df = documents(
        spark, [(1, "same text", lang) for lang in languages], "lang string"
    )
    assert predict_languages(
        spark, fit_language_identifier(train_df), ["some text"]
    ) == [expected]
