"""Tests that the WordPiece automaton's counts agree with greedy longest-match tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import collect_tuples
from wearwatch.llm import jobs
from wearwatch.llm.token_counts import PieceCounter, sentencepiece_to_wordpiece
from wearwatch.llm.tokenizing import tokenizer_file

VOCABULARIES = st.sets(st.text("abéè", min_size=1, max_size=4), max_size=14)


def count_greedy_tokens(word: str, vocabulary: set[str]) -> int:
    n_pieces = 0
    while word:
        prefix = "##" * bool(n_pieces)
        match_lengths = [
            n
            for n in range(1, min(len(word), 20) + 1)
            if prefix + word[:n] in vocabulary
        ]
        if not match_lengths:
            return 0
        word, n_pieces = word[match_lengths[-1] :], n_pieces + 1
    return n_pieces


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(VOCABULARIES, VOCABULARIES, st.data())
def test_counts_match_greedy_reference(initial_pieces, continuation_pieces, data):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    piece_strategy = st.sampled_from(
        sorted({"a", *initial_pieces, *continuation_pieces})
    )
    counter = PieceCounter(vocabulary)
    for word in data.draw(
        st.lists(st.lists(piece_strategy, min_size=1).map("".join), min_size=5)
    ):
        assert counter.pieces_in(word.encode()) == count_greedy_tokens(word, vocabulary)


def test_one_failure_link_emits_multiple_pieces():
    counter = PieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        counter.pieces_in(word) for word in (b"abcdz", b"abcdx", b"abcd", b"b")
    ] == [4, 1, 0, 0]


def test_counts_tokens_in_edge_case_rows(spark):
    vocabulary = {
        "x",
        "##xx",
        "##x",
        "ha",
        "one",
        "On",
        "##e",
        "sk",
        "##tor",
        "##.",
        "tor",
    }
    rows = [
        (None, "one x"),
        *enumerate(EDGE_CASE_TEXTS[:8] + EDGE_CASE_TEXTS[9:]),
        (99, "ha"),
        (99, "ha"),
    ]
    expected = []
    for doc_id, text in rows:
        piece_counts = [
            count_greedy_tokens(word, vocabulary) for word in split_on_whitespace(text)
        ]
        expected.append(
            (
                doc_id,
                len(piece_counts),
                sum(piece_counts) + piece_counts.count(0),
                piece_counts.count(0),
            )
        )
    counts_df = documents(spark, rows).select(
        "doc_id", PieceCounter(vocabulary).count().alias("n")
    )
    assert collect_tuples(counts_df.select("doc_id", "n.*")) == expected


def test_sample_corpus_counts_match_tokenizers_library(spark, corpus):
    pieces = sorted(
        {"[UNK]", *sentencepiece_to_wordpiece(tokenizer_file("piece_bpe_32k.model"))}
    )
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    model = WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = [
        (
            doc["doc_id"],
            sum(len(model.tokenize(word)) for word in split_on_whitespace(doc["text"])),
        )
        for doc in read_sample_rows(corpus)
    ]
    assert (
        collect_tuples(jobs.word_piece_counts(spark, corpus), "doc_id", "n_tokens")
        == expected
    )
