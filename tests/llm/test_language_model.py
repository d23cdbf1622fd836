"""Test the language model's GRU numerics, exact token counts and gains over a unigram baseline."""

from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import to_sorted_pandas
from wearwatch.llm import gru, jobs
from wearwatch.llm.gru import Architecture, Network
from wearwatch.llm.language_model import _rare_word_corrections, score_documents

TINY_ARCHITECTURE = Architecture(
    embedding_size=3, state_size=4, n_classes=2, class_size=3
)
END_SYMBOL = 0


@pytest.fixture
def network() -> Network:
    n_weights = len(
        Network.untrained(TINY_ARCHITECTURE, END_SYMBOL, np.ones(6), seed=0).weights
    )
    return Network(
        TINY_ARCHITECTURE, END_SYMBOL, np.random.default_rng(1).normal(size=n_weights)
    )


def reference_log_likelihood(network: Network, symbols: list[int]) -> float:
    """Compute the log-likelihood one symbol at a time, using the full distribution at each step."""
    layers, total, state = network.layers, 0.0, None
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols, strict=False):
        state = np.zeros(4) if previous == END_SYMBOL else state
        x = np.split(
            layers.from_input @ layers.embedding[previous] + layers.gate_bias[:, 0], 3
        )
        h = np.split(layers.from_state @ state, 3)
        reset, update = (1 / (1 + np.exp(-x[i] - h[i])) for i in (0, 1))
        state = update * state + (1 - update) * np.tanh(x[2] + reset * h[2])
        classes, members = (
            np.exp(w @ [*state, 1]) for w in (layers.to_class, layers.to_member)
        )
        joint = (
            (classes / classes.sum())[:, None]
            * members
            / members.sum(axis=1, keepdims=True)
        )
        total += np.log(joint.reshape(-1)[symbol])
    return total


def assert_exact_counts(scored, texts: list[str | None], held_out: list[bool]) -> None:
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        t
        for doc, is_held_out in zip(tokens, held_out, strict=True)
        if not is_held_out
        for t in doc
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert list(scored.held_out) == held_out
    assert list(scored.n_tokens) == list(map(len, tokens))
    assert list(scored.n_known) == [
        sum(token in counts for token in doc) for doc in tokens
    ]
    assert set(scored.train_tokens) == {counts.total()}
    expected = [
        sum(log10((counts[token] + 0.1) / smoothed_total) for token in doc)
        for doc in tokens
    ]
    assert list(scored.base_score) == pytest.approx(expected, abs=1e-5)
    assert np.isfinite(scored.score).all() and (scored.score < 0).all()


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORING_LANES", 3)
    monkeypatch.setattr(gru, "_PREDICTIONS_AT_ONCE", 5)
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(1, 6, size).tolist(), END_SYMBOL]
        for size in (3, 0, 40, 3, 17, 1, 0)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts]
    )


def test_gradient_matches_finite_differences(network):
    targets = np.array(
        [[3, 1, END_SYMBOL, 5, 5, 2], [4, 4, 2, 1, END_SYMBOL, END_SYMBOL]]
    )

    def loss(weights: np.ndarray) -> float:
        perturbed = network.with_weights(weights)
        return -sum(
            reference_log_likelihood(perturbed, text) for text in targets.tolist()
        )

    inputs = np.insert(targets[:, :-1], 0, END_SYMBOL, axis=1)
    gradient, _ = network.gradient(inputs.T, targets.T, np.ones((2, 4)))
    deltas = 1e-6 * np.eye(len(gradient))
    expected = [
        (loss(network.weights + d) - loss(network.weights - d)) / 2e-6 for d in deltas
    ]
    assert gradient == pytest.approx(expected, abs=1e-5)


@pytest.mark.filterwarnings("error")
def test_saturated_gates_and_large_logits_do_not_overflow(network):
    network_fp64 = network.with_weights(40 * network.weights)
    network_fp32 = network_fp64.with_weights(network_fp64.weights.astype(np.float32))
    text = np.array([3, 1, 5, 5, 2, 4, END_SYMBOL])
    (actual,) = network_fp32.log_likelihoods(text, np.array([0, len(text)]))
    with np.errstate(over="ignore"):
        expected = reference_log_likelihood(network_fp64, text.tolist())
    assert actual == pytest.approx(expected, rel=1e-4)
    state = np.zeros((1, 4), np.float32)
    gradient, _ = network_fp32.gradient(np.roll(text, 1)[:, None], text[:, None], state)
    assert np.isfinite(gradient).all()


def test_model_learns_word_order(spark):
    cycle = [f"word{i}" for i in range(7)] * 40
    rows = [(i, " ".join(cycle[i % 7 : 150 + i])) for i in range(100)]
    rows += [(-1, " ".join(cycle)), (-2, " ".join(cycle[::-1]))]
    scored = to_sorted_pandas(
        score_documents(documents(spark, rows), col("doc_id") < 0), "doc_id"
    )
    reversed_doc = scored.iloc[0]
    forward_doc = scored.iloc[1]
    assert reversed_doc.base_score == pytest.approx(forward_doc.base_score)
    assert reversed_doc.score < forward_doc.base_score < 5 * forward_doc.score


def test_token_probabilities_sum_to_one(spark, monkeypatch):
    def init_without_context(architecture, end_symbol, frequencies, seed):
        network = original_untrained(architecture, end_symbol, frequencies, seed)
        network.layers.to_class[:, :-1] = network.layers.to_member[:, :, :-1] = 0
        return network

    original_untrained = Network.untrained
    monkeypatch.setattr(Network, "untrained", init_without_context)
    words, oov_word = ["a", "bb", "cc", "dd"], "zz"
    rows = [(99, "a a a bb bb cc dd"), *enumerate(["", *words, oov_word])]
    single_class_arch = Architecture(n_classes=1, class_size=3)
    scored = score_documents(
        documents(spark, rows), col("doc_id") < 99, single_class_arch, [(1, 0)]
    )
    end_prob, *word_and_end_probs, _ = 10 ** to_sorted_pandas(scored, "doc_id").score
    assert end_prob + sum(word_and_end_probs) / end_prob == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize(
    "n_held_out", [2, 5], ids=["some held out", "nothing to learn from"]
)
def test_edge_case_rows_have_exact_counts_beyond_vocabulary_limit(spark, n_held_out):
    texts = [*EDGE_CASE_TEXTS[:-1], *(generate_text(i, 2_000) for i in range(3))] * 2
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    held_out = [
        (i or 0) % 5 < n_held_out and (i is not None or n_held_out == 5)
        for i, _ in rows
    ]
    is_held_out = (col("doc_id") % 5 < n_held_out) | lit(n_held_out == 5)
    scored = score_documents(documents(spark, rows), is_held_out, lexicon_bytes=2_000)
    sorted_scores = to_sorted_pandas(scored.fillna(-1, "doc_id"), "doc_id")
    assert_exact_counts(sorted_scores, [text for _, text in rows], held_out)


def test_frequent_out_of_vocabulary_words_have_exact_counts(spark):
    oversized_word = "x" * 300
    held_out = [i % 2 == 1 for i in range(60)]
    texts = [
        f"{oversized_word} {'once never ' * 3 if is_test else 'usual'}"
        for is_test in held_out
    ]
    texts[0] += " once"
    is_held_out = col("doc_id") % 2 == 1
    scored = score_documents(
        documents(spark, enumerate(texts)), is_held_out, lexicon_bytes=30
    )
    assert_exact_counts(to_sorted_pandas(scored, "doc_id"), texts, held_out)


def test_singleton_words_are_looked_up_only_for_held_out_texts(spark):
    counts = spark.createDataFrame([("once", 1), ("twice", 2)], "token string, n long")
    rows = [
        (0, False, ["once"]),
        (1, False, ["twice"] * 2),
        (2, True, ["once", "never"]),
    ]
    encoded = spark.createDataFrame(
        rows, "row long, held_out boolean, rare array<string>"
    )
    corrections = to_sorted_pandas(_rare_word_corrections(encoded, counts), "row")
    assert (list(corrections.row), list(corrections.n_rare_known)) == ([1, 2], [0, 1])
    assert list(corrections.rare_gain) == pytest.approx(
        [2 * log10(2.1 / 1.1), log10(1.1 / 0.1)]
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus):
    docs = read_sample_rows(corpus)
    scored = to_sorted_pandas(jobs.language_model_scores(spark, corpus), "doc_id")
    held_out = [crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs]
    assert_exact_counts(scored, [doc["text"] for doc in docs], held_out)
    held_out_df = scored[scored.held_out]
    assert (
        held_out_df.score - held_out_df.base_score
    ).sum() > 0.2 * held_out_df.n_tokens.sum()
