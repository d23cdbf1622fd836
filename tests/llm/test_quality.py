"""Tests that the quality classifier separates low-quality text from prose on held-out data."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_tuples
from wearwatch.llm import jobs
from wearwatch.llm.quality import NUM_BUCKETS, _HashedFeatures, fit_quality_model
from wearwatch.llm.selection import bounded_sample
from wearwatch.sources.tables import small_table

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 80).upper().replace(" ", "$$$ ")


def collect_scores(docs, model) -> list[float]:
    return [
        score
        for _, score in collect_tuples(
            docs.select("doc_id", model.score().alias("score"))
        )
    ]


def test_held_out_accuracy(spark, corpus):
    scored_by_id = {
        row.doc_id: row for row in jobs.quality_scores(spark, corpus).collect()
    }
    assert sorted(scored_by_id) == [row["doc_id"] for row in read_sample_rows(corpus)]
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    held_out = [
        row
        for row in read_sample_rows(corpus, "labels")
        if scored_by_id[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scored_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = [
        junk(i) if i % 3 == 0 else generate_text(i, 80) for i in range(60)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    label_rows = [(i, int(i % 3 > 0 or i >= 60)) for i in range(len(texts))]
    labels = small_table(
        spark,
        [*label_rows, (1, 1), (2, None), (4, 7), (None, 0), (999, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(documents(spark, rows), labels, steps=600)
    bad_suffix_text = (
        generate_text(102, 500) + " " + " ".join(map(junk, range(200, 260)))
    )
    test_docs = documents(
        spark,
        enumerate(
            [generate_text(100, 50), junk(101), bad_suffix_text, *EDGE_CASE_TEXTS]
        ),
    )
    good, bad, bad_suffix, null, empty, blank, *other_scores = collect_scores(
        test_docs, model
    )
    assert good > 0.9 and max(bad, bad_suffix) < 0.1
    assert null == empty == blank == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert all(0 <= score <= 1 for score in other_scores)

    refit_model = fit_quality_model(
        documents(spark, rows[::-1]).coalesce(1), labels, steps=600
    )
    assert np.array_equal(refit_model.margins, model.margins)


@pytest.mark.parametrize(
    ("marks", "is_good"), [([], True), ([(0, 1)], True), ([(0, 0)], False)]
)
def test_too_few_labels_give_constant_prediction(spark, marks, is_good):
    docs = documents(spark, enumerate([generate_text(0, 9), None, junk(1)]))
    model = fit_quality_model(docs, small_table(spark, marks, LABELS_SCHEMA), steps=50)
    assert {score >= 0.7 for score in collect_scores(docs, model)} == {is_good}


def test_training_and_scoring_use_the_same_features():
    texts = ["ab añb ab", "", "wwww wwww"]
    features = _HashedFeatures(pa.array(texts))
    weights = np.random.default_rng(0).normal(size=NUM_BUCKETS)
    bag_means = [
        weights[buckets] @ frequencies for buckets, frequencies in features.bags()
    ]
    assert features.means(weights) == pytest.approx(bag_means)
    char_ngrams = {
        f" {w} "[i : i + n]
        for w in ("ab", "añb")
        for n in (3, 4, 5)
        for i in range(len(w))
    }
    n_unigrams, n_bigrams = 2, 2
    assert len(features.bags()[0][0]) == len(char_ngrams) + n_unigrams + n_bigrams


def test_bounded_sample_fills_budget_with_minimal_overshoot(spark):
    rows = [("many", f"{i:09}") for i in range(3_000)] + [("many", "a flood!!")] * 1_500
    rows += [("one", "same")] * 2_000 + [("huge", "x" * 9_999)]
    sample = bounded_sample(
        small_table(spark, rows, "stratum string, text string"), 1_000, seed=0
    )
    sizes = (
        sample.selectExpr("stratum", "length(text) + 1 AS size")
        .groupBy("stratum")
        .sum("size")
    )
    assert collect_tuples(sizes) == [("huge", 1_001), ("many", 1_000), ("one", 5)]
