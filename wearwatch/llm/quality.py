"""A fastText-style quality classifier using averaged subword embeddings (Joulin et al., 2017).

The features are words, per-word character 3- to 5-grams, and word bigrams, all hashed into one
embedding table. The mean embedding feeds a softmax over the labels 0 and 1. Case and punctuation
are preserved because they help identify low-quality text.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from wearwatch.llm.selection import bounded_sample
from wearwatch.llm.tasks import split_batches, map_texts
from wearwatch.llm.words import Words, lengths_to_offsets, segment_sums, concat_ranges
from wearwatch.sources.scratch import staged

NUM_BUCKETS = 1 << 20
NGRAM_SIZES = range(3, 6)

# All repeated-word bigrams share one bucket, so repetition is detected even for unseen words.
_REPEATED_WORD_BUCKET = 0
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. The output layer is linear, so it is folded into the embeddings.

    ``margins`` holds the logit of label 1 minus the logit of label 0 for each bucket.
    """

    margins: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, computed over the full text.

        Text that is null or contains no words has no features and is scored by the bias alone.
        """
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        margin = _HashedFeatures(texts).means(self.margins) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(margin / 2))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5_000,
    sample_bytes: int = 16 << 20,
    embedding_dim: int = 8,
    steps: int = 20_000,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    The model is fitted on a seeded sample of the labelled documents. Sampling stops once it
    reaches ``sample_rows`` or ``sample_bytes``. Labels other than 0 and 1 are ignored, and texts
    are deduplicated per label. If there are no training examples, every text scores 1.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "INT(quality) AS label"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "label"
    ).limit(sample_rows)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = staged(examples.selectExpr("'all' AS stratum", "label", "text"))

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
        chunks = split_batches(sample.to_batches(), 1 << 20)
        bags = [
            bag for chunk in chunks for bag in _HashedFeatures(chunk["text"]).bags()
        ]
        model = _train_sgd(
            bags, sample["label"].to_numpy(), embedding_dim, steps, learning_rate, seed
        )
        return pa.table({"margins": [model.margins], "bias": [model.bias]})

    sample = bounded_sample(examples, sample_bytes, seed).groupBy("stratum")
    fitted = sample.applyInArrow(fit, "margins array<float>, bias double").toArrow()
    if not len(fitted):
        return QualityModel(np.zeros(NUM_BUCKETS, np.float32), np.inf)
    return QualityModel(
        fitted["margins"][0].values.to_numpy(), fitted["bias"][0].as_py()
    )


def _train_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    embedding_dim: int,
    steps: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    """Train with SGD on cross-entropy loss, one text per step, with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((NUM_BUCKETS, embedding_dim), np.float32)
    output_weights = rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(
        np.float32
    )
    bias = np.log(np.bincount(labels, minlength=2) + 0.5).astype(np.float32)
    epochs = [rng.permutation(len(bags)) for _ in range(-(-steps // len(bags)))]
    order = np.concatenate(epochs).tolist()
    for step, example_index in enumerate(order):
        buckets, frequencies = bags[example_index]
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bag_embeddings
        logits = output_weights @ mean_embedding + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_index]] -= 1
        error *= learning_rate * (1 - step / len(order))
        if len(buckets):
            # Scale the update so the change in the mean embedding is independent of text length.
            embeddings[buckets] = bag_embeddings - np.outer(
                frequencies / (frequencies @ frequencies), error @ output_weights
            )
        output_weights -= np.outer(error, mean_embedding)
        bias -= error
    return QualityModel(
        embeddings @ (output_weights[1] - output_weights[0]), float(bias[1] - bias[0])
    )


class _HashedFeatures:
    """Hashed features for a batch: subword buckets per distinct word, bigram buckets per text."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        vocabulary = words.spellings()
        hashes = np.fromiter(map(crc32, vocabulary), np.uint32, len(vocabulary))
        self.of_words, self.word_bounds = _subword_buckets(vocabulary, hashes)

        is_bigram_start = np.ones(len(words.codes), bool)
        is_bigram_start[words.bounds[1:][words.lengths > 0] - 1] = False
        token_hashes = hashes.take(words.codes)
        first = token_hashes[is_bigram_start]
        second = token_hashes[1:][is_bigram_start[:-1]]
        bigram_buckets = _bucket(_extend_hashes(_extend_hashes(first, 0), second))
        self.of_pairs = np.where(first == second, _REPEATED_WORD_BUCKET, bigram_buckets)
        self.pair_bounds = lengths_to_offsets(np.maximum(words.lengths - 1, 0))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features, or 0 if it has none."""
        sums = self.words.total(
            segment_sums(values.take(self.of_words), self.word_bounds)
        )
        sums += segment_sums(values.take(self.of_pairs), self.pair_bounds)
        counts = self.words.total(np.diff(self.word_bounds)) + np.diff(self.pair_bounds)
        return sums / np.maximum(counts, 1)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of features: distinct buckets and their relative frequencies."""
        sizes, bags = np.diff(self.word_bounds), []
        for codes, bigram_buckets in zip(
            np.split(self.words.codes, self.words.bounds[1:-1]),
            np.split(self.of_pairs, self.pair_bounds[1:-1]),
            strict=True,
        ):
            features = np.append(
                self.of_words[concat_ranges(self.word_bounds[codes], sizes[codes])],
                bigram_buckets,
            )
            buckets, counts = np.unique(features, return_counts=True)
            bags.append((buckets, (counts / max(len(features), 1)).astype(np.float32)))
        return bags


def _subword_buckets(
    vocabulary: list[bytes], hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its character n-grams, plus per-word offsets.

    Words are padded with a space on both sides before n-grams are extracted.
    """
    padded_text = b" ".join([b"", *vocabulary, b" " * NGRAM_SIZES[-1]]).decode(
        errors="replace"
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    is_space = code_points == ord(" ")
    n = len(code_points) - NGRAM_SIZES[-1] - 1
    word_starts = np.flatnonzero(is_space[: n + 1])

    # One row per character. Column 0 holds the next word's bucket if the character is a space.
    # The other columns hold the buckets of the n-grams starting at that character.
    buckets = np.zeros((n, 1 + len(NGRAM_SIZES)), np.uint32)
    is_valid = np.zeros(buckets.shape, bool)
    buckets[word_starts[:-1], 0], is_valid[:, 0] = _bucket(hashes), is_space[:n]
    ngram_hashes = _extend_hashes(code_points[:n], 0)
    within_word = np.ones(n, bool)
    feature_counts = is_space[:n].astype(np.uint8)
    for size in range(2, NGRAM_SIZES[-1] + 1):
        ngram_hashes = _extend_hashes(
            ngram_hashes, code_points[size - 1 : n + size - 1]
        )
        if size in NGRAM_SIZES:
            column = 1 + NGRAM_SIZES.index(size)
            buckets[:, column], is_valid[:, column] = _bucket(ngram_hashes), within_word
            feature_counts += within_word
        within_word &= ~is_space[size - 1 : n + size - 1]
    return buckets[is_valid], lengths_to_offsets(
        segment_sums(feature_counts, word_starts)
    )


def _extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    product = (hashes + values) * _GOLDEN_RATIO
    return product ^ (product >> 15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes & (NUM_BUCKETS - 1)
