"""Score documents with a recurrent language model that is trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The network
operates on *symbols*: the most frequent tokens each have a dedicated symbol, and all other words
are hashed into shared symbols by suffix. A token's probability is P(symbol) from the network times
P(token | symbol) from smoothed corpus counts. This keeps the network small without limiting the
vocabulary size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, lit, xxhash64

from wearwatch.functions.literals import double
from wearwatch.llm.gru import Architecture, Network, Trainer
from wearwatch.llm.tasks import split_batches, broadcast_model
from wearwatch.llm.words import LOWER_CASE, Words, unflatten_bytes, flatten_bytes
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import salted_join
from wearwatch.sources.scratch import staged

SMOOTHING = 0.1
END_TOKEN = ""

# (fraction of documents, learning rate) for each training phase. Early phases are short, so that
# tasks converge on a shared hidden representation before training independently for longer.
TRAINING_SCHEDULE = ((0.05, 0.02), (0.15, 0.02), (0.3, 0.01), (0.5, 0.004))

_CHUNK_BYTES = 12 << 20
_SUFFIX_BYTES = 3
_MAX_COMMON_WORD_LENGTH = 256
_BYTES_PER_ENTRY = 16


@dataclass(frozen=True)
class _Lexicon:
    """Corpus statistics broadcast to tasks. Words not in ``common`` are looked up by a join."""

    common: pa.Array
    counts: np.ndarray
    word_symbols: np.ndarray
    ending_symbols: np.ndarray
    symbol_mass: np.ndarray
    n_tokens: int
    n_distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    architecture: Architecture | None = None,
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    lexicon_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Train on ``docs`` (``doc_id``, ``text``), excluding ``held_out`` rows, then score all rows.

    Training is a single pass. In each phase of ``schedule``, every task trains on its partition of
    the phase's documents, and Spark averages the tasks' weights. The network, unlike the counts,
    therefore depends slightly on the partitioning. Counts of common words are broadcast, up to
    ``lexicon_bytes``; this limit does not affect any count.

    Each row, including duplicates, is trained on and scored separately. Null text is treated as
    empty (just the end token), and a null ``held_out`` as false. With no training rows, all counts
    are 0 and the network is untrained. Other columns are ignored.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the whole text: ``base_score`` from smoothed
    unigram counts, with one count shared by all unseen words, and ``score`` from the model.
    """
    architecture = architecture or Architecture()
    if not 2 <= architecture.n_symbols <= 1 << 16:
        raise ValueError("a network must have from 2 to 65,536 symbols")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        "text",
    )
    counts = _count_tokens(texts.filter("NOT held_out"), architecture.n_symbols // 2)
    lexicon = _build_lexicon(counts, architecture.n_symbols, lexicon_bytes)
    encoded = texts.mapInArrow(
        partial(_encode, broadcast_model(lexicon)),
        "doc_id long, held_out boolean, symbols binary, n_tokens long, n_known long, "
        "log_counts double, log_mass double, rare array<string>",
    )
    encoded = staged(with_columns(encoded, row="monotonically_increasing_id()"))

    end_symbol = int(lexicon.word_symbols[0])
    network = Network.untrained(architecture, end_symbol, lexicon.symbol_mass, seed)
    network = _train(network, encoded.filter("NOT held_out"), schedule, seed)
    scored = encoded.withColumn("log_symbols", _log10_likelihood(network)).drop(
        "symbols", "rare"
    )

    log_counts = "log_counts + coalesce(rare_gain, 0)"
    log_total = log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
    return scored.join(
        _rare_word_corrections(encoded, counts), "row", "left"
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known + coalesce(n_rare_known, 0) AS n_known",
        f"{lexicon.n_tokens}L AS train_tokens",
        f"{log_counts} - n_tokens * {double(log_total)} AS base_score",
        f"{log_counts} - log_mass + log_symbols AS score",
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(texts, LOWER_CASE)
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)).astype(np.intp),
        words.bounds + np.arange(len(words.bounds)),
    )


def _hash_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each word's trailing bytes into one of ``n_buckets`` buckets."""
    data, offsets = flatten_bytes(words)
    data = np.frombuffer(data + b"\0", np.uint8)
    hashes = np.zeros(len(words), np.uint32)
    for i in range(1, _SUFFIX_BYTES + 1):
        indices = np.where(offsets[1:] - i >= offsets[:-1], offsets[1:] - i, -1)
        hashes = (hashes + data[indices]) * np.uint32(0x9E3779B1)
    return (hashes.astype(np.int64) * n_buckets >> 32).astype(np.int32)


def _count_tokens(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Return each distinct ``token`` with its suffix bucket (``ending``) and count (``n``)."""

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            columns = [
                tokens.distinct,
                _hash_suffixes(tokens.distinct, n_buckets),
                tokens.counts(),
            ]
            yield pa.record_batch(columns, ["token", "ending", "n"])

    chunk_counts = texts.select("text").mapInArrow(
        count_chunks, "token string, ending int, n long"
    )
    return staged(aggregate(chunk_counts, ["token", "ending"], n="sum(n)"))


def _select_common_tokens(counts: DataFrame, max_bytes: int) -> pa.Table:
    """Return the end token, then the top words that fit in ``max_bytes``, by descending count."""
    entry_size = f"octet_length(token) + {_BYTES_PER_ENTRY}"
    words = counts.filter(
        f"octet_length(token) BETWEEN 1 AND {_MAX_COMMON_WORD_LENGTH}"
    )
    # N tokens have fewer than sqrt(2N) distinct counts, so this table is small.
    sizes = aggregate(words, ["n"], size=f"sum({entry_size})")
    sizes = sizes.orderBy(desc("n")).limit(max_bytes // _BYTES_PER_ENTRY + 1).toArrow()
    excluded_counts = sizes["n"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    common = words.filter(col("n") > int(excluded_counts.max(initial=0))).toArrow()
    n_end_tokens = sum(
        row.n for row in counts.filter(col("token") == END_TOKEN).collect()
    )
    end = pa.table(
        {"token": [END_TOKEN], "ending": [0], "n": [n_end_tokens]}, schema=common.schema
    )
    return pa.concat_tables(
        [end, common.sort_by([("n", "descending"), ("token", "ascending")])]
    )


def _build_lexicon(counts: DataFrame, n_symbols: int, max_bytes: int) -> _Lexicon:
    n_buckets = n_symbols // 2
    totals = aggregate(counts, ["ending"], n="sum(n)", n_distinct="count(*)").toArrow()
    buckets, n, n_distinct = (column.to_numpy() for column in totals.columns)
    common = _select_common_tokens(counts, max_bytes)
    top_tokens = common[: n_symbols - n_buckets]
    top_counts = top_tokens["n"].to_numpy()

    # A suffix bucket's mass covers its words that have no dedicated symbol, plus one unseen word.
    mass = np.full(n_symbols, SMOOTHING)
    mass[buckets] += n + SMOOTHING * n_distinct
    np.subtract.at(
        mass, top_tokens["ending"].to_numpy(), top_counts + SMOOTHING * (top_counts > 0)
    )
    mass[n_buckets : n_buckets + len(top_tokens)] += top_counts
    mass_order = np.argsort(-mass, kind="stable")
    symbols = np.argsort(mass_order).astype(np.uint16)
    return _Lexicon(
        common=common["token"].combine_chunks(),
        counts=common["n"].to_numpy(),
        word_symbols=symbols[n_buckets : n_buckets + len(top_tokens)],
        ending_symbols=symbols[:n_buckets],
        symbol_mass=mass[mass_order],
        n_tokens=int(n.sum()),
        n_distinct=int(n_distinct.sum()),
    )


def _encode(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as symbols and sum token statistics, assuming each ``rare`` word occurs once."""
    lexicon: _Lexicon = shared.value
    for chunk in split_batches(batches, _CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        rank = pc.index_in(tokens.distinct, lexicon.common).fill_null(
            len(lexicon.common)
        )
        rank = rank.to_numpy()
        counts = np.append(lexicon.counts, 0)[rank]
        symbols = np.where(
            rank < len(lexicon.word_symbols),
            lexicon.word_symbols.take(rank, mode="clip"),
            lexicon.ending_symbols[
                _hash_suffixes(tokens.distinct, len(lexicon.ending_symbols))
            ],
        )
        rare_indices = np.flatnonzero((rank == len(lexicon.common)).take(tokens.codes))
        rare_offsets = np.searchsorted(rare_indices, tokens.bounds)
        # A rare word in a training row has a count of at least 1, from that row itself.
        n_rare_seen = np.diff(rare_offsets) * ~chunk["held_out"].to_numpy(
            zero_copy_only=False
        )
        seen_gain = n_rare_seen * log10(1 + 1 / SMOOTHING)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "symbols": unflatten_bytes(
                    symbols.take(tokens.codes), tokens.bounds * 2
                ),
                "n_tokens": tokens.lengths,
                "n_known": tokens.total(counts > 0) + n_rare_seen,
                "log_counts": tokens.total(np.log10(counts + SMOOTHING)) + seen_gain,
                "log_mass": tokens.total(np.log10(lexicon.symbol_mass).take(symbols)),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.distinct.take(tokens.codes[rare_indices])
                ),
            }
        )


def _rare_word_corrections(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute per-row corrections for rare words that occur more often than ``_encode`` assumed.

    The broadcast lexicon covers frequent words, which would otherwise be hot keys in this join.
    Words in held-out rows and words too long for the lexicon can still cause skew, so they are
    salted. The rest are joined only to counts above 1, which skips most of the vocabulary.
    """
    rare_tokens = encoded.selectExpr("row", "held_out", "explode(rare) AS token")
    may_be_skewed = f"held_out OR octet_length(token) > {_MAX_COMMON_WORD_LENGTH}"
    salted = salted_join(
        rare_tokens.filter(may_be_skewed), counts, "token", spread_by="row"
    )
    unsalted = rare_tokens.filter(f"NOT ({may_be_skewed})")
    repeated = with_columns(
        unsalted.join(counts.filter("n > 1"), "token"), held_out="false"
    )
    smoothing = double(SMOOTHING)
    return aggregate(
        repeated.unionByName(salted),
        ["row"],
        n_rare_known="count_if(held_out AND n > 0)",
        rare_gain=f"sum(log10((n + {smoothing}) / (INT(NOT held_out) + {smoothing})))",
    )


def _unpack_sequences(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(symbols)
    return np.frombuffer(data, np.uint16), offsets // 2


def _train(
    network: Network,
    encoded: DataFrame,
    schedule: Sequence[tuple[float, float]],
    seed: int,
) -> Network:
    ends = np.cumsum([fraction for fraction, _ in schedule])
    row_hash = xxhash64(lit(seed), "row") / 2.0**64 + 0.5
    phase = sum(
        ((row_hash >= float(end / ends[-1])).cast("int") for end in ends[:-1]), lit(0)
    )
    for phase_index, (_, learning_rate) in enumerate(schedule):
        train_fn = partial(_train_partition, network, learning_rate)
        task_weights = (
            encoded.filter(phase == phase_index)
            .select("symbols")
            .mapInArrow(train_fn, "n long, weights array<float>")
            .selectExpr("n", "posexplode(weights) AS (place, weight)")
        )
        mean = aggregate(
            task_weights, ["place"], weight="FLOAT(sum(DOUBLE(weight) * n) / sum(n))"
        )
        if len(weights := mean.toArrow()):
            network = network.with_weights(
                weights.sort_by("place")["weight"].to_numpy()
            )
    return network


def _train_partition(
    network: Network, learning_rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(network, learning_rate)
    n_symbols = 0
    for batch in batches:
        symbols, _ = _unpack_sequences(batch["symbols"])
        trainer.learn(symbols)
        n_symbols += len(symbols)
    if n_symbols:
        yield pa.record_batch({"n": [n_symbols], "weights": [trainer.network.weights]})


def _log10_likelihood(network: Network) -> Column:
    def score_sequences(symbols: pa.Array) -> pa.Array:
        return pa.array(network.log_likelihoods(*_unpack_sequences(symbols)) / log(10))

    return arrow_udf(score_sequences, "double")("symbols")
