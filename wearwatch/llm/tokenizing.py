"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
from array import array
from functools import cached_property
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wearwatch.llm.words import (
    Words,
    unflatten_bytes,
    lengths_to_offsets,
    flatten_bytes,
)

_CACHE_BYTES = 40 << 20
_TEXTS_PER_CALL = 64

# The tokenizer's per-call overhead is about the cost of encoding one word, so words are joined into
# a single string. This rare token delimits each word's ids in the output.
_SEPARATOR = "~"

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes documents as token ids, appending ``end_id`` but no other special tokens.

    The tokenizer file is read on construction, so executors do not need it. Set ``by_word`` if the
    tokenizer drops ASCII whitespace and uses no context across whitespace or letter-to-punctuation
    boundaries. Each worker then caches word encodings, which produces the same ids much faster.
    """

    def __init__(self, path: Path | str, end_id: int, by_word: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = by_word
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and the token count per text. Nulls are treated as empty."""
        if self.by_word:
            words = Words.of(texts)
            parts = Words.of(_separate_punctuation(words.distinct))
            encoded = _concat_word_ids(
                _concat_word_ids(self._recall(parts.distinct), parts), words
            )
        else:
            encoded = self._tokenize(texts)
        data, byte_offsets = flatten_bytes(encoded)
        offsets = byte_offsets // 4
        ids = np.insert(np.frombuffer(data, np.uint32), offsets[1:], self.end_id)
        return ids, np.diff(offsets) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a binary value of packed uint32s."""
        ids, lengths = array("I"), array("q")
        raw_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        for batch in batched(raw_texts, _TEXTS_PER_CALL):
            decoded = [text.decode(errors="replace") for text in batch]
            for token_ids in (
                self._together(decoded) if self.by_word else self._one_by_one(decoded)
            ):
                ids.fromlist(token_ids)
                lengths.append(len(token_ids))
        return unflatten_bytes(np.asarray(ids), 4 * lengths_to_offsets(lengths))

    def _one_by_one(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _together(self, words: list[str]) -> list[list[int]]:
        ids, separator_ids = self._one_by_one(
            [f" {_SEPARATOR} ".join([*words, ""]), _SEPARATOR]
        )
        if len(separator_ids) != 1 or ids.count(separator_ids[0]) != len(words):
            return self._one_by_one(words)
        ids_per_word, start = [], 0
        for _ in words:
            end = ids.index(separator_ids[0], start)
            ids_per_word.append(ids[start:end])
            start = end + 1
        return ids_per_word

    def _recall(self, words: pa.Array) -> pa.Array:
        """Tokenize distinct words with caching. On cache overflow, evict all other words."""
        matches = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, new_words]),
            pa.concat_arrays([self._known_ids, self._tokenize(new_words)]),
        )
        ids = self._known_ids.take(cache_indices)
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known_words, self._known_ids = words, ids
        return ids


def _separate_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space before punctuation after a letter, so "end," is not cached as a new word."""
    data, offsets = flatten_bytes(words)
    data = np.frombuffer(data, np.uint8)
    splits = (
        np.flatnonzero(_IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])) + 1
    )
    return unflatten_bytes(
        np.insert(data, splits, ord(" ")), offsets + np.searchsorted(splits, offsets)
    )


def _concat_word_ids(ids: pa.Array, words: Words) -> pa.Array:
    """Assemble each text's token ids from the token ids of the distinct words."""
    data, offsets = flatten_bytes(ids.take(words.codes))
    return unflatten_bytes(data, offsets[words.bounds])
