"""Dictionary-encode words into flat arrays, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER_CASE = bytes(range(256)).lower()


def make_translation_table(allowed_chars: str) -> bytes:
    """Build a table that lowercases A-Z, then maps ASCII outside ``allowed_chars`` to spaces."""
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else 32 for byte in LOWER_CASE
    )


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` using a 64-bit dtype. Empty segments sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` contains ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Apply the byte translation table and split on ASCII whitespace. Nulls have no words."""
        data, text_offsets = flatten_bytes(texts)
        translated = unflatten_bytes(data.translate(translation), text_offsets).view(
            pa.string()
        )
        word_lists = pc.ascii_split_whitespace(translated)
        encoded = word_lists.values.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        # Drop the empty strings that Arrow emits for leading and trailing whitespace.
        if (empty_code := pc.index(distinct, "").as_py()) >= 0:
            empty_indices = np.flatnonzero(codes == empty_code)
            offsets -= np.searchsorted(empty_indices, offsets)
            codes = np.delete(codes, empty_indices)
            codes -= codes > empty_code
            distinct = pa.concat_arrays(
                [distinct[:empty_code], distinct[empty_code + 1 :]]
            )
        return cls(distinct, codes, offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> list[bytes]:
        """Return the distinct words as UTF-8 bytes."""
        return self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sums(word_values.take(self.codes), self.bounds)
