"""Vectorized posting list intersection for batches of phrase queries on one index segment."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wearwatch.llm.tasks import balanced_slices
from wearwatch.llm.words import Words, lengths_to_offsets, concat_ranges

_WINDOWS_AT_ONCE = 50_000
_CANDIDATES_AT_ONCE = 500_000
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class Postings:
    """Posting lists stored as sorted ``term << 32 | position`` keys.

    The postings for term ``t`` are ``keys[bounds[t]:bounds[t + 1]]``.
    """

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def invert(cls, words: Words) -> "Postings":
        """Build the posting lists for all terms in ``words``."""
        keys = words.codes.astype(np.int64)
        keys <<= 32
        keys |= np.arange(len(keys))
        keys.sort()
        return cls(keys, lengths_to_offsets(words.counts()))

    @classmethod
    def of(cls, posting_lists: pa.Table, n_terms: int) -> "Postings":
        """Load postings from a table with one (``code``, ``positions``) row per term present."""
        posting_lists = posting_lists.sort_by("code")
        positions = posting_lists["positions"].combine_chunks()
        counts = np.zeros(n_terms, np.int64)
        counts[posting_lists["code"].to_numpy()] = positions.value_lengths().to_numpy()
        keys = np.repeat(np.arange(n_terms) << 32, counts)
        keys |= positions.flatten().to_numpy()
        return cls(keys, lengths_to_offsets(counts))

    def positions(self) -> np.ndarray:
        """Return the concatenated positions of all posting lists."""
        return self.keys.astype(np.int32)

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's first occurrence at or after the given position.

        The distance exceeds 2^31 if there is no such occurrence.
        """
        search_keys = (terms.astype(np.int64) << 32) + positions
        distances = (
            self.keys.take(np.searchsorted(self.keys, search_keys), mode="clip")
            - search_keys
        )
        return np.where(distances < 0, _LOW_32_BITS_MASK, distances)


@dataclass(frozen=True)
class Windows:
    """Query phrases, where window ``i`` is ``terms[starts[i]:starts[i] + lengths[i]]``."""

    terms: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> "Windows":
        """Build sliding windows of ``size`` words per text, using the whole text if shorter."""
        lengths = np.minimum(words.lengths, size)
        n_windows = np.where(lengths > 0, words.lengths - lengths + 1, 0)
        items = np.repeat(np.arange(len(lengths)), n_windows)
        return cls(
            words.codes,
            items,
            concat_ranges(words.bounds[:-1], n_windows),
            lengths[items],
        )


def find_passages(
    postings: Postings, doc_bounds: np.ndarray, windows: Windows, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, exact-match flag, start and end of matches after merging overlaps."""
    # Pack the item index and exact-match flag into the high 32 bits of each position, so a single
    # merge never combines matches of different items or match types.
    merged = [np.zeros((2, 0), np.int64)]
    for window_ids, start, end in _iter_matches(postings, windows, slop):
        in_one_document = end <= doc_bounds[np.searchsorted(doc_bounds, start, "right")]
        group_key = windows.items[window_ids] * 2 + (
            end - start == windows.lengths[window_ids]
        )
        merged.append(
            _merge_overlaps(
                ((group_key << 32) + np.stack([start, end]))[:, in_one_document]
            )
        )
    start, end = _merge_overlaps(np.concatenate(merged, axis=1))
    return (
        start >> 33,
        (start >> 32 & 1).astype(bool),
        start & _LOW_32_BITS_MASK,
        end & _LOW_32_BITS_MASK,
    )


def _iter_matches(
    postings: Postings, windows: Windows, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the window index, start and end of all matches, in batches of bounded size."""
    counts = np.diff(postings.bounds)
    missing_cumsum = lengths_to_offsets(counts[windows.terms] == 0)
    eligible_ids = np.flatnonzero(
        missing_cumsum[windows.starts]
        == missing_cumsum[windows.starts + windows.lengths]
    )
    for batch_start in range(0, len(eligible_ids), _WINDOWS_AT_ONCE):
        window_ids = eligible_ids[batch_start : batch_start + _WINDOWS_AT_ONCE]
        lengths = windows.lengths[window_ids]
        # Pad short windows by repeating the last term at the same offset.
        offsets = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
        terms = windows.terms[windows.starts[window_ids, None] + offsets]
        n_candidates = counts[terms].min(axis=1) * (slop + 1)
        for chunk in balanced_slices(n_candidates, _CANDIDATES_AT_ONCE):
            row, start = _intersect_postings(
                postings, terms[chunk], offsets[chunk], slop
            )
            if slop:
                row, start, end = _verify_term_order(
                    postings, terms[chunk], lengths[chunk], row, start, slop
                )
            else:
                end = start + lengths[chunk][row]
            yield window_ids[chunk][row], start, end


def _intersect_postings(
    postings: Postings, terms: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and starts where every term occurs 0 to ``slop`` words after its offset.

    Candidates come from the rarest term's positions minus its offset. The remaining terms filter
    them in ascending order of frequency, so long posting lists are only probed for a few
    candidates and are never scanned.
    """
    counts = postings.bounds[terms + 1] - postings.bounds[terms]
    frequency_order = np.argsort(counts, axis=1)
    terms, offsets = (
        np.take_along_axis(a, frequency_order, axis=1) for a in (terms, offsets)
    )
    min_counts = counts.min(axis=1)
    row = np.repeat(np.arange(len(terms)), min_counts)
    anchors = (
        postings.keys[concat_ranges(postings.bounds[terms[:, 0]], min_counts)]
        & _LOW_32_BITS_MASK
    )
    start = ((anchors - offsets[row, 0])[:, None] - np.arange(slop + 1)).reshape(-1)
    row = np.repeat(row, slop + 1)[start >= 0]
    start = start[start >= 0]
    for rank in range(1, terms.shape[1]):
        is_match = (
            postings.distance(terms[row, rank], start + offsets[row, rank]) <= slop
        )
        row, start = row[is_match], start[is_match]
    return row, start


def _verify_term_order(
    postings: Postings,
    terms: np.ndarray,
    lengths: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and earliest end of each candidate whose terms occur in order."""
    end = start.copy()
    for offset in range(terms.shape[1]):
        in_window = offset < lengths[row]
        end += in_window * (postings.distance(terms[row, offset], end) + 1)
        is_match = ~in_window | (end - start <= offset + 1 + (slop if offset else 0))
        row = row[is_match]
        start = start[is_match]
        end = end[is_match]
    return row, start, end


def _merge_overlaps(intervals: np.ndarray) -> np.ndarray:
    if not intervals.size:
        return intervals
    start, end = intervals[:, np.argsort(intervals[0])]
    running_max_end = np.maximum.accumulate(end)
    group_starts = np.flatnonzero(np.append(True, start[1:] >= running_max_end[:-1]))
    return np.stack([start[group_starts], np.maximum.reduceat(end, group_starts)])
