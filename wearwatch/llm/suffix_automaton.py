"""Suffix automaton for vectorized longest-match parsing of texts against a reference text."""

from dataclasses import dataclass
from itertools import groupby

import numpy as np

from wearwatch.llm.words import concat_ranges

SEGMENT_BYTES = 1024

_ALPHABET_SIZE = 256

# The root's row occupies the first 256 slots. The dead state has no transitions, so it always
# starts a new phrase.
_ROOT, _DEAD = 0, 1


@dataclass(frozen=True)
class Stretches:
    """Texts split into segments, so long texts need no more vectorized steps than short ones.

    Segment ``s`` is ``data[starts[s]:ends[s]]`` and belongs to text ``owners[s]``. Its byte ``i``
    is also stored at ``columns[i][lanes[s]]``. Lanes are ordered by descending segment length.
    """

    data: np.ndarray
    n_texts: int
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lanes: np.ndarray
    columns: list[np.ndarray]

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, size: int = SEGMENT_BYTES
    ) -> "Stretches":
        """Segment the texts at ``offsets`` in ``data``. ``size`` does not affect parse results."""
        n_segments = -(-np.diff(offsets) // size)
        text_ids = np.repeat(np.arange(len(n_segments)), n_segments)
        starts = (
            offsets[text_ids]
            + concat_ranges(np.zeros_like(n_segments), n_segments) * size
        )
        ends = np.minimum(starts + size, offsets[text_ids + 1])
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        lane_starts = starts[order]
        columns = [data[step:].take(lane_starts[:n]) for step, n in enumerate(n_active)]
        return cls(
            data, len(n_segments), text_ids, starts, ends, np.argsort(order), columns
        )


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton that accepts exactly the substrings of a reference text, using linear space.

    All transitions are packed into one table, and each state is identified by its row offset.
    If ``labels[state + byte] == byte``, then ``byte`` transitions to ``targets[state + byte]``.
    """

    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton for a reference text."""
        edges = _build_transitions(reference)
        offsets = _assign_row_offsets(edges)
        labels = np.full(max(*offsets, _DEAD) + _ALPHABET_SIZE, -1, np.int16)
        targets = np.full(len(labels), _DEAD, np.int32)
        slots = [
            offset + byte
            for offset, row in zip(offsets, edges, strict=True)
            for byte in row
        ]
        labels[slots] = [byte for row in edges for byte in row]
        targets[slots] = [offsets[target] for row in edges for target in row.values()]
        return cls(labels, targets)

    def count_phrases(self, segments: Stretches) -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown byte counts as one phrase.

        Segments are parsed in parallel, assuming each starts a new phrase, then corrected for
        phrases that cross segment boundaries. The counts match a sequential parse of each text.
        """
        counts, end_states = self._parse_apart(segments)
        self._carry_over(segments, counts, end_states.tolist())
        return np.bincount(segments.owners, counts, segments.n_texts).astype(np.int64)

    def _parse_apart(self, segments: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Parse each segment independently and return its phrase count and end state."""
        counts = np.zeros(len(segments.owners), np.int32)
        end_states = np.full(len(segments.owners), _DEAD, np.int32)
        for column in segments.columns:
            states = end_states[: len(column)]
            is_mismatch = self.labels.take(states + column) != column
            counts[: len(column)] += is_mismatch
            states[:] = self.targets.take(states * ~is_mismatch + column)
        return counts[segments.lanes], end_states[segments.lanes]

    def _carry_over(
        self, segments: Stretches, counts: np.ndarray, end_states: list[int]
    ) -> None:
        """Correct ``counts`` in place by reparsing each segment from its actual start state.

        Reparsing stops once the actual and assumed states converge, since the parses are identical
        from then on. In prose, this happens within a few phrases.
        """
        labels, targets, data = map(
            memoryview, (self.labels, self.targets, segments.data)
        )
        starts = segments.starts.tolist()
        ends = segments.ends.tolist()
        for segment in (np.flatnonzero(np.diff(segments.owners) == 0) + 1).tolist():
            actual = end_states[segment - 1]
            assumed = _DEAD
            overcount = 0
            for byte in data[starts[segment] : ends[segment]]:
                if labels[actual + byte] != byte:
                    actual, overcount = _ROOT, overcount - 1
                if labels[assumed + byte] != byte:
                    assumed, overcount = _ROOT, overcount + 1
                actual = targets[actual + byte]
                assumed = targets[assumed + byte]
                if actual == assumed:
                    break
            else:
                end_states[segment] = actual
            counts[segment] -= overcount


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online algorithm of Blumer et al. (1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][byte]
        if depth[target] > depth[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return edges


def _assign_row_offsets(edges: list[dict[int, int]]) -> list[int]:
    """Assign unique row offsets so that no transitions collide, highest out-degree first."""
    offsets = [_ROOT] + [_DEAD] * (len(edges) - 1)
    used_offsets = {_ROOT, _DEAD}
    occupied = bytearray(b"\1" * _ALPHABET_SIZE)
    states = sorted(
        (s for s in range(1, len(edges)) if edges[s]), key=lambda s: -len(edges[s])
    )
    for _, same_degree_states in groupby(states, key=lambda state: len(edges[state])):
        slot = 0
        for state in same_degree_states:
            min_byte, *other_bytes = sorted(edges[state])
            while True:
                if len(occupied) < slot + 3 * _ALPHABET_SIZE:
                    occupied.extend(bytes(len(occupied) + 3 * _ALPHABET_SIZE))
                slot += 1
                offset = slot - min_byte
                if occupied[slot] or offset in used_offsets:
                    continue
                if not any(occupied[offset + byte] for byte in other_bytes):
                    break
            offsets[state] = offset
            used_offsets.add(offset)
            for byte in edges[state]:
                occupied[offset + byte] = 1
    return offsets
