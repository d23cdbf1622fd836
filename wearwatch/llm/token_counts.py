"""Greedy WordPiece token counting in linear time (based on Song et al., 2021).

WordPiece matches the longest vocabulary piece at the start of a word, then repeats on the
remainder. This implementation reads each byte once using a trie of the pieces. On a mismatch, it
follows a failure link to the node for the unmatched suffix and adds a precomputed count of
completed pieces (failure pops). The pieces themselves are never materialized.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from wearwatch.llm.tasks import map_texts
from wearwatch.llm.words import Words

CONTINUATION_PREFIX = "##"

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1
_SENTENCEPIECE_SPACE = "▁"


def sentencepiece_to_wordpiece(sentencepiece_model: Path | str) -> list[str]:
    """Convert a SentencePiece vocabulary to WordPiece notation. Any character may start a word."""
    model = SentencePieceProcessor(model_file=str(sentencepiece_model))
    pieces = []
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        stripped = piece.lstrip(_SENTENCEPIECE_SPACE)
        if (
            not stripped
            or model.is_control(i)
            or model.is_unknown(i)
            or model.is_byte(i)
        ):
            continue
        if stripped != piece or len(stripped) == 1:
            pieces.append(stripped)
        if stripped == piece:
            pieces.append(CONTINUATION_PREFIX + stripped)
    return pieces


class PieceCounter:
    """Trie-based token counter for a vocabulary whose continuation pieces start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_NOWHERE] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            node = queue.popleft()
            for byte, child in self._edges[node].items():
                is_terminal = child in terminal_nodes
                link = (_WITHIN_WORD, 1) if is_terminal else self._fall_back(node, byte)
                self._failure[child], self._pops[child] = link
                queue.append(child)

    def count(self, text: Column | str = "text") -> Column:
        """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text.

        Words are split on ASCII whitespace and have no length limit. A word that greedy matching
        cannot tokenize counts as one unknown token. Null and empty texts have no words.
        """
        return map_texts(
            text, self._count, "n_words long, n_tokens long, n_unknown long"
        )

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in a UTF-8 encoded word, or 0 if the word is unknown."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (child := edges[node].get(byte)) is None:
                n_pieces += pops[node]
                if (node := failure[node]) == _NOWHERE:
                    return 0
            node = child
        while node != _WITHIN_WORD:
            n_pieces += pops[node]
            if (node := failure[node]) == _NOWHERE:
                return 0
        return n_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _WITHIN_WORD if is_continuation else _WORD_START
        for byte in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ).encode():
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches. Return the target node and pop count."""
        n_popped = 0
        while self._failure[node] != _NOWHERE:
            n_popped += self._pops[node]
            node = self._failure[node]
            if byte in self._edges[node]:
                return self._edges[node][byte], n_popped
        return _NOWHERE, 0

    def _count(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        n_pieces = np.fromiter(map(self.pieces_in, words.spellings()), np.int64)
        counts = [
            words.lengths,
            words.total(np.maximum(n_pieces, 1)),
            words.total(n_pieces == 0),
        ]
        return pa.StructArray.from_arrays(counts, ["n_words", "n_tokens", "n_unknown"])
