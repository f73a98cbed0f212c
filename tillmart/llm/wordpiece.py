"""Count greedy longest-match WordPiece tokens in linear time.

The vocabulary is stored as a trie. When a byte has no edge, a failure link points to the node for
the suffix left after popping the longest matching pieces; only the number of popped pieces is
stored. The algorithm follows Song et al., "Fast WordPiece Tokenization" (2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tillmart.llm.tasks import WHITE_SPACE, map_column, split_runs

_WORD_START, _WORD_REST = 0, 1
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_BYTE_KINDS = np.ones(256, np.uint8)
_BYTE_KINDS[WHITE_SPACE] = 0

# Each distinct word is matched once per slice, so larger slices save work.
_SLICE_BYTES = 8 * 1024 * 1024


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in continuation_pieces
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_nodes)

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceAutomaton:
        """Load a SentencePiece model's regular pieces. Any one-character piece may start a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        ]
        initial = [
            piece[1:] for piece in pieces if piece.startswith(_SENTENCEPIECE_SPACE)
        ]
        continuation = [
            piece for piece in pieces if not piece.startswith(_SENTENCEPIECE_SPACE)
        ]
        return cls(
            initial + [piece for piece in continuation if len(piece) == 1], continuation
        )

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since each depends on those of shorter strings."""
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_REST, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while fallback is not None and byte not in self._edges[fallback]:
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback is not None:
                    self._failure[node], self._popped[node] = (
                        self._edges[fallback][byte],
                        popped,
                    )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a UTF-8 word, or 0 if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, num_pieces = _WORD_START, 0
        for byte in word:
            while (child := edges[node].get(byte)) is None:
                num_pieces += popped[node]
                if (node := failure[node]) is None:
                    return 0
            node = child
        while node != _WORD_REST:
            num_pieces += popped[node]
            if (node := failure[node]) is None:
                return 0
        return num_pieces

    def count_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the word, token and unknown-word counts for each text."""
        totals = np.zeros((3, len(texts)), np.int64)
        for unique_words, codes, row_indices in split_runs(
            texts, _BYTE_KINDS, _SLICE_BYTES
        ):
            piece_counts = np.fromiter(
                map(self.count, unique_words), np.int64, len(unique_words)
            )[codes]
            for total, weights in zip(
                totals, (None, piece_counts.clip(min=1), piece_counts == 0)
            ):
                total += np.bincount(row_indices, weights, len(texts)).astype(np.int64)
        return list(totals)


def count_tokens(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each input row.

    Words are split on ASCII whitespace, and neither words nor texts have a length limit. An
    unmatched word counts as one unknown token. All counts are 0 for a null or empty text. Other
    columns are ignored, duplicate rows get identical counts, and empty input gives no rows.
    """
    texts = documents.select("doc_id", "text")
    columns = "n_words long, n_tokens long, n_unknown long"
    return map_column(texts, "text", automaton.count_texts, columns, _SLICE_BYTES)
