"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Construction starts with one state and an arc for every byte. Each merge of `left` and `right` adds
a gadget: every state with an arc for `left` gains an arc for the merged token to the state after
`right`, and the arcs for `left` are redirected to a copy of their old target that has no arc for
`right`. See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).

All arcs for a token share a target state, and most states have an arc for most tokens. The
transition table therefore stores one target per token and, per state, the column intervals that
have no arc.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

_START_STATE = 0


class _Arc(NamedTuple):
    """A token's transition table entry, linked to the arc of its longest proper prefix token."""

    token: int
    size: int
    column: int
    target: Sequence[int]
    shorter: _Arc | None = None


class _Gadget(NamedTuple):
    """A BPE merge and the state that its new state is `copied` from.

    The new state has no arc for `right` or for extensions of `right` created by later merges.
    `spared` is the most recent extension that already exists.
    """

    left: int
    right: int
    merged: int
    copied: int
    spared: int | None


class MergeAutomaton:
    """A BPE tokenization DFA built from `vocab` and `merges`, token id pairs in merge order."""

    def __init__(self, vocab: Mapping[int, bytes], merges: Sequence[tuple[int, int]]):
        ids = {token_bytes: token for token, token_bytes in vocab.items()}
        byte_tokens = [ids[bytes([byte])] for byte in range(256)]
        merge_rules = [
            (left, right, ids[vocab[left] + vocab[right]]) for left, right in merges
        ]
        gadgets, targets, extensions = _add_gadgets(byte_tokens, merge_rules)
        columns, subtree_ends = _number_columns(byte_tokens, extensions)

        gaps: list[tuple[int, ...]] = [()]
        reachable = set(byte_tokens)
        for left, right, merged, source_state, last_extension in gadgets:
            has_arc = bisect_right(gaps[source_state], columns[right]) % 2 == 0
            if has_arc and left in reachable and right in reachable:
                reachable.add(merged)
            gap_end = (
                subtree_ends[right]
                if last_extension is None
                else columns[last_extension]
            )
            gaps.append(_add_interval(gaps[source_state], columns[right], gap_end))

        rows = {
            state: array("i", gaps[state])
            for state in {targets[token] for token in reachable}
        }
        self._arcs = _arcs_by_prefix(
            {
                vocab[token]: _Arc(
                    token, len(vocab[token]), columns[token], rows[targets[token]]
                )
                for token in reachable
            }
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path that matches `word`.

        Tries the longest match first and backtracks on failure. Each prefix also has a unique
        path, so no dead end is visited twice and the running time is linear in the word length.
        """
        prefix_arcs, length = self._arcs, len(word)
        tokens = []
        backtrack_stack = []
        pos = 0
        state = ()
        while pos < length:
            end = pos + 1
            while end < length and word[pos : end + 1] in prefix_arcs:
                end += 1
            arc = prefix_arcs[word[pos:end]]
            while arc is None or bisect_right(state, arc.column) % 2:
                if arc is None:
                    tokens.pop()
                    pos, state, arc = backtrack_stack.pop()
                else:
                    arc = arc.shorter
            tokens.append(arc.token)
            backtrack_stack.append((pos, state, arc.shorter))
            pos, state = pos + arc.size, arc.target
        return tokens


def _add_gadgets(
    byte_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[list[_Gadget], dict[int, int], dict[int, list[int]]]:
    """Return the gadgets (states numbered from 1) and each token's final target and extensions."""
    gadgets = []
    targets = dict.fromkeys(byte_tokens, _START_STATE)
    extensions = defaultdict(list)
    for left, right, merged in merges:
        if merged in targets or left not in targets or right not in targets:
            raise ValueError(f"token {merged} is not a new token made of earlier ones")
        last_extension = extensions[right][-1] if extensions[right] else None
        gadgets.append(_Gadget(left, right, merged, targets[left], last_extension))
        extensions[left].append(merged)
        targets[merged], targets[left] = targets[right], len(gadgets)
    return gadgets, targets, extensions


def _number_columns(
    byte_tokens: Sequence[int], extensions: Mapping[int, Sequence[int]]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's column index and the exclusive end of its subtree of extensions.

    Tokens are numbered in preorder, most recent extension first, so each gadget removes one
    contiguous interval.
    """
    columns, subtree_ends = {}, {}

    def visit(token: int) -> None:
        columns[token] = len(columns)
        for extension in reversed(extensions[token]):
            visit(extension)
        subtree_ends[token] = len(columns)

    for token in byte_tokens:
        visit(token)
    return columns, subtree_ends


def _add_interval(bounds: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    """Merge `[start, end)` into sorted intervals stored as alternating starts and ends."""
    lo = bisect_right(bounds, start - 1)
    hi = bisect_right(bounds, end)
    start_bound = () if lo % 2 else (start,)
    end_bound = () if hi % 2 else (end,)
    return bounds[:lo] + start_bound + end_bound + bounds[hi:]


def _arcs_by_prefix(arcs: Mapping[bytes, _Arc]) -> dict[bytes, _Arc]:
    """Map every label prefix to its longest matching arc, linked to the next shorter match."""
    prefix_arcs: dict[bytes, _Arc] = {}
    for prefix in sorted(
        {label[:end] for label in arcs for end in range(1, len(label) + 1)}
    ):
        shorter = prefix_arcs.get(prefix[:-1])
        prefix_arcs[prefix] = (
            arcs[prefix]._replace(shorter=shorter) if prefix in arcs else shorter
        )
    return prefix_arcs
