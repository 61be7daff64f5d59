"""Typo-tolerant lexicon lookup using a Levenshtein automaton.

Terms are stored in a trie. The automaton traverses it as a set of (trie node, edit count) pairs, so
terms with a common prefix are matched together and a branch is pruned as soon as it exceeds its
edit limit (Schulz and Mihov 2002). Each set is lazily turned into a DFA state when a word first
reaches it. After that, each character costs one transition table lookup, vectorized across words.

A term ending in ``*`` is a prefix term. It matches every word that starts with that exact prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motortally.llm.batches import (
    to_flat_bytes,
    build_time_major_layout,
    lengths_to_offsets,
)

NO_TERM = -1
SUFFIX_WILDCARD = "*"
# One edit is allowed per this many characters in a term; shorter terms must match exactly.
CHARACTERS_PER_EDIT = 5

_DEAD, _START, _UNBUILT = 0, 1, -1
# A position is (trie node, character expected next to complete a transposition), mapped to its
# edit count. After the end of a prefix term, any character is accepted.
_NO_SWAP, _ANY_LETTER = -1, -2


class FuzzyLexicon:
    """Match terms within ``max_edits`` insertions, deletions, substitutions or transpositions."""

    def __init__(self, terms: Sequence[str], max_edits: int = 1):
        self._letters = np.array(
            sorted({ord(char) for term in terms for char in term}), "u4"
        )
        self._longest = max(map(len, terms), default=0) + max_edits
        self._children: list[dict[int, int]] = [{}]
        self._allowance = [0]
        self._ends: dict[int, tuple[int, int]] = {}
        self._stems: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            if term.endswith(SUFFIX_WILDCARD):
                self._stems.setdefault(self._insert(term[:-1], 0), term_id)
            else:
                edit_limit = min(max_edits, len(term) // CHARACTERS_PER_EDIT)
                self._ends.setdefault(
                    self._insert(term, edit_limit), (term_id, edit_limit)
                )

        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._matches: list[tuple[int, int]] = []
        self._table = np.full((256, len(self._letters) + 1), _UNBUILT, np.int32)
        self._state({})
        self._state(self._with_deletions({(0, _NO_SWAP): 0}))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (lowest on ties) or ``NO_TERM``, and edit distance."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        text = to_flat_bytes(words)[0].tobytes().decode()
        char_ids = self._coded(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        layout = build_time_major_layout(
            lengths_to_offsets(lengths)[:-1], np.minimum(lengths, self._longest + 1)
        )
        char_ids = char_ids[layout.positions]
        states = np.full(len(lengths), _START, np.int32)
        for step in layout.steps:
            active_states = states[: step.stop - step.start]
            active_states[:] = self._advance(active_states, char_ids[step])
        edits, term_ids = np.array(self._matches)[states[np.argsort(layout.order)]].T
        return term_ids, edits

    def _coded(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to transition table columns. Unknown characters share the last column."""
        columns = np.full(code_points.max(initial=0) + 1, len(self._letters), np.int32)
        known_chars = self._letters[self._letters < len(columns)]
        columns[known_chars] = np.arange(len(known_chars))
        return columns[code_points]

    def _insert(self, term: str, edit_limit: int) -> int:
        """Insert ``term`` into the trie and return its terminal node."""
        path = [0]
        for char_id in np.searchsorted(self._letters, list(map(ord, term))).tolist():
            path.append(
                self._children[path[-1]].setdefault(char_id, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._allowance.append(0)
        for node in path:
            self._allowance[node] = max(self._allowance[node], edit_limit)
        return path[-1]

    def _advance(self, states: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        uncached = self._table[states, char_ids] == _UNBUILT
        for state, char_id in set(
            zip(states[uncached].tolist(), char_ids[uncached].tolist())
        ):
            next_state = self._state(self._after(self._states[state], char_id))
            self._table[state, char_id] = next_state
        return self._table[states, char_ids]

    def _after(self, state: frozenset, char_id: int) -> dict[tuple[int, int], int]:
        """Return the positions reachable from ``state`` by consuming ``char_id``."""
        positions = {}

        def add_position(node: int, edits: int, expected_char: int = _NO_SWAP) -> None:
            if edits < positions.get((node, expected_char), self._allowance[node] + 1):
                positions[node, expected_char] = edits

        for (node, expected_char), edits in state:
            children = self._children[node]
            if expected_char != _NO_SWAP:
                if expected_char == _ANY_LETTER:
                    add_position(node, edits, expected_char)
                elif expected_char == char_id:
                    add_position(node, edits)
                continue
            if char_id in children:
                add_position(children[char_id], edits)
                if not edits and children[char_id] in self._stems:
                    add_position(children[char_id], edits, _ANY_LETTER)
            if edits < self._allowance[node]:
                add_position(node, edits + 1)
                for skipped_char, child in children.items():
                    add_position(child, edits + 1)
                    if char_id in self._children[child]:
                        add_position(
                            self._children[child][char_id], edits + 1, skipped_char
                        )
        return self._with_deletions(positions)

    def _with_deletions(
        self, positions: dict[tuple[int, int], int]
    ) -> dict[tuple[int, int], int]:
        stack = [
            (node, edits)
            for (node, expected_char), edits in positions.items()
            if expected_char == _NO_SWAP
        ]
        while stack:
            node, edits = stack.pop()
            for child in (
                self._children[node].values() if edits < self._allowance[node] else ()
            ):
                if edits + 1 < positions.get(
                    (child, _NO_SWAP), self._allowance[child] + 1
                ):
                    positions[child, _NO_SWAP] = edits + 1
                    stack.append((child, edits + 1))
        return positions

    def _state(self, positions: dict[tuple[int, int], int]) -> int:
        state = frozenset(positions.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            matches = [
                (edits, self._ends[node][0])
                for (node, expected_char), edits in state
                if expected_char == _NO_SWAP
                and node in self._ends
                and edits <= self._ends[node][1]
            ]
            matches += [
                (0, self._stems[node])
                for node, expected_char in positions
                if expected_char == _ANY_LETTER
            ]
            self._matches.append(min(matches, default=(0, NO_TERM)))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNBUILT)]
                )
        return self._numbers[state]
