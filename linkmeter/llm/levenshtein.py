"""A Levenshtein automaton intersected with the trie of a lexicon."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkmeter.llm.batches import sizes_to_offsets, concat_to_bytes

_DEAD, _START, _UNBUILT = 0, 1, -1
# Allow one edit per this many characters of a term, since short words are all within a few edits of each other.
_CHARS_PER_EDIT = 4


class LexiconAutomaton:
    """Finds the nearest lexicon term within a bounded Levenshtein distance of each word.

    A state is the set of trie nodes reachable from the input prefix, each with its minimum edit distance.
    Transitions are computed lazily and cached in a table, so matching costs one lookup per character,
    vectorized across all words, regardless of the lexicon's size.
    """

    def __init__(self, terms: Sequence[str], max_edits: int):
        alphabet = sorted({char for term in terms for char in term})
        self._symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int64)
        self._symbols[list(map(ord, alphabet))] = range(1, len(alphabet) + 1)

        self._children: list[dict[int, int]] = [{}]
        self._allowed, self._terminals = [0], {}
        for term_id, term in enumerate(terms):
            edit_limit = min(max_edits, len(term) // _CHARS_PER_EDIT)
            node = 0
            self._allowed[0] = max(self._allowed[0], edit_limit)
            for char in term:
                node = self._children[node].setdefault(
                    int(self._symbols[ord(char)]), len(self._children)
                )
                if node == len(self._children):
                    self._children.append({})
                    self._allowed.append(0)
                self._allowed[node] = max(self._allowed[node], edit_limit)
            self._terminals.setdefault(node, (term_id, edit_limit))

        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._next = np.full((1, len(alphabet) + 1), _UNBUILT, np.int32)
        self._nearest = np.full((1, 2), -1, np.int32)
        self._state([])
        self._state([(0, 0)])

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for these ``(node, edits)`` pairs and those reached by skipping term characters."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowed[node] + 1):
                min_edits[node] = edits
                if edits < self._allowed[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = frozenset(min_edits.items())
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._next):
                self._next = np.vstack([self._next, np.full_like(self._next, _UNBUILT)])
                self._nearest = np.vstack([self._nearest, self._nearest])
            candidates = [
                (edits, *self._terminals[node])
                for node, edits in state
                if node in self._terminals
            ]
            self._nearest[state_id] = min(
                (
                    (edits, term_id)
                    for edits, term_id, limit in candidates
                    if edits <= limit
                ),
                default=-1,
            )
        return state_id

    def _step(self, state_id: int, symbol: int) -> int:
        frontier = []
        for node, edits in self._states[state_id]:
            children = self._children[node]
            if edits < self._allowed[node]:
                frontier += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
            if symbol in children:
                frontier.append((children[symbol], edits))
        return self._state(frontier)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index and edit distance, or -1 if unmatched. Ties go to the earlier term."""
        code_points = np.frombuffer(
            concat_to_bytes(words).decode().encode("utf-32-le"), np.uint32
        )
        symbols = self._symbols.take(code_points, mode="clip")
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        cursors = offsets[:-1].copy()
        active = np.flatnonzero(cursors < offsets[1:])
        while len(active):
            source_states = states[active]
            input_symbols = symbols[cursors[active]]
            is_uncached = self._next[source_states, input_symbols] == _UNBUILT
            for state_id, symbol in set(
                zip(
                    source_states[is_uncached].tolist(),
                    input_symbols[is_uncached].tolist(),
                )
            ):
                target = self._step(state_id, symbol)
                self._next[state_id, symbol] = target
            states[active] = self._next[source_states, input_symbols]
            cursors[active] += 1
            active = active[
                (states[active] != _DEAD) & (cursors[active] < offsets[active + 1])
            ]
        edits, term_ids = self._nearest[states].T
        return term_ids, edits
