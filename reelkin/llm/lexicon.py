"""Fuzzy lexicon lookup that tolerates misspellings.

The lexicon is stored as a trie, and words are matched against the intersection of that trie with
a Levenshtein automaton. Each DFA state is the set of trie nodes reachable from the current prefix
within the edit budget. States are built lazily and cached, so a lookup costs one dictionary
access per character regardless of lexicon size, and most words are rejected after a few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# An entry ending in this wildcard matches any longer word with exactly that prefix.
WILDCARD = "*"


class Match(NamedTuple):
    """An entry and its edit distance (insertions, deletions, substitutions and transpositions)."""

    edits: int
    entry: str


def max_edit_distance(entry: str) -> int:
    """Return an entry's edit budget. Short words must match exactly to avoid false positives."""
    if entry.endswith(WILDCARD) or len(entry) < 5:
        return 0
    return 1 if len(entry) < 9 else 2


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    entry: str | None = None
    budget: int = 0  # maximum edit budget of any entry in this subtree


class _NfaState(NamedTuple):
    node: _TrieNode
    edits: int
    owed: str = ""  # the next character required to complete a transposition


@dataclass(eq=False)
class _DfaState:
    positions: frozenset[_NfaState]
    match: Match | None
    following: dict[str, _DfaState] = field(default_factory=dict)


class FuzzyLexicon:
    """A set of entries that supports nearest-match lookup by edit distance."""

    def __init__(self, entries: Iterable[str]) -> None:
        root = _TrieNode()
        for entry in entries:
            path = [root]
            for char in entry:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].entry = entry
            for node in path:
                node.budget = max(node.budget, max_edit_distance(entry))
        self._states: dict[frozenset[_NfaState], _DfaState] = {}
        self._start = self._state([_NfaState(root, 0)])

    def nearest(self, word: str) -> Match | None:
        """Return the closest entry within its edit budget, breaking ties lexicographically."""
        state = self._start
        for char in word:
            if char not in state.following:
                state.following[char] = self._state(
                    successor
                    for nfa_state in state.positions
                    for successor in _transitions(nfa_state, char)
                )
            state = state.following[char]
            if not state.positions:
                return None
        return state.match

    def _state(self, nfa_states: Iterable[_NfaState]) -> _DfaState:
        visited, stack = set(), list(nfa_states)
        while stack:
            node, edits, pending_char = nfa_state = stack.pop()
            if edits <= node.budget and nfa_state not in visited:
                visited.add(nfa_state)
                if not pending_char:
                    # Deleting a character from an entry costs one edit and consumes no input.
                    stack += [
                        _NfaState(child, edits + 1) for child in node.children.values()
                    ]
        matches = [
            Match(edits, node.entry)
            for node, edits, pending_char in visited
            if node.entry
            and not pending_char
            and edits <= max_edit_distance(node.entry)
        ]
        closure = frozenset(visited)
        return self._states.setdefault(
            closure, _DfaState(closure, min(matches, default=None))
        )


def _transitions(state: _NfaState, char: str) -> Iterator[_NfaState]:
    """Yield the next states for ``char`` as an insertion, match, substitution or transposition."""
    node, edits, pending_char = state
    if pending_char:
        if char == pending_char:
            yield _NfaState(node, edits)
    elif node.entry and node.entry.endswith(WILDCARD):
        yield state
    else:
        yield _NfaState(node, edits + 1)
        for expected, child in node.children.items():
            yield _NfaState(child, edits + (expected not in (char, WILDCARD)))
            if char in child.children:
                yield _NfaState(child.children[char], edits + 1, owed=expected)
