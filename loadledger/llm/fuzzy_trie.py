"""Fuzzy matching of words against a lexicon by Levenshtein distance.

A word's Levenshtein automaton has one state per combination of characters consumed and edits used.
It is intersected with the lexicon's trie: after each character, the state is a set of trie nodes,
each with its minimum edit distance. That set depends only on the prefix consumed so far, so states
and transitions are built lazily and cached for all words with the same prefix. Once cached, a word
costs one dictionary lookup per character, regardless of lexicon size.
"""

from collections.abc import Iterable
from typing import NamedTuple

_MAX_STATES = 150_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms get less to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Match(NamedTuple):
    """A matched term and its edit distance (insertions, deletions and substitutions)."""

    edits: int
    term: str


class _State(NamedTuple):
    """An automaton state: trie nodes, their edit distances and cached transitions by character."""

    nodes: tuple[int, ...]
    edits: bytes
    match: Match | None
    after: dict[str, "_State"]


class FuzzyTrie:
    """A trie of lexicon terms, searchable within each term's :func:`max_edit_distance`."""

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any term in each node's subtree, used to prune the search.
        self._budget = [0]
        self._term_at: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        self._forget_states()

    def nearest(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, if any, breaking ties alphabetically."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.after.get(char) or self._advance(state, char)
            if not state.nodes:
                return None
        return state.match

    def _insert(self, term: str) -> None:
        path = [0]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        for node in path:
            self._budget[node] = max(self._budget[node], max_edit_distance(term))
        self._term_at[path[-1]] = term

    def _forget_states(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state([(0, 0)])

    def _advance(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on ``char``, as a match, substitution or insertion."""
        frontier = []
        for node, edits in zip(state.nodes, state.edits, strict=True):
            children = self._children[node]
            if edits < self._budget[node]:
                frontier += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
            if char in children:
                frontier.append((children[char], edits))
        state.after[char] = self._state(frontier)
        return state.after[char]

    def _state(self, frontier: list[tuple[int, int]]) -> _State:
        """Get or create the state for these ``(node, edits)`` pairs, expanded with deletions."""
        edits_by_node, max_edits = {}, self._budget
        while frontier:
            node, edits = frontier.pop()
            if edits < edits_by_node.get(node, max_edits[node] + 1):
                edits_by_node[node] = edits
                if edits < max_edits[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        nodes = tuple(sorted(edits_by_node))
        key = nodes, bytes(map(edits_by_node.get, nodes))
        if key not in self._states:
            candidates = (
                Match(edits_by_node[n], self._term_at[n])
                for n in nodes
                if n in self._term_at
            )
            match = min(
                (m for m in candidates if m.edits <= max_edit_distance(m.term)),
                default=None,
            )
            self._states[key] = _State(*key, match, {})
        return self._states[key]
