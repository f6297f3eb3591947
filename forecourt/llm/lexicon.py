"""Fuzzy matching of misspelled words against a lexicon.

Terms are stored in a trie, which is intersected with a Levenshtein automaton (Schulz and Mihov,
2002). Each state is the set of trie nodes reachable from the input so far, with their minimum edit
distances. States are built lazily and cached; after that each character costs one dictionary
lookup, regardless of lexicon size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# The state cache is reset once it exceeds this many transitions.
_MAX_TRANSITIONS = 200_000


class Term(NamedTuple):
    """A whole word, or a stem that matches as a prefix."""

    text: str
    is_stem: bool = False

    @property
    def allowed_edits(self) -> int:
        """Maximum edit distance, which is lower for short terms to limit false positives."""
        return 0 if len(self.text) < 5 else 1 if len(self.text) < 9 else 2


class Match(NamedTuple):
    edits: int
    term: int


@dataclass
class _TrieNode:
    children: dict[str, int] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    allowed_edits: int = 0


@dataclass
class _State:
    reached: dict[int, int]
    stem: Match | None
    match: Match | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    def __init__(self, terms: Sequence[Term]):
        self.terms = list(terms)
        self._nodes = [_TrieNode()]
        for term_idx, term in enumerate(self.terms):
            path = [self._nodes[0]]
            for char in term.text:
                if char not in path[-1].children:
                    path[-1].children[char] = len(self._nodes)
                    self._nodes.append(_TrieNode())
                path.append(self._nodes[path[-1].children[char]])
            path[-1].terms.append(term_idx)
            for node in path:
                node.allowed_edits = max(node.allowed_edits, term.allowed_edits)
        self._restart()

    def __reduce__(self) -> tuple:
        return type(self), (self.terms,)

    def _restart(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._transitions = 0
        self._start = self._state([(0, 0)], None)

    def _state(
        self, pending: list[tuple[int, int]], stem_match: Match | None
    ) -> _State:
        """Return the state for these (node, edits) pairs and all nodes reachable by deletions."""
        edits_by_node: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < edits_by_node.get(node, self._nodes[node].allowed_edits + 1):
                edits_by_node[node] = edits
                pending += [
                    (child, edits + 1) for child in self._nodes[node].children.values()
                ]
        matches = [stem_match] if stem_match else []
        for node, edits in edits_by_node.items():
            term_indices = self._nodes[node].terms
            matches += [
                Match(edits, i)
                for i in term_indices
                if edits <= self.terms[i].allowed_edits
            ]
        stem_match = min(
            (match for match in matches if self.terms[match.term].is_stem), default=None
        )
        state = _State(edits_by_node, stem_match, min(matches, default=None))
        return self._states.setdefault(
            (frozenset(edits_by_node.items()), stem_match), state
        )

    def _move(self, state: _State, char: str) -> _State:
        insertions = [(node, edits + 1) for node, edits in state.reached.items()]
        matches_or_substitutions = [
            (child, edits + (expected != char))
            for node, edits in state.reached.items()
            for expected, child in self._nodes[node].children.items()
        ]
        self._transitions += 1
        state.moves[char] = self._state(
            insertions + matches_or_substitutions, state.stem
        )
        return state.moves[char]

    def match(self, word: str) -> Match | None:
        """Return the closest match within its term's edit limit. Ties go to the earliest term."""
        if self._transitions > _MAX_TRANSITIONS:
            self._restart()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                break
        return state.match
