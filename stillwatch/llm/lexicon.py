"""Fuzzy lexicon lookup that tolerates misspellings."""

from collections.abc import Iterable

STEM_WILDCARD = "*"

_MAX_STATES = 100_000


class _TrieNode(dict):
    """A trie node that maps characters to children and stores any word or stem ending here."""

    word: str | None = None
    stem: str | None = None

    __hash__, __eq__ = object.__hash__, object.__eq__


# A trie node and the pending character needed to complete a transposition ("" if none).
_TriePosition = tuple[_TrieNode, str]


class _AutomatonState(dict):
    """A product automaton state that caches its transitions by input character."""

    def __init__(self, edits: dict[_TriePosition, int]):
        super().__init__()
        self.edits = edits
        reached = [
            (node, n) for (node, pending_char), n in edits.items() if not pending_char
        ]
        self.words = tuple(
            (node.word, n) for node, n in reached if node.word is not None
        )
        self.stems = tuple((node.stem, 0) for node, n in reached if node.stem and not n)


class FuzzyLexicon:
    """A combined Levenshtein automaton for all terms, intersected with the terms' trie.

    A state holds the trie nodes within ``max_edits`` of the input read so far. An edit is an
    insertion, deletion, substitution or adjacent transposition. States are built lazily and cached,
    so after warm-up a lookup costs one transition per character, and most words are rejected after
    a few. A term ending in ``*`` is a stem: it matches any word with that exact prefix.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1):
        self._root = _TrieNode()
        self._max_edits = max_edits
        for term in terms:
            node = self._root
            for character in term.removesuffix(STEM_WILDCARD):
                node = node.setdefault(character, _TrieNode())
            if term.endswith(STEM_WILDCARD):
                node.stem = term
            else:
                node.word = term
        self._forget_states()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return every term that matches ``word``, paired with its edit distance."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state, stems = self._start, ()
        for character in word:
            if character not in state:
                state[character] = self._step(state, character)
            state = state[character]
            if not state.edits:
                break
            stems += state.stems
        return stems + state.words

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, "", 0)])

    def _step(self, state: _AutomatonState, character: str) -> _AutomatonState:
        positions = []
        for (node, pending_char), edits in state.edits.items():
            if pending_char:
                positions += [(node, "", edits)] * (pending_char == character)
                continue
            if character in node:
                positions.append((node[character], "", edits))
            if edits < self._max_edits:
                positions.append((node, "", edits + 1))
                for skipped_char, child in node.items():
                    positions.append((child, "", edits + 1))
                    if character in child:
                        positions.append((child[character], skipped_char, edits + 1))
        return self._state(positions)

    def _state(self, positions: list[tuple[_TrieNode, str, int]]) -> _AutomatonState:
        """Return the state for ``positions`` and all positions reachable from them by deletions."""
        min_edits: dict[_TriePosition, int] = {}
        while positions:
            node, pending_char, edits = positions.pop()
            if edits < min_edits.get((node, pending_char), self._max_edits + 1):
                min_edits[node, pending_char] = edits
                if edits < self._max_edits and not pending_char:
                    positions += [(child, "", edits + 1) for child in node.values()]
        return self._states.setdefault(
            frozenset(min_edits.items()), _AutomatonState(min_edits)
        )
