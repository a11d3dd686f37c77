"""A generalised suffix automaton: the minimal automaton matching all substrings of a set of texts.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis", JACM 1987.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0
_NO_STATE = -1


class SuffixAutomaton:
    """A substring index in which each state represents substrings with the same end positions.

    There are at most two states per token. ``longest[state]`` is the length of the state's longest
    substring, and ``link[state]`` is its suffix link: the state of the longest suffix that also
    ends at another position.
    """

    def __init__(self, texts: Iterable[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [_NO_STATE]
        self.longest = [0]
        for text in texts:
            state = ROOT
            for token in text:
                state = self._extend(state, token)

    def matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Stream ``tokens``, tracking the longest indexed substring that ends at each position.

        Yields ``(end, length, state)`` for matches of at least ``min_length`` tokens, which must be
        positive. Runs in time linear in the number of tokens, regardless of the automaton's size.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        known_tokens = transitions[ROOT]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in known_tokens:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length += 1
            if length >= min_length:
                yield end, length, state

    def shortest_first(self) -> list[int]:
        """Return the non-root states in topological order, each after its suffix link target."""
        return sorted(range(1, len(self.link)), key=self.longest.__getitem__)

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state != _NO_STATE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state != _NO_STATE:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``token``."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != _NO_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1
