"""A generalised suffix automaton over one or more sequences (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """An automaton that recognises exactly the substrings of the added sequences.

    Each state represents the substrings with the same end positions, and ``ROOT`` is the initial
    state. ``moves`` holds each state's transitions, ``lengths`` the length of its longest
    substring, and ``links`` its suffix link: the state of the longest suffix that also ends at
    other positions.
    """

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links: list[int | None] = [None]
        self.lengths = [0]

    def add(self, symbols: Iterable[int]) -> None:
        """Add a sequence. Substrings never cross sequence boundaries."""
        last = ROOT
        for symbol in symbols:
            last = self._extend(last, symbol)

    def suffixes(self, state: int | None) -> Iterator[int]:
        """Yield the states on the suffix link path from ``state`` to the root, inclusive."""
        while state is not None:
            yield state
            state = self.links[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def _new_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._successor(last, symbol)
        new_state = self._new_state(self.lengths[last] + 1, ROOT, {})
        for state in self.suffixes(last):
            if symbol in self.moves[state]:
                self.links[new_state] = self._successor(state, symbol)
                break
            self.moves[state][symbol] = new_state
        return new_state

    def _successor(self, source: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``symbol``.

        The transition's target is cloned if it also represents longer substrings.
        """
        target = self.moves[source][symbol]
        length = self.lengths[source] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(length, self.links[target], dict(self.moves[target]))
        for state in self.suffixes(source):
            if self.moves[state].get(symbol) != target:
                break
            self.moves[state][symbol] = clone
        self.links[target] = clone
        return clone
