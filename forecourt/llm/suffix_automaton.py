"""A suffix automaton for matching texts against one shard of reference passages."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

NO_MATCH = -1


class SuffixAutomaton:
    """Accepts every substring of the symbols added so far and tracks its first end position."""

    def __init__(self) -> None:
        self.size = 0
        self._last = 0
        self._edges: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._first_end = [NO_MATCH]

    def extend(self, symbols: Iterable[Hashable]) -> None:
        edges = self._edges
        link = self._link
        longest = self._longest
        first_end = self._first_end
        last, size = self._last, self.size
        for symbol in symbols:
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            first_end.append(size)
            size += 1
            longest.append(size)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            next_state = edges[state][symbol]
            if longest[next_state] == longest[state] + 1:
                link[last] = next_state
                continue
            # The state's shorter substrings gained an end position, so split them into a clone.
            clone = len(edges)
            edges.append(edges[next_state].copy())
            link.append(link[next_state])
            first_end.append(first_end[next_state])
            longest.append(longest[state] + 1)
            link[next_state] = link[last] = clone
            while state >= 0 and edges[state][symbol] == next_state:
                edges[state][symbol] = clone
                state = link[state]
        self._last, self.size = last, size

    def first_ends(self, symbols: Iterable[Hashable], length: int) -> list[int]:
        """Compute the matching statistics of a text, capped at ``length``.

        For the window of ``length`` symbols ending at each position, return the end position of
        its first occurrence in the indexed symbols, or ``NO_MATCH`` if the longest match is shorter.
        """
        edges = self._edges
        link = self._link
        longest = self._longest
        first_end = self._first_end
        state, match_length, ends = 0, 0, []
        for symbol in symbols:
            while state and symbol not in edges[state]:
                state = link[state]
                match_length = longest[state]
            state = edges[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            if match_length < length:
                ends.append(NO_MATCH)
                continue
            if longest[link[state]] >= length:
                state = link[state]
            match_length = length
            ends.append(first_end[state])
        return ends
