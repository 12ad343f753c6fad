"""A suffix array over one shard of texts, with vectorized search for many patterns."""

from __future__ import annotations

import numpy as np

from forecourt.llm.arrays import RollingHash, find_runs


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling: each round doubles the compared length and re-sorts only tied suffixes.
    """
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while tied.size:
        key_order = np.argsort(keys)
        order[positions] = tied = tied[key_order]
        starts, lengths = find_runs(keys[key_order])
        rank[tied] = np.repeat(positions[starts], lengths)
        still_tied = np.repeat(lengths > 1, lengths)
        positions = positions[still_tied]
        tied = tied[still_tied]
        keys = rank[tied] * size + rank[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return order


class SuffixArray:
    """A suffix array queried with slices of another sequence, given by ``starts`` and ``lengths``.

    Both sequences must end in a unique sentinel symbol that is not part of any pattern.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = sort_suffixes(symbols)
        self._text = RollingHash(symbols)

    def longest_matches(
        self, patterns: RollingHash, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each pattern's longest prefix that occurs in the shard."""
        positions = self._bisect(patterns, starts, lengths, after_equal=False)
        neighbours = np.maximum(positions - 1, 0), np.minimum(
            positions, len(self.order) - 1
        )
        lcp_lengths = [
            self._shared(patterns, starts, lengths, self.order[idx])
            for idx in neighbours
        ]
        return np.maximum(*lcp_lengths)

    def occurrences(
        self, patterns: RollingHash, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``order`` of each pattern's first full match, and its match count."""
        first = self._bisect(patterns, starts, lengths, after_equal=False)
        return first, self._bisect(patterns, starts, lengths, after_equal=True) - first

    def _bisect(
        self,
        patterns: RollingHash,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_equal: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            start = starts[active]
            length = lengths[active]
            suffix = self.order[middle]
            lcp_lengths = self._shared(patterns, start, length, suffix)
            is_smaller = (
                self._text.symbols[suffix + lcp_lengths]
                < patterns.symbols[start + lcp_lengths]
            )
            go_right = np.where(lcp_lengths == length, after_equal, is_smaller)
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
        return low

    def _shared(
        self,
        patterns: RollingHash,
        starts: np.ndarray,
        lengths: np.ndarray,
        suffixes: np.ndarray,
    ) -> np.ndarray:
        """Return longest common prefix lengths. Exponential search keeps long matches cheap."""
        low = np.zeros(len(starts), np.int64)
        high = np.minimum(lengths, len(self.order) - 1 - suffixes)
        active = np.flatnonzero(
            patterns.symbols[starts] == self._text.symbols[suffixes]
        )
        while (active := active[low[active] < high[active]]).size:
            probe = np.minimum(
                2 * low[active] + 2, (low[active] + high[active] + 1) // 2
            )
            is_match = patterns.of(starts[active], probe) == self._text.of(
                suffixes[active], probe
            )
            low[active[is_match]], high[active[~is_match]] = (
                probe[is_match],
                probe[~is_match] - 1,
            )
        return low
