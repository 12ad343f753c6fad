"""Vectorized NumPy utilities for processing a batch of rows within a task."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

UINT64_MAX = np.iinfo(np.uint64).max

# Elements in more right-side sets than the threshold are counted by blocked matrix multiplication.
_RARE_ELEMENT_THRESHOLD = 8
_MATMUL_BLOCK_COLUMNS = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def segment_offsets(counts) -> np.ndarray:
    """Return the start offsets of segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = segment_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    size = len(columns[0])
    is_run_start = np.zeros(size, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=size)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    order = np.argsort(values)
    sorted_values = values[order]
    starts, lengths = find_runs(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    return sorted_values[starts], codes


def deduplicate_segments(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment. Return the flattened values and new segment sizes."""
    values = values.copy()
    segment_indices = segment_ids(counts)
    for segment in np.split(values, segment_offsets(counts)[1:-1]):
        segment.sort()
    starts, _ = find_runs(values, segment_indices)
    return values[starts], np.bincount(segment_indices[starts], minlength=len(counts))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return (
        starts[np.concatenate([[True], gaps])],
        max_ends[np.concatenate([gaps, [True]])],
    )


def intersection_sizes(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets, given as flat arrays."""
    shape = len(left_sizes), len(right_sizes)
    order = np.argsort(right)
    right = right[order]
    right_ids = segment_ids(right_sizes)[order]
    left_ids = segment_ids(left_sizes)
    match_starts = np.searchsorted(right, left)
    match_counts = np.searchsorted(right, left, "right") - match_starts

    is_rare = match_counts <= _RARE_ELEMENT_THRESHOLD
    matched_ids = right_ids[ranges(match_starts[is_rare], match_counts[is_rare])]
    flat_indices = (
        np.repeat(left_ids[is_rare], match_counts[is_rare]) * shape[1] + matched_ids
    )
    counts = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)
    if is_rare.all():
        return counts

    frequent_starts, columns = factorize(match_starts[~is_rare])
    match_counts = (
        np.searchsorted(right, right[frequent_starts], "right") - frequent_starts
    )
    coords = (left_ids[~is_rare], columns), (
        right_ids[ranges(frequent_starts, match_counts)],
        segment_ids(match_counts),
    )
    for block_start in range(0, len(frequent_starts), _MATMUL_BLOCK_COLUMNS):
        width = min(_MATMUL_BLOCK_COLUMNS, len(frequent_starts) - block_start)
        indicators = [np.zeros((height, width), np.float32) for height in shape]
        for indicator, (rows, columns) in zip(indicators, coords):
            in_block = (columns >= block_start) & (columns < block_start + width)
            indicator[rows[in_block], columns[in_block] - block_start] = 1
        counts += (indicators[0] @ indicators[1].T).astype(np.int64)
    return counts


class HashTable:
    """An immutable map from distinct, uniformly distributed 64-bit keys to integers.

    Lookups use vectorized linear probing. Keys are stored in sorted order, at or shortly after the
    home slot given by their high bits, so a probe stops at the first key that is not smaller.
    """

    MISSING = -1

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(1, (3 * len(keys) // 2).bit_length())
        self._shift = 64 - bits
        order = np.argsort(keys)
        ranks = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys[order]) - ranks) + ranks
        size = max(2**bits, slots.max(initial=0) + 2)
        self._keys = np.full(size, UINT64_MAX, np.uint64)
        self._values = np.full(size, self.MISSING, values.dtype)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._home(keys)
        pending = np.flatnonzero(self._keys[slots] < keys)
        while pending.size:
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < keys[pending]]
        return np.where(self._keys[slots] == keys, self._values[slots], self.MISSING)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)


class RollingHash:
    """A polynomial rolling hash over hashed symbols, with O(1) 64-bit fingerprints of any span."""

    _INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), GOLDEN_GAMMA)),
            out=self._sums[1:],
        )
        self._rescale = np.cumprod(np.full(len(symbols), self._INVERSE))

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._rescale[starts]
        )
