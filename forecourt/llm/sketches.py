"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    UINT64_MAX,
    RollingHash,
    deduplicate_segments,
    mix64,
    segment_ids,
    ranges,
)
from forecourt.llm.words import LOWER_CASE, split_words

# When few elements remain, rounds are batched to compute about this many hashes at once.
_HASH_BATCH_SIZE = 2**15
_ROUND_SHIFT = 48


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = split_words(texts, LOWER_CASE)
    lengths = np.minimum(words.counts, width)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    shingles = RollingHash(words.hashes()).of(starts, np.repeat(lengths, counts))
    return deduplicate_segments(shingles, counts)


def fast_sketch(elements: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """Return ``bins`` values per set. The fraction of matching bins estimates Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the earliest round that hits it. A set is complete once all its bins are filled, which takes a
    single round for large sets. The first ``bins`` rounds assign bins at random; each later round
    fills one bin in turn, so no bin stays empty. The fraction of matching bins satisfies the same
    Chernoff bounds as independent MinHashes.
    """
    sketches = np.full((len(sizes), bins), UINT64_MAX, np.uint64)
    set_ids, start_round = segment_ids(sizes), 0
    while elements.size:
        end_round = min(
            2 * bins, start_round + max(1, _HASH_BATCH_SIZE // elements.size)
        )
        rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
        hashes = mix64(elements + (rounds + 1) * GOLDEN_GAMMA)
        bin_ids = np.where(
            rounds < bins, (hashes & 0xFFFFFFFF) * bins >> 32, rounds % bins
        )
        values = rounds << _ROUND_SHIFT | hashes >> (64 - _ROUND_SHIFT)
        flat_indices = set_ids * bins + bin_ids.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        incomplete = (sketches == UINT64_MAX).any(axis=1)[set_ids]
        elements = elements[incomplete]
        set_ids = set_ids[incomplete]
        start_round = end_round
    return sketches


def choose_rows_per_band(threshold: float, bands: int, miss_rate: float) -> int:
    """Return the largest LSH band size with at most ``miss_rate`` misses at ``threshold``."""
    valid_sizes = [
        rows for rows in range(1, 17) if (1 - threshold**rows) ** bands <= miss_rate
    ]
    if not valid_sizes:
        raise ValueError(f"A threshold of {threshold} needs more than {bands} bands.")
    return valid_sizes[-1]


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each sketch, salting by position so different bands get different keys."""
    salted = mix64(
        sketches + np.arange(1, sketches.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(len(sketches), bands, -1).sum(axis=2)
