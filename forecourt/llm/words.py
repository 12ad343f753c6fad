"""Vectorized tokenization and word hashing for blocks of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.arrays import GOLDEN_GAMMA, mix64, segment_offsets, ranges

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a table that translates ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = make_translation_table(WHITE_SPACE, lower=False)
LOWER_CASE = make_translation_table(WHITE_SPACE, lower=True)
# Only letters, digits and non-ASCII bytes count as word characters.
WITHOUT_PUNCTUATION = make_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, stored as byte ranges into ``data``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def take(self, indices: np.ndarray | slice) -> list[bytes]:
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in bounds]


def join_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the texts as one space-padded buffer, with their start offsets and an end offset."""
    return (
        b" ".join([b"", *texts, b" " * 8]),
        segment_offsets([len(text) + 1 for text in texts]) + 1,
    )


def split_words(texts: Sequence[bytes], table: bytes) -> Words:
    """Translate the texts with ``table`` (see ``make_translation_table``) and split on spaces."""
    data, text_starts = join_texts(texts)
    data = data.translate(table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return Words(data, boundaries[::2] + 1, boundaries[1::2] + 1, text_starts)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. ``data`` must end with eight bytes of padding."""
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_windows[start] & _LEADING_BYTE_MASKS[np.minimum(end - start, 8)]
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, ends)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_ranges] - 1) // 8
    chunk_indices = ranges(1, extra_chunks)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_ranges], extra_chunks) + 8 * chunk_indices,
        np.repeat(ends[long_ranges], extra_chunks),
    )
    tail_hashes = mix64(tail_hashes + chunk_indices.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, segment_offsets(extra_chunks)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)
