"""Exact token counts without tokenizing most of the text or shuffling pre-tokens.

Each text is split into pre-tokens at whitespace that no token crosses, so its token count is the
sum of their counts. Frequent pre-tokens are looked up in a broadcast hash table. The rest go
through a per-worker cache, and only cache misses are tokenized.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm.arrays import HashTable, factorize, segment_offsets
from forecourt.llm.frames import with_struct_fields
from forecourt.llm.tasks import Columns, as_bytes, map_partitions, text_udf
from forecourt.llm.words import (
    PRESERVE_CASE,
    Words,
    hash_ranges,
    join_texts,
    split_words,
)

# Longer pre-tokens rarely repeat, so they are excluded from the lookup table and the caches.
MAX_CACHED_PRETOKEN_LENGTH = 64
CACHE_ENTRIES = 300_000

_LOOKUP_TABLE_TASKS = 6
_ENCODE_BATCH_SIZE = 4096
# A splitting strategy must reproduce the tokenizer's own counts on these texts.
_PROBE_TEXTS = (
    "The quick brown fox doesn't jump over 12 345 lazy dogs, of the kind in New York.",
    "  Two  spaces,\ta tab\n\nand lines \r\n    end ",
    "Élan über señor \u00a0 \u2003x \u2581 y \u0301z 日本 語",
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a Hugging Face tokenizers ``.json`` or SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read a local tokenizer file. ``directory`` defaults to ``TOKENIZER_DIR``."""
        path = Path(
            os.environ["TOKENIZER_DIR"] if directory is None else directory, name
        )
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file.")
        return cls(path.suffix, path.read_bytes())


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, table: HashTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the tokenizer's count for the whole text without adding special tokens.

    Each count depends only on the row's text; null and empty texts count as 0. ``table`` must come
    from ``build_token_count_table`` with the same vocabulary, and is built from ``docs`` if
    omitted. It affects only speed. Tokenizers whose tokens cross word boundaries are rejected.
    """
    table = build_token_count_table(docs, vocabulary) if table is None else table
    broadcast_args = docs.sparkSession.sparkContext.broadcast((vocabulary, table))
    count_udf = text_udf(
        docs.sparkSession,
        lambda texts: _count(texts, *broadcast_args.value),
        "n_tokens long",
    )
    return with_struct_fields(docs, count_udf("text"))


def build_token_count_table(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sample_documents: int = 40_000,
    max_entries: int = 1_000_000,
) -> HashTable:
    """Return token counts for up to ``max_entries`` repeated pre-tokens in a sample of ``docs``."""
    # Fail fast on the driver, rather than in a task, if the tokenizer is unsupported.
    _get_encoder(vocabulary)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fraction = min(1.0, sample_documents / max(docs.count(), 1))
    sample = (
        docs.select("text").sample(fraction, seed=0).repartition(_LOOKUP_TABLE_TASKS)
    )
    entries = map_partitions(
        sample,
        lambda batches: _measure_frequent_pretokens(
            batches, broadcast_vocab.value, max_entries // _LOOKUP_TABLE_TASKS
        ),
        "key long, length short",
    ).toArrow()
    keys, first_indices = np.unique(
        entries["key"].to_numpy().view(np.uint64), return_index=True
    )
    return HashTable(keys, entries["length"].to_numpy()[first_indices])


class _Encoder:
    """A per-worker tokenizer with its splitting strategy and a cache of recent token counts."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.suffix == ".json":
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = partial(
                tokenizer.encode_batch_fast, add_special_tokens=False
            )
        else:
            processor = SentencePieceProcessor(model_proto=vocabulary.content)
            self._encode = partial(processor.encode, num_threads=1)
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}
        self.cut = self._choose_cut()

    def measure(self, pieces: Sequence[bytes]) -> list[int]:
        lengths = []
        for start in range(0, len(pieces), _ENCODE_BATCH_SIZE):
            texts = [
                p.decode(errors="replace")
                for p in pieces[start : start + _ENCODE_BATCH_SIZE]
            ]
            lengths += map(len, self._encode(texts))
        return lengths

    def measure_cached(self, pieces: Sequence[bytes]) -> list[int]:
        """Like ``measure``, but cached. A full cache evicts entries unused since it last filled."""
        if len(self._recent) > CACHE_ENTRIES:
            self._recent, self._older = {}, self._recent
        recent, older = self._recent, self._older
        lengths = {piece: recent.get(piece) or older.get(piece) for piece in pieces}
        cache_misses = [piece for piece, length in lengths.items() if length is None]
        lengths.update(zip(cache_misses, self.measure(cache_misses)))
        recent.update(
            entry
            for entry in lengths.items()
            if len(entry[0]) <= MAX_CACHED_PRETOKEN_LENGTH
        )
        return [lengths[piece] for piece in pieces]

    def _choose_cut(self) -> Callable[[Sequence[bytes]], Words]:
        probes = [probe.encode() for probe in _PROBE_TEXTS]
        for splitter in (
            partial(split_words, table=PRESERVE_CASE),
            partial(_split_on_single_spaces, keep_space=True),
            partial(_split_on_single_spaces, keep_space=False),
        ):
            pretokens = splitter(probes)
            lengths = self.measure(pretokens.take(slice(None)))
            if _sum_per_text(pretokens, lengths).tolist() == self.measure(probes):
                return splitter
        raise ValueError(
            "This tokenizer's tokens run across words, so they cannot be looked up."
        )


@lru_cache(maxsize=2)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)


def _count(texts: list[bytes], vocabulary: Vocabulary, table: HashTable) -> Columns:
    encoder = _get_encoder(vocabulary)
    pretokens = encoder.cut(texts)
    hashes = pretokens.hashes()
    lengths = table.get(hashes).astype(np.int64)
    misses = np.flatnonzero(lengths == HashTable.MISSING)
    unique_hashes, codes = factorize(hashes[misses])
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = misses
    lengths[misses] = np.array(encoder.measure_cached(pretokens.take(unique_indices)))[
        codes
    ]
    return [_sum_per_text(pretokens, lengths)]


def _measure_frequent_pretokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, limit: int
) -> Iterator[Columns]:
    encoder, counts = _get_encoder(vocabulary), Counter()
    for batch in batches:
        for text in as_bytes(batch["text"]):
            pretokens = encoder.cut([text])
            counts.update(
                pretokens.take(
                    pretokens.ends - pretokens.starts <= MAX_CACHED_PRETOKEN_LENGTH
                )
            )
            if len(counts) > 6 * limit:
                counts = Counter(dict(counts.most_common(2 * limit)))
    frequent = [pretoken for pretoken, count in counts.most_common(limit) if count > 1]
    data, starts = join_texts(frequent)
    yield hash_ranges(data, starts[:-1], starts[1:] - 1).view(
        np.int64
    ), encoder.measure(frequent)


def _sum_per_text(pieces: Words, lengths) -> np.ndarray:
    return np.diff(segment_offsets(lengths)[pieces.offsets])


def _split_on_single_spaces(texts: Sequence[bytes], keep_space: bool) -> Words:
    """Split only on spaces with no adjacent whitespace, for tokenizers that encode whitespace.

    ``keep_space`` attaches the space to the next word. Disable it for tokenizers that prepend a
    space to every text.
    """
    data, text_starts = join_texts(texts)
    values = np.frombuffer(data, np.uint8)
    is_space = values == ord(" ")
    is_space[text_starts - 1] = is_space[text_starts[-1] :] = False
    splits = np.flatnonzero(is_space)
    before = values[splits - 1]
    after = values[splits + 1]
    # In UTF-8, non-ASCII whitespace and SentencePiece's space marker (U+2581) start with one of
    # these four bytes. The marker ends with 0x81.
    is_safe_split = (before != 0x81) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))
    splits = splits[is_safe_split & (before > ord(" ")) & (after > ord(" "))]
    starts = np.sort(
        np.concatenate([text_starts[:-1], splits if keep_space else splits + 1])
    )
    return Words(
        data,
        starts,
        np.sort(np.concatenate([text_starts[1:] - 1, splits])),
        text_starts,
    )
