"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. A binary
search for every suffix of every benchmark item gives its longest verbatim match and the positions
of all sufficiently long matches. The documents are never shuffled.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. They are compared
by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import union_all
from forecourt.llm.arrays import (
    RollingHash,
    merge_spans,
    mix64,
    segment_offsets,
    segment_ids,
    ranges,
    find_runs,
)
from forecourt.llm.frames import (
    join_as_struct,
    store,
    total_text_bytes,
    temp_column_name,
    with_struct_fields,
)
from forecourt.llm.suffix_array import SuffixArray
from forecourt.llm.tasks import (
    SPANS_SCHEMA,
    Columns,
    as_bytes,
    to_list_array,
    map_text_blocks,
    to_span_array,
    flatten_span_array,
    text_udf,
)
from forecourt.llm.words import WITHOUT_PUNCTUATION, split_words

SHARD_BYTES = 4 * 2**20
BENCHMARK_BYTES = 4 * 2**20

_CONTAMINATION_SCHEMA = f"struct<hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
)
_MATCHES_SCHEMA = (
    "item_id string, n_matched long, item_start long, doc_id long, doc_start long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row.

    Searches for every n-gram of ``window`` words from ``benchmark`` (``item_id``, ``text``);
    shorter items must match in full. A word is a hit if a match covers it, and a document is
    contaminated if it has hits and they make up at least ``min_percent`` of its words.
    ``hit_spans`` uses word offsets; ``item_ids`` are distinct and sorted lexicographically.

    Items without words match nothing. Items with a null id produce hits but are not listed. Each
    row's result depends only on its text. A benchmark larger than ``benchmark_bytes`` is broadcast
    in parts of about that size, with one pass over the documents per part.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    temp_col = temp_column_name()
    join_key = F.xxhash64("doc_id", "text")
    result = None
    for part in _broadcast_benchmark_parts(benchmark, benchmark_bytes):
        if result is None:
            with_prior_hits = docs.withColumn(
                temp_col, F.lit(None).cast(_CONTAMINATION_SCHEMA)
            )
        else:
            hits = result.filter(F.col("n_hit") > 0)
            hits = hits.select(
                join_key.alias("key"), "hit_spans", "item_ids"
            ).dropDuplicates(["key"])
            with_prior_hits = join_as_struct(docs, join_key, hits, temp_col)
        result = _add_hits(
            with_prior_hits, F.col(temp_col), part, window, shard_bytes
        ).drop(temp_col)
    meets_threshold = F.col("n_hit") * 100 >= F.col("n_words") * min_percent
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = find_contamination(wrapped, benchmark, **options)
    return annotated.filter(~F.col("contaminated")).select("row.*")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Return the longest verbatim match for each item id that shares a word with any document.

    A match is ``n_matched`` words long and starts at word offset ``item_start`` in the item and
    ``doc_start`` in document ``doc_id``. Ties are broken by ascending ``item_start``, ``doc_id``
    (nulls first) and ``doc_start``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def search(part: Broadcast) -> DataFrame:
        matches = map_text_blocks(
            docs,
            lambda b: _find_longest_matches(b, part.value),
            _MATCHES_SCHEMA,
            shard_bytes,
        )
        return store(select_longest(matches))

    def select_longest(matches: DataFrame) -> DataFrame:
        sort_key = F.struct(
            -F.col("n_matched"), "n_matched", "item_start", "doc_id", "doc_start"
        )
        best = matches.groupBy("item_id").agg(F.min(sort_key).alias("best"))
        return best.select("item_id", "best.*").select(matches.columns)

    return select_longest(
        union_all(map(search, _broadcast_benchmark_parts(benchmark, benchmark_bytes)))
    )


class _HashedTexts:
    """Concatenated word hashes for a batch of texts, each terminated by a unique sentinel."""

    def __init__(self, texts: Sequence[bytes], first_closer: int):
        words = split_words(texts, WITHOUT_PUNCTUATION)
        sentinels = mix64(first_closer + np.arange(len(texts)))
        self.counts = words.counts
        self.starts = segment_offsets(self.counts + 1)[:-1]
        self.symbols = np.insert(words.hashes(), words.offsets[1:], sentinels)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        rows = np.searchsorted(self.starts, positions, "right") - 1
        return rows, positions - self.starts[rows]


class _BenchmarkSuffixes:
    """The item index, word offset and length of every suffix of a batch of benchmark items."""

    def __init__(self, items: pa.Table):
        texts = _HashedTexts(as_bytes(items["text"]), first_closer=2**40)
        self.item_ids = items["item_id"].combine_chunks()
        self.words = RollingHash(texts.symbols)
        self.items = segment_ids(texts.counts)
        self.offsets = ranges(0, texts.counts)
        self.starts = texts.starts[self.items] + self.offsets
        self.lengths = texts.counts[self.items] - self.offsets


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Broadcast]:
    items = store(benchmark.select(F.col("item_id").cast("string"), "text").distinct())
    num_parts = max(1, -(-total_text_bytes(items) // part_bytes))
    for part_id in range(num_parts):
        in_part = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part_id
        suffixes = _BenchmarkSuffixes(
            items.filter(in_part & (F.col("text") != "")).toArrow()
        )
        yield benchmark.sparkSession.sparkContext.broadcast(suffixes)


def _add_hits(
    docs: DataFrame, prior_hits: Column, part: Broadcast, window: int, shard_bytes: int
) -> DataFrame:
    def merge_item_ids(hits: Column) -> dict[str, Column]:
        prior_ids = F.coalesce(prior_hits["item_ids"], F.array())
        return {
            "item_ids": F.array_sort(
                F.array_compact(F.array_union(hits["item_ids"], prior_ids))
            )
        }

    search_udf = text_udf(
        docs.sparkSession,
        lambda texts, spans: _compute_hits(texts, spans, part.value, window),
        _HITS_SCHEMA,
        shard_bytes,
    )
    return with_struct_fields(
        docs, search_udf("text", prior_hits["hit_spans"]), merge_item_ids
    )


def _compute_hits(
    texts: list[bytes], prior_spans: pa.Array, suffixes: _BenchmarkSuffixes, window: int
) -> Columns:
    shard = _HashedTexts(texts, first_closer=1)
    index = SuffixArray(shard.symbols)
    ngram_sizes = np.minimum(window, suffixes.offsets + suffixes.lengths)
    is_match = (
        index.longest_matches(suffixes.words, suffixes.starts, suffixes.lengths)
        >= ngram_sizes
    )
    items = suffixes.items[is_match]
    ngram_sizes = ngram_sizes[is_match]
    first_ranks, counts = index.occurrences(
        suffixes.words, suffixes.starts[is_match], ngram_sizes
    )

    # Deduplicate n-grams: identical ones have the same occurrences, so expand those only once.
    _, unique_idx, ngram_ids = np.unique(
        first_ranks * (window + 1) + ngram_sizes, return_index=True, return_inverse=True
    )
    first_ranks = first_ranks[unique_idx]
    counts = counts[unique_idx]
    ngram_sizes = ngram_sizes[unique_idx]
    positions = index.order[ranges(first_ranks, counts)]
    ngram_rows = _distinct_rows(
        window=segment_ids(counts), row=shard.locate(positions)[0]
    )
    pairs = ngram_rows.join(
        _distinct_rows(window=ngram_ids, item=items), "window", use_threads=False
    )
    pairs = _distinct_rows(row=pairs["row"], item=pairs["item"]).sort_by("row")
    items_per_row = np.bincount(pairs["row"].to_numpy(), minlength=len(texts))

    rows, prior_starts, prior_ends = flatten_span_array(prior_spans)
    starts, ends = merge_spans(
        np.concatenate([positions, shard.starts[rows] + prior_starts]),
        np.concatenate(
            [
                positions + np.repeat(ngram_sizes, counts),
                shard.starts[rows] + prior_ends,
            ]
        ),
    )
    rows, word_offsets = shard.locate(starts)
    return (
        shard.counts,
        np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        to_span_array(rows, word_offsets, word_offsets + ends - starts, len(texts)),
        to_list_array(suffixes.item_ids.take(pairs["item"].to_numpy()), items_per_row),
    )


def _find_longest_matches(
    block: pa.Table, suffixes: _BenchmarkSuffixes
) -> Iterator[Columns]:
    block = block.sort_by("doc_id", null_placement="at_start")
    shard = _HashedTexts(as_bytes(block["text"]), first_closer=1)
    index = SuffixArray(shard.symbols)
    match_lengths = index.longest_matches(
        suffixes.words, suffixes.starts, suffixes.lengths
    )
    best = np.lexsort((-match_lengths, suffixes.items))[find_runs(suffixes.items)[0]]
    best = best[match_lengths[best] > 0]
    first_ranks, counts = index.occurrences(
        suffixes.words, suffixes.starts[best], match_lengths[best]
    )
    first_positions = [
        index.order[start : start + n].min() for start, n in zip(first_ranks, counts)
    ]
    rows, word_offsets = shard.locate(np.array(first_positions, np.int64))
    doc_ids = block["doc_id"].combine_chunks().take(rows)
    yield suffixes.item_ids.take(suffixes.items[best]), match_lengths[
        best
    ], suffixes.offsets[best], doc_ids, word_offsets


def _distinct_rows(**columns) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
