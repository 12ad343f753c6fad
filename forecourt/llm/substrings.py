"""Substring deduplication across a corpus, using suffix automata over reference shards.

Matching every document against every shard's automaton would be quadratic in the corpus size.
Instead, window fingerprints first produce candidates: spans that may be duplicates, paired with
their possible source passages. Only those passages are indexed, and each span is matched only
against the shards that hold its sources. The automata compare the actual words to determine what
is removed.

The passages with the most candidates form one size-bounded shard whose automaton is broadcast, so
a passage shared by many documents does not cause skew. The other shards' automata are built inside
tasks, and their candidate spans are shuffled to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    RollingHash,
    merge_spans,
    mix64,
    segment_ids,
    ranges,
    find_runs,
)
from forecourt.llm.exchange import (
    FAN_OUT,
    ShuffleHop,
    delta_encode,
    map_shards,
    pack,
    plan_hops,
    repartition_by_shard,
    shard_count,
    shard_of,
    unpack,
)
from forecourt.llm.frames import (
    join_as_struct,
    deduplicate_by_id,
    store,
    total_text_bytes,
    temp_column_name,
    with_struct_fields,
)
from forecourt.llm.suffix_automaton import NO_MATCH, SuffixAutomaton
from forecourt.llm.tasks import (
    BLOCK_BYTES,
    SPANS_SCHEMA,
    Columns,
    as_bytes,
    map_partitions,
    map_text_blocks,
    to_span_array,
    flatten_span_array,
    text_udf,
)
from forecourt.llm.words import PRESERVE_CASE, split_words
from forecourt.sources.tables import create_literal_df

# Candidates are aggregated per page of this many windows, which bounds passage and span lengths.
WINDOWS_PER_PAGE = 1024

_BROADCAST_SHARD = -1
_FINGERPRINT_SHARD_BYTES = 12 * 2**20
_PASSAGE_KEY = ["origin", "origin_page"]
_FINGERPRINTS_SCHEMA = "shard int, windows binary, leads binary"
_CANDIDATES_SCHEMA = (
    "doc_id long, first int, last int, origin long, origin_first int, origin_last int"
)
_EXCERPTS_SCHEMA = "shard int, is_suspect boolean, doc_id long, start int, words binary"
_REPEATS_SCHEMA = "doc_id long, start int, end int"
_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
)


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    shard_words: int = 200_000,
    block_bytes: int = 6 * 2**20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_words`` words that also starts earlier.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a
    smaller id, or at a lower offset in the same document, always based on the input. The remaining
    text keeps its spacing; null text stays null, and text with every word removed becomes empty.
    Adds ``n_words``, ``n_removed`` and ``removed_spans``, all measured in input words.

    Rows with a null id cannot be ordered: they are left unchanged and do not affect other rows.
    Rows that share an id are deduplicated, keeping the greatest text. Each automaton holds about
    ``shard_words`` words, and the broadcast one at most that many. That setting, ``block_bytes``
    and ``fan_out`` (see ``exchange``) affect only the execution plan, not the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    docs = deduplicate_by_id(docs, "doc_id", "text")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    candidates = _find_candidates(texts, min_words, block_bytes, fan_out)
    excerpt_ranges, num_shards = _route_excerpts(candidates, min_words, shard_words)
    joined = join_as_struct(texts, F.col("doc_id"), excerpt_ranges, "wanted", "inner")
    joined = joined.select("doc_id", "text", "wanted.excerpts")
    excerpts = store(
        map_text_blocks(joined, _extract_excerpts, _EXCERPTS_SCHEMA, BLOCK_BYTES)
    )

    repeats = _match_excerpts(excerpts, num_shards, min_words)
    spans = repeats.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    spans_col = temp_column_name()
    cleaned = text_udf(docs.sparkSession, _remove_spans, _RESULT_SCHEMA)(
        "text", F.col(spans_col)["spans"]
    )
    return with_struct_fields(
        join_as_struct(docs, F.col("doc_id"), spans, spans_col),
        cleaned,
        lambda result: {"text": F.coalesce(result["text"], "text")},
    ).drop(spans_col)


class _Windows(NamedTuple):
    """Sliding word windows, as parallel arrays of fingerprint, document id and start offset."""

    keys: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray


class _Excerpt(NamedTuple):
    """A reference passage or candidate span, beginning at word offset ``start`` of a document."""

    shard: int
    is_suspect: bool
    doc_id: int
    start: int
    words: bytes


class _ReferenceIndex:
    """A suffix automaton over passages in corpus order, so the first match is the earliest."""

    def __init__(self, passages: Iterable[_Excerpt]):
        self._automaton, locations = SuffixAutomaton(), []
        for index, passage in enumerate(passages):
            locations.append((self._automaton.size, passage.doc_id, passage.start))
            self._automaton.extend([*passage.words.split(), index])
        self._offsets, self._doc_ids, self._starts = (
            np.array(locations, np.int64).reshape(-1, 3).T
        )

    def repeats(
        self, candidates: Iterable[_Excerpt], min_words: int
    ) -> Iterator[tuple]:
        """Yield each candidate's maximal spans whose windows have an earlier match in the index."""
        for candidate in candidates:
            match_ends = np.array(
                self._automaton.first_ends(candidate.words.split(), min_words)
            )
            ends = np.flatnonzero(match_ends != NO_MATCH)
            match_ends, ends = match_ends[ends], ends + candidate.start
            passage_indices = np.searchsorted(self._offsets, match_ends, "right") - 1
            origin_ids = self._doc_ids[passage_indices]
            origin_ends = (
                self._starts[passage_indices]
                + match_ends
                - self._offsets[passage_indices]
            )
            earlier_in_doc = (origin_ids == candidate.doc_id) & (origin_ends < ends)
            ends = ends[(origin_ids < candidate.doc_id) | earlier_in_doc] + 1
            starts, ends = merge_spans(ends - min_words, ends)
            yield from (
                (candidate.doc_id, *span)
                for span in zip(starts.tolist(), ends.tolist())
            )


def _find_candidates(
    texts: DataFrame, min_words: int, block_bytes: int, fan_out: int
) -> DataFrame:
    """Return the candidate duplicate window range and its source range for each pair of pages."""
    min_shards = shard_count(
        texts.sparkSession, total_text_bytes(texts), _FINGERPRINT_SHARD_BYTES
    )
    hops = plan_hops(min_shards, fan_out)
    num_shards = hops[0].shards
    fingerprint = partial(_fingerprint_block, min_words=min_words, hop=hops[0])
    rows = map_text_blocks(texts, fingerprint, _FINGERPRINTS_SCHEMA, block_bytes)
    for hop in hops[1:]:
        rows = map_shards(
            rows, num_shards, partial(_relay_windows, hop=hop), _FINGERPRINTS_SCHEMA
        )
    for hop in hops:
        rows = map_shards(
            rows, num_shards, partial(_relay_candidates, hop=hop), _FINGERPRINTS_SCHEMA
        )
    candidates = map_shards(
        rows,
        num_shards,
        lambda received: [_merge_candidates(*_unpack_candidates(received))],
        _CANDIDATES_SCHEMA,
    )
    return store(
        candidates.withColumns(
            {"page": _page_index("first"), "origin_page": _page_index("origin_first")}
        )
    )


def _page_index(window_col: str) -> Column:
    return F.floor(F.col(window_col) / WINDOWS_PER_PAGE)


def _fingerprint_block(
    block: pa.Table, min_words: int, hop: ShuffleHop
) -> Iterator[Columns]:
    words = split_words(as_bytes(block["text"]), PRESERVE_CASE)
    counts = np.maximum(words.counts - min_words + 1, 0)
    rows = segment_ids(counts)
    starts = ranges(0, counts)
    keys = RollingHash(words.hashes()).of(words.offsets[rows] + starts, min_words)
    windows = _Windows(keys, block["doc_id"].to_numpy()[rows], starts)
    yield _emit_earliest_windows(windows, (), hop, sender=int(keys.sum()))


def _relay_windows(received: pa.Table, hop: ShuffleHop) -> Iterator[Columns]:
    windows = _unpack_windows(received)
    yield _emit_earliest_windows(
        windows, _unpack_candidates(received), hop, shard_of(received)
    )


def _emit_earliest_windows(
    windows: _Windows, prior_candidates: Iterable, hop: ShuffleHop, sender: int
) -> Columns:
    """Emit the earliest window per key, plus the duplicates merged with ``prior_candidates``."""
    earliest, candidates = _deduplicate_windows(*windows)
    keys, doc_ids, starts = (column[earliest] for column in windows)
    output_rows = [
        (shard, pack(delta_encode(keys[part]), doc_ids[part], starts[part]), None)
        for shard, part in hop.deal(keys, sender)
    ]
    output_rows.append(
        (
            sender % hop.shards,
            None,
            pack(*_merge_candidates(candidates, *prior_candidates)),
        )
    )
    return list(zip(*output_rows))


def _relay_candidates(received: pa.Table, hop: ShuffleHop) -> Iterator[Columns]:
    """Repartition candidates by document, since a duplicate page's windows span many shards."""
    candidates = _merge_candidates(
        _deduplicate_windows(*_unpack_windows(received))[1],
        *_unpack_candidates(received),
    )
    candidates = candidates[:, np.argsort(mix64(candidates[0]))]
    partitions = hop.deal(mix64(candidates[0]), shard_of(received))
    if output_rows := [
        (shard, None, pack(*candidates[:, part])) for shard, part in partitions
    ]:
        yield list(zip(*output_rows))


def _unpack_windows(received: pa.Table) -> _Windows:
    parts = [unpack(windows.as_py()) for windows in received["windows"].drop_null()]
    parts = parts or [[np.empty(0, np.uint64)] * len(_Windows._fields)]
    return _Windows(
        np.concatenate([np.cumsum(part.pop(0)) for part in parts]),
        np.concatenate([part.pop(0) for part in parts]).view(np.int64),
        np.concatenate([part.pop(0) for part in parts]).astype(np.int32),
    )


def _unpack_candidates(received: pa.Table) -> Iterator[np.ndarray]:
    return (
        np.stack(unpack(p.as_py())).view(np.int64)
        for p in received["leads"].drop_null()
    )


def _deduplicate_windows(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return each key's earliest window index, in key order, and candidates for its duplicates."""
    order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    duplicate_starts = run_starts[run_lengths > 1]
    counts = run_lengths[run_lengths > 1]
    positions = ranges(duplicate_starts, counts)
    tied = order[positions]
    order[positions] = tied[
        np.lexsort((starts[tied], doc_ids[tied], segment_ids(counts)))
    ]
    duplicates = order[ranges(duplicate_starts + 1, counts - 1)]
    origins = np.repeat(order[duplicate_starts], counts - 1)
    window_ranges = (
        (doc_ids[indices], starts[indices], starts[indices])
        for indices in (duplicates, origins)
    )
    return order[run_starts], _merge_candidates(np.concatenate(list(window_ranges)))


def _merge_candidates(*candidates: np.ndarray) -> np.ndarray:
    """Merge candidates by page pair. Each input has one row per ``_CANDIDATES_SCHEMA`` column."""
    candidates = np.hstack(candidates)
    pages = np.stack(
        [
            candidates[0],
            candidates[1] // WINDOWS_PER_PAGE,
            candidates[3],
            candidates[4] // WINDOWS_PER_PAGE,
        ]
    )
    order = np.lexsort(pages)
    group_starts, _ = find_runs(*pages[:, order])
    reducers = (np.minimum, np.minimum, np.maximum) * 2
    return np.stack(
        [
            reducer.reduceat(values[order], group_starts)
            for reducer, values in zip(reducers, candidates)
        ]
    )


def _route_excerpts(
    candidates: DataFrame, min_words: int, shard_words: int
) -> tuple[DataFrame, int]:
    """Return each document's ``excerpts`` ranges with their shards, and the number of shards."""
    passages = store(
        candidates.groupBy(_PASSAGE_KEY).agg(
            F.min("origin_first").alias("start"),
            (F.max("origin_last") + min_words).alias("end"),
            F.count("*").alias("uses"),
        )
    )
    length = F.col("end") - F.col("start")
    most_used = passages.orderBy(F.desc("uses"), *_PASSAGE_KEY).limit(
        shard_words // min_words
    )
    hot_passages, remaining_words = [], shard_words
    for origin, page, num_words in most_used.select(*_PASSAGE_KEY, length).collect():
        if (remaining_words := remaining_words - num_words) >= 0:
            hot_passages.append((origin, page, _BROADCAST_SHARD))
    hot_passages = create_literal_df(
        candidates.sparkSession,
        hot_passages,
        "origin long, origin_page long, shard int",
    )
    total_words = passages.agg(F.zeroifnull(F.sum(length))).first()[0]
    num_shards = shard_count(candidates.sparkSession, total_words, shard_words)

    def with_shard(df: DataFrame) -> DataFrame:
        hash_shard = F.pmod(F.xxhash64(*_PASSAGE_KEY), F.lit(num_shards)).cast("int")
        df = df.join(F.broadcast(hot_passages), _PASSAGE_KEY, "left")
        return df.withColumn("shard", F.coalesce("shard", hash_shard))

    candidate_spans = (
        with_shard(candidates)
        .groupBy("doc_id", "page", "shard")
        .agg(F.min("first").alias("start"), (F.max("last") + min_words).alias("end"))
        .select("doc_id", "shard", F.lit(True).alias("is_suspect"), "start", "end")
    )
    references = with_shard(passages).select(
        "origin", "shard", F.lit(False), "start", "end"
    )
    excerpts = F.collect_list(F.struct("shard", "is_suspect", "start", "end")).alias(
        "excerpts"
    )
    return candidate_spans.union(references).groupBy("doc_id").agg(excerpts), num_shards


def _extract_excerpts(block: pa.Table) -> Iterator[Columns]:
    words = split_words(as_bytes(block["text"]), PRESERVE_CASE)
    excerpt_lists = block["excerpts"].combine_chunks()
    rows = segment_ids(excerpt_lists.value_lengths().to_numpy())
    shards, is_candidate, starts, ends = excerpt_lists.flatten().flatten()
    word_offsets = words.offsets[rows]
    byte_ranges = zip(
        words.starts[word_offsets + starts.to_numpy()].tolist(),
        words.ends[word_offsets + ends.to_numpy() - 1].tolist(),
    )
    doc_ids = block["doc_id"].to_numpy()[rows]
    yield shards, is_candidate, doc_ids, starts, [
        words.data[start:end] for start, end in byte_ranges
    ]


def _match_excerpts(excerpts: DataFrame, num_shards: int, min_words: int) -> DataFrame:
    """Match each candidate span against its shard's automaton."""
    is_broadcast = F.col("shard") == _BROADCAST_SHARD
    is_candidate = F.col("is_suspect")
    passages = _iter_excerpts(
        excerpts.filter(is_broadcast & ~is_candidate).toArrow().to_batches()
    )
    broadcast_index = excerpts.sparkSession.sparkContext.broadcast(
        _ReferenceIndex(sorted(passages))
    )

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _to_column_batches(
            broadcast_index.value.repeats(_iter_excerpts(batches), min_words)
        )

    def match_shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reference_index = None
        for (_, is_candidate_group), group in groupby(
            _iter_excerpts(batches), lambda excerpt: excerpt[:2]
        ):
            if is_candidate_group:
                yield from _to_column_batches(reference_index.repeats(group, min_words))
            reference_index = None if is_candidate_group else _ReferenceIndex(group)

    shuffled = repartition_by_shard(
        excerpts.filter(~is_broadcast), num_shards, "is_suspect", "doc_id", "start"
    )
    broadcast_matches = map_partitions(
        excerpts.filter(is_broadcast & is_candidate), match_broadcast, _REPEATS_SCHEMA
    )
    return broadcast_matches.union(
        map_partitions(shuffled, match_shuffled, _REPEATS_SCHEMA)
    )


def _iter_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[_Excerpt]:
    for batch in batches:
        yield from map(_Excerpt, *(column.to_pylist() for column in batch.columns))


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    return (list(zip(*block)) for block in batched(rows, 10_000))


def _remove_spans(texts: list[bytes], spans: pa.Array) -> Columns:
    """Remove word spans from each text. Unchanged texts are returned as null to save transfer."""
    words = split_words(texts, PRESERVE_CASE)
    rows, starts, ends = flatten_span_array(spans)
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = words.offsets + np.arange(len(texts) + 1)
    starts, ends = merge_spans(
        padded_offsets[rows] + starts, padded_offsets[rows] + ends
    )
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    byte_starts = words.starts[starts - rows] - words.text_starts[rows]
    byte_ends = words.ends[ends - rows - 1] - words.text_starts[rows]

    rewritten: list[bytes | None] = [None] * len(texts)
    for first, count in zip(*find_runs(rows)):
        text, span_slice = texts[rows[first]], slice(first, first + count)
        gaps = zip(byte_ends[span_slice], [*byte_starts[span_slice][1:], len(text)])
        fragments = [text[start:end].lstrip() for start, end in gaps]
        cleaned = b"".join([text[: byte_starts[first]], *fragments])
        rewritten[rows[first]] = cleaned if fragments[-1] else cleaned.rstrip()
    return (
        pa.array(rewritten, pa.binary()).view(pa.string()),
        words.counts,
        np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        to_span_array(
            rows, starts - padded_offsets[rows], ends - padded_offsets[rows], len(texts)
        ),
    )
