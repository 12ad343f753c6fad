"""Text scoring with an n-gram language model, represented as a weighted backoff automaton.

The model keeps every n-gram of every training text, so it does not fit on one machine. Instead,
each block of texts sends its distinct n-grams and their training counts to the shards that own
them and receives the corpus-wide counts. It then builds only the part of the automaton that its
texts can reach and scores them in a single pass.

Given a history h seen c(h) times, the probability of token w is

    (c(hw) + m * P(w | h without its first token)) / (c(h) + m),  m = smoothing * c(h) ** 0.75

Each observed n-gram has an arc, and a failure arc of weight m / (c(h) + m) covers all others. The
exponent models vocabulary growth with text size (Heaps' law). Each state's probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    HashTable,
    mix64,
    factorize,
    segment_offsets,
    ranges,
)
from forecourt.llm.backoff import ROOT_STATE, BackoffAutomaton, arc_keys
from forecourt.llm.exchange import (
    FAN_OUT,
    ShuffleHop,
    delta_encode,
    pack,
    plan_hops,
    shard_count,
    unpack,
)
from forecourt.llm.frames import store
from forecourt.llm.tasks import (
    Columns,
    as_bytes,
    to_list_array,
    map_groups,
    map_partitions,
    map_text_blocks,
)
from forecourt.llm.totals import REQUESTS_SCHEMA, aggregate_counts, build_requests
from forecourt.llm.words import LOWER_CASE, split_words

# Additive smoothing pseudocount for every token, plus one extra token representing all unseen ones.
UNSEEN_COUNT = 0.5
GROWTH_EXPONENT = 0.75

_BEGIN, _END = mix64(np.array([1, 2]))
_BLOCKS_SCHEMA = "doc_ids array<long>, content binary, tokens long, train_tokens long"
_SCORES_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, base_score double, score double"


def score_likelihood(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: float = 8.0,
    block_bytes: int = 5 * 2**20,
    shard_tokens: int = 2_000_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train an n-gram model on the rows where ``is_training`` is true and score every row.

    Texts are split on whitespace, with A-Z lowercased and an end token appended; a null or empty
    text has only the end token. The result has one row per row of ``docs``, including null and
    duplicate ids, and duplicate rows count once per occurrence in training. Output columns:

    - ``doc_id``, ``is_training``, and ``train_tokens``, the total number of training tokens;
    - ``n_tokens``, and ``n_known``, the number of those tokens seen in training;
    - ``score``, the log10 probability of the text, and ``base_score``, its unigram equivalent.

    Words are identified by 64-bit hashes. Higher-order n-grams use enough bits, up to 64, to keep
    each count's collision probability below one in a million. The last three parameters affect
    only the execution plan, not the results; see ``exchange`` for ``fan_out``.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive.")
    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    flagged_docs = docs.select(F.col("doc_id").cast("bigint"), "text", training_flag)
    blocks = map_text_blocks(flagged_docs, _encode_block, _BLOCKS_SCHEMA, block_bytes)
    # Hashing a single long is collision-free and spreads blocks evenly over a shuffle hop's lanes.
    blocks = store(
        blocks.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
    )
    sum_exprs = (F.zeroifnull(F.sum(name)) for name in ("tokens", "train_tokens"))
    total_tokens, train_tokens = blocks.agg(*sum_exprs).first()

    hops = plan_hops(
        shard_count(docs.sparkSession, total_tokens, shard_tokens), fan_out
    )
    bits = (64, *[min(64, max(48, total_tokens.bit_length() + 20))] * (order - 1))
    request_fn = partial(_request_counts, bits=bits, hop=hops[0])
    requests = map_partitions(
        blocks.select("block", "content"), request_fn, REQUESTS_SCHEMA
    )
    responses, distinct_counts = aggregate_counts(
        requests, hops, dict(enumerate(bits, start=1))
    )
    # The begin symbol is counted as a unigram but is not part of the vocabulary.
    vocab_size = max(distinct_counts.get(1, 0) - 1, 0)

    texts = blocks.select("block", F.lit(0).alias("n"), "content", "doc_ids")
    responses = responses.withColumnsRenamed({"sender": "block", "kind": "n"})
    texts_and_counts = texts.unionByName(responses, allowMissingColumns=True)
    mass = train_tokens + UNSEEN_COUNT * (vocab_size + 1)
    score_fn = partial(_score_block, bits=bits, mass=mass, smoothing=smoothing)
    scores = map_groups(texts_and_counts, ["block"], score_fn, _SCORES_SCHEMA)
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))


@dataclass(frozen=True)
class _Ngrams:
    """A block's distinct n-grams of one order.

    ``ending_at`` holds the index of the n-gram that ends at each position, or -1 if none does.
    """

    keys: np.ndarray
    ending_at: np.ndarray

    def some_ends(self) -> np.ndarray:
        """Return the end position of one occurrence of each n-gram."""
        ends = np.empty(len(self.keys) + 1, np.int32)
        ends[self.ending_at] = np.arange(len(self.ending_at))
        return ends[:-1]


class _TokenBlock:
    """Texts concatenated into one symbol array, each delimited by begin and end symbols."""

    def __init__(self, content: bytes):
        vocab_deltas, symbols, lengths, is_training = unpack(content)
        self.vocabulary = np.cumsum(vocab_deltas)
        self.symbols = symbols.astype(np.int32)
        self.lengths = lengths.view(np.int64)
        self.is_training = is_training.astype(bool)

    def ngrams(self, bits: Sequence[int]) -> Iterator[_Ngrams]:
        """Yield the n-grams within each text, unigrams first, with key widths given by ``bits``."""
        yield _Ngrams(self.vocabulary, self.symbols)
        positions = ranges(0, self.lengths)
        hashes = self.vocabulary[self.symbols]
        rolling_hashes = hashes
        for history_len, key_bits in enumerate(bits[1:], start=1):
            rolling_hashes = mix64(np.roll(rolling_hashes, 1) * GOLDEN_GAMMA + hashes)
            within_text = positions >= history_len
            ending_at = np.full(len(hashes), -1, np.int32)
            keys, ending_at[within_text] = factorize(
                rolling_hashes[within_text] >> (64 - key_bits)
            )
            yield _Ngrams(keys, ending_at)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-symbol values by text, first zeroing the begin symbols' values in place."""
        starts = segment_offsets(self.lengths)[:-1]
        values[starts] = 0
        return np.add.reduceat(values, starts)


def _encode_block(rows: pa.Table) -> Iterator[Columns]:
    words = split_words(as_bytes(rows["text"]), LOWER_CASE)
    word_counts = words.counts
    is_training = rows["is_training"].to_numpy()
    offsets = segment_offsets(word_counts + 2)
    hashes = np.full(offsets[-1], _END)
    hashes[offsets[:-1]] = _BEGIN
    hashes[ranges(offsets[:-1] + 1, word_counts)] = words.hashes()
    vocabulary, symbols = factorize(hashes)
    doc_ids = to_list_array(rows["doc_id"].combine_chunks(), [len(rows)])
    content = pack(delta_encode(vocabulary), symbols, word_counts + 2, is_training)
    yield doc_ids, [content], [(word_counts + 1).sum()], [
        (word_counts + 1)[is_training].sum()
    ]


def _request_counts(
    batches: Iterator[pa.RecordBatch], bits: Sequence[int], hop: ShuffleHop
) -> Iterator[Columns]:
    for batch in batches:
        for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
            block, requests = _TokenBlock(content.as_py()), []
            is_train = np.repeat(block.is_training, block.lengths)
            for n, ngrams in enumerate(block.ngrams(bits), start=1):
                counts = np.bincount(
                    ngrams.ending_at[is_train] + 1, None, len(ngrams.keys) + 1
                )[1:]
                requests += build_requests(
                    ngrams.keys, counts, block_id, n, bits[n - 1], hop
                )
            yield list(zip(*requests))


def _score_block(
    rows: pa.Table, bits: Sequence[int], mass: float, smoothing: float
) -> Columns:
    rows = rows.sort_by([("n", "ascending"), ("shard", "ascending")])
    block = _TokenBlock(rows["content"][0].as_py())
    count_chunks = [[np.empty(0)] for _ in bits]
    for n, content in zip(rows["n"].to_pylist()[1:], rows["content"][1:].to_pylist()):
        count_chunks[n - 1] += unpack(content)
    counts_by_order = [np.concatenate(count_chunks.pop(0)) for _ in bits]
    unigram_probs = (counts_by_order[0] + UNSEEN_COUNT) / mass
    automaton = _build_automaton(block, bits, counts_by_order, unigram_probs, smoothing)
    return (
        rows["doc_ids"][0].values,
        block.is_training,
        block.lengths - 1,
        block.per_text((counts_by_order[0] > 0).astype(np.int64)[block.symbols]),
        block.per_text(np.log10(unigram_probs)[block.symbols]),
        block.per_text(automaton.traverse(block.symbols)),
    )


def _build_automaton(
    block: _TokenBlock,
    bits: Sequence[int],
    counts_by_order: Sequence[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: float,
) -> BackoffAutomaton:
    """Build the backoff automaton for a block.

    Each n-gram seen in training gets an arc, plus a state if it is below the maximum order.
    """
    arcs = []
    failures = [(np.array([ROOT_STATE], np.int32), np.zeros(1))]
    prev_ngrams = states = prev_probs = None
    for n, (ngrams, counts) in enumerate(
        zip(block.ngrams(bits), counts_by_order), start=1
    ):
        if n == 1:
            seen = np.flatnonzero(counts)
            arc_ngrams = np.arange(len(counts))
            probs = unigram_probs
            keys = arc_keys(np.array([ROOT_STATE]), arc_ngrams)
            backoff_states = np.full(len(seen), ROOT_STATE, np.int32)
        else:
            ends = ngrams.some_ends()
            history = prev_ngrams.ending_at[ends - 1]
            arc_ngrams = seen = np.flatnonzero(
                (counts > 0) & (states[history] != ROOT_STATE)
            )
            ends, history = ends[seen], history[seen]
            suffix = prev_ngrams.ending_at[ends]
            history_counts = counts_by_order[n - 2][history]
            keys = arc_keys(states[history], block.symbols[ends])
            backoff_states = states[suffix]
            prior_mass = smoothing * history_counts**GROWTH_EXPONENT
            probs = (counts[seen] + prior_mass * prev_probs[suffix]) / (
                history_counts + prior_mass
            )

        prev_ngrams = ngrams
        prev_probs = np.zeros(len(counts))
        prev_probs[arc_ngrams] = probs
        states = np.full(len(counts), ROOT_STATE, np.int32)
        if n < len(bits):
            states[seen] = sum(len(targets) for targets, _ in failures) + np.arange(
                len(seen)
            )
            prior_mass = smoothing * counts[seen] ** GROWTH_EXPONENT
            failures.append(
                (backoff_states, np.log10(prior_mass / (counts[seen] + prior_mass)))
            )
        else:
            states[seen] = backoff_states
        arcs.append((keys, states[arc_ngrams], np.log10(probs)))

    keys, targets, weights = map(np.concatenate, zip(*arcs))
    arcs.clear()
    arc_table = HashTable(keys, np.arange(len(keys), dtype=np.int32))
    return BackoffAutomaton(
        len(bits) - 1, arc_table, targets, weights, *map(np.concatenate, zip(*failures))
    )
