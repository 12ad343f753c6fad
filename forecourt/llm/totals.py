"""Aggregate counts by key across a corpus and return the totals to every sender of each key.

A request holds sorted keys of one ``kind`` with their counts. Its reply has the same ``shard``,
``sender`` and ``kind`` and holds only the totals, in request order, so keys are not shuffled back.
A relay between two hops merges its requests and stores a receipt for each, recording the indices
of that request's keys among the merged keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import factorize, segment_offsets
from forecourt.llm.exchange import (
    ShuffleHop,
    delta_encode,
    map_shards,
    pack,
    shard_of,
    unpack,
)
from forecourt.llm.frames import store
from forecourt.llm.tasks import Columns

REQUESTS_SCHEMA = "shard int, sender long, kind int, content binary"


class Totals(NamedTuple):
    """The materialized ``replies`` and, in ``counted``, the number of nonzero totals per kind."""

    replies: DataFrame
    counted: Mapping[int, int]


def build_requests(
    keys: np.ndarray,
    counts: np.ndarray,
    sender: int,
    kind: int,
    bits: int,
    hop: ShuffleHop,
) -> Iterator[tuple]:
    """Yield ``REQUESTS_SCHEMA`` rows for distinct, sorted ``keys`` that are ``bits`` bits wide."""
    for shard, part in hop.deal(keys, sender, bits):
        yield shard, sender, kind, pack(delta_encode(keys[part]), counts[part])


def aggregate_counts(
    requests: DataFrame, hops: Sequence[ShuffleHop], bits: Mapping[int, int]
) -> Totals:
    """Compute totals for requests built for ``hops[0]``. ``bits`` gives each kind's key width."""
    num_shards = hops[0].shards
    if len(hops) == 1:
        replies = store(
            map_shards(
                requests,
                num_shards,
                _answer_requests,
                f"{REQUESTS_SCHEMA}, counted long",
            )
        )
        nonzero_counts = dict(replies.groupBy("kind").sum("counted").collect())
        return Totals(replies.drop("counted"), nonzero_counts)

    forward = partial(_forward_requests, hop=hops[1], bits=bits)
    relayed = store(
        map_shards(
            requests, num_shards, forward, f"{REQUESTS_SCHEMA}, is_receipt boolean"
        )
    )
    downstream = aggregate_counts(
        relayed.filter(~F.col("is_receipt")).drop("is_receipt"), hops[1:], bits
    )
    downstream_replies = downstream.replies.select(
        F.col("sender").cast("int"), "shard", "kind", "content", F.lit(False)
    )
    rows = relayed.filter("is_receipt").union(downstream_replies)
    return Totals(
        store(map_shards(rows, num_shards, _relay_replies, REQUESTS_SCHEMA)),
        downstream.counted,
    )


def _answer_requests(received: pa.Table) -> Iterator[Columns]:
    for _, requests in _group_by_kind(received):
        _, totals, key_indices = _merge(requests)
        nonzero_counts = np.zeros(len(requests), np.int64)
        nonzero_counts[0] = np.count_nonzero(totals)
        yield *_routing_columns(requests), [
            pack(totals[part]) for part in key_indices
        ], nonzero_counts


def _forward_requests(
    received: pa.Table, hop: ShuffleHop, bits: Mapping[int, int]
) -> Iterator[Columns]:
    for kind, requests in _group_by_kind(received):
        keys, totals, key_indices = _merge(requests)
        receipts = [pack(delta_encode(part.astype(np.uint64))) for part in key_indices]
        yield *_routing_columns(requests), receipts, [True] * len(receipts)
        forwarded = list(
            build_requests(keys, totals, shard_of(received), kind, bits[kind], hop)
        )
        yield *zip(*forwarded), [False] * len(forwarded)


def _relay_replies(received: pa.Table) -> Iterator[Columns]:
    # Shards are range-partitioned by key, so sorting by sender also puts the totals in key order.
    for _, rows in _group_by_kind(received.sort_by("sender")):
        is_receipt = rows["is_receipt"].to_numpy()
        receipts, downstream_replies = rows.filter(is_receipt), rows.filter(~is_receipt)
        totals = np.concatenate(
            [part for (part,) in _unpack_contents(downstream_replies)]
        )
        replies = [
            pack(totals[np.cumsum(index_deltas)])
            for (index_deltas,) in _unpack_contents(receipts)
        ]
        yield *_routing_columns(receipts), replies


def _merge(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their totals, and each request's indices into those keys."""
    keys, counts = zip(*_unpack_contents(requests))
    boundaries = segment_offsets([len(part) for part in keys])[1:-1]
    keys, codes = factorize(np.concatenate([np.cumsum(part) for part in keys]))
    totals = np.zeros(len(keys), np.uint64)
    np.add.at(totals, codes, np.concatenate(counts))
    return keys, totals, np.split(codes, boundaries)


def _group_by_kind(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    kinds = rows["kind"].to_numpy()
    return ((kind, rows.filter(kinds == kind)) for kind in np.unique(kinds).tolist())


def _unpack_contents(rows: pa.Table) -> Iterator[list[np.ndarray]]:
    return (unpack(content.as_py()) for content in rows["content"])


def _routing_columns(rows: pa.Table) -> Iterator[pa.Array]:
    return (rows[name].combine_chunks() for name in ("shard", "sender", "kind"))
