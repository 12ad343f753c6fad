"""Test fingerprint routing to shards, including shard counts too large for the test tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import exchange
from forecourt.llm.arrays import mix64
from tests.compare import assert_rows
from tests.conftest import settings


@pytest.mark.parametrize(
    "shards, steps", [(1, 1), (4096, 1), (4097, 2), (10**7, 2), (10**8, 3)]
)
def test_hops_respect_fan_out_limit(shards, steps):
    hops = exchange.plan_hops(shards)
    assert len(hops) == steps and hops[-1].lanes == 1
    assert all(shards <= hop.shards < 1.04 * shards for hop in hops)
    keys, sender = np.sort(mix64(np.arange(500_000))), -12345
    for hop in hops:
        assignments = list(hop.deal(keys, sender))
        assert len(assignments) <= exchange.FAN_OUT and all(
            0 <= shard < hop.shards for shard, _ in assignments
        )
        assert np.array_equal(
            np.concatenate([keys[part] for _, part in assignments]), keys
        )
        sender, keys = assignments[-1][0], keys[assignments[-1][1]]


@pytest.mark.parametrize("fan_out", [4, 8, 64])
def test_equal_keys_are_colocated_without_shard_skew(fan_out):
    hot_keys = mix64(np.arange(500))
    keys_by_sender = {
        block: np.unique([*hot_keys, *mix64(np.arange(1000) + 1000 * (i + 1))])
        for i, block in enumerate(mix64(np.arange(256)).tolist())
    }
    avg_keys_per_shard = 256 * 1500 / 64
    for hop in exchange.plan_hops(64, fan_out):
        received = defaultdict(list)
        for sender, keys in keys_by_sender.items():
            for shard, part in hop.deal(keys, sender):
                received[shard].append(keys[part])
        assert (
            max(sum(map(len, parts)) for parts in received.values())
            < 2 * avg_keys_per_shard
        )
        keys_by_sender = {
            shard: np.unique(np.concatenate(parts)) for shard, parts in received.items()
        }
    assert sum(map(len, keys_by_sender.values())) == 500 + 256 * 1000


def test_shards_sharing_a_task_are_processed_whole_and_separately(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_TASKS", 3)
    df = spark.range(1000).select((F.col("id") % 10).cast("int").alias("shard"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        sizes_df = exchange.map_shards(
            df,
            10,
            lambda shard_rows: [([exchange.shard_of(shard_rows)], [len(shard_rows)])],
            "shard int, n long",
        )
        assert_rows(sizes_df, [(shard, 100) for shard in range(10)])
        assert sizes_df.rdd.getNumPartitions() == 3
