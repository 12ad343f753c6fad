"""Shuffle equal fingerprints to the same shard using only a few bytes per fingerprint.

Each block of texts sorts its distinct fingerprints, range-partitions them, and emits one packed
row per destination shard. Fingerprints are deduplicated within each block before the shuffle, so
frequent words or passages do not cause shard skew.

Block and shard counts both grow with the corpus, so one row per (block, shard) pair would scale
quadratically. Above ``FAN_OUT`` shards, the shuffle therefore runs in multiple hops: each
intermediate shard merges a wide key range from some blocks and splits it into narrower ranges.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.arrays import find_runs
from forecourt.llm.tasks import Columns, map_partitions

# Maximum rows emitted per block. A lower value reduces packing overhead, but each extra hop
# reshuffles the fingerprints. Two hops at this fan-out cover the shards for about 200 TB of text.
FAN_OUT = 4096
# Spark tracks every map/reduce task pair in a shuffle, so shards share tasks above this limit.
MAX_TASKS = 2**16

_HEADER = struct.Struct("<IB")


@dataclass(frozen=True)
class ShuffleHop:
    """A shuffle stage that partitions keys into ``ranges`` ranges of ``lanes`` shards each."""

    ranges: int
    lanes: int

    @property
    def shards(self) -> int:
        return self.ranges * self.lanes

    def deal(
        self, keys: np.ndarray, sender: int, bits: int = 64
    ) -> Iterator[tuple[int, slice]]:
        """Range-partition sorted ``keys`` into one (shard ID, slice) pair per non-empty shard.

        ``bits`` is the key width. ``sender`` selects the lane, and is either a hash of the source
        block or the ID of the shard forwarding the keys.
        """
        range_ids = (keys >> (bits - 32)) * self.ranges >> 32
        starts, lengths = find_runs(range_ids)
        shard_ids = range_ids[starts] * self.lanes + sender % self.lanes
        return zip(
            shard_ids.tolist(), map(slice, starts.tolist(), (starts + lengths).tolist())
        )


def shard_count(spark: SparkSession, total: int, per_shard: int) -> int:
    """Return the shard count needed to keep each within ``per_shard`` and use every core."""
    return max(spark.sparkContext.defaultParallelism, -(-total // per_shard))


def plan_hops(min_shards: int, fan_out: int = FAN_OUT) -> list[ShuffleHop]:
    """Plan the fewest hops that co-locate equal keys, each splitting at most ``fan_out`` ways.

    All hops have the same shard count, which is at least ``min_shards``.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    num_hops = next(n for n in count(1) if fan_out**n >= min_shards)
    radix = next(n for n in count(1) if n**num_hops >= min_shards)
    return [
        ShuffleHop(radix**hop, radix ** (num_hops - hop))
        for hop in range(1, num_hops + 1)
    ]


def repartition_by_shard(rows: DataFrame, num_shards: int, *sort_by: str) -> DataFrame:
    """Co-locate each ``shard``'s rows in one partition, optionally sorted by ``sort_by``."""
    df = rows.repartitionById(min(num_shards, MAX_TASKS), "shard")
    return (
        df.sortWithinPartitions("shard", *sort_by)
        if sort_by or num_shards > MAX_TASKS
        else df
    )


def map_shards(
    rows: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group rows by ``shard`` and apply ``func`` to one complete shard at a time."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            b.slice(*run)
            for b in batches
            for run in zip(*find_runs(b["shard"].to_numpy()))
        )
        for _, shard_batches in groupby(slices, shard_of):
            yield from func(pa.Table.from_batches(list(shard_batches)))

    return map_partitions(
        repartition_by_shard(rows, num_shards), process_partition, schema
    )


def shard_of(received: pa.Table | pa.RecordBatch) -> int:
    return received["shard"][0].as_py()


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Delta-encode sorted keys for better compression. Decode with ``np.cumsum``."""
    return np.diff(keys, prepend=np.uint64(0))


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer arrays, grouping bytes of equal significance as they tend to be similar."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        values = column.astype("<u8")
        byte_width = -(-int(values.max(initial=0)).bit_length() // 8)
        chunks.append(compressor.compress(_HEADER.pack(len(values), byte_width)))
        for byte_index in range(byte_width):
            chunks.append(
                compressor.compress(values.view(np.uint8)[byte_index::8].copy())
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack`` into unsigned 64-bit integer arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    columns, offset = [], 0
    while offset < len(data):
        num_values, byte_width = _HEADER.unpack_from(data, offset)
        offset += _HEADER.size
        values = np.zeros(num_values, "<u8")
        for byte_index in range(byte_width):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                data, np.uint8, num_values, offset
            )
            offset += num_values
        columns.append(values)
    return columns
