"""Merge-on-read Parquet tables that accept incremental batches without a full rewrite.

A table consists of a base and later batches, each in its own directory and merged at read time.
As batches accumulate, the small ones are compacted together. The base is rewritten only when the
batches exceed it in total size, which keeps the rewrite cost proportional to the incoming data.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from forecourt.operators.joins import KeyBloomFilter, fits_broadcast, anti_join_keys
from forecourt.operators.ordering import top_k_per_group
from forecourt.sources import files
from forecourt.sources.versions import MissingInput, VersionedFolder

DELETED = "_deleted"
# Number of table snapshots to retain (all if unset). The writer deletes version directories that
# no retained snapshot references, but only those it has written itself since it started.
KEEP_VERSIONS_SETTING = "spark.forecourt.keepVersions"

_ROWS = "rows"
_SEQUENCE = "_sequence"


class AppendTable:
    """An append-only table."""

    # Batch count that triggers compaction, either of the batches alone or into the base.
    max_batches = 32

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self._recent_parts: deque = deque(
            maxlen=int(spark.conf.get(KEEP_VERSIONS_SETTING, "0"))
        )

    def exists(self) -> bool:
        return self.folder.latest() is not None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._read(lambda df: df)

    def read_around(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Read a superset of the rows whose join key appears in the materialized ``lookup_df``.

        Keys mostly increase over time, so a range filter enables Parquet data skipping. If the
        keys fit in a broadcast, a semi join drops all other rows without shuffling the table.
        Otherwise a Bloom filter drops nearly all of them.
        """
        keys_df = lookup_df.select(key)
        in_range = F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
        if not fits_broadcast(keys_df):
            bloom_filter = KeyBloomFilter.of(keys_df)
            return self._read(lambda df: bloom_filter.possible(df.filter(in_range)))
        return self._read(
            lambda df: df.filter(in_range).join(F.broadcast(keys_df), key, "left_semi")
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._publish({"batch_id": batch_id, "schema": df.schema.jsonValue()}, [], df)

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Add a batch. Replaying the last committed ``batch_id`` is a no-op."""
        latest = self.folder.latest()
        if latest is None:
            self.replace(df, batch_id)
            return
        if batch_id is not None and batch_id == latest.notes["batch_id"]:
            return
        sequence = F.lit(int(latest.version.removeprefix("v"))).cast("bigint")
        metadata = {**latest.notes, "batch_id": batch_id}
        parts = self._publish(
            metadata, metadata["parts"], df.withColumn(_SEQUENCE, sequence)
        )
        base_size, *sizes = (size for _, size in parts)
        if len(sizes) < self.max_batches:
            return
        if sum(sizes) > base_size:
            self.fold()
            return
        # Skip compacting an older batch while it is larger than all later batches combined.
        candidates = (i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :]))
        cutoff = 1 + next(candidates, max(len(sizes) - 2, 0))
        self._publish(
            metadata,
            parts[:cutoff],
            self._merge(self._read_batches(metadata, parts[cutoff:])),
        )

    def fold(self) -> None:
        """Compact the whole table into a single plain Parquet directory."""
        self.replace(self.read(), self.folder.latest().notes["batch_id"])

    def _read(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        latest = self.folder.latest()
        if latest is None:
            raise MissingInput(f"No table has been stored in {self.folder.root} yet.")
        schema = StructType.fromJson(latest.notes["schema"])
        (base_version, _), *batches = latest.notes["parts"]
        base_df = self.spark.read.schema(schema).parquet(self._path(base_version))
        filtered_df = filter_rows(base_df).select(*schema.names)
        if not batches:
            return filtered_df
        return self._combine(
            filtered_df, filter_rows(self._read_batches(latest.notes, batches))
        )

    def _read_batches(self, metadata: Mapping, parts: Sequence) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        batch_schema = schema.add(DELETED, BooleanType()).add(_SEQUENCE, LongType())
        return self.spark.read.schema(batch_schema).parquet(
            *(self._path(part) for part, _ in parts)
        )

    def _path(self, version: str) -> str:
        return f"{self.folder.root}/{version}/{_ROWS}"

    def _publish(self, metadata: Mapping, parts: Sequence, df: DataFrame) -> list:
        """Commit a snapshot made up of ``parts``, as (version, size) pairs, followed by ``df``."""
        with self.folder.publish(**metadata) as output:
            output.write_parquet(_ROWS, df)
            new_part = output.version, files.size(self.spark, output.locate(_ROWS))
            parts = output.notes["parts"] = [*parts, new_part]
        if self._recent_parts.maxlen:
            self._recent_parts.append(parts)
            self.folder.discard_own(
                but={part for snapshot in self._recent_parts for part, _ in snapshot}
            )
        return parts

    def _merge(self, batches_df: DataFrame) -> DataFrame:
        """Merge consecutive batches into a single equivalent batch."""
        return batches_df.hint("rebalance")

    def _combine(self, base_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        return base_df.unionByName(batches_df.select(*base_df.columns))


class KeyedTable(AppendTable):
    """A table that upserts each batch on a non-null key.

    Keys must be unique within a batch. A row with ``_deleted`` set to true deletes that key.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        super().__init__(spark, root)
        self.keys = list(keys)

    def _merge(self, batches_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            batches_df, self.keys, [F.desc(_SEQUENCE)], 1, "_age"
        ).drop("_age")

    def _combine(self, base_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        latest_df = self._merge(batches_df)
        unchanged_df = anti_join_keys(base_df, batches_df.select(*self.keys)).select(
            *base_df.columns
        )
        return super()._combine(
            unchanged_df, latest_df.filter(~F.col(DELETED).eqNullSafe(True))
        )


class AggregateTable(AppendTable):
    """A table that merges partial aggregates, such as sums and minimums, from each batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Mapping[str, Callable[[str], Column]],
    ):
        super().__init__(spark, root)
        self.merge = merge

    def _merge(self, batches_df: DataFrame) -> DataFrame:
        keys = [
            name
            for name in batches_df.columns
            if name not in (*self.merge, DELETED, _SEQUENCE)
        ]
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in self.merge.items())
        return batches_df.groupBy(*keys).agg(*agg_exprs)

    def _combine(self, base_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        return self._merge(super()._combine(base_df, batches_df)).select(
            *base_df.columns
        )
