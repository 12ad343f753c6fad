"""Joins that broadcast only after a size check and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.columns import all_of, any_of, fingerprint
from forecourt.runtime import materialize

# Spark session config keys and their defaults.
BROADCAST_BYTES_SETTING = "spark.forecourt.maxBroadcastBytes"
GROUP_ROWS_SETTING = "spark.forecourt.maxGroupRowsPerTask"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 32 * 2**20, GROUP_ROWS_SETTING: 250_000}

# Salt at most this many of the largest groups. Any other group has under 1/100,000 of the rows.
_MAX_SALTED_GROUPS = 100_000

_NESTED_TYPES = ("array", "map", "struct")

# Each key sets one bit in each word of its block. This load factor keeps false positives rare.
_WORDS = [f"_word{index}" for index in range(4)]
_KEYS_PER_BLOCK = 16


def _get_int_setting(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. Triggers a scan, so materialize it first."""
    varlen_cols = [
        F.col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    varlen_cols += [
        F.to_json(name) for name, dtype in df.dtypes if dtype.startswith(_NESTED_TYPES)
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(col)) for col in varlen_cols), fixed_bytes
    )
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return total_bytes <= _get_int_setting(df, BROADCAST_BYTES_SETTING)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over join keys, stored as a DataFrame that is broadcastable at any key count.

    It avoids shuffling rows that have no match. Once the filter reaches the broadcast limit,
    additional keys raise the false positive rate, so always follow it with an exact join.
    """

    keys: StructType
    size: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> KeyBloomFilter:
        """Build a null-safe filter from ``keys``. Triggers a scan, so materialize it first."""
        max_blocks = _get_int_setting(keys, BROADCAST_BYTES_SETTING) // (
            8 * (len(_WORDS) + 2)
        )
        num_blocks = max(1, min(max_blocks, keys.count() // _KEYS_PER_BLOCK))
        words = (
            F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()
        )
        hashed = _with_bloom_block(keys, keys.schema, num_blocks)
        return cls(
            keys.schema, num_blocks, materialize(hashed.groupBy("_block").agg(*words))
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._select(df, True)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key (the complement of ``possible``)."""
        return self._select(df, False)

    def _select(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        hashed = _with_bloom_block(df, self.keys, self.size)
        might_match = all_of(
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bloom_bit_masks().items()
        )
        joined = hashed.join(F.broadcast(self.blocks), "_block", "left")
        return joined.filter(any_of([might_match]) == keep_matches).select(*df.columns)


def _with_bloom_block(df: DataFrame, keys: StructType, num_blocks: int) -> DataFrame:
    # Cast to the key types first, because equal numbers of different types hash differently.
    hashed = df.withColumn(
        "_hash", F.xxhash64(*(F.col(k.name).try_cast(k.dataType) for k in keys))
    )
    return hashed.withColumn(
        "_block", F.pmod(F.shiftright("_hash", 6 * len(_WORDS)), num_blocks)
    )


def _bloom_bit_masks() -> dict[str, Column]:
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * index}) & 63))")
        for index, word in enumerate(_WORDS)
    }


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching materialized ``keys``, without shuffling ``df``."""
    if fits_broadcast(keys):
        return join_null_safe(df, F.broadcast(keys), keys.columns, "left_semi")
    return KeyBloomFilter.of(keys).possible(df)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join against materialized ``keys``, shuffling only the rows that might match."""
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    bloom_filter = KeyBloomFilter.of(keys)
    unmatched_candidates = bloom_filter.possible(df).join(
        keys, keys.columns, "left_anti"
    )
    return unmatched_candidates.unionByName(bloom_filter.ruled_out(df))


def lookup_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``df``, which may be skewed on ``key``, to a large table with unique keys."""
    df = materialize(df)
    lookup_keys = df.select(key)
    if fits_broadcast(lookup_keys):
        table = table.join(F.broadcast(lookup_keys), key, "left_semi")
    lookup = df.groupBy(key).agg(F.count("*").alias("_uses")).join(table, key, "left")
    return attach_group_stats(df, lookup, [key], "_uses").drop("_uses")


def attach_group_stats(
    df: DataFrame,
    stats: DataFrame,
    by: Sequence[str],
    size_col: str,
    how: str = "inner",
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``stats``, which has one row per group, onto ``df``.

    Without grouping keys, the statistics are added as literals. If they fit the broadcast limit,
    they are broadcast and ``df`` is not shuffled. Otherwise large groups, identified by
    ``size_col`` in ``stats``, are salted across several tasks. The salt is a hash of ``dealt_by``
    (by default the whole row), so rows should have an id or be distinct.
    """
    if not by:
        stats_row = stats.first()
        if stats_row is None and how == "inner":
            df = df.limit(0)
        return df.withColumns(
            {
                f.name: F.lit(stats_row and stats_row[f.name]).cast(f.dataType)
                for f in stats.schema
            }
        )
    stats = materialize(stats)
    if fits_broadcast(stats):
        return join_null_safe(df, F.broadcast(stats), by, how)
    return _salted_join(
        df, stats, by, size_col, how, F.xxhash64(*(dealt_by or df.columns))
    )


def _salted_join(
    df: DataFrame,
    stats: DataFrame,
    by: Sequence[str],
    size_col: str,
    how: str,
    row_hash: Column,
) -> DataFrame:
    rows_per_task = _get_int_setting(df, GROUP_ROWS_SETTING)
    large_groups = materialize(
        stats.filter(F.col(size_col) > rows_per_task)
        .groupBy(fingerprint(by).alias("_group"))
        .agg(F.ceil(F.max(size_col) / rows_per_task).alias("_ways"))
        .orderBy(F.desc("_ways"), "_group")
        .limit(_MAX_SALTED_GROUPS)
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            F.broadcast(large_groups), fingerprint(by) == F.col("_group"), "left"
        )
        return joined.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, F.pmod(row_hash, num_salts))
    replicated = add_salt(
        stats, F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    return join_null_safe(salted, replicated.hint("merge"), [*by, "_salt"], how).drop(
        "_salt"
    )
