"""A deterministic, exact-size train/test split that neither sorts nor shuffles the rows."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import seeded_sort_key
from forecourt.runtime import materialize

SEED = 42
SPLIT_NAME = "split_name"
TRAIN = "train"
TEST = "test"

_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3


@dataclass(frozen=True)
class Split:
    """Rows with a ``split_name`` of ``train`` or ``test``, and the row count of each set."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @classmethod
    def from_column(cls, df: DataFrame) -> Split:
        """Create a split from an existing ``split_name`` column."""
        counts_df = df.agg(
            *(F.count_if(F.col(SPLIT_NAME) == name) for name in (TRAIN, TEST))
        )
        return cls(df, *counts_df.first())

    def stored(self, path: str) -> Split:
        """Write to Parquet and reload, partitioning by ``split_name`` for partition pruning."""
        self.rows.write.partitionBy(SPLIT_NAME).parquet(path)
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        return replace(self, rows=reader.parquet(path))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col(SPLIT_NAME) == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col(SPLIT_NAME) == TEST)


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = SEED) -> Split:
    """Hold out the ``ceil(test_size * n)`` rows with the lowest MD5 digest of ``<seed>:<row_id>``.

    Unlike ``randomSplit``, set sizes and membership are independent of partitioning. Digests are
    uniformly distributed, so each pass of counting by prefix narrows the search for the cutoff by
    a factor of 4,096, and the split reduces to a comparison with a constant.
    ``df`` is scanned more than once, so it should be stored or materialized.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1.")
    digests_df = df.select(seeded_sort_key(seed).alias("digest"))
    buckets = _count_prefixes(digests_df, _DIGITS_PER_PASS)
    total_rows = sum(size for _, size in buckets)
    test_rows = math.ceil(total_rows * Fraction(str(test_size)))

    prefix, remaining = "", test_rows
    while remaining:
        for prefix, size in buckets:
            if size >= remaining:
                break
            remaining -= size
        if size == remaining:
            break
        if len(prefix) >= _DIGEST_DIGITS:
            raise ValueError("The rows to split must have distinct ids.")
        digests_df = digests_df.filter(F.col("digest").startswith(prefix))
        if size > 16**_DIGITS_PER_PASS:
            digests_df = materialize(digests_df)
        buckets = _count_prefixes(digests_df, len(prefix) + _DIGITS_PER_PASS)

    is_test = F.substring(seeded_sort_key(seed), 1, len(prefix)) <= prefix
    split_df = df.withColumn(SPLIT_NAME, F.when(is_test, TEST).otherwise(TRAIN))
    return Split(split_df, total_rows - test_rows, test_rows)


def _count_prefixes(digests_df: DataFrame, prefix_length: int) -> list[tuple[str, int]]:
    return sorted(
        digests_df.groupBy(F.substring("digest", 1, prefix_length)).count().collect()
    )
