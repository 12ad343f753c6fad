"""Find, list and remove duplicate rows, comparing all data columns with null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID, data_columns, fingerprint, union_all
from forecourt.operators.joins import KeyBloomFilter, attach_group_stats, join_null_safe
from forecourt.operators.ordering import renumber_rows
from forecourt.runtime import ROWS_PER_TASK, materialize, compute_task_count

# Hot key detection: rows sampled per task, and the sample count (10% of that) that marks a hot key.
_PROBED_ROWS, _FREQUENT = 200, 20


def deduplicate_with_counts(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each distinct record with its count in ``copies`` and its lowest row ID, if present.

    Hot keys are partially aggregated before the shuffle, so heavily skewed input stays cheap.
    Columns in ``carry`` are excluded from the deduplication key and taken from the earliest row.
    """
    row_id_aggs = [F.min(ROW_ID).alias(ROW_ID)] if ROW_ID in df.columns else []
    carry_aggs = [F.min_by(name, ROW_ID).alias(name) for name in carry]
    key_cols = [name for name in data_columns(df) if name not in carry]
    return union_all(
        subset.groupBy(key_cols).agg(
            *row_id_aggs, F.count("*").alias("copies"), *carry_aggs
        )
        for subset in _partition_for_deduplication(df, key_cols)
    )


def _partition_for_deduplication(df: DataFrame, key_cols: list[str]) -> list[DataFrame]:
    """Split ``df`` into DataFrames with disjoint keys and few distinct keys per task.

    Map-side aggregation holds every key of an input split in memory, although most are unique
    within it. Large tables are therefore repartitioned by key first, except for hot keys that
    would cause skew. These are detected by sampling, which affects routing but never the result.
    """
    num_partitions = (
        1 if df.isStreaming else compute_task_count(df.sparkSession, df.count())
    )
    if num_partitions == 1:
        return [df]
    sample = df.sample(min(1.0, _PROBED_ROWS / ROWS_PER_TASK), seed=0)
    hot_key_counts = (
        sample.groupBy(fingerprint(key_cols))
        .count()
        .filter(F.col("count") >= _FREQUENT)
    )
    hot_keys = [key for key, _ in hot_key_counts.collect()]
    if not hot_keys:
        return [df.repartition(num_partitions, *key_cols)]
    is_hot_key = fingerprint(key_cols).isin(hot_keys)
    return [
        df.filter(~is_hot_key).repartition(num_partitions, *key_cols),
        df.filter(is_hot_key),
    ]


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the earliest in each duplicate group."""
    deduplicated = deduplicate_with_counts(df)
    return deduplicated.select(
        *(name for name in df.columns if name in deduplicated.columns)
    )


def repeated_records(df: DataFrame) -> DataFrame:
    """Return the records from ``deduplicate_with_counts`` that occur more than once."""
    return deduplicate_with_counts(df).filter(F.col("copies") > 1)


def duplicate_count(df: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Count the duplicate groups and the rows that deduplication would remove."""
    duplicates = repeated_records(df) if duplicates is None else duplicates
    return duplicates.agg(
        F.count("*").alias("repeated_records"),
        F.zeroifnull(F.sum(F.col("copies") - 1)).alias("surplus_rows"),
    )


def duplicate_rows(df: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Return all rows of every duplicate group, numbered so that each group is contiguous.

    Pass ``duplicates`` to reuse a precomputed ``repeated_records`` result.
    """
    columns = data_columns(df)
    duplicates = repeated_records(df) if duplicates is None else duplicates
    groups = duplicates.select(*columns, "copies", F.col(ROW_ID).alias("first_row_id"))
    groups = materialize(groups)
    candidates = KeyBloomFilter.of(groups.select(*columns)).possible(df)
    # Sorting samples its input first, so materialize the few matches to avoid a second full scan.
    matched = materialize(attach_group_stats(candidates, groups, columns, "copies"))
    numbered = renumber_rows(
        matched, _sort_keys(columns), "sort_position", 1, matched.count()
    )
    return numbered.select(ROW_ID, "sort_position", "first_row_id", "copies", *columns)


def duplicate_examples(df: DataFrame, duplicates: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows that ``duplicate_rows`` would list, without a full sort."""
    columns = data_columns(df)
    first_groups = (
        duplicates.orderBy(*_sort_keys(columns)).limit(n).select(*columns, "copies")
    )
    matched = join_null_safe(df, F.broadcast(first_groups), columns)
    return matched.orderBy(*_sort_keys(columns)).limit(n)


def _sort_keys(columns: list[str]) -> list:
    return [F.asc_nulls_last(name) for name in (*columns, ROW_ID)]
