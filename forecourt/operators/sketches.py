"""Approximate aggregations with documented error bounds that shuffle sketches, not raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import (
    ROW_ID,
    unpivot_categories,
    data_columns,
    fingerprint,
    alias_columns,
    numeric_columns,
    aggregate_columns,
)
from forecourt.operators.distributions import CATEGORY_KEYS, add_whiskers
from forecourt.operators.quantiles import QUARTILES

WHOLE_RECORD = "whole_record"

# A single task merges a group's sketches, one per input partition, so cap the partition count.
_MAX_SKETCHES = 8192


def _approx_quartiles(value: Column, rank_error: float) -> dict[str, Column]:
    # Target a quarter of the error budget to allow for the error added by merging many sketches.
    estimates = F.percentile_approx(
        value, list(QUARTILES.values()), round(4 / rank_error)
    )
    return {name: estimates[index] for index, name in enumerate(QUARTILES)}


def approx_describe(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.001
) -> DataFrame:
    """Summarize numeric columns with exact count and range, and quartiles within ``rank_error``."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = F.col(name).cast("double")
        return {
            "value_count": F.count(value),
            "min_value": F.min(value),
            **_approx_quartiles(value, rank_error),
            "max_value": F.max(value),
        }

    columns = numeric_columns(df) if columns is None else columns
    return aggregate_columns(df.coalesce(_MAX_SKETCHES), columns, build_aggregates)


def approx_box_stats(
    df: DataFrame, categories: Sequence[str], column: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate box plot quartiles, then compute exact whiskers and outlier counts from them."""
    value = F.col("value")
    projected = df.select(
        ROW_ID, *categories, F.col(column).cast("double").alias("value")
    )
    values = unpivot_categories(
        projected.filter(value.isNotNull()), categories, ROW_ID, "value"
    )
    quartiles = (
        values.coalesce(_MAX_SKETCHES)
        .groupBy(*CATEGORY_KEYS)
        .agg(
            F.count("*").alias("value_count"),
            *alias_columns(_approx_quartiles(value, rank_error)),
        )
    )
    return add_whiskers(values.withColumn("n", F.lit(1)), quartiles)


def approx_cardinality(df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct counts per data column and across all data columns (``whole_record``).

    A theta sketch keeps the lowest 2^precision hashes. It is exact up to that cardinality, has a
    standard error of 2^(-precision/2) above it, and is unaffected by row order or duplicates.
    """
    columns = data_columns(df)
    hashes = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns
    }
    hashed = df.select(*alias_columns({**hashes, WHOLE_RECORD: fingerprint(columns)}))
    return aggregate_columns(
        hashed.coalesce(_MAX_SKETCHES),
        hashed.columns,
        lambda name: {
            "value_count": F.count(name),
            "distinct_estimate": F.theta_sketch_estimate(
                F.theta_sketch_agg(name, precision)
            ),
        },
    )


def frequent_labels(df: DataFrame, column: str, min_share: float = 0.005) -> DataFrame:
    """Find labels in at least ``min_share`` of non-null rows, without shuffling the long tail.

    The first pass uses 2 / min_share counters to find candidates with no false negatives. The
    second pass counts the candidates exactly and groups all other labels into one bucket.
    """
    labels = df.select(F.col(column).alias("label")).filter(F.col("label").isNotNull())
    freq_items = labels.coalesce(_MAX_SKETCHES).stat.freqItems(["label"], min_share / 2)
    candidates = freq_items.select(F.explode("label_freqItems").alias("candidate"))
    counts = (
        labels.join(
            F.broadcast(candidates), F.col("label") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .agg(F.count("*").alias("row_count"))
    )
    counts_with_total = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("row_count").alias("labelled_rows"),
    )
    is_frequent = F.col("row_count") >= F.col("labelled_rows") / (1 / min_share)
    return (
        counts_with_total.select(F.inline("counts"), "labelled_rows")
        .filter(F.col("candidate").isNotNull() & is_frequent)
        .withColumnRenamed("candidate", column)
    )
