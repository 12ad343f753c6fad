"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory. This module
instead counts each value and computes cumulative counts across range partitions, so a quantile
becomes an ordinary aggregate with a small, fixed-size buffer::

    value_ranks(sales, ["car_name"], "selling_price").groupBy("car_name").agg(quantile(0.5))
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_ranks(
    df: DataFrame,
    by: Sequence[str],
    value: Column | str,
    *measures: Column,
    levels: Collection[float] | None = None,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count ``n`` and any ``measures``.

    ``before`` counts the group's smaller values and ``total`` counts all its non-null values. Pass
    ``levels`` when only specific quantiles are needed, to skip sorting most of a large group.
    ``before`` is then valid only for computing those quantiles.
    """
    value = F.col(value) if isinstance(value, str) else value
    counts = df.groupBy(*by, value.cast("double").alias("value")).agg(
        F.count("*").alias("n"), *measures
    )
    return rank_counts(counts, by, levels)


def rank_counts(
    counts: DataFrame, by: Sequence[str], levels: Collection[float] | None = None
) -> DataFrame:
    """Like ``value_ranks``, but for input already aggregated to ``value`` and its count ``n``."""
    return running_totals(counts, by, ["value"], _non_null_count(), levels)


def quantile(p: float) -> Column:
    """Aggregate ``value_ranks`` to the quantile interpolated at zero-based rank p * (total - 1)."""
    position = (F.col("total") - 1) * p

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("before") <= rank, F.col("value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def quartiles() -> list[Column]:
    return [quantile(p).alias(name) for name, p in QUARTILES.items()]


def value_count() -> Column:
    """Aggregate ``value_ranks`` to the number of non-null values."""
    return F.sum(_non_null_count())


def value_mean() -> Column:
    """Aggregate ``value_ranks`` to the mean of the non-null values."""
    return F.try_divide(F.sum(F.col("value") * F.col("n")), value_count())


def _non_null_count() -> Column:
    return F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
