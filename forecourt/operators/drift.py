"""Measure feature drift between a model's inference requests and its training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import unpivot_columns
from forecourt.models.spec import FeatureSpec
from forecourt.operators.joins import attach_group_stats, join_null_safe
from forecourt.operators.quantiles import rank_counts
from forecourt.runtime import run_concurrently, materialize

_INPUT = "input_name"
_VALUE = [_INPUT, "value"]


def input_drift(
    requests: DataFrame, train: DataFrame, spec: FeatureSpec, by: str
) -> DataFrame:
    """Compute the exact drift from ``train`` for each feature and group of ``requests``.

    Numeric features use the Kolmogorov-Smirnov statistic, and categorical features use total
    variation distance. Nulls are ignored, and drift is null if either side has no values.
    """

    def build_counts(columns: Sequence[str], dtype: str) -> list[DataFrame]:
        def count_values(df: DataFrame, *keys: str) -> DataFrame:
            values = unpivot_columns(df, columns, dtype, name=_INPUT, keep=keys)
            return materialize(
                values.groupBy(*keys, *_VALUE).agg(F.count("value").alias("n"))
            )

        return [count_values(requests, by), count_values(train)]

    numeric_drift, categorical_drift = run_concurrently(
        train.sparkSession,
        lambda: _numeric_drift(*build_counts(spec.numeric, "double"), by),
        lambda: _categorical_drift(*build_counts(spec.categorical, "string"), by),
    )
    return numeric_drift.union(categorical_drift).toDF(
        by, _INPUT, "request_values", "training_values", "drift"
    )


def _numeric_drift(
    request_counts: DataFrame, train_counts: DataFrame, by: str
) -> DataFrame:
    # Add request values with zero weight to rank them within the training distribution.
    combined = train_counts.union(request_counts.select(*_VALUE, F.lit(0)))
    train_ranks = rank_counts(
        combined.groupBy(_VALUE).agg(F.sum("n").alias("n")), [_INPUT]
    )
    train_ranks = train_ranks.withColumnsRenamed(
        {name: f"known_{name}" for name in ("n", "before", "total")}
    )

    def cdf_diff(request_rank: Column, train_rank: Column) -> Column:
        return F.abs(
            F.try_divide(request_rank, "total")
            - F.try_divide(train_rank, "known_total")
        )

    # The request CDF is flat between request values, so the difference peaks at or just below one.
    below = F.col("before"), F.col("known_before")
    max_diff = F.greatest(
        cdf_diff(*below), cdf_diff(below[0] + F.col("n"), below[1] + F.col("known_n"))
    )
    return (
        join_null_safe(rank_counts(request_counts, [by, _INPUT]), train_ranks, _VALUE)
        .groupBy(by, _INPUT)
        .agg(F.max("total"), F.max("known_total"), F.max(max_diff))
    )


def _categorical_drift(
    request_counts: DataFrame, train_counts: DataFrame, by: str
) -> DataFrame:
    request_totals = request_counts.groupBy(by, _INPUT).agg(
        F.sum("n").alias("total"), F.count("*").alias("labels")
    )
    # Safe to broadcast: one row per feature.
    train_totals = F.broadcast(
        train_counts.groupBy(_INPUT).agg(F.sum("n").alias("known_total"))
    )
    # Both distributions sum to 1, so the positive differences add up to half the L1 distance.
    proportion_diff = F.try_divide("n", "total") - F.try_divide(
        F.zeroifnull("known_n"), "known_total"
    )
    return (
        attach_group_stats(request_counts, request_totals, [by, _INPUT], "labels")
        .join(train_counts.withColumnRenamed("n", "known_n"), _VALUE, "left")
        .join(train_totals, _INPUT, "left")
        .groupBy(by, _INPUT)
        .agg(
            F.max("total"),
            F.zeroifnull(F.max("known_total")),
            F.sum(F.when(proportion_diff < 0, 0.0).otherwise(proportion_diff)),
        )
    )
