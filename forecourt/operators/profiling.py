"""Data profiling for flat tables. Each operator handles all its columns in one query plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import (
    ROW_ID,
    any_of,
    data_columns,
    categorical_columns,
    numeric_columns,
    aggregate_columns,
    aggregate_numeric_columns,
    unpivot_columns,
)
from forecourt.operators.census import FrequencyTable, build_frequency_table
from forecourt.operators.duplicates import duplicate_count, repeated_records
from forecourt.operators.ordering import rank_within
from forecourt.operators.quantiles import QUARTILES, quartiles, rank_counts
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.tables import create_literal_df


def table_profile(df: DataFrame) -> DataFrame:
    """Return each data column's position, type and null count, along with the table's shape."""
    columns = data_columns(df)
    numeric_cols = numeric_columns(df)
    dtypes = dict(df.dtypes)
    return aggregate_columns(
        df,
        columns,
        lambda name: {
            "column_position": F.lit(columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "is_numeric": F.lit(name in numeric_cols),
            "row_count": F.count("*"),
            "column_count": F.lit(len(columns)),
            "null_count": F.count("*") - F.count(name),
        },
    )


def missing_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the total null count across ``columns``."""
    return F.count("*") * len(columns) - sum(
        (F.count(name) for name in columns), F.lit(0)
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls per data column and across the whole table."""
    columns = data_columns(df)
    total = missing_cells(columns)
    return aggregate_columns(
        df,
        columns,
        lambda name: {"null_count": missing_cells([name]), "missing_cells": total},
    )


def range_measures() -> dict[str, Column]:
    """Return the ``range_summary`` aggregates, for use with ``aggregate_numeric_columns``."""
    value = F.col("value")
    return {
        "value_count": F.count(value),
        "negative_count": F.count_if(value < 0),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean": stats.mean(value),
        "std": stats.std(value),
    }


def range_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the range, mean and stddev of numeric columns in one pass, without shuffling rows."""
    return aggregate_numeric_columns(
        df, numeric_columns(df) if columns is None else columns, range_measures()
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the ``range_summary`` statistics plus exact quartiles and distinct counts."""
    columns = numeric_columns(df) if columns is None else columns
    return _describe_numbers(build_frequency_table(df.select(*columns)))


def _describe_numbers(frequencies: FrequencyTable) -> DataFrame:
    quantiles = (
        rank_counts(frequencies.numbers(), ["column_name"], QUARTILES.values())
        .groupBy("column_name")
        .agg(F.count("value").alias("distinct_count"), *quartiles())
    )
    names = create_literal_df(
        quantiles.sparkSession, zip(frequencies.numeric), "column_name string"
    )
    # Safe to broadcast: each side has one row per profiled column.
    summary = names.join(F.broadcast(frequencies.ranges()), "column_name", "left")
    summary = summary.join(F.broadcast(quantiles), "column_name", "left")
    return summary.fillna(
        0, ["value_count", "distinct_count", "negative_count"]
    ).select(
        "column_name",
        "value_count",
        "distinct_count",
        "negative_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def label_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count rows per column and non-null label. Defaults to all non-numeric columns."""
    labels = unpivot_columns(
        df,
        categorical_columns(df) if columns is None else columns,
        "string",
        value="label",
    )
    return (
        labels.filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("row_count"))
    )


def rank_labels(counts: DataFrame) -> DataFrame:
    """Rank the output of ``label_counts`` within each column by descending frequency."""
    return rank_within(
        counts, ["column_name"], [F.desc("row_count"), "label"], "frequency_rank"
    )


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each label with its row count and frequency rank."""
    return rank_labels(label_counts(df, columns))


def most_frequent(label_col: str, count_col: str) -> Column:
    """Aggregate label counts to their mode, breaking ties by smallest label."""
    return F.min(F.struct(-F.col(count_col), F.col(label_col).alias("label")))["label"]


def describe_labels(counts: DataFrame) -> DataFrame:
    """Compute each column's distinct count and mode from the output of ``label_counts``."""
    return counts.groupBy("column_name").agg(
        F.count("*").alias("distinct_count"),
        most_frequent("label", "row_count").alias("top_value"),
    )


def cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    columns = data_columns(df) if columns is None else columns
    return aggregate_columns(
        df, columns, lambda name: {"distinct_count": F.count_distinct(name)}
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's distinct values by first occurrence and in ascending order.

    Values of numeric columns are sorted numerically.
    """
    values = (
        unpivot_columns(df, columns, "string", value="label", keep=[ROW_ID])
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.min(ROW_ID).alias("first_row_id"))
    )
    return _rank_values(values, numeric_columns(df))


def _rank_values(values: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    numeric_label = F.when(
        F.col("column_name").isin(list(numeric_cols)), F.col("label")
    )
    sort_keys = [
        numeric_label.try_cast("double"),
        numeric_label.try_cast("bigint"),
        "label",
    ]
    with_seen_rank = rank_within(values, ["column_name"], ["first_row_id"], "seen_rank")
    return rank_within(with_seen_rank, ["column_name"], sort_keys, "sorted_rank")


def check_domains(df: DataFrame, expected: Mapping[str, Sequence]) -> DataFrame:
    """Return ``distinct_values`` for the given columns, flagging those in the expected domain.

    Numbers are compared numerically, so 1.0 in a double column matches an expected value of 1.
    """
    return _mark_expected(
        distinct_values(df, list(expected)), expected, numeric_columns(df)
    )


def check_domains_from_frequencies(
    frequencies: FrequencyTable, expected: Mapping[str, Sequence]
) -> DataFrame:
    """Like ``check_domains``, but without a table scan. Numbers are formatted as doubles."""
    values = _rank_values(frequencies.first_rows(list(expected)), frequencies.numeric)
    return _mark_expected(values, expected, frequencies.numeric)


def _mark_expected(
    values: DataFrame, expected: Mapping[str, Sequence], numeric_cols: Sequence[str]
) -> DataFrame:
    def is_in_domain(name: str) -> Column:
        if name in numeric_cols:
            return (
                F.col("label").try_cast("double").isin(list(map(float, expected[name])))
            )
        return F.col("label").isin(list(map(str, expected[name])))

    is_expected = any_of(
        (F.col("column_name") == name) & is_in_domain(name) for name in expected
    )
    return values.withColumn("expected", is_expected)


def extreme_ids(columns: Sequence[str]) -> Column:
    """Aggregate to an array with the row id of each column's maximum, using the lowest on ties."""

    def argmax(name: str) -> Column:
        sort_key = F.when(
            F.col(name).isNotNull(), F.struct(name, F.bitwise_not(ROW_ID))
        )
        return F.max_by(ROW_ID, sort_key)

    return F.array(*map(argmax, columns))


def extreme_rows(
    df: DataFrame, columns: Sequence[str], ids: Sequence[int | None] | None = None
) -> DataFrame:
    """Return the row with the maximum value of each column.

    The row ids are computed from these columns alone, then the full rows are fetched by id. Pass
    ``ids`` to reuse a precomputed ``extreme_ids`` result.
    """
    ids = df.agg(extreme_ids(columns)).first()[0] if ids is None else ids
    max_cols = F.array(
        *(F.when(F.col(ROW_ID) == row_id, name) for name, row_id in zip(columns, ids))
    )
    column_name = F.explode(F.array_compact(max_cols)).alias("column_name")
    return df.filter(F.col(ROW_ID).isin(*ids)).select(
        column_name, ROW_ID, *data_columns(df)
    )


class Profile(NamedTuple):
    """Per-column statistics, with the materialized ``label_counts`` and ``repeated_records``."""

    columns: DataFrame
    labels: DataFrame
    repeats: DataFrame


def full_profile(df: DataFrame) -> Profile:
    """Profile every column according to its type and count duplicate rows, in two scans."""
    frequencies, duplicates = run_concurrently(
        df.sparkSession,
        lambda: build_frequency_table(df),
        lambda: materialize(repeated_records(df)),
    )
    numeric_stats = _describe_numbers(frequencies).drop("value_count")
    labels = frequencies.labels()
    summary = numeric_stats.unionByName(
        describe_labels(labels), allowMissingColumns=True
    )
    top_value = F.when(
        F.col("data_type").startswith("timestamp"),
        F.substring_index("top_value", ".", 1),
    ).otherwise(F.col("top_value"))
    num_duplicates = duplicate_count(df, duplicates).select("surplus_rows").scalar()
    # Safe to broadcast: both sides of the join have one row per profiled column.
    shape = frequencies.shape()
    column_profiles = (
        shape.select(
            *shape.columns[:-1], num_duplicates.alias("surplus_rows"), "null_count"
        )
        .join(F.broadcast(summary), "column_name", "left")
        .fillna({"distinct_count": 0})
        .withColumn("top_value", top_value)
    )
    return Profile(column_profiles, labels, duplicates)
