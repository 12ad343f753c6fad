"""Impute missing values, derive vehicle age, and summarize the changes made by cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import (
    ROW_ID,
    ROW_INDEX,
    data_columns,
    categorical_columns,
    numeric_columns,
)
from forecourt.operators.census import FrequencyTable, Fills, build_frequency_table
from forecourt.operators.duplicates import deduplicate_with_counts, drop_duplicates
from forecourt.operators.ordering import renumber_rows
from forecourt.operators.profiling import describe_labels, label_counts
from forecourt.operators.quantiles import quantile, rank_counts
from forecourt.runtime import run_concurrently
from forecourt.vehicles import AS_OF_YEAR

# Metadata columns added by ``cleaned_records``.
RECORD_METADATA_COLUMNS = ("copies", "original_target")


def fill_values(df: DataFrame) -> Fills:
    """Compute the exact median of each numeric data column and the mode of each categorical one.

    Modes are strings, with ties broken by the smallest value. All-null columns map to None.
    """
    return fill_values_from_frequencies(build_frequency_table(df))


def fill_values_from_frequencies(frequencies: FrequencyTable) -> Fills:
    """Like ``fill_values``, but use precomputed frequencies to avoid a table scan."""
    categorical = [
        name for name in frequencies.types if name not in frequencies.numeric
    ]
    medians, modes = run_concurrently(
        frequencies.cells.sparkSession,
        lambda: _medians(frequencies.numbers(), frequencies.numeric),
        lambda: _modes(frequencies.labels(), categorical),
    )
    return {**medians, **modes}


def _medians(counts: DataFrame, columns: Sequence[str]) -> Fills:
    ranks = rank_counts(counts, ["column_name"], levels=[0.5])
    medians = dict(ranks.groupBy("column_name").agg(quantile(0.5)).collect())
    return {name: medians.get(name) for name in columns}


def _modes(counts: DataFrame, columns: Sequence[str]) -> Fills:
    modes = dict(describe_labels(counts).select("column_name", "top_value").collect())
    return {name: modes.get(name) for name in columns}


def fill_nulls(df: DataFrame, fill_values: Fills) -> DataFrame:
    """Fill nulls, casting the filled numeric columns to double since a median may be fractional."""
    types = {**dict(df.dtypes), **dict.fromkeys(numeric_columns(df), "double")}
    return df.withColumns(
        {
            name: F.coalesce(
                F.col(name).cast(types[name]), F.lit(fill).cast(types[name])
            )
            for name, fill in fill_values.items()
        }
    )


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    columns = numeric_columns(df) if columns is None else columns
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    return fill_nulls(
        df, _medians(build_frequency_table(numeric_df).numbers(), columns)
    )


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    columns = categorical_columns(df) if columns is None else columns
    return fill_nulls(df, _modes(label_counts(df, columns), columns))


def clean(df: DataFrame) -> DataFrame:
    """Impute nulls, then drop duplicates, including any created by imputation."""
    return drop_duplicates(fill_nulls(df, fill_values(df)))


def cleaned_records(raw: DataFrame, fill_values: Fills, target: str) -> DataFrame:
    """Return imputed, deduplicated rows with ``copies`` and ``original_target`` columns."""
    with_original = raw.withColumn("original_target", F.col(target))
    return deduplicate_with_counts(
        fill_nulls(with_original, fill_values), carry=["original_target"]
    )


def altered_records(records: DataFrame, target: str) -> DataFrame:
    """Return the ``cleaned_records`` that had duplicates or whose target was imputed."""
    return records.filter((F.col("copies") > 1) | _target_changed(target))


def _target_changed(target: str) -> Column:
    return ~F.col(target).eqNullSafe(F.col("original_target"))


def summarize_records(altered: DataFrame, shape: DataFrame, target: str) -> DataFrame:
    """Build ``cleaning_summary`` from ``altered_records`` and the raw ``FrequencyTable.shape``."""
    num_rows, num_columns, num_nulls = shape.agg(
        F.max("row_count"), F.count("*"), F.sum("null_count")
    ).head()
    original_rows = F.lit(num_rows).cast("bigint")
    removed_rows = F.zeroifnull(F.sum(F.col("copies") - 1))
    changed_targets = F.count_if(_target_changed(target))
    return altered.agg(
        original_rows.alias("original_rows"),
        F.lit(num_columns).alias("original_columns"),
        F.lit(num_nulls).cast("bigint").alias("missing_cells"),
        removed_rows.alias("duplicate_rows"),
        (original_rows - removed_rows).alias("final_rows"),
        F.lit(len(data_columns(altered.drop(*RECORD_METADATA_COLUMNS)))).alias(
            "final_columns"
        ),
        changed_targets.alias("changed_targets"),
        (changed_targets == 0).alias("target_preserved"),
    )


def cleaning_summary(raw: DataFrame, target: str) -> DataFrame:
    """Return one row with the shape before and after cleaning and whether the target changed."""
    frequencies = build_frequency_table(raw)
    records = cleaned_records(raw, fill_values_from_frequencies(frequencies), target)
    return summarize_records(
        altered_records(records, target), frequencies.shape(), target
    )


def derive_age(
    df: DataFrame,
    year_col: str = "car_year",
    output_col: str = "car_age",
    as_of: int = AS_OF_YEAR,
) -> DataFrame:
    """Add the age in years: null if the year is null, and negative for a future year."""
    return df.withColumn(output_col, F.try_subtract(F.lit(as_of), F.col(year_col)))


def feature_rows(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and add age. Nulls are kept, as models impute from training rows only."""
    return derive_age(drop_duplicates(sales))


def with_row_index(df: DataFrame, num_rows: int = 0) -> DataFrame:
    """Add a contiguous, zero-based ``row_index`` in ``row_id`` order.

    ``num_rows`` is a size hint for the sort, as in ``renumber_rows``.
    """
    return renumber_rows(df, rows=num_rows).select(ROW_ID, ROW_INDEX, *data_columns(df))
