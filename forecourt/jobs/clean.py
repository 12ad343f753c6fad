"""Impute nulls with medians and modes, audit values, drop exact duplicates and reindex the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.census import Fills, build_frequency_table
from forecourt.operators.cleaning import (
    RECORD_METADATA_COLUMNS,
    altered_records,
    cleaned_records,
    fill_values_from_frequencies,
    fill_nulls,
    summarize_records,
    with_row_index,
)
from forecourt.operators.duplicates import duplicate_rows
from forecourt.operators.profiling import check_domains_from_frequencies
from forecourt.operators.quality import audit_sales, outlier_checks_from_frequencies
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.versions import Output
from forecourt.vehicles import AMOUNTS, EXPECTED_VALUES, PRICE


def run(out: Output, sales: DataFrame) -> None:
    """Clean the sales. The audit runs on imputed rows before deduplication and drops nothing.

    The sales are scanned four times: to count value frequencies, audit values, deduplicate and
    list the duplicates. A large table is also probed for its most frequent records.
    """
    frequencies = build_frequency_table(sales)
    fill_values, column_stats = run_concurrently(
        out.spark, lambda: fill_values_from_frequencies(frequencies), frequencies.shape
    )
    imputed = fill_nulls(sales, fill_values)
    imputed_frequencies = frequencies.filled(fill_values)

    def write_audit_reports() -> None:
        out.write_reports(
            fill_values=lambda: _build_imputation_report(column_stats, fill_values),
            value_audit=lambda: audit_sales(
                imputed, outlier_checks_from_frequencies(imputed_frequencies, AMOUNTS)
            ),
            label_audit=lambda: check_domains_from_frequencies(
                imputed_frequencies, EXPECTED_VALUES
            ),
        )

    def write_deduplicated() -> None:
        records = with_row_index(
            cleaned_records(sales, fill_values, PRICE), column_stats.first().row_count
        )
        out.write_parquet("cleaned", records.drop(*RECORD_METADATA_COLUMNS))
        altered = materialize(altered_records(records, PRICE))
        out.write_reports(
            repeated_rows=lambda: duplicate_rows(
                imputed, altered.filter(F.col("copies") > 1)
            ),
            summary=lambda: summarize_records(altered, column_stats, PRICE),
        )

    run_concurrently(out.spark, write_deduplicated, write_audit_reports)


def _build_imputation_report(column_stats: DataFrame, fill_values: Fills) -> DataFrame:
    values = F.array(*(F.lit(value).cast("string") for value in fill_values.values()))
    fill_value = F.map_from_arrays(F.lit(list(fill_values)), values)[
        F.col("column_name")
    ]
    return column_stats.select(
        "column_name",
        F.col("null_count").alias("missing_cells"),
        fill_value.alias("fill_value"),
    )
