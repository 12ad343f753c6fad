"""Deduplicate sales, derive vehicle age and write the feature table for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.operators.cleaning import feature_rows, with_row_index
from forecourt.operators.profiling import label_counts
from forecourt.operators.relationships import scale_report
from forecourt.runtime import run_concurrently
from forecourt.sources.versions import Output
from forecourt.vehicles import CATEGORIES, NUMERIC_FEATURES, PRICE

FEATURE_TABLE = "feature_table"
_PARQUET_COPY = "feature_table_parquet"


def run(out: Output, sales: DataFrame, export: bool = True) -> None:
    """Build the feature table. With ``export=False``, write only Parquet, which avoids a sort."""
    store(out, sales, feature_rows(sales), export)


def store(out: Output, sales: DataFrame, rows: DataFrame, export: bool = True) -> None:
    """Index the feature rows and write them as CSV for export and Parquet for repeated scans.

    ``feature_scales`` reports each numeric feature's range, negative values and price correlation.
    """
    out.notes["source_rows"] = sales.count()
    if not export:
        out.write_parquet(_PARQUET_COPY, rows)
        return
    feature_df = with_row_index(rows, out.notes["source_rows"])
    run_concurrently(
        out.spark,
        lambda: out.write_csv(FEATURE_TABLE, feature_df),
        lambda: out.write_parquet(_PARQUET_COPY, feature_df),
        lambda: out.write_csv(
            "feature_scales", scale_report(feature_df, NUMERIC_FEATURES, PRICE)
        ),
        lambda: out.write_csv("label_counts", label_counts(feature_df, CATEGORIES)),
    )


def read_features(features: Output) -> DataFrame:
    """Read the Parquet copy of the feature table, which supports column pruning."""
    return features.read(_PARQUET_COPY)


def get_table_name(features: Output) -> str:
    """Return the name of the exported feature table, falling back to the Parquet copy."""
    return FEATURE_TABLE if FEATURE_TABLE in features.tables else _PARQUET_COPY
