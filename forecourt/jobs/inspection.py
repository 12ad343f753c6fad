"""Profile the raw sales: shape, types, nulls, duplicates, numeric summaries and category counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.duplicates import duplicate_examples
from forecourt.operators.ordering import head
from forecourt.operators.profiling import full_profile
from forecourt.sources.versions import Output


def run(out: Output, sales: DataFrame) -> None:
    profile = full_profile(sales)
    out.write_reports(
        columns=lambda: profile.columns,
        first_rows=lambda: head(sales),
        repeated_examples=lambda: duplicate_examples(sales, profile.repeats),
        label_counts=lambda: profile.labels.orderBy(
            "column_name", F.desc("row_count"), "label"
        ),
        owners_values=lambda: sales.select("owners")
        .dropna()
        .distinct()
        .orderBy("owners"),
    )
    totals = out.read("columns").agg(
        F.max("row_count").alias("row_count"),
        F.count("*").alias("column_count"),
        F.sum("null_count").alias("missing_cells"),
        F.max("surplus_rows").alias("surplus_rows"),
    )
    out.write_csv("totals", totals)
