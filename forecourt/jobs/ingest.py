"""Ingest incoming CSV files into a typed table and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import deliveries as parsing
from forecourt.sources.versions import Output
from forecourt.vehicles import SALE_SCHEMA


def run(out: Output, deliveries: DataFrame) -> None:
    """Parse each line once and write the results partitioned by outcome."""
    parsed = parsing.parse_files(deliveries, SALE_SCHEMA)
    rejected_text = F.when(F.col("outcome") != parsing.ACCEPTED, F.col("line_text"))
    lines_df = out.write_parquet(
        "lines", parsed.withColumn("line_text", rejected_text), "outcome"
    )
    out.write_csv("load_report", parsing.load_report(lines_df))


def accepted(ingest_output: Output) -> DataFrame:
    """Read the accepted, typed records from an ingest run."""
    return parsing.accepted_records(ingest_output.read("lines"), SALE_SCHEMA)


def read_quarantined(ingest_output: Output) -> DataFrame:
    """Read the rejected lines from an ingest run, with source file, raw text and reason."""
    return parsing.rejected_lines(ingest_output.read("lines"), SALE_SCHEMA)
