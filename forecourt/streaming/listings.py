"""Incrementally maintain a feature table of deduplicated sales from a stream of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.cleaning import derive_age
from forecourt.operators.deliveries import accepted_records, parse_lines, rejected_lines
from forecourt.runtime import materialize
from forecourt.sources.csv import number_in_file_order
from forecourt.sources.incremental import AppendTable, AggregateTable
from forecourt.streaming import batches
from forecourt.vehicles import LINE_SCHEMA, SALE_COLUMNS, SALE_SCHEMA

# Size of the id range reserved per batch for lines that arrive without ids.
_IDS_PER_BATCH = 2**40


class DistinctSales:
    """Deduplicates sales and quarantines rejected lines.

    Each distinct record keeps its lowest ``line_id`` and its occurrence count, ``copies``.
    """

    input_schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.records = AggregateTable(
            spark, f"{root}/records", {"line_id": F.min, "copies": F.sum}
        )
        self.quarantine = AppendTable(spark, f"{root}/quarantine")

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of numbered lines, or a file stream from ``stream_lines``."""
        return batches.start(lines, self.root, self.store, interval)

    def store(self, lines: DataFrame, batch_id: int) -> None:
        if "line_id" not in lines.columns:
            lines = number_in_file_order(
                lines, "line_id", start=batch_id * _IDS_PER_BATCH
            )
        parsed_df = materialize(parse_lines(lines, SALE_SCHEMA))
        deduped_df = (
            accepted_records(parsed_df, SALE_SCHEMA)
            .groupBy(*SALE_COLUMNS)
            .agg(F.min("line_id").alias("line_id"), F.count("*").alias("copies"))
        )
        self.records.add(
            derive_age(deduped_df.select("line_id", "copies", *SALE_COLUMNS)), batch_id
        )
        self.quarantine.add(rejected_lines(parsed_df, SALE_SCHEMA), batch_id)

    def read(self) -> DataFrame:
        return self.records.read()
