"""Helpers for streaming queries that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.incremental import AppendTable


def start(
    stream: DataFrame,
    root: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch.

    The query triggers every ``interval``, or, if None, processes all available input and stops.

    The checkpoint is stored under ``root``. On restart, Spark replays the unfinished batch with the
    same id and rows, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{root}/progress").start()


def filter_new_rows(table: AppendTable, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized batch whose key is not yet in the table."""
    if not table.exists():
        return batch_df
    return batch_df.join(table.read_around(batch_df, key), key, "left_anti")
