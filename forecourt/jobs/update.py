"""Upsert new and corrected sales into the sales table and incrementally refresh the features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID
from forecourt.operators import changes
from forecourt.operators.cleaning import feature_rows
from forecourt.runtime import materialize
from forecourt.sources.incremental import DELETED, KeyedTable


def init_sales_table(
    table: KeyedTable, sales_df: DataFrame, updates_df: DataFrame
) -> None:
    """Create the merge target for ``updates_df`` from ``sales_df`` if it does not exist."""
    if not table.exists():
        table.replace(
            changes.with_update_metadata(sales_df, dict(updates_df.dtypes)["sent_at"])
        )


def plan_batch(table: KeyedTable, updates_df: DataFrame) -> changes.Merge:
    """Plan the merge for a batch, reading only the parts of the table that may contain its keys."""
    latest_df = materialize(changes.latest_updates(updates_df))
    return changes.plan_merge(table.read_around(latest_df, ROW_ID), latest_df)


def merge_updates(table: KeyedTable, updates_df: DataFrame, batches: int = 1) -> None:
    """Upsert the latest version of each record, ignoring stale and duplicate updates.

    Each batch is committed before the next starts, so an interrupted backlog keeps its progress.
    """
    for batch_df in changes.split_into_batches(updates_df, batches):
        upserts_df = plan_batch(table, batch_df).new_rows
        if not upserts_df.isEmpty():
            table.add(upserts_df)


def init_feature_table(table: KeyedTable, sales_df: DataFrame) -> None:
    """Create the feature table from ``sales_df`` if it does not exist."""
    if not table.exists():
        table.replace(feature_rows(sales_df))


def refresh_features(
    table: KeyedTable, sales_df: DataFrame, updated_df: DataFrame
) -> DataFrame:
    """Update the feature table to match a full rebuild from ``sales_df`` and return the changes.

    ``updated_df`` contains the rows of ``sales_df`` updated since the last refresh.
    """
    changes_df = materialize(
        changes.feature_changes(table.read(), sales_df, updated_df)
    )
    if not changes_df.isEmpty():
        table.add(
            changes_df.withColumn(DELETED, F.col("change_type") == "delete").drop(
                "change_type"
            )
        )
    return changes_df
