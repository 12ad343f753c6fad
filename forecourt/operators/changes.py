"""Compute changes to the sales and feature tables from a feed of sales upserts.

Each update contains a full record. The update with the latest ``sent_at`` takes precedence, with
ties broken by the highest ``update_id``, regardless of arrival order.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID, data_columns, fingerprint
from forecourt.operators.cleaning import feature_rows
from forecourt.operators.joins import prefilter_by_keys, anti_join_keys
from forecourt.operators.ordering import top_k_per_group
from forecourt.runtime import materialize


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each record."""
    newest_first = [F.desc("sent_at"), F.desc("update_id")]
    return top_k_per_group(updates, [ROW_ID], newest_first, 1, "_age").drop("_age")


def current_sales(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Return ``sales`` with the output of ``latest_updates`` upserted by row ID."""
    return anti_join_keys(sales, latest.select(ROW_ID)).unionByName(
        latest.select(*sales.columns)
    )


def split_into_batches(updates: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the entire feed into at most ``max_batches`` contiguous ``update_id`` ranges."""
    if max_batches < 1:
        raise ValueError("A feed needs at least one batch.")
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    bounds = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // max_batches
            for i in range(max_batches + 1)
        }
    )
    return [
        updates.filter(F.col("update_id").between(a, b - 1))
        for a, b in pairwise(bounds)
    ]


def with_update_metadata(
    sales: DataFrame, timestamp_type: str = "timestamp_ntz"
) -> DataFrame:
    """Add the metadata columns that track the last update applied to each stored record."""
    return sales.withColumns(
        {
            "last_update_id": F.lit(None).cast("bigint"),
            "last_sent_at": F.lit(None).cast(timestamp_type),
            "origin": F.lit("kept"),
        }
    )


class Merge(NamedTuple):
    """The rows a batch upserts into the sales table, and the existing rows they replace."""

    new_rows: DataFrame
    old_rows: DataFrame


def plan_merge(target: DataFrame, latest: DataFrame) -> Merge:
    """Plan an upsert of the ``latest_updates`` that are unmatched or newer than their target rows.

    ``target`` must have the columns added by ``with_update_metadata``.
    """
    incoming = latest.withColumnsRenamed(
        {"update_id": "last_update_id", "sent_at": "last_sent_at"}
    )
    existing = target.select(ROW_ID, F.struct("*").alias("old"))
    # A record that was never updated has null metadata, which sorts before any update.
    is_newer = F.struct("last_sent_at", "last_update_id") > F.struct(
        "old.last_sent_at", "old.last_update_id"
    )
    origin = F.when(F.col("old.origin") != "added", "replaced").otherwise("added")
    upserts = materialize(
        incoming.join(existing, ROW_ID, "left")
        .filter(is_newer)
        .withColumn("origin", origin)
    )
    replaced_rows = upserts.filter(F.col("old").isNotNull()).select("old.*")
    return Merge(upserts.select(*target.columns), replaced_rows)


def feature_changes(
    features: DataFrame, sales: DataFrame, updated: DataFrame
) -> DataFrame:
    """Return the inserts, updates and deletes that bring ``features`` in sync with ``sales``.

    ``updated`` holds the current version of each record that may have changed since the last sync.
    Only duplicate groups that one of these records left or joined can have a new earliest row, so
    other groups are filtered out during the scan. False positives are harmless because the entire
    group passes the filter on both sides.
    """
    record_hash = fingerprint(data_columns(sales))
    previous = prefilter_by_keys(features, updated.select(ROW_ID))
    affected_keys = materialize(
        previous.select(record_hash.alias("_record")).union(updated.select(record_hash))
    )
    features, sales = (
        prefilter_by_keys(df.withColumn("_record", record_hash), affected_keys).drop(
            "_record"
        )
        for df in (features, sales)
    )
    recomputed = feature_rows(materialize(sales))
    values = F.struct(*data_columns(features))
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        features.select(ROW_ID, values.alias("old"))
        .join(recomputed.select(ROW_ID, values.alias("new")), ROW_ID, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            ROW_ID,
            change_type.alias("change_type"),
            F.coalesce(new, old).alias("values"),
        )
        .select(ROW_ID, "change_type", "values.*")
    )
