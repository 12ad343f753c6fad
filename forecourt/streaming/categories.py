"""Incrementally maintain average prices by category as sales are inserted and updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.columns import ROW_ID, unpivot_categories
from forecourt.jobs.update import plan_batch, init_sales_table
from forecourt.sources.incremental import KeyedTable, AggregateTable
from forecourt.streaming import batches
from forecourt.vehicles import CATEGORIES, PRICE, UPDATE_SCHEMA

_RECORD_COLUMNS = (ROW_ID, *CATEGORIES, PRICE)


class CategoryPrices:
    """Running totals per category value. Updating a record retracts its previous version."""

    input_schema = UPDATE_SCHEMA

    def __init__(self, spark: SparkSession, root: str, sales: DataFrame):
        """``sales`` is the initial snapshot, read only the first time the stream starts."""
        self.root = root
        self.sales = sales.select(*_RECORD_COLUMNS)
        self.records = KeyedTable(spark, f"{root}/records", [ROW_ID])
        aggregations = dict.fromkeys(("row_count", "price_count", "price_sum"), F.sum)
        self.totals = AggregateTable(spark, f"{root}/totals", aggregations)

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        if not self.records.exists():
            self.totals.replace(
                _aggregate_changes(self.sales.withColumn("sign", F.lit(1)))
            )
            init_sales_table(self.records, self.sales, updates)
        projected_df = updates.select("update_id", "sent_at", *_RECORD_COLUMNS)
        return batches.start(projected_df, self.root, self.store, interval)

    def store(self, updates: DataFrame, batch_id: int) -> None:
        new_df, old_df = plan_batch(self.records, updates)
        changes_df = new_df.withColumn("sign", F.lit(1)).unionByName(
            old_df.withColumn("sign", F.lit(-1))
        )
        # Write the totals first: a replayed batch computes the same changes only as long as the
        # records have not been upserted.
        self.totals.add(_aggregate_changes(changes_df), batch_id)
        self.records.add(new_df, batch_id)

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .filter(F.col("row_count") > 0)
            .groupBy("variable", "category")
            .agg(
                F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias(
                    f"average_{PRICE}"
                ),
                F.sum("row_count").alias("row_count"),
            )
        )


def _aggregate_changes(changes_df: DataFrame) -> DataFrame:
    # Sum prices per order of magnitude. In a single sum, a mistyped huge price would cause a
    # permanent loss of floating-point precision, even after it has been corrected.
    magnitude = F.floor(F.log10(F.abs(PRICE))).alias("magnitude")
    sign, price = F.col("sign"), F.col(PRICE)
    return (
        unpivot_categories(changes_df, CATEGORIES, PRICE, "sign")
        .groupBy("variable", "category", magnitude)
        .agg(
            F.sum(sign).alias("row_count"),
            F.sum(F.when(price.isNotNull(), sign).otherwise(0)).alias("price_count"),
            F.sum(sign * price).alias("price_sum"),
        )
    )
