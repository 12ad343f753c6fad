"""Queries that apply the change feed of new and corrected sales in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.columns import ROW_ID
from forecourt.jobs import update
from forecourt.operators import changes, quality
from forecourt.plans import tables
from forecourt.plans.tables import CURRENT_SALES, RECORD
from forecourt.runtime import materialize, new_scratch_path
from forecourt.sources.incremental import KeyedTable
from forecourt.vehicles import PRICE


def target_preserved_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest updates that add a new sale or change the original selling price."""
    latest_df = changes.latest_updates(tables.updates(spark, data_dir))
    findings = quality.check_column_preserved(
        tables.sales(spark, data_dir), latest_df, PRICE
    )
    return findings.toDF("row_id", "finding", "price_before", "price_after")


CHANGED_PRICES_SQL = f"""WITH {CURRENT_SALES}
SELECT l.row_id,
       CASE WHEN s.row_id IS NULL THEN 'unmatched' WHEN s.selling_price IS NULL THEN 'filled'
            WHEN l.selling_price IS NULL THEN 'lost' ELSE 'changed' END AS finding,
       s.selling_price AS price_before, l.selling_price AS price_after
FROM latest l LEFT JOIN sales s ON l.row_id = s.row_id
WHERE s.row_id IS NULL OR s.selling_price IS DISTINCT FROM l.selling_price"""


def upsert_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the sales table, upsert the change feed in three batches and return the table."""
    sales = tables.sales(spark, data_dir)
    updates = tables.updates(spark, data_dir)
    sales_table = KeyedTable(spark, new_scratch_path(spark, "sales"), [ROW_ID])
    update.init_sales_table(sales_table, sales, updates)
    update.merge_updates(sales_table, updates, batches=3)
    return sales_table.read().drop("last_sent_at")


MERGED_SALES_SQL = f"""WITH {CURRENT_SALES}
SELECT row_id, {RECORD}, update_id AS last_update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN row_id IN (SELECT row_id FROM sales) THEN 'replaced' ELSE 'added' END AS origin
FROM current_sales"""


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the feature table, refresh it from the change feed and return the changed rows."""
    sales = tables.sales(spark, data_dir)
    latest_df = changes.latest_updates(tables.updates(spark, data_dir))
    updates = materialize(latest_df.select(*sales.columns))
    feature_table = KeyedTable(spark, new_scratch_path(spark, "features"), [ROW_ID])
    update.init_feature_table(feature_table, sales)
    return update.refresh_features(
        feature_table, changes.current_sales(sales, updates), updates
    )


FEATURE_CHANGES_SQL = f"""WITH {CURRENT_SALES},
earlier AS (SELECT min(row_id) AS row_id, {RECORD} FROM sales GROUP BY ALL),
later AS (SELECT min(row_id) AS row_id, {RECORD} FROM current_sales GROUP BY ALL),
changed AS (
  SELECT if(row_id IN (SELECT row_id FROM earlier), 'update', 'insert') AS change_type, *
  FROM (FROM later EXCEPT FROM earlier)
  UNION ALL SELECT 'delete', * FROM earlier ANTI JOIN later USING (row_id))
SELECT row_id, change_type, {RECORD}, 2026 - car_year AS car_age FROM changed"""
