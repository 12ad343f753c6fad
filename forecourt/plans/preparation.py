"""Queries that clean the raw sales and build the feature table, end to end or step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.features import FEATURE_TABLE
from forecourt.operators import cleaning, duplicates
from forecourt.plans import tables
from forecourt.plans.tables import FEATURES, RECORD, SALES
from forecourt.vehicles import PRICE

_ROW_INDEX = "row_number() OVER (ORDER BY row_id) - 1 AS row_index"
_MEDIANS = ", ".join(
    f"coalesce({name}, (SELECT median({name}) FROM sales)) AS {name}"
    for name in ("car_year", "selling_price", "present_price", "driven_kms", "owners")
)
_MODES = ", ".join(
    f"""coalesce({name}, (SELECT {name} FROM sales WHERE {name} IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"""
    for name in ("car_name", "fuel_type", "selling_type", "transmission")
)
_CLEANED = f"""{SALES},
filled AS (SELECT * REPLACE ({_MEDIANS}, {_MODES}) FROM sales),
cleaned AS (SELECT min(row_id) AS row_id, {RECORD} FROM filled GROUP BY ALL)"""


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the imputed, deduplicated and reindexed sales."""
    return tables.new_workspace(spark, data_dir).run("clean").read("cleaned")


CLEANED_SALES_SQL = (
    f"WITH {_CLEANED} SELECT row_id, {_ROW_INDEX}, {RECORD} FROM cleaned"
)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes made by cleaning and check whether selling prices are preserved."""
    return cleaning.cleaning_summary(tables.sales(spark, data_dir), PRICE)


CLEANING_SUMMARY_SQL = f"""WITH {_CLEANED},
original AS (
  SELECT count(*) AS original_rows, 9 AS original_columns,
         9 * count(*) - ({" + ".join(f"count({name})" for name in RECORD.split(", "))})
           AS missing_cells
  FROM sales),
kept AS (
  SELECT count(*) AS final_rows,
         count(*) FILTER (c.selling_price IS DISTINCT FROM s.selling_price) AS changed_targets
  FROM cleaned c JOIN sales s USING (row_id))
SELECT original.*, original_rows - final_rows AS duplicate_rows, final_rows, 9 AS final_columns,
       changed_targets, changed_targets = 0 AS target_preserved
FROM original POSITIONAL JOIN kept"""


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the feature table as read back from its CSV files."""
    return tables.new_workspace(spark, data_dir).run("features").read(FEATURE_TABLE)


FEATURE_TABLE_SQL = (
    f"WITH {FEATURES} SELECT row_id, {_ROW_INDEX}, {RECORD}, car_age FROM features"
)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the raw sales with each column's exact median."""
    return cleaning.impute_median(tables.sales(spark, data_dir))


MEDIAN_FILLED_SQL = f"WITH {SALES} SELECT * REPLACE ({_MEDIANS}) FROM sales"


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing string values in the raw sales with each column's mode."""
    return cleaning.impute_mode(tables.sales(spark, data_dir))


MODE_FILLED_SQL = f"WITH {SALES} SELECT * REPLACE ({_MODES}) FROM sales"


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw sales, keeping the first occurrence of each record."""
    return duplicates.drop_duplicates(tables.sales(spark, data_dir))


DISTINCT_SALES_SQL = f"WITH {FEATURES} SELECT * EXCLUDE (car_age) FROM features"


def derive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the vehicle age column to the raw sales."""
    return cleaning.derive_age(tables.sales(spark, data_dir))


SALES_WITH_AGE_SQL = f"WITH {SALES} SELECT *, 2026 - car_year AS car_age FROM sales"


def renumber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous, zero-based row index to the raw sales in source order."""
    return cleaning.with_row_index(tables.sales(spark, data_dir))


NUMBERED_SALES_SQL = f"WITH {SALES} SELECT row_id, {_ROW_INDEX}, {RECORD} FROM sales"
