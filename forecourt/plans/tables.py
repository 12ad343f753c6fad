"""Input tables shared by the queries, with their equivalent SQL CTEs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.workspace import Workspace
from forecourt.models.encoding import fit_encoding
from forecourt.models.linear import LinearModel, fit_linear
from forecourt.models.spec import select_features
from forecourt.models.split import Split, train_test_split
from forecourt.operators.cleaning import feature_rows
from forecourt.runtime import materialize, new_scratch_path
from forecourt.sources.tables import read_table, table_path
from forecourt.sources.versions import VersionedFolder
from forecourt.vehicles import PRICE_SPEC, SALE_COLUMNS

RECORD = ", ".join(SALE_COLUMNS)


def _nan_to_null_sql(*columns: str) -> str:
    return (
        f"* REPLACE ({', '.join(f'if(isnan({c}), NULL, {c}) AS {c}' for c in columns)})"
    )


_SALE_VALUES = _nan_to_null_sql("selling_price", "present_price")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


SALES = f"sales AS (SELECT {_SALE_VALUES} FROM listings)"


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales with a vehicle age column."""
    return feature_rows(sales(spark, data_dir))


def materialized_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of ``features`` to avoid recomputing them on each read."""
    return materialize(features(spark, data_dir).select(*columns))


FEATURES = f"""{SALES},
features AS (
  SELECT min(row_id) AS row_id, {RECORD}, 2026 - car_year AS car_age FROM sales GROUP BY ALL)"""


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and target for deduplicated sales with a non-null price."""
    return materialize(select_features(features(spark, data_dir), PRICE_SPEC))


def split(spark: SparkSession, data_dir: str) -> Split:
    return train_test_split(model_rows(spark, data_dir)).stored(
        new_scratch_path(spark, "split")
    )


SPLIT = f"""{FEATURES},
split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42:' || row_id), row_id)
                      <= (count(*) OVER () + 4) // 5
                 THEN 'test' ELSE 'train' END AS split_name
  FROM features WHERE selling_price IS NOT NULL),
train AS (SELECT * FROM split WHERE split_name = 'train')"""


def linear_model(data_split: Split) -> LinearModel:
    return fit_linear(data_split.train, fit_encoding(data_split.train, PRICE_SPEC))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_updates")


CURRENT_SALES = f"""{SALES},
latest AS (
  SELECT {_SALE_VALUES} FROM listing_updates
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, update_id DESC) = 1),
current_sales AS (
  SELECT row_id, {RECORD}, update_id FROM latest
  UNION ALL SELECT row_id, {RECORD}, NULL FROM sales ANTI JOIN latest USING (row_id))"""


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_requests")


REQUESTS = f"""deliveries AS (SELECT {_nan_to_null_sql("present_price")} FROM price_requests),
requests AS (SELECT DISTINCT * FROM deliveries)"""


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


PREDICTIONS = f"""predictions AS (
  SELECT *, actual_price - predicted_price AS e
  FROM (SELECT {_nan_to_null_sql("actual_price", "predicted_price")} FROM run_predictions)),
pairs AS (SELECT * FROM predictions WHERE e IS NOT NULL)"""


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_lines")


def new_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create an empty workspace that uses the tables in ``data_dir`` as raw inputs."""
    return Workspace(
        spark,
        new_scratch_path(spark, "workspace"),
        sales=table_path(data_dir, "listings"),
        requests=table_path(data_dir, "price_requests"),
        deliveries=table_path(data_dir, "listing_lines"),
    )


def workspace_with_features(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace and write the feature table for downstream jobs."""
    workspace = new_workspace(spark, data_dir)
    workspace.run("features", export=False)
    return workspace


def new_folder(spark: SparkSession, name: str) -> VersionedFolder:
    return VersionedFolder(spark, new_scratch_path(spark, name))


def unpivot_labels_sql(table: str) -> str:
    """Build SQL to unpivot categorical columns into (variable, category) rows, excluding nulls."""
    return f"{table} UNPIVOT (category FOR variable IN (fuel_type, selling_type, transmission))"


def unpivot_numeric_sql(table: str, columns: str, keep: str = "1") -> str:
    """Build SQL to unpivot numeric columns into (column_name, v), adding a null row per column."""
    casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in columns.split(", "))
    return (
        f"(SELECT {keep} AS kept, {casts} FROM {table} UNION ALL BY NAME SELECT NULL AS kept) "
        f"UNPIVOT INCLUDE NULLS (v FOR column_name IN ({columns}))"
    )


def pearson_sql(x: str, y: str) -> str:
    not_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({c}) {not_null} < max({c}) {not_null}" for c in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


GRID_OF_POINTS = """SELECT x_column, hue,
       if(x0 = x1, 0, least(24, floor((x - x0) / (x1 - x0) * 25)))::INTEGER AS x_bin,
       if(y0 = y1, 0, least(24, floor((y - y0) / (y1 - y0) * 25)))::INTEGER AS y_bin,
       count(*) AS row_count
FROM (SELECT *, min(x) OVER c AS x0, max(x) OVER c AS x1, min(y) OVER c AS y0, max(y) OVER c AS y1
      FROM points WINDOW c AS (PARTITION BY x_column))
GROUP BY ALL"""
