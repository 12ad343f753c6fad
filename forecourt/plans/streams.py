"""Streaming queries that process all available data in a table and return the persisted result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.store import load_model, save_model
from forecourt.plans import tables
from forecourt.plans.accuracy import METRICS
from forecourt.plans.loading import PARSED_LINES
from forecourt.plans.tables import CURRENT_SALES, RECORD, REQUESTS, unpivot_labels_sql
from forecourt.runtime import new_scratch_path
from forecourt.sources.tables import stream_parquet, table_path
from forecourt.streaming.categories import CategoryPrices
from forecourt.streaming.errors import ErrorMetrics
from forecourt.streaming.listings import DistinctSales
from forecourt.streaming.requests import DailyRequestQuality, PriceEstimates
from forecourt.vehicles import PRICE_SPEC


def _run_stream_to_completion(
    job, spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    stream_df = stream_parquet(spark, table_path(data_dir, table), job.input_schema)
    job.start(stream_df).awaitTermination()
    return job.read()


def stream_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed sales, returning each with its first line ID and occurrence count."""
    job = DistinctSales(spark, new_scratch_path(spark, "distinct-sales"))
    return _run_stream_to_completion(job, spark, data_dir, "listing_lines")


DELIVERED_SALES_SQL = f"""WITH {PARSED_LINES}
SELECT min(line_id) AS line_id, count(*) AS copies, {RECORD}, 2026 - car_year AS car_age
FROM records GROUP BY ALL"""


def stream_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one estimate per valid request, using a saved linear model that is loaded once."""
    root = new_scratch_path(spark, "price-estimates")
    save_model(
        spark, tables.linear_model(tables.split(spark, data_dir)), f"{root}/model"
    )
    job = PriceEstimates(spark, root, load_model(spark, f"{root}/model"))
    return _run_stream_to_completion(job, spark, data_dir, "price_requests")


def stream_request_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct, invalid, incomplete and unknown-category requests per day."""
    job = DailyRequestQuality(spark, new_scratch_path(spark, "request-quality"))
    return _run_stream_to_completion(job, spark, data_dir, "price_requests")


DAILY_QUALITY_SQL = f"""WITH {REQUESTS}
SELECT requested_at::DATE AS request_day, count(*) AS deliveries,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (
         present_price <= 0 OR least(driven_kms, owners, car_age) < 0) AS invalid_requests,
       count(DISTINCT request_id) FILTER (
         {" OR ".join(f"{name} IS NULL" for name in PRICE_SPEC.inputs)}) AS incomplete_requests,
       count(DISTINCT request_id) FILTER (
         fuel_type NOT IN ('Petrol', 'Diesel', 'CNG')
         OR selling_type NOT IN ('Dealer', 'Individual')
         OR transmission NOT IN ('Manual', 'Automatic')) AS unknown_label_requests
FROM deliveries GROUP BY 1"""


def stream_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average prices by fuel, seller type and transmission after applying all upserts."""
    root = new_scratch_path(spark, "category-prices")
    job = CategoryPrices(spark, root, tables.sales(spark, data_dir))
    return _run_stream_to_completion(job, spark, data_dir, "listing_updates")


CURRENT_CATEGORY_PRICES_SQL = f"""WITH {CURRENT_SALES}
SELECT variable, category, avg(selling_price) AS average_selling_price, count(*) AS row_count
FROM {unpivot_labels_sql("current_sales")} GROUP BY variable, category"""


def stream_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative MAE, RMSE, R2 and the worst prediction for each run and model."""
    job = ErrorMetrics(spark, new_scratch_path(spark, "error-metrics"))
    return _run_stream_to_completion(job, spark, data_dir, "run_predictions")


RUNNING_METRICS_SQL = f"""WITH {METRICS}
SELECT metrics.*, max(abs(e)) AS max_abs_error,
       first(prediction_id ORDER BY abs(e) DESC, prediction_id) AS worst_prediction_id
FROM metrics JOIN pairs USING (run_id, model_name) GROUP BY ALL"""
