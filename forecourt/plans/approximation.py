"""Approximate queries with documented error bounds, for fast profiling of very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import evaluation, sketches
from forecourt.plans import tables
from forecourt.vehicles import CATEGORIES, PRICE


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the numeric columns in the raw sales, within 0.1% rank error."""
    return sketches.approx_describe(tables.sales(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column and for whole sales records, within 5%."""
    return sketches.approx_cardinality(tables.sales(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle names that appear in at least 0.5% of raw sales with a non-null name."""
    names = sketches.frequent_labels(tables.sales(spark, data_dir), "car_name")
    return names.withColumnsRenamed(
        {"row_count": "count_estimate", "labelled_rows": "named_rows"}
    )


def approx_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics for raw sales, with quartiles within 0.1% rank error."""
    box_stats = sketches.approx_box_stats(
        tables.sales(spark, data_dir), CATEGORIES, PRICE
    )
    return (
        box_stats.withColumnRenamed("value_count", "price_count")
        .withColumn("outlier_count", F.col("low_outliers") + F.col("high_outliers"))
        .drop("low_outliers", "high_outliers")
    )


def approx_error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's error density across runs, accurate to 1% of the peak density."""
    return evaluation.error_density(tables.predictions(spark, data_dir), ["model_name"])
