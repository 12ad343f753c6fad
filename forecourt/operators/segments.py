"""Size and price aggregations by market segment. Null labels do not form a segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import all_of, unpivot_categories
from forecourt.operators.ordering import rank_within
from forecourt.operators.quantiles import quantile, value_count, value_mean, value_ranks
from forecourt.runtime import materialize
from forecourt.vehicles import PRICE


def filter_segment(df: DataFrame, **labels: object) -> DataFrame:
    """Filter to rows where each named column equals the given label."""
    return df.filter(all_of(F.col(name) == label for name, label in labels.items()))


def group_means(df: DataFrame, by: str, column: str) -> DataFrame:
    """Return the mean of ``column`` per group, in descending order."""
    means = (
        df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.avg(column).alias("mean"))
    )
    return means.orderBy(F.desc_nulls_last("mean"), by)


def category_summary(
    df: DataFrame, categories: Sequence[str], target: str
) -> DataFrame:
    """Compute the target mean and row count per column and label. Counts include null targets."""
    return (
        unpivot_categories(df, categories, target)
        .groupBy("variable", "category")
        .agg(F.avg(target).alias(f"average_{target}"), F.count("*").alias("row_count"))
    )


def ranked_categories(
    df: DataFrame, categories: Sequence[str], target: str
) -> DataFrame:
    """Return ``category_summary`` with each column's labels ranked by descending mean."""
    # Round to 9 decimals so that floating-point summation order cannot break a tie.
    sort_keys = [F.round(f"average_{target}", 9).desc_nulls_last(), "category"]
    ranked = rank_within(
        category_summary(df, categories, target), ["variable"], sort_keys, "price_rank"
    )
    return ranked.withColumn("price_rank", F.col("price_rank").cast("int"))


def segment_table(df: DataFrame, categories: Sequence[str], target: str) -> DataFrame:
    """Compute row count, mean and row share over a cube of categories. Null means "any label"."""
    # Pre-aggregate to the finest grain, since cube replicates its input for each grouping set.
    base_agg = materialize(
        df.groupBy(*categories).agg(
            F.count("*").alias("_rows"),
            F.count(target).alias("_values"),
            F.sum(target).alias("_sum"),
        )
    )
    is_selectable = all_of(
        (F.grouping(name) == 1) | F.col(name).isNotNull() for name in categories
    )
    segments = base_agg.cube(*categories).agg(
        F.sum("_rows").alias("row_count"),
        F.try_divide(F.sum("_sum"), F.sum("_values")).alias("mean_price"),
        is_selectable.alias("_can_be_picked"),
    )
    share = F.col("row_count") / F.lit(base_agg.agg(F.sum("_rows")).first()[0])
    return (
        segments.filter("_can_be_picked")
        .drop("_can_be_picked")
        .withColumn("row_share", share)
    )


def label_price_summary(df: DataFrame, by: str, price_col: str) -> DataFrame:
    """Compute price count, mean, exact median and range per label, at any label cardinality."""
    ranks = value_ranks(df.filter(F.col(by).isNotNull()), [by], price_col, levels=[0.5])
    return ranks.groupBy(by).agg(
        F.sum("n").alias("row_count"),
        value_count().alias("price_count"),
        value_mean().alias("mean_price"),
        quantile(0.5).alias("median_price"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
    )


def depreciation(features: DataFrame, by: str = "fuel_type") -> DataFrame:
    """Compute mean price and median selling-to-showroom price ratio per label and vehicle age."""
    price = F.col(PRICE)
    showroom_price = F.col("present_price")
    valid_sales = features.filter(
        F.col(by).isNotNull()
        & (F.col("car_age") >= 0)
        & (price >= 0)
        & (showroom_price > 0)
    )
    revenue = F.sum(price).alias("revenue")
    ranks = value_ranks(
        valid_sales, [by, "car_age"], price / showroom_price, revenue, levels=[0.5]
    )
    return ranks.groupBy(by, "car_age").agg(
        F.sum("n").alias("row_count"),
        (F.sum("revenue") / F.sum("n")).alias("mean_price"),
        quantile(0.5).alias("median_retained"),
    )


def segment_support(
    requests: DataFrame, sales: DataFrame, by: Sequence[str], target: str
) -> DataFrame:
    """Return the request count, priced sales count and mean price for each requested segment."""
    request_counts = requests.groupBy(*by).agg(F.count("*").alias("request_count"))
    sales_stats = sales.groupBy(*by).agg(
        F.count(target).alias("listing_count"), F.avg(target).alias("mean_price")
    )
    return request_counts.join(sales_stats, list(by), "left").fillna(
        {"listing_count": 0}
    )
