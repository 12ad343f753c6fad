"""Distribution statistics, overall or per group: moments, histograms, densities and box plots.

These functions scan their input twice, so pass a stored or materialized table. ``weight`` names a
frequency weight column, which lets several of them reuse one pre-aggregated table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import ROW_ID, unpivot_categories
from forecourt.operators.joins import attach_group_stats
from forecourt.operators.quantiles import (
    QUARTILES,
    quantile,
    quartiles,
    rank_counts,
    value_count,
    value_ranks,
)

CATEGORY_KEYS = ("variable", "category")

# Beyond this many bandwidths the normal density underflows to zero in double precision.
_KERNEL_CUTOFF = 39
_FENCE_TOLERANCE = 1e-9


def _filter_finite(df: DataFrame, column: str) -> DataFrame:
    as_double = df.withColumn(column, F.col(column).cast("double"))
    return as_double.filter(F.abs(column) < math.inf)


def distribution_shape(
    df: DataFrame, column: str, by: Sequence[str] = (), sigmas: float = 3.0
) -> DataFrame:
    """Summarize finite values per group: count, mean, exact median, skewness and high outliers."""
    values = _filter_finite(df, column)
    moments = values.groupBy(*by).agg(
        F.count("*").alias("value_count"),
        stats.mean(column).alias("mean"),
        stats.skewness(column).alias("skewness"),
        stats.sigma_threshold(column, sigmas).alias("threshold"),
    )
    ranks = value_ranks(values, by, column, levels=[0.5])
    ranks = attach_group_stats(ranks, moments, by, "value_count")
    return ranks.groupBy(*by).agg(
        F.zeroifnull(F.max("value_count")).alias("value_count"),
        F.max("mean").alias("mean"),
        quantile(0.5).alias("median"),
        F.max("skewness").alias("skewness"),
        F.max("threshold").alias("threshold"),
        _count_where(F.col("value") > F.col("threshold")).alias("outlier_count"),
    )


def _with_range(
    df: DataFrame, column: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    values = _filter_finite(df, column)
    ranges = values.groupBy(*by).agg(
        F.count("*").alias("_size"),
        F.min(column).alias("_low"),
        F.max(column).alias("_high"),
        *extra_aggs,
    )
    return attach_group_stats(values, ranges, by, "_size")


def _weight(name: str | None) -> Column:
    return F.col(name) if name else F.lit(1)


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 25,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count values in equal-width bins between each group's minimum and maximum.

    Empty bins are included. A group whose values are all equal has only bin 0.
    """
    low = F.col("_low")
    high = F.col("_high")
    bin_index = F.col("bin")
    bin_weights = (
        F.when(bin_index == i, _weight(weight)).otherwise(0) for i in range(bins)
    )
    counts = (
        _with_range(df, column, by)
        .withColumn("bin", stats.bin_index(F.col(column), low, high, bins))
        .groupBy(*by, low, high)
        .agg(F.array(*map(F.sum, bin_weights)).alias("counts"))
    )
    return (
        counts.select("*", F.posexplode("counts").alias("bin", "row_count"))
        .filter((low < high) | (bin_index == 0))
        .select(
            *by,
            "bin",
            (low + bin_index * (high - low) / bins).alias("bin_low"),
            (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
            "row_count",
        )
    )


def density_curve(
    df: DataFrame,
    column: str,
    bins: int = 25,
    by: Sequence[str] = (),
    grid_size: int = 200,
    cells_per_bandwidth: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's rule, scaled to match ``histogram``.

    Equal values are aggregated, and each kernel is evaluated only at grid points where it is
    nonzero, so the result is exact. For high-cardinality columns, ``cells_per_bandwidth`` bins
    nearby values at their mean; 64 keeps the error under 0.3% of the peak. Groups with fewer than
    two distinct values are omitted.
    """
    low = F.col("_low")
    high = F.col("_high")
    bandwidth = F.col("_bandwidth")
    value = F.col(column)
    grid_point = F.col("grid_point")
    group_keys = [*by, low, high, bandwidth]
    freq = _weight(weight)
    stddev = F.stddev_samp(column)
    if weight:
        df = _with_range(
            df, column, by, (F.sum(value * freq) / F.sum(freq)).alias("_mean")
        )
        df = df.drop("_size", "_low", "_high")
        stddev = F.sqrt(
            F.try_divide(F.sum(freq * (value - F.col("_mean")) ** 2), F.sum(freq) - 1)
        )
    scott_bandwidth = (stddev * F.pow(F.sum(freq), -0.2)).alias("_bandwidth")
    centroid = F.when(
        stats.has_variation(value), F.sum(value * freq) / F.sum(freq)
    ).otherwise(F.min(value))
    cell = (
        F.floor((value - low) / bandwidth * cells_per_bandwidth)
        if cells_per_bandwidth
        else value
    )
    weighted_centroids = (
        _with_range(df, column, by, scott_bandwidth)
        .filter((low < high) & (bandwidth > 0))
        .groupBy(*group_keys, cell.alias("_cell"))
        .agg(F.sum(freq).alias("_mass"), centroid.alias("_centre"))
    )

    def to_grid_index(num_bandwidths: int) -> Column:
        index = (
            (F.col("_centre") + num_bandwidths * bandwidth - low)
            / (high - low)
            * (grid_size - 1)
        )
        return F.greatest(F.lit(0.0), F.least(index, F.lit(grid_size - 1.0)))

    support = F.sequence(
        F.floor(to_grid_index(-_KERNEL_CUTOFF)), F.ceil(to_grid_index(_KERNEL_CUTOFF))
    )
    position = low + grid_point * (high - low) / (grid_size - 1)
    kernel = F.exp(
        -0.5 * F.pow((position - F.col("_centre")) / bandwidth, 2)
    ) / math.sqrt(math.tau)
    kernel_sums = (
        weighted_centroids.withColumn(
            "grid_point", F.explode(support.cast("array<int>"))
        )
        .groupBy(*group_keys, grid_point)
        .agg(F.sum(F.col("_mass") * kernel).alias("_sum"))
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(grid_point, "_sum"))).alias(
                "_sum_at_point"
            )
        )
    )
    height = (
        F.try_element_at("_sum_at_point", grid_point)
        * (high - low)
        / (bins * bandwidth)
    )
    return kernel_sums.withColumn(
        "grid_point", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    ).select(
        *by,
        grid_point,
        position.alias("value"),
        F.when(height >= _FENCE_TOLERANCE, height).otherwise(0.0).alias("height"),
    )


def _count_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("n"))))


def _beyond_fences(value: Column) -> tuple[Column, Column]:
    margin = 1.5 * (F.col("q3") - F.col("q1"))
    return (
        value < F.col("q1") - margin - _FENCE_TOLERANCE,
        value > F.col("q3") + margin + _FENCE_TOLERANCE,
    )


def add_whiskers(value_counts: DataFrame, quartiles_df: DataFrame) -> DataFrame:
    """Add whiskers and outlier counts to each category's quartiles.

    ``value_counts`` holds each ``value`` with its count ``n``.
    """
    value = F.col("value")
    is_low_outlier, is_high_outlier = _beyond_fences(value)
    inlier = F.when(~is_low_outlier & ~is_high_outlier, value)
    return (
        attach_group_stats(value_counts, quartiles_df, CATEGORY_KEYS, "value_count")
        .groupBy(*CATEGORY_KEYS, "value_count", *QUARTILES)
        .agg(
            F.least(F.min(inlier), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier), "q3").alias("whisker_high"),
            _count_where(is_low_outlier).alias("low_outliers"),
            _count_where(is_high_outlier).alias("high_outliers"),
        )
    )


def _quartiles_by_category(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy(*CATEGORY_KEYS).agg(
        value_count().alias("value_count"), *quartiles()
    )


def box_stats(
    df: DataFrame, category_cols: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute exact quartiles and 1.5 * IQR whiskers for each label of each category column."""
    values = _filter_finite(df, column).withColumn("_weight", _weight(weight))
    counts = (
        unpivot_categories(values, category_cols, column, "_weight")
        .groupBy(*CATEGORY_KEYS, F.col(column).alias("value"))
        .agg(F.sum("_weight").alias("n"))
    )
    ranks = rank_counts(counts, CATEGORY_KEYS, QUARTILES.values())
    return add_whiskers(
        ranks.select(*CATEGORY_KEYS, "value", "n"), _quartiles_by_category(ranks)
    )


def box_outliers(df: DataFrame, category_cols: Sequence[str], column: str) -> DataFrame:
    """Return the rows outside the ``box_stats`` whiskers, separately for each category column."""
    values = unpivot_categories(
        _filter_finite(df, column), category_cols, ROW_ID, column
    )
    quartiles_df = _quartiles_by_category(
        value_ranks(values, CATEGORY_KEYS, column, levels=QUARTILES.values())
    )
    is_low_outlier, is_high_outlier = _beyond_fences(F.col(column))
    side = F.when(is_low_outlier, "low").otherwise("high")
    return (
        attach_group_stats(values, quartiles_df, CATEGORY_KEYS, "value_count")
        .filter(is_low_outlier | is_high_outlier)
        .select("variable", ROW_ID, "category", column, side.alias("side"))
    )
