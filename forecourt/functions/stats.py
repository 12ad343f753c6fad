"""Aggregate expressions that safely handle constant, very small or empty inputs.

Floating-point error can give a constant column a small nonzero variance, so constant columns are
detected by comparing the minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(value: Column | str) -> Column:
    return F.min(value) < F.max(value)


def mean(value: Column | str) -> Column:
    """Return the mean, with no rounding error for a constant column."""
    return (
        F.when(has_variation(value), F.avg(value))
        .otherwise(F.min(value))
        .cast("double")
    )


def std(value: Column | str) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.when(has_variation(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def sigma_threshold(value: Column | str, sigmas: float = 3.0) -> Column:
    """Return the upper outlier threshold: the mean plus ``sigmas`` standard deviations."""
    return mean(value) + sigmas * std(value)


def skewness(value: Column | str) -> Column:
    """Return bias-corrected skewness, or null for a constant column or fewer than three values."""
    n = F.count(value).cast("double")
    return F.when(
        (n > 2) & has_variation(value),
        F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    paired_x = F.when(F.col(y).isNotNull(), F.col(x).cast("double"))
    paired_y = F.when(F.col(x).isNotNull(), F.col(y).cast("double"))
    stddev_product = F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    corr = F.try_divide(F.covar_pop(paired_x, paired_y), stddev_product)
    clamped = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    return F.when(
        has_variation(paired_x) & has_variation(paired_y) & ~F.isnan(corr), clamped
    )


def bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the equal-width bin index. The last bin includes ``high``; a zero range has one bin."""
    position = F.floor((value - low) / (high - low) * bins)
    return (
        F.when(low < high, F.least(position, F.lit(bins - 1))).otherwise(0).cast("int")
    )
