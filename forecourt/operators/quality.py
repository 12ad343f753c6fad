"""Data quality checks for invalid and unusual values. Rows are reported, not changed or dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import ROW_ID, any_of, alias_columns, explode_records
from forecourt.operators.census import FrequencyTable
from forecourt.operators.joins import attach_group_stats
from forecourt.operators.profiling import most_frequent
from forecourt.runtime import materialize
from forecourt.vehicles import AMOUNTS, AS_OF_YEAR, PRICE


class Check(NamedTuple):
    """A row-level data quality rule. ``impossible`` distinguishes invalid values from rare ones."""

    name: str
    column: str
    fails: Column
    threshold: float | None = None
    impossible: bool = False


def negative_checks(columns: Sequence[str]) -> list[Check]:
    return [
        Check("negative", name, F.col(name) < 0, 0, impossible=True) for name in columns
    ]


def future_year_check(column: str, as_of: int = AS_OF_YEAR) -> Check:
    return Check("future_year", column, F.col(column) > as_of, as_of, impossible=True)


def cross_column_check(name: str, column: str, upper_bound_col: str) -> Check:
    return Check(name, column, F.col(column) > F.col(upper_bound_col))


def outlier_checks(
    df: DataFrame, columns: Sequence[str], sigmas: float = 3.0
) -> list[Check]:
    """Build checks for values above each column's mean + sigmas * stddev. Low values never fail."""
    thresholds = df.agg(
        *(stats.sigma_threshold(name, sigmas) for name in columns)
    ).first()
    return list(map(_outlier_check, columns, thresholds))


def outlier_checks_from_frequencies(
    frequencies: FrequencyTable, columns: Sequence[str], sigmas: float = 3.0
) -> list[Check]:
    """Like ``outlier_checks``, but without a table scan."""
    ranges = frequencies.ranges().filter(F.col("column_name").isin(*columns))
    thresholds = dict(
        ranges.select("column_name", F.col("mean") + sigmas * F.col("std")).collect()
    )
    return [_outlier_check(name, thresholds.get(name)) for name in columns]


def _outlier_check(column: str, threshold: float | None) -> Check:
    return Check(
        "outlier", column, F.col(column) > F.lit(threshold).cast("double"), threshold
    )


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of failing rows, computed in a single pass."""
    counts = df.agg(
        F.array(*(F.count_if(check.fails) for check in checks)).alias("failures")
    )
    return counts.select(
        explode_records(
            {
                "check_name": F.lit(check.name),
                "column_name": F.lit(check.column),
                "threshold": F.lit(check.threshold).cast("double"),
                "row_count": F.col("failures")[index],
                "impossible": F.lit(check.impossible) & (F.col("failures")[index] > 0),
            }
            for index, check in enumerate(checks)
        )
    )


def failing_rows(df: DataFrame, flags: Mapping[str, Sequence[Check]]) -> DataFrame:
    """Return the ids of rows that fail any check, with one flag column per named set of checks."""
    flag_exprs = {
        name: any_of(check.fails for check in checks) for name, checks in flags.items()
    }
    return df.select(ROW_ID, *alias_columns(flag_exprs)).filter(
        any_of(F.col(name) for name in flags)
    )


def above_showroom_check() -> Check:
    return cross_column_check("above_showroom", PRICE, "present_price")


def audit_sales(sales: DataFrame, outliers: Sequence[Check] | None = None) -> DataFrame:
    """Count negative amounts, future years, sales above the showroom price and high outliers.

    Pass ``outliers`` to reuse precomputed outlier checks.
    """
    checks = [
        *negative_checks(AMOUNTS),
        future_year_check("car_year"),
        above_showroom_check(),
        *(outlier_checks(sales, AMOUNTS) if outliers is None else outliers),
    ]
    return count_failures(sales, checks)


def unusual_sales(sales: DataFrame) -> DataFrame:
    """Return the ids of sales that fail an ``audit_sales`` check, with a flag for each reason."""
    selling_check, present_check, kms_check = outlier_checks(sales, AMOUNTS)
    flags = {
        "negative_value": negative_checks(AMOUNTS),
        "future_year": [future_year_check("car_year")],
        "above_showroom": [above_showroom_check()],
        "selling_outlier": [selling_check],
        "present_outlier": [present_check],
        "kms_outlier": [kms_check],
    }
    return failing_rows(sales, flags)


def compare_column(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """Return the old and new value for each row of ``after``. ``finding`` is null if unchanged."""
    old_df = before.select(
        ROW_ID, F.col(column).alias("value_before"), F.lit(True).alias("known")
    )
    new_df = after.select(ROW_ID, F.col(column).alias("value_after"))
    old = F.col("value_before")
    new = F.col("value_after")
    finding = (
        F.when(F.col("known").isNull(), "unmatched")
        .when(old.isNull() & new.isNotNull(), "filled")
        .when(old.isNotNull() & new.isNull(), "lost")
        .when(old != new, "changed")
    )
    return new_df.join(old_df, ROW_ID, "left").select(
        ROW_ID, finding.alias("finding"), old, new
    )


def check_column_preserved(
    before: DataFrame, after: DataFrame, column: str
) -> DataFrame:
    """Return the rows of ``after`` that are missing from ``before`` or whose value changed."""
    return compare_column(before, after, column).filter(F.col("finding").isNotNull())


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find labels that differ only in case or whitespace, with their most frequent spelling."""
    normalised = F.trim(F.regexp_replace(F.lower(column), r"[ \t\n\r\xA0]+", " "))
    spellings = materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .select(column, normalised.alias("plain_name"), "row_count")
    )
    variant_groups = (
        spellings.groupBy("plain_name")
        .agg(
            F.count("*").alias("spellings"),
            most_frequent(column, "row_count").alias("usual_name"),
        )
        .filter(F.col("spellings") > 1)
    )
    return attach_group_stats(spellings, variant_groups, ["plain_name"], "spellings")
