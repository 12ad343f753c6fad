"""Run exploratory analysis on the feature table: write data for ten charts and a market summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import (
    struct_array,
    unpivot_categories,
    numeric_columns,
    explode_records,
    union_all,
)
from forecourt.jobs.features import read_features
from forecourt.operators import distributions, relationships
from forecourt.operators.profiling import extreme_ids, extreme_rows
from forecourt.operators.quantiles import quantile, rank_counts, value_mean
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.versions import Output
from forecourt.vehicles import AMOUNTS, CATEGORIES, PRICE, SCATTER_CHARTS

MAX_PLOT_POINTS = 2000


def run(out: Output, features: Output) -> None:
    """Write the chart data and market summary.

    Outputs that depend only on categories and prices share one frequency table. The summary
    statistics, scatter plot extents and extreme rows share a second aggregation.
    """
    table = read_features(features)

    def write_price_charts() -> tuple[DataFrame, DataFrame]:
        counts = materialize(
            table.groupBy(*CATEGORIES, PRICE).agg(F.count("*").alias("n"))
        )
        value_counts = counts.withColumnRenamed(PRICE, "value")
        category_stats = materialize(
            unpivot_categories(value_counts, CATEGORIES, "value", "n")
            .groupBy("variable", "category")
            .agg(value_mean().alias("mean_price"), F.sum("n").alias("rows"))
        )
        out.write_reports(
            box_plots=lambda: distributions.box_stats(
                counts, CATEGORIES, PRICE, weight="n"
            ),
            price_density=lambda: distributions.density_curve(
                counts, PRICE, weight="n"
            ),
            price_histogram=lambda: distributions.histogram(counts, PRICE, weight="n"),
            price_by_fuel=lambda: _category_means(category_stats, "fuel_type"),
            price_by_transmission=lambda: _category_means(
                category_stats, "transmission"
            ),
        )
        return (
            rank_counts(
                value_counts.groupBy("value").agg(F.sum("n").alias("n")), [], [0.5]
            ),
            category_stats,
        )

    def write_overview() -> DataFrame:
        summary = _summarize_table(table)
        scatter_args = (table, SCATTER_CHARTS, PRICE)
        extents = summary.select(F.inline("extents"))
        out.write_reports(
            scatter_grid=lambda: relationships.scatter_grid(
                *scatter_args, extents=extents
            ),
            scatter_points=lambda: relationships.scatter_points(
                *scatter_args, MAX_PLOT_POINTS, extents=extents
            ),
            extreme_listings=lambda: extreme_rows(
                table, AMOUNTS, summary.first().extreme_ids
            ),
        )
        return summary.select(F.inline("facts"))

    def write_correlations() -> None:
        matrix = relationships.correlation_matrix(table, numeric_columns(table))
        out.write_csv("correlations", matrix)

    (ranks, category_stats), facts, _ = run_concurrently(
        out.spark, write_price_charts, write_overview, write_correlations
    )
    median = ranks.agg(
        explode_records([_build_fact("distribution", PRICE, "median", quantile(0.5))])
    )
    category_key = F.col("variable"), F.col("category")
    category_facts = explode_records(
        _build_fact(*category_key, metric, F.col(metric))
        for metric in ("mean_price", "rows")
    )
    out.write_csv(
        "market_facts",
        union_all([facts, median, category_stats.select(category_facts)]),
    )


def _category_means(category_stats: DataFrame, column: str) -> DataFrame:
    means = category_stats.filter(F.col("variable") == column).select(
        "category", "mean_price"
    )
    return means.toDF(column, "mean").orderBy(F.desc_nulls_last("mean"), column)


def _build_fact(
    section: Column | str, subject: Column | str, metric: str, value: Column
) -> dict:
    return {
        "section": F.lit(section),
        "subject": F.lit(subject),
        "metric": F.lit(metric),
        "fact_value": value.cast("double"),
    }


def _summarize_table(table: DataFrame) -> DataFrame:
    """Materialize a single summary row with ``facts``, scatter ``extents`` and ``extreme_ids``."""
    facts = [
        _build_fact("size", "listings", "rows", F.count("*")),
        _build_fact("distribution", PRICE, "mean", stats.mean(PRICE)),
        _build_fact("distribution", PRICE, "skewness", stats.skewness(PRICE)),
        *(
            _build_fact("correlation", x, "pearson", stats.pearson(x, PRICE))
            for x in SCATTER_CHARTS
        ),
        *(_build_fact("extreme", name, "max", F.max(name)) for name in AMOUNTS),
    ]
    return materialize(
        table.agg(
            struct_array(facts).alias("facts"),
            relationships.chart_extents(SCATTER_CHARTS, PRICE).alias("extents"),
            extreme_ids(AMOUNTS).alias("extreme_ids"),
        )
    )
