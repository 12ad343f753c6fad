"""Correlations and scatter chart data for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import (
    ROW_ID,
    all_of,
    struct_array,
    seeded_sort_key,
    alias_columns,
    aggregate_numeric_columns,
    explode_records,
    append_null_row,
)
from forecourt.operators.ordering import top_k_per_group
from forecourt.operators.profiling import range_measures
from forecourt.runtime import materialize

# Maps each scatter chart's x column to its hue column, or to None if it has no hue.
Charts = Mapping[str, str | None]


def _aggregate_with_target(
    df: DataFrame, columns: Sequence[str], target: str, name: str, **measures: Column
) -> DataFrame:
    measures[name] = stats.pearson("value", "_target")
    return aggregate_numeric_columns(
        df.withColumn("_target", F.col(target)), columns, measures, keep=["_target"]
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the Pearson correlation of each column with the target."""
    return _aggregate_with_target(df, columns, target, "pearson")


def scale_report(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's range, spread and correlation with the target in a single pass."""
    report = _aggregate_with_target(
        df, columns, target, "target_correlation", **range_measures()
    )
    return report.withColumnRenamed("column_name", "feature")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered pair of columns, using pairwise-complete rows."""
    index_pairs = combinations_with_replacement(range(len(columns)), 2)
    pairs_sql = ", ".join(f"struct({i} AS i, {j} AS j)" for i, j in index_pairs)
    i = F.col("i")
    j = F.col("j")
    names = F.lit(list(columns))
    upper_triangle = (
        append_null_row(df)
        .select(F.array(*columns).cast("array<double>").alias("values"))
        .select("values", F.expr(f"inline(array({pairs_sql}))"))
        .withColumns({"x": F.get("values", i), "y": F.get("values", j)})
        .groupBy(i, j)
        .agg(
            F.regr_count("x", "y").alias("pair_count"),
            stats.pearson("x", "y").alias("pearson"),
        )
    )
    full_matrix = upper_triangle.withColumn(
        "first", F.explode(F.array_distinct(F.array(i, j)))
    )
    labels = {
        "x_column": names[F.col("first")],
        "y_column": names[i + j - F.col("first")],
    }
    return full_matrix.select(*alias_columns(labels), "pair_count", "pearson")


def _point(x: str, hue: str | None) -> dict[str, Column]:
    return {
        "x_column": F.lit(x),
        "x": F.col(x).cast("double"),
        "hue": F.col(hue).cast("string") if hue else F.lit("all"),
    }


def _points(df: DataFrame, charts: Charts, y: str, *keep: str) -> DataFrame:
    """Return one point per chart and input row, dropping those with a null x, y or hue."""
    points = explode_records(_point(x, hue) for x, hue in charts.items())
    exploded = df.select(*keep, F.col(y).cast("double").alias("y"), points)
    return exploded.dropna(subset=["x", "y", "hue"])


def chart_extents(charts: Charts, y: str) -> Column:
    """Return an aggregate expression for each non-empty chart's point count and axis ranges."""

    def build_extent(x: str, hue: str | None) -> dict[str, Column]:
        point = {**_point(x, hue), "y": F.col(y).cast("double")}
        is_complete = all_of(field.isNotNull() for field in point.values())
        bounds = {
            f"{axis}_{bound}": agg_func(F.when(is_complete, point[axis]))
            for bound, agg_func in (("low", F.min), ("high", F.max))
            for axis in "xy"
        }
        return {
            "x_column": point["x_column"],
            "points": F.count_if(is_complete),
            **bounds,
        }

    extents = struct_array(build_extent(x, hue) for x, hue in charts.items())
    return F.filter(extents, lambda chart: chart["points"] > 0)


def scatter_extents(df: DataFrame, charts: Charts, y: str) -> DataFrame:
    """Return ``chart_extents`` as a DataFrame with one row per non-empty chart."""
    return df.agg(chart_extents(charts, y).alias("extents")).select(F.inline("extents"))


def scatter_points(
    df: DataFrame,
    charts: Charts,
    y: str,
    max_rows: int | None = None,
    seed: int = 42,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Return each chart's non-null points, optionally downsampled to ``max_rows`` per chart.

    Sampling keeps the points with the lowest ``seeded_sort_key``. Pass ``extents`` to reuse a
    precomputed ``scatter_extents`` result.
    """
    points = _points(df, charts, y, ROW_ID)
    if max_rows is not None:
        extents = scatter_extents(df, charts, y) if extents is None else extents
        sizes = dict(extents.select("x_column", "points").collect())
        points = _bottom_k_sample(points, sizes, max_rows, seeded_sort_key(seed))
    return points.select("x_column", ROW_ID, "x", F.col("y").alias(y), "hue")


def _bottom_k_sample(
    points: DataFrame, sizes: Mapping[str, int], k: int, sort_key: Column
) -> DataFrame:
    """Return the ``k`` points with the lowest ``sort_key`` in each chart.

    Only points within a hash threshold are ranked. It is raised until every chart has enough.
    """
    target_size = 2 * k
    while True:
        threshold = F.lit(None)
        for chart, size in sizes.items():
            max_digest = f"{min(16**32 * target_size // size, 16**32 - 1):032x}"
            threshold = F.when(F.col("x_column") == chart, max_digest).otherwise(
                threshold
            )
        candidates = materialize(points.filter(sort_key <= threshold))
        counts = dict(candidates.groupBy("x_column").count().collect())
        if all(
            counts.get(chart, 0) >= k or target_size >= size
            for chart, size in sizes.items()
        ):
            return top_k_per_group(candidates, ["x_column"], [sort_key], k, "_place")
        target_size *= 4


def scatter_grid(
    df: DataFrame,
    charts: Charts,
    y: str,
    bins: int = 25,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram of all points for each chart and hue."""
    points = _points(df, charts, y)
    extents = scatter_extents(df, charts, y) if extents is None else extents
    bin_indices = {
        f"{axis}_bin": stats.bin_index(
            F.col(axis), F.col(f"{axis}_low"), F.col(f"{axis}_high"), bins
        )
        for axis in "xy"
    }
    return (
        points.join(F.broadcast(extents), "x_column")
        .groupBy("x_column", "hue", *alias_columns(bin_indices))
        .agg(F.count("*").alias("row_count"))
    )
