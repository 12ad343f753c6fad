"""Test that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import sketches
from forecourt.operators.distributions import density_curve
from forecourt.plans import approximation
from forecourt.sources.tables import create_literal_df
from tests.brute_force import CATEGORIES, load, non_null_values
from tests.compare import assert_rows


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir) -> str:
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return odd_dir if request.param == "odd" else sample_dir


def assert_quartiles_within_rank_error(row, values: np.ndarray) -> None:
    assert values.min() <= row.q1 <= row.median <= row.q3 <= values.max()
    for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_quartiles(spark, folder):
    sales = load(folder, "listings")
    quartiles_df = approximation.approx_numeric_quartiles(spark, folder)
    assert quartiles_df.count() == 5
    for row in quartiles_df.collect():
        values = np.array(non_null_values(sales, row.column_name))
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert_quartiles_within_rank_error(row, values)


def test_box_stats(spark, folder):
    prices = defaultdict(list)
    for sale in load(folder, "listings"):
        for name in CATEGORIES:
            if None not in (sale[name], sale["selling_price"]):
                prices[name, sale[name]].append(sale["selling_price"])
    boxes = approximation.approx_price_box_stats(spark, folder).collect()
    assert sorted((box.variable, box.category) for box in boxes) == sorted(prices)
    for box in boxes:
        values = np.array(prices[box.variable, box.category])
        assert_quartiles_within_rank_error(box, values)
        iqr_margin = 1.5 * (box.q3 - box.q1) + 1e-9
        inliers = values[
            (values >= box.q1 - iqr_margin) & (values <= box.q3 + iqr_margin)
        ]
        assert (box.whisker_low, box.whisker_high) == (
            min(box.q1, *inliers),
            max(box.q3, *inliers),
        )
        assert (box.price_count, box.outlier_count) == (
            len(values),
            len(values) - len(inliers),
        )


def test_distinct_counts(spark, folder):
    sales = load(folder, "listings")
    values = {name: non_null_values(sales, name) for name in list(sales[0])[1:]}
    values["whole_record"] = [tuple(sale.values())[1:] for sale in sales]
    rows = approximation.approx_distinct_counts(spark, folder).collect()
    assert [row.column_name for row in rows] == list(values)
    for name, count, estimate in rows:
        distinct_count = len(set(values[name]))
        assert count == len(values[name])
        assert abs(estimate - distinct_count) <= max(1, 0.05 * distinct_count)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    input_df = spark.range(60_000).select(
        F.col("id").alias("a"), F.lit(None).cast("string").alias("b")
    )
    baseline_df, with_duplicates_df = (
        sketches.approx_cardinality(df).drop("value_count")
        for df in (input_df.coalesce(1), input_df.union(input_df).repartition(5))
    )
    assert_rows(baseline_df, with_duplicates_df)
    assert dict(baseline_df.collect())["b"] == 0


def test_frequent_names(spark, folder):
    counts = Counter(non_null_values(load(folder, "listings"), "car_name"))
    non_null_count = counts.total()
    expected = [
        (name, count, non_null_count)
        for name, count in counts.items()
        if count * 200 >= non_null_count
    ]
    assert_rows(approximation.approx_frequent_names(spark, folder), expected)


def test_label_at_frequency_threshold_is_retained_after_long_tail(spark):
    label = F.when(F.col("id") < 100, "common").otherwise(F.col("id").cast("string"))
    names_df = spark.range(20_000, numPartitions=4).select(label.alias("name"))
    assert_rows(sketches.frequent_labels(names_df, "name"), [("common", 100, 20_000)])


def test_all_null_column_has_no_quartiles_or_frequent_labels(spark):
    all_null_df = create_literal_df(spark, [(None, None)], "x double, name string")
    assert_rows(
        sketches.approx_describe(all_null_df), [("x", 0, None, None, None, None, None)]
    )
    assert sketches.frequent_labels(all_null_df, "name").isEmpty()


def exact_density(values: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_sums = np.array(
        [np.exp(-0.5 * ((x - values) / bandwidth) ** 2).sum() for x in grid]
    )
    return grid, kernel_sums / math.sqrt(math.tau) * np.ptp(values) / (bins * bandwidth)


def test_error_density(spark, folder):
    errors = defaultdict(list)
    for row in load(folder, "run_predictions"):
        if None not in (row["actual_price"], row["predicted_price"]):
            errors[row["model_name"]].append(
                row["actual_price"] - row["predicted_price"]
            )
    curves = defaultdict(list)
    for row in sorted(approximation.approx_error_density(spark, folder).collect()):
        curves[row.model_name].append(row)
    assert set(curves) == {
        name for name, values in errors.items() if len(set(values)) > 1
    }
    for name, curve in curves.items():
        grid, heights = exact_density(np.array(errors[name]), bins=20)
        assert [row.grid_point for row in curve] == list(range(200))
        assert [row.error_value for row in curve] == pytest.approx(grid, abs=1e-9)
        assert [row.height for row in curve] == pytest.approx(
            heights, abs=0.003 * heights.max()
        )


def test_binned_density_is_accurate_when_peak_falls_between_grid_points(spark):
    values = np.append(np.random.default_rng(5).normal(size=30_000), [-4001.0, 6000.0])
    df = create_literal_df(spark, ((value,) for value in values.tolist()), "x double")
    curve = (
        density_curve(df, "x", cells_per_bandwidth=64).orderBy("grid_point").collect()
    )
    _, heights = exact_density(values, bins=25)
    assert [row.height for row in curve] == pytest.approx(
        heights, abs=0.003 * heights.max()
    )
