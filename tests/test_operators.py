"""Edge case tests for the profiling, cleaning, exploration and evaluation operators."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions.columns import nan_to_null
from forecourt.operators import (
    cleaning,
    distributions,
    duplicates,
    evaluation,
    profiling,
    quality,
    relationships,
    requests,
    segments,
)
from forecourt.plans import tables
from tests.compare import assert_rows

SCORED_SCHEMA = "row_id bigint, actual_price double, predicted_price double"
METRICS_SCHEMA = "model_name string, r2 double, rmse double"


def test_quartiles_are_interpolated_and_null_for_all_null_column(table):
    df = table("x bigint, gap double", *((x, math.nan) for x in (1, 2, 4, 10, None)))
    expected = [
        ("x", 4, 4, 0, 4.25, math.sqrt(16.25), 1.0, 1.75, 3.0, 5.5, 10.0),
        ("gap", 0, 0, 0, *[None] * 7),
    ]
    assert_rows(profiling.describe_numeric(nan_to_null(df)), expected)


@pytest.mark.parametrize("schema, value", [("x bigint", 3), ("x string", "a")])
def test_profile_handles_numeric_only_string_only_and_empty_tables(
    table, schema, value
):
    for rows, expected in (([value, value], (2, 1, 1)), ([], (0, 0, 0))):
        profile_df = profiling.full_profile(table(schema, *rows)).columns
        assert_rows(
            profile_df.select("row_count", "surplus_rows", "distinct_count"), [expected]
        )


def test_imputation_strategy_depends_on_column_type(table):
    early, late = date(2020, 1, 9), date(2020, 1, 10)
    df = table(
        "whole bigint, `list price` decimal(5,2), value string, "
        "day date, sold boolean, none string",
        (1, Decimal("1.25"), "b", late, True, None),
        (2, Decimal("2.25"), "a", early, True, None),
        (None,) * 6,
    )
    expected = [
        (1.0, 1.25, "b", late, True, None),
        (2.0, 2.25, "a", early, True, None),
        (1.5, 1.75, "a", early, True, None),
    ]
    assert_rows(cleaning.clean(df), expected)


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = cleaning.clean(tables.sales(spark, odd_dir))
    assert_rows(cleaning.clean(cleaned_df), cleaned_df, tolerance=0)


def test_duplicate_detection_is_null_safe(table):
    df = table(
        "row_id bigint, name string, x double",
        *((n, "a", None) for n in (9, 4, 6)),
        (1, "a ", None),
    )
    assert_rows(duplicates.duplicate_count(df), [(1, 2)])
    assert_rows(duplicates.drop_duplicates(df).select("row_id"), [(1,), (4,)])
    duplicates_df = duplicates.duplicate_rows(df).select(
        "row_id", "sort_position", "first_row_id", "copies"
    )
    assert_rows(duplicates_df, [(4, 1, 4, 3), (6, 2, 4, 3), (9, 3, 4, 3)])


def test_duplicate_examples_match_first_ten_duplicate_rows(spark, odd_dir):
    sales_df = tables.sales(spark, odd_dir)
    examples_df = duplicates.duplicate_examples(
        sales_df, duplicates.repeated_records(sales_df)
    )
    first_ten_df = duplicates.duplicate_rows(sales_df).filter("sort_position <= 10")
    assert_rows(examples_df, first_ten_df.select(*examples_df.columns))


def test_outlier_checks_flag_only_high_values_in_non_constant_columns(table):
    rows = [(0.0, 0.0, 0.1, None)] * 42 + [(1000.0, -1000.0, 0.1, 5.0)]
    df = table("high double, low double, flat double, lone double", *rows)
    counts_df = quality.count_failures(df, quality.outlier_checks(df, df.columns))
    expected = [
        ("high", 1, False),
        ("low", 0, False),
        ("flat", 0, False),
        ("lone", 0, True),
    ]
    assert_rows(
        counts_df.select("column_name", "row_count", F.isnull("threshold")), expected
    )


def test_imputed_target_is_reported_as_changed(table):
    raw_df = table(
        "row_id bigint, name string, price double",
        (1, "a", 2.0),
        (2, "b", None),
        (3, "a", 2.0),
    )
    assert_rows(
        cleaning.cleaning_summary(raw_df, "price"), [(3, 2, 1, 1, 2, 2, 1, False)]
    )


def test_extreme_rows_breaks_ties_by_lowest_row_id(table):
    df = table(
        "row_id bigint, x bigint, gap double",
        (7, 5, None),
        (-3, 5, None),
        (-9, -(2**63), None),
    )
    assert_rows(profiling.extreme_rows(df, ["x", "gap"]), [("x", -3, 5, None)])


def test_skewness_applies_small_sample_correction(table):
    shape = distributions.distribution_shape(
        table("x bigint", 1, 2, 4, 10), "x"
    ).first()
    assert (shape.median, shape.skewness) == (3, pytest.approx(1.469335))


def test_histogram_handles_boundary_constant_and_null_values(table):
    def get_bin_counts(*values) -> list[int]:
        bins = distributions.histogram(
            table("x double", *values), "x", bins=5
        ).collect()
        return [row.row_count for row in sorted(bins)]

    assert get_bin_counts(0.0, 10.0) == [1, 0, 0, 0, 1]
    assert get_bin_counts(3.0, 3.0, None) == [2]
    assert get_bin_counts(None) == []


def test_density_curve_is_empty_for_constant_column(table):
    assert distributions.density_curve(table("x double", 0.1, 0.1, 0.1), "x").isEmpty()


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(table):
    rows = [(0.1, float(n)) for n in range(49)] + [(7.0, None)]
    df = table("x double, y double", *rows).repartition(7)
    expected = [
        ("x", "x", 50, 1.0),
        ("x", "y", 49, None),
        ("y", "x", 49, None),
        ("y", "y", 49, 1.0),
    ]
    assert_rows(relationships.correlation_matrix(df, ["x", "y"]), expected)
    assert_rows(relationships.target_correlations(df, ["x"], "y"), [("x", None)])


def test_category_summary_excludes_null_labels_and_counts_null_targets(table):
    df = table("fuel string, price double", (None, 9.0), ("a", 2.0), ("a", None))
    assert_rows(
        segments.category_summary(df, ["fuel"], "price"), [("fuel", "a", 2.0, 2)]
    )


def test_r2_is_null_for_constant_prices_and_can_be_negative(table):
    def compute_r2(*rows) -> float | None:
        return evaluation.regression_metrics(table(SCORED_SCHEMA, *rows)).first().r2

    assert compute_r2((1, 0.1, 1.0), (2, 0.1, 2.0), (3, 0.1, 3.0)) is None
    assert compute_r2((1, 1.0, 3.0), (2, 3.0, 1.0)) == -3


@pytest.mark.parametrize(
    "others, chosen",
    [
        ([("B", 0.795, 1.9)], "B"),
        ([("B", 0.79, 1.9)], "A"),
        ([("B", 0.795, 2.0)], "A"),
        ([("B", None, 1.0)], "A"),
        ([("B", 0.799, 2.1), ("C", 0.798, 1.0)], "A"),
        ([], "A"),
    ],
)
def test_r2_near_tie_is_broken_by_lower_rmse(table, others, chosen):
    metrics_df = table(METRICS_SCHEMA, ("A", 0.8, 2.0), *others)
    assert evaluation.best_model(metrics_df).first().model_name == "A"
    assert evaluation.best_model_near_tie(metrics_df).first().chosen_model == chosen


def test_price_bands_are_clamped_at_zero_and_null_for_negative_predictions(table):
    scored_df = table(
        SCORED_SCHEMA, (1, 7.5, 6.0), (2, None, 1.0), (3, 0.5, -1.0), (4, 1.0, None)
    )
    expected = [
        ("ok", 4.5, 7.5),
        ("ok", 0.0, 2.5),
        ("negative", None, None),
        ("missing", None, None),
    ]
    assert_rows(
        evaluation.with_price_bands(scored_df).select(
            "status", "band_low", "band_high"
        ),
        expected,
    )


def test_requests_are_cast_to_schema_and_defaults_are_optional(table):
    partial_df = table(
        "driven_kms int, request_id bigint, present_price string", (-1, 1, "0")
    )
    assert_rows(requests.conform_requests(partial_df), [(1, 0.0, -1, *[None] * 5, 0)])
    with_defaults = (1, 0.0, -1, 0, 5, "Petrol", "Dealer", "Manual", 5)
    assert_rows(
        requests.validate_requests(partial_df), [(*with_defaults, True, True, False)]
    )


def test_extrapolation_flags_only_values_strictly_above_training_max(table):
    df = table(
        "request_id bigint, a double, b double",
        (1, 92.6, 1.0),
        (2, 93.0, 1.0),
        (2, 93.0, 1.0),
    )
    assert_rows(
        requests.flag_extrapolation(df, {"a": 92.6, "b": None}), [(2, "a", 93.0, 92.6)]
    )
