"""Statistics derived from the frequency table must match those computed from the rows."""

from __future__ import annotations

import pytest

from forecourt.operators import cleaning, duplicates, profiling, quality
from forecourt.operators.census import build_frequency_table
from forecourt.plans import preparation, tables
from forecourt.vehicles import EXPECTED_VALUES
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def cleaning_output(spark, odd_dir):
    return tables.new_workspace(spark, odd_dir).run("clean")


def test_shape_ranges_and_labels_match_row_level_profiling(spark, odd_dir):
    sales = tables.sales(spark, odd_dir)
    frequencies = build_frequency_table(sales)
    assert_rows(
        frequencies.shape(), profiling.table_profile(sales).drop("column_count")
    )
    assert_rows(frequencies.ranges(), profiling.range_summary(sales))
    assert_rows(frequencies.labels(), profiling.label_counts(sales))


def test_stddev_is_stable_for_large_mean_and_null_for_single_value(table):
    rows = [(1e12 + 1, 0.1, 5), (1e12 + 2, 0.1, None), (1e12 + 3, 0.1, None)]
    ranges = build_frequency_table(
        table("huge double, constant double, single int", *rows)
    ).ranges()
    stddevs = dict(ranges.select("column_name", "std").collect())
    assert stddevs == {"huge": 1.0, "constant": 0.0, "single": None}


def test_imputed_nulls_are_counted_under_fill_value(table):
    rows = [(1, None, None, None), (2, 7, "a", None), (3, 8, "b", None)]
    frequencies = build_frequency_table(
        table("row_id bigint, x int, s string, blank string", *rows)
    )
    filled = frequencies.filled({"x": 8.0, "s": "b", "blank": None})
    assert_rows(filled.numbers(), [("x", 7.0, 1), ("x", 8.0, 2)])
    assert_rows(filled.first_rows(["s", "blank"]), [("s", "a", 2), ("s", "b", 1)])


def test_cleaning_reports_match_imputed_rows(spark, odd_dir, cleaning_output):
    sales = tables.sales(spark, odd_dir)
    read_report = cleaning_output.read
    filled = cleaning.fill_nulls(sales, cleaning.fill_values(sales))
    assert_rows(read_report("value_audit"), quality.audit_sales(filled))
    assert_rows(
        read_report("label_audit"), profiling.check_domains(filled, EXPECTED_VALUES)
    )
    assert_rows(read_report("repeated_rows"), duplicates.duplicate_rows(filled))
    assert_matches_sql(
        read_report("summary"), preparation.CLEANING_SUMMARY_SQL, odd_dir
    )


def test_domain_check_accepts_integers_cast_to_double_by_imputation(cleaning_output):
    owners = (
        cleaning_output.read("label_audit").filter("column_name = 'owners'").collect()
    )
    assert any(row.expected for row in owners)
    assert all(
        row.expected == (float(row.label) in EXPECTED_VALUES["owners"])
        for row in owners
    )
