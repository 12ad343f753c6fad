"""Check column names, types and rows against DuckDB for every query expressible in SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.plans import (
    accuracy,
    exploration,
    inspection,
    loading,
    preparation,
    pricing,
    streams,
    training,
    updating,
)
from tests.compare import assert_matches_sql, get_query_plan
from tests.conftest import LARGE_DATA_CONF, settings

CASES = [
    (loading.ingest_listing_files, loading.ACCEPTED_RECORDS_SQL),
    (loading.quarantined_lines, loading.QUARANTINED_LINES_SQL),
    (loading.listing_file_load_report, loading.LOAD_REPORT_SQL),
    (loading.infer_csv_column_types, loading.COLUMN_TYPES_SQL),
    (loading.export_sales, loading.EXPORTED_SALES_SQL),
    (loading.read_csv_files, loading.CSV_READINGS_SQL),
    (inspection.inspect_listings, inspection.SALES_PROFILE_SQL),
    (inspection.profile_order_lines, inspection.ORDER_LINES_PROFILE_SQL),
    (inspection.table_profile, inspection.TABLE_PROFILE_SQL),
    (inspection.null_counts, inspection.NULL_COUNTS_SQL),
    (inspection.cardinality, inspection.CARDINALITY_SQL),
    (inspection.describe_numeric, inspection.NUMERIC_SUMMARY_SQL),
    (inspection.range_summary, inspection.RANGE_SUMMARY_SQL),
    (inspection.first_sales, inspection.FIRST_SALES_SQL),
    (inspection.label_value_counts, inspection.LABEL_COUNTS_SQL),
    (inspection.column_domains, inspection.COLUMN_DOMAINS_SQL),
    (inspection.duplicate_count, inspection.DUPLICATE_COUNT_SQL),
    (inspection.duplicate_listing_rows, inspection.DUPLICATE_ROWS_SQL),
    (inspection.audit_unusual_values, inspection.VALUE_AUDIT_SQL),
    (inspection.unusual_listing_rows, inspection.UNUSUAL_ROWS_SQL),
    (inspection.name_spelling_variants, inspection.SPELLING_VARIANTS_SQL),
    (preparation.clean_listings, preparation.CLEANED_SALES_SQL),
    (preparation.cleaning_summary, preparation.CLEANING_SUMMARY_SQL),
    (preparation.build_feature_table, preparation.FEATURE_TABLE_SQL),
    (preparation.impute_median, preparation.MEDIAN_FILLED_SQL),
    (preparation.impute_mode, preparation.MODE_FILLED_SQL),
    (preparation.drop_duplicates, preparation.DISTINCT_SALES_SQL),
    (preparation.derive_age, preparation.SALES_WITH_AGE_SQL),
    (preparation.renumber_rows, preparation.NUMBERED_SALES_SQL),
    (exploration.explore_market, exploration.MARKET_FACTS_SQL),
    (exploration.feature_scale_report, exploration.FEATURE_SCALES_SQL),
    (exploration.price_correlations, exploration.PRICE_CORRELATIONS_SQL),
    (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    (exploration.price_distribution, exploration.PRICE_DISTRIBUTION_SQL),
    (exploration.event_value_distribution, exploration.EVENT_DISTRIBUTION_SQL),
    (exploration.price_histogram, exploration.PRICE_HISTOGRAM_SQL),
    (exploration.price_density_curve, exploration.PRICE_DENSITY_SQL),
    (exploration.price_box_stats, exploration.BOX_STATS_SQL),
    (exploration.price_box_outliers, exploration.BOX_OUTLIERS_SQL),
    (exploration.category_price_summary, exploration.CATEGORY_PRICES_SQL),
    (exploration.price_by_fuel, exploration.PRICE_BY_FUEL_SQL),
    (exploration.automatic_sales, exploration.AUTOMATIC_SALES_SQL),
    (exploration.extreme_listings, exploration.EXTREME_LISTINGS_SQL),
    (exploration.scatter_sample, exploration.SCATTER_SAMPLE_SQL),
    (exploration.scatter_density_grid, exploration.SCATTER_GRID_SQL),
    (exploration.segment_price_table, exploration.SEGMENT_PRICES_SQL),
    (exploration.car_name_price_summary, exploration.NAME_PRICES_SQL),
    (exploration.depreciation_by_age, exploration.DEPRECIATION_SQL),
    (accuracy.residuals, accuracy.RESIDUALS_SQL),
    (accuracy.model_leaderboard, accuracy.LEADERBOARD_SQL),
    (accuracy.best_model, accuracy.BEST_MODEL_SQL),
    (accuracy.best_model_near_tie, accuracy.NEAR_TIE_SQL),
    (accuracy.prediction_diagnostics, accuracy.DIAGNOSTICS_SQL),
    (accuracy.largest_errors, accuracy.LARGEST_ERRORS_SQL),
    (accuracy.error_histogram, accuracy.ERROR_HISTOGRAM_SQL),
    (accuracy.errors_by_segment, accuracy.SEGMENT_ERRORS_SQL),
    (accuracy.errors_by_price_decile, accuracy.DECILE_ERRORS_SQL),
    (accuracy.actual_vs_predicted_grid, accuracy.ACTUAL_VS_PREDICTED_SQL),
    (accuracy.prediction_price_bands, accuracy.PRICE_BANDS_SQL),
    (accuracy.price_band_coverage, accuracy.BAND_COVERAGE_SQL),
    (pricing.validate_requests, pricing.VALIDATED_REQUESTS_SQL),
    (pricing.request_domain_violations, pricing.DOMAIN_VIOLATIONS_SQL),
    (pricing.flag_extrapolation, pricing.EXTRAPOLATION_SQL),
    (pricing.request_display_labels, pricing.DISPLAY_LABELS_SQL),
    (pricing.encode_requests, pricing.ENCODED_REQUESTS_SQL),
    (pricing.request_support_by_segment, pricing.SEGMENT_SUPPORT_SQL),
    (pricing.monitor_request_drift, pricing.REQUEST_DRIFT_SQL),
    (updating.target_preserved_check, updating.CHANGED_PRICES_SQL),
    (updating.upsert_listing_updates, updating.MERGED_SALES_SQL),
    (updating.refresh_feature_table, updating.FEATURE_CHANGES_SQL),
    (streams.stream_listing_files, streams.DELIVERED_SALES_SQL),
    (streams.stream_request_quality_daily, streams.DAILY_QUALITY_SQL),
    (streams.stream_category_prices, streams.CURRENT_CATEGORY_PRICES_SQL),
    (streams.stream_error_metrics, streams.RUNNING_METRICS_SQL),
    (training.model_inputs, training.MODEL_INPUTS_SQL),
    (training.split_membership, training.SPLIT_MEMBERSHIP_SQL),
    (training.training_fill_values, training.FILL_VALUES_SQL),
    (training.training_feature_matrix, training.FEATURE_MATRIX_SQL),
]
parametrize_queries = pytest.mark.parametrize("query", [query for query, _ in CASES])


def compare_selected_queries(request, spark, input_dir: str) -> dict:
    """Check the selected tests' queries concurrently, since one query leaves most cores idle.

    Return a future per query that resolves to its DataFrame or raises its exception.
    """

    def run_and_compare(query):
        result_df = query(spark, input_dir)
        assert_matches_sql(result_df, dict(CASES)[query], input_dir)
        return result_df

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    selected = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_and_compare, query) for query in selected}


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, data_dir) -> dict:
    return compare_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_outcomes(request, spark, odd_dir) -> dict:
    with settings(spark, LARGE_DATA_CONF):
        return compare_selected_queries(request, spark, odd_dir)


@parametrize_queries
def test_matches_sql_on_sample_tables(sample_outcomes, query):
    sample_outcomes[query].result()


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_data_conf(odd_outcomes, query):
    plan = get_query_plan(odd_outcomes[query].result())
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


@pytest.mark.parametrize(
    "query",
    [
        inspection.inspect_listings,
        inspection.audit_unusual_values,
        preparation.cleaning_summary,
        exploration.explore_market,
        exploration.feature_scale_report,
        exploration.correlation_matrix,
        training.training_fill_values,
    ],
)
def test_fixed_shape_reports_return_rows_for_empty_tables(
    spark, odd_dir, tmp_path, query
):
    for table_path in Path(odd_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tmp_path / table_path.name
        )
    result_df = query(spark, str(tmp_path))
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, dict(CASES)[query], str(tmp_path))
