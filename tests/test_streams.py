"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.models.scoring import score
from forecourt.operators.deliveries import parse_lines, rejected_lines
from forecourt.operators.requests import valid_requests, validate_requests
from forecourt.plans import streams, tables
from forecourt.sources.csv import stream_lines
from forecourt.sources.incremental import AppendTable
from forecourt.sources.tables import stream_parquet
from forecourt.streaming.categories import CategoryPrices
from forecourt.streaming.errors import ErrorMetrics
from forecourt.streaming.listings import DistinctSales
from forecourt.streaming.requests import DailyRequestQuality, PriceEstimates
from forecourt.vehicles import SALE_SCHEMA
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_tables import HEADER


@pytest.fixture
def run_with_stops(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a shuffled table as three files, failing after each write of the second batch."""

    def run(job_factory, table_name: str, writes_per_batch: int):
        source = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        batch_size = len(source) // 3 + 1
        original_add = AppendTable.add

        def write_input_file(i: int) -> None:
            pq.write_table(
                source.slice(i * batch_size, batch_size), input_dir / f"{i}.parquet"
            )

        def run_stream():
            job = job_factory(f"{tmp_path}/job")
            stream_df = stream_parquet(
                spark, str(input_dir), job.input_schema, files_per_batch=1
            )
            job.start(stream_df).awaitTermination()
            return job

        def make_failing_add(num_writes: int):
            write_counter = itertools.count(1)

            def add_then_fail(*args) -> None:
                original_add(*args)
                if next(write_counter) == num_writes:
                    raise InterruptedError("stopped by the test")

            return add_then_fail

        write_input_file(0)
        run_stream()
        write_input_file(1)
        for num_writes in range(1, writes_per_batch + 1):
            with monkeypatch.context() as patch:
                patch.setattr(AppendTable, "add", make_failing_add(num_writes))
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    run_stream()
        write_input_file(2)
        return run_stream()

    return run


def test_distinct_sales(spark, odd_dir, run_with_stops):
    job = run_with_stops(lambda root: DistinctSales(spark, root), "listing_lines", 2)
    assert_matches_sql(job.read(), streams.DELIVERED_SALES_SQL, odd_dir)
    parsed_df = parse_lines(tables.lines(spark, odd_dir), SALE_SCHEMA)
    assert_rows(job.quarantine.read(), rejected_lines(parsed_df, SALE_SCHEMA))


def test_price_estimates(spark, odd_dir, run_with_stops):
    model = tables.linear_model(tables.split(spark, odd_dir))
    requests_df = tables.requests(spark, odd_dir)
    job = run_with_stops(
        lambda root: PriceEstimates(spark, root, model), "price_requests", 2
    )
    expected_df = score(model, valid_requests(requests_df)).select(
        "request_id", "predicted_price"
    )
    assert_rows(job.read().drop("unrealistic"), expected_df)
    assert_rows(
        job.rejected.read(), validate_requests(requests_df).filter("NOT is_valid")
    )


def test_daily_request_quality(spark, odd_dir, run_with_stops):
    job = run_with_stops(
        lambda root: DailyRequestQuality(spark, root), "price_requests", 2
    )
    assert_matches_sql(job.read(), streams.DAILY_QUALITY_SQL, odd_dir)


def test_category_prices(spark, odd_dir, run_with_stops):
    sales_df = tables.sales(spark, odd_dir)
    job = run_with_stops(
        lambda root: CategoryPrices(spark, root, sales_df), "listing_updates", 2
    )
    assert_matches_sql(job.read(), streams.CURRENT_CATEGORY_PRICES_SQL, odd_dir)


def test_error_metrics(spark, odd_dir, run_with_stops):
    job = run_with_stops(lambda root: ErrorMetrics(spark, root), "run_predictions", 1)
    assert_matches_sql(job.read(), streams.RUNNING_METRICS_SQL, odd_dir)


def test_update_fully_retracts_record_from_previous_category(spark, table, tmp_path):
    category_fields = "fuel_type string, selling_type string, transmission string"
    schema = f"row_id bigint, {category_fields}, selling_price double"
    sales_df = table(
        schema, (1, "Steam", "Dealer", None, 1e18), (2, "CNG", "Dealer", None, 0.3)
    )
    correction_df = table(schema, (1, "CNG", "Dealer", None, 0.1))
    updates_df = correction_df.selectExpr(
        "*", "1L AS update_id", "localtimestamp() AS sent_at"
    )
    updates_df.write.parquet(f"{tmp_path}/in")
    job = CategoryPrices(spark, f"{tmp_path}/job", sales_df)
    job.start(
        stream_parquet(spark, f"{tmp_path}/in", job.input_schema)
    ).awaitTermination()
    assert_rows(
        job.read(), [("fuel_type", "CNG", 0.2, 2), ("selling_type", "Dealer", 0.2, 2)]
    )


def test_ingests_csv_files_incrementally(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = DistinctSales(spark, f"{tmp_path}/job")
    for name, year in (("first", "2014"), ("second", "2014.0")):
        (tmp_path / f"in/{name}.csv").write_text(
            f"{HEADER}\nvela gt,{year},1,2,3,CNG,Dealer,Manual,0\n"
        )
        job.start(stream_lines(spark, f"{tmp_path}/in")).awaitTermination()
    assert_rows(job.read().select("line_id", "copies", "car_age"), [(1, 2, 12)])
