"""No task should aggregate or sort an entire large table, and no join should shuffle one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt import runtime
from forecourt.operators import cleaning, duplicates
from tests.compare import assert_rows, get_query_plan


@pytest.fixture
def small_tasks(monkeypatch):
    for module in (runtime, duplicates):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 200)


@pytest.fixture
def sales(spark):
    """Return 1,000 copies of one record followed by 1,000 duplicate pairs."""
    df = spark.range(3000, numPartitions=1)
    return df.selectExpr(
        "id AS row_id", "if(id < 1000, NULL, double(id div 2)) AS price"
    )


def test_records_are_repartitioned_before_grouping(sales, small_tasks):
    records = cleaning.cleaned_records(sales, {"price": 0.0}, "price")
    pairs = [(n / 2, n, 2, n / 2) for n in range(1000, 3000, 2)]
    assert_rows(records, [(0.0, 0, 1000, None), *pairs])
    assert "REPARTITION_BY_NUM" in get_query_plan(records)


def test_skewed_key_is_excluded_from_repartitioning(sales, small_tasks):
    balanced, skewed = duplicates._partition_for_deduplication(sales, ["price"])
    assert skewed.count() == 1000
    assert (
        balanced.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 200
    )
    assert_rows(duplicates.duplicate_count(sales), [(1001, 1999)])


def test_row_index_sort_partitions_scale_with_row_count(sales, small_tasks):
    indexed_df = cleaning.with_row_index(sales, 3000)
    assert indexed_df.filter("row_id = row_index").count() == 3000
    assert indexed_df.rdd.getNumPartitions() >= 15
