"""Joins with too many keys to broadcast avoid shuffling most rows and return exact results."""

from __future__ import annotations

import pytest

from forecourt.operators import changes, cleaning, duplicates, joins
from forecourt.sources.incremental import KeyedTable
from tests.compare import assert_rows, get_query_plan
from tests.conftest import settings


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    limits = {
        joins.BROADCAST_BYTES_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    keys_df = spark.range(200).selectExpr("int(nullif(id, 0)) AS key")
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    candidate_keys = {key for (key,) in joins.prefilter_by_keys(df, keys_df).collect()}
    assert {None, *range(1, 200)} <= candidate_keys and len(candidate_keys) < 260


def test_large_refresh_rebuilds_only_affected_records(spark, monkeypatch):
    sales = spark.range(4000).selectExpr("id AS row_id", "id div 2 AS car_year")
    updates = spark.range(0, 200, 2).selectExpr("id AS row_id", "-1 - id AS car_year")
    rebuilt_counts = []

    def feature_rows_spy(df):
        rebuilt_counts.append(df.count())
        return cleaning.feature_rows(df)

    monkeypatch.setattr(changes, "feature_rows", feature_rows_spy)
    current = changes.current_sales(sales, updates)
    changes_df = changes.feature_changes(cleaning.feature_rows(sales), current, updates)
    expected = [(n, "insert" if n % 2 else "update") for n in range(200)]
    assert_rows(changes_df.select("row_id", "change_type"), expected)
    assert sum(rebuilt_counts) < 400


def test_unique_rows_are_filtered_before_group_stats_join(spark, monkeypatch):
    join_input_counts = []

    def attach_group_stats_spy(df, *args):
        join_input_counts.append(df.count())
        return joins.attach_group_stats(df, *args)

    monkeypatch.setattr(duplicates, "attach_group_stats", attach_group_stats_spy)
    sales = spark.range(4000).selectExpr(
        "id AS row_id", "nullif(id % 3900, 0) AS price"
    )
    duplicates_df = duplicates.duplicate_rows(sales).select("row_id", "first_row_id")
    assert_rows(
        duplicates_df, [(n + offset, n) for n in range(100) for offset in (0, 3900)]
    )
    assert sum(join_input_counts) < 300


def test_large_upsert_avoids_shuffling_most_of_target_table(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"])
    ids = spark.range(0, 4000, 20)
    target.replace(spark.range(4000).selectExpr("id", "false AS replaced"))
    target.add(ids.selectExpr("id", "true AS replaced"))
    current = target.read()
    assert_rows(current, [(n, n % 20 == 0) for n in range(4000)])
    assert "BroadcastHashJoin" in get_query_plan(current)
    assert 200 <= target.read_around(ids, "id").count() < 300
