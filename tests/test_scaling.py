"""Tests that operators scale to large tables and skewed keys."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import joins, ordering, relationships
from forecourt.operators.quantiles import quantile, value_ranks
from forecourt.plans import exploration, inspection, pricing, updating
from forecourt.sources.incremental import KeyedTable
from tests.compare import assert_rows, get_query_plan
from tests.conftest import settings


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which 900 of 1,000 rows have a null key."""
    key = F.when(F.col("id") >= 900, F.col("id") % 10)
    return spark.range(1000).select("id", key.alias("key"))


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_ranking_spreads_skewed_key_across_partitions(lopsided, as_if_large):
    ranked_df = ordering.rank_within(lopsided, ["key"], [F.desc("id")], "rank")
    assert_rows(
        ranked_df.filter("key IS NULL").select("id", "rank"),
        [(n, 900 - n) for n in range(900)],
    )
    assert max_partition_size(ranked_df.filter("rank > 0")) < 700


def test_join_spreads_skewed_key_across_partitions(lopsided, as_if_large):
    joined_df = joins.attach_group_stats(
        lopsided, lopsided.groupBy("key").count(), ["key"], "count"
    )
    assert_rows(
        joined_df.select("id", "count"),
        [(n, 900 if n < 900 else 10) for n in range(1000)],
    )
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert max_partition_size(joined_df) < 350


def test_small_group_stats_are_broadcast(lopsided):
    joined_df = joins.attach_group_stats(
        lopsided, lopsided.groupBy("key").count(), ["key"], "count"
    )
    assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert "hashpartitioning" not in get_query_plan(joined_df)


def test_broadcast_threshold_counts_bytes_not_rows(spark):
    assert joins.fits_broadcast(spark.range(40).select(F.lit("x").alias("text")))
    assert not joins.fits_broadcast(
        spark.range(40).select(F.repeat(F.lit("x"), 2**20).alias("text"))
    )


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_rows_are_numbered_in_order_across_partitions(table, as_if_large, size):
    ids = random.Random(size).sample(range(-(2**40), 2**40), size)
    numbered_df = ordering.renumber_rows(table("row_id bigint", *ids))
    assert_rows(numbered_df, zip(sorted(ids), itertools.count()))


@pytest.mark.parametrize("seed", range(3))
def test_quantiles_match_numpy_for_groups_spanning_partitions(table, as_if_large, seed):
    rng = random.Random(seed)
    groups = {
        key: [round(rng.gauss(0, 5), rng.choice([0, 3])) for _ in range(size)]
        for key, size in {None: 150, "hot": 400, "one": 1, "two": 2, "few": 5}.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    levels = [0, 0.01, 0.25, 0.5, 0.9, 1]
    ranks_df = value_ranks(table("key string, x double", *rows), ["key"], "x")
    expected = [
        (key, *np.quantile(values, levels).tolist()) for key, values in groups.items()
    ]
    assert_rows(ranks_df.groupBy("key").agg(*map(quantile, levels)), expected)


def test_requested_quantiles_are_exact_without_sorting_most_partitions(
    spark, table, as_if_large
):
    groups = {
        "hot": [n * n / 7 for n in range(600)],
        None: [1.0, 4.0],
        "ties": [2.0] * 50 + [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    levels = [0, 0.5, 1]
    with settings(spark, {"spark.sql.shuffle.partitions": 30}):
        ranks_df = value_ranks(
            table("key string, x double", *rows), ["key"], "x", levels=levels
        )
    expected = [
        (key, *np.quantile(values, levels).tolist()) for key, values in groups.items()
    ]
    assert_rows(ranks_df.groupBy("key").agg(*map(quantile, levels)), expected)
    assert ranks_df.filter("key = 'hot'").select("before").distinct().count() < 200
    assert ranks_df.agg(F.sum("n")).first()[0] == len(rows)


def test_requested_quantile_interpolates_across_partition_boundary(
    spark, table, as_if_large
):
    with settings(spark, {"spark.sql.shuffle.partitions": 4}):
        ranks_df = value_ranks(
            table("x int", *(n * n for n in range(12))), [], "x", levels=[0.5]
        )
    assert ranks_df.agg(quantile(0.5)).first()[0] == 30.5


@pytest.mark.parametrize("size", [1, 300])
def test_sample_of_large_table_selects_lowest_hashes(spark, size):
    points_df = spark.range(50_000).selectExpr(
        "id AS row_id", "id AS a", "nullif(id % 3, 0) AS y"
    )
    valid_ids = (n for n in range(50_000) if n % 3)
    expected = sorted(
        valid_ids, key=lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest()
    )[:size]
    sample_df = relationships.scatter_points(points_df, {"a": None}, "y", size)
    assert_rows(sample_df.select("row_id"), zip(expected))


def test_sample_reaches_requested_size_when_all_hashes_are_high(table):
    digests = {n: hashlib.md5(f"42:{n}".encode()).hexdigest() for n in range(3000)}
    high_hash_ids = sorted((n for n in digests if digests[n] > "e"), key=digests.get)
    points_df = table(
        "row_id bigint, a int, y int", *((n, 1, 1) for n in high_hash_ids)
    )
    sample_df = relationships.scatter_points(points_df, {"a": None}, "y", 5)
    assert_rows(sample_df.select("row_id"), zip(high_hash_ids[:5]))


def test_updates_are_deduplicated_before_shuffle(spark, data_dir):
    plan = get_query_plan(updating.target_preserved_check(spark, data_dir))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "ReadSchema: struct<row_id:bigint,selling_price:double>" in plan


def test_small_batch_does_not_shuffle_stored_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.replace(spark.range(1000))
    keyed_table.add(spark.range(500, 1500))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(keyed_table.read_around(spark.range(3), "id"))
    operators = re.findall(r"(?m)^\(\d+\) (\w+)", plan)
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
    assert "LessThanOrEqual(id,2)" in plan


def test_segment_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(transmission,Automatic)" in get_query_plan(
        exploration.automatic_sales(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        inspection.table_profile,
        inspection.range_summary,
        exploration.correlation_matrix,
        exploration.extreme_listings,
        pricing.request_domain_violations,
    ],
)
def test_all_columns_share_one_scan(spark, data_dir, query):
    assert get_query_plan(query(spark, data_dir)).count("ReadSchema") == 1
