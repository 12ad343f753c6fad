"""Compare trees fitted on aggregated bootstrap samples with trees fitted on the sampled rows."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from forecourt.models import bagging, trees
from forecourt.models.scoring import score
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import SEED
from tests.compare import assert_rows, get_query_plan

SPEC = FeatureSpec("y", ("x",), ("kind",))


@pytest.fixture
def rows(spark):
    return spark.range(900, numPartitions=2).selectExpr(
        "id AS row_id",
        "id % 11 AS x",
        "string(id % 4) AS kind",
        "x * (id % 4) + randn(1) AS y",
    )


def test_tree_matches_mllib_on_same_bootstrap_sample(table, rows):
    data = trees.bin_training_data(rows, SPEC)
    ids, keys = zip(
        *rows.select("row_id", F.expr(f"xxhash64({SEED}L, row_id)")).collect()
    )
    counts = bagging.bootstrap_counts(np.array(keys).view(np.uint64), 0).astype(int)
    sample_df = data.rows.join(
        table("row_id bigint", *np.repeat(ids, counts).tolist()), "row_id"
    )
    regressor = DecisionTreeRegressor(
        featuresCol="_features", labelCol="_label", maxDepth=4
    )
    expected = trees.TreeModel(
        data.binning, regressor.fit(data.binning.with_vector(sample_df))
    )
    forest = trees.fit_random_forest(data, trees=1, depth=4)
    assert_rows(score(forest, rows), score(expected, rows))
    x_importance = expected.ensemble.featureImportances[0]
    assert forest.ensemble.featureImportances[0] == pytest.approx(x_importance)


def test_spark_job_count_is_independent_of_forest_depth(spark, rows):
    data = trees.bin_training_data(rows, SPEC)
    sc = spark.sparkContext

    def count_jobs(depth):
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        trees.fit_random_forest(data, trees=3, depth=depth)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(group_id))

    assert count_jobs(8) == count_jobs(1)


def test_forest_is_unchanged_when_cells_span_tasks(rows, monkeypatch):
    data = trees.bin_training_data(rows, SPEC)
    baseline = trees.fit_random_forest(data, trees=4)
    monkeypatch.setattr(bagging, "_ROWS_WORTH_A_TASK", 130)
    assert_rows(
        score(trees.fit_random_forest(data, trees=4), rows), score(baseline, rows)
    )


def test_bootstrap_samples_are_never_empty(table):
    single_row_df = table(
        "row_id bigint, x double, kind string, y double", (1, 1.0, "a", 7.0)
    )
    forest = trees.fit_random_forest(
        trees.bin_training_data(single_row_df, SPEC), trees=20
    )
    assert score(forest, single_row_df).first().predicted_price == 7.0


def test_forest_trains_when_cells_exceed_task_limit(rows, monkeypatch):
    monkeypatch.setattr(trees, "_CODES_PER_TREE", 10)
    forest = trees.fit_random_forest(trees.bin_training_data(rows, SPEC), trees=3)
    assert (
        score(forest, rows).selectExpr("avg(abs(y - predicted_price))").first()[0] < 1
    )


def test_forest_scoring_uses_broadcast_join_and_matches_transform(table, rows):
    forest = trees.fit_random_forest(trees.bin_training_data(rows, SPEC), trees=3)
    edge_cases = [
        (1, 2.0, "unseen"),
        (1, 2.0, "unseen"),
        (None, None, None),
        (3, 99.0, "1"),
    ]
    df = table("row_id bigint, x double, kind string", *edge_cases)
    expected = forest.ensemble.transform(
        forest.binning.with_vector(forest.binning.with_cell(df))
    )
    scored = score(forest, df)
    assert_rows(scored, expected.drop("_features"), tolerance=0)
    assert "BroadcastHashJoin" in get_query_plan(scored)


def test_truncated_forest_matches_forest_fitted_at_same_size(rows):
    data = trees.bin_training_data(rows, SPEC)
    truncated = next(trees.fit_random_forests(data, [(2, 3), (5, 6)]))
    assert (truncated.ensemble.getNumTrees, truncated.ensemble.getMaxDepth()) == (2, 3)
    assert_rows(
        score(truncated, rows), score(trees.fit_random_forest(data, 2, 3), rows)
    )
