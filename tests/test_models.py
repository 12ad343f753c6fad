"""Tests for the train/test split, feature encoding, linear regression and tree models."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from forecourt.models import encoding, trees
from forecourt.models.candidates import fit_candidate
from forecourt.models.explain import tree_importance
from forecourt.models.linear import fit_linear
from forecourt.models.scoring import holdout_predictions, score
from forecourt.models.selection import BOOSTING, FOREST, compare_models, fit_models
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import Split, train_test_split
from forecourt.models.store import load_model, save_model
from forecourt.operators.evaluation import regression_metrics
from forecourt.plans import tables, training
from forecourt.sources.versions import MissingInput
from forecourt.vehicles import PRICE_SPEC, TREE_BINS
from tests.brute_force import LeastSquares, non_null_values
from tests.compare import assert_rows
from tests.conftest import settings

SPEC = FeatureSpec("y", ("x",), ("kind",))
ROW_SCHEMA = "row_id bigint, x double, kind string, y double"


@pytest.fixture(scope="module")
def baseline(data_dir) -> LeastSquares:
    return LeastSquares(data_dir)


@pytest.fixture(scope="module")
def split(spark, odd_dir) -> Split:
    return tables.split(spark, odd_dir)


@pytest.fixture(scope="module")
def pooled(split) -> trees.BinnedTrainingData:
    return trees.bin_training_data(split.train, PRICE_SPEC, TREE_BINS)


def test_feature_spec_rejects_target_as_feature():
    with pytest.raises(ValueError, match="leak"):
        FeatureSpec("selling_price", ("present_price", "Selling_Price"), ())


@pytest.mark.parametrize(
    "rows, partitions", [(0, 1), (1, 1), (15, 2), (299, 1), (299, 4), (90_001, 3)]
)
def test_split_is_exact_and_independent_of_partitioning(spark, rows, partitions):
    ids = sorted(range(rows), key=lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest())
    test_size = -(-rows // 5)
    result = train_test_split(
        spark.range(rows, numPartitions=partitions).toDF("row_id")
    )
    assert (result.train_rows, result.test_rows) == (rows - test_size, test_size)
    assert {row.row_id for row in result.test.collect()} == set(ids[:test_size])
    assert Split.from_column(result.rows) == result


def test_holdout_rows_do_not_leak_into_model(spark, odd_dir):
    original_df = tables.split(spark, odd_dir).rows
    bad_values = {"selling_price": 1e6, "present_price": 1e6, "fuel_type": "Spoilt"}
    is_test = F.col("split_name") == "test"
    corrupted_df = original_df.withColumns(
        {n: F.when(is_test, v).otherwise(F.col(n)) for n, v in bad_values.items()}
    )
    before, after = (
        tables.linear_model(train_test_split(df)) for df in (original_df, corrupted_df)
    )
    assert after.encoding == before.encoding
    assert after.coefficients == pytest.approx(before.coefficients)


def test_unseen_label_encodes_as_zeros_and_null_as_smallest_mode(table):
    train_df = table(
        ROW_SCHEMA, (1, 1.0, "b", 0.0), (2, 2.0, "a", 0.0), (3, None, None, 0.0)
    )
    fitted = encoding.fit_encoding(train_df, SPEC)
    assert (
        fitted.fills == encoding.fit_imputer(train_df, SPEC) == {"x": 1.5, "kind": "a"}
    )
    assert fitted.feature_names == ["x", "kind_a", "kind_b"]
    encoded_df = encoding.one_hot_encode(
        table("kind string", "a", "b", "A", None), fitted
    )
    assert_rows(encoded_df, [("a", "10"), ("b", "01"), ("A", "00"), (None, "10")])


def test_too_many_labels_raises_instead_of_truncating(spark):
    df = spark.range(encoding.MAX_LABELS + 1).select(
        F.col("id").cast("string").alias("kind")
    )
    spec = FeatureSpec("y", (), ("kind",))
    with pytest.raises(ValueError, match=encoding.MAX_LABELS_SETTING):
        encoding.fit_encoding(df, spec)
    with settings(spark, {encoding.MAX_LABELS_SETTING: 5000}):
        assert encoding.fit_encoding(df, spec).width == encoding.MAX_LABELS + 1


def test_coefficients_are_minimum_norm_for_collinear_constant_or_null_features(table):
    rng = np.random.default_rng(2)
    x = rng.normal(1e6, 1e3, 60).round()
    kinds = rng.choice(["a", "a", "a", "b", "c"], 60)
    y = 0.01 * x + 3 * (kinds == "b") + rng.normal(size=60)
    df = table(
        "x double, twice double, flat double, gap double, "
        "kind string, twin string, none string, y double",
        *(
            (a, 2 * a, 0.1, None, k, k, None, b)
            for a, k, b in zip(x.tolist(), kinds.tolist(), y.tolist())
        ),
    )
    spec = FeatureSpec("y", ("x", "twice", "flat", "gap"), ("kind", "twin", "none"))
    model = fit_linear(df, encoding.fit_encoding(df, spec))
    indicators = [kinds == label for label in "abc"]
    design = np.column_stack([x, 2 * x, 0 * x, 0 * x, *indicators, *indicators])
    centred = design - design.mean(0)
    weights = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-12)[0]
    assert model.coefficients == pytest.approx(weights, abs=1e-9)
    assert model.coefficients[2:4] == [0, 0]
    predicted = sorted(row.predicted_price for row in score(model, df).collect())
    assert predicted == pytest.approx(sorted(y.mean() + centred @ weights), abs=1e-6)


def test_linear_fit_is_intercept_only_for_one_row_and_raises_for_empty_input(table):
    single_row_df = table(ROW_SCHEMA, (1, 2.0, "a", 5.0))
    empty_df = table(ROW_SCHEMA)
    model = fit_linear(single_row_df, encoding.fit_encoding(single_row_df, SPEC))
    assert (model.intercept, model.coefficients) == (5, [0, 0])
    with pytest.raises(ValueError, match="no training rows"):
        fit_linear(empty_df, encoding.fit_encoding(empty_df, SPEC))


def test_mllib_candidate_matches_custom_linear_model_in_comparison(spark, data_dir):
    data_split = tables.split(spark, data_dir)
    custom = tables.linear_model(data_split)
    mllib = fit_candidate(
        data_split.train, custom.encoding, LinearRegression(regParam=1e-9)
    )
    first, second = compare_models(
        {"own": custom, "stock": mllib}, data_split
    ).collect()
    assert first[1:6] == pytest.approx(second[1:6])
    assert first.is_best != second.is_best


def test_boosting_on_aggregated_cells_matches_boosting_on_rows(table):
    rng = np.random.default_rng(4)
    inputs = zip(
        rng.integers(0, 6, 300).tolist(), rng.choice(["a", "b", "c"], 300).tolist()
    )
    df = table(
        ROW_SCHEMA,
        *(
            (n, float(x), k, x * x + ord(k) + rng.normal())
            for n, (x, k) in enumerate(inputs)
        ),
    )
    data = trees.bin_training_data(df, SPEC)
    assert (data.row_count, data.cell_count) == (300, 18)
    cell_model = trees.fit_gradient_boosting(data, rounds=4, depth=2)
    gbt = GBTRegressor(
        featuresCol="_features", labelCol="_label", maxIter=4, maxDepth=2, stepSize=0.05
    )
    row_model = trees.TreeModel(
        data.binning, gbt.fit(data.binning.with_vector(data.rows))
    )
    assert_rows(score(cell_model, df), score(row_model, df))
    row_errors = row_model.staged_errors(df, "squared")
    assert cell_model.staged_training_errors(data) == pytest.approx(row_errors)


@pytest.mark.parametrize(
    "spec", [FeatureSpec("y", ("x",), ()), FeatureSpec("y", (), ("kind",))]
)
def test_models_fit_with_only_numeric_or_only_categorical_features(table, spec):
    df = table(
        ROW_SCHEMA, *((n, float(n % 2), "ab"[n % 2], 5.0 * (n % 2)) for n in range(60))
    )
    hyperparams = {FOREST: {"trees": 2}, BOOSTING: {"rounds": 2}}
    for model in fit_models(df, spec, settings=hyperparams).values():
        assert_rows(
            score(model, df).select("row_id", "predicted_price"),
            df.select("row_id", "y"),
        )


def test_boosting_scales_residual_correction_by_learning_rate(table):
    df = table(
        ROW_SCHEMA,
        (1, 0.0, "a", 0.0),
        (2, 0.0, "b", 2.0),
        (3, 1.0, "a", 10.0),
        (4, 1.0, "b", 12.0),
    )
    data = trees.bin_training_data(df, SPEC)
    scored_df = score(
        trees.fit_gradient_boosting(data, rounds=2, depth=1, rate=0.1), df
    )
    assert_rows(
        scored_df.select("row_id", "predicted_price"),
        [(1, 0.9), (2, 1.1), (3, 10.9), (4, 11.1)],
    )


def test_boosting_importance_is_share_of_error_reduction(spark, table):
    df = table(
        ROW_SCHEMA,
        (1, 0.0, "a", 0.0),
        (2, 0.0, "b", 2.0),
        (3, 1.0, "a", 10.0),
        (4, 1.0, "b", 12.0),
    )
    model = trees.fit_gradient_boosting(
        trees.bin_training_data(df, SPEC), rounds=30, depth=1
    )
    importances = {
        row.feature: row.importance for row in tree_importance(spark, model).collect()
    }
    assert importances["kind_a"] + importances["kind_b"] == pytest.approx(
        1 / 26, rel=0.01
    )


def test_feature_gains_sum_to_training_error_reduction(spark, split, pooled):
    model = trees.fit_gradient_boosting(pooled, rounds=6, rate=0.3)
    initial_mse = split.train.agg(F.var_pop("selling_price")).first()[0]
    sse_reduction = (
        initial_mse - model.staged_training_errors(pooled)[-1]
    ) * split.train_rows
    assert sum(model.error_removed(spark)) == pytest.approx(sse_reduction)


def test_forest_bootstraps_300_trees_independently_on_large_table(spark):
    df = spark.range(120_000).selectExpr(
        "id AS row_id", "id % 2 AS x", "id % 2 + randn(1) AS y"
    )
    forest = trees.fit_random_forest(
        trees.bin_training_data(df, FeatureSpec("y", ("x",), ()))
    ).ensemble
    tree_predictions = [tree.predict(Vectors.dense(0.0)) for tree in forest.trees]
    assert len(set(tree_predictions)) == 300
    assert np.std(tree_predictions) == pytest.approx(60_000**-0.5, rel=0.2)


def test_forest_is_deterministic_and_beats_mean_baseline(odd_dir, split, pooled):
    first_df, second_df = (
        holdout_predictions(trees.fit_random_forest(pooled, 20), split.test)
        for _ in range(2)
    )
    assert_rows(first_df, second_df)
    assert regression_metrics(first_df).first().mae < LeastSquares(odd_dir).mae_of_mean


def test_saved_model_overwrites_previous_and_preserves_predictions(
    spark, split, pooled, tmp_path
):
    path = f"{tmp_path}/model"
    with pytest.raises(MissingInput, match="no saved model"):
        load_model(spark, path)
    for model in (
        trees.fit_random_forest(pooled, trees=3),
        trees.fit_gradient_boosting(pooled, rounds=3),
        fit_linear(split.train, pooled.binning.encoding),
    ):
        save_model(spark, model, path)
        reloaded = load_model(spark, path)
        assert reloaded.encoding == model.encoding
        assert_rows(score(reloaded, split.rows), score(model, split.rows), tolerance=0)


@pytest.mark.parametrize(
    "query", [training.random_forest_holdout, training.gradient_boosting_holdout]
)
def test_tree_models_halve_mean_baseline_mae_on_holdout(
    spark, data_dir, baseline, query
):
    rows = query(spark, data_dir).collect()
    assert_rows(
        (row[:2] for row in rows),
        ((r["row_id"], r["selling_price"]) for r in baseline.test),
    )
    mae = np.mean([abs(actual - predicted) for _, actual, predicted in rows])
    assert mae < baseline.mae_of_mean / 2
    if query is training.random_forest_holdout:
        prices = non_null_values(baseline.train, "selling_price")
        assert all(min(prices) <= row.predicted_price <= max(prices) for row in rows)


def test_training_error_decreases_with_each_boosting_round(spark, data_dir, baseline):
    curve = sorted(training.boosting_error_by_round(spark, data_dir).collect())
    assert [row[:3] for row in curve] == [
        (n, len(baseline.train), len(baseline.test)) for n in range(1, 101)
    ]
    assert all(
        later.train_rmse < earlier.train_rmse for earlier, later in pairwise(curve)
    )
    assert curve[-1].test_mae < baseline.mae_of_mean / 2


def test_tree_importances_sum_to_one_and_rank_present_price_first(
    spark, data_dir, baseline
):
    rows = training.tree_feature_importance(spark, data_dir).collect()
    for name in ("Random Forest", "Gradient Boosting"):
        ranked = sorted(
            (r for r in rows if r.model_name == name), key=lambda r: r.importance_rank
        )
        assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
        assert sorted(row.feature for row in ranked) == sorted(baseline.names)
        assert sum(row.importance for row in ranked) == pytest.approx(1)
        assert ranked[0].feature == "present_price" and ranked[-1].importance >= 0
