"""Check a deep forest's errors at each depth against a reference tree traversal."""

from __future__ import annotations

import numpy as np
import pytest

from forecourt.models import forest_depth, trees
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import train_test_split
from tests.compare import assert_rows

SPEC = FeatureSpec("y", ("x",), ("kind",))
ROW_SCHEMA = "row_id bigint, x double, kind string, y double"


def predict(nodes, features, depth):
    node = nodes[0]
    for _ in range(depth):
        if node.leftChild >= 0:
            goes_left = (
                features[node.split.featureIndex]
                <= node.split.leftCategoriesOrThreshold[0]
            )
            node = nodes[node.leftChild if goes_left else node.rightChild]
    return node.prediction


def collect_leaves(nodes, depth, node_id=0):
    node = nodes[node_id]
    if depth == 0 or node.leftChild < 0:
        return 1
    return collect_leaves(nodes, depth - 1, node.leftChild) + collect_leaves(
        nodes, depth - 1, node.rightChild
    )


@pytest.fixture
def parts(monkeypatch) -> list[trees.TreeModel]:
    """Force a small forest to train as several sub-forests and capture each one."""
    captured = []
    original = forest_depth._nodes_and_leaves

    def capture_part(part, cells):
        captured.append(part)
        return original(part, cells)

    monkeypatch.setattr(trees, "_LEAVES_PER_PART", 200)
    monkeypatch.setattr(forest_depth, "_nodes_and_leaves", capture_part)
    return captured


def test_errors_at_each_depth_match_truncated_trees(spark, table, parts, as_if_large):
    rng = np.random.default_rng(4)
    inputs = zip(
        rng.uniform(0, 9, 300).tolist(), rng.choice(["a", "b", "c", None], 300)
    )
    rows = [
        (n, x, kind, x * x + 9 * (kind == "a") + n % 5)
        for n, (x, kind) in enumerate(inputs)
    ]
    split = train_test_split(table(ROW_SCHEMA, *rows))
    curve = forest_depth.depth_curve(split, SPEC, trees=5, max_depth=12)

    forest = {}
    for part_index, part in enumerate(parts):
        for node in part.nodes(spark).collect():
            forest.setdefault((part_index, node.tree), {})[node.id] = node
    assert (
        len(parts) > 1 and len({nodes[0].prediction for nodes in forest.values()}) == 5
    )

    binning = parts[0].binning
    dfs = (binning.weighted_rows(df) for df in (split.train, split.test))
    train, test = (
        binning.with_vector(df).select("_features", "_label").collect() for df in dfs
    )

    def abs_errors(data, depth):
        return np.abs(
            [
                np.mean([predict(t, x, depth) for t in forest.values()]) - y
                for x, y in data
            ]
        )

    def expected_row(depth):
        rmse = (
            float(np.sqrt(np.mean(abs_errors(data, depth) ** 2)))
            for data in (train, test)
        )
        leaf_count = sum(collect_leaves(nodes, depth) for nodes in forest.values())
        return depth, 240, 60, leaf_count, *rmse, float(abs_errors(test, depth).mean())

    assert_rows(curve, map(expected_row, range(1, 13)))


def test_trees_without_splits_have_one_leaf_at_every_depth(table):
    split = train_test_split(
        table(ROW_SCHEMA, *((n, None, None, 2.0) for n in range(50)))
    )
    curve = forest_depth.depth_curve(split, SPEC, trees=3, max_depth=2)
    assert_rows(curve, [(depth, 40, 10, 3, 0.0, 0.0, 0.0) for depth in (1, 2)])


def test_deep_forest_is_not_materialized_on_driver(table, monkeypatch):
    def fail_on_init(*_):
        raise AssertionError("A deep forest must not be held as a model.")

    monkeypatch.setattr(trees.RandomForestRegressionModel, "__init__", fail_on_init)
    split = train_test_split(
        table(ROW_SCHEMA, *((n, n % 4.0, "a", n % 4.0) for n in range(400)))
    )
    deepest = forest_depth.depth_curve(split, SPEC).filter("depth = 30")
    assert_rows(deepest, [(30, 320, 80, 4 * 300, 0.0, 0.0, 0.0)])
