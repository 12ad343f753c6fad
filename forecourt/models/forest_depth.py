"""Measure error by maximum depth by truncating a single deep forest at each level.

A deep forest has millions of nodes, so it is never materialized as one model. Each task trains a
tree, accumulates its predictions for every cell at each depth, and then discards the tree.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import union_all
from forecourt.models.bagging import BaggedTrees, Batches, NumberedTrees
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import SEED, Split
from forecourt.models.trees import (
    FOREST_TREES,
    BinnedTrainingData,
    fit_forest_in_parts,
    bin_training_data,
)
from forecourt.operators.joins import attach_group_stats
from forecourt.runtime import materialize

# The largest maxDepth that MLlib supports.
FULL_DEPTH = 30

_CELLS_PER_BATCH = 10_000


def depth_curve(
    split: Split,
    spec: FeatureSpec,
    bins: Mapping[str, int] | None = None,
    trees: int = FOREST_TREES,
    max_depth: int = FULL_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per ``depth`` with the truncated forest's ``leaf_count`` and error metrics.

    The forest is fitted on the training rows only, with no minimum leaf size. Metrics are computed
    over the full training and test sets.
    """
    data = bin_training_data(split.train, spec, bins)
    targets = _weighted_targets(data, split.test)
    cells = targets.groupBy("cell", *data.binning.cell_columns).agg(
        F.count("*").alias("targets")
    )
    cells = materialize(cells)
    aggregate_part = partial(_nodes_and_leaves, cells=cells)
    parts = fit_forest_in_parts(data, trees, max_depth, aggregate_part, seed)
    prediction_sums, leaf_sums = map(union_all, zip(*parts))

    totals = F.array(*(F.sum(F.col("sums")[level]) for level in range(max_depth)))
    means = F.transform("totals", lambda total: total / trees).alias("predictions")
    cell_totals = prediction_sums.groupBy("cell").agg(totals.alias("totals"))
    predictions = cell_totals.join(cells, "cell").select("cell", "targets", means)
    scored_df = attach_group_stats(targets, predictions, ["cell"], "targets")
    leaf_counts = F.lit(leaf_sums.agg(totals).first()[0]).cast("array<bigint>")
    return _errors_by_depth(scored_df, data.variance_in_cells).select(
        "depth",
        F.lit(split.train_rows).cast("bigint").alias("train_rows"),
        F.lit(split.test_rows).cast("bigint").alias("test_rows"),
        F.element_at(leaf_counts, F.col("depth")).alias("leaf_count"),
        "train_rmse",
        "test_rmse",
        "test_mae",
    )


def _weighted_targets(data: BinnedTrainingData, test_df: DataFrame) -> DataFrame:
    """Return the mean training target and distinct test targets per ``cell``, with weights."""
    keys = data.binning.cell_columns
    test_targets = data.binning.weighted_rows(test_df).groupBy(*keys, "_label")
    test_targets = test_targets.agg(
        F.sum("_weight").alias("_weight"), F.lit(True).alias("is_test")
    )
    all_targets = (
        data.cells.drop("_variance")
        .withColumn("is_test", F.lit(False))
        .unionByName(test_targets)
    )
    return materialize(all_targets.withColumn("cell", F.array(*data.binning.codes())))


def _nodes_and_leaves(
    part: BaggedTrees, cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return partial ``sums`` by depth: predictions for each ``cell``, and leaf counts."""
    sum_predictions = partial(_sum_predictions_by_depth, part.depth)
    sums = materialize(
        part.apply(sum_predictions, "cell array<int>, sums array<double>", cells)
    )
    return sums.filter(F.size("cell") > 0), sums.filter(F.size("cell") == 0)


def _sum_predictions_by_depth(
    max_depth: int, trees: NumberedTrees, cells: np.ndarray
) -> Batches:
    """Yield one row of leaf counts, keyed by an empty cell, then the prediction sums per cell."""
    prediction_sums = np.zeros((max_depth, len(cells)))
    leaf_counts = np.zeros((1, max_depth))
    for _, tree in trees:
        for level_sums, predictions in zip(
            prediction_sums, tree.predictions(cells, max_depth)
        ):
            level_sums += predictions
        # A tree starts with one leaf, and each split above the depth limit adds one more.
        leaf_counts += 1 + np.cumsum(
            np.bincount(tree.depth[tree.left >= 0], minlength=max_depth)
        )
    yield pa.record_batch(
        {"cell": _to_list_array(cells[:1, :0]), "sums": _to_list_array(leaf_counts)}
    )
    for start in range(0, len(cells), _CELLS_PER_BATCH):
        batch_slice = slice(start, start + _CELLS_PER_BATCH)
        yield pa.record_batch(
            {
                "cell": _to_list_array(cells[batch_slice]),
                "sums": _to_list_array(prediction_sums.T[batch_slice]),
            }
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _errors_by_depth(scored_df: DataFrame, variance_in_cells: float) -> DataFrame:
    exploded_df = scored_df.select(
        "*", F.posexplode("predictions").alias("level", "predicted")
    )
    error = F.abs(F.col("predicted") - F.col("_label"))
    is_test = F.col("is_test")
    train_weight, test_weight = (
        F.when(condition, F.col("_weight")) for condition in (~is_test, is_test)
    )
    return exploded_df.groupBy((F.col("level") + 1).alias("depth")).agg(
        F.sqrt(
            F.sum(train_weight * error * error) / F.sum(train_weight)
            + variance_in_cells
        ).alias("train_rmse"),
        F.sqrt(F.sum(test_weight * error * error) / F.sum(test_weight)).alias(
            "test_rmse"
        ),
        (F.sum(test_weight * error) / F.sum(test_weight)).alias("test_mae"),
    )
