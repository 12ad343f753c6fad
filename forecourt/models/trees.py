"""Random forests and gradient boosting on binned features, as MLlib models.

A tree can only split a feature at its candidate thresholds. Rows with the same bins and categories
form a cell and follow the same path through every tree, so under squared error they can be
aggregated to a count and mean target without changing any split or leaf. Boosting runs its
hundreds of passes over these cells, whose number depends on the thresholds rather than the data
size. A forest samples individual rows for each tree, then aggregates each sample in the same way.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID
from forecourt.models.bagging import BaggedTrees
from forecourt.models.encoding import Encoding, fit_encoding, input_ranks
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import SEED
from forecourt.operators.evaluation import PREDICTED
from forecourt.operators.joins import attach_group_stats
from forecourt.runtime import materialize, new_scratch_path, get_task_memory_mb

log = logging.getLogger(__name__)

DEFAULT_BINS = 32
FOREST_TREES, FOREST_DEPTH = 300, 10
BOOSTING_ROUNDS = 100
BOOSTING_DEPTH = 3
BOOSTING_RATE = 0.1

_COLUMNS = {"featuresCol": "_features", "labelCol": "_label", "weightCol": "_weight"}
# MLlib stores four bytes per row for every tree and feature. Partitions are sized by that memory
# footprint, but smaller tables are still spread over a few partitions.
_PARTITION_BYTES, _FEW_PARTITIONS = 128 * 2**20, 8
# Maximum number of codes (cells * features) for training a tree in a single task.
_CODES_PER_TREE = 16_000_000
# Approximate number of leaves per batch of deep trees. A tree has at most one leaf per cell.
_LEAVES_PER_PART = 100_000_000


@dataclass(frozen=True)
class Binning:
    """An encoding and the candidate split thresholds of each numeric feature."""

    encoding: Encoding
    thresholds: dict[str, list[float]]

    @property
    def cell_columns(self) -> list[str]:
        return [f"_cell_{name}" for name in self.encoding.spec.inputs]

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add ``cell_columns``: bin indices of imputed numeric features, and category indices."""
        encoding, spec = self.encoding, self.encoding.spec
        imputed = {
            f"_filled_{name}": F.zeroifnull(encoding.filled(name))
            for name in spec.numeric
        }
        indexed = {
            f"_cell_{name}": encoding.label_index(name) for name in spec.categorical
        }
        bucketizer = Bucketizer(
            splitsArray=[
                [-math.inf, *self.thresholds[name], math.inf] for name in spec.numeric
            ],
            inputCols=list(imputed),
            outputCols=self.cell_columns[: len(imputed)],
        )
        return bucketizer.transform(df.withColumns({**imputed, **indexed})).drop(
            *imputed
        )

    def codes(self) -> list[Column]:
        """Return ``cell_columns`` as integers. Unseen categories get the next unused index."""
        counts = (
            len(self.encoding.labels.get(name, ()))
            for name in self.encoding.spec.inputs
        )
        return [
            F.coalesce(F.col(column).cast("int"), F.lit(num_categories)).alias(column)
            for column, num_categories in zip(self.cell_columns, counts)
        ]

    def weighted_rows(self, df: DataFrame) -> DataFrame:
        """Return each row's ID, cell columns and target, with a weight of 1."""
        label = F.col(self.encoding.spec.target).cast("double").alias("_label")
        weight = F.lit(1.0).alias("_weight")
        return self.with_cell(df).select(ROW_ID, *self.cell_columns, label, weight)

    def with_vector(self, cells: DataFrame) -> DataFrame:
        """Replace ``cell_columns`` with an MLlib feature vector."""
        spec = self.encoding.spec
        bins = F.array(*self.cell_columns[: len(spec.numeric)])
        one_hot = (
            self.encoding.indicators(name, F.col(f"_cell_{name}"))
            for name in spec.categorical
        )
        features = F.concat(*(arr.cast("array<double>") for arr in (bins, *one_hot)))
        return cells.withColumn("_features", array_to_vector(features)).drop(
            *self.cell_columns
        )


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib ensemble and its preprocessing."""

    binning: Binning
    ensemble: RandomForestRegressionModel | GBTRegressionModel

    @property
    def encoding(self) -> Encoding:
        return self.binning.encoding

    def transform(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add an unclipped prediction column computed from the raw input columns.

        Traversing every tree is expensive, so batch input is scanned twice: once to score each
        distinct cell, and once to join those predictions back to the rows.
        """
        binned_df = self.binning.with_cell(df)
        keys = self.binning.cell_columns
        if df.isStreaming:
            return self._predict(binned_df, output_col)
        cells = materialize(binned_df.groupBy(*keys).agg(F.count("*").alias("_rows")))
        # Adjacent cells follow similar tree paths, so sorting improves CPU cache locality.
        cells = cells.repartitionByRange(
            df.sparkSession.sparkContext.defaultParallelism, *keys
        )
        cells = cells.sortWithinPartitions(*keys).withColumn("_cell", F.struct(*keys))
        lookup_df = self._predict(cells, "_value").select("_cell.*", "_rows", "_value")
        scored_df = attach_group_stats(binned_df, lookup_df, keys, "_rows", "left")
        return scored_df.withColumn(output_col, F.col("_value")).drop(
            *keys, "_rows", "_value"
        )

    def _predict(self, cells: DataFrame, output_col: str) -> DataFrame:
        vectors = self.binning.with_vector(cells)
        scored_df = self.ensemble.transform(
            vectors, {self.ensemble.predictionCol: output_col}
        )
        return scored_df.drop("_features")

    def staged_errors(self, df: DataFrame, loss: str) -> list[float]:
        """Return the mean ``squared`` or ``absolute`` error on ``df`` after each boosting round."""
        return self._staged(self.binning.weighted_rows(df), loss)

    def staged_training_errors(self, data: BinnedTrainingData) -> list[float]:
        """Compute the squared ``staged_errors`` on all training rows from the aggregated cells."""
        return [
            error + data.variance_in_cells
            for error in self._staged(data.cells, "squared")
        ]

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Save the ensemble and read back each ``tree``'s MLlib nodes, numbered in pre-order."""
        path = new_scratch_path(spark, "trees")
        self.ensemble.save(path)
        return spark.read.parquet(f"{path}/data").selectExpr(
            "treeID AS tree", "nodeData.*"
        )

    def error_removed(self, spark: SparkSession) -> list[float]:
        """Return the reduction in squared training error per split feature (boosting only)."""
        nodes_df = self.nodes(spark)
        # The first tree has full weight. Later trees fit twice the residual, which inflates their
        # gains fourfold, and a step of `rate` removes rate * (2 - rate) of the explained error.
        rate = 2 * self.ensemble.getStepSize()
        weight = F.when(F.col("tree") == 0, 1.0).otherwise(rate * (2 - rate) / 4)
        error_reduction = F.sum(weight * F.col("gain") * F.col("impurityStats")[0])
        splits = nodes_df.filter(F.col("leftChild") >= 0).groupBy("split.featureIndex")
        by_feature = dict(splits.agg(error_reduction).collect())
        return [by_feature.get(index, 0.0) for index in range(self.encoding.width)]

    def _staged(self, binned_df: DataFrame, loss: str) -> list[float]:
        return list(
            self.ensemble.evaluateEachIteration(
                self.binning.with_vector(binned_df), loss
            )
        )


@dataclass(frozen=True)
class BinnedTrainingData:
    """Binned training rows and their per-cell aggregates, reusable across tree models."""

    binning: Binning
    rows: DataFrame
    row_count: int
    cells: DataFrame
    cell_count: int
    variance_in_cells: float


def fit_binning(
    ranks_df: DataFrame, encoding: Encoding, bins: Mapping[str, int]
) -> Binning:
    """Place thresholds at exact quantiles, more densely in the tails, where errors are largest."""
    numeric = encoding.spec.numeric
    max_bins = F.lit(DEFAULT_BINS)
    for name, count in bins.items():
        max_bins = F.when(F.col("column_name") == name, count).otherwise(max_bins)
    rank = (F.col("before") + F.col("n") / 2) / F.col("total")
    bin_id = F.floor(max_bins * (F.asin(2 * rank - 1) / math.pi + 0.5))
    bounds = (
        ranks_df.groupBy("column_name", bin_id)
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    thresholds = {}
    for name in numeric:
        bin_ranges = sorted(
            (low, high) for column, _, low, high in bounds if column == name
        )
        midpoints = {
            lower / 2 + upper / 2 for (_, lower), (upper, _) in pairwise(bin_ranges)
        }
        # Bucketizer requires a threshold even for a constant feature.
        thresholds[name] = sorted(midpoints) or [0.0]
    return Binning(encoding, thresholds)


def bin_training_data(
    train: DataFrame, spec: FeatureSpec, bins: Mapping[str, int] | None = None
) -> BinnedTrainingData:
    """Fit the encoding and up to ``bins`` bins per numeric feature, then aggregate rows by cell."""
    ranks_df = input_ranks(train, spec)
    binning = fit_binning(ranks_df, fit_encoding(train, spec, ranks_df), bins or {})
    binned_df = binning.weighted_rows(train)
    cells = materialize(
        binned_df.groupBy(*binning.cell_columns).agg(
            F.avg("_label").alias("_label"),
            F.sum("_weight").alias("_weight"),
            F.var_pop("_label").alias("_variance"),
        )
    )
    row_count, cell_count, within_cell_sse = cells.agg(
        F.sum("_weight"), F.count("*"), F.sum(F.col("_weight") * F.col("_variance"))
    ).first()
    if not cell_count:
        raise ValueError(f"There are no training rows with a {spec.target}.")
    return BinnedTrainingData(
        binning,
        binned_df,
        int(row_count),
        cells,
        cell_count,
        within_cell_sse / row_count,
    )


def fit_random_forest(
    data: BinnedTrainingData,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> TreeModel:
    """Fit a random forest with one bootstrap sample per tree and no feature subsampling."""
    return next(fit_random_forests(data, [(trees, depth)], seed))


def fit_random_forests(
    data: BinnedTrainingData, sizes: Sequence[tuple[int, int]], seed: int = SEED
) -> Iterator[TreeModel]:
    """Yield one forest per ``(trees, depth)``, truncating the largest to get the smaller ones.

    If there are too many cells for one task, fall back to MLlib, which trains each forest in many
    passes over the rows.
    """
    if not sizes:
        return
    max_trees, max_depth = map(max, zip(*sizes))
    log.info("Growing %d trees with a depth limit of %d.", max_trees, max_depth)
    if data.cell_count * len(data.binning.cell_columns) <= _CODES_PER_TREE:
        for ensemble in _build_bagged_trees(
            data, range(max_trees), max_depth, seed
        ).ensembles(sizes):
            yield TreeModel(data.binning, ensemble)
        return
    min_partitions = min(_FEW_PARTITIONS, math.ceil(data.row_count / 2000))
    for trees, depth in sizes:
        num_partitions = max(min_partitions, _forest_partitions(data, trees))
        vectors = _prepare_training_vectors(
            data.binning, data.rows, [ROW_ID], num_partitions
        )
        yield _fit(
            _build_forest_regressor(vectors.sparkSession, trees, depth, seed),
            data.binning,
            vectors,
        )


def fit_forest_in_parts[T](
    data: BinnedTrainingData,
    trees: int,
    depth: int,
    write_batch: Callable[[BaggedTrees], T],
    seed: int = SEED,
) -> list[T]:
    """Train a forest that is too large for one process, in batches that limit shuffle size.

    The trees match those of ``fit_random_forest``, but are never collected to the driver. Calls
    ``write_batch`` on each batch and returns the results.
    """
    batch_size = max(1, _LEAVES_PER_PART // data.cell_count)
    batches = (
        range(trees)[start : start + batch_size]
        for start in range(0, trees, batch_size)
    )
    return [
        write_batch(_build_bagged_trees(data, tree_ids, depth, seed))
        for tree_ids in batches
    ]


def _build_bagged_trees(
    data: BinnedTrainingData, numbers: range, depth: int, seed: int
) -> BaggedTrees:
    if not numbers or depth < 0:
        raise ValueError(
            "A forest needs at least one tree, and a depth limit of 0 or more."
        )
    return BaggedTrees(data.binning, data.rows, data.row_count, numbers, depth, seed)


def _build_forest_regressor(
    spark: SparkSession, trees: int, depth: int, seed: int
) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        seed=seed,
        maxMemoryInMB=_histogram_megabytes(spark),
    )


def _forest_partitions(data: BinnedTrainingData, trees: int) -> int:
    return math.ceil(
        4 * data.row_count * (trees + data.binning.encoding.width) / _PARTITION_BYTES
    )


def _histogram_megabytes(spark: SparkSession) -> int:
    """Return the histogram memory budget: a quarter of a task's heap, clamped to 16-512 MB.

    A larger budget splits more nodes per pass without changing the resulting trees.
    """
    return max(16, min(512, get_task_memory_mb(spark) // 4))


def fit_gradient_boosting(
    data: BinnedTrainingData,
    rounds: int = BOOSTING_ROUNDS,
    depth: int = BOOSTING_DEPTH,
    rate: float = BOOSTING_RATE,
    seed: int = SEED,
) -> TreeModel:
    """Fit gradient-boosted trees on all training rows with squared loss.

    The first tree provides the initial prediction.
    """
    # MLlib fits each tree to twice the residual, so its step size is half the learning rate.
    estimator = GBTRegressor(
        maxIter=rounds, maxDepth=depth, stepSize=rate / 2, seed=seed
    )
    num_partitions = math.ceil(data.cell_count / 20_000)
    vectors = _prepare_training_vectors(
        data.binning, data.cells, data.binning.cell_columns, num_partitions
    )
    return _fit(estimator, data.binning, vectors)


def _prepare_training_vectors(
    binning: Binning, df: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    # MLlib's sampling depends on partitioning and row order, so make both deterministic.
    sorted_df = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return materialize(binning.with_vector(sorted_df))


def _fit(
    estimator: RandomForestRegressor | GBTRegressor,
    binning: Binning,
    vectors: DataFrame,
) -> TreeModel:
    max_bins = max(
        (len(thresholds) + 1 for thresholds in binning.thresholds.values()), default=2
    )
    estimator.setParams(maxBins=max_bins, **_COLUMNS)
    return TreeModel(binning, estimator.fit(vectors))
