"""Parallel training of bagged trees on bootstrap samples aggregated by cell.

A cell is a distinct combination of binned inputs. A single pass draws each row's bootstrap count
for every tree and aggregates the weighted target statistics per cell. A shuffle then groups the
aggregates by tree. They produce the same splits and leaves as the sampled rows would, and their
size depends on the number of thresholds and categories rather than on the row count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID
from forecourt.models.growth import Tree, grow_tree
from forecourt.runtime import materialize, new_scratch_path, compute_task_count
from forecourt.sources.tables import create_literal_df

if TYPE_CHECKING:
    from forecourt.models.trees import Binning

Batches = Iterator[pa.RecordBatch]
NumberedTrees = Iterator[tuple[int, Tree]]

# Each block of rows yields one record per tree. These sentinel ids sort first and mark cell codes.
_ASKED_CELLS, _SAMPLED_CELLS = -2, -1
_RECORD_SCHEMA = "tree int, block bigint, content binary"
_ROWS_WORTH_A_TASK = 10_000
# Maps 16 random bits to a row's bootstrap count, which is Poisson-distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_NODE_SCHEMA = (
    "tree int, id int, depth int, weight double, total double, squares double, gain double, "
    "leftChild int, feature int, threshold double"
)


@dataclass(frozen=True)
class BaggedTrees:
    """The trees of a forest with ids in ``numbers``, bootstrapped from binned rows using ``seed``."""

    binning: Binning
    rows: DataFrame
    row_count: int
    numbers: range
    depth: int
    seed: int

    def apply(
        self,
        use: Callable[[NumberedTrees, np.ndarray | None], Batches],
        schema: str,
        cells: DataFrame | None = None,
    ) -> DataFrame:
        """Train trees in parallel and call ``use`` with each task's tree iterator and ``cells``."""
        num_tasks = min(
            len(self.numbers), self.rows.sparkSession.sparkContext.defaultParallelism
        )
        records = self._samples()
        tree = F.col("tree")
        spec = self.binning.encoding.spec
        if cells is not None:
            query_cells = _with_position(cells.select(*self.binning.codes()))
            records = records.union(query_cells.mapInArrow(_pack_cells, _RECORD_SCHEMA))
        all_task_ids = F.sequence(F.lit(0), F.lit(num_tasks - 1))
        task_id = F.explode(
            F.when(tree < 0, all_task_ids).otherwise(F.array(tree % num_tasks))
        )
        partitioned_df = records.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        grow_trees = partial(
            _grow_partition_trees, use, len(spec.inputs), len(spec.numeric), self.depth
        )
        return partitioned_df.sortWithinPartitions("tree", "block").mapInArrow(
            grow_trees, schema
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the nodes of each ``tree`` in MLlib's saved format, numbered breadth-first."""
        return self._as_saved(self._grow_nodes()).selectExpr(
            "treeID AS tree", "nodeData.*"
        )

    def ensembles(
        self, sizes: Iterable[tuple[int, int]]
    ) -> Iterator[RandomForestRegressionModel]:
        """Train once, then yield a forest truncated to each ``(num_trees, depth)`` in ``sizes``."""
        nodes = self._grow_nodes()
        for num_trees, depth in sizes:
            yield replace(
                self, numbers=self.numbers[:num_trees], depth=depth
            )._ensemble(nodes)

    def _ensemble(self, nodes: DataFrame) -> RandomForestRegressionModel:
        """Build an MLlib model by writing the trees in its saved format and loading them back."""
        spark = nodes.sparkSession
        num_trees = len(self.numbers)
        path = new_scratch_path(spark, "trees")
        self._as_saved(nodes).write.parquet(f"{path}/data")

        def build_metadata(model_type: str, **params: object) -> str:
            return json.dumps(
                {
                    "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
                    "uid": model_type,
                    "timestamp": 0,
                    "sparkVersion": spark.version,
                    "paramMap": {
                        "featuresCol": "_features",
                        "impurity": "variance",
                        "maxDepth": self.depth,
                        "seed": self.seed,
                        **params,
                    },
                    "defaultParamMap": {},
                    "numFeatures": self.binning.encoding.width,
                    "numTrees": num_trees,
                }
            )

        forest_metadata = build_metadata(
            "RandomForest", numTrees=num_trees, featureSubsetStrategy="all"
        )
        create_literal_df(spark, [(forest_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        tree_metadata = (
            (tree_id, build_metadata("DecisionTree"), 1.0) for tree_id in self.numbers
        )
        tree_metadata_df = create_literal_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        return RandomForestRegressionModel.load(path)

    def _samples(self) -> DataFrame:
        # Range partitioning keeps a cell's rows together but lets a large cell span many tasks.
        sort_cols = [*self.binning.cell_columns, "_key"]
        key = F.xxhash64(F.lit(self.seed).cast("bigint"), ROW_ID).alias("_key")
        spark = self.rows.sparkSession
        useful_tasks = math.ceil(self.row_count / _ROWS_WORTH_A_TASK)
        min_tasks = min(spark.sparkContext.defaultParallelism, useful_tasks)
        rows = self.rows.select(*self.binning.codes(), key, "_label")
        rows = rows.repartitionByRange(
            max(min_tasks, compute_task_count(spark, self.row_count)), *sort_cols
        )
        draw_samples = partial(_draw_bootstrap_samples, self.numbers, self.row_count)
        return _with_position(rows.sortWithinPartitions(*sort_cols)).mapInArrow(
            draw_samples, _RECORD_SCHEMA
        )

    def _grow_nodes(self) -> DataFrame:
        encoding = self.binning.encoding
        widths = [
            len(encoding.labels.get(name, [name])) for name in encoding.spec.inputs
        ]
        return materialize(
            self.apply(partial(_to_node_batches, np.cumsum([0, *widths])), _NODE_SCHEMA)
        )

    def _as_saved(self, nodes: DataFrame) -> DataFrame:
        selected_nodes = nodes.filter(
            (F.col("tree") <= self.numbers[-1]) & (F.col("depth") <= self.depth)
        )
        is_leaf = (F.col("leftChild") < 0) | (F.col("depth") == self.depth)
        return selected_nodes.withColumn("leaf", is_leaf).selectExpr(
            "tree AS treeID",
            """struct(
              id, total / weight AS prediction,
              greatest(0D, squares / weight - pow(total / weight, 2)) AS impurity,
              array(weight, total, squares) AS impurityStats, bigint(weight) AS rawCount,
              if(leaf, -1D, gain) AS gain,
              if(leaf, -1, leftChild) AS leftChild, if(leaf, -1, leftChild + 1) AS rightChild,
              struct(if(leaf, -1, feature) AS featureIndex,
                     if(leaf, array(), array(threshold)) AS leftCategoriesOrThreshold,
                     -1 AS numCategories) AS split) AS nodeData""",
        )


def bootstrap_counts(keys: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's bootstrap count, using step ``tree`` of SplitMix64 seeded with its key."""
    bits = keys + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return _POISSON_LOOKUP[(bits >> np.uint64(48)).view(np.int64)].astype(np.float64)


def _with_position(df: DataFrame) -> DataFrame:
    return df.withColumn("_position", F.monotonically_increasing_id())


def _to_record_batch(
    trees: Iterable[int], block: int, payloads: list[np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "tree": pa.array(trees, pa.int32()),
            "block": pa.array([block] * len(payloads), pa.int64()),
            "content": [payload.tobytes() for payload in payloads],
        }
    )


def _pack_cells(batches: Batches) -> Batches:
    for batch in batches:
        *codes, positions = (column.to_numpy() for column in batch.columns)
        yield _to_record_batch([_ASKED_CELLS], positions[0], [np.column_stack(codes)])


def _draw_bootstrap_samples(trees: range, row_count: int, batches: Batches) -> Batches:
    for batch in batches:
        *codes, keys, labels, positions = (
            column.to_numpy() for column in batch.columns
        )
        cells = np.column_stack(codes)
        label_powers = np.stack([np.ones_like(labels), labels, labels**2])
        cell_starts = np.flatnonzero(np.diff(cells, axis=0, prepend=-1).any(axis=1))
        payloads = [cells[cell_starts]]
        for rng_step in trees:
            counts = bootstrap_counts(keys.view(np.uint64), rng_step)
            # Resample if the bootstrap sample is empty, which can happen for a tiny table.
            while len(counts) == row_count and not counts.any():
                rng_step += 2**32
                counts = bootstrap_counts(keys.view(np.uint64), rng_step)
            payloads.append(
                np.add.reduceat(label_powers * counts, cell_starts, axis=1).T
            )
        yield _to_record_batch([_SAMPLED_CELLS, *trees], positions[0], payloads)


def _grow_partition_trees(
    use: Callable, inputs: int, numeric: int, depth: int, batches: Batches
) -> Batches:
    records = chain.from_iterable(
        zip(b["tree"].to_pylist(), b["content"]) for b in batches
    )
    tree_payloads = (
        (tree_id, b"".join(payload.as_py() for _, payload in blocks))
        for tree_id, blocks in groupby(records, itemgetter(0))
    )
    cells = {}
    while _SAMPLED_CELLS not in cells:
        sentinel_id, payload = next(tree_payloads)
        cells[sentinel_id] = np.asfortranarray(
            np.frombuffer(payload, np.int32).reshape(-1, inputs)
        )
    samples = (
        (tree_id, np.frombuffer(payload).reshape(-1, 3).T.copy())
        for tree_id, payload in tree_payloads
    )
    trees = (
        (tree_id, grow_tree(cells[_SAMPLED_CELLS], sums, numeric, depth))
        for tree_id, sums in samples
    )
    yield from use(trees, cells.get(_ASKED_CELLS))


def _to_node_batches(
    first_features: np.ndarray, trees: NumberedTrees, _: None
) -> Batches:
    for tree_id, tree in trees:
        num_nodes = len(tree.left)
        is_categorical = tree.column >= tree.numeric
        yield pa.record_batch(
            {
                "tree": np.full(num_nodes, tree_id, np.int32),
                "id": np.arange(num_nodes, dtype=np.int32),
                "depth": tree.depth.astype(np.int32),
                **dict(zip(("weight", "total", "squares"), tree.sums)),
                "gain": tree.gain,
                "leftChild": tree.left.astype(np.int32),
                "feature": (
                    first_features[tree.column] + is_categorical * tree.code
                ).astype(np.int32),
                "threshold": np.where(is_categorical, 0, tree.code) + 0.5,
            }
        )
