"""Connected components, and splitting candidate groups into bounded cells for comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import factorize
from forecourt.llm.frames import store
from forecourt.llm.tasks import Columns, map_partitions
from forecourt.operators.joins import attach_group_stats

# An edge from a node to a smaller node in its component (the smallest, after convergence).
EDGES_SCHEMA = "node long, component long"


def split_into_cells(nodes: DataFrame, cost: Column, capacity: int) -> DataFrame:
    """Hash-partition each ``group`` into cells with a total ``cost`` of about ``capacity`` each.

    Adds ``cells``, the group's cell count, and ``cell``, the node's zero-based cell index.
    """
    oversized_groups = (
        nodes.groupBy("group")
        .agg(
            F.count("*").alias("members"), F.ceil(F.sum(cost) / capacity).alias("cells")
        )
        .filter(F.col("cells") > 1)
    )
    num_cells = F.coalesce(F.least("cells", "members"), F.lit(1))
    return (
        attach_group_stats(
            nodes, oversized_groups, ["group"], "members", "left", dealt_by=["node"]
        )
        .withColumns(
            {"cells": num_cells, "cell": F.pmod(F.xxhash64("node", "group"), num_cells)}
        )
        .drop("members")
    )


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the given edges with one edge from each node to its smallest reachable node."""
    nodes, codes = factorize(np.concatenate([left, right]))
    edges = codes.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        edges = labels[edges]
    is_non_root = labels != np.arange(len(nodes))
    return nodes[is_non_root], nodes[labels[is_non_root]]


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return every node that can reach a smaller node, with the smallest as its ``component``.

    ``edges`` must match ``EDGES_SCHEMA``. Each iteration contracts the edges within every partition
    and then redirects each node's incoming edges to its smallest neighbour. Long chains converge in
    roughly O(log n) iterations, and the edges of a large component's hub node are never
    concentrated in one task.
    """
    edges = store(map_partitions(edges, _contract_partition, EDGES_SCHEMA))
    while True:
        undirected_edges = edges.union(edges.select("component", "node"))
        active_nodes = store(
            undirected_edges.groupBy("node")
            .agg(F.min("component").alias("lowest"), F.count("*").alias("degree"))
            .filter((F.col("lowest") < F.col("node")) & (F.col("degree") > 1))
            .withColumnRenamed("node", "component")
        )
        if active_nodes.isEmpty():
            return edges
        redirected = attach_group_stats(
            edges, active_nodes, ["component"], "degree", "left"
        ).select("node", F.coalesce("lowest", "component").alias("component"))
        num_partitions = -(-edges.count() // links_per_task)
        edges = store(
            map_partitions(
                redirected.repartition(num_partitions, "node"),
                _contract_partition,
                EDGES_SCHEMA,
            )
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield contract_edges(edges["node"].to_numpy(), edges["component"].to_numpy())
