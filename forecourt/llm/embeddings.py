"""Cluster near-duplicate vectors using a pivot-permutation index.

Each vector's signature is its nearest pivots, ordered by distance, and the vector is added to the
posting lists of the first few. Two vectors in a list are candidates if their signatures share
enough pivots, and are linked if their cosine similarity meets the threshold. Identical vectors are
indexed once, and long lists are compared in tiles of bounded size. A tile returns link counts and
spanning edges, never the full set of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import union_all
from forecourt.llm.arrays import intersection_sizes, segment_ids, ranges
from forecourt.llm.components import (
    connected_components,
    contract_edges,
    split_into_cells,
)
from forecourt.llm.frames import semi_join, deduplicate_by_id, store
from forecourt.llm.tasks import (
    Columns,
    flatten_list_array,
    to_list_array,
    map_groups,
    map_partitions,
)
from forecourt.operators.joins import attach_group_stats

# Maximum number of similarity scores a task holds in memory at once.
_MAX_MATRIX_ELEMENTS = 2**22
# A posting list is considered unusually long at this multiple of the mean length.
_LONG_LIST_FACTOR = 2

_VECTOR_HASH_COLUMNS = ["vector_low", "vector_high"]
_TILE_KEY = ["group", "low", "high"]
_TILE_RESULT_SCHEMA = "node long, links long, component long"


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots come from a seeded sample of ``pivots_per_root * sqrt(n)`` of the n distinct vectors,
    capped at ``max_pivots``. A vector's signature is its ``described`` nearest pivots, and it is
    indexed under the first ``posted``; indexing under more improves recall at a higher cost.
    Candidate pairs must share at least ``min_shared`` pivots.

    The remaining settings affect only the execution plan, not the results. A tile compares two
    cells of a posting list, ``block_vectors`` from each at a time. The cell size is at least
    ``cell_vectors`` and scales with the mean list length up to ``cell_bytes``. Lists are searched
    in ``waves`` passes, and only one pass's postings are on disk at a time.
    """

    described: int = 16
    posted: int = 6
    min_shared: int = 3
    pivots_per_root: float = 8
    max_pivots: int = 16_384
    block_vectors: int = 512
    cell_vectors: int = 512
    cell_bytes: int = 32 * 2**20
    waves: int = 3
    seed: int = 42

    def cell_size(self, num_vectors: int, num_pivots: int, width: int) -> int:
        """Return the number of vectors per cell, chosen so only unusually long lists are split.

        A list with n cells is shuffled n times, so a fixed cell size would make shuffle volume
        grow superlinearly with table size.
        """
        mean_list_length = self.posted * num_vectors // max(num_pivots, 1)
        max_vectors = self.cell_bytes // (8 * width + 4 * self.described)
        return max(
            self.cell_vectors, min(_LONG_LIST_FACTOR * mean_list_length, max_vectors)
        )


def find_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts directly linked vectors.
    ``component_id`` is the smallest id in the connected component, and that vector is marked
    ``kept``. Use ``compute_link_recall`` to measure the index's recall. Counting the links in a
    cluster of distinct vectors takes time quadratic in its size, distributed across tasks.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never
    linked. Rows with a null id are also unlinked, and are kept. Vectors of different dimensions are
    never linked. Rows with the same id are deduplicated, keeping the greatest embedding.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    vectors = _prepare_vectors(embeddings)
    hashes = {
        name: F.xxhash64(F.lit(name), "embedding") for name in _VECTOR_HASH_COLUMNS
    }
    valid_vectors = vectors.filter(_is_valid_embedding()).withColumns(hashes)
    distinct_vectors = valid_vectors.groupBy(_VECTOR_HASH_COLUMNS).agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    node_ids = store(distinct_vectors.select("node"))
    num_nodes = node_ids.count()
    pivots = _select_pivots(
        _sample_unit_vectors(vectors, node_ids, num_nodes, index), threshold
    )
    nodes = store(_add_nearest_pivots(distinct_vectors, pivots, index.described))
    tile_results = _search_tiles(
        nodes, threshold, index, index.cell_size(num_nodes, *pivots.shape)
    )
    components = connected_components(tile_results.select("node", "component").dropna())
    node_stats = (
        nodes.drop("embedding", "nearest")
        .join(
            tile_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .filter((F.col("copies") > 1) | F.col("links").isNotNull())
        .join(components, "node", "left")
    )
    members = attach_group_stats(
        valid_vectors.drop("embedding"),
        node_stats,
        _VECTOR_HASH_COLUMNS,
        "copies",
        "left",
    )
    members = members.unionByName(
        vectors.filter(~_is_valid_embedding()), allowMissingColumns=True
    )
    component = F.coalesce("component", "node", "vec_id")
    return members.select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_link_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.9,
    sample_every: int = 20,
    block_vectors: int = 4096,
) -> float:
    """Return the fraction of true links found in ``results`` for ids divisible by ``sample_every``.

    The ground truth comes from comparing those vectors with all others by brute force, about
    ``block_vectors`` at a time. Recall is 1 if they have no true links.
    """
    vectors = store(_prepare_vectors(embeddings).filter(_is_valid_embedding()))
    queries = vectors.filter(F.col("vec_id") % sample_every == 0)
    num_blocks = -(-queries.count() // block_vectors)
    true_links = 0
    for block_id in range(num_blocks):
        block = queries.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_id
        ).toArrow()
        count_links = partial(_count_true_links, queries=block, threshold=threshold)
        true_links += (
            map_partitions(vectors, count_links, "n long")
            .agg(F.zeroifnull(F.sum("n")))
            .first()[0]
        )
    query_results = semi_join(results, "vec_id", queries.select("vec_id"))
    return (
        query_results.agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    if vectors.dtypes[1][1] != "array<float>":
        vectors = vectors.withColumn(
            "embedding", F.col("embedding").cast("array<double>")
        )
    return deduplicate_by_id(vectors, "vec_id", "embedding")


def _is_valid_embedding() -> Column:
    is_not_null = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_not_null & is_finite & F.exists("embedding", lambda x: x != 0)


def _sample_unit_vectors(
    vectors: DataFrame, node_ids: DataFrame, num_nodes: int, index: PivotIndex
) -> np.ndarray:
    """Return a seeded, normalized sample of the ``num_nodes`` distinct vectors in ``node_ids``."""
    sample_size = min(
        index.max_pivots, math.ceil(index.pivots_per_root * math.sqrt(num_nodes))
    )
    sampled_ids = node_ids.orderBy(F.xxhash64(F.lit(index.seed), "node")).limit(
        sample_size
    )
    sort_key = F.xxhash64(F.lit(index.seed), "vec_id")
    sample = (
        semi_join(vectors, "vec_id", sampled_ids)
        .withColumn("draw", sort_key)
        .toArrow()
        .sort_by("draw")
    )
    return _to_unit_vectors(sample["embedding"])


def _add_nearest_pivots(nodes: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Add ``nearest``, the indices of each vector's ``k`` nearest pivots."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, _find_nearest_pivots(
                batch["embedding"], broadcast_pivots.value, k
            )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    return map_partitions(nodes, assign_pivots, f"{input_schema}, nearest array<int>")


def _search_tiles(
    nodes: DataFrame, threshold: float, index: PivotIndex, cell_size: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``links`` count and ``component``.

    ``component`` is a smaller node in the same component, or null if the tile found none.
    """
    indexed_pivot = F.explode(F.slice("nearest", 1, index.posted))
    postings = nodes.drop(*_VECTOR_HASH_COLUMNS).withColumn("pivot", indexed_pivot)
    group_key = F.shiftleft(F.size("embedding").cast("bigint"), 32) + F.col("pivot")
    cells = split_into_cells(
        postings.withColumn("group", group_key), F.lit(1), cell_size
    )
    other_cell = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("cells") - 1))
    tiles = (
        cells.withColumn("other", other_cell)
        .withColumns(
            {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
        )
        .drop("cells", "other")
    )
    link_tile = partial(_link_tile, threshold=threshold, index=index)
    waves = (
        tiles.filter(F.col("pivot") % index.waves == wave)
        for wave in range(index.waves)
    )
    return union_all(
        store(map_groups(wave, _TILE_KEY, link_tile, _TILE_RESULT_SCHEMA))
        for wave in waves
    )


def _select_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Select pivots greedily, skipping vectors within twice the threshold angle of an earlier one.

    Otherwise a large cluster of near-duplicates would contribute many nearly identical pivots, and
    its members would be assigned to different ones.
    """
    max_similarity = 2 * threshold**2 - 1
    pivots = np.empty_like(sample)
    num_pivots = 0
    for vector in sample:
        if not (pivots[:num_pivots] @ vector >= max_similarity).any():
            pivots[num_pivots] = vector
            num_pivots += 1
    return pivots[:num_pivots]


def _find_nearest_pivots(embeddings: pa.Array, pivots: np.ndarray, k: int) -> pa.Array:
    """Return the indices of each vector's ``k`` nearest pivots, ordered by distance."""
    k = min(k, len(pivots))
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // len(pivots))
    chunks = []
    for start in range(0, len(embeddings), chunk_size):
        distances = (
            -_to_unit_vectors(embeddings[start : start + chunk_size], pivots.shape[1])
            @ pivots.T
        )
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.lexsort((nearest, np.take_along_axis(distances, nearest, axis=1)))
        chunks.append(
            np.take_along_axis(nearest, order, axis=1).astype(np.int32).ravel()
        )
    return to_list_array(np.concatenate(chunks), np.full(len(embeddings), k))


def _link_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> Columns:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for left, right, adjacency in _iter_adjacency_blocks(tile, threshold, index):
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        labels = _merge_components(labels, left, right, adjacency)
    components = pa.array(nodes[labels], mask=nodes[labels] == nodes)
    return (
        nodes[link_counts > 0],
        link_counts[link_counts > 0],
        components.filter(link_counts > 0),
    )


def _iter_adjacency_blocks(
    tile: pa.Table, threshold: float, index: PivotIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left and right row indices and adjacency matrix of each block pair in a tile."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    vectors = _to_scaled_matrix(tile["embedding"])
    cells = tile["cell"].to_numpy()
    nearest = flatten_list_array(tile["nearest"])[0].reshape(len(tile), -1)
    all_pivots = np.ones(nearest.shape, bool)
    min_shared = min(index.min_shared, nearest.shape[1])
    # A pair that appears in several posting lists is counted only under the lowest pivot index.
    earlier_lists = (nearest < pivot) & (np.arange(nearest.shape[1]) < index.posted)

    def split_cell(cell: int) -> list[np.ndarray]:
        rows = np.flatnonzero(cells == cell)
        block_size = index.block_vectors
        return [
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        ]

    def count_shared_pivots(mask: np.ndarray, *blocks: np.ndarray) -> np.ndarray:
        left, right = ((nearest[b][mask[b]], mask[b].sum(axis=1)) for b in blocks)
        return intersection_sizes(*left, *right)

    same_cell_pairs = combinations_with_replacement(split_cell(low), 2)
    for left, right in (
        same_cell_pairs if low == high else product(split_cell(low), split_cell(high))
    ):
        candidates = count_shared_pivots(earlier_lists, left, right) == 0
        if low == high:
            candidates &= left[:, None] < right
        if candidates.any():
            candidates &= count_shared_pivots(all_pivots, left, right) >= min_shared
        rows, columns = candidates.any(axis=1), candidates.any(axis=0)
        is_similar = (
            _cosine_similarities(vectors[left[rows]], vectors[right[columns]])
            >= threshold
        )
        yield left[rows], right[columns], is_similar & candidates[rows][:, columns]


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Relabel each row with its smallest reachable row index.

    Each iteration follows one edge per row and column of ``adjacency``.
    """
    while (cross_edges := adjacency & (labels[left][:, None] != labels[right])).any():
        rows = cross_edges.any(axis=1)
        columns = cross_edges.any(axis=0)
        src = np.concatenate([left[rows], right[columns]])
        dst = np.concatenate(
            [right[cross_edges.argmax(1)[rows]], left[cross_edges.argmax(0)[columns]]]
        )
        old_labels, new_labels = contract_edges(labels[src], labels[dst])
        label_map = np.arange(len(labels))
        label_map[old_labels] = new_labels
        labels = label_map[labels]
    return labels


def _count_true_links(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, threshold: float
) -> Iterator[Columns]:
    query_matrix = _to_scaled_matrix(queries["embedding"])
    query_dims = flatten_list_array(queries["embedding"])[1]
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // max(len(queries), 1))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            is_linked = (
                _cosine_similarities(
                    _to_scaled_matrix(chunk["embedding"], query_matrix.shape[1]),
                    query_matrix,
                )
                >= threshold
            )
            is_linked &= (
                flatten_list_array(chunk["embedding"])[1][:, None] == query_dims
            )
            is_linked &= (
                chunk["vec_id"].to_numpy()[:, None] != queries["vec_id"].to_numpy()
            )
            yield [[np.count_nonzero(is_linked)]]


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to a common width.

    Each row is scaled by an exact power of two so that squaring its values cannot overflow.
    """
    values, lengths = flatten_list_array(embeddings)
    width = lengths.max(initial=0) if width is None else width
    matrix = np.zeros((len(lengths), width))
    columns = ranges(0, lengths)
    in_bounds = columns < width
    matrix[segment_ids(lengths)[in_bounds], columns[in_bounds]] = values[in_bounds]
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0))
    return np.ldexp(matrix, -exponents[:, None])


def _safe_norms(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1)
    return np.where(norms > 0, norms, 1)


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, width)
    return matrix / _safe_norms(matrix)[:, None]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T / np.outer(_safe_norms(left), _safe_norms(right))
