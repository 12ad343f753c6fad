"""Near-duplicate detection with similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are collapsed into one node. Nodes whose sketches match in a
band share a bucket and become candidates. Candidate pairs are never materialized. Instead, nodes
are partitioned into cells of bounded size; each task compares the full sets in a tile of two cells
and returns only the edges that span the components it found. There are two passes:

1. Each node is compared with others in its largest bucket, using a ring of tiles. This costs two
   copies of each set and resolves most clusters, regardless of size.
2. Buckets that still contain multiple components are compared exhaustively, so no candidate edge
   is missed. Members of the same large component are not compared with each other again.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix64, segment_offsets, intersection_sizes
from forecourt.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    contract_edges,
    split_into_cells,
)
from forecourt.llm.frames import (
    semi_join,
    anti_join,
    deduplicate_by_id,
    store,
    with_struct_fields,
)
from forecourt.llm.sketches import (
    band_keys,
    choose_rows_per_band,
    fast_sketch,
    shingle_sets,
)
from forecourt.llm.tasks import (
    Columns,
    flatten_list_array,
    to_list_array,
    map_groups,
    text_udf,
)
from forecourt.operators.joins import attach_group_stats

SHINGLES_PER_CELL = 2**18
# Per-node overhead, measured in shingles, for its row and column in the tile's matrix.
_NODE_SHINGLES = 512

_SET_HASH_COLUMNS = ["set_low", "set_high"]
_SKETCHES_SCHEMA = "n_shingles long, set_low long, set_high long, buckets array<long>"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    bands: int = 36,
    miss_rate: float = 1e-6,
    cell_shingles: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A shingle is ``width`` consecutive whitespace-separated words, with A-Z lowercased, compared by
    64-bit hash; a shorter text is a single shingle. Two documents match if the Jaccard similarity
    of their shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and that document is ``kept``. There are no false positives. The false
    negative rate is about ``miss_rate`` at the threshold and far lower for more similar pairs.

    Texts without words never match. Rows with a null id never match and are always kept. Rows that
    share an id are deduplicated, keeping the one with the greatest text.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1."
        )
    spark = docs.sparkSession
    docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    bins = bands * choose_rows_per_band(threshold, bands, miss_rate)
    sketch_udf = text_udf(
        spark,
        partial(_compute_sketches, width=width, bins=bins, bands=bands),
        _SKETCHES_SCHEMA,
    )
    sketches = store(with_struct_fields(docs, sketch_udf("text")).drop("text"))
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = store(
        sketches.filter(is_comparable)
        .groupBy(*_SET_HASH_COLUMNS, "n_shingles")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )

    postings = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    candidates = _filter_buckets(postings, F.count("*") > 1)
    shingle_udf = text_udf(
        spark, partial(_compute_shingle_sets, width=width), "shingles array<long>"
    )
    candidate_docs = semi_join(docs, "doc_id", candidates.select("node").distinct())
    sets = with_struct_fields(candidate_docs, shingle_udf("text")).select(
        F.col("doc_id").alias("node"), "shingles"
    )
    verifier = _CandidateVerifier(
        store(sets), Fraction(threshold).limit_denominator(10**6), cell_shingles
    )
    components = verifier.complete(candidates, verifier.link_neighbours(candidates))

    clusters = (
        nodes.join(components, "node", "left")
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .select(
            *_SET_HASH_COLUMNS,
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
    )
    members = sketches.drop("buckets")
    members = attach_group_stats(
        members.filter(is_comparable), clusters, _SET_HASH_COLUMNS, "copies", "left"
    )
    members = members.unionByName(
        sketches.filter(~is_comparable), allowMissingColumns=True
    )
    component_id = F.coalesce("component", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return members.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the original rows of the documents that ``find_near_duplicates`` marks as kept."""
    duplicate_ids = (
        find_near_duplicates(docs, **options).filter(~F.col("kept")).select("doc_id")
    )
    return anti_join(deduplicate_by_id(docs, "doc_id", "text"), "doc_id", duplicate_ids)


class _CandidateVerifier:
    """Verifies candidates by comparing their full shingle ``sets``.

    Candidates have the columns ``node``, ``n_shingles``, ``bucket`` and ``size``.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, capacity: int):
        self._sets = sets
        self._threshold = threshold
        self._capacity = capacity
        self._cost = F.col("n_shingles") + _NODE_SHINGLES

    def link_neighbours(self, candidates: DataFrame) -> DataFrame:
        """Find initial components by comparing each cell of a bucket with the next."""
        nodes = store(candidates.groupBy("node", "n_shingles").agg(_largest_bucket()))
        ring_slots = F.array_distinct(
            F.array("cell", F.pmod(F.col("cell") + 1, F.col("cells")))
        )
        assignments = split_into_cells(nodes, self._cost, self._capacity)
        assignments = assignments.select(
            "node", "group", F.explode(ring_slots).alias("place")
        )
        tiles = assignments.select("node", F.xxhash64("group", "place").alias("tile"))
        return connected_components(self._compare(tiles))

    def complete(self, candidates: DataFrame, components: DataFrame) -> DataFrame:
        """Resolve all candidate pairs across ``components`` and return the final components."""
        labelled = candidates.join(components, "node", "left").select(
            "node",
            "n_shingles",
            "bucket",
            F.coalesce("component", "node").alias("component"),
        )
        spans_components = F.min("component") < F.max("component")
        unresolved = _filter_buckets(store(labelled), spans_components)
        if not unresolved.isEmpty():
            eligible = semi_join(
                unresolved, "component", self._sharing_enough(unresolved)
            )
            unresolved = _filter_buckets(eligible.drop("size"), spans_components)
        if unresolved.isEmpty():
            return components
        return connected_components(
            components.union(self._compare(self._cover(unresolved)))
        )

    def _sharing_enough(self, unresolved: DataFrame) -> DataFrame:
        """Return the components that share enough shingles with others for a match to be possible.

        A single count prunes the many documents that only have a passage in common.
        """
        nodes = store(unresolved.select("node", "n_shingles", "component").distinct())
        shingles = nodes.join(self._sets, "node").select(
            "component", F.explode("shingles").alias("s")
        )
        shingles = store(shingles.distinct())
        exclusive_shingles = (
            shingles.groupBy("s")
            .agg(F.count("*").alias("holders"), F.min("component").alias("component"))
            .filter(F.col("holders") == 1)
        )
        count_deltas = shingles.select("component", F.lit(1).alias("n")).union(
            exclusive_shingles.select("component", F.lit(-1))
        )
        shared_counts = count_deltas.groupBy("component").agg(
            F.sum("n").alias("shared")
        )
        min_sizes = nodes.groupBy("component").agg(
            F.min("n_shingles").alias("smallest")
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        can_match = F.col("shared") * denominator >= F.col("smallest") * numerator
        return (
            shared_counts.join(min_sizes, "component")
            .filter(can_match)
            .select("component")
        )

    def _cover(self, unresolved: DataFrame) -> DataFrame:
        """Build tiles covering all node pairs in each bucket, except within a large component."""
        nodes = store(
            unresolved.groupBy("node", "n_shingles", "component").agg(_largest_bucket())
        )
        large_components = (
            nodes.groupBy("component")
            .agg(F.count("*").alias("joined"), F.sum(self._cost).alias("cost"))
            .filter(F.col("cost") > self._capacity)
        )
        is_large = F.col("joined").isNotNull()
        group_key = F.when(is_large, F.xxhash64("component")).otherwise(F.col("group"))
        nodes = attach_group_stats(
            nodes, large_components, ["component"], "joined", "left"
        ).select(
            "node", "n_shingles", group_key.alias("group"), is_large.alias("settled")
        )
        assignments = store(split_into_cells(nodes, self._cost, self._capacity))

        groups = unresolved.select("node", "bucket").join(assignments, "node")
        groups = store(groups.select("bucket", "group", "cells", "settled").distinct())
        other_groups = groups.select(
            "bucket",
            F.col("group").alias("other_group"),
            F.col("cells").alias("other_cells"),
        )
        pair = F.xxhash64("group", "cell"), F.xxhash64("other_group", "other_cell")
        tiles = (
            groups.join(other_groups, "bucket")
            .filter((F.col("group") != F.col("other_group")) | ~F.col("settled"))
            .select("group", "cells", "other_group", "other_cells")
            .distinct()
            .withColumn("cell", _explode_range("cells"))
            .repartition("group", "cell")
            .withColumn("other_cell", _explode_range("other_cells"))
            .select(
                "group",
                "cell",
                F.xxhash64(F.least(*pair), F.greatest(*pair)).alias("tile"),
            )
        )
        return assignments.join(tiles, ["group", "cell"]).select("node", "tile")

    def _compare(self, tiles: DataFrame) -> DataFrame:
        link_fn = partial(_link_tile, threshold=self._threshold)
        # Materialize the result: two Python steps in one stage would need two workers per task.
        return store(
            map_groups(tiles.join(self._sets, "node"), ["tile"], link_fn, EDGES_SCHEMA)
        )


def _filter_buckets(postings: DataFrame, condition: Column) -> DataFrame:
    """Keep postings whose bucket meets an aggregate condition and add the bucket's ``size``."""
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("size"), condition.alias("wanted")
    )
    buckets = store(buckets.filter("wanted").drop("wanted"))
    return store(attach_group_stats(postings, buckets, ["bucket"], "size"))


def _largest_bucket() -> Column:
    return F.max(F.struct("size", "bucket"))["bucket"].alias("group")


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))


def _compute_sketches(texts: list[bytes], width: int, bins: int, bands: int) -> Columns:
    shingles, sizes = shingle_sets(texts, width)
    buckets = band_keys(fast_sketch(shingles, sizes, bins), bands).view(np.int64)

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(segment_offsets(values.view(np.int64))[segment_offsets(sizes)])

    buckets = to_list_array(buckets.ravel(), np.full(len(texts), bands))
    return sizes, sum_per_set(shingles), sum_per_set(mix64(shingles)), buckets


def _compute_shingle_sets(texts: list[bytes], width: int) -> Columns:
    shingles, sizes = shingle_sets(texts, width)
    return [to_list_array(shingles.view(np.int64), sizes)]


def _link_tile(tile: pa.Table, threshold: Fraction) -> Columns:
    nodes, (shingles, sizes) = tile["node"].to_numpy(), flatten_list_array(
        tile["shingles"]
    )
    intersections = intersection_sizes(shingles, sizes, shingles, sizes)
    unions = sizes[:, None] - intersections + sizes
    left, right = np.nonzero(
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    return contract_edges(nodes[left[left < right]], nodes[right[left < right]])
