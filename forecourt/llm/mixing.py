"""Weighted source mixing, with token budgets met by subset sums over document lengths.

Each source is repeated in full as many times as its budget allows. The remaining budget is
allocated over the document counts for each exact length: mostly proportionally, to preserve the
source's length distribution, and the rest by a bounded knapsack. Seeded sampling then selects the
documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix64
from forecourt.llm.frames import store, temp_column_name, with_struct_fields
from forecourt.llm.tasks import Columns, map_groups
from forecourt.operators.joins import attach_group_stats, join_null_safe
from forecourt.operators.ordering import rank_within, running_totals

# Tokens of each budget reserved for the knapsack, in addition to any rounding remainder.
KNAPSACK_TOKENS = 2**15

_SIZE_CLASS_KEY = ["source", "size"]
_PLAN_SCHEMA = (
    "source string, size long, documents long, source_size long, target double,"
    " passes long, extra long"
)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add each row's ``source_size``, source token ``target`` and number of ``copies`` in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in tokens; ``weights`` has ``source`` and
    ``weight``. The mix contains ``share`` of all tokens and at most ``max_repeats`` copies of any
    document. The result depends on ids, sizes and the seed, not on the table's physical layout.

    Null is treated as a regular source, and sources without a positive weight are excluded. Rows
    with a null or non-positive size get zero copies. Each row counts as a separate document, so
    null or duplicate ids do not affect how closely a target is met.
    """
    keys = [
        F.col("source").cast("string").alias("source"),
        F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ]
    hash_counts = store(docs.groupBy(*keys).agg(F.count("*").alias("n")))
    size_classes = store(
        hash_counts.groupBy(_SIZE_CLASS_KEY).agg(F.sum("n").alias("documents"))
    )
    source_sizes = size_classes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    targets = compute_source_targets(source_sizes, weights, share, max_repeats)
    # Groups stay small: a source with n tokens has at most sqrt(2n) distinct lengths.
    budgeted = join_null_safe(size_classes, targets, ["source"])
    plan = store(
        map_groups(budgeted, ["source"], partial(_plan_source, seed=seed), _PLAN_SCHEMA)
    )

    quotas = plan.filter(F.col("extra") > 0).select(
        *_SIZE_CLASS_KEY, "documents", "extra"
    )
    candidates = attach_group_stats(hash_counts, quotas, _SIZE_CLASS_KEY, "documents")
    cutoffs = store(
        running_totals(candidates, _SIZE_CLASS_KEY, ["draw"], F.col("n"))
        .filter(F.col("before") < F.col("extra"))
        .groupBy(_SIZE_CLASS_KEY)
        .agg(
            F.max("draw").alias("cutoff"),
            F.max(F.col("before") + F.col("n") - F.col("extra")).alias("surplus"),
        )
    )
    sample_plan = join_null_safe(plan, cutoffs, _SIZE_CLASS_KEY, "left")

    rows = docs.select(*keys, F.struct("*").alias("row"))
    joined = attach_group_stats(
        rows, sample_plan, _SIZE_CLASS_KEY, "documents", dealt_by=["draw"]
    )
    is_sampled = F.col("draw") <= F.col("cutoff")
    exceeds_quota = F.col("surplus") > 0
    if cutoffs.filter(exceeds_quota).isEmpty():
        return _with_copies(joined, is_sampled)
    is_tied = F.col("draw").eqNullSafe(F.col("cutoff")) & exceeds_quota
    tied_df = _with_copies(
        _break_ties(joined.filter(is_tied)), F.col("place") > F.col("surplus")
    )
    return _with_copies(joined.filter(~is_tied), is_sampled).union(tied_df)


def _break_ties(df: DataFrame) -> DataFrame:
    """Assign a unique rank, ``place``, to rows with the same sampling hash.

    The order is deterministic except among identical rows.
    """
    sort_keys = {
        "content": F.xxhash64("draw", F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    return rank_within(
        store(df.withColumns(sort_keys)), _SIZE_CLASS_KEY, list(sort_keys), "place"
    )


def _with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
    temp_col = temp_column_name()
    copies = F.col("passes") + F.when(is_sampled, 1).otherwise(0)
    result = F.struct("source_size", "target", copies.alias("copies")).alias(temp_col)
    return with_struct_fields(df.select("row.*", result), F.col(temp_col)).drop(
        temp_col
    )


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    copy_index = F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))
    return df.filter(F.col("copies") > 0).withColumn("copy", copy_index)


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's capacity."""
    weights = weights.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources = store(join_null_safe(sources, weights, ["source"], "left"))
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_repeats
    tokens_per_weight = 0.0
    while True:
        is_full = capacity <= weight * tokens_per_weight
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_full, capacity).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_full, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= tokens_per_weight:
            target = F.least(capacity.cast("double"), weight * tokens_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = next_rate


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select to approximate ``budget``."""
    random_keys = mix64(mix64(lengths) + np.uint64((seed + budget) % 2**64))
    quotas = np.zeros(len(lengths), np.int64)
    if budget > KNAPSACK_TOKENS:
        sample_rate = (budget - KNAPSACK_TOKENS) / int(lengths @ counts)
        carry, remaining = 0.0, budget
        # Carry each length's rounding error over to the shorter lengths.
        for i in np.argsort(-lengths):
            carry += sample_rate * counts[i] * lengths[i]
            rounded = int(carry / lengths[i] + int(random_keys[i]) / 2**64)
            quotas[i] = max(0, min(rounded, counts[i], remaining // lengths[i]))
            carry -= quotas[i] * lengths[i]
            remaining -= quotas[i] * lengths[i]
    order = np.argsort(random_keys)
    quotas[order] += subset_sum(
        lengths[order], (counts - quotas)[order], budget - lengths @ quotas
    )
    return quotas


def subset_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Select at most ``counts`` items of each length so that the total is closest to ``budget``.

    This is a bounded knapsack with binary splitting: each count is split into chunks of 1, 2, 4
    and so on, and each total records the first chunk that reached it. Ties go to the lower total.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    chunks = []
    for index, length in enumerate(lengths.tolist()):
        remaining = min(counts[index], 2 * budget // length)
        chunk_size = 1
        while remaining and not reachable[budget]:
            chunk_size = min(chunk_size, remaining)
            step = chunk_size * length
            new_totals = np.flatnonzero(reachable[:-step] & ~reachable[step:]) + step
            reachable[new_totals], backpointers[new_totals] = True, len(chunks)
            chunks.append((index, chunk_size))
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        index, chunk_size = chunks[backpointers[total]]
        selected[index] += chunk_size
        total -= chunk_size * lengths[index]
    return selected


def _plan_source(classes: pa.Table, seed: int) -> Columns:
    lengths = classes["size"].to_numpy()
    counts = classes["documents"].to_numpy()
    source_size = classes["source_size"][0].as_py()
    target = classes["target"][0].as_py()
    passes, remainder = divmod(round(target), max(source_size, 1))
    has_tokens = lengths > 0
    extra = np.zeros(len(lengths), np.int64)
    extra[has_tokens] = fit_budget(
        lengths[has_tokens], counts[has_tokens], remainder, seed
    )
    input_cols = classes.select(
        [*_SIZE_CLASS_KEY, "documents", "source_size", "target"]
    ).columns
    return (
        *(column.combine_chunks() for column in input_cols),
        passes * has_tokens,
        extra,
    )
