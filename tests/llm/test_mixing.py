"""Test source mixing targets, budgets and seeded sampling."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.mixing import fit_budget, mix_sources, repeat_rows, subset_sum
from tests.compare import assert_rows
from tests.conftest import LARGE_DATA_CONF, settings

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 60, 4)
    counts = rng.integers(0, 6, 4)
    budget = int(rng.integers(0, lengths @ counts + 1))
    selected_counts = subset_sum(lengths, counts, budget)
    candidates = itertools.product(*(range(count + 1) for count in counts))
    assert (selected_counts <= counts).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ c - budget) for c in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected_counts == budget
    assert selected_counts[10_000:].sum() / counts[10_000:].sum() == pytest.approx(
        1 / 3, abs=0.001
    )


def test_sources_meet_targets_capped_by_repeat_limit(spark, table):
    rng = random.Random(1)
    sizes_by_source = {
        "hot": [7] * 600 + [rng.randint(1, 90) for _ in range(300)],
        None: [rng.randint(1, 90) for _ in range(100)] + [0, None, -4],
        "tiny": [5, 10],
        "unweighted": [100],
    }
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs = table(DOC_SIZES_SCHEMA, *((n, *pair) for n, pair in enumerate(pairs)))
    weights_df = table(
        "source string, weight double", ("hot", 2.0), (None, 1.0), ("tiny", 9.0)
    )
    mixed_df = mix_sources(docs, weights_df)
    rows = mixed_df.collect()
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.copies * (row.size or 0)
    remaining_budget = sum(max(size or 0, 0) for _, size in pairs) - 45
    targets = {
        "hot": remaining_budget * 2 / 3,
        None: remaining_budget / 3,
        "tiny": 45,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }
    assert len(rows) == len(pairs) and max(row.copies for row in rows) == 3
    assert repeat_rows(mixed_df).count() == sum(row.copies for row in rows)
    with settings(spark, LARGE_DATA_CONF):
        assert_rows(mix_sources(docs.repartition(3), weights_df), rows)
    assert set(mix_sources(docs, weights_df, seed=1).collect()) != set(rows)


def test_targets_are_met_when_source_contains_only_duplicates(spark, table):
    duplicate_rows = [(1, "a", 10, "same")] * 300
    null_id_rows = [(None, "b", 10, f"{n}") for n in range(300)]
    docs = table(f"{DOC_SIZES_SCHEMA}, text string", *duplicate_rows, *null_id_rows)
    weights_df = table("source string, weight double", ("a", 1.0), ("b", 2.0))
    rows = mix_sources(docs, weights_df).collect()
    copies = Counter((row.source, row.copies) for row in rows)
    assert copies == {("a", 0): 100, ("a", 1): 200, ("b", 1): 200, ("b", 2): 100}
    with settings(spark, LARGE_DATA_CONF):
        assert_rows(mix_sources(docs.repartition(3), weights_df), rows)
