"""Low-cardinality features share a histogram pass over the cells without changing the tree."""

from __future__ import annotations

import numpy as np
import pytest

from forecourt.models import growth

NUMERIC = 4


def sample(sizes: tuple[int, ...], count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    cells = rng.integers(0, sizes, (count, len(sizes)), np.int32)
    y = cells[:, 0] / 9 + cells[:, 1] * (cells[:, -1] == 1) + rng.normal(size=count)
    return cells, rng.poisson(1, count) * np.stack([np.ones(count), y, y**2])


def test_seven_features_take_three_histogram_passes_per_level(monkeypatch):
    cells, sums = sample((64, 8, 6, 32, 7, 5, 5), 5000)
    weights = sums[0][sums[0] > 0]
    passes = []
    bincount = np.bincount

    def bincount_spy(keys, values, *args):
        passes.append(keys.any() and np.array_equal(values, weights))
        return bincount(keys, values, *args)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    growth.grow_tree(cells, sums, NUMERIC, max_depth=1)
    # One extra pass sums the weights of the two leaves.
    assert sum(passes) == 3 + 1


@pytest.mark.parametrize("sizes", [(64, 8, 6, 32, 7, 5, 5), (900, 1, 2, 3, 700, 2)])
@pytest.mark.parametrize("count", [12, 3000])
def test_shared_and_per_feature_passes_produce_same_tree(monkeypatch, sizes, count):
    cells, sums = sample(sizes, count)
    shared = growth.grow_tree(cells, sums, NUMERIC, max_depth=30)
    monkeypatch.setattr(growth, "_JOINT_CODES", 0)
    per_feature = growth.grow_tree(cells, sums, NUMERIC, max_depth=30)
    for name in ("column", "code", "left", "sums"):
        assert np.array_equal(getattr(shared, name), getattr(per_feature, name))
    assert shared.gain == pytest.approx(per_feature.gain)
