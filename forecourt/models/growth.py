"""Level-wise training of a squared-error regression tree from per-cell sample statistics.

A cell is a row of integer codes: the bin index of each numeric feature, followed by the category
index of each categorical feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Relative differences below this are rounding error and neither break a tie nor justify a split.
_GAIN_TOLERANCE = 1e-9
# Maximum joint cardinality of adjacent features bundled into a single pass over the cells.
_JOINT_CODES = 512


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as node arrays in level order.

    ``left`` is the index of the left child, or -1 for a leaf. The right child is at ``left + 1``.
    A cell goes right if its bin exceeds the node's ``code``, or if its category equals that code.
    ``sums`` has three rows: each node's weight, sum of targets and sum of squared targets.
    """

    numeric: int
    depth: np.ndarray
    sums: np.ndarray
    gain: np.ndarray
    column: np.ndarray
    code: np.ndarray
    left: np.ndarray

    def predictions(self, cells: np.ndarray, max_depth: int) -> Iterator[np.ndarray]:
        """Yield predictions for all cells with the tree truncated at depths 1 to ``max_depth``."""
        means = self.sums[1] / self.sums[0]
        node_ids = np.zeros(len(cells), np.intp)
        active = np.arange(len(cells))
        for _ in range(max_depth):
            active = active[self.left[node_ids[active]] >= 0]
            nodes = node_ids[active]
            right = _goes_right(
                cells, active, self.column[nodes], self.code[nodes], self.numeric
            )
            node_ids[active] = self.left[nodes] + right
            yield means[node_ids]


def grow_tree(
    cells: np.ndarray, sums: np.ndarray, numeric: int, max_depth: int
) -> Tree:
    """Greedily split each node until no split reduces the error or ``max_depth`` is reached."""
    rows = np.flatnonzero(sums[0])
    stats, (shapes, joint) = sums.take(rows, axis=1), _joint_codes(
        cells.T.take(rows, axis=1)
    )
    node_ids, width, node_count, levels = np.zeros(len(rows), np.intp), 1, 0, []
    while width:
        totals = np.stack([np.bincount(node_ids, stat, width) for stat in stats])
        means = totals[1] / totals[0]
        gain, column, code = (_GAIN_TOLERANCE * means) ** 2 / totals[0], *np.full(
            (2, width), -1
        )
        if len(levels) < max_depth:
            histograms = _histograms(
                node_ids, shapes, joint, stats[0], stats[1] - stats[0] * means[node_ids]
            )
            for index, histogram in enumerate(histograms):
                best_gain, best_code = _best_splits(*histogram, index < numeric)
                better = best_gain > gain * (1 + _GAIN_TOLERANCE)
                gain[better], column[better], code[better] = (
                    best_gain[better],
                    index,
                    best_code[better],
                )
        is_split = column >= 0
        child_offset = 2 * np.cumsum(is_split) - 2
        node_count = node_count + width
        left = np.where(is_split, node_count + child_offset, -1)
        levels.append(
            (np.full(width, len(levels)), totals, gain * is_split, column, code, left)
        )
        if not is_split.all():
            active = np.flatnonzero(is_split[node_ids])
            rows, node_ids, stats, joint = (
                arr.take(active, -1) for arr in (rows, node_ids, stats, joint)
            )
        node_ids = child_offset[node_ids] + _goes_right(
            cells, rows, column[node_ids], code[node_ids], numeric
        )
        width = 2 * int(is_split.sum())
    return Tree(numeric, *(np.concatenate(arrays, axis=-1) for arrays in zip(*levels)))


def _goes_right(
    cells: np.ndarray,
    rows: np.ndarray,
    column: np.ndarray,
    code: np.ndarray,
    numeric: int,
) -> np.ndarray:
    cell_codes = cells[rows, column]
    is_numeric = column < numeric
    return (is_numeric & (cell_codes > code)) | (~is_numeric & (cell_codes == code))


def _joint_codes(inputs: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Bundle adjacent features and return each bundle's feature cardinalities and joint codes."""
    shapes = [[]]
    joint = [np.zeros(inputs.shape[1], np.intp)]
    for codes in inputs:
        size = int(codes.max()) + 1
        if shapes[-1] and math.prod(shapes[-1]) * size > _JOINT_CODES:
            shapes.append([size])
            joint.append(codes)
        else:
            shapes[-1].append(size)
            joint[-1] = joint[-1] * size + codes
    return shapes, np.stack(joint)


def _histograms(
    node_ids: np.ndarray,
    shapes: list[list[int]],
    joint: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each feature's ``_histogram`` by marginalizing its bundle's small joint histogram."""
    for shape, codes in zip(shapes, joint):
        hist_nodes, hist_codes, *sums = _histogram(
            node_ids, codes, math.prod(shape), weights, residuals
        )
        if len(shape) == 1:
            yield hist_nodes, hist_codes, *sums
            continue
        for size, feature_codes in zip(shape, np.indices(shape)):
            yield _histogram(hist_nodes, feature_codes.take(hist_codes), size, *sums)


def _histogram(
    node_ids: np.ndarray,
    codes: np.ndarray,
    size: int,
    weights: np.ndarray,
    residuals: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (node, code) pairs with their summed weights and residuals."""
    keys = node_ids * size + codes
    if keys.max() < 16 * len(keys):
        weight = np.bincount(keys, weights)
        unique_keys = np.flatnonzero(weight > 0)
        weight = weight[unique_keys]
        residual = np.bincount(keys, residuals)[unique_keys]
    else:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        weight = np.bincount(inverse, weights)
        residual = np.bincount(inverse, residuals)
    hist_nodes = unique_keys // size
    return hist_nodes, unique_keys - hist_nodes * size, weight, residual


def _best_splits(
    node_ids: np.ndarray,
    codes: np.ndarray,
    weight: np.ndarray,
    residual: np.ndarray,
    is_numeric: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best variance reduction on a feature and the lowest code achieving it."""
    starts = np.flatnonzero(np.diff(node_ids, prepend=-1))
    total_weight, total_residual = (
        np.add.reduceat(stat, starts)[node_ids] for stat in (weight, residual)
    )
    if is_numeric:
        weight, residual = (
            _segmented_cumsum(stat, starts, node_ids) for stat in (weight, residual)
        )
    denom = weight * (total_weight - weight)
    gain = (residual - total_residual * weight / total_weight) ** 2 / np.where(
        denom > 0, denom, np.inf
    )
    best_gain = np.maximum.reduceat(gain, starts)
    tied_codes = np.where(
        gain < best_gain[node_ids] * (1 - _GAIN_TOLERANCE), codes.max() + 1, codes
    )
    return best_gain, np.minimum.reduceat(tied_codes, starts)


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, segment_ids: np.ndarray
) -> np.ndarray:
    cumulative = np.cumsum(values)
    return cumulative - (cumulative[starts] - values[starts])[segment_ids]
