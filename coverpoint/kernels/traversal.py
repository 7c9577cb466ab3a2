"""Farthest-first traversal of points within a single task (Gonzalez, 1985)."""

from typing import NamedTuple

import numpy as np

from coverpoint.kernels.arrays import squared_distance

# At or above these sizes, pruning rows is cheaper than computing their distance to each center.
_MAX_PRUNING_DIMENSIONS = 6
_MIN_PRUNING_VALUES = 1 << 16
_BLOCK_VALUES = 1 << 17


class Traversal(NamedTuple):
    picks: np.ndarray  # row index of each center, in selection order
    gaps: (
        np.ndarray
    )  # distance from each center to the nearest earlier one; infinite for the first
    owners: (
        np.ndarray
    )  # for each row, the index in `picks` of its nearest center, lowest on ties
    dists: np.ndarray  # for each row, the distance to that center


def traverse(points: np.ndarray, size: int, start: int = 0) -> Traversal:
    """Select up to `size` distinct points as centers, breaking ties by lowest row index."""
    center_rows, center_sq_dists = [start], [np.inf]
    labels = np.zeros(len(points), dtype=np.intp)
    min_sq_dists = squared_distance(points, points[start])
    use_pruning = (
        points.shape[1] >= _MAX_PRUNING_DIMENSIONS
        and points.size >= _MIN_PRUNING_VALUES
    )
    row_major = np.ascontiguousarray(points) if use_pruning else points
    while (
        len(center_rows) < size
        and min_sq_dists[farthest := int(min_sq_dists.argmax())] > 0
    ):
        center_sq_dists.append(min_sq_dists[farthest])
        if use_pruning:
            # Triangle inequality: a row at distance d from its current center can only be
            # reassigned if the new center is within 2d of that center.
            sq_separations = squared_distance(
                row_major[center_rows], points[farthest]
            ).clip(max=1e300)
            rows = np.flatnonzero(
                (sq_separations / 4.001 - 1e-300)[labels] <= min_sq_dists
            )
            sq_dists = _blockwise_squared_distances(row_major, rows, points[farthest])
            closer = sq_dists < min_sq_dists[rows]
            reassigned = rows[closer]
        else:
            sq_dists = squared_distance(points, points[farthest])
            reassigned = closer = np.flatnonzero(sq_dists < min_sq_dists)
        min_sq_dists[reassigned], labels[reassigned] = sq_dists[closer], len(
            center_rows
        )
        center_rows.append(farthest)
    return Traversal(
        np.array(center_rows), np.sqrt(center_sq_dists), labels, np.sqrt(min_sq_dists)
    )


def _blockwise_squared_distances(
    points: np.ndarray, rows: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Compute squared distances from `rows` to `target` in blocks that fit in the CPU cache."""
    blocks = np.array_split(rows, 1 + len(rows) * points.shape[1] // _BLOCK_VALUES)
    return np.concatenate(
        [squared_distance(points.take(block, 0), target) for block in blocks]
    )
