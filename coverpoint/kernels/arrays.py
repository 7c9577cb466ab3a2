"""NumPy distance functions and conversions to and from Arrow."""

import numpy as np
import pyarrow as pa

_MAX_SINGLE_CALL_VALUES = 1 << 15


def to_matrix(coords: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a column-major matrix with one row per point."""
    if isinstance(coords, pa.ChunkedArray):
        coords = coords.combine_chunks()
    values = coords.flatten().to_numpy(zero_copy_only=False)
    return np.asfortranarray(values.reshape(len(coords), -1 if len(coords) else 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def argsort_by_id(ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the row indices sorted by id, breaking ties by coordinates."""
    order = ids.argsort()
    duplicates = np.flatnonzero(ids[order[1:]] == ids[order[:-1]])
    if (points[order[duplicates]] == points[order[duplicates + 1]]).all():
        return order
    return np.lexsort((*points.T[::-1], ids))


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute squared distances along the last axis, broadcasting over the others.

    `np.sum` uses pairwise summation and would differ from Spark's left-to-right sum in the last
    bit.
    """
    dim = a.shape[-1]
    with np.errstate(over="ignore"):
        if dim > 16 and np.broadcast(a, b).size <= _MAX_SINGLE_CALL_VALUES:
            return np.square(a - b).cumsum(axis=-1)[..., -1]
        total = np.square(a[..., 0] - b[..., 0])
        buffer = np.empty_like(total)
        for axis in range(1, dim):
            total += np.square(
                np.subtract(a[..., axis], b[..., axis], out=buffer), out=buffer
            )
        return total


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distance(a, b))


def min_squared_dist_to_box(
    points: np.ndarray, lo: np.ndarray, hi: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to the closest point of a box."""
    return squared_distance(points, np.minimum(np.maximum(points, lo), hi))


def max_squared_dist_to_box(
    points: np.ndarray, lo: np.ndarray, hi: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to the farthest corner of a box."""
    return squared_distance(points, np.where(points - lo > hi - points, lo, hi))


def smallest_positive_distance(points: np.ndarray) -> float:
    """Return the minimum distance between distinct points, or infinity if there is no such pair."""
    min_sq_dist = np.inf
    for start in range(0, len(points), 64):
        sq_dists = squared_distance(points[start : start + 64, None], points[start:])
        min_sq_dist = sq_dists.min(where=sq_dists > 0, initial=min_sq_dist)
    return float(np.sqrt(min_sq_dist))


def sum_by_group(groups: np.ndarray, weights: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum integer weights per group exactly; `np.bincount` would cast them to doubles."""
    totals = np.zeros(n_groups, dtype=np.int64)
    np.add.at(totals, groups, weights)
    return totals
