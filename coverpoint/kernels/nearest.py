"""Nearest-center search for a batch of points.

An index only prunes candidates. The remaining centers are compared using exactly the same sum as
in Spark, so the result does not depend on the index. Indexes are plain dicts of arrays, which
can be broadcast to workers that do not have this package installed.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np

from coverpoint.kernels.arrays import (
    distance,
    squared_distance,
    min_squared_dist_to_box,
)
from coverpoint.kernels.traversal import traverse

# Up to this many center coordinates, a brute-force scan is faster than any index.
_MAX_SCAN_VALUES = 384
# Bounding boxes prune well up to this dimension. Above it, matrix products are faster.
_MAX_TREE_DIMENSIONS = 4
_LEAF_SIZE = 8
_GROUP_SIZE = 128
_CHUNK_PAIRS = 1 << 16

PairChunks = Iterator[tuple[np.ndarray, np.ndarray]]


def build_box_tree(lo: np.ndarray, hi: np.ndarray, leaf_size: int = _LEAF_SIZE) -> dict:
    """Build a bounding-box tree by splitting each node at the median of its widest axis.

    Some boxes are duplicated as padding so that all leaves have the same size.
    """
    depth = max(0, math.ceil(math.log2(len(lo) / leaf_size)))
    nodes = np.resize(np.arange(len(lo)), (1, math.ceil(len(lo) / 2**depth) * 2**depth))
    levels = [(lo[nodes].min(axis=1), hi[nodes].max(axis=1))]
    for _ in range(depth):
        split_axes = (levels[-1][1] - levels[-1][0]).argmax(axis=1)
        split_order = lo[nodes, split_axes[:, None]].argpartition(
            nodes.shape[1] // 2, axis=1
        )
        nodes = np.take_along_axis(nodes, split_order, axis=1).reshape(
            2 * len(nodes), -1
        )
        levels.append((lo[nodes].min(axis=1), hi[nodes].max(axis=1)))
    return {"levels": levels, "leaves": nodes}


def query_box_tree(tree: dict, points: np.ndarray, bounds: np.ndarray) -> PairChunks:
    """Yield chunks of (point, item) indices for leaves within each point's squared distance bound.

    The caller may tighten `bounds` in place between chunks.
    """
    stack = [(0, np.arange(len(points)), np.zeros(len(points), dtype=int))]
    while stack:
        level, rows, nodes = stack.pop()
        lo, hi = tree["levels"][level]
        sq_dists = min_squared_dist_to_box(
            points.take(rows, 0), lo.take(nodes, 0), hi.take(nodes, 0)
        )
        in_range = sq_dists <= bounds[rows]
        rows, nodes = rows[in_range], nodes[in_range]
        if level + 1 == len(tree["levels"]):
            yield rows.repeat(tree["leaves"].shape[1]), tree["leaves"][nodes].ravel()
            continue
        rows = rows.repeat(2)
        nodes = (2 * nodes[:, None] + (0, 1)).ravel()
        for start in range(0, len(rows), _CHUNK_PAIRS):
            chunk = slice(start, start + _CHUNK_PAIRS)
            stack.append((level + 1, rows[chunk], nodes[chunk]))


def build_center_index(centers: np.ndarray) -> dict:
    centers = np.ascontiguousarray(centers)
    if centers.size <= _MAX_SCAN_VALUES:
        return {"centers": centers}
    if centers.shape[1] <= _MAX_TREE_DIMENSIONS:
        return {"centers": centers, "tree": build_box_tree(centers, centers)}
    traversal = traverse(centers, min(math.ceil(len(centers) / _GROUP_SIZE), 256))
    groups = [
        np.flatnonzero(traversal.owners == group_id)
        for group_id in range(len(traversal.picks))
    ]
    radii = [traversal.dists[group].max() for group in groups]
    return {
        "centers": centers,
        "pivots": traversal.picks,
        "groups": groups,
        "radii": radii,
    }


def find_nearest_centers(
    index: dict,
    points: np.ndarray,
    excluded: np.ndarray | None = None,
    tolerance: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center row (lowest on ties; -1 if none) and squared distance.

    `excluded` holds one center row to skip per point, or -1 to skip none. With a `tolerance`, the
    returned center is at most 1 + tolerance times as far away as the true nearest center.
    """
    centers = index["centers"]
    sentinel = len(index["centers"])
    excluded = np.full(len(points), -1) if excluded is None else excluded
    if centers.size <= _MAX_SCAN_VALUES:
        return _brute_force_nearest(centers, np.asfortranarray(points), excluded)
    points = np.ascontiguousarray(points)
    labels = np.full(len(points), sentinel)
    min_sq_dists = np.full(len(points), np.inf)
    bounds = np.full(len(points), np.inf)
    if "tree" in index:
        candidates = _tree_candidates(index["tree"], points, bounds)
    else:
        candidates = _group_candidates(index, points, bounds, excluded)
    for rows, center_rows in candidates:
        sq_dists = squared_distance(points.take(rows, 0), centers.take(center_rows, 0))
        eligible = (sq_dists <= min_sq_dists[rows]) & (center_rows != excluded[rows])
        rows = rows[eligible]
        center_rows = center_rows[eligible]
        sq_dists = sq_dists[eligible]
        labels[rows[sq_dists < min_sq_dists[rows]]] = sentinel
        np.minimum.at(min_sq_dists, rows, sq_dists)
        is_min = sq_dists == min_sq_dists[rows]
        np.minimum.at(labels, rows[is_min], center_rows[is_min])
        bounds[rows] = min_sq_dists[rows] / (1 + tolerance) ** 2
    return np.where(labels == sentinel, -1, labels), min_sq_dists


def nearest_squared_distances(index: dict, points: np.ndarray) -> np.ndarray:
    """Return only the squared distances of `find_nearest_centers`; faster for few centers."""
    if index["centers"].size > _MAX_SCAN_VALUES:
        return find_nearest_centers(index, points)[1]
    return reduce(
        np.minimum, (squared_distance(points, center) for center in index["centers"])
    )


def _brute_force_nearest(
    centers: np.ndarray, points: np.ndarray, excluded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.full(len(points), -1)
    min_sq_dists = np.full(len(points), np.inf)
    for row in reversed(range(len(centers))):
        sq_dists = squared_distance(points, centers[row])
        is_min = (sq_dists <= min_sq_dists) & (excluded != row)
        labels = np.where(is_min, row, labels)
        min_sq_dists = np.where(is_min, sq_dists, min_sq_dists)
    return labels, min_sq_dists


def _tree_candidates(tree: dict, points: np.ndarray, bounds: np.ndarray) -> PairChunks:
    """Yield candidates from each point's own leaf, then from all leaves within its bound."""
    nodes = np.zeros(len(points), dtype=int)
    for lo, hi in tree["levels"][1:]:
        left_sq_dists, right_sq_dists = (
            min_squared_dist_to_box(points, lo.take(child, 0), hi.take(child, 0))
            for child in (2 * nodes, 2 * nodes + 1)
        )
        nodes = 2 * nodes + (right_sq_dists < left_sq_dists)
    yield np.arange(len(points)).repeat(tree["leaves"].shape[1]), tree["leaves"][
        nodes
    ].ravel()
    yield from query_box_tree(tree, points, bounds)


def _group_candidates(
    index: dict, points: np.ndarray, bounds: np.ndarray, excluded: np.ndarray
) -> PairChunks:
    """Yield candidates from the group of each point's nearest pivot, then from the other groups.

    Groups that cannot contain the nearest center are pruned using the triangle inequality.
    """
    centers = index["centers"]
    pivot_dists = distance(centers[index["pivots"], None], np.asfortranarray(points))
    nearest_group = pivot_dists.argmin(axis=0)
    for is_first_pass in (True, False):
        for group_id, (group, radius) in enumerate(
            zip(index["groups"], index["radii"])
        ):
            in_range = (
                np.minimum(pivot_dists[group_id], 1e154)
                <= (np.sqrt(bounds) + radius) * 1.000001
            )
            query_rows = np.flatnonzero(
                in_range & ((nearest_group == group_id) == is_first_pass)
            )
            chunk_size = max(1, 4 * _CHUNK_PAIRS // len(group))
            for start in range(0, len(query_rows), chunk_size):
                rows = query_rows[start : start + chunk_size]
                is_excluded = excluded[rows, None] == group
                point_idx, center_idx = np.nonzero(
                    _prefilter_candidates(points[rows], centers[group], is_excluded)
                )
                yield rows[point_idx], group[center_idx]


def _prefilter_candidates(
    points: np.ndarray, centers: np.ndarray, is_excluded: np.ndarray
) -> np.ndarray:
    """Score centers with one matrix product and flag those within rounding error of the best."""
    with np.errstate(over="ignore", invalid="ignore"):
        points, centers = points - centers[0], centers - centers[0]
        sq_norms = np.einsum("ij,ij->i", centers, centers)
        scores = points @ (-2 * centers.T)
        scores += sq_norms
        scores[is_excluded] = np.inf
        magnitude = np.einsum("ij,ij->i", points, points) + sq_norms.max()
        error_bound = (
            16 * (points.shape[1] + 4) * np.finfo(float).eps * magnitude + 1e-300
        )
        return ~(scores > (scores.min(axis=1) + error_bound)[:, None])
