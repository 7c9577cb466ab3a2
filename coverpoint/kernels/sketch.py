"""A fixed-size weighted sketch of an unbounded stream of points.

A net stores representatives that are more than a threshold apart and adds the weight of every
other point to one of them. When it exceeds its capacity, its threshold grows about eightfold
(Charikar et al., 1997). The sketch maintains eight nets with staggered thresholds (McCutchen and
Khuller, 2008). If R is the minimum radius at which `size` centers cover the stream, the smallest
threshold therefore stays below 2.6 R, and every point is within 3 R of its representative,
regardless of stream length.
"""

import math
from typing import NamedTuple

import numpy as np

from coverpoint.kernels.arrays import distance, smallest_positive_distance

N_NETS = 8
_THRESHOLD_STAGGER = 1.3


class Net(NamedTuple):
    threshold: float
    ids: np.ndarray
    points: np.ndarray
    weights: np.ndarray


def empty_sketch(dim: int) -> list[Net]:
    empty = np.empty(0, dtype=np.int64)
    return [Net(0.0, empty, np.empty((0, dim)), empty)] * N_NETS


def finest_net(sketch: list[Net]) -> Net:
    return min(sketch, key=lambda net: net.threshold)


def update_sketch(
    sketch: list[Net],
    ids: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    size: int,
) -> list[Net]:
    """Return a new sketch that includes a batch of weighted points."""
    updated = []
    for net_index, net in enumerate(sketch):
        all_points = np.concatenate([net.points, points])
        all_weights = np.concatenate([net.weights, weights])
        threshold = net.threshold
        net_rows, net_weights = thin_points(all_points, all_weights, threshold, size)
        while len(net_rows) > size:
            threshold = _round_up_threshold(
                smallest_positive_distance(all_points[net_rows]), net_index
            )
            net_rows, net_weights = thin_points(
                all_points, all_weights, threshold, size
            )
        net_ids = np.concatenate([net.ids, ids])[net_rows]
        updated.append(
            Net(threshold, net_ids, all_points[net_rows], np.array(net_weights))
        )
    return updated


def thin_points(
    points: np.ndarray, weights: np.ndarray, threshold: float, size: int
) -> tuple[list[int], list[int]]:
    """Greedily select representatives in row order, merging in later rows within `threshold`.

    Returns their row indices and total weights. Stops once more than `size` are selected.
    """
    selected_rows, merged_weights = [], []
    rows = np.arange(len(points))
    while len(rows) and len(selected_rows) <= size:
        in_range = distance(points.take(rows, 0), points[rows[0]]) <= threshold
        selected_rows.append(rows[0])
        merged_weights.append(weights[rows[in_range]].sum())
        rows = rows[~in_range]
    return selected_rows, merged_weights


def _round_up_threshold(min_dist: float, net_index: int) -> float:
    """Return the smallest threshold for net `net_index` that is at least `min_dist`."""
    if math.isinf(min_dist):
        return min_dist
    level = math.ceil((math.log(min_dist, _THRESHOLD_STAGGER) - net_index) / N_NETS)
    return max(min_dist, _THRESHOLD_STAGGER ** (level * N_NETS + net_index))
