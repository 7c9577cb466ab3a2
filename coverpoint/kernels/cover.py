"""Greedy ball covers of weighted points within a single task (Charikar et al., 2001)."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from coverpoint.kernels.arrays import (
    distance,
    smallest_positive_distance,
    squared_distance,
    min_squared_dist_to_box,
    max_squared_dist_to_box,
)

_MAX_DENSE_PAIRS = 1 << 15
BISECTION_PRECISION = 1.02
# Approximate limit above which squaring a distance overflows.
MAX_DISTANCE = 1e154


class Ball(NamedTuple):
    row: int
    ball_weight: int
    covered_weight: int
    uncovered_weight: int


def sum_weights_within_radius(
    queries: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    radius: float,
    prune_below: int | None = None,
) -> np.ndarray:
    """Return the total weight of the points strictly within `radius` of each query point.

    Queries are split recursively until few pairs remain. Points inside or outside the balls of
    all queries in a split are handled in bulk, without pairwise comparisons. If `prune_below` is
    set, totals below that value or below another query's total may be underestimated.
    """
    points = np.asfortranarray(points)
    if len(queries) <= 8 or len(queries) * len(points) <= _MAX_DENSE_PAIRS:
        return (distance(queries[:, None], points) < radius) @ weights
    lo, hi = queries.min(axis=0), queries.max(axis=0)
    inside = np.sqrt(max_squared_dist_to_box(points, lo, hi)) < radius
    boundary = ~inside & (np.sqrt(min_squared_dist_to_box(points, lo, hi)) < radius)
    inside_weight = weights @ inside
    points = points.T.compress(boundary, axis=1).T
    weights = weights[boundary]
    totals = np.full(len(queries), inside_weight)
    for half in np.array_split(queries[:, (hi - lo).argmax()].argsort(), 2):
        min_weight = (
            None
            if prune_below is None
            else max(prune_below, totals.max()) - inside_weight
        )
        if min_weight is None or weights.sum() >= min_weight:
            totals[half] += sum_weights_within_radius(
                queries[half], points, weights, radius, min_weight
            )
    return totals


def iter_heaviest_balls(
    points: np.ndarray, weights: np.ndarray, radius: float, cover_radius: float
) -> Iterator[Ball]:
    """Repeatedly yield the heaviest open ball of `radius` and remove points within `cover_radius`.

    Ball weights are computed once, then updated by subtracting the newly covered weight.
    """
    rows = np.arange(len(points))
    ball_weights = sum_weights_within_radius(points, points, weights, radius)
    while weights[rows].any():
        best = ball_weights.argmax()
        is_uncovered = distance(points[rows], points[rows[best]]) > cover_radius
        covered = rows[~is_uncovered]
        uncovered = rows[is_uncovered]
        yield Ball(
            rows[best],
            ball_weights[best],
            weights[covered].sum(),
            weights[uncovered].sum(),
        )
        rows = uncovered
        ball_weights = ball_weights[is_uncovered] - sum_weights_within_radius(
            points[uncovered], points[covered], weights[covered], radius
        )


def covering_radius(dists: np.ndarray, weights: np.ndarray, z: int) -> float:
    """Return the smallest radius that leaves at most `z` weight strictly outside it."""
    order = np.argsort(-dists)
    cutoff = np.searchsorted(weights[order].cumsum(), z, side="right")
    return float(dists[order[cutoff]]) if cutoff < len(order) else 0.0


def find_min_radius_cover(
    points: np.ndarray, weights: np.ndarray, k: int, z: int
) -> np.ndarray:
    """Return the row indices of up to `k` centers with a covering radius within 4.1x of optimal.

    A cover that extends to twice its ball radius is feasible once that radius exceeds the diameter
    of the optimal clusters, so bisection converges just above that diameter or lower. The result
    is the best candidate cover, with or without recentering. Weights must be positive.
    """
    low = min(smallest_positive_distance(points), MAX_DISTANCE) / 4
    high = min(distance(points, points[0]).max(), MAX_DISTANCE) * 2
    candidates = []
    while high > low * BISECTION_PRECISION:
        mid = np.sqrt(low) * np.sqrt(high)
        balls = list(islice(iter_heaviest_balls(points, weights, mid, 2 * mid), k))
        candidates.append(np.array([ball.row for ball in balls]))
        low, high = (low, mid) if balls[-1].uncovered_weight <= z else (mid, high)

    def compute_radius(centers: np.ndarray) -> float:
        return covering_radius(_assign_nearest_centers(points, centers)[1], weights, z)

    recentered = [
        _recenter(points, centers, compute_radius(centers)) for centers in candidates
    ]
    return min(
        candidates + recentered, key=compute_radius, default=np.zeros(1, dtype=int)
    )


def _assign_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index (lowest on ties) and the distance to it."""
    labels = np.zeros(len(points), dtype=int)
    min_sq_dists = np.full(len(points), np.inf)
    for label, center in enumerate(points[centers]):
        sq_dists = squared_distance(points, center)
        labels[sq_dists < min_sq_dists] = label
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return labels, np.sqrt(min_sq_dists)


def _recenter(points: np.ndarray, centers: np.ndarray, radius: float) -> np.ndarray:
    """Move each center to the member closest to the midpoint of its cluster's bounding box."""
    labels, dists = _assign_nearest_centers(points, centers)
    new_centers = []
    for label in np.unique(labels):
        rows = np.flatnonzero((labels == label) & (dists <= radius))
        midpoint = points[rows].min(axis=0) / 2 + points[rows].max(axis=0) / 2
        new_centers.append(rows[squared_distance(points[rows], midpoint).argmin()])
    return np.array(new_centers)
