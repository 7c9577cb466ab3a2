"""Brute-force reference implementations based on full distance matrices."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass
class Points:
    """A weighted point set whose row order determines tie-breaking."""

    ids: np.ndarray
    coords: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, coords, weights=None, ids=None) -> "Points":
        coords = np.array(coords, dtype=float)
        ids = np.arange(len(coords)) if ids is None else np.array(ids, dtype=np.int64)
        weights = np.ones(len(coords)) if weights is None else weights
        return cls(ids, coords, np.array(weights, dtype=np.int64))[
            np.argsort(ids, kind="stable")
        ]

    def __getitem__(self, rows) -> "Points":
        return Points(self.ids[rows], self.coords[rows], self.weights[rows])

    def __len__(self) -> int:
        return len(self.ids)

    def with_ids(self, ids) -> "Points":
        return self[[list(self.ids).index(point_id) for point_id in ids]]


def concat_points(parts: list[Points]) -> Points:
    return Points(
        *(np.concatenate(field) for field in zip(*(vars(p).values() for p in parts)))
    )


def squared_distances(a: Points, b: Points) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    with np.errstate(over="ignore"):
        for left, right in zip(a.coords.T, b.coords.T):
            total += np.subtract.outer(left, right) ** 2
    return total


def distances(a: Points, b: Points) -> np.ndarray:
    return np.sqrt(squared_distances(a, b))


def objective(points: Points, centers: Points, z: int) -> float:
    sorted_dists = np.sort(
        distances(points, centers).min(axis=1).repeat(points.weights)
    )
    return sorted_dists[max(0, len(sorted_dists) - 1 - z)]


def traverse(points: Points, size: int) -> tuple[Points, list, list]:
    """Run farthest-first traversal and return the weighted centers, gaps and cluster radii.

    A center's gap is its distance to the nearest previously selected center.
    """
    indices, gaps, min_sq_dists = [0], [None], squared_distances(points[[0]], points)[0]
    while len(indices) < size and min_sq_dists.max() > 0:
        indices.append(min_sq_dists.argmax())
        gaps.append(math.sqrt(min_sq_dists.max()))
        min_sq_dists = np.minimum(
            min_sq_dists, squared_distances(points[indices[-1:]], points)[0]
        )
    assignments = np.concatenate(
        [
            squared_distances(points[start : start + 500], points[indices]).argmin(1)
            for start in range(0, len(points), 500)
        ]
    )
    cluster_masks = [assignments == center_idx for center_idx in range(len(indices))]
    centers = points[indices]
    centers.weights = np.array([points.weights[mask].sum() for mask in cluster_masks])
    return (
        centers,
        gaps,
        [math.sqrt(min_sq_dists[mask].max()) for mask in cluster_masks],
    )


def objective_lower_bound(points: Points, k: int, z: int) -> float:
    """Return a lower bound on the objective for any k centers.

    By the pigeonhole principle, two of k + z + 1 well-separated points must share a cluster.
    """
    gaps = traverse(points, k + z + 1)[1]
    return gaps[-1] / 2 if len(gaps) == k + z + 1 else 0.0


def cover(points: Points, k: int, r: float, alpha: float = 0.0) -> list[tuple]:
    """Return (id, ball weight, covered weight, uncovered weight) for each greedy cover center."""
    dists = distances(points, points)
    uncovered = np.ones(len(points), dtype=bool)
    steps = []
    for _ in range(k):
        weights = points.weights * uncovered
        if not weights.any():
            break
        ball_weights = np.where(uncovered, (dists < (1 + 2 * alpha) * r) @ weights, -1)
        covered = dists[ball_weights.argmax()] <= (3 + 4 * alpha) * r
        uncovered &= ~covered
        steps.append(
            (
                points.ids[ball_weights.argmax()],
                ball_weights.max(),
                weights @ covered,
                weights @ ~covered,
            )
        )
    return steps


def search_radius(
    points: Points, k: int, z: int, alpha: float = 0.0, r=None
) -> list[tuple]:
    """Return (radius, cover) for each radius guess, or an empty list if all weights are zero."""
    if not points.weights.any():
        return []
    dists = distances(points, points)
    if r is None:
        r = min(dists[np.triu_indices(min(len(points), k + z + 1), 1)], default=0) / 2
    guesses = [(r, cover(points, k, r, alpha))]
    while guesses[-1][1][-1][-1] > z:
        r = 2 * r if r else dists[dists > 0].min() / 2
        guesses.append((r, cover(points, k, r, alpha)))
    return guesses


def fit(
    points: Points, k: int, z: int, n_buckets=None, alpha=2.0, buckets=None
) -> list[tuple]:
    """Build a coreset per bucket and return the radius guesses for their union."""
    if not len(points):
        return []
    if buckets is None:
        buckets = points.ids % (
            n_buckets or math.ceil(math.sqrt(len(points) / (k + z + 1)))
        )
    coresets = [
        traverse(points[buckets == bucket], k + z + 1)[0]
        for bucket in np.unique(buckets)
    ]
    return search_radius(
        concat_points(coresets),
        k,
        z,
        alpha,
        None if len(coresets[0]) == k + z + 1 else 0.0,
    )


def solution_rows(guesses: list[tuple]) -> list[tuple]:
    """Return (center_idx, id, covered_weight, r_init, r_final, n_guesses) for each center."""
    return [
        (center_idx, step[0], step[2], guesses[0][0], guesses[-1][0], len(guesses))
        for center_idx, step in enumerate(guesses[-1][1] if guesses else [])
    ]


def summarize_fit(points: Points, guesses: list[tuple], z: int) -> tuple:
    """Return (n_centers, r_init, r_final, n_guesses, objective)."""
    centers = points.with_ids([step[0] for step in guesses[-1][1]])
    return (
        len(centers),
        guesses[0][0],
        guesses[-1][0],
        len(guesses),
        objective(points, centers, z),
    )
