"""Properties of the steps that run inside tasks, on generated inputs."""

from itertools import combinations, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverpoint.kernels.cover import (
    iter_heaviest_balls,
    find_min_radius_cover,
    sum_weights_within_radius,
)
from coverpoint.kernels.nearest import build_center_index, find_nearest_centers
from coverpoint.kernels.sketch import update_sketch, empty_sketch, finest_net
from coverpoint.kernels.traversal import traverse
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import make_lattice_points

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

_coordinate_strategy = st.builds(
    lambda digit, power: digit * 4.0**power, st.integers(-4, 4), st.integers(0, 5)
)
small_point_sets = st.lists(
    st.tuples(st.tuples(_coordinate_strategy, _coordinate_strategy), st.integers(1, 3)),
    min_size=1,
    max_size=12,
).map(lambda rows: Points.of(*zip(*rows)))


def optimal_objective(points: Points, k: int, z: int) -> float:
    choices = combinations(range(len(points)), min(k, len(points)))
    return min(brute.objective(points, points[list(rows)], z) for rows in choices)


@property_test_settings
@given(small_point_sets, st.integers(1, 4))
def test_traversal_is_within_twice_the_best_radius(points, k):
    walk = traverse(points.coords, k)
    assert list(walk.gaps) == sorted(walk.gaps, reverse=True)
    assert walk.dists.max() <= 2.000001 * optimal_objective(points, k, 0)


@pytest.mark.parametrize("dim", [7, 48])
def test_ruling_rows_out_does_not_change_a_traversal(dim):
    points = make_lattice_points(70_000 // dim, seed=dim, dim=dim, width=4)
    points.coords += 50 * (points.ids % 5)[:, None]
    walk, (picks, gaps, _) = traverse(points.coords, 30), brute.traverse(points, 30)
    assert (
        list(points.ids[walk.picks]) == list(picks.ids)
        and list(walk.gaps[1:]) == gaps[1:]
    )
    assert list(np.bincount(walk.owners)) == list(picks.weights)


@pytest.mark.parametrize("r", [0, 1, 5, 40])
def test_heaviest_balls_match_the_definition_on_many_points(r):
    points = make_lattice_points(1500, seed=r, width=60, weighted=True)
    balls = islice(iter_heaviest_balls(points.coords, points.weights, r, 3 * r), 6)
    assert [(points.ids[row], *rest) for row, *rest in balls] == brute.cover(
        points, 6, r
    )


@pytest.mark.parametrize("radius", [3, 20, 300])
def test_a_rival_weight_spares_work_but_never_underrates_the_heaviest_balls(radius):
    points = make_lattice_points(2000, seed=radius, width=60, weighted=True)
    exact = (brute.distances(points, points) < radius) @ points.weights
    for rival in (0, exact.max()):
        rated = sum_weights_within_radius(
            points.coords, points.coords, points.weights, radius, rival
        )
        assert (rated <= exact).all() and (
            rated[exact == exact.max()] == exact.max()
        ).all()


@property_test_settings
@given(small_point_sets, st.integers(1, 3), st.integers(0, 4))
def test_the_tightest_cover_is_near_the_best(points, k, z):
    centers = points[find_min_radius_cover(points.coords, points.weights, k, z)]
    assert len(np.unique(centers.coords, axis=0)) == len(centers) <= k
    assert brute.objective(points, centers, z) <= 4.1 * optimal_objective(points, k, z)


@property_test_settings
@given(small_point_sets, st.integers(1, 4))
def test_a_sketch_can_credit_every_point_within_three_times_the_best_radius(
    points, size
):
    sketch = empty_sketch(2)
    for row in range(len(points)):
        sketch = update_sketch(sketch, *vars(points[[row]]).values(), size)
        assert all(len(net.ids) <= size for net in sketch)
    net = finest_net(sketch)
    allowed = 3 * optimal_objective(points, size, 0)
    in_reach = brute.distances(points, points.with_ids(net.ids)) <= allowed
    assert net.weights.sum() == points.weights.sum()
    # By Hall's theorem, the weights can be met if no set of representatives asks for too much.
    for n in range(1, len(net.ids) + 1):
        for chosen in map(list, combinations(range(len(net.ids)), n)):
            assert net.weights[chosen].sum() <= points.weights @ in_reach[
                :, chosen
            ].any(axis=1)


@pytest.mark.parametrize("offset", [0, 1e9])
@pytest.mark.parametrize(
    ("dim", "n_centers"), [(1, 500), (2, 9), (2, 3000), (7, 400), (48, 700)]
)
def test_every_index_finds_the_exact_nearest_center(dim, n_centers, offset):
    points = make_lattice_points(800, 1, dim, width=6)
    centers = make_lattice_points(n_centers, 2, dim, width=6)
    points.coords, centers.coords = (
        points.coords / 3 + offset,
        centers.coords / 3 + offset,
    )
    points.coords[0], centers.coords[-1] = 1e200, -1e200
    ranked = brute.squared_distances(points, centers).argsort(kind="stable")
    index = build_center_index(centers.coords)
    rows, squares = find_nearest_centers(index, points.coords)
    assert list(rows) == list(ranked[:, 0])
    assert list(find_nearest_centers(index, points.coords, excluded=rows)[0]) == list(
        ranked[:, 1]
    )
    assert (
        find_nearest_centers(index, points.coords, tolerance=0.5)[1] <= 2.25 * squares
    ).all()
