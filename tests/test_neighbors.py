import numpy as np
import pytest

from coverpoint import ball_weights, densest_point, pairs_within
from coverpoint.operators.groups import Lookup, salt_skewed_keys
from coverpoint.operators.neighbors import (
    approx_ball_weights,
    closest_distinct_pair,
    find_isolated_points,
)
from coverpoint.runtime import MAX_BROADCAST_VALUES, LANE_ROWS, MAX_TASK_VALUES
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import assert_rows_equal, make_points_df, make_lattice_points

LOW_LIMITS_CONFIG = {
    LANE_ROWS: 16,
    MAX_TASK_VALUES: 3200,
    MAX_BROADCAST_VALUES: 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(params=[{}, LOW_LIMITS_CONFIG], ids=["sparse", "crowded"])
def any_plan(request, configure):
    configure(request.param)


def make_edge_case_points(dim: int = 2) -> Points:
    points = make_lattice_points(
        500, seed=dim, dim=dim, width=24 // dim + 2, weighted=True
    )
    points.coords[::7] = points.coords[0]
    points.coords[1:5] = np.array([[1.7e308], [1.7e308], [-1e200], [2.0**53]])
    return points


@pytest.mark.parametrize(
    ("dim", "radius"), [(1, 3), (2, 0), (2, 5), (2, 500), (4, 5), (20, 3)]
)
def test_ball_weights_sums_weights_strictly_within_radius(spark, any_plan, dim, radius):
    points = make_edge_case_points(dim)
    expected = (brute.distances(points, points) < radius) @ points.weights
    weights_df = ball_weights(make_points_df(spark, points, weighted=True), radius)
    assert_rows_equal(weights_df.select("id", "ball_weight"), zip(points.ids, expected))


@pytest.mark.parametrize("radius", [5, 40])
def test_densest_point(spark, any_plan, radius):
    points = make_edge_case_points()
    expected_weights = (brute.distances(points, points) < radius) @ points.weights
    densest_df = densest_point(make_points_df(spark, points, weighted=True), radius)
    assert_rows_equal(
        densest_df.select("id", "ball_weight"),
        [(points.ids[expected_weights.argmax()], expected_weights.max())],
    )


def test_pairs_within_returns_each_pair_once(spark, any_plan):
    points = make_edge_case_points()
    dists = brute.distances(points, points)
    a, b = np.nonzero(np.triu(dists < 5, 1))
    assert_rows_equal(
        pairs_within(make_points_df(spark, points), 5),
        zip(points.ids[a], points.ids[b], dists[a, b]),
    )


def test_isolated_points(spark, any_plan):
    points = make_edge_case_points()
    counts = (brute.distances(points, points) < 5).sum(axis=1)
    isolated_df = find_isolated_points(make_points_df(spark, points), 5, 2).select(
        "id", "ball_weight"
    )
    assert_rows_equal(isolated_df, zip(points.ids[counts <= 2], counts[counts <= 2]))


def test_approx_ball_weights_respects_error_bounds_and_preserves_coords(spark):
    points = Points.of(np.random.default_rng(1).normal(size=(800, 3)))
    rows = sorted(
        approx_ball_weights(make_points_df(spark, points), 1.0, error=0.3).collect()
    )
    dists = brute.distances(points, points)
    approx_weights = [row.ball_weight for row in rows]
    assert [row.coords for row in rows] == points.coords.tolist()
    assert ((dists < 0.7).sum(axis=1) <= approx_weights).all() and (
        (dists < 1.3).sum(axis=1) >= approx_weights
    ).all()


def test_closest_distinct_pair_per_key(spark, any_plan):
    points = make_edge_case_points(7)
    keys = np.array([0, 1, 1, 2, 2] + [0, 3, 3] * 165)
    expected = []
    for key in (0, 2, 3):
        group = points[keys == key]
        sq_dists = brute.squared_distances(group, group)
        min_sq_dist, a, b = min(
            (sq_dists[a, b], a, b) for a, b in zip(*np.nonzero(np.triu(sq_dists)))
        )
        expected.append((key, group.ids[a], group.ids[b], np.sqrt(min_sq_dist)))
    assert_rows_equal(
        closest_distinct_pair(make_points_df(spark, points, team=keys), "team"),
        expected,
    )


def test_salting_bounds_rows_per_join_key(spark):
    skewed_df = spark.range(3000).selectExpr("IF(id < 1000, -1, id) AS cell", "id")
    salted = salt_skewed_keys(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), ["cell"], 100
    )
    for side_df in (salted.left, salted.right):
        assert (
            side_df.groupBy(*salted.keys).count().agg({"count": "max"}).first()[0] < 150
        )
    assert (
        salted.left.join(salted.right, salted.keys).count()
        == salted.n_pairs
        == 1000**2 + 2000
    )


def test_lookup_over_broadcast_limit_avoids_shuffling_hot_keys(spark, configure):
    configure(LOW_LIMITS_CONFIG | {"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS team"
    )
    joined_df = Lookup(
        skewed_df.distinct().selectExpr("team", "1 AS found"), ["team"]
    ).onto(skewed_df)
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 9000
        and max(size for _, size in partition_sizes) < 1500
    )
