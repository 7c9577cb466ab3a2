import numpy as np
import pytest

from coverpoint import assign_to_centers, distance_matrix, valid_points
from coverpoint.operators.assignment import assign_within_keys, score_center_sets
from coverpoint.runtime import MAX_BROADCAST_VALUES, MAX_INLINE_VALUES, LANE_ROWS
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import (
    assert_rows_equal,
    make_centers_df,
    make_points_df,
    make_lattice_points,
    get_query_plan,
)

PLAN_CONFIGS = {
    "compiled": {MAX_INLINE_VALUES: 1000},
    "broadcast": {MAX_INLINE_VALUES: 0},
    "partitioned": {MAX_BROADCAST_VALUES: 40, LANE_ROWS: 16},
}


@pytest.fixture(params=PLAN_CONFIGS)
def any_plan(request, configure):
    configure(PLAN_CONFIGS[request.param])


def make_dense_centers(dim: int = 2) -> Points:
    centers = make_lattice_points(60, seed=2, dim=dim)
    centers.coords[::3] = centers.coords[0]
    return centers


@pytest.mark.parametrize("dim", [2, 7])
def test_assigns_exact_nearest_center_and_breaks_ties_by_lowest_id(
    spark, any_plan, dim
):
    points = make_lattice_points(300, seed=1, dim=dim)
    centers = make_dense_centers(dim)
    points.coords[:2] = [[1e9] * dim, [-1e200] * dim]
    points = points[[*range(300), *[5] * 150]]
    sq_dists = brute.squared_distances(points, centers)
    min_sq_dists = sq_dists.min(axis=1)
    assigned_df = assign_to_centers(
        make_points_df(spark, points), make_centers_df(spark, centers)
    ).drop("coords")
    assert_rows_equal(
        assigned_df,
        zip(
            points.ids,
            centers.ids[sq_dists.argmin(axis=1)],
            min_sq_dists,
            np.sqrt(min_sq_dists),
        ),
    )


def test_assigns_second_nearest_center_when_nearest_is_excluded(spark, any_plan):
    points = make_lattice_points(200, seed=3)
    centers = make_dense_centers()
    nearest_ids, second_nearest_ids = centers.ids[
        brute.squared_distances(points, centers).argsort(kind="stable")[:, :2].T
    ]
    points_df = make_points_df(spark, points, barred=nearest_ids)
    assigned_df = assign_to_centers(
        points_df, make_centers_df(spark, centers), exclude="barred"
    )
    assert_rows_equal(
        assigned_df.select("id", "center_id"), zip(points.ids, second_nearest_ids)
    )


def test_assignment_is_null_when_no_center_is_eligible(spark, any_plan):
    points_df = make_points_df(spark, Points.of([[1, 2]]))
    single_center_df = make_centers_df(spark, Points.of([[0, 0]]))
    for centers_df, exclude in (single_center_df.limit(0), None), (
        single_center_df,
        "id",
    ):
        assigned_df = assign_to_centers(points_df, centers_df, exclude)
        assert_rows_equal(assigned_df.drop("coords"), [(0, None, None, None)])
    assert distance_matrix(points_df, single_center_df.limit(0)).count() == 0
    assert assign_to_centers(points_df.limit(0), single_center_df).count() == 0


def test_distance_matrix_returns_each_pair_once(spark, any_plan):
    points = make_lattice_points(50, seed=4)
    centers = make_dense_centers()
    sq_dists = brute.squared_distances(points, centers).ravel()
    ids = points.ids.repeat(len(centers)), np.tile(centers.ids, len(points))
    pairs_df = distance_matrix(
        make_points_df(spark, points), make_centers_df(spark, centers)
    ).drop("coords")
    assert_rows_equal(pairs_df, zip(*ids, sq_dists, np.sqrt(sq_dists)))


def test_assign_within_keys_only_uses_centers_with_matching_key(spark, any_plan):
    points = make_lattice_points(200, seed=5)
    centers = make_lattice_points(10, seed=6)
    keys = points.ids % 5
    center_keys = np.arange(10) % 4
    masked_sq_dists = np.where(
        keys[:, None] == center_keys, brute.squared_distances(points, centers), np.inf
    )
    expected = [
        centers.ids[row.argmin()] if row.min() < np.inf else None
        for row in masked_sq_dists
    ]
    centers_df = make_centers_df(spark, centers, team=center_keys)
    assigned_df = assign_within_keys(
        make_points_df(spark, points, team=keys), centers_df, ["team"], k=3
    )
    assert_rows_equal(assigned_df.select("id", "center_id"), zip(points.ids, expected))


def test_scores_multiple_center_sets(spark, any_plan):
    points = make_lattice_points(40, seed=7)
    centers = make_lattice_points(20, seed=8)
    set_ids = np.arange(20) % 3
    scored_df = score_center_sets(
        make_points_df(spark, points),
        make_centers_df(spark, centers, plan=set_ids),
        "plan",
    )
    min_dists_by_set = {
        set_id: brute.distances(points, centers[set_ids == set_id]).min(axis=1)
        for set_id in range(3)
    }
    assert_rows_equal(
        scored_df,
        [
            (set_id, 1, dist)
            for set_id, dists in min_dists_by_set.items()
            for dist in dists
        ],
    )


def test_center_sets_over_broadcast_limit_use_one_scan_per_batch(spark, configure):
    configure({MAX_BROADCAST_VALUES: 20})
    points_df = valid_points(
        spark.range(5).selectExpr("id", "array(double(id)) AS coords"), 1
    )
    set_ids = [None, None, *(n // 2 for n in range(2, 20))]
    centers_df = make_centers_df(
        spark, Points.of([[n] for n in range(20)]), plan=set_ids
    )
    scored_df = score_center_sets(points_df, centers_df, "plan")
    assert get_query_plan(scored_df).count("Range (") == 2
    assert_rows_equal(
        scored_df.groupBy("plan").count(), [(set_id, 5) for set_id in set(set_ids)]
    )


def test_rejects_centers_with_mismatched_dimension(spark):
    with pytest.raises(Exception, match="coords must be 2 finite numbers"):
        assign_to_centers(
            make_points_df(spark, make_lattice_points(5, 1)),
            make_centers_df(spark, make_lattice_points(5, 1, dim=3)),
        )


def test_plan_avoids_shuffle_and_skips_python_udf_for_few_centers(spark):
    points_df = valid_points(
        spark.range(100).selectExpr("id", "array(id, -id) AS coords"), 2
    )
    small_k_df, large_k_df = (
        assign_to_centers(points_df, make_centers_df(spark, make_lattice_points(n, 1)))
        for n in (12, 500)
    )
    assert "Exchange" not in get_query_plan(small_k_df) + get_query_plan(large_k_df)
    assert "Python" not in get_query_plan(small_k_df)
