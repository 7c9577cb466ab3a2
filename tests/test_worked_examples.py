"""Small test cases with hand-computed expected results."""

import pytest

from coverpoint import (
    assign_to_centers,
    center_weights,
    farthest_point,
    fit_report,
    k_center_outliers,
    top_outliers,
    weighted_coreset,
    weighted_k_center,
)
from coverpoint.operators.scoring import compute_objectives
from tests.brute_force import Points
from tests.helpers import (
    assert_rows_equal,
    make_centers_df,
    make_points_df,
    collect_sorted_rows,
)

# Three tight clusters, two mild outliers and two extreme outliers. Ids start at 1.
CLUSTERS = Points.of(
    [
        *[(1, 1), (1.1, 1.1), (0.9, 0.9), (1, 0.9)],
        *[(10, 1), (10.1, 1.1), (9.9, 0.9), (10, 0.9)],
        *[(1, 10), (1.1, 10.1), (0.9, 9.9), (1, 9.9)],
        *[(2, 2), (2.2, 2)],
        *[(50, 50), (-50, -50)],
    ],
    ids=range(1, 17),
)


def make_1d_points(*values: float) -> Points:
    return Points.of([[value] for value in values], ids=range(1, len(values) + 1))


def test_scoring_against_one_center_per_cluster(spark):
    points = make_points_df(spark, CLUSTERS)
    centers = make_centers_df(spark, CLUSTERS.with_ids([1, 5, 9]))
    scored = assign_to_centers(points, centers)
    assert_rows_equal(center_weights(points, centers), [(1, 7), (5, 5), (9, 4)])
    assert_rows_equal(
        top_outliers(scored, 4).select("outlier_rank", "id"),
        enumerate([16, 15, 14, 13], 1),
    )
    assert farthest_point(points, centers).select("id", "squared_dist").first() == (
        16,
        5202,
    )
    squared_objectives = [
        row[-1] ** 2
        for row in collect_sorted_rows(compute_objectives(scored, [0, 1, 2, 3, 4, 16]))
    ]
    assert squared_objectives == pytest.approx([5202, 4001, 2.44, 2, 0.02, 0])


@pytest.mark.parametrize(
    ("k", "z", "weights", "radius", "center_ids", "objective"),
    [
        (3, 2, [4, 1, 1, 4, 4, 2], 0.781025, [1, 6, 10], 1.562050),
        (2, 2, [6, 1, 1, 4, 4], 4.550275, [1, 16], 9.100549),
        (3, 0, [10, 1, 1, 4], 4.550275, [1, 16, 15], 9.100549),
        (2, 0, [14, 1, 1], 34.648232, [1], 72.124892),
    ],
)
def test_fit_with_single_bucket(spark, k, z, weights, radius, center_ids, objective):
    points = make_points_df(spark, CLUSTERS)
    coreset = weighted_coreset(points, k + z + 1, 1).select("pick_idx", "id", "weight")
    assert_rows_equal(coreset, zip(range(6), [1, 16, 15, 6, 10, 14], weights))
    assert_rows_equal(
        k_center_outliers(points, k, z, 1).select("center_idx", "id"),
        enumerate(center_ids),
    )
    expected = (16, k, z, 1, len(center_ids), radius, radius, 1, objective)
    assert tuple(fit_report(points, k, z, 1).first()) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("points", "k", "z", "search", "center_ids"),
    [
        (CLUSTERS, 3, 2, (0.05, 0.8, 5), [1, 5, 9]),
        (make_1d_points(0, 2, 3), 1, 0, (1.0, 1.0, 1), [1]),
        (make_1d_points(0, 0, 5), 1, 1, (0.0, 0.0, 1), [1]),
        (make_1d_points(0, 0, 5), 1, 0, (0.0, 2.5, 2), [1]),
    ],
    ids=["doubling", "open and closed balls", "zero succeeds", "zero fails"],
)
def test_radius_search(spark, points, k, z, search, center_ids):
    centers = weighted_k_center(
        make_points_df(spark, points, team=[0] * len(points)), k, z, by="team"
    )
    actual_df = centers.select("center_idx", "id", "r_init", "r_final", "n_guesses")
    assert_rows_equal(
        actual_df,
        [(*center, *search) for center in enumerate(center_ids)],
        tolerance=1e-9,
    )


@pytest.mark.parametrize(
    ("points", "n_buckets", "n_centers"),
    [
        (make_1d_points(0, 4, 9), 1, 3),
        (make_1d_points(0, 4, 9), 50, 3),
        (make_1d_points(7, 7), 2, 1),
        (make_1d_points(7), 1, 1),
    ],
)
def test_radius_is_zero_with_at_most_k_distinct_points(
    spark, points, n_buckets, n_centers
):
    report = fit_report(make_points_df(spark, points), 3, 0, n_buckets).first()
    assert report.n_centers == n_centers
    assert report.r_init == report.r_final == report.objective == 0
