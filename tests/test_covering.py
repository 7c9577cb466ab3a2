import numpy as np
import pytest

from coverpoint import (
    greedy_cover,
    initial_radius,
    k_center_outliers,
    weighted_k_center,
)
from coverpoint.operators import greedy, nets
from coverpoint.operators.fit import radius_search_trace
from coverpoint.operators.points import distinct_positions
from coverpoint.parameters import FitParameters
from coverpoint.runtime import (
    LANE_ROWS,
    MAX_SOLVER_WORK,
    MAX_TASK_VALUES,
    checkpoint,
    create_small_df,
)
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import (
    assert_rows_equal,
    make_points_df,
    make_lattice_points,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("k", "r", "alpha", "limits"),
    [(4, 0, 0, {}), (40, 1, 0, {}), (1000, 2, 0.5, {}), (5, 6, 0, {LANE_ROWS: 16})],
    ids=["radius zero", "many centers", "until covered", "tiles"],
)
def test_greedy_cover(spark, configure, k, r, alpha, limits):
    configure(limits)
    points = make_lattice_points(900, seed=k, width=40, weighted=True)
    steps_df = greedy_cover(
        make_points_df(spark, points, weighted=True), k, r, alpha
    ).drop("coords")
    assert_rows_equal(
        steps_df,
        [(n, *step) for n, step in enumerate(brute.cover(points, k, r, alpha))],
    )


@pytest.mark.parametrize(("dim", "most_cells"), [(2, 1000), (2, 12), (4, 1000)])
def test_batched_cover_problems_match_brute_force(spark, monkeypatch, dim, most_cells):
    monkeypatch.setattr(greedy, "_MOST_CELLS", most_cells)
    radii, k = [0.0, 1.0, 1.5, 2.0, 3.0, 5.0] * 20, 6
    point_sets = [
        make_lattice_points(80, n, dim, width=8 + n // 4, weighted=True)
        for n in range(len(radii))
    ]
    problem_ids = np.arange(len(radii)).repeat(80)
    points_df = make_points_df(
        spark, brute.concat_points(point_sets), weighted=True, problem=problem_ids
    )
    rows = [(problem_id, r, 3 * r) for problem_id, r in enumerate(radii)]
    problems_df = create_small_df(
        spark, rows, "problem long, radius double, reach double"
    )
    covers_df = greedy.solve_cover_problems(
        checkpoint(distinct_positions(points_df, ["problem"])), problems_df, k
    )
    expected = [
        (problem_id, center_idx, *step)
        for problem_id, (points, r) in enumerate(zip(point_sets, radii))
        for center_idx, step in enumerate(brute.cover(points, k, r))
    ]
    assert_rows_equal(covers_df.drop("radius", "reach", "coords"), expected)


def test_zero_weight_points_can_be_centers_but_need_no_coverage(spark):
    points = Points.of([[0], [-1], [1], [50]], weights=[0, 1, 1, 0])
    points_df = make_points_df(spark, points, weighted=True)
    assert_rows_equal(greedy_cover(points_df, 9, 1.5).drop("coords"), [(0, 0, 2, 2, 0)])
    assert_rows_equal(greedy_cover(points_df, 9, 0).select("id"), [(0,), (1,), (2,)])
    assert weighted_k_center(points_df.where("weight = 0"), 2, 0).count() == 0


@pytest.mark.parametrize(
    "limits", [{}, {MAX_SOLVER_WORK: 2 * 20**2}], ids=["in tasks", "by joins"]
)
def test_groups_are_solved_independently_regardless_of_size(spark, configure, limits):
    configure(limits)
    points = make_lattice_points(400, seed=1, width=200, weighted=True)
    keys = np.array([0, 0, 1, 2] * 97 + [3] + [4] * 11)
    points.coords[1], points.coords[6] = points.coords[0], points.coords[2] + 0.001
    points.weights[keys == 2] = 0
    points_df = make_points_df(spark, points, weighted=True, team=keys)
    points_df = points_df.selectExpr("* EXCEPT (team)", "nullif(team, 1) AS team")
    expected = [
        (None if key == 1 else key, *center)
        for key in range(5)
        for center in brute.solution_rows(
            brute.search_radius(points[keys == key], 3, 6)
        )
    ]
    assert_rows_equal(
        weighted_k_center(points_df, 3, 6, by="team").drop("coords"), expected
    )


def test_fit_matches_brute_force_when_buckets_and_coreset_exceed_task_limits(
    spark, configure
):
    configure({MAX_TASK_VALUES: 500, MAX_SOLVER_WORK: 2})
    points = make_lattice_points(700, seed=2, width=100)
    centers_df = k_center_outliers(
        make_points_df(spark, points), 3, 4, n_buckets=3, alpha=0.25
    ).drop("coords")
    assert_rows_equal(centers_df, brute.solution_rows(brute.fit(points, 3, 4, 3, 0.25)))


def test_join_based_radius_search_traces_every_iteration(spark, configure):
    configure({MAX_SOLVER_WORK: 2})
    points = make_lattice_points(60, seed=3, width=100)
    points.coords[points.ids % 2 == 0] /= 30
    iterations = brute.fit(points, 2, 1, 2, 0.0)
    assert len(iterations) > 3
    trace_df = radius_search_trace(
        make_points_df(spark, points), FitParameters(2, 1, 2, 0.0)
    )
    assert_rows_equal(
        trace_df,
        [
            (n, r, len(steps), steps[-1][-1])
            for n, (r, steps) in enumerate(iterations, start=1)
        ],
    )


def test_seeded_fit_is_independent_of_partitioning(spark):
    points_df = make_points_df(spark, make_lattice_points(500, seed=4, width=300))
    fits = [
        collect_sorted_rows(k_center_outliers(df, 4, 3, alpha=0, seed=5))
        for df in (points_df, points_df.repartition(5))
    ]
    assert (
        fits[0]
        == fits[1]
        != collect_sorted_rows(k_center_outliers(points_df, 4, 3, alpha=0, seed=6))
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, 0)),
        ([5], (1, 0)),
        ([0, 9, 0], (3, 0)),
        ([0, 9], (2, 4.5)),
        ([0, 9, 6, 6], (3, 1.5)),
    ],
)
def test_initial_radius_uses_only_first_n_points(spark, values, expected):
    assert (
        initial_radius(
            make_points_df(spark, Points.of([[x] for x in values])), 3
        ).first()
        == expected
    )


@pytest.mark.parametrize("arguments", [(0, 1, 0), (1, -1, 0), (1, 1, -0.5)])
def test_rejects_invalid_arguments(spark, arguments):
    for operator in (weighted_k_center, greedy_cover):
        with pytest.raises(ValueError, match="must be"):
            operator(make_points_df(spark, make_lattice_points(5, 1)), *arguments)


@pytest.mark.parametrize(("dim", "radius"), [(1, 0), (2, 5), (5, 20)])
def test_covering_net_is_separated_and_covers_all_points(
    spark, monkeypatch, dim, radius
):
    monkeypatch.setattr(nets, "_CANDIDATES", 100)
    points = make_lattice_points(600, seed=dim, dim=dim)
    points.coords[0] = 1e300
    net_df = nets.covering_net(make_points_df(spark, points), radius)
    centers = points.with_ids([row.center_id for row in net_df.collect()])
    assert (brute.distances(centers, centers) <= radius).sum() == len(centers)
    assert brute.distances(points, centers).min(axis=1).max() <= radius
