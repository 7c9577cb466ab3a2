from fractions import Fraction

import numpy as np
import pytest

from coverpoint import (
    assign_to_centers,
    coverage,
    flag_outliers,
    objective,
    top_outliers,
    uncovered,
)
from coverpoint.operators.planning import improve_by_swaps, removal_impact
from coverpoint.operators.selection import select_nth_largest
from coverpoint.runtime import (
    MAX_BROADCAST_VALUES,
    MAX_INLINE_VALUES,
    MAX_SORT_ROWS,
    create_small_df,
)
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import (
    assert_rows_equal,
    make_centers_df,
    make_points_df,
    make_lattice_points,
    get_query_plan,
)

_RNG = np.random.default_rng(0)
VALUES = {
    "spread": _RNG.lognormal(0, 5, 600),
    "nearly equal": 1000
    + np.spacing(1000.0) * _RNG.integers(0, 10 ** _RNG.integers(1, 12, 600)),
    "tied": _RNG.choice([0.0, 5e-324, 1e-310, 2.0, 2.0, 1e308, np.inf], 600),
}


@pytest.mark.parametrize(
    "limits", [{}, {MAX_SORT_ROWS: 3}], ids=["two passes", "refined"]
)
@pytest.mark.parametrize("shape", VALUES)
def test_order_statistics_are_exact(spark, configure, limits, shape):
    configure(limits)
    values = VALUES[shape]
    weights = np.arange(600) % 4
    keys = np.array([None, 1, 1, 2, 1] * 120)
    rows = [*zip(keys, values, weights), (1, None, 5), (3, 1.0, 0)]
    df = create_small_df(spark, rows, "team long, dist double, weight long")
    budgets = [0, 7, Fraction(1, 3), 10**15]
    expected = []
    for key in (None, 1, 2):
        ranked = np.sort(values[keys == key].repeat(weights[keys == key]))[::-1]
        for budget_idx, z in enumerate([0, 7, len(ranked) // 3, 10**15]):
            value = ranked[min(z, len(ranked) - 1)]
            expected.append(
                (key, budget_idx, z, len(ranked), value, (ranked > value).sum())
            )
    assert_rows_equal(select_nth_largest(df, "dist", budgets, ["team"]), expected)


def test_order_statistics_when_keys_exceed_broadcast_limit(spark, configure):
    configure({MAX_BROADCAST_VALUES: 100})
    df = spark.range(3000).selectExpr("id % 50 AS team", "1e6 + id AS dist")
    actual_df = select_nth_largest(df, "dist", [2], ["team"]).select("team", "value")
    assert_rows_equal(actual_df, [(team, 1e6 + 2850 + team) for team in range(50)])


@pytest.mark.parametrize("z", [0, 5, 999, 1000, 1500, 5000, Fraction(1, 2)])
def test_flags_exactly_z_rows_despite_ties(spark, z):
    ids = np.concatenate([np.arange(-1500, 1498), [-(2**63), 2**63 - 1]])
    dists = np.random.default_rng(1).choice([0.0, 1.0, 1.0, 1.0, 7.5], len(ids))
    df = create_small_df(spark, zip(ids, dists), "id long, dist double")
    n_outliers = int(z * len(ids)) if isinstance(z, Fraction) else z
    order = np.lexsort((ids, -dists))
    assert_rows_equal(
        flag_outliers(df, z).where("is_outlier").select("id"),
        zip(ids[order[:n_outliers]]),
    )
    assert objective(df, z).first() == (3000, dists[order[min(n_outliers, 2999)]])


def test_top_outliers_with_large_limit_per_key(spark):
    df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "id", "id % 2 team", "double(id) dist"
    )
    actual_df = top_outliers(df, 1200, "team").selectExpr("id", "outlier_rank")
    assert_rows_equal(actual_df, [(5999 - n, 1 + n // 2) for n in range(2400)])


def test_objective_applies_top_k_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS team", "double(id) AS dist")
    assert "WindowGroupLimit" in get_query_plan(objective(df, 5, "team"))
    assert "TakeOrderedAndProject" in get_query_plan(objective(df, 5))


def test_coverage_radius_is_inclusive(spark):
    points = make_points_df(
        spark, Points.of([[3, 4], [3, 5], [9, 9]], weights=[2, 3, 0]), weighted=True
    )
    origin = make_centers_df(spark, Points.of([[0, 0]]))
    assert_rows_equal(uncovered(points, origin, 5).select("id"), [(1,), (2,)])
    assert_rows_equal(
        coverage(points, origin, [4.9, 5], z=3), [(4.9, 5, 5, False), (5.0, 5, 3, True)]
    )
    assert_rows_equal(
        coverage(points, origin.limit(0), [99], z=3), [(99.0, 5, 5, False)]
    )
    assert objective(assign_to_centers(points, origin.limit(0)), 1).first() == (5, None)


@pytest.mark.parametrize(
    "limits", [{}, {MAX_INLINE_VALUES: 0}], ids=["compiled", "joined"]
)
@pytest.mark.parametrize("n_centers", [1, 5])
def test_removal_impact(spark, configure, limits, n_centers):
    configure(limits)
    points = make_lattice_points(200, seed=1, weighted=True)
    centers = make_lattice_points(n_centers, seed=2)
    nearest_ids = centers.ids[brute.squared_distances(points, centers).argmin(axis=1)]
    expected = [
        (
            removed_id,
            points.weights[nearest_ids == removed_id].sum(),
            brute.objective(points, remaining, 9) if remaining else None,
        )
        for removed_id, remaining in (
            (center_id, centers[centers.ids != center_id]) for center_id in centers.ids
        )
    ]
    impact = removal_impact(
        make_points_df(spark, points, weighted=True), make_centers_df(spark, centers), 9
    )
    assert_rows_equal(impact, expected)


def test_swaps_replace_single_center_and_stop_at_local_optimum(spark):
    points = make_points_df(spark, Points.of([[0], [2], [4], [100]]))
    initial_centers = make_centers_df(spark, Points.of([[10]], ids=[1]))
    candidates = make_centers_df(spark, Points.of([[0], [2], [2]], ids=[7, 9, 8]))
    steps = improve_by_swaps(points, initial_centers, candidates, z=1, max_steps=5)
    assert_rows_equal(steps, [(0, None, None, 10.0), (1, 1, 8, 2.0)])
    assert_rows_equal(
        improve_by_swaps(points, initial_centers, candidates.limit(0), 1, 5),
        [(0, None, None, 10.0)],
    )
