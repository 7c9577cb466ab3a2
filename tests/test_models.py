from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from coverpoint.operators import tracking, tuning
from coverpoint.runtime import create_small_df
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import assert_rows_equal, make_points_df


def make_clusters_with_outliers(
    n_clusters: int, points_per_cluster: int, n_outliers: int
) -> Points:
    """Generate unit-cube clusters at diagonal offsets of 100, followed by distant outliers."""
    rng = np.random.default_rng(1)
    clusters = [
        rng.uniform(size=(points_per_cluster, 3)) + 100 * n for n in range(n_clusters)
    ]
    return Points.of(
        np.concatenate([*clusters, rng.uniform(-9000, -1000, (n_outliers, 3))])
    )


def test_tuning_recovers_true_k_and_z_on_full_dataset(spark):
    points = make_clusters_with_outliers(5, 2400, 8)
    points_df = make_points_df(spark, points)
    k, trials_df = tuning.choose_k(points_df, 12, Fraction(1, 100))
    best_trial_rows = trials_df.where("k = 5").collect()
    assert k == (5, True) and best_trial_rows[0].radius < 1.75
    centers = points.with_ids([row.id for row in best_trial_rows])
    assert best_trial_rows[0].radius == brute.objective(
        points, centers, len(points) // 100
    )
    assert tuning.choose_z(points_df, trials_df.where("k = 5"), 100) == (8, True)
    assert tuning.choose_z(points_df, trials_df.where("k = 5"), 8) == (8, False)


def test_choose_k_expands_search_range_or_reports_inconclusive(spark):
    points_df = make_points_df(spark, make_clusters_with_outliers(40, 20, 0))
    assert tuning.choose_k(points_df, 256, Fraction(1, 100))[0] == (40, True)
    assert not tuning.choose_k(points_df, 8, Fraction(1, 100))[0].conclusive


def test_daily_clusters_merges_overlapping_balls(spark):
    points = make_clusters_with_outliers(3, 200, 4)
    points_df = make_points_df(spark, points).selectExpr("*", "date'2025-03-03' AS day")
    clusters = tracking.daily_clusters(points_df, "day", k=8, z=4).collect()
    assert sum(cluster.n_points for cluster in clusters) == len(points) - 4
    major_clusters = [cluster for cluster in clusters if not cluster.is_minor]
    assert sorted(int(cluster.coords[0]) for cluster in major_clusters) == [0, 100, 200]
    assert all(cluster.n_points >= 196 for cluster in major_clusters)


def test_link_daily_clusters_detects_all_event_types(spark):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    positions_by_day = {
        monday: [0, 100, 200, 300, 400, 408],
        tuesday: [1, 108, 199, 207, 401, 500],
    }
    rows = [
        (day, n, [float(x)], 10.0)
        for day, xs in positions_by_day.items()
        for n, x in enumerate(xs)
    ]
    clusters_df = create_small_df(
        spark, rows, "day date, cluster_no int, coords array<double>, radius double"
    )
    links_df = tracking.link_daily_clusters(clusters_df, "day").select(
        "day", "event", "previous_no", "cluster_no"
    )
    events = [
        ("stayed", 0, 0),
        ("moved", 1, 1),
        ("stayed", 2, 2),
        ("split", 2, 3),
        ("vanished", 3, None),
        ("stayed", 4, 4),
        ("merged", 5, 4),
        ("appeared", None, 5),
    ]
    initial_rows = [(monday, "initial", None, n) for n in range(6)]
    assert_rows_equal(links_df, initial_rows + [(tuesday, *event) for event in events])
