"""Check jobs that have multiple valid outputs against their documented guarantees."""

import math

import numpy as np
import pytest

from coverpoint.plans import covering, fitting, ingest, neighbors, scoring, streams
from coverpoint.plans.shared_sql import PICKUP_DATE, PICKUPS, READINGS, SITES, SPECTRA
from coverpoint.sources.store import Table
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import assert_rows_equal, collect_sorted_rows

HOLDOUT_START = "TIMESTAMPTZ '2025-03-24 00:00:00+00'"
LABELLED_READINGS = (
    f"(SELECT r.*, read_ts, fault FROM {READINGS} r JOIN readings ON id = reading_id)"
)
LABELLED_SPECTRA = (
    f"(SELECT s.*, scan_ts, material FROM {SPECTRA} s JOIN spectra ON id = scan_id)"
)


def assert_near_optimal_centers(
    points: Points, center_ids, objective: float, k: int, z: int, factor: int = 30
) -> None:
    """Assert that the centers are distinct and that `objective` is exact and near-optimal."""
    centers = points.with_ids(center_ids)
    assert list(center_ids) == sorted(center_ids)
    assert 1 <= len(np.unique(centers.coords, axis=0)) == len(center_ids) <= k
    assert objective == brute.objective(points, centers, z)
    lower_bound = brute.objective_lower_bound(points, k, z)
    assert objective <= factor * lower_bound or lower_bound == 0


@pytest.mark.on_sample_tables
def test_seeded_buckets_are_uniform_and_independent(spark, data):
    rows = collect_sorted_rows(ingest.seeded_bucket_split(spark, data.dir))
    ids, buckets_a, buckets_b = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    assert list(ids) == list(np.unique(data.points(PICKUPS).ids))
    strata = [
        np.full(len(ids), True),
        *(ids % 16 == remainder for remainder in range(16)),
    ]
    groups = [
        column[stratum] for column in (buckets_a, buckets_b) for stratum in strata
    ]
    for group in groups + [buckets_b[buckets_a == bucket] for bucket in range(16)]:
        counts = np.bincount(group, minlength=16)
        expected = len(group) / 16
        assert (
            len(counts) == 16
            and abs(counts - expected).max() <= 6 * math.sqrt(expected) + 3
        )


@pytest.mark.on_sample_tables
@pytest.mark.reads_centers
def test_approx_objective_is_within_rank_error(spark, data):
    points = data.points(PICKUPS)
    hubs = data.centers("hubs")
    rows = collect_sorted_rows(scoring.approx_objective(spark, data.dir))
    error = math.ceil(len(points) / 5000) + 1
    assert [row[:2] for row in rows] == [
        (n, len(points) * n // 1000) for n in (1, 10, 50)
    ]
    for _, z, value in rows:
        if len(points) and len(hubs):
            low, high = (
                brute.objective(points, hubs, max(0, z + e)) for e in (error, -error)
            )
            assert low <= value <= high
        else:
            assert value is None


def test_approx_ball_weights_are_bounded_by_exact_counts(spark, data):
    points = data.points(PICKUPS)
    estimates = collect_sorted_rows(neighbors.approx_ball_weights(spark, data.dir))
    assert [row[0] for row in estimates] == list(np.unique(points.ids))
    estimates, points = dict(estimates), points[points.coords[:, 0].argsort()]
    for start in range(0, len(points), 200):
        probes = points[start : start + 200]
        bounds = np.searchsorted(
            points.coords[:, 0], probes.coords[[0, -1], 0] + (-0.01, 0.01)
        )
        dists = brute.distances(probes, points[slice(*bounds)])
        actual = [*map(estimates.get, probes.ids)]
        assert ((dists < 0.004).sum(axis=1) <= actual).all()
        assert ((dists < 0.006).sum(axis=1) >= actual).all()


@pytest.mark.reads_centers
def test_approx_assignment_is_within_ten_percent_of_nearest_distance(spark, data):
    points = data.points(SPECTRA)
    codebook = data.centers("codebook", 48)
    rows = collect_sorted_rows(scoring.approx_assign_to_codebook(spark, data.dir))
    assert [row[0] for row in rows] == list(points.ids)
    for (_, center_id, dist), center_dists in zip(
        rows, brute.distances(points, codebook)
    ):
        if len(codebook):
            assert (
                dist
                == center_dists[codebook.ids == center_id][0]
                <= 1.1 * center_dists.min()
            )
        else:
            assert (center_id, dist) == (None, None)


def test_fixed_radius_cover_is_an_epsilon_net(spark, data):
    sites = data.points(SITES)
    rows = collect_sorted_rows(covering.cover_at_fixed_radius(spark, data.dir))
    centers = sites[np.isin(sites.ids, [row[1] for row in rows])]
    assert (brute.distances(centers, centers) <= 30).sum() == len(centers)
    site_dists = zip(sites.ids, brute.distances(sites, centers))
    assert_rows_equal(
        rows,
        [
            (site, centers.ids[dists.argmin()], dists.min())
            for site, dists in site_dists
        ],
    )
    assert all(dist <= 30 for _, _, dist in rows)


def test_best_of_random_starts(spark, data, tmp_path):
    points = data.points(READINGS)
    rows = collect_sorted_rows(
        fitting.best_of_random_starts(spark, data.dir, str(tmp_path))
    )
    assert [row[0] for row in rows] == ([1, 2, 3, 4, 5] if len(points) else [])
    best = min(rows, key=lambda row: row[2], default=(None, ()))
    for seed, center_ids, objective, is_best in rows:
        assert_near_optimal_centers(points, center_ids, objective, 8, 20)
        assert is_best == (seed == best[0])
    assert_rows_equal(
        Table(spark, f"{tmp_path}/best_centers").latest().select("id"), zip(best[1])
    )


def test_stream_coreset(spark, data):
    points = data.points(READINGS)
    rows = collect_sorted_rows(streams.stream_coreset(spark, data.dir))
    coreset = points.with_ids([row[0] for row in rows])
    assert [row[1] for row in rows] == [tuple(coords) for coords in coreset.coords]
    assert len({row[1] for row in rows}) == len(rows) <= 128
    assert all(row[2] > 0 for row in rows) and sum(row[2] for row in rows) == len(
        points
    )
    if rows:
        max_radius = 12 * brute.objective_lower_bound(points, 128, 0)
        within_radius = brute.distances(points, coreset) <= max_radius
        assert within_radius.any(axis=1).all()
        assert (within_radius.sum(axis=0) >= [row[2] for row in rows]).all()


def test_stream_k_center_outliers(spark, data):
    points = data.points(READINGS)
    rows = collect_sorted_rows(streams.stream_k_center_outliers(spark, data.dir))
    assert [row[0] for row in rows] == ([len(points)] if len(points) else [])
    for _, center_ids, objective in rows:
        assert_near_optimal_centers(points, center_ids, objective, 10, 50)


def test_stream_sliding_window_centers(spark, data):
    lagged_pickups = f"(FROM {PICKUPS}, range(7) lags(lag))"
    windows = data.groups(
        lagged_pickups, f"{PICKUP_DATE} - lag::INT", where="pickup_ts IS NOT NULL"
    )
    rows = collect_sorted_rows(streams.stream_sliding_window_centers(spark, data.dir))
    assert [row[:2] for row in rows] == sorted(
        (day, len(points)) for day, points in windows.items()
    )
    for start, _, center_ids, objective in rows:
        assert_near_optimal_centers(windows[start], center_ids, objective, 8, 50)


@pytest.mark.reads_centers
def test_drift_log_counts_all_points_and_each_refit_adds_a_model_version(
    spark, data, tmp_path
):
    rows = sorted(
        streams.stream_refit_on_drift(spark, data.dir, str(tmp_path)).collect()
    )
    assert sum(row.n_points for row in rows) == len(data.points(PICKUPS))
    versions = [0, *(row.batch_no + 1 for row in rows if row.refitted)]
    assert list(Table(spark, f"{tmp_path}/models").versions()) == versions
    for row in rows:
        assert row.refitted == (100 * row.n_uncovered > row.n_points)
        assert row.model_version == max(
            version for version in versions if version <= row.batch_no
        )


def test_uncovered_first_batch_triggers_refit(spark, awkward):
    first, second = sorted(
        streams.stream_refit_on_drift(
            spark, awkward.dir, radius=0, n_batches=2
        ).collect()
    )
    assert (
        first.refitted
        and second.model_version == 1
        and second.center_ids != first.center_ids
    )
