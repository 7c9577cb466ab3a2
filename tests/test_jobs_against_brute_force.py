"""Compare deterministic jobs that cannot be expressed in SQL against a brute-force reference."""

import math

import numpy as np
import pytest

from coverpoint.plans import covering, fitting, ingest, ingest_sql, scoring
from coverpoint.plans.shared_sql import PICKUP_DATE, PICKUPS, READINGS, SITES, SPECTRA
from tests import brute_force as brute
from tests.helpers import assert_rows_equal


@pytest.mark.on_sample_tables
def test_k_center_outliers(spark, data):
    points = data.points(PICKUPS)
    expected = [
        (center_idx, point_id, *points.with_ids([point_id]).coords[0], *search_stats)
        for center_idx, point_id, _, *search_stats in brute.solution_rows(
            brute.fit(points, 8, 50)
        )
    ]
    assert_rows_equal(fitting.k_center_outliers(spark, data.dir), expected)


@pytest.mark.on_sample_tables
def test_fit_report(spark, data):
    expected = [
        (len(points), 10, 50, math.ceil(math.sqrt(len(points) / 61)))
        + brute.summarize_fit(points, brute.fit(points, 10, 50), 50)
        for points in data.groups(READINGS).values()
    ]
    assert_rows_equal(fitting.fit_report(spark, data.dir), expected)


def test_fit_and_label_points(spark, data):
    expected = []
    for points in data.groups(READINGS).values():
        centers = points.with_ids(
            [row[1] for row in brute.solution_rows(brute.fit(points, 8, 20))]
        )
        sq_dists = brute.squared_distances(points, centers)
        dists = np.sqrt(sq_dists.min(axis=1))
        is_outlier = np.argsort(-dists, kind="stable").argsort() < 20
        expected = zip(points.ids, sq_dists.argmin(axis=1), dists, is_outlier)
    assert_rows_equal(fitting.fit_and_label_points(spark, data.dir), expected)


def test_k_center_outliers_by_fleet(spark, data):
    expected = []
    for fleet_id, points in data.groups(
        PICKUPS, "fleet_id", where="fleet_id IS NOT NULL"
    ).items():
        n_centers, _, *metrics = brute.summarize_fit(points, brute.fit(points, 3, 5), 5)
        expected.append((fleet_id, len(points), n_centers, *metrics))
    assert_rows_equal(fitting.k_center_outliers_by_fleet(spark, data.dir), expected)


def test_k_center_outliers_weighted(spark, data):
    centers = brute.solution_rows(
        brute.fit(data.points(SITES, "weight", "weight > 0"), 12, 20)
    )
    expected = [row[:3] + row[4:] for row in centers]
    assert_rows_equal(fitting.k_center_outliers_weighted(spark, data.dir), expected)


def test_radius_search_trace(spark, data):
    iterations = enumerate(brute.fit(data.points(READINGS), 5, 20), start=1)
    expected = [
        (iteration, r, len(steps), steps[-1][-1])
        for iteration, (r, steps) in iterations
    ]
    assert_rows_equal(fitting.radius_search_trace(spark, data.dir), expected)


def test_resume_fit_after_stop(spark, data):
    expected = [
        row[:2] + row[3:]
        for row in brute.solution_rows(brute.fit(data.points(SPECTRA), 6, 20))
    ]
    assert_rows_equal(fitting.resume_fit_after_stop(spark, data.dir), expected)


def test_daily_fits_from_hourly_coresets(spark, data):
    expected = []
    points_by_day = data.groups(
        PICKUPS, PICKUP_DATE, "hour(pickup_ts)", "pickup_ts IS NOT NULL"
    )
    for day, points in points_by_day.items():
        hours, points.weights = points.weights, np.ones(len(points), dtype=int)
        centers = brute.solution_rows(brute.fit(points, 8, 20, buckets=hours))
        expected += [(day, *row[:2], *row[4:]) for row in centers]
    assert_rows_equal(
        fitting.daily_fits_from_hourly_coresets(spark, data.dir), expected
    )


def test_run_parameter_requests(spark, data):
    points, expected = data.points(READINGS), []
    is_valid_sql = (
        "k >= 1 AND z >= 0 AND n_buckets >= 1 AND alpha >= 0 AND isfinite(alpha)"
    )
    for request_id, k, z, n_buckets, alpha, is_valid in data.rows(
        f"SELECT *, {is_valid_sql} FROM run_requests"
    ):
        if is_valid and len(points):
            n_centers, _, *metrics = brute.summarize_fit(
                points, brute.fit(points, k, z, n_buckets, alpha), z
            )
            expected.append((request_id, True, n_centers, *metrics))
        else:
            expected.append((request_id, False, None, None, None, None))
    assert_rows_equal(fitting.run_parameter_requests(spark, data.dir), expected)


@pytest.mark.on_sample_tables
def test_cluster_text_files(spark, data):
    points_by_dataset = data.groups(
        f"(SELECT *, point_no AS id FROM ({ingest_sql.READ_POINTS}))", "dataset"
    )
    expected = []
    for (dataset,) in data.rows("SELECT DISTINCT dataset FROM point_lines"):
        if points := points_by_dataset.get(dataset):
            _, *metrics = brute.summarize_fit(points, brute.fit(points, 8, 20, 64), 20)
            expected.append((dataset, True, len(points), *metrics))
        else:
            expected.append((dataset, False, *[None] * 5))
    assert_rows_equal(ingest.cluster_text_files(spark, data.dir), expected)


def test_greedy_cover(spark, data):
    steps = brute.cover(data.points(SITES, "weight"), 10, 10)
    expected = [(center_idx, *step) for center_idx, step in enumerate(steps)]
    assert_rows_equal(covering.greedy_cover(spark, data.dir), expected)


@pytest.mark.reads_centers
def test_extend_center_set(spark, data):
    sites = data.points(SITES, "weight")
    is_uncovered = (brute.distances(sites, data.centers("depots")) > 3000).all(axis=1)
    steps = brute.cover(sites[is_uncovered], 5, 1000)
    expected = [
        (center_idx, step[0], *step[2:]) for center_idx, step in enumerate(steps)
    ]
    assert_rows_equal(covering.extend_center_set(spark, data.dir), expected)


def test_weighted_k_center(spark, data):
    centers = brute.solution_rows(
        brute.search_radius(data.points(SITES, "weight"), 6, 20)
    )
    assert_rows_equal(
        covering.weighted_k_center(spark, data.dir), [c[:2] + c[3:] for c in centers]
    )


@pytest.mark.on_sample_tables
def test_weighted_k_center_by_district(spark, data):
    sites_sql = (
        f"(SELECT s.*, district_id FROM {SITES} s JOIN demand_sites ON id = site_id)"
    )
    points_by_district = data.groups(
        sites_sql, "district_id", "weight", "district_id IS NOT NULL"
    )
    expected = [
        (district_id, *center[:2], *center[3:])
        for district_id, points in points_by_district.items()
        for center in brute.solution_rows(brute.search_radius(points, 3, 10))
    ]
    assert_rows_equal(covering.weighted_k_center_by_district(spark, data.dir), expected)


@pytest.mark.reads_centers
def test_improve_centers_by_swaps(spark, data):
    points = data.points(PICKUPS)
    current, candidates = data.centers("hubs"), data.centers("hubs_next")
    z, expected = len(points) // 100, []
    if len(points) and len(current):
        expected.append((0, None, None, brute.objective(points, current, z)))
    while 0 < len(expected) <= 3:
        centers_by_swap = {
            (removed_id, added_id): brute.concat_points(
                [current[current.ids != removed_id], candidates.with_ids([added_id])]
            )
            for removed_id in current.ids
            for added_id in np.setdiff1d(candidates.ids, current.ids)
        }
        scores = [
            (brute.objective(points, centers, z), swap)
            for swap, centers in centers_by_swap.items()
        ]
        best_objective, best_swap = min(scores, default=(math.inf, None))
        if best_objective >= expected[-1][-1]:
            break
        expected.append((len(expected), *best_swap, best_objective))
        current = centers_by_swap[best_swap]
    assert_rows_equal(scoring.improve_centers_by_swaps(spark, data.dir), expected)
