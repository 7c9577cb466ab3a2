"""Check that each job expressible in SQL matches the result of its reference query in DuckDB."""

import pytest

from coverpoint.plans import (
    covering,
    covering_sql,
    ingest,
    ingest_sql,
    neighbors,
    neighbors_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)
from tests.helpers import assert_rows_equal

SQL_BY_JOB = {
    ingest.read_points: ingest_sql.READ_POINTS,
    ingest.ingest_points_with_quarantine: ingest_sql.INGEST_POINTS_WITH_QUARANTINE,
    ingest.point_stats: ingest_sql.POINT_STATS,
    ingest.bucket_points: ingest_sql.BUCKET_POINTS,
    scoring.distance_matrix: scoring_sql.DISTANCE_MATRIX,
    scoring.assign_to_centers: scoring_sql.ASSIGN_TO_CENTERS,
    scoring.distance_to_centers: scoring_sql.DISTANCE_TO_CENTERS,
    scoring.center_weights: scoring_sql.CENTER_WEIGHTS,
    scoring.farthest_point: scoring_sql.FARTHEST_POINT,
    scoring.top_outliers: scoring_sql.TOP_OUTLIERS,
    scoring.top_outliers_per_center: scoring_sql.TOP_OUTLIERS_PER_CENTER,
    scoring.clustering_objective: scoring_sql.CLUSTERING_OBJECTIVE,
    scoring.objective_by_outlier_budget: scoring_sql.OBJECTIVE_BY_OUTLIER_BUDGET,
    scoring.weighted_objective: scoring_sql.WEIGHTED_OBJECTIVE,
    scoring.uncovered_sites: scoring_sql.UNCOVERED_SITES,
    scoring.coverage_check: scoring_sql.COVERAGE_CHECK,
    scoring.cluster_profiles: scoring_sql.CLUSTER_PROFILES,
    scoring.outlier_share_by_fleet: scoring_sql.OUTLIER_SHARE_BY_FLEET,
    scoring.trim_outliers: scoring_sql.TRIM_OUTLIERS,
    scoring.score_days_with_saved_centers: scoring_sql.SCORE_DAYS_WITH_SAVED_CENTERS,
    scoring.compare_center_sets: scoring_sql.COMPARE_CENTER_SETS,
    scoring.center_removal_impact: scoring_sql.CENTER_REMOVAL_IMPACT,
    scoring.assignment_changes: scoring_sql.ASSIGNMENT_CHANGES,
    neighbors.ball_weights: neighbors_sql.BALL_WEIGHTS,
    neighbors.densest_point: neighbors_sql.DENSEST_POINT,
    neighbors.site_pairs_within_radius: neighbors_sql.SITE_PAIRS_WITHIN_RADIUS,
    neighbors.closest_distinct_pair: neighbors_sql.CLOSEST_DISTINCT_PAIR,
    neighbors.isolated_pickups: neighbors_sql.ISOLATED_PICKUPS,
    neighbors.nearest_stand_join: neighbors_sql.NEAREST_STAND_JOIN,
    neighbors.stand_spacing: neighbors_sql.STAND_SPACING,
    neighbors.pickups_beyond_stand_reach: neighbors_sql.PICKUPS_BEYOND_STAND_REACH,
    covering.initial_radius: covering_sql.INITIAL_RADIUS,
    summaries.farthest_first: summaries_sql.FARTHEST_FIRST,
    summaries.farthest_first_by_fleet: summaries_sql.FARTHEST_FIRST_BY_FLEET,
    summaries.embedding_representatives_by_label: summaries_sql.EMBEDDING_REPRESENTATIVES_BY_LABEL,
    summaries.weighted_coreset: summaries_sql.WEIGHTED_CORESET,
    summaries.merge_coresets: summaries_sql.MERGE_CORESETS,
    summaries.radius_by_center_count: summaries_sql.RADIUS_BY_CENTER_COUNT,
    summaries.refresh_hourly_coresets: summaries_sql.REFRESH_HOURLY_CORESETS,
    streams.stream_ingest_point_files: streams_sql.POINT_FILE_COUNTS,
    streams.stream_outlier_alerts: streams_sql.OUTLIER_ALERTS,
    streams.stream_hourly_center_weights: streams_sql.HOURLY_CENTER_WEIGHTS,
    streams.stream_objective_by_fleet: streams_sql.OBJECTIVE_BY_FLEET,
}


@pytest.mark.on_sample_tables
@pytest.mark.reads_centers
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data, job):
    actual = job(spark, data.dir).toArrow()
    expected = data.db.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert actual_type.id == expected_type.id
    # Means depend on summation order, so they need a tolerance. All other doubles must match exactly.
    assert_rows_equal(
        actual, expected, tolerance=1e-12 if job is scoring.cluster_profiles else 0.0
    )
