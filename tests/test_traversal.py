import numpy as np
import pytest
from pyspark.sql import DataFrame

from coverpoint import farthest_first, weighted_coreset
from coverpoint.operators import traversal
from coverpoint.runtime import MAX_BROADCAST_VALUES, MAX_GROUPED_VALUES, MAX_TASK_VALUES
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import (
    assert_rows_equal,
    make_points_df,
    make_lattice_points,
    get_query_plan,
    collect_sorted_rows,
)

COLUMNS = "pick_idx", "id", "weight", "gap", "reach"


def expected_picks(points: Points, size: int) -> list[tuple]:
    picks, gaps, radii = brute.traverse(points, size)
    return list(zip(range(size), picks.ids, picks.weights, gaps, radii))


def rows_per_task(picks: DataFrame) -> np.ndarray:
    """Infer each task's input row count from its pick weights, assuming unweighted input."""
    partition_ids, weights = zip(
        *picks.selectExpr("spark_partition_id()", "weight").collect()
    )
    return np.bincount(partition_ids, weights)


def enforce_traversal_row_limit(monkeypatch: pytest.MonkeyPatch, max_rows: int) -> None:
    """Patch `traverse` to fail any task that passes it more than `max_rows` rows in one call."""
    original_traverse = traversal.traverse

    def traverse_with_limit(points, *args):
        if len(points) > max_rows:
            raise MemoryError(f"{len(points)} rows at once")
        return original_traverse(points, *args)

    monkeypatch.setattr(traversal, "traverse", traverse_with_limit)


@pytest.mark.parametrize(
    "limits",
    [{}, {MAX_BROADCAST_VALUES: 20, MAX_TASK_VALUES: 1000}],
    ids=["in place", "shuffled"],
)
def test_global_traversal_matches_brute_force(spark, configure, limits):
    configure(limits)
    points = make_lattice_points(1500, seed=1, width=60, weighted=True)
    picks = farthest_first(make_points_df(spark, points, weighted=True), 25)
    assert_rows_equal(picks.select(*COLUMNS), expected_picks(points, 25))


@pytest.mark.parametrize(
    "limits", [{}, {MAX_TASK_VALUES: 500}], ids=["one task", "sharded"]
)
def test_groups_are_traversed_independently_regardless_of_size(
    spark, configure, monkeypatch, limits
):
    configure(limits)
    monkeypatch.setattr(traversal, "_MERGE_FAN_IN", 4)
    points = make_lattice_points(600, seed=2)[[*[0] * 300, *range(600)]]
    keys = np.array([0] * 301 + [0, 0, 0, 1, 1, 2] * 99 + [3, 4, 4, 5, 5])
    df = make_points_df(spark, points, team=keys).selectExpr(
        "id", "coords", "nullif(team, 1) AS team"
    )
    expected = [
        (None if key == 1 else key, *pick)
        for key in range(6)
        for pick in expected_picks(points[keys == key], 9)
    ]
    assert_rows_equal(
        farthest_first(df, 9, by="team").select("team", *COLUMNS), expected
    )


def test_traversal_stops_when_distinct_points_are_exhausted(spark):
    picks = farthest_first(
        make_points_df(spark, Points.of([[0.0], [3.0], [-0.0], [3.0]])), 10
    )
    assert_rows_equal(
        picks.select(*COLUMNS, "spacing"), [(0, 0, 2, None, 0, 0), (1, 1, 2, 3, 0, 0)]
    )


def test_seeded_traversal_is_deterministic_across_plans(spark):
    df = make_points_df(
        spark, make_lattice_points(300, seed=3, width=6), team=[0] * 300
    )
    global_picks = [
        collect_sorted_rows(farthest_first(df, 4, seed=seed)) for seed in (1, 2)
    ]
    assert global_picks[0] != global_picks[1]
    assert global_picks[0] == collect_sorted_rows(
        farthest_first(df.repartition(3), 4, "team", seed=1).drop("team")
    )


def test_partition_summaries_preserve_total_weight_without_shuffle(spark):
    points = make_lattice_points(900, seed=4, weighted=True)
    df = make_points_df(spark, points, weighted=True, team=points.ids % 2)
    summary = traversal.summarize_partitions(df, 5, "team")
    assert "Exchange" not in get_query_plan(summary)
    totals = [(team, points.weights[points.ids % 2 == team].sum()) for team in (0, 1)]
    assert_rows_equal(summary.groupBy("team").sum("weight"), totals)


def test_small_groups_are_shuffled_once(spark):
    df = make_points_df(spark, make_lattice_points(50, seed=5), team=np.arange(50) % 5)
    assert get_query_plan(farthest_first(df, 3, "team")).count("Exchange") == 1


def test_high_dimensional_points_are_traversed_in_smaller_batches(spark, monkeypatch):
    enforce_traversal_row_limit(monkeypatch, 25_000)
    df = spark.range(45_001, numPartitions=1).selectExpr(
        "id", "concat(array(double(id)), array_repeat(0D, 47)) AS coords"
    )
    expected = [(0, 0, 22_501, None, 22_500), (1, 45_000, 22_500, 45_000, 22_499)]
    assert_rows_equal(farthest_first(df, 2).select(*COLUMNS), expected)


def test_candidate_count_stays_bounded_for_large_partitions(
    spark, configure, monkeypatch
):
    configure(
        {MAX_TASK_VALUES: 1000, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
    enforce_traversal_row_limit(monkeypatch, 200)
    points = make_lattice_points(1500, seed=6, width=60, weighted=True)
    picks = farthest_first(make_points_df(spark, points, weighted=True).coalesce(1), 25)
    assert_rows_equal(picks.select(*COLUMNS), expected_picks(points, 25))


@pytest.mark.parametrize("n_rows", [1000, 4000])
def test_task_size_stays_bounded_as_key_count_grows(spark, configure, n_rows):
    configure({MAX_GROUPED_VALUES: 250 * 5})
    df = spark.range(n_rows).selectExpr(
        "id", "array(id, 0D) AS coords", "id div 10 AS team"
    )
    task_sizes = rows_per_task(farthest_first(df, 2, "team"))
    assert task_sizes.sum() == n_rows and task_sizes.max() <= 2 * 250


def test_skewed_key_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(traversal, "_QUICK_ROWS", 200)
    monkeypatch.setattr(traversal, "task_count", lambda df: 3)
    enforce_traversal_row_limit(monkeypatch, 1000)
    points = make_lattice_points(3000, seed=7, width=200)
    keys = np.array([0, 0, 0, 1, 2, 3] * 500)
    expected = [
        (key, *pick)
        for key in range(4)
        for pick in expected_picks(points[keys == key], 5)
    ]
    picks = farthest_first(make_points_df(spark, points, team=keys), 5, "team")
    assert_rows_equal(picks.select("team", *COLUMNS), expected)


def test_large_buckets_run_in_separate_tasks(spark, configure):
    configure({MAX_GROUPED_VALUES: 50 * 5})
    points = Points.of(make_lattice_points(1600, seed=8).coords)
    picks = weighted_coreset(make_points_df(spark, points), 4, 16)
    assert rows_per_task(picks).max() == 100
    buckets = points.ids % 16
    expected = [
        (n, *pick)
        for n in range(16)
        for pick in expected_picks(points[buckets == n], 4)
    ]
    assert_rows_equal(picks.select("bucket", *COLUMNS), expected)


@pytest.mark.parametrize("key", ["nullif(id % 5, 0)", "string(nullif(id % 5, 0))", "0"])
def test_range_partitioning_supports_null_string_and_constant_keys(
    spark, configure, key
):
    df = make_points_df(spark, make_lattice_points(300, seed=9)).selectExpr(
        "*", f"{key} AS team"
    )
    expected = collect_sorted_rows(farthest_first(df, 3, "team"))
    configure({MAX_GROUPED_VALUES: 100})
    assert_rows_equal(farthest_first(df, 3, "team"), expected)
