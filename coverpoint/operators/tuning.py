"""Parameter tuning. Fits are batched so that they share each pass over the points."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import is_finite
from coverpoint.kernels.arrays import distance, to_matrix
from coverpoint.operators.assignment import assign_to_centers, score_center_sets
from coverpoint.operators.centers import Centers
from coverpoint.operators.fit import as_centers, solve_coreset, weighted_coreset
from coverpoint.operators.groups import aggregate, top_n_per_group
from coverpoint.operators.points import (
    bucket_expr,
    checked_points,
    dimension,
    with_dimension,
)
from coverpoint.operators.selection import select_nth_largest
from coverpoint.operators.tasks import apply_per_group
from coverpoint.operators.tight import (
    CENTER_COLUMNS,
    solve_summary,
    summarize_for_share,
)
from coverpoint.operators.traversal import farthest_first
from coverpoint.parameters import FitParameters, require_integer
from coverpoint.runtime import checkpoint, create_small_df, task_count

_REQUEST_COLUMNS = ["k", "z", "n_buckets", "alpha"]
_OUTCOME_SCHEMA = "n_centers int, r_final double, n_guesses int, objective double"
# Parameter sets batched into one pass. Each adds up to one copy of the points to the shuffle.
_FITS_PER_PASS = 16
# Number of k values to evaluate before the search range is first doubled.
_INITIAL_TRIALS = 32


class TuningResult(NamedTuple):
    """Best value found. If not `conclusive`, a better one may lie beyond the search limit."""

    value: int
    conclusive: bool


def run_requests(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Fit and score the points for each row (`k`, `z`, `n_buckets`, `alpha`) of `requests`.

    Adds `n_centers`, `r_final`, `n_guesses` and `objective` for valid requests, and a `rejection`
    reason for those that were not run. Duplicate requests are run only once.
    """
    points = checked_points(points)
    n_points = points.count()
    rejection_expr = f"""CASE
        WHEN (k >= 1) IS NOT TRUE THEN 'k must be at least 1'
        WHEN (z >= 0) IS NOT TRUE THEN 'z must be at least 0'
        WHEN (n_buckets >= 1) IS NOT TRUE THEN 'n_buckets must be at least 1'
        WHEN (alpha >= 0 AND {is_finite('alpha')}) IS NOT TRUE
            THEN 'alpha must be a finite number of at least 0'
        WHEN {n_points} = 0 THEN 'there are no points to fit' END"""
    validated = requests.withColumn("rejection", F.expr(rejection_expr))
    valid_requests = (
        validated.where("rejection IS NULL").select(*_REQUEST_COLUMNS).distinct()
    )
    outcomes = create_small_df(
        points.sparkSession,
        [],
        f"k bigint, z bigint, n_buckets bigint, alpha double, {_OUTCOME_SCHEMA}",
    )
    for rows in batched(valid_requests.toLocalIterator(), _FITS_PER_PASS):
        fits = _fit_runs(points, [FitParameters(*row) for row in rows], n_points)
        outcomes = outcomes.unionByName(fits)
    return validated.join(outcomes, _REQUEST_COLUMNS, "left")


def _fit_runs(points: DataFrame, runs: list[FitParameters], n_points: int) -> DataFrame:
    """Fit and score `runs`. Runs with the same bucket count and picks per bucket share a coreset."""
    coreset_configs = sorted({(run.n_buckets, run.picks_per_bucket) for run in runs})
    configs_sql = ", ".join(
        f"({count}L AS n_buckets, {size}L AS size)" for count, size in coreset_configs
    )
    replicated = points.selectExpr("*", f"inline(array({configs_sql}))")
    replicated = replicated.withColumn("bucket", F.expr(bucket_expr("n_buckets")))
    keys = ["n_buckets", "size", "bucket"]
    n_rows = n_points * len(coreset_configs)
    coresets = checkpoint(farthest_first(replicated, "size", keys, n_rows=n_rows))

    def solve(run_idx: int, run: FitParameters) -> DataFrame:
        coreset = coresets.where(
            f"n_buckets = {run.n_buckets} AND size = {run.picks_per_bucket}"
        )
        return solve_coreset(coreset, run).selectExpr("*", f"{run_idx} AS run")

    fits = checkpoint(
        reduce(
            DataFrame.union, (solve(*indexed_run) for indexed_run in enumerate(runs))
        )
    )
    search_stats = aggregate(
        fits, ["run", "r_final", "n_guesses"], n_centers="int(count(1))"
    )
    scored = score_center_sets(points, as_centers(fits), "run")
    scores = select_nth_largest(
        scored, "dist", sorted({run.z for run in runs}), ["run"]
    )
    run_parameters = create_small_df(
        points.sparkSession,
        [
            (run_idx, run.k, run.z, run.n_buckets, run.alpha)
            for run_idx, run in enumerate(runs)
        ],
        "run int, k bigint, z bigint, n_buckets bigint, alpha double",
    )
    scores = scores.selectExpr("run", "z", "value AS objective")
    return (
        run_parameters.join(search_stats, "run").join(scores, ["run", "z"]).drop("run")
    )


def fit_random_starts(
    points: DataFrame, parameters: FitParameters, seeds: Sequence[int]
) -> DataFrame:
    """Fit once per `seed` and return the centers with each fit's `objective` and `is_best` flag."""
    points = checked_points(points)
    n_points = points.count()
    parameters = parameters.sized_for(n_points)
    replicated = points.withColumn("seed", F.explode(F.lit(sorted(set(seeds)))))
    size = parameters.picks_per_bucket
    n_buckets = parameters.n_buckets
    coresets = weighted_coreset(
        replicated, size, n_buckets, "seed", "seed", n_points * len(seeds)
    )
    fits = checkpoint(solve_coreset(coresets, parameters, "seed"))
    scored = score_center_sets(points, as_centers(fits), "seed")
    scores = select_nth_largest(scored, "dist", [parameters.z], ["seed"]).selectExpr(
        "seed",
        "value AS objective",
        "row_number() OVER (PARTITION BY budget_no ORDER BY value, seed) = 1 AS is_best",
    )
    return fits.join(scores, "seed")


def radius_by_center_count(points: DataFrame, max_k: int, z: int) -> DataFrame:
    """Compute `radius` and `objective` for the first `k` farthest-first picks, for each `k`.

    `id` identifies the k-th pick. The radius covers all rows; the objective excludes `z` outliers.
    """
    require_integer("z", z, 0)
    points = checked_points(points).select("id", "coords")
    picks = farthest_first(points, max_k).selectExpr(
        "pick_idx + 1 AS k", "id", "coords"
    )
    centers = Centers.of(
        picks.selectExpr("k AS center_id", "coords"), dimension(points)
    )
    if not centers.is_held:
        prefixes = centers.table.selectExpr(
            "*", f"explode(sequence(center_id, {max_k})) AS k"
        )
        scored = score_center_sets(points, prefixes, "k")
    else:
        scored = _top_distances_per_prefix(points, centers.coords, z + 1)
    farthest = top_n_per_group(scored, ["k"], "dist DESC", z + 1)
    radii = aggregate(farthest, ["k"], radius="max(dist)", objective="min(dist)")
    return picks.drop("coords").join(radii, "k")


def _top_distances_per_prefix(
    points: DataFrame, centers: np.ndarray, n: int
) -> DataFrame:
    """Return, per batch and `k`, the `n` largest distances to the nearest of the first k centers."""
    broadcast_centers = points.sparkSession.sparkContext.broadcast(centers)

    def compute_top_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = to_matrix(batch["coords"])
            min_dists = np.inf
            n_top = min(n, len(batch))
            for k, center in enumerate(broadcast_centers.value, start=1):
                min_dists = np.minimum(min_dists, distance(coords, center))
                top_dists = np.partition(min_dists, -n_top)[-n_top:]
                yield pa.record_batch(
                    {"k": np.full(n_top, k, dtype=np.int32), "dist": top_dists}
                )

    return points.select("coords").mapInArrow(
        compute_top_distances, "k int, dist double"
    )


def fit_k_range(
    points: DataFrame, max_k: int, outlier_fraction: Fraction, min_k: int = 1
) -> DataFrame:
    """Fit a weighted summary for each `k` in a range, ignoring `outlier_fraction` of the points.

    Returns one row per fit and center, with the fit's exact `radius` on all points and its `cost`,
    defined as k^1.5 times the radius. Splitting a connected cluster in two can at best halve the
    radius, so only centers that separate distant groups lower the cost.
    """
    require_integer("max_k", max_k, min_k)
    summary = summarize_for_share(points, max_k)
    trials = summary.selectExpr("*", f"explode(sequence({min_k}, {max_k})) AS k")

    def solve(group: pa.Table) -> dict:
        return solve_summary(group, group["k"][0].as_py(), outlier_fraction)

    fits = apply_per_group(trials, ["k"], solve, CENTER_COLUMNS, task_count(trials))
    fits = checkpoint(as_centers(with_dimension(fits, dimension(summary)), "id"))
    radii = select_nth_largest(
        score_center_sets(points, fits, "k"), "dist", [outlier_fraction], ["k"]
    )
    return fits.join(
        radii.selectExpr("k", "value AS radius", "pow(k, 1.5) * value AS cost"), "k"
    )


def choose_k(
    points: DataFrame, max_k: int, outlier_fraction: Fraction
) -> tuple[TuningResult, DataFrame]:
    """Return the lowest-cost `k` and the `fit_k_range` results it was chosen from.

    The search range doubles until it has an interior cost minimum or reaches `max_k`. Without such
    a minimum, the points form either one cluster or more than `max_k`, and the result is not
    conclusive.
    """
    require_integer("max_k", max_k, 1)
    range_fits, upper_k = [], 0
    while True:
        lower_k = upper_k + 1
        upper_k = min(max(_INITIAL_TRIALS, 2 * upper_k), max_k)
        range_fits.append(
            checkpoint(fit_k_range(points, upper_k, outlier_fraction, lower_k))
        )
        trials = reduce(DataFrame.union, range_fits)
        best = trials.orderBy("cost", "k").first()
        conclusive = not best or best.cost == 0 or 1 < best.k < upper_k
        if conclusive or upper_k == max_k:
            return TuningResult(best.k if best else 1, conclusive), trials


def choose_z(points: DataFrame, centers: DataFrame, max_z: int) -> TuningResult:
    """Choose the outlier budget at the knee of the objective, from 0, 1, 2, 4, ... up to `max_z`.

    The knee minimizes objective * sqrt(z + 1), so quadrupling the outliers must halve the radius
    to break even. A knee at the largest budget is not conclusive.
    """
    budgets = [0, *(2**power for power in range(max_z.bit_length()))]
    objectives = select_nth_largest(assign_to_centers(points, centers), "dist", budgets)
    knee = objectives.orderBy(F.expr("value * sqrt(z + 1)"), "z").first()
    return (
        TuningResult(knee.z, knee.value == 0 or knee.z < budgets[-1])
        if knee
        else TuningResult(0, True)
    )
