"""Coreset-based k-center with outliers (Ceccarello, Pietracaprina and Pucci, 2019).

The coreset phase partitions the points into buckets and summarizes each with k + z + 1 weighted
points. The solving phase runs the weighted radius search on the union of these coresets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.operators.assignment import assign_to_centers, assign_within_keys
from coverpoint.operators.groups import (
    GLOBAL_GROUP_KEY,
    aggregate,
    with_global_group_key,
    group_sizes,
    join_on,
)
from coverpoint.operators.points import bucket_expr, checked_points
from coverpoint.operators.scoring import objective
from coverpoint.operators.solver import (
    accepted_centers,
    radius_search,
    max_rows_per_task,
)
from coverpoint.operators.traversal import farthest_first
from coverpoint.parameters import (
    FitParameters,
    Keys,
    balanced_bucket_count,
    parse_key_columns,
    require_integer,
)
from coverpoint.runtime import checkpoint, checkpoint_and_measure


def weighted_coreset(
    points: DataFrame,
    size: int,
    n_buckets: int | None = None,
    by: Keys = (),
    seed: int | str | None = None,
    n_points: int | None = None,
) -> DataFrame:
    """Partition each key's points into buckets and summarize each `bucket` with `farthest_first`.

    If `n_buckets` is omitted, each key's bucket count is derived from its row count. Pass
    `n_points` to avoid counting the points.
    """
    keys = parse_key_columns(by)
    require_integer("size", size, 1)
    if n_buckets is not None:
        require_integer("n_buckets", n_buckets, 1)
    elif keys:
        size_lookup = group_sizes(points, keys)
        points = size_lookup.onto(points)
        n_points = size_lookup.stats["total"]
        n_buckets = f"ceil(sqrt(group_size / {size}))"
    else:
        n_points = points.count() if n_points is None else n_points
        n_buckets = balanced_bucket_count(n_points, size)
    bucketed_df = points.withColumn("bucket", F.expr(bucket_expr(n_buckets, seed)))
    return farthest_first(bucketed_df, size, [*keys, "bucket"], seed, n_points)


def merge_coresets(coresets: DataFrame, size: int, by: Keys = ()) -> DataFrame:
    """Reduce a union of weighted coresets to `size` points per key, preserving the total weight."""
    combined_df, stats = checkpoint_and_measure(with_global_group_key(coresets))
    merged_df = farthest_first(
        combined_df,
        size,
        parse_key_columns(by) or GLOBAL_GROUP_KEY,
        n_rows=stats["n_rows"],
    )
    return merged_df.drop(GLOBAL_GROUP_KEY)


def build_coreset(
    points: DataFrame,
    parameters: FitParameters,
    by: Keys = (),
    n_points: int | None = None,
) -> DataFrame:
    """Run the coreset phase of a fit."""
    size = parameters.picks_per_bucket
    n_buckets = parameters.n_buckets
    seed = parameters.seed
    return weighted_coreset(points, size, n_buckets, by, seed, n_points)


def search_coreset(
    coreset: DataFrame,
    parameters: FitParameters,
    by: Keys = (),
    every_guess: bool = False,
) -> DataFrame:
    """Run the solving phase: `radius_search` over the coreset, ordered by `bucket` and `pick_idx`.

    The initial radius is half the minimum distance between the first bucket's coreset points (the
    `gap` of its last point), or 0 if that bucket has fewer than k + z + 1 distinct positions.
    """
    coreset_size = (
        parameters.n_buckets and parameters.n_buckets * parameters.picks_per_bucket
    )
    if coreset_size is None or coreset_size > max_rows_per_task(coreset):
        coreset, stats = checkpoint_and_measure(coreset)
        coreset_size = stats["n_rows"]
    return radius_search(
        coreset,
        parameters.k,
        parameters.z,
        parameters.alpha,
        by,
        order="shiftleft(bigint(bucket), 31) + pick_idx",
        first_radius="spacing / 2",
        every_guess=every_guess,
        n_rows=coreset_size,
    )


def k_center_outliers(
    points: DataFrame,
    k: int,
    z: int,
    n_buckets: int | None = None,
    alpha: float = 2.0,
    by: Keys = (),
    seed: int | None = None,
) -> DataFrame:
    """Choose up to `k` of the points as centers, ignoring `z` outliers; per key if `by` is given.

    See `FitParameters` for the arguments and `weighted_k_center` for the output columns.
    """
    return fit_centers(points, FitParameters(k, z, n_buckets, alpha, seed), by)


def fit_centers(
    points: DataFrame,
    parameters: FitParameters,
    by: Keys = (),
    n_points: int | None = None,
) -> DataFrame:
    """Like `k_center_outliers`, but takes `FitParameters`. Pass `n_points` to avoid a count."""
    if not by and parameters.n_buckets is None:
        n_points = points.count() if n_points is None else n_points
        parameters = parameters.sized_for(n_points)
    return solve_coreset(
        build_coreset(points, parameters, by, n_points), parameters, by
    )


def solve_coreset(
    coreset: DataFrame, parameters: FitParameters, by: Keys = ()
) -> DataFrame:
    """Run the solving phase and return the accepted centers."""
    return accepted_centers(search_coreset(coreset, parameters, by), by)


def radius_search_trace(points: DataFrame, parameters: FitParameters) -> DataFrame:
    """Return the radius `r`, `n_centers` and `uncovered_weight` for each `guess_no` of a fit."""
    steps_df = search_coreset(
        build_coreset(points, parameters), parameters, every_guess=True
    )
    return aggregate(
        steps_df,
        ["guess_no", "r"],
        n_centers="int(count(1))",
        uncovered_weight="min(uncovered_weight)",
    )


def as_centers(fit_df: DataFrame, center_id: str = "center_idx") -> DataFrame:
    """Convert a fit result to a center table, using `center_idx` or the point `id` as `center_id`."""
    return fit_df.withColumn("center_id", F.expr(f"bigint({center_id})"))


def score_fits(
    points: DataFrame, fits_df: DataFrame, k: int, z: int, by: Keys
) -> DataFrame:
    """Return `n_points`, `n_centers`, `r_final`, `n_guesses` and `objective` for each key's fit."""
    keys = parse_key_columns(by)
    fits_df = checkpoint(fits_df)
    assigned_df = assign_within_keys(points, as_centers(fits_df), keys, k)
    scores_df = objective(assigned_df, z, keys, points=points)
    search_stats_df = aggregate(
        fits_df, [*keys, "r_final", "n_guesses"], n_centers="int(count(1))"
    )
    columns = "n_points", "n_centers", "r_final", "n_guesses", "objective"
    return join_on(scores_df, search_stats_df, keys).select(*keys, *columns)


def fit_report(
    points: DataFrame,
    k: int,
    z: int,
    n_buckets: int | None = None,
    alpha: float = 2.0,
    seed: int | None = None,
) -> DataFrame:
    """Fit centers, score them on all points and return one summary row, or none for empty input."""
    parameters = FitParameters(k, z, n_buckets, alpha, seed)
    points = checked_points(points)
    n_points = points.count()
    parameters = parameters.sized_for(n_points)
    fit_df = checkpoint(fit_centers(points, parameters, n_points=n_points))
    return describe_fit(points, fit_df, parameters)


def describe_fit(
    points: DataFrame, fit_df: DataFrame, parameters: FitParameters
) -> DataFrame:
    """Return the `fit_report` row for materialized centers fitted with a known bucket count.

    The columns are `n_points`, `k`, `z`, `n_buckets`, `n_centers`, the initial and final radii
    `r_init` and `r_final`, `n_guesses`, and the `objective` over all points.
    """
    score_df = objective(
        assign_to_centers(points, as_centers(fit_df)), parameters.z, points=points
    )
    report_df = aggregate(
        score_df.unionByName(fit_df, allowMissingColumns=True),
        [],
        n_points="max(n_points)",
        k=f"int({parameters.k})",
        z=f"int({parameters.z})",
        n_buckets=f"int({parameters.n_buckets})",
        n_centers="int(count(center_idx))",
        **{
            name: f"max({name})"
            for name in ("r_init", "r_final", "n_guesses", "objective")
        },
    )
    return report_df.where("n_centers > 0")
