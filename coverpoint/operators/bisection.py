"""Join-based implementation of `find_min_radius_cover`, for coresets too large for a single task.

Both implementations try the same radii and break ties the same way, so they choose the same centers.
"""

from functools import reduce

from pyspark.sql import DataFrame

from coverpoint.functions.geometry import bounding_box, double, squared_dist
from coverpoint.kernels.cover import BISECTION_PRECISION, MAX_DISTANCE
from coverpoint.operators.assignment import assign_within_keys
from coverpoint.operators.greedy import solve_cover_problems
from coverpoint.operators.groups import Lookup, aggregate, top_n_per_group
from coverpoint.operators.points import dimension
from coverpoint.operators.selection import Budget, budget_weight, select_nth_largest
from coverpoint.runtime import checkpoint_and_measure, write_and_reread

_COVER_KEYS = ["problem", "step"]


def find_min_radius_cover_by_joins(
    coreset: DataFrame, keys: list[str], k: int, z: Budget
) -> DataFrame:
    """Return centers (keys, `center_idx`, `id`, `coords`) for the output of an unseeded `farthest_first`."""
    coreset = write_and_reread(coreset)
    max_distance = double(MAX_DISTANCE)
    # The traversal's `gap` values bound the search range. A single point has no gap, so any radius works.
    ranges_df = aggregate(
        coreset,
        keys,
        allowed=budget_weight(z, "sum(weight)"),
        low=f"least(min(gap), {max_distance}) / 4",
        high=f"least(max(gap), {max_distance}) * 2",
    )
    problem_lookup = Lookup(
        ranges_df.selectExpr("*", "monotonically_increasing_id() AS problem"), keys
    )
    points = write_and_reread(
        problem_lookup.onto(coreset).select("problem", "id", "coords", "weight")
    )
    covers_df = _bisect_radius(points, problem_lookup.table.drop(*keys), k)

    step_points_df = Lookup(
        covers_df.select(*_COVER_KEYS).distinct(), ["problem"]
    ).onto(points)
    assigned_df = assign_within_keys(step_points_df, covers_df, _COVER_KEYS, k)
    radius_lookup = Lookup(
        select_nth_largest(assigned_df, "dist", [z], _COVER_KEYS), _COVER_KEYS, width=8
    )
    recentered_df = write_and_reread(
        _recenter_clusters(radius_lookup.onto(assigned_df, condition="dist <= value"))
    )
    recentered_radii_df = select_nth_largest(
        assign_within_keys(step_points_df, recentered_df, _COVER_KEYS, k),
        "dist",
        [z],
        _COVER_KEYS,
    )

    def union_variants(original: DataFrame, recentered: DataFrame) -> DataFrame:
        flagged_df = recentered.selectExpr("*", "true AS is_moved")
        return original.selectExpr("*", "false AS is_moved").unionByName(flagged_df)

    best_cover_df = top_n_per_group(
        union_variants(radius_lookup.table, recentered_radii_df),
        ["problem"],
        "value, is_moved, step",
        1,
    )
    centers = (
        union_variants(covers_df, recentered_df)
        .join(best_cover_df, [*_COVER_KEYS, "is_moved"])
        .join(problem_lookup.table, "problem")
    )
    return centers.selectExpr(*keys, "int(center_id) AS center_idx", "id", "coords")


def _bisect_radius(points: DataFrame, ranges_df: DataFrame, k: int) -> DataFrame:
    """Bisect each problem's radius range and return the centers of the cover at every `step`."""
    covers, n_unconverged = [], 1
    while n_unconverged:
        midpoints_df = ranges_df.selectExpr(
            "*", "sqrt(low) * sqrt(high) AS radius", "2 * radius AS reach"
        )
        cover_df = write_and_reread(solve_cover_problems(points, midpoints_df, k))
        center_exprs = "bigint(center_idx) AS center_id", "id", "coords"
        covers.append(
            cover_df.selectExpr("problem", f"{len(covers)} AS step", *center_exprs)
        )
        uncovered_df = aggregate(
            cover_df, midpoints_df.columns, uncovered="min(uncovered_weight)"
        )
        narrowed_df = uncovered_df.selectExpr(
            "problem",
            "allowed",
            "IF(uncovered <= allowed, low, radius) AS low",
            "IF(uncovered <= allowed, radius, high) AS high",
        )
        unconverged_df = narrowed_df.where(
            f"high > low * {double(BISECTION_PRECISION)}"
        )
        ranges_df, stats = checkpoint_and_measure(unconverged_df, write_and_reread)
        n_unconverged = stats["n_rows"]
    return write_and_reread(reduce(DataFrame.union, covers))


def _recenter_clusters(inliers: DataFrame) -> DataFrame:
    """For each cluster of each cover, return the point nearest to its bounding box midpoint."""
    dim = dimension(inliers)
    cluster_keys = [*_COVER_KEYS, "center_id"]
    boxes_df = aggregate(inliers, cluster_keys, **bounding_box(dim))
    midpoints_df = boxes_df.selectExpr(
        *cluster_keys, "zip_with(lo, hi, (a, b) -> a / 2 + b / 2) AS middle"
    )
    nearest_expr = f"min(struct({squared_dist('coords', 'middle', dim)}, id, coords))"
    nearest_df = aggregate(
        Lookup(midpoints_df, cluster_keys, dim + 3).onto(inliers),
        cluster_keys,
        best=nearest_expr,
    )
    return nearest_df.select(*cluster_keys, "best.id", "best.coords")
