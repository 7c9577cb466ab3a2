"""What-if analysis for user-defined center sets."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from coverpoint.functions.geometry import bigint_array_sql, double
from coverpoint.operators.assignment import (
    assign_to_centers,
    distance_matrix,
    score_center_sets,
)
from coverpoint.operators.centers import Centers, validate_points_and_centers
from coverpoint.operators.greedy import ball_factors, greedy_cover
from coverpoint.operators.groups import aggregate
from coverpoint.operators.points import weight_expr
from coverpoint.operators.scoring import uncovered
from coverpoint.operators.selection import Budget, select_nth_largest
from coverpoint.parameters import require_integer
from coverpoint.runtime import create_small_df


class _SwapStep(NamedTuple):
    step_no: int
    removed_id: int | None
    added_id: int | None
    objective: float


def compare_center_sets(
    points: DataFrame, centers: DataFrame, set_col: str, z: Budget
) -> DataFrame:
    """Return each center set's `objective` on the same points and its 1-based `set_rank`."""
    objectives = select_nth_largest(
        score_center_sets(points, centers, set_col), "dist", [z], [set_col]
    )
    rank_sql = "rank() OVER (PARTITION BY budget_no ORDER BY value)"
    return objectives.selectExpr(
        set_col, "value AS objective", f"{rank_sql} AS set_rank"
    )


def assignment_changes(
    points: DataFrame, old: DataFrame | Centers, new: DataFrame | Centers
) -> DataFrame:
    """Count the points per old and new center pair, and how many end up closer or farther."""
    old_assignments = assign_to_centers(points, old).selectExpr(
        "coords", "center_id AS old_center_id", "squared_dist AS old_squared_dist"
    )
    transitions = aggregate(
        assign_to_centers(old_assignments, new),
        ["old_center_id", "center_id AS new_center_id"],
        n_points="count(1)",
        n_closer="count_if(squared_dist < old_squared_dist)",
        n_farther="count_if(squared_dist > old_squared_dist)",
        compared="count(squared_dist < old_squared_dist)",
    )
    return transitions.where("compared > 0").drop("compared")


def removal_impact(
    points: DataFrame, centers: DataFrame | Centers, z: Budget
) -> DataFrame:
    """Return the reassigned weight `n_moved` and `objective_without` for removing each center."""
    points, centers = validate_points_and_centers(points, centers)
    assignments = _with_second_nearest(points, centers)
    baseline = select_nth_largest(assignments, "nearest", [z]).first()
    moved_weights = aggregate(
        assignments, ["owner AS removed_id"], n_moved="sum(weight)"
    )
    impact = centers.table.selectExpr("center_id AS removed_id").join(
        moved_weights, "removed_id", "left"
    )
    distances = _leave_one_out_distances(
        assignments, centers, baseline.value if baseline else 0.0
    )
    objectives = select_nth_largest(
        distances, "dist", [_selected_rank(baseline)], ["removed_id"]
    )
    return impact.join(objectives, "removed_id", "left").selectExpr(
        "removed_id AS center_id",
        "coalesce(n_moved, 0) AS n_moved",
        "value AS objective_without",
    )


def improve_by_swaps(
    points: DataFrame,
    centers: DataFrame,
    candidates: DataFrame,
    z: Budget,
    max_steps: int,
) -> DataFrame:
    """Run a local search that applies the best swap of one center for one candidate at each step.

    Stops after `max_steps` or when no swap lowers the objective. Returns `step_no`,
    `removed_id`, `added_id` and the resulting `objective`; step 0 is the initial center set.
    """
    require_integer("max_steps", max_steps, 0)
    points, current = validate_points_and_centers(points, centers)
    candidate_set = Centers.of(candidates, current.dim)
    baseline, lower_bound = _objective_and_lower_bound(
        points, current, candidate_set, z
    )
    steps = [_SwapStep(0, None, None, baseline.value)] if baseline else []
    while 0 < len(steps) <= max_steps and steps[-1].objective > lower_bound.value:
        best = _find_best_swap(
            points, current, candidate_set, _selected_rank(baseline), lower_bound.value
        )
        if best.value >= steps[-1].objective:
            break
        steps.append(_SwapStep(len(steps), best.removed_id, best.added_id, best.value))
        remaining_centers = current.table.where(f"center_id != {best.removed_id}")
        added_center = candidate_set.table.where(f"center_id = {best.added_id}")
        current = Centers.of(remaining_centers.union(added_center), current.dim)
    schema = "step_no int, removed_id bigint, added_id bigint, objective double"
    return create_small_df(points.sparkSession, steps, schema)


def _objective_and_lower_bound(
    points: DataFrame, current: Centers, candidates: Centers, z: Budget
) -> list[Row | None]:
    """Return the current objective and a lower bound for swaps, found by adding all candidates."""
    assignments = assign_to_centers(points, current).selectExpr(
        "coords", f"{weight_expr(points)} AS weight", "dist AS nearest"
    )
    distances = assign_to_centers(assignments, candidates).selectExpr(
        "weight", "posexplode(array(nearest, least(nearest, dist))) AS (variant, dist)"
    )
    return sorted(
        select_nth_largest(distances, "dist", [z], ["variant"]).collect()
    ) or [None, None]


def _find_best_swap(
    points: DataFrame,
    current: Centers,
    candidates: Centers,
    rank: int,
    lower_bound: float,
) -> Row:
    """Score all swaps in shared passes and return the best. Re-adding a center never helps."""
    affected = _with_second_nearest(points, current).where(
        f"(runner_up < {double(lower_bound)}) IS NOT TRUE"
    )
    candidate_pairs = distance_matrix(affected, candidates).selectExpr(
        "coords",
        "weight",
        "owner",
        "center_id AS added_id",
        "least(nearest, dist) AS nearest",
        "least(runner_up, dist) AS runner_up",
    )
    swap_keys = ["removed_id", "added_id"]
    distances = _leave_one_out_distances(candidate_pairs, current, lower_bound)
    objectives = select_nth_largest(
        distances, "dist", [rank], swap_keys, lowest_only=True
    )
    return objectives.orderBy("value", *swap_keys).first()


def extend_center_set(
    points: DataFrame,
    centers: DataFrame | Centers,
    k: int,
    r: float,
    alpha: float = 0.0,
) -> DataFrame:
    """Continue a `greedy_cover` from existing centers with up to `k` new ones."""
    return greedy_cover(
        uncovered(points, centers, ball_factors(alpha)[1] * r), k, r, alpha
    )


def _selected_rank(selected: Row | None) -> int:
    """Return the 0-based rank of the value selected by `select_nth_largest`."""
    return min(selected.z, selected.total - 1) if selected else 0


def _with_second_nearest(points: DataFrame, centers: Centers) -> DataFrame:
    """Return each point's center (`owner`) and its `nearest` and `runner_up` center distances."""
    nearest = assign_to_centers(points, centers).selectExpr(
        "coords",
        f"{weight_expr(points)} AS weight",
        "center_id AS owner",
        "dist AS nearest",
    )
    second_nearest = assign_to_centers(nearest, centers, exclude="owner")
    return second_nearest.selectExpr(*nearest.columns, "dist AS runner_up")


def _leave_one_out_distances(
    assignments: DataFrame, centers: Centers, lower_bound: float
) -> DataFrame:
    """Return the `dist` to the nearest remaining center for each row and `removed_id`.

    Distances below `lower_bound` cannot affect the objective and are omitted. Most rows therefore
    produce at most one output row, for the removal of their assigned center.
    """
    is_far = f"nearest >= {double(lower_bound)}"
    relevant = assignments.where(
        f"greatest(nearest, runner_up) >= {double(lower_bound)}"
    )
    if centers.is_inlined:
        removed_ids_sql = f"IF({is_far}, {bigint_array_sql(centers.ids)}, array(owner))"
        removals = relevant.selectExpr("*", f"explode({removed_ids_sql}) AS gone")
    else:
        far_removals = distance_matrix(relevant.where(is_far), centers).drop(
            "squared_dist", "dist"
        )
        removals = (
            relevant.where(f"NOT {is_far}")
            .selectExpr("*", "owner AS gone")
            .union(far_removals)
        )
    return removals.selectExpr(
        "*", "gone AS removed_id", "IF(gone = owner, runner_up, nearest) AS dist"
    )
