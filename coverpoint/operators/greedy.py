"""Greedy ball cover implemented with Spark joins, for inputs too large for a single task.

Covering points can only decrease a ball's weight. A point whose ball weight is the maximum in its
neighborhood is therefore selected with exactly that weight, regardless of selections elsewhere,
and centers are selected in descending weight order. Each iteration finds the maximum-weight ball
(the peak) of every grid cell and accepts all such local maxima at once, so a cover takes only a
few iterations regardless of the number of centers. Any number of independent problems can be
solved together, each with its own radius.
"""

from bisect import insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverpoint.functions.geometry import bounding_box, min_box_distance, dist
from coverpoint.kernels.arrays import (
    distance,
    min_squared_dist_to_box,
    max_squared_dist_to_box,
    to_matrix,
)
from coverpoint.operators.grid import BOX, POINT
from coverpoint.operators.groups import Lookup, aggregate, top_n_per_group
from coverpoint.operators.neighbors import compute_position_ball_weights
from coverpoint.operators.points import checked_points, dimension, distinct_positions
from coverpoint.operators.tasks import apply_per_cogroup
from coverpoint.operators.tiles import grid_cell_sql
from coverpoint.parameters import require_integer, require_nonnegative
from coverpoint.runtime import persisted, create_small_df, write_and_reread

# State per problem: the `centers` selected so far, a `running` flag, and `focus`. If only a few
# cells can still change the result, `focus` holds their bounding boxes to limit the next iteration.
_CENTERS_TYPE = "array<struct<id: bigint, coords: array<double>, ball_weight: bigint>>"
_BOXES_TYPE = "array<struct<lo: array<double>, hi: array<double>>>"
_INITIAL_STATE_EXPRS = (
    f"CAST(array() AS {_CENTERS_TYPE}) AS centers",
    "true AS running",
    f"CAST(NULL AS {_BOXES_TYPE}) AS focus",
)

# Limits on the cells per problem and iteration. Lower-weight cells are deferred to a later one.
_MIN_CELLS = 500
_MOST_CELLS = 20_000
_FOCUS_CELLS = 64
# Pads a triangle inequality bound to absorb floating-point error.
_TOLERANCE_FACTOR = 1.000001


def ball_factors(alpha: float) -> tuple[float, float]:
    """Return the multipliers of r for a center's open ranking ball and closed coverage ball."""
    return 1 + 2 * alpha, 3 + 4 * alpha


def greedy_cover(points: DataFrame, k: int, r: float, alpha: float = 0.0) -> DataFrame:
    """Select up to `k` centers, each the uncovered point with the most uncovered weight nearby.

    Stops early once all weight is covered. Returns `center_idx`, `id`, `coords`, the `ball_weight`
    at selection time, the `covered_weight` the center adds and the remaining `uncovered_weight`.
    """
    require_integer("k", k, 1)
    require_nonnegative("r", r)
    require_nonnegative("alpha", alpha)
    positions = distinct_positions(checked_points(points)).selectExpr(
        "*", "0L AS problem"
    )
    problem = create_small_df(
        points.sparkSession,
        [(0, *(float(factor * r) for factor in ball_factors(alpha)))],
        "problem bigint, radius double, reach double",
    )
    return solve_cover_problems(write_and_reread(positions), problem, k).drop(
        *problem.columns
    )


def solve_cover_problems(
    positions: DataFrame, problems: DataFrame, k: int, on: str = "problem"
) -> DataFrame:
    """Run `greedy_cover` for each row of `problems`, which has `problem`, `radius` and `reach`.

    `positions` holds distinct weighted positions and is scanned in every iteration. It is joined
    to `problems` on the column `on`, so several problems can share the same positions.
    """
    dim = dimension(positions)
    shortlist = min(max(_MIN_CELLS, 20 * k), _MOST_CELLS)
    advance_state = partial(_advance_cover_state, k=k, shortlist=shortlist)

    def materialize_state(state_df: DataFrame) -> Lookup:
        width = (k + 2 * _FOCUS_CELLS) * (dim + 2)
        stats = {
            "running": "count_if(running)",
            "started": "count_if(size(centers) > 0)",
        }
        return Lookup(state_df, [on], width, write_and_reread, **stats)

    state = materialize_state(problems.selectExpr("*", *_INITIAL_STATE_EXPRS))
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in state.table.drop("problem").dtypes
    )
    while state.stats["running"]:
        with persisted(_filter_candidate_positions(positions, state)) as candidates:
            peaks = _find_cell_peaks(candidates)
            peaks = top_n_per_group(
                peaks, ["problem"], "ball_weight DESC, id", shortlist
            )
            state = materialize_state(
                apply_per_cogroup(
                    state.table, peaks, ["problem"], advance_state, schema
                )
            )
    return _with_covered_weights(positions, state, problems.columns)


def _filter_candidate_positions(positions: DataFrame, state: Lookup) -> DataFrame:
    """Return the uncovered positions of running problems that the next iteration must evaluate."""
    dim = dimension(positions)
    state_cols = ["problem", "radius", "reach", "focus IS NOT NULL AS is_focused"]
    candidates = state.onto(positions, where="running", columns=state_cols)
    state = state.keyed_by(["problem"])
    if state.stats["started"]:
        in_focus = f"NOT is_focused OR {min_box_distance(POINT, BOX, dim)} <= radius"
        candidates = state.onto(
            candidates, "left_semi", columns=["inline_outer(focus)"], condition=in_focus
        )
        center_cols = ["explode(centers.coords) AS center"]
        is_covered = f"{dist('coords', 'center', dim)} <= reach"
        candidates = state.onto(
            candidates, "left_anti", columns=center_cols, condition=is_covered
        )
    return candidates.select("problem", "radius", "id", "coords", "weight")


def _find_cell_peaks(candidates: DataFrame) -> DataFrame:
    """Return each cell's point with the highest ball weight and the bounding box of its points."""
    dim = dimension(candidates)
    scored = compute_position_ball_weights(
        candidates, "radius", ["problem"], peaks_only=True
    )
    unscored = candidates.selectExpr(
        "problem", "radius", "id", "coords", "-1L AS ball_weight"
    )
    cells = aggregate(
        scored.unionByName(unscored),
        ["problem", *grid_cell_sql("radius", dim)],
        peak="min(struct(-ball_weight, id, coords, ball_weight))",
        **bounding_box(dim),
    )
    return cells.selectExpr(
        "problem", "peak.id", "peak.coords", "peak.ball_weight", "lo", "hi"
    )


def _advance_cover_state(
    state: pa.Table, peaks: pa.Table, k: int, shortlist: int
) -> dict:
    """Accept, in rank order, the cell peaks that no higher-weight selection can affect.

    A cell stays unresolved unless an accepted peak covers it entirely. It may still produce a
    center with a higher weight than later peaks, so peaks near it are deferred as well.
    """
    problem = state.to_pylist()[0]
    conflict_radius = (problem["radius"] + problem["reach"]) * _TOLERANCE_FACTOR
    peaks = peaks.sort_by("rank")
    coords, lo, hi = (to_matrix(peaks[name]) for name in ("coords", "lo", "hi"))
    is_covered, is_deferred = np.zeros((2, peaks.num_rows), dtype=bool)
    centers = problem["centers"]
    unresolved_cells = []
    is_scan_complete = peaks.num_rows < shortlist

    for i, peak in enumerate(peaks.select(["id", "coords", "ball_weight"]).to_pylist()):
        # At radius 0 every open ball is empty, so a zero weight does not imply full coverage.
        is_exhausted = peak["ball_weight"] == 0 < problem["radius"]
        if is_exhausted or (
            len(centers) >= k
            and _center_sort_key(peak) > _center_sort_key(centers[k - 1])
        ):
            is_scan_complete = True
            break
        if not is_covered[i] and not is_deferred[i]:
            insort(centers, peak, key=_center_sort_key)
            is_covered |= (
                np.sqrt(max_squared_dist_to_box(coords[i], lo, hi)) <= problem["reach"]
            )
            is_deferred |= distance(coords, coords[i]) <= conflict_radius
        if not is_covered[i]:
            unresolved_cells.append({"lo": lo[i].tolist(), "hi": hi[i].tolist()})
            is_deferred |= (
                np.sqrt(min_squared_dist_to_box(coords, lo[i], hi[i]))
                <= conflict_radius
            )

    can_focus = is_scan_complete and len(unresolved_cells) <= _FOCUS_CELLS
    problem |= {
        "centers": centers[:k],
        "running": bool(unresolved_cells) or not is_scan_complete,
        "focus": unresolved_cells if can_focus else None,
    }
    return {name: [value] for name, value in problem.items()}


def _center_sort_key(center: dict) -> tuple[int, int]:
    return -center["ball_weight"], center["id"]


def _with_covered_weights(
    positions: DataFrame, state: Lookup, columns: list[str]
) -> DataFrame:
    """Return one row per center with its newly covered weight and the weight still uncovered."""
    dim = dimension(positions)
    if "problem" not in positions.columns:
        positions = state.onto(positions, columns=["problem"])
        state = state.keyed_by(["problem"])
    matches = state.onto(
        positions,
        "left",
        columns=["reach", "posexplode(centers.coords) AS (center_idx, center)"],
        condition=f"{dist('coords', 'center', dim)} <= reach",
    )
    first_matches = state.onto(
        matches,
        "left_anti",
        columns=["posexplode(centers.coords) AS (rival_idx, rival)"],
        condition=f"rival_idx < center_idx AND {dist('coords', 'rival', dim)} <= reach",
    )
    coverage = aggregate(
        first_matches, ["problem", "center_idx"], covered_weight="sum(weight)"
    )
    remaining_weight = (
        "sum(covered_weight) OVER (PARTITION BY problem ORDER BY -center_idx)"
    )
    coverage = coverage.selectExpr(
        "*", f"{remaining_weight} - covered_weight AS uncovered_weight"
    )
    centers = state.table.selectExpr(
        *columns, "posexplode(centers) AS (center_idx, center)"
    )
    steps = centers.join(coverage, ["problem", "center_idx"])
    return steps.where("covered_weight + uncovered_weight > 0").selectExpr(
        *columns, "center_idx", "center.*", "covered_weight", "uncovered_weight"
    )
