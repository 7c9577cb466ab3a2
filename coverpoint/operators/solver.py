"""Weighted k-center with outliers.

Doubles the radius until a greedy cover leaves at most z weight uncovered.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import double
from coverpoint.kernels.arrays import (
    argsort_by_id,
    smallest_positive_distance,
    matrix_to_list_array,
    to_matrix,
)
from coverpoint.kernels.cover import iter_heaviest_balls
from coverpoint.kernels.traversal import traverse
from coverpoint.operators.greedy import ball_factors, solve_cover_problems
from coverpoint.operators.groups import (
    GLOBAL_GROUP_KEY,
    Lookup,
    aggregate,
    with_global_group_key,
    group_sizes,
    num_partitions_for_groups,
    top_n_per_group,
)
from coverpoint.operators.neighbors import closest_distinct_pair
from coverpoint.operators.points import (
    checked_points,
    dimension,
    distinct_positions,
    weight_expr,
    with_dimension,
)
from coverpoint.operators.tasks import Kernel, apply_per_group
from coverpoint.operators.traversal import farthest_first, summarize_partitions
from coverpoint.parameters import (
    Keys,
    parse_key_columns,
    require_integer,
    require_nonnegative,
)
from coverpoint.runtime import (
    MAX_SOLVER_WORK,
    checkpoint_and_measure,
    task_count,
    write_and_reread,
)

_STEP_SCHEMA = (
    "guess_no int, r double, r_init double, accepted boolean, center_idx int, id bigint, "
    "coords array<double>, covered_weight bigint, uncovered_weight bigint"
)
_STEP_COLUMNS = [column.split()[0] for column in _STEP_SCHEMA.split(", ")]
# Number of radii that a distributed search evaluates in parallel.
_GUESSES_PER_WAVE = 3
# Above this many witness points, proving a guess infeasible would cost more than evaluating it.
_MAX_PROOF_SIZE = 4096


def initial_radius(points: DataFrame, n: int, by: Keys = ()) -> DataFrame:
    """Compute `r_init`, half the smallest distance among the `n_used` (at most `n`) lowest-id points.

    With n = k + z + 1, two of them must share a cluster, so this is a lower bound on the optimum.
    """
    require_integer("n", n, 1)
    keys = parse_key_columns(by)
    points = checked_points(points).select(*keys, "id", "coords")
    first_points = with_global_group_key(top_n_per_group(points, keys, "id", n))
    picks = farthest_first(first_points, n, keys or GLOBAL_GROUP_KEY, n_rows=n)
    # The last gap of a full traversal is the smallest distance. A weight above 1 means a duplicate.
    radius_sql = "coalesce(IF(max(weight) > 1, 0, min(gap) / 2), 0)"
    return aggregate(
        picks, keys, n_used="int(coalesce(sum(weight), 0))", r_init=radius_sql
    )


def weighted_k_center(
    points: DataFrame, k: int, z: int, alpha: float = 0.0, by: Keys = ()
) -> DataFrame:
    """Choose up to `k` centers per key that leave at most `z` weight uncovered.

    Returns the keys, `center_idx`, `id`, `coords`, `covered_weight`, the first and last radius
    tried as `r_init` and `r_final`, and `n_guesses`. Keys with zero total weight produce no rows.
    """
    return accepted_centers(radius_search(points, k, z, alpha, by), by)


def accepted_centers(steps: DataFrame, by: Keys = ()) -> DataFrame:
    """Select the centers of the accepted guess from the output of `radius_search`."""
    center_columns = "center_idx", "id", "coords", "covered_weight"
    search_columns = "r_init", "r AS r_final", "guess_no AS n_guesses"
    return steps.where("accepted").selectExpr(
        *parse_key_columns(by), *center_columns, *search_columns
    )


def radius_search(
    points: DataFrame,
    k: int,
    z: int,
    alpha: float = 0.0,
    by: Keys = (),
    *,
    order: str = "id",
    first_radius: str | None = None,
    every_guess: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per key, guess and center, up to and including the `accepted` guess.

    `order` is a SQL expression for the integer sort key. `first_radius` is a SQL expression whose
    value in a key's first row overrides `initial_radius`. Provably infeasible guesses may be
    skipped unless `every_guess` is set.

    A key within `max_rows_per_task` is solved in a single task. Larger keys, and tables without
    keys, are solved with joins, unless `n_rows` is an upper bound on their size within that limit.
    """
    require_integer("k", k, 1)
    require_integer("z", z, 0)
    require_nonnegative("alpha", alpha)
    points = checked_points(points)
    dim = dimension(points)
    keys = parse_key_columns(by) or [GLOBAL_GROUP_KEY]
    rows = with_global_group_key(points).selectExpr(
        *keys,
        f"bigint({order}) AS pos",
        "bigint(id) AS id",
        "coords",
        f"{weight_expr(points)} AS weight",
        *([f"{first_radius} AS r_init"] if first_radius else []),
    )
    kernel = partial(_search_in_task, k=k, z=z, alpha=alpha)
    join_solver = partial(
        _search_by_joins, keys=keys, k=k, z=z, alpha=alpha, every_guess=every_guess
    )
    if n_rows is not None and n_rows <= max_rows_per_task(rows):
        steps = apply_per_group(
            rows, keys, kernel, _STEP_SCHEMA, task_count(rows) if by else None
        )
    else:
        steps = (
            _dispatch_by_group_size(rows, keys, kernel, join_solver)
            if by
            else join_solver(rows)
        )
    return with_dimension(steps.drop(GLOBAL_GROUP_KEY), dim)


def _dispatch_by_group_size(
    rows: DataFrame,
    keys: list[str],
    kernel: Kernel,
    join_solver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route groups that fit in one task to `kernel`, and larger groups to `join_solver`."""
    sizes = group_sizes(rows, keys)
    max_rows = max_rows_per_task(rows)
    n_tasks = num_partitions_for_groups(sizes, dimension(rows) + 3)
    if sizes.stats["largest"] <= max_rows:
        return apply_per_group(rows, keys, kernel, _STEP_SCHEMA, n_tasks, evenly=True)
    large_keys = sizes.only(f"group_size > {max_rows}")
    small_group_steps = apply_per_group(
        large_keys.onto(rows, "left_anti"),
        keys,
        kernel,
        _STEP_SCHEMA,
        n_tasks,
        evenly=True,
    )
    return small_group_steps.unionByName(
        join_solver(large_keys.onto(rows, "left_semi"))
    )


def max_rows_per_task(points: DataFrame) -> int:
    """Return the maximum row count of a problem that may be solved in a single task."""
    return math.isqrt(MAX_SOLVER_WORK.of(points) // dimension(points))


def _search_in_task(group: pa.Table, k: int, z: int, alpha: float) -> dict:
    group = group.take(
        argsort_by_id(group["pos"].to_numpy(), to_matrix(group["coords"]))
    )
    coords = to_matrix(group["coords"])
    weights = group["weight"].to_numpy()
    if not weights.any():
        return {}
    if "r_init" in group.column_names:
        r_init = group["r_init"][0].as_py()
    else:
        first_coords = coords[: k + z + 1]
        gaps = traverse(first_coords, len(first_coords)).gaps
        r_init = gaps[-1] / 2 if len(gaps) == len(first_coords) > 1 else 0.0

    steps, r = [], r_init
    for guess_no in count(1):
        ranking_radius, covering_radius = (factor * r for factor in ball_factors(alpha))
        balls = list(
            islice(
                iter_heaviest_balls(coords, weights, ranking_radius, covering_radius), k
            )
        )
        steps += [
            (guess_no, r, center_idx, *ball) for center_idx, ball in enumerate(balls)
        ]
        if balls[-1].uncovered_weight <= z:
            break
        r = 2 * r or smallest_positive_distance(coords) / 2

    guesses, radii, center_idx, row_indices, _, covered, uncovered = map(
        np.array, zip(*steps)
    )
    return {
        "guess_no": guesses,
        "r": radii,
        "r_init": np.full(len(steps), r_init),
        "accepted": guesses == guess_no,
        "center_idx": center_idx,
        "id": group["id"].to_numpy()[row_indices],
        "coords": matrix_to_list_array(coords[row_indices]),
        "covered_weight": covered,
        "uncovered_weight": uncovered,
    }


def _search_by_joins(
    rows: DataFrame, keys: list[str], k: int, z: int, alpha: float, every_guess: bool
) -> DataFrame:
    """Search all keys at once. Each wave evaluates a few radii per key as independent problems."""
    search_id_sql = (
        f"xxhash64({', '.join(f'{key}, {key} IS NULL' for key in keys)}) AS search"
    )
    keyed_rows = rows.selectExpr(
        "* EXCEPT (id, pos)", search_id_sql, "pos AS id", "id AS point_id"
    )
    positions = distinct_positions(
        keyed_rows, [*keys, "search"], point_id="min_by(point_id, id)"
    )
    positions = write_and_reread(positions)

    if "r_init" in rows.columns:
        pending = aggregate(keyed_rows, ["search"], r_init="min_by(r_init, id)")
    else:
        pending = initial_radius(keyed_rows, k + z + 1, "search")
    pending = _with_second_guess_radius(pending, positions)
    if every_guess or k + z >= _MAX_PROOF_SIZE:
        pending = pending.withColumn("next_guess", F.lit(1))
    else:
        pending = _with_first_viable_guess(pending, positions, k + z + 1, alpha)

    steps = _search_in_waves(pending, positions.drop(*keys, "point_id"), k, z, alpha)
    return (
        steps.onto(positions)
        .withColumn("id", F.col("point_id"))
        .select(*keys, *_STEP_COLUMNS)
    )


def _search_in_waves(
    pending: DataFrame, positions: DataFrame, k: int, z: int, alpha: float
) -> Lookup:
    """Compute each search's covers from its `next_guess` through the first feasible guess."""
    first_feasible_sql = (
        f"min(IF(uncovered_weight <= {z}, guess_no, NULL)) OVER (PARTITION BY search)"
    )
    waves, n_rows, n_unsolved = [], 0, 1
    while n_unsolved:
        covers = _evaluate_wave(pending, positions, k, alpha).withColumn(
            "winner", F.expr(first_feasible_sql)
        )
        covers, stats = checkpoint_and_measure(
            covers, unsolved="count_if(winner IS NULL)"
        )
        waves.append(covers.where("winner IS NULL OR guess_no <= winner"))
        n_rows += stats["n_rows"]
        unsolved = covers.where("winner IS NULL")
        n_unsolved = stats["unsolved"]
        search_columns = ["search", "r_init", "r_second"]
        pending = aggregate(unsolved, search_columns, next_guess="max(guess_no) + 1")
    steps = reduce(DataFrame.union, waves).withColumn(
        "accepted", F.expr("guess_no <=> winner")
    )
    steps = steps.select("search", *_STEP_COLUMNS)
    row_width = dimension(positions) + 16
    return Lookup(steps, ["search", "id", "coords"], row_width, n_rows=n_rows)


def _evaluate_wave(
    searches: DataFrame, positions: DataFrame, k: int, alpha: float
) -> DataFrame:
    """Compute the covers for `_GUESSES_PER_WAVE` guesses per search, starting at `next_guess`."""
    ranking_factor, covering_factor = ball_factors(alpha)
    guesses_sql = f"explode(sequence(next_guess, next_guess + {_GUESSES_PER_WAVE - 1})) AS guess_no"
    problems = searches.selectExpr("*", guesses_sql).selectExpr(
        "*",
        "monotonically_increasing_id() AS problem",
        "IF(guess_no = 1, r_init, r_second * pow(2, guess_no - 2)) AS r",
        f"{double(ranking_factor)} * r AS radius",
        f"{double(covering_factor)} * r AS reach",
    )
    return solve_cover_problems(positions, problems, k, on="search")


def _with_second_guess_radius(searches: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `r_second`: twice `r_init`, or half the smallest positive distance if `r_init` is 0."""
    searches, stats = checkpoint_and_measure(searches, from_zero="count_if(r_init = 0)")
    if not stats["from_zero"]:
        return searches.selectExpr("search", "r_init", "2 * r_init AS r_second")
    zero_radius_positions = Lookup(
        searches.where("r_init = 0").select("search"), ["search"]
    ).onto(positions)
    return searches.join(
        closest_distinct_pair(zero_radius_positions, "search"), "search", "left"
    ).selectExpr("search", "r_init", "coalesce(dist / 2, 2 * r_init) AS r_second")


def _with_first_viable_guess(
    searches: DataFrame, positions: DataFrame, n_witnesses: int, alpha: float
) -> DataFrame:
    """Add `next_guess`, the first guess that is not provably infeasible.

    If k + z + 1 points of positive weight are so far apart that no center can cover two of them,
    k centers leave more than z weight uncovered.
    """
    _, covering_factor = ball_factors(alpha)
    summary = summarize_partitions(positions.where("weight > 0"), n_witnesses, "search")
    summary, stats = checkpoint_and_measure(summary)
    witnesses = farthest_first(summary, n_witnesses, "search", n_rows=stats["n_rows"])
    lower_bounds = witnesses.where(f"pick_idx = {n_witnesses - 1}").selectExpr(
        "search", f"least(gap, 1e154D) / {double(2.000001 * covering_factor)} AS needed"
    )
    first_viable_sql = "2 + greatest(0, int(ceil(log2(needed / r_second))))"
    return searches.join(lower_bounds, "search", "left").selectExpr(
        *searches.columns, f"IF(needed > r_init, {first_viable_sql}, 1) AS next_guess"
    )
