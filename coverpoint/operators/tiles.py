"""Ball weight computation for balls that contain too many points for pairwise comparison.

Nearby points are packed into tiles of bounded size. Most tile pairs are resolved by their
bounding boxes, and points are compared only where a ball's boundary may intersect a tile.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import (
    bounding_box,
    min_box_distance,
    max_box_distance,
    grid_index,
)
from coverpoint.kernels.arrays import matrix_to_list_array
from coverpoint.kernels.cover import sum_weights_within_radius
from coverpoint.operators.grid import GridJoin
from coverpoint.operators.groups import aggregate
from coverpoint.operators.points import dimension, aggregate_by_position
from coverpoint.operators.tasks import apply_per_group
from coverpoint.runtime import MAX_TASK_VALUES

MEMBER_COLUMNS = ("ids", "values", "weights")

_MAX_GRID_AXES = 3
_Z_ORDER_BITS = 51
_PARTIAL_WEIGHTS_SCHEMA = "id bigint, coords array<double>, share bigint"


def grid_cell_sql(radius: str, dim: int) -> list[str]:
    """Return SQL for the cell of `coords` in a grid over the first axes with cell size `radius`."""
    return [
        grid_index(f"coords[{axis}]", radius)
        for axis in range(min(dim, _MAX_GRID_AXES))
    ]


def _z_order_sql(radius: str, dim: int) -> str:
    """Return SQL for the Z-order index of `coords` within its grid cell.

    Parsing binary digits in base 2^axes spaces the bits out, so summing the axes interleaves them.
    """
    n_axes, terms = min(dim, _MAX_GRID_AXES), []
    for axis in range(n_axes):
        offset_sql = f"pmod(try_divide(coords[{axis}], {radius}), 1)"
        bits_sql = f"bin(floor({offset_sql} * {2 ** (_Z_ORDER_BITS // n_axes) - 1}))"
        terms.append(f"shiftleft(bigint(conv({bits_sql}, {2**n_axes}, 10)), {axis})")
    return " + ".join(terms)


def pack_tiles(
    positions: DataFrame,
    radius: str,
    keys: Sequence[str],
    rows_per_tile: int,
    n_tasks: int,
) -> DataFrame:
    """Split each `cell` into tiles of up to `rows_per_tile` positions.

    Each tile has a bounding box, a total `weight`, and its members in the arrays `ids`, `values`
    (flattened coordinates) and `weights`. Range partitioning spreads a skewed cell over many tasks.
    """
    dim = dimension(positions)
    cell_sql = f"struct({', '.join(grid_cell_sql(radius, dim))})"
    indexed = positions.selectExpr(
        "*", f"{cell_sql} AS cell", f"{_z_order_sql(radius, dim)} AS curve"
    )
    sort_keys = [*keys, "cell", "curve", "id"]
    ordered = indexed.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tiles = aggregate(
        ordered.withColumn("row_no", F.monotonically_increasing_id()),
        [*keys, "cell", f"row_no div {rows_per_tile} AS run"],
        tile="min(row_no)",
        size="count(1)",
        weight="sum(weight)",
        members="collect_list(struct(id, coords, weight))",
        **bounding_box(dim),
    )
    member_exprs = (
        "members.id AS ids",
        "flatten(members.coords) AS values",
        "members.weight AS weights",
    )
    return tiles.selectExpr("* EXCEPT (run, members)", *member_exprs)


def unpack_tiles(tiles: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Explode `tiles` into one row per member, with the keys, `id` and `coords`."""
    members = tiles.selectExpr(*keys, "values", "posexplode(ids) AS (member_no, id)")
    return members.selectExpr(
        *keys, "id", f"slice(values, member_no * {dim} + 1, {dim}) AS coords"
    )


def compute_tile_ball_weights(
    tiles: DataFrame,
    grid_join: GridJoin,
    keys: Sequence[str],
    peaks_only: bool,
    n_tasks: int,
) -> DataFrame:
    """Compute `ball_weight` for the members of the left-side tiles of `grid_join`.

    `grid_join` joins a subset of `tiles` to all of them. With `peaks_only`, a tile is pruned if its
    upper bound (the weight of all tiles in range) is below another tile's lower bound in its cell.
    """
    radius, dim = grid_join.radius, grid_join.dim
    left_box = ("a_lo", "a_hi")
    right_box = ("b_lo", "b_hi")
    constants = grid_join.constants
    tile_pairs = grid_join.pairs(
        f"{min_box_distance(left_box, right_box, dim)} <= {radius}"
    )
    tile_pairs = tile_pairs.withColumn(
        "inside", F.expr(f"{max_box_distance(left_box, right_box, dim)} < {radius}")
    )
    rows_per_salt = max(1, MAX_TASK_VALUES.of(tiles) // (8 * (dim + 2)))
    bounds = aggregate(
        tile_pairs,
        [*constants, "a_cell", "a_tile"],
        sure="sum(IF(inside, b_weight, 0))",
        at_most="sum(b_weight)",
        n_lanes=f"1 + sum(IF(inside, 0, b_size)) div {rows_per_salt}",
        unsure="collect_list(IF(inside, NULL, b_tile))",
    )
    if peaks_only:
        max_lower_bound_sql = (
            f"max(sure) OVER (PARTITION BY {', '.join([*keys, 'a_cell'])}) AS rival"
        )
        bounds = bounds.selectExpr("*", max_lower_bound_sql).where("at_most >= rival")

    # Salt by `lane`: a group is one probe tile plus a bounded subset of its boundary tiles, those
    # that the boundary of its balls may intersect.
    probe_tile_sql = "transform(sequence(0, n_lanes - 1), n -> (true AS is_own, a_tile AS tile, n AS lane))"
    boundary_tiles_sql = "transform(unsure, t -> (false AS is_own, t AS tile, pmod(hash(t), n_lanes) AS lane))"
    tile_refs = bounds.selectExpr(
        "* EXCEPT (a_cell, unsure)", f"inline({probe_tile_sql} || {boundary_tiles_sql})"
    )
    kernel_input = tile_refs.join(
        tiles.select("tile", *MEMBER_COLUMNS), "tile"
    ).selectExpr(
        "* EXCEPT (ids)", "IF(is_own, ids, NULL) AS ids", f"{radius} AS ball_radius"
    )
    group_keys = [*constants, "a_tile", "lane"]
    partial_weights = apply_per_group(
        kernel_input,
        group_keys,
        partial(_compute_partial_weights, dim=dim),
        _PARTIAL_WEIGHTS_SCHEMA,
        n_tasks,
    )
    return aggregate_by_position(
        partial_weights, [*constants, "id"], dim, ball_weight="sum(share)"
    )


def _compute_partial_weights(group: pa.Table, dim: int) -> dict:
    """Sum the boundary-tile weight within the radius of each point in the group's probe tile.

    Only `lane` 0 adds `sure`, the weight of fully contained tiles, so that it is counted once.
    """
    probe_idx = int(group["is_own"].to_numpy().argmax())
    probe_tile = {name: group[name][probe_idx] for name in group.column_names}
    boundary_tiles = pa.concat_tables([group[:probe_idx], group[probe_idx + 1 :]])
    values, weights = (
        pc.list_flatten(boundary_tiles[name]).to_numpy()
        for name in ("values", "weights")
    )
    probes = probe_tile["values"].values.to_numpy().reshape(-1, dim)

    contained_weight = 0 if probe_tile["lane"].as_py() else probe_tile["sure"].as_py()
    can_prune = "rival" in probe_tile and probe_tile["n_lanes"].as_py() == 1
    prune_threshold = (
        probe_tile["rival"].as_py() - contained_weight if can_prune else None
    )
    partial_weights = sum_weights_within_radius(
        probes,
        values.reshape(-1, dim),
        weights,
        probe_tile["ball_radius"].as_py(),
        prune_threshold,
    )
    keep_mask = partial_weights >= (partial_weights.max() if can_prune else 0)
    ids = probe_tile["ids"].values.to_numpy()
    return {
        "id": ids[keep_mask],
        "coords": matrix_to_list_array(probes[keep_mask]),
        "share": contained_weight + partial_weights[keep_mask],
    }
