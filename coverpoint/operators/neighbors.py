"""Radius joins for finding nearby point pairs and the total weight in a ball around each point."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import (
    bounding_box,
    dist,
    double,
    grid_index,
    squared_dist,
)
from coverpoint.kernels.arrays import squared_distance, to_matrix
from coverpoint.kernels.nearest import build_box_tree
from coverpoint.operators.grid import BOX, GridJoin
from coverpoint.operators.groups import (
    GLOBAL_GROUP_KEY,
    Lookup,
    aggregate,
    with_global_group_key,
)
from coverpoint.operators.points import (
    checked_points,
    dimension,
    distinct_positions,
    join_by_position,
    aggregate_by_position,
    weight_expr,
    with_dimension,
)
from coverpoint.operators.tasks import group_row_indices
from coverpoint.operators.tiles import (
    MEMBER_COLUMNS,
    pack_tiles,
    unpack_tiles,
    compute_tile_ball_weights,
)
from coverpoint.parameters import (
    Keys,
    parse_key_columns,
    require_integer,
    require_nonnegative,
)
from coverpoint.runtime import (
    LANE_ROWS,
    checkpoint,
    checkpoint_and_measure,
    task_count,
    write_and_reread,
)

# Maximum number of values per tile. Each tile is a single row, so this caps rows at about 1 MB.
_TILE_VALUES = 1 << 17


def pairs_within(points: DataFrame, radius: float) -> DataFrame:
    """Return each pair strictly closer than `radius` once, as `id_a` < `id_b` and `dist`."""
    require_nonnegative("radius", radius)
    points = checked_points(points)
    dim, r = dimension(points), double(radius)
    points = points.select("id", "coords").where(f"{r} > 0")
    dist_sql = dist("a_coords", "b_coords", dim)
    pairs = GridJoin(points, points, r, dim).pairs(f"a_id < b_id AND {dist_sql} < {r}")
    return pairs.selectExpr("a_id AS id_a", "b_id AS id_b", f"{dist_sql} AS dist")


def ball_weights(points: DataFrame, radius: float) -> DataFrame:
    """Add `ball_weight`: the total weight strictly within `radius`, including the point's own."""
    require_nonnegative("radius", radius)
    points = checked_points(points)
    weights = compute_position_ball_weights(
        checkpoint(distinct_positions(points)), double(radius)
    )
    return join_by_position(points, weights.select("coords", "ball_weight"))


def approx_ball_weights(
    points: DataFrame, radius: float, error: float = 0.2
) -> DataFrame:
    """Add a `ball_weight` between the exact values for (1 - error) and (1 + error) times `radius`.

    Points are snapped to a grid fine enough that no distance changes by more than the allowed
    error. This bounds the number of distinct positions per ball, regardless of point density.
    """
    require_nonnegative("radius", radius)
    require_nonnegative("error", error)
    points = checked_points(points)
    dim = dimension(points)
    step = 0.99 * error * radius / math.sqrt(dim)
    if not step:
        return ball_weights(points, radius)
    snap_limit, step = double(step * 2**40), double(step)
    snapped_sql = ", ".join(
        f"IF(abs(coords[{i}]) < {snap_limit}, rint(coords[{i}] / {step}) * {step}, coords[{i}])"
        for i in range(dim)
    )
    snapped = points.withColumns(
        {"_true": F.col("coords"), "coords": F.expr(f"array({snapped_sql})")}
    )
    weights = ball_weights(with_dimension(snapped, dim), radius)
    return with_dimension(
        weights.withColumn("coords", F.col("_true")).drop("_true"), dim
    )


def densest_point(points: DataFrame, radius: float) -> DataFrame:
    """Return `id`, `coords` and `ball_weight` of the point with the highest open-ball weight."""
    require_nonnegative("radius", radius)
    positions = checkpoint(distinct_positions(checked_points(points)))
    candidates = compute_position_ball_weights(
        positions, double(radius), peaks_only=True
    )
    return candidates.orderBy(F.desc("ball_weight"), "id").limit(1)


def find_isolated_points(
    points: DataFrame, radius: float, max_weight: int
) -> DataFrame:
    """Return `id`, `coords` and `ball_weight` of points with open-ball weight <= `max_weight`.

    A cell with a diameter below `radius` and a total weight above `max_weight` cannot contain such
    a point. These cells are pruned before the neighbor search, so dense regions are not probed.
    """
    require_nonnegative("radius", radius)
    require_integer("max_weight", max_weight, 0)
    points = checked_points(points)
    dim, r = dimension(points), double(radius)
    points = points.selectExpr("id", "coords", f"{weight_expr(points)} AS weight")
    cell_size = double(0.99 * radius / math.sqrt(dim))
    cell_sql = ", ".join(
        grid_index(f"coords[{axis}]", cell_size) for axis in range(dim)
    )
    binned = points.withColumn("cell", F.expr(f"xxhash64({cell_sql})"))
    cells = aggregate(binned, ["cell"], mass="sum(weight)", **bounding_box(dim))
    candidate_cells = cells.where(
        f"mass <= {max_weight} OR {dist('lo', 'hi', dim)} >= {r}"
    ).select("cell")
    candidates = (
        Lookup(candidate_cells, ["cell"], 1)
        .onto(binned, "left_semi")
        .select("id", "coords")
    )
    candidates, stats = checkpoint_and_measure(candidates.distinct())
    join = GridJoin(candidates, points, r, dim, n_left=stats["n_rows"])
    if not join.broadcasts_left:
        join = GridJoin(candidates, checkpoint(distinct_positions(points)), r, dim)
    return _sum_neighbor_weights(join).where(f"ball_weight <= {max_weight}")


def closest_distinct_pair(points: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the closest pair of distinct positions per non-null key: `id_a`, `id_b`, `dist`.

    Each task first finds a close pair within its hash partition. The smallest of these distances
    is an upper bound that few pairs in the full table can beat, and one radius join finds them all.
    """
    points = checked_points(points)
    dim = dimension(points)
    keys = parse_key_columns(by) or [GLOBAL_GROUP_KEY]
    positions = checkpoint(
        distinct_positions(with_global_group_key(points), keys).drop("weight")
    )
    extents = aggregate(positions, keys, **bounding_box(dim))
    extents = extents.selectExpr(*keys, f"{dist('lo', 'hi', dim)} AS radius")
    local_bounds = positions.mapInArrow(
        lambda batches: _min_leaf_distances(batches, keys), extents.schema
    )
    bounds = Lookup(
        aggregate(local_bounds.union(extents), keys, radius="min(radius)"), keys
    )

    with_radius = bounds.onto(positions)
    sq_dist_sql = squared_dist("a_coords", "b_coords", dim)
    is_close = f"a_id <= b_id AND sqrt({sq_dist_sql}) <= radius AND {sq_dist_sql} > 0"
    pairs = GridJoin(with_radius, with_radius, "radius", dim, keys).pairs(is_close)
    closest = aggregate(
        pairs, keys, best=f"min(struct({sq_dist_sql} AS square, a_id, b_id))"
    )
    columns = "best.a_id AS id_a", "best.b_id AS id_b", "sqrt(best.square) AS dist"
    return closest.selectExpr(*parse_key_columns(by), *columns)


def compute_position_ball_weights(
    positions: DataFrame,
    radius: str,
    keys: Sequence[str] = (),
    peaks_only: bool = False,
) -> DataFrame:
    """Return the keys, `id`, `coords` and `ball_weight` of distinct weighted positions.

    Keys must not be null. `radius` is a SQL literal, or "radius" for a column that is constant per
    key and is kept in the output. With `peaks_only`, a position may be omitted if another one in
    the same grid cell (see `grid_cell_sql`) has a higher ball weight.
    """
    dim = dimension(positions)
    join = GridJoin(positions.drop("weight"), positions.drop("id"), radius, dim, keys)
    pairs_per_row = join.lanes.n_pairs / max(1, join.lanes.n_left)
    if pairs_per_row * dim <= LANE_ROWS.of(positions) / 2:
        return _sum_neighbor_weights(join)
    return _ball_weights_by_tiles(positions, join, keys, peaks_only)


def _ball_weights_by_tiles(
    positions: DataFrame, point_join: GridJoin, keys: Sequence[str], peaks_only: bool
) -> DataFrame:
    """Compute ball weights using tiles when `point_join` would produce too many pairs."""
    radius = point_join.radius
    dim = point_join.dim
    salted_join = point_join.lanes
    rows_per_salt = LANE_ROWS.of(positions)
    # Smaller tiles have tighter bounding boxes, but each is replicated to more neighboring tiles.
    target_tile_rows = math.sqrt(
        salted_join.n_pairs / salted_join.n_left * rows_per_salt / 4
    )
    tile_rows = math.ceil(min(target_tile_rows, _TILE_VALUES / (dim + 2)))
    n_tasks = task_count(positions, salted_join.n_left * (dim + 2))
    is_small = f"size <= {2 + rows_per_salt // (16 * dim)}"
    tiles, stats = checkpoint_and_measure(
        pack_tiles(positions, radius, point_join.constants, tile_rows, n_tasks),
        write_and_reread,
        n_small=f"count_if({is_small})",
    )

    def compute_weights(query_tiles: DataFrame, n_query_tiles: int) -> DataFrame:
        boxes = query_tiles.drop(*MEMBER_COLUMNS), tiles.drop(*MEMBER_COLUMNS)
        join = GridJoin(*boxes, radius, dim, keys, BOX, n_left=n_query_tiles)
        return compute_tile_ball_weights(tiles, join, keys, peaks_only, n_tasks)

    if stats["n_small"] <= rows_per_salt:
        return compute_weights(tiles, stats["n_rows"])
    # Sparse regions produce many small tiles, whose points are cheaper to join individually.
    sparse_points = unpack_tiles(tiles.where(is_small), point_join.constants, dim)
    sparse_weights = _sum_neighbor_weights(
        GridJoin(sparse_points, positions.drop("id"), radius, dim, keys)
    )
    dense_weights = compute_weights(
        tiles.where(f"NOT {is_small}"), stats["n_rows"] - stats["n_small"]
    )
    return sparse_weights.unionByName(dense_weights)


def _sum_neighbor_weights(join: GridJoin) -> DataFrame:
    """Sum neighbor weights per left point. Every left point must also be on the right side."""
    dist_sql = dist("a_coords", "b_coords", join.dim)
    neighbors = join.pairs(f"{dist_sql} <= {join.radius}").selectExpr(
        "*", "a_id AS id", "a_coords AS coords"
    )
    weight_sql = f"sum(IF({dist_sql} < {join.radius}, b_weight, 0))"
    return aggregate_by_position(
        neighbors, [*join.constants, "id"], join.dim, ball_weight=weight_sql
    )


def _min_leaf_distances(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum positive distance within any box tree leaf, per batch and key."""
    for batch in batches:
        coords = to_matrix(batch["coords"])
        for indices in group_row_indices(pa.Table.from_batches([batch]), keys):
            leaves = coords[
                indices[build_box_tree(coords[indices], coords[indices], 16)["leaves"]]
            ]
            sq_dists = squared_distance(leaves[:, :, None], leaves[:, None])
            min_dist = math.sqrt(sq_dists.min(where=sq_dists > 0, initial=np.inf))
            yield batch.select(keys).take(indices[:1]).append_column(
                "radius", [min_dist]
            )
