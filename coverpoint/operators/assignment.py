"""Join points to their nearest center, or to every center.

The join strategy depends on the measured size of the center table. Very small tables are inlined
into the query as literals. Up to the broadcast limit, an index is broadcast. Neither strategy
shuffles the points. Above the limit, both tables are spatially partitioned into regions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coverpoint.functions.geometry import (
    bigint_array_sql,
    double,
    squared_dist,
    double_array_sql,
)
from coverpoint.kernels.arrays import matrix_to_list_array, to_matrix
from coverpoint.kernels.nearest import build_center_index, nearest_squared_distances
from coverpoint.operators.centers import (
    Centers,
    max_broadcast_rows,
    nearest_by_index,
    validate_points_and_centers,
    collect_if_small,
)
from coverpoint.operators.groups import Lookup, aggregate, sorted_list
from coverpoint.operators.points import checked_points, dimension, weight_expr
from coverpoint.operators.regions import assign_by_region
from coverpoint.operators.tasks import group_row_indices
from coverpoint.parameters import require_nonnegative
from coverpoint.runtime import MAX_INLINE_VALUES, LANE_ROWS, checkpoint, task_count


def assign_to_centers(
    points: DataFrame,
    centers: DataFrame | Centers,
    exclude: str | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add each point's nearest `center_id`, `squared_dist` and `dist`; null if there are no centers.

    exclude: a column holding the id of a center that the row must not be assigned to.
    tolerance: accept a center up to 1 + tolerance times the nearest distance, for a faster search.
    """
    require_nonnegative("tolerance", tolerance)
    points, centers = validate_points_and_centers(points, centers)
    if not centers.is_held:
        assigned_df = assign_by_region(points, centers, exclude or "NULL", tolerance)
    elif not len(centers.ids):
        assigned_df = points.selectExpr(
            "*", "bigint(NULL) AS center_id", "double(NULL) AS squared_dist"
        )
    elif centers.is_inlined:
        center_exprs = [list(map(double, center)) for center in centers.coords]
        exclude_conditions = (
            [f"{exclude} = {center_id}L" for center_id in centers.ids]
            if exclude
            else None
        )
        assigned_df = _select_nearest_center(
            _with_center_distances(points, center_exprs, exclude_conditions),
            bigint_array_sql(centers.ids),
        )
    else:
        nearest = nearest_by_index(centers, exclude or "NULL", tolerance)
        nearest_df = points.withColumn("_nearest", nearest)
        assigned_df = nearest_df.selectExpr("* EXCEPT (_nearest)", "_nearest.*")
    return assigned_df.selectExpr("*", "sqrt(squared_dist) AS dist")


def distance_to_centers(points: DataFrame, centers: DataFrame | Centers) -> DataFrame:
    """Add `dist`, the distance to the nearest center, which serves as an outlier score."""
    return assign_to_centers(points, centers).drop("center_id", "squared_dist")


def assign_within_keys(
    points: DataFrame, centers: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Assign each point to the nearest center with the same key. Each key has up to `k` centers."""
    dim = dimension(points)
    centers_by_key_df = aggregate(
        centers, keys, own=sorted_list("struct(center_id, coords)")
    )

    def join_centers(coords_expr: str) -> DataFrame:
        lookup_df = centers_by_key_df.selectExpr(
            *keys, "own.center_id AS _ids", f"{coords_expr} AS _values"
        )
        return Lookup(lookup_df, keys, k * (dim + 2)).onto(points, "left")

    if k * dim <= MAX_INLINE_VALUES.of(points) // 2:
        # Pad to k centers by repeating the first. Ties go to the earliest, so padding is never selected.
        padded_expr = (
            f"flatten(concat(own.coords, array_repeat(own[0].coords, {k} - size(own))))"
        )
        center_exprs = [
            [f"_values[{n * dim + axis}]" for axis in range(dim)] for n in range(k)
        ]
        distances_df = _with_center_distances(join_centers(padded_expr), center_exprs)
    else:
        squared_dists_expr = (
            f"transform(_values, center -> {squared_dist('coords', 'center', dim)})"
        )
        distances_df = join_centers("own.coords").selectExpr(
            "*", f"{squared_dists_expr} AS _offers"
        )
    assigned_df = _select_nearest_center(distances_df, "_ids")
    return assigned_df.selectExpr(
        "* EXCEPT (_ids, _values)", "sqrt(squared_dist) AS dist"
    )


def score_center_sets(points: DataFrame, centers: DataFrame, set_col: str) -> DataFrame:
    """Return one row per point and center set, with `set_col`, `weight` and the nearest `dist`.

    Sets that fit in one broadcast together are scored in a single scan of the points.
    """
    points = checked_points(points, dimension(points, fallback=centers))
    dim = dimension(points)
    centers = checked_points(centers.select(set_col, "center_id", "coords"), dim)
    if collected_centers := collect_if_small(centers, dim):
        return _score_broadcast_sets(points, collected_centers, set_col)

    scored_df = centers.selectExpr(set_col, "0L AS weight", "0D AS dist").limit(0)
    for labels in _batch_center_sets(
        centers, set_col, max_broadcast_rows(centers, dim)
    ):
        is_in_batch = F.when(F.isnull(set_col), None in labels).otherwise(
            F.col(set_col).isin(labels)
        )
        if len(labels) > 1:
            batch_df = _score_broadcast_sets(
                points, centers.where(is_in_batch).toArrow(), set_col
            )
        else:
            assigned_df = assign_to_centers(points, centers.where(is_in_batch))
            batch_df = assigned_df.select(
                F.lit(*labels), F.expr(weight_expr(points)), "dist"
            )
        scored_df = scored_df.union(batch_df)
    return scored_df


def _batch_center_sets(
    centers: DataFrame, set_col: str, max_rows: int
) -> Iterator[list]:
    """Yield set labels in batches of at most `max_rows` centers. A larger set gets its own batch."""
    labels, n_rows = [], 0
    for label, size in (
        centers.groupBy(set_col).count().orderBy("count").toLocalIterator()
    ):
        if labels and n_rows + size > max_rows:
            yield labels
            labels, n_rows = [], 0
        labels.append(label)
        n_rows += size
    if labels:
        yield labels


def _score_broadcast_sets(
    points: DataFrame, collected_centers: pa.Table, set_col: str
) -> DataFrame:
    rows_by_set = group_row_indices(collected_centers, [set_col])
    coords = to_matrix(collected_centers["coords"])
    broadcast_indexes = points.sparkSession.sparkContext.broadcast(
        [build_center_index(coords[s]) for s in rows_by_set]
    )

    @F.arrow_udf("array<double>")
    def nearest_dists(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        return matrix_to_list_array(
            np.sqrt(
                [
                    nearest_squared_distances(index, matrix)
                    for index in broadcast_indexes.value
                ]
            ).T
        )

    labels = F.lit(
        collected_centers[set_col].take([rows[0] for rows in rows_by_set]).to_pylist()
    )
    label = (
        labels[F.col("set_no")]
        .cast(from_arrow_type(collected_centers[set_col].type))
        .alias(set_col)
    )
    weight = F.expr(f"{weight_expr(points)} AS weight")
    scored_df = points.select(
        weight, F.posexplode(nearest_dists("coords")).alias("set_no", "dist")
    )
    return scored_df.select(label, "weight", "dist")


def distance_matrix(points: DataFrame, centers: DataFrame | Centers) -> DataFrame:
    """Return one row per point and center, with `center_id`, `squared_dist` and `dist`."""
    points, centers = validate_points_and_centers(points, centers)
    if centers.is_inlined:
        center_literals = ", ".join(
            f"({i}L, {double_array_sql(c)})"
            for i, c in zip(centers.ids, centers.coords)
        )
        centers_expr = f"CAST(array({center_literals}) AS array<struct<center_id: bigint, _center: array<double>>>)"
        pairs_df = points.selectExpr("*", f"inline({centers_expr})")
    else:
        pairs_df = _block_cross_join(points, centers)
    squared_dist_expr = squared_dist("coords", "_center", centers.dim)
    distances_df = pairs_df.selectExpr(
        "* EXCEPT (_center)", f"{squared_dist_expr} AS squared_dist"
    )
    return distances_df.selectExpr("*", "sqrt(squared_dist) AS dist")


def _with_center_distances(
    points: DataFrame,
    centers: list[list[str]],
    exclude_conditions: list[str] | None = None,
) -> DataFrame:
    """Add `_offers`, the squared distances to centers given as SQL, with null for excluded centers."""
    axis_cols = [f"_x{axis}" for axis in range(len(centers[0]))]
    squared_dist_exprs = [
        " + ".join(
            f"({x} - {value}) * ({x} - {value})" for x, value in zip(axis_cols, center)
        )
        for center in centers
    ]
    if exclude_conditions:
        squared_dist_exprs = [
            f"IF({is_excluded}, NULL, {sql})"
            for is_excluded, sql in zip(exclude_conditions, squared_dist_exprs)
        ]
    # Coordinates are never null here. Coalescing marks them non-nullable, so codegen omits null checks.
    axis_exprs = (
        f"coalesce(coords[{axis}], 0D) AS {x}" for axis, x in enumerate(axis_cols)
    )
    distances_expr = f"array({', '.join(squared_dist_exprs)}) AS _offers"
    return points.selectExpr("*", *axis_exprs).selectExpr(
        f"* EXCEPT ({', '.join(axis_cols)})", distances_expr
    )


def _select_nearest_center(points: DataFrame, ids_expr: str) -> DataFrame:
    """Replace `_offers` with its first minimum, `squared_dist`, and that `center_id` from `ids_expr`."""
    center_id_expr = f"try_element_at({ids_expr}, int(array_position(_offers, array_min(_offers)))) AS center_id"
    # Use a generator so the optimizer does not copy every distance expression into downstream filters.
    nearest_expr = (
        f"inline(array(struct({center_id_expr}, array_min(_offers) AS squared_dist)))"
    )
    return points.selectExpr("* EXCEPT (_offers)", nearest_expr)


def _block_cross_join(points: DataFrame, centers: Centers) -> DataFrame:
    """Cross join points and centers using an equi-join on blocks of the distance matrix."""
    block_size = LANE_ROWS.of(points)
    n_column_blocks = math.ceil(centers.table.count() / block_size)
    explode_blocks_expr = f"explode(sequence(0L, {n_column_blocks - 1})) AS _column"
    center_blocks_df = centers.table.selectExpr(
        "center_id",
        "coords AS _center",
        f"pmod(xxhash64(center_id), {n_column_blocks}) AS _column",
    )
    if centers.is_held:
        pairs_df = points.selectExpr("*", explode_blocks_expr).join(
            F.broadcast(center_blocks_df), "_column"
        )
    else:
        n_row_blocks = max(task_count(points), math.ceil(points.count() / block_size))
        row_block_expr = (
            f"pmod(xxhash64(monotonically_increasing_id()), {n_row_blocks}) AS _row"
        )
        point_blocks_df = checkpoint(points.selectExpr("*", row_block_expr)).selectExpr(
            "*", explode_blocks_expr
        )
        center_blocks_df = center_blocks_df.selectExpr(
            "*", f"explode(sequence(0L, {n_row_blocks - 1})) AS _row"
        )
        pairs_df = point_blocks_df.join(
            center_blocks_df.hint("merge"), ["_row", "_column"]
        )
    return pairs_df.drop("_row", "_column")
