"""Exact nearest-center search when neither the points nor the centers can be broadcast.

A bounded sample of centers serves as pivots, and each center belongs to the region of its nearest
pivot. Each distinct position searches its own region first. The resulting distance prunes the
other regions, leaving few, usually none, whose bounding box could contain a closer center.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import bounding_box
from coverpoint.kernels.arrays import to_matrix
from coverpoint.kernels.nearest import build_box_tree, query_box_tree
from coverpoint.operators.centers import (
    NEAREST_SCHEMA,
    Centers,
    max_broadcast_rows,
    index_centers,
    nearest_by_index,
    search_index,
)
from coverpoint.operators.groups import aggregate, salt_skewed_keys, top_n_per_group
from coverpoint.operators.points import join_by_position, aggregate_by_position
from coverpoint.operators.tasks import apply_per_cogroup
from coverpoint.runtime import checkpoint, task_count

_CENTERS_PER_REGION = 20_000
_PROBE_COLUMNS = ["coords", "_excluded"]


def assign_by_region(
    points: DataFrame, centers: Centers, excluded_sql: str, tolerance: float
) -> DataFrame:
    """Add `center_id` and `squared_dist`, skipping each row's center given by `excluded_sql`."""
    if points.isStreaming:
        raise ValueError(
            "too many centers to broadcast to a stream: assign in foreachBatch"
        )
    region = nearest_by_index(_sample_pivots(centers)).center_id
    candidate_centers = top_n_per_group(centers.table, ["coords"], "center_id", 2).drop(
        "rank"
    )
    members = checkpoint(candidate_centers.withColumn("region", region))
    search = partial(
        _search_regions, members=members, dim=centers.dim, tolerance=tolerance
    )

    queries = points.selectExpr("*", f"bigint({excluded_sql}) AS _excluded")
    local_matches = checkpoint(
        search(queries.select(*_PROBE_COLUMNS).distinct().withColumn("region", region))
    )
    region_probes = local_matches.withColumn(
        "other", F.explode(_candidate_regions(members, centers.dim))
    )
    other_matches = search(
        region_probes.where("other != region").selectExpr(
            *_PROBE_COLUMNS, "other AS region"
        )
    )

    matches = local_matches.union(other_matches).where("center_id IS NOT NULL")
    nearest_sql = "min(struct(squared_dist, center_id))"
    nearest = aggregate_by_position(
        matches, ["_excluded"], centers.dim, best=nearest_sql
    )
    nearest = nearest.select(*_PROBE_COLUMNS, "best.center_id", "best.squared_dist")
    return join_by_position(queries, nearest, ["_excluded"]).drop("_excluded")


def _sample_pivots(centers: Centers) -> Centers:
    """Sample centers pseudo-randomly as pivots, so that dense areas get more regions."""
    table, dim = centers.table, centers.dim
    n_pivots = max(
        math.ceil(table.count() / _CENTERS_PER_REGION), 4 * task_count(table)
    )
    shuffled = table.orderBy(F.xxhash64("center_id"), "center_id")
    return Centers.of(
        shuffled.limit(min(n_pivots, max_broadcast_rows(table, dim))), dim
    )


def _search_regions(
    probes: DataFrame, members: DataFrame, dim: int, tolerance: float
) -> DataFrame:
    """Find each probe's nearest center in its `region`, or one per salt bucket if it is skewed."""

    def find_nearest(region_probes: pa.Table, region_centers: pa.Table) -> dict:
        region_centers = region_centers.sort_by("center_id")
        index = index_centers(
            region_centers["center_id"].to_numpy(), to_matrix(region_centers["coords"])
        )
        nearest = search_index(
            index, region_probes["coords"], region_probes["_excluded"], tolerance
        )
        return {name: region_probes[name] for name in _PROBE_COLUMNS} | nearest

    salted = salt_skewed_keys(
        checkpoint(probes), members, ["region"], max_broadcast_rows(probes, dim)
    )
    n_tasks = task_count(probes, (salted.n_left + salted.n_right) * (dim + 2))
    left, right = (
        side.repartition(n_tasks, *salted.keys) for side in (salted.left, salted.right)
    )
    schema = f"coords array<double>, _excluded bigint, {NEAREST_SCHEMA}"
    return apply_per_cogroup(left, right, salted.keys, find_nearest, schema).drop(
        "left_lane", "right_lane"
    )


def _candidate_regions(members: DataFrame, dim: int) -> Column:
    """Return regions whose bounding box is within `squared_dist` of `coords`, or all if null."""
    boxes = aggregate(members, ["region"], **bounding_box(dim)).toArrow()
    tree = build_box_tree(to_matrix(boxes["lo"]), to_matrix(boxes["hi"]), leaf_size=1)
    broadcast_index = members.sparkSession.sparkContext.broadcast(
        (tree, boxes["region"].to_numpy())
    )

    @F.arrow_udf("array<bigint>")
    def find_regions(coords: pa.Array, squared_dists: pa.Array) -> pa.Array:
        tree, region_ids = broadcast_index.value
        bounds = squared_dists.fill_null(np.inf).to_numpy()
        chunks = query_box_tree(tree, np.ascontiguousarray(to_matrix(coords)), bounds)
        row_indices, box_indices = map(np.concatenate, zip(*chunks))
        order = row_indices.argsort()
        offsets = np.searchsorted(row_indices[order], np.arange(len(coords) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), region_ids[box_indices[order]]
        )

    return F.array_distinct(find_regions("coords", "squared_dist"))
