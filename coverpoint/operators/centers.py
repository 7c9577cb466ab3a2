"""Size-checked center tables and nearest-center search on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverpoint.kernels.arrays import to_matrix
from coverpoint.kernels.nearest import build_center_index, find_nearest_centers
from coverpoint.operators.points import checked_points, dimension
from coverpoint.runtime import MAX_BROADCAST_VALUES, MAX_INLINE_VALUES

NEAREST_SCHEMA = "center_id bigint, squared_dist double"


@dataclass(frozen=True)
class Centers:
    """A center table and, if it is within the broadcast limit, its collected rows sorted by id.

    Operators accept this in place of a DataFrame to avoid rereading the table on every use.
    """

    table: DataFrame
    dim: int
    ids: np.ndarray | None = None
    coords: np.ndarray | None = None

    @classmethod
    def of(cls, centers: DataFrame, dim: int) -> "Centers":
        table = checked_points(
            centers.selectExpr("bigint(center_id) AS center_id", "coords"), dim
        )
        rows = collect_if_small(table, dim)
        if rows is None:
            return cls(table, dim)
        rows = rows.sort_by("center_id")
        return cls(table, dim, rows["center_id"].to_numpy(), to_matrix(rows["coords"]))

    @property
    def is_held(self) -> bool:
        return self.ids is not None

    @property
    def is_inlined(self) -> bool:
        return self.is_held and self.coords.size <= MAX_INLINE_VALUES.of(self.table)


def max_broadcast_rows(df: DataFrame, dim: int) -> int:
    """Return the maximum number of centers that can be broadcast."""
    return max(1, MAX_BROADCAST_VALUES.of(df) // (dim + 1))


def collect_if_small(centers: DataFrame, dim: int) -> pa.Table | None:
    """Collect a center table to the driver, or return None if it exceeds the broadcast limit."""
    max_rows = max_broadcast_rows(centers, dim)
    rows = centers.limit(max_rows + 1).toArrow()
    return rows if rows.num_rows <= max_rows else None


def validate_points_and_centers(
    points: DataFrame, centers: DataFrame | Centers
) -> tuple[DataFrame, Centers]:
    """Validate the points and centers, and check that they have the same dimension."""
    if isinstance(centers, Centers):
        return checked_points(points, centers.dim), centers
    points = checked_points(points, dimension(points, fallback=centers))
    return points, Centers.of(centers, dimension(points))


def nearest_by_index(
    centers: Centers, exclude_expr: str = "NULL", tolerance: float = 0.0
) -> Column:
    """Return a `NEAREST_SCHEMA` struct for `coords`, using a broadcast index of collected centers."""
    sc = centers.table.sparkSession.sparkContext
    broadcast_index = sc.broadcast(index_centers(centers.ids, centers.coords))

    @F.arrow_udf(NEAREST_SCHEMA)
    def nearest(coords: pa.Array, excluded_ids: pa.Array) -> pa.Array:
        columns = search_index(broadcast_index.value, coords, excluded_ids, tolerance)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return nearest(F.expr("coords"), F.expr(f"bigint({exclude_expr})"))


def index_centers(ids: np.ndarray, coords: np.ndarray) -> dict:
    """Build a search index over centers that are sorted by id.

    Of centers with identical coordinates, only the first two can be selected, so the rest are dropped.
    """
    order = np.lexsort(coords.T)
    is_redundant = (coords[order[2:]] == coords[order[:-2]]).all(axis=1)
    keep_indices = np.delete(np.arange(len(ids)), order[2:][is_redundant])
    return {"ids": ids[keep_indices], **build_center_index(coords[keep_indices])}


def search_index(
    index: dict, coords: pa.Array, excluded_ids: pa.Array, tolerance: float
) -> dict:
    """Return the `NEAREST_SCHEMA` columns for a batch of points, each of which may exclude one center."""
    ids = index["ids"]
    lookup_ids = excluded_ids.fill_null(0).to_numpy()
    positions = np.searchsorted(ids, lookup_ids).clip(max=len(ids) - 1)
    excluded_rows = np.where(
        np.asarray(excluded_ids.is_valid()) & (ids[positions] == lookup_ids),
        positions,
        -1,
    )
    nearest_rows, squared_dists = find_nearest_centers(
        index, to_matrix(coords), excluded_rows, tolerance
    )
    return {
        "center_id": pa.array(ids[nearest_rows], mask=nearest_rows < 0),
        "squared_dist": pa.array(squared_dists, mask=nearest_rows < 0),
    }
