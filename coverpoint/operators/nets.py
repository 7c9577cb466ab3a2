"""Covering nets: cover all points at a fixed radius with no limit on the number of centers."""

from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverpoint.functions.geometry import double, grid_index
from coverpoint.kernels.arrays import to_matrix
from coverpoint.kernels.sketch import thin_points
from coverpoint.operators.groups import top_n_per_group
from coverpoint.operators.points import (
    checked_points,
    dimension,
    distinct_positions,
    with_dimension,
)
from coverpoint.operators.scoring import uncovered
from coverpoint.operators.tasks import apply_per_group
from coverpoint.parameters import require_nonnegative
from coverpoint.runtime import checkpoint, checkpoint_and_measure

_BLOCK_AXES = 3
_RADII_PER_BLOCK = 16
# Maximum candidates per block and iteration. Points still uncovered carry over to the next one.
_CANDIDATES = 1000


def covering_net(points: DataFrame, radius: float) -> DataFrame:
    """Select points as centers that are more than `radius` apart and cover all points within it.

    Each block of a coarse grid selects centers from its uncovered points. Points within half the
    radius of a block boundary are excluded as candidates, so blocks cannot conflict. The grid is
    shifted on each iteration, so every point soon falls in the interior of a block.
    """
    require_nonnegative("radius", radius)
    points = checked_points(points)
    dim = dimension(points)
    n_axes = min(dim, _BLOCK_AXES)
    margin = 0.500001 * radius + 1e-150
    block_size = 2 * _RADII_PER_BLOCK * margin
    choose_centers = partial(_choose_centers, radius=radius)

    def block_index_sql(offset: float, shift: float) -> str:
        shifted = (
            f"coords[{axis}] + {double(offset)} + {double(shift)}"
            for axis in range(n_axes)
        )
        return ", ".join(
            grid_index(coordinate, double(block_size)) for coordinate in shifted
        )

    remaining = checkpoint(distinct_positions(points))
    center_dfs = []
    for step in cycle(range(n_axes + 1)):
        lower, upper = (
            block_index_sql(offset, block_size * step / (n_axes + 1))
            for offset in (-margin, margin)
        )
        interior = remaining.where(f"({lower}) = ({upper})")
        interior = interior.selectExpr("*", f"xxhash64({lower}) AS block")
        candidates = top_n_per_group(
            interior, ["block"], "xxhash64(id), id", _CANDIDATES
        )
        new_centers = apply_per_group(
            candidates,
            ["block"],
            choose_centers,
            "center_id bigint, coords array<double>",
        )
        center_dfs.append(checkpoint(with_dimension(new_centers.drop("block"), dim)))
        remaining, stats = checkpoint_and_measure(
            uncovered(remaining, center_dfs[-1], radius)
        )
        if not stats["n_rows"]:
            return reduce(DataFrame.union, center_dfs)


def _choose_centers(candidates: pa.Table, radius: float) -> dict:
    candidates = candidates.sort_by("rank")
    n_rows = candidates.num_rows
    indices, _ = thin_points(
        to_matrix(candidates["coords"]), np.ones(n_rows, dtype=int), radius, n_rows
    )
    return {
        "center_id": candidates["id"].take(indices),
        "coords": candidates["coords"].take(indices),
    }
