"""A join by distance as an equi-join on grid cells."""

import sys
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import double, grid_index
from coverpoint.operators.groups import SaltedJoin, salt_skewed_keys
from coverpoint.runtime import MAX_BROADCAST_VALUES, LANE_ROWS, task_count

POINT = ("coords", "coords")
BOX = ("lo", "hi")

# The grid spans only the first axes, because a row may lie on a cell border in each of them.
_GRID_AXES = {POINT: 7, BOX: 3}
# Testing a pair costs about as much as shuffling this fraction of a value.
_VALUES_PER_PAIR = 1 / 64


class GridJoin:
    """Joins rows whose points or boxes may lie within a radius of each other. No pair is lost.

    Every box is stretched upward by the radius and sent to the grid cells that it then overlaps.
    Boxes within the radius overlap each other after that, and a pair is kept only in the cell of
    the overlap's lowest corner, so it comes out once.

    radius: a literal, or "radius" for a column of both sides that is constant per key.
    keys: non-null columns that must be equal as well.
    shape: `POINT`, or `BOX` for boxes that are no wider than the radius.
    n_left: the number of left rows, if it is known. Few enough of them are broadcast.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        radius: str,
        dim: int,
        keys: Sequence[str] = (),
        shape: tuple[str, str] = POINT,
        n_left: int | None = None,
    ):
        self.radius, self.dim = radius, dim
        self.constants = [*keys, "radius"] if radius == "radius" else list(keys)
        self._shape = shape
        self._axes = range(min(dim, _GRID_AXES[shape]))
        self._stretch = f"({radius} * 1.000001D + 1e-150D)"
        self._side = f"({self._stretch} * {max(1.5, len(self._axes) / 2)}D)"
        self._keys = [*keys, *(f"cell{axis}" for axis in self._axes)]
        self._width = 2 * dim + len(self._keys)
        most_rows = MAX_BROADCAST_VALUES.of(left) // (
            self._width * 2 ** len(self._axes)
        )
        self.broadcasts_left = n_left is not None and n_left <= most_rows
        self._left = self._in_cells(left, "a", self.constants)
        self._right = self._in_cells(right, "b", keys)

    @cached_property
    def lanes(self) -> SaltedJoin:
        """Both sides with crowded cells split up, and the size of the join. Runs a counting job."""
        return salt_skewed_keys(
            self._left, self._right, self._keys, LANE_ROWS.of(self._left)
        )

    def pairs(self, condition: str) -> DataFrame:
        """The pairs that meet `condition`: the `constants`, and the rest as `a_*` and `b_*`."""
        if self.broadcasts_left:
            joined = self._right.join(F.broadcast(self._left), self._keys)
        else:
            left, right, keys, n_left, n_right, n_pairs = self.lanes
            work = (n_left + n_right) * self._width + n_pairs * _VALUES_PER_PAIR
            n_tasks = task_count(left, work)
            right = right.repartition(n_tasks, *keys).hint("shuffle_hash")
            joined = left.repartition(n_tasks, *keys).join(right, keys)
        return joined.where(f"(a_spills & b_spills) = 0 AND ({condition})")

    def _in_cells(
        self, rows: DataFrame, prefix: str, unchanged: Sequence[str]
    ) -> DataFrame:
        """Copy rows to their cells. `spills` has a bit for each axis on which a copy has moved."""
        lo, hi = self._shape
        cells, spills = [], []
        for axis in self._axes:
            top = f"least({hi}[{axis}] + {self._stretch}, {double(sys.float_info.max)})"
            first = grid_index(f"{lo}[{axis}]", self._side)
            last = grid_index(top, self._side)
            cells.append(
                f"posexplode(sequence({first}, {last})) AS (step{axis}, cell{axis})"
            )
            spills.append(f"IF(step{axis} > 0, {2**axis}, 0)")
        return rows.selectExpr("*", *cells).selectExpr(
            *(
                name if name in unchanged else f"{name} AS {prefix}_{name}"
                for name in rows.columns
            ),
            *(f"cell{axis}" for axis in self._axes),
            f"{' + '.join(spills)} AS {prefix}_spills",
        )
