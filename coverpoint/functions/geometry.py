"""Euclidean distances between points and between bounding boxes.

Squares are always summed from the first coordinate to the last, here and in the NumPy kernels,
so all query plans produce bit-identical results and break ties the same way.
"""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums are unrolled up to this dimension, which keeps them inside whole-stage code generation.
UNROLLED_DIMENSIONS = 16


def double(value: float) -> str:
    """Return a SQL double literal that round-trips to exactly `value`."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})"


def bigint_array_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _sum_of_squares(term: Callable[[int | str], str], dim: int) -> str:
    """Build SQL that sums the squares of `term` over all axes.

    `pow(x, 2)` equals `x * x` exactly, but generates the code for `x` only once.
    """
    if dim <= UNROLLED_DIMENSIONS:
        return "(" + " + ".join(f"pow({term(axis)}, 2D)" for axis in range(dim)) + ")"
    square = f"pow({term('_axis')}, 2D)"
    return f"aggregate(sequence(0, {dim - 1}), 0D, (_sum, _axis) -> _sum + {square})"


def squared_dist(a: str, b: str, dim: int) -> str:
    return _sum_of_squares(lambda i: f"{a}[{i}] - {b}[{i}]", dim)


def dist(a: str, b: str, dim: int) -> str:
    return f"sqrt({squared_dist(a, b, dim)})"


def min_box_distance(a: tuple[str, str], b: tuple[str, str], dim: int) -> str:
    """Build SQL for the minimum distance between two (lower corner, upper corner) boxes.

    Floating-point operations are monotonic, so this lower bound also holds for computed distances.
    """
    (a_lo, a_hi), (b_lo, b_hi) = a, b
    squared_sum = _sum_of_squares(
        lambda i: f"greatest({b_lo}[{i}] - {a_hi}[{i}], {a_lo}[{i}] - {b_hi}[{i}], 0D)",
        dim,
    )
    return f"sqrt({squared_sum})"


def max_box_distance(a: tuple[str, str], b: tuple[str, str], dim: int) -> str:
    """Build SQL for the maximum distance between two (lower corner, upper corner) boxes."""
    (a_lo, a_hi), (b_lo, b_hi) = a, b
    squared_sum = _sum_of_squares(
        lambda i: f"greatest({b_hi}[{i}] - {a_lo}[{i}], {a_hi}[{i}] - {b_lo}[{i}])", dim
    )
    return f"sqrt({squared_sum})"


def bounding_box(dim: int) -> dict[str, str]:
    """Return aggregate expressions for the `lo` and `hi` corners of a group's `coords`."""
    return {
        corner: f"array({', '.join(f'{agg_func}(coords[{i}])' for i in range(dim))})"
        for corner, agg_func in (("lo", "min"), ("hi", "max"))
    }


def grid_index(coordinate: str, cell_size: str) -> str:
    """Build SQL for a coordinate's grid cell index. A cell size of 0 falls back to 1e-9."""
    return f"floor(({coordinate}) / IF({cell_size} > 0, {cell_size}, 1e-9D))"


def is_finite(value: str) -> str:
    """Build a SQL predicate that checks whether `value` is finite.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def all_finite(values: str) -> str:
    """Build a SQL predicate that checks a non-empty array has no null, NaN or infinite elements.

    The result is never null. `array_contains` returns null when it finds no match in an array
    that contains a null.
    """
    max_below_inf = f"array_max({values}) < double('inf')"
    return f"coalesce({max_below_inf} AND NOT array_contains({values}, double('-inf')), false)"


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Return the squared distance between two numeric arrays, or null if their lengths differ."""
    differences = F.zip_with(a, b, lambda x, y: x.cast("double") - y.cast("double"))
    return F.aggregate(differences, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two numeric arrays, or null if their lengths differ."""
    return F.sqrt(squared_distance(a, b))
