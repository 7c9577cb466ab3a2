"""Coresets and centers for an unbounded stream, computed with bounded state.

Each input partition is first pre-aggregated to a few weighted points per key, without a shuffle.
These are merged into a sketch in Spark's state store. If R is the minimum radius at which `size`
centers cover a key's points, pre-aggregation displaces a point by at most 2 R and the sketch by at
most 3 R.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coverpoint.functions.utc import utc_date
from coverpoint.kernels.cover import find_min_radius_cover
from coverpoint.kernels.sketch import Net, update_sketch, empty_sketch, finest_net
from coverpoint.operators.groups import GLOBAL_GROUP_KEY, with_global_group_key
from coverpoint.operators.points import dimension
from coverpoint.operators.traversal import summarize_partitions
from coverpoint.parameters import FitParameters, require_integer

_SKETCH_STATE_SCHEMA = (
    "thresholds array<double>, ids array<array<bigint>>, "
    "coords array<array<double>>, weights array<array<bigint>>"
)


def running_coreset(points: DataFrame, size: int) -> DataFrame:
    """Emit a cumulative coreset of up to `size` rows (`id`, `coords`, `weight`) per micro-batch."""

    def to_columns(net: Net) -> dict:
        return {"id": net.ids, "coords": list(net.points), "weight": net.weights}

    partials = with_global_group_key(summarize_partitions(points, size))
    schema = "id bigint, coords array<double>, weight bigint"
    return _aggregate_sketches(
        partials, GLOBAL_GROUP_KEY, size, to_columns, schema
    ).drop(GLOBAL_GROUP_KEY)


def running_centers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Emit up to `k` centers (`n_points`, `center_id`, `coords`) after each micro-batch.

    The centers are fitted to all points seen so far. Their objective is less than 30 times the
    optimum, regardless of arrival order.
    """
    size = _sketch_size(k, z)
    partials = with_global_group_key(summarize_partitions(points, size))
    return _aggregate_to_centers(partials, GLOBAL_GROUP_KEY, k, z).drop(
        GLOBAL_GROUP_KEY
    )


def sliding_window_centers(
    points: DataFrame, event_time: str, n_days: int, k: int, z: int
) -> DataFrame:
    """Compute `running_centers` for each window of `n_days` UTC dates that a micro-batch updates.

    Points are pre-aggregated by day, so only the summaries are replicated to overlapping windows.
    """
    with_day = points.where(f"{event_time} IS NOT NULL").selectExpr(
        "*", f"{utc_date(event_time)} AS day"
    )
    partials = explode_sliding_windows(
        summarize_partitions(with_day, _sketch_size(k, z), "day"), "day", n_days
    )
    return _aggregate_to_centers(partials, "window_start", k, z)


def explode_sliding_windows(df: DataFrame, date_col: str, n_days: int) -> DataFrame:
    """Explode each row into one row per `n_days` window containing it, adding `window_start`."""
    require_integer("n_days", n_days, 1)
    window_starts = ", ".join(
        f"date_sub({date_col}, {offset})" for offset in range(n_days)
    )
    return df.selectExpr("*", f"explode(array({window_starts})) AS window_start")


def _sketch_size(k: int, z: int) -> int:
    """Return twice the size the guarantee requires, which gives much better centers in practice."""
    return 2 * FitParameters(k, z).picks_per_bucket


def _aggregate_to_centers(partials: DataFrame, key: str, k: int, z: int) -> DataFrame:
    def fit_centers(net: Net) -> dict:
        indices = find_min_radius_cover(net.points, net.weights, k, z)
        coords = list(net.points[indices])
        return {
            "n_points": net.weights.sum(),
            "center_id": net.ids[indices],
            "coords": coords,
        }

    schema = "n_points bigint, center_id bigint, coords array<double>"
    return _aggregate_sketches(partials, key, _sketch_size(k, z), fit_centers, schema)


def _aggregate_sketches(
    partials: DataFrame,
    key: str,
    size: int,
    output_fn: Callable[[Net], dict],
    schema: str,
) -> DataFrame:
    """Merge weighted points into each key's sketch and emit `output_fn` of its finest net."""
    dim = dimension(partials)

    def update_state(
        group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sketch = (
            _deserialize_sketch(state.get, dim) if state.exists else empty_sketch(dim)
        )
        for pdf in pdf_iter:
            pdf = pdf.sort_values(["weight", "id"], ascending=[False, True])
            ids = pdf["id"].to_numpy()
            weights = pdf["weight"].to_numpy()
            sketch = update_sketch(
                sketch, ids, np.stack(pdf["coords"].to_numpy()), weights, size
            )
        state.update(_serialize_sketch(sketch))
        yield pd.DataFrame({key: group_key[0], **output_fn(finest_net(sketch))})

    result_schema = f"{key} {partials.schema[key].dataType.simpleString()}, {schema}"
    grouped = (
        partials.where("weight > 0").select(key, "id", "coords", "weight").groupBy(key)
    )
    return grouped.applyInPandasWithState(
        update_state,
        result_schema,
        _SKETCH_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _serialize_sketch(sketch: list[Net]) -> tuple:
    thresholds, *arrays = zip(*sketch)
    return list(thresholds), *(
        [values.ravel().tolist() for values in field] for field in arrays
    )


def _deserialize_sketch(serialized: tuple, dim: int) -> list[Net]:
    return [
        Net(threshold, np.array(ids), np.reshape(coords, (-1, dim)), np.array(weights))
        for threshold, ids, coords, weights in zip(*serialized)
    ]
