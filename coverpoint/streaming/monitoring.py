"""Outlier alerts and running metrics for a stream of points scored against saved centers."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coverpoint.functions.geometry import double
from coverpoint.functions.utc import utc_hour
from coverpoint.operators.assignment import assign_to_centers
from coverpoint.operators.centers import Centers
from coverpoint.operators.groups import aggregate
from coverpoint.operators.tasks import iter_chunks, group_row_indices
from coverpoint.parameters import require_integer, require_nonnegative
from coverpoint.sources.store import Table
from coverpoint.streaming.sinks import append_new_keys

_CHUNK_ROWS = 1_000_000


def outlier_alerts(
    points: DataFrame, centers: Centers, radius: float, alerts: Table
) -> DataStreamWriter:
    """Append points farther than `radius` from every center to `alerts`, deduplicated by `id`.

    Deduplication checks the `alerts` table itself and uses no watermark, so late data still raises
    an alert and duplicates never do.
    """
    require_nonnegative("radius", radius)
    outliers = assign_to_centers(points, centers).where(f"dist > {double(radius)}")
    return append_new_keys(outliers.select("id", "center_id", "dist"), alerts, ["id"])


def hourly_center_weights(
    points: DataFrame, centers: Centers, event_time: str
) -> DataFrame:
    """Compute the running `weight` and `radius` per `hour_start` and `center_id`.

    No watermark is set, because late rows must count toward their event-time hour. The state holds
    one row per hour and center.
    """
    assigned = assign_to_centers(points.where(f"{event_time} IS NOT NULL"), centers)
    keys = [f"{utc_hour(event_time)} AS hour_start", "center_id"]
    hourly_stats = aggregate(assigned, keys, weight="count(1)", radius="max(dist)")
    return hourly_stats.where("radius IS NOT NULL")


def running_objective(
    points: DataFrame, centers: Centers, key: str, z: int
) -> DataFrame:
    """Compute the running `n_points` and exact `objective` per `key` from its top z + 1 distances.

    Each input partition is pre-aggregated to those distances before the shuffle, so hot keys do
    not cause shuffle skew.
    """
    require_integer("z", z, 0)
    key_field = f"{key} {points.schema[key].dataType.simpleString()}"
    partial_schema = "n_points bigint, largest array<double>"

    def get_top_dists(dists: np.ndarray) -> list[float]:
        return np.sort(dists[~np.isnan(dists)])[-(z + 1) :].tolist()

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_ROWS):
            groups, dists = group_row_indices(chunk, [key]), chunk["dist"].to_numpy()
            key_values = (
                chunk[key].take([indices[0] for indices in groups]).combine_chunks()
            )
            top_dists = pa.array(
                [get_top_dists(dists[indices]) for indices in groups],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {key: key_values, "n_points": [*map(len, groups)], "largest": top_dists}
            )

    def update_state(
        group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        n_points, top_dists = state.get if state.exists else (0, [])
        for pdf in pdf_iter:
            n_points += int(pdf["n_points"].sum())
            top_dists = get_top_dists(np.concatenate([top_dists, *pdf["largest"]]))
        state.update((n_points, top_dists))
        objective = min(top_dists, default=np.nan)
        yield pd.DataFrame(
            {key: group_key, "n_points": n_points, "objective": objective}
        )

    scored = assign_to_centers(points, centers).select(key, "dist")
    partials = scored.mapInArrow(pre_aggregate, f"{key_field}, {partial_schema}")
    result_schema = f"{key_field}, n_points bigint, objective double"
    return partials.groupBy(key).applyInPandasWithState(
        update_state,
        result_schema,
        partial_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
