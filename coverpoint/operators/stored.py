"""Persisted coresets: saved between the phases of a fit, or maintained per hour."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from coverpoint.functions.utc import utc_date, utc_hour
from coverpoint.operators.fit import build_coreset, solve_coreset
from coverpoint.operators.groups import Lookup
from coverpoint.operators.points import checked_points
from coverpoint.operators.traversal import farthest_first
from coverpoint.parameters import FitParameters
from coverpoint.sources.store import Table

# Stored as column metadata, so the parameters are committed with the coreset, even if it is empty.
_FIT_PARAMS_KEY = "coverpoint.made_for"
_FILES_SIGNATURE_KEY = "coverpoint.made_from"


class CoresetNotFoundError(LookupError):
    """No complete coreset has been saved for these points and parameters."""


def save_coreset(
    points: DataFrame,
    parameters: FitParameters,
    source: str,
    table: Table,
    signature: str = "",
) -> None:
    """Build the coreset and commit it to `table`.

    `source` identifies the input points, and `signature` is their optional `files_signature`.
    """
    metadata = {
        _FIT_PARAMS_KEY: _serialize_fit_params(parameters, source),
        _FILES_SIGNATURE_KEY: signature,
    }
    table.write(build_coreset(points, parameters).withMetadata("pick_idx", metadata))


def resume_fit(
    parameters: FitParameters, source: str, table: Table, signature: str = ""
) -> DataFrame:
    """Resume a fit from the latest coreset matching the source, parameters and any `signature`."""
    expected_params = _serialize_fit_params(parameters, source)
    for version_path in reversed(table.versions().values()):
        coreset = table.spark.read.parquet(version_path)
        metadata = coreset.schema["pick_idx"].metadata
        if metadata.get(_FIT_PARAMS_KEY) == expected_params and signature in (
            "",
            metadata.get(_FILES_SIGNATURE_KEY),
        ):
            return solve_coreset(coreset, parameters)
    raise CoresetNotFoundError(
        f"{table.path} holds no complete coreset for {expected_params}"
    )


def _serialize_fit_params(parameters: FitParameters, source: str) -> str:
    return json.dumps(
        {"source": source, **asdict(parameters), "alpha": float(parameters.alpha)}
    )


def build_hourly_coresets(points: DataFrame, event_time: str, size: int) -> DataFrame:
    """Build a `farthest_first` coreset for each UTC `hour_start` of `event_time`."""
    return farthest_first(_with_hour_start(points, event_time), size, "hour_start")


def upsert_hourly_coresets(
    batch: DataFrame,
    batch_id: int,
    event_time: str,
    size: int,
    archive: Table,
    summaries: Table,
) -> None:
    """Append a batch to `archive`, and upsert the `summaries` of the affected hours.

    A single late-arriving point can change its hour's entire coreset, so those hours are recomputed
    from the archive. The archive is sorted by hour, which lets Parquet skip the others. Replaying
    an already merged `batch_id` is a no-op. Read the result with `Table.upserted`.
    """
    if batch_id in summaries.versions():
        return
    new_points = _with_hour_start(batch, event_time)
    # Parquet has no min/max statistics for Spark's default timestamp type, but it does for numbers.
    archive_rows = new_points.selectExpr(
        "*", "unix_seconds(hour_start) AS start_second"
    )
    archive.write(archive_rows.sortWithinPartitions("start_second"), batch_id)
    hour_keys = ["hour_start"]
    earliest_sql = "coalesce(unix_seconds(min(hour_start)), 0)"
    affected_hours = Lookup(
        new_points.select(*hour_keys).distinct(), hour_keys, earliest=earliest_sql
    )
    recent_points = archive.history().where(
        f"start_second >= {affected_hours.stats['earliest']}"
    )
    affected_points = affected_hours.onto(
        recent_points.select(*new_points.columns), "left_semi"
    )
    summaries.upsert(
        farthest_first(affected_points, size, hour_keys), hour_keys, batch_id
    )


def fit_daily_centers(
    hourly_coresets: DataFrame, parameters: FitParameters, day_column: str = "day"
) -> DataFrame:
    """Fit centers per UTC date from hourly coresets of size k + z + 1, using hours as buckets."""
    hour_of_day_sql = "int(pmod(unix_seconds(hour_start) div 3600, 24))"
    daily_coresets = hourly_coresets.selectExpr(
        "*", f"{utc_date('hour_start')} AS {day_column}", f"{hour_of_day_sql} AS bucket"
    )
    return solve_coreset(daily_coresets, parameters, day_column)


def _with_hour_start(points: DataFrame, event_time: str) -> DataFrame:
    timestamped_points = checked_points(points).where(f"{event_time} IS NOT NULL")
    point_columns = [
        name for name in ("id", "coords", "weight") if name in points.columns
    ]
    return timestamped_points.selectExpr(
        f"{utc_hour(event_time)} AS hour_start", *point_columns
    )
