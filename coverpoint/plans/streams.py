"""Jobs that replay a table through a streaming operator.

The query stops after every batch and restarts from its checkpoint, like a scheduled job.
Rerunning a job with the same `out_dir` resumes where it left off.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverpoint.functions.utc import utc_date
from coverpoint.operators.assignment import assign_within_keys
from coverpoint.operators.centers import Centers
from coverpoint.operators.groups import aggregate, sorted_list
from coverpoint.operators.scoring import score_centers
from coverpoint.operators.selection import select_nth_largest
from coverpoint.sources import tables, text
from coverpoint.sources.replay import run_available_now, split_by_file, replay
from coverpoint.sources.store import JobOutputs, Table
from coverpoint.streaming import drift, monitoring, summaries
from coverpoint.streaming.ingest import ingest_lines
from coverpoint.streaming.sinks import write_changes

N_BATCHES = 3

# Maps each source table to its arrival time column and the function that converts rows to points.
_FEEDS = {
    "pickups": ("received_ts", tables.pickup_points),
    "readings": ("read_ts", tables.reading_points),
}


def _replay_to_table(
    outputs: JobOutputs,
    data_dir: str,
    source_name: str,
    name: str,
    operator: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = (),
) -> Table:
    """Replay `source_name` through `operator`, committing each batch's changes to table `name`."""
    (arrival_col, to_points), table = _FEEDS[source_name], outputs.table(name)

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        return write_changes(operator(to_points(stream_df)), table, keys)

    replay(
        tables.read_table(outputs.spark, data_dir, source_name),
        arrival_col,
        N_BATCHES,
        outputs,
        build_writer,
    )
    return table


def _load_hubs(spark: SparkSession, data_dir: str) -> Centers:
    return Centers.of(tables.center_set(spark, data_dir, "hubs"), tables.PLANE_DIM)


def stream_ingest_point_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest text files from `inbox` into `points` and `quarantine`, and return per-file stats."""
    lines_df = tables.read_table(spark, data_dir, "point_lines")
    outputs = JobOutputs(spark, out_dir, "point-file-stream")
    inbox = outputs.table("inbox")
    points = outputs.table(
        "points", "dataset string, file_name string, coords array<double>"
    )
    quarantine = outputs.table(
        "quarantine", "dataset string, file_name string, line_text string"
    )
    for batch_id, batch_df in enumerate(split_by_file(lines_df, N_BATCHES)):
        inbox.commit(partial(text.land_lines, batch_df), batch_id)
        stream_df = text.stream_landed_lines(spark, inbox.committed_glob())
        run_available_now(ingest_lines(stream_df, points, quarantine), outputs)
    return aggregate(
        points.history().unionByName(quarantine.history(), allowMissingColumns=True),
        ["dataset", "file_name"],
        n_points="count(coords)",
        n_malformed="count(line_text)",
        min_dim="min(array_size(coords))",
        max_dim="max(array_size(coords))",
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, radius: float = 0.25
) -> DataFrame:
    """Append one row to `alerts` for each incoming pickup with no hub within `radius`."""
    outputs = JobOutputs(spark, out_dir, "outlier-alerts")
    hubs = _load_hubs(spark, data_dir)
    alerts = outputs.table("alerts")

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        return monitoring.outlier_alerts(
            tables.pickup_points(stream_df), hubs, radius, alerts
        )

    replay(
        tables.read_table(spark, data_dir, "pickups"),
        "received_ts",
        N_BATCHES,
        outputs,
        build_writer,
    )
    return alerts.history().selectExpr("id AS pickup_id", "center_id", "dist")


def stream_hourly_center_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each hub's pickup count and radius per event-time hour."""
    outputs = JobOutputs(spark, out_dir, "hourly-center-weights")
    hubs = _load_hubs(spark, data_dir)
    compute_weights = partial(
        monitoring.hourly_center_weights, centers=hubs, event_time="pickup_ts"
    )
    keys = ["hour_start", "center_id"]
    return _replay_to_table(
        outputs, data_dir, "pickups", "hourly_weights", compute_weights, keys
    ).upserted(keys)


def stream_objective_by_fleet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, z: int = 10
) -> DataFrame:
    """Upsert the hubs' exact running objective for each fleet."""
    outputs = JobOutputs(spark, out_dir, "objective-by-fleet")
    hubs = _load_hubs(spark, data_dir)

    def score_fleets(pickups_df: DataFrame) -> DataFrame:
        fleet_pickups_df = pickups_df.where("fleet_id IS NOT NULL")
        return monitoring.running_objective(fleet_pickups_df, hubs, "fleet_id", z)

    keys = ["fleet_id"]
    return _replay_to_table(
        outputs, data_dir, "pickups", "objectives", score_fleets, keys
    ).upserted(keys)


def stream_coreset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 128
) -> DataFrame:
    """Maintain a weighted coreset of at most `size` points over all readings received so far."""
    outputs = JobOutputs(spark, out_dir, "running-coreset")
    build_coreset = partial(summaries.running_coreset, size=size)
    coreset_table = _replay_to_table(
        outputs, data_dir, "readings", "coreset", build_coreset
    )
    return coreset_table.latest_with_rows().withColumnRenamed("id", "reading_id")


def stream_k_center_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    z: int = 50,
) -> DataFrame:
    """Publish centers for the readings after each batch, and score the latest on the full table."""
    outputs = JobOutputs(spark, out_dir, "running-centers")
    fit = partial(summaries.running_centers, k=k, z=z)
    centers_df = _replay_to_table(
        outputs, data_dir, "readings", "centers", fit
    ).latest_with_rows()
    n_seen = centers_df.selectExpr("coalesce(max(n_points), 0)").first()[0]
    score_df = score_centers(tables.readings(spark, data_dir), centers_df, z)
    return score_df.withColumn("n_points", F.expr(f"{n_seen}L"))


def stream_sliding_window_centers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_days: int = 7,
    k: int = 8,
    z: int = 50,
) -> DataFrame:
    """Publish centers per sliding window of `n_days`, and score each latest set on its window."""
    outputs = JobOutputs(spark, out_dir, "window-centers")
    window_keys = ["window_start"]
    fit = partial(
        summaries.sliding_window_centers,
        event_time="pickup_ts",
        n_days=n_days,
        k=k,
        z=z,
    )
    centers_df = _replay_to_table(
        outputs, data_dir, "pickups", "centers", fit, window_keys
    ).upserted(window_keys)
    pickups_df = tables.pickups(spark, data_dir).where("pickup_ts IS NOT NULL")
    windowed_df = summaries.explode_sliding_windows(
        pickups_df, utc_date("pickup_ts"), n_days
    )
    scores_df = select_nth_largest(
        assign_within_keys(windowed_df, centers_df, window_keys, k),
        "dist",
        [z],
        window_keys,
    )
    center_ids_df = aggregate(
        centers_df, [*window_keys, "n_points"], center_ids=sorted_list("center_id")
    )
    return center_ids_df.join(
        scores_df.selectExpr(*window_keys, "value AS objective"), window_keys
    )


def stream_refit_on_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 12,
    radius: float = 0.25,
    tolerated_share: Fraction = Fraction(1, 100),
    n_batches: int = 5,
) -> DataFrame:
    """Start from the hubs, and refit when a batch's uncovered fraction exceeds `tolerated_share`.

    Returns one row per batch with the model version that scored it. All versions are retained in
    `models`.
    """
    outputs = JobOutputs(spark, out_dir, "drift")
    models_table = outputs.table("models", drift.MODEL_SCHEMA)
    log_table = outputs.table("log", drift.LOG_SCHEMA)
    monitor = drift.DriftMonitor(
        models_table, log_table, k, tolerated_share, target_share=tolerated_share / 2
    )
    monitor.start_from(tables.center_set(spark, data_dir, "hubs"), radius)

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        return monitor.watch(tables.pickup_points(stream_df))

    replay(
        tables.read_table(spark, data_dir, "pickups"),
        "received_ts",
        n_batches,
        outputs,
        build_writer,
    )
    model_keys = ["version AS model_version", "radius"]
    versions_df = aggregate(
        models_table.history(), model_keys, center_ids=sorted_list("center_id")
    )
    batches_df = log_table.history().drop("version")
    joined_df = batches_df.join(versions_df, "model_version", "left")
    return joined_df.select(*batches_df.columns, "radius", "center_ids")
