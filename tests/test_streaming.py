"""Streaming results must not depend on micro-batch boundaries or restarts."""

from datetime import UTC, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from coverpoint import Centers, Table, valid_points
from coverpoint.plans import streams, streams_sql
from coverpoint.plans.summaries import refresh_hourly_coresets
from coverpoint.plans.summaries_sql import REFRESH_HOURLY_CORESETS
from coverpoint.runtime import create_small_df
from coverpoint.sources.replay import replay
from coverpoint.sources.store import JobOutputs
from coverpoint.streaming import drift, monitoring, summaries
from coverpoint.streaming.sinks import write_changes
from tests import brute_force as brute
from tests.brute_force import Points
from tests.helpers import (
    assert_rows_equal,
    make_centers_df,
    make_points_df,
    collect_sorted_rows,
)

START = datetime(2025, 1, 1, tzinfo=UTC)


def run_stream(
    spark, out_dir, batches: list[list[tuple]], write_fn, **options
) -> Table:
    """Replay batches of (id, coords, day received) through `write_fn` and return the sink table."""
    rows = [
        (point_id, coords, START + timedelta(received_day), START + timedelta(batch_no))
        for batch_no, batch in enumerate(batches)
        for point_id, coords, received_day in batch
    ]
    source_df = create_small_df(
        spark, rows, "id long, coords array<double>, received timestamp, at timestamp"
    )
    outputs = JobOutputs(spark, str(out_dir), "test")
    dim = len(rows[0][1])
    table = outputs.table("result")

    def job(stream):
        return write_fn(valid_points(stream, dim), table)

    replay(source_df, "at", len(batches), outputs, job, **options)
    return table


def inject_second_batch_failure(monkeypatch, table_name: str, committed: bool) -> None:
    """Fail at version 1 of `table_name`: after the commit if `committed`, otherwise before it."""
    original_commit = Table.commit

    def failing_commit(self, write_fn, version=None):
        should_fail = self.path.endswith(table_name) and version == 1
        if committed or not should_fail:
            original_commit(self, write_fn, version)
        if should_fail:
            raise InterruptedError

    monkeypatch.setattr(Table, "commit", failing_commit)


@pytest.mark.parametrize(
    ("job", "statement", "table", "committed"),
    [
        (
            streams.stream_objective_by_fleet,
            streams_sql.OBJECTIVE_BY_FLEET,
            "objectives",
            True,
        ),
        (
            streams.stream_hourly_center_weights,
            streams_sql.HOURLY_CENTER_WEIGHTS,
            "weights",
            False,
        ),
        (streams.stream_outlier_alerts, streams_sql.OUTLIER_ALERTS, "alerts", True),
        (
            streams.stream_ingest_point_files,
            streams_sql.POINT_FILE_COUNTS,
            "points",
            True,
        ),
    ],
    ids=["objective", "hourly weights", "alerts", "files"],
)
def test_stream_output_is_exactly_once_after_batch_failure(
    spark, awkward, tmp_path, monkeypatch, job, statement, table, committed
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_second_batch_failure(patch, table, committed)
        job(spark, awkward.dir, str(tmp_path))
    assert_rows_equal(job(spark, awkward.dir, str(tmp_path)), awkward.rows(statement))


@pytest.mark.parametrize(
    ("job", "table", "committed"),
    [
        (streams.stream_coreset, "coreset", True),
        (streams.stream_k_center_outliers, "centers", False),
        (streams.stream_sliding_window_centers, "centers", True),
    ],
    ids=["coreset", "centers", "windows"],
)
def test_summary_after_batch_failure_matches_uninterrupted_run(
    spark, awkward, tmp_path, monkeypatch, job, table, committed
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_second_batch_failure(patch, table, committed)
        job(spark, awkward.dir, str(tmp_path))
    assert_rows_equal(
        job(spark, awkward.dir, str(tmp_path)),
        collect_sorted_rows(job(spark, awkward.dir)),
    )


def test_hourly_coresets_recover_from_failure_between_archiving_and_summarizing(
    spark, awkward, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_second_batch_failure(patch, "coresets", committed=False)
        refresh_hourly_coresets(spark, awkward.dir, str(tmp_path))
    resumed = refresh_hourly_coresets(spark, awkward.dir, str(tmp_path))
    assert_rows_equal(resumed, awkward.rows(REFRESH_HOURLY_CORESETS))


def test_outlier_alerts_include_late_data_and_are_deduplicated(spark, tmp_path):
    origin = Centers.of(make_centers_df(spark, Points.of([[0]])), 1)
    first = (1, [5.0], 9)
    second = (2, [7.0], 10)
    ten_days_late = (4, [9.0], 0)
    batches = [
        [first, (3, [1.0], 9)],
        [first, second],
        [first, ten_days_late, ten_days_late],
    ]
    alerts = run_stream(
        spark,
        tmp_path,
        batches,
        lambda stream, sink: monitoring.outlier_alerts(stream, origin, 1, sink),
    )
    assert_rows_equal(
        alerts.history().select("id", "dist"), [(1, 5.0), (2, 7.0), (4, 9.0)]
    )


def test_large_input_spans_multiple_triggers_and_uses_configured_state_partitions(
    spark, tmp_path
):
    def write_coreset(stream, table):
        return write_changes(summaries.running_coreset(stream, 4), table)

    batch = [(n, [float(n)], 0) for n in range(30)]
    coresets = run_stream(
        spark, tmp_path, [batch], write_coreset, state_partitions=2, trigger_bytes=1
    )
    assert len(coresets.versions()) > 1
    assert coresets.latest().selectExpr("sum(weight)").first()[0] == 30
    state = spark.read.format("state-metadata").load(f"{tmp_path}/checkpoint")
    assert state.first().numPartitions == 2


def test_running_centers_stay_accurate_with_bounded_state_when_outliers_arrive_first(
    spark, tmp_path
):
    rng, k, z = np.random.default_rng(0), 3, 4
    chunks = [[[10.0**power, 0] for power in range(5, 9)]]
    chunks += [rng.uniform(size=(400, 2)) + offset for offset in (0, 100, 10_000)]
    points = Points.of(np.concatenate(chunks))
    rows = iter(zip(points.ids.tolist(), points.coords.tolist()))
    batches = [[(*next(rows), 0) for _ in chunk] for chunk in chunks]

    def write_centers(stream, table):
        return write_changes(summaries.running_centers(stream, k, z), table)

    centers_table = run_stream(spark, tmp_path, batches, write_centers)
    counts = centers_table.history().select("version", "n_points").distinct()
    assert_rows_equal(counts, enumerate([4, 404, 804, 1204]))
    centers = points.with_ids(
        [row.center_id for row in centers_table.latest().collect()]
    )
    assert brute.objective(points, centers, z) < 1.5
    state = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert state.selectExpr("size(flatten(value.groupState.ids))").first()[0] <= 16 * (
        k + z + 1
    )


def test_drifted_batch_triggers_one_refit_and_retains_previous_models(spark, tmp_path):
    models = Table(spark, f"{tmp_path}/models", drift.MODEL_SCHEMA)
    log = Table(spark, f"{tmp_path}/log", drift.LOG_SCHEMA)
    monitor = drift.DriftMonitor(models, log, 2, Fraction(1, 10), Fraction(1, 50))
    monitor.start_from(make_centers_df(spark, Points.of([[0, 0]])), radius=2)
    baseline = np.random.default_rng(0).uniform(size=(200, 2))
    drifted = make_points_df(spark, Points.of([*baseline, *baseline + 50]))
    for batch_no, batch in (
        (0, make_points_df(spark, Points.of(baseline))),
        (1, drifted),
        (1, drifted),
        (2, drifted),
    ):
        monitor.process(batch, batch_no)
    expected = [(0, 0, 200, 0, False), (1, 0, 400, 200, True), (2, 2, 400, 8, False)]
    assert_rows_equal(log.history().drop("version"), expected)
    assert_rows_equal(models.history().groupBy("version").count(), [(0, 1), (2, 2)])
