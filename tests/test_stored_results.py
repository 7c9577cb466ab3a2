"""Tests for job output tables, failure recovery and idempotent reruns."""

import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException

from coverpoint import FitParameters, Table, assign_to_centers, k_center_outliers
from coverpoint.operators import stored
from coverpoint.plans import fitting, ingest, scoring, summaries
from coverpoint.plans.__main__ import main as run_job
from coverpoint.runtime import get_shared_folder, new_work_folder
from coverpoint.sources import tables
from tests.helpers import (
    assert_rows_equal,
    make_points_df,
    make_lattice_points,
    get_query_plan,
    collect_sorted_rows,
)


def test_work_folders_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert get_shared_folder(spark) == checkpoint_dir.rstrip("/")
    assert new_work_folder(spark, "job").startswith(checkpoint_dir)
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id")
        )
    assert Table(spark, str(tmp_path)).latest().count() == 3
    assert list(table.write(spark.range(5)).versions()) == [0, 1]


def test_table_read_modes(spark, tmp_path):
    table = Table(spark, str(tmp_path), "team int, score int")
    assert table.history().count() == table.latest_with_rows().count() == 0
    for version, values in (0, "(1, 1), (1, 2), (2, 3)"), (1, "(1, 4)"), (1, "(9, 9)"):
        table.upsert(
            spark.sql(f"VALUES {values} AS rows(team, score)"), ["team"], version
        )
    assert_rows_equal(table.latest(), [(1, 4)])
    assert_rows_equal(table.upserted(["team"]), [(1, 4), (2, 3)])
    assert_rows_equal(table.history(), [(1, 1, 0), (1, 2, 0), (2, 3, 0), (1, 4, 1)])
    assert_rows_equal(table.write(table.latest().limit(0)).latest_with_rows(), [(1, 4)])


def test_reading_upserts_skips_versions_before_latest_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (0, 31, 32, 33):
        table.upsert(
            spark.sql(f"VALUES ({version}), (-1) AS rows(team)"), ["team"], version
        )
    assert_rows_equal(table.upserted(["team"]), zip([-1, 0, 31, 32, 33]))
    assert (
        len({path.rpartition("/")[0] for path in table.upserted(["team"]).inputFiles()})
        == 2
    )


def test_fit_resumes_only_from_matching_committed_coreset(spark, tmp_path):
    points = make_points_df(spark, make_lattice_points(200, seed=1))
    table = Table(spark, str(tmp_path))
    params = FitParameters(3, 2, alpha=0)
    other_params = FitParameters(2, 3, alpha=0)
    stored.save_coreset(points, params, "lattice", table)

    def fail_before_commit(folder: str) -> None:
        table.latest().limit(2).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.commit(fail_before_commit)
    assert_rows_equal(
        stored.resume_fit(params, "lattice", table),
        k_center_outliers(points, 3, 2, alpha=0),
    )
    for request in (other_params, "lattice"), (params, "other points"):
        with pytest.raises(stored.CoresetNotFoundError):
            stored.resume_fit(*request, table)


def test_resumed_fit_does_not_read_source_points(spark, awkward, tmp_path, monkeypatch):
    expected = collect_sorted_rows(
        fitting.resume_fit_after_stop(spark, awkward.dir, str(tmp_path))
    )
    monkeypatch.delattr(tables, "read_table")
    assert_rows_equal(
        fitting.resume_fit_after_stop(spark, awkward.dir, str(tmp_path)), expected
    )


def test_changed_input_files_invalidate_saved_coreset(spark, awkward, empty, tmp_path):
    def copy_and_fit(data) -> list:
        shutil.copyfile(f"{data.dir}/spectra.parquet", tmp_path / "spectra.parquet")
        return collect_sorted_rows(
            fitting.resume_fit_after_stop(spark, str(tmp_path), f"{tmp_path}/out")
        )

    assert copy_and_fit(awkward) and not copy_and_fit(empty)


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [(fitting.fit_report, 1), (scoring.trim_outliers, 0)],
    ids=["report", "trim"],
)
def test_writing_results_does_not_recompute_distances(
    spark, awkward, monkeypatch, job, n_scans
):
    plans, original_write = [], Table.write

    def record_plan_and_write(self, df):
        plans.append(get_query_plan(df))
        return original_write(self, df)

    monkeypatch.setattr(Table, "write", record_plan_and_write)
    job(spark, awkward.dir)
    assert plans and "".join(plans).count(" AS _offers") == n_scans


def test_objective_scans_points_and_computes_distances_once(spark, awkward):
    plan = get_query_plan(scoring.clustering_objective(spark, awkward.dir))
    assert plan.count("FileScan") == plan.count(" AS _offers") == 1


def test_saved_centers_support_scoring_and_record_invalid_row_count(
    spark, awkward, tmp_path, caplog
):
    fitting.k_center_outliers(spark, awkward.dir, str(tmp_path))
    centers = Table(spark, f"{tmp_path}/centers").latest()
    [(n_invalid,)] = awkward.rows(
        "SELECT count(*) FROM pickups WHERE isfinite(lat + lon) IS NOT TRUE"
    )
    assert centers.first().n_left_out == n_invalid > 0
    assert f"{n_invalid} rows left out" in caplog.text
    scored = assign_to_centers(tables.pickups(spark, awkward.dir), centers)
    assert scored.where("dist IS NOT NULL").count() == centers.first().n_points


def test_job_runner_writes_result_alongside_output_tables(spark, awkward, tmp_path):
    for job in ("point_stats", "fit_report"):
        run_job([job, awkward.dir, str(tmp_path)])
    result, report = (
        Table(spark, f"{tmp_path}/{name}").latest() for name in ("result", "report")
    )
    assert_rows_equal(result, report.drop("n_left_out"))


def test_relabelling_overwrites_both_tables(spark, awkward, tmp_path):
    def run() -> list:
        fitting.fit_and_label_points(spark, awkward.dir, str(tmp_path))
        return [
            collect_sorted_rows(Table(spark, f"{tmp_path}/{t}").latest())
            for t in ("centers", "labelled")
        ]

    assert run() == run()


def test_rescoring_overwrites_only_requested_day(
    spark, awkward, sample_tables, tmp_path
):
    def run(data, **options) -> dict:
        daily_scores = scoring.score_days_with_saved_centers(spark, data.dir, **options)
        return {row.pickup_date: row for row in daily_scores.collect()}

    day = date(2025, 3, 22)
    before = run(awkward, out_dir=str(tmp_path))
    after = run(sample_tables, out_dir=str(tmp_path), days=[day])
    assert after == before | {day: run(sample_tables)[day]} != before


def test_hourly_coreset_refresh_is_idempotent(spark, awkward, tmp_path):
    expected = collect_sorted_rows(
        summaries.refresh_hourly_coresets(spark, awkward.dir, str(tmp_path))
    )
    files = set(tmp_path.rglob("*"))
    assert_rows_equal(
        summaries.refresh_hourly_coresets(spark, awkward.dir, str(tmp_path)), expected
    )
    assert set(tmp_path.rglob("*")) == files


def test_trimming_accounts_for_every_reading(spark, awkward, tmp_path):
    scoring.trim_outliers(spark, awkward.dir, str(tmp_path))
    retained_df, removed_df = (
        Table(spark, f"{tmp_path}/{name}").latest() for name in ("kept", "removed")
    )
    columns = "reading_id", "read_ts", "string(coords)", "fault"
    combined_df = retained_df.selectExpr(*columns).union(
        removed_df.selectExpr(*columns)
    )
    assert_rows_equal(
        combined_df,
        tables.read_table(spark, awkward.dir, "readings").selectExpr(*columns),
    )
    reason_counts = {"outlier": 13, "null": 1, "wrong_dim": 3, "not_finite": 3}
    assert_rows_equal(removed_df.groupBy("reason").count(), reason_counts.items())


def test_quarantine_preserves_source_file_and_raw_text(spark, awkward, tmp_path):
    ingest.ingest_points_with_quarantine(spark, awkward.dir, str(tmp_path))
    valid_df, quarantined_df = (
        Table(spark, f"{tmp_path}/{name}").latest() for name in ("points", "quarantine")
    )
    lines = tables.read_table(spark, awkward.dir, "point_lines")
    assert_rows_equal(
        quarantined_df.select(*lines.columns),
        lines.join(valid_df, "line_id", "left_anti"),
    )


def test_rejected_datasets_and_requests_record_reasons(spark, awkward, empty, tmp_path):
    ingest.read_points(spark, awkward.dir, str(tmp_path))
    errors = dict(Table(spark, f"{tmp_path}/refused").latest().collect())
    assert errors.keys() == {"", "blank", "marked", "a/b c%2F*="}
    assert "11 lines are not" in errors[""]
    fitting.run_parameter_requests(spark, empty.dir, str(tmp_path))
    assert (
        "no points" in Table(spark, f"{tmp_path}/outcomes").latest().first().rejection
    )
