"""Jobs that fit k centers with z outliers using a coreset."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coverpoint.operators import fit, stored, tuning
from coverpoint.operators.assignment import assign_to_centers
from coverpoint.operators.groups import aggregate, sorted_list
from coverpoint.operators.points import point_stats
from coverpoint.operators.scoring import flag_outliers
from coverpoint.parameters import FitParameters
from coverpoint.runtime import checkpoint
from coverpoint.sources import tables
from coverpoint.sources.store import JobOutputs, files_signature

log = logging.getLogger(__name__)

_SEARCH_COLUMNS = ("r_init", "r_final", "n_guesses")


def _count_valid_and_invalid(df: DataFrame, dim: int) -> tuple[int, int]:
    """Log validation stats for `coords` and return the valid and invalid row counts."""
    stats = point_stats(df, dim).first()
    n_invalid = stats.n_rows - stats.n_valid
    level = logging.WARNING if n_invalid else logging.INFO
    log.log(level, "%d rows left out: %s", n_invalid, stats.asDict())
    return stats.n_valid, n_invalid


def k_center_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameters: FitParameters = FitParameters(k=8, z=50),
) -> DataFrame:
    """Fit centers to the pickups and write them to the `centers` table."""
    raw_pickups = tables.read_table(spark, data_dir, "pickups")
    positions = raw_pickups.selectExpr("array(lat, lon) AS coords")
    n_points, n_invalid = _count_valid_and_invalid(positions, tables.PLANE_DIM)
    centers = fit.fit_centers(
        tables.pickup_points(raw_pickups), parameters, n_points=n_points
    )
    count_exprs = f"{n_points}L AS n_points", f"{n_invalid}L AS n_left_out"
    model = fit.as_centers(centers).selectExpr("*", *count_exprs)
    saved = JobOutputs(spark, out_dir, "pickup-centers").replace("centers", model)
    return saved.selectExpr(
        "center_idx", "id AS pickup_id", *tables.LAT_LON, *_SEARCH_COLUMNS
    )


def fit_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameters: FitParameters = FitParameters(k=10, z=50),
) -> DataFrame:
    """Fit and score the readings. The saved `report` also includes the invalid row count."""
    raw_readings = tables.read_table(spark, data_dir, "readings")
    n_points, n_invalid = _count_valid_and_invalid(raw_readings, tables.READING_DIM)
    readings = tables.reading_points(raw_readings)
    parameters = parameters.sized_for(n_points)
    centers = checkpoint(fit.fit_centers(readings, parameters, n_points=n_points))
    report = fit.describe_fit(readings, centers, parameters)
    report = report.selectExpr("*", f"{n_invalid}L AS n_left_out")
    return (
        JobOutputs(spark, out_dir, "fit-report")
        .replace("report", report)
        .drop("n_left_out")
    )


def fit_and_label_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameters: FitParameters = FitParameters(k=8, z=20),
) -> DataFrame:
    """Fit the readings, writing the centers to `centers` and cluster assignments to `labelled`."""
    readings = tables.readings(spark, data_dir)
    outputs = JobOutputs(spark, out_dir, "labelled-readings")
    centers = outputs.replace(
        "centers", fit.as_centers(fit.fit_centers(readings, parameters))
    )
    flagged = flag_outliers(assign_to_centers(readings, centers), parameters.z)
    labels = flagged.selectExpr(
        "id AS reading_id", "int(center_id) AS center_idx", "dist", "is_outlier"
    )
    return outputs.replace("labelled", labels)


def k_center_outliers_by_fleet(
    spark: SparkSession,
    data_dir: str,
    parameters: FitParameters = FitParameters(k=3, z=5),
) -> DataFrame:
    """Fit and score each fleet's pickups independently."""
    pickups = tables.pickups(spark, data_dir).where("fleet_id IS NOT NULL")
    fits = fit.fit_centers(pickups, parameters, "fleet_id")
    return fit.score_fits(pickups, fits, parameters.k, parameters.z, "fleet_id")


def k_center_outliers_weighted(
    spark: SparkSession,
    data_dir: str,
    parameters: FitParameters = FitParameters(k=12, z=20),
) -> DataFrame:
    """Fit the sites that have households, with z measured in households."""
    centers = fit.fit_centers(
        tables.sites(spark, data_dir).where("weight > 0"), parameters
    )
    return centers.selectExpr(
        "center_idx", "id AS site_id", "covered_weight", "r_final", "n_guesses"
    )


def radius_search_trace(
    spark: SparkSession,
    data_dir: str,
    parameters: FitParameters = FitParameters(k=5, z=20),
) -> DataFrame:
    """Trace each iteration of the radius search for a fit of the readings."""
    return fit.radius_search_trace(tables.readings(spark, data_dir), parameters)


def resume_fit_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameters: FitParameters = FitParameters(k=6, z=20),
) -> DataFrame:
    """Fit the spectra from a saved `coreset`, building it first if it does not exist.

    A saved coreset is ignored if its source files have changed since it was written.
    """
    coresets = JobOutputs(spark, out_dir, "resumable-fit").table("coreset")
    source_path = tables.table_path(data_dir, "spectra")
    coreset_args = (
        parameters,
        source_path,
        coresets,
        files_signature(spark, source_path),
    )
    try:
        centers = stored.resume_fit(*coreset_args)
    except stored.CoresetNotFoundError:
        stored.save_coreset(tables.spectra(spark, data_dir), *coreset_args)
        centers = stored.resume_fit(*coreset_args)
    return centers.selectExpr("center_idx", "id AS scan_id", *_SEARCH_COLUMNS)


def daily_fits_from_hourly_coresets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameters: FitParameters = FitParameters(k=8, z=20),
) -> DataFrame:
    """Write hourly coresets of the pickups, then fit daily centers using only that table."""
    pickups = tables.pickups(spark, data_dir)
    hourly = stored.build_hourly_coresets(
        pickups, "pickup_ts", parameters.picks_per_bucket
    )
    saved = JobOutputs(spark, out_dir, "daily-fits").replace("hourly_coresets", hourly)
    centers = stored.fit_daily_centers(saved, parameters, "pickup_date")
    return centers.selectExpr(
        "pickup_date", "center_idx", "id AS pickup_id", "r_final", "n_guesses"
    )


def run_parameter_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the readings for each request, writing results and rejection reasons to `outcomes`."""
    requests = tables.read_table(spark, data_dir, "run_requests")
    outcomes = tuning.run_requests(tables.readings(spark, data_dir), requests)
    saved = JobOutputs(spark, out_dir, "parameter-requests").replace(
        "outcomes", outcomes
    )
    result_cols = "n_centers", "r_final", "n_guesses", "objective"
    return saved.selectExpr("request_id", "rejection IS NULL AS ok", *result_cols)


def best_of_random_starts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameters: FitParameters = FitParameters(k=8, z=20),
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Fit the readings once per seed to compare results, writing the best fit to `best_centers`."""
    runs = tuning.fit_random_starts(tables.readings(spark, data_dir), parameters, seeds)
    best = fit.as_centers(runs.where("is_best"))
    JobOutputs(spark, out_dir, "random-starts").replace("best_centers", best)
    run_summaries = aggregate(
        runs, ["seed", "objective", "is_best"], center_ids=sorted_list("id")
    )
    return run_summaries.select("seed", "center_ids", "objective", "is_best")
