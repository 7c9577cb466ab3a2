"""Jobs that score points against saved center sets."""

import logging
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverpoint.functions.utc import utc_date
from coverpoint.operators import assignment, planning, scoring
from coverpoint.operators.groups import aggregate
from coverpoint.operators.points import (
    invalid_point_reason,
    is_valid_point,
    point_stats,
    valid_points,
)
from coverpoint.operators.selection import Budget
from coverpoint.runtime import write_and_reread
from coverpoint.sources import tables
from coverpoint.sources.store import JobOutputs
from coverpoint.sources.tables import PLANE_DIM, READING_DIM, SPECTRUM_DIM, center_set

log = logging.getLogger(__name__)

ONE_PERCENT = Fraction(1, 100)


def _assign_pickups_to_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs_df = center_set(spark, data_dir, "hubs")
    return assignment.assign_to_centers(tables.pickups(spark, data_dir), hubs_df)


def _load_readings_and_modes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.readings(spark, data_dir), center_set(
        spark, data_dir, "modes", READING_DIM
    )


def _load_spectra_and_codebook(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.spectra(spark, data_dir), center_set(
        spark, data_dir, "codebook", SPECTRUM_DIM
    )


def _load_sites_and_depots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.sites(spark, data_dir), center_set(spark, data_dir, "depots")


def _label_by_per_mille(found: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    per_mille_col = F.lit(list(per_mille))[F.col("budget_no")].alias("per_mille")
    return found.select(per_mille_col, "z", "objective")


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from every reading to every operating mode, for use as features."""
    pairs_df = assignment.distance_matrix(*_load_readings_and_modes(spark, data_dir))
    return pairs_df.selectExpr("id AS reading_id", "center_id", "squared_dist", "dist")


def assign_to_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct pickup to its nearest hub."""
    hubs_df = center_set(spark, data_dir, "hubs")
    assigned_df = assignment.assign_to_centers(
        tables.distinct_pickups(spark, data_dir), hubs_df
    )
    return assigned_df.selectExpr("id AS pickup_id", "center_id", "squared_dist")


def distance_to_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's outlier score: its distance to the nearest operating mode."""
    scored_df = assignment.distance_to_centers(
        *_load_readings_and_modes(spark, data_dir)
    )
    return scored_df.selectExpr("id AS reading_id", "dist")


def approx_assign_to_codebook(
    spark: SparkSession, data_dir: str, tolerance: float = 0.099
) -> DataFrame:
    """Assign each spectrum a codebook entry, by default less than 10% farther than the nearest."""
    spectra_df, codebook_df = _load_spectra_and_codebook(spark, data_dir)
    assigned_df = assignment.assign_to_centers(
        spectra_df, codebook_df, tolerance=tolerance
    )
    return assigned_df.selectExpr("id AS scan_id", "center_id", "dist")


def center_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups assigned to each hub."""
    hubs_df = center_set(spark, data_dir, "hubs")
    return scoring.center_weights(tables.pickups(spark, data_dir), hubs_df)


def farthest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spectrum farthest from its nearest codebook entry."""
    farthest_df = scoring.farthest_point(*_load_spectra_and_codebook(spark, data_dir))
    return farthest_df.selectExpr("id AS scan_id", "center_id", "squared_dist")


def top_outliers(spark: SparkSession, data_dir: str, z: int = 100) -> DataFrame:
    """Return the `z` pickups farthest from their nearest hub."""
    ranked_df = scoring.top_outliers(_assign_pickups_to_hubs(spark, data_dir), z)
    return ranked_df.selectExpr("outlier_rank", "id AS pickup_id", "dist")


def top_outliers_per_center(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the `n` farthest readings assigned to each operating mode, for inspection."""
    scored_df = assignment.assign_to_centers(*_load_readings_and_modes(spark, data_dir))
    ranked_df = scoring.top_outliers(scored_df, n, "center_id")
    return ranked_df.selectExpr("center_id", "outlier_rank", "id AS reading_id", "dist")


def clustering_objective(spark: SparkSession, data_dir: str, z: int = 100) -> DataFrame:
    """Compute the radius around the operating modes that covers all but `z` readings."""
    return scoring.objective(
        assignment.assign_to_centers(*_load_readings_and_modes(spark, data_dir)), z
    )


def objective_by_outlier_budget(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[int] = (0, 1, 10, 100, 1_000, 10_000, 100_000, 1_000_000),
) -> DataFrame:
    """Compute the hubs' covering radius over the pickups for each outlier budget."""
    objectives_df = scoring.compute_objectives(
        _assign_pickups_to_hubs(spark, data_dir), budgets
    )
    return objectives_df.selectExpr("int(z) AS z", "objective")


def approx_objective(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Estimate the hubs' covering radius in one pass, with relative rank error at most 1/20,000."""
    budgets = [Fraction(rate, 1000) for rate in per_mille]
    objectives_df = scoring.approx_objectives(
        _assign_pickups_to_hubs(spark, data_dir), budgets, accuracy=20_000
    )
    return _label_by_per_mille(objectives_df, per_mille)


def weighted_objective(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (0, 1, 10, 100)
) -> DataFrame:
    """Compute the depots' covering radius for each per-mille budget of uncovered households."""
    scored_df = assignment.assign_to_centers(*_load_sites_and_depots(spark, data_dir))
    objectives_df = scoring.compute_objectives(
        scored_df, [Fraction(rate, 1000) for rate in per_mille]
    )
    return _label_by_per_mille(objectives_df, per_mille)


def uncovered_sites(
    spark: SparkSession, data_dir: str, radius: float = 3000
) -> DataFrame:
    """Return the sites that have no depot within `radius`."""
    uncovered_df = scoring.uncovered(*_load_sites_and_depots(spark, data_dir), radius)
    return uncovered_df.selectExpr("id AS site_id", "weight")


def coverage_check(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[int] = (375, 750, 1500, 3000, 6000, 12000, 24000),
    z: int = 200,
) -> DataFrame:
    """Check for each radius whether the depots leave at most `z` households uncovered."""
    coverage_df = scoring.coverage(*_load_sites_and_depots(spark, data_dir), radii, z)
    return coverage_df.withColumn("radius", F.expr("int(radius)"))


def cluster_profiles(spark: SparkSession, data_dir: str, z: int = 100) -> DataFrame:
    """Compute each operating mode's size and spread, excluding the `z` farthest readings overall."""
    return scoring.cluster_profiles(*_load_readings_and_modes(spark, data_dir), z)


def outlier_share_by_fleet(
    spark: SparkSession, data_dir: str, z: Budget = ONE_PERCENT
) -> DataFrame:
    """Compute the fraction of each fleet's pickups that are outliers relative to the hubs."""
    return scoring.outlier_shares(
        _assign_pickups_to_hubs(spark, data_dir), z, "fleet_id"
    )


def trim_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    z: Budget = Fraction(1, 50),
) -> DataFrame:
    """Write the `z` farthest readings and all invalid ones to `removed`, and the rest to `kept`."""
    raw_df = tables.read_table(spark, data_dir, "readings")
    scored_df = write_and_reread(
        assignment.distance_to_centers(*_load_readings_and_modes(spark, data_dir))
    )
    flagged_df = scoring.flag_outliers(scored_df, z).withColumnRenamed(
        "id", "reading_id"
    )
    outliers_df = flagged_df.where("is_outlier").selectExpr(
        *raw_df.columns, "dist", "'outlier' AS reason"
    )
    validated_df = raw_df.selectExpr(
        "*", "NULL AS dist", f"{invalid_point_reason('coords', READING_DIM)} AS reason"
    )
    outputs = JobOutputs(spark, out_dir, "trimmed-readings")
    outputs.replace(
        "removed", outliers_df.union(validated_df.where("reason IS NOT NULL"))
    )
    inliers_df = outputs.replace(
        "kept", flagged_df.where("NOT is_outlier").drop("is_outlier")
    )
    return inliers_df.select("reading_id", "dist")


def score_days_with_saved_centers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] | None = None,
    z: int = 10,
) -> DataFrame:
    """Write nearest-hub distances partitioned by date, and return every stored date's objective.

    If `days` is given, only those partitions are scored and overwritten. A rising objective
    indicates drift.
    """
    centers_df = tables.read_table(spark, data_dir, "center_sets").where(
        "set_name = 'hubs'"
    )
    stats = point_stats(centers_df, PLANE_DIM).first()
    log.info("%d of the %d saved centers are usable", stats.n_valid, stats.n_rows)
    pickups_df = tables.pickups(spark, data_dir)
    pickups_df = pickups_df.withColumn("pickup_date", F.expr(utc_date("pickup_ts")))
    if days is not None:
        pickups_df = pickups_df.where(F.col("pickup_date").isin(*days))
    scored_df = assignment.assign_to_centers(
        pickups_df, valid_points(centers_df, PLANE_DIM)
    )
    scored_df = scored_df.withColumnRenamed("id", "pickup_id").drop("squared_dist")

    table = JobOutputs(spark, out_dir, "scored-days").table("scored_pickups")
    table.write(scored_df.hint("rebalance", "pickup_date"), partition_by="pickup_date")
    daily_df = scoring.objective(table.partitioned(), z, "pickup_date", with_max=True)
    return daily_df.select("pickup_date", "n_points", "max_dist", "objective")


def compare_center_sets(
    spark: SparkSession, data_dir: str, z: Budget = ONE_PERCENT
) -> DataFrame:
    """Rank all candidate center sets for the pickups by their objective."""
    candidates_df = tables.read_table(spark, data_dir, "center_sets").where(
        "point_table = 'pickups'"
    )
    valid_count_sql = f"int(count_if({is_valid_point('coords', PLANE_DIM)}))"
    pickups_df = tables.pickups(spark, data_dir)
    centers_df = valid_points(candidates_df, PLANE_DIM)
    ranked_df = planning.compare_center_sets(pickups_df, centers_df, "set_name", z)
    return aggregate(candidates_df, ["set_name"], n_centers=valid_count_sql).join(
        ranked_df, "set_name", "left"
    )


def center_removal_impact(
    spark: SparkSession, data_dir: str, z: Budget = ONE_PERCENT
) -> DataFrame:
    """Compute the leave-one-out objective for each hub."""
    hubs_df = center_set(spark, data_dir, "hubs")
    return planning.removal_impact(tables.pickups(spark, data_dir), hubs_df, z)


def assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how pickups move between clusters when the planned hubs replace the current ones."""
    current_df, planned_df = (
        center_set(spark, data_dir, name) for name in ("hubs", "hubs_next")
    )
    return planning.assignment_changes(
        tables.pickups(spark, data_dir), current_df, planned_df
    )


def improve_centers_by_swaps(
    spark: SparkSession, data_dir: str, z: Budget = ONE_PERCENT, max_steps: int = 3
) -> DataFrame:
    """Greedily swap current hubs for planned ones, applying the best swap at each step."""
    current_df, planned_df = (
        center_set(spark, data_dir, name) for name in ("hubs", "hubs_next")
    )
    pickups_df = tables.pickups(spark, data_dir)
    return planning.improve_by_swaps(pickups_df, current_df, planned_df, z, max_steps)
