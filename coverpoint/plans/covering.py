"""Jobs that select centers directly from the full table, without building a coreset."""

from pyspark.sql import DataFrame, SparkSession

from coverpoint.operators import greedy, planning, solver
from coverpoint.operators.assignment import assign_to_centers
from coverpoint.operators.nets import covering_net
from coverpoint.parameters import FitParameters
from coverpoint.sources import tables

_SOLUTION_COLUMNS = ("center_idx", "id AS site_id", "r_init", "r_final", "n_guesses")


def initial_radius(
    spark: SparkSession, data_dir: str, k: int = 10, z: int = 200
) -> DataFrame:
    """Compute a lower bound on the readings' optimal radius for `k` centers and `z` outliers."""
    prefix_size = FitParameters(k, z).picks_per_bucket
    return solver.initial_radius(tables.readings(spark, data_dir), prefix_size)


def greedy_cover(
    spark: SparkSession, data_dir: str, k: int = 10, r: float = 10
) -> DataFrame:
    """Greedily select up to `k` sites, each covering the most remaining households."""
    steps = greedy.greedy_cover(tables.sites(spark, data_dir), k, r)
    weight_cols = "ball_weight", "covered_weight", "uncovered_weight"
    return steps.selectExpr("center_idx", "id AS site_id", *weight_cols)


def extend_center_set(
    spark: SparkSession, data_dir: str, k: int = 5, r: float = 1000
) -> DataFrame:
    """Select up to `k` new depots to cover the most households not covered by existing ones."""
    depots = tables.center_set(spark, data_dir, "depots")
    steps = planning.extend_center_set(tables.sites(spark, data_dir), depots, k, r)
    return steps.selectExpr(
        "center_idx", "id AS site_id", "covered_weight", "uncovered_weight"
    )


def weighted_k_center(
    spark: SparkSession, data_dir: str, k: int = 6, z: int = 20, alpha: float = 0.0
) -> DataFrame:
    """Select up to `k` sites that cover all but `z` households."""
    centers = solver.weighted_k_center(tables.sites(spark, data_dir), k, z, alpha)
    return centers.selectExpr(*_SOLUTION_COLUMNS)


def weighted_k_center_by_district(
    spark: SparkSession, data_dir: str, k: int = 3, z: int = 10, alpha: float = 0.0
) -> DataFrame:
    """Select up to `k` sites per district that cover all but `z` of its households."""
    sites = tables.sites(spark, data_dir).where("district_id IS NOT NULL")
    centers = solver.weighted_k_center(sites, k, z, alpha, by="district_id")
    return centers.selectExpr("district_id", *_SOLUTION_COLUMNS)


def cover_at_fixed_radius(
    spark: SparkSession, data_dir: str, radius: float = 30
) -> DataFrame:
    """Assign each site to a center within `radius`, keeping centers more than `radius` apart."""
    sites = tables.sites(spark, data_dir)
    assigned = assign_to_centers(sites, covering_net(sites, radius))
    return assigned.selectExpr("id AS site_id", "center_id AS center_site_id", "dist")
