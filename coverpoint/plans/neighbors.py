"""Jobs that run distance joins and self-joins on large point tables."""

from pyspark.sql import DataFrame, SparkSession

from coverpoint.operators import neighbors
from coverpoint.operators.assignment import assign_to_centers
from coverpoint.operators.scoring import uncovered
from coverpoint.sources import tables


def ball_weights(spark: SparkSession, data_dir: str, radius: float = 5) -> DataFrame:
    """Count the households strictly within `radius` of each site."""
    weights_df = neighbors.ball_weights(tables.sites(spark, data_dir), radius)
    return weights_df.selectExpr("id AS site_id", "ball_weight")


def densest_point(spark: SparkSession, data_dir: str, radius: float = 20) -> DataFrame:
    """Return the site with the most households strictly within `radius`."""
    densest_df = neighbors.densest_point(tables.sites(spark, data_dir), radius)
    return densest_df.selectExpr("id AS site_id", "ball_weight")


def site_pairs_within_radius(
    spark: SparkSession, data_dir: str, radius: float = 5
) -> DataFrame:
    """Return the site pairs strictly within `radius`, as the edges of a neighbor graph."""
    pairs_df = neighbors.pairs_within(tables.sites(spark, data_dir), radius)
    return pairs_df.toDF("site_a", "site_b", "dist")


def closest_distinct_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest pair of readings with different coordinates."""
    pair_df = neighbors.closest_distinct_pair(tables.readings(spark, data_dir))
    return pair_df.toDF("reading_a", "reading_b", "dist")


def isolated_pickups(
    spark: SparkSession, data_dir: str, radius: float = 0.01, max_weight: int = 5
) -> DataFrame:
    """Find density-based outliers: pickups whose ball weight is at most `max_weight`."""
    isolated_df = neighbors.find_isolated_points(
        tables.pickups(spark, data_dir), radius, max_weight
    )
    return isolated_df.selectExpr("id AS pickup_id", "ball_weight")


def approx_ball_weights(
    spark: SparkSession, data_dir: str, radius: float = 0.005, error: float = 0.2
) -> DataFrame:
    """Estimate the density around each distinct pickup, with `error` as the radius tolerance."""
    weights_df = neighbors.approx_ball_weights(
        tables.pickups(spark, data_dir), radius, error
    )
    return weights_df.selectExpr("id AS pickup_id", "ball_weight").distinct()


def nearest_stand_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct pickup to its nearest stand, with no distance limit."""
    pickups_df = tables.distinct_pickups(spark, data_dir)
    stands_df = tables.stands(spark, data_dir)
    assigned_df = assign_to_centers(pickups_df, stands_df)
    return assigned_df.selectExpr("id AS pickup_id", "center_id AS stand_id", "dist")


def stand_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stand's nearest neighbor, to identify redundant and isolated stands."""
    stands_df = tables.stands(spark, data_dir)
    assigned_df = assign_to_centers(
        stands_df.withColumnRenamed("center_id", "id"), stands_df, exclude="id"
    )
    return assigned_df.selectExpr("id AS stand_id", "center_id AS neighbor_id", "dist")


def pickups_beyond_stand_reach(
    spark: SparkSession, data_dir: str, radius: float = 0.003
) -> DataFrame:
    """Return the distinct pickups that have no stand within `radius`."""
    uncovered_df = uncovered(
        tables.pickups(spark, data_dir), tables.stands(spark, data_dir), radius
    )
    return uncovered_df.selectExpr("id AS pickup_id", *tables.LAT_LON).distinct()
