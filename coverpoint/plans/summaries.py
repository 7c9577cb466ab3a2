"""Jobs that summarize a table with farthest-first samples and coresets."""

from pyspark.sql import DataFrame, SparkSession

from coverpoint.operators import fit, stored, traversal, tuning
from coverpoint.sources import tables
from coverpoint.sources.replay import split_by_arrival_time
from coverpoint.sources.store import JobOutputs


def farthest_first(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Select a diverse sample of spectra, which is also a k-center solution without outliers."""
    sample_df = traversal.farthest_first(tables.spectra(spark, data_dir), size)
    return sample_df.selectExpr("pick_idx", "id AS scan_id", "gap")


def farthest_first_by_fleet(
    spark: SparkSession, data_dir: str, size: int = 8
) -> DataFrame:
    """Select a farthest-first sample of pickups per fleet to outline its service area."""
    pickups_df = tables.pickups(spark, data_dir).where("fleet_id IS NOT NULL")
    sample_df = traversal.farthest_first(pickups_df, size, "fleet_id")
    return sample_df.selectExpr("fleet_id", "pick_idx", "id AS pickup_id", "gap")


def embedding_representatives_by_label(
    spark: SparkSession, data_dir: str, size: int = 6
) -> DataFrame:
    """Select diverse embeddings per label, weighted by the number of vectors each represents."""
    sample_df = traversal.farthest_first(
        tables.embeddings(spark, data_dir), size, "label"
    )
    return sample_df.selectExpr("label", "pick_idx", "id AS vec_id", "weight")


def weighted_coreset(
    spark: SparkSession, data_dir: str, size: int = 32, n_buckets: int = 64
) -> DataFrame:
    """Build a weighted coreset of the pickups, with each representative's covering radius."""
    coreset_df = fit.weighted_coreset(tables.pickups(spark, data_dir), size, n_buckets)
    return coreset_df.selectExpr(
        "bucket", "pick_idx", "id AS pickup_id", *tables.LAT_LON, "weight", "reach"
    )


def merge_coresets(
    spark: SparkSession, data_dir: str, size: int = 48, n_buckets: int = 64
) -> DataFrame:
    """Build a coreset of the readings per bucket, then merge them into a single coreset."""
    coresets_df = fit.weighted_coreset(
        tables.readings(spark, data_dir), size, n_buckets
    )
    return fit.merge_coresets(coresets_df, size).selectExpr(
        "pick_idx", "id AS reading_id", "weight"
    )


def radius_by_center_count(
    spark: SparkSession, data_dir: str, max_k: int = 24, z: int = 100
) -> DataFrame:
    """Compute the readings' covering radius for each k up to `max_k`, to help choose k."""
    curve_df = tuning.radius_by_center_count(tables.readings(spark, data_dir), max_k, z)
    return curve_df.selectExpr("k", "id AS reading_id", "radius", "objective")


def refresh_hourly_coresets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 29,
    n_batches: int = 3,
) -> DataFrame:
    """Load the pickups incrementally in arrival order, upserting a coreset for each hour."""
    outputs = JobOutputs(spark, out_dir, "hourly-coresets")
    archive_table = outputs.table("archive")
    coresets_table = outputs.table("hourly_coresets")
    source_df = tables.read_table(spark, data_dir, "pickups")
    for batch_id, batch_df in enumerate(
        split_by_arrival_time(source_df, "received_ts", n_batches)
    ):
        points_df = tables.pickup_points(batch_df)
        stored.upsert_hourly_coresets(
            points_df, batch_id, "pickup_ts", size, archive_table, coresets_table
        )
    current_df = coresets_table.upserted(["hour_start"])
    return current_df.selectExpr("hour_start", "pick_idx", "id AS pickup_id", "weight")
