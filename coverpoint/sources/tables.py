"""Schemas and readers that load the jobs' Parquet inputs as point tables or center tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverpoint.functions.geometry import is_finite
from coverpoint.operators.points import valid_points, with_dimension

READING_DIM = 7
SPECTRUM_DIM = 48
EMBEDDING_DIM = 64
PLANE_DIM = 2

# Select expressions that unpack `coords` into latitude and longitude in geospatial tables.
LAT_LON = ("coords[0] AS lat", "coords[1] AS lon")

SCHEMAS = {
    "pickups": (
        "pickup_id bigint, fleet_id bigint, pickup_ts timestamp, received_ts timestamp, "
        "lat double, lon double"
    ),
    "stands": "stand_id bigint, lat double, lon double",
    "point_lines": "line_id bigint, dataset string, file_name string, line_text string",
    "readings": "reading_id bigint, read_ts timestamp, coords array<double>, fault boolean",
    "spectra": "scan_id bigint, scan_ts timestamp, coords array<float>, material string",
    "demand_sites": "site_id bigint, district_id bigint, coords array<double>, weight bigint",
    "center_sets": "center_id bigint, set_name string, point_table string, coords array<double>",
    "run_requests": "request_id bigint, k int, z int, n_buckets int, alpha double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _to_valid_geo_points(table: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with finite `lat` and `lon`, and pack them into `coords` as raw degrees."""
    valid_df = table.where(f"{is_finite('lat')} AND {is_finite('lon')}")
    return with_dimension(
        valid_df.selectExpr(*columns, "array(lat, lon) AS coords"), PLANE_DIM
    )


def pickup_points(table: DataFrame) -> DataFrame:
    """Convert batch or streaming pickups to valid points, without deduplicating them."""
    return _to_valid_geo_points(
        table, "pickup_id AS id", "fleet_id", "pickup_ts", "received_ts"
    )


def reading_points(table: DataFrame) -> DataFrame:
    """Convert batch or streaming sensor readings to valid points."""
    return valid_points(table.withColumnRenamed("reading_id", "id"), READING_DIM)


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_points(read_table(spark, data_dir, "pickups"))


def distinct_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated pickups. Redelivered records are identical in every column."""
    locations = read_table(spark, data_dir, "pickups").select("pickup_id", "lat", "lon")
    return _to_valid_geo_points(locations.distinct(), "pickup_id AS id")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_points(read_table(spark, data_dir, "readings"))


def spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    table = read_table(spark, data_dir, "spectra").withColumnRenamed("scan_id", "id")
    return valid_points(table, SPECTRUM_DIM)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = read_table(spark, data_dir, "embeddings")
    return valid_points(
        table.selectExpr("vec_id AS id", "embedding AS coords", "label"), EMBEDDING_DIM
    )


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    table = read_table(spark, data_dir, "demand_sites").withColumnRenamed(
        "site_id", "id"
    )
    return valid_points(table, PLANE_DIM)


def stands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _to_valid_geo_points(
        read_table(spark, data_dir, "stands"), "stand_id AS center_id"
    )


def center_set(
    spark: SparkSession, data_dir: str, name: str, dim: int = PLANE_DIM
) -> DataFrame:
    """Read the valid centers of the saved center set `name`."""
    table = read_table(spark, data_dir, "center_sets").where(F.col("set_name") == name)
    return valid_points(table.selectExpr("center_id", "coords"), dim)
