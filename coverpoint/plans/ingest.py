"""Jobs that load, validate and bucket points."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from coverpoint.operators import points
from coverpoint.parameters import FitParameters
from coverpoint.runtime import create_small_df, new_work_folder
from coverpoint.sources import tables, text
from coverpoint.sources.store import JobOutputs
from coverpoint.text_run import cluster_text_folder

log = logging.getLogger(__name__)

_CONCURRENT_RUNS = 6
_REPORT_METRICS = (
    "n_points",
    "n_centers",
    "r_init",
    "r_final",
    "n_guesses",
    "objective",
    "seconds",
)
_REPORTS_SCHEMA = (
    "dataset string, path string, k int, z int, n_buckets int, error string, n_points bigint, "
    "n_centers int, r_init double, r_final double, n_guesses int, objective double, "
    "seconds map<string, double>"
)


def cluster_text_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameters: FitParameters = FitParameters(k=8, z=20, n_buckets=64),
) -> DataFrame:
    """Write each dataset to a landing directory as text files and cluster it independently.

    A dataset with malformed lines fails without affecting the others. The `reports` table records
    each dataset's error, or its timings on success.
    """
    lines, landing_dir = _land_text_files(spark, data_dir)

    def cluster_dataset(dataset: str) -> tuple:
        path = text.landed_dataset_path(landing_dir, dataset)
        request = dataset, path, parameters.k, parameters.z, parameters.n_buckets
        try:
            report = cluster_text_folder(spark, path, parameters, line_sep="\n")
        except text.MalformedPoints as error:
            log.warning("dataset %r was not clustered: %s", dataset, error)
            return *request, str(error)
        log.info("dataset %r:\n%s", dataset, report)
        return *request, None, *(getattr(report, name) for name in _REPORT_METRICS)

    datasets = (
        row.dataset for row in lines.select("dataset").distinct().toLocalIterator()
    )
    with ThreadPoolExecutor(_CONCURRENT_RUNS) as pool:
        reports = create_small_df(
            spark, pool.map(cluster_dataset, datasets), _REPORTS_SCHEMA
        )
    saved = JobOutputs(spark, out_dir, "text-runs").replace("reports", reports)
    return saved.selectExpr(
        "dataset",
        "error IS NULL AS ok",
        "n_points",
        "r_init",
        "r_final",
        "n_guesses",
        "objective",
    )


def read_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each dataset's text files into `points`, or record its error in `refused`."""
    _, landing_dir = _land_text_files(spark, data_dir)
    loaded = text.load_landed_datasets(spark, landing_dir)
    outputs = JobOutputs(spark, out_dir, "loaded-points")
    rejected = loaded.verdicts.where("error IS NOT NULL").select("dataset", "error")
    for dataset, error in outputs.replace("refused", rejected).toLocalIterator():
        log.warning("dataset %r was refused: %s", dataset, error)
    return outputs.replace("points", loaded.points.withColumnRenamed("id", "point_no"))


def ingest_points_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid lines to `points`, and invalid lines with their failure reason to `quarantine`."""
    lines = text.classify_lines(tables.read_table(spark, data_dir, "point_lines"))
    outputs = JobOutputs(spark, out_dir, "triaged-points")
    valid = outputs.replace("points", lines.where("status = 'ok'").drop("line_text"))
    quarantined = outputs.replace(
        "quarantine", lines.where("status != 'ok'").drop("coords")
    )
    saved = valid.unionByName(quarantined, allowMissingColumns=True)
    return saved.select("line_id", "dataset", "status", "coords")


def point_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid readings, and the invalid ones by failure reason."""
    return points.point_stats(
        tables.read_table(spark, data_dir, "readings"), tables.READING_DIM
    )


def bucket_points(spark: SparkSession, data_dir: str, n_buckets: int = 32) -> DataFrame:
    """Assign the readings to buckets by id modulo `n_buckets`."""
    bucketed = points.bucket_points(tables.readings(spark, data_dir), n_buckets)
    return bucketed.selectExpr("id AS reading_id", "bucket")


def seeded_bucket_split(
    spark: SparkSession,
    data_dir: str,
    n_buckets: int = 16,
    seeds: tuple[int, int] = (7, 8),
) -> DataFrame:
    """Assign the deduplicated pickups to balanced buckets, independently for each of two seeds."""
    bucketed = tables.distinct_pickups(spark, data_dir).select("id")
    for bucket_col, seed in zip(("bucket", "bucket_other_seed"), seeds):
        bucketed = points.bucket_points(bucketed, n_buckets, seed, bucket_col)
    return bucketed.withColumnRenamed("id", "pickup_id")


def _land_text_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    lines = tables.read_table(spark, data_dir, "point_lines")
    landing_dir = new_work_folder(spark, "landing")
    text.land_lines(lines, landing_dir)
    return lines, landing_dir
