"""Helpers for converting test data between NumPy, DuckDB and Spark and comparing results."""

import io
import math
import uuid
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coverpoint.plans import shared_sql
from coverpoint.runtime import create_small_df
from coverpoint.sources.tables import SCHEMAS
from tests.brute_force import Points


class TableFixture:
    """A directory of Parquet tables exposed as DuckDB views."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)
        self.db = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
        self.db.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self.db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")

    def rows(self, query: str) -> list[tuple]:
        return self.db.execute(query).fetchall()

    def groups(
        self, source: str, key: str = "NULL", weight: str = "1", where: str = "true"
    ) -> dict:
        """Return points grouped by `key` from a subquery with `id` and `coords` columns."""
        query = f"SELECT {key}, list(coords), list({weight}), list(id) FROM {source}"
        return {
            row[0]: Points.of(*row[1:])
            for row in self.rows(f"{query} WHERE {where} GROUP BY 1")
        }

    def points(self, source: str, weight: str = "1", where: str = "true") -> Points:
        return self.groups(source, "NULL", weight, where).get(
            None, Points.of(np.empty((0, 1)))
        )

    def centers(self, name: str, dim: int = 2) -> Points:
        return self.points(
            f"(SELECT center_id AS id, coords FROM {shared_sql.center_set(name, dim)})"
        )


def make_points_df(
    spark: SparkSession, points: Points, weighted: bool = False, **keys
) -> DataFrame:
    """Create a points DataFrame in shuffled row order, with `keys` as extra integer columns."""
    columns = [points.ids.tolist(), points.coords.tolist(), points.weights.tolist()]
    rows = list(
        zip(*columns, *(np.asarray(values).tolist() for values in keys.values()))
    )
    shuffled_rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    schema = ", ".join(
        ["id long, coords array<double>, weight long", *(f"{k} long" for k in keys)]
    )
    df = create_small_df(spark, shuffled_rows, schema)
    return df if weighted else df.drop("weight")


def make_centers_df(spark: SparkSession, centers: Points, **keys) -> DataFrame:
    return make_points_df(spark, centers, **keys).withColumnRenamed("id", "center_id")


def make_lattice_points(
    n: int, seed: int, dim: int = 2, width: int = 30, weighted: bool = False
) -> Points:
    """Generate integer points, so ties, duplicates and distances equal to a radius are common."""
    rng = np.random.default_rng(seed)
    coords = rng.integers(-width // 2, width // 2, (n, dim)) * rng.choice(
        [1, 1, 1, 1, 6], (n, 1)
    )
    ids = rng.choice(np.arange(-3 * n, 3 * n), n, replace=False)
    return Points.of(coords, rng.choice([0, 1, 1, 2, 9], n) if weighted else None, ids)


def _to_python_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list | np.ndarray):
        return tuple(map(_to_python_value, value))
    return value.item() if isinstance(value, np.generic) else value


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows into a sorted list of tuples of native Python values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(map(_to_python_value, row)) for row in result]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual, expected, tolerance: float = 0.0) -> None:
    """Assert row equality, ignoring order. Doubles must match exactly unless `tolerance` is set."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), (actual[:5], expected[:5])
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=tolerance))
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by `action`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
