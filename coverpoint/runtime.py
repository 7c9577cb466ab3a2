"""Plan size thresholds, the shared working directory and fault-tolerant materialization."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class PlanThreshold:
    """A session config threshold that selects between two plans with the same exact result."""

    key: str
    default: int

    def of(self, frame: DataFrame) -> int:
        return int(frame.sparkSession.conf.get(self.key, str(self.default)))


# Max numeric values from one group that a Python task may hold. Larger groups are sharded.
MAX_TASK_VALUES = PlanThreshold("spark.coverpoint.taskValues", 32_000_000)
# Max numeric values that one task sorts across multiple groups. Larger tables get more tasks.
MAX_GROUPED_VALUES = PlanThreshold("spark.coverpoint.groupedValues", 2_000_000)
# Max numeric values to broadcast. Larger tables use a shuffle join.
MAX_BROADCAST_VALUES = PlanThreshold("spark.coverpoint.broadcastValues", 2_000_000)
# Max center coordinates to inline in a query. The JVM does not JIT-compile oversized methods.
MAX_INLINE_VALUES = PlanThreshold("spark.coverpoint.inlineValues", 128)
# Max size (rows squared times dimensions) of a covering problem solved in a single task.
MAX_SOLVER_WORK = PlanThreshold("spark.coverpoint.solverWork", 2**31)
# Max rows per side that one join key may send to a task in a many-to-many join.
LANE_ROWS = PlanThreshold("spark.coverpoint.laneRows", 2048)
# Max rows that one task may sort to find the value at a given rank.
MAX_SORT_ROWS = PlanThreshold("spark.coverpoint.sortRows", 200_000)

_VALUES_PER_PARTITION = 16_000_000


def task_count(frame: DataFrame, n_values: float = 0) -> int:
    """Return a partition count for compute-heavy work, which AQE would coalesce by byte size."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(n_values / _VALUES_PER_PARTITION))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="coverpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for one job run."""
    return f"{get_shared_folder(spark)}/coverpoint/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_and_reread(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet, which is smaller than a checkpoint and has accurate size stats.

    A checkpoint inherits its plan's size estimate. Iterative self-joins multiply these estimates
    until the optimizer spends its time on arithmetic with millions of digits.
    """
    path = new_work_folder(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint_and_measure(
    frame: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and, in the same job, evaluate `n_rows` and other SQL aggregates."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    materialized_df = save(
        frame.observe(observation, F.expr("count(1) AS n_rows"), *metrics)
    )
    return materialized_df, observation.get


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within a block. It must be deterministic, as lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that needs no Python workers. Short rows are padded with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
