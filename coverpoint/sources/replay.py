"""Replay a stored table in arrival order to backfill an incremental or streaming job."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coverpoint.parameters import require_integer
from coverpoint.sources.store import JobOutputs

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def split_by_arrival_time(
    df: DataFrame, ts_col: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into `n_batches` equal-length time ranges on the timestamp column `ts_col`."""
    require_integer("n_batches", n_batches, 1)
    bound_exprs = (
        f"coalesce(unix_micros({agg}({ts_col})), 0)" for agg in ("min", "max")
    )
    min_ts, max_ts = df.selectExpr(*bound_exprs).first()
    duration = max_ts - min_ts + 1
    for batch_id in range(n_batches):
        start, end = (
            min_ts + duration * i // n_batches for i in (batch_id, batch_id + 1)
        )
        predicate = f"{ts_col} >= timestamp_micros({start}) AND {ts_col} < timestamp_micros({end})"
        yield df.where(predicate + ("" if batch_id else f" OR {ts_col} IS NULL"))


def split_by_file(lines: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Hash-partition `lines` into `n_batches` batches, keeping each file's lines together."""
    require_integer("n_batches", n_batches, 1)
    batch_expr = f"pmod(xxhash64(dataset, file_name), {n_batches})"
    return (lines.where(f"{batch_expr} = {batch_id}") for batch_id in range(n_batches))


def run_available_now(
    writer: DataStreamWriter, outputs: JobOutputs, state_partitions: int | None = None
) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop.

    `state_partitions` is fixed when the query first starts. It defaults to the session's shuffle
    partition count, capped at one per core in local mode, which cannot scale out. Spark reads this
    value only from the session config, so the config is overridden while the query starts.
    """
    spark = outputs.spark
    original_partitions = outputs.spark.conf.get(_SHUFFLE_PARTITIONS)
    if state_partitions is None and spark.sparkContext.master.startswith("local"):
        state_partitions = min(
            int(original_partitions), spark.sparkContext.defaultParallelism
        )
    spark.conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
    try:
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=outputs.path("checkpoint")
        )
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    ts_col: str,
    n_batches: int,
    outputs: JobOutputs,
    job: Callable[[DataFrame], DataStreamWriter],
    state_partitions: int | None = None,
    trigger_bytes: int = 256 << 30,
) -> None:
    """Write `df` to an inbox table one batch at a time, running the streaming `job` after each.

    Batches that a previous run committed to the same inbox are not written again. A batch larger
    than `trigger_bytes` is processed over several triggers, which limits how many partial
    summaries are merged into a single key's state at once.
    """
    inbox = outputs.table("inbox")
    for batch_id, batch_df in enumerate(split_by_arrival_time(df, ts_col, n_batches)):
        input_glob = inbox.write(batch_df, version=batch_id).committed_glob()
        reader = df.sparkSession.readStream.option("maxBytesPerTrigger", trigger_bytes)
        run_available_now(
            job(reader.schema(df.schema).parquet(input_glob)), outputs, state_partitions
        )
