"""Helpers for running NumPy kernels on groups or chunks of rows within Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampType

from coverpoint.runtime import task_count

# Takes a group as an Arrow table. Returns its result columns by name, or an empty dict for no rows.
Kernel = Callable[..., dict[str, Any]]

# Key types with the same equality semantics in Arrow and Spark.
_SIMPLE_KEY_TYPES = (IntegralType, DateType, TimestampType)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    n_tasks: int | None = None,
    evenly: bool = False,
) -> DataFrame:
    """Apply `kernel` to each group, returning the keys and the kernel's output columns.

    The caller must bound group sizes. Pass `n_tasks` if there may be many groups. They are then
    sent to Python in shared batches, since per-group transfer overhead dominates for small groups.

    Hash partitioning may assign several large groups to one task. With `evenly`, balanced range
    partitioning is used instead when tasks outnumber cores, at the cost of an extra scan of `df`.
    """
    keys, output_schema = list(keys), _build_output_schema(df, keys, schema)
    run_kernel = _wrap_kernel_with_keys(kernel, keys, output_schema)
    if n_tasks is not None:
        use_range_partitioning = evenly and n_tasks > task_count(df)
        df = (df.repartitionByRange if use_range_partitioning else df.repartition)(
            n_tasks, *keys
        )
    if n_tasks is None or not all(
        isinstance(output_schema[key].dataType, _SIMPLE_KEY_TYPES) for key in keys
    ):
        return df.groupBy(*map(F.expr, keys)).applyInArrow(
            lambda group: run_kernel(group), output_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            batch
            for group in _iter_sorted_groups(batches, keys)
            for batch in run_kernel(group).to_batches()
        )
        for chunk in iter_chunks(results, 10_000):
            yield from chunk.combine_chunks().to_batches()

    return df.sortWithinPartitions(*keys).mapInArrow(process_partition, output_schema)


def apply_per_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Like `apply_per_group`, but the kernel also receives the rows of `right` with the same key."""
    output_schema = _build_output_schema(left, keys, schema)
    key_exprs = [F.expr(key) for key in keys]
    run_kernel = _wrap_kernel_with_keys(kernel, keys, output_schema)
    # Re-alias the columns, which are ambiguous to Spark if both sides derive from the same table.
    cogrouped = left.groupBy(*key_exprs).cogroup(
        right.toDF(*right.columns).groupBy(*key_exprs)
    )
    return cogrouped.applyInArrow(
        lambda left_group, right_group: run_kernel(left_group, right_group),
        output_schema,
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `chunk_size` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def group_row_indices(table: pa.Table, keys: Sequence[str]) -> list[np.ndarray]:
    """Return the ascending row indices of each group in an in-memory Arrow table."""
    row_indices = np.arange(table.num_rows)
    if not keys:
        return [row_indices]
    indexed = table.select(keys).append_column("_row", pa.array(row_indices))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    index_lists = groups["_row_list"].combine_chunks()
    return np.split(index_lists.values.to_numpy(), index_lists.offsets.to_numpy()[1:-1])


def _build_output_schema(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )


def _wrap_kernel_with_keys(
    kernel: Kernel, keys: Sequence[str], output_schema: StructType
) -> Callable[..., pa.Table]:
    arrow_schema = to_arrow_schema(output_schema)

    def run_kernel(group: pa.Table, *other_groups: pa.Table) -> pa.Table:
        columns = kernel(group, *other_groups) if group.num_rows else {}
        if not columns:
            return arrow_schema.empty_table()
        n_rows = len(next(iter(columns.values())))
        key_columns = {key: pa.repeat(group[key][0], n_rows) for key in keys}
        return pa.table(key_columns | columns, arrow_schema)

    return run_kernel


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Split batches that are sorted by `keys` into one table per key."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        previous = buffer[-1] if buffer else batch
        is_group_start = np.zeros(len(batch), dtype=bool)
        for key in keys:
            values = pa.concat_arrays([previous[key].slice(0, 1), batch[key]])
            is_group_start |= np.diff(values.dictionary_encode("encode").indices) != 0
        offset = 0
        for boundary in np.flatnonzero(is_group_start):
            yield pa.Table.from_batches(
                [*buffer, batch.slice(offset, boundary - offset)]
            )
            buffer, offset = [], boundary
        buffer.append(batch.slice(offset))
    if buffer:
        yield pa.Table.from_batches(buffer)
