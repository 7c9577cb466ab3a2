"""Exactly-once streaming sinks for versioned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coverpoint.operators.groups import join_on
from coverpoint.sources.store import Table


def write_changes(
    changes: DataFrame, table: Table, keys: Sequence[str] = ()
) -> DataStreamWriter:
    """Upsert each micro-batch's changed rows by `keys`, or append them if `keys` is empty.

    The batch id is used as the table version, so replaying a batch after a restart is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # Spark commits a micro-batch's state only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        elif keys:
            table.upsert(batch_df, keys, batch_id)
        else:
            table.write(batch_df, batch_id)

    return changes.writeStream.outputMode("update").foreachBatch(write_batch)


def append_new_keys(
    df: DataFrame, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    """Deduplicate each micro-batch by `keys` and append rows whose key is not yet in `table`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = batch_df.dropDuplicates(list(keys))
        if table.versions():
            new_rows = join_on(
                new_rows, table.history().select(*keys), keys, "left_anti"
            )
        table.write(new_rows, batch_id)

    return df.writeStream.foreachBatch(write_batch)
