"""Streaming ingestion of point files as they arrive in a directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coverpoint.functions.parsing import parse_lines
from coverpoint.sources.store import Table


def ingest_lines(
    lines: DataFrame, points: Table, quarantine: Table
) -> DataStreamWriter:
    """Parse a stream of `line_text` and append valid rows to `points` as `coords`.

    Malformed lines are appended unchanged to `quarantine`. Both writes use the batch id as their
    version, so if the query fails between them, the retry commits only the missing one.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch_df).persist()
        try:
            points.write(parsed.where("coords IS NOT NULL").drop("line_text"), batch_id)
            quarantine.write(parsed.where("coords IS NULL").drop("coords"), batch_id)
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(write_batch)
