"""Exact substring deduplication: remove long repeated byte strings using per-shard suffix arrays.

A single corpus-wide suffix array cannot be distributed, and arbitrary sharding would miss
cross-shard repeats. Texts are therefore split into segments so that equal windows share an anchor
(a minimizer), and segments are partitioned by anchor. Non-periodic segments with a unique anchor
cannot contain a repeat and are filtered out. Identical segments are deduplicated before sharding.
"""

import math
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverpoint.llm.frames import (
    Workspace,
    join_doc_results,
    document_key,
    intermediates,
    n_rows,
    materialize_results,
)
from coverpoint.llm.kernels.external import create_spill_file
from coverpoint.llm.kernels.induced_sort import MAX_LCP_LIMIT
from coverpoint.llm.kernels.ragged import chunk_by_bytes
from coverpoint.llm.kernels.segments import Shard, split_into_segments

# Small enough for a chunk's hashes to fit in the CPU cache.
_HASHED_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 4_000_000,
    memory_suffixes: int = 1 << 19,
    max_variants: int = 2_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches may occur within one
    text and may overlap, but never cross text boundaries. All occurrences are removed, including
    the first, and matching uses the original input only. Segments with the same anchor and 64-bit
    digest are assumed to be equal.

    Sets `kept`, the remaining bytes, which may include partial characters, and `removed`, the
    sorted maximal removed spans (start, end). Other columns pass through. Every row is preserved
    and treated as a separate text, so duplicate rows match each other. Texts shorter than
    `min_bytes` are unchanged. Empty input produces empty output.

    The other parameters only affect performance. Each task sorts a shard of about `shard_bytes`,
    holding `memory_suffixes` suffixes in memory and spilling the rest to disk. Skewed anchors, with
    more than `max_variants` distinct segments, are split using longer anchors before sharding.
    """
    if (
        not 1 <= min_bytes <= MAX_LCP_LIMIT
        or min(shard_bytes, memory_suffixes, max_variants) < 1
    ):
        raise ValueError(
            f"sizes must be at least 1, and min_bytes at most {MAX_LCP_LIMIT}"
        )
    texts = docs.select(
        document_key().alias("key"),
        F.lit(0).alias("start"),
        _text_bytes().alias("data"),
    )
    with intermediates(docs.sparkSession, "repeats") as workspace:
        finder = _RepeatFinder(
            workspace, min_bytes, shard_bytes, memory_suffixes, max_variants
        )
        spans = finder.repeated_spans(texts, anchor_length=math.ceil(min_bytes * 0.32))
        removed_spans = materialize_results(
            _merge_spans(spans), "repeated-spans", "2 + size(spans)"
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        remaining_bytes = F.when(result.isNull(), _text_bytes()).otherwise(
            _remove_spans(spans)
        )
        return {"kept": remaining_bytes, "removed": spans}

    return join_doc_results(docs, removed_spans, build_output_columns)


class _RepeatFinder:
    """Finds spans (key, start, length) of repeated windows in text fragments (key, start, data)."""

    def __init__(
        self,
        workspace: Workspace,
        window: int,
        shard_bytes: int,
        block: int,
        max_variants: int,
    ) -> None:
        self._workspace = workspace
        self._window = window
        self._block = block
        self._shard_bytes = shard_bytes
        self._max_variants = max_variants

    def repeated_spans(self, fragments: DataFrame, anchor_length: int) -> DataFrame:
        candidates = self._shared_segments(fragments, anchor_length)
        segment_counts = self._workspace.store(
            candidates.groupBy("anchor", "digest").agg(
                n_rows(),
                F.min(F.struct("key", "origin", "start", "length")).alias("first"),
            )
        )
        duplicate_keys = segment_counts.where("n_rows > 1").drop("first")
        duplicate_segments = self._workspace.join_back(
            candidates, duplicate_keys, "anchor", "digest"
        )
        # A window-length anchor has only one variant, so the recursion terminates there.
        variant_limit = self._max_variants if anchor_length < self._window else 2**62
        variants, n_bytes, n_skewed = self._workspace.store_and_sum(
            self._variants(fragments, segment_counts),
            f"IF(n_variants <= {variant_limit}, length(data), 0)",
            f"int(n_variants > {variant_limit})",
        )
        n_cores = fragments.sparkSession.sparkContext.defaultParallelism
        shards = variants.where(F.col("n_variants") <= variant_limit).repartition(
            max(n_cores, math.ceil(n_bytes / self._shard_bytes)), "anchor"
        )
        spans = duplicate_segments.select("key", "start", "length").union(
            _find_repeats_in_shards(
                shards.select(*fragments.columns), self._window, self._block
            )
        )
        if not n_skewed:
            return spans
        skewed_segments = variants.where(F.col("n_variants") > variant_limit).select(
            *fragments.columns
        )
        next_anchor_length = self._window - (self._window - anchor_length) // 8
        return spans.union(self.repeated_spans(skewed_segments, next_anchor_length))

    def _shared_segments(self, fragments: DataFrame, anchor_length: int) -> DataFrame:
        """Return the candidate segments that may contain a repeated window."""
        with intermediates(fragments.sparkSession, "segments") as workspace:
            segments = workspace.store(
                _build_segments(fragments, self._window, anchor_length)
            )
            anchor_stats = segments.groupBy("anchor").agg(
                n_rows(), F.some("is_periodic").alias("loops")
            )
            candidate_anchors = anchor_stats.where("n_rows > 1 OR loops").drop("loops")
            candidates = workspace.join_back(segments, candidate_anchors, "anchor")
            return self._workspace.store(candidates.drop("n_rows", "is_periodic"))

    def _variants(self, fragments: DataFrame, segment_counts: DataFrame) -> DataFrame:
        """Return distinct segments with their bytes, for anchors with a non-duplicated segment."""
        anchor_stats = segment_counts.groupBy("anchor").agg(
            n_rows(), F.min("n_rows").alias("fewest")
        )
        unresolved_segments = self._workspace.join_back(
            segment_counts.select("anchor", "first.*"),
            anchor_stats.where("fewest = 1").drop("fewest"),
            "anchor",
        )
        parts_expr = (
            "collect_list(struct(anchor, n_rows AS n_variants, start, length)) AS parts"
        )
        segments_by_fragment = unresolved_segments.groupBy("key", "origin").agg(
            F.expr(parts_expr)
        )
        # Deduplicate after the join: duplicate rows share a key and would emit their bytes twice.
        return (
            fragments.withColumnRenamed("start", "origin")
            .join(segments_by_fragment, ["key", "origin"])
            .selectExpr("key", "origin", "data", "inline(parts)")
            .withColumn("data", F.expr("substring(data, start - origin + 1, length)"))
            .select("anchor", "n_variants", "key", "start", "data")
            .distinct()
        )


def _schema_with_key(df: DataFrame, schema: str) -> StructType:
    return StructType([df.schema["key"], *StructType.fromDDL(schema).fields])


def _build_segments(fragments: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return one row per segment. `origin` is its source fragment's offset in the document."""
    position_ddl = "origin int, start int, length int"
    schema = _schema_with_key(
        fragments, f"{position_ddl}, anchor bigint, digest bigint, is_periodic boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def segment_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        segments = split_into_segments(chunk["data"], window, anchor_length)
        rows = segments.pop("row")
        origins = chunk["start"].to_numpy()[rows]
        segments.update(
            key=chunk["key"].take(rows),
            origin=origins,
            start=origins + segments["start"],
        )
        return pa.record_batch(segments, schema=arrow_schema)

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = chunk_by_bytes(batch["data"], _HASHED_BYTES)
            yield pa.concat_batches([segment_chunk(batch[rows]) for rows in chunks])

    return fragments.mapInArrow(segment_partition, schema)


def _find_repeats_in_shards(shards: DataFrame, window: int, block: int) -> DataFrame:
    """Return the spans of windows that occur more than once within a partition."""
    schema = _schema_with_key(shards, "start int, length int")
    arrow_schema = to_arrow_schema(schema)

    def to_span_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(columns), schema=arrow_schema)

    def iter_strings(
        batches: Iterator[pa.RecordBatch], positions_file: BinaryIO
    ) -> Iterator[pa.Array]:
        """Yield each batch's byte strings and spill their source positions to `positions_file`."""
        with pa.ipc.new_stream(positions_file, arrow_schema) as writer:
            for batch in filter(len, batches):
                writer.write(
                    to_span_batch(
                        batch["key"], batch["start"], pc.binary_length(batch["data"])
                    )
                )
                yield batch["data"]

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with create_spill_file() as positions_file:
            shard = Shard(iter_strings(batches, positions_file), window, block)
            positions_file.seek(0)
            for batch in pa.ipc.open_stream(positions_file):
                rows, starts, lengths = shard.next_spans(batch["length"].to_numpy())
                origins = batch["start"].to_numpy()[rows]
                yield to_span_batch(batch["key"].take(rows), origins + starts, lengths)

    return shards.mapInArrow(find_partition_repeats, schema)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _remove_spans(spans: Column) -> Column:
    """Return the text bytes outside `spans`. Casts between binary and string are lossless."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    # Bind the text as a lambda argument so it is cast once rather than once per gap.
    return F.transform(F.array(_text_bytes()), concat_gaps)[0]
