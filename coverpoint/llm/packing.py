"""Pack tokenized documents into training sequences, keeping document splits and padding low."""

import math
import os
import struct
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverpoint.llm.frames import WorkerSingleton, sanitize_text
from coverpoint.llm.kernels.best_fit import best_fit_decreasing
from coverpoint.llm.kernels.ragged import (
    lengths_to_bounds,
    chunk_by_bytes,
    to_flat_bytes,
    concat_ranges,
    to_binary,
)
from coverpoint.llm.kernels.splitter import PreTokenizer
from coverpoint.llm.kernels.vocabulary import read_tokenizer_json, bytes_to_unicode
from coverpoint.operators.tasks import apply_per_group

_POOLS_PER_TASK = 8
_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32
# Pre-tokenization uses about 25 times the input size in memory.
_SPLIT_BYTES = 1 << 18
_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    capacity: int = 2048,
    pool_bytes: int = 4_000_000,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length fragments and one remainder.
    Documents are hash-partitioned into pools of about `pool_bytes` of text, so each pool reflects
    the corpus's length distribution. Each pool is packed using best-fit decreasing.

    Returns one row per fragment: `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, its `ids` as little-endian 32-bit integers, and its `sequence_id` and
    `offset` in that sequence. Sequence ids are unique but not consecutive.

    The result is independent of row order and partitioning, with ties broken by the lower id.
    Null or empty text is encoded as just `end_id`. All rows are packed, including duplicates and
    rows with a null id. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or pool_bytes < 1:
        raise ValueError("capacity and pool_bytes must be at least 1")
    spark = docs.sparkSession
    encoder = WorkerSingleton(
        spark, CachingEncoder, read_tokenizer_json(tokenizer_path)
    )
    n_bytes = docs.selectExpr("sum(coalesce(octet_length(text), 0) + 8)").first()[0]
    n_pools = math.ceil((n_bytes or 1) / pool_bytes)

    def pack_pool(pool: pa.Table) -> dict[str, Any]:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, token_counts = encoder.get().encode(pool["text"].combine_chunks(), end_id)
        n_fragments = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(token_counts)), n_fragments)
        starts = concat_ranges(0, n_fragments) * capacity
        lengths = np.minimum(token_counts[rows] - starts, capacity)
        bin_ids, offsets = best_fit_decreasing(lengths, capacity)
        pa.default_memory_pool().release_unused()
        return {
            "doc_id": pool["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "ids": to_binary(ids, lengths_to_bounds(lengths)),
            "sequence_id": bin_ids * n_pools + pool["pool"][0].as_py(),
            "offset": offsets,
        }

    pool_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools))
    pooled_df = docs.select(
        pool_id.alias("pool"), "doc_id", sanitize_text().alias("text")
    )
    schema = (
        f"doc_id {pooled_df.dtypes[1][1]}, start bigint, length bigint, doc_tokens bigint, "
        "ids binary, sequence_id bigint, offset bigint"
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, n_pools // _POOLS_PER_TASK)
    # Transfer pools to and from Python one at a time. Shared batches would hold several in memory.
    return apply_per_group(
        pooled_df.repartition(n_tasks, "pool"), ["pool"], pack_pool, schema
    ).drop("pool")


class CachingEncoder:
    """Produces the same ids as `tokenizers`, calling it only once per distinct pre-token."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._model = tokenizer.model
        ids = {
            token.content.encode(): _pack_token_ids([i])
            for i, token in added_tokens.items()
        }
        self._splitter = PreTokenizer(list(ids))
        # Cache pre-tokens and their ids in parallel arrays, which use far less memory than a dict.
        self._pieces = pa.array(list(ids), pa.large_binary())
        self._ids = pa.array(list(ids.values()), pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text counts."""
        splits = [
            self._splitter.split(texts[rows])
            for rows in chunk_by_bytes(texts, _SPLIT_BYTES)
        ]
        chunks = (
            pa.chunked_array([pre_tokens for pre_tokens, _ in splits])
            .unify_dictionaries()
            .chunks
        )
        encoded = self._encode_distinct(chunks[0].dictionary)
        id_chunks, token_counts = [], []
        for pre_tokens, (_, text_bounds) in zip(chunks, splits, strict=True):
            data, pre_token_bounds = to_flat_bytes(encoded.take(pre_tokens.indices))
            bounds = pre_token_bounds[text_bounds] // _TOKEN_ID_DTYPE.itemsize
            id_chunks.append(np.insert(data.view(_TOKEN_ID_DTYPE), bounds[1:], end_id))
            token_counts.append(np.diff(bounds) + 1)
        return np.concatenate(id_chunks), np.concatenate(token_counts)

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids, caching new short pre-tokens until the cache is full."""
        positions = pc.index_in(self._pieces, pre_tokens)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._ids.filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(pre_tokens)), hit_indices)
        misses = pre_tokens.take(miss_indices)
        new_ids = pa.array(
            map(self._encode_piece, misses.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        cacheable = np.flatnonzero(
            pc.binary_length(misses).to_numpy() <= _MAX_CACHED_PIECE_LENGTH
        )
        if len(to_cache := cacheable[: max(0, _CACHED_PIECES - len(self._pieces))]):
            self._pieces = pa.concat_arrays([self._pieces, misses.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.append(hit_indices, miss_indices).argsort()
        )

    def _encode_piece(self, pre_token: bytes) -> bytes:
        return _pack_token_ids(
            [token.id for token in self._model.tokenize(bytes_to_unicode(pre_token))]
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
