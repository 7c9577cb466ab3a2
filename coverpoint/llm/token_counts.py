"""Exact token counts using a tokenizer compiled into finite-state transducers."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coverpoint.llm.frames import (
    TOKENIZER_CHUNK_BYTES,
    WorkerSingleton,
    with_text_columns,
)
from coverpoint.llm.kernels.merges import MergeTransducer
from coverpoint.llm.kernels.ragged import segment_sums
from coverpoint.llm.kernels.splitter import PreTokenizer
from coverpoint.llm.kernels.vocabulary import read_tokenizer_json, unicode_to_bytes


def count_tokens(docs: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Add `n_tokens`, the token count of each full text under a byte-level BPE `tokenizers` file.

    Counts match the `tokenizers` library with no surrounding special tokens, truncation or padding.
    An added token that occurs in a text counts as one token. Null and empty texts have 0 tokens.
    Rows are processed independently without a shuffle: duplicates and other columns are preserved,
    and empty input gives empty output. Other tokenizer types raise `ValueError`.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, read_tokenizer_json(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": counter.get().count(texts)}

    return with_text_columns(
        docs, count_batch, "n_tokens bigint", TOKENIZER_CHUNK_BYTES
    )


class TokenCounter:
    """Count tokens with two cascaded transducers. BPE merging restarts at each pre-token boundary."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        merge_rules = (
            r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
        )
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._splitter = PreTokenizer(self._added)
        self._merger = MergeTransducer(
            [
                (unicode_to_bytes(left), unicode_to_bytes(right))
                for left, right in merge_rules
            ]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens, offsets = self._splitter.split(texts)
        unique_pretokens = pretokens.dictionary
        counts = self._merger.count(unique_pretokens.to_numpy(zero_copy_only=False))
        is_added_token = pc.is_in(
            unique_pretokens, pa.array(self._added, unique_pretokens.type)
        )
        return segment_sums(
            np.where(is_added_token, 1, counts)[pretokens.indices.to_numpy()], offsets
        )
