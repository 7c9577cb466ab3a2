"""Merkle tree fingerprints: compare root hashes for equality and subtrees to locate changes."""

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from coverpoint.llm.frames import sanitize_text, with_text_columns
from coverpoint.llm.kernels.merkle import (
    DIGEST_BYTES,
    MerkleLevel,
    MerkleTree,
    build_tree,
    diff_trees,
    root,
)

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_COMPARISON_SCHEMA = (
    f"old_fingerprint string, new_fingerprint string, likeness double, removed {_SPANS_TYPE}, "
    f"added {_SPANS_TYPE}"
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle `tree` and its 128-bit root hash, `fingerprint`.

    The tree levels are sections, paragraphs and sentences. Sentence-level leaves allow edits to be
    located even in single-paragraph texts. Every character is hashed, including whitespace, and
    null is treated as an empty string. Rows are hashed independently, without a shuffle. Duplicate
    rows and other columns are preserved, and empty input gives an empty result.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, Any]:
        trees = list(map(build_tree, texts.to_pylist()))
        serialized = [
            [(b"".join(level.digests), level.bounds) for level in tree]
            for tree in trees
        ]
        return {"fingerprint": list(map(root, trees)), "tree": serialized}

    schema = (
        "fingerprint string, tree array<struct<digests: binary, bounds: array<int>>>"
    )
    return with_text_columns(docs, fingerprint_batch, schema)


def compare_trees(old: str | Column, new: str | Column) -> Column:
    """Compare two stored `tree` columns without the original texts. Null is treated as empty text.

    Returns a struct with both fingerprints, the spans `removed` from the old text and `added` to
    the new one (as code point offsets), and `likeness`, the fraction of both texts covered by
    identical subtrees. `likeness` is 1 if both texts are empty or subtrees were only reordered.
    """
    return _compare_fingerprints(old, new)


def compare_texts(old: str | Column, new: str | Column) -> Column:
    """Compare two text columns like `compare_trees`, building their trees on the fly."""
    return _compare_fingerprints(sanitize_text(old), sanitize_text(new))


def _compare_fingerprints(old: str | Column, new: str | Column) -> Column:
    schema = StructType.fromDDL(_COMPARISON_SCHEMA)

    @F.arrow_udf(schema)
    def compare_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        results = [
            diff_trees(_deserialize_tree(a.as_py()), _deserialize_tree(b.as_py()))
            for a, b in zip(old_batch, new_batch)
        ]
        return pa.array(results, to_arrow_type(schema))

    return compare_batch(old, new)


def _deserialize_tree(value: str | list[dict[str, Any]] | None) -> MerkleTree:
    if not isinstance(value, list):
        return build_tree(value or "")
    return [_deserialize_level(**level) for level in value]


def _deserialize_level(digests: bytes, bounds: list[int]) -> MerkleLevel:
    starts = range(0, len(digests), DIGEST_BYTES)
    return MerkleLevel(
        [digests[start : start + DIGEST_BYTES] for start in starts], bounds
    )
