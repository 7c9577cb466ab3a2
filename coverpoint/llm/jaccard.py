"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the set-by-shingle incidence matrix, A × Aᵀ holds all pairwise overlaps. Bounds derived
from set sizes prune rows first, then block pairs, then row pairs:

1. Deduplicate documents with identical shingle sets into one row (an equivalence class).
2. Drop a row if too few of its first shingles, in hash order, occur in any other row.
3. Drop columns that occur in only one row, and sort the rest by ascending frequency. Two linked
   rows must then share a column within their prefixes, which rarely contain frequent shingles.
4. Group rows by the most frequent column in their prefix, and split them into bounded-size blocks.
5. Multiply two blocks if their prefixes overlap and their set sizes allow a link. Each product
   emits only a count and one spanning edge per row, so no step materializes all pairs in a group.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from coverpoint.llm.components import connected_components
from coverpoint.llm.frames import (
    Workspace,
    join_doc_results,
    broadcast_if_small,
    document_key,
    unique_column_name,
    intermediates,
    n_rows,
    materialize_results,
    with_text_columns,
)
from coverpoint.llm.kernels.overlap import block_components, compute_overlap_counts
from coverpoint.llm.kernels.ragged import lengths_to_bounds, to_list_array
from coverpoint.llm.kernels.shingles import shingle_sets
from coverpoint.runtime import task_count

# Step 2 extends the prefix by one in every N shingles, so it can require that many more matches.
_EXTRA_PREFIX_INTERVAL = 20
# Fixed per-row overhead, in entries. Bounds the rows per block and the cells per product.
_ROW_ENTRIES = 128


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_entries: int = 1 << 17
) -> DataFrame:
    """Link documents whose `n`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `n`
    words is a single shingle. Adds `n_shingles`, `n_links` (the number of other rows linked to the
    row) and `component_id` (the lowest ID in its connected component). Other columns are preserved.

    A null or blank text has no shingles or links and forms its own component. All rows are kept,
    and duplicate rows are linked to each other. `component_id` is null only if every ID in the
    component is null. Empty input gives an empty result. Shingles are compared as 64-bit hashes.
    `block_entries` controls the block size and does not affect the result.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.coalesce(result["size"], F.lit(0)),
            "n_links": F.coalesce(result["n_links"], F.lit(0)),
            "component_id": F.coalesce(result["first"]["doc_id"], F.col("doc_id")),
        }

    return join_doc_results(
        docs, _compute_memberships(docs, n, threshold, block_entries), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_entries: int = 1 << 17
) -> DataFrame:
    """Keep only the row with the lowest ID in each component found by `jaccard_components`.

    Texts without words are all kept, except that rows with the same ID and text are deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    members = _compute_memberships(docs, n, threshold, block_entries)
    duplicate_keys = members.where("key != first").select(F.col("key").alias(key_col))
    retained_docs = docs.withColumn(key_col, document_key()).join(
        duplicate_keys, key_col, "left_anti"
    )
    return retained_docs.dropDuplicates([key_col]).drop(key_col)


def _compute_memberships(
    docs: DataFrame, n: int, threshold: float, block_entries: int
) -> DataFrame:
    """Return `size`, `n_links` and the component's lowest key (`first`) per non-blank document."""
    if min(n, block_entries) < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n and block_entries must be at least 1, and threshold in (0, 1]"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(document_key().alias("key"), "text")
    with intermediates(docs.sparkSession, "jaccard") as workspace:
        with intermediates(docs.sparkSession, "heads") as prefilter_workspace:
            summaries = prefilter_workspace.store(
                _summarize_shingle_sets(texts, n, min_jaccard)
            ).where("size > 0")
            members = workspace.store(summaries.select("key", "digest").distinct())
            classes = workspace.store(
                summaries.groupBy("digest", "size")
                .agg(_min_key("key").alias("key"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id())
            )
            candidates_and_size = workspace.store_and_sum(
                _filter_candidate_classes(summaries, classes, min_jaccard), "8"
            )
        rows = _build_candidate_rows(
            texts, broadcast_if_small(*candidates_and_size), n, min_jaccard, workspace
        )
        links = workspace.store(
            _multiply_block_pairs(
                _build_block_pairs(rows, min_jaccard, block_entries, workspace),
                min_jaccard,
            )
        )
        return materialize_results(
            _propagate_links_to_members(members, classes, links, workspace),
            "components",
            "10",
        )


def _propagate_links_to_members(
    members: DataFrame, classes: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Propagate link counts and component labels from equivalence classes to their members."""
    linked_classes = workspace.store(
        classes.join(
            connected_components(links.select("node", "root"), workspace),
            "node",
            "left",
        )
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
    )
    min_keys = linked_classes.groupBy("root").agg(
        _min_key("key").alias("first"), n_rows()
    )
    labels = workspace.join_back(linked_classes, min_keys, "root").selectExpr(
        "digest", "size", "n_links", "first", "copies AS n_rows"
    )
    return workspace.join_back(members, labels, "digest").drop("digest", "n_rows")


def _min_key(key: str) -> Column:
    """Return the minimum key, ordering null IDs last."""
    return F.min(F.struct(F.isnull(f"{key}.doc_id"), F.col(key)))[key]


def _min_overlap(size: Column, min_jaccard: Fraction) -> Column:
    """Return the minimum overlap that a set of this size needs to reach `min_jaccard`."""
    ceil_numerator = size * min_jaccard.numerator + min_jaccard.denominator - 1
    return F.call_function("div", ceil_numerator, F.lit(min_jaccard.denominator))


def _summarize_shingle_sets(
    texts: DataFrame, n: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each shingle set's `size`, `digest` and `head` (its prefix in hash order)."""

    def summarize_batch(batch: pa.Array) -> dict[str, Any]:
        sets = shingle_sets(batch, n)
        sizes = np.fromiter(map(len, sets), np.int64)
        max_unmatched = (
            sizes
            * (min_jaccard.denominator - min_jaccard.numerator)
            // min_jaccard.denominator
        )
        lengths = np.minimum(max_unmatched + 1 + sizes // _EXTRA_PREFIX_INTERVAL, sizes)
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        )
        return {
            "size": sizes,
            "digest": list(map(xxh3_128_digest, sets)),
            "head": to_list_array(prefixes, lengths_to_bounds(lengths)),
        }

    schema = "size bigint, digest binary, head array<bigint>"
    return with_text_columns(texts, summarize_batch, schema).drop("text")


def _filter_candidate_classes(
    summaries: DataFrame, classes: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep classes whose prefix shares enough shingles with other prefixes to allow a link."""
    prefixes = summaries.select("key", "head").join(
        classes.select("key", "node"), "key"
    )
    unmatched_counts = (
        prefixes.select("node", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .where("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("n_lonely"))
    )
    size = F.col("size")
    min_overlap = _min_overlap(F.col("size"), min_jaccard)
    prefix_length = F.least(
        size - min_overlap + 1 + F.floor(size / _EXTRA_PREFIX_INTERVAL), size
    )
    n_matched = prefix_length - F.coalesce("n_lonely", F.lit(0))
    return (
        classes.join(unmatched_counts, "node", "left")
        .where(n_matched > F.floor(min_overlap / _EXTRA_PREFIX_INTERVAL))
        .select("key", "node", "size", "copies")
    )


def _build_candidate_rows(
    texts: DataFrame,
    classes: DataFrame,
    n: int,
    min_jaccard: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return matrix rows with enough shared `columns`, which are sorted by ascending frequency."""

    def shingle_batch(batch: pa.Array) -> dict[str, Any]:
        sets = shingle_sets(batch, n)
        return {
            "shingles": to_list_array(
                np.concatenate(sets), lengths_to_bounds(list(map(len, sets)))
            )
        }

    candidate_texts = texts.join(classes, "key").select("node", "text").distinct()
    sets = workspace.store(
        with_text_columns(candidate_texts, shingle_batch, "shingles array<long>").drop(
            "text"
        )
    )
    entries = sets.select("node", F.explode("shingles").alias("shingle"))
    sorted_shingles = F.sort_array(F.collect_list(F.struct("n_rows", "shingle")))[
        "shingle"
    ]
    return workspace.store(
        _filter_shared_shingles(entries, workspace)
        .repartition("node")
        .groupBy("node")
        .agg(sorted_shingles.alias("columns"))
        .join(classes.drop("key"), "node")
        .where(F.size("columns") >= _min_overlap(F.col("size"), min_jaccard))
    )


def _filter_shared_shingles(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep entries whose `shingle` occurs in multiple rows, and add its frequency as `n_rows`."""
    shingle_counts = entries.groupBy("shingle").agg(n_rows()).where("n_rows > 1")
    return workspace.join_back(entries, shingle_counts, "shingle")


def _build_block_pairs(
    rows: DataFrame, min_jaccard: Fraction, block_entries: int, workspace: Workspace
) -> DataFrame:
    """Return candidate block pairs as `left` and `right` rows. `right` is null for a self-pair."""
    n_columns, size = F.size("columns"), F.col("size")
    prefix = F.slice(
        "columns", 1, (n_columns - _min_overlap(size, min_jaccard) + 1).cast("int")
    )
    # Positional filter: the largest set a row can link to if this is their first shared column.
    max_overlap = (F.col("n_columns") - F.col("position")).cast("long")
    max_match_size = (
        max_overlap
        * (min_jaccard.numerator + min_jaccard.denominator)
        / min_jaccard.numerator
        - size
    )
    entries = F.posexplode(prefix).alias("position", "shingle")
    prefixes = rows.select("node", "size", n_columns.alias("n_columns"), entries)
    prefixes = workspace.store(
        _filter_shared_shingles(prefixes.withColumn("reach", max_match_size), workspace)
    )

    blocking_keys = prefixes.groupBy("node", "n_columns").agg(
        F.max(F.struct("n_rows", "shingle"))["shingle"].alias("lead")
    )
    n_blocks = F.ceil(F.sum(F.col("n_columns") + _ROW_ENTRIES) / block_entries).alias(
        "n_blocks"
    )
    with_block_counts = workspace.join_back(
        blocking_keys, blocking_keys.groupBy("lead").agg(n_blocks, n_rows()), "lead"
    )
    assignments = with_block_counts.selectExpr(
        "node", "xxhash64(lead, pmod(xxhash64(node), n_blocks)) AS block"
    )
    assignments = broadcast_if_small(*workspace.store_and_sum(assignments, "2"))

    inverted_index = (
        prefixes.join(assignments, "node")
        .groupBy("shingle", "block")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    pairs = (
        inverted_index.alias("a")
        .join(inverted_index.alias("b"), "shingle")
        .where("a.block <= b.block AND a.size <= b.reach AND b.size <= a.reach")
        .selectExpr("a.block AS left_block", "b.block AS right_block")
        .distinct()
    )
    pairs, n_pairs = workspace.store_and_sum(pairs, "1")
    block_rows = F.collect_list(F.struct("node", "size", "copies", "columns"))
    blocks = (
        rows.join(assignments, "node")
        .repartition("block")
        .groupBy("block")
        .agg(block_rows)
    )
    return (
        pairs.join(blocks.toDF("left_block", "left"), "left_block")
        .join(blocks.toDF("right_block", "right"), "right_block")
        .withColumn("right", F.expr("IF(left_block = right_block, NULL, right)"))
        .repartition(
            task_count(rows, n_pairs * block_entries // 16), "left_block", "right_block"
        )
        .select("left", "right")
    )


def _multiply_block_pairs(pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Multiply each block pair, emitting each linked row's linked-document count and local `root`."""

    def find_links(left: pa.StructArray, right: pa.StructArray | None) -> np.ndarray:
        rows = left if right is None else pa.concat_arrays([left, right])
        nodes, sizes, copies = (
            rows.field(name).to_numpy() for name in ("node", "size", "copies")
        )
        column_lists = rows.field("columns")
        right_start = 0 if right is None else len(left)
        columns = column_lists.flatten().to_numpy()
        bounds = lengths_to_bounds(column_lists.value_lengths().to_numpy())
        overlaps = compute_overlap_counts(
            (columns[: bounds[len(left)]], bounds[: len(left) + 1]),
            (
                columns[bounds[right_start] :],
                bounds[right_start:] - bounds[right_start],
            ),
        )
        n_links = np.zeros(len(nodes), np.int64)
        scaled_min_overlaps = (
            sizes[: len(left), None] + sizes[right_start:]
        ) * min_jaccard.numerator
        is_link = np.triu(
            overlaps * (min_jaccard.numerator + min_jaccard.denominator)
            >= scaled_min_overlaps,
            1 - right_start,
        )
        n_links[: len(left)] += is_link @ copies[right_start:]
        n_links[right_start:] += copies[: len(left)] @ is_link
        roots = nodes[block_components(is_link, right_start)]
        return np.stack([nodes, roots, n_links])[:, n_links > 0]

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            links = [
                find_links(a.values, b.values)
                for a, b in zip(batch["left"], batch["right"])
            ]
            yield pa.record_batch(
                list(np.hstack(links)), names=["node", "root", "n_links"]
            )

    return pairs.mapInArrow(
        multiply_batches, "node bigint, root bigint, n_links bigint"
    )
