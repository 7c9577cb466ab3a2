"""Farthest-first traversal, over a whole table or per key."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.kernels.arrays import (
    argsort_by_id,
    sum_by_group,
    matrix_to_list_array,
    to_matrix,
)
from coverpoint.kernels.traversal import traverse
from coverpoint.operators.groups import (
    GLOBAL_GROUP_KEY,
    Lookup,
    with_global_group_key,
    group_sizes,
    join_on,
    num_partitions_for_groups,
)
from coverpoint.operators.points import (
    checked_points,
    dimension,
    distinct_positions,
    weight_expr,
    with_dimension,
)
from coverpoint.operators.tasks import (
    iter_chunks,
    apply_per_cogroup,
    apply_per_group,
    group_row_indices,
)
from coverpoint.parameters import Keys, parse_key_columns, require_integer
from coverpoint.runtime import (
    MAX_BROADCAST_VALUES,
    MAX_TASK_VALUES,
    checkpoint,
    checkpoint_and_measure,
    task_count,
)

_PICKS_SCHEMA = (
    "pick_idx int, id bigint, coords array<double>, weight bigint, "
    "gap double, reach double, spacing double"
)
_PROPOSALS_SCHEMA = f"{_PICKS_SCHEMA}, draw bigint, confirmed boolean"

# Groups below this size are never sharded to reduce skew; the extra passes would outweigh the gain.
_QUICK_ROWS = 500_000
# Minimum number of points each shard proposes in the first pass. This tends to save later passes.
_INITIAL_PROPOSALS = 128
# Maximum number of shards merged by one task. Beyond this, proposals are merged by tree reduction.
_MERGE_FAN_IN = 128
# Values per chunk when traversing a partition. The Python worker holds about five copies of them.
_CHUNK_VALUES = 1_000_000
# Minimum chunk rows per pick, so that a chunk proposes only a small fraction of its rows.
_ROWS_PER_PICK = 8
# Not a session config, because chunk boundaries determine which points a partial summary keeps.
_SUMMARY_CHUNK_VALUES = 8_000_000


def farthest_first(
    points: DataFrame,
    size: int | str,
    by: Keys = (),
    seed: int | str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Select up to `size` points per key by farthest-first traversal, weighted by assigned points.

    The first pick is the point with the lowest id, or a random one if `seed` is set. Each later
    pick is the point farthest from the earlier ones, until `size` is reached or no distinct
    positions remain. `size` and `seed` may name columns in `by`. Passing `n_rows`, an upper bound
    on the row count of any key, may skip a counting pass. Without keys, the table is scanned a few
    times and never shuffled.

    Returns the keys, `pick_idx`, `id`, `coords`, `weight` (total weight of the points nearest to
    the pick), `gap` (distance to the nearest earlier pick), `reach` (distance to the farthest
    assigned point) and `spacing` (distance between the key's two closest picks, or 0 if the key
    has fewer than `size` picks).
    """
    keys = parse_key_columns(by)
    if size not in keys:
        require_integer("size", size, 1)
    points = checked_points(points)
    draw_expr = (
        "bigint(id)" if seed is None else f"xxhash64(bigint(id), bigint({seed}))"
    )
    df = points.selectExpr(
        *keys,
        "bigint(id) AS id",
        "coords",
        f"{weight_expr(points)} AS weight",
        f"{draw_expr} AS draw",
    )
    picks = (
        _traverse_per_key(df, keys, size, n_rows)
        if keys
        else _traverse_in_partitions(df, size)
    )
    return with_dimension(picks, dimension(points))


def summarize_partitions(points: DataFrame, size: int, by: Keys = ()) -> DataFrame:
    """Reduce each key's rows within each partition to `size` weighted points, without a shuffle.

    This is a partial (map-side) aggregation and also works on streaming DataFrames. The retained
    points depend on the partitioning, but the distance from any point to its representative is at
    most twice the optimal radius for covering its key with `size` centers. Returns the keys, `id`,
    `coords` and `weight`.
    """
    keys = parse_key_columns(by)
    require_integer("size", size, 1)
    points = checked_points(points)
    df = points.selectExpr(
        *keys, "bigint(id) AS id", "coords", f"{weight_expr(points)} AS weight"
    )
    chunk_rows = max(1, _SUMMARY_CHUNK_VALUES // (dimension(df) + 3))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows):
            chunk = chunk.sort_by("id")
            coords = to_matrix(chunk["coords"])
            weights = chunk["weight"].to_numpy()
            for indices in group_row_indices(chunk, keys):
                traversal = traverse(np.asfortranarray(coords[indices]), size)
                pick_weights = pa.array(
                    sum_by_group(
                        traversal.owners, weights[indices], len(traversal.picks)
                    )
                )
                picks = chunk.take(indices[traversal.picks]).drop_columns("weight")
                yield from picks.append_column("weight", pick_weights).to_batches()

    return df.mapInArrow(summarize, df.schema)


def _max_rows_per_task(df: DataFrame) -> int:
    return max(1, MAX_TASK_VALUES.of(df) // (dimension(df) + 3))


def _traverse_group(group: pa.Table, size: int | str, at_least: int = 1) -> dict:
    """Traverse one group. Rows that represent other points may carry their own `reach`."""
    ids = group["id"].to_numpy()
    coords = to_matrix(group["coords"])
    draws = group["draw"].to_numpy()
    start_coords = coords[draws.argmin()]
    order = argsort_by_id(ids, coords)
    coords = np.asfortranarray(coords[order])
    target_size = group[size][0].as_py() if isinstance(size, str) else size
    traversal = traverse(
        coords,
        max(target_size, at_least),
        int((coords == start_coords).all(axis=1).argmax()),
    )

    pick_idx = np.arange(len(traversal.picks), dtype=np.int32)
    reach = np.zeros(len(pick_idx))
    input_reach = (
        group["reach"].to_numpy()[order] if "reach" in group.column_names else 0.0
    )
    np.maximum.at(reach, traversal.owners, traversal.dists + input_reach)
    return {
        "pick_idx": pick_idx,
        "id": ids[order[traversal.picks]],
        "coords": matrix_to_list_array(coords[traversal.picks]),
        "weight": sum_by_group(
            traversal.owners, group["weight"].to_numpy()[order], len(pick_idx)
        ),
        "gap": pa.array(traversal.gaps, mask=pick_idx == 0),
        "reach": reach,
        "spacing": np.full(
            len(pick_idx),
            traversal.gaps[-1] if len(pick_idx) == target_size > 1 else 0.0,
        ),
        "draw": np.where(pick_idx == 0, draws.min(), draws[order[traversal.picks]]),
    }


def _propose_shard_picks(
    shard: pa.Table, current: pa.Table | None = None, *, size: int | str
) -> dict:
    """Traverse a shard together with the current picks, setting `confirmed` if they are unchanged."""
    if current is None:
        picks = _traverse_group(shard, size, _INITIAL_PROPOSALS)
        unchanged = False
    else:
        current = current.sort_by("pick_idx").select(shard.column_names)
        picks = _traverse_group(
            pa.concat_tables([current, shard], promote_options="permissive"), size
        )
        unchanged = np.array_equal(
            to_matrix(picks["coords"]), to_matrix(current["coords"])
        )
    return {**picks, "confirmed": np.full(len(picks["id"]), unchanged)}


def _merge(proposals: pa.Table, size: int | str, at_least: int = 1) -> dict:
    picks = _traverse_group(proposals, size, at_least)
    all_confirmed = proposals["confirmed"].to_numpy().all()
    return {**picks, "confirmed": np.full(len(picks["id"]), all_confirmed)}


def _traverse_per_key(
    df: DataFrame, keys: list[str], size: int | str, n_rows: int | None
) -> DataFrame:
    """Traverse each key in a single task, sharding keys that are too large or would be stragglers."""
    max_rows = _max_rows_per_task(df)
    width = dimension(df) + 3

    def traverse_unsharded(groups: DataFrame, n_tasks: int) -> DataFrame:
        return apply_per_group(
            groups,
            keys,
            partial(_traverse_group, size=size),
            _PICKS_SCHEMA,
            n_tasks,
            evenly=True,
        )

    if n_rows is not None and n_rows <= min(max_rows, _QUICK_ROWS):
        return traverse_unsharded(df, task_count(df, n_rows * width))
    sizes = group_sizes(df, keys)
    n_tasks = num_partitions_for_groups(sizes, width)
    avg_rows_per_task = sizes.stats["total"] // task_count(df)
    max_rows = min(max_rows, max(_QUICK_ROWS, avg_rows_per_task))
    if sizes.stats["largest"] <= max_rows:
        return traverse_unsharded(df, n_tasks)

    large_groups = sizes.only(f"group_size > {max_rows}")
    sharded_picks = _traverse_in_shards(
        df, large_groups, size, shard_rows=max(1, max_rows // 4)
    )
    return traverse_unsharded(large_groups.onto(df, "left_anti"), n_tasks).unionByName(
        sharded_picks
    )


def _traverse_in_shards(
    df: DataFrame, sizes: Lookup, size: int | str, shard_rows: int
) -> DataFrame:
    """Traverse the keys in `sizes`, hash-partitioned by position into shards of about `shard_rows`."""
    keys = sizes.keys
    shard_keys = [*sizes.keys, "shard"]
    n_shards_expr = f"int(ceil(group_size / {shard_rows}))"
    kernel = partial(_propose_shard_picks, size=size)
    positions = distinct_positions(
        sizes.onto(df), [*keys, "group_size"], draw="min(draw)"
    )
    shards = positions.withColumn(
        "shard", F.expr(f"int(pmod(xxhash64(coords), {n_shards_expr}))")
    )
    n_tasks = num_partitions_for_groups(sizes, dimension(df) + 3)
    # The cached shards keep this partitioning, so each pass shuffles only picks and proposals.
    shards = (
        shards.repartition(n_tasks, *shard_keys)
        .sortWithinPartitions(*shard_keys)
        .persist()
    )

    def propose(current: DataFrame | None) -> DataFrame:
        if current is None:
            return apply_per_group(shards, shard_keys, kernel, _PROPOSALS_SCHEMA)
        explode_shards_expr = f"explode(sequence(0, {n_shards_expr} - 1)) AS shard"
        replicated = join_on(current, sizes.table, keys).selectExpr(
            "*", explode_shards_expr
        )
        return apply_per_cogroup(
            shards, replicated, shard_keys, kernel, _PROPOSALS_SCHEMA
        )

    try:
        return _traverse_until_converged(
            propose, keys, size, math.ceil(sizes.stats["largest"] / shard_rows)
        )
    finally:
        shards.unpersist()


def _traverse_in_partitions(df: DataFrame, size: int) -> DataFrame:
    """Traverse a whole table, using partition chunks as shards and broadcasting the picks."""
    width = dimension(df) + 3
    keys = [GLOBAL_GROUP_KEY]
    if size * width > MAX_BROADCAST_VALUES.of(df):
        return _traverse_per_key(
            checkpoint(with_global_group_key(df)), keys, size, None
        ).drop(*keys)
    chunk_rows = max(_CHUNK_VALUES // width, _ROWS_PER_PICK * size)
    chunk_rows = max(1, min(chunk_rows, _max_rows_per_task(df) // 4))

    def propose(current: DataFrame | None) -> DataFrame:
        collected_picks = None if current is None else current.toArrow()
        broadcast_picks = df.sparkSession.sparkContext.broadcast(collected_picks)

        def propose_for_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Merge incrementally so that the output size does not grow with the partition size.
            buffer: list[pa.RecordBatch] = []
            for chunk in iter_chunks(batches, chunk_rows):
                buffer.append(
                    pa.record_batch(
                        _propose_shard_picks(chunk, broadcast_picks.value, size=size)
                    )
                )
                if len(buffer) > 1:
                    merged = _merge(
                        pa.Table.from_batches(buffer), size, _INITIAL_PROPOSALS
                    )
                    buffer = [pa.record_batch(merged)]
            yield from buffer

        proposals = df.mapInArrow(propose_for_partition, _PROPOSALS_SCHEMA)
        return with_global_group_key(proposals).withColumn(
            "shard", F.spark_partition_id()
        )

    return _traverse_until_converged(
        propose, keys, size, df.rdd.getNumPartitions()
    ).drop(*keys)


def _traverse_until_converged(
    propose: Callable[[DataFrame | None], DataFrame],
    keys: list[str],
    size: int | str,
    n_shards: int,
) -> DataFrame:
    """Compute the exact traversal of groups that are each split across up to `n_shards` tasks.

    Each shard traverses its own points together with the current picks, and traversing the shards'
    proposals gives the new picks. If the first t picks are correct, the shard containing the next
    one proposes it, so each pass adds at least one correct pick and usually many. The picks have
    converged once no shard proposes a new point, and that final pass also computes their weights.
    """
    merge, current = partial(_merge, size=size), None
    while True:
        proposals = propose(current)
        for _ in range(math.ceil(math.log(max(1, n_shards), _MERGE_FAN_IN)) - 1):
            regrouped = proposals.withColumn(
                "shard", F.expr(f"shard div {_MERGE_FAN_IN}")
            )
            proposals = apply_per_group(
                regrouped, [*keys, "shard"], merge, _PROPOSALS_SCHEMA
            )
        merged = apply_per_group(proposals, keys, merge, _PROPOSALS_SCHEMA)
        picks, stats = checkpoint_and_measure(
            merged, unconfirmed="count_if(NOT confirmed)"
        )
        if not stats["unconfirmed"]:
            return picks.drop("draw", "confirmed")
        current = picks.withColumn("weight", F.expr("0L"))
