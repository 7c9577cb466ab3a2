"""Uniform random shuffle into shards of exact sizes, using only built-in DataFrame functions.

Based on Gustedt, "Efficient sampling of random permutations", 2008: in a uniform permutation, the
row counts sent from each partition to each shard follow a hypergeometric distribution. Sampling
this communication matrix first leaves only local permutations before and after one exchange.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverpoint.llm.frames import unique_column_name

# Limits the size of the matrix, which is sampled on the driver, and the two broadcast offset tables.
MAX_CELLS = 1 << 21
_MIN_PARTS = 1024
_ROWS_PER_PART = 20_000


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot`, each row's position in a uniform random permutation of all rows.

    Shards are numbered from 0 and their row counts differ by at most one. Slots are consecutive
    from 0 within each shard. The result depends on the seed and the rows, but not on row order or
    partitioning, so task retries are deterministic. Other columns are preserved.

    Every row gets a unique position, even with nulls or duplicates. Rows with the same `doc_id`
    start in the same partition and are ordered by text hash. Empty input gives empty output.

    Each shard is permuted in multiple buckets, so no task holds a whole shard. To write files in
    slot order, use `repartitionByRange("shard", "slot")`, sort within partitions and partition the
    output by shard.
    """
    if not 1 <= n_shards <= MAX_CELLS // _MIN_PARTS:
        raise ValueError(f"n_shards must be between 1 and {MAX_CELLS // _MIN_PARTS}")
    spark, n_rows = docs.sparkSession, docs.count()
    n_partitions = min(max(_MIN_PARTS, n_rows // _ROWS_PER_PART), MAX_CELLS // n_shards)
    buckets_per_shard = math.ceil(n_partitions / n_shards)
    partition_col, rank_col, ends_col, bucket_col, offset_col = (
        unique_column_name(docs, name)
        for name in ("part", "rank", "ends", "lane", "first")
    )

    def seeded_hash(salt: str, *columns: str) -> Column:
        return F.xxhash64(F.lit(salt), F.lit(seed), *columns)

    partitioned_df = docs.withColumn(
        partition_col, F.pmod(seeded_hash("part", "doc_id"), F.lit(n_partitions))
    )
    row_counts = dict(partitioned_df.groupBy(partition_col).count().collect())
    shard_sizes = [len(range(shard, n_rows, n_shards)) for shard in range(n_shards)]
    matrix = sample_communication_matrix(
        [row_counts.get(p, 0) for p in range(n_partitions)], shard_sizes, seed
    )
    shard_ends_df = _create_indexed_df(
        spark, matrix.cumsum(axis=1), "array<bigint>"
    ).toDF(partition_col, ends_col)

    def assign_buckets(*tie_breakers: Column) -> DataFrame:
        send_window = Window.partitionBy(partition_col).orderBy(
            seeded_hash("send", "doc_id"), "doc_id", *tie_breakers
        )
        ranked_df = partitioned_df.withColumn(
            rank_col, F.row_number().over(send_window)
        ).join(F.broadcast(shard_ends_df), partition_col)
        sharded_df = ranked_df.withColumn(
            "shard", F.size(F.filter(ends_col, lambda end: end < F.col(rank_col)))
        )
        bucket_in_shard = F.pmod(
            seeded_hash("lane", partition_col, rank_col), F.lit(buckets_per_shard)
        )
        return sharded_df.withColumn(
            bucket_col, F.col("shard") * buckets_per_shard + bucket_in_shard
        ).drop(ends_col)

    # Buckets depend only on ranks, so they can be counted without reading the text column.
    row_counts = dict(assign_buckets().groupBy(bucket_col).count().collect())
    bucket_sizes = np.reshape(
        [row_counts.get(i, 0) for i in range(n_shards * buckets_per_shard)],
        (n_shards, buckets_per_shard),
    )
    offsets_df = _create_indexed_df(
        spark, (bucket_sizes.cumsum(axis=1) - bucket_sizes).ravel(), "bigint"
    ).toDF(bucket_col, offset_col)

    receive_window = Window.partitionBy(bucket_col).orderBy(
        seeded_hash("receive", partition_col, rank_col), partition_col, rank_col
    )
    return (
        assign_buckets(F.xxhash64("text"))
        .join(F.broadcast(offsets_df), bucket_col)
        .withColumn("slot", F.col(offset_col) + F.row_number().over(receive_window) - 1)
        .drop(partition_col, rank_col, bucket_col, offset_col)
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform permutation."""
    uniforms = np.random.default_rng(seed % 2**64).random(
        (len(partition_sizes), len(shard_sizes))
    )
    matrix = np.zeros(uniforms.shape, dtype=np.int64)
    capacity = list(shard_sizes)
    for partition, n_unassigned in enumerate(partition_sizes):
        remaining_capacity = sum(capacity)
        for shard, uniform in enumerate(uniforms[partition]):
            remaining_capacity -= capacity[shard]
            count = hypergeometric_quantile(
                capacity[shard], remaining_capacity, n_unassigned, uniform
            )
            matrix[partition, shard] = count
            capacity[shard] -= count
            n_unassigned -= count
    return matrix


def hypergeometric_quantile(
    n_good: int, n_bad: int, n_draws: int, probability: float
) -> int:
    """Evaluate the inverse hypergeometric CDF. NumPy's sampler is limited to a billion items."""
    low = max(0, n_draws - n_bad)
    high = min(n_draws, n_good)
    if low == high:
        return low
    mean = n_draws * n_good / (n_good + n_bad)
    # Truncate the tails: the probability mass this far from the mean is below double precision.
    half_width = 10 * math.sqrt(mean) + 30
    low = max(low, math.floor(mean - half_width))
    high = min(high, math.ceil(mean + half_width))
    k = np.arange(low, high, dtype=np.float64)
    pmf_ratios = (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    log_mass = np.append(0, np.log(pmf_ratios).cumsum())
    cumulative = np.exp(log_mass - log_mass.max()).cumsum()
    return low + int(cumulative.searchsorted(probability * cumulative[-1]))


def _create_indexed_df(
    spark: SparkSession, values: np.ndarray, item_type: str
) -> DataFrame:
    """Create an (index, value) row per item, parsed in the JVM from a single JSON literal."""
    items = F.from_json(F.lit(json.dumps(values.tolist())), f"array<{item_type}>")
    return spark.range(1, numPartitions=1).select(F.posexplode(items))
