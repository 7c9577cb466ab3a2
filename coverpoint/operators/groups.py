"""Skew-resistant grouping and join utilities."""

import math
from collections.abc import Callable, Sequence
from copy import copy
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.runtime import (
    MAX_BROADCAST_VALUES,
    MAX_GROUPED_VALUES,
    checkpoint,
    checkpoint_and_measure,
    task_count,
)

GLOBAL_GROUP_KEY = "_whole"
# Once the n most frequent keys are isolated, no other key can hold more than 1/n of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_LIMIT = 2**31 - 1


def with_global_group_key(rows: DataFrame) -> DataFrame:
    """Add the constant column `GLOBAL_GROUP_KEY`, so per-key logic also works on ungrouped data."""
    return rows.withColumn(GLOBAL_GROUP_KEY, F.lit(0))


def aggregate(rows: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Compute the named SQL aggregates per key. Returns exactly one row if there are no keys."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def sorted_list(column: str) -> str:
    """Return SQL that collects a column in ascending order. Use only for groups of bounded size."""
    return f"sort_array(collect_list({column}))"


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by`, with a 1-based `rank`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each group to `n` rows
    before the shuffle. Above it, each group is first limited explicitly per input partition.
    """

    def with_rank(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        return df.withColumn(
            "rank", F.expr(f"row_number() OVER ({partition_by} ORDER BY {order_by})")
        )

    if not keys:
        sort_terms = order_by.split(", ")
        columns = [F.expr(term.removesuffix(" DESC")) for term in sort_terms]
        ascending = [not term.endswith(" DESC") for term in sort_terms]
        return with_rank(
            rows.orderBy(columns, ascending=ascending).limit(min(n, _MAX_LIMIT)), []
        )
    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        locally_ranked = with_rank(
            rows.withColumn("_part", F.spark_partition_id()), [*keys, "_part"]
        )
        rows = locally_ranked.where(f"rank <= {n}").drop("_part")
    return with_rank(rows, keys).where(f"rank <= {n}")


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Perform a null-safe equi-join on `keys`."""
    aliases = {key: f"_other_{key}" for key in keys}
    predicates = [f"{key} <=> {alias}" for key, alias in aliases.items()] + [
        f"({condition})"
    ]
    joined = rows.join(
        other.withColumnsRenamed(aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop(*aliases.values())


class Lookup:
    """A materialized lookup table with few rows per key, for joining to large tables.

    `width` is the number of values per row. `agg_exprs` are SQL aggregates computed during
    materialization at no extra cost; their results are in `stats`. For a table that is already
    materialized, pass `n_rows` to skip this step.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        width: int = 4,
        save: Callable[[DataFrame], DataFrame] = checkpoint,
        n_rows: int | None = None,
        **agg_exprs: str,
    ):
        if n_rows is None:
            self.table, self.stats = checkpoint_and_measure(table, save, **agg_exprs)
        else:
            self.table, self.stats = table, {"n_rows": n_rows}
        self.keys = list(keys)
        self._width = width
        self._measures = agg_exprs
        self._broadcast_rows = MAX_BROADCAST_VALUES.of(table) // width

    def only(self, condition: str) -> "Lookup":
        """Filter by `condition` and recompute stats, as the result may now be broadcastable."""
        return Lookup(
            self.table.where(condition), self.keys, self._width, **self._measures
        )

    def keyed_by(self, keys: Sequence[str]) -> "Lookup":
        """Return a copy of this lookup with different join keys."""
        rekeyed = copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def onto(
        self,
        rows: DataFrame,
        how: str = "inner",
        where: str | None = None,
        columns: Sequence[str] | None = None,
        condition: str = "true",
    ) -> DataFrame:
        """Join `rows` to this lookup, optionally filtered by `where` and projected to `columns`.

        A table within the broadcast limit is broadcast. For a larger one, only the hot keys'
        entries are broadcast, so each key left for the shuffle join has a small share of the rows.
        """
        table = self.table if where is None else self.table.where(where)
        if columns is not None:
            table = table.selectExpr(*dict.fromkeys([*self.keys, *columns]))
        join = partial(join_on, keys=self.keys, how=how, condition=condition)
        if self.stats["n_rows"] <= self._broadcast_rows:
            return join(rows, F.broadcast(table))
        key_counts = aggregate(rows, self.keys, _load="count(1)").orderBy(
            F.desc("_load")
        )
        n_hot_keys = min(_MAX_HOT_KEYS, self._broadcast_rows // 4)
        hot_keys = F.broadcast(checkpoint(key_counts.limit(n_hot_keys).drop("_load")))
        hot_entries = F.broadcast(join_on(table, hot_keys, self.keys, "left_semi"))
        hot_joined = join(join_on(rows, hot_keys, self.keys, "left_semi"), hot_entries)
        return hot_joined.unionByName(
            join(join_on(rows, hot_keys, self.keys, "left_anti"), table)
        )


def group_sizes(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return a lookup of `group_size` per key, with the stats `largest` and `total`."""
    return Lookup(
        aggregate(rows, keys, group_size="count(1)"),
        keys,
        largest="coalesce(max(group_size), 0)",
        total="coalesce(sum(group_size), 0)",
    )


def num_partitions_for_groups(sizes: Lookup, width: int) -> int:
    """Return the partition count for a `group_sizes` result, given `width` values per row."""
    min_partitions = math.ceil(
        sizes.stats["total"] * width / MAX_GROUPED_VALUES.of(sizes.table)
    )
    return max(task_count(sizes.table), min_partitions)


class SaltedJoin(NamedTuple):
    """Both sides of a many-to-many join, with its join `keys` and size statistics."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    n_left: int
    n_right: int
    n_pairs: float


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> SaltedJoin:
    """Salt skewed join keys so that each salted key has about `rows_per_salt` rows per side.

    Each row is hashed to one salt value of its own side and replicated across all salt values
    of the other side, so every pair of rows with the same key still matches exactly once.
    """
    tagged = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    counts = aggregate(
        tagged, keys, n_left="count_if(is_left)", n_right="count_if(NOT is_left)"
    )
    key_counts = counts.where("n_left > 0 AND n_right > 0")
    is_skewed = f"greatest(n_left, n_right) > {rows_per_salt}"
    key_counts, stats = checkpoint_and_measure(
        key_counts,
        lambda df: checkpoint(df.where(is_skewed)),
        lefts="coalesce(sum(n_left), 0)",
        rights="coalesce(sum(n_right), 0)",
        pairs="coalesce(sum(double(n_left) * n_right), 0)",
        crowded=f"count_if({is_skewed})",
    )
    totals = stats["lefts"], stats["rights"], stats["pairs"]
    if not stats["crowded"]:
        return SaltedJoin(left, right, list(keys), *totals)
    skewed_keys = Lookup(key_counts, keys, width=len(keys) + 2, n_rows=stats["crowded"])

    def add_salt(rows: DataFrame, own: str, other: str) -> DataFrame:
        n_own, n_other = (
            f"coalesce(ceil(n_{side} / {rows_per_salt}), 1)" for side in (own, other)
        )
        return skewed_keys.onto(rows, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), {n_own}) AS {own}_lane",
            f"explode(sequence(0L, {n_other} - 1)) AS {other}_lane",
        )

    left = add_salt(left, "left", "right")
    right = add_salt(right, "right", "left")
    return SaltedJoin(left, right, [*keys, "left_lane", "right_lane"], *totals)
