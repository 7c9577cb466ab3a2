"""DataFrame utilities shared by the text operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverpoint.llm.kernels.ragged import chunk_by_bytes
from coverpoint.runtime import MAX_BROADCAST_VALUES, new_work_folder

# Takes an array of non-null texts. Returns columns keyed by name, with one value per text.
TextKernel = Callable[[pa.Array], dict[str, Any]]

CHUNK_BYTES = 2 << 20
# Tokenization cost scales with the distinct pieces in a chunk, so larger chunks amortize it better.
TOKENIZER_CHUNK_BYTES = 4 << 20
# A group is hot if it exceeds both a quarter of an average partition and 1/N of all rows.
_MAX_HOT_GROUPS = 10_000
# Applied while materializing a table: clean up shuffle files eagerly and keep Arrow batches small.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}


def sanitize_text(column: str | Column = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key() -> Column:
    """Return a join key that identifies a document even if its ID is null or not unique."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.hash("text").alias("text_hash"))


def n_rows() -> Column:
    """Return a row count aggregate with the alias that `Workspace.join_back` expects."""
    return F.count("*").alias("n_rows")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame, n_values: int | None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. Otherwise joins shuffle."""
    return F.broadcast(df) if (n_values or 0) <= MAX_BROADCAST_VALUES.of(df) else df


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `results` to `docs` and add the columns returned by `build_columns`.

    `build_columns` receives each document's result as a struct, which is null if there is no match.
    `results` must have at most one row per `key`, which is a `document_key`.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    result_structs = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, document_key()).join(
        result_structs, key_col, "left"
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def with_text_columns(
    docs: DataFrame, kernel: TextKernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns that `kernel` computes from `text`, in chunks of about `chunk_bytes`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        parts = [kernel(texts[rows]) for rows in chunk_by_bytes(texts, chunk_bytes)]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [pa.record_batch(p, arrow_schema).to_struct_array() for p in parts]
        )

    result = apply_kernel(sanitize_text())
    return docs.withColumns({name: result[name] for name in spark_schema.names})


class WorkerSingleton:
    """An object built lazily from a broadcast once per Python worker and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], source: Any
    ) -> None:
        self._build = factory
        self._broadcast = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        cache = self._broadcast.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


class Workspace:
    """A new subdirectory of the shared work directory, for Parquet tables that survive executor loss."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_work_folder(spark, name)
        self._n_tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` by writing it to Parquet and reading it back."""
        self._n_tables += 1
        path = f"{self._folder}/{self._n_tables}"
        with _temporary_conf(self._spark, _MATERIALIZE_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_and_sum(
        self, df: DataFrame, *exprs: str
    ) -> tuple[DataFrame, *tuple[int, ...]]:
        """Like `store`, but also return the sum of each SQL expression, computed in the same job."""
        observation = Observation()
        sums = [
            F.expr(f"coalesce(sum({term}), 0) AS sum_{i}")
            for i, term in enumerate(exprs)
        ]
        materialized = self.store(df.observe(observation, *sums))
        return materialized, *(observation.get[f"sum_{i}"] for i in range(len(exprs)))

    def join_back(self, df: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
        """Inner-join the aggregates in `groups` back to `df`, handling skewed keys.

        `groups` must have one row per key, with the number of matching rows of `df` in `n_rows`.

        Spark cannot split a skewed join against an aggregate, so the groups are materialized and
        measured first. The hot groups, of which there can only be a few, are broadcast so that
        their rows are not shuffled.
        """
        groups, n_groups, total_rows = self.store_and_sum(groups, "1", "n_rows")
        keys = list(keys)
        max_groups = min(_MAX_HOT_GROUPS, MAX_BROADCAST_VALUES.of(groups) // 10)
        if n_groups <= max_groups:
            return df.join(F.broadcast(groups), keys)
        max_groups = min(
            max_groups, 4 * int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        hot_groups = groups.where(F.col("n_rows") > total_rows / (max_groups + 1))
        key_hash = F.xxhash64(*keys)
        hot_hashes = [value for (value,) in hot_groups.select(key_hash).collect()]
        if not hot_hashes:
            return df.join(groups, keys)
        is_hot = key_hash.isin(hot_hashes)
        hot_joined = df.where(is_hot).join(F.broadcast(groups.where(is_hot)), keys)
        return hot_joined.union(df.where(~is_hot).join(groups, keys))

    def discard(self) -> None:
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _temporary_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def intermediates(spark: SparkSession, name: str) -> Iterator[Workspace]:
    """Yield a temporary workspace. Its tables are deleted on exit and must not be read afterward."""
    workspace = Workspace(spark, name)
    try:
        yield workspace
    finally:
        workspace.discard()


def materialize_results(results: DataFrame, name: str, row_size_expr: str) -> DataFrame:
    """Materialize `results` for a later join, with a broadcast hint if it is small.

    `row_size_expr` is a SQL expression for the number of values in a row.
    """
    return broadcast_if_small(
        *Workspace(results.sparkSession, name).store_and_sum(results, row_size_expr)
    )
