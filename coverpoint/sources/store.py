"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new directory, `v<version>-<attempt>`, which becomes visible only once a
commit marker is created next to it. An interrupted run leaves the previous state readable. Data is
never deleted or overwritten, so the directory's owner is responsible for removing old versions.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverpoint.runtime import new_work_folder

_VERSION_FOLDER_PATTERN = r"v(\d{9})-[0-9a-f]{32}"
_COMMIT_MARKER = ".committed"
# Upserts write a full snapshot at this interval to limit how many versions a reader must merge.
_SNAPSHOT_INTERVAL = 32


class Table:
    """A single-writer versioned table at `path`.

    If `schema` is provided, the table can be read before its first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_of(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def versions(self) -> dict[int, str]:
        """Return a mapping of committed versions to their directories, oldest first."""
        marker_pattern = re.compile(
            f"({_VERSION_FOLDER_PATTERN}){re.escape(_COMMIT_MARKER)}"
        )
        matches = filter(None, map(marker_pattern.fullmatch, self._entries(self.path)))
        return {int(match[2]): f"{self.path}/{match[1]}" for match in matches}

    def commit(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> None:
        """Call `write_fn` with a new directory path and commit it as `version`.

        Defaults to the next version. Does nothing if `version` is already committed.
        """
        committed = self.versions()
        if version in committed:
            return
        version = max(committed, default=-1) + 1 if version is None else version
        folder = f"{self.path}/v{version:09d}-{uuid.uuid4().hex}"
        write_fn(folder)
        self._files.create(self._path_of(folder + _COMMIT_MARKER)).close()

    def write(
        self, df: DataFrame, version: int | None = None, partition_by: str | None = None
    ) -> "Table":
        """Write `df` as Parquet and commit it."""
        self.schema = self.schema or df.schema
        self.commit(
            lambda folder: df.write.parquet(folder, partitionBy=partition_by), version
        )
        return self

    def upsert(self, updates: DataFrame, keys: Sequence[str], version: int) -> None:
        """Upsert `updates`, replacing all rows with matching `keys`. Read back with `upserted`."""
        if version % _SNAPSHOT_INTERVAL == 0 and self.versions():
            existing = self.upserted(keys).withColumn("version", F.lit(-1))
            updates = _get_latest_records(
                existing.unionByName(updates.withColumn("version", F.lit(0))), keys
            )
        self.write(updates, version)

    def latest(self, max_version: int | None = None) -> DataFrame:
        """Read the latest version, up to `max_version` if given (overwrite semantics)."""
        folders = [
            f
            for v, f in self.versions().items()
            if max_version is None or v <= max_version
        ]
        return self._read(folders[-1:])

    def latest_with_rows(self) -> DataFrame:
        """Read the latest non-empty version."""
        version_dfs = (
            self._read([folder]) for folder in reversed(self.versions().values())
        )
        return next((df for df in version_dfs if not df.isEmpty()), self._read([]))

    def history(self, since: int = 0) -> DataFrame:
        """Read all versions from `since` onward, adding a `version` column (append semantics)."""
        folders = [
            folder for version, folder in self.versions().items() if version >= since
        ]
        path_expr = (
            "substring_index(_metadata.file_path, '/', -2)" if folders else "NULL"
        )
        version_col = F.expr(
            f"int(regexp_extract({path_expr}, r'{_VERSION_FOLDER_PATTERN}'))"
        )
        return self._read(folders).withColumn("version", version_col)

    def upserted(self, keys: Sequence[str]) -> DataFrame:
        """Read the latest records for each key of a table written with `upsert`."""
        snapshots = [
            version for version in self.versions() if version % _SNAPSHOT_INTERVAL == 0
        ]
        return _get_latest_records(self.history(since=max(snapshots, default=0)), keys)

    def partitioned(self) -> DataFrame:
        """Read the latest version of each partition (dynamic partition overwrite semantics)."""
        result, seen_partitions = self._read([]), set()
        for folder in reversed(self.versions().values()):
            new_partitions = {
                name for name in self._entries(folder) if "=" in name
            } - seen_partitions
            if new_partitions:
                paths = [f"{folder}/{name}" for name in sorted(new_partitions)]
                result = result.unionByName(self._read(paths, basePath=folder))
                seen_partitions |= new_partitions
        return result

    def committed_glob(self) -> str:
        """Return a glob matching the versions committed so far, for use as a file stream source."""
        names = ",".join(
            folder.rpartition("/")[2] for folder in self.versions().values()
        )
        return f"{self.path}/{{{names}}}"

    def _entries(self, folder: str) -> list[str]:
        path = self._path_of(folder)
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def _read(self, folders: list[str], **options: str) -> DataFrame:
        if self.schema is None:
            committed = list(self.versions().values())
            if not committed:
                raise FileNotFoundError(f"nothing has been committed to {self.path}")
            self.schema = self.spark.read.parquet(committed[-1]).schema
        return self.spark.read.schema(self.schema).options(**options).parquet(*folders)


def files_signature(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under `path`.

    Returns an empty string if `path` does not exist.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return ""
    files, signature = fs.listFiles(root, True), 0
    while files.hasNext():
        file = files.next()
        metadata = (
            f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}"
        )
        signature ^= int.from_bytes(sha256(metadata.encode()).digest())
    return f"{signature:064x}"


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_rank = F.expr(
        f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY version DESC)"
    )
    return df.withColumn("version", version_rank).where("version = 1").drop("version")


class JobOutputs:
    """A job's output tables, stored under `folder` or a new work directory if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.folder = (folder or new_work_folder(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the latest version of table `name` and read it back."""
        return self.table(name).write(df).latest()
