"""Read and write headerless text files with one point per line, as comma-separated numbers."""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from coverpoint.functions.parsing import parse_lines
from coverpoint.operators.groups import Lookup, aggregate
from coverpoint.operators.points import with_dimension
from coverpoint.runtime import write_and_reread

_NAME_COLUMNS = ["dataset", "file_name"]
_KEY_COLUMNS = ["dataset_key", "file_key"]


class MalformedPoints(ValueError):
    """Raised when a dataset contains an unparseable line or points of mixed dimensions."""


@dataclass(frozen=True)
class LoadedDatasets:
    """The result of `load_datasets`.

    points: `dataset`, `id` (zero-based line index in the dataset) and `coords` of valid datasets.
    verdicts: validation results per `dataset`: `n_lines`, `dim`, and `error` if it was rejected.
    """

    points: DataFrame
    verdicts: DataFrame


def read_points(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a file, directory or glob as a point table, with zero-based ids in path and line order.

    Raises `MalformedPoints` unless every line contains the same number of finite values.
    """
    return read_and_count_points(spark, path, line_sep)[0]


def read_and_count_points(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> tuple[DataFrame, int]:
    """Return the same DataFrame as `read_points`, along with its row count."""
    loaded = load_datasets(spark.read.text(path, lineSep=line_sep), dataset="''")
    validation = loaded.verdicts.first()
    if validation and validation.error:
        raise MalformedPoints(f"{path}: {validation.error}")
    dim, n_points = (validation.dim, validation.n_lines) if validation else (1, 0)
    return with_dimension(loaded.points.drop("dataset"), dim), n_points


def load_datasets(
    raw_df: DataFrame, dataset: str, names: DataFrame | None = None
) -> LoadedDatasets:
    """Parse a text file scan and validate it, accepting or rejecting each dataset as a whole.

    `dataset` is a SQL expression over `path`. Lines are parsed once and numbered within their
    input partition. Only one row per file split is shuffled, to compute the split's line offset.
    `names` optionally maps each `dataset` to the `name` used in the result.
    """
    indexed = raw_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "xxhash64(path, start) AS split",
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS row_no",
        f"{dataset} AS dataset",
        "value AS line_text",
    )
    bad_text_expr = "IF(coords IS NULL, line_text, NULL) AS bad_text"
    lines = write_and_reread(
        parse_lines(indexed).selectExpr("* EXCEPT (line_text)", bad_text_expr)
    )
    splits = aggregate(
        lines,
        ["dataset", "path", "start", "split", "task"],
        n_lines="count(1)",
        first_row="min(row_no)",
        n_bad="count(bad_text)",
        dim="min(array_size(coords))",
        max_dim="max(array_size(coords))",
    )

    window = "OVER (PARTITION BY dataset)"
    running_window = "OVER (PARTITION BY dataset ORDER BY url_decode(replace(path, '+', '%2B')), start)"
    splits = splits.selectExpr(
        "* EXCEPT (path)",
        f"sum(n_bad) {window} = 0 AND min(dim) {window} = max(max_dim) {window} AS is_sound",
        f"sum(n_lines) {running_window} - n_lines - first_row AS offset",
    )
    if names is None:
        splits = splits.selectExpr("*", "dataset AS name")
    else:
        splits = splits.join(names, "dataset")
    split_lookup = Lookup(splits, ["split", "task"], width=16)
    valid_lines = split_lookup.onto(lines, where="is_sound", columns=["name", "offset"])
    points = valid_lines.selectExpr(
        "name AS dataset", "offset + row_no AS id", "coords"
    )
    return LoadedDatasets(points, _validate_datasets(split_lookup.table, lines))


def _validate_datasets(splits: DataFrame, lines: DataFrame) -> DataFrame:
    bad_examples = lines.where("bad_text IS NOT NULL").selectExpr(
        "dataset", """concat('"', bad_text, '" in ', path) AS example"""
    )
    error_expr = """CASE
        WHEN sum(n_bad) > 0 THEN concat(
            sum(n_bad), ' lines are not comma-separated finite numbers, such as ', min(example))
        WHEN min(dim) < max(max_dim) THEN concat(
            'lines mix dimensions from ', min(dim), ' to ', max(max_dim))
        END"""
    combined = splits.unionByName(bad_examples, allowMissingColumns=True)
    results = aggregate(
        combined,
        ["dataset"],
        name="max(name)",
        error=error_expr,
        n_lines="sum(n_lines)",
        dim="min(dim)",
    )
    return results.selectExpr("name AS dataset", "error", "n_lines", "dim")


def classify_lines(lines: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Add a validation `status` for each `line_text`, plus `coords` when the status is 'ok'.

    A line is 'malformed' if it cannot be parsed, or 'wrong_dimension' if its dimension is not the
    most frequent among its key's well-formed lines (ties go to the smallest). Lines are parsed
    once and materialized.
    """
    parsed = write_and_reread(parse_lines(lines))
    well_formed = parsed.where("coords IS NOT NULL")
    dim_counts = aggregate(well_formed, [*keys, "size(coords) AS dim"], n="count(1)")
    dim_lookup = Lookup(
        aggregate(dim_counts, keys, dim="min_by(dim, struct(-n, dim))"), keys, 16
    )
    status_expr = "IF(coords IS NULL, 'malformed', IF(size(coords) = dim, 'ok', 'wrong_dimension'))"
    return dim_lookup.onto(parsed, "left").selectExpr(
        *lines.columns,
        f"{status_expr} AS status",
        "IF(size(coords) = dim, coords, NULL) AS coords",
    )


def land_lines(lines: DataFrame, folder: str) -> None:
    """Write `line_text` to a new `folder` as text files, partitioned by `dataset` and `file_name`.

    Large files are written in parallel as consecutive part files in `line_id` order. Names can be
    any length and contain any character, so partition directories use fixed-width surrogate keys,
    and a mapping table alongside them stores the names. Within a dataset, file keys sort in the
    same order as file names.
    """
    files = lines.select(*_NAME_COLUMNS).distinct()
    rank_expr = "row_number() OVER (PARTITION BY dataset ORDER BY file_name)"
    file_keys = files.selectExpr(
        "*",
        "sha2(dataset, 256) AS dataset_key",
        f"format_string('%010d-%s', {rank_expr}, sha2(file_name, 256)) AS file_key",
    )

    def save_names(names: DataFrame) -> DataFrame:
        names.write.parquet(f"{folder}/names")
        return _read_landed_names(lines.sparkSession, folder)

    # Readers strip one leading BOM per part file. Double it so a malformed line stays malformed.
    escape_expr = r"IF(startswith(line_text, '\uFEFF'), '\uFEFF' || line_text, line_text) AS line_text"
    sort_cols = [*_KEY_COLUMNS, "line_id"]
    keyed_df = (
        Lookup(file_keys, _NAME_COLUMNS, 64, save_names)
        .onto(lines)
        .selectExpr(*sort_cols, escape_expr)
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("line_id")
    )
    sorted_df.write.partitionBy(*_KEY_COLUMNS).text(f"{folder}/lines", lineSep="\n")


def landed_dataset_path(folder: str, dataset: str) -> str:
    """Return the partition directory that `land_lines` writes `dataset` to."""
    return f"{folder}/lines/dataset_key={sha256(dataset.encode()).hexdigest()}"


def load_landed_datasets(spark: SparkSession, folder: str) -> LoadedDatasets:
    """Run `load_datasets` on all datasets that `land_lines` has written to `folder`."""
    raw_df = spark.read.text(f"{folder}/lines", lineSep="\n", recursiveFileLookup=True)
    names = (
        _read_landed_names(spark, folder)
        .selectExpr("dataset_key", "dataset AS name")
        .distinct()
    )
    return load_datasets(
        raw_df, _extract_key_sql("path", "dataset_key"), names.toDF("dataset", "name")
    )


def stream_landed_lines(spark: SparkSession, path_glob: str) -> DataFrame:
    """Stream `dataset`, `file_name` and `line_text` from landing directories.

    Only directories that match `path_glob` at call time are included.
    """
    raw_df = spark.readStream.text(
        f"{path_glob}/lines", lineSep="\n", recursiveFileLookup=True
    )
    key_exprs = (
        f"{_extract_key_sql('_metadata.file_path', key)} AS {key}"
        for key in _KEY_COLUMNS
    )
    joined = raw_df.selectExpr(*key_exprs, "value").join(
        _read_landed_names(spark, path_glob).distinct(), _KEY_COLUMNS
    )
    return joined.selectExpr(*_NAME_COLUMNS, "value AS line_text")


def _read_landed_names(spark: SparkSession, folder: str) -> DataFrame:
    schema = ", ".join(f"{column} string" for column in _NAME_COLUMNS + _KEY_COLUMNS)
    return spark.read.schema(schema).parquet(f"{folder}/names")


def _extract_key_sql(path_expr: str, key: str) -> str:
    """Build a SQL expression that extracts the value of partition column `key` from a file path."""
    return f"substring_index(substring_index({path_expr}, '/{key}=', -1), '/', 1)"
