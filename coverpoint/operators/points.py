"""Validation, bucketing and deduplication of point tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import UNROLLED_DIMENSIONS, all_finite
from coverpoint.operators.groups import Lookup, aggregate
from coverpoint.parameters import require_integer

# Metadata key on the `coords` column. Its presence marks the rows as validated.
_DIMENSION_METADATA_KEY = "coverpoint.dimension"
_VALIDATED_WEIGHT_SQL = """IF(weight >= 0 AND weight = bigint(weight), bigint(weight),
                        raise_error('weight must be a whole number of at least 0'))"""


def invalid_point_reason(coords: str, dim: int) -> str:
    """Return SQL for the reason an array is not a valid `dim`-dimensional point (null if valid)."""
    return f"""CASE WHEN {coords} IS NULL THEN 'null'
                    WHEN size({coords}) != {dim} THEN 'wrong_dim'
                    WHEN NOT {all_finite(coords)} THEN 'not_finite' END"""


def is_valid_point(coords: str, dim: int) -> str:
    return f"size({coords}) = {dim} AND {all_finite(coords)}"


def with_dimension(points: DataFrame, dim: int) -> DataFrame:
    """Mark `coords` as holding `dim` finite doubles, so downstream operators skip validation."""
    return points.withMetadata("coords", {_DIMENSION_METADATA_KEY: dim})


def dimension(points: DataFrame, fallback: DataFrame | None = None) -> int:
    """Return the dimension from column metadata, else infer it from a row or from `fallback`."""
    metadata_dim = points.schema["coords"].metadata.get(_DIMENSION_METADATA_KEY)
    if metadata_dim:
        return metadata_dim
    row = points.where("size(coords) > 0").selectExpr("size(coords)").first()
    if row:
        return row[0]
    return 1 if fallback is None else dimension(fallback)


def valid_points(df: DataFrame, dim: int) -> DataFrame:
    """Keep rows whose `coords` are `dim` finite numbers and whose `weight`, if present, is >= 0."""
    require_integer("dim", dim, 1)
    weight_filter = " AND weight >= 0" if "weight" in df.columns else ""
    valid_df = df.where(is_valid_point("coords", dim) + weight_filter)
    return with_dimension(
        valid_df.withColumn("coords", F.expr("CAST(coords AS array<double>)")), dim
    )


def checked_points(df: DataFrame, dim: int | None = None) -> DataFrame:
    """Validate all rows as points. Any row that `valid_points` would drop fails the job."""
    metadata_dim = df.schema["coords"].metadata.get(_DIMENSION_METADATA_KEY)
    if metadata_dim and dim in (None, metadata_dim):
        return df
    dim = dim or dimension(df)
    message = f"concat('coords must be {dim} finite numbers: ', {invalid_point_reason('coords', dim)})"
    cast_sql = "CAST(coords AS array<double>)"
    checks = {
        "coords": f"IF({is_valid_point('coords', dim)}, {cast_sql}, raise_error({message}))"
    }
    if "weight" in df.columns:
        checks["weight"] = _VALIDATED_WEIGHT_SQL
    return with_dimension(
        df.withColumns({c: F.expr(sql) for c, sql in checks.items()}), dim
    )


def weight_expr(points: DataFrame) -> str:
    """Return SQL for a row's weight, which defaults to 1 if there is no `weight` column."""
    return _VALIDATED_WEIGHT_SQL if "weight" in points.columns else "1L"


def point_stats(df: DataFrame, dim: int) -> DataFrame:
    """Return one row with counts of valid points and of each kind of invalid `coords`."""
    classified = df.selectExpr(
        f"{invalid_point_reason('coords', dim)} AS defect",
        "array_size(coords) AS length",
    )
    return classified.selectExpr(
        "count(1) AS n_rows",
        "count_if(defect = 'null') AS n_null",
        "count_if(defect = 'wrong_dim') AS n_wrong_dim",
        "count_if(defect = 'not_finite') AS n_not_finite",
        "count_if(defect IS NULL) AS n_valid",
        "min(length) AS min_dim",
        "max(length) AS max_dim",
    )


def bucket_expr(n_buckets: int | str, seed: int | str | None = None) -> str:
    """Return SQL for a row's bucket. Both arguments may be numbers or column names."""
    bucket_key = "id" if seed is None else f"xxhash64(bigint({seed}), bigint(id))"
    return f"int(pmod({bucket_key}, {n_buckets}))"


def bucket_points(
    points: DataFrame, n_buckets: int, seed: int | None = None, name: str = "bucket"
) -> DataFrame:
    """Add a bucket column from 0 to `n_buckets` - 1 that depends only on `id` and the seed.

    Without a seed, the bucket is `id` modulo `n_buckets`. Pass a seed if ids follow a fixed stride.
    """
    require_integer("n_buckets", n_buckets, 1)
    return points.withColumn(name, F.expr(bucket_expr(n_buckets, seed)))


def _position_columns(dim: int) -> tuple[list[str], str]:
    """Return SQL for the keys to group or join by position, and for rebuilding `coords` from them.

    Unlike arrays, scalar coordinates are hashed and compared within generated code.
    """
    if dim > UNROLLED_DIMENSIONS:
        return ["coords AS _x"], "_x AS coords"
    names = [f"_x{axis}" for axis in range(dim)]
    columns = [f"coords[{axis}] AS {name}" for axis, name in enumerate(names)]
    return columns, f"array({', '.join(names)}) AS coords"


def aggregate_by_position(
    df: DataFrame, keys: Sequence[str], dim: int, **agg_exprs: str
) -> DataFrame:
    """Group by `keys` and `coords` and compute the named SQL aggregates."""
    position_exprs, coords_expr = _position_columns(dim)
    positions = aggregate(df, [*keys, *position_exprs], **agg_exprs)
    return with_dimension(positions.selectExpr(*keys, coords_expr, *agg_exprs), dim)


def distinct_positions(
    points: DataFrame, keys: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Deduplicate by key and position, returning the lowest `id`, total `weight` and `extra_aggs`.

    Duplicates are partially aggregated before the shuffle, so heavily skewed positions are cheap.
    """
    weight = f"sum({weight_expr(points)})"
    return aggregate_by_position(
        points, keys, dimension(points), id="min(id)", weight=weight, **extra_aggs
    )


def join_by_position(
    points: DataFrame, attributes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join `attributes` to `points` on `coords` and `keys`."""
    dim = dimension(points)
    position_exprs, _ = _position_columns(dim)
    position_cols = [expr.split()[-1] for expr in position_exprs]
    lookup_df = attributes.selectExpr("* EXCEPT (coords)", *position_exprs)
    lookup = Lookup(
        lookup_df, [*keys, *position_cols], width=dim + len(attributes.columns)
    )
    return lookup.onto(points.selectExpr("*", *position_exprs), "left").drop(
        *position_cols
    )
