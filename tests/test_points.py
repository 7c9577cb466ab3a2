import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from coverpoint import (
    FitParameters,
    bucket_points,
    checked_points,
    distance,
    farthest_first,
    point_stats,
    squared_distance,
    valid_points,
)
from coverpoint.functions.geometry import double, squared_dist
from coverpoint.kernels import arrays
from coverpoint.runtime import create_small_df
from tests.helpers import assert_rows_equal

SCHEMA = "id long, coords array<double>, weight long"
VALID_ROW = (0, [1.0, 2.0], 0)
INVALID_COORDS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
]


@pytest.mark.parametrize("dim", [1, 7, 16, 17, 64])
def test_distance_implementations_are_bitwise_identical(spark, dim):
    a, b = np.random.default_rng(dim).normal(size=(2, 600, dim))
    expected = [0.0] * len(a)
    for diff in (a - b).T:
        expected = expected + diff * diff
    df = create_small_df(
        spark, zip(a.tolist(), b.tolist()), "a array<double>, b array<double>"
    )
    actual_df = df.selectExpr("*", f"{squared_dist('a', 'b', dim)} AS compiled").select(
        "compiled", squared_distance("a", "b"), distance("a", "b")
    )
    assert_rows_equal(actual_df, zip(expected, expected, np.sqrt(expected)))
    for n_rows in (3, len(a)):
        assert (
            arrays.squared_distance(a[:n_rows], b[:n_rows]) == expected[:n_rows]
        ).all()


def test_distance_is_null_for_mismatched_array_lengths(spark):
    df = spark.sql("SELECT array(1, 2) AS a, array(1) AS b")
    assert df.select(distance("a", "b")).first()[0] is None


def test_double_literals_round_trip_exactly(spark):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, 1e22, math.inf, -math.inf]
    assert list(spark.sql(f"SELECT {', '.join(map(double, values))}").first()) == values


def test_invalid_rows_are_counted_by_reason_and_filtered_out(spark):
    rows = [
        VALID_ROW,
        (1, [1.0, 2.0], -1),
        (2, [1.0, 2.0], None),
        *((9, c, 1) for c in INVALID_COORDS),
    ]
    df = create_small_df(spark, rows, SCHEMA)
    assert tuple(point_stats(df, 2).first()) == (10, 1, 3, 3, 3, 0, 3)
    assert_rows_equal(valid_points(df, 2), [VALID_ROW])


@pytest.mark.parametrize(
    "row",
    [*((1, c, 1) for c in INVALID_COORDS), (1, [0.0, 0.0], -1), (1, [0.0, 0.0], None)],
)
def test_invalid_row_raises_descriptive_error(spark, row):
    with pytest.raises(
        PySparkException, match="coords must be 2 finite|weight must be"
    ):
        checked_points(create_small_df(spark, [VALID_ROW, row], SCHEMA)).collect()


def test_buckets_are_nonnegative_remainders(spark):
    ids = [-(2**63), -5, 0, 7, 2**63 - 1]
    bucketed_df = bucket_points(create_small_df(spark, zip(ids), "id long"), 3)
    assert_rows_equal(bucketed_df, [(point_id, point_id % 3) for point_id in ids])


def test_seeded_bucketing_distributes_strided_ids_evenly(spark):
    bucketed_df = bucket_points(spark.range(0, 64_000, 16), 16, seed=7)
    sizes = bucketed_df.groupBy("bucket").count().collect()
    assert len(sizes) == 16 and all(180 < size < 320 for _, size in sizes)


@pytest.mark.parametrize(
    "changes",
    [
        {"k": 0},
        {"k": 1.5},
        {"k": True},
        {"z": -1},
        {"n_buckets": 0},
        {"alpha": -1},
        {"alpha": math.nan},
    ],
)
def test_rejects_invalid_fit_parameters(changes):
    with pytest.raises(ValueError, match=f"^{next(iter(changes))} must be"):
        FitParameters(**{"k": 2, "z": 0} | changes)


def test_rejects_invalid_bucket_counts_and_key_names(spark):
    df = create_small_df(spark, [VALID_ROW], SCHEMA)
    with pytest.raises(ValueError, match="n_buckets"):
        bucket_points(df, 0)
    for key in ("id", "two words"):
        with pytest.raises(ValueError, match="rename"):
            farthest_first(df, 2, by=key)
