import math

import numpy as np
import pytest

from coverpoint.llm import shuffle_into_shards
from coverpoint.llm.sharding import sample_communication_matrix, hypergeometric_quantile
from tests.helpers import get_query_plan, collect_sorted_rows


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    docs = spark.range(30_001).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', string(id)) text"
    )
    sharded_df = shuffle_into_shards(docs, 7).select("doc_id", "shard", "slot")
    assert "Python" not in get_query_plan(
        sharded_df
    ) and "SinglePartition" not in get_query_plan(sharded_df)
    rows = collect_sorted_rows(sharded_df)
    ids, shards, slots = np.array(rows).T
    assert sorted(slots * 7 + shards) == list(range(30_001))
    assert np.abs(np.corrcoef([ids, shards, slots]) - np.eye(3)).max() < 0.02
    assert rows == collect_sorted_rows(
        shuffle_into_shards(docs.repartition(5), 7).drop("text")
    )
    assert rows != collect_sorted_rows(
        shuffle_into_shards(docs, 7, seed=1).drop("text")
    )


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    row_sums = [4 * 10**9, 0, 7, 2 * 10**9 - 7]
    col_sums = [2 * 10**9] * 3
    matrix = sample_communication_matrix(row_sums, col_sums, seed=-1)
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        row_sums,
        col_sums,
    )
    assert 0 < np.abs(matrix[0] - row_sums[0] / 3).max() < 10**5


def test_samples_follow_hypergeometric_distribution():
    samples = [
        hypergeometric_quantile(6, 4, 7, p) for p in (np.arange(1200) + 0.5) / 1200
    ]
    expected_pmf = [
        math.comb(6, k) * math.comb(4, 7 - k) / math.comb(10, 7) for k in range(7)
    ]
    assert np.bincount(samples) / 1200 == pytest.approx(expected_pmf)
