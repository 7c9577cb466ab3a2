"""Edge-case tests for every operator.

Covers nulls, empty and very long texts, duplicates, column name collisions and empty input.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coverpoint import llm
from coverpoint.runtime import create_small_df
from tests.llm.corpus import random_text

TWICE = random_text(60, "twice")
LONG = random_text(150_000, "long")
ROWS = [
    (1, None, None, None),
    (2, "", "xx", "a"),
    (3, " \n\t", "xx", "a"),
    (4, TWICE, "xx", None),
    (4, TWICE, "xx", None),
    (4, random_text(50, "same id"), None, "a"),
    (None, TWICE, "xx", None),
    (None, None, None, None),
    (5, LONG, "xx", "b"),
]
INTERNAL_COLUMN_NAMES = (
    "key _key found page cuts site line part rank Lane ends first size node data pool"
)
EXTRA_COLUMNS = [*INTERNAL_COLUMN_NAMES.split(), "dotted.name"]


def make_benchmark_df(docs):
    items = [(None, None), (7, ""), (8, TWICE[:200])]
    return create_small_df(docs.sparkSession, items, "item_id bigint, text string")


def make_toxicity_model(docs):
    labels = [(None, 1), (2, None), (4, 0), (4, 0), (5, 0), (99, 1)]
    labels_df = create_small_df(docs.sparkSession, labels, "doc_id bigint, toxic int")
    return llm.fit_toxicity_model(docs, labels_df)


# Operator name -> (callable, output column, SQL expression to check, expected value per row).
OPERATORS = {
    "jaccard": (
        lambda docs, _: llm.jaccard_components(docs),
        "n_links",
        "concat_ws('/', component_id, n_links)",
        ["1/0", "2/0", "3/0", "4/2", "4/2", "4/0", "4/2", "0", "5/0"],
    ),
    "tokens": (
        llm.count_tokens,
        "n_tokens",
        "least(n_tokens, 9)",
        [0, 0, 3, 9, 9, 9, 9, 0, 9],
    ),
    "language": (
        lambda docs, _: llm.identify_languages(docs, llm.fit_language_model(docs)),
        "lang_pred",
        "lang_pred",
        ["und", "und", "und", "xx", "xx", "xx", "xx", "und", "xx"],
    ),
    "toxicity": (
        lambda docs, _: llm.score_toxicity(docs, make_toxicity_model(docs)),
        "toxicity",
        "toxicity BETWEEN 0 AND 0.49",
        [True] * 9,
    ),
    "boilerplate": (
        lambda docs, _: llm.remove_boilerplate(docs, count_as="n_cut"),
        "n_cut",
        "n_cut",
        [0, 0, 0, 1, 1, 0, 1, 0, 0],
    ),
    "fingerprints": (
        lambda docs, _: llm.fingerprint_documents(docs),
        "fingerprint",
        "count(1) OVER (PARTITION BY fingerprint)",
        [3, 3, 1, 3, 3, 1, 3, 3, 1],
    ),
    "contamination": (
        lambda docs, _: llm.flag_contamination(docs, make_benchmark_df(docs)),
        "item_ids",
        "size(item_ids)",
        [0, 0, 0, 1, 1, 0, 1, 0, 0],
    ),
    "repeats": (
        lambda docs, _: llm.remove_repeats(docs),
        "kept",
        "length(kept)",
        [0, 0, 3, 0, 0, len(ROWS[5][1]), 0, 0, len(LONG)],
    ),
    "shards": (
        lambda docs, _: llm.shuffle_into_shards(docs, 3),
        "slot",
        "sum(slot + 10) OVER (PARTITION BY shard)",
        [33] * 9,
    ),
}


@pytest.fixture(params=[len(ROWS), 0], ids=["odd rows", "no rows"])
def rows(request):
    return ROWS[: request.param]


@pytest.fixture
def docs(spark, rows):
    df = create_small_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.withColumns(
        {name: F.create_map(F.lit("k"), F.lit(name)) for name in EXTRA_COLUMNS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_computes_output_and_preserves_input_columns(
    docs, rows, tokenizer_path, name
):
    operator, output_col, check_expr, expected_values = OPERATORS[name]
    result_df = operator(docs.withColumn(output_col, F.lit("stale")), tokenizer_path)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    actual = result_df.selectExpr(
        "doc_id", check_expr, *(f"`{column}`['k']" for column in EXTRA_COLUMNS)
    ).collect()
    expected = [
        (row[0], value, *EXTRA_COLUMNS) for row, value in zip(rows, expected_values)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_pack_sequences_includes_every_row(docs, rows, tokenizer_path, library_ids):
    first_chunks = (
        llm.pack_sequences(docs, tokenizer_path, end_id=1).where("start = 0").collect()
    )
    expected = [
        (row[0], len(ids) + 1)
        for row, ids in zip(rows, library_ids([r[1] for r in rows]))
    ]
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens) for chunk in first_chunks
    ) == Counter(expected)


def test_pipeline_stages_handle_edge_cases(spark, docs, rows, tmp_path, tokenizer_path):
    make_benchmark_df(docs).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs = docs.withColumns(
        {"n_chars": F.lit(None).cast("long"), "toxicity": F.lit("own")}
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filter_stages, [9, 9, 7, 6], strict=True):
        filtered_df = stage(spark, docs, str(tmp_path))
        assert filtered_df.dtypes == docs.dtypes
        assert len(filtered_df.collect()) == min(expected_count, len(rows))
    assert pack_stage(spark, docs, str(tmp_path)).where("start = 0").count() == len(
        rows
    )
