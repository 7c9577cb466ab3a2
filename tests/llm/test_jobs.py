"""Integration tests for the built-in jobs and the corpus pipeline on the sample tables."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coverpoint.llm import jobs, jobs_sql
from coverpoint.llm.frames import Workspace
from tests.helpers import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.corpus import collect_column


@pytest.fixture(scope="module")
def folder(data_folder):
    return str(data_folder / "sf0.01")


def read(folder: str, table_name: str, column: str = "text") -> dict:
    """Read a column into a dict keyed and sorted by the table's ID column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def test_jaccard_join(spark, folder):
    ids, texts = zip(*read(folder, "documents").items())
    components = brute.jaccard_components(texts, 4, 0.85)
    expected = [
        (ids[i], n_shingles, ids[root], n_links)
        for i, n_shingles, root, n_links in components
    ]
    assert_rows_equal(jobs.jaccard_join(spark, folder), expected)


def test_token_counts_and_packing(spark, folder, library_ids):
    texts = read(folder, "documents")
    token_ids = dict(zip(texts, library_ids(list(texts.values()))))
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in token_ids.items()
    ]
    assert_rows_equal(jobs.token_counts(spark, folder), expected)
    chunks = jobs.packing(spark, folder).collect()
    for chunk in chunks:
        ids = np.array([*token_ids[chunk.doc_id], 1], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length])
    n_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert 2048 * len({chunk.sequence_id for chunk in chunks}) < 1.01 * n_tokens


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    labels = read(folder, "documents", "lang")
    held_out = jobs.language_id(spark, folder).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    labels = read(folder, "labels", "toxic")
    held_out = jobs.toxicity(spark, folder).where("held_out").collect()
    pairs = np.array(
        [(r.predicted, labels[r.doc_id]) for r in held_out if r.doc_id in labels]
    )
    precision, recall = pairs.all(axis=1).sum() / pairs.sum(axis=0)
    assert precision > 0.95 and recall > 0.9


def test_line_dedup(spark, folder):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = db.execute(jobs_sql.TEXTS_WITHOUT_BOILERPLATE).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.line_dedup(spark, folder), expected)


def test_decontamination(spark, folder):
    items = read(folder, "benchmark")
    expected = [
        [item_id for item_id, item in items.items() if item.upper() in text]
        for text in map(str.upper, read(folder, "documents").values())
    ]
    assert (
        any(expected)
        and collect_column(jobs.decontamination(spark, folder), "item_ids") == expected
    )


def test_suffix_dedup(spark, data_folder):
    folder = str(data_folder / "sf0.001")
    ids, texts = zip(*read(folder, "documents").items())
    results = brute.remove_repeated_spans(texts, 200)
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, data, (deduped, spans) in zip(ids, map(str.encode, texts), results)
    ]
    assert_rows_equal(jobs.suffix_dedup(spark, folder), expected)


def test_sharding(spark, folder):
    texts = read(folder, "documents")
    rows = jobs.sharding(spark, folder).collect()
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(len(texts)))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)


def test_pipeline_applies_every_stage(spark, folder, library_ids, monkeypatch):
    stage_outputs = []

    class RecordingWorkspace(Workspace):
        def store(self, df):
            stage_outputs.append(super().store(df))
            return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "Workspace", RecordingWorkspace)
    packed_df = corpus_pipeline.run(spark, folder)
    non_toxic, stripped, deduped, decontaminated = (
        dict(sorted(docs.select("doc_id", "text").collect()))
        for docs in stage_outputs[:-1]
    )

    labels = read(folder, "labels", "toxic")
    assert (
        np.mean([(doc_id in non_toxic) != toxic for doc_id, toxic in labels.items()])
        > 0.97
    )
    assert stripped.keys() == non_toxic.keys() and stripped != non_toxic
    ids = list(stripped)
    components = brute.jaccard_components(list(stripped.values()), 5, 0.8)
    assert (
        deduped.keys() == {ids[root] for _, _, root, _ in components} != stripped.keys()
    )
    items = [item.upper() for item in read(folder, "benchmark").values()]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduped.items()
        if any(item in text.upper() for item in items)
    }
    assert (
        contaminated_ids and decontaminated.keys() == deduped.keys() - contaminated_ids
    )
    token_counts = [
        len(token_ids) + 1 for token_ids in library_ids(list(decontaminated.values()))
    ]
    assert_rows_equal(
        packed_df.groupBy("doc_id").sum("length"), zip(decontaminated, token_counts)
    )
