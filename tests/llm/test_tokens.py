"""Tests for token counting and sequence packing, using the `tokenizers` library as reference."""

import tracemalloc
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverpoint.llm import count_tokens, pack_sequences, packing
from coverpoint.llm.kernels.best_fit import best_fit_decreasing
from coverpoint.llm.kernels.merges import MergeTransducer
from coverpoint.llm.kernels.vocabulary import read_tokenizer_json
from coverpoint.llm.token_counts import TokenCounter
from tests.helpers import assert_rows_equal
from tests.llm.corpus import collect_column, make_documents_df, random_text

FRAGMENTS = [
    *"'sreEvld  \n\t\r\0\x1c\x85\xa0　é中1٣²!=😀́",
    "ll",
    "the",
    "<|",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def counter(tokenizer_path):
    return TokenCounter(read_tokenizer_json(tokenizer_path))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1))
def test_token_counts_match_tokenizers_library(counter, library_ids, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(len, library_ids(texts)))


def test_count_tokens_handles_long_runs_and_added_tokens(
    spark, tokenizer_path, library_ids
):
    texts = [
        "a" * 20_001,
        "=" * 3_001,
        " " * 999 + "x",
        "<|endof",
        "text|>",
        " <|endoftext|>'s",
    ]
    texts.append(random_text(5_000, 0).replace(" ", ""))
    counts_df = count_tokens(
        make_documents_df(spark, texts).coalesce(1), tokenizer_path
    )
    assert collect_column(counts_df, "n_tokens") == list(map(len, library_ids(texts)))


def test_transducer_resets_do_not_change_counts():
    merges = [(b"a", b"b"), (b"b", b"a"), (b"ab", b"a"), (b"ba", b"ba"), (b"a", b"a")]
    pieces = [
        f"{n:b}".translate({48: "a", 49: "b"}).encode()[1:] for n in range(2, 2_000)
    ]
    assert MergeTransducer(merges, 3).count(pieces) == MergeTransducer(merges).count(
        pieces
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_path, tmp_path):
    modified_json = (
        Path(tokenizer_path).read_text().replace('"ByteLevel"', '"Whitespace"')
    )
    (tmp_path / "other.json").write_text(modified_json)
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tmp_path / "other.json")


@given(lengths=st.lists(st.integers(1, 16)))
def test_best_fit_decreasing_matches_naive_bin_packing(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(16)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    bin_indices, _ = best_fit_decreasing(np.array(lengths, dtype=int), 16)
    assert sorted(16 - np.bincount(bin_indices, lengths)) == sorted(free_space)


def test_pack_sequences_round_trips_all_documents(spark, tokenizer_path, library_ids):
    texts = [random_text(n % 70, n) for n in range(600)] + [
        None,
        "a<|endoftext|>é",
        " x" * 63,
    ]
    docs_df = make_documents_df(spark, texts)
    packed_df = pack_sequences(
        docs_df, tokenizer_path, end_id=1, capacity=64, pool_bytes=40_000
    )
    chunks = packed_df.collect()
    sequences = defaultdict(list)
    documents = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(documents[chunk.doc_id]) and chunk.start % 64 == 0
        documents[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]

    assert documents == {n: [*ids, 1] for n, ids in enumerate(library_ids(texts))}
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 64 and np.mean(sizes) > 0.98 * 64
    assert_rows_equal(
        pack_sequences(docs_df.repartition(7), tokenizer_path, 1, 64, 40_000), packed_df
    )


def test_encoder_memory_usage_is_bounded(tokenizer_path):
    encoder = packing.CachingEncoder(read_tokenizer_json(tokenizer_path))
    # Synthetic vocabulary: 50,000 distinct numbers, each repeated 12 times.
    texts = pa.array(
        [" ".join(map(str, range(n, n + 250))) for n in range(0, 50_000, 250)] * 12
    )
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts, end_id=1)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * texts.nbytes
    assert (
        retained_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 50_000 * 80
    )


@pytest.mark.parametrize("n_cached", [0, 40, 10_000])
def test_token_ids_are_independent_of_cache_size(
    tokenizer_path, library_ids, monkeypatch, n_cached
):
    monkeypatch.setattr(packing, "_CACHED_PIECES", n_cached)
    monkeypatch.setattr(packing, "_SPLIT_BYTES", 50)
    encoder = packing.CachingEncoder(read_tokenizer_json(tokenizer_path))
    mixed_texts = [
        "",
        *(random_text(30, n) for n in range(9)),
        "a<|endoftext|>é",
        "=" * 99,
        "",
    ]
    for texts in (
        [""],
        mixed_texts,
        mixed_texts[::-1],
        ["".join(FRAGMENTS), *mixed_texts],
    ):
        ids, sizes = encoder.encode(pa.array(texts), end_id=1)
        documents = [
            doc_tokens.tolist() for doc_tokens in np.split(ids, sizes.cumsum()[:-1])
        ]
        assert documents == [[*expected, 1] for expected in library_ids(texts)]
