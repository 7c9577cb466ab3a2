import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverpoint.llm import remove_repeats
from coverpoint.llm.kernels.induced_sort import sort_suffixes
from coverpoint.runtime import MAX_BROADCAST_VALUES
from tests.llm import brute_force as brute
from tests.llm.corpus import collect_column, make_documents_df, random_text


@settings(max_examples=200, deadline=None)
@given(
    pattern=st.lists(st.integers(1, 3), max_size=30),
    n_repeats=st.integers(1, 4),
    max_lcp=st.sampled_from([1, 4, 200]),
    block_size=st.sampled_from([2, 7, 1000]),
)
def test_suffix_and_lcp_arrays_are_correct_for_any_block_size(
    pattern, n_repeats, max_lcp, block_size
):
    text = [*pattern * n_repeats, 0]
    suffix_array, lcp = sort_suffixes(np.array(text, np.uint16), 4, max_lcp, block_size)
    suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in suffix_array] == suffixes
    common_prefixes = (
        os.path.commonprefix(pair) for pair in zip([[], *suffixes], suffixes)
    )
    assert lcp.tolist() == [min(len(prefix), max_lcp) for prefix in common_prefixes]


def make_overlapping_texts(length: int) -> list[str | None]:
    rng = random.Random(0)
    source = random_text(length, "source").replace("ba", "bä")
    starts = [rng.randrange(len(source)) for _ in range(12)]
    excerpts = [source[start : start + rng.randint(0, 2 * length)] for start in starts]
    at_threshold = random_text(length, "exact")[:length]
    below_threshold = random_text(length, "almost")[: length - 1]
    texts = [
        f"{random_text(40, n)}{excerpt}{random_text(n, -n)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        f"{random_text(30, n)}{chr(n)}{below_threshold}{chr(n)}{random_text(9, -n)}"
        for n in range(53, 93)
    ]
    halves = source[: length // 2], source[length // 2 : length]
    texts += [f"<{at_threshold}>", f"[{at_threshold}]", texts[0], *halves]
    return [
        *texts,
        "z" * length,
        "y" * (length + 1),
        "xo" * (9 * length),
        below_threshold,
        below_threshold,
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("length", "options", "limits"),
    [
        (200, {}, {}),
        (200, {"shard_bytes": 9_000, "memory_suffixes": 500, "max_variants": 10}, {}),
        (9, {"max_variants": 1}, {MAX_BROADCAST_VALUES: 0}),
    ],
    ids=["in memory", "on disk", "crowded anchors"],
)
def test_remove_repeats_matches_brute_force(spark, configure, length, options, limits):
    configure(limits)
    texts = make_overlapping_texts(length)
    result_df = remove_repeats(make_documents_df(spark, texts), length, **options)
    actual = zip(
        collect_column(result_df, "kept"), collect_column(result_df, "removed")
    )
    assert list(actual) == brute.remove_repeated_spans(texts, length)
