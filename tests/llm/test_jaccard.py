import random

import numpy as np
import pytest

from coverpoint.llm import jaccard_components
from coverpoint.llm.components import connected_components
from coverpoint.llm.frames import intermediates
from coverpoint.llm.kernels import overlap
from coverpoint.llm.kernels.ragged import lengths_to_bounds
from coverpoint.runtime import MAX_BROADCAST_VALUES, create_small_df
from tests.helpers import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.corpus import make_documents_df, random_text, random_words


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicate clusters by editing earlier texts. Many texts share a footer."""
    rng, texts = random.Random(0), []
    for cluster_id, length in enumerate([1, 3, 6, 12, 25, 40, 60, 90, 150, 400]):
        variants = [random_words(length, cluster_id)]
        for i in range(24):
            edited = list(rng.choice(variants))
            pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited[pos : pos + rng.randint(0, 1)] = random_words(
                rng.randint(0, 2), (cluster_id, i)
            )
            variants.append(edited)
        texts += [
            " ".join(variant + random_words(15 * (cluster_id % 2), "footer"))
            for variant in variants
        ]
    rng.shuffle(texts)
    return [
        *texts,
        None,
        "",
        " \v",
        "A\tb",
        "a  B ",
        "a\xa0b",
        "É",
        "é",
        "x " * 50,
        "x x x x x",
    ]


@pytest.mark.parametrize(
    ("n", "threshold", "block_entries", "limits"),
    [
        (4, 0.85, 1 << 17, {}),
        (5, 0.8, 600, {MAX_BROADCAST_VALUES: 0}),
        (1, 0.5, 2000, {}),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, configure, n, threshold, block_entries, limits
):
    configure(limits)
    texts = make_near_duplicate_texts()
    components_df = jaccard_components(
        make_documents_df(spark, texts), n, threshold, block_entries
    )
    assert_rows_equal(
        components_df.select("doc_id", "n_shingles", "component_id", "n_links"),
        brute.jaccard_components(texts, n, threshold),
    )


def test_similarity_threshold_is_inclusive(spark):
    first = random_words(103, 1)
    second = random_words(103, 2)
    texts = [" ".join(words) for words in (first, first[:88], second, second[:87])] + [
        random_text(9, 3)
    ]
    components_df = jaccard_components(make_documents_df(spark, texts), 4, 0.85)
    assert_rows_equal(
        components_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4])
    )


def test_overlap_counts_match_dense_matrix_product(monkeypatch):
    monkeypatch.setattr(overlap, "_STEP_VALUES", 300)
    rng = np.random.default_rng(0)
    a, b = (rng.random((n, 400)) < np.geomspace(0.001, 0.9, 400) for n in (90, 70))
    blocks = [
        (matrix.nonzero()[1], lengths_to_bounds(matrix.sum(axis=1)))
        for matrix in (a, b)
    ]
    assert (overlap.compute_overlap_counts(*blocks) == a.astype(int) @ b.T).all()


def test_connected_components_resolves_long_chain_and_hub(spark, configure):
    configure({MAX_BROADCAST_VALUES: 100})
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, spoke) for spoke in range(200, 300))]
    with intermediates(spark, "test") as workspace:
        roots_df = connected_components(
            create_small_df(spark, edges, "node long, root long"), workspace
        )
        assert_rows_equal(
            roots_df,
            [(n, 200 * (n > 200)) for n in [*range(1, 100), *range(201, 300), 999]],
        )
