"""Tests for language identification on three synthetic languages (two Latin, one Cyrillic)."""

from itertools import product

import numpy as np
import pytest

from coverpoint.llm import fit_language_model, identify_languages
from coverpoint.llm.kernels.language_scores import viterbi
from coverpoint.llm.kernels.ragged import lengths_to_bounds
from coverpoint.runtime import create_small_df
from tests.llm.corpus import SYLLABLES, collect_column, make_documents_df, random_text

LANGUAGES = {
    "soft": SYLLABLES,
    "hard": "str ach ück ent la me orn isch".split(),
    "east": "ка ро ни да ст".split(),
}


def text(language: str, n_words: int, seed: object = "unseen") -> str:
    return random_text(n_words, seed, LANGUAGES[language])


@pytest.fixture(scope="module")
def model(spark):
    examples = [(lang, text(lang, 80, seed)) for lang in LANGUAGES for seed in range(9)]
    examples += [(None, "ignored"), ("wordless", "123"), ("soft", None)]
    return fit_language_model(
        create_small_df(spark, examples, "lang string, text string")
    )


def test_identifies_language_of_unseen_texts(spark, model):
    langs = [*LANGUAGES] * 20
    texts = [text(lang, 4, -i).upper() for i, lang in enumerate(langs, start=1)]
    predictions_df = identify_languages(
        make_documents_df(spark, [*texts, "12 + 3!", "́", "中文"]), model
    )
    assert sorted(model.languages) == sorted(LANGUAGES)
    assert collect_column(predictions_df, "lang_pred") == [
        *langs,
        "und",
        "und",
        model.languages[0],
    ]
    assert collect_column(predictions_df, "score") == pytest.approx(
        [1] * 60 + [0, 0, 1 / 3], abs=0.01
    )


def test_spans_split_on_foreign_passage_or_script_change_but_not_single_word(
    spark, model
):
    segments = [
        f"«{text('soft', 30)} {text('hard', 1)} {text('soft', 9)}» ",
        f"{text('hard', 12)} ",
    ]
    segments += [f"{text('east', 1)}!"]
    predictions_df = identify_languages(
        make_documents_df(spark, ["", "".join(segments)]), model
    )
    bounds = lengths_to_bounds(list(map(len, segments))).tolist()
    spans = [
        tuple(span.values()) for span in collect_column(predictions_df, "spans")[1]
    ]
    assert spans == list(zip(bounds, bounds[1:], LANGUAGES))
    assert collect_column(predictions_df, "score") == pytest.approx([0, 40 / 53])


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(0)
    bounds = lengths_to_bounds(rng.integers(0, 7, 40))
    scores = rng.normal(size=(3, 500))
    ids = rng.permutation(500)[: bounds[-1]]
    labels = viterbi(scores, ids, bounds, penalty=0.7)
    for text_slice in map(slice, bounds, bounds[1:]):
        paths = np.array(
            list(product(range(3), repeat=len(ids[text_slice]))), dtype=int
        )
        path_scores = scores[paths, ids[text_slice]].sum(axis=1) - 0.7 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert (labels[text_slice] == paths[path_scores.argmax()]).all()
