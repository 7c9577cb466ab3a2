"""Tests for toxicity filtering. The abusive texts are synthetic and the slur "grax" is fictional."""

import random

import numpy as np
import pytest

from coverpoint.llm import drop_toxic, fit_toxicity_model, score_toxicity
from coverpoint.llm.kernels.label_model import fit_label_model
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    collect_column,
    make_documents_df,
    random_text,
    random_words,
)


def make_texts_with_abuse(abusive_terms: list[str]) -> list[str]:
    rng = random.Random(0)
    return [
        " ".join([random_text(90, n), *rng.sample(abusive_terms, 3 * (n % 5 == 0))])
        for n in range(300)
    ]


def test_seed_labeling_functions_train_classifier_without_labels(spark):
    docs_df = make_documents_df(
        spark, make_texts_with_abuse(["IDIOT!", "stupid", "morons", "you are a joke"])
    )
    filtered_df = drop_toxic(docs_df, fit_toxicity_model(docs_df, max_examples=150))
    assert_rows_equal(filtered_df, docs_df.where("doc_id % 5 != 0"))


def test_stem_learned_from_labels_generalizes_to_unseen_words(spark):
    docs_df = make_documents_df(
        spark, make_texts_with_abuse([f"grax{word}" for word in random_words(900, 0)])
    )
    labels_df = docs_df.where("doc_id < 150").selectExpr(
        "doc_id", "int(doc_id % 5 = 0) AS toxic"
    )
    model = fit_toxicity_model(docs_df, labels_df)
    assert model.lexicons.stems == ["grax*"]
    scores = collect_column(score_toxicity(docs_df, model), "toxicity")
    assert [score >= 0.5 for score in scores] == [n % 5 == 0 for n in range(300)]
    assert (
        fit_toxicity_model(docs_df.repartition(7), labels_df).weights == model.weights
    ).all()


def test_label_model_estimates_accuracies_and_handles_correlated_votes():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.3
    accuracies = np.array([0.95, 0.9, 0.9, 0.85, 0.8, 0.6])
    votes = (y_true[:, None] == (rng.random((len(y_true), 6)) < accuracies)).astype(int)
    votes = votes[:, [0, 1, 2, 3, 4, 5, 5, 5]]
    is_labeled = np.arange(len(y_true)) < 2_000
    initial_labels = np.where(
        is_labeled, y_true, votes[:, :6].mean(axis=1) > 0.5
    ).astype(float)
    model = fit_label_model(votes, np.ones(len(y_true)), initial_labels, is_labeled)

    assert model.accuracies()[:6] == pytest.approx(accuracies, abs=0.02)
    assert model.correlations()[5, 6] > 0.99 and abs(model.correlations()[1, 5]) < 0.05
    error_rate = ((model.posterior(votes) > 0.5) != y_true).mean()
    assert error_rate < min(0.02, ((votes.mean(axis=1) > 0.5) != y_true).mean() / 4)
