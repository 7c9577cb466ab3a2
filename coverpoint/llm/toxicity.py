"""A toxicity classifier trained by weak supervision.

Labeling functions (lexicons and patterns) vote on every document. A generative label model
estimates their accuracies and correlations from their agreement, and a linear classifier is trained
on its posteriors. Optional gold labels provide two more lexicons and anchor the label model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.llm.frames import (
    CHUNK_BYTES,
    Workspace,
    unique_column_name,
    intermediates,
    sanitize_text,
    with_text_columns,
)
from coverpoint.llm.kernels import voters
from coverpoint.llm.kernels.label_model import (
    LabelModel,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from coverpoint.llm.kernels.lexicon import (
    MIN_HITS,
    MIN_LIFT,
    TermHits,
    mine_terms,
    prune_broad_stems,
)
from coverpoint.llm.kernels.ragged import (
    lengths_to_bounds,
    chunk_by_bytes,
    owners,
    concat_ranges,
    to_list_array,
)
from coverpoint.llm.kernels.shingles import shingle_sets
from coverpoint.llm.kernels.words import find_words
from coverpoint.runtime import task_count

_STEM_LENGTHS = range(3, 11)
_N_FOLDS = 5
_N_SIGNALS = 1 + len(voters.LEXICONS) + len(voters.PATTERNS)
_VOTE_BITS = np.arange(len(voters.VOTERS))


class MinedLexicons(NamedTuple):
    words: list[str]
    stems: list[str]


@dataclass(frozen=True)
class ToxicityModel:
    """The mined lexicons, the label model over `voters.VOTERS`, and the classifier weights."""

    lexicons: MinedLexicons
    label_model: LabelModel
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_examples: int = 20_000,
    max_terms: int = 10_000,
) -> ToxicityModel:
    """Fit a model from labeling function votes on `docs` and optional `labels` (doc_id, toxic).

    `max_examples` limits two hash-based samples: the gold-labeled documents used to mine lexicons,
    up to half of them toxic, and the weakly labeled documents used to train the classifier.
    `max_terms` limits the candidate words and stems for the lexicons. The label model is fitted on
    vote pattern counts from the whole corpus. Null labels and ids are ignored, and a document with
    conflicting labels counts as toxic. A model fitted on no documents scores everything as clean.
    """
    with intermediates(docs.sparkSession, "toxicity") as workspace:
        if labels is None:
            lexicons, gold_signals, gold_labels = (
                MinedLexicons([], []),
                _signals_to_matrix(None),
                np.zeros(0, bool),
            )
        else:
            examples = _build_training_examples(docs, labels, max_examples, workspace)
            lexicons, gold_signals, gold_labels = _mine_lexicons(
                examples, _find_candidate_terms(examples, max_terms)
            )
        texts_df = docs.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
        votes_df = workspace.store(_with_signals(texts_df, lexicons).drop("text"))
        vote_patterns = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
        sample = (
            votes_df.orderBy("draw").limit(max_examples).select("signals").toArrow()
        )
    label_model = _fit_label_model(
        vote_patterns, voters.cast_votes(gold_signals), gold_labels
    )
    # Append an all-zero example so the clean class is represented even if the corpus lacks it.
    signals = np.vstack(
        [_signals_to_matrix(sample["signals"]), np.zeros(_N_SIGNALS, np.int64)]
    )
    posteriors = np.append(label_model.posterior(voters.cast_votes(signals[:-1])), 0)
    return ToxicityModel(
        lexicons, label_model, fit_logistic(voters.build_features(signals), posteriors)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability from 0 to 1 that the full text is toxic.

    Null and empty texts are scored like any text that triggers no labeling function. Only `text` is
    read, and rows are scored independently without a shuffle: duplicates and other columns are
    preserved, and empty input gives empty output.
    """
    return _with_score(docs, model, "toxicity")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        _with_score(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _with_score(docs: DataFrame, model: ToxicityModel, score_col: str) -> DataFrame:
    lexicons, weights = model.lexicons, model.weights

    def score_batch(texts: pa.Array) -> dict[str, Any]:
        return {
            score_col: sigmoid(
                voters.build_features(voters.count_signals(texts, *lexicons)) @ weights
            )
        }

    return with_text_columns(docs, score_batch, f"{score_col} double")


def _with_signals(texts_df: DataFrame, lexicons: MinedLexicons) -> DataFrame:
    def compute_signals(texts: pa.Array) -> dict[str, Any]:
        signals = voters.count_signals(texts, *lexicons)
        return {
            "signals": _signals_to_list_array(signals),
            "votes": voters.cast_votes(signals) @ (1 << _VOTE_BITS),
        }

    return with_text_columns(
        texts_df, compute_signals, "signals array<bigint>, votes bigint"
    )


def _fit_label_model(
    vote_patterns: pa.Table, gold_votes: np.ndarray, gold_labels: np.ndarray
) -> LabelModel:
    """Fit the label model on the corpus vote patterns and the gold labels.

    If the gold labels include both classes, the corpus weight is capped at their total weight so
    that the latent classes do not drift to a trait other than toxicity.
    """
    votes = vote_patterns["votes"].to_numpy()[:, None] >> _VOTE_BITS & 1
    counts = vote_patterns["count"].to_numpy()
    scale = (
        min(1, len(gold_labels) / max(counts.sum(), 1))
        if 0 < gold_labels.sum() < len(gold_labels)
        else 1
    )
    return fit_label_model(
        np.vstack([votes, gold_votes]),
        weights=np.append(counts * scale, np.ones(len(gold_labels))),
        guesses=np.append(votes.sum(axis=1) >= 4, gold_labels).astype(np.float64),
        is_known=np.arange(len(votes) + len(gold_labels)) >= len(votes),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Sample labeled texts (example, toxic, text), removing most near-duplicates by MinHash."""
    valid_labels_df = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_df, clean_df = (
        valid_labels_df.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples // 2)
        for label in (True, False)
    )
    sampled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    grouped_by_doc = sampled_df.repartition(task_count(docs), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    texts_df = grouped_by_doc.agg(F.min("text").alias("text"))

    def compute_minhash(texts: pa.Array) -> dict[str, Any]:
        return {"example": [int(s[0]) if len(s) else 0 for s in shingle_sets(texts, 3)]}

    hashed_df = with_text_columns(texts_df, compute_minhash, "example bigint")
    first_per_hash_df = hashed_df.groupBy("example").agg(
        F.min(F.struct("doc_id", "toxic", "text")).alias("first")
    )
    deduplicated_df = first_per_hash_df.select("example", "first.toxic", "first.text")
    return workspace.store(deduplicated_df.repartition(task_count(docs), "example"))


def _mine_lexicons(
    examples: DataFrame, candidates: list[str]
) -> tuple[MinedLexicons, np.ndarray, np.ndarray]:
    """Return the lexicons mined from all examples, and each example's out-of-fold signals and label."""
    table = (
        _with_term_hits(examples, candidates).drop("text").toArrow().sort_by("example")
    )
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    row_indices = owners(lengths_to_bounds(terms.value_lengths().to_numpy()))
    hits = TermHits(
        row_indices, terms.flatten().to_numpy(), counts.flatten().to_numpy()
    )
    is_toxic = table["toxic"].to_numpy()
    n_words = table["n_words"].to_numpy()
    folds = table["example"].to_numpy() % _N_FOLDS
    is_stem = np.array([term.endswith("*") for term in candidates], dtype=bool)[
        hits.terms
    ]

    def mine_subset(train_mask: np.ndarray) -> MinedLexicons:
        hits_by_type = (
            hits.where(train_mask[row_indices] & (is_stem == use_stems))
            for use_stems in (False, True)
        )
        selected_ids = (
            mine_terms(type_hits, is_toxic, n_words * train_mask)
            for type_hits in hits_by_type
        )
        return MinedLexicons(
            *(
                [candidates[term_id] for term_id in term_ids]
                for term_ids in selected_ids
            )
        )

    fold_lexicons = [mine_subset(folds != fold) for fold in range(_N_FOLDS)]

    def compute_out_of_fold_signals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicons in enumerate(fold_lexicons):
                held_out = batch.filter(batch["example"].to_numpy() % _N_FOLDS == fold)
                for chunk in chunk_by_bytes(held_out["text"], CHUNK_BYTES):
                    signals = _signals_to_list_array(
                        voters.count_signals(held_out["text"][chunk], *lexicons)
                    )
                    yield held_out[chunk].select(["example"]).append_column(
                        "signals", signals
                    )

    out_of_fold = examples.mapInArrow(
        compute_out_of_fold_signals, "example bigint, signals array<bigint>"
    ).toArrow()
    return (
        mine_subset(folds >= 0),
        _signals_to_matrix(out_of_fold.sort_by("example")["signals"]),
        is_toxic,
    )


def _find_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems overrepresented in toxic examples, most frequent first."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
                words = find_words(batch["text"][chunk])
                vocabulary, (row_indices, word_ids) = (
                    words.vocabulary(),
                    words.distinct_per_text(),
                )
                word_label_keys = (
                    2 * word_ids
                    + batch["toxic"][chunk].to_numpy(zero_copy_only=False)[row_indices]
                )
                clean_counts, toxic_counts = (
                    np.bincount(word_label_keys, minlength=2 * len(vocabulary))
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {"word": vocabulary, "toxic": toxic_counts, "clean": clean_counts}
                )

    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    # Prefilter at half the final lift, so held-out labels do not remove a term from any fold.
    min_odds = (
        MIN_LIFT
        / 2
        * bytes_by_label.get(True, 0)
        / max(bytes_by_label.get(False, 0), 1)
    )
    stem_exprs = (
        f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LENGTHS
    )
    sum_exprs = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    terms_df = (
        examples.mapInArrow(
            count_doc_frequencies, "word string, toxic bigint, clean bigint"
        )
        .groupBy("word")
        .agg(*sum_exprs)
        .withColumn("term", F.expr(f"explode(array(word, {', '.join(stem_exprs)}))"))
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(*sum_exprs)
        .where(f"toxic >= {MIN_HITS} AND toxic >= {min_odds}D * clean")
    )
    ranked_df = terms_df.orderBy(F.desc("toxic"), "term").select("term", "toxic")
    return prune_broad_stems(dict(ranked_df.take(max_terms)))


def _with_term_hits(examples: DataFrame, candidates: list[str]) -> DataFrame:
    """Add `n_words`, the matched candidate `terms`, and `counts` of distinct words matching each."""

    def count_term_hits(texts: pa.Array) -> dict[str, Any]:
        words = find_words(texts)
        vocabulary, (row_indices, word_ids) = (
            words.vocabulary(),
            words.distinct_per_text(),
        )
        matched_word_ids, term_ids = voters.match_terms(vocabulary, candidates)
        n_terms = np.bincount(matched_word_ids, minlength=len(vocabulary))
        hit_term_ids = term_ids[matched_word_ids.argsort()][
            concat_ranges(lengths_to_bounds(n_terms)[word_ids], n_terms[word_ids])
        ]
        row_term_keys, counts = np.unique(
            row_indices.repeat(n_terms[word_ids]) << 32 | hit_term_ids,
            return_counts=True,
        )
        offsets = row_term_keys.searchsorted(np.arange(len(texts) + 1) << 32)
        return {
            "n_words": np.diff(words.bounds),
            "terms": to_list_array(row_term_keys % (1 << 32), offsets),
            "counts": to_list_array(counts, offsets),
        }

    return with_text_columns(
        examples, count_term_hits, "n_words long, terms array<long>, counts array<long>"
    )


def _signals_to_list_array(signals: np.ndarray) -> pa.ListArray:
    return to_list_array(signals.ravel(), np.arange(len(signals) + 1) * _N_SIGNALS)


def _signals_to_matrix(signals: pa.ChunkedArray | None) -> np.ndarray:
    values = [] if signals is None else signals.combine_chunks().flatten()
    return np.asarray(values, dtype=np.int64).reshape(-1, _N_SIGNALS)
