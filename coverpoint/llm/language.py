"""Language identification with span-level labels for mixed-language text."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.llm.frames import CHUNK_BYTES, sanitize_text, with_text_columns
from coverpoint.llm.kernels.language_scores import (
    N_GRAMS,
    N_SCRIPTS,
    feature_counts,
    viterbi,
    word_scores,
)
from coverpoint.llm.kernels.ragged import (
    chunk_by_bytes,
    owners,
    run_bounds,
    to_list_array,
)
from coverpoint.llm.kernels.words import find_words

UNDETERMINED = "und"
# Caps the model at about 130 MB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 256
# Minimum fraction of a language's words in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.02
_UNSEEN_SHARE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training word count, with n-gram log-probabilities and scripts."""

    languages: list[str]
    gram_weights: np.ndarray
    writes: np.ndarray


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model from character n-gram and script counts over the full text of labeled rows.

    Rows with a null `lang` are ignored. Tasks pre-aggregate counts into fixed-size tables, so the
    shuffle and model sizes do not grow with the corpus. Languages with no words are dropped, and
    empty input produces a model with no languages.
    """
    labeled_df = examples.where("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    languages = sorted(
        r.lang for r in labeled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in chunk_by_bytes(texts, CHUNK_BYTES):
                    totals[lang] = totals.get(lang, 0) + feature_counts(
                        find_words(texts[rows])
                    )
        for lang, total in totals.items():
            feature_ids = np.flatnonzero(total)
            flat_indices = languages.index(lang) * len(total) + feature_ids
            yield pa.record_batch(
                {"cell": flat_indices, "n": total[feature_ids].astype(np.int64)}
            )

    partial_counts_df = labeled_df.mapInArrow(count_features, "cell bigint, n bigint")
    total_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), N_GRAMS + N_SCRIPTS), np.float32)
    counts.put(total_counts["cell"].to_numpy(), total_counts["n"].to_numpy())

    n_words = counts[:, N_GRAMS:].sum(axis=1)
    lang_ids = np.argsort(-n_words, kind="stable")[: np.count_nonzero(n_words)]
    ngram_counts, script_counts = np.vsplit(counts[lang_ids].T, [N_GRAMS])
    weights = np.zeros((N_GRAMS + 1, len(lang_ids)), np.float32)
    weights[:-1] = np.log(
        ngram_counts / ngram_counts.sum(axis=0) + _UNSEEN_SHARE / N_GRAMS
    )
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * n_words[lang_ids]
    return LanguageModel([languages[i] for i in lang_ids], weights, uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Label each word with a language, applying `switch_penalty` to every language change.

    Sets `spans` (start, end, lang), contiguous code point ranges that cover the text; `lang_pred`,
    the language with the most words; and `score`, that language's fraction of the words times its
    probability on those words. Ties resolve to the language most frequent in training.

    Null texts, texts without letters, and all texts when the model has no languages get "und", a
    score of 0 and no spans. This is a row-wise transformation of `text` with no shuffle: other
    columns pass through, duplicate rows are preserved, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return with_text_columns(
        docs,
        lambda texts: _predict_languages(
            texts, LanguageModel(**broadcast_model.value), switch_penalty
        ),
        "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>",
        chunk_bytes=min(CHUNK_BYTES, 4 * CHUNK_BYTES // max(len(model.languages), 1)),
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> dict[str, Any]:
    words = find_words(texts)
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not len(words.ids) or not n_languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        return {name: [value] * n_texts for name, value in defaults.items()}
    scores = word_scores(words, model.gram_weights, model.writes)
    labels = viterbi(scores, words.ids, words.bounds, penalty)

    text_ids = owners(words.bounds)
    span_bounds = run_bounds(text_ids * n_languages + labels)
    span_text_ids = text_ids[span_bounds[:-1]]
    span_labels = labels[span_bounds[:-1]]
    label_counts = np.zeros((n_texts, n_languages))
    np.add.at(label_counts, (span_text_ids, span_labels), np.diff(span_bounds))
    top_labels = label_counts.argmax(axis=1)

    span_scores = np.add.reduceat(
        scores.take(words.ids, axis=1), span_bounds[:-1], axis=1
    ).T
    text_scores = np.zeros((n_texts, n_languages))
    has_top_label = span_labels == top_labels[span_text_ids]
    np.add.at(text_scores, span_text_ids[has_top_label], span_scores[has_top_label])
    log_probs = text_scores[np.arange(n_texts), top_labels] - np.logaddexp.reduce(
        text_scores, axis=1
    )
    n_words = np.diff(words.bounds)

    languages = pa.array([*model.languages, UNDETERMINED])
    is_first_span = span_bounds[:-1] == words.bounds[span_text_ids]
    starts = np.where(is_first_span, 0, words.starts[span_bounds[:-1]]).astype(np.int32)
    text_ends = pc.utf8_length(texts).to_numpy()[span_text_ids]
    ends = np.where(np.roll(is_first_span, -1), text_ends, np.roll(starts, -1)).astype(
        np.int32
    )
    spans = pa.record_batch(
        {"start": starts, "end": ends, "lang": languages.take(span_labels)}
    )
    return {
        "lang_pred": languages.take(np.where(n_words > 0, top_labels, n_languages)),
        "score": label_counts.max(axis=1) / np.maximum(n_words, 1) * np.exp(log_probs),
        "spans": to_list_array(
            spans.to_struct_array(), span_bounds.searchsorted(words.bounds)
        ),
    }
