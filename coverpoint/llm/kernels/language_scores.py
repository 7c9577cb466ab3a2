"""Word-level language scoring by script and character n-grams, with Viterbi decoding."""

from collections.abc import Iterator

import numpy as np

from coverpoint.llm.kernels.ragged import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    chain,
    owners,
    concat_ranges,
)
from coverpoint.llm.kernels.words import Words

# Inclusive Unicode code point ranges for each script. All other letters map to script 0.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1
_GRAM_BITS = 17
N_GRAMS = 1 << _GRAM_BITS
_MAX_GRAM_LENGTH = 4
# Cap on how much one word can lower a language's score, unless its script excludes the language.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e6


def feature_counts(words: Words) -> np.ndarray:
    """Return the hashed n-gram counts, followed by the word count for each script."""
    frequencies = np.bincount(words.ids, minlength=len(words.letter_bounds) - 1)
    weights = frequencies.repeat(np.diff(words.letter_bounds) + 1).astype(np.float64)
    ngram_counts = sum(
        np.bincount(buckets, weights, N_GRAMS + 1) for buckets in _hash_ngrams(words)
    )
    return np.append(
        ngram_counts[:N_GRAMS],
        np.bincount(_detect_scripts(words), frequencies, N_SCRIPTS),
    )


def word_scores(
    words: Words, ngram_weights: np.ndarray, script_mask: np.ndarray
) -> np.ndarray:
    """Return (language, vocabulary) log-likelihoods relative to each word's best candidate.

    Candidates are the languages that `script_mask` allows for the word's script. A word with no
    candidates scores 0 for every language. The last row of `ngram_weights` must be zero.
    """
    position_scores = sum(
        ngram_weights.take(buckets, axis=0) for buckets in _hash_ngrams(words)
    )
    word_starts = words.letter_bounds[:-1] + np.arange(len(words.letter_bounds) - 1)
    scores = np.add.reduceat(position_scores, word_starts).T / _MAX_GRAM_LENGTH
    candidates = script_mask[_detect_scripts(words)].T
    scores = np.where(candidates, scores, -np.inf)
    scores[:, ~candidates.any(axis=0)] = 0
    scores -= scores.max(axis=0)
    return np.where(
        np.isinf(scores), _EXCLUDED_SCORE, np.maximum(scores, -_MAX_WORD_EVIDENCE)
    )


def viterbi(
    scores: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Label each word with a language, maximizing its text's score minus `penalty` per switch.

    Texts are decoded as one batch, packed longest first, so that the t-th words of all texts form
    a contiguous slice.
    """
    lengths = np.diff(bounds)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(0, lengths)
    step_bounds = lengths_to_bounds(np.bincount(steps))
    packed_indices = step_bounds[steps] + length_ranks[owners(bounds)]
    packed_ids = np.empty_like(word_ids)
    packed_ids[packed_indices] = word_ids
    trellis = scores.take(packed_ids, axis=1)
    step_bounds = step_bounds.tolist()

    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in zip(step_bounds, step_bounds[1:]):
        current = trellis[:, start:end]
        current += prev_scores[:, : end - start]
        current -= np.maximum.reduce(current)
        prev_scores = np.maximum(current, -penalty)

    labels = trellis.argmax(axis=0)
    keeps_label = trellis >= -penalty
    columns = np.arange(len(word_ids))
    for start, next_start, end in zip(
        step_bounds[-3::-1], step_bounds[-2::-1], step_bounds[::-1]
    ):
        next_labels = labels[next_start:end]
        current = slice(start, start + end - next_start)
        np.copyto(
            labels[current],
            next_labels,
            where=keeps_label[next_labels, columns[current]],
        )
    return labels[packed_indices]


def _hash_ngrams(words: Words) -> Iterator[np.ndarray]:
    """For each n, yield the hash buckets of the n-grams at each word's leading pad and letters.

    N-grams that would extend into the next word map to the extra bucket `N_GRAMS`.
    """
    padded = np.insert(words.letters, words.letter_bounds[:-1], 0)
    n_positions = len(padded)
    padded = np.append(padded, np.zeros(_MAX_GRAM_LENGTH, np.uint32))
    hashes = np.ones(n_positions, np.uint64)
    is_past_word_end = np.zeros(n_positions, bool)
    for i in range(_MAX_GRAM_LENGTH):
        next_chars = padded[i : i + n_positions]
        hashes = chain(hashes, next_chars)
        buckets = (hashes * HASH_MULTIPLIER >> np.uint64(64 - _GRAM_BITS)).view(
            np.int64
        )
        np.copyto(buckets, N_GRAMS, where=is_past_word_end)
        yield buckets
        if i:
            is_past_word_end |= next_chars == 0


def _detect_scripts(words: Words) -> np.ndarray:
    """Return the script of each vocabulary entry's first letter."""
    first_letters, inverse = np.unique(
        words.letters[words.letter_bounds[:-1]], return_inverse=True
    )
    scripts = np.zeros(len(first_letters), np.int64)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for low, high in ranges:
            scripts[(low <= first_letters) & (first_letters <= high)] = script
    return scripts[inverse]
