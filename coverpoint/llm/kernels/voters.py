"""Lexicon and regex labeling functions for toxicity, and features built from the same counts.

A *term* is either a lowercase word or a stem ending in "*", which matches any word with that prefix.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverpoint.llm.kernels.words import find_words

# Common abusive terms in English, German, French and Spanish, by category.
SEED_LEXICONS = {
    "insults": """
        idiot* moron* imbecile* loser losers fool fools jerk jerks clown clowns creep creeps scum*
        dummkopf* trottel* abruti* crétin* imbécil* gilipollas
    """.split(),
    "contempt": """
        stupid dumb pathetic worthless useless disgusting repulsive vile filthy ugly trash garbage
        erbärmlich* widerlich* abschaum minable* dégueulasse* estúpid* asqueros*
    """.split(),
    "profanity": """
        fuck* shit shitty bullshit bitch* asshole* bastard bastards
        scheiß* arschloch* merde putain connard* mierda cabrón
    """.split(),
}
# RE2 patterns for phrasing and styles associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?an? (?:\w+ )?(?:idiot|joke|disgrace)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you|i hate you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{4}!{2}",
}
LEXICONS = (*SEED_LEXICONS, "mined_words", "mined_stems", "any_lexicon")
# Each lexicon casts one vote per rule. Values are (minimum hits, minimum hits per word).
_VOTING_RULES = {"present": (1, 0), "repeated": (2, 0.002), "dense": (1, 0.01)}
VOTERS = (
    *(f"{lexicon}_{rule}" for rule in _VOTING_RULES for lexicon in LEXICONS),
    *PATTERNS,
)


def match_terms(
    vocabulary: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and term index of every match, as two parallel arrays."""
    term_ids_by_prefix_length: dict[int, list[int]] = {0: []}
    for term_id, term in enumerate(terms):
        term_ids_by_prefix_length.setdefault(
            len(term) - 1 if term.endswith("*") else 0, []
        ).append(term_id)
    vocab_ids, matched_term_ids = [], []
    for prefix_length, term_ids in term_ids_by_prefix_length.items():
        search_terms = pa.array(
            [terms[term_id].rstrip("*") for term_id in term_ids], pa.string()
        )
        prefixes = (
            pc.utf8_slice_codeunits(vocabulary, 0, prefix_length)
            if prefix_length
            else vocabulary
        )
        matches = pc.index_in(prefixes, search_terms)
        vocab_ids.append(np.flatnonzero(matches.is_valid()))
        matched_term_ids.append(
            np.array(term_ids, np.int64)[matches.drop_null().to_numpy()]
        )
    return np.concatenate(vocab_ids), np.concatenate(matched_term_ids)


def count_signals(
    texts: pa.Array, mined_words: list[str], mined_stems: list[str]
) -> np.ndarray:
    """Return one row per text: word count, hits for each of `LEXICONS`, and 0/1 per pattern."""
    words = find_words(texts)
    vocabulary = words.vocabulary()
    in_lexicon = np.zeros((len(vocabulary), len(LEXICONS)), dtype=bool)
    for i, terms in enumerate((*SEED_LEXICONS.values(), mined_words, mined_stems)):
        vocab_ids = match_terms(vocabulary, terms)[0]
        in_lexicon[vocab_ids, i] = in_lexicon[vocab_ids, -1] = True
    hit_indices = np.flatnonzero(in_lexicon[:, -1][words.ids])
    hits = np.zeros((len(texts), len(LEXICONS)), dtype=np.int64)
    np.add.at(
        hits,
        words.bounds.searchsorted(hit_indices, "right") - 1,
        in_lexicon[words.ids[hit_indices]],
    )
    pattern_matches = [
        pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
    ]
    return np.column_stack([np.diff(words.bounds), hits, *pattern_matches])


def cast_votes(signals: np.ndarray) -> np.ndarray:
    """Return a matrix of texts by `VOTERS`, with 1 where the voter labels the text toxic."""
    n_words, hits, patterns = np.hsplit(signals, [1, 1 + len(LEXICONS)])
    rule_votes = [
        (hits >= min_hits) & (hits >= min_density * n_words)
        for min_hits, min_density in _VOTING_RULES.values()
    ]
    return np.hstack([*rule_votes, patterns])


def build_features(signals: np.ndarray) -> np.ndarray:
    """Build count and density features, giving the classifier more detail than binary votes."""
    n_words, hits, patterns = np.hsplit(signals, [1, 1 + len(LEXICONS)])
    hit_percent = 100 * hits / np.maximum(n_words, 1)
    lexicon_features = [
        np.log1p(np.minimum(hits, 20)),
        hits >= 2,
        np.minimum(2 * hit_percent, 3),
    ]
    return np.hstack([np.full(n_words.shape, 5), *lexicon_features, patterns])
