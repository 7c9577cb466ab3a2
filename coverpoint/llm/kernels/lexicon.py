"""Selection of a compact lexicon of terms that distinguish toxic examples from clean ones."""

import heapq
from dataclasses import dataclass

import numpy as np

from coverpoint.llm.kernels.ragged import lengths_to_bounds

# Minimum ratio of a term's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 15
MIN_HITS = 4


@dataclass(frozen=True)
class TermHits:
    """Sparse counts of the distinct words in each example that match each term."""

    examples: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, selector: np.ndarray) -> "TermHits":
        return TermHits(
            self.examples[selector], self.terms[selector], self.counts[selector]
        )


def prune_broad_stems(toxic_hits: dict[str, int]) -> list[str]:
    """Return the terms, dropping stems whose one-letter extension keeps at least 90% of the hits."""
    broad_stems = {
        parent_stem
        for stem, n_hits in toxic_hits.items()
        if stem.endswith("*")
        and n_hits >= 0.9 * toxic_hits.get(parent_stem := f"{stem[:-2]}*", 0)
    }
    return [term for term in toxic_hits if term not in broad_stems]


def mine_terms(hits: TermHits, is_toxic: np.ndarray, n_words: np.ndarray) -> list[int]:
    """Greedily select terms that are rare in clean text to cover each toxic example with a few hits.

    Fully covered examples add no gain to further terms, which excludes benign words that merely
    co-occur with toxic ones. Ties are broken by higher lift, then by lower term ID.
    """
    n_terms = int(hits.terms.max(initial=-1)) + 1
    toxic, clean = hits.where(is_toxic[hits.examples]), hits.where(
        ~is_toxic[hits.examples]
    )
    toxic_rates = np.bincount(toxic.terms, toxic.counts, n_terms) / max(
        n_words[is_toxic].sum(), 1
    )
    clean_hits = np.bincount(clean.terms, clean.counts, n_terms)
    lifts = toxic_rates * n_words[~is_toxic].sum() / (clean_hits + 0.5)
    n_examples = np.bincount(toxic.terms, minlength=n_terms)
    toxic, bounds = toxic.where(toxic.terms.argsort()), lengths_to_bounds(n_examples)
    hits_needed = np.clip(n_words // 60, 2, 12)

    def make_heap_entry(term: int) -> tuple[float, float, int]:
        rows = slice(bounds[term], bounds[term + 1])
        gain = (
            np.minimum(toxic.counts[rows], hits_needed[toxic.examples[rows]]).sum()
            - clean_hits[term]
        )
        return -gain, -lifts[term], term

    heap = sorted(
        map(
            make_heap_entry,
            np.flatnonzero((lifts >= MIN_LIFT) & (n_examples >= 2)).tolist(),
        )
    )
    selected_terms = []
    while heap and -heap[0][0] >= MIN_HITS:
        term = heap[0][-1]
        if make_heap_entry(term) != heap[0]:
            heapq.heapreplace(heap, make_heap_entry(term))
            continue
        selected_terms.append(heapq.heappop(heap)[-1])
        rows = slice(bounds[term], bounds[term + 1])
        hits_needed[toxic.examples[rows]] -= np.minimum(
            toxic.counts[rows], hits_needed[toxic.examples[rows]]
        )
    return selected_terms
