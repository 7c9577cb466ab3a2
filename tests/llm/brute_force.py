"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def shingles(text: str | None, n: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def jaccard_components(
    texts: list[str | None], n: int, threshold: float
) -> list[tuple]:
    """Return (index, shingle count, component ID, degree) for each text.

    The component ID is the smallest index in the text's connected component.
    """
    shingle_sets = [shingles(text, n) for text in texts]
    exact_threshold = Fraction(str(threshold))
    component_ids, degrees = list(range(len(texts))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= exact_threshold * (len(a) + len(b) - overlap):
            degrees.update((i, j))
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [min_id if cid == max_id else cid for cid in component_ids]
    return [
        (i, len(shingle_set), component_ids[i], degrees[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[dict]]]:
    """Return the remaining bytes and the removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        results.append(
            (bytes(byte for byte, masked in zip(data, mask) if not masked), spans)
        )
    return results
