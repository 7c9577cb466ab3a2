"""Word n-gram shingling, with shingles represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from coverpoint.llm.kernels.ragged import lengths_to_bounds, chain, run_bounds


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with at least one
    but fewer than `n` words produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.values.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[indices]
    token_bytes = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, token_bytes), np.uint64)[
        indices[is_word]
    ]
    bounds = lengths_to_bounds(is_word)[tokens.offsets.to_numpy()]

    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(word_hashes, bounds[1:].repeat(n), 0)
    hashes = padded[: len(padded) - n]
    for i in range(1, n):
        hashes = chain(hashes, padded[i : len(padded) - n + i])
    n_words = np.diff(bounds)
    starts = bounds[:-1] + n * np.arange(len(texts))
    ends = starts + np.maximum(n_words - n + 1, n_words > 0)
    sorted_shingles = (
        np.sort(hashes.view(np.int64)[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[run_bounds(shingles)[:-1]] for shingles in sorted_shingles]
