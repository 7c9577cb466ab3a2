"""Word tokenization for a batch of texts, dictionary-encoded with a per-batch vocabulary."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverpoint.llm.kernels.ragged import (
    lengths_to_bounds,
    to_flat_bytes,
    owners,
    run_bounds,
    to_binary,
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch, where a word is a lowercased run of letters and their combining marks."""

    # Each text's offsets into the per-word arrays.
    bounds: np.ndarray
    # Per word: its code point offset within its text, and its vocabulary id.
    starts: np.ndarray
    ids: np.ndarray
    # The vocabulary as concatenated code points, and each entry's offsets into that array.
    letters: np.ndarray
    letter_bounds: np.ndarray

    def vocabulary(self) -> pa.Array:
        lines = np.insert(self.letters, self.letter_bounds[1:], ord("\n"))
        return pa.array(
            lines.tobytes().decode("utf-32-le").split("\n")[:-1], pa.string()
        )

    def distinct_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word id) pairs as two parallel arrays."""
        pairs = np.sort(owners(self.bounds) << 32 | self.ids)
        return np.divmod(pairs[run_bounds(pairs)[:-1]], 1 << 32)


def find_words(texts: pa.Array) -> Words:
    code_points = np.frombuffer(
        to_flat_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    text_bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())
    lowercase_table, is_letter = _alphabet(pc.unique(code_points).to_pylist())
    # Insert a zero separator before each text and after the last so words never span texts.
    normalized = np.insert(lowercase_table.take(code_points), text_bounds, 0)
    text_starts = text_bounds + np.arange(1, len(text_bounds) + 1)
    in_word = normalized > 0
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    encoded = to_binary(
        normalized[in_word], lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    data, byte_bounds = to_flat_bytes(encoded.dictionary)
    letters = data.view(np.uint32)
    letter_bounds = byte_bounds // 4
    ids = encoded.indices.to_numpy()
    is_word = np.logical_or.reduceat(is_letter[letters], letter_bounds[:-1])
    if not is_word.all():
        starts = starts[is_word[ids]]
        ids = ids[is_word[ids]]
    bounds = starts.searchsorted(text_starts)
    offsets = starts - text_starts[:-1].repeat(np.diff(bounds))
    return Words(bounds, offsets, ids, letters, letter_bounds)


def _alphabet(code_points: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a lowercase lookup table (0 unless a letter or mark) and a letter mask for its values."""
    lowercase_table = np.zeros(0x110000, np.uint32)
    is_letter = np.zeros(0x110000, bool)
    for code_point in code_points:
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
            is_letter[lowercase_table[code_point]] = category == "L"
    return lowercase_table, is_letter
