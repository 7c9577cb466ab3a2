r"""Byte-level BPE pre-tokenizer, implemented as a finite-state transducer run by a prefix scan.

It splits text into the same pre-tokens as this regex, with a one-character output delay:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each chunk of text defines a state-to-state map. These maps compose, so the state before each byte
is computed by a parallel scan over chunks of doubling size rather than by a sequential loop.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from coverpoint.llm.kernels.ragged import to_flat_bytes, to_binary

# Class of the character that starts at a byte. Letters used in contractions have their own classes.
_N_CHAR_CLASSES = 11
LETTER, DIGIT, SIGN, BLANK, WHITE, QUOTE, S_T_M_D, R_V, L, E, NOTHING = range(
    _N_CHAR_CLASSES
)
_N_STATES = 9
(
    START,
    LETTERS,
    DIGITS,
    SIGNS,
    AFTER_BLANK,
    AFTER_WHITE,
    AFTER_QUOTE,
    WANTS_E,
    WANTS_L,
) = range(9)
# Output bit flags: a pre-token starts at the current character, the previous one, or both.
CUT_HERE, CUT_BEFORE = 1, 2

_SPECIAL_CHAR_CLASSES = {" ": BLANK, "'": QUOTE, "l": L, "e": E, "r": R_V, "v": R_V}
_SPECIAL_CHAR_CLASSES |= dict.fromkeys("stmd", S_T_M_D)
_RUN_STATES = {
    DIGIT: DIGITS,
    SIGN: SIGNS,
    QUOTE: SIGNS,
    BLANK: AFTER_BLANK,
    WHITE: AFTER_WHITE,
}
_CONTRACTION_STATES = {S_T_M_D: START, R_V: WANTS_E, L: WANTS_L}


def _transition(state: int, char_class: int, reset: bool = False) -> tuple[int, int]:
    """Return the next state and output flags. `reset` is set for the first character of a text."""
    if reset:
        return _transition(START, char_class)[0], CUT_HERE | CUT_BEFORE * (
            state in (WANTS_E, WANTS_L)
        )
    if char_class == NOTHING:
        return state, 0
    run_state = _RUN_STATES.get(char_class, LETTERS)
    new_token_state = AFTER_QUOTE if char_class == QUOTE else run_state
    if state in (AFTER_BLANK, AFTER_WHITE):
        if char_class in (BLANK, WHITE):
            return run_state, 0
        return (
            (run_state, CUT_BEFORE)
            if state == AFTER_BLANK
            else (new_token_state, CUT_BEFORE | CUT_HERE)
        )
    if state == AFTER_QUOTE:
        return (
            (_CONTRACTION_STATES[char_class], 0)
            if char_class in _CONTRACTION_STATES
            else _transition(SIGNS, char_class)
        )
    if state in (WANTS_E, WANTS_L):
        if (state, char_class) in ((WANTS_E, E), (WANTS_L, L)):
            return START, 0
        next_state, flags = _transition(LETTERS, char_class)
        return next_state, flags | CUT_BEFORE
    return (state, 0) if run_state == state else (new_token_state, CUT_HERE)


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return `table[rows, columns]` for a small table, about twice as fast as fancy indexing."""
    return table.take(rows * np.uint16(table.shape[1]) + columns)


class PreTokenizer:
    """Splits texts into pre-tokens. Each occurrence of an added token is its own pre-token."""

    def __init__(self, added_tokens: Collection[bytes]) -> None:
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._library = ByteLevel(add_prefix_space=False)
        ascii_classes = [self._kind(chr(byte)) for byte in range(128)]
        self._byte_kinds = np.array(ascii_classes + [NOTHING] * 128, dtype=np.uint8)

        symbols = [
            (char_class, reset)
            for reset in (False, True)
            for char_class in range(_N_CHAR_CLASSES)
        ]
        transitions = np.array(
            [[_transition(s, *symbol) for s in range(_N_STATES)] for symbol in symbols]
        )
        self._outputs = transitions[..., 1].astype(np.uint8)
        self._tabulate_maps([tuple(row) for row in transitions[..., 0].tolist()])

    def _tabulate_maps(self, symbol_maps: list[tuple[int, ...]]) -> None:
        """Enumerate all reachable state maps so that composing two is a single table lookup."""

        def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
            return tuple(second[state] for state in first)

        maps = list(dict.fromkeys(symbol_maps))
        for prefix_map in maps:
            maps.extend(
                sorted({compose(prefix_map, step) for step in symbol_maps} - set(maps))
            )
        map_ids = {state_map: i for i, state_map in enumerate(maps)}
        id_dtype = np.min_scalar_type(len(maps))
        self._symbol_maps = np.array([map_ids[step] for step in symbol_maps], id_dtype)
        self._compose = np.array(
            [[map_ids[compose(a, b)] for b in maps] for a in maps], id_dtype
        )
        self._apply = np.array(maps, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offsets into that array."""
        data, bounds = to_flat_bytes(texts)
        symbols = self._symbols(data, bounds)
        states = self._entry_states(self._symbol_maps.take(symbols))
        outputs = _table_lookup(self._outputs, symbols, states)
        is_boundary = (outputs & CUT_HERE).view(bool)
        prev_char_starts = np.flatnonzero(outputs >= CUT_BEFORE) - 1
        while (is_continuation := data[prev_char_starts] >> 6 == 0b10).any():
            prev_char_starts -= is_continuation
        is_boundary[prev_char_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries).dictionary_encode(), boundaries.searchsorted(
            bounds
        )

    def _entry_states(self, maps: np.ndarray) -> np.ndarray:
        """Compute the state before each chunk with an up-sweep/down-sweep prefix scan."""
        states = np.full(len(maps), START, dtype=np.uint8)
        if len(maps) > 1:
            left, right = maps[:-1:2], maps[1::2]
            pairs = np.append(
                _table_lookup(self._compose, left, right), maps[2 * len(right) :]
            )
            states[::2] = self._entry_states(pairs)
            states[1::2] = _table_lookup(self._apply, left, states[:-1:2])
        return states

    def _symbols(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the input symbol for each byte, plus a sentinel that terminates the last text."""
        classes = np.append(self._byte_kinds.take(data), np.uint8(NOTHING))
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        encoded = pa.array(code_points).dictionary_encode()
        non_ascii_classes = [
            self._kind(chr(code_point)) for code_point in encoded.dictionary.to_pylist()
        ]
        classes[non_ascii[data[non_ascii] >= 0xC0]] = np.array(non_ascii_classes)[
            encoded.indices.to_numpy()
        ]

        reset_positions = bounds.tolist()
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            for match in self._added.finditer(data.data, start, end):
                classes[match.start() : match.end()] = NOTHING
                reset_positions.extend(match.span())
        classes[np.unique(reset_positions)] += _N_CHAR_CLASSES
        return classes

    def _kind(self, character: str) -> int:
        """Classify a character with `tokenizers`, whose Unicode version may differ from Python's."""
        if character in _SPECIAL_CHAR_CLASSES:
            return _SPECIAL_CHAR_CLASSES[character]
        for probe, char_class in (("a", LETTER), ("0", DIGIT), ("!", SIGN)):
            if len(self._library.pre_tokenize_str(probe + character)) == 1:
                return char_class
        return WHITE
