"""BPE merge rules as a deterministic transducer over bytes that emits token counts.

A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund, Martens
and van der Merwe, "Constructing a BPE tokenization DFA", 2024). A state therefore only needs the
pending bytes and the encodings up to each offset where an incomplete token could start. Tokens
shared by all of these encodings are final, and the transition emits their count.

Most states of the full automaton are never reached, so transitions are compiled lazily.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

_COUNT_BITS = 16
_COUNT_MASK = (1 << _COUNT_BITS) - 1


class MergeTransducer:
    """Counts BPE tokens per piece. Clears its cache at `max_transitions` (about 150 MB by default).

    An encoding is a bitmask with one bit set for each token boundary in the pending bytes.
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_transitions: int = 690_000
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = {left + right for left, right in merges} | {
            bytes([b]) for b in range(256)
        }
        self._unfinished = {
            token[:n] for token in self._tokens for n in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        self._state_of = {b"": 0}
        self._pending, self._encodings, self._final_counts = [b""], [(1,)], [0]
        self._transitions: dict[int, int] = {}
        self._shared_encodings: dict[tuple[int, ...], tuple[int, ...]] = {}
        self._last_lengths: dict[bytes, int] = {}

    def count(self, pieces: Iterable[bytes]) -> list[int]:
        counts = []
        for piece in pieces:
            state = total = 0
            for byte in piece:
                transition = self._transitions.get(state << 8 | byte) or self._compile(
                    state, byte
                )
                state = transition >> _COUNT_BITS
                total += transition & _COUNT_MASK
            counts.append(total + self._final_counts[state])
        return counts

    def _compile(self, state: int, byte: int) -> int:
        """Compile a transition, packed as target state (high bits) and token count (low bits)."""
        pending = self._pending[state] + bytes([byte])
        encodings = self._encodings[state]
        prefix_encoding = next(
            mask for mask in encodings if self._ends_in_token(pending, mask)
        )
        candidates = [
            mask
            for mask in encodings
            if pending[mask.bit_length() - 1 :] in self._unfinished
        ]
        candidates.append(prefix_encoding | 1 << len(pending))
        shared_boundaries = reduce(and_, candidates)
        n_final_bytes = shared_boundaries.bit_length() - 1

        is_cache_full = len(self._transitions) >= self._max_transitions
        if is_cache_full:
            self._forget()
        target = self._state(
            pending[n_final_bytes:], tuple(mask >> n_final_bytes for mask in candidates)
        )
        transition = target << _COUNT_BITS | shared_boundaries.bit_count() - 1
        if not is_cache_full:
            self._transitions[state << 8 | byte] = transition
        return transition

    def _state(self, pending: bytes, encodings: tuple[int, ...]) -> int:
        state = self._state_of.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            self._encodings.append(
                self._shared_encodings.setdefault(encodings, encodings)
            )
            self._final_counts.append(encodings[-1].bit_count() - 1)
        return state

    def _ends_in_token(self, pending: bytes, encoding: int) -> bool:
        """Check whether the bytes after `encoding` form one token that can follow its last token."""
        start = encoding.bit_length() - 1
        if pending[start:] not in self._tokens:
            return False
        pair = pending[max((encoding ^ 1 << start).bit_length() - 1, 0) :]
        if pair not in self._last_lengths:
            self._last_lengths[pair] = len(self._merge(pair)[-1])
        return self._last_lengths[pair] == len(pending) - start

    def _merge(self, data: bytes) -> list[bytes]:
        """Apply the BPE merge rules directly, lowest rank first and leftmost on ties."""
        tokens = [bytes([byte]) for byte in data]
        while True:
            ranks = [
                self._ranks.get(pair, math.inf) for pair in zip(tokens, tokens[1:])
            ]
            if (min_rank := min(ranks, default=math.inf)) == math.inf:
                return tokens
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
