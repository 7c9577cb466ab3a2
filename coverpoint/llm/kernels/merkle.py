"""Build and diff Merkle trees over a text's sections, paragraphs and sentences."""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, chain
from typing import Any, NamedTuple

DIGEST_BYTES = 16
_PARAGRAPH = re.compile(r"(?=.)[^\n]*\n*", re.DOTALL)
_SENTENCE = re.compile(r"(?=.)[^.!?。！？]*[.!?。！？]*\s*", re.DOTALL)
_PARAGRAPHS_PER_SECTION = 8
# Per-level hash prefixes for domain separation, so text cannot collide with a list of digests.
_ROOT = b"R"
_SECTION = b"S"
_PARAGRAPH_MARK = b"P"
_SENTENCE_MARK = b"T"


class MerkleLevel(NamedTuple):
    """The nodes at one depth. `bounds` are offsets into the next level, or the text for leaves."""

    digests: list[bytes]
    bounds: list[int]


# Levels in order: root, sections, paragraphs, sentences.
MerkleTree = list[MerkleLevel]


def build_tree(text: str) -> MerkleTree:
    """Build the Merkle tree of a text, treating each line as a paragraph.

    Sections end at a blank line or at a content-defined boundary chosen by the paragraph's digest.
    Boundaries depend only on local content, so an insertion leaves later sections unchanged.
    """
    lines = _PARAGRAPH.findall(text)
    sentences_by_line = list(map(_SENTENCE.findall, lines))
    sentence_texts = list(chain.from_iterable(sentences_by_line))
    sentences = MerkleLevel(
        [_digest(_SENTENCE_MARK + s.encode()) for s in sentence_texts],
        _cumulative_bounds(map(len, sentence_texts)),
    )
    paragraphs = _build_parent_level(
        _PARAGRAPH_MARK, sentences, _cumulative_bounds(map(len, sentences_by_line))
    )
    section_ends = [
        i
        for i, (line, digest) in enumerate(zip(lines, paragraphs.digests), start=1)
        if i == len(lines)
        or line.endswith("\n\n")
        or not digest[0] % _PARAGRAPHS_PER_SECTION
    ]
    sections = _build_parent_level(_SECTION, paragraphs, [0, *section_ends])
    return [
        _build_parent_level(_ROOT, sections, [0, len(section_ends)]),
        sections,
        paragraphs,
        sentences,
    ]


def root(tree: MerkleTree) -> str:
    return tree[0].digests[0].hex()


def diff_trees(old: MerkleTree, new: MerkleTree) -> dict[str, Any]:
    """Diff two trees top-down, expanding only nodes with no matching digest in the other tree."""
    old_ranges, new_ranges = [range(1)], [range(1)]
    for old_level, new_level in zip(old, new):
        old_nodes, new_nodes = (
            list(chain.from_iterable(r)) for r in (old_ranges, new_ranges)
        )
        old_ranges = list(
            _unmatched_child_ranges(old_level, old_nodes, new_level, new_nodes)
        )
        new_ranges = list(
            _unmatched_child_ranges(new_level, new_nodes, old_level, old_nodes)
        )
    n_chars = old[-1].bounds[-1] + new[-1].bounds[-1]
    return {
        "old_fingerprint": root(old),
        "new_fingerprint": root(new),
        "likeness": 1 - sum(map(len, old_ranges + new_ranges)) / max(n_chars, 1),
        "removed": _ranges_to_spans(old_ranges),
        "added": _ranges_to_spans(new_ranges),
    }


def _unmatched_child_ranges(
    level: MerkleLevel,
    nodes: list[int],
    other_level: MerkleLevel,
    other_nodes: list[int],
) -> Iterator[range]:
    """Yield the child ranges of the nodes left unmatched after one-to-one matching by digest."""
    available = Counter(map(other_level.digests.__getitem__, other_nodes))
    digests, bounds = level
    for node in nodes:
        if available.get(digests[node]):
            available[digests[node]] -= 1
        else:
            yield range(bounds[node], bounds[node + 1])


def _ranges_to_spans(ranges: list[range]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for char_range in ranges:
        if spans and spans[-1]["end"] == char_range.start:
            spans[-1]["end"] = char_range.stop
        else:
            spans.append({"start": char_range.start, "end": char_range.stop})
    return spans


def _build_parent_level(
    prefix: bytes, children: MerkleLevel, bounds: list[int]
) -> MerkleLevel:
    joined = (
        b"".join(children.digests[start:end]) for start, end in zip(bounds, bounds[1:])
    )
    return MerkleLevel([_digest(prefix + digests) for digests in joined], bounds)


def _cumulative_bounds(lengths: Iterator[int]) -> list[int]:
    return list(accumulate(lengths, initial=0))


def _digest(data: bytes) -> bytes:
    return blake2b(data).digest()[:DIGEST_BYTES]
