"""Helpers for byte-level BPE tokenizer definitions in the `tokenizers` JSON format."""

import json
import os
from pathlib import Path

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The format maps non-printable bytes to code points starting at 256.
_BYTE_TO_UNICODE = {
    byte: 256 + i
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def unicode_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def read_tokenizer_json(path: str | os.PathLike) -> str:
    """Return the tokenizer's JSON text, rejecting options that the transducers do not support."""
    text = Path(path).read_text(encoding="utf-8")
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, unsupported_model_options))
        and not any(
            any(map(token.get, unsupported_token_options))
            for token in config["added_tokens"]
        )
        and all(
            bytes_to_unicode(bytes([byte])) in model["vocab"] for byte in range(256)
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text
