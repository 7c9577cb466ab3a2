import os

import pytest
from tokenizers import Tokenizer

from coverpoint.llm import tables


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            f"set TOKENIZER_DIR to the folder that holds {tables.TOKENIZER_FILE}"
        )
    return tables.tokenizer_path()


@pytest.fixture(scope="session")
def library_ids(tokenizer_path: str):
    """Return a function that computes reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)

    def encode(texts: list[str | None]) -> list[list[int]]:
        encodings = tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    return encode
