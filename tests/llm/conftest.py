import pytest
from tokenizers import Tokenizer

from filmloom.llm.queries import TOKENIZER_FILE
from filmloom.llm.tokenizer_file import TokenizerFile
from filmloom.operators import joins


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library(tokenizer):
    """Reference tokenizer, loaded from the same file by the `tokenizers` library."""
    return Tokenizer.from_buffer(tokenizer.content)


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large(monkeypatch, without_broadcasts):
    """Force the query plans used for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
