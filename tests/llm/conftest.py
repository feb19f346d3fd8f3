import pytest
from tokenizers import Tokenizer

from wickline.llm.pretokens import get_tokenizer_path
from wickline.llm.queries import BYTE_BPE_FILE


@pytest.fixture(scope="session")
def corpus(medium_market) -> str:
    return medium_market


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return get_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def encode(bpe_path):
    """Return a function that encodes a full text to token IDs with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
