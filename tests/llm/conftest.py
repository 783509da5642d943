from __future__ import annotations

import pytest

from tillhouse.llm.secret_scan import SecretScanner
from tillhouse.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def scanner(tokenizer: Tokenizer) -> SecretScanner:
    return SecretScanner(tokenizer)
