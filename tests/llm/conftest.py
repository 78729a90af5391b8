from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from surveywaves.llm.vocabulary import DEFAULT_FILE


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
