"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from tickloom.llm import bpe
from tickloom.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return bpe.ByteBpe()


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(bpe.DEFAULT_TOKENIZER_FILE)))
