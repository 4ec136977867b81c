"""Shared fixtures for the sample corpus and tokenizers."""

import os

import pytest
from tokenizers import Tokenizer

from fareloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fareloom.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def corpus_dir(tiny_dir) -> str:
    """Directory of 1,000 sample documents with their labels and embeddings."""
    return os.path.join(os.path.dirname(tiny_dir), "sf0.01")


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
