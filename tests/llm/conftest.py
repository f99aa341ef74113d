"""Shared fixtures for the tokenizer vocabulary and sample corpus."""

import pytest

from offerscore.llm.recipe import load_vocabulary_ranks
from tests.support import sample_folder


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return load_vocabulary_ranks()


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(sample_folder("sf0.01"))
