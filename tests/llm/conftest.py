"""Fixtures for the corpus tests."""

import pytest

from wayrank.llm.tokens import tokenizer_file


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_file("byte_bpe_50k.json")
