from __future__ import annotations

import pytest
import tiktoken

from casetide.llm import bpe
from casetide.llm.pre_tokens import SPLIT_PATTERN


@pytest.fixture(scope="module", autouse=True)
def forget_cached_inputs(spark):
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks) -> bpe.Tokenizer:
    return bpe.Tokenizer(ranks)


@pytest.fixture(scope="session")
def true_ids(ranks):
    """Return a function that encodes text to reference token IDs with tiktoken."""
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
