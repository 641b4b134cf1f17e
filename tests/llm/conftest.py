import os

import pytest

from hashpulse.llm.tokens.encoding import BroadcastTokenizer


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory containing 1,000 recorded documents, their labels and a benchmark."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark)
