import os

import pytest
from tokenizers import Tokenizer

from loadledger.llm.corpus import TOKENIZER_FILE, load_tokenizer
from tests.llm.support import LARGE_SCALE_CONF
from tests.support import session_settings


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def bpe(spark, tokenizer):
    return load_tokenizer(spark)
