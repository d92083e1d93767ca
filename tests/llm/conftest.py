import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.inputs import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from tallyhouse.llm.scratch import BROADCAST_VALUES_SETTING
from tallyhouse.session import session_settings
from tests.llm.corpus import documents
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def word_tokenizer():
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_model():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def without_broadcasts(spark):
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, BROADCAST_VALUES_SETTING: "0"}
    ):
        yield
