from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import token_transducer
from tallyhouse.llm.inputs import get_tokenizer_path
from tallyhouse.llm.token_counts import count_batch, count_tokens
from tests.llm.corpus import counted, documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    *" \n'.!1éΣ😀́",
    "'s",
    "'re",
    "'l",
    "l",
    "the",
    "ing",
    "internation",
    "A",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def transducer(word_tokenizer):
    return token_transducer.CountingTransducer(
        Path(word_tokenizer).read_text(encoding="utf-8")
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    ),
    chunk_characters=st.sampled_from([1, 3, 20]),
)
def test_counts_match_reference_tokenizer_across_chunk_boundaries(
    transducer, library_ids, texts, chunk_characters
):
    assert count_batch(transducer, texts, chunk_characters) == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_multi_chunk_words_with_zero_transition_cache_limit(
    transducer, library_ids, monkeypatch
):
    monkeypatch.setattr(token_transducer, "MAX_TRANSITIONS", 0)
    for text in (
        "a" * 5001,
        "ha" * 3000,
        "!" * 4099,
        "=" * 777 + "-" * 777,
        generate_text(0, 900).replace(" ", ""),
    ):
        assert count_batch(transducer, [text], 64) == [len(library_ids(text))]


def test_counts_tokens_for_every_row(spark, word_tokenizer, library_ids):
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        counted(count_tokens(documents(spark, make_edge_case_rows()), word_tokenizer))
        == expected
    )


def test_empty_table_and_unsupported_tokenizer(no_documents, word_tokenizer):
    assert count_tokens(no_documents, word_tokenizer).isEmpty()
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(no_documents, get_tokenizer_path("byte_bpe_50k.json"))
