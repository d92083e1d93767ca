import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import token_encoder
from tallyhouse.llm.inputs import WORD_TOKENIZER, get_tokenizer_path
from tallyhouse.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)

SYMBOLS = np.random.default_rng(0).zipf(1.3, 1_300_000) % 49_000
FREQUENCY_TABLE = FrequencyTable.from_counts(np.bincount(SYMBOLS))


@pytest.mark.parametrize(
    "length", [0, 1, 255, 256, 257, 2047, 2049, 70_001, len(SYMBOLS)]
)
def test_blocks_round_trip(length):
    assert np.array_equal(
        decode_block(encode_block(SYMBOLS[:length], FREQUENCY_TABLE), FREQUENCY_TABLE),
        SYMBOLS[:length],
    )


def test_single_symbol_round_trips():
    table = FrequencyTable.from_counts(np.array([0, 0, 5]))
    symbols = np.full(5000, 2)
    assert np.array_equal(decode_block(encode_block(symbols, table), table), symbols)
    with pytest.raises(ValueError, match="no frequency"):
        encode_block(np.array([1]), table)


def test_encoded_size_is_close_to_entropy_bound():
    probs = np.unique(SYMBOLS, return_counts=True)[1] / len(SYMBOLS)
    assert (
        8 * len(encode_block(SYMBOLS, FREQUENCY_TABLE))
        < 1.06 * len(SYMBOLS) * -(probs * np.log2(probs)).sum()
    )


def test_detects_corruption_at_any_offset():
    block = encode_block(SYMBOLS[:300], FREQUENCY_TABLE)
    # Deliberately corrupt each copy by flipping one bit.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*flipped_blocks, block[:-4], block[:10]):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, FREQUENCY_TABLE)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        decode_block(block, FrequencyTable.from_counts(np.ones(10, int)))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(token_encoder, "MAX_REMEMBERED_WORDS", 20)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = token_encoder.TokenEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.text(" \n'sAΣé.1") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_token_files_contain_all_documents_sorted_by_id(
    spark, tmp_path, word_tokenizer, library_ids
):
    rows = [
        *((7 * i % 101, generate_text(i, i)) for i in range(101)),
        *make_edge_case_rows(),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows),
            str(tmp_path),
            word_tokenizer,
            end_id=2,
            block_tokens=500,
        )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = Counter((doc_id, (*library_ids(text), 2)) for doc_id, text in rows)
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in actual
    )


def test_empty_table(spark, no_documents, tmp_path, word_tokenizer):
    write_token_files(no_documents, str(tmp_path), word_tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
