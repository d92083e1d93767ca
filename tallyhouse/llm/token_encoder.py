"""Encode batches of texts as token ids with the ``tokenizers`` library."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary, from_binary, lengths_to_offsets
from tallyhouse.llm.token_transducer import is_word_tokenizer

MAX_REMEMBERED_WORDS = 1_200_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_BATCH = 256
_SEPARATOR = b" 0 "
"""A digit is always a word and a token by itself."""


def token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


class TokenEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer drops whitespace and never merges across it, token ids are cached per word.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._by_word = is_word_tokenizer(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        if not self._by_word:
            return self._ask(texts.to_pylist())
        data, text_offsets = from_binary(texts)
        starts = _find_word_starts(data, text_offsets)
        words = to_binary(data, starts).dictionary_encode()
        encoded = pa.array(
            self._encode_words(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, word_offsets = from_binary(
            encoded.take(words.indices), token_id_dtype(self.vocabulary_size)
        )
        return ids, word_offsets[np.searchsorted(starts, text_offsets)]

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        # Evict the newest entries, since frequent words tend to be cached early.
        if len(self._remembered) > MAX_REMEMBERED_WORDS:
            for _ in range(len(self._remembered) - MAX_REMEMBERED_WORDS * 3 // 4):
                self._remembered.popitem()
        encoded = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_BATCH):
            for index, ids in zip(
                indices,
                self._ask_together([words[index] for index in indices]),
                strict=True,
            ):
                encoded[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                    self._remembered[words[index]] = ids
        return encoded

    def _ask_together(self, words: list[bytes]) -> list[bytes]:
        """Tokenize the words as one concatenated text, which is much faster than tokenizing them separately.

        Zeros inside the words are counted to distinguish them from the separators.
        """
        ids, _ = self._ask([(_SEPARATOR.join(words) + _SEPARATOR).decode()])
        cumulative_zeros = np.cumsum([word.count(b"0") + 1 for word in words])
        separators = np.flatnonzero(ids == ids[-1])[cumulative_zeros - 1]
        word_offsets = np.append(0, separators - np.arange(len(words)))
        return (
            to_binary(np.delete(ids, separators), word_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), token_id_dtype(self.vocabulary_size)
        ), lengths_to_offsets(list(map(len, id_lists)))


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find boundaries the tokenizer never merges across: before a space or line feed, and between a-z and , or ."""
    before, after = data[:-1], data[1:]
    ends_word = (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word | (after == ord(" ")) | (after == ord("\n"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TokenEncoder:
    """Return the worker's encoder, cached across tasks. It uses one thread, since Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(definition)
