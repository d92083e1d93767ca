"""Exact token counts without materializing the tokens.

Texts are split into fixed-length chunks regardless of word boundaries, and all chunks in a batch run through the
counting transducer in parallel. Each chunk yields a map from entry states to exit states and token counts. These maps
compose associatively, so a prefix scan combines a text's maps in a logarithmic number of steps. One very long text
therefore costs the same as many short ones, and the job is a single scan without a shuffle.
"""

import json
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import to_code_points, lengths_to_offsets
from tallyhouse.llm.token_transducer import START, CountingTransducer, check_compilable
from tallyhouse.llm.workers import map_texts

CHUNK_CHARACTERS = 256
_LOOKBACK_CHARACTERS = 16
_STATE_BITS = 32


class _StateMaps(NamedTuple):
    """State maps for all chunks, with one row per (chunk index, entry state) pair, packed into one integer."""

    entries: np.ndarray
    exits: np.ndarray
    """The next chunk's index and entry state."""
    tokens: np.ndarray


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` for each input row.

    No BOS or EOS token is added, and a special token inside a text counts as one. Null and empty texts count 0.
    Ids may be null or duplicated, and other columns are ignored. The counts do not depend on ``chunk_characters``.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    check_compilable(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_bytes_and_tokens(texts: list[str]) -> list[tuple[int, int]]:
        counts = count_batch(
            _get_transducer(broadcast_definition.value), texts, chunk_characters
        )
        return [
            (len(text.encode()), n_tokens)
            for text, n_tokens in zip(texts, counts, strict=True)
        ]

    return map_texts(docs, count_bytes_and_tokens, "n_bytes long, n_tokens long")


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> CountingTransducer:
    """Return the worker's cached transducer, so that compiled transitions are reused across tasks."""
    return CountingTransducer(definition)


def count_batch(
    transducer: CountingTransducer, texts: list[str], chunk_characters: int
) -> list[int]:
    if not texts:
        return []
    transducer.trim()
    normalized, special_counts = zip(*map(transducer.normalize, texts), strict=True)
    # Pad each text with at least one space to end its last word and return to the start state.
    chunk_counts = [len(text) // chunk_characters + 1 for text in normalized]
    padded = "".join(
        text.ljust(count * chunk_characters)
        for text, count in zip(normalized, chunk_counts, strict=True)
    )
    maps = _build_state_maps(
        transducer, to_code_points(padded).reshape(-1, chunk_characters)
    )
    text_entries = lengths_to_offsets(chunk_counts) << _STATE_BITS | START
    suffix_sums = _scan(maps)[np.searchsorted(maps.entries, text_entries)]
    return (special_counts - np.diff(suffix_sums)).tolist()


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros(len(states), np.int64)
    for characters in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, characters)
        token_counts += emitted
    return states, token_counts


def _build_state_maps(transducer: CountingTransducer, chunks: np.ndarray) -> _StateMaps:
    """Build each chunk's map over every possible exit state of the previous chunk, sorted by entry.

    The initial entry state is guessed from the characters just before the chunk. Exit states missing from the next
    chunk's map are then added until none remain. Wrong guesses cost time but never affect correctness.
    """
    guesses, _ = _run_transducer(
        transducer, np.full(len(chunks) - 1, START), chunks[:-1, -_LOOKBACK_CHARACTERS:]
    )
    pending = np.arange(len(chunks)) << _STATE_BITS | np.append(START, guesses)
    rows = np.empty((3, 0), np.int64)
    while len(pending):
        chunk_indices, states = np.divmod(pending, 1 << _STATE_BITS)
        states, token_counts = _run_transducer(
            transducer, states, chunks[chunk_indices]
        )
        exits = (chunk_indices + 1) << _STATE_BITS | states
        rows = np.hstack([rows, [pending, exits, token_counts]])
        pending = np.setdiff1d(exits[chunk_indices + 1 < len(chunks)], rows[0])
    return _StateMaps(*rows[:, np.argsort(rows[0])])


def _scan(maps: _StateMaps) -> np.ndarray:
    """Count the tokens emitted from each row (and the end sentinel) onwards, using pointer doubling."""
    end = len(maps.entries)
    successors = np.append(np.searchsorted(maps.entries, maps.exits), end)
    token_counts = np.append(maps.tokens, 0)
    while (successors < end).any():
        token_counts = token_counts + token_counts[successors]
        successors = successors[successors]
    return token_counts
