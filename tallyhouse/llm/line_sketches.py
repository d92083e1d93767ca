"""Vectorized NumPy routines for MinHash band keys and exact character-shingle overlaps over batches of lines.

Signatures follow Dahlgaard et al., "Fast Similarity Sketching" (2017). Each shingle is hashed to one signature
component, and each component keeps its minimum value. If a line leaves components empty, its shingles are rehashed in
another round with a new hash function and a lower priority. The probability that two lines agree in a component equals
their Jaccard similarity.
"""

from itertools import count, pairwise

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, stream

_UNITS_PER_WORD = 4
# Each 32-bit minimum packs the round number in its high bits and the shingle's hash for that round in its low bits.
_VALUE_BITS = 24
_LOWEST_PRIORITY = 254
_EMPTY = np.uint32(2**32 - 1)


def hash_shingles(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles of ``width`` UTF-16 code units, in line order, and the count per line.

    Adjacent lines share their line-feed padding, so every window of the joined text belongs to exactly one line.
    """
    joined = (
        ("\n" * (width - 1))
        .join(["", *lines, "\0" * _UNITS_PER_WORD])
        .encode("utf-16-le")
    )
    line_lengths = (
        len(line) if line.isascii() else len(line.encode("utf-16-le")) // 2
        for line in lines
    )
    counts = np.fromiter(line_lengths, np.int64, len(lines)) + width - 1
    word_width = min(width, _UNITS_PER_WORD)
    n_shingles = int(counts.sum())
    overlapping_words = np.ndarray(
        n_shingles + width - word_width, "<u8", joined, strides=2
    )
    word_hashes = mix64(
        (overlapping_words & np.uint64(2 ** (16 * word_width) - 1)) + GOLDEN_GAMMA
    )
    hashes = word_hashes[width - word_width :]
    for start in range(0, width - word_width, word_width):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[start : start + n_shingles]
    return hashes, counts


def compute_signatures(lines: list[str], width: int, n_components: int) -> np.ndarray:
    """Return a MinHash signature of ``n_components`` values for each line. Lines must be non-empty."""
    hashes, counts = hash_shingles(lines, width)
    signatures = np.full((len(lines), n_components), _EMPTY)
    pending_lines = np.arange(len(lines))
    round_hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    for round_index in count():
        indices = np.repeat(pending_lines * n_components, counts)
        indices += (round_hashes >> np.uint32(1)) // np.uint32(
            2**31 // n_components + 1
        )
        values = round_hashes & np.uint32(2**_VALUE_BITS - 1) | np.uint32(
            min(round_index, _LOWEST_PRIORITY) << _VALUE_BITS
        )
        np.minimum.at(signatures.ravel(), indices, values)
        has_empty = signatures[pending_lines].max(axis=1) == _EMPTY
        if not has_empty.any():
            return signatures
        pending_lines, counts, round_hashes = (
            pending_lines[has_empty],
            counts[has_empty],
            _rehash_in_place(round_hashes[np.repeat(has_empty, counts)]),
        )


def _rehash_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the 32-bit MurmurHash3 finalizer in place, adding a constant first so that zero is not a fixed point."""
    values += np.uint32(0x9E3779B9)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        values ^= values >> np.uint32(shift)
        values *= np.uint32(multiplier)
    values ^= values >> np.uint32(16)
    return values


def compute_band_keys(
    lines: list[str], width: int, bands: int, rows: int
) -> np.ndarray:
    """Return each line's signed 64-bit LSH bucket keys, one per band of ``rows`` signature components."""
    salted = stream(
        compute_signatures(lines, width, bands * rows), np.arange(bands * rows)
    )
    return salted.reshape(len(lines), bands, rows).sum(axis=2).view(np.int64)


def overlaps(
    left_lines: list[str], right_lines: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of lines."""
    hashes, counts = hash_shingles(
        [line for pair in zip(left_lines, right_lines) for line in pair], width
    )
    offsets = lengths_to_offsets(counts).tolist()
    set_sizes = _count_distinct_per_run(hashes, offsets)
    union_sizes = _count_distinct_per_run(hashes, offsets[::2])
    return set_sizes[::2] + set_sizes[1::2] - union_sizes, union_sizes


def _count_distinct_per_run(values: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Count the distinct values in each run delimited by ``offsets``. Sorts each run in place."""
    for start, end in pairwise(offsets):
        values[start:end].sort()
    is_new = values != np.roll(values, 1)
    is_new[offsets[:-1]] = True
    return np.diff(lengths_to_offsets(is_new)[offsets])
