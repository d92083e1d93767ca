"""NumPy helpers for ragged arrays and deterministic, counter-based random number generation."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
"""The increment of the SplitMix64 generator."""


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys to well-distributed 64-bit values with the SplitMix64 finalizer."""
    mixed = keys ^ (keys >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uniform(bits: np.ndarray) -> np.ndarray:
    """Map the high bits of 64-bit hashes to uniform floats in the open interval (0, 1)."""
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def stream(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return the SplitMix64 output for each seed and counter, without generating the preceding values."""
    return mix64(
        seeds
        + (np.atleast_1d(counters).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the segments of an array as an Arrow binary array, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    binary_array: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow binary array. Inverse of :func:`to_binary`."""
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary_array.offset :][
        : len(binary_array) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class IntegerMap:
    """A vectorized open-addressing hash map with non-negative integer keys and values."""

    def __init__(self, bits: int = 16) -> None:
        self.size = 0
        self._bits = bits
        self._slots = np.full((2**bits, 2), -1, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 for missing keys."""
        indices = self._home(keys)
        stored_keys, values = self._slots.take(indices, axis=0).T
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            indices[collisions] += 1
            stored_keys, values[collisions] = self._slots.take(
                indices[collisions], axis=0, mode="wrap"
            ).T
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return values

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be unique and not already in the map."""
        self.size += len(keys)
        if 2 * self.size > len(self._slots):
            entries = self._slots[self._slots[:, 0] >= 0]
            keys = np.concatenate([entries[:, 0], keys])
            values = np.concatenate([entries[:, 1], values])
            self._bits = (2 * self.size).bit_length()
            self._slots = np.full((2**self._bits, 2), -1, np.int64)
        indices = self._home(keys)
        while len(keys):
            is_empty = self._slots[indices, 0] < 0
            self._slots[indices[is_empty], 0] = keys[is_empty]
            inserted = self._slots[indices, 0] == keys
            self._slots[indices[inserted], 1] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            indices = (indices[~inserted] + 1) % len(self._slots)
