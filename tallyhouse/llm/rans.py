"""A static range asymmetric numeral system (rANS) coder.

Based on Duda (2013) and Giesen, "Interleaved Entropy Coders" (2014).

Symbols are assigned round-robin to up to 1,024 lanes. Each lane is a coder with a 64-bit state, and all share one
stream of 32-bit words. A block depends only on the frequency table, and has this little-endian layout:

    "rANS", symbol count u64, lane count u32, CRC of the table u32, CRC of the body u32
    per checkpoint: stream offset u64, CRC of its symbols as u32 values u32, a u64 state per lane
    the stream

A checkpoint is written every 256 steps. The decoder runs from all checkpoints in parallel.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 256

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sQIII")
_SYMBOLS_PER_LANE = 4 * CHECKPOINT_STEPS
_WORD_BITS = np.uint64(32)
_LOWEST_STATE = np.uint64(2**31)
_PRECISION = np.uint64(PRECISION_BITS)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Frequencies of the symbols 0, 1, 2, ... that sum to ``2 ** PRECISION_BITS``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 2**PRECISION_BITS:
            raise ValueError(f"frequencies must add up to {2**PRECISION_BITS}")
        self.starts = self.frequencies.cumsum() - self.frequencies
        self.checksum = checksum(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts: give each observed symbol one slot and apportion the rest by largest remainder."""
        counts = counts if counts.any() else np.ones_like(counts)
        quotas = counts / counts.sum() * (2**PRECISION_BITS - np.count_nonzero(counts))
        frequencies = quotas.astype(np.int64) + (counts > 0)
        frequencies[
            np.argsort(-(quotas % 1), kind="stable")[
                : 2**PRECISION_BITS - frequencies.sum()
            ]
        ] += 1
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )


def checksum(symbols: np.ndarray) -> int:
    """Return the CRC-32 of the symbols as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))


def encode_block(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    frequencies = table.frequencies[symbols]
    starts = table.starts[symbols]
    if not frequencies.all():
        raise ValueError("a symbol has no frequency in the table")
    lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 1), MAX_LANES)
    stride = lanes * CHECKPOINT_STEPS
    checkpoints = np.zeros(-(-len(symbols) // stride), _checkpoint_dtype(lanes))
    states = np.full(lanes, _LOWEST_STATE)
    words, words_written = [], 0
    # rANS is last-in, first-out, so encode in reverse to let the decoder run forwards.
    for offset in reversed(range(0, len(symbols), lanes)):
        frequency = frequencies[offset : offset + lanes]
        active_states = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(
            active_states >> np.uint64(63 - PRECISION_BITS) >= frequency
        )
        words.append(active_states[renorm_lanes].astype("<u4"))
        words_written += len(renorm_lanes)
        active_states[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(active_states, frequency)
        active_states[:] = (
            (quotient << _PRECISION) + remainder + starts[offset : offset + lanes]
        )
        if offset % stride == 0:
            checkpoints[offset // stride] = (
                words_written,
                checksum(symbols[offset : offset + stride]),
                states,
            )
    checkpoints["position"] = words_written - checkpoints["position"]
    body = b"".join([checkpoints.tobytes(), *reversed(words)])
    return (
        _HEADER.pack(_MAGIC, len(symbols), lanes, table.checksum, zlib.crc32(body))
        + body
    )


def decode_block(block: bytes, table: FrequencyTable) -> np.ndarray:
    """Decode a block into its symbols, verifying every checksum."""
    count, lanes, checkpoints, words = _parse_block(block, table)
    states = checkpoints["states"].ravel().copy()
    positions = checkpoints["position"].astype(np.int64)
    steps = min(CHECKPOINT_STEPS, -(-count // lanes))
    symbols = np.empty((len(checkpoints), steps, lanes), np.uint32)
    lane_offsets = np.arange(len(checkpoints) + 1) * lanes
    # Lanes that run past the last symbol decode garbage, which is truncated below.
    for step in range(steps):
        slots = states & np.uint64(2**PRECISION_BITS - 1)
        decoded = table.symbol_of_slot[slots.view(np.int64)]
        symbols[:, step] = decoded.reshape(-1, lanes)
        states = (
            table.frequencies[decoded] * (states >> _PRECISION)
            + slots
            - table.starts[decoded]
        )
        renorm_lanes = np.flatnonzero(states < _LOWEST_STATE)
        renorm_offsets = np.searchsorted(renorm_lanes, lane_offsets)
        word_indices = (positions - renorm_offsets[:-1])[
            renorm_lanes // lanes
        ] + np.arange(len(renorm_lanes))
        states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
            word_indices, mode="clip"
        )
        positions += np.diff(renorm_offsets)
    symbols, stride = symbols.ravel()[:count], lanes * CHECKPOINT_STEPS
    if [
        checksum(symbols[offset : offset + stride])
        for offset in range(0, count, stride)
    ] != checkpoints["checksum"].tolist():
        raise CorruptBlockError("the decoded symbols do not match their checksums")
    return symbols


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _parse_block(
    block: bytes, table: FrequencyTable
) -> tuple[int, int, np.ndarray, np.ndarray]:
    if len(block) < _HEADER.size:
        raise CorruptBlockError("the block is cut short")
    magic, count, lanes, table_checksum, body_checksum = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if (
        magic != _MAGIC
        or not 0 < lanes <= MAX_LANES
        or zlib.crc32(body) != body_checksum
    ):
        raise CorruptBlockError("the block does not match its checksum")
    if table_checksum != table.checksum:
        raise CorruptBlockError("the block was written with another frequency table")
    stream_start = (
        -(-count // (lanes * CHECKPOINT_STEPS)) * _checkpoint_dtype(lanes).itemsize
    )
    if stream_start > len(body):
        raise CorruptBlockError("the block lacks checkpoints")
    words = np.append(np.frombuffer(body[stream_start:], "<u4"), np.uint32(0))
    return (
        count,
        lanes,
        np.frombuffer(body[:stream_start], _checkpoint_dtype(lanes)),
        words,
    )
