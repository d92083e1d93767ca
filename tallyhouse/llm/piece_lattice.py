"""Lattice of all possible segmentations of a batch of texts under a SentencePiece vocabulary."""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    IntegerMap,
    to_binary,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)

END = -1
"""Sentinel target for an edge that reaches the end of its segment."""
COST_UNIT = 2.0**-30
"""Fixed-point cost resolution in nats. Integer costs keep sums independent of the other texts in the batch."""

_SPACE_MARKER = "▁"
_NORMALIZATION_PROBE = " Aﬁ  \t\n"
_ZIPF_OFFSET = 10
_DRAW_BITS = 32

type Matches = list[tuple[int, np.ndarray, np.ndarray]]


class Vocabulary:
    """A SentencePiece model's pieces as byte strings, with their log-probabilities.

    Unigram scores are already log-probabilities. BPE scores are only ranks, so they are converted to probabilities
    using Zipf's law. The model must use byte fallback and must not normalize text, which guarantees that every
    segmentation decodes to the original text.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        preserves_text = (
            processor.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARKER, " ")
            == f" {_NORMALIZATION_PROBE}"
        )
        if not (preserves_text and all(map(processor.is_byte, self.byte_ids.tolist()))):
            raise ValueError(
                "the model must have byte fallback, a leading space and no other normalization"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece
            for piece in range(len(processor))
            if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
            for piece in regular_ids
        }
        self._index(surfaces)
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in range(len(processor))],
            pa.large_binary(),
        )

        scores = np.array([processor.get_score(piece) for piece in regular_ids])
        if (scores == scores.round()).all():
            frequencies = 1 / (np.minimum(-scores, len(scores)) + _ZIPF_OFFSET)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probabilities = np.full(len(processor), scores.min())
        self.log_probabilities[regular_ids] = scores

    def _index(self, surfaces: dict[int, bytes]) -> None:
        prefixes = sorted(
            {
                surface[:length]
                for surface in surfaces.values()
                for length in range(len(surface) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._trie = IntegerMap()
        transitions = [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        self._trie.put(np.array(transitions), np.arange(1, len(prefixes)))
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[states[surface] for surface in surfaces.values()]] = list(
            surfaces
        )
        self._adjacent = np.zeros(2**16, bool)
        self._adjacent[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of segment boundaries: both ends, and each position whose adjacent byte pair is in no piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Matches:
        """Find the pieces that match at each of ``starts`` and fit within the corresponding ``max_lengths`` entry.

        Returns tuples of piece length, indices into ``starts``, and piece IDs. A start position with no match gets
        its byte-fallback piece.
        """
        matches_by_length = []
        unmatched = np.ones(len(starts), bool)
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        while len(active):
            length = len(matches_by_length) + 1
            states = self._trie.get(states << 8 | data[starts[active] + length - 1])
            pieces = np.where(states >= 0, self._piece_at[states], -1)
            matched = np.flatnonzero(pieces >= 0)
            matches_by_length.append((length, active[matched], pieces[matched]))
            unmatched[active[matched]] = False
            extendable = np.flatnonzero((states >= 0) & (max_lengths[active] > length))
            active = active[extendable]
            states = states[extendable]
        return [
            (1, np.flatnonzero(unmatched), self.byte_ids[data[starts[unmatched]]]),
            *matches_by_length,
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each ID sequence to text. Control pieces are omitted, and invalid UTF-8 is replaced with U+FFFD."""
        data, piece_offsets = from_binary(self._surfaces.take(ids))
        texts = to_binary(data, piece_offsets[offsets]).to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]


class Lattice:
    """Weighted segmentation lattice for a batch of texts.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``.

    Texts are split into segments, usually words, at boundaries that no piece can cross. Each distinct segment has one
    node per byte and one edge per piece starting at that byte. An edge's cost is its negative log-probability given its
    source node, marginalized over all paths to the end, so the costs along a path sum to the segmentation's cost.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[str], alpha: float) -> None:
        data, self.text_offsets = from_binary(
            pa.array([text and f" {text}" for text in texts], pa.large_string())
        )
        is_boundary = vocabulary.forced_cuts(data)
        is_boundary[self.text_offsets] = True
        self.segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary(data, self.segment_offsets).dictionary_encode()
        segment_bytes, offsets = from_binary(segments.dictionary)

        # Nodes are numbered by their distance from the end of the segment, so each level depends only on earlier ones.
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        level_sizes = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1][1:]
        level_offsets = lengths_to_offsets(level_sizes)
        bytes_to_end = np.repeat(np.arange(1, len(level_offsets)), level_sizes)
        rank = concat_ranges(np.zeros_like(level_sizes), level_sizes)
        self.segment_nodes = (level_offsets[lengths - 1] + np.argsort(longest_first))[
            segments.indices.to_numpy()
        ]

        self._add_edges(
            vocabulary.matches(
                segment_bytes,
                offsets[1:][longest_first][rank] - bytes_to_end,
                bytes_to_end,
            ),
            len(bytes_to_end),
        )
        self.sources = np.repeat(
            np.arange(len(bytes_to_end)), np.diff(self.edge_offsets)
        )
        bytes_after_edge = bytes_to_end[self.sources] - self.lengths
        self.targets = np.where(
            bytes_after_edge > 0,
            level_offsets[bytes_after_edge - 1] + rank[self.sources],
            END,
        )
        self._weigh(alpha * vocabulary.log_probabilities[self.pieces], level_offsets)

    def _add_edges(self, matches: Matches, n_nodes: int) -> None:
        """Store each node's outgoing edges contiguously, longest piece first."""
        degrees = np.bincount(
            np.concatenate([nodes for _, nodes, _ in matches]), minlength=n_nodes
        )
        self.edge_offsets = lengths_to_offsets(degrees)
        self.pieces, self.lengths = np.empty((2, self.edge_offsets[-1]), np.int32)
        next_slots = self.edge_offsets[:-1].copy()
        for length, nodes, pieces in reversed(matches):
            slots = next_slots[nodes]
            self.pieces[slots], self.lengths[slots], next_slots[nodes] = (
                pieces,
                length,
                slots + 1,
            )

    def _weigh(self, log_weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Run the backward pass to compute edge costs and sampling thresholds.

        The extra final entry of ``backward_scores`` holds the score for ``END``.
        """
        backward_scores = np.zeros(level_offsets[-1] + 1)
        for start, end in zip(
            level_offsets[:-1].tolist(), level_offsets[1:].tolist(), strict=True
        ):
            edges = slice(self.edge_offsets[start], self.edge_offsets[end])
            log_weights[edges] += backward_scores[self.targets[edges]]
            backward_scores[start:end] = np.logaddexp.reduceat(
                log_weights[edges], self.edge_offsets[start:end] - edges.start
            )
        costs = backward_scores[self.sources] - log_weights
        self.costs = np.rint(costs / COST_UNIT).astype(np.int64)
        cumulative_mass = lengths_to_offsets(
            (np.exp(-costs) * 2**_DRAW_BITS).astype(np.int64)
        )
        self._thresholds = (
            cumulative_mass[1:] - cumulative_mass[self.edge_offsets[:-1]][self.sources]
        )
        self._thresholds[self.edge_offsets[1:] - 1] = 2**_DRAW_BITS

    def draw_edges(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node according to the edge probabilities, given 64 random bits per node."""
        draws = (random_bits >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
        edges = self.edge_offsets[nodes]
        pending = np.flatnonzero(draws >= self._thresholds[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= self._thresholds[edges[pending]]]
        return edges
