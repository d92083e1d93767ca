"""Sample distinct lattice paths without replacement using a Gumbel-perturbed A* search.

Adding independent Gumbel noise to every path's log-probability and taking the top ``k`` is equivalent to sampling without
replacement; see Maddison et al., "A* Sampling" (2014), and Kool et al., "Stochastic Beams and Where to Find Them"
(2019). The frontier holds path prefixes. A prefix's priority is the maximum perturbed value among its completions: a
Gumbel variable located at the prefix's log-probability and truncated at the priority of its parent.

This heuristic is exact, so the search completes the best prefix without backtracking: at each node, the child that
inherits the priority is sampled according to its probability, and its siblings are added to the frontier. Each step is
vectorized across all texts in a batch and all segments of a text.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, stream, uniform
from tallyhouse.llm.piece_lattice import COST_UNIT, END, Lattice

_NOISE_RANGE = 41
"""Gumbel noise generated from 52 random bits lies between -3.7 and 36.8."""


class Paths(NamedTuple):
    """One path per text, for a subset of the batch."""

    texts: np.ndarray
    offsets: np.ndarray
    edges: np.ndarray
    positions: np.ndarray
    """The starting byte offset of each edge within the batch."""
    log_probabilities: np.ndarray


class _Prefixes(NamedTuple):
    """Path prefixes. Each follows the path sampled in iteration ``parent`` up to ``position``, then takes ``edge``."""

    text: np.ndarray
    priority: np.ndarray
    parent: np.ndarray
    position: np.ndarray
    edge: np.ndarray


def sample_top_k_paths(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> tuple[list[Paths], np.ndarray]:
    """Return each iteration's paths and the maximum remaining perturbed value per text (``-inf`` if none remains)."""
    texts = np.arange(len(seeds))
    unset = np.full(len(seeds), -1)
    frontier = _Prefixes(
        texts, _sample_gumbel(stream(seeds, 0)), unset, lattice.text_offsets[:-1], unset
    )
    samples: list[Paths] = []
    while len(samples) < k and len(frontier.text):
        is_best = (
            frontier.priority
            == _get_max_priorities(frontier, len(seeds))[frontier.text]
        )
        best = np.flatnonzero(is_best)[
            np.unique(frontier.text[is_best], return_index=True)[1]
        ]
        popped = _Prefixes(*(values[best] for values in frontier))
        step_seeds, noise_seeds = (
            stream(seeds[popped.text], 2 * len(samples) + offset) for offset in (1, 2)
        )
        samples.append(_complete_prefixes(lattice, popped, samples, step_seeds))
        siblings = _expand_siblings(lattice, popped, samples, noise_seeds, k)
        frontier = _Prefixes(
            *(
                np.append(np.delete(old, best), new)
                for old, new in zip(frontier, siblings, strict=True)
            )
        )
    return samples, _get_max_priorities(frontier, len(seeds))


def log_inclusion(log_probabilities: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the log-probability that each path is sampled, i.e. that its perturbed value exceeds the threshold."""
    margin = log_probabilities - thresholds
    probabilities = -np.expm1(-np.exp(margin.clip(-_NOISE_RANGE, _NOISE_RANGE)))
    return np.where(margin < -_NOISE_RANGE, margin, np.log(probabilities))


def _sample_gumbel(bits: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform(bits)))


def _get_max_priorities(frontier: _Prefixes, n_texts: int) -> np.ndarray:
    max_priorities = np.full(n_texts, -np.inf)
    np.maximum.at(max_priorities, frontier.text, frontier.priority)
    return max_priorities


def _complete_prefixes(
    lattice: Lattice, prefixes: _Prefixes, samples: list[Paths], seeds: np.ndarray
) -> Paths:
    """Extend each prefix to the end of its text. A step's random bits depend only on the seed and its offset in the text."""
    starts = lattice.text_offsets[prefixes.text]
    ends = lattice.text_offsets[prefixes.text + 1]
    edge_by_position = np.full(lattice.text_offsets[-1], -1, np.int32)
    for iteration, parent in enumerate(samples):
        is_child = prefixes.parent == iteration
        first, last = (
            np.searchsorted(parent.positions, bounds[is_child])
            for bounds in (starts, prefixes.position)
        )
        inherited = concat_ranges(first, last - first)
        edge_by_position[parent.positions[inherited]] = parent.edges[inherited]

    has_edge = prefixes.edge >= 0
    first, last = (
        np.searchsorted(lattice.segment_offsets, bounds)
        for bounds in (prefixes.position + has_edge, ends)
    )
    segments, path_ids = concat_ranges(first, last - first), np.repeat(
        np.arange(len(starts)), last - first
    )

    def sample_edges(
        nodes: np.ndarray, positions: np.ndarray, path_ids: np.ndarray
    ) -> np.ndarray:
        return lattice.draw_edges(
            nodes, stream(seeds[path_ids], positions - starts[path_ids])
        )

    positions = lattice.segment_offsets[segments]
    edges = np.append(
        sample_edges(lattice.segment_nodes[segments], positions, path_ids),
        prefixes.edge[has_edge],
    )
    positions, path_ids = np.append(positions, prefixes.position[has_edge]), np.append(
        path_ids, np.flatnonzero(has_edge)
    )
    while len(edges):
        edge_by_position[positions] = edges
        active = np.flatnonzero(lattice.targets[edges] != END)
        edges, path_ids = edges[active], path_ids[active]
        positions = positions[active] + lattice.lengths[edges]
        edges = sample_edges(lattice.targets[edges], positions, path_ids)

    positions = np.flatnonzero(edge_by_position >= 0)
    edges = edge_by_position[positions]
    offsets = np.append(np.searchsorted(positions, starts), len(positions))
    costs = np.diff(lengths_to_offsets(lattice.costs[edges])[offsets])
    return Paths(prefixes.text, offsets, edges, positions, -costs * COST_UNIT)


def _expand_siblings(
    lattice: Lattice, popped: _Prefixes, samples: list[Paths], seeds: np.ndarray, k: int
) -> _Prefixes:
    """Return the unvisited children of the nodes that the latest paths traversed after their prefixes.

    A path whose cumulative cost reaches ``k`` times the maximum edge cost has passed at least ``k`` siblings. A sibling
    that is less likely than all of those by the full noise range can never outrank them, so it is pruned.
    """
    paths = samples[-1]
    cumulative_costs = lengths_to_offsets(lattice.costs[paths.edges])
    first = np.searchsorted(paths.positions, popped.position + (popped.edge >= 0))
    cost_limit = (k + 1) * lattice.costs.max(initial=0) + int(_NOISE_RANGE / COST_UNIT)
    last = np.minimum(
        np.searchsorted(cumulative_costs, cumulative_costs[first] + cost_limit),
        paths.offsets[1:],
    )
    steps = concat_ranges(first, last - first)
    path_ids = np.repeat(np.arange(len(first)), last - first)

    nodes = lattice.sources[paths.edges[steps]]
    degrees = lattice.edge_offsets[nodes + 1] - lattice.edge_offsets[nodes]
    edges = concat_ranges(lattice.edge_offsets[nodes], degrees)
    steps = steps.repeat(degrees)
    path_ids = path_ids.repeat(degrees)
    is_sibling = edges != paths.edges[steps]
    edges = edges[is_sibling]
    steps = steps[is_sibling]
    path_ids = path_ids[is_sibling]

    log_mass = (
        cumulative_costs[paths.offsets[path_ids]]
        - cumulative_costs[steps]
        - lattice.costs[edges]
    ) * COST_UNIT
    texts = popped.text[path_ids]
    positions = paths.positions[steps]
    noise = _sample_gumbel(
        stream(
            stream(seeds[path_ids], positions - lattice.text_offsets[texts]),
            lattice.lengths[edges],
        )
    )
    truncated = -np.logaddexp(-popped.priority[path_ids], -(log_mass + noise))
    return _Prefixes(
        texts, truncated, np.full(len(edges), len(samples) - 1), positions, edges
    )
