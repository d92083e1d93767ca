"""BagMinHash signatures, based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018).

Weights are discretized into levels. Each level of each element has a rate-1 Poisson process, seeded only by the
element, whose points are randomly assigned to signature components. A bag uses the processes of all levels up to
its elements' weights and keeps the minimum arrival time per component. Two bags then match on a component with
probability equal to their weighted Jaccard similarity, independently of the other components.

Levels are never enumerated. One process represents a range of levels and is bisected only when it has a point
early enough to affect the signature, so a weight of one million costs about twenty splits per point.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, stream, uniform

_SAFETY = 3.0
"""The initial time horizon leaves at least one of a bag's components empty with probability about ``exp(-_SAFETY)``."""


class _Processes(NamedTuple):
    """Poisson processes, each over ``width`` levels (the lowest ``reach`` active), with next arrival at ``time``."""

    bag: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    reach: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(values[indices] for values in self))


def compute_signatures(
    bag_ids: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    size: int,
    weight_step: float = 1,
) -> np.ndarray:
    """Compute a signature of ``size`` unsigned integers per bag from each element's bag id, 64-bit hash and weight.

    Weights are rounded down to a multiple of ``weight_step``. All empty bags have the same signature.
    """
    levels = (weights // weight_step).astype(np.int64)
    totals = np.bincount(bag_ids, levels, n_bags)
    minima = np.full((n_bags, size), np.inf)
    horizons = size * (np.log(size) + _SAFETY) / np.maximum(totals, 1)
    pending = totals > 0
    # Later points cannot change a filled component, so only bags with an empty component need a longer horizon.
    while pending.any():
        active = np.flatnonzero(pending[bag_ids] & (levels > 0))
        _update_minima(
            _split_to_single_levels(
                _init_root_processes(bag_ids[active], hashes[active], levels[active]),
                horizons,
            ),
            horizons,
            minima,
        )
        pending &= np.isinf(minima).any(axis=1)
        horizons *= 2
    return minima.view(np.uint64)


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(uniform(bits))


def _init_root_processes(
    bag_ids: np.ndarray, hashes: np.ndarray, levels: np.ndarray
) -> _Processes:
    """Create one process for each level range (0, 1], (1, 2], (2, 4], (4, 8], ... that an element's weight reaches."""
    counts = np.frexp(levels - 1)[1] + 1
    range_index = concat_ranges(np.zeros(len(counts), np.int64), counts)
    lower_bound = (1 << range_index) >> 1
    width = np.maximum(lower_bound, 1)
    seed = stream(np.repeat(hashes, counts), range_index)
    return _Processes(
        np.repeat(bag_ids, counts),
        seed,
        width,
        np.repeat(levels, counts) - lower_bound,
        _sample_exponential(seed) / width,
    )


def _split_to_single_levels(processes: _Processes, horizons: np.ndarray) -> _Processes:
    """Bisect processes down to the active levels that have a point within the horizon.

    At each split, one child inherits the parent's point and the other samples a later one.
    """
    leaves = []
    while len(processes.bag):
        is_active = (processes.reach > 0) & (processes.time <= horizons[processes.bag])
        leaves.append(processes.where(is_active & (processes.width == 1)))
        bag, seed, width, reach, time = processes.where(
            is_active & (processes.width > 1)
        )
        point_half = stream(seed, 2) & np.uint64(1)
        width = width // 2
        children = []
        for half in (0, 1):
            child_seed = stream(seed, half)
            children.append(
                (
                    bag,
                    child_seed,
                    width,
                    reach - half * width,
                    time
                    + (point_half != half) * _sample_exponential(child_seed) / width,
                )
            )
        processes = _Processes(*map(np.concatenate, zip(*children, strict=True)))
    return _Processes(*map(np.concatenate, zip(*leaves, strict=True)))


def _update_minima(
    processes: _Processes, horizons: np.ndarray, minima: np.ndarray
) -> None:
    """Update ``minima`` in place with all points up to the horizon.

    The batch size grows across iterations because small bags need many points.
    """
    size, n_sampled = minima.shape[1], 0
    bag = processes.bag
    seed = processes.seed
    time = processes.time
    while len(bag):
        counters = np.arange(n_sampled, n_sampled + n_sampled // 2 + 1)[:, None]
        times = np.vstack(
            [time, _sample_exponential(stream(seed, 2 * counters))]
        ).cumsum(axis=0)
        components = (uniform(stream(seed, 2 * counters + 1)) * size).astype(np.int64)
        within_horizon = times <= horizons[bag]
        points = np.where(within_horizon[:-1], times[:-1], np.inf)
        np.minimum.at(
            minima.reshape(-1), (bag * size + components).ravel(), points.ravel()
        )
        active = np.flatnonzero(within_horizon[-1])
        bag = bag[active]
        seed = seed[active]
        time = times[-1][active]
        n_sampled = n_sampled + len(counters)
