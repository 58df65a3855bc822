"""BagMinHash signatures (Ertl, "BagMinHash - minwise hashing algorithm for weighted sets", 2018).

Weights are discretised into levels 1, 2, 3 and so on. Each level of each element has a Poisson
process of rate 1, whose arrivals are assigned to random signature components. A bag includes each
element's levels up to its weight, and each component holds the earliest of their arrivals. Two bags
therefore match in a component with probability exactly equal to their weighted Jaccard similarity.

Few processes need to be simulated. One process represents a whole range of levels, and is split in
two only if its first arrival is early enough to matter. The work is vectorized across a batch.
"""

from typing import NamedTuple

import numpy as np

from gamekin.llm.words import GOLDEN_GAMMA, expand_group_indices, mix64

# A bag is simulated until the expected arrivals per component reach log(signature size) plus this
# margin. That fills all components for 95% of bags; the rest are retried with twice the horizon.
_EXTRA_POINTS = 3
# Target minimum number of arrivals sampled per step, so that small bags do not take many steps.
_POINTS_PER_STEP = 1 << 15
_TAG_MASK = np.uint64(0xFFFFFFFF)


class _Processes(NamedTuple):
    """Poisson processes for a bag element's `width` levels above `low`, first arrival at `time`."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))

    def seeds(self) -> np.ndarray:
        """Return seeds derived from the element and level range, independent of the bag."""
        return mix64(
            self.element + (2 * self.low + self.width).astype(np.uint64) * GOLDEN_GAMMA
        )

    def restarted(self) -> "_Processes":
        """Return the processes advanced to their first arrival after `time`."""
        return self._replace(
            time=self.time + _sample_exponential(self.seeds()) / self.width
        )


def compute_signatures(
    bag: np.ndarray, element: np.ndarray, weight: np.ndarray, n_bags: int, size: int
) -> np.ndarray:
    """Compute `size` 32-bit components per bag from its distinct hashed elements and their counts.

    Bags must be non-empty. A component stores the random tag of the earliest arrival rather than
    its time, whose low-order bits could differ between machines.
    """
    earliest = np.full((n_bags, size), np.iinfo(np.uint64).max, np.uint64)
    horizon = size * (np.log(size) + _EXTRA_POINTS) / np.bincount(bag, weight, n_bags)
    processes = _init_dyadic_ranges(bag, element, weight)
    while len(processes.bag):
        ranges = processes
        while len(ranges.bag):
            within_horizon = ranges.time <= horizon[ranges.bag]
            ranges = ranges.where(within_horizon & (ranges.low < ranges.weight))
            _record_arrivals(ranges.where(ranges.width == 1), horizon, earliest)
            ranges = _split_ranges(ranges.where(ranges.width > 1))
        is_incomplete = (earliest == np.iinfo(np.uint64).max).any(axis=1)
        processes = processes.where(is_incomplete[processes.bag])
        horizon = 2 * horizon
    return earliest.astype(np.uint32)


def _init_dyadic_ranges(
    bag: np.ndarray, element: np.ndarray, weight: np.ndarray
) -> _Processes:
    """Create each element's initial level ranges: 1, 2, 3-4, 5-8 and so on, up to its weight."""
    row_idx, exponent = expand_group_indices(np.frexp(weight - 1)[1] + 1)
    low = (1 << exponent) >> 1
    columns = (
        bag[row_idx],
        element[row_idx],
        weight[row_idx],
        low,
        np.maximum(low, 1),
        np.zeros(len(low)),
    )
    return _Processes(*columns).restarted()


def _split_ranges(ranges: _Processes) -> _Processes:
    """Bisect each range. A random half inherits the first arrival; the other restarts from it."""
    half = ranges.width // 2
    offset = half * (mix64(ranges.seeds()) & 1).astype(np.int64)
    with_arrival = ranges._replace(low=ranges.low + offset, width=half)
    without_arrival = ranges._replace(
        low=ranges.low + half - offset, width=half
    ).restarted()
    return _Processes(*map(np.concatenate, zip(with_arrival, without_arrival)))


def _record_arrivals(
    levels: _Processes, horizon: np.ndarray, earliest: np.ndarray
) -> None:
    """Update `earliest` with single-level arrivals up to the horizon, packed as (time, tag)."""
    size = earliest.shape[1]
    components = earliest.reshape(-1)
    bag = levels.bag
    time = levels.time
    state = levels.seeds()
    while len(bag):
        n_arrivals = min(-(-_POINTS_PER_STEP // len(bag)), size)
        states = (
            state
            + np.arange(1, n_arrivals + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        bits, limit = mix64(states), horizon[bag]
        times = np.vstack([time, _sample_exponential(bits)])
        for step in range(n_arrivals):
            times[step + 1] += times[step]
        tags = bits & _TAG_MASK
        arrivals = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32 | tags
        )
        arrivals[1:][times[1:-1] > limit] = np.iinfo(np.uint64).max
        flat_idx = bag * size + (tags * np.uint64(size) >> 32).view(np.int64)
        np.minimum.at(components, flat_idx.ravel(), arrivals.ravel())
        active = np.flatnonzero(times[-1] <= limit)
        bag = bag[active]
        time = times[-1, active]
        state = states[-1, active]


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Sample rate-1 exponential inter-arrival times from the upper 32 random bits."""
    return -np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
