"""BagMinHash (Ertl, 2018): signature slots collide with probability equal to weighted Jaccard.

Weights are integers, and an element of weight w covers levels 1 to w. Each level of each element
is a rate-1 Poisson process whose points are assigned to random slots, and each slot stores its
earliest arrival time. Two bags match on a slot if that point comes from a level they share.

Adjacent levels are simulated as one process with their combined rate, which is split in half only
when it has a point within the time horizon. Large weights therefore add little cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lexmast.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, concat_ranges

_LOW_BITS = np.uint64(24)
_LOW_MASK = np.uint64((1 << 24) - 1)


class _PoissonProcesses(NamedTuple):
    """Poisson processes over element levels (low, low + width], with their next arrival times."""

    element: np.ndarray
    low: np.ndarray
    width: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(field.take(indices) for field in self))


def bag_signatures(
    elements: Ragged, weights: np.ndarray, n_slots: int, seed: int = 0
) -> np.ndarray:
    """Compute each bag's signature, as an array of arrival times of shape (n_bags, n_slots).

    Args:
        elements: The distinct 64-bit elements of each bag. An empty bag gets infinite times.
        weights: A positive integer weight for each element.
    """
    signatures = np.full((elements.n_lists, n_slots), np.inf)
    total_weight = Ragged(weights, elements.offsets).sums()
    # Most bags fill every slot within this horizon. The rest are retried with a longer one,
    # which does not affect slots that are already filled.
    horizon = n_slots * (math.log(n_slots) + 2.5) / np.maximum(total_weight, 1)
    bag_ids = elements.owners()
    keys = elements.values ^ np.uint64(seed)
    while len(bag_ids):
        for element, time, state in _level_processes(keys, weights, horizon[bag_ids]):
            _record_points(signatures, bag_ids[element], time, state, horizon)
        unfilled = np.isinf(signatures).any(axis=1)[bag_ids]
        bag_ids = bag_ids[unfilled]
        keys = keys[unfilled]
        weights = weights[unfilled]
        horizon *= 1.5
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band to a 64-bit key, shared by signatures that match on that entire band."""
    rows = signatures.view(np.uint64).reshape(
        len(signatures), bands, signatures.shape[1] // bands
    )
    keys = np.broadcast_to(
        np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA, rows.shape[:2]
    )
    for row in np.moveaxis(rows, 2, 0):
        keys = mix64(keys + row)
    return keys.view(np.int64)


def _level_processes(
    keys: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element, first arrival time, RNG state) arrays for the levels each element covers.

    Includes every level with an arrival within the horizon, and possibly some later ones.
    """
    state = mix64(keys)
    yield np.arange(len(keys)), _waiting_time(state), state

    # Above level 1, the hierarchy starts from the ranges (1, 2], (2, 4], (4, 8] and so on.
    multi_level = np.flatnonzero(weights > 1)
    n_ranges = np.frexp(weights[multi_level] - 1)[1]
    element = np.repeat(multi_level, n_ranges)
    width = 1 << concat_ranges(0, n_ranges)
    state = mix64(keys[element] + mix64(width.astype(np.uint64)))
    pending = _PoissonProcesses(
        element, width, width, _waiting_time(state) / width, state
    )
    while len(pending.element):
        within_weight = pending.low < weights[pending.element]
        pending = pending.where(
            within_weight & (pending.time <= horizon[pending.element])
        )
        leaves = pending.where(pending.width == 1)
        yield leaves.element, leaves.time, leaves.state
        pending = _split_processes(pending.where(pending.width > 1))


def _split_processes(parents: _PoissonProcesses) -> _PoissonProcesses:
    """Split each process in two: a random half keeps the arrival, the other draws a later one."""
    width = parents.width // 2
    random_bits, first_state, later_state = (
        mix64(parents.state + np.uint64(n)) for n in (1, 2, 3)
    )
    is_upper = (random_bits & np.uint64(1)).astype(np.int64)
    first = (
        parents.element,
        parents.low + is_upper * width,
        width,
        parents.time,
        first_state,
    )
    later_time = parents.time + _waiting_time(later_state) / width
    later = (
        parents.element,
        parents.low + (1 - is_upper) * width,
        width,
        later_time,
        later_state,
    )
    return _PoissonProcesses(*map(np.concatenate, zip(first, later)))


def _record_points(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    time: np.ndarray,
    state: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Simulate single-level processes up to each bag's horizon, updating slot minima in place."""
    n_slots = signatures.shape[1]
    while len(active := np.flatnonzero(time <= horizon.take(bag_ids))):
        bag_ids = bag_ids.take(active)
        time = time.take(active)
        state = state.take(active)
        slot = ((state & _LOW_MASK) * np.uint64(n_slots) >> _LOW_BITS).view(np.int64)
        np.minimum.at(signatures.reshape(-1), bag_ids * n_slots + slot, time)
        state = mix64(state + GOLDEN_GAMMA)
        time += _waiting_time(state)


def _waiting_time(state: np.ndarray) -> np.ndarray:
    """Draw an exponential sample from the state's high 40 bits. The low bits select the slot."""
    return -np.log(((state >> _LOW_BITS).view(np.int64) + 0.5) * 2.0**-40)
