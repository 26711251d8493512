"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_BIN_BITS = 32
_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 6
_MAX_EXCHANGES = 3


class Island:
    """Evolves packings for one set of items. Results are deterministic for a given RNG state."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = lower_bound(lengths, capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasing ordering noise."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED)
        population = []
        for i in range(population_size):
            noise = self.random.normal(1, 0.03 * i, len(empty_packing))
            population.append(self.best_fit(empty_packing, self.lengths * noise))
            if self.is_optimal(population[-1]):
                break
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return up to ``population_size`` packings, fittest first.

        Stops early once the best packing is provably optimal.
        """
        ranked = sorted({self.cost(packing): packing for packing in population}.items())
        for _ in range(n_offspring):
            if self.is_optimal(ranked[0][1]):
                break
            tournaments = self.random.integers(len(ranked), size=(2, 2))
            recipient, donor = (ranked[winner][1] for winner in tournaments.min(axis=1))
            child = self.exchange(self.mutate(self.cross(recipient, donor)))
            child = self.best_fit(child, self.lengths)
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child))
                del ranked[population_size:]
        return [packing for _, packing in ranked[:population_size]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and drop overlapping recipient bins.

        Selection favours donor bins that are fuller than the recipient bins holding the same
        items. The remaining items of the dropped bins are left unassigned.
        """
        gain = self.loads(donor)[donor] - self.loads(recipient)[recipient]
        scores = np.bincount(donor, gain) / (1 + self.capacity - self.loads(donor))
        n_bins = self.random.integers(1, _MAX_INJECTED_BINS + 1)
        injected = np.isin(
            donor, np.argsort(-scores * self.random.random(len(scores)))[:n_bins]
        )
        child = np.where(
            np.isin(recipient, recipient[injected]), _UNASSIGNED, recipient
        )
        child[injected] = donor[injected] + recipient.max() + 1
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items in a few random bins, favouring the least-filled bins."""
        loads = self.loads(packing)
        scores = (
            (self.capacity - loads + 1)
            * (loads > 0)
            * self.random.random(len(loads)) ** 4
        )
        n_bins = self.random.integers(1, _MAX_DISSOLVED_BINS + 1)
        return np.where(
            np.isin(packing, np.argsort(-scores)[:n_bins]), _UNASSIGNED, packing
        )

    def exchange(self, packing: np.ndarray) -> np.ndarray:
        """Fill bins by swapping unassigned items with smaller ones, which are easier to place."""
        packing, free_space = packing.copy(), np.append(
            self.capacity - self.loads(packing), 0
        )
        candidates = np.flatnonzero(free_space[packing] > 0)
        bins = packing[candidates]
        sizes = self.lengths[candidates]
        for item in self.random.permutation(np.flatnonzero(packing == _UNASSIGNED)):
            for _ in range(_MAX_EXCHANGES):
                gains = self.lengths[item] - sizes
                gains *= gains <= free_space[bins]
                if gains.max(initial=0) == 0:
                    break
                best = gains.argmax()
                free_space[bins[best]] -= gains[best]
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                sizes[best], candidates[best], item = (
                    self.lengths[item],
                    item,
                    candidates[best],
                )
        return packing

    def best_fit(self, packing: np.ndarray, priorities: np.ndarray) -> np.ndarray:
        """Place each unassigned item, highest priority first, in the fullest bin that fits it."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        loads = self.loads(packing)
        unassigned = unassigned[np.argsort(-priorities[unassigned], kind="stable")]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_space = np.sort(
            (self.capacity - loads[open_bins]) << _BIN_BITS | open_bins
        ).tolist()
        next_bin, assignments = len(loads), []
        for size_key in (self.lengths[unassigned] << _BIN_BITS).tolist():
            index = bisect_left(bins_by_space, size_key)
            if index < len(bins_by_space):
                entry = bins_by_space.pop(index) - size_key
            else:
                entry = (self.capacity << _BIN_BITS | next_bin) - size_key
                next_bin = next_bin + 1
            assignments.append(entry)
            if entry >> _BIN_BITS:
                insort(bins_by_space, entry)
        packing = packing.copy()
        packing[unassigned] = np.array(assignments, np.int64) & ((1 << _BIN_BITS) - 1)
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven loads.

        Uneven loads are preferred because a nearly empty bin is easier to eliminate.
        """
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self.fewest_bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.append(0, np.cumsum(sorted_lengths))
    thresholds = np.unique(np.append(sorted_lengths[2 * sorted_lengths <= capacity], 0))
    # An item that leaves less free space than the threshold counts as a full bin.
    low = np.searchsorted(sorted_lengths, thresholds)
    high = np.searchsorted(sorted_lengths, capacity - thresholds, side="right")
    bounds = (
        len(sorted_lengths) - high - (prefix_sums[low] - prefix_sums[high]) // capacity
    )
    return int(max(bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity)))
