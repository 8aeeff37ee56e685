"""A single island of an island-model grouping genetic algorithm for bin packing.

Each gene is a whole bin, following Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin
Packing" (1996). Items of equal length are interchangeable, so a plan maps each bin pattern (a tuple
of item lengths) to its count. Plan size therefore depends on the capacity, not the number of items.
"""

import random
from collections import Counter, defaultdict

import numpy as np

PackingPlan = dict[tuple[int, ...], int]

POPULATION = 8
MAX_PATTERNS_PER_LENGTH = 8
MUTATION_RATE = 0.01


def plan_cost(plan: PackingPlan) -> tuple[int, int]:
    """Return a cost that favours fewer bins, then uneven fills, which help to empty a bin."""
    return sum(plan.values()), -sum(
        sum(pattern) ** 2 * count for pattern, count in plan.items()
    )


class Island:
    """Evolves plans that pack `demand[n]` items of each length `n` up to the bin capacity."""

    def __init__(self, demand: list[int], seed: str):
        self._demand = demand
        self._capacity = len(demand) - 1
        self._random = random.Random(seed)

    def evolve(self, plans: list[PackingPlan], children: int) -> list[PackingPlan]:
        """Generate `children` offspring from `plans` and return the fittest plans, best first.

        If `plans` is empty, the initial population includes the best-fit decreasing solution, so
        the best plan is never worse than that baseline.
        """
        initial = plans or [
            self._best_fit({}, self._demand),
            *map(self._founder, (1, 0.7, 0.4)),
        ]
        population = {plan_cost(plan): plan for plan in initial}
        for _ in range(children):
            child = self.cross(
                self._tournament(population), self._tournament(population)
            )
            if len(child) <= MAX_PATTERNS_PER_LENGTH * self._capacity:
                population[plan_cost(child)] = child
            if len(population) > POPULATION:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)[:POPULATION]]

    def cross(self, receiver: PackingPlan, donor: PackingPlan) -> PackingPlan:
        """Apply crossover: inject well-filled donor bins, drop conflicts and repack the rest.

        A receiver bin is dropped if it contains an item that is already placed. Mutation drops a
        few more at random, with a higher probability for emptier bins.
        """
        well_filled = sorted(donor, key=sum)[len(donor) // 2 :]
        injected = self._random.sample(
            well_filled, self._random.randint(0, len(well_filled)) // 2
        )
        retained = [
            pattern
            for pattern in sorted(receiver, key=sum, reverse=True)
            if self._random.random() < sum(pattern) / self._capacity - MUTATION_RATE
        ]
        child, unplaced = Counter(), list(self._demand)
        for parent, patterns in ((donor, injected), (receiver, retained)):
            for pattern in patterns:
                _add_bins(child, unplaced, pattern, parent[pattern])
        self._fill_exactly(child, unplaced, chance=self._random.random())
        return self._best_fit(child, unplaced)

    def _tournament(
        self, population: dict[tuple[int, int], PackingPlan]
    ) -> PackingPlan:
        return population[min(self._random.choices(sorted(population), k=2))]

    def _founder(self, chance: float) -> PackingPlan:
        plan, unplaced = Counter(), list(self._demand)
        self._fill_exactly(plan, unplaced, chance)
        return self._best_fit(plan, unplaced)

    def _fill_exactly(self, plan: Counter, unplaced: list[int], chance: float) -> None:
        """Fill bins exactly with a long item and up to two others, with probability `chance`."""
        counts = np.array(unplaced)
        for length in range(self._capacity, self._capacity // 3, -1):
            gap = self._capacity - length
            while counts[length] and self._random.random() < chance:
                if not _add_bins(
                    plan, counts, (length, gap) if gap else (length,), counts[length]
                ):
                    candidates = np.flatnonzero(
                        np.minimum(counts[: gap + 1], counts[gap::-1])
                    )
                    split = (
                        int(self._random.choice(candidates)) if len(candidates) else 0
                    )
                    if not _add_bins(
                        plan, counts, (length, split, gap - split), counts[length]
                    ):
                        break
        unplaced[:] = counts.tolist()

    def _best_fit(self, plan: PackingPlan, unplaced: list[int]) -> PackingPlan:
        """Pack the unplaced items by best-fit decreasing: longest first, fullest bin that fits."""
        bins_by_gap, gap_mask = defaultdict(list), 0

        def index_bins(pattern: tuple[int, ...], count: int) -> int:
            gap = self._capacity - sum(pattern)
            bins_by_gap[gap].append((pattern, count))
            return 1 << gap

        for pattern, count in plan.items():
            gap_mask |= index_bins(pattern, count)
        for length, remaining in reversed(list(enumerate(unplaced))):
            while remaining:
                gap, pattern, count = self._capacity, (), remaining
                if fit_mask := gap_mask >> length:
                    gap = length + (fit_mask & -fit_mask).bit_length() - 1
                    pattern, count = bins_by_gap[gap].pop()
                    gap_mask ^= (not bins_by_gap[gap]) << gap
                items_per_bin = min(gap // length, remaining)
                num_filled = min(count, remaining // items_per_bin)
                gap_mask |= index_bins(pattern + (length,) * items_per_bin, num_filled)
                if pattern and num_filled < count:
                    gap_mask |= index_bins(pattern, count - num_filled)
                remaining -= num_filled * items_per_bin
        packed = Counter()
        for bins in bins_by_gap.values():
            for pattern, count in bins:
                packed[tuple(sorted(pattern))] += count
        return packed


def _add_bins(
    plan: Counter, unplaced: list[int], pattern: tuple[int, ...], limit: int
) -> int:
    """Add up to `limit` bins of `pattern` from the unplaced items and return the number added."""
    count = int(
        min(
            limit,
            *(unplaced[length] // pattern.count(length) for length in set(pattern)),
        )
    )
    if count:
        plan[pattern] += count
        for length in pattern:
            unplaced[length] -= count
    return count
