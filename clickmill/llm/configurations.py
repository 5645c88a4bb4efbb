"""Plan sequence packing from a length histogram, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The Gilmore-Gomory LP
minimizes the fractional number of configurations needed to cover the demand for every length.
It is solved by multiplicative weights: each length has a price, a knapsack solver finds the
highest-value configurations, a small amount of each is added to the solution, and the prices of
the covered lengths are scaled down. The solution is then rounded, and the remaining items are
packed by best-fit decreasing. Runtime depends on the capacity, not on the number of items.
"""

from collections import Counter, defaultdict
from math import ceil, floor

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Each step covers this fraction of a length's remaining demand, but at least one item and at
# least MIN_STEP of its total demand.
STEP = 0.2
MIN_STEP = 0.005
# A length's price scales with its uncovered fraction of demand, raised to this power.
LEARNING_RATE = 0.3
# Reuse a knapsack solution for up to this many steps, while their configurations stay within
# PRICE_TOLERANCE of its optimum.
STEPS_PER_PRICING = 96
PRICE_TOLERANCE = 0.003
# Fractions of the solution to try rounding. The fullest configurations are selected first, with
# ties broken by fewest items, which leaves short items to fill the remaining gaps.
ROUNDING_FRACTIONS = (1.0, 0.97, 0.9, 0.8, 0.7, 0.6)

_EPSILON = 1e-6


def plan_packing(demand: np.ndarray) -> dict[Configuration, int]:
    """Return the sequence count per configuration, given ``demand[n]`` items of length ``n``.

    The capacity is the last index of ``demand``. The plan has exactly one slot for each item.
    """
    capacity = len(demand) - 1
    full_length_count = int(demand[capacity])
    shorter_demand = np.append(demand[:capacity], 0)
    solution = solve_fractional(shorter_demand)
    candidate_plans = (
        _round_solution(solution, shorter_demand, fraction)
        for fraction in ROUNDING_FRACTIONS
    )
    return dict(
        min(candidate_plans, key=Counter.total)
        + Counter({(capacity,): full_length_count})
    )


class Knapsack:
    """Unbounded knapsack solver for every capacity up to the maximum, using dynamic programming.

    A solution splits into a part of at most half the capacity and a remainder that is a single
    item or at most two thirds of it. All capacities up to 1.5 times those already solved can
    therefore be computed in one vectorized operation.
    """

    def __init__(self, prices: np.ndarray):
        self.values = values = np.maximum.accumulate(prices)
        is_new_max = prices > np.append(0, values[:-1])
        self._single = np.maximum.accumulate(
            np.where(is_new_max, np.arange(len(prices)), 0)
        ).tolist()
        splits = np.zeros(len(prices), np.int64)
        low = 2
        while low < len(prices):
            high = min(len(prices), low + low // 2)
            half = (high - 1) // 2
            remainder_values = sliding_window_view(values[low - half : high], half + 1)[
                :, ::-1
            ]
            split_values = remainder_values + values[: half + 1]
            splits[low:high] = split_values.argmax(axis=1)
            values[low:high] = split_values[np.arange(high - low), splits[low:high]]
            low = high
        self._splits = splits.tolist()

    def content(self, capacity: int) -> list[int]:
        """Return the item lengths whose prices sum to ``values[capacity]``."""
        if split := self._splits[capacity]:
            return self.content(split) + self.content(capacity - split)
        return [self._single[capacity]] if self._single[capacity] else []


def solve_fractional(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover demand exactly with a near-minimal sum."""
    capacity = len(demand) - 1
    prices = np.where(demand > 0, np.arange(capacity + 1.0), 0).tolist()
    remaining = demand.astype(float).tolist()
    min_steps = np.maximum(1, MIN_STEP * demand).tolist()
    solution: dict[Configuration, float] = defaultdict(float)

    def add_configuration(lengths: list[int]) -> None:
        length_counts = Counter(lengths).items()
        amount = min(
            min(max(STEP * remaining[n], min_steps[n]), remaining[n]) / count
            for n, count in length_counts
        )
        solution[tuple(sorted(lengths, reverse=True))] += amount
        for n, count in length_counts:
            residual = remaining[n] - amount * count
            prices[n] *= (
                (residual / remaining[n]) ** LEARNING_RATE
                if residual > _EPSILON * min_steps[n]
                else 0
            )
            remaining[n] = residual

    while any(prices):
        price_snapshot = np.array(prices)
        knapsack = Knapsack(price_snapshot)
        threshold = knapsack.values[capacity] * (1 - PRICE_TOLERANCE)
        # The knapsack table also gives the highest-value configuration containing each length.
        best_values = np.where(
            price_snapshot > 0, price_snapshot + knapsack.values[::-1], 0
        )
        top_lengths = np.argsort(-best_values, kind="stable")[:STEPS_PER_PRICING]
        for length in top_lengths[best_values[top_lengths] >= threshold].tolist():
            lengths = [length, *knapsack.content(capacity - length)]
            item_prices = [prices[n] for n in lengths]
            if all(item_prices) and sum(item_prices) >= threshold:
                add_configuration(lengths)
    return solution


def _round_solution(
    solution: dict[Configuration, float], demand: np.ndarray, fraction: float
) -> Counter:
    """Round a fraction of the solution down, then up where items remain, and pack the rest."""
    ranked_configs = sorted(
        solution, key=lambda lengths: (sum(lengths), -len(lengths)), reverse=True
    )
    cumulative_amounts = np.cumsum(
        [0, *(solution[lengths] for lengths in ranked_configs)]
    )
    selected_configs = sorted(
        ranked_configs[
            : np.searchsorted(cumulative_amounts, fraction * cumulative_amounts[-1])
        ],
        reverse=True,
    )
    remaining, plan = demand.tolist(), Counter()
    for round_fn in (floor, ceil):
        for lengths in selected_configs:
            available = min(remaining[n] // lengths.count(n) for n in set(lengths))
            count = min(
                round_fn(round(solution[lengths], 6)) - plan[lengths], available
            )
            plan[lengths] += count
            for n in lengths:
                remaining[n] -= count
    return pack_best_fit_decreasing(+plan, remaining)


def pack_best_fit_decreasing(plan: Counter, demand: list[int]) -> Counter:
    """Add items to a plan, longest first, placing each in the fullest sequence that fits it."""
    capacity = len(demand) - 1
    by_free_space: list[list[tuple[Configuration, int]]] = [[] for _ in demand]
    for lengths, count in [*plan.items(), ((), sum(demand))]:
        by_free_space[capacity - sum(lengths)].append((lengths, count))

    for length in range(capacity, 0, -1):
        remaining, free_space = demand[length], length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            lengths, count = by_free_space[free_space].pop()
            items_per_sequence = min(free_space // length, remaining)
            filled_count = min(count, remaining // items_per_sequence)
            if filled_count < count:
                by_free_space[free_space].append((lengths, count - filled_count))
            by_free_space[free_space - items_per_sequence * length].append(
                (lengths + (length,) * items_per_sequence, filled_count)
            )
            remaining -= filled_count * items_per_sequence

    packed_plan = Counter()
    for sequences in by_free_space[:capacity]:
        for lengths, count in sequences:
            packed_plan[lengths] += count
    return packed_plan
