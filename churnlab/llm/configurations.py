"""The configuration linear program for bin packing, over a histogram of item lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The LP minimises the
fractional number of sequences whose configurations cover the demand for every length. Time and
memory depend on the sequence capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The (length, item count) pairs packed into one sequence.
Configuration = tuple[tuple[int, int], ...]

NUM_PHASES = 3

# Covering a length's entire demand multiplies its weight by ``exp(-LEARNING_RATE)``.
LEARNING_RATE = 0.001

# Partial pricing: the number of highest-weight lengths that seed the knapsack candidates.
MAX_PRICED_LENGTHS = 12

_EPSILON = 1e-6


def solve_bounded_knapsack(
    items: list[tuple[int, float, int]], capacity: int
) -> Counter:
    """Return the highest-value multiset of ``(length, value, max_copies)`` items that fits."""
    best_values = np.zeros(capacity + 1)
    decisions = []
    for length, value, max_copies in items:
        # Binary splitting: bundles of 1, 2, 4, ... copies can sum to any count.
        remaining = min(max_copies, capacity // length)
        copies = 1
        while remaining:
            size = copies * length
            with_bundle = best_values[:-size] + copies * value
            decisions.append((length, copies, with_bundle > best_values[size:]))
            np.maximum(best_values[size:], with_bundle, out=best_values[size:])
            remaining -= copies
            copies = min(2 * copies, remaining)
    solution = Counter()
    for length, copies, is_selected in reversed(decisions):
        if capacity >= copies * length and is_selected[capacity - copies * length]:
            solution[length] += copies
            capacity -= copies * length
    return solution


def _solve_pricing_problem(
    length: int, weights: np.ndarray, unmet_demand: np.ndarray
) -> Counter:
    """Find the best configuration containing ``length``, valuing items at length times weight."""
    free_space = len(weights) - 1 - length
    available = np.ceil(unmet_demand[: free_space + 1] - _EPSILON)
    available[length : length + 1] -= 1
    feasible = np.flatnonzero(available > 0)
    top_weighted = feasible[
        np.argsort(-weights[feasible], kind="stable")[:MAX_PRICED_LENGTHS]
    ]
    # Include each length's best-fitting complement so the knapsack can find exact fits.
    complements = feasible[
        np.searchsorted(feasible, free_space - top_weighted, side="right") - 1
    ]
    candidates = np.unique(np.concatenate([top_weighted, complements, feasible[-1:]]))[
        ::-1
    ].tolist()
    items = [(size, size * weights[size], int(available[size])) for size in candidates]
    return solve_bounded_knapsack(items, free_space) + Counter([length])


def solve_fractional_cover(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration amounts that cover ``demand[length]`` for every length.

    The cover is greedy, longest first, and may not be the LP optimum. Each phase covers the next
    fraction of every length's demand. A length's weight decays slightly as it is covered, which
    prioritises under-covered lengths. Each step covers one phase's share of some length, or all of
    its remaining demand, so there are at most ``(NUM_PHASES + 1) * capacity`` steps.
    """
    unmet_demand = demand.astype(float)
    weights = np.ones(len(demand))
    amounts = Counter()
    step_limit = np.maximum(demand / NUM_PHASES, 1)
    for phase in range(1, NUM_PHASES + 1):
        max_unmet = np.floor(demand * (1 - phase / NUM_PHASES)) + _EPSILON
        for length in np.flatnonzero(demand)[::-1].tolist():
            while unmet_demand[length] > max_unmet[length]:
                configuration = sorted(
                    _solve_pricing_problem(length, weights, unmet_demand).items()
                )
                lengths, copies = np.array(configuration).T
                amount = (
                    np.minimum(unmet_demand[lengths], step_limit[lengths]) / copies
                ).min()
                amounts[tuple(configuration[::-1])] += amount
                unmet_demand[lengths] -= amount * copies
                weights[lengths] *= np.exp(
                    -LEARNING_RATE * amount * copies / demand[lengths]
                )
    return amounts


def best_fit_decreasing(
    demand: np.ndarray, initial_packing: dict[Configuration, int]
) -> Counter:
    """Add items, longest first, to the fullest sequence they fit in, batching equal lengths."""
    capacity = len(demand) - 1
    free_spaces = []
    by_free_space = {}

    def add_sequences(
        configuration: Configuration, n_sequences: int, free_space: int
    ) -> None:
        if n_sequences:
            if not by_free_space.setdefault(free_space, []):
                insort(free_spaces, free_space)
            by_free_space[free_space].append((configuration, n_sequences))

    for configuration, n_sequences in initial_packing.items():
        add_sequences(
            configuration,
            n_sequences,
            capacity - sum(size * n for size, n in configuration),
        )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            if not free_spaces or free_spaces[-1] < length:
                add_sequences((), -(-remaining // (capacity // length)), capacity)
            free_space = free_spaces[index := bisect_left(free_spaces, length)]
            configuration, n_sequences = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                del free_spaces[index]
            copies = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // copies)
            add_sequences(
                (*configuration, (length, copies)),
                n_filled,
                free_space - copies * length,
            )
            add_sequences(configuration, n_sequences - n_filled, free_space)
            remaining -= n_filled * copies
    packing = Counter()
    for configuration, n_sequences in (
        group for space in free_spaces for group in by_free_space[space]
    ):
        packing[configuration] += n_sequences
    return packing


def _round_solution(
    demand: np.ndarray, amounts: dict[Configuration, float], scale: float
) -> Counter:
    """Scale and round each amount to whole sequences, then pack the remaining items by best fit."""
    remaining, rounded = demand.tolist(), {}
    for configuration, amount in amounts.items():
        max_sequences = min(
            remaining[length] // copies for length, copies in configuration
        )
        rounded[configuration] = min(int(scale * amount + 0.5), max_sequences)
        for length, copies in configuration:
            remaining[length] -= rounded[configuration] * copies
    return best_fit_decreasing(np.array(remaining), rounded)


def plan_sequences(demand: np.ndarray) -> Counter:
    """Return configuration counts that pack exactly ``demand[length]`` items of each length.

    The capacity is ``len(demand) - 1``. Items left over by rounding pack better alongside other
    items, so scaled-down amounts are also tried in case they need fewer sequences. A scale of 0 is
    plain best-fit decreasing, so the result is never worse than that baseline.
    """
    amounts = solve_fractional_cover(demand)
    return min(
        (_round_solution(demand, amounts, scale) for scale in (1, 0.9, 0.5, 0)),
        key=Counter.total,
    )
