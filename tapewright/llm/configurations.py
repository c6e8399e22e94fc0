"""Bin packing over a histogram of lengths, using the configuration linear program of Gilmore and Gomory (1961).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how many times to use each
configuration so that the demand for every length is covered with the fewest sequences. Its size depends only on the
capacity, so the cost is independent of the number of items.
"""

from collections import Counter, defaultdict
from itertools import chain
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]
PackingPlan = Counter[Configuration]


class SolverSchedule(NamedTuple):
    """Hyperparameters for one run of the multiplicative weights solver."""

    # Exponent applied to a length to get its initial weight. Values above 1 favour long items, which are hard to place.
    power: float
    # Decay rate: a weight is multiplied by exp(-rate * s) when a fraction s of its demand has been covered.
    rate: float
    # Fraction of a length's demand that may be covered before the configurations are repriced.
    width: float
    # Maximum relative gap from the best price at which a configuration can still be used.
    slack: float


# Schedules are tried in order until one comes within TOLERANCE of the lower bound. The best result is used.
SOLVER_SCHEDULES = (
    SolverSchedule(1.02, 0.02, 0.5, 0.1),
    SolverSchedule(1.5, 0.05, 0.5, 0.1),
    SolverSchedule(1.05, 0.05, 0.25, 0.05),
)
TOLERANCE = 1e-6

_EPSILON = 1e-9


def plan_sequences(demand: dict[int, int], capacity: int) -> PackingPlan:
    """Return the number of sequences to pack with each configuration, meeting the demand for each length exactly."""
    lower_bound = -(
        -sum(length * count for length, count in demand.items()) // capacity
    )
    plans = []
    for schedule in SOLVER_SCHEDULES:
        plans.append(
            round_solution(
                solve_fractional_cover(demand, capacity, schedule), demand, capacity
            )
        )
        if plans[-1].total() <= lower_bound * (1 + TOLERANCE):
            break
    return min(plans, key=Counter.total)


def solve_fractional_cover(
    demand: dict[int, int], capacity: int, schedule: SolverSchedule
) -> dict[Configuration, float]:
    """Compute a fractional cover with multiplicative weights (Plotkin, Shmoys and Tardos, 1995).

    Each iteration prices the configurations by the weights of their lengths and adds some of the best. It then decays
    the weights of the covered lengths and drops any length whose demand is met (Young, 2001).
    """
    demand_counts = np.zeros(capacity + 1)
    demand_counts[list(demand)] = list(demand.values())
    uncovered = demand_counts.copy()
    weights = (np.arange(capacity + 1) / capacity) ** schedule.power
    solution = defaultdict(float)
    while (has_demand := uncovered > _EPSILON).any():
        weights[~has_demand] = 0
        max_weights, last_lengths = solve_knapsack(weights)
        # For each length, the price of the best configuration that contains it.
        prices = np.where(has_demand, weights + max_weights[::-1], 0)
        quota = np.minimum(uncovered, np.ceil(schedule.width * demand_counts))
        remaining_quota = quota.tolist()
        for length in np.flatnonzero(prices >= (1 - schedule.slack) * prices.max())[
            ::-1
        ].tolist():
            length_counts = Counter(
                [length, *_backtrack_knapsack(capacity - length, last_lengths)]
            )
            if (
                amount := min(
                    remaining_quota[item_length] / count
                    for item_length, count in length_counts.items()
                )
            ) > _EPSILON / capacity:
                solution[
                    tuple(sorted(length_counts.elements(), reverse=True))
                ] += amount
                for item_length, count in length_counts.items():
                    remaining_quota[item_length] -= amount * count
        covered = quota - remaining_quota
        uncovered -= covered
        weights *= np.exp(-schedule.rate * covered / np.maximum(demand_counts, 1))
    return solution


def solve_knapsack(weights: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack problem for every capacity.

    Returns the maximum total weight at each capacity and the last length chosen to reach it (0 if none fits).
    """
    capacity = len(weights) - 1
    reversed_weights = np.where(weights > 0, weights, -np.inf)[:0:-1].copy()
    max_weights = np.zeros(capacity + 1)
    last_lengths = [0] * (capacity + 1)
    for space in range(np.flatnonzero(weights).min(initial=capacity + 1), capacity + 1):
        totals = max_weights[:space] + reversed_weights[capacity - space :]
        remaining_space = int(totals.argmax())
        max_weights[space], last_lengths[space] = (
            totals[remaining_space],
            space - remaining_space,
        )
    return max_weights, last_lengths


def round_solution(
    solution: dict[Configuration, float], demand: dict[int, int], capacity: int
) -> PackingPlan:
    """Round a fractional solution to an integer packing plan.

    Rounds down, then rounds up the largest fractional parts while items remain. Leftover items are packed by best fit.
    """
    plan, remaining = Counter(), dict(demand)
    fractions = sorted(
        (
            (amount % 1, config)
            for config, amount in solution.items()
            if amount % 1 > _EPSILON
        ),
        reverse=True,
    )
    steps = [(config, int(amount)) for config, amount in solution.items()] + [
        (config, 1) for _, config in fractions
    ]
    for configuration, max_sequences in steps:
        length_counts = Counter(configuration)
        if num_sequences := min(
            max_sequences,
            *(remaining[length] // count for length, count in length_counts.items()),
        ):
            plan[configuration] += num_sequences
            for length, count in length_counts.items():
                remaining[length] -= num_sequences * count
    return _add_by_best_fit(plan, remaining, capacity)


def _backtrack_knapsack(space: int, last_lengths: list[int]) -> list[int]:
    lengths = []
    while last_lengths[space]:
        lengths.append(last_lengths[space])
        space -= lengths[-1]
    return lengths


def _add_by_best_fit(
    plan: PackingPlan, demand: dict[int, int], capacity: int
) -> PackingPlan:
    """Add items to the plan using best-fit decreasing. Sequences with the same configuration are filled as a batch."""
    by_free_space = defaultdict(list)
    for configuration, count in plan.items():
        by_free_space[capacity - sum(configuration)].append((configuration, count))
    for length, remaining in sorted(demand.items(), reverse=True):
        while remaining:
            space = min(
                (
                    space
                    for space, groups in by_free_space.items()
                    if groups and space >= length
                ),
                default=capacity,
            )
            configuration, num_available = (
                by_free_space[space].pop() if space < capacity else ((), remaining)
            )
            items_per_sequence = min(space // length, remaining)
            num_filled = min(num_available, remaining // items_per_sequence)
            by_free_space[space - items_per_sequence * length].append(
                (configuration + (length,) * items_per_sequence, num_filled)
            )
            if configuration and num_available > num_filled:
                by_free_space[space].append((configuration, num_available - num_filled))
            remaining -= items_per_sequence * num_filled
    filled_plan = Counter()
    for configuration, count in chain.from_iterable(by_free_space.values()):
        filled_plan[tuple(sorted(configuration, reverse=True))] += count
    return filled_plan
