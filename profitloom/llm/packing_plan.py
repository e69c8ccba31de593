"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is one way to fill a sequence. The LP minimizes the number of sequences, allowing
fractional configurations, while covering the histogram's demand for every length. Its size depends
only on the capacity, not on the number of segments.

The solver uses multiplicative updates: each length's price is scaled by its demand-to-coverage
ratio, and each configuration's weight by the price of its segments. At the fixed point the prices
are the LP's dual solution. Column generation uses a knapsack recurrence to add the highest-value
configurations at the current prices. The weights are then rounded, and the remaining segments are
packed with best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain, compress

import numpy as np

# A configuration lists (length, count) pairs, longest first.
Configuration = tuple[tuple[int, int], ...]

_PRICING_STEPS = 80
# Prices stay proportional to the lengths until there are enough configurations to update them.
_INITIAL_PRICING_STEPS = 6
_UPDATES_PER_STEP = 80
_PRICE_LEARNING_RATE = 0.05
_TOLERANCE = 2e-6
# Quantize prices to about this many units per sequence so that equally good configurations tie.
_PRICE_SCALE = 2048
_NUM_SAMPLES = 8
# Initial weight of a new configuration, as a fraction of the maximum copies the demand allows.
_ENTRY_WEIGHT = 0.02
_NEGLIGIBLE_SHARE = 1e-3
# Fractional parts at which a weight is rounded up. Each is tried and the best plan is used.
_ROUND_UP_THRESHOLDS = (0.999, 0.9, 0.7, 0.5)


def find_best_configurations(
    lengths: np.ndarray,
    values: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    seed: int,
) -> list[Configuration]:
    """For each length, return a maximum-value configuration that contains it.

    ``lengths`` must be ascending and ``values`` must be integers. Ties are common and are broken by
    sampling in proportion to the ``demand`` for a configuration's segments; a fixed tie-break would
    use only a few of the lengths.
    """
    rng = np.random.default_rng(seed)
    best_values = np.zeros(capacity + 1, np.int64)
    total_weights = np.ones(capacity + 1)
    choices = [[]] * (capacity + 1)
    uniform_samples = rng.random((capacity + 1, _NUM_SAMPLES))
    num_fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    demand_share = demand / demand.sum()
    for free_space in range(lengths[0], capacity + 1):
        remaining = free_space - lengths[: num_fitting[free_space]]
        candidate_values = values[: len(remaining)] + best_values[remaining]
        best_values[free_space] = candidate_values.max()
        (ties,) = (candidate_values == best_values[free_space]).nonzero()
        cum_weights = (demand_share[ties] * total_weights[remaining[ties]]).cumsum()
        total_weights[free_space] = max(cum_weights[-1], 1e-200)
        choices[free_space] = lengths[
            ties[
                cum_weights.searchsorted(uniform_samples[free_space] * cum_weights[-1])
            ]
        ].tolist()
    configurations = []
    for length, sample_index in zip(
        lengths.tolist(), rng.integers(_NUM_SAMPLES, size=len(lengths)).tolist()
    ):
        selected_lengths = [length]
        free_space = capacity - length
        while choices[free_space]:
            selected_lengths.append(choices[free_space][sample_index])
            free_space -= selected_lengths[-1]
        configurations.append(
            tuple(sorted(Counter(selected_lengths).items(), reverse=True))
        )
    return configurations


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return a near-optimal solution to the configuration LP for a non-empty histogram."""
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], float)
    sizes = lengths / capacity
    prices, demand_ratio, pool = sizes, np.ones(len(lengths)), {}
    for step in range(_PRICING_STEPS):
        values = np.rint(prices * capacity * math.ceil(_PRICE_SCALE / capacity)).astype(
            np.int64
        )
        for configuration in find_best_configurations(
            lengths, values, demand * demand_ratio**4, capacity, step
        ):
            max_copies = min(
                histogram[length] / count for length, count in configuration
            )
            pool.setdefault(configuration, _ENTRY_WEIGHT * max_copies)
        column = np.repeat(
            np.arange(len(pool)), [len(configuration) for configuration in pool]
        )
        entries = np.fromiter(chain.from_iterable(chain.from_iterable(pool)), np.int64)
        row, count = np.searchsorted(lengths, entries[::2]), entries[1::2].astype(float)
        weights = np.array(list(pool.values()))
        for _ in range(_UPDATES_PER_STEP):
            coverage = np.bincount(row, count * weights[column], len(lengths))
            demand_ratio = demand / np.maximum(coverage, demand / 100)
            weights *= np.bincount(column, count * (prices * demand_ratio)[row])
            if step >= _INITIAL_PRICING_STEPS:
                prices = prices * demand_ratio**_PRICE_LEARNING_RATE
        is_significant = (
            np.bincount(column, count * weights[column] / demand[row])
            > _NEGLIGIBLE_SHARE
        )
        pool = dict(compress(zip(pool, weights.tolist()), is_significant))
        # Stop early: a solution that meets the demand with no wasted capacity is optimal.
        waste = weights.sum() - coverage @ sizes
        demand_error = np.abs(demand - coverage) @ sizes
        if waste + demand_error / 100 < _TOLERANCE * (demand @ sizes):
            break
    return pool


def _total_length(configuration: Configuration) -> int:
    return sum(length * count for length, count in configuration)


def best_fit_decreasing(
    plan: Counter, histogram: Mapping[int, int], capacity: int
) -> Counter:
    """Add segments to a plan, longest first, placing each in the fullest sequence it fits."""
    bins = sorted(
        (capacity - _total_length(configuration), configuration, copies)
        for configuration, copies in plan.items()
    )
    bins.append((capacity, (), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, configuration, copies = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(copies, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    (*configuration, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < copies:
                insort(bins, (free_space, configuration, copies - num_filled))
            remaining -= num_filled * per_sequence
    completed_plan = Counter()
    for _, configuration, copies in bins:
        completed_plan[configuration] += copies if configuration else 0
    return +completed_plan


def _round_solution(
    weights: dict[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    threshold: float,
) -> Counter:
    plan, remaining = Counter(), dict(histogram)
    for configuration in sorted(weights, key=weights.get, reverse=True):
        max_copies = min(remaining[length] // count for length, count in configuration)
        if copies := min(max_copies, int(weights[configuration] + 1 - threshold)):
            plan[configuration] = copies
            for length, count in configuration:
                remaining[length] -= copies * count
    return best_fit_decreasing(plan, remaining, capacity)


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the number of sequences per configuration needed to cover the histogram exactly."""
    if not histogram:
        return Counter()
    if not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    histogram = dict(sorted(histogram.items()))
    weights = solve_lp_relaxation(histogram, capacity)
    plans = (
        _round_solution(weights, histogram, capacity, threshold)
        for threshold in _ROUND_UP_THRESHOLDS
    )
    return min(plans, key=Counter.total)
