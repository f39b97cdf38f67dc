"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

A configuration is one way of filling a sequence. The configuration linear program (Gilmore and
Gomory, 1961) chooses how often to use each one so that all lengths are covered by the fewest
sequences. It is solved with multiplicative weights (Garg and Könemann, 1998): each length class has
a dual price, a knapsack solver finds the highest-value configuration, and prices decay as their
classes are covered. The fractional solution is then rounded to whole sequences of actual lengths.

The running time depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

_NUM_LENGTH_CLASSES = 64
# How many times the solver covers each demand, and the price decay rate per cover.
_NUM_COVER_ITERATIONS = 80
_LEARNING_RATE = 0.05
# Reuse a known configuration while its value is at least this fraction of the last knapsack value.
_TARGET_EFFICIENCY = 0.99
# Fractions of the LP solution to round. Rounding leaves residual pieces, which pack best when
# mixed with a share of all the other pieces.
_ROUNDING_FRACTIONS = (1.0, 0.9, 0.75, 0.5)


class PackingPattern(NamedTuple):
    """A layout of ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: dict[int, int]
    sequences: int


class _FractionalPattern(NamedTuple):
    """An LP configuration. ``slots`` holds the maximum length of each slot's class, descending."""

    slots: list[int]
    is_full: bool
    uses: float


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together hold exactly ``histogram[length]`` pieces of each length."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    counts = {length: count for length, count in histogram.items() if count}
    max_pairable_length = capacity - min(counts, default=0)
    singleton_patterns = [
        PackingPattern({length: 1}, counts.pop(length))
        for length in sorted(counts, reverse=True)
        if length > max_pairable_length
    ]
    if not counts:
        return singleton_patterns

    max_lengths, sizes, demands = _build_length_classes(counts)
    configs, usage = solve_configuration_lp(sizes, demands, capacity)
    is_full = configs @ sizes > capacity - capacity / _NUM_LENGTH_CLASSES
    slots = [np.repeat(max_lengths, config)[::-1].tolist() for config in configs]
    # Place long pieces first, since they can be combined with the fewest other pieces.
    lp_patterns = sorted(
        map(_FractionalPattern, slots, is_full.tolist(), usage.tolist()), reverse=True
    )

    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    candidate_plans = []
    for fraction in _ROUNDING_FRACTIONS:
        candidate_plans.append(
            _round_lp_solution(
                lp_patterns, fraction, _UnassignedPieces(counts, capacity)
            )
        )
        if sequence_count(candidate_plans[-1]) == lower_bound:
            break
    return singleton_patterns + min(candidate_plans, key=sequence_count)


def sequence_count(patterns: Iterable[PackingPattern]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(pattern.sequences for pattern in patterns)


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (pieces per class) and the fractional usage that covers all demands."""
    prices = sizes / capacity
    coverage = np.zeros(len(sizes))
    configs = np.zeros((0, len(sizes)))
    usage = []
    knapsack_value = np.inf
    while prices.any():
        config_values = configs @ prices
        if config_values.max(initial=0) < _TARGET_EFFICIENCY * knapsack_value:
            config = solve_bounded_knapsack(sizes, prices, demands, capacity)
            knapsack_value = config @ prices
            if config_values.max(initial=0) < knapsack_value:
                configs = np.vstack([configs, config])
                config_values = np.append(config_values, knapsack_value)
                usage.append(0.0)
        best_idx = config_values.argmax()
        gains = configs[best_idx] / demands
        step = 1 / gains[prices > 0].max()
        usage[best_idx] += step
        coverage += step * gains
        prices = np.where(
            coverage < _NUM_COVER_ITERATIONS,
            prices * np.exp(-_LEARNING_RATE * step * gains),
            0,
        )
    return configs.astype(np.int64), np.array(usage) / coverage.min()


def solve_bounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the piece count per class that maximizes the total price of one sequence."""
    best_values, choices = np.zeros(capacity + 1), []
    for class_idx in np.flatnonzero(prices).tolist():
        # Binary decomposition: bundles of 1, 2, 4, ... pieces can sum to any count up to the limit.
        remaining = int(min(limits[class_idx], capacity // sizes[class_idx]))
        bundle = 1
        while remaining:
            bundle = min(bundle, remaining)
            size = bundle * int(sizes[class_idx])
            values_with_bundle = best_values[:-size] + bundle * prices[class_idx]
            choices.append(
                (class_idx, bundle, size, values_with_bundle > best_values[size:])
            )
            np.maximum(best_values[size:], values_with_bundle, out=best_values[size:])
            remaining, bundle = remaining - bundle, 2 * bundle
    config = np.zeros(len(sizes))
    free_space = capacity
    for class_idx, bundle, size, is_better in reversed(choices):
        if size <= free_space and is_better[free_space - size]:
            config[class_idx] += bundle
            free_space -= size
    return config


def _round_lp_solution(
    lp_patterns: list[_FractionalPattern],
    fraction: float,
    unassigned: _UnassignedPieces,
) -> list[PackingPattern]:
    """Round ``fraction`` of each LP pattern's usage to whole sequences, then best-fit the rest."""
    patterns = []
    for lp_pattern in lp_patterns:
        remaining_uses = round(fraction * lp_pattern.uses)
        while remaining_uses and (pieces := unassigned.fill(lp_pattern)):
            patterns.append(unassigned.take(pieces, at_most=remaining_uses))
            remaining_uses -= patterns[-1].sequences
    while unassigned.lengths:
        longest_piece = Counter(unassigned.lengths[-1:])
        patterns.append(
            unassigned.take(longest_piece + unassigned.best_fit(longest_piece))
        )
    return patterns


def _build_length_classes(counts: Mapping[int, int]) -> tuple[np.ndarray, ...]:
    """Bucket adjacent lengths and return each class's max length, mean length and piece count."""
    lengths, piece_counts = np.array(sorted(counts.items())).T
    starts = np.arange(len(lengths))
    if len(lengths) > _NUM_LENGTH_CLASSES:
        class_ids = (
            (lengths - lengths[0])
            * _NUM_LENGTH_CLASSES
            // (lengths[-1] - lengths[0] + 1)
        )
        starts = np.unique(class_ids, return_index=True)[1]
    demands = np.add.reduceat(piece_counts, starts)
    sizes = np.add.reduceat(lengths * piece_counts, starts) // demands
    return np.maximum.reduceat(lengths, starts), sizes, demands


class _UnassignedPieces:
    """Tracks the pieces that have not been assigned to a sequence yet."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)

    def fill(self, lp_pattern: _FractionalPattern) -> Counter:
        """Select actual lengths for an LP pattern. The last slot absorbs the others' deviations."""
        selected, free_space = Counter(), self.capacity
        for max_length in lp_pattern.slots[:-1]:
            if length := next(self._spare(min(max_length, free_space), selected), 0):
                selected[length] += 1
                free_space -= length
        if not lp_pattern.is_full and (
            length := next(self._spare(free_space, selected), 0)
        ):
            selected[length] += 1
        return selected + self.best_fit(selected)

    def take(self, pieces: Counter, at_most: int | None = None) -> PackingPattern:
        """Remove this combination of pieces as many times as possible, up to ``at_most``."""
        num_sequences = min(
            self.counts[length] // per_sequence
            for length, per_sequence in pieces.items()
        )
        num_sequences = min(num_sequences, at_most or num_sequences)
        for length, per_sequence in pieces.items():
            self.counts[length] -= per_sequence * num_sequences
            if not self.counts[length]:
                del self.counts[length]
                del self.lengths[bisect_right(self.lengths, length) - 1]
        return PackingPattern(dict(sorted(pieces.items(), reverse=True)), num_sequences)

    def _spare(self, free_space: int, selected: Counter) -> Iterator[int]:
        """Yield the lengths of unselected pieces, longest first, each as many times as it fits."""
        for idx in reversed(range(bisect_right(self.lengths, free_space))):
            length = self.lengths[idx]
            yield from [length] * min(
                self.counts[length] - selected.get(length, 0), free_space // length
            )

    def best_fit(self, selected: Counter) -> Counter:
        """Return the pieces that fill a partial sequence most tightly, preferring long ones."""
        free_space = self.capacity - sum(
            length * count for length, count in selected.items()
        )
        subset_sums = 1
        capacity_mask = (2 << free_space) - 1
        history = []
        for length in self._spare(free_space, selected):
            history.append((length, subset_sums))
            subset_sums = (subset_sums | subset_sums << length) & capacity_mask
            if subset_sums >> free_space:
                break
        best_subset = Counter()
        total = subset_sums.bit_length() - 1
        for length, previous_sums in reversed(history):
            if not previous_sums >> total & 1:
                best_subset[length] += 1
                total -= length
        return best_subset
