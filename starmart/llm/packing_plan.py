"""Build a bin-packing plan from a histogram of piece lengths.

The scheme is the linear grouping of Fernandez de la Vega and Lueker (Combinatorica 1981), with the
configurations found by Gilmore and Gomory's column generation (Operations Research 1961). Identical
sequences are stored once with a count, so plan size depends on the capacity, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_STEPS_PER_SIZE = 200

# Queue of a group's unplaced pieces as [length, count] pairs, longest first.
Stock = deque[list[int]]


class PackingPattern(NamedTuple):
    """A layout shared by `copies` sequences: (length, count) `slots` and free capacity `room`."""

    slots: tuple[tuple[int, int], ...]
    room: int
    copies: int

    def extended(self, length: int, count: int, copies: int) -> PackingPattern:
        return PackingPattern(
            (*self.slots, (length, count)), self.room - length * count, copies
        )


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int,
    large_thresholds: Sequence[float],
) -> list[PackingPattern]:
    """Build a plan for each threshold and return the one with the fewest sequences.

    Each threshold is the fraction of `capacity` above which a piece counts as large.
    """
    plans = (
        _build_plan(histogram, capacity, n_groups, fraction * capacity)
        for fraction in large_thresholds
    )
    return min(plans, key=count_sequences)


def count_sequences(plan: Sequence[PackingPattern]) -> int:
    return sum(pattern.copies for pattern in plan)


def _build_plan(
    histogram: Mapping[int, int], capacity: int, n_groups: int, max_small_length: float
) -> list[PackingPattern]:
    """Pack large pieces at rounded-up sizes, substitute their actual lengths and best-fit the rest.

    Packing the large pieces tightly would leave only the small gaps freed by rounding, so the
    configurations also reserve approximate space for the small pieces, at rounded-down sizes.
    """
    # Exclude full-length pieces, which need no planning, and tiny pieces, which fit anywhere.
    large = {
        length: n
        for length, n in histogram.items()
        if max_small_length < length < capacity
    }
    max_tiny_length = capacity / 32
    small = {
        length: n
        for length, n in histogram.items()
        if max_tiny_length < length <= max_small_length
    }
    large_groups = split_into_equal_groups(large, n_groups)
    small_groups = split_into_equal_groups(small, n_groups // 3 + 1)
    sizes = [group[0][0] for group in large_groups] + [
        group[-1][0] for group in small_groups
    ]
    demands = [sum(n for _, n in group) for group in large_groups + small_groups]
    plan = []
    for counts, copies in solve_cutting_stock(
        np.array(sizes), np.array(demands), capacity
    ):
        patterns = [PackingPattern((), capacity, copies)]
        for group in np.repeat(
            np.arange(len(large_groups)), counts[: len(large_groups)]
        ):
            patterns = [
                extended
                for base in patterns
                for extended in _substitute_actual_lengths(base, large_groups[group])
            ]
        plan += [pattern for pattern in patterns if pattern.slots]
    unplaced = Counter(
        {length: n for length, n in histogram.items() if length not in large}
    )
    for group in large_groups:
        unplaced.update(dict(group))
    return best_fit_decreasing(plan, unplaced, capacity)


def split_into_equal_groups(histogram: Mapping[int, int], n_groups: int) -> list[Stock]:
    """Split the pieces, longest first, into equal-count groups; only the last may be smaller."""
    group_size = -(-sum(histogram.values()) // n_groups)
    groups, n_free = [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces:
            if not n_free:
                groups.append(deque())
                n_free = group_size
            n_assigned = min(n_pieces, n_free)
            groups[-1].append([length, n_assigned])
            n_pieces = n_pieces - n_assigned
            n_free = n_free - n_assigned
    return groups


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield cutting-stock configurations as (piece count per size, number of sequences).

    The simplex method minimizes the number of sequences in the LP relaxation. Rounding down leaves
    less than one sequence's worth of pieces per size, which the caller must place.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Equal demands cause degenerate pivots, so perturb them to prevent cycling.
    solution = basis_inv @ (
        demands / demands.max() + 1e-7 * np.sqrt(np.arange(len(sizes)))
    )
    # Convergence takes far fewer steps. If rounding error prevents it, the result is still feasible.
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        solution -= direction * step
        basis[leaving], basis_inv[leaving], solution[leaving] = (
            entering,
            pivot_row,
            step,
        )
    remaining = demands.copy()
    for counts, fractional_copies in zip(basis, basis_inv @ demands):
        copies = min(
            int(fractional_copies + 1e-6),
            int((remaining[counts > 0] // counts[counts > 0]).min()),
        )
        if copies > 0:
            remaining -= counts * copies
            yield counts, copies


def best_fit_decreasing(
    plan: Sequence[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each piece, longest first, to the sequence where it leaves the least free capacity.

    That sequence remains the best fit for further pieces of the same length while they still fit,
    so equal-length pieces are assigned to identical sequences in bulk.
    """
    free_capacity = attrgetter("room")
    plan = sorted(plan, key=free_capacity)
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces:
            index = bisect_left(plan, length, key=free_capacity)
            is_new = index == len(plan)
            best_fit = (
                PackingPattern((), capacity, n_pieces) if is_new else plan.pop(index)
            )
            count = min(best_fit.room // length, n_pieces)
            copies = min(n_pieces // count, best_fit.copies)
            insort(plan, best_fit.extended(length, count, copies), key=free_capacity)
            if copies < best_fit.copies and not is_new:
                insort(
                    plan,
                    best_fit._replace(copies=best_fit.copies - copies),
                    key=free_capacity,
                )
            n_pieces -= count * copies
    return plan


def _substitute_actual_lengths(
    pattern: PackingPattern, group: Stock
) -> Iterator[PackingPattern]:
    """Move one piece from `group` into each of the pattern's sequences, at its actual length."""
    n_remaining = pattern.copies
    while n_remaining:
        length, n_pieces = group.popleft()
        copies = min(n_remaining, n_pieces)
        if copies < n_pieces:
            group.appendleft([length, n_pieces - copies])
        n_remaining -= copies
        yield pattern.extended(length, 1, copies)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the count per size that maximizes total price in `capacity` (unbounded knapsack)."""
    size_order = np.lexsort((-prices, sizes))
    prefix_max_price = np.maximum.accumulate(np.append(0, prices[size_order]))[:-1]
    undominated = size_order[prices[size_order] > prefix_max_price + _TOLERANCE]
    # `best_value[capacity + c]` is the optimum for capacity `c`; -inf padding rules out negative `c`.
    best_value = np.append(np.full(capacity, -np.inf), np.zeros(capacity + 1))
    last_item = np.zeros(capacity + 1, np.int64)
    min_size = sizes[undominated[0]]
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        candidates = (
            best_value[capacity + capacities[:, None] - sizes[undominated]]
            + prices[undominated]
        )
        best_value[capacity + capacities] = candidates.max(axis=1)
        last_item[capacities] = undominated[candidates.argmax(axis=1)]
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while remaining >= min_size:
        counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return counts
