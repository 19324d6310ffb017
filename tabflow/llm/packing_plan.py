"""Bin packing of pieces into fixed-capacity sequences, using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces by length, split them into equal-count groups, and round each length up to its group maximum.
2. Solve a linear program over the few rounded sizes to find how many sequences of each configuration to use.
3. Replace the rounded sizes with the actual lengths, which can only free up capacity.
4. Pack the small pieces, and the few large ones left over from the fractional solution, with best-fit decreasing.

The planner works on a length histogram and run-length encodes consecutive sequences with the same free space. Plan size
and planning cost therefore depend on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabflow.segments import bounds_from_counts, find_segment_ids, run_start_mask

_TOLERANCE = 1e-9
# Iteration limit in case the simplex method cycles. Stopping early is safe because every basis is a valid packing.
_PIVOTS_PER_SIZE = 50


class Slot(NamedTuple):
    """Assigns pieces of one length, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    per_sequence: int
    first_sequence: int
    sequences: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``room``)."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, num_groups: int
) -> list[Slot]:
    """Assign slots to all pieces in a length histogram. Pieces longer than ``large_fraction * capacity`` are large."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    plan = _PackingPlan(capacity)
    # Exclude full-length pieces: each needs its own sequence, and they would only make the groups coarser.
    large_histogram = {
        length: count
        for length, count in histogram.items()
        if large_fraction * capacity < length < capacity
    }
    if large_histogram:
        _pack_large_pieces(plan, large_histogram, num_groups)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.slots


class _PackingPlan:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.slots: list[Slot] = []
        self.placed = Counter()
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def add_sequences(self, count: int, lengths: list[int]) -> None:
        """Add ``count`` sequences, each containing pieces of the given lengths."""
        run = _SequenceRun(self.capacity, self._sequences, count)
        self._sequences += count
        for length in lengths:
            run = self._fill(run, length, 1)
        insort(self._runs, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` pieces in the fullest sequence it fits in, adding sequences as needed."""
        while count:
            run_index = bisect_left(self._runs, (length,))
            if run_index == len(self._runs):
                self.add_sequences(-(-count // (self.capacity // length)), [])
            run = self._runs.pop(run_index)
            # A sequence remains the best fit until it runs out of space, so fill it before moving to the next.
            per_sequence = min(run.room // length, count)
            num_sequences = min(run.count, count // per_sequence)
            insort(
                self._runs,
                self._fill(run._replace(count=num_sequences), length, per_sequence),
            )
            if num_sequences < run.count:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.room, run.first + num_sequences, run.count - num_sequences
                    ),
                )
            count -= num_sequences * per_sequence

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        self.slots.append(
            Slot(
                length,
                self.placed[length],
                per_sequence,
                run.first,
                run.count,
                self.capacity - run.room,
            )
        )
        self.placed[length] += per_sequence * run.count
        return run._replace(room=run.room - per_sequence * length)


def _pack_large_pieces(
    plan: _PackingPlan, histogram: Mapping[int, int], num_groups: int
) -> None:
    lengths = np.array(sorted(histogram, reverse=True))
    rank_bounds = bounds_from_counts([histogram[length] for length in lengths])
    group_starts = np.arange(num_groups) * rank_bounds[-1] // num_groups
    rounded = lengths[find_segment_ids(rank_bounds, group_starts)]
    sizes, next_rank = (
        rounded[run_start_mask(rounded)],
        group_starts[run_start_mask(rounded)],
    )
    end_rank = np.append(next_rank[1:], rank_bounds[-1])

    for configuration, amount in _solve_cutting_stock(
        sizes, end_rank - next_rank, plan.capacity
    ):
        size_indices = np.flatnonzero(configuration)
        count = int(
            min(
                amount + _TOLERANCE,
                *((end_rank - next_rank)[size_indices] // configuration[size_indices]),
            )
        )
        # Assign the next ``count`` actual pieces of the matching size to each position in the configuration.
        first_ranks = np.concatenate(
            [next_rank[i] + count * np.arange(configuration[i]) for i in size_indices]
        )
        next_rank += count * configuration
        length_changes = np.unique(
            np.clip(np.subtract.outer(rank_bounds, first_ranks), 0, count)
        )
        for start, stop in pairwise(length_changes.tolist()):
            plan.add_sequences(
                stop - start,
                lengths[find_segment_ids(rank_bounds, first_ranks + start)].tolist(),
            )


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return (piece counts by size, fractional sequence count) pairs that meet the demand with the fewest sequences.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): the configuration that enters the
    basis is the one with the highest value at the current dual prices.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    amounts = basis_inverse @ demand
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inverse @ entering
        ratios = np.divide(
            amounts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        amounts = np.maximum(amounts - ratios[leaving] * direction, 0)
        basis[leaving], basis_inverse[leaving], amounts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return list(zip(basis, amounts))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the count of each size that maximizes one sequence's total price."""
    # Negative capacities wrap around to the upper half of the array, where -inf marks them as infeasible.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    min_size = sizes.min()
    for block_start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        best_value[capacities] = (
            best_value[np.subtract.outer(capacities, sizes)] + prices
        ).max(axis=1, initial=0)
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while best_value[remaining] > 0:
        best_index = (best_value[remaining - sizes] + prices).argmax()
        counts[best_index] += 1
        remaining -= sizes[best_index]
    return counts
