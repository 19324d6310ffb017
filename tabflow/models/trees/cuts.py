"""Find the best splits for nodes whose points fit in a single task. A *candidate* is a (node, feature) pair."""

from typing import NamedTuple

import numpy as np

from tabflow import segments
from tabflow.models.trees import rules as splitting
from tabflow.models.trees.points import POINTS_AT_ONCE, Points, PackedVectors

# A histogram is faster than sorting when a feature has at most this many possible values per point.
_VALUES_PER_POINT = 4


class SplitCandidates(NamedTuple):
    """Each candidate's point range, node sums, feature and random draw (``lot``)."""

    start: np.ndarray
    size: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    feature: np.ndarray
    lot: np.ndarray


class Splits(NamedTuple):
    """One split per candidate. Points whose feature code exceeds ``code`` go to the right child."""

    threshold: np.ndarray
    gain: np.ndarray
    code: np.ndarray


def random_cuts(
    vectors: PackedVectors, points: Points, candidates: SplitCandidates
) -> Splits:
    """Draw a random split for each candidate. Candidates are batched by feature to reuse its mask and values."""
    count = len(candidates.size)
    stats = np.empty(len(points.label), complex)
    # Pack weights and totals into complex numbers so that both are gathered and summed in one operation.
    stats.real, stats.imag = points.amounts[:2]
    splits = Splits(np.empty(count), np.empty(count), np.empty(count, np.int64))
    features = np.int16(candidates.feature)
    for feature in np.flatnonzero(np.bincount(features)):
        words, shift = points.words[vectors.word[feature]], vectors.shift[feature]
        values = vectors.values[
            vectors.first_value[feature] : vectors.first_value[feature + 1]
        ]
        selected = np.flatnonzero(features == feature)
        for chunk in segments.portions(candidates.size.take(selected), POINTS_AT_ONCE):
            batch = SplitCandidates(
                *(column.take(selected[chunk]) for column in candidates)
            )
            indices, starts = (
                segments.concat_ranges(batch.start, batch.size),
                segments.bounds_from_counts(batch.size)[:-1],
            )
            bits = words.take(indices, mode="wrap")
            bits &= vectors.mask[feature]
            if len(values) == 2:
                threshold = splitting.random_thresholds(batch.lot, *values)
                code = 0
                left = np.flatnonzero(bits == 0)
            else:
                code, max_code = (
                    ufunc.reduceat(bits, starts) >> shift
                    for ufunc in (np.minimum, np.maximum)
                )
                threshold = splitting.random_thresholds(
                    batch.lot, values.take(code), values.take(max_code)
                )
                # If a node has only two values, the lower code applies to any threshold between them.
                to_search = np.flatnonzero((max_code - code > 1) & (batch.size > 2))
                code[to_search] = (
                    values.searchsorted(threshold.take(to_search), "right") - 1
                )
                left = np.flatnonzero(bits <= np.repeat(code << shift, batch.size))
            sums = np.add.reduceat(
                stats.take(indices.take(left, mode="wrap"), mode="wrap"),
                left.searchsorted(starts),
            )
            results = (
                threshold,
                splitting.unchecked_split_gains(
                    sums.real, sums.imag, batch.weight, batch.total
                ),
                code,
            )
            for column, entries in zip(splits, results):
                column[selected[chunk]] = entries
    return splits


def best_cuts(
    vectors: PackedVectors, points: Points, candidates: SplitCandidates
) -> Splits:
    """Find each candidate's best split using the cheapest search strategy. Ties resolve to the first split."""
    count = len(candidates.size)
    is_low_cardinality = (
        vectors.levels[candidates.feature] <= _VALUES_PER_POINT * candidates.size
    )
    is_presorted = candidates.feature == vectors.widest
    strategies = {
        _CandidatePoints.cuts_in_order: is_presorted,
        _CandidatePoints.cuts_by_counting: ~is_presorted & is_low_cardinality,
        _CandidatePoints.cuts_by_sorting: ~is_presorted & ~is_low_cardinality,
    }
    splits = Splits(np.empty(count), np.empty(count), np.empty(count, np.int64))
    for search, is_selected in strategies.items():
        selected = np.flatnonzero(is_selected)
        for chunk in segments.portions(candidates.size[selected], POINTS_AT_ONCE):
            batch = selected[chunk]
            batch_points = _CandidatePoints(
                vectors,
                points,
                SplitCandidates(*(column[batch] for column in candidates)),
            )
            splits.threshold[batch], splits.gain[batch], splits.code[batch] = search(
                batch_points
            )
    return splits


class SingleFeatureNodes:
    """Nodes in which only one feature varies, with their points sorted by that feature.

    Every descendant is a contiguous range of those points, from ``first`` to ``last`` inclusive. The points never need
    reordering, and every range sum is a difference of precomputed cumulative sums.
    """

    def __init__(
        self,
        vectors: PackedVectors,
        points: Points,
        sizes: np.ndarray,
        features: np.ndarray,
    ):
        nodes = np.repeat(np.arange(len(sizes)), sizes)
        self.feature = feature = features.take(nodes)
        words = points.words.take(
            vectors.word.take(feature) * len(nodes) + np.arange(len(nodes))
        )
        value_ids = (
            (words & vectors.mask.take(feature)) >> vectors.shift.take(feature)
        ) + vectors.first_value[feature]
        order = np.argsort(nodes * len(vectors.values) + value_ids, kind="stable")
        self.value = vectors.values.take(value_ids.take(order))
        self._changes = np.cumsum(segments.run_start_mask(points.label.take(order)))

        self._before = points.amounts.take(order, axis=1)
        self._up_to = np.empty_like(self._before)
        starts = segments.bounds_from_counts(sizes)[:-1]
        for stat, cumsum in zip(self._before, self._up_to):
            cumsum[:] = _segmented_cumsum(stat, starts)
            np.subtract(cumsum, stat, out=stat)

    def amounts(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._up_to.take(last, axis=1) - self._before.take(first, axis=1)

    def is_mixed(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._changes.take(first) < self._changes.take(last)

    def best_cuts(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's best split as the index of the last point on its left, along with its gain."""
        results = (
            self._search(first[chunk], last[chunk])
            for chunk in segments.portions(last - first, POINTS_AT_ONCE)
        )
        indices, gains = map(np.concatenate, zip(*results))
        return indices, gains

    def _search(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = last - first
        cumsum = self._up_to[:2]
        offsets = self._before[:2].take(first, axis=1)
        indices = segments.concat_ranges(first, counts)
        left = cumsum.take(indices, axis=1, mode="wrap")
        left -= np.repeat(offsets, counts, axis=1)
        gains = splitting.unchecked_split_gains(
            *left, *np.repeat(cumsum.take(last, axis=1) - offsets, counts, axis=1)
        )
        best = segments.segment_argmax(gains, counts)
        return indices[best], gains[best]


class _CandidatePoints:
    """The concatenated points of each candidate's node, with their packed words masked to the candidate's feature."""

    def __init__(
        self, vectors: PackedVectors, points: Points, candidates: SplitCandidates
    ):
        self._vectors = vectors
        self._candidates = candidates
        self._amounts = points.amounts[:2]
        features = candidates.feature
        self._sizes = candidates.size
        self._shift = vectors.shift[features]
        self._first_value = vectors.first_value[features]
        self._first_slot = segments.bounds_from_counts(vectors.levels[features])
        # Flat indices into the packed words. With mode="wrap" they also serve as point indices.
        self._places = segments.concat_ranges(
            candidates.start + vectors.word[features] * len(points.label), self._sizes
        )
        self._bits = points.words.take(self._places, mode="wrap")
        self._bits &= np.repeat(vectors.mask[features], self._sizes)

    def cuts_by_counting(self) -> Splits:
        slots = self._slots()
        weight, total = (
            np.bincount(slots, stat.take(self._places, mode="wrap"))
            for stat in self._amounts
        )
        slots = np.flatnonzero(weight > 0)
        return self._best_of(slots, weight[slots], total[slots])

    def cuts_by_sorting(self) -> Splits:
        return self._best_of_runs(*_sort_by_key(self._slots(), self._places))

    def cuts_in_order(self) -> Splits:
        return self._best_of_runs(self._slots(), self._places)

    def _slots(self) -> np.ndarray:
        """Return each point's histogram slot, which identifies its candidate and feature value."""
        slots = self._bits >> np.repeat(self._shift, self._sizes)
        slots += np.repeat(self._first_slot[:-1], self._sizes)
        return slots

    def _sums(self, places: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        return [
            np.add.reduceat(stat.take(places, mode="wrap"), starts)
            for stat in self._amounts
        ]

    def _best_of_runs(self, slots: np.ndarray, places: np.ndarray) -> Splits:
        starts = np.flatnonzero(segments.run_start_mask(slots))
        return self._best_of(slots[starts], *self._sums(places, starts))

    def _best_of(
        self, slots: np.ndarray, weight: np.ndarray, total: np.ndarray
    ) -> Splits:
        """Find each candidate's best split, given the non-empty slots in ascending order and their sums."""
        bounds = slots.searchsorted(self._first_slot)
        candidates = self._candidates
        left = (_segmented_cumsum(stat, bounds[:-1]) for stat in (weight, total))
        counts = bounds[1:] - bounds[:-1]
        gains = splitting.split_gains(
            *left,
            np.repeat(candidates.weight, counts),
            np.repeat(candidates.total, counts)
        )
        best = segments.segment_argmax(gains, counts)
        code = slots[best] - self._first_slot[:-1]
        next_code = slots[best + 1] - self._first_slot[:-1]
        lower, upper = (
            self._vectors.values[self._first_value + side] for side in (code, next_code)
        )
        return Splits(splitting.midpoints(lower, upper), gains[best], code)


def _segmented_cumsum(amount: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute cumulative sums that reset at each segment, which keeps them small enough to be exact."""
    increments = amount.astype(np.int64)
    increments[starts[1:]] -= np.add.reduceat(increments, starts)[:-1]
    return np.cumsum(increments, out=increments).astype(float)


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Sorting them packed into one word is several times faster than ``argsort``."""
    position_bits = int(positions.max()).bit_length()
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & 2**position_bits - 1
