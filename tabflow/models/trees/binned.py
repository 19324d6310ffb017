"""Grow successive shallow trees on the same binned vectors, using histograms instead of reordering the vectors."""

from itertools import count

import numpy as np

from tabflow.models.trees import rules as splitting
from tabflow.models.trees.branches import Branch
from tabflow.models.trees.rules import (
    CURVATURE,
    LEAF,
    ROWS,
    TOTAL,
    WEIGHT,
    Root,
    SplitRules,
)
from tabflow.models.trees.sweeps import GAIN, HIGH, LOW, best_cuts


class BinnedVectors:
    """Distinct feature vectors stored as zero-based bin indices, with one row of ``columns`` per feature."""

    def __init__(self, columns: np.ndarray):
        self._bins = columns.astype(np.intp)
        self._vectors = np.arange(columns.shape[1])
        self._values = np.arange(columns.max() + 1)

    def suits(self, rules: SplitRules) -> bool:
        """Return whether histograms are worthwhile, i.e. no level has more histogram entries than there are vectors."""
        return rules.max_depth <= np.log2(len(self._vectors) / len(self._values))

    def grow(
        self, root: Root, stats: np.ndarray, rules: SplitRules
    ) -> tuple[Branch, np.ndarray]:
        """Grow a best-split tree with no minimum split size, and return it with its prediction for each vector."""
        vector_stats, node_ids = stats[WEIGHT] + 1j * stats[TOTAL], np.zeros_like(
            self._vectors
        )
        sums, keys, levels, level_start = (
            vector_stats.sum(keepdims=True),
            np.array([root.key], np.uint64),
            [],
            0,
        )
        histograms = self._histograms(self._bins, vector_stats, node_ids, 1)
        for depth in count(root.depth):
            feature, (threshold, gain) = np.full(len(sums), LEAF), np.zeros(
                (2, len(sums))
            )
            levels.append((np.full(len(sums), depth), sums, feature, threshold, gain))
            if depth >= rules.max_depth:
                break
            if level_start:
                histograms = self._of_children(
                    histograms, sums, vector_stats, node_ids, level_start
                )
            totals = np.repeat(sums, rules.features)
            splits = best_cuts(
                histograms.reshape(len(totals), -1),
                self._values,
                np.zeros_like(totals),
                totals,
            )
            splits = splits.reshape(len(splits), len(sums), -1)
            # A positive gain implies an impure node, so only compare labels for nodes with zero gain.
            is_impure = (max_gain := splits[GAIN].max(axis=1)) > 0
            for node in np.flatnonzero(max_gain == 0):
                member_stats = vector_stats[node_ids == level_start + node]
                is_impure[node] = np.ptp(member_stats.imag / member_stats.real) > 0
            nodes, features, _ = rules.draw(
                keys, (splits[LOW] < splits[HIGH]) & is_impure[:, None]
            )
            if not len(nodes):
                break
            best = splitting.segmented_argmax(splits[GAIN, nodes, features], nodes)
            nodes, features = nodes[best], features[best]
            feature[nodes], (gain[nodes], threshold[nodes], weight, total) = (
                features,
                splits[GAIN:, nodes, features],
            )
            node_ids, level_start = self._descended(
                node_ids, level_start, feature, threshold
            ), level_start + len(sums)
            left_sums = weight + 1j * total
            sums = np.column_stack([left_sums, sums[nodes] - left_sums]).ravel()
            keys = splitting.derive_child_keys(keys[nodes])
            histograms = histograms[nodes]

        depths, sums, *split_columns = map(np.concatenate, zip(*levels))
        curvature, rows = (
            np.bincount(node_ids, stats[stat_index], len(sums))
            for stat_index in (CURVATURE, ROWS)
        )
        for split_index, node in reversed(
            list(enumerate(np.flatnonzero(split_columns[0] != LEAF)))
        ):
            for stat in (curvature, rows):
                stat[node] = stat[2 * split_index + 1] + stat[2 * split_index + 2]
        values = rules.leaf_values(np.array([sums.real, sums.imag, curvature, rows]))
        return Branch(depths, rows, values, *split_columns), values.take(node_ids)

    def _histograms(
        self,
        bins: np.ndarray,
        vector_stats: np.ndarray,
        nodes: np.ndarray,
        node_count: int,
    ) -> np.ndarray:
        """Sum the vectors' statistics by node, feature and bin."""
        sums = np.zeros((len(bins), node_count * len(self._values)), complex)
        offsets = nodes * len(self._values)
        for feature_sums, feature_bins in zip(sums, bins):
            np.add.at(feature_sums, offsets + feature_bins, vector_stats)
        return sums.reshape(len(bins), node_count, -1).swapaxes(0, 1)

    def _of_children(
        self,
        parent_hists: np.ndarray,
        sums: np.ndarray,
        stats: np.ndarray,
        node_ids: np.ndarray,
        level_start: int,
    ) -> np.ndarray:
        """Build the histograms of the level at ``level_start``, scanning only the lower-weight child of each parent.

        The sibling's histogram is derived by subtraction from the parent's.
        """
        parents = np.arange(len(parent_hists))
        smaller = 2 * parents + sums.real.reshape(-1, 2).argmin(axis=1)
        parent_of = np.full(level_start + len(sums), -1)
        parent_of[level_start + smaller] = parents
        indices = np.flatnonzero((parent := parent_of.take(node_ids)) >= 0)
        scanned = self._histograms(
            self._bins.take(indices, axis=1),
            stats[indices],
            parent[indices],
            len(parents),
        )
        histograms = np.repeat(parent_hists - scanned, 2, axis=0)
        histograms[smaller] = scanned
        return histograms

    def _descended(
        self,
        nodes: np.ndarray,
        level_start: int,
        feature: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        """Return each vector's node after splitting the level at ``level_start``. Vectors in a leaf stay there."""
        splits = np.flatnonzero(feature != LEAF)
        node_count = level_start + len(feature)
        left = np.arange(node_count)
        offset = np.zeros(node_count, np.intp)
        last_bin = np.full(node_count, len(self._values))
        left[level_start + splits] = node_count + 2 * np.arange(len(splits))
        offset[level_start + splits], last_bin[level_start + splits] = (
            feature[splits] * len(nodes),
            threshold[splits],
        )
        return left.take(nodes) + (
            self._bins.take(offset.take(nodes) + self._vectors) > last_bin.take(nodes)
        )
