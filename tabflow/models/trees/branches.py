"""Grow subtrees level by level, several at a time, for nodes whose cells fit in a single task."""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from tabflow import segments
from tabflow.models.trees import rules as splitting
from tabflow.models.trees.cuts import (
    SplitCandidates,
    SingleFeatureNodes,
    best_cuts,
    random_cuts,
)
from tabflow.models.trees.points import Points, PackedVectors
from tabflow.models.trees.rules import LEAF, ROWS, Root, SplitRules, Tree

# Single-feature nodes are processed in chunks of about this many points to bound the memory of their cumulative sums.
LINE_POINTS = 2**17


class Branch(NamedTuple):
    """The per-node attributes of a subtree, in level order."""

    depth: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray

    def pruned(self, min_split: int) -> "Branch":
        """Return the subtree with every node of fewer than ``min_split`` rows collapsed into a leaf."""
        if not np.any((self.rows < min_split) & (self.feature != LEAF)):
            return self
        keep_mask = np.append(
            True, np.repeat(self.rows[self.feature != LEAF] >= min_split, 2)
        )
        collapsed = self._replace(
            feature=np.where(self.rows >= min_split, self.feature, LEAF)
        )
        return Branch(*(column[keep_mask] for column in collapsed))

    def tree(self) -> Tree:
        return Tree(
            self.feature, np.where(self.feature == LEAF, self.value, self.threshold)
        )

    def gains(self, features: int) -> np.ndarray:
        splits = np.flatnonzero(self.feature != LEAF)
        return np.bincount(self.feature[splits], self.gain[splits], features).astype(
            float
        )


def grow_branches(
    vectors: PackedVectors,
    roots: Sequence[Root],
    samples: Sequence[Points],
    rules: SplitRules,
) -> list[Branch]:
    """Grow one branch per root from its sample. Samples must be non-empty and all roots must have the same depth."""
    points = Points.joined(samples)
    sizes = np.array([len(sample.label) for sample in samples])
    keys = np.array([root.key for root in roots], np.uint64)
    store = NodeStore(2 * sizes.sum(), rules)
    deferred = []
    for depth in count(roots[0].depth):
        starts = segments.bounds_from_counts(sizes)[:-1]
        stats = np.add.reduceat(points.amounts, starts, axis=1)
        node_ids = store.add(stats)
        is_impure = np.minimum.reduceat(points.label, starts) != np.maximum.reduceat(
            points.label, starts
        )
        nodes = np.flatnonzero(rules.may_split(depth, stats[ROWS], is_impure))
        varying = vectors.varying(points.words, starts, nodes)
        if (
            not rules.random_thresholds
            and (is_single_feature := np.count_nonzero(varying, axis=1) == 1).any()
        ):
            selected = nodes[is_single_feature]
            features = varying[is_single_feature].argmax(axis=1)
            node_points = points.take(
                segments.concat_ranges(starts[selected], sizes[selected])
            )
            deferred.append(
                (
                    node_points,
                    node_ids[selected],
                    np.full(len(selected), depth),
                    sizes[selected],
                    features,
                )
            )
            nodes = nodes[~is_single_feature]
            varying = varying[~is_single_feature]

        sampled, features, random_draws = rules.draw(keys[nodes], varying)
        if not len(nodes := nodes[sampled]):
            break
        candidates = SplitCandidates(
            starts[nodes],
            sizes[nodes],
            *stats[:2].take(nodes, axis=1),
            features,
            random_draws,
        )
        splits = (random_cuts if rules.random_thresholds else best_cuts)(
            vectors, points, candidates
        )
        best = splitting.segmented_argmax(splits.gain, nodes)
        nodes, features = nodes[best], features[best]
        store.split(
            node_ids[nodes], features, splits.threshold[best], splits.gain[best]
        )
        points, sizes = _divided(
            vectors, points, starts[nodes], sizes[nodes], features, splits.code[best]
        )
        keys = splitting.derive_child_keys(keys[nodes]).reshape(-1, 2).T.ravel()

    if deferred:
        points = Points.joined(node_points for node_points, *_ in deferred)
        node_ids, depths, sizes, features = map(
            np.concatenate, zip(*(entry[1:] for entry in deferred))
        )
        bounds = segments.bounds_from_counts(sizes)
        deferred.clear()
        for chunk in segments.portions(sizes, LINE_POINTS):
            node_points = points.take(
                np.arange(bounds[chunk.start], bounds[chunk.stop])
            )
            sorted_nodes = SingleFeatureNodes(
                vectors, node_points, sizes[chunk], features[chunk]
            )
            _grow_single_feature_subtrees(
                store, sorted_nodes, node_ids[chunk], depths[chunk], sizes[chunk], rules
            )
    return store.branches(len(roots), roots[0].depth)


class NodeStore:
    """Preallocated node storage, indexed by node ID in creation order."""

    def __init__(self, most: int, rules: SplitRules):
        self._rules, self._count = rules, 0
        self._rows, self._value, self._threshold, self._gain = (
            np.empty(most) for _ in range(4)
        )
        self._feature = np.empty(most, np.int16)
        self._children = np.empty((most, 2), np.int32)

    def add(self, stats: np.ndarray) -> np.ndarray:
        """Append leaves with the given statistics and return their node IDs."""
        new = slice(self._count, self._count + stats.shape[1])
        self._rows[new], self._value[new], self._count = (
            stats[ROWS],
            self._rules.leaf_values(stats),
            new.stop,
        )
        self._feature[new], self._threshold[new], self._gain[new] = LEAF, 0, 0
        return np.arange(new.start, new.stop)

    def split(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
    ) -> None:
        """Record splits for ``nodes``. The caller must next add all their left children, then all their right ones."""
        self._feature[nodes], self._threshold[nodes], self._gain[nodes] = (
            feature,
            threshold,
            gain,
        )
        left_ids = np.arange(self._count, self._count + len(nodes))
        self._children[:, 0][nodes], self._children[:, 1][nodes] = (
            left_ids,
            left_ids + len(nodes),
        )

    def branches(self, num_roots: int, depth: int) -> list[Branch]:
        """Return the subtrees rooted at the first ``num_roots`` nodes, which are all at ``depth``."""
        levels = [np.arange(num_roots)]
        bounds = [np.arange(num_roots + 1)]
        while len(splits := np.flatnonzero(self._feature.take(levels[-1]) != LEAF)):
            levels.append(self._children.take(levels[-1].take(splits), axis=0).ravel())
            bounds.append(2 * splits.searchsorted(bounds[-1]))
        order = np.concatenate(levels)
        sizes = np.diff(bounds)
        starts = segments.bounds_from_counts(sizes.ravel())[:-1].reshape(sizes.shape)
        depths = np.arange(depth, depth + len(levels), dtype=np.int32)
        columns = (self._rows, self._value, self._feature, self._threshold, self._gain)
        branches = []
        for level_starts, level_sizes in zip(starts.T, sizes.T):
            nodes = order.take(segments.concat_ranges(level_starts, level_sizes))
            branches.append(
                Branch(
                    np.repeat(depths, level_sizes),
                    *(column.take(nodes) for column in columns),
                )
            )
        return branches


def _divided(
    vectors: PackedVectors,
    points: Points,
    starts: np.ndarray,
    sizes: np.ndarray,
    features: np.ndarray,
    codes: np.ndarray,
) -> tuple[Points, np.ndarray]:
    """Stably partition the points into all left children, then all right ones, and return them with the child sizes."""
    indices = segments.concat_ranges(
        starts + vectors.word[features] * len(points.label), sizes
    )
    bits = points.words.take(indices, mode="wrap")
    bits &= np.repeat(vectors.mask[features], sizes)
    is_left = bits <= np.repeat(codes << vectors.shift[features], sizes)
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    left_sizes = np.diff(left.searchsorted(segments.bounds_from_counts(sizes)))
    return points.take(indices.take(np.concatenate([left, right]))), np.concatenate(
        [left_sizes, sizes - left_sizes]
    )


def _grow_single_feature_subtrees(
    store: NodeStore,
    lines: SingleFeatureNodes,
    nodes: np.ndarray,
    depths: np.ndarray,
    sizes: np.ndarray,
    rules: SplitRules,
) -> None:
    """Grow the full subtrees below the single-feature ``nodes``, all of which must be splittable."""
    bounds = segments.bounds_from_counts(sizes)
    first, last = bounds[:-1], bounds[1:] - 1
    while len(nodes):
        split, gain = lines.best_cuts(first, last)
        store.split(
            nodes,
            lines.feature[split],
            splitting.midpoints(lines.value[split], lines.value[split + 1]),
            gain,
        )
        first, last = np.concatenate([first, split + 1]), np.concatenate([split, last])
        stats, depths = lines.amounts(first, last), np.concatenate([depths, depths]) + 1
        splittable = np.flatnonzero(
            rules.may_split(depths, stats[ROWS], lines.is_mixed(first, last))
        )
        nodes, first, last, depths = (
            column.take(splittable)
            for column in (store.add(stats), first, last, depths)
        )
