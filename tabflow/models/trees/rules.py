"""Tree representation and the split rules shared by all training strategies.

Each cell contributes four statistics to a tree: its ``weight``; its ``total``, the weighted sum of its labels; its
``curvature``, the denominator of the leaf value; and its row count, ``rows``. All are integers, scaled so that their
sums are exactly representable as doubles. Gains and tie-breaking are therefore independent of summation order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tabflow import segments
from tabflow.segments import bounds_from_counts, mix64, run_start_mask

LEAF = -1
NODE_BYTES = 10
WEIGHT, TOTAL, CURVATURE, ROWS = range(4)
# Clip Newton steps, which are otherwise unbounded when a model is confidently wrong.
MAX_STEP = 100

_LEAF_QUANTIZATION_STEPS = 2.0**36
_FEATURE_BITS = 15
_NO_DRAW = np.uint64(2**64 - 1)


class Tree(NamedTuple):
    """Nodes in breadth-first order. ``number`` is the split threshold, or the leaf value where ``feature`` is -1."""

    feature: np.ndarray
    number: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "Tree":
        num_nodes = len(data) // NODE_BYTES
        return cls(
            np.frombuffer(data, "<i2", num_nodes, 8 * num_nodes),
            np.frombuffer(data, "<f8", num_nodes),
        )

    def to_bytes(self) -> bytes:
        return (
            self.number.astype("<f8").tobytes() + self.feature.astype("<i2").tobytes()
        )

    def grafted(self, branches: Sequence["Tree"]) -> "Tree":
        """Return a copy of this tree with its leaves replaced, in order, by ``branches``."""
        trees = [self, *branches]
        feature, number = map(np.concatenate, zip(*trees))
        starts = bounds_from_counts(np.array([len(tree.feature) for tree in trees]))
        left = np.concatenate(
            [
                start + 2 * np.cumsum(tree.feature != LEAF) - 1
                for start, tree in zip(starts, trees)
            ]
        )
        node_map = np.arange(len(feature))
        node_map[np.flatnonzero(self.feature == LEAF)] = starts[1:-1]
        levels = [node_map[:1]]
        while len(splits := levels[-1][feature[levels[-1]] != LEAF]):
            levels.append(node_map[np.add.outer(left[splits], [0, 1]).ravel()])
        order = np.concatenate(levels)
        return Tree(feature[order], number[order])

    def values(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``x``."""
        left_child = 2 * np.cumsum(self.feature != LEAF) - 1
        result = np.empty(len(x))
        flat_x = x.ravel()
        num_features = x.shape[1]
        offsets = np.arange(0, x.size, num_features)
        nodes = np.zeros(len(x), np.intp)
        while len(nodes):
            feature = self.feature.take(nodes)
            if len(at_leaf := np.flatnonzero(feature == LEAF)):
                result[offsets[at_leaf] // num_features] = self.number[nodes[at_leaf]]
                active = np.flatnonzero(feature != LEAF)
                offsets = offsets.take(active)
                nodes = nodes.take(active)
                feature = feature.take(active)
            nodes = left_child.take(nodes) + (
                flat_x.take(offsets + feature) > self.number.take(nodes)
            )
        return result


class Root(NamedTuple):
    """A node to grow from, in a ``tree`` of the model that holds out ``fold``. ``key`` seeds all sampling below it."""

    fold: int
    tree: int
    key: int
    depth: int = 0

    @classmethod
    def of_trees(cls, seed: int, fold: int, num_trees: int) -> list["Root"]:
        base_key = mix64(
            mix64(np.array([seed % 2**64], np.uint64)) ^ np.uint64(fold % 2**64)
        )
        keys = mix64(base_key + np.arange(1, num_trees + 1, dtype=np.uint64))
        return [cls(fold, tree_id, key) for tree_id, key in enumerate(keys.tolist())]


# Returns the cells' statistics for a tree, one row per statistic. Cells with weight 0 are excluded from the tree.
NodeStatsFn = Callable[[Root], np.ndarray]
# Takes the cell columns and a model's held-out fold, and precomputes the state shared by all of its trees.
WeightingFn = Callable[[Mapping[str, np.ndarray], int], NodeStatsFn]


@dataclass(frozen=True)
class SplitRules:
    """A node splits if it is shallower than ``max_depth``, has ``min_split`` rows, and its labels and features vary.

    The chosen split maximizes the reduction in weighted variance (equivalent to Gini for 0/1 labels) over
    ``candidates`` features sampled from the node's non-constant features. Either all thresholds are evaluated or one
    random threshold per feature. Ties are broken by feature sampling order, then by lowest threshold.
    """

    features: int
    candidates: int
    max_depth: float
    min_split: int = 2
    random_thresholds: bool = False
    label_scale: float = 1.0
    rate: float = 1.0

    def may_split(
        self, depth: int | np.ndarray, row_counts: np.ndarray, is_impure: np.ndarray
    ) -> np.ndarray:
        return is_impure & (row_counts >= self.min_split) & (depth < self.max_depth)

    def draw(
        self, keys: np.ndarray, is_varying: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample candidate features and return their nodes, features and random hashes, by node in sampling order."""
        hashes = np.multiply.outer(keys, self._multipliers)
        hashes |= np.arange(self.features, dtype=np.uint64)
        hashes = np.sort(np.where(is_varying, hashes, _NO_DRAW), axis=1)[
            :, : self.candidates
        ]
        sampled = hashes != _NO_DRAW
        hashes = hashes[sampled]
        return (
            np.flatnonzero(sampled) // sampled.shape[1],
            (hashes & 2**_FEATURE_BITS - 1).view(np.int64),
            hashes,
        )

    def leaf_values(self, stats: np.ndarray) -> np.ndarray:
        """Compute leaf values, quantized so that their sum over many trees is also exact."""
        steps = np.clip(
            stats[TOTAL] / np.maximum(stats[CURVATURE], 1), -MAX_STEP, MAX_STEP
        )
        # Adding 0.0 normalizes -0.0, since the sign of a zero depends on how the sum was computed.
        return (
            np.rint(steps * self.rate * _LEAF_QUANTIZATION_STEPS)
            * (self.label_scale / _LEAF_QUANTIZATION_STEPS)
            + 0.0
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Per-feature hash multipliers, shifted so that products leave the low bits free for the feature index."""
        return (
            mix64(np.arange(1, self.features + 1, dtype=np.uint64)) | 1
        ) << _FEATURE_BITS


def power_of_two_above(bound: float) -> float:
    return math.ldexp(1, math.frexp(bound)[1])


def weight_unit(total_weight: float) -> float:
    """Return the fixed-point scale factor for weights that keeps statistics exact up to ``total_weight``."""
    return 2.0**52 / power_of_two_above(total_weight)


def derive_child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the random keys of each node's left and right child, interleaved."""
    return mix64(np.add.outer(keys, np.array([1, 2], np.uint64)).ravel())


def split_gains(
    left_weight: np.ndarray,
    left_total: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
) -> np.ndarray:
    """Return the reduction in weighted squared error for each split, or -1 if either child is empty."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = unchecked_split_gains(left_weight, left_total, weight, total)
    gains[~((left_weight > 0) & (left_weight < weight))] = -1
    return gains


def unchecked_split_gains(
    left_weight: np.ndarray,
    left_total: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
) -> np.ndarray:
    """Compute ``split_gains``, assuming that neither child is empty."""
    numerator = left_total * weight
    scratch = left_weight * total
    numerator -= scratch
    numerator *= numerator
    np.subtract(weight, left_weight, out=scratch)
    scratch *= left_weight
    scratch *= weight
    numerator /= scratch
    return numerator


def segmented_argmax(gains: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum gain in each run of equal ``nodes``."""
    return segments.segment_argmax(
        gains, np.diff(np.flatnonzero(run_start_mask(nodes)), append=len(gains))
    )


def midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    return _clamp_thresholds(lower / 2 + upper / 2, lower, upper)


def random_thresholds(
    hashes: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    return _clamp_thresholds(
        lower + (upper - lower) * (mix64(hashes) / 2.0**64), lower, upper
    )


def _clamp_thresholds(
    thresholds: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Fall back to ``lower`` where a threshold rounded up to ``upper`` and would no longer separate the two."""
    return np.where(thresholds < upper, thresholds, lower)
