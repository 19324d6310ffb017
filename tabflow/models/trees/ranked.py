"""Rank-encoded feature vectors, for compact storage and fast traversal of many trees."""

import io
import math
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np

from tabflow import segments
from tabflow.models.trees.rules import LEAF, Tree

# Number of vectors per chunk during tree traversal, sized to fit in the CPU cache.
STRIDE = 2**14
_LEVELS_BETWEEN_CHECKS = 4
# Bit-packing a tree is only worthwhile up to this many nodes per vector.
_NODES_PER_VECTOR = 8


def to_bytes(arrays: Sequence[np.ndarray]) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def from_bytes(data: bytes) -> list[np.ndarray]:
    stream, arrays = io.BytesIO(data), []
    while stream.tell() < len(data):
        arrays.append(np.load(stream))
    return arrays


class Ranked:
    """Dictionary-encoded vectors: each feature has sorted distinct ``values``, and ``codes`` that index into them."""

    def __init__(self, values: Sequence[np.ndarray], codes: Sequence[np.ndarray]):
        self.values, self.codes = values, codes

    def __len__(self) -> int:
        return len(self.codes[0])

    @classmethod
    def of(cls, x: np.ndarray) -> "Ranked":
        return cls.of_columns(np.ascontiguousarray(x.T))

    @classmethod
    def of_columns(cls, columns: Iterable[np.ndarray]) -> "Ranked":
        return cls(*zip(*map(_dense_rank, columns)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Ranked":
        arrays = from_bytes(data)
        return cls(arrays[: len(arrays) // 2], arrays[len(arrays) // 2 :])

    def to_bytes(self) -> bytes:
        return to_bytes([*self.values, *self.codes])

    def take(self, vectors: np.ndarray) -> "Ranked":
        return Ranked(
            self.values, [feature_codes.take(vectors) for feature_codes in self.codes]
        )

    def distinct(self) -> tuple["Ranked", np.ndarray]:
        """Return the deduplicated vectors, sorted so that similar ones are adjacent, and the inverse indices."""
        inverse = segments.dense_rank(*sorted(self.codes, key=np.max))
        distinct_idx = np.empty(inverse.max() + 1, np.intp)
        distinct_idx[inverse] = np.arange(len(inverse))
        return self.take(distinct_idx), inverse

    @cached_property
    def columns(self) -> np.ndarray:
        """The decoded values, one row per feature."""
        return np.array(list(map(np.take, self.values, self.codes)))

    def through(self, tree: Tree) -> np.ndarray:
        """Return the leaf value for each vector. Equivalent to ``tree.values``.

        Each node is packed into one word: its left child, the complement of its threshold's rank, and its feature's
        offset. Adding a vector's rank carries into the child index exactly when the vector goes right. Leaves point to
        themselves.
        """
        values, offset_bits, rank_chunks = self._layout
        rank_bits = len(values).bit_length()
        num_nodes = len(tree.feature)
        if (
            num_nodes > _NODES_PER_VECTOR * len(self)
            or offset_bits + rank_bits + num_nodes.bit_length() > 63
        ):
            return tree.values(self._x)
        is_split = tree.feature != LEAF
        shift = offset_bits + rank_bits
        splits = np.flatnonzero(is_split)
        words = np.arange(num_nodes) << shift
        ranks = values.searchsorted(tree.number[splits], "right")
        right = np.arange(2, num_nodes, 2) << rank_bits
        words[splits] = right - ranks << offset_bits | tree.feature[splits].astype(
            np.int64
        ) * min(STRIDE, len(self))
        depth, num_visited = 0, 1
        while num_visited < num_nodes:
            depth = depth + 1
            num_visited = 1 + 2 * splits.searchsorted(num_visited)

        leaves = np.empty(len(self), np.int64)
        for start, chunk in zip(range(0, len(self), STRIDE), rank_chunks):
            chunk_leaves = leaves[start : start + STRIDE]
            vector_idx = np.arange(len(chunk_leaves))
            nodes = np.zeros(len(chunk_leaves), np.int64)
            for level in range(depth):
                if (
                    level > _LEVELS_BETWEEN_CHECKS
                    and level % _LEVELS_BETWEEN_CHECKS == 0
                ):
                    active = np.flatnonzero(is_split.take(nodes, mode="wrap"))
                    if not len(active):
                        break
                    if 4 * len(active) < 3 * len(nodes):
                        chunk_leaves[vector_idx] = nodes
                        vector_idx = vector_idx.take(active)
                        nodes = nodes.take(active)
                nodes = words.take(nodes, mode="wrap")
                offsets = nodes & 2**offset_bits - 1
                offsets += vector_idx
                nodes += chunk.take(offsets, mode="wrap")
                nodes >>= shift
            chunk_leaves[vector_idx] = nodes
        return tree.number.take(leaves)

    @cached_property
    def _x(self) -> np.ndarray:
        return np.ascontiguousarray(self.columns.T)

    @cached_property
    def _layout(self) -> tuple[np.ndarray, int, np.ndarray]:
        """The distinct values of all features, the bit width of a chunk offset, and chunks of ranks in those values."""
        values = np.unique(np.concatenate(self.values))
        chunks = np.empty(
            (math.ceil(len(self) / STRIDE), len(self.values), min(STRIDE, len(self))),
            np.int64,
        )
        offset_bits = chunks[0].size.bit_length()
        for feature, (uniques, codes) in enumerate(zip(self.values, self.codes)):
            chunks[:, feature] = (values.searchsorted(uniques) << offset_bits).take(
                np.resize(codes, chunks[:, 0].shape)
            )
        return values, offset_bits, chunks


def _dense_rank(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature's distinct values and codes, skipping the sort if all values fit in a uint8."""
    with np.errstate(invalid="ignore"):
        as_uint8 = column.astype(np.uint8)
    if np.array_equal(as_uint8, column):
        is_present = np.bincount(as_uint8) > 0
        return np.flatnonzero(is_present).astype(float), (
            np.cumsum(is_present) - 1
        ).astype(np.uint8).take(as_uint8)
    values, codes = np.unique(column, return_inverse=True)
    return values, codes.astype(np.min_scalar_type(len(values)))
