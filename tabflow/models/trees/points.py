"""A task's in-memory cells and their aggregation into *points*, one per distinct feature vector in a tree's sample."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

from tabflow import segments
from tabflow.models.trees.ranked import Ranked
from tabflow.models.trees.rules import TOTAL, WEIGHT, Root, WeightingFn

# Approximate number of points or cells per chunk, sized to fit in the CPU cache.
POINTS_AT_ONCE = 2**15


class PackedVectors:
    """The ``distinct`` feature vectors of a set of cells, sorted by the highest-cardinality feature, ``widest``.

    Each vector's codes are bit-packed into a few 64-bit ``words``, so that one operation copies or compares many
    features. ``word``, ``mask`` and ``shift`` locate each feature's bit field.
    """

    def __init__(self, cells: Ranked):
        self.levels = np.array(list(map(len, cells.values)))
        self.values, self.first_value = np.concatenate(
            cells.values
        ), segments.bounds_from_counts(self.levels)

        self.word, self.mask, self.shift = np.zeros((3, len(self.levels)), np.int64)
        by_cardinality, words, offset = np.argsort(self.levels), [], 64
        for feature in by_cardinality:
            bits = int(self.levels[feature] - 1).bit_length()
            if offset + bits > 63:
                words, offset = [*words, np.zeros(len(cells), np.int64)], 0
            words[-1] |= cells.codes[feature].astype(np.int64) << offset
            self.word[feature], self.mask[feature], self.shift[feature] = (
                len(words) - 1,
                2**bits - 1 << offset,
                offset,
            )
            offset += bits

        self.widest = by_cardinality[-1]
        self.of_cell = segments.dense_rank(*reversed(words))
        distinct_idx = np.empty(self.of_cell.max() + 1, np.intp)
        distinct_idx[self.of_cell] = np.arange(len(cells))
        self.distinct = cells.take(distinct_idx)
        self.words = np.array([word.take(distinct_idx) for word in words])

    def __len__(self) -> int:
        return len(self.distinct)

    def varying(
        self, words: np.ndarray, node_offsets: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the non-constant features in each of ``nodes``, given every node's offset in ``words``."""
        diff_bits = np.bitwise_or.reduceat(
            words, node_offsets, axis=1
        ) ^ np.bitwise_and.reduceat(words, node_offsets, axis=1)
        return diff_bits.T[nodes].take(self.word, axis=1) & self.mask != 0


class Points(NamedTuple):
    """Sorted vectors, packed as ``words``, with their statistics and ``label`` (NaN if their cells' labels differ)."""

    words: np.ndarray
    amounts: np.ndarray
    label: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable["Points"]) -> "Points":
        return cls(
            *(
                arrays[0] if len(arrays) == 1 else np.concatenate(arrays, axis=-1)
                for arrays in zip(*chunks)
            )
        )

    def take(self, indices: np.ndarray) -> "Points":
        return Points(*(column.take(indices, axis=-1, mode="wrap") for column in self))


class InMemoryCells:
    """Cells chunked by ranges of sorted vectors, prepared once for all trees of the model that holds out a fold."""

    def __init__(
        self,
        vectors: Ranked,
        columns: Mapping[str, np.ndarray],
        weighting_fn: WeightingFn,
        fold: int,
    ):
        self.vectors = PackedVectors(vectors)
        self._portions = []
        order = np.argsort(self.vectors.of_cell)
        cell_counts = np.bincount(self.vectors.of_cell)
        bounds = segments.bounds_from_counts(cell_counts)
        for chunk in segments.portions(cell_counts, POINTS_AT_ONCE):
            cell_idx = order[bounds[chunk.start] : bounds[chunk.stop]]
            stats_fn = weighting_fn(
                {name: column.take(cell_idx) for name, column in columns.items()}, fold
            )
            self._portions.append(
                (chunk, self.vectors.of_cell.take(cell_idx) - chunk.start, stats_fn)
            )

    def points(self, root: Root) -> Points:
        """Aggregate the cells in a tree's sample by feature vector."""
        return Points.joined(
            self._merge(chunk, vector, stats_fn(root))
            for chunk, vector, stats_fn in self._portions
        )

    def _merge(self, vectors: slice, vector: np.ndarray, stats: np.ndarray) -> Points:
        sums = np.array([np.bincount(vector, stat) for stat in stats])
        sampled = np.flatnonzero(stats[WEIGHT] > 0)
        vector, cell_labels = vector.take(sampled), stats[TOTAL].take(sampled) / stats[
            WEIGHT
        ].take(sampled)
        point_labels = np.zeros(sums.shape[1])
        point_labels[vector] = cell_labels
        point_labels[
            vector.take(np.flatnonzero(cell_labels != point_labels.take(vector)))
        ] = np.nan
        return Points(self.vectors.words[:, vectors], sums, point_labels).take(
            np.flatnonzero(sums[WEIGHT] > 0)
        )
