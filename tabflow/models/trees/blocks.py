"""Range-partition cells by one feature into bounded blocks, materialized once for the many passes that grow trunks."""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    percentile_approx,
)

from tabflow import segments
from tabflow.models.passes import as_arrays, as_matrix, num_tasks_for_groups
from tabflow.models.trees import ranked
from tabflow.models.trees.ranked import Ranked
from tabflow.models.trees.rules import LEAF, Root, Tree, WeightingFn
from tabflow.workspace import materialize

CELLS_PER_BLOCK = 60_000

_BLOCK_SCHEMA = "block int, vectors binary, names array<string>, columns binary"


class FeatureBins(NamedTuple):
    """The bins of one feature. ``marks`` holds its distinct values, or its quantiles if ``is_wide`` (high cardinality).

    Each mark has its own bin. Values between two marks fall into bin ``2 * k``, where k is the number of marks below
    them. These bins stay small however skewed the feature is.
    """

    marks: np.ndarray
    is_wide: bool

    @property
    def size(self) -> int:
        return 2 * len(self.marks) + 1 if self.is_wide else len(self.marks)

    def parts(self, values: np.ndarray) -> np.ndarray:
        return self.marks.searchsorted(values) + self.is_wide * self.marks.searchsorted(
            values, "right"
        )


class Block:
    """A block of ``cells`` and their ``vectors``. Cells that share the same bin for every feature are contiguous."""

    def __init__(self, record: dict, feature_bins: list[FeatureBins]):
        self.number = record["block"]
        self.vectors = Ranked.from_bytes(record["vectors"])
        self.cells = dict(zip(record["names"], ranked.from_bytes(record["columns"])))
        self._scales = feature_bins
        self._fold = self._amounts_in = None

    @classmethod
    def each(
        cls, batches: Iterator[pa.RecordBatch], feature_bins: list[FeatureBins]
    ) -> Iterator["Block"]:
        return (
            cls(batch.slice(row, 1).to_pylist()[0], feature_bins)
            for batch in batches
            for row in range(len(batch))
        )

    @cached_property
    def parts(self) -> np.ndarray:
        return _assign_bins(self.vectors, self._scales)

    @cached_property
    def opens(self) -> np.ndarray:
        """Boolean mask of the first cell in each run of cells with identical bins."""
        return segments.run_start_mask(*self.parts)

    def amounts(self, weighting_fn: WeightingFn, root: Root) -> np.ndarray:
        """Return the cells' statistics for one tree.

        Only the latest fold is cached: a block uses one weighting function and processes a model's trees consecutively.
        """
        if root.fold != self._fold:
            self._fold, self._amounts_in = root.fold, weighting_fn(
                self.cells, root.fold
            )
        return self._amounts_in(root)

    def reach(self, tree: Tree) -> np.ndarray:
        """Return each cell's integer leaf value. If both corners of a run reach the same leaf, all its cells do."""
        corners, run_lengths = self._runs
        is_leaf = tree.feature == LEAF
        leaf_id_tree = Tree(
            tree.feature, np.where(is_leaf, np.arange(len(is_leaf)), tree.number)
        )
        lower_leaves, upper_leaves = (
            corners.through(leaf_id_tree).astype(np.intp).reshape(2, -1)
        )
        if (lower_leaves == upper_leaves).all():
            return np.repeat(tree.number[lower_leaves].astype(np.intp), run_lengths)
        return self.vectors.through(tree).astype(np.intp)

    @cached_property
    def _runs(self) -> tuple[Ranked, np.ndarray]:
        """The runs' bounding-box corners (all minima, then all maxima) and the run lengths."""
        starts = np.flatnonzero(self.opens)
        corners = [
            ufunc.reduceat(self.vectors.columns, starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        ]
        return Ranked.of(np.hstack(corners).T), np.diff(starts, append=len(self.opens))


class BlockStore:
    """Stores cells as blocks. Features with more than about ``max_bins`` distinct values are binned by quantile."""

    def __init__(self, cells: DataFrame, features: int, max_bins: int):
        columns = [col("x")[feature] for feature in range(features)]
        count, *cardinalities = cells.agg(
            F.count("*"), *map(approx_count_distinct, columns)
        ).first()
        # Give every task the same number of blocks, since each pass waits for its slowest task.
        blocks = max(2, math.ceil(count / CELLS_PER_BLOCK))
        cores = cells.sparkSession.sparkContext.defaultParallelism
        self._tasks = blocks if blocks <= cores else 2 * cores
        self._cells, self._count, self._stored = (
            cells,
            self._tasks * math.ceil(blocks / self._tasks),
            {},
        )
        quantiles = (np.arange(1, self._count) / self._count).tolist()
        wide_mask = [n > max_bins for n in cardinalities]
        edge_exprs = [
            (
                percentile_approx(column, quantiles, 20 * self._count)
                if is_wide
                else collect_set(column)
            )
            for column, is_wide in zip(columns, wide_mask)
        ]
        self.scales = [
            FeatureBins(np.sort(edges), is_wide)
            for edges, is_wide in zip(cells.agg(*edge_exprs).first(), wide_mask)
        ]
        self._widest = int(np.argmax(cardinalities))

    def all(self) -> DataFrame:
        return self.along(self._widest)

    def along(self, feature: int) -> DataFrame:
        """Return blocks partitioned by ``feature``. If it is binned by quantile, block k holds all of bin ``2 * k``.

        Only the blocks of the highest-cardinality feature contain every cell.
        """
        if feature not in self._stored:
            self._stored[feature] = materialize(
                self._lay_out(feature, is_whole=feature == self._widest)
            )
        return self._stored[feature]

    def _lay_out(self, feature: int, is_whole: bool) -> DataFrame:
        feature_bins = self.scales
        num_blocks = self._count
        edges, is_wide = feature_bins[feature]

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                values = as_matrix(batch["x"])[:, feature]
                start, end = (
                    (edges.searchsorted(values, side) for side in ("left", "right"))
                    if is_wide
                    else (0, num_blocks)
                )
                block_ids = start + batch["block"].to_numpy() % np.maximum(
                    end - start, 1
                )
                assigned = batch.drop_columns("block").append_column(
                    "block", pa.array(block_ids, pa.int32())
                )
                yield assigned if is_whole else assigned.filter(start == end)

        def serialize_block(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
            columns = as_arrays(cells.drop_columns("block"))
            vectors = Ranked.of(columns.pop("x"))
            order = np.lexsort(
                [vectors.codes[feature], *_assign_bins(vectors, feature_bins)]
            )
            column_bytes = ranked.to_bytes(
                [column[order] for column in columns.values()]
            )
            payload = {
                "vectors": [vectors.take(order).to_bytes()],
                "names": [list(columns)],
                "columns": [column_bytes],
            }
            return pa.table({"block": pa.array(key), **payload})

        # A frequent value spans several quantiles, so salt with a hash to spread its cells over that many blocks.
        hashed_df = self._cells.withColumn("block", F.hash(*self._cells.columns))
        keyed_df = hashed_df.mapInArrow(assign_blocks, hashed_df.schema)
        groups = keyed_df.repartition(
            num_tasks_for_groups(keyed_df.sparkSession, num_blocks), "block"
        ).groupBy("block")
        return groups.applyInArrow(serialize_block, _BLOCK_SCHEMA).repartitionByRange(
            self._tasks, "block"
        )


def _assign_bins(vectors: Ranked, feature_bins: list[FeatureBins]) -> np.ndarray:
    dtype = np.min_scalar_type(max(bins.size for bins in feature_bins))
    bin_lookups = (
        bins.parts(values).astype(dtype)
        for bins, values in zip(feature_bins, vectors.values)
    )
    return np.array(list(map(np.take, bin_lookups, vectors.codes)))
