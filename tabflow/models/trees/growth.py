"""Distributed tree training, and the table that stores the trained trees.

Each row of that table is a trunk (the top levels of a tree) or a branch (a subtree below it). Branches belong to
*bundles*, the groups that cells (aggregated training rows) are shuffled to, and trunk leaves store bundle IDs. Below a
trunk with splits, each branch has its own bundle. If all cells fit in one task, many trees share a bundle and a
single-leaf trunk, so a cell is shuffled once per bundle instead of once per tree. Task memory depends mostly on the
number of distinct feature vectors, since a tree merges cells that differ only in label or fold.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit

from tabflow import segments
from tabflow.models import parcels
from tabflow.models.passes import as_arrays, by_number, replicate_to_groups
from tabflow.models.trees.branches import Branch, grow_branches
from tabflow.models.trees.points import InMemoryCells
from tabflow.models.trees.ranked import Ranked
from tabflow.models.trees.rules import LEAF, WEIGHT, Root, SplitRules, Tree, WeightingFn
from tabflow.models.trees.trunk import (
    Node,
    build_routing_tree,
    grow_trunks,
    prepare_blocks,
)
from tabflow.operators.relational import union_all
from tabflow.workspace import create_local_dataframe, materialize

# Branches below trunks are grown in batches of trees. A batch shuffles each cell once per tree, so it is sized to stay
# within this many shuffled cells per core, subject to a minimum number of trees that amortizes the scan.
PLACED_CELLS_PER_CORE = 10_000_000
MIN_TREES_PER_BATCH = 8
# Up to this depth, growing many trees entirely as trunks is cheaper than shuffling the cells for each tree.
ALL_TRUNK_DEPTH = 6
# This many cells sharing a feature vector use about as much memory as one cell with a unique vector.
CELLS_PER_VECTOR = 4
# Limits on cells * trees: per bundle, to bound its runtime, and per batch of trees that a task grows together.
CELLS_PER_BUNDLE = 100_000_000
MAX_CELLS_PER_BATCH = 100_000

PART_SCHEMA = "variant int, fold int, tree int, bundle long, nodes binary, depth int, gains array<double>"
_PART_TYPES = [
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.int64(),
    pa.binary(),
    pa.int32(),
    pa.list_(pa.float64()),
]


class Part(NamedTuple):
    """A serialized branch or trunk of a model ``variant``. Trunks have no ``bundle``. ``gains`` are per feature."""

    variant: int
    fold: int
    tree: int
    bundle: int | None
    nodes: bytes
    depth: int
    gains: Sequence[float]

    @classmethod
    def of_branch(
        cls, variant: int, root: Root, bundle: int, branch: Branch, features: int
    ) -> "Part":
        nodes = branch.tree().to_bytes()
        return cls(
            variant,
            root.fold,
            root.tree,
            bundle,
            nodes,
            branch.depth[-1],
            branch.gains(features),
        )

    @classmethod
    def of_leaf(
        cls, variant: int, root: Root, bundle: int | None, value: float
    ) -> "Part":
        nodes = Tree(np.array([LEAF]), np.array([value])).to_bytes()
        return cls(variant, root.fold, root.tree, bundle, nodes, root.depth, [])


def parts_to_arrow(parts: Sequence[Part]) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(parts, pa.struct(zip(Part._fields, _PART_TYPES)))
    )


def store_grown_trees(
    spark: SparkSession, trees: Iterable[tuple[Root, Branch]], features: int
) -> DataFrame:
    """Materialize small, already trained trees as a parts table. All trees of a model share one bundle."""
    trunks, branches = {}, []
    for root, branch in trees:
        trunks.setdefault(root.fold, Part.of_leaf(0, root, None, 0))
        branches.append(Part.of_branch(0, root, 0, branch, features))
    return materialize(
        create_local_dataframe(
            spark, [*trunks.values(), *branches], PART_SCHEMA
        ).coalesce(1)
    )


class TreeGrower(NamedTuple):
    """Trains trees on cells with a feature vector column ``x``, with at most ``task_rows`` vectors per task.

    A larger minimum split size only stops the same trees earlier, so each value in ``min_splits`` yields a model
    variant without retraining. No value may be large enough to prune the trunk.
    """

    weigh: WeightingFn
    rules: SplitRules
    task_rows: int
    min_splits: Sequence[int] = (0,)

    def grow(
        self, cells_df: DataFrame, cell_count: int, roots: Sequence[Root]
    ) -> DataFrame:
        """Train the trees and return their materialized parts table."""
        num_cores = cells_df.sparkSession.sparkContext.defaultParallelism
        if self._fit_a_task(cells_df, cell_count):
            num_waves = max(
                2, math.ceil(len(roots) * cell_count / (CELLS_PER_BUNDLE * num_cores))
            )
            batch_size = math.ceil(len(roots) / (num_waves * num_cores))
            by_fold = groupby(roots, attrgetter("fold"))
            return self._grow_whole(
                cells_df,
                [batch for _, group in by_fold for batch in batched(group, batch_size)],
            )
        trunk_only = (
            self.rules.max_depth <= ALL_TRUNK_DEPTH
            and len(roots) >= MIN_TREES_PER_BATCH
        )
        trunks = self._trunks(
            cells_df,
            roots,
            0 if trunk_only and len(self.min_splits) == 1 else self.task_rows,
        )
        batch_size = max(
            PLACED_CELLS_PER_CORE * num_cores // cell_count, MIN_TREES_PER_BATCH
        )
        bundle_ids = count()
        return union_all(
            [
                self._grow_below(cells_df, batch, bundle_ids)
                for batch in list(batched(trunks, batch_size)) or [()]
            ]
        )

    def grow_divided(
        self, cells_df: DataFrame, roots: Sequence[Root], bundle_ids: Iterator[int]
    ) -> DataFrame:
        """Train one batch of trees with trunks and return its materialized parts, taking IDs from ``bundle_ids``."""
        return self._grow_below(
            cells_df, self._trunks(cells_df, roots, self.task_rows), bundle_ids
        )

    def _fit_a_task(self, cells_df: DataFrame, cell_count: int) -> bool:
        if cell_count > CELLS_PER_VECTOR * self.task_rows:
            return False
        return (
            cell_count <= self.task_rows
            or cells_df.select("x").distinct().count() <= self.task_rows
        )

    def _trunks(
        self, cells_df: DataFrame, roots: Sequence[Root], max_branch_cells: int
    ) -> list[list[Node]]:
        return grow_trunks(
            prepare_blocks(cells_df, self.rules),
            roots,
            self.weigh,
            self.rules,
            max_branch_cells,
        )

    def _grow_below(
        self,
        cells_df: DataFrame,
        trunks: Sequence[list[Node]],
        bundle_ids: Iterator[int],
    ) -> DataFrame:
        leaves = {
            node: next(bundle_ids)
            for trunk in trunks
            for node in trunk
            if node.feature == LEAF
        }
        pending = {
            node: bundle_id for node, bundle_id in leaves.items() if node.value is None
        }
        known = [self._trunk_part(trunk, leaves) for trunk in trunks]
        known += [
            Part.of_leaf(0, node.root, leaves[node], node.value)
            for node in leaves.keys() - pending.keys()
        ]
        if not pending:
            return materialize(self._in_all_variants(cells_df.sparkSession, known))
        routed_df = self._placed(
            cells_df,
            [(trunk[0].root, build_routing_tree(trunk, pending)) for trunk in trunks],
        )
        bundles = {bundle_id: [node.root] for node, bundle_id in pending.items()}
        return self._finish(
            by_number(routed_df, "bundle", len(bundles)), bundles, known
        )

    def _placed(
        self, cells_df: DataFrame, routes: Sequence[tuple[Root, Tree]]
    ) -> DataFrame:
        """Assign each cell a ``bundle`` per tree. Multiple trees replicate cells, so those are packed into blobs."""
        weighting_fn = self.weigh

        def assign_bundles(columns: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
            vectors = Ranked.of(columns["x"])
            for fold, fold_routes in groupby(routes, lambda route: route[0].fold):
                stats_fn = weighting_fn(columns, fold)
                for root, tree in fold_routes:
                    yield np.where(
                        stats_fn(root)[WEIGHT] > 0, vectors.through(tree), -1
                    ).astype(np.int32)

        def emit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                (bundle_ids,) = assign_bundles(as_arrays(batch))
                yield batch.append_column("bundle", pa.array(bundle_ids)).filter(
                    bundle_ids >= 0
                )

        def emit_packed_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in parcels.iter_column_chunks(batches):
                # Sort similar cells together to improve compression.
                order = np.argsort(Ranked.of(columns["x"]).distinct()[1])
                columns = {name: column[order] for name, column in columns.items()}
                records = parcels.as_records(columns)
                for bundle_ids in assign_bundles(columns):
                    order = np.argsort(bundle_ids, kind="stable")[
                        np.count_nonzero(bundle_ids < 0) :
                    ]
                    if len(
                        starts := np.flatnonzero(
                            segments.run_start_mask(bundle_ids[order])
                        )
                    ):
                        packed = list(
                            map(parcels.pack, np.split(records.take(order), starts[1:]))
                        )
                        yield pa.record_batch(
                            {"bundle": bundle_ids[order[starts]], "parcel": packed}
                        )

        if len(routes) == 1:
            return cells_df.mapInArrow(
                emit_rows, cells_df.withColumn("bundle", lit(0)).schema
            )
        return cells_df.mapInArrow(emit_packed_rows, "bundle int, parcel binary")

    def _grow_whole(
        self, cells_df: DataFrame, bundles: Sequence[Sequence[Root]]
    ) -> DataFrame:
        trunks = [
            Part.of_leaf(0, roots[0], None, bundle_id)
            for bundle_id, roots in enumerate(bundles)
        ]
        return self._finish(
            replicate_to_groups(parcels.pack_table(cells_df), len(bundles)),
            dict(enumerate(bundles)),
            trunks,
        )

    def _trunk_part(self, trunk: list[Node], bundle_by_leaf: dict[Node, int]) -> Part:
        gains = np.zeros(self.rules.features)
        np.add.at(
            gains, [node.feature for node in trunk], [node.gain for node in trunk]
        )
        return Part(
            0,
            *trunk[0].root[:2],
            None,
            build_routing_tree(trunk, bundle_by_leaf).to_bytes(),
            0,
            gains,
        )

    def _finish(
        self,
        grouped_cells: GroupedData,
        bundles: dict[int, Sequence[Root]],
        known: list[Part],
    ) -> DataFrame:
        """Grow each bundle's branches from its group of cells and materialize their union with the ``known`` parts."""

        def grow_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bundle_id = key[0].as_py()
            local_cells = InMemoryCells(
                *_unpack_cells(batches), self.weigh, bundles[bundle_id][0].fold
            )
            for parts in self._grow_bundle(bundle_id, bundles[bundle_id], local_cells):
                yield from parts_to_arrow(parts).to_batches()

        branches_df = grouped_cells.applyInArrow(grow_group, PART_SCHEMA)
        return materialize(
            branches_df.unionByName(
                self._in_all_variants(branches_df.sparkSession, known)
            )
        )

    def _in_all_variants(self, spark: SparkSession, known: list[Part]) -> DataFrame:
        parts = [
            part._replace(variant=variant)
            for variant in range(len(self.min_splits))
            for part in known
        ]
        return create_local_dataframe(spark, parts, PART_SCHEMA).coalesce(1)

    def _grow_bundle(
        self, bundle: int, roots: Sequence[Root], local_cells: InMemoryCells
    ) -> Iterator[list[Part]]:
        """Yield parts as they are completed, so that the output size does not limit the bundle size."""
        samples = ((root, local_cells.points(root)) for root in roots)
        # Sampling very few rows can give an empty sample, in which case the tree is skipped.
        nonempty_samples = (pair for pair in samples if len(pair[1].label))
        for batch in batched(
            nonempty_samples, math.ceil(MAX_CELLS_PER_BATCH / len(local_cells.vectors))
        ):
            batch_roots, points = zip(*batch)
            yield [
                Part.of_branch(
                    variant, root, bundle, branch.pruned(min_split), self.rules.features
                )
                for root, branch in zip(
                    batch_roots,
                    grow_branches(local_cells.vectors, batch_roots, points, self.rules),
                )
                for variant, min_split in enumerate(self.min_splits)
            ]


def _unpack_cells(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Ranked, dict[str, np.ndarray]]:
    """Return the rank-encoded feature vectors and remaining columns from packed blobs or plain rows."""
    table = pa.Table.from_batches(batches)
    if "parcel" in table.column_names:
        columns = parcels.unpack(blob.as_py() for blob in table["parcel"])
        return Ranked.of_columns(columns.pop("x")), columns
    columns = as_arrays(table)
    return Ranked.of(columns.pop("x")), columns
