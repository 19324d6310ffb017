"""Compute histograms and split candidates for many trees over cells that are stored once, sorted by one feature.

Each node is described by a bounding box: a lower and an upper bound per feature. Trees in a forest often share boxes,
especially within a single block. Cells are filtered and sorted once per box, so its trees differ only in their
bootstrap counts. Weights and label totals are packed into the real and imaginary parts of a complex number, so one
operation sums both.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tabflow import segments
from tabflow.models.passes import as_arrays, coalesce_batches
from tabflow.models.trees import ranked
from tabflow.models.trees import rules as splitting
from tabflow.models.trees.ranked import Ranked
from tabflow.workspace import materialize

CELLS_PER_BLOCK = 60_000
BYTES_PER_BLOCK = 16 * 2**20
PARTS_PER_CORE = 2
# Approximate number of bootstrap counts generated per batch, sized to fit in the CPU cache.
DRAWS_PER_BATCH = 2**15
# Histograms are aggregated across tasks in chunks of this many nodes.
NODES_PER_CHUNK = 512

# Row indices of a split results array: each node's value and label ranges (NaN if it is empty) and its best split.
LOW, LEAST, HIGH, MOST, GAIN, THRESHOLD, LEFT_WEIGHT, LEFT_TOTAL = range(8)


class Bootstrap(Protocol):
    """Cell sampling strategy for a forest. Each cell's total divided by its weight must lie within ``label_range``."""

    label_range: np.ndarray

    def units(self, cells: Mapping[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and label total contributed by a single draw of each cell."""

    def draws(
        self, cells: Mapping[str, np.ndarray], folds: np.ndarray, trees: np.ndarray
    ) -> Callable:
        """Return a function that maps a slice of the trees to per-cell bootstrap counts, one row per tree."""


class Boxes(NamedTuple):
    """Node bounding boxes: each node's ``fold``, ``tree`` index and per-feature ``lowest`` and ``highest`` bounds."""

    fold: np.ndarray
    tree: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def take(self, nodes: np.ndarray) -> "Boxes":
        return Boxes(*(column[nodes] for column in self))


class SortedCells:
    """Cells range-partitioned by the ``swept`` feature into ``parts`` partitions, one per task, and read in blocks.

    ``values`` holds the distinct values of the other features. A histogram has one bin for each of those values,
    followed by one bin per partition.
    """

    def __init__(
        self,
        cells: DataFrame,
        count: int,
        swept: int,
        values: dict[int, np.ndarray],
        sampler: Bootstrap,
    ):
        self.swept = swept
        self.values = values
        self._sampler = sampler
        cores = cells.sparkSession.sparkContext.defaultParallelism
        self.parts = cores * min(
            math.ceil(count / CELLS_PER_BLOCK / cores), PARTS_PER_CORE
        )
        self.first_entries = segments.bounds_from_counts(
            np.array([*map(len, values.values()), self.parts])
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_batches in coalesce_batches(
                batches, CELLS_PER_BLOCK, BYTES_PER_BLOCK
            ):
                yield _Block.packed(
                    as_arrays(pa.Table.from_batches(block_batches)), swept
                )

        # Salt with a hash so that a skewed value can span several partitions.
        sort_key = col("x")[swept]
        sorted_df = cells.repartitionByRange(
            self.parts, sort_key, F.hash(*cells.columns)
        ).sortWithinPartitions(sort_key)
        self._blocks = materialize(
            sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
                pack_blocks, _Block.SCHEMA
            )
        )

    def histograms(self, boxes: Boxes) -> np.ndarray:
        """Compute each node's weight and label total per bin in one pass."""
        swept, values, sampler, (*offsets, num_bins) = (
            self.swept,
            self.values,
            self._sampler,
            self.first_entries,
        )

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(boxes.tree), num_bins), complex)
            for block in _Block.each(batches, swept):
                value_indices = [
                    vals.searchsorted(block.kinds.columns[feature])
                    for feature, vals in values.items()
                ]
                bins = (
                    np.column_stack(
                        [*value_indices, np.full(len(block.kinds), block.part)]
                    )
                    + offsets
                )
                for nodes, members in block.members(boxes):
                    members = members[
                        np.argsort(block.kind.take(members), kind="stable")
                    ]
                    for node_ids, group_ids, group_sums, _ in block.sums(
                        sampler, boxes, nodes, members, block.kind
                    ):
                        flat_indices = np.add.outer(
                            node_ids * num_bins, bins.take(group_ids, axis=0)
                        )
                        np.add.at(
                            sums.ravel(),
                            flat_indices.ravel(),
                            np.repeat(group_sums, len(offsets)),
                        )
            for start in range(0, len(sums), NODES_PER_CHUNK):
                yield pa.record_batch(
                    {
                        "first": [start],
                        "sums": [sums[start : start + NODES_PER_CHUNK].tobytes()],
                    }
                )

        def merge_histograms(
            partials: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in partials:
                total += sum(
                    np.frombuffer(chunk.as_buffer(), complex) for chunk in batch["sums"]
                )
            yield pa.record_batch(
                {"first": batch["first"][:1], "sums": [total.tobytes()]}
            )

        schema = "first long, sums binary"
        chunks = (
            self._blocks.mapInArrow(build_partial_histograms, schema)
            .groupBy("first")
            .applyInArrow(merge_histograms, schema)
            .toArrow()
        )
        return np.frombuffer(
            b"".join(chunks.sort_by("first")["sums"].to_pylist()), complex
        ).reshape(-1, num_bins)

    def sweep(
        self, boxes: Boxes, partition_sums: np.ndarray, min_gain: np.ndarray
    ) -> np.ndarray:
        """Compute each node's split results on the swept feature in one pass.

        Partitions where no split can reach the node's ``min_gain`` are pruned. ``partition_sums`` determines the
        prefix sums that each task starts from.
        """
        swept = self.swept
        sampler = self._sampler
        totals = partition_sums.sum(axis=1)
        prefix_sums = np.cumsum(partition_sums, axis=1) - partition_sums
        gain_bounds = _gain_upper_bounds(
            prefix_sums, partition_sums, totals[:, None], *sampler.label_range
        )
        is_candidate = (partition_sums.real > 0) & (
            np.maximum(gain_bounds, 0) * (1 + 1e-6) >= min_gain[:, None]
        )
        broadcast_state = self._blocks.sparkSession.sparkContext.broadcast(
            (boxes, prefix_sums, totals, is_candidate)
        )

        def sweep_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            boxes, prefix_sums, totals, is_candidate = broadcast_state.value
            results = _empty_split_results(len(totals))
            running_sums = np.zeros_like(totals)
            for block in _Block.each(batches, swept):
                block_results = _empty_split_results(len(totals))
                left_sums = prefix_sums[:, block.part] + running_sums
                values = block.vectors.values[swept]
                codes = block.vectors.codes[swept]
                weight, total = sampler.units(block.cells)
                labels = total / weight
                for nodes, members in block.members(boxes, is_candidate[:, block.part]):
                    for node_ids, value_codes, sums, draws in block.sums(
                        sampler, boxes, nodes, members, codes
                    ):
                        running_sums[node_ids] += sums.sum(axis=1)
                        block_results[:, node_ids] = best_cuts(
                            sums,
                            values.take(value_codes),
                            left_sums[node_ids],
                            totals[node_ids],
                        )
                        (
                            block_results[LEAST, node_ids],
                            block_results[MOST, node_ids],
                        ) = _find_distinct_label_pair(labels, members, draws)
                results = _merge_split_results(
                    results, block_results, left_sums, totals
                )
            if len(nodes := np.flatnonzero(running_sums)):
                payload = {
                    "nodes": [nodes.tobytes()],
                    "found": [results[:, nodes].tobytes()],
                }
                yield pa.record_batch({"part": [block.part], **payload})

        partials = self._blocks.mapInArrow(
            sweep_partition, "part long, nodes binary, found binary"
        ).toArrow()
        broadcast_state.destroy()
        results = _empty_split_results(len(totals))
        for row in partials.sort_by("part").to_pylist():
            nodes, partial = np.frombuffer(row["nodes"], np.intp), np.frombuffer(
                row["found"]
            ).reshape(len(results), -1)
            results[:, nodes] = _merge_split_results(
                results[:, nodes],
                partial,
                prefix_sums[nodes, row["part"]],
                totals[nodes],
            )
        return results


def best_cuts(
    sums: np.ndarray, values: np.ndarray, prefix_sums: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each node's split results, excluding the label range.

    ``sums`` holds the sums at each of the ascending ``values``, and ``prefix_sums`` the sums over all lower values.
    """
    left = np.cumsum(sums, axis=1)
    nodes = np.arange(len(sums))
    weight = left.real + prefix_sums.real[:, None]
    total = left.imag + prefix_sums.imag[:, None]
    left_empty = weight == prefix_sums.real[:, None]
    right_empty = weight == weight[:, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = splitting.unchecked_split_gains(
            weight, total, totals.real[:, None], totals.imag[:, None]
        )
    gains[left_empty | right_empty] = -1
    # An out-of-bag value repeats the previous gain, so the first maximum is always at a sampled value.
    best = gains.argmax(axis=1)
    results = _empty_split_results(len(sums))
    results[GAIN], results[LEFT_WEIGHT], results[LEFT_TOTAL] = (
        gains[nodes, best],
        weight[nodes, best],
        total[nodes, best],
    )
    results[THRESHOLD] = splitting.midpoints(
        values[best], values[(weight > results[LEFT_WEIGHT, :, None]).argmax(axis=1)]
    )
    results[LOW], results[HIGH] = (
        values[left_empty.argmin(axis=1)],
        values[right_empty.argmax(axis=1)],
    )
    results[:GAIN, left_empty[:, -1]] = np.nan
    return results


class _Block:
    """A block of ``cells`` sorted by the swept feature. Cells equal in all other features share a ``kind`` group ID."""

    SCHEMA = (
        "part int, vectors binary, kinds binary, names array<string>, columns binary"
    )

    def __init__(self, row: dict, swept: int):
        self.part, self._swept = row["part"], swept
        self.vectors = Ranked.from_bytes(row["vectors"])
        self.kinds = Ranked.from_bytes(row["kinds"])
        self.kind, *columns = ranked.from_bytes(row["columns"])
        self.cells, self._kind = dict(zip(row["names"], columns)), self.kind.astype(
            np.intp
        )

    @staticmethod
    def packed(columns: dict[str, np.ndarray], swept: int) -> pa.RecordBatch:
        partition_ids = columns.pop("part")
        vectors = Ranked.of(columns.pop("x"))
        other_codes = [
            codes * (feature != swept) for feature, codes in enumerate(vectors.codes)
        ]
        groups, group_ids = Ranked(vectors.values, other_codes).distinct()
        column_bytes = ranked.to_bytes(
            [group_ids.astype(np.min_scalar_type(len(groups))), *columns.values()]
        )
        encoded = {"vectors": [vectors.to_bytes()], "kinds": [groups.to_bytes()]}
        return pa.record_batch(
            {
                "part": partition_ids[:1],
                **encoded,
                "names": [list(columns)],
                "columns": [column_bytes],
            }
        )

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch], swept: int) -> Iterator["_Block"]:
        return (
            cls(batch.slice(row, 1).to_pylist()[0], swept)
            for batch in batches
            for row in range(len(batch))
        )

    def members(
        self, boxes: Boxes, node_mask: np.ndarray | bool = True
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group nodes whose boxes coincide within this block, and yield each non-empty group with its cell indices."""
        lower = np.array(
            [
                vals.searchsorted(bounds)
                for vals, bounds in zip(self.vectors.values, boxes.lowest.T)
            ]
        )
        upper = np.array(
            [
                vals.searchsorted(bounds, "right")
                for vals, bounds in zip(self.vectors.values, boxes.highest.T)
            ]
        )
        overlapping = np.flatnonzero((lower < upper).all(axis=0) & node_mask)
        order = overlapping[
            np.lexsort([*lower[:, overlapping], *upper[:, overlapping]])
        ]
        group_starts = np.flatnonzero(
            segments.run_start_mask(*lower[:, order], *upper[:, order])
        )
        offsets = segments.bounds_from_counts(
            np.bincount(self.vectors.codes[self._swept])
        )
        codes = np.int64(self.kinds.codes)
        for nodes in np.split(order, group_starts)[1:]:
            box_lower = lower[:, nodes[0]]
            box_upper = upper[:, nodes[0]]
            is_inside = (codes >= box_lower[:, None]) & (codes < box_upper[:, None])
            is_inside[self._swept] = True
            if (is_inside := is_inside.all(axis=0)).any():
                start = offsets[box_lower[self._swept]]
                end = offsets[box_upper[self._swept]]
                if len(
                    members := np.flatnonzero(
                        is_inside.take(self._kind[start:end], mode="wrap")
                    )
                ):
                    yield nodes, members + start

    def sums(
        self,
        sampler: Bootstrap,
        boxes: Boxes,
        nodes: np.ndarray,
        members: np.ndarray,
        codes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (nodes, distinct codes, sums per code, bootstrap counts).

        ``members`` must be sorted by ``codes``.
        """
        cells = {name: column.take(members) for name, column in self.cells.items()}
        codes = codes.take(members)
        starts, (weight, total) = np.flatnonzero(
            segments.run_start_mask(codes)
        ), sampler.units(cells)
        get_draws = sampler.draws(cells, boxes.fold[nodes], boxes.tree[nodes])
        codes = codes[starts].astype(np.intp)
        buffer = np.empty(
            (min(len(nodes), math.ceil(DRAWS_PER_BATCH / len(members))), len(members)),
            complex,
        )
        for offset in range(0, len(nodes), len(buffer)):
            node_slice = slice(offset, offset + len(buffer))
            draws = get_draws(node_slice)
            weighted_stats = buffer[: len(draws)]
            np.multiply(draws, weight, out=weighted_stats.real)
            np.multiply(draws, total, out=weighted_stats.imag)
            yield nodes[node_slice], codes, np.add.reduceat(
                weighted_stats, starts, axis=1
            ), draws


def _empty_split_results(nodes: int) -> np.ndarray:
    results = np.full((LEFT_TOTAL + 1, nodes), np.nan)
    results[GAIN] = -1
    return results


def _gain_upper_bounds(
    prefix_sums: np.ndarray,
    sums: np.ndarray,
    totals: np.ndarray,
    least: float,
    most: float,
) -> np.ndarray:
    """Return an upper bound on the gain of any split within each partition.

    Gain is convex in the left-side sums, so it peaks at a partition boundary or at the split that would separate the
    partition's labels if they all took the extreme values ``least`` and ``most``.
    """
    weight_at_max = np.clip(
        (sums.imag - least * sums.real) / (most - least or 1), 0, sums.real
    )
    corners = (
        prefix_sums + delta
        for delta in (
            0,
            weight_at_max * (1 + 1j * most),
            (sums.real - weight_at_max) * (1 + 1j * least),
            sums,
        )
    )
    return np.max(
        [
            splitting.split_gains(left.real, left.imag, totals.real, totals.imag)
            for left in corners
        ],
        axis=0,
    )


def _merge_split_results(
    left: np.ndarray, right: np.ndarray, left_sums: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Merge the split results of two adjacent ranges. ``left_sums`` holds the prefix sums at their shared boundary."""
    gains = splitting.split_gains(
        left_sums.real, left_sums.imag, totals.real, totals.imag
    )
    gains[~(left[HIGH] < right[LOW])] = -1
    best = left[GAIN:]
    for split in (
        [
            gains,
            splitting.midpoints(left[HIGH], right[LOW]),
            left_sums.real,
            left_sums.imag,
        ],
        right[GAIN:],
    ):
        best = np.where(split[0] > best[0], split, best)
    return np.vstack(
        [
            np.fmin(left[:HIGH], right[:HIGH]),
            np.fmax(left[HIGH:GAIN], right[HIGH:GAIN]),
            best,
        ]
    )


def _find_distinct_label_pair(
    labels: np.ndarray, members: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower and a higher sampled label per tree, equal only if all its sampled labels are equal.

    A small subset of cells is usually enough, so it is checked before falling back to a full scan.
    """
    for step in (math.ceil(len(members) / 32), 1):
        sampled_labels = np.where(
            draws[:, ::step] > 0, labels.take(members[::step]), np.nan
        )
        min_label = np.fmin.reduce(sampled_labels, axis=1)
        max_label = np.fmax.reduce(sampled_labels, axis=1)
        if step == 1 or (min_label < max_label).all():
            break
    return min_label, max_label
