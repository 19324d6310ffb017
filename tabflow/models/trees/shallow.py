"""Train many shallow trees together, level by level, on bootstrap samples of the same cells.

Each level takes two passes. The first builds a histogram for the lower-weight child of each split and derives its
sibling's by subtraction, which covers all low-cardinality features. The second scans the one feature that may have
high cardinality.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, compress, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, collect_set

from tabflow import segments
from tabflow.models.trees import rules as splitting
from tabflow.models.trees import sweeps
from tabflow.models.trees.branches import Branch, NodeStore
from tabflow.models.trees.rules import Root, SplitRules
from tabflow.models.trees.sweeps import (
    GAIN,
    HIGH,
    LEAST,
    LOW,
    MOST,
    Bootstrap,
    Boxes,
    SortedCells,
)

# With fewer cells or trees, the passes are not worth their cost. Deeper trees share too few nodes.
MIN_CELLS, MIN_TREES, MAX_DEPTH = 100_000, 8, 6
# Approximate limits on the cardinality of a histogram feature and on the histogram entries per level.
MAX_VALUES, ENTRIES_PER_LEVEL = 1024, 6_000_000


def prepare_sorted_cells(
    cells_df: DataFrame,
    cell_count: int,
    trees: int,
    sampler: Bootstrap,
    rules: SplitRules,
) -> SortedCells | None:
    """Prepare the cells for ``grow_shallow``, or return None if the data or tree settings are unsuitable."""
    if cell_count < MIN_CELLS or trees < MIN_TREES:
        return None
    if rules.max_depth > MAX_DEPTH or rules.random_thresholds or rules.min_split > 2:
        return None
    columns = {feature: col("x")[feature] for feature in range(rules.features)}
    cardinalities = cells_df.agg(*map(approx_count_distinct, columns.values())).first()
    if sum(cardinality > MAX_VALUES for cardinality in cardinalities) > 1:
        return None
    del columns[sort_feature := int(np.argmax(cardinalities))]
    values = (
        cells_df.agg(*map(collect_set, columns.values())).first() if columns else ()
    )
    return SortedCells(
        cells_df,
        cell_count,
        sort_feature,
        dict(zip(columns, map(np.unique, values))),
        sampler,
    )


def grow_shallow(
    cells: SortedCells, roots: Sequence[Root], rules: SplitRules
) -> Iterator[tuple[Root, Branch]]:
    """Yield each root with its fully grown tree, skipping trees whose sample is empty."""
    num_batches = math.ceil(
        len(roots)
        * 2.0 ** (rules.max_depth - 1)
        * cells.first_entries[-1]
        / ENTRIES_PER_LEVEL
    )
    for batch in batched(roots, math.ceil(len(roots) / num_batches)):
        yield from _grow_batch(cells, batch, rules)


def _grow_batch(
    cells: SortedCells, roots: Sequence[Root], rules: SplitRules
) -> Iterator[tuple[Root, Branch]]:
    unbounded = np.full((len(roots), rules.features), np.inf)
    boxes = Boxes(*np.array([root[:2] for root in roots]).T, -unbounded, unbounded)
    histograms = cells.histograms(boxes)
    sums = histograms[:, -cells.parts :].sum(axis=1)
    is_nonempty = sums.real > 0
    if not (roots := list(compress(roots, is_nonempty))):
        return
    boxes = boxes.take(is_nonempty)
    histograms = histograms[is_nonempty]
    sums = sums[is_nonempty]
    keys = np.array([root.key for root in roots], np.uint64)
    node_store = NodeStore(2 * len(roots) << MAX_DEPTH, rules)
    for depth in count():
        # Row counts are not tracked: an impure node always has the two rows required to split.
        node_ids = node_store.add(
            np.array([sums.real, sums.imag, sums.real, np.full(len(sums), np.inf)])
        )
        if depth >= rules.max_depth:
            break
        if depth:
            histograms = _of_children(cells, histograms, boxes, sums)
        split_stats = _findings(cells, boxes, histograms, sums, rules)
        is_impure = (
            (split_stats[LEAST] < split_stats[MOST]) | (split_stats[GAIN] > 0)
        ).any(axis=1)
        nodes, features, _ = rules.draw(
            keys, (split_stats[LOW] < split_stats[HIGH]) & is_impure[:, None]
        )
        if not len(nodes):
            break
        best = splitting.segmented_argmax(split_stats[GAIN, nodes, features], nodes)
        nodes, features = nodes[best], features[best]
        gains, thresholds, left_weight, left_total = split_stats[GAIN:, nodes, features]
        node_store.split(node_ids[nodes], features, thresholds, gains)
        left_sums = left_weight + 1j * left_total
        sums = np.concatenate([left_sums, sums[nodes] - left_sums])
        histograms = histograms[nodes]
        boxes = _split_boxes(boxes, nodes, features, thresholds)
        keys = splitting.derive_child_keys(keys[nodes]).reshape(-1, 2).T.ravel()
    yield from zip(roots, node_store.branches(len(roots), 0))


def _findings(
    cells: SortedCells,
    boxes: Boxes,
    histograms: np.ndarray,
    sums: np.ndarray,
    rules: SplitRules,
) -> np.ndarray:
    """Compute the best-split statistics for each node and feature."""
    *feature_hists, partition_hists = np.split(
        histograms, cells.first_entries[1:-1], axis=1
    )
    zeros = np.zeros_like(sums)
    chunks = list(segments.portions(np.ones(len(sums), int), sweeps.NODES_PER_CHUNK))
    split_stats = [
        np.hstack(
            [
                sweeps.best_cuts(hist[chunk], values, zeros[chunk], sums[chunk])
                for chunk in chunks
            ]
        )
        for hist, values in zip(feature_hists, cells.values.values())
    ]
    # A split's gain can only prune other splits if it is guaranteed to be a candidate.
    gain_bounds = [
        stats[GAIN] for stats in split_stats if rules.candidates >= rules.features
    ]
    split_stats.insert(
        cells.swept,
        cells.sweep(boxes, partition_hists, np.max([zeros.real, *gain_bounds], axis=0)),
    )
    return np.stack(split_stats, axis=-1)


def _split_boxes(
    boxes: Boxes, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> Boxes:
    """Return the bounding boxes of all left children, followed by those of all right children."""
    children = boxes.take(np.tile(nodes, 2))
    left_idx = np.arange(len(nodes))
    children.highest[left_idx, features] = thresholds
    children.lowest[left_idx + len(nodes), features] = np.nextafter(thresholds, np.inf)
    return children


def _of_children(
    cells: SortedCells, parent_hists: np.ndarray, children: Boxes, sums: np.ndarray
) -> np.ndarray:
    """Return the histograms of all left children, followed by those of all right children."""
    num_parents = len(parent_hists)
    smaller_idx = np.arange(num_parents) + num_parents * sums.real.reshape(
        2, -1
    ).argmin(axis=0)
    histograms = np.tile(parent_hists, (2, 1))
    smaller_hists = cells.histograms(children.take(smaller_idx))
    histograms[smaller_idx] = smaller_hists
    histograms[(smaller_idx + num_parents) % (2 * num_parents)] -= smaller_hists
    return histograms
