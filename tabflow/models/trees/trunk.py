"""Split nodes that have too many cells for a single task, level by level across all trees.

Cells stay in their blocks. Each pass sends the current trunks (the top levels of the trees) to the tasks, which route
their cells through them and return per-node sums. Finding the exact best threshold takes two passes. The first builds
a histogram, which gives the splits at each feature's bin boundaries and an upper bound on the gain within each bin.
The second searches the bins that could still contain the best split. Each is scanned by the one task that holds it,
starting from the prefix sums of the lower bins.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tabflow import segments
from tabflow.models.trees import rules as splitting
from tabflow.models.trees.blocks import Block, BlockStore, FeatureBins
from tabflow.models.trees.rules import (
    LEAF,
    ROWS,
    TOTAL,
    WEIGHT,
    Root,
    SplitRules,
    Tree,
    WeightingFn,
)

# Approximate limit on histogram entries per pass, and the limit on feature values that each get their own entry.
ENTRIES_PER_PASS = 2**20
MAX_PARTS = 1024

# Each entry holds two sums, a minimum and a maximum. A node's first entries hold its summary statistics.
_REDUCER_IDENTITIES = (0.0, 0.0, np.inf, -np.inf)
_REDUCERS = (np.add, np.add, np.minimum, np.maximum)
_NUM_SUMMARIES = 3

# Takes a block, each cell's node index (-1 for none) and the weighted cell statistics.
# Yields entry indices followed by their statistics in reducer order; trailing statistics may be omitted.
_BlockStatsFn = Callable[
    [Block, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, ...]]
]


@dataclass(eq=False)
class Node:
    """A trunk node. An unsplit node is either a leaf with a ``value`` or the root of a branch."""

    root: Root
    feature: int = LEAF
    threshold: float = 0.0
    gain: float = 0.0
    value: float | None = None


def build_routing_tree(trunk: Sequence[Node], node_ids: dict[Node, int]) -> Tree:
    """Build a tree that maps each vector to the ID of the unsplit node it reaches, or -1 if that node has no ID."""
    entries = [
        node_ids.get(node, -1) if node.feature == LEAF else node.threshold
        for node in trunk
    ]
    return Tree(np.array([node.feature for node in trunk]), np.array(entries, float))


def prepare_blocks(cells: DataFrame, rules: SplitRules) -> BlockStore:
    """Build the block store for ``grow_trunks``. It can be shared by any number of trees."""
    return BlockStore(cells, rules.features, MAX_PARTS)


def grow_trunks(
    blocks: BlockStore,
    roots: Sequence[Root],
    weight_fn: WeightingFn,
    rules: SplitRules,
    task_rows: int,
) -> list[list[Node]]:
    """Return each non-empty tree's trunk nodes in level order. No branch has more than ``task_rows`` cells."""
    trunks = {root[:2]: [Node(root)] for root in roots}
    nodes = [trunk[0] for trunk in trunks.values()]
    while nodes:
        # At the maximum depth, only the node-level sums are needed.
        feature_bins = blocks.scales if nodes[0].root.depth < rules.max_depth else []
        batch_size = max(1, ENTRIES_PER_PASS // _feature_offsets(feature_bins)[-1])
        parents, nodes, chosen_splits = nodes, [], []
        for start in range(0, len(parents), batch_size):
            batch = parents[start : start + batch_size]
            non_empty, splits = _choose_splits(
                _Level(blocks, weight_fn, trunks, batch),
                batch,
                feature_bins,
                rules,
                task_rows,
            )
            for empty_id in set(range(len(batch))) - set(non_empty):
                del trunks[batch[empty_id].root[:2]]
            chosen_splits += [
                (batch[row.node], row.feature, row.threshold, row.gain)
                for row in splits.itertuples()
            ]
        for node, *split in chosen_splits:
            node.feature, node.threshold, node.gain = split
            for key in splitting.derive_child_keys(
                np.array([node.root.key], np.uint64)
            ).tolist():
                nodes.append(
                    Node(node.root._replace(key=key, depth=node.root.depth + 1))
                )
                trunks[node.root[:2]].append(nodes[-1])
    return list(trunks.values())


class _Level:
    """Runs distributed passes over the cells of a batch of frontier ``nodes``, identified by their list index."""

    def __init__(
        self,
        blocks: BlockStore,
        weight_fn: WeightingFn,
        trunks: dict[tuple, list[Node]],
        nodes: list[Node],
    ):
        node_ids = {node: index for index, node in enumerate(nodes)}
        tree_ids = {
            tree: index
            for index, tree in enumerate(dict.fromkeys(node.root[:2] for node in nodes))
        }
        self.blocks, self._weigh = blocks, weight_fn
        self._routes = [
            (trunks[tree][0].root, build_routing_tree(trunks[tree], node_ids))
            for tree in tree_ids
        ]
        self._route_of_node = np.array([tree_ids[node.root[:2]] for node in nodes])

    def gather(
        self, stats_fn: _BlockStatsFn, num_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate ``stats_fn`` over all blocks. Return the sorted non-empty entry indices and their statistics."""
        weight_fn = self._weigh
        routes = self._routes
        feature_bins = self.blocks.scales

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats = np.repeat(_REDUCER_IDENTITIES, num_entries).reshape(-1, num_entries)
            for block in Block.each(batches, feature_bins):
                for root, tree in routes:
                    if (nodes := block.reach(tree)).max() >= 0:
                        for indices, *block_stats in stats_fn(
                            block, nodes, block.amounts(weight_fn, root)
                        ):
                            for reducer, acc, values in zip(
                                _REDUCERS, stats, block_stats
                            ):
                                reducer.at(acc, indices, values)
            entries = np.flatnonzero(stats[:2].any(axis=0))
            yield pa.record_batch(
                [entries, *stats.take(entries, axis=1)],
                ["entry", "one", "other", "low", "high"],
            )

        partials = self.blocks.all().mapInArrow(
            aggregate_partition,
            "entry long, one double, other double, low double, high double",
        )
        totals = partials.groupBy("entry").agg(
            F.sum("one"), F.sum("other"), F.min("low"), F.max("high")
        )
        entries, *stats = (
            column.to_numpy() for column in totals.toArrow().sort_by("entry").columns
        )
        return entries, np.array(stats)

    def search(self, feature: int, bins: pd.DataFrame) -> pd.DataFrame:
        """Find each candidate's best split within its ``bins`` of one high-cardinality feature."""
        weight_fn = self._weigh
        routes = self._routes
        feature_bins = self.blocks.scales
        num_nodes = len(self._route_of_node)
        search_bins = bins[
            [
                "part",
                "node",
                "candidate",
                "weight",
                "total",
                "weight_below",
                "total_below",
            ]
        ]
        search_bins = (
            search_bins.assign(route=self._route_of_node[bins.node])
            .to_records(index=False)
            .view(np.ndarray)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.each(batches, feature_bins):
                block_bins = search_bins[search_bins["part"] == 2 * block.number]
                results = []
                values = block.vectors.values[feature]
                codes = block.vectors.codes[feature]
                is_in_bin = feature_bins[feature].parts(values) == 2 * block.number
                for tree_bins in np.split(
                    block_bins,
                    np.flatnonzero(segments.run_start_mask(block_bins["route"])),
                )[1:]:
                    root, tree = routes[tree_bins["route"][0]]
                    node_offsets = np.full(num_nodes + 1, len(tree_bins) * len(values))
                    node_offsets[tree_bins["node"]] = np.arange(len(tree_bins)) * len(
                        values
                    )
                    slots = node_offsets.take(block.reach(tree)) + codes
                    results.append(
                        _find_splits_within_bins(
                            tree_bins,
                            values,
                            is_in_bin,
                            slots,
                            block.amounts(weight_fn, root),
                        )
                    )
                if results:
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*results))),
                        ["candidate", "threshold", "gain"],
                    )

        splits = self.blocks.along(feature).mapInArrow(
            search_partition, "candidate long, threshold double, gain double"
        )
        threshold = max_by("threshold", struct("gain", -col("threshold"))).alias(
            "threshold"
        )
        return (
            splits.groupBy("candidate")
            .agg(threshold, F.max("gain").alias("gain"))
            .toArrow()
            .to_pandas()
        )


def _feature_offsets(feature_bins: list[FeatureBins]) -> np.ndarray:
    """Return each feature's offset within a node's histogram entries, followed by the total entry count."""
    return _NUM_SUMMARIES + segments.bounds_from_counts(
        np.array([binning.size for binning in feature_bins], int)
    )


def _choose_splits(
    level: _Level,
    nodes: list[Node],
    feature_bins: list[FeatureBins],
    rules: SplitRules,
    task_rows: int,
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return the non-empty node indices and the chosen splits. Also set ``value`` on nodes too large for one task."""
    non_empty, sums, (min_label, max_label), bins = _build_histogram(
        level, len(nodes), feature_bins
    )
    is_large = sums[-1] > task_rows
    for node_id, value in zip(
        non_empty[is_large], rules.leaf_values(sums)[is_large].tolist()
    ):
        nodes[node_id].value = value
    if not feature_bins or not is_large.any():
        return non_empty, pd.DataFrame()

    starts = np.flatnonzero(
        segments.run_start_mask(bins.node.to_numpy(), bins.feature.to_numpy())
    )
    lows = np.minimum.reduceat(bins.low.to_numpy(), starts).reshape(-1, rules.features)
    highs = np.maximum.reduceat(bins.high.to_numpy(), starts).reshape(
        -1, rules.features
    )
    can_split = is_large & rules.may_split(
        nodes[0].root.depth, sums[ROWS], min_label < max_label
    )
    keys = np.array([nodes[node_id].root.key for node_id in non_empty], np.uint64)
    node_indices, features, random_values = rules.draw(
        keys, (lows < highs) & can_split[:, None]
    )
    if not len(node_indices):
        return non_empty, pd.DataFrame()
    node_stats = {
        "node": non_empty,
        "weight": sums[WEIGHT],
        "total": sums[TOTAL],
        "least": min_label,
        "most": max_label,
    }
    candidates = pd.DataFrame(
        {name: column[node_indices] for name, column in node_stats.items()}
    )
    candidates = candidates.assign(feature=features, candidate=candidates.index)
    if rules.random_thresholds:
        thresholds = splitting.random_thresholds(
            random_values, lows[node_indices, features], highs[node_indices, features]
        )
        return non_empty, _best_split_per_node(
            _with_gains(level, candidates.assign(threshold=thresholds), len(nodes))
        )
    return non_empty, _find_best_splits(level, candidates, bins)


def _build_histogram(
    level: _Level, count: int, feature_bins: list[FeatureBins]
) -> tuple:
    """Compute the non-empty nodes, their sums and cell counts, label ranges and non-empty bins in one pass."""
    *offsets, entries_per_node = _feature_offsets(feature_bins)

    def compute_block_stats(
        block: Block, nodes: np.ndarray, cell_stats: np.ndarray
    ) -> Iterator[tuple]:
        starts = np.flatnonzero(block.opens | segments.run_start_mask(nodes))
        sums = np.add.reduceat(cell_stats, starts, axis=1)
        runs = np.flatnonzero((sums[WEIGHT] > 0) & (nodes[starts] >= 0))
        sums = sums[:, runs]
        entries = nodes[starts[runs]] * entries_per_node
        first_cells = starts[runs]
        # Cells outside the tree's sample get a NaN label, which fmin and fmax ignore.
        with np.errstate(invalid="ignore"):
            labels = cell_stats[TOTAL] / cell_stats[WEIGHT]

        def min_max(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                np.fmin.reduceat(values, starts)[runs],
                np.fmax.reduceat(values, starts)[runs],
            )

        yield entries, *sums[:2], *min_max(labels)
        yield entries + 1, *sums[2:]
        yield entries + 2, np.add.reduceat(cell_stats[WEIGHT] > 0, starts, dtype=float)[
            runs
        ]
        for offset, binning, bin_ids, column in zip(
            offsets, feature_bins, block.parts, block.vectors.columns
        ):
            yield entries + offset + bin_ids[first_cells], *sums[:2], *(
                min_max(column + 0 * labels) if binning.is_wide else ()
            )

    entries, stats = level.gather(compute_block_stats, count * entries_per_node)
    node, entry = np.divmod(entries, entries_per_node)
    label_stats, extra_sums, cell_counts = (
        stats[:, entry == summary] for summary in range(_NUM_SUMMARIES)
    )
    is_bin = entry >= _NUM_SUMMARIES
    feature = segments.find_segment_ids(np.array(offsets), entry[is_bin])
    bin_id, (weight, total, low, high) = (
        entry[is_bin] - np.take(offsets, feature),
        stats[:, is_bin],
    )
    for index, binning in enumerate(feature_bins):
        if not binning.is_wide:
            low[feature == index] = high[feature == index] = binning.marks[
                bin_id[feature == index]
            ]
    bins = {
        "node": node[is_bin],
        "feature": feature,
        "part": bin_id,
        "low": low,
        "high": high,
    }
    bins = pd.DataFrame(bins | {"own_weight": weight, "own_total": total})
    return (
        node[entry == 0],
        np.array([*label_stats[:2], *extra_sums[:2], cell_counts[0]]),
        label_stats[2:],
        bins,
    )


def _with_gains(level: _Level, splits: pd.DataFrame, count: int) -> pd.DataFrame:
    """Add a ``gain`` column to splits with known thresholds, in one pass."""
    thresholds = np.full((len(level.blocks.scales), count), np.inf)
    thresholds[splits.feature, splits.node] = splits.threshold
    features = np.unique(splits.feature)

    def compute_child_stats(
        block: Block, nodes: np.ndarray, cell_stats: np.ndarray
    ) -> Iterator[tuple]:
        cells = np.flatnonzero(nodes >= 0)
        nodes = nodes.take(cells)
        sums = [stat.take(cells) for stat in cell_stats[:2]]
        for feature in features:
            is_right = block.vectors.columns[feature].take(cells) > thresholds[
                feature
            ].take(nodes)
            yield 2 * (nodes + feature * count) + is_right, *sums

    entries, stats = level.gather(compute_child_stats, 2 * thresholds.size)
    return splits.assign(
        gain=_compute_gains(
            splits,
            *stats[
                :2, entries.searchsorted(2 * (splits.node + splits.feature * count))
            ],
        )
    )


def _find_best_splits(
    level: _Level, candidates: pd.DataFrame, bins: pd.DataFrame
) -> pd.DataFrame:
    """Find each node's best split, either at a bin's upper boundary or within a bin."""
    bins = bins.merge(candidates, on=["node", "feature"])
    is_first_bin = segments.run_start_mask(bins.candidate.to_numpy())
    first_bin = np.flatnonzero(is_first_bin)[np.cumsum(is_first_bin) - 1]
    for name in ("weight", "total"):
        bin_sums = bins[f"own_{name}"].to_numpy().astype(np.int64)
        # The cumulative sum may overflow across many candidates, but wraparound preserves its differences.
        prefix_sums = np.cumsum(bin_sums) - bin_sums
        bins[f"{name}_below"] = (prefix_sums - prefix_sums[first_bin]).astype(float)
    bins["threshold"] = splitting.midpoints(bins.high.to_numpy(), np.roll(bins.low, -1))
    bins["gain"] = _compute_gains(
        bins, bins.weight_below + bins.own_weight, bins.total_below + bins.own_total
    )
    best = _best_split_per_node(
        bins.iloc[splitting.segmented_argmax(bins.gain.to_numpy(), first_bin)]
    )

    bins = bins[bins.low < bins.high]
    bins = bins[
        _gain_upper_bounds(bins) * (1 + 1e-9)
        >= bins.node.map(best.set_index("node").gain)
    ]
    inner_splits = [
        level.search(feature, group).merge(candidates, on="candidate")
        for feature, group in bins.groupby("feature")
    ]
    return _best_split_per_node(pd.concat([best, *inner_splits]))


def _find_splits_within_bins(
    bins: np.ndarray,
    values: np.ndarray,
    is_in_bin: np.ndarray,
    slots: np.ndarray,
    cell_stats: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the candidate, threshold and gain of the best split within each bin.

    ``slots`` holds each cell's flattened (bin, value) index.
    """
    num_slots = len(bins) * len(values)
    slot_ids, slots = (
        (np.arange(num_slots), slots)
        if num_slots <= 8 * len(slots)
        else np.unique(slots, return_inverse=True)
    )
    sums = [
        np.bincount(slots, stat, len(slot_ids))[: len(slot_ids)]
        for stat in cell_stats[:2]
    ]
    non_empty = np.flatnonzero((sums[WEIGHT] > 0) & (slot_ids < num_slots))
    bin_index = slot_ids[non_empty] // len(values)
    code = slot_ids[non_empty] - bin_index * len(values)
    non_empty, bin_index, code = (
        column[is_in_bin[code]] for column in (non_empty, bin_index, code)
    )
    starts = np.flatnonzero(segments.run_start_mask(bin_index))
    left_sums = []
    for name, stat in zip(("weight_below", "total_below"), sums):
        value_sums = stat[non_empty].astype(np.int64)
        cumulative = np.cumsum(value_sums)
        left_sums.append(
            (
                cumulative
                + (
                    bins[name].astype(np.int64)
                    + value_sums[starts]
                    - cumulative[starts]
                )[bin_index]
            ).astype(float)
        )
    gains = splitting.split_gains(
        *left_sums, bins["weight"][bin_index], bins["total"][bin_index]
    )
    # Exclude the split after each bin's last value, which lies on the boundary.
    gains[starts - 1] = -1
    best = splitting.segmented_argmax(gains, bin_index)
    return (
        bins["candidate"],
        splitting.midpoints(values[code[best]], values[code[best + 1]]),
        gains[best],
    )


def _gain_upper_bounds(bins: pd.DataFrame) -> np.ndarray:
    """Return an upper bound on the gain of any split within each bin.

    Gain is convex in the left-side sums, so the bound comes from the split that would separate the bin's labels if
    they all took the minimum or maximum value.
    """
    weight_at_max = (bins.own_total - bins.least * bins.own_weight) / (
        bins.most - bins.least
    )
    corners = [
        (weight_at_max, bins.most),
        (bins.own_weight - weight_at_max, bins.least),
    ]
    return np.maximum(
        *(
            _compute_gains(bins, bins.weight_below + w, bins.total_below + w * label)
            for w, label in corners
        )
    )


def _compute_gains(
    splits: pd.DataFrame, left_weight: Sequence[float], left_total: Sequence[float]
) -> np.ndarray:
    return splitting.split_gains(
        *map(np.asarray, (left_weight, left_total, splits.weight, splits.total))
    )


def _best_split_per_node(splits: pd.DataFrame) -> pd.DataFrame:
    ranked = splits.sort_values(
        ["node", "gain", "candidate", "threshold"], ascending=[True, False, True, True]
    )
    return ranked.drop_duplicates("node")
