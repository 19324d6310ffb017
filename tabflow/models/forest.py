"""Random forests, extremely randomised trees and single trees of any depth."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, xxhash64

from tabflow.models.learner import TreeLearner, normalize_importances
from tabflow.models.passes import non_null_numeric_array
from tabflow.models.trees import shallow
from tabflow.models.trees.ensemble import Ensemble
from tabflow.models.trees.growth import TreeGrower, store_grown_trees
from tabflow.models.trees.rules import (
    CURVATURE,
    ROWS,
    TOTAL,
    WEIGHT,
    NodeStatsFn,
    Root,
    SplitRules,
    power_of_two_above,
    weight_unit,
)
from tabflow.operators.splitting import FOLD
from tabflow.segments import premix64, mix64, mix64_top_bits
from tabflow.stages import Stage
from tabflow.workspace import working_copy

# Default limit on distinct vectors per task, for up to PACKED_FEATURES features. Trees are grown from codes packed
# into a few machine words, so up to that width the memory per vector barely depends on the feature count.
TASK_VECTORS, PACKED_FEATURES = 1_000_000, 16
# Poisson counts come from a lookup table of 2**_QUANTILE_BITS quantiles. Means beyond the table rescale its last row.
_QUANTILE_BITS = 12
_POISSON_TABLE_SIZE = 32


@dataclass(eq=False)
class ForestModel(Stage, Model):
    """Predicts the weighted mean label of each row's leaf, averaged over all trees."""

    features: list[str]
    ensemble: Ensemble
    label_range: list[float]
    output: str

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total weighted impurity decrease."""
        return normalize_importances(
            self.features, self.ensemble.gains(len(self.features))
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.ensemble.with_sum(
            df, non_null_numeric_array(self.features), self.output
        )
        # Clamp the mean, since floating-point error can push it just outside the label range.
        min_label, max_label = map(lit, self.label_range)
        mean = col(self.output) / self.ensemble.trees
        return scored_df.withColumn(
            self.output, least(greatest(mean, min_label), max_label)
        )


@dataclass(eq=False, kw_only=True)
class Forest(TreeLearner):
    """Averages ``trees`` decision trees, for a numeric or a 0/1 label.

    Depth is unlimited if ``max_depth`` is None, and nodes with fewer than ``min_split`` rows are not split.
    ``split_features`` sets the number of features per split: "all", "sqrt" or an integer. With ``bootstrap``, each
    tree trains on a sample drawn with replacement, as in a random forest. ``random_thresholds`` gives extremely
    randomised trees (Geurts, Ernst and Wehenkel, 2006). ``class_weights`` are the positive weights of labels 0 and 1.
    """

    trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    split_features: str | int = "sqrt"
    bootstrap: bool = True
    random_thresholds: bool = False
    class_weights: list[float] | None = None
    seed: int = 0

    def fit_folds(self, df: DataFrame, folds: Sequence[int]) -> list[ForestModel]:
        return self._fit_together(df, folds, [self.min_split])[0]

    def fit_grid(
        self, df: DataFrame, folds: Sequence[int], grid: Sequence[dict]
    ) -> list[list[ForestModel]]:
        """Fit a parameter grid, reusing one forest if only ``min_split`` varies: larger values just prune its trees."""
        if any(
            set(settings) != {"min_split"} or settings["min_split"] > self._task_cells()
            for settings in grid
        ):
            return super().fit_grid(df, folds, grid)
        return self._fit_together(
            df, folds, [settings["min_split"] for settings in grid]
        )

    def _fit_together(
        self, df: DataFrame, folds: Sequence[int], min_splits: list[int]
    ) -> list[list[ForestModel]]:
        x = non_null_numeric_array(self.features).alias("x")
        y = non_null_numeric_array([self.label])[0].alias("y")
        counts_df = self._sample(df).groupBy(x, y, FOLD).agg(count("*").alias("rows"))
        roots = [
            root
            for fold in folds
            for root in Root.of_trees(self.seed, fold, self.trees)
        ]
        keyed_df = (
            counts_df.withColumn("key", xxhash64("x", "y", FOLD))
            if self.bootstrap
            else counts_df
        )
        with working_copy(keyed_df) as cells:
            cell_count, row_count, *label_range = cells.agg(
                count("*"), F.sum("rows"), F.min("y"), F.max("y")
            ).first()
            if not cell_count:
                raise ValueError("There are no rows to learn from")
            rules = self._rules(
                min(min_splits), power_of_two_above(max(map(abs, label_range)))
            )
            weights = self.class_weights or [1.0]
            sampler = _BootstrapSampler(
                row_count,
                label_range,
                rules.label_scale,
                weights,
                self.bootstrap,
                self.seed,
            )
            try_shallow = self.bootstrap and len(min_splits) == 1
            if try_shallow and (
                sorted_cells := shallow.prepare_sorted_cells(
                    cells, cell_count, len(roots), sampler, rules
                )
            ):
                parts = store_grown_trees(
                    df.sparkSession,
                    shallow.grow_shallow(sorted_cells, roots, rules),
                    rules.features,
                )
            else:
                parts = TreeGrower(sampler, rules, self._task_cells(), min_splits).grow(
                    cells, cell_count, roots
                )
            ensembles = Ensemble.by_model(parts)
        if len(ensembles) < len(folds) * len(min_splits):
            raise ValueError("There are no rows to learn from")
        return [
            [
                ForestModel(
                    self.features, ensembles[variant, fold], label_range, self.output
                )
                for fold in folds
            ]
            for variant in range(len(min_splits))
        ]

    def _task_cells(self) -> int:
        packed_limit = (
            TASK_VECTORS * PACKED_FEATURES // max(PACKED_FEATURES, len(self.features))
        )
        return self.task_rows or max(packed_limit, super()._task_cells())

    def _rules(self, min_split: int, label_scale: float) -> SplitRules:
        max_depth = math.inf if self.max_depth is None else self.max_depth
        max_features = self._feature_count(self.split_features)
        return SplitRules(
            len(self.features),
            max_features,
            max_depth,
            min_split,
            self.random_thresholds,
            label_scale,
        )


class _BootstrapSampler:
    """Computes per-tree cell statistics. When bootstrapping, a cell of n identical rows is sampled Poisson(n) times."""

    def __init__(
        self,
        rows: int,
        labels: list[float],
        label_scale: float,
        class_weights: list[float],
        bootstrap: bool,
        seed: int,
    ):
        # Leave headroom, since a Poisson bootstrap sample can be somewhat larger than the input.
        self._weights = np.rint(
            np.array(class_weights) / max(class_weights) * weight_unit(2 * rows + 64)
        )
        self._quantiles = _poisson_quantiles() if bootstrap else None
        self._label_scale, self._seed = label_scale, seed
        weight, weighted_label = self.units({"y": np.array(labels)})
        self.label_range = weighted_label / weight

    def __call__(self, cells: Mapping[str, np.ndarray], fold: int) -> NodeStatsFn:
        row_counts, (weight, weighted_label) = np.where(
            cells[FOLD] == fold, 0.0, cells["rows"]
        ), self.units(cells)
        sample_counts = (
            None if self._quantiles is None else self._drawer(cells, np.array([fold]))
        )

        def compute_stats(root: Root) -> np.ndarray:
            draws = (
                row_counts
                if sample_counts is None
                else sample_counts(self._salts(*np.array([root[:2]]).T), slice(1))[0]
            )
            stats = np.empty((4, len(row_counts)))
            stats[CURVATURE] = np.multiply(draws, weight, out=stats[WEIGHT])
            np.multiply(draws, weighted_label, out=stats[TOTAL])
            np.minimum(draws, row_counts, out=stats[ROWS])
            return stats

        return compute_stats

    def units(self, cells: Mapping[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        weight = (
            self._weights[0]
            if len(self._weights) == 1
            else self._weights[cells["y"].astype(np.intp)]
        )
        return weight, np.rint(weight * cells["y"] / self._label_scale)

    def draws(
        self, cells: Mapping[str, np.ndarray], folds: np.ndarray, trees: np.ndarray
    ) -> Callable:
        held_out = np.unique(folds)
        sample_counts = self._drawer(cells, held_out)
        salts = self._salts(folds, trees)
        fold_indices = held_out.searchsorted(folds)
        return lambda subset: sample_counts(
            salts[subset], fold_indices[subset] if len(held_out) > 1 else slice(1)
        )

    def _salts(self, folds: np.ndarray, trees: np.ndarray) -> np.ndarray:
        return premix64(
            mix64(
                (folds << 24 ^ trees).view(np.uint64)
                ^ np.uint64((self._seed << 44) % 2**64)
            )
        )

    def _drawer(
        self, cells: Mapping[str, np.ndarray], held_out: np.ndarray
    ) -> Callable:
        """Return a function that samples bootstrap counts, given each tree's salt and fold index in ``held_out``."""
        keys = premix64(cells["key"].view(np.uint64))
        row_counts = cells["rows"]
        is_train = cells[FOLD] != held_out[:, None]
        table_offsets = (
            np.minimum(row_counts, _POISSON_TABLE_SIZE).astype(np.int64)
            << _QUANTILE_BITS
        ) * is_train
        large_cells = np.flatnonzero(row_counts > _POISSON_TABLE_SIZE)
        large_means = row_counts[large_cells] * is_train[:, large_cells]
        std_ratios = np.sqrt(large_means / _POISSON_TABLE_SIZE)

        def sample_counts(
            salts: np.ndarray, fold_indices: np.ndarray | slice
        ) -> np.ndarray:
            lookup_indices = mix64_top_bits(
                keys ^ salts[:, None], _QUANTILE_BITS, is_begun=True
            )
            lookup_indices |= table_offsets[fold_indices]
            draws = self._quantiles.take(lookup_indices, mode="wrap").astype(float)
            if len(large_cells):
                draws[:, large_cells] = large_means[fold_indices] + np.rint(
                    (draws[:, large_cells] - _POISSON_TABLE_SIZE)
                    * std_ratios[fold_indices]
                )
            return draws

        return sample_counts


def _poisson_quantiles() -> np.ndarray:
    """Build the Poisson quantile lookup table, with one row per integer mean starting at 0."""
    means = np.arange(_POISSON_TABLE_SIZE + 1)
    counts = np.arange(1, 4 * _POISSON_TABLE_SIZE)
    pmfs = np.cumprod(
        np.column_stack([np.exp(-means), np.divide.outer(means, counts)]), axis=1
    )
    levels = (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
    return np.array([np.searchsorted(np.cumsum(pmf), levels) for pmf in pmfs], np.uint8)
