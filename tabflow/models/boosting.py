"""Gradient-boosted trees (Friedman, 2001): start from the mean and fit each tree to the residuals, with shrinkage.

The input is aggregated once into cells of binned features, shared by all folds and learning rates. Boosting rounds
are sequential, so training uses one of two strategies that produce identical trees. If the cells fit in one task,
each model runs all its rounds in its own task, with no Spark job between rounds. Otherwise each round's tree is grown
across the cluster, and the updated margins are materialized between rounds.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, count, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, posexplode, rint

from tabflow.models.cells import bin_indices, quantile_cuts
from tabflow.models.learner import TreeLearner, normalize_importances
from tabflow.models.passes import (
    as_arrays,
    by_number,
    non_null_numeric_array,
    sum_over_batches,
)
from tabflow.models.trees.binned import BinnedVectors
from tabflow.models.trees.branches import grow_branches
from tabflow.models.trees.ensemble import Ensemble, predict_per_tree
from tabflow.models.trees.growth import PART_SCHEMA, Part, TreeGrower, parts_to_arrow
from tabflow.models.trees.points import Points, PackedVectors
from tabflow.models.trees.ranked import Ranked
from tabflow.models.trees.rules import (
    TOTAL,
    WEIGHT,
    NodeStatsFn,
    Root,
    SplitRules,
    power_of_two_above,
    weight_unit,
)
from tabflow.operators.relational import union_all
from tabflow.operators.splitting import FOLD
from tabflow.stages import Stage
from tabflow.workspace import map_concurrently, materialize, ensure_min_partitions

SQUARED, LOGISTIC = "squared", "logistic"
# Lower bound on class probabilities. Keeps the log odds finite when only one class is present.
MIN_PROBABILITY = 1e-9


@dataclass(eq=False)
class BoostingModel(Stage, Model):
    """Predicts ``base`` plus the sum of all trees, converted from log odds to P(label = 1) under logistic loss."""

    features: list[str]
    cuts: list[list[float]]
    loss: str
    base: float
    ensemble: Ensemble
    output: str

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease."""
        return normalize_importances(
            self.features, self.ensemble.gains(len(self.features))
        )

    def after(self, rounds: int) -> "BoostingModel":
        """Return the model truncated to its first ``rounds`` rounds (at least one)."""
        return replace(self, ensemble=self.ensemble.select(range(rounds)))

    def losses(self, df: DataFrame, label: str) -> list[float]:
        """Return the mean loss on ``df`` before the first round and after each round."""
        x = bin_indices(self.features, self.cuts).cast("array<double>")
        y = non_null_numeric_array([label])[0]
        cells = materialize(
            ensure_min_partitions(
                df.groupBy(x.alias("x"), y.alias("y")).agg(F.count("*").alias("rows"))
            )
        )
        cells = cells.withColumn("margin", lit(self.base))
        pending_trees = None
        losses = _mean_losses(self.loss, cells)
        for trees in self.ensemble.portions():
            if pending_trees is not None:
                cells = _update_margins(cells, pending_trees)
            if (broadcast_trees := trees.broadcast()) is None:
                cells = _update_margins(cells, trees)
                pending_trees = None
                losses += _mean_losses(self.loss, cells)
            else:
                pending_trees = trees
                losses += _mean_losses(self.loss, cells, broadcast_trees)[1:]
                broadcast_trees.destroy()
        return losses

    def _transform(self, df: DataFrame) -> DataFrame:
        x = bin_indices(self.features, self.cuts).cast("array<double>")
        margin = self.base + col(self.output)
        estimate = 1 / (1 + exp(-margin)) if self.loss == LOGISTIC else margin
        return self.ensemble.with_sum(df, x, self.output).withColumn(
            self.output, estimate
        )


@dataclass(eq=False, kw_only=True)
class GradientBoosting(TreeLearner):
    """Fits ``rounds`` trees of up to ``max_depth``, scaled by ``learning_rate``, with "squared" or "logistic" ``loss``.

    Each tree is split on the residuals, and each leaf takes one Newton step. Features are discretized into at most
    ``bins`` quantile bins. ``split_features`` sets the number of features per split: "all", "sqrt" or an integer.
    """

    loss: str = SQUARED
    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    split_features: str | int = "all"
    bins: int = 32
    seed: int = 0

    def fit_folds(self, df: DataFrame, folds: Sequence[int]) -> list[BoostingModel]:
        return self._fit_together(df, folds, [self.learning_rate])[0]

    def fit_grid(
        self, df: DataFrame, folds: Sequence[int], grid: Sequence[dict]
    ) -> list[list[BoostingModel]]:
        """Fit a parameter grid, reusing the aggregated cells if only the learning rate varies."""
        if any(set(settings) != {"learning_rate"} for settings in grid):
            return super().fit_grid(df, folds, grid)
        return self._fit_together(
            df, folds, [settings["learning_rate"] for settings in grid]
        )

    def _fit_together(
        self, df: DataFrame, folds: Sequence[int], rates: list[float]
    ) -> list[list[BoostingModel]]:
        if self.loss not in (SQUARED, LOGISTIC) or self.rounds < 1:
            raise ValueError(
                f"Boosting needs at least one round, and {SQUARED!r} or {LOGISTIC!r} loss"
            )
        df = self._sample(df)
        y = non_null_numeric_array([self.label])[0]
        cuts = quantile_cuts(df, self.features, self.bins)
        row_count, max_abs_label = df.agg(F.count("*"), F.max(F.abs(y))).first()
        scale = 1.0 if self.loss == LOGISTIC else power_of_two_above(2 * max_abs_label)
        objective = _Objective(self.loss, weight_unit(row_count), scale)

        x = bin_indices(self.features, cuts).cast("array<double>").alias("x")
        label_sum = F.sum(rint(y * (objective.unit / scale))).alias("labels")
        cells = materialize(
            df.groupBy(x, FOLD).agg(F.count("*").alias("rows"), label_sum)
        )
        fold_stats = (
            cells.groupBy(FOLD).agg(F.count("*").alias("cells"), *_sums()).toPandas()
        )
        base_margins = {
            fold: objective.base(
                *fold_stats[fold_stats[FOLD] != fold][["rows", "labels"]].sum()
            )
            for fold in folds
        }

        max_features = self._feature_count(self.split_features)
        rules = SplitRules(
            len(self.features), max_features, self.max_depth, label_scale=scale
        )
        runs = [
            _BoostingRun(
                variant,
                fold,
                base_margins[fold],
                objective,
                replace(rules, rate=rate),
                self.seed,
                self.rounds,
            )
            for (variant, rate), fold in product(enumerate(rates), folds)
        ]
        max_task_cells = self._task_cells()
        if (
            fold_stats.cells.sum() <= max_task_cells
            or cells.select("x").distinct().count() <= max_task_cells
        ):
            groups = by_number(_cells_by_run(cells, runs), "run", len(runs))
            parts = materialize(
                groups.applyInArrow(
                    lambda key, group: runs[key[0].as_py()].in_task(group), PART_SCHEMA
                )
            )
        else:
            parts = union_all(
                map_concurrently(
                    df.sparkSession,
                    lambda run: _in_jobs(run, cells, max_task_cells),
                    runs,
                )
            )
        ensembles = Ensemble.by_model(parts)

        def build_model(variant: int, fold: int) -> BoostingModel:
            return BoostingModel(
                self.features,
                cuts,
                self.loss,
                base_margins[fold],
                ensembles[variant, fold],
                self.output,
            )

        return [
            [build_model(variant, fold) for fold in folds]
            for variant in range(len(rates))
        ]


@dataclass(frozen=True)
class _Objective:
    """Loss and fixed-point scaling for exact sums: each row has weight ``unit``, and labels are divided by ``scale``."""

    loss: str
    unit: float
    scale: float

    def base(self, rows: int, labels: float) -> float:
        """Return the constant margin that minimizes the loss."""
        if not rows:
            raise ValueError("There are no rows to learn from")
        mean = float(labels * self.scale / (rows * self.unit))
        return (
            mean
            if self.loss == SQUARED
            else math.log(max(mean, MIN_PROBABILITY) / max(1 - mean, MIN_PROBABILITY))
        )

    def weigh(self, cells: Mapping[str, np.ndarray], fold: int) -> NodeStatsFn:
        """Return the weighting function for ``cells``, which must already exclude the held-out fold."""
        return lambda root: self.amounts(cells)

    def amounts(self, cells: Mapping[str, np.ndarray]) -> np.ndarray:
        """Compute each cell's residual statistics from its ``rows``, summed ``labels`` and current ``margin``."""
        row_counts = cells["rows"]
        estimate = cells["margin"]
        variance = 1.0
        if self.loss == LOGISTIC:
            estimate = (1 + np.tanh(estimate / 2)) / 2
            variance = estimate * (1 - estimate)
        residual = np.rint(
            cells["labels"] / row_counts - estimate * (self.unit / self.scale)
        )
        return np.array(
            [
                row_counts * self.unit,
                row_counts * residual,
                row_counts * np.rint(variance * self.unit),
                row_counts,
            ]
        )


@dataclass(frozen=True)
class _BoostingRun:
    """A training run for one combination of learning rate and held-out fold."""

    variant: int
    fold: int
    base: float
    objective: _Objective
    rules: SplitRules
    seed: int
    rounds: int

    def in_task(self, table: pa.Table) -> pa.Table:
        cells = as_arrays(table)
        vectors = PackedVectors(Ranked.of(cells["x"]))
        cells = {
            name: np.bincount(vectors.of_cell, cells[name])
            for name in ("rows", "labels")
        }
        cells["margin"] = np.full(len(vectors), self.base)
        roots = Root.of_trees(self.seed, self.fold, self.rounds)
        parts = [Part.of_leaf(self.variant, roots[0], None, 0)]
        binned = BinnedVectors(vectors.distinct.columns)
        for root in roots:
            stats = self.objective.amounts(cells)
            if binned.suits(self.rules):
                branch, margin_updates = binned.grow(root, stats, self.rules)
            else:
                points = Points(vectors.words, stats, stats[TOTAL] / stats[WEIGHT])
                (branch,) = grow_branches(vectors, [root], [points], self.rules)
                margin_updates = vectors.distinct.through(branch.tree())
            cells["margin"] += margin_updates
            parts.append(
                Part.of_branch(self.variant, root, 0, branch, self.rules.features)
            )
        return parts_to_arrow(parts)


def _cells_by_run(cells: DataFrame, runs: Sequence[_BoostingRun]) -> DataFrame:
    """Replicate the cells for each ``run`` index and aggregate them over that run's training folds."""
    replicated_df = cells.select(
        "*", posexplode(lit([run.fold for run in runs])).alias("run", "left_out")
    )
    return (
        replicated_df.where(col(FOLD) != col("left_out"))
        .groupBy("run", "x")
        .agg(*_sums())
    )


def _in_jobs(run: _BoostingRun, cells: DataFrame, task_rows: int) -> DataFrame:
    """Grow the same trees as ``_BoostingRun.in_task`` using distributed jobs, for any number of cells."""
    train_df = cells.where(col(FOLD) != run.fold).groupBy("x").agg(*_sums())
    cells = materialize(train_df.withColumn("margin", lit(run.base)))
    grower = TreeGrower(run.objective.weigh, run.rules, task_rows)
    id_counter = count()
    parts = []
    for root in Root.of_trees(run.seed, run.fold, run.rounds):
        if parts:
            cells = _update_margins(cells, *Ensemble.by_model(parts[-1]).values())
        parts.append(grower.grow_divided(cells, [root], id_counter))
    return materialize(union_all(parts).withColumn("variant", lit(run.variant)))


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("rows", "labels")]


def _update_margins(cells: DataFrame, trees: Ensemble) -> DataFrame:
    """Add the trees' predictions to each cell's ``margin`` and materialize the result."""
    scored_df = trees.with_sum(cells, col("x"), "step")
    return materialize(
        scored_df.withColumn("margin", col("margin") + col("step")).drop("step")
    )


def _mean_losses(
    loss: str, cells: DataFrame, trees: Broadcast | None = None
) -> list[float]:
    """Compute the mean loss at the current ``margin`` and after each additional tree, in a single pass."""

    def compute_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
        columns = as_arrays(batch)
        margin_updates = () if trees is None else predict_per_tree(trees, columns["x"])
        return _loss_sums(
            loss, columns, accumulate(margin_updates, initial=columns["margin"])
        )

    row_count, *loss_sums = sum_over_batches(cells, compute_batch_losses).tolist()
    return [total / row_count for total in loss_sums]


def _loss_sums(
    loss: str, cells: Mapping[str, np.ndarray], margins: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the row count, followed by the total loss for each array in ``margins``."""

    def compute_loss(margin: np.ndarray) -> np.ndarray:
        return (
            np.square(cells["y"] - margin)
            if loss == SQUARED
            else np.logaddexp(0, (1 - 2 * cells["y"]) * margin)
        )

    return np.array(
        [
            cells["rows"].sum(),
            *(cells["rows"] @ compute_loss(margin) for margin in margins),
        ]
    )
