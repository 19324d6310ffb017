"""Base classes and helpers shared by all learners."""

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from typing import Any, Protocol, Self, runtime_checkable

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabflow.operators.splitting import FOLD, bounded_sample
from tabflow.stages import Stage
from tabflow.workspace import map_concurrently

# Sentinel fold with no rows. Holding it out trains a model on the full dataset.
NO_FOLD = -1
# Default limit on values (cells times features) per task; processing them takes a few hundred megabytes.
TASK_VALUES = 4_000_000


@dataclass(eq=False, kw_only=True)
class Learner(Stage, Estimator):
    """Base estimator that learns ``label`` from non-null numeric ``features``.

    The fitted model adds one column, ``output``: the expected label, which for a 0/1 label is the probability of 1.
    Randomness is keyed by ``row_id``, so it does not depend on how the input is partitioned.
    """

    features: list[str]
    label: str
    row_id: str
    output: str = "estimate"

    @abstractmethod
    def fit_folds(self, df: DataFrame, folds: Sequence[int]) -> list[Model]:
        """Fit one model per entry of ``folds``, holding out the rows in that ``fold``.

        Passing all folds at once lets a learner fit them in the same passes over the data.
        """

    def fit_grid(
        self, df: DataFrame, folds: Sequence[int], grid: Sequence[dict]
    ) -> list[list[Model]]:
        """Run ``fit_folds`` for each set of hyperparameters in ``grid``."""
        return map_concurrently(
            df.sparkSession,
            lambda settings: self.with_settings(**settings).fit_folds(df, folds),
            grid,
        )

    def settings(self) -> dict[str, Any]:
        """Return this learner's hyperparameters by name."""
        base_fields = {field.name for field in fields(Learner)}
        return {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name not in base_fields
        }

    def with_settings(self, **settings: Any) -> Self:
        """Return a copy with the given hyperparameters overridden."""
        return replace(self, **settings)

    def _fit(self, df: DataFrame) -> Model:
        return self.fit_folds(df.withColumn(FOLD, lit(0)), [NO_FOLD])[0]


@dataclass(eq=False, kw_only=True)
class TreeLearner(Learner):
    """A learner that aggregates indistinguishable rows into cells before training.

    Each task holds at most ``task_rows`` distinct feature vectors (by default, a few hundred megabytes of working
    memory) and at most a few times as many cells. This only affects how work is partitioned, not the fitted model.
    ``max_rows``, if set, does affect the model: larger inputs are randomly downsampled to that many rows.
    """

    max_rows: int | None = None
    task_rows: int | None = None

    def _sample(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.max_rows is None
            else bounded_sample(df, self.row_id, self.max_rows)
        )

    def _task_cells(self) -> int:
        return self.task_rows or TASK_VALUES // len(self.features)

    def _feature_count(self, strategy: str | int) -> int:
        """Resolve "all", "sqrt" or an integer to a feature count."""
        return {"all": len(self.features), "sqrt": math.isqrt(len(self.features))}.get(
            strategy
        ) or int(strategy)


@runtime_checkable
class HasImportances(Protocol):
    """A model that exposes feature importances."""

    def importances(self) -> dict[str, float]:
        """Return importances by feature name, normalized to sum to 1."""


def normalize_importances(
    features: Sequence[str], scores: Sequence[float]
) -> dict[str, float]:
    """Return each feature's share of the total score, or all zeros if the total is zero."""
    total = sum(scores)
    return {
        name: float(score / total) if total else 0.0
        for name, score in zip(features, scores, strict=True)
    }
