"""Use any MLlib regressor or binary classifier as a learner."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.ml import Model, PredictionModel, Predictor
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabflow.models.learner import Learner, normalize_importances
from tabflow.models.passes import non_null_numeric_array
from tabflow.operators.splitting import FOLD
from tabflow.stages import Stage
from tabflow.workspace import map_concurrently, materialize

# Each tree level runs a job with one task per partition, so small tables use few partitions. The partition count
# grows as sqrt(rows / SINGLE_PARTITION_MAX_ROWS) until partitions reach MAX_ROWS_PER_PARTITION.
SINGLE_PARTITION_MAX_ROWS = 5_000
MAX_ROWS_PER_PARTITION = 2_000_000

_VECTOR_COLUMN = "_vector"


@dataclass(eq=False)
class MLlibModel(Stage, Model):
    """Wraps an MLlib model. Outputs the probability of label 1 for probabilistic classifiers, else the prediction."""

    features: list[str]
    model: PredictionModel
    output: str

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease (tree models only)."""
        return normalize_importances(
            self.features, self.model.featureImportances.toArray()
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(_with_vector(df, self.features))
        if isinstance(self.model, ProbabilisticClassificationModel):
            estimate = vector_to_array(col(self.model.getProbabilityCol()))[1]
        else:
            estimate = col(self.model.getPredictionCol())
        return scored_df.withColumn(self.output, estimate).drop(
            *(set(scored_df.columns) - set(df.columns))
        )


@dataclass(eq=False, kw_only=True)
class MLlibLearner(Learner):
    """Wraps an MLlib ``estimator`` and exposes its params as the learner's settings.

    MLlib sampling depends on partitioning and row order, so rows are first repartitioned and sorted by row ID.
    """

    estimator: Predictor

    def settings(self) -> dict[str, Any]:
        explicit_params = (
            param for param in self.estimator.params if self.estimator.isSet(param)
        )
        return {
            param.name: self.estimator.getOrDefault(param) for param in explicit_params
        }

    def with_settings(self, **settings: Any) -> Self:
        param_map = {
            self.estimator.getParam(name): value for name, value in settings.items()
        }
        return replace(self, estimator=self.estimator.copy(param_map))

    def fit_folds(self, df: DataFrame, folds: Sequence[int]) -> list[MLlibModel]:
        row_count = df.count()
        if row_count == 0:
            raise ValueError("There are no rows to learn from")
        num_partitions = math.ceil(
            max(
                math.sqrt(row_count / SINGLE_PARTITION_MAX_ROWS),
                row_count / MAX_ROWS_PER_PARTITION,
            )
        )
        partitioned_df = df.repartition(
            num_partitions, self.row_id
        ).sortWithinPartitions(self.row_id, *self.features)
        required_cols = [
            _VECTOR_COLUMN,
            self.label,
            FOLD,
            self.settings().get("weightCol"),
        ]
        train_df = materialize(
            _with_vector(partitioned_df, self.features).select(
                *filter(None, required_cols)
            )
        )

        output_params = ("predictionCol", "rawPredictionCol", "probabilityCol")
        output_cols = {
            name: f"_{name}" for name in output_params if self.estimator.hasParam(name)
        }

        def fit_excluding_fold(fold: int) -> MLlibModel:
            estimator = self.with_settings(
                featuresCol=_VECTOR_COLUMN, labelCol=self.label, **output_cols
            ).estimator
            return MLlibModel(
                self.features,
                estimator.fit(train_df.filter(col(FOLD) != fold)),
                self.output,
            )

        return map_concurrently(df.sparkSession, fit_excluding_fold, folds)


def _with_vector(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumn(
        _VECTOR_COLUMN, array_to_vector(non_null_numeric_array(features))
    )
