"""Standardization (z-scores) and equal-frequency binning of numeric columns."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, get, lit, stddev_pop, struct, when

from tabflow.functions.numeric import exceeds, row_sum
from tabflow.operators.quantiles import approximate_quantiles, exact_quantiles
from tabflow.stages import Stage


@dataclass(eq=False)
class StandardScalerModel(Stage, Model):
    """Adds the z-score ``(value - mean) / stddev``, or 0 for a column that had zero variance when fitted."""

    columns: dict[str, str]
    means: dict[str, float]
    deviations: dict[str, float]
    missing: float | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                output_col: self._scaled(input_col)
                for input_col, output_col in self.columns.items()
            }
        )

    def _scaled(self, input_col: str) -> Column:
        value = col(input_col)
        stddev = self.deviations[input_col]
        scaled = (value - self.means[input_col]) / stddev if stddev else lit(0.0)
        return when(value.isNotNull(), scaled).otherwise(self.missing)


@dataclass(eq=False)
class StandardScaler(Stage, Estimator):
    """Learns the mean and population standard deviation of each column in a single pass, ignoring nulls.

    ``columns`` maps input columns to output columns. Nulls are replaced with ``missing`` in the output.
    """

    columns: dict[str, str]
    missing: float | None = None

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        def build_column_stats(name: str) -> Column:
            # Merging partial aggregates can give a constant column a tiny nonzero stddev, so compare min and max.
            stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
            return struct(
                coalesce(avg(name), lit(0.0)).alias("mean"), stddev.alias("deviation")
            )

        stats = df.agg(
            *(build_column_stats(name).alias(name) for name in self.columns)
        ).first()
        means = {name: stats[name].mean for name in self.columns}
        stddevs = {name: stats[name].deviation for name in self.columns}
        return StandardScalerModel(self.columns, means, stddevs, self.missing)


@dataclass(eq=False)
class QuantileBinnerModel(Stage, Model):
    """Adds a zero-based bin index. Bins are right-closed, and out-of-range values go to the first or last bin."""

    column: str
    output: str
    edges: list[float | None]

    def bounds(self) -> tuple[Column, Column]:
        """Return the lower and upper edge of each row's bin, for use on the transformed DataFrame."""
        edges = lit(self.edges).cast("array<double>")
        return get(edges, col(self.output)), get(edges, col(self.output) + 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        value = col(self.column)
        above_edge_flags = (
            exceeds(value, lit(edge)).cast("int") for edge in self.edges[1:-1]
        )
        return df.withColumn(
            self.output, row_sum(when(value.isNotNull(), 0), *above_edge_flags)
        )


@dataclass(eq=False)
class QuantileBinner(Stage, Estimator):
    """Learns the edges of ``bins`` equal-frequency bins, either exactly or in a single pass within ``rank_error``.

    Frequently repeated values can produce duplicate edges and empty bins; ``strict`` raises an error in that case.
    """

    column: str
    output: str
    bins: int = 5
    rank_error: float | None = None
    strict: bool = False

    def _fit(self, df: DataFrame) -> QuantileBinnerModel:
        probabilities = [index / self.bins for index in range(self.bins + 1)]
        if self.rank_error is None:
            edges = exact_quantiles(df, [self.column], probabilities)[self.column]
        else:
            value = col(self.column).cast("double")
            sketch = approximate_quantiles(value, probabilities, self.rank_error)
            min_value, quantiles, max_value = df.agg(
                F.min(value), sketch, F.max(value)
            ).first()
            edges = (
                [min_value, *quantiles[1:-1], max_value]
                if quantiles
                else [None] * len(probabilities)
            )
        if self.strict and len(set(edges)) < len(edges):
            raise ValueError(f"The bin edges of {self.column} repeat: {edges}")
        return QuantileBinnerModel(self.column, self.output, edges)
