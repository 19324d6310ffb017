"""Impute missing values with constants, modes or group means. Non-null values are never modified."""

from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, lit

from tabflow.operators.lookup import lookup_join, estimate_table_bytes
from tabflow.operators.profiling import get_most_frequent_levels
from tabflow.stages import Stage
from tabflow.workspace import materialize


@dataclass(eq=False)
class ConstantImputer(Stage, Model):
    """Fills nulls using ``values``, a mapping of column name to fill value."""

    values: dict[str, Any]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: coalesce(name, lit(value)) for name, value in self.values.items()}
        )


@dataclass(eq=False)
class ModeImputer(Stage, Estimator):
    """Learns the mode of each column, breaking ties by smallest value. An all-null column stays null."""

    columns: list[str]

    def _fit(self, df: DataFrame) -> ConstantImputer:
        mode_rows = get_most_frequent_levels(df, self.columns).take(len(self.columns))
        return ConstantImputer(
            {row["column_name"]: row[row["column_name"]] for row in mode_rows}
        )


@dataclass(eq=False)
class GroupMeanImputerModel(Stage, Model):
    """Fills nulls in ``column`` from a lookup table of means by ``group``. The lookup table can be any size."""

    column: str
    group: str
    means: DataFrame
    means_bytes: int

    def _transform(self, df: DataFrame) -> DataFrame:
        joined_df = lookup_join(df, self.means, self.group, self.means_bytes)
        return joined_df.withColumn(
            self.column, coalesce(self.column, "_group_mean")
        ).drop("_group_mean")


@dataclass(eq=False)
class GroupMeanImputer(Stage, Estimator):
    """Learns the mean of ``column`` in each group. Rows in an all-null group stay null."""

    column: str
    group: str

    def _fit(self, df: DataFrame) -> GroupMeanImputerModel:
        means_df = materialize(
            df.groupBy(self.group).agg(avg(self.column).alias("_group_mean"))
        )
        return GroupMeanImputerModel(
            self.column, self.group, means_df, estimate_table_bytes(means_df)
        )
